"""Data sources and sinks: Parquet directories, document archives and a JDBC warehouse."""
