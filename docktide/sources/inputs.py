"""Batch and streaming readers for input tables from upstream systems. The declared schema is always applied.

A table is the Parquet file or directory ``<name>.parquet``. Feed documents may instead be stored in a directory
``<name>/``, with one response per file named ``<network id>-<poll id>.json``, as saved by a simple downloader.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from docktide.session import create_literal_df
from docktide.sources.files import FileInfo, FileSystemClient
from docktide.sources.schemas import DOCUMENT_SCHEMA, SCHEMAS

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class MissingTable(LookupError):
    """Raised when a required table is not found in the data directory."""


class InputTables:
    """Reader for the input tables in one directory."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self._files = FileSystemClient(spark, root)

    def has(self, name: str) -> bool:
        """Return whether the table has a declared schema and exists in the directory."""
        return name in SCHEMAS and (
            self._files.exists(f"{self._root}/{name}.parquet")
            or self._has_responses(name)
        )

    def read(self, name: str) -> DataFrame:
        """Read the table's current contents as a batch DataFrame."""
        return self._load(self._spark.read, name)

    def files(self, name: str) -> list[FileInfo]:
        """Recursively list the data files of a Parquet table."""
        data_files = []
        pattern = f"{self._root}/{name}.parquet"
        while self._files.names(pattern):
            data_files += self._files.details(pattern)
            pattern += "/[^_.]*"
        return data_files

    def read_files(self, name: str, paths: list[str]) -> DataFrame:
        """Read a subset of the table's data files, as listed by ``files``."""
        schema = SCHEMAS[name]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(self._spark, [], schema)
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream, oldest first."""
        # By default, Spark ignores files over a week older than the newest one. Raise the limit so none are skipped.
        reader = self._spark.readStream.option("maxFileAge", "36500d")
        return self._load(
            (
                reader.option("maxFilesPerTrigger", files_per_batch)
                if files_per_batch
                else reader
            ),
            name,
        )

    def _has_responses(self, name: str) -> bool:
        return SCHEMAS[name] == DOCUMENT_SCHEMA and self._files.exists(
            f"{self._root}/{name}"
        )

    def _load(self, reader: DataFrameReader | DataStreamReader, name: str) -> DataFrame:
        if not self.has(name):
            raise MissingTable(f"There is no table {name} in {self._root}.")
        path = f"{self._root}/{name}.parquet"
        if not self._files.exists(path):
            return _files_to_documents(
                reader.format("binaryFile")
                .schema(_BINARY_FILE_SCHEMA)
                .load(f"{self._root}/{name}")
            )
        if isinstance(reader, DataStreamReader) and self._files.is_file(path):
            # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
            path = f"{self._root}/{{{name}.parquet}}"
        return reader.schema(SCHEMAS[name]).parquet(path)


def _files_to_documents(files_df: DataFrame) -> DataFrame:
    """Convert response files to document rows, using the modification time as ``fetched_at``.

    Files that do not match the naming pattern, such as partial downloads, are skipped.
    """
    file_name_regex = "'/([0-9]{1,18})-([0-9]{1,18})[.]json$'"
    return files_df.filter(f"path rlike {file_name_regex}").selectExpr(
        f"try_cast(regexp_extract(path, {file_name_regex}, 2) as bigint) as poll_id",
        f"try_cast(regexp_extract(path, {file_name_regex}, 1) as bigint) as network_id",
        "modificationTime as fetched_at",
        "string(content) as body",
    )
