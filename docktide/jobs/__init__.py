"""Batch jobs that write tables.

Each job takes a SparkSession, an input directory and an output directory, and returns the written data or a
summary of it. The output directory defaults to a new directory under ``spark.checkpoint.dir``.
"""
