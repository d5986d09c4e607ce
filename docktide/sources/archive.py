"""Read and write archives of raw feed documents. Bodies are stored exactly as received, even if invalid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.sources.schemas import DOCUMENT_SCHEMA

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Spark's JSON reader rejects strings over 20 million characters, so bodies are split into chunks of this length.
_CHUNK_SIZE = 4_000_000


def repartition_documents(docs_df: DataFrame) -> DataFrame:
    """Repartition newly read documents across all cores if there are fewer partitions than cores.

    JSON compresses so well that a few small files can take minutes to parse.
    """
    parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
    return (
        docs_df.repartition(parallelism, "poll_id")
        if docs_df.rdd.getNumPartitions() < parallelism
        else docs_df
    )


def write_documents(docs_df: DataFrame, path: str) -> None:
    """Write documents to a new directory as JSON Lines, one document per line with its body escaped.

    This produces far fewer files than one file per document, and large files can be read in parallel.
    """
    chunks_expr = f"transform(sequence(0, length(body) div {_CHUNK_SIZE}), n -> substr(body, int(n * {_CHUNK_SIZE} + 1), {_CHUNK_SIZE}))"
    docs_df.withColumn("body", F.expr(chunks_expr)).write.json(
        path, timestampFormat=_TIME_FORMAT
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read documents written by ``write_documents`` and reassemble their chunked bodies."""
    schema = DOCUMENT_SCHEMA.replace("body string", "body array<string>")
    chunked_df = spark.read.json(
        path, schema=schema, timestampFormat=_TIME_FORMAT, mode="FAILFAST"
    )
    return chunked_df.withColumn("body", F.array_join("body", ""))
