"""Turns raw documents into a filtered, deduplicated, decontaminated and tokenised training corpus.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve the
input columns, including extra columns of any name. Texts are never truncated, and empty input produces empty output.
Ties between duplicates are broken by keeping the smallest ``doc_id``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.llm.byte_bpe import encode_and_decode
from docktide.llm.decontamination import drop_contaminated
from docktide.llm.line_dedup import drop_aligned_blocks
from docktide.llm.near_dedup import drop_near_duplicates
from docktide.llm.quality_rules import keep_quality_documents
from docktide.llm.queries import load_default_vocabulary, read_table
from docktide.session import run_checkpointed_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or come from a rejected source.

    Rows without a source are evaluated on text only. IDs are ignored, and duplicate rows are kept or dropped together.
    """
    return keep_quality_documents(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks found in an earlier document, drop documents left blank, and recompute ``n_chars``.

    Null and empty texts and rows with a null ID are unchanged. Identical rows are not deduplicated against each other.
    """
    return drop_aligned_blocks(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a 0.8 similarity threshold on five-word shingles.

    Null and empty texts and rows with a null ID are kept without clustering. Identical rows are kept once.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept. IDs are ignored, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the token IDs decode to the original text).

    All rows are kept; null and empty texts produce no tokens. Existing columns with these names are overwritten,
    and any ``decoded`` column is dropped.
    """
    encoded_df = encode_and_decode(docs, load_default_vocabulary())
    round_trips = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded_df.withColumns(
        {"n_tokens": F.size("token_ids").cast("long"), "round_trips": round_trips}
    ).drop("decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to shared storage."""
    steps = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return run_checkpointed_steps(read_table(spark, sf_dir, "documents"), steps)
