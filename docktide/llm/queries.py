"""Queries that apply each operator to the full tables in a data directory, returning one row per document or page.

The directory contains ``documents.parquet``, ``pages.parquet`` and ``benchmark.parquet``. Large outputs, such as
retained bytes and token ids, are reported as counts and digests so that runs are easy to compare.
"""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.llm.byte_bpe import Vocabulary, decode_tokens, encode_texts
from docktide.llm.decontamination import find_leaks
from docktide.llm.html_text import extract_main_text
from docktide.llm.language_id import identify_languages, train_language_model
from docktide.llm.line_dedup import remove_aligned_blocks
from docktide.llm.near_dedup import find_near_duplicate_groups
from docktide.llm.quality_rules import evaluate_quality
from docktide.llm.substring_dedup import remove_repeated_substrings
from docktide.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, evaluate_urls
from docktide.session import create_literal_df

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Default URL rules as (action, host, path prefix).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` env variable."""
    return Vocabulary.from_rank_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, verbatim or paraphrased, and list the matching items."""
    leaks_df = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks_df.select(
        "doc.doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.coalesce(F.array_max("leaks.overlap"), F.lit(0.0)).alias("overlap"),
        F.concat_ws(",", F.col("leaks.item_id").cast("array<string>")).alias("items"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from model training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = train_language_model(docs.filter("not held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "code_bits"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every 50-byte substring that occurs in an earlier document."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, based on the rules matching its URL or one of its aliases."""
    result_df = evaluate_urls(
        read_table(spark, data_dir, "pages"),
        create_literal_df(spark, URL_RULES, RULE_SCHEMA),
    )
    return result_df.select(
        "page.page_id", "host", "path", "rule", "verdict", "decided_by", "alias_group"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded output."""

    def sha256(lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in lists
            ],
            pa.string(),
        )

    vocabulary = load_default_vocabulary()
    return decode_tokens(
        encode_texts(read_table(spark, data_dir, "documents"), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.arrow_udf(sha256, "string")("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether the document and its source pass the quality rules."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc.doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing blocks of lines that align with an earlier document."""
    return remove_aligned_blocks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc.doc_id",
        F.size("removed_lines").cast("long").alias("n_lines_removed"),
        F.coalesce(F.length("doc.text") - F.length("text"), F.lit(0))
        .cast("long")
        .alias("n_chars_removed"),
        "text",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
