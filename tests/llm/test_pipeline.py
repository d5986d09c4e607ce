"""Tests that each corpus pipeline stage filters the expected content and passes the rest through."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import make_df, generate_text, replace_words
from tests.support import to_sorted_tuples

_RNG = random.Random(0)
ITEM, PASSAGE, *CLEAN = (
    generate_text(_RNG, n_words) for n_words in (30, 60, 300, 300, 300, 30_000)
)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, CLEAN[3]),
    (4, CLEAN[0]),
    (4, CLEAN[0]),
    (None, CLEAN[1]),
]


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def documents(spark, rows):
    return make_df(spark, rows).withColumn("n_chars", F.length("text").cast("long"))


def test_pipeline_applies_every_stage(spark, folder):
    texts = [
        f"{CLEAN[0]}\n{PASSAGE}",
        f"{PASSAGE}\n{CLEAN[1]}",
        CLEAN[2],
        "too short",
        CLEAN[2],
        replace_words(_RNG, CLEAN[2], 3),
        f"{generate_text(_RNG, 70)} {ITEM}",
    ]
    docs_df = documents(
        spark, [(n, text, "en", "site") for n, text in enumerate(texts)]
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.columns == [*docs_df.columns, "n_tokens", "round_trips"]
    expected = [
        (n, text, len(text), True)
        for n, text in enumerate([texts[0], CLEAN[1], CLEAN[2]])
    ]
    assert (
        to_sorted_tuples(result_df, "doc_id", "text", "n_chars", "round_trips")
        == expected
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [3, 4, 4, None]),
        ("line_dedup", [1, 2, 3, 4, 4, None]),
        ("near_dedup", [1, 2, 3, 4, None]),
        ("decontamination", [1, 2, 3, 4, 4, None]),
        ("byte_bpe", [1, 2, 3, 4, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, folder, name, kept):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert to_sorted_tuples(result_df, "doc_id", "text", "doc") == [
        (doc_id, dict(EDGE_CASE_ROWS)[doc_id], "extra") for doc_id in kept
    ]


def test_pipeline_handles_empty_input(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
