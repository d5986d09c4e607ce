"""Tests for text quality metrics, against reference SQL and hand-computed values, and for host-level filtering."""

import random
import re

import pyarrow.parquet as pq
import pytest

from docktide.llm import quality_rules, queries
from docktide.llm.quality_rules import (
    fit_beta_prior,
    evaluate_quality,
    keep_quality_documents,
)
from docktide.llm.statements import TEXT_MEASURES_SQL
from tests.llm.corpus import make_df, generate_text, run_reference_sql, table, words
from tests.support import assert_same_rows, to_sorted_tuples


def test_metrics_and_thresholds_match_expected_values(spark):
    distinct_words = [f"w{n}" for n in range(60)]
    texts = [None, "", "a b c\n \n \na b c\na b c \n#é😀 <|>", "x x x x"]
    texts += [" ".join(distinct_words[:49]), " ".join(distinct_words[:50])]
    # Exactly half of the words repeat in the first text, and just over half in the second.
    texts += [
        " ".join(distinct_words[:45] + distinct_words[:15]),
        " ".join(distinct_words[:44] + distinct_words[:15]),
    ]
    result_df = evaluate_quality(make_df(spark, enumerate(texts))).selectExpr(
        "doc.doc_id", "*"
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    assert to_sorted_tuples(result_df, *columns) == [
        (0, 0, 0, 0, 0, 0, True, False),
        (1, 0, 0, 0, 0, 0, True, False),
        (2, 11, 15, 4, 1, 9, True, False),
        (3, 4, 4, 0, 0, 4, True, False),
        (4, 49, 137, 0, 0, 0, True, False),
        (5, 50, 140, 0, 0, 0, False, True),
        (6, 60, 160, 0, 0, 30, False, True),
        (7, 59, 157, 0, 0, 30, True, False),
    ]


@pytest.mark.parametrize("odd", [False, True], ids=["sample", "odd texts"])
def test_metrics_match_reference_sql(spark, sample_dir, tmp_path, odd):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab#é \t\n\n\r\v\f\xa0\x85", k=rng.randrange(300)))
        for _ in range(200)
    ]
    texts += [None, " ".join(rng.choices(words(rng, 30), k=5_000)), "x" * 200_000]
    pq.write_table(table(enumerate(texts)), tmp_path / "documents.parquet")
    input_dir = tmp_path if odd else sample_dir
    expected = run_reference_sql(TEXT_MEASURES_SQL, input_dir)
    assert_same_rows(
        queries.quality_verdicts(spark, str(input_dir)).select(*expected.column_names),
        expected,
    )


def test_drops_passing_documents_from_low_quality_hosts_but_not_small_hosts(spark):
    rng = random.Random(1)
    host_counts = {f"fine{n}.example": (18, 2) for n in range(20)}
    host_counts |= {
        "https://WWW.spam.example:80/a": (2, 20),
        "spam.example": (2, 16),
        "new.example": (1, 2),
        None: (1, 9),
    }
    texts_by_host = {
        host: [generate_text(rng, 60)] * n_passed + [""] * n_failed
        for host, (n_passed, n_failed) in host_counts.items()
    }
    rows = [
        (None, text, "en", host)
        for host, texts in texts_by_host.items()
        for text in texts
    ]
    rows += [
        (1, " | ".join(words(rng, 60)), "en", "fine0.example"),
        (2, generate_text(rng, 100_000), None, "long.example"),
    ]
    docs_df = make_df(spark, rows)
    filtered_df = keep_quality_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = {f"fine{n}.example": 18 for n in range(20)} | {
        "new.example": 1,
        None: 1,
        "long.example": 1,
    }
    assert dict(to_sorted_tuples(filtered_df.groupBy("source").count())) == expected


def test_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(2)
    doc_counts = [rng.randint(2, 60) for _ in range(4000)]
    host_stats = [
        (n_docs, rng.binomialvariate(n_docs, rng.betavariate(2, 8)))
        for n_docs in doc_counts
    ]
    prior = fit_beta_prior(
        spark.createDataFrame(
            [*host_stats, (10**9, 10**9)], "n_docs long, n_failed long"
        )
    )
    assert prior == pytest.approx((2, 8), rel=0.15)


def test_handles_empty_input(spark):
    assert evaluate_quality(make_df(spark, [])).collect() == []


def test_query_plans_use_no_python_udfs_or_rdds(spark, sample_dir, recorded_plans):
    plans = recorded_plans(
        quality_rules, lambda: queries.quality_verdicts(spark, sample_dir)
    )
    assert not re.search("Python|Pandas|Arrow|RDD", plans)
