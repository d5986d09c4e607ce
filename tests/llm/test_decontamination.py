"""Tests for randomised SVD against NumPy and leak detection recall against brute force. All questions are synthetic."""

import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from docktide.llm import decontamination, queries
from docktide.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    longest_common_substrings,
    weighted_common_subsequences,
)
from docktide.llm.randomised_svd import pack_sparse_rows, randomised_svd
from tests.llm.corpus import make_df, generate_text, replace_words, sample
from tests.support import to_sorted_tuples

ITEM_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "text": pa.string(), "answer": pa.string()}
)


def leaks(spark, rows, items, config=LeakSearchConfig()):
    leaks_df = find_leaks(
        make_df(spark, rows), make_df(spark, items, ITEM_SCHEMA), config
    )
    return to_sorted_tuples(leaks_df.selectExpr("doc.doc_id", "explode(leaks.item_id)"))


def test_singular_values_and_vectors_match_numpy(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(600, 5)) @ rng.normal(size=(5, 60)) + 0.1 * rng.normal(
        size=(600, 60)
    )
    matrix[rng.random(matrix.shape) < 0.1] = 0
    rows = [(np.flatnonzero(row).tolist(), row[row != 0].tolist()) for row in matrix]
    values, vectors = randomised_svd(
        spark.createDataFrame(rows, "columns array<int>, weights array<float>"), 60, 5
    )
    exact_svd = np.linalg.svd(matrix)
    assert values == pytest.approx(exact_svd.S[:5], rel=1e-3)
    assert np.abs(exact_svd.Vh[:5] @ vectors) == pytest.approx(np.eye(5), abs=0.01)


@pytest.mark.parametrize("n_columns", [60, 1 << 16, 70_000])
def test_packed_rows_preserve_all_entries_at_any_matrix_width(spark, n_columns):
    rng = np.random.default_rng(8)
    matrix = rng.normal(size=(300, 8)) * (rng.random((300, 8)) < 0.3)
    rows, columns = np.nonzero(matrix)
    packed = pack_sparse_rows(
        n_columns - 8 + columns,
        matrix[rows, columns],
        np.searchsorted(rows, range(301)),
        n_columns,
    )
    values, vectors = randomised_svd(
        spark.createDataFrame(pa.table(packed)), n_columns, 8
    )
    exact_svd = np.linalg.svd(matrix)
    assert values == pytest.approx(exact_svd.S, rel=1e-5)
    assert np.abs(exact_svd.Vh @ vectors[-8:]) == pytest.approx(np.eye(8), abs=1e-3)


def test_passages_are_passed_to_svd_as_single_binary_column(spark, monkeypatch):
    input_dtypes = []

    def svd_spy(df, *args):
        input_dtypes.extend(df.dtypes)
        return randomised_svd(df, *args)

    monkeypatch.setattr(decontamination, "randomised_svd", svd_spy)
    item = generate_text(random.Random(9), 20)
    assert leaks(spark, [(0, item), (1, "another note")], [(1, item)]) == [(0, 1)]
    assert input_dtypes == [("entries", "binary")]


def test_common_subsequences_match_recursive_definition():
    rng = np.random.default_rng(1)
    patterns = rng.integers(5, size=(50, 8))
    weights = rng.random((50, 8))
    regions = rng.integers(5, size=(50, 12))

    @cache
    def weighted_lcs(row, i, j):
        if i < 0 or j < 0:
            return 0
        match_score = weighted_lcs(row, i - 1, j - 1) + weights[row, i] * (
            patterns[row, i] == regions[row, j]
        )
        return max(
            match_score, weighted_lcs(row, i - 1, j), weighted_lcs(row, i, j - 1)
        )

    expected = [weighted_lcs(row, 7, 11) for row in range(50)]
    assert weighted_common_subsequences(patterns, weights, regions) == pytest.approx(
        expected
    )


def test_common_substrings_stop_at_mismatch_or_padding():
    patterns = np.array([[1, 2, 3, 4], [1, 2, 3, 4], [1, 0, 0, 0], [1, 2, 3, 4]])
    regions = np.array(
        [[9, 1, 2, 3, 4], [1, 9, 2, 3, 9], [1, 0, 0, 0, 0], [5, 6, 7, 8, 9]]
    )
    assert longest_common_substrings(patterns, regions).tolist() == [4, 2, 1, 0]


def test_detects_13_gram_overlap_at_any_item_offset(spark):
    rng = random.Random(4)
    items = [(n, generate_text(rng, rng.randint(15, 100))) for n in range(100)]
    rows = []
    for doc_id in range(400):
        item_words = items[doc_id % 100][1].split()
        start = rng.randint(0, len(item_words) - 13)
        quote = " ".join(item_words[start : start + 13])
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, rng.randrange(40))} {quote} {generate_text(rng, 30)}",
            )
        )
    matches = leaks(
        spark,
        rows + [(doc_id, generate_text(rng, 200)) for doc_id in range(500, 600)],
        items,
    )
    assert all(doc_id < 400 and doc_id % 100 == item_id for doc_id, item_id in matches)
    assert len(matches) >= 0.95 * len(rows)


def test_handles_copies_paraphrases_answers_and_edge_cases(spark):
    rng = random.Random(2)
    item = generate_text(rng, 30)
    question = generate_text(rng, 24)
    answer = generate_text(rng, 3)
    long_item = generate_text(rng, 400)
    chinese_item = "".join(map(chr, rng.sample(range(0x4E00, 0x5000), 20)))
    items = [
        (1, item),
        (1, item),
        (2, question, answer),
        (3, long_item),
        (4, "too short"),
        (5, None),
        (6, chinese_item),
    ]
    loose_paraphrase = " ".join(
        word if n % 8 < 4 and n else f"other{n}"
        for n, word in enumerate(question.split())
    )
    cases = [
        (item, [1]),
        (item.upper().replace(" ", " — ,\n"), [1]),
        (replace_words(rng, item, 8), [1]),
        (" ".join(reversed(item.split())), []),
        (f"{loose_paraphrase} {generate_text(rng, 10)} {answer}", [2]),
        (loose_paraphrase, []),
        (answer, []),
        (f"{long_item[900:1400]} too short {item}", [1, 3]),
        (f"{generate_text(rng, 100_000)} {item}", [1]),
        (f"中文{chinese_item}。", [6]),
    ]
    rows = [
        (n, f"{generate_text(rng, 41)} {text} {generate_text(rng, 9)}")
        for n, (text, _) in enumerate(cases)
    ]
    rows += [(20, None), (21, ""), (22, "?!"), (None, item), (None, item)]
    expected = [
        (n, item_id) for n, (_, item_ids) in enumerate(cases) for item_id in item_ids
    ]
    assert leaks(spark, rows, [*items, (None, item)]) == [
        *expected,
        (None, 1),
        (None, 1),
    ]


@pytest.mark.parametrize("n_long_items", [0, 1])
def test_short_items_require_exact_match(spark, caplog, n_long_items):
    rng = random.Random(5)
    question = "Who founded the Zorvan guild?"
    long_answer = generate_text(rng, 100)
    items = [
        (1, question, "Mira Tolk"),
        (2, "Tea or milk?", "tea"),
        (3, "Name a Zorvan port"),
    ]
    items += [
        (4, "Why?", long_answer),
        (5, "?!"),
        (None, question),
        *[(6, generate_text(rng, 20))] * n_long_items,
    ]
    cases = [
        (
            f"{generate_text(rng, 500)} {question.upper()} It was\nMira Tolk. {question}",
            [1],
        ),
        (f"Mira Tolk, of course. {question}", [1]),
        (f"{question} {generate_text(rng, 200)} Mira Tolk", []),
        ("Mira Tolk. Who founded the", []),
        ("Zorvan guild? Mira Tolk", []),
        ("Tea or milk?", []),
        ("Tea or milk? Tea.", [2]),
        ("Quiz\nName a Zorvan port.\nEnd", [3]),
        ("They name a Zorvan port after each king.", []),
        (f"Why? {long_answer}", [4]),
        (None, []),
    ]
    expected = [
        (n, item_id) for n, (_, item_ids) in enumerate(cases) for item_id in item_ids
    ]
    assert (
        leaks(spark, [(n, text) for n, (text, _) in enumerate(cases)], items)
        == expected
    )
    assert "for want of an id or of words: 2" in caplog.text


def test_recall_against_brute_force_with_more_items_than_dimensions(spark):
    rng = random.Random(3)
    items = [(n, generate_text(rng, rng.randint(12, 60))) for n in range(300)]
    paraphrases = [
        replace_words(rng, text, len(text.split()) * (n % 4) // 10)
        for n, text in items[:120]
    ]
    rows = [
        (n, f"{generate_text(rng, rng.randrange(40))} {text} {generate_text(rng, 20)}")
        for n, text in enumerate(paraphrases)
    ]
    rows += [(n, generate_text(rng, 80)) for n in range(500, 530)]
    brute_force_matches = leaks(
        spark, rows, items, LeakSearchConfig(min_cosine=-np.inf)
    )
    matches = leaks(spark, rows, items, LeakSearchConfig(rank=96, block_bytes=40_000))
    assert all(doc_id == item_id for doc_id, item_id in brute_force_matches)
    assert set(matches) <= set(brute_force_matches)
    assert len(matches) >= 0.97 * len(brute_force_matches) >= 0.95 * len(paraphrases)


@pytest.fixture
def fitted(monkeypatch):
    """Record the input row count of each SVD call that fits a latent space."""
    row_counts = []

    def svd_spy(df, *args):
        row_counts.append(df.count())
        return randomised_svd(df, *args)

    monkeypatch.setattr(decontamination, "randomised_svd", svd_spy)
    return row_counts


def make_single_passage_docs(item):
    return [(0, item), *((n, f"note number {n}") for n in range(1, 25_000))]


def test_fits_latent_space_on_all_passages(spark, fitted):
    item = generate_text(random.Random(6), 20)
    rows = make_single_passage_docs(item)
    assert leaks(spark, rows, [(1, item)]) == [(0, 1)]
    assert fitted == [len(rows) + 1]


def test_pipeline_stage_fits_on_all_input_documents(spark, fitted, tmp_path):
    item = generate_text(random.Random(7), 20)
    rows = make_single_passage_docs(item)
    make_df(spark, [(1, item)], ITEM_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    decontaminated_df = corpus_pipeline.decontaminate(
        spark, make_df(spark, rows), str(tmp_path)
    )
    assert to_sorted_tuples(decontaminated_df, "doc_id", "text") == rows[1:]
    assert fitted == [len(rows) + 1]


def test_handles_empty_inputs(spark):
    docs = make_df(spark, [(1, "some text"), (2, None)])
    benchmark = make_df(spark, [(1, "a b c d e f g")], ITEM_SCHEMA)
    assert drop_contaminated(make_df(spark, []), benchmark).collect() == []
    assert to_sorted_tuples(
        drop_contaminated(docs, make_df(spark, [], ITEM_SCHEMA))
    ) == to_sorted_tuples(docs)


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, sample_dir
):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalize_text, sample(sample_dir, "benchmark")))
    expected = sorted(
        (doc["doc_id"], any(map(normalize_text(doc).__contains__, items)))
        for doc in sample(sample_dir)
    )
    assert any(contaminated for _, contaminated in expected)
    assert (
        to_sorted_tuples(
            queries.benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
