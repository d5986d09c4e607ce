"""Tests for PPM code lengths against a reference implementation, and for accuracy on held-out documents."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from docktide.llm import queries
from docktide.llm.language_id import (
    ALPHABET_SIZE,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import make_df, sample
from tests.support import records, to_sorted_tuples

TRAINING_ROWS = [
    (1, "abracadabra", "aa"),
    (2, "a cadaver", "aa"),
    (3, "mississippi é", "bb"),
    (4, "mississippi é", "cc"),
]


def compute_reference_bits(training_texts, text, order):
    counts_by_context = defaultdict(Counter)
    for training_text in training_texts:
        for end in range(len(training_text)):
            for start in range(max(end - order, 0), end + 1):
                counts_by_context[training_text[start:end]][training_text[end]] += 1
    bits = 0
    for end, byte in enumerate(text):
        excluded = set()
        for start in range(max(end - order, 0), end + 1):
            counts = counts_by_context[text[start:end]]
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total) if counts else 0
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(ALPHABET_SIZE - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (5, None, "dd"),
        (6, "", "ee"),
        (7, "unlabelled", None),
        TRAINING_ROWS[0],
    ]
    return train_language_model(make_df(spark, TRAINING_ROWS + ignored_rows), order=3)


def test_code_lengths_match_reference_implementation(spark, model):
    texts = ["a", "abra", "cadabra!", "missing é", "😀z", "ssi" * 100_000]
    expected = []
    for doc_id, text in enumerate(texts):
        corpora = {
            lang: [row[1].encode() for row in TRAINING_ROWS if row[2] == lang]
            for lang in ("aa", "bb")
        }
        bits, lang = min(
            (compute_reference_bits(corpus, text.encode(), 3), lang)
            for lang, corpus in corpora.items()
        )
        expected.append((doc_id, lang, pytest.approx(bits)))
    predictions_df = identify_languages(make_df(spark, enumerate(texts)), model)
    assert (
        to_sorted_tuples(predictions_df, "doc_id", "lang_pred", "code_bits") == expected
    )


def test_context_probabilities_sum_to_one(model):
    ngrams = int.from_bytes(b"\1bra\0") + np.arange(256)
    probabilities = np.exp2(-model.trees["aa"].code_lengths(ngrams))
    # The end-of-text symbol has the same probability as an unseen byte.
    assert probabilities.sum() + probabilities[0] == pytest.approx(1)


def test_handles_edge_case_rows_and_ties(spark, model):
    assert list(model.trees) == ["aa", "bb", "cc"]
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, "mississippi"),
        (4, "mississippi"),
        (None, "abracadabra"),
    ]
    assert to_sorted_tuples(
        identify_languages(make_df(spark, rows), model), "doc_id", "lang_pred", "score"
    ) == [
        *((doc_id, "und", 0) for doc_id in (1, 2, 3)),
        *[(4, "bb", pytest.approx(0.5))] * 2,
        (None, "aa", pytest.approx(1)),
    ]


def test_handles_empty_input(spark, model):
    assert identify_languages(make_df(spark, []), model).collect() == []
    empty_model = train_language_model(make_df(spark, []))
    assert to_sorted_tuples(
        identify_languages(make_df(spark, [(1, "abra")]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_training_respects_byte_limit_and_handles_many_duplicates(spark):
    rows = [(n, chr(33 + n) * 10, "aa") for n in range(90)] + [
        (0, "copy" * 50, "bb")
    ] * 500
    capped_model = train_language_model(
        make_df(spark, rows), order=0, bytes_per_language=100
    )
    assert 1 <= len(capped_model.trees["aa"].grams) <= 10
    assert len(capped_model.trees["bb"].grams) == 4


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample(sample_dir)}
    predictions = records(queries.document_languages(spark, sample_dir))
    assert {row["doc_id"]: row["held_out"] for row in predictions} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in labels
    }
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.97
    )
