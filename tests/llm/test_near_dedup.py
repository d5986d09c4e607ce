"""Tests for min-max hashing, and for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from docktide.llm import near_dedup, queries
from docktide.llm.components import find_connected_components
from docktide.llm.minmax_hashing import (
    ROWS_PER_BAND,
    required_band_count,
    compute_minmax_signatures,
    compute_shingle_sets,
)
from docktide.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from docktide.llm.statements import NEAR_DUPLICATES_SQL
from tests.llm.corpus import (
    make_df,
    generate_text,
    replace_words,
    run_reference_sql,
    words,
)
from tests.support import assert_same_rows, to_sorted_tuples


def shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_near_dedup(rows, width, threshold_pct):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets, 2):
        if (
            None not in (a, b)
            and left
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return [
        (doc_id, len(shingle_set), labels[doc_id], doc_id == labels[doc_id])
        for doc_id, shingle_set in shingle_sets
    ]


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    rng = random.Random(0)
    word_lists = [words(rng, 8)[::2] for _ in range(4000)]
    texts = [
        " ".join(subset) for tokens in word_lists for subset in (tokens[:3], tokens[1:])
    ]
    signatures = compute_minmax_signatures(
        *compute_shingle_sets(pa.array(texts), 1), n_permutations=32
    )
    matches = signatures[0::2] == signatures[1::2]
    minmax_estimates = np.hstack([matches[:, :16], matches[:, 32:48]]).mean(axis=1)
    minhash_estimates = matches[:, :32].mean(axis=1)
    assert minmax_estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert minmax_estimates.var() < 0.8 * minhash_estimates.var()


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85])
def test_band_count_bounds_false_negative_rate(threshold):
    assert (1 - threshold**ROWS_PER_BAND) ** required_band_count(
        threshold, 1e-6
    ) <= 1e-6


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(1, 50)),
        (0, 0),
        (None, 7),
    ]
    labels_df = find_connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert to_sorted_tuples(labels_df) == [(node, 1) for node in range(2, 51)] + [
        (node, 100) for node in range(101, 400)
    ]


def test_large_buckets_chains_and_edge_cases_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "FIRST_LEADERS", 2)
    monkeypatch.setattr(near_dedup, "SHINGLE_COUNTERS", 1024)
    rng = random.Random(2)
    base = generate_text(rng, 120)
    boilerplate = generate_text(rng, 100)
    long_text = generate_text(rng, 30_000)
    chain_words = words(rng, 260)
    # Variants sampled from a few shared edits form a sparse graph, so a bucket's first member misses most edges.
    edits = [(position, generate_text(rng, 1)) for position in range(5, 115, 9)]
    edit_sets = (dict(rng.sample(edits, 3)) for _ in range(60))
    texts = [
        " ".join(
            edit_set.get(position, word) for position, word in enumerate(base.split())
        )
        for edit_set in edit_sets
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(6, 25))}" for _ in range(60)
    ]
    texts += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 160, 7)
    ] + [base] * 30
    texts += [
        long_text,
        replace_words(rng, long_text, 50),
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "one",
        "É",
        "é",
        "a\xa0b",
    ]
    rng.shuffle(texts)
    # A Jaccard similarity of 17/20 is exactly at the threshold, and 16/19 is just below it.
    at_threshold = words(rng, 22)
    below_threshold = words(rng, 21)
    rows = [
        *enumerate(texts),
        *enumerate(
            map(
                " ".join,
                (
                    at_threshold,
                    at_threshold[:19],
                    below_threshold,
                    below_threshold[:18],
                ),
            ),
            900,
        ),
    ]
    rows += [
        (None, base),
        (950, "same row"),
        (950, "same row"),
        (951, "one"),
        (951, "same row"),
    ]

    actual = to_sorted_tuples(
        find_near_duplicate_groups(
            make_df(spark, rows), shingle_words=3, threshold=0.85
        )
    )
    assert sorted(actual, key=repr) == sorted(
        brute_force_near_dedup(rows, 3, 85), key=repr
    )
    assert [row[2] for row in actual if row[0] in (901, 903)] == [900, 903]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(3)
    text = generate_text(rng, 200)
    docs_df = make_df(
        spark,
        [
            (2, text),
            (2, text),
            (3, replace_words(rng, text, 2)),
            (4, None),
            (5, None),
            (None, text),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_sorted_tuples(deduped_df, "doc_id", "kept") == [
        (2, "extra"),
        (4, "extra"),
        (5, "extra"),
        (None, "extra"),
    ]


def test_handles_empty_input(spark):
    assert to_sorted_tuples(find_near_duplicate_groups(make_df(spark, []))) == []


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir),
        run_reference_sql(NEAR_DUPLICATES_SQL, sample_dir),
    )
