"""Tests for suffix arrays and substring deduplication against brute-force implementations."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docktide.llm import queries
from docktide.llm.substring_dedup import remove_repeated_substrings
from docktide.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tests.llm.corpus import make_df, generate_text, sample
from tests.support import records, to_sorted_tuples


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 97, 98, 255]), min_size=1, max_size=60).map(bytes),
    st.integers(1, 70),
)
def test_suffix_array_is_sorted_and_lcp_array_is_correct(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [
        text[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == [0, *expected_lcp]


def brute_force_substring_dedup(rows, min_length):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, body in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(body) - min_length + 1):
            first_doc_ids.setdefault(body[start : start + min_length], doc_id)
    for doc_id, body in encoded_rows:
        mask = bytearray(b"." * len(body))
        for start in range(len(body) - min_length + 1 if doc_id is not None else 0):
            if first_doc_ids[body[start : start + min_length]] < doc_id:
                mask[start : start + min_length] = b"x" * min_length
        deduped = b"".join(
            body[match.start() : match.end()] for match in re.finditer(rb"\.+", mask)
        )
        yield doc_id, len(body), [
            match.span() for match in re.finditer(b"x+", mask)
        ], deduped


def removed(spark, rows, **kwargs):
    results = records(remove_repeated_substrings(make_df(spark, rows), **kwargs))
    return [
        (
            r["doc_id"],
            r["n_bytes"],
            [(s["start"], s["end"]) for s in r["removed"]],
            r["kept"],
        )
        for r in results
    ]


def test_removes_50_byte_duplicate_but_keeps_49_byte_duplicate(spark):
    text = generate_text(random.Random(0), 40)
    rows = [
        (5, text),
        (6, f"<{text[:49]}>"),
        (7, f"<{text[60:110]}>"),
        (8, text[:25]),
        (9, text[25:50]),
    ]
    assert sorted(
        (doc_id, spans) for doc_id, _, spans, _ in removed(spark, rows) if spans
    ) == [(7, [(1, 51)])]


@pytest.mark.parametrize(("length", "crowd"), [(50, 512), (50, 3), (7, 2)])
def test_edge_cases_and_frequent_passages_match_brute_force(spark, length, crowd):
    rng = random.Random(1)
    passage = generate_text(rng, 30)
    long_text = generate_text(rng, 15_000)
    texts = [
        f"{generate_text(rng, rng.randrange(9))} {passage[rng.randrange(40) :]} {generate_text(rng, 4)}"
        for _ in range(150)
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=300)) for _ in range(40)]
    texts += [
        None,
        "",
        long_text,
        long_text[500:],
        "a" * 40_000,
        "a" * 70_000,
        "é" * 90,
        "😀" * 13,
        "😀" * 30,
    ]
    texts += [
        "\0" * 60,
        "\0" * 51,
        "xyz" * 300,
        "zxy" * 200,
        passage[:70] * 9,
        passage[:70] * 5,
    ]
    rng.shuffle(texts)
    dup_text = generate_text(rng, 30)
    rows = [
        *enumerate(texts, -20),
        (None, passage),
        (-99, dup_text),
        (-99, dup_text),
        (-99, dup_text[9:]),
        (999, dup_text),
    ]
    actual = removed(spark, rows, min_length=length, crowd=crowd, block_bytes=60_000)
    assert sorted(actual, key=repr) == sorted(
        brute_force_substring_dedup(rows, length), key=repr
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (None, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert sorted(removed(spark, rows), key=repr) == [
        (doc_id, 0, [], b"") for doc_id, _ in rows
    ]


def test_sample_matches_brute_force_and_shuffles_text_once(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample(sample_dir)]
    result_df = queries.repeated_substrings(spark, sample_dir)
    assert to_sorted_tuples(result_df) == sorted(
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in brute_force_substring_dedup(rows, 50)
    )
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert final_plan.count("ReusedExchange") == 2
    assert "ENSURE_REQUIREMENTS" not in final_plan
