"""Tests for patience diff and line-level deduplication of aligned blocks."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docktide.llm import queries
from docktide.llm.line_dedup import drop_aligned_blocks, remove_aligned_blocks
from docktide.llm.patience_diff import find_common_blocks, find_copied_blocks
from tests.llm.corpus import make_df, generate_text, sample
from tests.support import to_sorted_tuples


def test_unique_items_anchor_the_alignment():
    assert find_common_blocks("abcde", "xabydez") == [(0, 1, 2), (3, 4, 2)]
    assert find_common_blocks("abcde", "deabc") == [(0, 2, 3)]
    assert find_common_blocks("1..u..2", "3..u..4") == [(1, 1, 5)]
    assert find_common_blocks("1..2", "3..4") == []


@settings(deadline=None)
@given(st.text("abcdefgh", max_size=20), st.text("abcdefgh", max_size=20))
def test_common_blocks_match_and_are_ordered(earlier, later):
    prev_ends = (0, 0)
    for i, j, length in find_common_blocks(earlier, later):
        assert earlier[i : i + length] == later[j : j + length]
        assert i >= prev_ends[0] and j >= prev_ends[1]
        prev_ends = (i + length, j + length)
    assert find_common_blocks(earlier, earlier) == (
        [(0, 0, len(earlier))] if earlier else []
    )


def test_moved_and_repeated_blocks_are_listed_after_aligned_blocks():
    assert find_copied_blocks("abcde", "deabc") == [(0, 2, 3), (3, 0, 2)]
    assert find_copied_blocks("1ab2", "3ab4ab5") == [(1, 1, 2), (1, 4, 2)]
    assert find_copied_blocks("1ab2ab3", "4ab5") == [(1, 1, 2)]


@settings(deadline=None)
@given(st.text("abcdefgh", max_size=20), st.text("abcdefgh", max_size=20))
def test_copied_blocks_cover_exactly_the_shared_items(earlier, later):
    covered = set()
    for i, j, length in find_copied_blocks(earlier, later):
        assert earlier[i : i + length] == later[j : j + length]
        covered.update(range(j, j + length))
    assert covered == {j for j, item in enumerate(later) if item in earlier}


def test_removes_expected_duplicate_blocks(spark):
    rng = random.Random(0)
    a, b, c, d, e = (generate_text(rng, 12) for _ in range(5))
    cases = [
        (1, [a, "", "ok", b, c, "x" * 49, "-", "y" * 50], []),
        (2, ["new", f"  {a}\r", "", "ok", "end"], [1, 2, 3]),
        # Duplicate lines are removed even if they are reordered or short.
        (3, [c, a, b], [0, 1, 2]),
        (4, ["ok", d, d], [0]),
        (5, ["x" * 49, "+", "y" * 50], [0, 2]),
        (6, [e], []),
        (6, [e], []),
        (7, [e], [0]),
        (7, ["other", a], [1]),
        (8, [""], []),
        (10, ["first", d, "second", a, "third", a, "last"], [1, 3, 5]),
        (None, [a], []),
    ]
    rows = [*((doc_id, "\n".join(lines)) for doc_id, lines, _ in cases), (9, None)]
    expected = [
        (
            doc_id,
            "\n".join(
                line for index, line in enumerate(lines) if index not in removed_lines
            ),
            removed_lines,
        )
        for doc_id, lines, removed_lines in cases
    ]
    actual = to_sorted_tuples(
        remove_aligned_blocks(make_df(spark, rows)).select(
            "doc.doc_id", "text", "removed_lines"
        )
    )
    assert sorted(actual, key=repr) == sorted([*expected, (9, None, [])], key=repr)


def test_removes_rare_and_frequent_short_lines_unless_min_block_chars_is_set(spark):
    notices = [
        "Released under the MIT License.",
        "All rights reserved.",
        "Menu",
        "x" * 49,
        "y" * 50,
    ]
    rows = [(0, "\n-\n".join(notices) + "\n-\n")]
    rows += [
        (n, f"own {n}\n\n{line}")
        for n, line in enumerate([*notices, *["Menu"] * 150], 1)
    ]
    docs_df = make_df(spark, rows)
    # The blank line is also removed once it precedes the same notice in an earlier document.
    deduped_rows = [
        (n, f"own {n}\n" if n <= len(notices) else f"own {n}") for n, _ in rows[1:]
    ]
    assert to_sorted_tuples(drop_aligned_blocks(docs_df), "doc_id", "text") == [
        rows[0],
        *deduped_rows,
    ]
    removed_df = remove_aligned_blocks(docs_df, min_block_chars=50).selectExpr(
        "doc.doc_id", "explode(removed_lines)"
    )
    assert to_sorted_tuples(removed_df) == [(5, 2)]


def test_removes_frequent_passages_and_long_duplicates(spark):
    rng = random.Random(1)
    passage, long_text = (
        "\n".join(generate_text(rng, 4) for _ in range(n_lines))
        for n_lines in (5, 9000)
    )
    unique_lines = [generate_text(rng, 5) for _ in range(300)]
    rows = [(doc_id, f"{line}\n{passage}") for doc_id, line in enumerate(unique_lines)]
    docs_df = make_df(
        spark,
        [
            *rows,
            (400, long_text),
            (401, long_text),
            (402, "\n" * 30 + long_text + "\nend"),
            (403, None),
            (404, ""),
        ],
    )
    deduped_df = drop_aligned_blocks(docs_df)
    assert deduped_df.columns == docs_df.columns
    other_rows = [(400, long_text), (402, "\n" * 30 + "end"), (403, None), (404, "")]
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == [
        rows[0],
        *list(enumerate(unique_lines))[1:],
        *other_rows,
    ]


def test_removes_block_whose_lines_first_appear_in_different_documents(spark):
    first, second = "x" * 48, "y" * 20
    rows = [
        (1, first),
        (2, second),
        (3, f"{first}\n{second}"),
        (4, f"own\n{first}\n{second}"),
    ]
    result_df = remove_aligned_blocks(make_df(spark, rows), min_block_chars=50).select(
        "doc.doc_id", "text"
    )
    assert to_sorted_tuples(result_df) == [*rows[:3], (4, "own")]


@pytest.mark.parametrize("least", [1, 20, 50])
def test_highly_repetitive_texts_match_brute_force(spark, least):
    rng = random.Random(2)
    line_pool = ["", "", *(letter * rng.randint(1, 30) for letter in "abcdefg")]
    texts = [
        tuple(rng.choices(line_pool, k=300 if n % 100 == 50 else rng.randint(1, 14)))
        for n in range(200)
    ]
    seen_blocks, expected = set(), {}
    for doc_id, lines in enumerate(texts):
        spans = [
            (i, j)
            for i, j in combinations(range(len(lines) + 1), 2)
            if len("".join(lines[i:j])) >= least
        ]
        expected[doc_id] = sorted(
            {
                index
                for i, j in spans
                if lines[i:j] in seen_blocks
                for index in range(i, j)
            }
        )
        seen_blocks.update(lines[i:j] for i, j in spans)
    docs_df = make_df(spark, list(enumerate(map("\n".join, texts))))
    result_df = remove_aligned_blocks(docs_df, least, section_lines=100).select(
        "doc.doc_id", "removed_lines"
    )
    assert dict(result_df.collect()) == expected


def test_handles_empty_input(spark):
    assert remove_aligned_blocks(make_df(spark, [])).collect() == []


def test_keeps_each_sample_line_only_in_its_first_document(spark, sample_dir):
    def build_line_index(rows):
        doc_ids_by_line = defaultdict(set)
        for doc_id, text in rows:
            for line in (line.strip(" \t\r\v\f") for line in text.split("\n")):
                if line:
                    doc_ids_by_line[line].add(doc_id)
        return doc_ids_by_line

    before = build_line_index(
        (doc["doc_id"], doc["text"]) for doc in sample(sample_dir)
    )
    after = build_line_index(
        to_sorted_tuples(
            queries.deduplicated_lines(spark, sample_dir), "doc_id", "text"
        )
    )
    assert after == {line: {min(doc_ids)} for line, doc_ids in before.items()}


def test_sample_matches_sequential_dedup_in_id_order(spark, sample_dir):
    docs_by_line, expected = defaultdict(list), []
    for doc in sorted(sample(sample_dir), key=lambda doc: doc["doc_id"]):
        raw_lines = doc["text"].split("\n")
        lines, removed_lines = (
            tuple(line.strip(" \t\r\v\f") for line in raw_lines),
            set(),
        )
        for earlier in {
            candidate for line in lines if line for candidate in docs_by_line[line]
        }:
            for _, start, length in find_copied_blocks(earlier, lines):
                if any(lines[start : start + length]):
                    removed_lines.update(range(start, start + length))
        for line in lines:
            docs_by_line[line].append(lines)
        expected.append(
            (
                doc["doc_id"],
                len(removed_lines),
                "\n".join(
                    line for n, line in enumerate(raw_lines) if n not in removed_lines
                ),
            )
        )
    assert (
        to_sorted_tuples(
            queries.deduplicated_lines(spark, sample_dir),
            "doc_id",
            "n_lines_removed",
            "text",
        )
        == expected
    )
