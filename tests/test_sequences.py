"""Tests that sliced windows and salted joins match their plain equivalents and split hot keys."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from docktide.operators import sequences, skew
from docktide.operators.runs import RunDetector
from docktide.operators.sequences import (
    with_nearest_non_null,
    with_row_number,
    with_running_total,
    split_ties,
    assign_time_slices,
)
from tests.support import assert_same_rows, at, to_sorted_tuples

GAP = timedelta(seconds=10)


@pytest.fixture(scope="module")
def histories():
    """Generate (slice, at, state, value) rows per key, ranging from one slice per key to one slice per row."""
    rng, rows_by_key = random.Random(5), {}
    for key in range(24):
        new_slice_prob = [0, 0.1, 0.5, 1][key % 4]
        state_change_prob = [0, 0.1, 0.6][key % 3]
        slice_no, ts, state, rows_by_key[key] = 0, at("00:00"), "a", []
        for _ in range(rng.randint(1, 80)):
            slice_no += 3 * (rng.random() < new_slice_prob)
            ts += timedelta(seconds=rng.choice([1] * 12 + [10, 11]))
            state = (
                rng.choice(["a", "b", None])
                if rng.random() < state_change_prob
                else state
            )
            rows_by_key[key].append((slice_no, ts, state, rng.randint(0, 9)))
    return rows_by_key


@pytest.fixture(scope="module")
def sliced(spark, histories):
    rows = [(key, *row) for key, history in histories.items() for row in history]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(
        rows, "key int, slice bigint, at timestamp, state string, value bigint"
    ).cache()


def compute_reference_runs(key, history):
    runs = []
    for i, (_, ts, state, _) in enumerate(history):
        if i and state == history[i - 1][2] and ts - history[i - 1][1] <= GAP:
            runs[-1].append(i)
        else:
            runs.append([i])
    ts_by_index = {i: row[1] for i, row in enumerate(history)}
    for run in runs:
        boundary_timestamps = (
            ts_by_index.get(i) for i in (run[0], run[-1], run[0] - 1, run[-1] + 1)
        )
        yield key, *boundary_timestamps, history[run[0]][2], len(run), sum(
            history[i][3] for i in run
        )


@pytest.mark.parametrize("where", ["true", "state = 'b'"])
def test_runs_are_independent_of_slice_boundaries(sliced, histories, where):
    runs_df = RunDetector(["key"], 10_000_000, {"value": "sum(value)"}).find(
        sliced, where
    )
    assert to_sorted_tuples(
        runs_df,
        "key",
        "first_at",
        "last_at",
        "prev_at",
        "next_at",
        "state",
        "n_rows",
        "value",
        "run_no",
    ) == [
        (*run, run_no)
        for key, history in histories.items()
        for run_no, run in enumerate(
            (
                run
                for run in compute_reference_runs(key, history)
                if where == "true" or run[5] == "b"
            ),
            1,
        )
    ]


@pytest.mark.parametrize("states", ["state = 'b'", "state is null"])
def test_state_filter_skips_merging_other_states_without_changing_runs(
    spark, sliced, states
):
    detector = RunDetector(["key"], 10_000_000, {"value": "sum(value)"})
    interior_runs_df = detector.within_slices(sliced, states).filter(
        "prev_at is not null and next_at is not null"
    )
    assert to_sorted_tuples(interior_runs_df.selectExpr(states).distinct()) == [(True,)]
    for keys_df in (None, spark.range(3, 20).selectExpr("int(id) as key")):
        assert_same_rows(
            detector.find(sliced, among=keys_df, states=states),
            detector.find(sliced, states, keys_df),
        )


def test_runs_can_be_filtered_by_key(spark, sliced):
    detector = RunDetector(["key"], 10_000_000)
    keys_df = spark.range(0, 60, 5).selectExpr("int(id) as key")
    assert_same_rows(
        detector.find(sliced, among=keys_df),
        detector.find(sliced).filter("key % 5 = 0"),
    )


def test_nearest_non_null_skips_all_null_slices(sliced, histories):
    def first_non_null_state(rows):
        return next((state for _, _, state, _ in rows if state is not None), None)

    result_df = with_nearest_non_null(
        sliced, "key", "at", before={"earlier": "state"}, after={"later": "state"}
    )
    assert to_sorted_tuples(result_df, "key", "at", "earlier", "later") == [
        (
            key,
            row[1],
            first_non_null_state(reversed(history[:i])),
            first_non_null_state(history[i + 1 :]),
        )
        for key, history in histories.items()
        for i, row in enumerate(history)
    ]


def test_row_numbers_and_running_totals_continue_across_slices(sliced, histories):
    result_df = with_row_number(
        with_running_total(sliced, "key", "at", "value", "total"),
        ["key"],
        ["at"],
        "number",
    )
    assert to_sorted_tuples(result_df, "key", "at", "number", "total") == [
        (key, row[1], row_number, total)
        for key, history in histories.items()
        for row_number, (row, total) in enumerate(
            zip(history, accumulate(row[3] for row in history)), 1
        )
    ]


def test_dense_day_is_split_into_about_sqrt_n_slices(spark):
    df = spark.range(120_000).selectExpr(
        "if(id % 3 = 0, 'hub', string(id % 1000)) as key",
        "timestamp_micros(1789000000000000 + id * 500) as time",
    )
    slice_sizes_df = (
        assign_time_slices(df, "key", "time").groupBy("key", "slice").count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] <= 210
    assert slice_sizes_df.filter("key = 'hub'").count() <= 210
    assert slice_sizes_df.filter("key <> 'hub'").count() == 1000


@pytest.mark.parametrize(
    ("limit", "largest"), [(1_000_000, 256), (500, 256), (100, 64)]
)
def test_burst_is_split_by_row_count_within_max_slice_size(
    spark, monkeypatch, limit, largest
):
    monkeypatch.setattr(sequences, "MAX_SLICE_ROWS", limit)
    # One row at midnight, and all others a microsecond apart at noon.
    df = spark.range(20_000).selectExpr(
        "'hub' as key", "timestamp_micros(if(id = 0, 0, 43200000000 + id)) as time"
    )
    slice_ids = [
        slice_id
        for _, slice_id in to_sorted_tuples(
            assign_time_slices(df, "key", "time"), "time", "slice"
        )
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) == largest


def test_timestamp_ties_are_split_by_id(spark):
    df = spark.range(-5_000, 5_000).selectExpr(
        "'hub' as key", "timestamp_seconds(0) as time", "id << 50 as id"
    )
    split_df = split_ties(assign_time_slices(df, "key", "time"), "key", "time", "id")
    part_ids = [part for _, part in to_sorted_tuples(split_df, "id", "part")]
    assert part_ids == sorted(part_ids)
    assert max(Counter(part_ids).values()) <= 200


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("heavy_groups", [1, 100])
def test_lookup_join_above_broadcast_limit_matches_plain_join(
    spark, monkeypatch, how, heavy_groups
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 3)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 50)
    monkeypatch.setattr(skew, "HEAVY_GROUPS", heavy_groups)
    df = spark.range(3_000).selectExpr(
        "id", "case when id % 3 = 0 then 0 when id % 7 > 0 then id % 20 end as key"
    )
    lookup_df = spark.range(30).selectExpr("id % 15 as key", "id as payload")
    assert_same_rows(
        skew.lookup_join(df, lookup_df, ["key"], "id", how),
        df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(("filter_rows", "most"), [(500_000, 3_000), (1, 40_000)])
def test_membership_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, filter_rows, most
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", filter_rows)
    df = spark.range(40_000).selectExpr("id", "string(id % 7) as name")
    keys_df = df.filter("id % 20 = 0").selectExpr("int(id) as id", "name")
    filtered_df = skew.prefilter_by_membership(
        df, keys_df.union(keys_df), ["id", "name"], 2_000
    )
    assert_same_rows(filtered_df.filter("id % 20 = 0"), df.filter("id % 20 = 0"))
    assert filtered_df.count() <= most
