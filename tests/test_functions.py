"""Tests for rounding, timestamp functions and the spatial grid join, using plain Python as the reference."""

import random
from datetime import UTC, date, datetime
from fractions import Fraction
from math import floor

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.functions.rounding import rounded_ratio
from docktide.operators.proximity import prefix_target_columns, find_pairs_within_radius
from tests.support import great_circle_distance_m, to_sorted_tuples

RATIOS = st.tuples(
    st.integers(-(2**40), 2**40) | st.integers(-500, 500), st.integers(0, 400)
)


def reference_rounded_ratio(
    numerator: int, denominator: int, decimals: int
) -> float | None:
    if not denominator:
        return None
    scaled = floor(
        Fraction(abs(numerator) * 10**decimals, denominator) + Fraction(1, 2)
    )
    return (scaled if numerator >= 0 else -scaled) / 10**decimals


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(RATIOS, min_size=40, max_size=200), st.integers(0, 3))
@example([(201, 200), (-201, 200), (-1, 1000), (2**62, 2**32), (1, 0)], 2)
def test_ratios_are_rounded_half_away_from_zero(spark, ratios, decimals):
    df = spark.createDataFrame(ratios, "top bigint, bottom bigint")
    rows = df.withColumn("value", rounded_ratio("top", "bottom", decimals)).collect()
    assert [row.value for row in rows] == [
        reference_rounded_ratio(row.top, row.bottom, decimals) for row in rows
    ]


def test_time_buckets_use_utc_including_before_epoch(spark):
    times = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2026, 9, 9, 20, 30, tzinfo=UTC),
    ]
    df = spark.createDataFrame([(time,) for time in times], "time timestamp")
    buckets_df = df.select(
        clock.floor_time("time", clock.HOUR),
        clock.utc_date("time"),
        clock.utc_hour("time"),
    )
    assert to_sorted_tuples(buckets_df) == [
        (datetime(1969, 12, 31, 23, tzinfo=UTC), date(1969, 12, 31), 23),
        (datetime(2026, 9, 9, 20, tzinfo=UTC), date(2026, 9, 9), 20),
    ]


def test_local_hour_handles_dst_and_defaults_to_utc(spark):
    summer = datetime(2026, 10, 25, 0, 30, tzinfo=UTC)
    winter = datetime(2026, 10, 25, 1, 30, tzinfo=UTC)
    cases = [
        (summer, "Europe/Berlin", 2),
        (winter, "Europe/Berlin", 2),
        (summer, "Asia/Kolkata", 6),
    ]
    cases += [(winter, None, 1), (winter, "Nowhere/Land", 1), (winter, "", 1)]
    df = spark.createDataFrame(cases, "time timestamp, zone string, expected int")
    assert df.filter(
        ~clock.local_hour("time", clock.timezone_or_utc("zone")).eqNullSafe(
            F.col("expected")
        )
    ).isEmpty()


def test_radius_search_finds_all_pairs_near_pole_and_antimeridian(spark):
    rng = random.Random(3)
    positions = [
        (48.85 + rng.uniform(-0.01, 0.01), 2.35 + rng.uniform(-0.02, 0.02))
        for _ in range(120)
    ]
    positions += [
        (90 - rng.uniform(0, 0.01), rng.uniform(-180, 180)) for _ in range(60)
    ]
    positions += [
        (rng.uniform(-0.01, 0.01), rng.choice([-1, 1]) * (180 - rng.uniform(0, 0.01)))
        for _ in range(60)
    ]
    df = spark.createDataFrame(
        [(n, *position) for n, position in enumerate(positions)],
        "id int, lat double, lon double",
    )
    assert to_sorted_tuples(
        find_pairs_within_radius(df, prefix_target_columns(df), 500), "id", "to_id"
    ) == [
        (n, m)
        for n, source in enumerate(positions)
        for m, target in enumerate(positions)
        if great_circle_distance_m(source, target) <= 500
    ]
