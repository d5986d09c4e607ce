"""Tests that sketch-based estimates are within tolerance of the exact results."""

import math
from collections import defaultdict
from datetime import date, timedelta

import pytest
from docktide.plans.analysis import approx_affected_stations, approx_episode_quantiles
from docktide.plans.monitoring import approx_reporting_delay
from tests.support import records, run_statement, to_sorted_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_count(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2) if exact else 0


def assert_quantiles(estimates, values_by_key, probabilities):
    assert len(estimates) == len(values_by_key)
    for *key, count, low, middle, high in estimates:
        values = sorted(values_by_key[tuple(key)])
        assert count == len(values)
        for prob, estimate in zip(probabilities, (low, middle, high)):
            min_rank = max(1, math.floor((prob - 0.01) * count))
            max_rank = math.ceil((prob + 0.01) * count)
            assert estimate in values[min_rank - 1 : max_rank]


def test_approx_affected_stations_over_trailing_24_hours(spark, folder):
    hourly_rows = records(run_statement("station_hour", folder))
    expected = []
    for window_end in sorted({row["hour_ts"] for row in hourly_rows}):
        window_rows = [
            row
            for row in hourly_rows
            if timedelta(0) <= window_end - row["hour_ts"] < timedelta(days=1)
        ]
        station_sets = (
            {row["station_id"] for row in window_rows if row[column]}
            for column in ("n_readings", "n_empty", "n_full")
        )
        expected.append(
            (
                window_end,
                sum(row["n_readings"] for row in window_rows),
                *(approx_count(len(ids)) for ids in station_sets),
            )
        )
    assert to_sorted_tuples(approx_affected_stations(spark, folder)) == expected


def test_approx_episode_duration_quantiles(spark, folder):
    durations = defaultdict(list)
    for episode in records(run_statement("episodes", folder)):
        durations[episode["start_ts"].date(), episode["stockout_type"]].append(
            episode["duration_min"]
        )
    assert_quantiles(
        to_sorted_tuples(approx_episode_quantiles(spark, folder)),
        durations,
        (0.25, 0.5, 0.9),
    )


def test_approx_reporting_delay_quantiles(spark, folder):
    delays = {
        (network,): values
        for network, values in to_sorted_tuples(
            run_statement("reporting_delays", folder)
        )
    }
    assert_quantiles(
        to_sorted_tuples(approx_reporting_delay(spark, folder)),
        delays,
        (0.5, 0.9, 0.99),
    )
