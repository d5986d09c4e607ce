"""Tests for marts and reports on the golden dataset, with hand-calculated expected values."""

from datetime import timedelta

import pytest

from docktide.functions.clock import is_at_or_after
from docktide.operators import collection, episodes, publishing, reports
from docktide.plans.models import Models
from tests.support import assert_same_rows, at, to_sorted_tuples

MIDNIGHT = at("00:00")


@pytest.fixture(scope="module")
def models(spark, golden_dir):
    return Models.at(spark, golden_dir)


def test_stations_need_a_bike_and_a_dock_to_be_active(models):
    assert to_sorted_tuples(
        models.dim, "station_name", "n_readings", "max_bikes", "max_docks", "is_active"
    ) == [
        ("Alpha", 8, 10, 10, True),
        ("Beta", 5, 4, 8, True),
        ("Delta", 0, 0, 0, False),
        ("Epsilon", 1, 12, 0, False),
        ("Gamma", 1, 0, 20, False),
    ]
    assert to_sorted_tuples(models.active) == [("A",), ("B",)]


def test_hourly_rates_are_percentages_of_readings(models):
    assert to_sorted_tuples(models.hours) == [
        ("A", at("08:00"), 6, 4, 1.33, 8.67, 4, 0, 4, 66.67, 0.0, 66.67),
        ("A", at("09:00"), 2, 2, 5.0, 5.0, 1, 1, 2, 50.0, 50.0, 100.0),
        ("B", at("08:00"), 2, 1, 0.0, 8.0, 2, 0, 2, 100.0, 0.0, 100.0),
    ]


def test_episodes_end_on_recovery_or_gap(models):
    assert to_sorted_tuples(models.episodes) == [
        ("A", 1, "empty", at("08:05"), at("08:32"), 3, 27.0),
        ("A", 2, "empty", at("08:55"), at("09:00"), 1, 5.0),
        ("A", 3, "full", at("09:11"), at("09:21"), 2, 10.0),
        ("B", 1, "empty", at("08:00"), at("08:15"), 2, 15.0),
    ]


def test_episode_max_gap_and_end_padding_are_configurable(models):
    episodes_df = episodes.episodes(
        models.readings, models.active, timedelta(minutes=16), timedelta(minutes=1)
    )
    assert to_sorted_tuples(
        episodes_df.filter("station_id = 'A'"), "start_ts", "end_ts"
    ) == [
        (at("08:05"), at("08:32")),
        (at("08:55"), at("09:17")),
    ]


def test_coverage_counts_intervals_not_snapshots(models):
    assert to_sorted_tuples(
        collection.collection_coverage(models.readings, MIDNIGHT)
    ) == [(10, at("08:00"), at("09:16"), 15)]


def test_oversampling_counts_null_report_time_as_distinct_state(models):
    assert to_sorted_tuples(
        publishing.compute_oversampling(models.readings, MIDNIGHT)
    ) == [(13, 10, 1.3)]


def test_priority_list_requires_min_hours(models):
    summary_df = reports.summarize_stations(
        models.hours, models.dim, MIDNIGHT, min_hours=1
    )
    assert to_sorted_tuples(reports.top_stockout_stations(summary_df)) == [
        (1, "Beta", 1, 100.0, 100.0, 0.0),
        (2, "Alpha", 2, 83.3, 58.3, 25.0),
    ]
    assert (
        to_sorted_tuples(reports.summarize_stations(models.hours, models.dim, MIDNIGHT))
        == []
    )


def test_duration_summary_excludes_episodes_starting_before_period(models):
    assert to_sorted_tuples(
        reports.summarize_episode_durations(models.episodes, MIDNIGHT)
    ) == [
        ("empty", 3, 15.7, 15.0, 27.0),
        ("full", 1, 10.0, 10.0, 10.0),
    ]
    assert to_sorted_tuples(
        reports.summarize_episode_durations(models.episodes, at("08:06"))
    )[0] == ("empty", 1, 5.0, 5.0, 5.0)


@pytest.mark.parametrize("clock", ["08:05", "08:25", "08:30", "09:11"])
def test_time_bounded_facts_match_filtered_full_history(models, clock):
    since = at(clock)
    assert_same_rows(
        models.hours_since(since), models.hours.filter(is_at_or_after("hour_ts", since))
    )
    expected_df = models.episodes.filter(is_at_or_after("start_ts", since))
    assert_same_rows(models.episodes_since(since), expected_df.drop("episode_no"))


def test_median_duration_rounds_half_up(spark):
    rows = [("empty", MIDNIGHT, minutes) for minutes in (5.1, 5.2)]
    episodes_df = spark.createDataFrame(
        rows, "stockout_type string, start_ts timestamp, duration_min double"
    )
    assert to_sorted_tuples(
        reports.summarize_episode_durations(episodes_df, MIDNIGHT), "median_min"
    ) == [(5.2,)]


def test_hourly_profile_weights_station_hours_equally(models):
    assert to_sorted_tuples(reports.compute_hourly_profile(models.hours, MIDNIGHT)) == [
        (8, 1, 83.34, 0.0),
        (9, 1, 50.0, 50.0),
    ]
    assert to_sorted_tuples(
        reports.compute_hourly_profile(models.hours, MIDNIGHT, "Europe/Berlin"),
        "hour_of_day",
    ) == [(10,), (11,)]


def test_freshness_thresholds_trigger_only_when_exceeded(models):
    times = [at("12:16"), at("12:17"), at("21:16"), at("21:17")]
    freshness_df = collection.source_freshness(models.raw_status, times)
    assert to_sorted_tuples(freshness_df, "as_of", "status") == list(
        zip(times, ["pass", "warn", "warn", "error"])
    )
