"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import shutil
import time
from datetime import timedelta
from pathlib import Path

import pytest

from docktide.jobs import loads
from docktide.streaming import facts
from tests.support import (
    add_input_file,
    assert_same_rows,
    at,
    make_reading,
    run_statement,
    station,
    to_sorted_tuples,
    write_tables,
)


def keep_order(rows):
    return rows


def sort_by_time(rows):
    return sorted(rows, key=lambda row: row["snapshot_ts"])


def reverse_order(rows):
    return rows[::-1]


def make_empty_readings(*minute_offsets):
    return [
        make_reading("A", at("08:00") + timedelta(minutes=offset), 0, 9)
        for offset in minute_offsets
    ]


def test_alert_is_raised_once_before_episode_ends(spark, data_dir, output_dir):
    initial_rows = [
        make_reading("A", "07:55", 4, 5),
        *make_empty_readings(0, 15, 30, 45),
    ]
    write_tables(data_dir, raw_info=[station("A")], raw_status=initial_rows)
    assert facts.stream_stockout_alerts(spark, data_dir, output_dir).isEmpty()
    for batch in (
        [*make_empty_readings(59), make_reading("A", "09:00", 9, 0)],
        make_empty_readings(65, 70),
    ):
        add_input_file(data_dir, "raw_status", batch)
        alerts_df = facts.stream_stockout_alerts(spark, data_dir, output_dir)
        assert to_sorted_tuples(alerts_df) == [
            ("A", at("08:00"), at("09:00"), "full", 6)
        ]


def test_open_episode_is_extended_and_includes_late_reading(
    spark, data_dir, output_dir
):
    write_tables(
        data_dir,
        raw_info=[station("A")],
        raw_status=[make_reading("A", "07:55", 4, 5), *make_empty_readings(0, 10)],
    )
    columns = "episode_no", "end_ts", "n_readings"
    assert to_sorted_tuples(
        facts.stream_episodes(spark, data_dir, output_dir), *columns
    ) == [(1, at("08:15"), 2)]

    add_input_file(data_dir, "raw_status", make_empty_readings(5, 20, 40))
    episodes_df = facts.stream_episodes(spark, data_dir, output_dir)
    assert to_sorted_tuples(episodes_df, *columns) == [
        (1, at("08:25"), 4),
        (2, at("08:45"), 1),
    ]


def test_late_readings_raise_and_retract_alerts(spark, data_dir, output_dir):
    initial_rows = [
        make_reading("A", "07:55", 4, 5),
        *make_empty_readings(0, 15, 45, 60, 120, 135, 150, 165, 180),
    ]
    write_tables(data_dir, raw_info=[station("A")], raw_status=initial_rows)
    assert to_sorted_tuples(
        facts.stream_stockout_alerts(spark, data_dir, output_dir), "alert_ts"
    ) == [(at("11:00"),)]
    add_input_file(
        data_dir,
        "raw_status",
        [*make_empty_readings(30), make_reading("A", "10:20", 1, 8)],
    )
    alerts_df = facts.stream_stockout_alerts(spark, data_dir, output_dir)
    assert to_sorted_tuples(alerts_df) == [("A", at("08:00"), at("09:00"), "empty", 5)]


@pytest.mark.parametrize(
    "job",
    [facts.stream_station_hour, facts.stream_stockout_alerts],
    ids=lambda job: job.__name__,
)
def test_restart_backfills_newly_active_stations(spark, data_dir, output_dir, job):
    unknown_station_rows = [
        {**row, "station_id": "B"}
        for row in [
            *make_empty_readings(0, 15, 30, 45, 60),
            make_reading("A", "12:00", 1, 1),
        ]
    ]
    write_tables(
        data_dir,
        raw_info=[station("A")],
        raw_status=make_empty_readings(0, 15, 30, 45, 60) + unknown_station_rows,
    )
    assert job(spark, data_dir, output_dir).isEmpty()
    # Station A reports its first bike, then station B is added to raw_info without any new readings.
    for table, row in [
        ("raw_status", make_reading("A", "14:00", 1, 8)),
        ("raw_info", station("B")),
    ]:
        add_input_file(data_dir, table, [row])
        result_df = job(spark, data_dir, output_dir)
        assert (row["station_id"],) in to_sorted_tuples(result_df, "station_id")
        assert_same_rows(result_df, run_statement(job.__name__, data_dir))
