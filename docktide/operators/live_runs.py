"""Compute episodes and alerts incrementally from batches of readings.

The only state carried between batches is each station's *latest run*, a single row. The next batch merges
it as one more partial run, so a high-volume station's readings stay distributed across many tasks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions.clock import to_micros, add_duration, time_bucket_index
from docktide.operators.episodes import (
    EPISODE_COLUMNS,
    add_episode_columns,
    stockout_runs,
    stockout_states,
)
from docktide.operators.skew import lookup_join
from docktide.settings import MAX_GAP

RUN_SCHEMA = (
    "station_id string, state boolean, first_at timestamp, last_at timestamp, n_rows bigint, ran_full boolean, "
    "run_no bigint"
)

# The reading columns required to compute episodes and alerts.
READING_STATE_COLUMNS = [
    "station_id",
    "snapshot_ts",
    "is_operating",
    "is_empty",
    "is_full",
    "is_stockout",
]


def rewind_latest_runs(latest_runs: DataFrame, resume: DataFrame) -> DataFrame:
    """Reset the latest run of each station in ``resume`` to a non-stock-out run just before its resume point."""
    before_resume_expr = "timestamp_micros(unix_micros(from_ts) - 1)"
    reset_runs = resume.selectExpr(
        "station_id",
        "false",
        before_resume_expr,
        before_resume_expr,
        "1L",
        "false",
        "n_kept + 1",
    )
    return latest_runs.join(resume, "station_id", "left_anti").union(reset_runs)


def extend_runs(
    latest_runs: DataFrame,
    readings: DataFrame,
    active: DataFrame,
    max_gap: timedelta = MAX_GAP,
) -> DataFrame:
    """Return the stock-out runs from ``latest_runs`` onward, plus each active station's new latest run in any state.

    Latest runs have a null ``next_at``. A latest run that is not a stock-out holds the next unused run number.
    ``readings`` must be later than ``latest_runs``.
    """
    run_finder = stockout_runs(to_micros(max_gap))
    partial_runs = run_finder.within_slices(stockout_states(readings))
    return run_finder.across_slices(
        partial_runs, where="state or next_at is null", among=active, resume=latest_runs
    )


def runs_to_episodes(runs: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Convert stock-out runs to episode fact rows."""
    return add_episode_columns(runs.filter("state"), to_micros(max_gap)).select(
        *EPISODE_COLUMNS
    )


def find_newly_overdue_runs(
    latest_runs: DataFrame, runs: DataFrame, alert_threshold: timedelta
) -> DataFrame:
    """Return the stock-out runs whose observed duration first reaches ``alert_threshold`` in this batch."""
    previous_runs = latest_runs.selectExpr(
        "station_id", "first_at", "last_at as seen_until", "n_rows as rows_before"
    )
    return (
        runs.withColumn("due_at", add_duration("first_at", alert_threshold))
        .filter("state and last_at >= due_at")
        .join(previous_runs, ["station_id", "first_at"], "left")
        .filter("seen_until is null or seen_until < due_at")
        .selectExpr(
            "station_id",
            "first_at",
            "due_at",
            "coalesce(rows_before, 0) as rows_before",
        )
    )


def build_alerts(
    overdue_runs: DataFrame,
    readings: DataFrame,
    alert_threshold: timedelta,
    max_gap: timedelta = MAX_GAP,
) -> DataFrame:
    """Build one alert per newly overdue run, triggered by the batch's first reading at or after ``due_at``."""
    # The triggering reading is within max_gap of due_at, so each run joins only a few time buckets of readings.
    time_buckets = F.sequence(
        time_bucket_index("first_at", alert_threshold),
        time_bucket_index(add_duration("due_at", max_gap), alert_threshold),
    )
    bucketed_readings = readings.filter("is_operating").withColumn(
        "slot", time_bucket_index("snapshot_ts", alert_threshold)
    )
    overdue_ts_expr = "if(snapshot_ts >= due_at, snapshot_ts, null)"
    return (
        lookup_join(
            bucketed_readings,
            overdue_runs.withColumn("slot", F.explode(time_buckets)),
            ["station_id", "slot"],
            "snapshot_ts",
        )
        .filter("snapshot_ts >= first_at")
        .groupBy("station_id", F.expr("first_at as start_ts"))
        .agg(
            F.expr(f"min({overdue_ts_expr}) as alert_ts"),
            F.expr(
                f"if(min_by(is_empty, {overdue_ts_expr}), 'empty', 'full') as stockout_type"
            ),
            F.expr(
                "max(rows_before) + count_if(snapshot_ts < due_at) + 1 as n_readings"
            ),
        )
    )
