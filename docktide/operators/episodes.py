"""The episode fact table (runs of consecutive stock-out readings) and its underlying reading-level view.

An episode ends when the station recovers or when the gap between readings exceeds the gap limit. Without that
limit, a station that is empty before and after a three-hour collection gap would count as empty throughout.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions.clock import MINUTE, to_micros, add_duration, is_within_duration
from docktide.functions.rounding import rounded_ratio
from docktide.operators.runs import RunDetector
from docktide.operators.sequences import (
    with_nearest_non_null,
    with_running_total,
    assign_time_slices,
)
from docktide.settings import MAX_GAP, POLL_INTERVAL

EPISODE_COLUMNS = [
    "station_id",
    "episode_no",
    "stockout_type",
    "start_ts",
    "end_ts",
    "n_readings",
    "duration_min",
]


def slice_operating_readings(readings: DataFrame) -> DataFrame:
    """Assign time slices if missing and keep only operating readings, so downstream steps ignore the rest."""
    sliced = (
        readings
        if "slice" in readings.columns
        else assign_time_slices(readings, "station_id", "snapshot_ts")
    )
    return sliced.filter("is_operating")


def stockout_states(readings: DataFrame) -> DataFrame:
    """Project operating readings to the input schema of the ``stockout_runs`` detector."""
    return slice_operating_readings(readings).selectExpr(
        "station_id",
        "slice",
        "snapshot_ts as at",
        "is_stockout as state",
        "is_full as ran_full",
    )


def stockout_runs(gap_micros: int | str, *extra_keys: str) -> RunDetector:
    """Build a detector for runs of stock-out and normal readings. Switching from empty to full does not end a run."""
    return RunDetector(
        ["station_id", *extra_keys], gap_micros, {"ran_full": "bool_or(ran_full)"}
    )


def estimate_end_time(
    last_col: str, next_col: str, gap_micros: int | str, nominal: timedelta
) -> Column:
    """Return the next reading's timestamp, or ``last_col`` plus ``nominal`` if none follows within the gap limit."""
    has_gap = F.expr(
        f"{next_col} is null or unix_micros({next_col}) - unix_micros({last_col}) > {gap_micros}"
    )
    return F.when(has_gap, add_duration(last_col, nominal)).otherwise(F.col(next_col))


def add_episode_columns(
    runs: DataFrame, gap_micros: int | str, nominal: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Add the episode columns to stock-out runs. A run with both empty and full readings is classified as full."""
    episodes_df = runs.withColumns(
        {
            "episode_no": F.col("run_no"),
            "stockout_type": F.expr("if(ran_full, 'full', 'empty')"),
            "start_ts": F.col("first_at"),
            "end_ts": estimate_end_time("last_at", "next_at", gap_micros, nominal),
            "n_readings": F.col("n_rows"),
        }
    )
    duration_min = rounded_ratio(
        "unix_micros(end_ts) - unix_micros(start_ts)", str(to_micros(MINUTE)), 1
    )
    return episodes_df.withColumn("duration_min", duration_min)


def find_episodes(
    readings: DataFrame,
    active: DataFrame | None = None,
    max_gap: timedelta = MAX_GAP,
    nominal: timedelta = POLL_INTERVAL,
) -> DataFrame:
    """Return episodes of ``active`` stations (all by default), flagging whether each start and end was observed."""
    gap_micros = to_micros(max_gap)
    runs = stockout_runs(gap_micros).find(
        stockout_states(readings), among=active, states="state"
    )
    return add_episode_columns(runs, gap_micros, nominal).select(
        *EPISODE_COLUMNS,
        is_within_duration("prev_at", "first_at", max_gap).alias("start_seen"),
        is_within_duration("last_at", "next_at", max_gap).alias("recovered"),
    )


def episodes(
    readings: DataFrame,
    active: DataFrame,
    max_gap: timedelta = MAX_GAP,
    nominal: timedelta = POLL_INTERVAL,
) -> DataFrame:
    """Return one row per episode of each active station, numbered chronologically from 1 within the station."""
    return find_episodes(readings, active, max_gap, nominal).select(*EPISODE_COLUMNS)


def reading_neighbours(readings: DataFrame, active: DataFrame) -> DataFrame:
    """Return time-sliced, in-scope readings with the previous timestamp and state and the next timestamp."""
    # Encode the state in one column so that all downstream steps need the same columns and can reuse one shuffle.
    sliced = slice_operating_readings(readings).selectExpr(
        "station_id", "slice", "snapshot_ts", "int(is_full) - int(is_empty) as edge"
    )
    lag_cols = {"prev_ts": "snapshot_ts", "prev_edge": "edge"}
    lead_cols = {"next_ts": "snapshot_ts"}
    return with_nearest_non_null(
        sliced,
        "station_id",
        "snapshot_ts",
        lag_cols,
        lead_cols,
        among=active,
        reused=True,
    ).selectExpr(
        "station_id",
        "slice",
        "snapshot_ts",
        "edge < 0 as is_empty",
        "edge <> 0 as is_stockout",
        "prev_ts",
        "prev_edge <> 0 as prev_stockout",
        "next_ts",
    )


def episode_starts(neighbours: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Add each reading's ``stockout_type`` and an ``is_start`` flag that is 1 when it starts a new episode."""
    is_continuation = is_within_duration("prev_ts", "snapshot_ts", max_gap) & F.col(
        "prev_stockout"
    )
    return neighbours.withColumns(
        {
            "stockout_type": F.expr(
                "if(is_stockout, if(is_empty, 'empty', 'full'), null)"
            ),
            "is_start": (F.col("is_stockout") & ~is_continuation).cast("int"),
        }
    )


def reading_ends(
    neighbours: DataFrame,
    max_gap: timedelta = MAX_GAP,
    nominal: timedelta = POLL_INTERVAL,
) -> DataFrame:
    """Add ``row_end_ts``, the estimated end of each reading's validity interval."""
    end_ts = estimate_end_time("snapshot_ts", "next_ts", to_micros(max_gap), nominal)
    return neighbours.withColumn("row_end_ts", end_ts)


def episode_numbers(flagged_readings: DataFrame) -> DataFrame:
    """Add ``episode_no``, the running count of episode starts per station, including the current reading."""
    return with_running_total(
        flagged_readings, "station_id", "snapshot_ts", "is_start", "episode_no"
    )


def episode_readings(
    readings: DataFrame,
    active: DataFrame,
    max_gap: timedelta = MAX_GAP,
    nominal: timedelta = POLL_INTERVAL,
) -> DataFrame:
    """Return every in-scope reading with its lag and lead values, start flag, estimated end and episode number."""
    numbered = episode_numbers(
        episode_starts(reading_neighbours(readings, active), max_gap)
    )
    return reading_ends(numbered, max_gap, nominal).select(
        "station_id",
        "snapshot_ts",
        "prev_ts",
        "next_ts",
        "prev_stockout",
        "stockout_type",
        "is_start",
        "row_end_ts",
        "episode_no",
    )
