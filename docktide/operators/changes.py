"""Incremental change detection for fact tables, using only the data affected by new and late-arriving readings."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions.clock import HOUR, floor_time, is_within_duration
from docktide.operators.episodes import EPISODE_COLUMNS, find_episodes
from docktide.operators.hourly import HOUR_KEY
from docktide.operators.skew import lookup_join
from docktide.session import materialize
from docktide.settings import MAX_GAP

EPISODE_KEY = ["station_id", "start_ts"]


def find_affected_hours(readings: DataFrame) -> DataFrame:
    """Return the station-hours with new operating ``readings``, each with the earliest timestamp as ``added_ts``."""
    return (
        readings.filter("is_operating")
        .groupBy("station_id", floor_time("snapshot_ts", HOUR).alias("hour_ts"))
        .agg(F.expr("min(snapshot_ts) as added_ts"))
    )


def filter_readings_by_hours(readings: DataFrame, hours: DataFrame) -> DataFrame:
    """Return the ``readings`` that fall in the given station-hours."""
    with_hour = readings.withColumn("hour_ts", floor_time("snapshot_ts", HOUR))
    return lookup_join(with_hour, hours.select(*HOUR_KEY), HOUR_KEY, "snapshot_ts")


def detect_hour_changes(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the ``recomputed`` hours that are new (``change_type`` 'insert') or differ from ``stored`` ('update')."""
    values = F.struct(*(name for name in recomputed.columns if name not in HOUR_KEY))
    joined = recomputed.join(
        stored.select(*HOUR_KEY, values.alias("before")), HOUR_KEY, "left"
    )
    return joined.filter(~values.eqNullSafe(F.col("before"))).selectExpr(
        *recomputed.columns, "if(before is null, 'insert', 'update') as change_type"
    )


def find_resume_points(
    stored: DataFrame, affected_hours: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Return each affected station's resume point: ``from_ts``, where episode recomputation starts, and ``n_kept``.

    ``n_kept`` counts the stored episodes that cannot change because they ended more than ``max_gap`` before the
    earliest new reading. No episode spans ``from_ts``.
    """
    earliest_added = affected_hours.groupBy("station_id").agg(
        F.expr("min(added_ts) as added_ts")
    )
    may_change = is_within_duration("end_ts", "added_ts", max_gap)
    episode_stats = (
        lookup_join(stored, earliest_added, ["station_id"], "start_ts")
        .groupBy("station_id")
        .agg(
            F.min(F.when(may_change, F.col("start_ts"))).alias("open_ts"),
            F.count_if(~may_change).alias("n_kept"),
        )
    )
    return earliest_added.join(episode_stats, "station_id", "left").selectExpr(
        "station_id",
        "least(added_ts, open_ts) as from_ts",
        "coalesce(n_kept, 0) as n_kept",
    )


def resume_pushdown_filter(resume: DataFrame) -> Column:
    """Build a pushdown predicate that selects readings at or after the earliest resume point."""
    return F.col("snapshot_ts") >= F.timestamp_micros(
        F.lit(resume.agg(F.unix_micros(F.min("from_ts"))).first()[0])
    )


def from_resume_points(
    rows: DataFrame, resume: DataFrame, time: str, n_stations: int | None = None
) -> DataFrame:
    """Join ``rows`` to their station's resume point and keep those whose ``time`` column is at or after it."""
    return lookup_join(
        rows, resume, ["station_id"], time, max_table_rows=n_stations
    ).filter(f"{time} >= from_ts")


def episode_changes(
    stored: DataFrame, readings: DataFrame, resume: DataFrame
) -> DataFrame:
    """Recompute episodes from the resume points and diff them against ``stored``, joining on station and start time.

    ``change_type`` is 'insert', 'update', 'delete' (with the old values), or 'renumber' if only the episode
    number has changed.
    """
    filter_from_resume = partial(
        from_resume_points, resume=resume, n_stations=resume.count()
    )
    values_expr = f"struct({', '.join(name for name in EPISODE_COLUMNS if name not in EPISODE_KEY)})"
    old_episodes = filter_from_resume(stored, time="start_ts").selectExpr(
        *EPISODE_KEY, f"{values_expr} as old"
    )
    new_episodes = (
        filter_from_resume(
            materialize(
                find_episodes(filter_from_resume(readings, time="snapshot_ts"))
            ),
            time="start_ts",
        )
        .withColumn("episode_no", F.expr("n_kept + episode_no"))
        .selectExpr(*EPISODE_KEY, f"{values_expr} as new")
    )
    change_type = """
        case when old is null then 'insert'
             when new is null then 'delete'
             when (old.stockout_type, old.end_ts, old.n_readings) = (new.stockout_type, new.end_ts, new.n_readings)
             then 'renumber'
             else 'update' end as change_type"""
    return (
        old_episodes.join(new_episodes, EPISODE_KEY, "full")
        .filter("not old <=> new")
        .selectExpr(*EPISODE_KEY, change_type, "coalesce(new, old) as episode")
        .select(*EPISODE_KEY, "change_type", "episode.*")
    )
