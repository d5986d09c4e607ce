"""Measure stock-out impact by finding the nearest station that could serve a rider when the episode began.

Readings are shuffled once to build their validity intervals. Only stations with availability at an episode's start
enter the nearest-neighbor search, so simultaneous stock-outs across a district add no extra cost.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions.clock import to_micros
from docktide.functions.geo import grid_cell, neighbor_cells
from docktide.operators.episodes import slice_operating_readings
from docktide.operators.proximity import (
    COORD_COLUMNS,
    TARGET_COORD_COLUMNS,
    prefix_target_columns,
    find_nearest_targets,
    get_valid_positions,
)
from docktide.operators.sequences import with_nearest_non_null
from docktide.operators.skew import lookup_join, prefilter_by_membership
from docktide.session import run_concurrently, materialize
from docktide.settings import MAX_GAP, WALKING_DISTANCE_M

# Episodes with the same start time and type share the same candidate stations.
_LOOKUP_KEY = ["start_ts", "stockout_type"]
_EPISODE_KEY = ["station_id", "start_ts"]


def nearest_relief_station(
    episodes: DataFrame,
    readings: DataFrame,
    station_dim: DataFrame,
    radius_m: float = WALKING_DISTANCE_M,
    max_age: timedelta = MAX_GAP,
) -> DataFrame:
    """Find the nearest other station with the needed bikes or docks at each episode's start, ignoring stale readings.

    Ties are broken by the smallest id. The three relief columns are null if no station within ``radius_m`` qualifies.
    """
    stations = materialize(get_valid_positions(station_dim.filter("is_active")))
    episode_starts, intervals = run_concurrently(
        station_dim.sparkSession,
        lambda: materialize(episodes.select("station_id", *_LOOKUP_KEY)),
        lambda: materialize(
            _build_stock_intervals(readings, stations, radius_m, max_age)
        ),
    )
    starts_with_coords = lookup_join(
        episode_starts, stations, ["station_id"], "start_ts"
    )
    query_points = materialize(
        starts_with_coords.select(*COORD_COLUMNS, *_LOOKUP_KEY).distinct()
    )

    # Two neighbors per query point are enough, since at most one can be the episode's own station.
    neighbors = find_nearest_targets(
        query_points,
        _find_available_stations(query_points, intervals, radius_m),
        radius_m,
        on=_LOOKUP_KEY,
        keep=2,
    )
    relief_expr = "min_by(struct(to_station_id as relief_station_id, distance_m, available), rank) as relief"
    relief_stations = (
        lookup_join(
            starts_with_coords,
            materialize(neighbors),
            [*COORD_COLUMNS, *_LOOKUP_KEY],
            "station_id",
        )
        .filter("to_station_id <> station_id")
        .groupBy(*_EPISODE_KEY)
        .agg(F.expr(relief_expr))
    )
    return episode_starts.join(
        relief_stations.select(*_EPISODE_KEY, "relief.*"), _EPISODE_KEY, "left"
    )


def _build_stock_intervals(
    readings: DataFrame, stations: DataFrame, radius_m: float, max_age: timedelta
) -> DataFrame:
    """Build each operating reading's validity interval, which ends when it is superseded or exceeds ``max_age``.

    ``first`` and ``last`` are inclusive epoch microseconds. ``level`` is the base-8 log of the length, rounded up.
    """
    sliced_readings = slice_operating_readings(readings).select(
        "station_id", "slice", "snapshot_ts", "bikes", "docks"
    )
    intervals = with_nearest_non_null(
        sliced_readings, "station_id", "snapshot_ts", after={"next_ts": "snapshot_ts"}
    ).selectExpr(
        "station_id as to_station_id",
        "bikes",
        "docks",
        "unix_micros(snapshot_ts) as first",
        f"least(unix_micros(next_ts) - 1, unix_micros(snapshot_ts) + {to_micros(max_age)}) as last",
    )
    intervals_with_coords = lookup_join(
        intervals, prefix_target_columns(stations), ["to_station_id"], "first"
    )
    level = F.expr("int(ceil(log(8, last - first + 1)))")
    return intervals_with_coords.withColumns(
        {"cell": grid_cell(*TARGET_COORD_COLUMNS, 2 * radius_m), "level": level}
    )


def _find_available_stations(
    query_points: DataFrame, intervals: DataFrame, radius_m: float
) -> DataFrame:
    """Return the stations near each query point that had bikes or docks ``available`` at its ``start_ts``.

    The range join uses time buckets sized by ``level``, so a high-volume station's short intervals match few queries each.
    """
    query_cells = query_points.select(
        *_LOOKUP_KEY,
        F.explode(neighbor_cells(*COORD_COLUMNS, 2 * radius_m)).alias("cell"),
    )
    cell_levels = materialize(intervals.select("cell", "level").distinct())
    queries = lookup_join(query_cells, cell_levels, ["cell"], "start_ts").distinct()
    queries = materialize(
        queries.selectExpr(
            "*", "shiftright(unix_micros(start_ts), 3 * level) as bucket"
        )
    )
    buckets_expr = "explode(sequence(shiftright(first, 3 * level), shiftright(last, 3 * level))) as bucket"
    join_keys = ["cell", "level", "bucket"]
    n_queries = queries.count()
    # Most intervals match no query, so filter them out before the join, which may require a shuffle.
    candidate_intervals = prefilter_by_membership(
        intervals.selectExpr("*", buckets_expr), queries, join_keys, n_queries
    )
    return (
        lookup_join(
            candidate_intervals,
            queries,
            join_keys,
            "to_station_id",
            max_table_rows=n_queries,
        )
        .filter("unix_micros(start_ts) between first and last")
        .selectExpr(
            *_LOOKUP_KEY,
            "to_station_id",
            *TARGET_COORD_COLUMNS,
            "if(stockout_type = 'empty', bikes, docks) as available",
        )
        .filter("available > 0")
    )
