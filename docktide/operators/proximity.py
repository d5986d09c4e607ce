"""Radius and nearest-neighbor spatial joins, implemented as equi-joins on grid cells.

A *site* is a distinct position. Joining sites rather than stations prevents co-located stations from
causing join fan-out.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions.geo import (
    distance_m,
    grid_cell,
    to_cartesian,
    is_valid_position,
    neighbor_cells,
)
from docktide.operators.skew import lookup_join
from docktide.session import materialize

COORD_COLUMNS = ["lat", "lon"]
TARGET_COORD_COLUMNS = ["to_lat", "to_lon"]

# A grid cell with more targets than this is subdivided before it is joined to origins. Its subcells are
# subdivided recursively until they hold at most a quarter as many.
CROWDED_SITES = 96

# Distance tolerance in metres. Positions closer than this are not distinguished.
MIN_RADIUS_M = 0.001


def get_valid_positions(station_dim: DataFrame) -> DataFrame:
    """Return the ``station_id``, ``lat`` and ``lon`` of stations with valid coordinates."""
    return station_dim.selectExpr(
        "station_id", "latitude as lat", "longitude as lon"
    ).filter(is_valid_position(*COORD_COLUMNS))


def prefix_target_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix every column name with ``to_``, except those listed in ``keep``."""
    return df.toDF(*(name if name in keep else f"to_{name}" for name in df.columns))


def find_pairs_within_radius(
    origins: DataFrame, targets: DataFrame, radius_m: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join origins (``lat``, ``lon``) to targets (``to_lat``, ``to_lon``) at most ``radius_m`` away.

    ``on`` lists additional join keys. The result includes a ``distance_m`` column.
    """
    cell_size_m = 2 * radius_m
    origin_cells = origins.withColumn(
        "_cell", F.explode(neighbor_cells(*COORD_COLUMNS, cell_size_m))
    )
    return (
        origin_cells.join(
            targets.withColumn("_cell", grid_cell(*TARGET_COORD_COLUMNS, cell_size_m)),
            ["_cell", *on],
        )
        .withColumn("distance_m", distance_m(*COORD_COLUMNS, *TARGET_COORD_COLUMNS))
        .filter(F.col("distance_m") <= radius_m)
        .drop("_cell")
    )


def find_nearest_targets(
    origins: DataFrame,
    targets: DataFrame,
    radius_m: float,
    on: Sequence[str] = (),
    keep: int = 1,
) -> DataFrame:
    """Return each distinct origin's ``keep`` nearest targets within ``radius_m``, with ``distance_m`` and ``rank``.

    Ties are broken by the smallest ``to_station_id``. Dense cells are subdivided recursively instead of being joined
    in full, and each origin searches only the subcells that could contain a target nearer than its known candidates.
    """
    site_window = Window.partitionBy(*on, *TARGET_COORD_COLUMNS).orderBy(
        "to_station_id"
    )
    targets = (
        targets.withColumn("rank", F.row_number().over(site_window))
        .filter(f"rank <= {keep}")
        .drop("rank")
    )
    targets = materialize(targets)
    cell_size_m = 2 * radius_m
    candidate_dfs = []
    cell_keys = [*on, "_cell"]
    origin_cells = origins.withColumn(
        "_cell", F.explode(neighbor_cells(*COORD_COLUMNS, cell_size_m))
    )
    while True:
        target_cells = targets.withColumn(
            "_cell", grid_cell(*TARGET_COORD_COLUMNS, cell_size_m)
        )
        max_per_cell = max(CROWDED_SITES // 4 if candidate_dfs else CROWDED_SITES, keep)
        dense_cells = materialize(
            target_cells.groupBy(*cell_keys)
            .count()
            .filter(F.col("count") > max_per_cell)
        )
        if cell_size_m < MIN_RADIUS_M or dense_cells.isEmpty():
            candidate_dfs.append(
                lookup_join(origin_cells, target_cells, cell_keys, "lat")
            )
            break
        flagged_targets = lookup_join(
            target_cells, dense_cells, cell_keys, "to_station_id", "left"
        )
        candidate_dfs.append(
            lookup_join(
                origin_cells,
                flagged_targets.filter("count is null").drop("count"),
                cell_keys,
                "lat",
            )
        )
        dense_targets = materialize(
            flagged_targets.filter("count is not null").drop("count")
        )
        cell_size_m = cell_size_m / 4
        origin_cells = materialize(
            _refine_candidate_cells(
                origin_cells, dense_targets, cell_keys, cell_size_m, radius_m, keep
            )
        )
        targets = dense_targets.drop("_cell")

    pairs = (
        reduce(DataFrame.unionByName, candidate_dfs)
        .drop("_cell")
        .withColumn("distance_m", distance_m(*COORD_COLUMNS, *TARGET_COORD_COLUMNS))
    )
    rank = F.row_number().over(
        Window.partitionBy(*origins.columns).orderBy("distance_m", "to_station_id")
    )
    return (
        pairs.filter(F.col("distance_m") <= radius_m)
        .withColumn("rank", rank)
        .filter(f"rank <= {keep}")
    )


def _refine_candidate_cells(
    origin_cells: DataFrame,
    targets: DataFrame,
    cell: list[str],
    subcell_size_m: float,
    radius_m: float,
    keep: int,
) -> DataFrame:
    """Replace each origin's cells with their subcells, pruning those whose target bounding box is too far away."""
    axis_bounds = (
        F.struct(F.min(axis).alias("low"), F.max(axis).alias("high"))
        for axis in to_cartesian(*TARGET_COORD_COLUMNS)
    )
    subcells = targets.groupBy(
        *cell, grid_cell(*TARGET_COORD_COLUMNS, subcell_size_m).alias("_part")
    ).agg(
        F.array(*axis_bounds).alias("box"),
        F.min(F.struct(*TARGET_COORD_COLUMNS)).alias("sample"),
    )
    bbox = F.col("box")
    axis_gaps = (
        F.greatest(bbox[i]["low"] - coord, coord - bbox[i]["high"], F.lit(0))
        for i, coord in enumerate(to_cartesian(*COORD_COLUMNS))
    )
    candidates = lookup_join(origin_cells, materialize(subcells), cell, "lat")
    lower_bound = F.sqrt(sum(gap * gap for gap in axis_gaps))
    sample_distance = distance_m(*COORD_COLUMNS, "sample.to_lat", "sample.to_lon")
    origin_columns = [name for name in origin_cells.columns if name != "_cell"]
    origin_window = (
        Window.partitionBy(*origin_columns)
        .orderBy(sample_distance)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    with_upper_bound = candidates.withColumn(
        "bound",
        F.least(
            F.nth_value(sample_distance, keep).over(origin_window), F.lit(radius_m)
        ),
    )
    return with_upper_bound.filter(lower_bound <= F.col("bound") + MIN_RADIUS_M).select(
        *origin_columns, F.col("_part").alias("_cell")
    )
