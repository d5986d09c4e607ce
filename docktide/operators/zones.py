"""Cluster neighbouring stations that are chronically empty, or chronically full, into zones one crew can serve."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions.geo import distance_m, grid_cell
from docktide.operators.proximity import (
    COORD_COLUMNS,
    TARGET_COORD_COLUMNS,
    prefix_target_columns,
    find_pairs_within_radius,
    get_valid_positions,
)
from docktide.operators.skew import lookup_join, with_group_aggregates
from docktide.session import materialize
from docktide.settings import WALKING_DISTANCE_M

# Maximum number of site pairs for which two blocks are compared by brute force.
DIRECT_PAIRS = 4_096

_EDGE_COLUMNS = ["node", "to_node"]


def chronic_stations(stockouts: DataFrame, min_pct: int = 10) -> DataFrame:
    """Filter ``count_station_stockouts`` output to stock-out rates of at least ``min_pct``, adding the dominant type."""
    return stockouts.filter(
        f"100 * (n_empty + n_full) >= {min_pct} * n_readings"
    ).selectExpr(
        "station_id",
        "if(n_empty > n_full, 'empty', 'full') as stockout_type",
        "100 * (n_empty + n_full) / n_readings as stockout_pct",
    )


def cluster_stockout_zones(
    chronic: DataFrame, dim_station: DataFrame, radius_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Assign each chronic station to a zone: a connected component of same-type stations linked within ``radius_m``.

    The zone id is the zone's smallest station id. Grid cells are small enough that all stations in a cell are
    within ``radius_m`` of each other, so each cell collapses to a single graph node of bounded degree.
    """
    side_m = radius_m / 2
    stations = materialize(
        chronic.select("station_id", "stockout_type").join(
            get_valid_positions(dim_station), "station_id", "left"
        )
    )
    station_count = stations.count()
    located = stations.filter("lat is not null").withColumn(
        "cell", grid_cell(*COORD_COLUMNS, side_m)
    )
    located = with_group_aggregates(
        located,
        ["stockout_type", "cell"],
        "station_id",
        station_count,
        "min(station_id) as node",
    )
    located = materialize(located.drop("cell"))

    edges = _find_edges(located.drop("station_id").distinct(), side_m, radius_m)
    components = connected_components(edges, station_count)
    with_component = lookup_join(
        located,
        components,
        ["node"],
        "station_id",
        "left",
        max_table_rows=station_count,
    )
    with_zone = stations.join(
        with_component.select("station_id", "node", "component"), "station_id", "left"
    ).selectExpr(
        "station_id",
        "stockout_type",
        "coalesce(component, node, station_id) as zone_id",
    )
    with_zone_size = with_group_aggregates(
        with_zone, ["zone_id"], "station_id", station_count, "count(*) as zone_size"
    )
    return with_zone_size.select(*with_zone.columns, "zone_size")


def _group_into_blocks(sites: DataFrame, side_m: float, *extra_keys: str) -> DataFrame:
    """Group each node's sites into cubic grid cells, returning each ``block``, its ``size`` and a representative site."""
    return (
        sites.groupBy(
            "stockout_type",
            "node",
            *extra_keys,
            grid_cell(*COORD_COLUMNS, side_m).alias("block"),
        )
        .agg(F.expr("count(*) as size"), F.min(F.struct(*COORD_COLUMNS)).alias("site"))
        .select("stockout_type", "node", *extra_keys, "block", "size", "site.*")
    )


def _find_edges(sites: DataFrame, side_m: float, radius_m: float) -> DataFrame:
    """Return the node pairs that have at least one pair of sites within ``radius_m``.

    Small block pairs are compared by brute force. Large ones are subdivided repeatedly, and sub-block pairs are
    pruned once they cannot be within the radius or an edge between their nodes has been found.
    """
    is_within_radius = distance_m(*COORD_COLUMNS, *TARGET_COORD_COLUMNS) <= radius_m

    def get_search_radius(block_side_m: float) -> float:
        # Pad the radius for both blocks: every site is less than two side lengths from its block's representative.
        return radius_m + 4 * block_side_m

    def expand_to_child_pairs(block_pairs: DataFrame, children: DataFrame) -> DataFrame:
        parents = block_pairs.selectExpr(
            *_EDGE_COLUMNS, "block as parent", "to_block as to_parent"
        )
        return parents.join(children, ["node", "parent"]).join(
            prefix_target_columns(children), ["to_node", "to_parent"]
        )

    blocks = _group_into_blocks(sites, side_m)
    pairs = find_pairs_within_radius(
        blocks,
        prefix_target_columns(blocks, ["stockout_type"]),
        get_search_radius(side_m),
        ["stockout_type"],
    )
    pairs, edge_batches = pairs.filter("node < to_node"), []
    while True:
        pairs = materialize(pairs)
        block_sites = sites.withColumn("parent", grid_cell(*COORD_COLUMNS, side_m))
        small_pairs, large_pairs = (
            pairs.filter(f"size * to_size {op} {DIRECT_PAIRS}") for op in ("<=", ">")
        )
        new_edges = (
            expand_to_child_pairs(small_pairs, block_sites)
            .filter(is_within_radius)
            .select(*_EDGE_COLUMNS)
            .union(large_pairs.filter(is_within_radius).select(*_EDGE_COLUMNS))
        )
        edge_batches.append(materialize(new_edges.distinct()))
        unresolved_pairs = large_pairs.join(
            edge_batches[-1], _EDGE_COLUMNS, "left_anti"
        )
        if unresolved_pairs.isEmpty():
            return reduce(DataFrame.union, edge_batches)
        side_m /= 2
        pairs = expand_to_child_pairs(
            unresolved_pairs, _group_into_blocks(block_sites, side_m, "parent")
        )
        pairs = pairs.filter(
            distance_m(*COORD_COLUMNS, *TARGET_COORD_COLUMNS)
            <= get_search_radius(side_m)
        )


def connected_components(input_edges: DataFrame, max_nodes: int) -> DataFrame:
    """Label each ``node`` with the smallest node id of its ``component``, omitting that smallest node itself.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), so the number of iterations grows far more slowly than the graph's diameter.
    """
    edges = input_edges.selectExpr(
        "greatest(node, to_node) as high", "least(node, to_node) as low"
    )
    while not _is_star_forest(edges):
        # Large star: connect each node's larger neighbours to its smallest neighbour.
        min_neighbours = edges.groupBy(F.expr("high as low")).agg(
            F.expr("min(low) as lowest")
        )
        edges = lookup_join(
            edges, min_neighbours, ["low"], "high", "left", max_table_rows=max_nodes
        )
        edges = edges.selectExpr("high", "coalesce(lowest, low) as low")
        # Small star: connect each node and its smaller neighbours to the smallest of them.
        edges = with_group_aggregates(
            edges, ["high"], "low", max_nodes, "min(low) as lowest"
        )
        edges = edges.selectExpr("if(low = lowest, high, low) as high", "lowest as low")
        edges = materialize(edges.distinct())
    return edges.selectExpr("high as node", "low as component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) as (node, points_down)"
    )
    violation_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(points_down) and count(*) > 1 as tangled")
    )
    return violation_flags.filter("tangled").isEmpty()
