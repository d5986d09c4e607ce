"""Plan overnight rebalancing tours that move bikes from chronically full stations to chronically empty ones."""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions.geo import EARTH_RADIUS_M
from docktide.operators.proximity import get_valid_positions
from docktide.operators.sequences import with_row_number
from docktide.operators.skew import with_group_aggregates
from docktide.session import materialize

TRUCK_CAPACITY = 40

# Maximum number of stations of each type (collect or deliver) per tour.
STOPS_PER_TYPE = 6

_SECTORS_PER_SLICE = 10_000


def compute_rebalancing_needs(
    chronic_df: DataFrame,
    stock_df: DataFrame,
    station_dim_df: DataFrame,
    membership_df: DataFrame,
) -> DataFrame:
    """Return each chronic station's ``action`` and ``bikes_wanted``, with a ``skip_reason`` if it is ineligible.

    The target fill level is 25% for chronically full stations and 75% for chronically empty ones.
    """
    imbalance_expr = (
        "if(stockout_type = 'full', bikes, docks) - (bigint(bikes) + docks) div 4"
    )
    skip_reason_expr = """
        case when network_id is null then 'no_network'
             when lat is null then 'no_position'
             when bikes_wanted is null then 'no_recent_reading'
             when bikes_wanted = 0 then 'already_balanced' end"""
    return (
        chronic_df.join(stock_df, "station_id", "left")
        .join(get_valid_positions(station_dim_df), "station_id", "left")
        .join(membership_df, "station_id", "left")
        .selectExpr(
            "network_id",
            "station_id",
            "lat",
            "lon",
            "stockout_pct",
            "if(stockout_type = 'full', 'collect', 'deliver') as action",
            f"if(bikes is null, null, greatest({imbalance_expr}, 0)) as bikes_wanted",
        )
        .withColumn("skip_reason", F.expr(skip_reason_expr))
    )


def plan_truck_tours(
    needs_df: DataFrame,
    capacity: int = TRUCK_CAPACITY,
    stops_per_type: int = STOPS_PER_TYPE,
) -> DataFrame:
    """Return one row per station in ``needs_df`` with its tour, stop number and bikes moved, or its ``skip_reason``.

    The sweep algorithm splits each network into sectors around its centroid, dividing each station type evenly
    among them. Each sector is routed by greedy nearest neighbour: the truck starts empty at the full station with
    the highest stock-out rate, always drives to the nearest feasible stop, and ends empty. A station is skipped
    with 'no_bikes_left' or 'no_takers_left' if its sector has too few stations of the other type. Tours with at
    least one stop are numbered from 1 in each network.
    """

    def haversine_distance_m(origin: dict, destination: dict) -> float:
        lat_term, lon_term = (
            math.sin(math.radians(destination[axis] - origin[axis]) / 2) ** 2
            for axis in ("lat", "lon")
        )
        haversine = lat_term + lon_term * math.cos(
            math.radians(origin["lat"])
        ) * math.cos(math.radians(destination["lat"]))
        return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(haversine, 1)))

    def plan_route(sector_table: pa.Table) -> pa.Table:
        pending_stops = sorted(
            sector_table.to_pylist(),
            key=lambda stop: (-stop["stockout_pct"], stop["station_id"]),
        )
        route, load = [], 0
        while True:
            remaining_demand = sum(
                stop["bikes_wanted"]
                for stop in pending_stops
                if stop["action"] == "deliver"
            )
            limit_by_action = {
                "collect": min(capacity, remaining_demand) - load,
                "deliver": load,
            }
            feasible_stops = [
                stop for stop in pending_stops if limit_by_action[stop["action"]] > 0
            ]
            if not feasible_stops:
                for stop in pending_stops:
                    stop["skip_reason"] = (
                        "no_bikes_left"
                        if stop["action"] == "deliver"
                        else "no_takers_left"
                    )
                return pa.Table.from_pylist(route + pending_stops, sector_table.schema)
            current_stop = route[-1] if route else feasible_stops[0]
            stop = min(feasible_stops, key=partial(haversine_distance_m, current_stop))
            bikes_moved = min(stop["bikes_wanted"], limit_by_action[stop["action"]])
            load += bikes_moved if stop["action"] == "collect" else -bikes_moved
            pending_stops.remove(stop)
            stop.update(
                stop_no=len(route) + 1,
                bikes_moved=bikes_moved,
                truck_load=load,
                leg_m=haversine_distance_m(current_stop, stop),
            )
            route.append(stop)

    needs_df = materialize(needs_df)
    unvisited_df = _assign_sweep_sectors(
        needs_df.filter("skip_reason is null"), stops_per_type
    ).selectExpr(
        "*",
        "int(null) as stop_no",
        "0L as bikes_moved",
        "bigint(null) as truck_load",
        "double(null) as leg_m",
    )
    stops_df = materialize(
        unvisited_df.groupBy("network_id", "sector").applyInArrow(
            plan_route, unvisited_df.schema
        )
    )
    routed_sectors_df = stops_df.filter("stop_no = 1").selectExpr(
        "network_id", "sector", f"sector div {_SECTORS_PER_SLICE} as slice"
    )
    tour_numbers_df = with_row_number(
        routed_sectors_df, ["network_id"], ["sector"], "tour_no"
    )
    planned_df = stops_df.join(tour_numbers_df, ["network_id", "sector"], "left")
    return planned_df.unionByName(
        needs_df.filter("skip_reason is not null"), allowMissingColumns=True
    ).selectExpr(
        "network_id",
        "if(stop_no is null, null, tour_no) as tour_no",
        "stop_no",
        "station_id",
        "lat",
        "lon",
        "action",
        "stockout_pct",
        "bikes_wanted",
        "coalesce(bikes_moved, 0) as bikes_moved",
        "truck_load",
        "leg_m",
        "skip_reason",
    )


def _assign_sweep_sectors(needs_df: DataFrame, stops_per_type: int) -> DataFrame:
    """Add ``sector`` by bearing from the network centroid, with at most ``stops_per_type`` stations of each type."""
    agg_exprs = [
        "count_if(action = 'collect') as n_collect",
        "count_if(action = 'deliver') as n_deliver",
        # Decimal averages do not depend on row order, which keeps the tours deterministic.
        "double(avg(cast(lat as decimal(12, 8)))) as centre_lat",
        "double(avg(cast(lon as decimal(12, 8)))) as centre_lon",
    ]
    bearings_df = (
        with_group_aggregates(
            needs_df, ["network_id"], "station_id", needs_df.count(), *agg_exprs
        )
        .selectExpr(
            "*",
            "atan2(lat - centre_lat, (lon - centre_lon) * cos(radians(centre_lat))) as bearing",
        )
        .selectExpr("*", "floor(degrees(bearing)) as slice")
    )
    ranked_df = with_row_number(
        bearings_df, ["network_id", "action"], ["bearing", "station_id"], "rank"
    )
    tour_count_expr = f"ceil(greatest(n_collect, n_deliver) / {stops_per_type})"
    return ranked_df.selectExpr(
        *needs_df.columns,
        f"(rank - 1) * {tour_count_expr} div if(action = 'collect', n_collect, n_deliver) + 1 as sector",
    )
