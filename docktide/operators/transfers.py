"""Match nearly full stations (donors) with nearby, nearly empty stations (receivers).

The plan is a greedy matching: pairs are selected by distance, then donor id, then receiver id, skipping any pair
with an already matched station. Repeatedly matching mutual nearest neighbours, in any order, gives the same
result, so the full set of candidate pairs is never built. Each iteration finds the nearest partner of every
unmatched station, then runs a nearest-neighbour chain search within each spatial tile for as long as no station
outside the tile could be nearer. The remaining stations go to the next iteration, which uses a different tiling.
"""

from datetime import datetime, timedelta
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions.clock import instant
from docktide.functions.geo import (
    EARTH_RADIUS_M,
    cell_margin_m,
    grid_cell,
    to_cartesian,
)
from docktide.operators.proximity import (
    MIN_RADIUS_M,
    COORD_COLUMNS,
    prefix_target_columns,
    find_nearest_targets,
    get_valid_positions,
)
from docktide.operators.sequences import with_row_number
from docktide.operators.skew import last_per_key, lookup_join
from docktide.session import materialize
from docktide.settings import MAX_GAP, TRANSFER_DISTANCE_M

# Maximum number of donors, and of receivers, processed per tile, ranked by distance to their nearest partner.
# The rest are deferred to the next iteration, so this limit bounds the work per task without changing the result.
STATIONS_PER_TILE = 10_000

# Tile side lengths, as multiples of the median partner distance. The tile size and grid offset change on every
# iteration so that a chain of dependent pairs is not blocked at each tile boundary in turn.
_TILE_SIZES = (256, 2_048, 16_384, 32)
_GRID_SHIFT_STEP = 0.382
_PRESELECTIONS = 256


def get_stock_as_of(
    readings: DataFrame, time: datetime, max_age: timedelta = MAX_GAP
) -> DataFrame:
    """Return each station's latest operating ``bikes`` and ``docks`` as of ``time``, if at most ``max_age`` old."""
    recent = readings.filter(
        F.col("snapshot_ts").between(instant(time - max_age), instant(time))
    )
    stock = recent.filter("is_operating").select(
        "station_id", "snapshot_ts", "bikes", "docks"
    )
    return last_per_key(stock, ["station_id"], ["snapshot_ts"]).drop("snapshot_ts")


def plan_bike_transfers(
    stock: DataFrame,
    dim_station: DataFrame,
    radius_m: float = TRANSFER_DISTANCE_M,
    full_pct: int = 80,
    empty_pct: int = 20,
) -> DataFrame:
    """Return one transfer per matched pair, sized to bring the less imbalanced station to half full."""
    total_slots_sql = "(bigint(bikes) + docks)"
    candidates = materialize(
        stock.join(get_valid_positions(dim_station.filter("is_active")), "station_id")
        .withColumn("gives", F.expr(f"100L * bikes >= {full_pct} * {total_slots_sql}"))
        .filter(f"gives or 100L * bikes <= {empty_pct} * {total_slots_sql}")
        .selectExpr(
            "station_id",
            *COORD_COLUMNS,
            "gives",
            "abs(bigint(bikes) - docks) as imbalance",
        )
    )
    return (
        compute_greedy_matching(candidates.drop("imbalance"), radius_m)
        .join(
            candidates.selectExpr("station_id as donor_id", "imbalance as surplus"),
            "donor_id",
        )
        .join(
            candidates.selectExpr(
                "station_id as receiver_id", "imbalance as shortfall"
            ),
            "receiver_id",
        )
        .selectExpr(
            "donor_id",
            "receiver_id",
            "distance_m",
            "least(surplus, shortfall) div 2 as bikes_to_move",
        )
    )


def compute_greedy_matching(stations: DataFrame, radius_m: float) -> DataFrame:
    """Greedily match ``stations`` (columns ``station_id``, ``lat``, ``lon`` and ``gives``, true for donors)."""
    unmatched, match_batches = stations, []

    def record_matches(pairs: DataFrame) -> DataFrame:
        match_batches.append(materialize(pairs))
        matched_ids = match_batches[-1].selectExpr(
            "explode(array(donor_id, receiver_id)) as station_id"
        )
        return materialize(unmatched.join(matched_ids, "station_id", "left_anti"))

    unmatched = record_matches(_match_within_sites(unmatched))
    for iteration in count():
        nearest_partners = materialize(_with_nearest_partner(unmatched, radius_m))
        median_distance_m = nearest_partners.agg(
            F.approx_percentile("distance_m", 0.5)
        ).first()[0]
        if median_distance_m is None:
            return reduce(DataFrame.unionByName, match_batches)
        side_m = (
            max(median_distance_m, MIN_RADIUS_M)
            * _TILE_SIZES[iteration % len(_TILE_SIZES)]
        )
        tile_matches = _match_within_tiles(
            nearest_partners, radius_m, side_m, _GRID_SHIFT_STEP * (iteration + 1) % 1
        )
        unmatched = nearest_partners.select(*stations.columns)
        unmatched = record_matches(
            tile_matches.unionByName(
                _match_mutual_nearest(nearest_partners)
            ).dropDuplicates(["donor_id"])
        )


def _match_within_sites(stations: DataFrame) -> DataFrame:
    """Match co-located stations. At distance 0, greedy order pairs a site's n-th donor with its n-th receiver."""
    # Range-partition by id to split skewed sites. Range boundaries are randomly sampled, so materialize before use.
    range_partitioned = stations.repartitionByRange(
        *COORD_COLUMNS, "gives", "station_id"
    )
    sliced = materialize(range_partitioned.withColumn("slice", F.spark_partition_id()))
    ranked = with_row_number(sliced, [*COORD_COLUMNS, "gives"], ["station_id"], "rank")
    return (
        ranked.groupBy(*COORD_COLUMNS, "rank")
        .agg(
            F.expr("max(if(gives, station_id, null)) as donor_id"),
            F.expr("max(if(gives, null, station_id)) as receiver_id"),
        )
        .dropna()
        .selectExpr("0D as distance_m", "donor_id", "receiver_id")
    )


def _with_nearest_partner(unmatched: DataFrame, radius_m: float) -> DataFrame:
    """Join each station to its nearest partner, dropping stations that have none within ``radius_m``."""
    partners = prefix_target_columns(
        unmatched.withColumn("gives", ~F.col("gives")), keep=["gives"]
    )
    nearest = find_nearest_targets(
        unmatched.select(*COORD_COLUMNS, "gives").distinct(),
        partners,
        radius_m,
        on=["gives"],
    )
    return lookup_join(
        unmatched,
        materialize(nearest.drop("rank")),
        [*COORD_COLUMNS, "gives"],
        "station_id",
    )


def _match_mutual_nearest(nearest_partners: DataFrame) -> DataFrame:
    """Match mutual nearest neighbours regardless of tiles. The closest pair always qualifies, ensuring progress."""
    pair_key_exprs = (
        "if(gives, station_id, to_station_id) as donor_id",
        "if(gives, to_station_id, station_id) as receiver_id",
    )
    pairs = nearest_partners.groupBy(*map(F.expr, pair_key_exprs)).agg(
        F.min("distance_m").alias("distance_m"), F.count("*").alias("n")
    )
    return pairs.filter("n = 2").drop("n")


def _match_within_tiles(
    nearest_partners: DataFrame, radius_m: float, side_m: float, grid_shift: float
) -> DataFrame:
    """Return the matches that no station outside the tile, or excluded by the per-tile limit, could invalidate."""

    def haversine_distance_m(
        lat: float, lon: float, to_lat: np.ndarray, to_lon: np.ndarray
    ) -> np.ndarray:
        lat_term, lon_term = (
            np.sin(np.radians(delta_deg) / 2) ** 2
            for delta_deg in (to_lat - lat, to_lon - lon)
        )
        haversine = (
            lat_term + np.cos(np.radians(lat)) * np.cos(np.radians(to_lat)) * lon_term
        )
        return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(haversine, 1)))

    def match_tile(tile: pd.DataFrame) -> pd.DataFrame:
        # For each role, the first excluded station's best pair is a lower bound on the pairs of all excluded stations.
        cutoff_by_role = {
            row.gives: (
                haversine_distance_m(
                    row.lat, row.lon, np.array([row.to_lat]), np.array([row.to_lon])
                )[0],
                row.station_id,
            )
            for row in tile[tile.place > STATIONS_PER_TILE].itertuples()
        }
        tile = tile[tile.place <= STATIONS_PER_TILE].sort_values("station_id")
        ids, is_donor, lat, lon, margin_m = (
            tile[name].to_numpy()
            for name in ("station_id", "gives", *COORD_COLUMNS, "margin_m")
        )
        indices_by_role = {
            role: np.flatnonzero(is_donor == role) for role in (True, False)
        }
        points_by_role = {
            role: tile[["x", "y", "z"]].to_numpy()[indices].T.copy()
            for role, indices in indices_by_role.items()
        }
        processed, pairs = set(), []

        def get_point_view(station_idx: int) -> np.ndarray:
            return points_by_role[is_donor[station_idx]][
                :,
                np.searchsorted(indices_by_role[is_donor[station_idx]], station_idx),
                None,
            ]

        def find_guaranteed_nearest(station_idx: int) -> tuple[int, float] | None:
            partner_role = not is_donor[station_idx]
            chord_distances = np.sqrt(
                np.square(
                    points_by_role[partner_role] - get_point_view(station_idx)
                ).sum(axis=0)
            )
            candidates = indices_by_role[partner_role][
                chord_distances <= chord_distances.min(initial=radius_m) + MIN_RADIUS_M
            ]
            if not len(candidates):
                return None
            distances = haversine_distance_m(
                lat[station_idx], lon[station_idx], lat[candidates], lon[candidates]
            )
            partner_idx = candidates[distances.argmin()]
            distance = distances.min()
            if (
                distance > min(radius_m, margin_m[station_idx] - MIN_RADIUS_M)
                or partner_idx in processed
            ):
                return None
            return (
                (partner_idx, distance)
                if (distance, ids[partner_idx])
                < cutoff_by_role.get(partner_role, (np.inf, ""))
                else None
            )

        for start_idx in range(len(ids)):
            chain = [] if start_idx in processed else [start_idx]
            while chain and (nearest := find_guaranteed_nearest(chain[-1])):
                if len(chain) == 1 or nearest[0] != chain[-2]:
                    chain.append(nearest[0])
                    continue
                receiver_idx, donor_idx = sorted(
                    (chain.pop(), chain.pop()), key=is_donor.__getitem__
                )
                pairs.append((nearest[1], ids[donor_idx], ids[receiver_idx]))
                get_point_view(donor_idx)[:] = get_point_view(receiver_idx)[:] = np.inf
                processed.update((donor_idx, receiver_idx))
            # Defer the rest of the chain: it depends on a match that cannot be resolved within this tile.
            processed.update(chain)
        return pd.DataFrame(pairs, columns=["distance_m", "donor_id", "receiver_id"])

    tiled = nearest_partners.withColumn(
        "tile", grid_cell(*COORD_COLUMNS, side_m, grid_shift)
    )
    # Take the top N per salt bucket first, then per tile, so that a skewed tile is not sorted in a single task.
    for salt in (F.pmod(F.xxhash64("station_id"), _PRESELECTIONS), F.lit(0)):
        row_number = F.row_number().over(
            Window.partitionBy("tile", "gives", salt).orderBy(
                "distance_m", "station_id"
            )
        )
        tiled = tiled.withColumn("place", row_number).filter(
            F.col("place") <= STATIONS_PER_TILE + 1
        )
    tiled = tiled.withColumns(
        {
            "margin_m": cell_margin_m(*COORD_COLUMNS, side_m, grid_shift),
            **dict(zip("xyz", to_cartesian(*COORD_COLUMNS))),
        }
    )
    return tiled.groupBy("tile").applyInPandas(
        match_tile, "distance_m double, donor_id string, receiver_id string"
    )
