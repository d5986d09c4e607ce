"""Incremental tracking of the active stations for a refreshed table, without rescanning the history."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.operators import stations
from docktide.operators.skew import lookup_join, prefilter_by_keys
from docktide.sources.store import Store


@dataclass(frozen=True)
class StationScope:
    """Ids of all ``active`` stations and the newly active ones (``gained``: None if empty or on the first run)."""

    active: DataFrame
    gained: DataFrame | None

    def of_gained(self, df: DataFrame, time_col: str) -> DataFrame:
        """Filter ``df`` to the newly active stations."""
        return lookup_join(
            prefilter_by_keys(df, self.gained, "station_id"),
            self.gained,
            ["station_id"],
            time_col,
        )


def update_station_scope(
    store: Store, table: str, readings: DataFrame, raw_info: DataFrame
) -> StationScope:
    """Merge ``readings`` into the per-station maximum counts in ``table``, and return the updated scope.

    Stations missing from ``raw_info`` are still tracked, since their metadata may arrive later.
    """
    table_exists = store.has(table)
    activity = stations.station_activity(readings).selectExpr(
        "* except (n_readings)", "false as is_active"
    )
    if table_exists:
        activity = activity.union(store.read(table).select(*activity.columns))
    max_counts = activity.groupBy("station_id").agg(
        *(F.max(name).alias(name) for name in activity.columns[1:])
    )
    is_active = f"(is_known is true and {stations.IS_ACTIVE})"
    scope = max_counts.join(
        raw_info.selectExpr("station_id", "true as is_known"), "station_id", "left"
    ).selectExpr(
        "station_id",
        "max_bikes",
        "max_docks",
        f"{is_active} as is_active",
        f"{is_active} > is_active as is_gained",
    )
    scope = store.replace(table, scope)
    newly_active = scope.filter("is_gained").select("station_id")
    return StationScope(
        stations.get_active_ids(scope),
        newly_active if table_exists and not newly_active.isEmpty() else None,
    )
