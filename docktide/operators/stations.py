"""The station dimension and the scope filters applied to every stock-out measure.

A reading is *in scope* when it is operating and its station is active. Active status is a station-level
attribute, so most measures aggregate the operating readings before calling ``filter_active``. The join then
processes one row per group instead of every reading of a hub.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.operators.sequences import compute_daily_stats, assign_time_slices
from docktide.operators.skew import lookup_join
from docktide.session import materialize

ACTIVITY_COLUMNS = ["n_readings", "max_bikes", "max_docks"]
IS_ACTIVE = "max_bikes > 0 and max_docks > 0"


def station_activity(readings: DataFrame) -> DataFrame:
    """Return each station's reading count and maximum bikes and docks, over its installed readings."""
    return (
        readings.filter("installed")
        .groupBy("station_id")
        .agg(
            F.expr("count(*) as n_readings"),
            F.expr("max(bikes) as max_bikes"),
            F.expr("max(docks) as max_docks"),
        )
    )


def merge_activity(activity_df: DataFrame, other_activity_df: DataFrame) -> DataFrame:
    """Merge the activity aggregates of two disjoint sets of readings."""
    return (
        activity_df.unionByName(other_activity_df)
        .groupBy("station_id")
        .agg(
            F.expr("sum(n_readings) as n_readings"),
            F.expr("max(max_bikes) as max_bikes"),
            F.expr("max(max_docks) as max_docks"),
        )
    )


def dim_station(stations: DataFrame, activity_df: DataFrame) -> DataFrame:
    """Build the station dimension, with one row per known station.

    A station is active once it has reported a bike and a free dock, not necessarily in the same reading.
    A station that was never supplied would otherwise look permanently empty and top every ranking.
    """
    return (
        stations.drop("updated_at")
        .join(activity_df, "station_id", "left")
        .fillna(0, ACTIVITY_COLUMNS)
        .selectExpr("*", f"{IS_ACTIVE} as is_active")
    )


def get_active_ids(station_dim_df: DataFrame) -> DataFrame:
    """Return the active station IDs from a materialized station dimension."""
    return station_dim_df.filter("is_active").select("station_id")


def derive_active_ids(stations: DataFrame, activity_df: DataFrame) -> DataFrame:
    """Return the active station IDs without building the dimension.

    The semi-join lets the optimizer bound the result by the size of ``stations`` when planning later joins.
    """
    return stations.select("station_id").join(
        activity_df.filter(IS_ACTIVE), "station_id", "left_semi"
    )


def sliced_with_scope(
    readings: DataFrame, stations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the time-sliced readings and the active station IDs, both from one materialized daily summary."""
    max_aggs = (
        F.expr(f"max(if(installed, {name}, null)) as max_{name}")
        for name in ("bikes", "docks")
    )
    daily_stats_df = materialize(
        compute_daily_stats(readings, "station_id", "snapshot_ts", *max_aggs)
    )
    activity_df = daily_stats_df.groupBy("station_id").agg(
        *(F.max(name).alias(name) for name in ("max_bikes", "max_docks"))
    )
    return assign_time_slices(
        readings, "station_id", "snapshot_ts", daily_stats_df
    ), derive_active_ids(stations, activity_df)


def filter_active(aggregated_df: DataFrame, active: DataFrame) -> DataFrame:
    """Keep the aggregated rows that belong to active stations."""
    # A semi-join is equivalent, but the optimizer would push it below windows and apply it to the readings.
    return aggregated_df.join(active, "station_id")


def in_scope_readings(
    readings: DataFrame, active: DataFrame, max_stations: int | None = None
) -> DataFrame:
    """Return the operating readings of active stations. Pass ``max_stations`` to avoid counting ``active``."""
    operating_df = readings.filter("is_operating")
    in_scope_df = lookup_join(
        operating_df, active, ["station_id"], "snapshot_ts", max_table_rows=max_stations
    )
    return in_scope_df.select(
        "snapshot_ts",
        "station_id",
        "bikes",
        "docks",
        "last_reported",
        "is_empty",
        "is_full",
        "is_stockout",
    )


def scope_summary(readings: DataFrame, station_dim_df: DataFrame) -> DataFrame:
    """Return a single row with the count of retained stations and the count for each exclusion reason.

    The reasons may overlap. Unknown stations have readings but are missing from the dimension.
    """
    observed_df = readings.groupBy("station_id").agg(
        F.expr("bool_or(not renting or not accepts_returns) as ever_closed")
    )
    return station_dim_df.join(observed_df, "station_id", "full").selectExpr(
        "count(is_active) as n_stations",
        "count_if(is_active) as n_retained",
        "count_if(is_active is not null and ever_closed) as n_out_of_service",
        "count_if(n_readings > 0 and max_bikes <= 0) as n_never_supplied",
        "count_if(n_readings = 0) as n_unobserved",
        "count_if(is_active is null) as n_unknown",
    )


def set_aside_stations(readings: DataFrame, station_dim_df: DataFrame) -> DataFrame:
    """Return the stations excluded from all measures (no in-scope readings), with the first matching reason."""
    observed_df = readings.groupBy("station_id").agg(
        F.expr("count(*) as n_stored"),
        F.expr("max(snapshot_ts) as latest_ts"),
        F.expr("bool_or(is_operating) as ever_operating"),
    )
    reason_expr = """
        case when is_active is null then 'unknown'
             when n_stored is null then 'unobserved'
             when n_readings = 0 then 'never_installed'
             when max_bikes <= 0 then 'never_supplied'
             when max_docks <= 0 then 'never_a_free_dock'
             when ever_operating is not true then 'never_operating' end as reason"""
    return (
        station_dim_df.join(observed_df, "station_id", "full")
        .selectExpr(
            "station_id",
            "station_name",
            reason_expr,
            "coalesce(n_stored, 0) as n_readings",
            "latest_ts",
        )
        .filter("reason is not null")
    )
