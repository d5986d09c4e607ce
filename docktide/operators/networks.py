"""Network-level metrics: dashboard totals, hourly profiles in local time and the best rebalancing window."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions.clock import (
    is_at_or_after,
    local_hour,
    utc_date,
    timezone_or_utc,
)
from docktide.functions.rounding import rounded_pct, to_tenths_sql
from docktide.operators.skew import lookup_join
from docktide.operators.stations import filter_active


def dashboard_totals(
    station_hours: DataFrame, episodes: DataFrame, membership: DataFrame
) -> DataFrame:
    """Aggregate the hourly and episode facts per network and UTC day, with subtotals and a grand total.

    Unmapped stations are grouped under a null network, which ``grain`` distinguishes from a subtotal. Episodes
    count only on days when their station has hourly rows, so inactive stations need not be filtered out first.
    """
    daily_readings = station_hours.groupBy(
        "station_id", utc_date("hour_ts").alias("utc_date")
    ).agg(
        F.expr("sum(n_readings) as readings"),
        F.expr("sum(n_empty) as empties"),
        F.expr("sum(n_full) as fulls"),
    )
    daily_episodes = episodes.groupBy(
        "station_id", utc_date("start_ts").alias("utc_date")
    ).agg(
        F.expr("count(*) as episodes"),
        F.expr(f"sum({to_tenths_sql('duration_min')}) as episode_tenths"),
    )
    totals = (
        daily_readings.join(daily_episodes, ["station_id", "utc_date"], "left")
        .join(membership, "station_id", "left")
        .cube("network_id", "utc_date")
        .agg(
            F.expr(
                "elt(int(grouping_id()) + 1, 'network_day', 'network', 'day', 'total') as grain"
            ),
            F.expr("count(distinct station_id) as n_stations"),
            F.expr("sum(readings) as n_readings"),
            F.expr("100 * sum(empties) / sum(readings) as empty_pct"),
            F.expr("100 * sum(fulls) / sum(readings) as full_pct"),
            F.expr("coalesce(sum(episodes), 0) as n_episodes"),
            F.expr("coalesce(sum(episode_tenths), 0) / 10 as episode_minutes"),
        )
    )
    return totals.select("grain", *(name for name in totals.columns if name != "grain"))


def compute_local_profiles(
    readings: DataFrame,
    active: DataFrame,
    membership: DataFrame,
    networks: DataFrame,
    since: datetime,
) -> DataFrame:
    """Count in-scope stations and readings per network and local hour of day."""
    network_zones = networks.select(
        "network_id", timezone_or_utc("time_zone").alias("zone")
    )
    station_zones = lookup_join(membership, network_zones, ["network_id"], "station_id")
    recent_readings = readings.filter("is_operating").filter(
        is_at_or_after("snapshot_ts", since)
    )
    per_station = (
        lookup_join(
            recent_readings,
            station_zones,
            ["station_id"],
            "snapshot_ts",
            max_table_rows=membership.count(),
        )
        .groupBy(
            "station_id",
            "network_id",
            local_hour("snapshot_ts", F.col("zone")).alias("local_hour"),
        )
        .agg(
            F.expr("count(*) as readings"),
            F.expr("count_if(is_empty) as empties"),
            F.expr("count_if(is_full) as fulls"),
        )
    )
    return (
        filter_active(per_station, active)
        .groupBy("network_id", "local_hour")
        .agg(
            F.expr("count(*) as n_stations"),
            F.expr("sum(readings) as n_readings"),
            F.expr("sum(empties) as n_empty"),
            F.expr("sum(fulls) as n_full"),
        )
    )


def network_comparison(profiles: DataFrame, networks: DataFrame) -> DataFrame:
    """Compute each network's empty and full rates by local hour from the output of ``compute_local_profiles``."""
    return profiles.join(networks, "network_id").selectExpr(
        "network_id",
        "local_hour",
        "network_name",
        "n_stations",
        "n_readings",
        "100 * n_empty / n_readings as empty_pct",
        "100 * n_full / n_readings as full_pct",
    )


def rebalancing_window(profiles: DataFrame, shift_hours: int = 5) -> DataFrame:
    """Find each network's local-time shift with the highest full rate, among shifts with data for every hour.

    Moving bikes out of full stations during that shift prevents empty stations at the next peak. Shifts may span midnight.
    """
    shifts = (
        profiles.selectExpr("*", f"explode(sequence(0, {shift_hours - 1})) as hours_in")
        .groupBy("network_id", F.expr("pmod(local_hour - hours_in, 24) as start_hour"))
        .agg(
            F.expr("count(*) as hours_observed"),
            F.expr("sum(n_readings) as n_readings"),
            rounded_pct("sum(n_full)", "sum(n_readings)", 2).alias("full_pct"),
        )
        .filter(F.col("hours_observed") == shift_hours)
    )
    best_shift_expr = "max_by(struct(start_hour, n_readings, full_pct), struct(full_pct, -start_hour)) as best"
    return (
        shifts.groupBy("network_id")
        .agg(F.expr(best_shift_expr))
        .select("network_id", "best.*")
    )
