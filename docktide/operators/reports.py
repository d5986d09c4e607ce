"""Reports on the marts: which stations to rebalance, at what hour, and how long stock-outs last.

``since`` filters the built marts by hour or episode start time. It is not applied to their raw input
readings, because that would change which stations are active and truncate episodes. Means of hourly rates
are unweighted, so every hour counts equally regardless of its number of readings.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions.clock import is_at_or_after, utc_hour
from docktide.functions.rounding import (
    to_hundredths_sql,
    rounded_pct,
    rounded_ratio,
    to_tenths_sql,
)
from docktide.operators.stations import filter_active
from docktide.settings import MIN_OBSERVED_HOURS, PRIORITY_LIST_SIZE

_RATE_COLUMNS = ["stockout_pct", "empty_pct", "full_pct"]
_RATE_BY_TYPE_EXPR = (
    "stack(2, 'empty', empty_pct, 'full', full_pct) as (stockout_type, rate_pct)"
)
_DOMINANT_TYPE_EXPR = "if(empty_pct > full_pct, 'empty', 'full') as dominant_type"


def _mean_rate(rate_col: str, decimals: int) -> Column:
    return rounded_ratio(
        f"sum({to_hundredths_sql(rate_col)})", "100 * count(*)", decimals
    ).alias(rate_col)


def summarize_stations(
    station_hours: DataFrame,
    stations: DataFrame,
    since: datetime,
    min_hours: int = MIN_OBSERVED_HOURS,
) -> DataFrame:
    """Average hourly rates per station name with at least ``min_hours`` observed. Same-name stations are combined."""
    per_station = (
        station_hours.filter(is_at_or_after("hour_ts", since))
        .groupBy("station_id")
        .agg(
            F.expr("count(*) as hours"),
            *(
                F.expr(f"sum({to_hundredths_sql(rate)}) as {rate}")
                for rate in _RATE_COLUMNS
            ),
        )
    )
    mean_rates = (
        rounded_ratio(f"sum({rate})", "100 * sum(hours)", 1).alias(rate)
        for rate in _RATE_COLUMNS
    )
    return (
        per_station.join(stations.select("station_id", "station_name"), "station_id")
        .groupBy("station_name")
        .agg(F.expr("sum(hours) as n_hours"), *mean_rates)
        .filter(F.col("n_hours") >= min_hours)
    )


def top_stockout_stations(
    summary: DataFrame, size: int = PRIORITY_LIST_SIZE
) -> DataFrame:
    """Return the top ``size`` station names by stock-out rate, ranked from 1. Ties are broken by name."""
    sort_order = [F.desc("stockout_pct"), F.asc_nulls_last("station_name")]
    top_stations = summary.orderBy(*sort_order).limit(size)
    return top_stations.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("priority"), "*"
    )


def priority_by_type(priorities: DataFrame) -> DataFrame:
    """Add ``dominant_type``: whether a priority station mostly needs bikes delivered ('empty') or removed ('full')."""
    return priorities.selectExpr("*", _DOMINANT_TYPE_EXPR)


def hourly_priorities(
    station_hours: DataFrame,
    stations: DataFrame,
    since: datetime,
    size: int = PRIORITY_LIST_SIZE,
) -> DataFrame:
    """Return the top ``size`` stations by empty rate and by full rate for each UTC hour of day."""
    rates = (
        station_hours.filter(is_at_or_after("hour_ts", since))
        .groupBy("station_id", utc_hour("hour_ts").alias("hour_of_day"))
        .agg(
            F.expr("count(*) as n_hours"),
            _mean_rate("empty_pct", 1),
            _mean_rate("full_pct", 1),
        )
        .selectExpr("station_id", "hour_of_day", "n_hours", _RATE_BY_TYPE_EXPR)
        .filter("rate_pct > 0")
    )
    # Spark pushes the row_number limit down into each task, so only top-N candidates are shuffled.
    rank_window = Window.partitionBy("hour_of_day", "stockout_type").orderBy(
        F.desc("rate_pct"), F.desc("n_hours"), "station_id"
    )
    return (
        rates.withColumn("priority", F.row_number().over(rank_window))
        .filter(F.col("priority") <= size)
        .join(stations.select("station_id", "station_name"), "station_id")
        .select(
            "hour_of_day",
            "stockout_type",
            "priority",
            "station_id",
            "station_name",
            "n_hours",
            "rate_pct",
        )
    )


def summarize_episode_durations(
    episodes: DataFrame, since: datetime, by: Sequence[str] = ("stockout_type",)
) -> DataFrame:
    """Compute the episode count and the mean, exact median and maximum duration per group."""
    duration_tenths_expr = to_tenths_sql("duration_min")
    # The exact percentile stores one count per distinct duration, and a day has only 14,400 tenths of a minute.
    doubled_median_expr = f"bigint(2 * percentile({duration_tenths_expr}, 0.5))"
    return (
        episodes.filter(is_at_or_after("start_ts", since))
        .groupBy(*by)
        .agg(
            F.expr("count(*) as n_episodes"),
            rounded_ratio(f"sum({duration_tenths_expr})", "10 * count(*)", 1).alias(
                "mean_min"
            ),
            rounded_ratio(doubled_median_expr, "20", 1).alias("median_min"),
            F.expr("max(duration_min) as max_min"),
        )
    )


def compute_hourly_profile(
    station_hours: DataFrame, since: datetime, time_zone: str = "UTC"
) -> DataFrame:
    """Compute the number of distinct observed hours and the mean rates per hour of day in ``time_zone``."""
    return (
        station_hours.filter(is_at_or_after("hour_ts", since))
        .groupBy(
            utc_hour(F.from_utc_timestamp("hour_ts", time_zone)).alias("hour_of_day")
        )
        .agg(
            F.expr("count(distinct hour_ts) as n_hours"),
            _mean_rate("empty_pct", 2),
            _mean_rate("full_pct", 2),
        )
    )


def peak_hours(profile: DataFrame) -> DataFrame:
    """Return the hour of day with the highest rate for each stock-out type. Ties are broken by the earliest hour."""
    return (
        profile.selectExpr("hour_of_day", _RATE_BY_TYPE_EXPR)
        .groupBy("stockout_type")
        .agg(
            F.expr(
                "max_by(hour_of_day, struct(rate_pct, -hour_of_day)) as hour_of_day"
            ),
            F.expr("max(rate_pct) as peak_pct"),
        )
    )


def profile_crossovers(profile: DataFrame) -> DataFrame:
    """Return the hours of day at which the dominant stock-out type changes, wrapping around at midnight."""
    # The unpartitioned windows are safe because the profile has at most 24 rows.
    previous_type_expr = "coalesce(lag(dominant_type) over (order by hour_of_day), max_by(dominant_type, hour_of_day) over ())"
    return (
        profile.selectExpr("hour_of_day", _DOMINANT_TYPE_EXPR, "empty_pct", "full_pct")
        .selectExpr("*", f"{previous_type_expr} as type_before")
        .filter("dominant_type <> type_before")
        .drop("type_before")
    )


def count_station_stockouts(
    readings: DataFrame, active: DataFrame, since: datetime
) -> DataFrame:
    """Count each active station's operating, empty and full readings at or after ``since``."""
    counts = (
        readings.filter("is_operating")
        .filter(is_at_or_after("snapshot_ts", since))
        .groupBy("station_id")
        .agg(
            F.expr("count(*) as n_readings"),
            F.expr("count_if(is_empty) as n_empty"),
            F.expr("count_if(is_full) as n_full"),
        )
    )
    return filter_active(counts, active)


def network_rates(readings: DataFrame, active: DataFrame, since: datetime) -> DataFrame:
    """Return a single row with the empty, full and stock-out rates across all in-scope readings."""
    return count_station_stockouts(readings, active, since).agg(
        F.expr("coalesce(sum(n_readings), 0) as n_readings"),
        rounded_pct("sum(n_empty)", "sum(n_readings)", 2).alias("empty_pct"),
        rounded_pct("sum(n_full)", "sum(n_readings)", 2).alias("full_pct"),
        rounded_pct("sum(n_empty + n_full)", "sum(n_readings)", 2).alias(
            "stockout_pct"
        ),
    )
