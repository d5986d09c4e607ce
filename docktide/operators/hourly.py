"""Build the hourly fact table: each station's share of empty, full and stock-out readings per UTC hour.

Rates are shares of readings rather than of minutes, because collection is irregular and a share of observations
is comparable at any polling frequency. Hours without readings produce no row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions.clock import HOUR, floor_time
from docktide.functions.rounding import rounded_pct, rounded_ratio
from docktide.operators.stations import filter_active

HOUR_KEY = ["station_id", "hour_ts"]

# Additive measures: each reading's contribution to the hourly sums.
_COUNT_EXPRS = {
    "readings": "1L",
    "bikes": "bikes",
    "docks": "docks",
    "empties": "int(is_empty)",
    "fulls": "int(is_full)",
}


def _to_reading_counts(readings: DataFrame) -> DataFrame:
    return (
        readings.filter("is_operating")
        .withColumn("hour_ts", floor_time("snapshot_ts", HOUR))
        .selectExpr(
            *HOUR_KEY,
            "last_reported",
            *(f"{expr} as {name}" for name, expr in _COUNT_EXPRS.items()),
        )
    )


def hour_tallies(readings: DataFrame) -> DataFrame:
    """Pre-aggregate operating readings per station, hour and published state.

    Unlike final rates and distinct counts, these partial aggregates can be merged across batches.
    """
    sums = (F.sum(name).alias(name) for name in _COUNT_EXPRS)
    return _to_reading_counts(readings).groupBy(*HOUR_KEY, "last_reported").agg(*sums)


def compute_hourly_rates(partial_aggregates: DataFrame) -> DataFrame:
    """Merge any number of partial aggregates per station and hour into hourly fact rows."""
    hourly_totals = partial_aggregates.groupBy(*HOUR_KEY).agg(
        F.expr("count(distinct last_reported) as n_states"),
        *(F.sum(name).alias(name) for name in _COUNT_EXPRS),
    )
    # An operating station has at least one bike or dock, so no reading is both empty and full.
    return hourly_totals.select(
        *HOUR_KEY,
        F.expr("readings as n_readings"),
        "n_states",
        rounded_ratio("bikes", "readings", 2).alias("avg_bikes"),
        rounded_ratio("docks", "readings", 2).alias("avg_docks"),
        F.expr("empties as n_empty"),
        F.expr("fulls as n_full"),
        F.expr("empties + fulls as n_stockout"),
        rounded_pct("empties", "readings", 2).alias("empty_pct"),
        rounded_pct("fulls", "readings", 2).alias("full_pct"),
        rounded_pct("empties + fulls", "readings", 2).alias("stockout_pct"),
    )


def station_hour(readings: DataFrame, active: DataFrame) -> DataFrame:
    """Return one fact row per active station and hour with operating readings."""
    return filter_active(compute_hourly_rates(_to_reading_counts(readings)), active)


def named_station_hours(station_hours: DataFrame, stations: DataFrame) -> DataFrame:
    """Enrich the hourly rates with each station's name, coordinates and capacity for dashboards."""
    attributes = ["station_name", "latitude", "longitude", "capacity"]
    return station_hours.join(
        stations.select("station_id", *attributes), "station_id"
    ).select(
        *HOUR_KEY, *attributes, "n_readings", "empty_pct", "full_pct", "stockout_pct"
    )
