"""Measure how often stations publish updates and how oversampling affects the metrics.

A *state* is a distinct ``last_reported`` value of a station, including null. Stations publish every 30 to
60 minutes and are polled every five, so most readings repeat a state.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions.clock import MINUTE, is_at_or_after, elapsed_micros, to_micros
from docktide.functions.rounding import rounded_pct, rounded_ratio
from docktide.operators.stations import filter_active


def _aggregate_states(readings: DataFrame) -> DataFrame:
    return (
        readings.filter("is_operating")
        .groupBy("station_id", "last_reported")
        .agg(
            F.expr("min(snapshot_ts) as first_seen_ts"),
            F.expr("max(snapshot_ts) as last_seen_ts"),
            F.expr("count(*) as n_readings"),
            F.expr("min_by(bikes, snapshot_ts) as bikes"),
            F.expr("min_by(docks, snapshot_ts) as docks"),
            F.expr(
                "min(bikes) < max(bikes) or min(docks) < max(docks) as counters_varied"
            ),
            F.expr("count_if(is_stockout) as n_stockout"),
        )
    )


def published_states(readings: DataFrame) -> DataFrame:
    """Deduplicate operating readings to one row per state, keeping the earliest bike and dock counts."""
    return _aggregate_states(readings).drop("n_stockout")


def compute_oversampling(readings: DataFrame, since: datetime) -> DataFrame:
    """Return a single row with the mean number of operating readings per state across all stations."""
    return _aggregate_states(readings.filter(is_at_or_after("snapshot_ts", since))).agg(
        F.expr("coalesce(sum(n_readings), 0) as n_readings"),
        F.expr("count(*) as n_states"),
        rounded_ratio("sum(n_readings)", "count(*)", 2).alias("factor"),
    )


def sampling_bias(readings: DataFrame, active: DataFrame, since: datetime) -> DataFrame:
    """Return a single row comparing the per-reading and per-state stock-out rates.

    A large gap indicates that how often a state is sampled depends on whether it is a stock-out.
    """
    per_station = (
        _aggregate_states(readings.filter(is_at_or_after("snapshot_ts", since)))
        .groupBy("station_id")
        .agg(
            F.expr("sum(n_readings) as readings"),
            F.expr("sum(n_stockout) as stockout_readings"),
            F.expr("count(*) as states"),
            F.expr("count_if(bikes = 0 or docks = 0) as stockout_states"),
        )
    )
    rates = filter_active(per_station, active).agg(
        F.expr("coalesce(sum(readings), 0) as n_readings"),
        F.expr("coalesce(sum(states), 0) as n_states"),
        rounded_pct("sum(stockout_readings)", "sum(readings)", 3).alias(
            "per_reading_pct"
        ),
        rounded_pct("sum(stockout_states)", "sum(states)", 3).alias("per_state_pct"),
    )
    return rates.selectExpr("*", "round(per_state_pct - per_reading_pct, 3) as gap_pts")


def reporting_diagnostics(readings: DataFrame, since: datetime) -> DataFrame:
    """Compute each station's update count, mean staleness, and share of readings allowing rentals and returns.

    A station that stopped reporting has one state and a long delay. A stuck one publishes normally but its counts never change.
    """
    return (
        readings.filter(is_at_or_after("snapshot_ts", since))
        .groupBy("station_id")
        .agg(
            F.expr("count(*) as n_readings"),
            F.expr("count(distinct last_reported) as n_states"),
            (
                F.avg(elapsed_micros("last_reported", "snapshot_ts"))
                / to_micros(MINUTE)
            ).alias("mean_delay_min"),
            F.expr("100 * count_if(renting) / count(*) as renting_pct"),
            F.expr("100 * count_if(accepts_returns) / count(*) as returning_pct"),
        )
    )
