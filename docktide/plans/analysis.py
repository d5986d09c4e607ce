"""Analytical queries on stock-out durations, bike flows, shortages and stock-out risk."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from docktide.operators import durations, sketches, usage
from docktide.plans.models import Models
from docktide.settings import REPORT_START


def time_weighted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's per-reading and time-weighted stock-out rates to check for sampling bias."""
    models = Models.at(spark, data_dir)
    return durations.time_weighted_rates(models.readings, models.active)


def gap_rule_sensitivity(
    spark: SparkSession, data_dir: str, since: datetime = REPORT_START
) -> DataFrame:
    """Compute episode counts and durations for gap thresholds of 10 to 60 minutes, and with no threshold."""
    models = Models.at(spark, data_dir)
    return durations.gap_rule_sensitivity(models.readings, models.active, since)


def episode_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long stock-outs last, accounting for episodes censored by a collection gap."""
    return durations.episode_survival(*Models.at(spark, data_dir).sliced_with_scope)


def approx_episode_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of episode duration per day."""
    return sketches.estimate_episode_quantiles(Models.at(spark, data_dir).episodes)


def concurrent_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations concurrently in an empty or full episode, per network at five-minute intervals."""
    models = Models.at(spark, data_dir)
    return durations.concurrent_stockouts(models.episodes, models.membership)


def approx_affected_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each hour, the distinct count of stations that were empty or full in the trailing 24 hours."""
    return sketches.estimate_affected_stations(Models.at(spark, data_dir).hours)


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bike inflow, outflow and net flow per station and hour of day."""
    return usage.station_flows(*Models.at(spark, data_dir).sliced_with_scope)


def lost_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rentals and returns that each station loses while it is empty or full."""
    return usage.lost_rides(*Models.at(spark, data_dir).sliced_with_scope)


def bike_type_shortage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a non-empty station has no electric bikes or no mechanical bikes."""
    models = Models.at(spark, data_dir)
    return usage.bike_type_shortage(models.raw_status, models.active)


def stockout_risk_by_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a station stocks out within two hours, by fill decile and hour of day."""
    return usage.stockout_risk_by_fill(*Models.at(spark, data_dir).sliced_with_scope)


def stockout_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's probability of a stock-out within two hours from its fill-level transitions."""
    models = Models.at(spark, data_dir)
    return usage.stockout_outlook(models.readings, models.active)
