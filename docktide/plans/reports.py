"""Reporting queries that show which stations to rebalance, when, and in what order."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from docktide.operators import networks, reports, stations
from docktide.operators.episodes import find_episodes
from docktide.plans.models import Models
from docktide.settings import REPORT_START


def station_summary(
    spark: SparkSession, data_dir: str, since: datetime = REPORT_START
) -> DataFrame:
    """Return mean hourly stock-out rates for every station name with enough observed hours."""
    models = Models.at(spark, data_dir)
    return reports.summarize_stations(models.hours_since(since), models.stations, since)


def top_stockout_stations(
    spark: SparkSession, data_dir: str, since: datetime = REPORT_START
) -> DataFrame:
    """Return the rebalancing priority list: the 15 station names most often empty or full."""
    return reports.top_stockout_stations(station_summary(spark, data_dir, since))


def priority_by_type(
    spark: SparkSession, data_dir: str, since: datetime = REPORT_START
) -> DataFrame:
    """Return the priority list, labeled by whether each station needs bikes added or removed."""
    return reports.priority_by_type(top_stockout_stations(spark, data_dir, since))


def hourly_priorities(
    spark: SparkSession, data_dir: str, since: datetime = REPORT_START
) -> DataFrame:
    """Return the 15 stations most often empty and the 15 most often full for each hour of the day."""
    models = Models.at(spark, data_dir)
    return reports.hourly_priorities(models.hours_since(since), models.stations, since)


def episode_durations(
    spark: SparkSession, data_dir: str, since: datetime = REPORT_START
) -> DataFrame:
    """Return the mean, median and maximum duration of empty episodes and of full episodes."""
    return reports.summarize_episode_durations(
        Models.at(spark, data_dir).episodes_since(since), since
    )


def hourly_profile(
    spark: SparkSession, data_dir: str, since: datetime = REPORT_START
) -> DataFrame:
    """Return the empty rate and the full rate by UTC hour of the day."""
    return reports.compute_hourly_profile(
        Models.at(spark, data_dir).hours_since(since), since
    )


def peak_hours(
    spark: SparkSession, data_dir: str, since: datetime = REPORT_START
) -> DataFrame:
    """Return the hours of the day with the highest empty rate and the highest full rate."""
    return reports.peak_hours(hourly_profile(spark, data_dir, since))


def profile_crossovers(
    spark: SparkSession, data_dir: str, since: datetime = REPORT_START
) -> DataFrame:
    """Return the hours of the day at which the crews' main task switches between adding and removing bikes."""
    return reports.profile_crossovers(hourly_profile(spark, data_dir, since))


def network_rates(
    spark: SparkSession, data_dir: str, since: datetime = REPORT_START
) -> DataFrame:
    """Return the top-level metrics: the share of all readings that are empty, full or either."""
    models = Models.at(spark, data_dir)
    return reports.network_rates(models.readings, models.active, since)


def scope_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retained stations, and the excluded stations by reason."""
    models = Models.at(spark, data_dir)
    return stations.scope_summary(models.readings, models.dim)


def set_aside_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations excluded from all stock-out metrics, each with its exclusion reason."""
    models = Models.at(spark, data_dir)
    return stations.set_aside_stations(models.readings, models.dim)


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dashboard metrics from both fact tables by network and day, with subtotals and a grand total."""
    models = Models.at(spark, data_dir)
    return networks.dashboard_totals(
        models.hours, find_episodes(models.readings), models.membership
    )


def network_comparison(
    spark: SparkSession, data_dir: str, since: datetime = REPORT_START
) -> DataFrame:
    """Return the daily empty and full profiles of all networks, each in its local time zone."""
    models = Models.at(spark, data_dir)
    return networks.network_comparison(
        _build_local_profiles(models, since), models.networks
    )


def rebalancing_window(
    spark: SparkSession, data_dir: str, since: datetime = REPORT_START
) -> DataFrame:
    """Return the five-hour shift in which full stations are most common for each network."""
    return networks.rebalancing_window(
        _build_local_profiles(Models.at(spark, data_dir), since)
    )


def _build_local_profiles(models: Models, since: datetime) -> DataFrame:
    return networks.compute_local_profiles(
        models.readings, models.active, models.membership, models.networks, since
    )
