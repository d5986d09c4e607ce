"""Queries that return the staging models, intermediate models and marts."""

from pyspark.sql import DataFrame, SparkSession

from docktide.operators import episodes as episode_steps
from docktide.operators import staging, stations
from docktide.plans.models import Models
from docktide.sources.schemas import READING_KEY


def clean_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations with trimmed names and business column names."""
    return Models.at(spark, data_dir).stations


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with cleaned counters, service flags and stock-out flags."""
    return Models.at(spark, data_dir).readings


def service_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each reading by whether the station had usable docks and was open for rentals and returns."""
    flagged = staging.service_flags(
        staging.normalize_readings(Models.at(spark, data_dir).raw_status)
    )
    return flagged.select(*READING_KEY, "active_slots", "in_service", "is_operating")


def stockout_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each reading, including non-operating ones, by whether the station was empty or full."""
    flagged = staging.stockout_flags(
        staging.normalize_readings(Models.at(spark, data_dir).raw_status)
    )
    return flagged.select(*READING_KEY, "is_empty", "is_full", "is_stockout")


def station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the full-history activity of every station with installed readings, including unknown stations."""
    return stations.station_activity(Models.at(spark, data_dir).readings)


def dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station dimension, in which stations that were never stocked are flagged as inactive."""
    return Models.at(spark, data_dir).dim


def in_scope_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operating readings of active stations, on which all stock-out metrics are based."""
    models = Models.at(spark, data_dir)
    return stations.in_scope_readings(
        models.readings, models.active, models.stations.count()
    )


def station_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly fact table: the share of empty, full and stock-out readings per station and hour."""
    return Models.at(spark, data_dir).hours


def episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the episode fact table: one row per run of consecutive stock-out readings, with its type and duration."""
    return Models.at(spark, data_dir).episodes


def reading_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each in-scope reading with the previous reading's timestamp and state, and the next one's timestamp."""
    return _get_reading_neighbours(spark, data_dir).select(
        "station_id", "snapshot_ts", "prev_ts", "prev_stockout", "next_ts"
    )


def episode_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each in-scope reading with its stock-out type and whether it starts an episode."""
    flagged = episode_steps.episode_starts(_get_reading_neighbours(spark, data_dir))
    return flagged.select("station_id", "snapshot_ts", "stockout_type", "is_start")


def reading_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each in-scope reading with the end timestamp of its validity interval."""
    return episode_steps.reading_ends(_get_reading_neighbours(spark, data_dir)).select(
        "station_id", "snapshot_ts", "row_end_ts"
    )


def episode_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each in-scope reading with its station's running count of episode starts."""
    return episode_readings(spark, data_dir).select(
        "station_id", "snapshot_ts", "episode_no"
    )


def episode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reading-level episode detail: adjacent readings, start flag, end timestamp and episode number."""
    return episode_steps.episode_readings(*Models.at(spark, data_dir).sliced_with_scope)


def _get_reading_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return episode_steps.reading_neighbours(
        *Models.at(spark, data_dir).sliced_with_scope
    )
