"""Monitoring queries for collector health and station reporting quality."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from docktide.operators import collection, faults, publishing, sketches
from docktide.plans.models import Models
from docktide.settings import AS_OF, REPORT_START

# Offsets from the as-of time at which freshness is evaluated, assuming no new data arrives.
LOOK_AHEAD = (timedelta(0), timedelta(hours=4), timedelta(hours=12))


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    look_ahead: Sequence[timedelta] = LOOK_AHEAD,
) -> DataFrame:
    """Compute the age of the latest stored reading to detect a collector that stopped silently."""
    return collection.source_freshness(
        Models.at(spark, data_dir).raw_status, [as_of + offset for offset in look_ahead]
    )


def collection_coverage(
    spark: SparkSession, data_dir: str, since: datetime = REPORT_START
) -> DataFrame:
    """Compare the number of collected snapshots with the number expected at a five-minute polling interval."""
    return collection.collection_coverage(Models.at(spark, data_dir).raw_status, since)


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of five-minute buckets that contain data, per network and day."""
    models = Models.at(spark, data_dir)
    return collection.daily_coverage(models.raw_status, models.membership)


def collection_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's periods of continuous collection."""
    models = Models.at(spark, data_dir)
    return collection.collection_bursts(models.raw_status, models.membership)


def collection_outages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the gaps in each station's readings that the freshness check would have flagged."""
    return collection.collection_outages(Models.at(spark, data_dir).raw_status, as_of)


def published_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the oversampled reading history to the states that stations actually published."""
    return publishing.published_states(Models.at(spark, data_dir).readings)


def oversampling(
    spark: SparkSession, data_dir: str, since: datetime = REPORT_START
) -> DataFrame:
    """Compute the number of readings per published state."""
    return publishing.compute_oversampling(Models.at(spark, data_dir).readings, since)


def sampling_bias(
    spark: SparkSession, data_dir: str, since: datetime = REPORT_START
) -> DataFrame:
    """Compare the stock-out rate per reading with the rate per published state."""
    models = Models.at(spark, data_dir)
    return publishing.sampling_bias(models.readings, models.active, since)


def reporting_diagnostics(
    spark: SparkSession, data_dir: str, since: datetime = REPORT_START
) -> DataFrame:
    """Compute each station's publish frequency and staleness to distinguish non-reporting stations from stuck ones."""
    return publishing.reporting_diagnostics(Models.at(spark, data_dir).readings, since)


def approx_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of reporting delay (the age of a station's state when polled) per network."""
    models = Models.at(spark, data_dir)
    return sketches.estimate_reporting_delay(models.raw_status, models.membership)


def frozen_counter_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of at least 12 hours in which an operating station's counters did not change."""
    return faults.frozen_counter_spells(Models.at(spark, data_dir).readings)


def service_interruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which stations were out of service, with the cause of each."""
    return faults.service_interruptions(Models.at(spark, data_dir).readings)
