"""Geospatial stock-out queries: nearest relief stations, zones, bike transfers and truck tours."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.functions.clock import instant
from docktide.operators import relief, reports, tours, transfers, zones
from docktide.plans.models import Models
from docktide.session import materialize
from docktide.settings import PLANNING_TIME, REPORT_START, WARN_AFTER


def nearest_relief_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station within walking distance that had a bike or dock at the start of each episode."""
    models = Models.at(spark, data_dir)
    models.use("dim_station", materialize(models.dim))
    return relief.nearest_relief_station(models.episodes, models.readings, models.dim)


def stockout_zones(
    spark: SparkSession, data_dir: str, since: datetime = REPORT_START
) -> DataFrame:
    """Cluster neighbouring stations that are chronically empty, or chronically full, into zones."""
    models = Models.at(spark, data_dir)
    chronic = zones.chronic_stations(
        reports.count_station_stockouts(models.readings, models.active, since)
    )
    return zones.cluster_stockout_zones(chronic, models.dim)


def bike_transfer_plan(
    spark: SparkSession, data_dir: str, night: datetime = PLANNING_TIME
) -> DataFrame:
    """Plan overnight transfers by matching nearly full stations with nearby, nearly empty ones."""
    models = Models.at(spark, data_dir)
    return transfers.plan_bike_transfers(
        transfers.get_stock_as_of(models.readings, night), models.dim
    )


def truck_tours(
    spark: SparkSession,
    data_dir: str,
    since: datetime = REPORT_START,
    night: datetime = PLANNING_TIME,
) -> DataFrame:
    """Plan each network's truck tours from chronically full to chronically empty stations, as of ``night``."""
    models = Models.at(spark, data_dir)
    readings_as_of = models.readings.filter(F.col("snapshot_ts") <= instant(night))
    chronic = zones.chronic_stations(
        reports.count_station_stockouts(readings_as_of, models.active, since)
    )
    stock = transfers.get_stock_as_of(readings_as_of, night, max_age=WARN_AFTER)
    return tours.plan_truck_tours(
        tours.compute_rebalancing_needs(chronic, stock, models.dim, models.membership)
    )
