"""Data quality queries: the assertion suite, and individual checks that return the failing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.operators import assertions, checks, faults
from docktide.plans.models import Models
from docktide.session import run_concurrently, materialize
from docktide.sources.schemas import COUNTER_COLUMNS, FLAG_COLUMNS, READING_KEY
from docktide.sources.store import Store


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 23 declared assertions on sources, staging models and marts, and return their failure counts."""
    models = Models.at(spark, data_dir)

    def materialize_model(name: str) -> None:
        models.use(
            name,
            materialize(models[name].select(*assertions.get_checked_columns(name))),
        )

    models.use("dim_station", materialize(models.dim))
    run_concurrently(
        spark,
        lambda: materialize_model("station_hour"),
        lambda: materialize_model("episodes"),
    )
    return assertions.quality_report(models)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming batch rows that have a null in a required column, before they are loaded."""
    store = Store(spark, data_dir)
    required_columns = {
        "status_batch": READING_KEY,
        "info_batch": ["station_id", "name"],
    }
    return checks.union_table_results(
        {
            table: checks.check_not_null(
                store.read(table), columns, identify_by=["row_id", "received_at"]
            )
            for table, columns in required_columns.items()
        }
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate station identifiers, such as names that the ranking would merge."""
    store = Store(spark, data_dir)
    raw_info_df = store.read("raw_info").withColumn("name", F.trim("name"))
    return checks.union_table_results(
        {
            "info_batch": checks.check_unique(store.read("info_batch"), ["station_id"]),
            "raw_info": checks.check_unique(
                raw_info_df, ["station_id", "station_code", "name"]
            ),
        }
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate reading keys delivered by overlapping collectors."""
    return checks.check_unique_combination(
        Store(spark, data_dir).read("status_batch"),
        READING_KEY,
        F.expr("min(received_at) as first_received_at"),
        F.expr("max(received_at) as last_received_at"),
    )


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations that have readings but no ``raw_info`` record, which the marts silently drop."""
    store = Store(spark, data_dir)
    raw_info_df = store.read("raw_info")
    range_aggs = F.expr("min(snapshot_ts) as first_ts"), F.expr(
        "max(snapshot_ts) as last_ts"
    )
    return checks.union_table_results(
        {
            table: checks.check_relationship(
                store.read(table), "station_id", raw_info_df, "station_id", *range_aggs
            )
            for table in ("raw_status", "status_batch")
        }
    )


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the negative counter values in ``raw_status``."""
    return checks.check_range(
        Store(spark, data_dir).read("raw_status"), COUNTER_COLUMNS, READING_KEY, low=0
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service flag values other than 0 and 1, which the models silently treat as false."""
    station_count = F.expr("count(distinct station_id) as n_stations")
    invalid_df = checks.check_accepted_values(
        Store(spark, data_dir).read("raw_status"), FLAG_COLUMNS, [0, 1], station_count
    )
    return invalid_df.withColumn("bad_value", F.col("bad_value").cast("int"))


def counter_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each station's counters against each other and its capacity to detect wrong capacities and broken docks."""
    store = Store(spark, data_dir)
    return faults.counter_consistency(store.read("raw_status"), store.read("raw_info"))
