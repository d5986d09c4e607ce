"""Read-only queries on feed documents and flat batch deliveries."""

from pyspark.sql import DataFrame, SparkSession

from docktide.operators import deliveries, feeds
from docktide.sources.archive import repartition_documents
from docktide.sources.store import Store


def feed_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each status document's snapshot timestamp and fetch timestamp."""
    timestamped_docs = feeds.feed_stamp(
        feeds.decode(repartition_documents(Store(spark, data_dir).read("status_docs")))
    )
    return timestamped_docs.select("poll_id", "network_id", "fetched_at", "snapshot_ts")


def bike_type_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mechanical and electric bike counts of each valid status entry."""
    entries = status_flatten(spark, data_dir)
    return entries.select(
        "poll_id", "entry_no", "station_id", "num_bikes_mecha", "num_bikes_ebike"
    )


def status_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten status documents into typed readings, normalizing id and counter field variants."""
    return feeds.status_flatten(
        repartition_documents(Store(spark, data_dir).read("status_docs"))
    )


def info_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten station information documents into typed rows of station attributes."""
    return feeds.info_flatten(
        repartition_documents(Store(spark, data_dir).read("info_docs"))
    )


def feed_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feeds' keys, naming variants and JSON types to detect schema drift."""
    store = Store(spark, data_dir)
    return feeds.feed_key_profile(
        repartition_documents(store.read("status_docs")),
        repartition_documents(store.read("info_docs")),
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the counts of rows read, rows inserted and rows stored after the load for each delivered snapshot."""
    return deliveries.load_audit(*_read_history_and_batch(Store(spark, data_dir)))


def delivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that were redelivered with conflicting values."""
    return deliveries.delivery_conflicts(
        *_read_history_and_batch(Store(spark, data_dir))
    )


def _read_history_and_batch(store: Store) -> tuple[DataFrame, DataFrame]:
    """Return the stored readings for the dates covered by the incoming batch, and the batch itself."""
    batch = store.read("status_batch")
    return store.read("raw_status", store.days_of("raw_status", batch)), batch
