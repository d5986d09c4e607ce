"""Streaming ingestion of feed documents into the raw tables.

These streams set no watermark, because snapshots are accepted however late they arrive. Each batch is deduplicated
against the stored data for the times it covers, rather than through streaming state. Files are expected in arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.jobs.collector import REJECT_KEY, load_polls
from docktide.jobs.loads import (
    RAW_KEYS,
    append_readings,
    quarantine_rows,
    bootstrap_raw_tables,
    upsert_stations,
)
from docktide.operators import feeds
from docktide.session import cached
from docktide.sources.archive import repartition_documents
from docktide.sources.schemas import DOCUMENT_SCHEMA
from docktide.sources.store import Store
from docktide.streaming.runner import ONE_PASS, Schedule, read_stream, run_stream


def stream_status_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = ONE_PASS,
) -> DataFrame:
    """Build the reading history from the status feed only. Replays are idempotent; bad documents are quarantined."""

    def process_batch(store: Store, docs: DataFrame) -> None:
        with cached(feeds.parse_status_records(repartition_documents(docs))) as records:
            quarantine_rows(
                store, "feed_rejects", feeds.get_rejected_records(records), REJECT_KEY
            )
            append_readings(
                store, feeds.get_accepted_records(records), feeds.ARRIVAL_ORDER
            )

    docs = read_stream(spark, data_dir, "status_docs", schedule)
    return run_stream("status_ingest", docs, output_dir, schedule, process_batch).read(
        "raw_status"
    )


def stream_info_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = ONE_PASS,
) -> DataFrame:
    """Upsert station attributes from the information feed only."""

    def bootstrap(store: Store) -> None:
        bootstrap_raw_tables(store, Store(spark, data_dir), "raw_info")

    def process_batch(store: Store, docs: DataFrame) -> None:
        with cached(feeds.parse_info_records(repartition_documents(docs))) as records:
            quarantine_rows(
                store, "feed_rejects", feeds.get_rejected_records(records), REJECT_KEY
            )
            upsert_stations(
                store,
                feeds.get_accepted_records(records),
                feeds.ARRIVAL_ORDER,
                "fetched_at",
            )

    docs = read_stream(spark, data_dir, "info_docs", schedule)
    return run_stream(
        "info_upsert", docs, output_dir, schedule, process_batch, bootstrap
    ).read("raw_info")


def stream_collect_polls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = ONE_PASS,
) -> DataFrame:
    """Run the collector as a stream: load complete polls into both raw tables and return a per-station summary.

    Only new files are read. A poll's two documents may arrive in either order and with any delay between them:
    the first is buffered in ``pending_docs`` until the second arrives.
    """

    def bootstrap(store: Store) -> None:
        bootstrap_raw_tables(store, Store(spark, data_dir), *RAW_KEYS)

    def process_batch(store: Store, new_docs: DataFrame) -> None:
        store.create("pending_docs", f"{DOCUMENT_SCHEMA}, feed string")
        docs = repartition_documents(new_docs)
        if store.folders("pending_docs"):
            # Scan only the IDs of pending documents, then read the bodies of those whose poll is now complete.
            matched_pending_docs = store.read("pending_docs").join(
                new_docs, "poll_id", "left_semi"
            )
            docs = docs.unionByName(
                store.read_around("pending_docs", matched_pending_docs).join(
                    new_docs, "poll_id", "left_semi"
                )
            )
        with cached(docs.dropDuplicates(["feed", "poll_id"])) as docs:
            load_polls(
                store,
                *(
                    repartition_documents(
                        docs.filter(F.col("feed") == feed).drop("feed")
                    )
                    for feed in ("status", "info")
                ),
            )
            complete_polls = docs.groupBy("poll_id").count().filter("count = 2")
            unmatched_docs = docs.join(complete_polls, "poll_id", "left_anti")
            store.upsert(
                "pending_docs",
                unmatched_docs,
                ["feed", "poll_id", "fetched_at"],
                drop=docs,
            )

    status_docs = read_stream(spark, data_dir, "status_docs", schedule).withColumn(
        "feed", F.lit("status")
    )
    # Information documents are never deferred to a later batch, so polls load in the order of their status documents.
    info_docs = read_stream(spark, data_dir, "info_docs", ONE_PASS).withColumn(
        "feed", F.lit("info")
    )
    store = run_stream(
        "collect_polls",
        status_docs.union(info_docs),
        output_dir,
        schedule,
        process_batch,
        bootstrap,
    )
    reading_stats = (
        store.read("raw_status")
        .groupBy("station_id")
        .agg(
            F.expr("count(*) as n_readings"),
            F.expr("max(snapshot_ts) as latest_ts"),
            F.expr("sum(num_bikes_total) as bikes_sum"),
        )
    )
    attributes = store.read("raw_info").select(
        "station_id", "name", "capacity", "loaded_at"
    )
    return reading_stats.join(attributes, "station_id", "full").fillna(0, "n_readings")
