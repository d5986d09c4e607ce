"""Collector jobs that ingest fetched feed documents into the raw tables."""

import uuid
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.functions.clock import is_at_or_after
from docktide.jobs.loads import RAW_KEYS, quarantine_rows, bootstrap_raw_tables
from docktide.operators import feeds
from docktide.operators.skew import first_per_key, last_per_key
from docktide.session import cached, run_concurrently, materialize, new_checkpoint_path
from docktide.settings import EARLY_RUN_UNTIL, LATE_RUN_FROM
from docktide.sources import archive
from docktide.sources.schemas import READING_KEY, READING_VALUE_COLUMNS
from docktide.sources.store import Store, update

REJECT_KEY = ["feed", "poll_id", "entry_no"]


def load_polls(store: Store, status_docs: DataFrame, info_docs: DataFrame) -> None:
    """Load polls whose status and info documents are both valid, and record every poll in ``poll_log``.

    The log's ``outcome`` is 'loaded' or the rejection reason. Previously loaded polls are skipped, so a replay
    cannot revert station attributes. Failed polls are retried, since a missing document may have arrived.
    """
    if store.has("poll_log"):
        loaded_ids_df = (
            store.read_around("poll_log", status_docs)
            .filter("outcome = 'loaded'")
            .select("poll_id")
        )
        status_docs, info_docs = (
            docs.join(loaded_ids_df, "poll_id", "left_anti")
            for docs in (status_docs, info_docs)
        )

    with (
        cached(feeds.parse_status_records(status_docs).drop("content")) as status_df,
        cached(feeds.parse_info_records(info_docs).drop("content")) as info_df,
        cached(feeds.validate_polls(status_df, info_df)) as polls_df,
    ):
        run_concurrently(
            store.spark,
            lambda: _load_stations(store, polls_df, info_df),
            lambda: _load_readings(store, polls_df, status_df),
        )


def _load_stations(store: Store, polls_df: DataFrame, info_df: DataFrame) -> None:
    """Upsert station attributes.

    ``info_origins`` tracks the poll that last updated each station, so a late poll cannot overwrite newer values.
    """
    order_cols = ["polled_at", "poll_id", "entry_no"]
    valid_polls_df = polls_df.filter("reason is null").selectExpr(
        "poll_id", "fetched_at as polled_at"
    )
    entries_df = feeds.get_accepted_records(info_df).join(valid_polls_df, "poll_id")
    if store.has("info_origins"):
        entries_df = entries_df.unionByName(
            store.read("info_origins"), allowMissingColumns=True
        )
    with cached(
        last_per_key(entries_df, ["station_id"], order_cols).withColumnRenamed(
            "fetched_at", "loaded_at"
        )
    ) as latest_df:
        store.upsert(
            "raw_info", latest_df.filter("loaded_at is not null"), ["station_id"]
        )
        store.replace("info_origins", latest_df.select("station_id", *order_cols))


def _load_readings(store: Store, polls_df: DataFrame, status_df: DataFrame) -> None:
    readings_df = feeds.get_accepted_records(status_df).join(
        polls_df.filter("reason is null"), "poll_id", "left_semi"
    )
    with (
        cached(
            first_per_key(readings_df, READING_KEY, feeds.ARRIVAL_ORDER)
        ) as deduped_df,
        cached(store.missing("raw_status", deduped_df, READING_KEY)) as new_readings_df,
    ):
        store.append(
            "raw_status", new_readings_df.select(*READING_KEY, *READING_VALUE_COLUMNS)
        )
        log_df = _build_poll_log_entries(polls_df, readings_df, new_readings_df)
        store.append(
            "poll_log", store.missing("poll_log", log_df, ["poll_id", "outcome"])
        )


def _build_poll_log_entries(
    polls_df: DataFrame, readings_df: DataFrame, new_readings_df: DataFrame
) -> DataFrame:
    counts_df = (
        readings_df.selectExpr("poll_id", "false as is_added")
        .union(new_readings_df.selectExpr("poll_id", "true"))
        .groupBy("poll_id")
        .agg(
            F.expr("count_if(not is_added) as rows_read"),
            F.expr("count_if(is_added) as rows_added"),
        )
    )
    return polls_df.join(counts_df, "poll_id", "left").selectExpr(
        "poll_id",
        "fetched_at",
        "coalesce(reason, 'loaded') as outcome",
        "if(reason is null, snapshot_ts, null) as snapshot_ts",
        "coalesce(rows_read, 0) as rows_read",
        "coalesce(rows_added, 0) as rows_added",
    )


def collect(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> Store:
    """Load all polls from ``data_dir`` into the raw tables in ``output_dir``, in a single commit."""
    source = Store(spark, data_dir)

    def load(store: Store) -> None:
        bootstrap_raw_tables(store, source, *RAW_KEYS)
        load_polls(
            store,
            archive.repartition_documents(source.read("status_docs")),
            archive.repartition_documents(source.read("info_docs")),
        )

    return update(spark, output_dir, load)


def collect_polls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each poll's status and info documents atomically, and return load statistics per poll."""
    store = collect(spark, data_dir, output_dir)
    polls_df = (
        store.read("poll_log")
        .groupBy("poll_id")
        .agg(
            F.expr("bool_or(outcome = 'loaded') as loaded"),
            *(
                F.max(name).alias(name)
                for name in ("snapshot_ts", "rows_read", "rows_added")
            ),
        )
    )
    partition_days = store.days_of(
        "raw_status", store.read("poll_log").filter("outcome = 'loaded'")
    )
    stored_counts_df = (
        store.read("raw_status", partition_days).groupBy("snapshot_ts").count()
    )
    return polls_df.join(stored_counts_df, "snapshot_ts", "left").selectExpr(
        *polls_df.columns, "coalesce(count, 0) as rows_stored"
    )


def collect_span(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> int:
    """Load the polls whose status document was fetched in the range [``since``, ``until``).

    Returns the number of readings added, only after they are committed. Runs may overlap.
    """
    source = Store(spark, data_dir)

    def load(store: Store) -> None:
        bootstrap_raw_tables(store, source, *RAW_KEYS)
        load_polls(store, *_read_documents_in_range(source, since, until))

    store = update(spark, output_dir, load)
    return (
        store.read_appended("poll_log", store.version - 1)
        .agg(F.sum("rows_added"))
        .first()[0]
        or 0
    )


def overlapping_collectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    early_until: datetime = EARLY_RUN_UNTIL,
    late_from: datetime = LATE_RUN_FROM,
) -> DataFrame:
    """Run two collectors concurrently on overlapping time ranges, and reconcile each run with the stored readings."""
    source = Store(spark, data_dir)
    time_ranges = {"early": (None, early_until), "late": (late_from, None)}
    root = update(
        spark, output_dir, lambda store: bootstrap_raw_tables(store, source, *RAW_KEYS)
    ).root
    added_counts = run_concurrently(
        spark,
        *(
            partial(collect_span, spark, data_dir, root, *bounds)
            for bounds in time_ranges.values()
        ),
    )
    store = Store(spark, root)
    stored_df = store.read("raw_status")
    total_exprs = (
        f"{stored_df.count()}L as status_rows",
        f"{store.read('raw_info').count()}L as info_rows",
    )

    def summarize_run(run_name: str, rows_added: int) -> DataFrame:
        status_docs, info_docs = _read_documents_in_range(
            source, *time_ranges[run_name]
        )
        status_df = materialize(
            feeds.parse_status_records(status_docs).select(
                *feeds.ARRIVAL_ORDER, *READING_KEY, "reason"
            )
        )
        polls_df = materialize(
            feeds.validate_polls(status_df, feeds.parse_info_records(info_docs))
        )
        valid_polls_df = polls_df.filter("reason is null")
        keys_df = (
            feeds.get_accepted_records(status_df)
            .join(valid_polls_df, "poll_id", "left_semi")
            .select(*READING_KEY)
            .distinct()
        )
        return polls_df.selectExpr(
            f"'{run_name}' as run_name",
            "count(*) as n_polls",
            "count_if(reason is null) as n_loaded",
            f"{keys_df.count()}L as n_keys",
            f"{rows_added}L as rows_added",
            f"{store.read_around('raw_status', keys_df).join(keys_df, READING_KEY, 'left_semi').count()}L as rows_found",
            *total_exprs,
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            *(partial(summarize_run, *run) for run in zip(time_ranges, added_counts)),
        ),
    )


def _read_documents_in_range(
    source: Store, since: datetime | None, until: datetime | None
) -> tuple[DataFrame, DataFrame]:
    status_docs = source.read("status_docs")
    if since:
        status_docs = status_docs.filter(is_at_or_after("fetched_at", since))
    if until:
        status_docs = status_docs.filter(~is_at_or_after("fetched_at", until))
    info_docs = archive.repartition_documents(source.read("info_docs")).join(
        status_docs.select("poll_id"), "poll_id", "left_semi"
    )
    return archive.repartition_documents(status_docs), info_docs


def feed_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the status documents to an archive directory, then read them back and summarize each one."""
    archive_dir = f"{output_dir or new_checkpoint_path(spark, 'output')}/status_archive/{uuid.uuid4().hex}"
    archive.write_documents(Store(spark, data_dir).read("status_docs"), archive_dir)
    return feeds.summarize_feed_documents(archive.read_documents(spark, archive_dir))


def feed_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid documents and entries from both feeds, and return them without the stored raw content."""
    source = Store(spark, data_dir)
    rejects_df = feeds.get_rejected_records(
        feeds.parse_status_records(
            archive.repartition_documents(source.read("status_docs"))
        )
    ).unionByName(
        feeds.get_rejected_records(
            feeds.parse_info_records(
                archive.repartition_documents(source.read("info_docs"))
            )
        )
    )
    store = update(
        spark,
        output_dir,
        lambda store: quarantine_rows(store, "feed_rejects", rejects_df, REJECT_KEY),
    )
    return store.read("feed_rejects").drop("content")
