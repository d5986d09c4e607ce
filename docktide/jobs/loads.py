"""Bootstrapping and idempotent loads for the two raw tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.functions.clock import utc_date
from docktide.operators import deliveries
from docktide.operators.checks import union_table_results
from docktide.operators.deliveries import DELIVERY_ORDER, HAS_READING_KEY
from docktide.operators.skew import first_per_key, last_per_key
from docktide.session import cached, run_concurrently
from docktide.sources.schemas import READING_KEY, READING_VALUE_COLUMNS, SCHEMAS
from docktide.sources.store import Store, save, update

RAW_KEYS = {"raw_status": READING_KEY, "raw_info": ["station_id"]}


def bootstrap_raw_tables(store: Store, source: Store, *table_names: str) -> None:
    """Create any missing raw tables and run a one-time backfill of the history in ``source``."""
    for name in table_names:
        backfill_marker = f"{name} taken over from"
        if backfill_marker not in store.notes and source.has(name):
            history_df = source.read(name)
            if name in store.tables:
                history_df = store.missing(name, history_df, RAW_KEYS[name])
            store.append(name, history_df, rebalance=False)
            store.notes[backfill_marker] = source.root
        store.create(name, SCHEMAS[name])


def append_readings(store: Store, df: DataFrame, order_cols: Sequence[str]) -> None:
    """Append readings with new keys, however late they arrive. Existing rows win; otherwise the first arrival does."""
    with cached(
        first_per_key(df, READING_KEY, order_cols).select(
            *READING_KEY, *READING_VALUE_COLUMNS
        )
    ) as deduped_df:
        store.append("raw_status", store.missing("raw_status", deduped_df, READING_KEY))


def upsert_stations(
    store: Store, df: DataFrame, order_cols: Sequence[str], loaded_at_col: str
) -> None:
    """Upsert each station's latest row, overwriting all attributes, even with nulls. Other stations are unchanged."""
    with cached(
        last_per_key(df, ["station_id"], order_cols).withColumnRenamed(
            loaded_at_col, "loaded_at"
        )
    ) as latest_df:
        store.upsert("raw_info", latest_df, ["station_id"])


def quarantine_rows(
    store: Store, table_name: str, df: DataFrame, key_cols: Sequence[str]
) -> None:
    """Append invalid rows to a quarantine table, deduplicating on ``key_cols`` within and across batches."""
    deduped_df = df.dropDuplicates(list(key_cols))
    if store.has(table_name):
        deduped_df = deduped_df.join(
            store.read(table_name), list(key_cols), "left_anti"
        )
    store.append(table_name, deduped_df)


def load_status_batch(
    store: Store, source: Store, where: Column | str = "true"
) -> None:
    """Bootstrap ``raw_status`` from ``source``, then append the ``status_batch`` rows that match ``where``."""
    batch_df = source.read("status_batch").filter(where)
    run_concurrently(
        store.spark,
        lambda: bootstrap_raw_tables(store, source, "raw_status"),
        lambda: quarantine_rows(
            store,
            "status_batch_rejects",
            batch_df.filter(f"not ({HAS_READING_KEY})"),
            ["row_id"],
        ),
    )
    append_readings(store, batch_df.filter(HAS_READING_KEY), DELIVERY_ORDER)


def load_info_batch(store: Store, source: Store, where: Column | str = "true") -> None:
    """Bootstrap ``raw_info`` from ``source``, then upsert the ``info_batch`` rows that match ``where``."""
    batch_df = source.read("info_batch").filter(where)
    bootstrap_raw_tables(store, source, "raw_info")
    quarantine_rows(
        store, "info_batch_rejects", batch_df.filter("station_id is null"), ["row_id"]
    )
    upsert_stations(
        store, batch_df.filter("station_id is not null"), DELIVERY_ORDER, "received_at"
    )


def load_batches(store: Store, source: Store, where: Column | str = "true") -> None:
    """Concurrently load the status and info batch rows that match ``where``."""
    run_concurrently(
        store.spark,
        *(
            partial(load, store, source, where)
            for load in (load_status_batch, load_info_batch)
        ),
    )


def raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bootstrap both raw tables from the existing history, and summarize their contents per UTC day."""
    source = Store(spark, data_dir)
    store = update(
        spark, output_dir, lambda store: bootstrap_raw_tables(store, source, *RAW_KEYS)
    )

    def summarize_by_day(table_name: str, time_col: str) -> DataFrame:
        return (
            store.read(table_name)
            .groupBy(utc_date(time_col).alias("utc_date"))
            .agg(
                F.expr("count(*) as n_rows"),
                F.expr("count(distinct station_id) as n_stations"),
                F.min(time_col).alias("first_ts"),
                F.max(time_col).alias("last_ts"),
            )
        )

    return union_table_results(
        {
            "raw_status": summarize_by_day("raw_status", "snapshot_ts"),
            "raw_info": summarize_by_day("raw_info", "loaded_at"),
        }
    )


def status_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append ``status_batch`` to ``raw_status`` (first write wins per key) and return the full table."""
    return update(
        spark, output_dir, partial(load_status_batch, source=Store(spark, data_dir))
    ).read("raw_status")


def info_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert ``info_batch`` into ``raw_info`` (last write wins per station) and return the full table."""
    return update(
        spark, output_dir, partial(load_info_batch, source=Store(spark, data_dir))
    ).read("raw_info")


def station_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of the station renames, moves and capacity changes that the upsert overwrites."""
    source = Store(spark, data_dir)
    versions_df = deliveries.station_history(
        source.read("raw_info"), source.read("info_batch")
    )
    return save(output_dir, "station_history", versions_df)
