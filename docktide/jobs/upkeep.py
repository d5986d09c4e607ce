"""Table maintenance: small-file compaction and cleanup of data superseded by loads and rebuilds."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.functions.clock import is_at_or_after
from docktide.jobs.build import MARTS, build_marts
from docktide.jobs.loads import RAW_KEYS, load_batches, bootstrap_raw_tables
from docktide.operators.checks import union_table_results
from docktide.plans.models import Models
from docktide.session import run_concurrently
from docktide.settings import SECOND_LOAD_FROM
from docktide.sources.files import FileInfo
from docktide.sources.schemas import PARTITION_TIME_COLUMNS
from docktide.sources.store import Store, update

TARGET_FILE_BYTES = 128 << 20

# Each file is sorted by one task, and readings compress so well that a size limit alone allows tens of millions of rows.
FILE_ROWS = 1_000_000

_DAYS_PER_BATCH = 16


def merge_small_files(store: Store, name: str, days: Iterable[str]) -> None:
    """Compact the partitions in ``days`` that have at least twice as many files as their size and row count require.

    Partitions are rewritten concurrently. Large ones are range-partitioned by station and time into evenly sized files.
    """

    def compact_partition(day: str, df: DataFrame, files: list[FileInfo]) -> None:
        num_files = math.ceil(
            max(
                sum(file.size for file in files) / TARGET_FILE_BYTES,
                df.count() / FILE_ROWS,
            )
        )
        if len(files) >= 2 * num_files:
            range_cols = [
                column
                for column in ("station_id", PARTITION_TIME_COLUMNS.get(name))
                if column in df.columns
            ] or df.columns
            compacted_df = (
                df.repartitionByRange(num_files, *range_cols)
                if num_files > 1
                else df.coalesce(1)
            )
            store.replace(name, compacted_df, {day}, rebalance=False)

    folders, jobs = store.folders(name), []
    for day in days:
        files = [
            file
            for folder in folders[day]
            for file in store.files.details(f"{folder}/*.parquet")
        ]
        if len(files) > 1:
            jobs.append(partial(compact_partition, day, store.read(name, {day}), files))
    for batch in batched(jobs, _DAYS_PER_BATCH):
        run_concurrently(store.spark, *batch)


def compact(spark: SparkSession, output_dir: str) -> Store:
    """Compact the small files of every table. Rows are unchanged, and a second call rewrites nothing."""

    def compact_tables(store: Store) -> None:
        run_concurrently(
            spark,
            *(
                partial(merge_small_files, store, name, store.folders(name))
                for name in store.tables
            ),
        )

    return update(spark, output_dir, compact_tables)


def retired_folders(
    spark: SparkSession, output_dir: str, min_age: timedelta = timedelta(days=1)
) -> list[str]:
    """List the folders that no table references: superseded versions and orphaned output from aborted jobs.

    Jobs never delete data written by another run. These folders are safe to delete once queries started before they
    were superseded have finished, and downstream streams and refreshes have caught up. Folders newer than
    ``min_age`` are excluded, since a running job may still commit them.
    """
    store = Store(spark, output_dir)
    cutoff = datetime.now(UTC) - min_age
    return [
        folder
        for name in store.tables
        for folder in store.retired_folders(name, cutoff)
    ]


def delete_superseded_outputs(*stores: Store) -> None:
    """Delete the folders that ``stores`` wrote during the current run and that have since been superseded."""
    own_prefixes = tuple(path for store in stores for path in store.own_writes)
    for folder in retired_folders(stores[0].spark, stores[0].root, timedelta(0)):
        if folder.startswith(own_prefixes):
            stores[0].files.remove_own(folder)


def table_upkeep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_load_from: datetime = SECOND_LOAD_FROM,
) -> DataFrame:
    """Build, run two incremental loads, rebuild, compact and delete superseded files. Return stats per table."""
    source = Store(spark, data_dir)
    is_late = is_at_or_after("received_at", second_load_from)

    def build(store: Store) -> None:
        bootstrap_raw_tables(store, source, *RAW_KEYS)
        build_marts(Models(store), store)

    stores = [update(spark, output_dir, build)]
    for step in (
        *(
            partial(load_batches, source=source, where=predicate)
            for predicate in (~is_late, is_late)
        ),
        build,
    ):
        stores.append(update(spark, stores[0].root, step))
    files_before = {
        name: len(_list_data_files(stores[-1], name)) for name in (*RAW_KEYS, *MARTS)
    }
    store = compact(spark, stores[0].root)
    delete_superseded_outputs(*stores, store)

    def compute_table_stats(name: str) -> DataFrame:
        paths = [file.path for file in _list_data_files(store, name)]
        rows_in_files = (
            spark.read.schema("station_id string").parquet(*paths).count()
            if paths
            else 0
        )
        file_stats = {
            "rows_in_files": rows_in_files,
            "files_before": files_before[name],
            "files_after": len(paths),
        }
        counts = F.count("*").alias("n_rows"), F.count_distinct("station_id").alias(
            "n_stations"
        )
        return (
            store.read(name)
            .agg(*counts)
            .withColumns({key: F.lit(n).cast("long") for key, n in file_stats.items()})
        )

    return union_table_results(
        {name: compute_table_stats(name) for name in files_before}
    )


def _list_data_files(store: Store, name: str) -> list[FileInfo]:
    """List all data files of a table, including those of earlier versions."""
    return [
        file
        for pattern in ("*", "*/*")
        for file in store.files.details(f"{store.root}/{name}/{pattern}/*.parquet")
    ]
