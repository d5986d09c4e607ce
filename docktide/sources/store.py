"""A directory of Parquet tables with atomic multi-table commits and a single writer at a time.

Spark's overwrite mode deletes a table before writing the new data, and an append can fail partway. Jobs
therefore always write to new directories, and commit by publishing a small manifest of the directories that
make up each table::

    <root>/raw_status/20260912T020000-<random>/day=2026-09-08/part-*.parquet
    <root>/_published/0000000007.json

Readers use the latest manifest, so they see either all of a job's changes or none.
Reads of a table that no job has written fall back to the directory's ``InputTables``.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from docktide.operators import skew
from docktide.session import run_concurrently, create_literal_df, new_checkpoint_path
from docktide.sources.files import FileSystemClient
from docktide.sources.inputs import InputTables
from docktide.sources.layout import (
    FIRST_DAY,
    LAST_DAY,
    UNDATED_PARTITION,
    Footprint,
    time_partition_expr,
)
from docktide.sources.lease import turn
from docktide.sources.schemas import PARTITION_TIME_COLUMNS

_WRITE_TIME_FORMAT = "%Y%m%dT%H%M%S"


class PublishConflictError(RuntimeError):
    """Raised when another job has published a new version since this store was opened."""


class Store:
    """A snapshot of a directory's tables taken when the store is opened, plus this job's own changes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileSystemClient(spark, self.root)
        self.inputs = InputTables(spark, self.root)
        self._published = self._newest_version()
        manifest = self._index(self._published) if self._published else {}
        self._schemas: dict[str, str] = manifest.get("schemas", {})
        self._folders: dict[str, dict[str, list[str]]] = manifest.get("folders", {})
        self._appended: dict[str, list[str]] = {}
        # Key-value metadata committed with the tables, such as a stream's last micro-batch.
        self.notes: dict[str, int | str] = manifest.get("notes", {})
        # Output directories created by this instance.
        self.own_writes: list[str] = []
        self._unchanged = self._contents()

    @property
    def version(self) -> int:
        """The version to pass to ``read_appended`` later to get the rows appended after this snapshot."""
        return self._published + bool(self._appended)

    @property
    def publications(self) -> str:
        """A glob pattern for the manifest files, one per commit, which streams can watch."""
        return f"{self.root}/_published/*.json"

    @property
    def tables(self) -> list[str]:
        """The names of the tables written to this store."""
        return sorted(self._schemas)

    def has(self, name: str) -> bool:
        """Return whether the table exists, either written by a job or as an input table."""
        return name in self._schemas or self.inputs.has(name)

    def folders(self, name: str) -> dict[str, list[str]]:
        """Return a written table's directories by partition, for tools that read the Parquet files directly."""
        return {
            partition: self._paths(name, dirs)
            for partition, dirs in self._folders[name].items()
        }

    def retired_folders(self, name: str, cutoff: datetime) -> list[str]:
        """List the table's unreferenced directories that were written at or before ``cutoff`` (UTC)."""
        active_dirs = {
            directory for dirs in self._folders[name].values() for directory in dirs
        }
        active_write_ids = {directory.split("/")[0] for directory in active_dirs}
        unreferenced_dirs = []
        for write_id in self.files.names(f"{self.root}/{name}/[0-9]*-*"):
            if write_id.partition("-")[0] <= cutoff.strftime(_WRITE_TIME_FORMAT):
                unreferenced_dirs += (
                    set(self._day_folders(name, write_id).values()) - active_dirs
                    if write_id in active_write_ids
                    else [write_id]
                )
        return self._paths(name, sorted(unreferenced_dirs))

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table with its declared schema. If ``partitions`` is given (see ``days_of``), others may be pruned."""
        if name not in self._schemas:
            return self._read_input(name, partitions)
        selected_dirs = (
            dirs
            for partition, dirs in self._folders[name].items()
            if partitions is None or partition in partitions
        )
        return self._scan(name, chain.from_iterable(selected_dirs))

    def read_around(self, name: str, df: DataFrame) -> DataFrame:
        """Read a superset of the table's rows whose timestamp occurs in ``df``."""
        footprint = Footprint.of(name, df)
        return self.read(name, footprint.periods).filter(footprint.covers)

    def read_appended(self, name: str, after_version: int) -> DataFrame:
        """Read the rows appended after ``after_version``, including this job's own. Version 0 reads the whole table."""
        if not after_version:
            return self.read(name)
        append_logs = [
            self._index(version)["appended"]
            for version in range(after_version + 1, self._published + 1)
        ]
        return self._scan(
            name,
            chain.from_iterable(
                log.get(name, []) for log in [*append_logs, self._appended]
            ),
        )

    def days_of(self, name: str, df: DataFrame) -> set[str]:
        """Return the partitions of table ``name`` that ``df`` falls into: UTC days, or hours for hourly tables."""
        return Footprint.of(name, df).periods

    def missing(
        self, name: str, df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not already in the table."""
        if not self.has(name) or self._folders.get(name) == {}:
            return df
        footprint = Footprint.of(name, df)
        stored_keys_df = (
            self.read(name, footprint.periods)
            .filter(footprint.covers)
            .select(*key_columns)
        )
        # Prefilter the stored keys to avoid shuffling the table: broadcast the keys of a small load, and use a
        # Bloom filter for a large one. False positives are harmless because they match no row in the anti join.
        if footprint.n_rows > skew.BROADCAST_ROWS:
            candidate_keys_df = skew.prefilter_by_membership(
                stored_keys_df, df, key_columns, footprint.n_rows
            )
        else:
            candidate_keys_df = stored_keys_df.join(
                df.select(*key_columns), list(key_columns), "left_semi"
            )
        return df.join(candidate_keys_df, list(key_columns), "left_anti").select(
            *df.columns
        )

    def create(self, name: str, schema: str) -> None:
        """Create an empty table if it does not exist."""
        self._schemas.setdefault(name, schema)
        self._folders.setdefault(name, {})

    def append(self, name: str, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Append ``df`` to a table, creating the table if needed, and return the written rows.

        Pass ``rebalance=False`` to skip the shuffle when the input already comes from large, time-ordered files.
        """
        written_dirs = self._write(name, df, rebalance)
        self._appended.setdefault(name, []).extend(written_dirs)
        return self._scan(name, written_dirs)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Overwrite a whole table, or only the given ``partitions``, with ``df`` and return the written rows."""
        if partitions is None:
            self._schemas.pop(name, None)
            self._folders.pop(name, None)
        else:
            # Mutate in place, since other partitions of the table may be replaced concurrently.
            for partition in list(partitions):
                self._folders[name].pop(partition, None)
        return self._scan(name, self._write(name, df, rebalance))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several whole tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.replace, name, df) for name, df in tables.items()),
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        drop: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` by ``key_columns``, and delete the stored rows whose key is in ``drop``."""
        if name not in self._schemas:
            self.replace(name, df)
            return
        affected_keys_df = (
            df.select(*key_columns)
            if drop is None
            else df.select(*key_columns).union(drop.select(*key_columns))
        )
        if partitions := self.days_of(name, affected_keys_df):
            stored_df = self.read(name, partitions)
            merged_df = stored_df.join(
                affected_keys_df, list(key_columns), "left_anti"
            ).unionByName(df.select(*stored_df.columns))
            self.replace(name, merged_df.select(*stored_df.columns), partitions)

    def publish(self) -> None:
        """Atomically commit all pending changes, making them visible to readers."""
        if self._contents() != self._unchanged:
            if not self.files.create_text(
                self._index_path(self._published + 1), self._contents()
            ):
                raise PublishConflictError(
                    f"Another job has published to {self.root} meanwhile."
                )
            self._published, self._appended = self._published + 1, {}
            self._unchanged = self._contents()

    def _contents(self) -> str:
        manifest = {
            "schemas": self._schemas,
            "folders": self._folders,
            "notes": self.notes,
            "appended": self._appended,
        }
        return json.dumps(manifest)

    def _write(self, name: str, df: DataFrame, rebalance: bool) -> list[str]:
        self.create(name, df.schema.toNullable().toDDL())
        write_id = (
            f"{datetime.now(UTC).strftime(_WRITE_TIME_FORMAT)}-{uuid.uuid4().hex}"
        )
        output_path = f"{self.root}/{name}/{write_id}"
        self.own_writes.append(output_path)
        if name in PARTITION_TIME_COLUMNS:
            output_df = df.withColumn("day", time_partition_expr(name))
            # Rebalancing coalesces small partitions and splits large ones, for even file sizes.
            output_df = output_df.hint("rebalance", "day") if rebalance else output_df
            # Sorting by station lets a scan for a few stations skip the Parquet pages of all others.
            sort_columns = (
                ["day", "station_id"] if "station_id" in df.columns else ["day"]
            )
            output_df.sortWithinPartitions(*sort_columns).write.partitionBy(
                "day"
            ).parquet(output_path)
            partition_dirs = self._day_folders(name, write_id)
        else:
            df.write.parquet(output_path)
            partition_dirs = {UNDATED_PARTITION: write_id}
        for partition, directory in partition_dirs.items():
            self._folders[name].setdefault(partition, []).append(directory)
        return list(partition_dirs.values())

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no full listing is needed."""

        def is_unpublished(version: int) -> bool:
            return not self.files.exists(self._index_path(version))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unpublished
            )
            - 1
        )

    def _index_path(self, version: int) -> str:
        return f"{self.root}/_published/{version:010d}.json"

    def _index(self, version: int) -> dict:
        return json.loads(self.files.read_text(self._index_path(version)))

    def _read_input(self, name: str, partitions: Collection[str] | None) -> DataFrame:
        df = self.inputs.read(name)
        if partitions is None or name not in PARTITION_TIME_COLUMNS:
            return df
        if not partitions:
            return df.filter("false")
        if min(partitions) > FIRST_DAY:
            df = df.filter(
                f"{PARTITION_TIME_COLUMNS[name]} >= timestamp '{min(partitions)} 00:00:00Z'"
            )
        if max(partitions) < LAST_DAY:
            df = df.filter(
                f"{PARTITION_TIME_COLUMNS[name]} <= timestamp '{max(partitions)} 23:59:59.999999Z'"
            )
        return df

    def _day_folders(self, name: str, write_id: str) -> dict[str, str]:
        dir_names = self.files.names(f"{self.root}/{name}/{write_id}/day=*")
        return {
            dir_name.removeprefix("day="): f"{write_id}/{dir_name}"
            for dir_name in dir_names
        }

    def _paths(self, name: str, dirs: Iterable[str]) -> list[str]:
        return [f"{self.root}/{name}/{directory}" for directory in dirs]

    def _scan(self, name: str, dirs: Iterable[str]) -> DataFrame:
        paths = self._paths(name, dirs)
        schema = self._schemas[name]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(self.spark, [], schema)
        )


def update(
    spark: SparkSession, root: str | None, update_fn: Callable[[Store], object]
) -> Store:
    """Apply ``update_fn`` to the store at ``root`` (a new checkpoint path if None) and commit the result.

    If another job holds the writer lease, wait for it to finish and start from the version it committed.
    """
    root = root or new_checkpoint_path(spark, "output")
    with turn(FileSystemClient(spark, root), f"{root}/_writer"):
        store = Store(spark, root)
        update_fn(store)
        store.publish()
    return store


def save(root: str | None, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a table with ``df``, commit, and return the table read back from storage."""
    return update(df.sparkSession, root, lambda store: store.replace(name, df)).read(
        name
    )
