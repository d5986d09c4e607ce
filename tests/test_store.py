"""Tests for table publishing: atomic commits, serialized writers, and cleanup that preserves other writers' files."""

import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from docktide import session
from docktide.jobs.upkeep import compact, delete_superseded_outputs, retired_folders
from docktide.session import create_literal_df
from docktide.sources import lease
from docktide.sources.files import FileSystemClient
from docktide.sources.store import PublishConflictError, Store, save, update
from tests.support import at, to_sorted_tuples


def hours(spark, *rows):
    timestamped_rows = [
        (station_id, at("23:00", day), value) for station_id, day, value in rows
    ]
    return create_literal_df(
        spark, timestamped_rows, "station_id string, hour_ts timestamp, value int"
    )


def test_changes_are_invisible_until_published(spark, output_dir):
    save(output_dir, "numbers", spark.range(1))
    writer = Store(spark, output_dir)
    writer.replace("numbers", spark.range(5, 6))
    writer.replace("others", spark.range(1))
    snapshot_reader = Store(spark, output_dir)
    writer.publish()
    assert snapshot_reader.tables == ["numbers"]
    assert to_sorted_tuples(snapshot_reader.read("numbers")) == [(0,)]
    assert to_sorted_tuples(Store(spark, output_dir).read("numbers")) == [(5,)]


def run_in_two_threads(n_pairs, task):
    """Run ``task`` in two threads, synchronized by a barrier before each call, and return the paired results."""
    barrier = threading.Barrier(2, timeout=60)

    def run_worker(worker_id):
        return [(barrier.wait(), task(i, worker_id))[1] for i in range(n_pairs)]

    with ThreadPoolExecutor(2) as pool:
        return list(zip(*pool.map(run_worker, "ab")))


def test_concurrent_file_creation_succeeds_exactly_once(spark, output_dir):
    fs = FileSystemClient(spark, output_dir)
    outcomes = run_in_two_threads(
        300, lambda i, worker_id: fs.create_text(f"{output_dir}/{i}", worker_id)
    )
    contents = [fs.read_text(f"{output_dir}/{i}") for i in range(300)]
    assert outcomes == [(worker_id == "a", worker_id == "b") for worker_id in contents]


def test_concurrent_writers_lose_no_committed_updates(spark, output_dir):
    def write(i, worker_id):
        def apply_change(store):
            store.notes["updates"] = store.notes.get("updates", 0) + 1
            if i % 20 == 0:
                store.append(
                    "rows",
                    create_literal_df(
                        spark, [(i, worker_id)], "number int, side string"
                    ),
                )

        update(spark, output_dir, apply_change)

    run_in_two_threads(200, write)
    store = Store(spark, output_dir)
    assert store.notes["updates"] == store.version == 400
    assert to_sorted_tuples(store.read("rows")) == [
        (i, worker_id) for i in range(0, 200, 20) for worker_id in "ab"
    ]


def test_overlapping_publish_to_same_table_raises_conflict(spark, output_dir):
    first_writer = Store(spark, output_dir)
    second_writer = Store(spark, output_dir)
    first_writer.append("numbers", spark.range(1))
    second_writer.append("numbers", spark.range(1))
    first_writer.publish()
    with pytest.raises(PublishConflictError):
        second_writer.publish()


def test_active_lease_blocks_writers_and_stale_lease_expires(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(lease, "LEASE_TIME", timedelta(seconds=2))
    monkeypatch.setattr(lease, "PATIENCE", timedelta(seconds=3))
    with lease.turn(
        FileSystemClient(spark, output_dir), f"{output_dir}/_writer"
    ), pytest.raises(lease.LeaseTimeoutError):
        save(output_dir, "numbers", spark.range(1))

    stale_lease = Path(output_dir, "_writer", "0.lease")
    stale_lease.touch()
    os.utime(stale_lease, (0, time.time() - 1.5))
    assert to_sorted_tuples(save(output_dir, "numbers", spark.range(1))) == [(0,)]


def test_run_deletes_only_its_own_superseded_outputs(spark, output_dir):
    def write(row_count):
        return update(
            spark,
            output_dir,
            lambda store: store.replace("numbers", spark.range(row_count)),
        )

    previous_run_store, *current_run_stores = map(write, range(3))
    delete_superseded_outputs(*current_run_stores)
    assert (
        retired_folders(spark, output_dir, timedelta(0))
        == previous_run_store.own_writes
    )
    assert Store(spark, output_dir).read("numbers").count() == 2


def test_upsert_rewrites_only_affected_date_partitions(spark, output_dir):
    store = Store(spark, output_dir)
    store.replace(
        "station_hour",
        hours(spark, ("A", 8, 1), ("A", 9, 1), ("B", 9, 1), ("A", 10, 1)),
    )
    old_folders = store.folders("station_hour")
    updates_df = hours(spark, ("A", 9, 2), ("A", 11, 2))
    deletes_df = hours(spark, ("A", 10, 0))
    store.upsert("station_hour", updates_df, ["station_id", "hour_ts"], drop=deletes_df)
    store.publish()
    expected_df = hours(spark, ("A", 8, 1), ("A", 9, 2), ("B", 9, 1), ("A", 11, 2))
    assert to_sorted_tuples(store.read("station_hour")) == to_sorted_tuples(expected_df)
    assert store.folders("station_hour")["2026-09-08"] == old_folders["2026-09-08"]
    assert (
        retired_folders(spark, output_dir, timedelta(0))
        == old_folders["2026-09-09"] + old_folders["2026-09-10"]
    )


def test_compaction_preserves_rows_and_retains_old_files(spark, output_dir):
    for value in range(3):
        store = update(
            spark,
            output_dir,
            lambda store: store.append("station_hour", hours(spark, ("A", 9, value))),
        )
    compact(spark, output_dir)

    compacted_store = Store(spark, output_dir)
    old_folders = store.folders("station_hour")["2026-09-09"]
    assert len(compacted_store.folders("station_hour")["2026-09-09"]) == 1
    assert to_sorted_tuples(compacted_store.read("station_hour")) == to_sorted_tuples(
        store.read("station_hour")
    )
    assert retired_folders(spark, output_dir, timedelta(0)) == sorted(
        str(Path(path).parent) for path in old_folders
    )
    assert retired_folders(spark, output_dir) == []


def test_unknown_table_error_includes_table_name(spark, output_dir):
    with pytest.raises(LookupError, match="episodes"):
        Store(spark, output_dir).read("episodes")


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = session.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert session.get_checkpoint_dir(spark).removeprefix("file:") in path


def test_checkpointed_steps_retain_only_input_and_final_result(spark):
    paths = []

    def double_ids(df):
        doubled_df = session.materialize(df.selectExpr("2 * id as id"))
        paths.extend([*df.inputFiles(), *doubled_df.inputFiles()])
        return doubled_df

    result_df = session.run_checkpointed_steps(
        session.materialize(spark.range(1, 2, numPartitions=1)),
        [double_ids, double_ids],
    )
    assert to_sorted_tuples(result_df) == [(4,)]
    assert [FileSystemClient(spark, path).exists(path) for path in paths] == [
        True,
        False,
        False,
        False,
    ]


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(cluster_session)
