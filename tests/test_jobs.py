"""What the batch jobs write, and that running them again, also after a stop, does no harm."""

import json
from pathlib import Path

import pytest

from docktide.jobs import build, catalogue, collector, loads, refresh, upkeep
from docktide.plans.models import Models
from docktide.session import run_concurrently
from docktide.sources.store import Store
from docktide.streaming import ingest
from tests import golden
from tests.support import (
    add_input_file,
    assert_same_rows,
    at,
    make_reading,
    run_statement,
    station,
    to_sorted_tuples,
    write_tables,
)


def make_document(poll_id, *entries):
    body = {
        "last_updated": int(at("10:00").timestamp()) + 300 * poll_id,
        "data": {"stations": entries},
    }
    return {
        "poll_id": poll_id,
        "network_id": 1,
        "fetched_at": at(f"11:0{poll_id}"),
        "body": json.dumps(body),
    }


@pytest.mark.parametrize(
    "job",
    [
        loads.raw_tables,
        loads.status_append,
        loads.info_upsert,
        collector.collect_polls,
        collector.feed_rejects,
    ],
    ids=lambda job: job.__name__,
)
def test_a_stopped_load_shows_nothing_and_reruns_change_nothing(
    spark, awkward_dir, output_dir, monkeypatch, job
):
    def stop(store):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Store, "publish", stop)
        job(spark, awkward_dir, output_dir)
    assert Store(spark, output_dir).tables == []

    job(spark, awkward_dir, output_dir)
    once = Store(spark, output_dir)
    assert_same_rows(
        job(spark, awkward_dir, output_dir), run_statement(job.__name__, awkward_dir)
    )
    for table in once.tables:
        assert_same_rows(Store(spark, output_dir).read(table), once.read(table))


def test_rows_without_a_key_are_quarantined_once(spark, data_dir, output_dir):
    keyless = make_reading(None, "08:00", 1, 1, row_id=1, received_at=at("09:00"))
    write_tables(data_dir, status_batch=[keyless, keyless])
    assert loads.status_append(spark, data_dir, output_dir).isEmpty()
    assert to_sorted_tuples(
        Store(spark, output_dir).read("status_batch_rejects"),
        "row_id",
        "num_bikes_total",
    ) == [(1, 1)]


def test_versions_follow_the_row_ids_of_a_flood_of_simultaneous_writes(spark, data_dir):
    flood = [
        station("A", f"name {n // 700}{n % 97 == 0}", row_id=n, received_at=at("09:00"))
        for n in range(-9, 2_500)
    ]
    write_tables(
        data_dir,
        raw_info=[station("A", "name -1False")],
        info_batch=flood[::-1] + flood[:50],
    )
    assert_same_rows(
        loads.station_history(spark, data_dir),
        run_statement("station_history", data_dir),
    )


def test_the_collector_writes_both_raw_tables(spark, awkward_dir):
    store = collector.collect(spark, awkward_dir)
    for table, statement in {
        "raw_status": "collected_status",
        "raw_info": "collected_info",
    }.items():
        assert_same_rows(
            store.read(table),
            run_statement(statement, awkward_dir).select(store.read(table).columns),
        )


def test_the_stream_alone_loads_a_poll_whose_halves_come_apart(
    spark, data_dir, output_dir
):
    def land(table, poll_id):
        add_input_file(
            data_dir,
            table,
            [make_document(poll_id, {"station_id": "A", "name": f"Name {poll_id}"})],
        )

    def run():
        return to_sorted_tuples(
            ingest.stream_collect_polls(spark, data_dir, output_dir),
            "n_readings",
            "name",
        )

    for table, poll_id in [
        ("status_docs", 1),
        ("status_docs", 2),
        ("info_docs", 2),
        ("info_docs", 3),
    ]:
        land(table, poll_id)
    assert run() == [(1, "Name 2")]
    # The late poll adds its reading but does not set the name back.
    land("info_docs", 1)
    assert run() == [(2, "Name 2")]
    land("status_docs", 3)
    assert run() == [(3, "Name 3")]
    assert Store(spark, output_dir).read("pending_docs").isEmpty()


def test_two_overlapping_streams_end_equal_to_one_collector(
    spark, awkward_dir, output_dir
):
    run_concurrently(
        spark,
        *[lambda: ingest.stream_collect_polls(spark, awkward_dir, output_dir)] * 2,
    )
    for table, statement in {
        "raw_status": "collected_status",
        "raw_info": "collected_info",
    }.items():
        written = Store(spark, output_dir).read(table)
        assert_same_rows(
            written, run_statement(statement, awkward_dir).select(written.columns)
        )


def test_overlapping_collectors_lose_and_double_nothing(spark, sample_dir, output_dir):
    early, late = sorted(
        collector.overlapping_collectors(spark, sample_dir, output_dir).collect()
    )
    key = ("snapshot_ts", "station_id")
    expected = run_statement("collected_status", sample_dir)
    assert_same_rows(
        Store(spark, output_dir).read("raw_status").select(*key), expected.select(key)
    )
    assert (
        early.rows_added + late.rows_added
        == len(expected["poll_id"].drop_null())
        < early.n_keys + late.n_keys
    )
    for run in (early, late):
        assert run.rows_found == run.n_keys and 0 < run.n_loaded < run.n_polls
        assert (run.status_rows, run.info_rows) == (
            len(expected),
            len(run_statement("collected_info", sample_dir)),
        )


def test_a_new_session_sees_only_the_second_build_by_name(spark, data_dir, output_dir):
    write_tables(data_dir, raw_status=golden.READINGS, raw_info=golden.STATIONS)
    build.publish_marts(spark, data_dir, output_dir)
    add_input_file(data_dir, "raw_status", [make_reading("A", "09:00", 0, 10)])
    build.publish_marts(spark, data_dir, output_dir)
    analyst = spark.newSession()
    assert catalogue.register_tables(analyst, output_dir) == sorted(build.MARTS)
    assert to_sorted_tuples(
        analyst.sql("select duration_min from episodes where station_id = 'A'")
    ) == [(26.0,), (27.0,)]


def test_upkeep_leaves_only_merged_current_files(spark, awkward_dir, output_dir):
    accounts = upkeep.table_upkeep(
        spark, awkward_dir, output_dir, second_load_from=at("12:00")
    ).collect()
    store = Store(spark, output_dir)
    assert_same_rows(
        store.read("raw_status"), run_statement("status_append", awkward_dir)
    )
    for account in accounts:
        assert_same_rows(
            store.read(account.table_name), Models(store)[account.table_name]
        )
        assert account.rows_in_files == account.n_rows > 0
        assert (
            account.files_before
            > account.files_after
            == len(store.folders(account.table_name))
        )
    assert upkeep.compact(spark, output_dir).own_writes == []


def test_upkeep_deals_the_large_days_of_a_hub_over_even_files(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(upkeep, "FILE_ROWS", 1_000)
    time = "timestamp_seconds(id % 2 * 86400 + id) as snapshot_ts"
    rows = spark.range(0, 6_000, numPartitions=8).selectExpr(
        "'hub' as station_id", time
    )
    store = Store(spark, output_dir)
    store.append("raw_status", rows, rebalance=False)
    store.publish()

    merged = upkeep.compact(spark, output_dir).read("raw_status")
    sizes = [
        row["count"] for row in merged.groupBy("_metadata.file_path").count().collect()
    ]
    assert len(sizes) == 6 and max(sizes) < 1_500
    assert_same_rows(merged, rows)
    assert upkeep.compact(spark, output_dir).own_writes == []


def test_a_failed_poll_is_logged_and_loads_once_its_other_half_arrives(
    spark, data_dir, output_dir
):
    add_input_file(
        data_dir,
        "status_docs",
        [make_document(n, {"station_id": "A", "numBikesAvailable": n}) for n in (1, 2)],
    )
    add_input_file(
        data_dir, "info_docs", [make_document(1, {"station_id": "A", "name": "Old"})]
    )
    assert to_sorted_tuples(
        collector.collect_polls(spark, data_dir, output_dir), "poll_id", "rows_added"
    ) == [(1, 1), (2, 0)]

    add_input_file(
        data_dir, "info_docs", [make_document(2, {"station_id": "A", "name": "New"})]
    )
    assert to_sorted_tuples(
        collector.collect_polls(spark, data_dir, output_dir), "poll_id", "rows_added"
    ) == [(1, 1), (2, 1)]
    store = Store(spark, output_dir)
    assert to_sorted_tuples(store.read("poll_log"), "poll_id", "outcome") == [
        (1, "loaded"),
        (2, "info_missing"),
        (2, "loaded"),
    ]
    assert to_sorted_tuples(store.read("raw_info"), "name") == [("New",)]


@pytest.mark.parametrize(
    "job",
    [collector.collect_polls, ingest.stream_collect_polls],
    ids=lambda job: job.__name__,
)
def test_responses_saved_one_to_a_file_are_collected(spark, data_dir, output_dir, job):
    entries = {
        "status_docs": {"station_id": "é", "numBikesAvailable": 3},
        "info_docs": {"station_id": "é"},
    }
    for table, entry in entries.items():
        Path(data_dir, table).mkdir(parents=True)
        Path(data_dir, table, "7-1.json").write_text(
            make_document(1, entry)["body"].replace(",", ",\n")
        )
        Path(data_dir, table, "7-2.json.part").write_text("{")
    job(spark, data_dir, output_dir)
    store = Store(spark, output_dir)
    assert to_sorted_tuples(store.read("poll_log").drop("fetched_at")) == [
        (1, "loaded", at("10:05"), 1, 1)
    ]
    assert to_sorted_tuples(
        store.read("raw_status"), "station_id", "num_bikes_total"
    ) == [("é", 3)]


def test_the_chain_gives_the_same_list_again_on_its_own_output(
    spark, awkward_dir, output_dir
):
    first = build.feeds_to_priority_list(spark, awkward_dir, output_dir)
    assert_same_rows(
        build.feeds_to_priority_list(spark, awkward_dir, output_dir), first
    )
    store = Store(spark, output_dir)
    assert {*build.MARTS, "raw_status", "raw_info", "poll_log"} < set(store.tables)
    assert store.read("quality_report").filter("not passed").count() > 0


def test_a_failed_test_holds_back_what_depends_on_it(spark, data_dir, output_dir):
    write_tables(data_dir, raw_status=golden.READINGS, raw_info=golden.STATIONS)
    log = build.daily_build(spark, data_dir, output_dir, as_of=at("13:00"))
    assert build.build_succeeded(log)
    assert to_sorted_tuples(log.filter("table_name in ('episodes', 'raw_status')")) == [
        ("episodes", "pass", 4, 0, None),
        ("raw_status", "pass", 17, 0, "warn"),
    ]

    add_input_file(data_dir, "raw_info", [station("X", name=None)])
    log = build.daily_build(spark, data_dir, output_dir, as_of=at("13:00"))
    assert not build.build_succeeded(log)
    assert to_sorted_tuples(
        log.filter("outcome <> 'pass'"), "table_name", "outcome"
    ) == [
        ("clean_stations", "fail"),
        *((name, "skipped") for name in sorted(build.MARTS)),
    ]
    store = Store(spark, output_dir)
    assert store.read("dim_station").count() == len(golden.STATIONS)
    assert ("clean_stations", "not_null", "station_name", 1) in to_sorted_tuples(
        store.read("build_checks")
    )


REFRESH_JOBS = [
    (refresh.refresh_station_hour, "station_hour"),
    (refresh.refresh_episodes, "episodes"),
]


def test_a_delivery_leaves_both_facts_equal_to_rebuilt_ones(
    spark, awkward_dir, data_dir, output_dir
):
    loads.raw_tables(spark, awkward_dir, data_dir)
    loads.status_append(spark, awkward_dir, data_dir)
    for job, fact in REFRESH_JOBS:
        folder = f"{output_dir}/{fact}"
        assert not job(spark, awkward_dir, folder).isEmpty()
        assert job(spark, awkward_dir, folder).isEmpty()
        assert_same_rows(
            Store(spark, folder).read(fact), Models.at(spark, data_dir)[fact]
        )
        assert "raw_status" not in Store(spark, folder).tables


def test_refreshes_follow_the_collector(spark, awkward_dir, output_dir):
    loads.raw_tables(spark, awkward_dir, output_dir)
    for job, _ in REFRESH_JOBS:
        assert job(spark, output_dir, output_dir).isEmpty()
    # The collector adds readings, and names a station whose whole past now comes into scope.
    collector.collect(spark, awkward_dir, output_dir)
    for job, fact in REFRESH_JOBS:
        assert (
            not job(spark, output_dir, output_dir)
            .filter("station_id = 'unknown'")
            .isEmpty()
        )
        assert_same_rows(
            Store(spark, output_dir).read(fact), Models.at(spark, output_dir)[fact]
        )


@pytest.mark.parametrize(
    ("job", "fact"), REFRESH_JOBS, ids=[fact for _, fact in REFRESH_JOBS]
)
def test_a_published_history_takes_the_batch_too_and_counts_it_once(
    spark, awkward_tables, data_dir, output_dir, job, fact
):
    loads.raw_tables(spark, write_tables(data_dir, **awkward_tables), data_dir)
    assert_same_rows(
        job(spark, data_dir, output_dir), run_statement(job.__name__, data_dir)
    )
    loads.status_append(spark, data_dir, data_dir)
    assert job(spark, data_dir, output_dir).isEmpty()
    assert_same_rows(
        Store(spark, output_dir).read(fact), Models.at(spark, data_dir)[fact]
    )


@pytest.mark.parametrize(
    ("job", "fact"), REFRESH_JOBS, ids=[fact for _, fact in REFRESH_JOBS]
)
def test_a_refresh_notices_a_file_added_to_a_plain_history(
    spark, data_dir, output_dir, job, fact
):
    delivered = make_reading("A", "08:40", 0, 10, row_id=1, received_at=at("10:00"))
    write_tables(
        data_dir,
        raw_status=golden.READINGS,
        raw_info=golden.STATIONS,
        status_batch=[delivered],
    )
    job(spark, data_dir, output_dir)
    add_input_file(
        data_dir,
        "raw_status",
        [
            delivered,
            make_reading("A", "08:45", 0, 10),
            make_reading("C", "08:05", 1, 19),
        ],
    )
    assert set(to_sorted_tuples(job(spark, data_dir, output_dir), "station_id")) == {
        ("A",),
        ("C",),
    }
    assert_same_rows(Store(spark, output_dir).read(fact), run_statement(fact, data_dir))
