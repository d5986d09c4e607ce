"""Tests for physical plan properties that determine performance at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from docktide.operators import episodes, sequences, skew, staging, stations
from docktide.plans import analysis, ingestion, marts, monitoring, quality, reports
from docktide.session import materialize
from docktide.sources.schemas import READING_KEY
from docktide.sources.store import Store
from tests.support import at, make_reading, to_sorted_tuples, write_tables


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return re.sub(r"#\d+L?", "", buffer.getvalue())


@pytest.mark.parametrize(
    "query",
    [
        marts.episodes,
        marts.episode_readings,
        analysis.station_flows,
        analysis.stockout_risk_by_fill,
        analysis.gap_rule_sensitivity,
        monitoring.service_interruptions,
        monitoring.frozen_counter_spells,
    ],
)
def test_windows_use_slices_and_run_in_jvm(spark, sample_dir, query):
    plan = get_query_plan(query(spark, sample_dir))
    windows = re.findall(r"windowspecdefinition\((.*?) ASC", plan)
    assert windows
    assert all("slice" in window or "_lane" in window for window in windows)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_unused_episode_numbers_are_not_computed(spark, sample_dir):
    assert "_behind" in get_query_plan(marts.episodes(spark, sample_dir))
    assert "_behind" not in get_query_plan(reports.dashboard_totals(spark, sample_dir))


@pytest.mark.parametrize(
    ("query", "scans"), [(marts.episodes, 2), (marts.episode_readings, 3)]
)
def test_readings_scan_count(spark, sample_dir, monkeypatch, query, scans):
    captured_dfs = []
    for module in (stations, sequences):
        monkeypatch.setattr(
            module, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
        )
    captured_dfs.append(query(spark, sample_dir))
    final_plan = ""
    for df in captured_dfs:
        df.toArrow()
        final_plan += (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("Initial Plan")[0]
        )
    assert final_plan.count("FileScan parquet [snapshot_ts") == scans
    assert "ShuffledHashJoin" not in final_plan


def test_predicate_pushdown_and_column_pruning(spark, sample_dir):
    coverage_plan = get_query_plan(monitoring.collection_coverage(spark, sample_dir))
    assert "GreaterThanOrEqual(snapshot_ts" in coverage_plan
    assert "ReadSchema: struct<snapshot_ts:timestamp>" in coverage_plan
    assert "EqualTo(is_renting,1)" in get_query_plan(
        marts.station_hour(spark, sample_dir)
    )
    assert "LessThan(num_bikes_total,0)" in get_query_plan(
        quality.check_range(spark, sample_dir)
    )


def test_top_stockout_stations_pushes_down_time_filter_and_avoids_global_sort(
    spark, sample_dir
):
    plan = get_query_plan(reports.top_stockout_stations(spark, sample_dir))
    assert "GreaterThanOrEqual(snapshot_ts" in plan
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_hourly_priorities_applies_group_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 15, Partial" in get_query_plan(
        reports.hourly_priorities(spark, sample_dir)
    )


@pytest.mark.parametrize("query", [ingestion.status_flatten, ingestion.info_flatten])
def test_json_document_is_parsed_once(spark, sample_dir, query):
    assert get_query_plan(query(spark, sample_dir)).count("parseJson") == 1


@pytest.mark.parametrize(
    "operator",
    [episodes.episodes, episodes.episode_readings, stations.in_scope_readings],
)
def test_hot_key_does_not_skew_partitions_without_broadcast(
    spark, monkeypatch, operator
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 500)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    readings_df = session.range(30_000).selectExpr(
        "'hub' as station_id",
        "timestamp_seconds(id) as snapshot_ts",
        "timestamp(null) as last_reported",
        "int(id % 2) as bikes",
        "5 as docks",
        "true as is_operating",
    )
    skewed_df = materialize(staging.stockout_flags(readings_df))
    result_df = operator(skewed_df, skewed_df.select("station_id").distinct())
    partition_sizes = [
        row["count"]
        for row in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_delivery_conflicts_avoids_shuffling_history_without_broadcast(spark, data_dir):
    def count_shuffled_rows():
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("conflicts"))
        stages = {
            stage
            for job in jobs
            for stage in job.stageIds
            if tracker.getStageInfo(stage)
        }
        return sum(
            sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
            for stage in stages
        )

    existing_rows = [make_reading(str(i), "08:00", 1, 2) for i in range(5_000)]
    batch_rows = [make_reading("7", "08:00", 3, 0, row_id=1, received_at=at("09:00"))]
    write_tables(data_dir, raw_status=existing_rows, status_batch=batch_rows)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "conflicts")
    try:
        assert to_sorted_tuples(
            ingestion.delivery_conflicts(session, data_dir), "station_id", "kept_bikes"
        ) == [("7", 1)]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < count_shuffled_rows() < 100


def test_new_key_lookup_avoids_shuffling_history_without_broadcast(
    spark, data_dir, monkeypatch
):
    def count_shuffled_rows(node):
        node_count = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_count + sum(
            count_shuffled_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    monkeypatch.setattr(skew, "BROADCAST_ROWS", 50)
    existing_rows = [make_reading(str(i), "08:00", 1, 2) for i in range(20_000)]
    batch_rows = [make_reading(str(i), "08:00", 3, 0) for i in range(19_950, 20_050)]
    null_key_rows = [make_reading(None, "08:00", 3, 0), make_reading("7", None, 3, 0)]
    write_tables(
        data_dir,
        raw_status=existing_rows + existing_rows[-9:] + null_key_rows,
        status_batch=2 * batch_rows + null_key_rows,
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    store = Store(session, data_dir)
    new_df = store.missing("raw_status", store.read("status_batch"), READING_KEY)
    expected = [*2 * list(range(20_000, 20_050)), None, 7]
    assert sorted(str(row.station_id) for row in new_df.collect()) == sorted(
        map(str, expected)
    )
    assert 0 < count_shuffled_rows(new_df._jdf.queryExecution().executedPlan()) < 1_000
