"""Tests for JDBC warehouse writes, using an embedded in-process database."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from docktide.sources import warehouse
from docktide.sources.warehouse import Warehouse
from tests.support import assert_same_rows, at, to_sorted_tuples


@pytest.fixture
def embedded(spark, monkeypatch):
    monkeypatch.delenv(warehouse.URL_ENV_VAR, raising=False)
    return Warehouse.from_settings(spark)


def test_values_round_trip_and_second_write_overwrites_first(spark, embedded):
    schema = "station_id string, name string, seen_ts timestamp, rate double, is_active boolean"
    rows = [
        ("7", "Île 😀" * 20_000, at("08:00:00.000001"), 0.1, True),
        ("7 ", "", None, None, None),
    ]
    mart_df = spark.createDataFrame(
        [*rows, ("07", None, at("08:00"), -1.5, False)], schema
    )
    embedded.replace({"awkward_values": mart_df.limit(1)})
    embedded.replace({"awkward_values": mart_df})
    assert_same_rows(embedded.read("awkward_values"), mart_df)


def test_dst_overlap_timestamps_round_trip_and_non_finite_values_are_counted(
    spark, embedded
):
    jvm_time_zone = spark._jvm.java.util.TimeZone
    original_zone = jvm_time_zone.getDefault()
    rates = map(float, ["nan", "-inf", "1"])
    rows = [
        (datetime(2026, 10, 25, hour, 30, tzinfo=UTC), rate)
        for hour, rate in enumerate(rates)
    ]
    mart_df = spark.createDataFrame(rows, "seen_ts timestamp, rate double")
    jvm_time_zone.setDefault(jvm_time_zone.getTimeZone("Europe/Paris"))
    try:
        embedded.replace({"clock_change": mart_df})
        assert to_sorted_tuples(embedded.read("clock_change")) == [
            (rows[0][0], None),
            (rows[1][0], None),
            rows[2],
        ]
    finally:
        jvm_time_zone.setDefault(original_zone)
    assert mart_df.agg(warehouse.count_non_finite(mart_df)).first()[0] == 2


def test_failed_write_leaves_tables_unchanged(spark, embedded):
    embedded.replace({"first_table": spark.range(1), "second_table": spark.range(1)})
    failing_df = spark.range(1).select(
        F.raise_error("source failed").cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="source failed"):
        embedded.replace({"first_table": spark.range(5), "second_table": failing_df})
    assert to_sorted_tuples(embedded.read("first_table")) == [(0,)]


def test_url_and_credentials_are_read_from_environment(spark, monkeypatch):
    # The URL and password are dummy values; no connection is opened.
    monkeypatch.setenv(
        warehouse.URL_ENV_VAR, "jdbc:postgresql://warehouse.invalid/marts"
    )
    monkeypatch.setenv(warehouse.CREDENTIAL_ENV_VARS["password"], "made-up")
    configured_warehouse = Warehouse.from_settings(spark)
    assert configured_warehouse.url.endswith("/marts")
    assert configured_warehouse.properties["password"] == "made-up"
    assert "made-up" not in repr(configured_warehouse)


def test_cluster_requires_warehouse_url(spark, monkeypatch):
    monkeypatch.delenv(warehouse.URL_ENV_VAR, raising=False)
    monkeypatch.setattr(warehouse, "is_single_process", lambda spark: False)
    with pytest.raises(RuntimeError, match=warehouse.URL_ENV_VAR):
        Warehouse.from_settings(spark)
