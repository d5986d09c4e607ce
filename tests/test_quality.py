"""Tests that data quality assertions pass on clean tables and detect injected invalid rows."""

import pytest

from docktide.operators import assertions, checks
from docktide.plans.models import Models
from docktide.session import materialize
from tests.support import at, to_sorted_tuples


@pytest.fixture(scope="module")
def clean(spark, golden_dir):
    models = Models.at(spark, golden_dir)
    return {name: materialize(models[name]) for name in assertions.ASSERTIONS}


def test_all_23_assertions_pass_on_clean_tables(clean):
    assert (
        to_sorted_tuples(assertions.quality_report(clean), "failures", "passed")
        == [(0, True)] * 23
    )


def test_every_assertion_detects_invalid_rows(spark, clean):
    station_a = {"station_id": "A", "station_name": "", "name": ""}
    rates = [
        dict.fromkeys(["empty_pct", "full_pct", "stockout_pct"], rate)
        for rate in (-0.01, 0.0, 100.0, 100.01)
    ]
    injected_rows = {
        "raw_status": [{}],
        "raw_info": [{}, {}, station_a, station_a],
        "clean_readings": [{"bikes": -1}],
        "clean_stations": [{}, station_a],
        "dim_station": [{}, station_a, station_a],
        "station_hour": [
            {},
            {},
            *({"station_id": "X", "hour_ts": at("08:00"), **rate} for rate in rates),
        ],
        "episodes": [
            {},
            {"station_id": "A", "stockout_type": "broken", "duration_min": -0.1},
        ],
    }
    invalid_tables = {
        name: df.union(spark.createDataFrame(injected_rows[name], df.schema))
        for name, df in clean.items()
    }
    failure_counts = {
        row[:3]: row[3]
        for row in to_sorted_tuples(assertions.quality_report(invalid_tables))
    }
    expected_overrides = {
        ("raw_info", "not_null", "station_id"): 2,
        ("station_hour", "not_null", "station_id"): 2,
        ("station_hour", "not_null", "hour_ts"): 2,
        ("station_hour", "unique_combination", "station_id,hour_ts"): 2,
        ("station_hour", "relationships", "station_id"): 4,
        **{("station_hour", "accepted_range", column): 2 for column in rates[0]},
    }
    assert len(failure_counts) == 23
    assert failure_counts == dict.fromkeys(failure_counts, 1) | expected_overrides


def test_range_bounds_can_be_exclusive(spark):
    df = spark.range(5).selectExpr("id as row_id", "id as value")
    out_of_range_df = checks.check_range(
        df, ["value"], ["row_id"], low=1, high=3, inclusive=False
    )
    assert to_sorted_tuples(out_of_range_df, "bad_value") == [(0,), (1,), (3,), (4,)]
