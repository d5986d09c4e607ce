"""Tests that the number of sort tasks, rather than their size, grows with the input and that results are unchanged."""

import re

import pytest

from docktide.operators import sequences
from docktide.plans import analysis, marts
from docktide.sources.files import get_input_bytes
from docktide.sources.store import Store
from tests.support import assert_same_rows, run_statement
from tests.test_plans import get_query_plan


@pytest.mark.parametrize(
    "query",
    [
        analysis.gap_rule_sensitivity,
        marts.episode_readings,
        marts.episode_numbers,
        analysis.stockout_risk_by_fill,
        analysis.station_flows,
        analysis.lost_rides,
        marts.episode_starts,
        marts.reading_ends,
    ],
)
def test_sort_partition_count_scales_with_input_size(
    spark, awkward_dir, monkeypatch, query
):
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        sequences,
        "TASK_BYTES",
        get_input_bytes(Store(spark, awkward_dir).read("raw_status")) // num_partitions
        + 1,
    )
    result_df = query(spark, awkward_dir)
    shuffles = re.findall(
        r"(?:slice|_lane), (\d+)\), (REPARTITION\w+)", get_query_plan(result_df)
    )
    assert set(shuffles) == {(str(num_partitions), "REPARTITION_BY_NUM")}
    assert_same_rows(result_df, run_statement(query.__name__, awkward_dir))
