"""Tests that every query with a SQL equivalent returns the same rows as its SQL statement."""

import pytest

from docktide.catalog import discover_queries
from docktide.statements import list_statement_names
from tests.support import assert_same_rows, run_statement

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & list_statement_names())
FIXED_ROW_COUNTS = {"overlapping_collectors": 2, "table_upkeep": 5}


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_statement(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(QUERIES[name](spark, data_dir), run_statement(name, data_dir))


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - set(QUERIES_WITH_SQL) - FIXED_ROW_COUNTS.keys())
)
def test_queries_without_sql_return_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("name", FIXED_ROW_COUNTS)
def test_summary_queries_return_zero_counts_on_empty_tables(spark, empty_dir, name):
    assert [row[1:4] for row in QUERIES[name](spark, empty_dir).collect()] == [
        (0, 0, 0)
    ] * FIXED_ROW_COUNTS[name]
