"""Data-quality assertions for sources, staging models and marts, and the suite that counts their failures."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.operators import checks

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class RowAssertion:
    """A row-level assertion. All row-level assertions on a table are evaluated in a single scan."""

    check_name: str
    column_name: str
    is_violation: Callable[[Column], Column]


@dataclass(frozen=True)
class KeyAssertion:
    """An assertion across rows or tables. ``violations`` returns rows that each carry a ``failures`` count."""

    check_name: str
    column_name: str
    violations: Callable[[DataFrame, Tables], DataFrame]


Assertions = Mapping[str, Sequence[RowAssertion | KeyAssertion]]


def not_null(column: str) -> RowAssertion:
    """Assert that the column has no nulls. This is the only assertion that a null value can fail."""
    return RowAssertion("not_null", column, F.isnull)


def accepted_range(
    column: str, low: float | None = None, high: float | None = None
) -> RowAssertion:
    """Assert that every value is within the inclusive bounds."""
    return RowAssertion(
        "accepted_range", column, lambda value: checks.is_out_of_range(value, low, high)
    )


def accepted_values(column: str, *values: object) -> RowAssertion:
    """Assert that every value is one of ``values``."""
    return RowAssertion("accepted_values", column, lambda value: ~value.isin(*values))


def unique(column: str) -> KeyAssertion:
    """Assert that the column is unique. Each duplicated value counts as one failure."""
    return KeyAssertion(
        "unique",
        column,
        lambda df, _: checks.check_unique(df, [column]).selectExpr("1L as failures"),
    )


def unique_combination(*columns: str) -> KeyAssertion:
    """Assert that the columns form a unique composite key. Each duplicated key counts as one failure."""
    return KeyAssertion(
        "unique_combination",
        ",".join(columns),
        lambda df, _: checks.check_unique_combination(df, columns).selectExpr(
            "1L as failures"
        ),
    )


def relationships(column: str, parent_table: str) -> KeyAssertion:
    """Assert that every value exists in the same column of ``parent_table``. Each orphan row counts as one failure."""

    def find_orphans(df: DataFrame, tables: Tables) -> DataFrame:
        return checks.check_relationship(
            df, column, tables[parent_table], column
        ).selectExpr("n_rows as failures")

    return KeyAssertion("relationships", column, find_orphans)


ASSERTIONS: Assertions = {
    "raw_status": [not_null("snapshot_ts"), not_null("station_id")],
    "raw_info": [not_null("station_id"), unique("station_id")],
    "clean_readings": [
        not_null("snapshot_ts"),
        not_null("station_id"),
        accepted_range("bikes", low=0),
    ],
    "clean_stations": [
        not_null("station_id"),
        unique("station_id"),
        not_null("station_name"),
    ],
    "dim_station": [
        not_null("station_id"),
        unique("station_id"),
        not_null("station_name"),
    ],
    "station_hour": [
        not_null("station_id"),
        not_null("hour_ts"),
        unique_combination("station_id", "hour_ts"),
        relationships("station_id", "dim_station"),
        accepted_range("empty_pct", 0, 100),
        accepted_range("full_pct", 0, 100),
        accepted_range("stockout_pct", 0, 100),
    ],
    "episodes": [
        not_null("station_id"),
        accepted_values("stockout_type", "empty", "full"),
        accepted_range("duration_min", low=0),
    ],
}


def get_checked_columns(
    table_name: str, assertions: Assertions = ASSERTIONS
) -> list[str]:
    """Return the columns referenced by the assertions on ``table_name``."""
    return sorted(
        {
            column
            for assertion in assertions[table_name]
            for column in assertion.column_name.split(",")
        }
    )


def count_failures(
    table_name: str, tables: Tables, assertions: Assertions = ASSERTIONS
) -> DataFrame:
    """Return one row per assertion on ``table_name``, with ``check_name``, ``column_name`` and ``failures``."""

    def build_result(
        assertion: RowAssertion | KeyAssertion, failures: Column
    ) -> Column:
        return F.struct(
            F.lit(assertion.check_name).alias("check_name"),
            F.lit(assertion.column_name).alias("column_name"),
            failures.alias("failures"),
        )

    df = tables[table_name]
    row_aggs, results = [], []
    for assertion in assertions[table_name]:
        if isinstance(assertion, RowAssertion):
            row_aggs.append(
                build_result(
                    assertion,
                    F.count_if(assertion.is_violation(F.col(assertion.column_name))),
                )
            )
        else:
            key_agg = build_result(assertion, F.expr("coalesce(sum(failures), 0)"))
            results.append(
                assertion.violations(df, tables).agg(F.array(key_agg).alias("outcomes"))
            )
    if row_aggs:
        results.append(df.agg(F.array(*row_aggs).alias("outcomes")))
    return reduce(DataFrame.unionByName, results).select(F.inline("outcomes"))


def quality_report(tables: Tables, assertions: Assertions = ASSERTIONS) -> DataFrame:
    """Run all assertions without failing fast and return one row each, with its failure count and ``passed`` flag."""
    results = {
        table_name: count_failures(table_name, tables, assertions)
        for table_name in assertions
    }
    return checks.union_table_results(results).selectExpr("*", "failures = 0 as passed")
