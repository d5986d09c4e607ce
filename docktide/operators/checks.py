"""Generic data-quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_out_of_range(
    value: Column, low: float | None, high: float | None, inclusive: bool = True
) -> Column:
    """Return whether ``value`` is outside the bounds. Nulls are never flagged."""
    out_of_range = F.lit(False)
    if low is not None:
        out_of_range |= value < low if inclusive else value <= low
    if high is not None:
        out_of_range |= value > high if inclusive else value >= high
    return out_of_range


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda acc, condition: acc | condition, conditions)


def _find_invalid_cells(
    df: DataFrame,
    columns: Sequence[str],
    is_invalid: Callable[[Column], Column],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return one row per invalid cell. Filtering before the unpivot lets the scan skip row groups with none."""
    invalid_rows = df.filter(_any_of(is_invalid(F.col(name)) for name in columns))
    cells = invalid_rows.unpivot(
        list(keep_cols), list(columns), "column_name", "bad_value"
    )
    return cells.filter(is_invalid(F.col("bad_value")))


def check_not_null(
    df: DataFrame, columns: Sequence[str], identify_by: Sequence[str]
) -> DataFrame:
    """Count the nulls in ``columns``, grouped by column name and the ``identify_by`` key."""
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in columns))
    )
    return (
        df.filter(_any_of(F.isnull(name) for name in columns))
        .select(F.explode(null_columns).alias("column_name"), *identify_by)
        .groupBy("column_name", *identify_by)
        .agg(F.expr("count(*) as n_rows"))
    )


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate non-null values, checking each of ``columns`` independently."""
    values = df.unpivot([], list(columns), "column_name", "repeated_value").filter(
        "repeated_value is not null"
    )
    return check_unique_combination(values, ["column_name", "repeated_value"])


def check_unique_combination(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate combinations of ``columns`` with their counts and ``extra_aggs``. Nulls compare as equal."""
    return (
        df.groupBy(*columns)
        .agg(F.expr("count(*) as n_rows"), *extra_aggs)
        .filter("n_rows > 1")
    )


def check_relationship(
    df: DataFrame, column: str, parent: DataFrame, parent_key: str, *extra_aggs: Column
) -> DataFrame:
    """Return the non-null values of ``column`` missing from ``parent``, with their counts and ``extra_aggs``."""
    foreign_keys = (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.expr("count(*) as n_rows"), *extra_aggs)
    )
    return foreign_keys.join(
        parent.select(F.col(parent_key).alias(column)), column, "left_anti"
    )


def check_range(
    df: DataFrame,
    columns: Sequence[str],
    identify_by: Sequence[str],
    low: float | None = None,
    high: float | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Return out-of-range values, one row per cell."""
    return _find_invalid_cells(
        df,
        columns,
        lambda value: is_out_of_range(value, low, high, inclusive),
        identify_by,
    )


def check_accepted_values(
    df: DataFrame,
    columns: Sequence[str],
    accepted_values: Sequence[object],
    *extra_aggs: Column
) -> DataFrame:
    """Return the distinct non-null values not in ``accepted_values``, with their counts and ``extra_aggs``."""
    other_cols = [name for name in df.columns if name not in columns]
    invalid_cells = _find_invalid_cells(
        df, columns, lambda value: ~value.isin(*accepted_values), other_cols
    )
    return invalid_cells.groupBy("column_name", "bad_value").agg(
        F.expr("count(*) as n_rows"), *extra_aggs
    )


def union_table_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the results of one check across several tables, prepending a ``table_name`` column."""
    labelled = (
        df.select(F.lit(table_name).alias("table_name"), "*")
        for table_name, df in results.items()
    )
    return reduce(DataFrame.unionByName, labelled)
