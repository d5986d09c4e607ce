"""Exact decimal rounding, half away from zero.

Floating-point quotients can round the wrong way on ties: 1.005 is stored as slightly less than 1.005. Published
rates are therefore rounded with integer arithmetic and only then converted to doubles. Arguments are SQL
expressions, so they may be aggregates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> Column:
    """Divide an integer by a positive integer, rounding to ``decimals`` places. Null if the denominator is 0."""
    scale = 10**decimals
    num, denom = f"({numerator})", f"({denominator})"
    # Divide first and scale the remainder separately, to avoid overflow on large sums.
    integer_part = f"{num} div {denom} * {scale}"
    fractional_part = f"({2 * scale}L * ({num} % {denom}) + if({num} < 0, -{denom}, {denom})) div (2L * {denom})"
    return F.expr(
        f"if({denom} = 0, null, ({integer_part} + {fractional_part}) / {scale})"
    )


def rounded_pct(part: str, total: str, decimals: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to ``decimals`` places."""
    return rounded_ratio(f"100L * ({part})", total, decimals)


def to_hundredths_sql(column: str) -> str:
    """Return SQL that converts a value rounded to two decimal places to an exact integer number of hundredths."""
    return f"bigint(rint({column} * 100))"


def to_tenths_sql(column: str) -> str:
    """Return SQL that converts a value rounded to one decimal place to an exact integer number of tenths."""
    return f"bigint(rint({column} * 10))"
