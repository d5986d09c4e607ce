"""Time-based table partitioning, and pruning of scans to the time ranges that a DataFrame covers."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions.clock import DAY, HOUR, time_bucket_index
from docktide.sources.schemas import PARTITION_TIME_COLUMNS, HOURLY_PARTITIONED_TABLES

# Partition values are clamped to this range so that they always sort correctly as strings.
FIRST_DAY, LAST_DAY = "0001-01-01", "9999-12-31"

# The single partition of a table that is not partitioned by time.
UNDATED_PARTITION = "all"

# Maximum number of time ranges in a scan filter. Above this, they are merged into one covering range.
_MAX_SPANS = 32

_EPOCH = datetime(1970, 1, 1)
_FIRST_HOUR, _LAST_HOUR = (
    (datetime.fromisoformat(day) - _EPOCH) // HOUR for day in (FIRST_DAY, LAST_DAY)
)


def time_partition_expr(name: str) -> Column:
    """Build a table's partition value expression: the UTC day (``2026-09-08``) or hour (``2026-09-08T14``)."""
    hour = F.least(
        F.greatest(
            time_bucket_index(PARTITION_TIME_COLUMNS[name], HOUR), F.lit(_FIRST_HOUR)
        ),
        F.lit(_LAST_HOUR),
    )
    day = F.date_from_unix_date(F.floor(hour / (DAY / HOUR)).cast("int"))
    return (
        F.concat_ws("T", day, F.lpad(F.pmod(hour, 24), 2, "0"))
        if name in HOURLY_PARTITIONED_TABLES
        else day
    )


@dataclass(frozen=True)
class Footprint:
    """A DataFrame's table partitions (``periods``), covering time predicate (``covers``) and row count (``n_rows``)."""

    periods: set[str]
    covers: Column
    # Only computed for time-partitioned tables.
    n_rows: int = 0

    @classmethod
    def of(cls, name: str, df: DataFrame) -> "Footprint":
        """Compute the footprint of ``df`` in a table. Collects one small row per distinct hour to the driver."""
        if name not in PARTITION_TIME_COLUMNS:
            return cls({UNDATED_PARTITION}, F.lit(True))
        time_col = F.col(PARTITION_TIME_COLUMNS[name])
        by_hour = df.filter(time_col.isNotNull()).groupBy(
            time_bucket_index(time_col, HOUR)
        )
        bounds_df = by_hour.agg(
            F.min(time_col).alias(PARTITION_TIME_COLUMNS[name]),
            F.max(time_col).alias("latest"),
            F.count("*").alias("n"),
        )
        bound_cols = F.unix_micros(time_col), F.unix_micros("latest")
        hourly_stats = bounds_df.select(
            time_partition_expr(name).cast("string"), *bound_cols, "n"
        ).collect()
        spans = sorted((start, end) for _, start, end, _ in hourly_stats)
        if len(spans) > _MAX_SPANS:
            spans = [(spans[0][0], spans[-1][1])]
        predicates = (
            time_col.between(*(F.timestamp_micros(F.lit(bound)) for bound in span))
            for span in spans
        )
        return cls(
            {partition for partition, *_ in hourly_stats},
            reduce(or_, predicates, F.lit(False)),
            sum(row.n for row in hourly_stats),
        )
