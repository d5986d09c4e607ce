"""Skew-resistant window operations that never put all rows of a key into one task.

A window partitioned by station creates a straggler task when a hub holds a third of the readings. Here each
key's rows are split into *slices* of consecutive rows. Windows run within each slice, and a second window over
one or two rows per slice propagates results between slices. Results do not depend on the slice boundaries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from docktide.functions.clock import DAY, floor_micros
from docktide.operators.skew import heavy_groups
from docktide.session import materialize
from docktide.sources.files import get_input_bytes

# Row count above which a key's day is split into several slices. Five-minute polling gives 288 rows a day.
DENSE_DAY_ROWS = 2_000

# Maximum distinct timestamps per slice, enforced for any distribution by capping the slice width in microseconds.
MAX_SLICE_ROWS = 1_000_000

# Input file bytes sorted per task: about a million readings, which take many times this size in memory.
TASK_BYTES = 8 << 20

# Sentinel slice that sorts before all others, for rows that must come first regardless of timestamp.
FIRST_SLICE = -(2**62)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _plan_task_metadata(df: DataFrame) -> dict[str, int]:
    """Return ``slice`` metadata with a task count for ``TASK_BYTES`` per task, rounded up to full waves.

    The metadata is empty if a single wave (one task per core) is enough.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(get_input_bytes(df) / (num_cores * TASK_BYTES))
    return {"tasks": num_waves * num_cores} if num_waves > 1 else {}


def get_planned_task_count(sliced_df: DataFrame) -> int | None:
    """Return the task count planned for a large input, or None to use the session default."""
    return sliced_df.schema["slice"].metadata.get("tasks")


def repartition_by_slice(sliced_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` and slice. Larger inputs get more partitions rather than larger ones."""
    num_tasks = get_planned_task_count(sliced_df)
    return (
        sliced_df.repartition(num_tasks, *keys, "slice")
        if num_tasks
        else sliced_df.repartition(*keys, "slice")
    )


def _join_slice_stats(
    sliced_df: DataFrame, slice_stats_df: DataFrame, key: str
) -> DataFrame:
    """Join per-slice statistics to the rows, reusing the shuffle that the per-slice window requires."""
    return repartition_by_slice(sliced_df, key).join(slice_stats_df, [key, "slice"])


def compute_daily_stats(
    df: DataFrame, key: str, time: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the statistics that ``assign_time_slices`` needs, plus any ``extra_aggs``, per key and UTC day."""
    micros = F.unix_micros(time)
    sample_aggs = F.min_by(micros, F.xxhash64(time)).alias("_pivot"), F.max_by(
        micros, F.xxhash64(time)
    ).alias("_other")
    by_day = df.groupBy(key, floor_micros(time, DAY).alias("_day"))
    return by_day.agg(
        F.count("*").alias("_rows"),
        (F.max(micros) - F.min(micros) + 1).alias("_span"),
        *sample_aggs,
        *extra_aggs,
    )


def assign_time_slices(
    df: DataFrame, key: str, time: str, daily_stats_df: DataFrame | None = None
) -> DataFrame:
    """Add ``slice``, a number that is non-decreasing in ``time`` within each key.

    By default a slice is one UTC day of a key. A dense day of n rows is split into about sqrt(n) equal intervals.
    If two hash-sampled rows are less than one interval apart, the day is treated as a burst and is instead split
    into intervals that widen with their distance from one of those rows. For any distribution, a slice has at most
    ``MAX_SLICE_ROWS`` distinct timestamps.
    Pass an existing ``compute_daily_stats`` result as ``daily_stats_df`` to avoid an extra scan.

    The planned task count is stored in the column metadata, so that downstream steps can share one shuffle.
    """
    group_hash = F.xxhash64(key, "_day")
    dated_df = df.withColumns(
        {"_at": F.unix_micros(time), "_day": floor_micros(time, DAY)}
    ).withColumn("_group", group_hash)
    daily_stats_df = (
        compute_daily_stats(df, key, time) if daily_stats_df is None else daily_stats_df
    ).withColumn("_group", group_hash)
    max_width = f"if(_rows > {MAX_SLICE_ROWS}, {MAX_SLICE_ROWS}, null)"
    dense_days_df = heavy_groups(daily_stats_df, DENSE_DAY_ROWS).selectExpr(
        "_group",
        f"least(ceil(_span / sqrt(_rows)), {max_width}) as _width",
        "if(abs(_pivot - _other) < _span / sqrt(_rows), _pivot, null) as _burst",
        "int(log2(_rows) / 2) - 1 as _kept_bits",
        f"int(log2({max_width})) as _most_bits",
    )
    shift_bits = (
        "least(greatest(int(log2(abs(_at - _burst))) - _kept_bits, 0), _most_bits)"
    )
    burst_slice_start = (
        f"_burst + shiftleft(shiftright(_at - _burst, {shift_bits}), {shift_bits})"
    )
    slice_start = F.expr(
        f"greatest(coalesce({burst_slice_start}, _at - (_at - _day) % _width), _day)"
    )
    return dated_df.join(F.broadcast(dense_days_df), "_group", "left").select(
        *df.columns, slice_start.alias("slice", metadata=_plan_task_metadata(df))
    )


def split_ties(
    sliced_df: DataFrame, key: str, time: str, tiebreak_col: str
) -> DataFrame:
    """Add ``part``, which buckets large single-timestamp slices by the numeric ``tiebreak_col`` and is 0 otherwise."""
    hashed_df = sliced_df.withColumn("_group", F.xxhash64(key, "slice"))
    sizes_df = hashed_df.groupBy("_group").agg(
        F.expr(f"if(min({time}) = max({time}), count(*), 0) as _rows"),
        F.expr(f"double(max({tiebreak_col})) - min({tiebreak_col}) + 1 as _span"),
    )
    widths_df = heavy_groups(sizes_df, DENSE_DAY_ROWS).selectExpr(
        "_group", "ceil(_span / sqrt(_rows)) as _width"
    )
    return hashed_df.join(F.broadcast(widths_df), "_group", "left").selectExpr(
        *sliced_df.columns, f"coalesce({tiebreak_col} div _width, 0) as part"
    )


def with_nearest_non_null(
    sliced_df: DataFrame,
    key: str,
    time: str,
    before: Mapping[str, str] | None = None,
    after: Mapping[str, str] | None = None,
    among: DataFrame | None = None,
    reused: bool = False,
) -> DataFrame:
    """Add the previous or next non-null value of the given columns within each key.

    ``before`` and ``after`` map output column names to source columns. Timestamps must be unique within a
    key. ``among`` restricts the result to the keys it contains, filtering slices rather than individual rows.
    Set ``reused`` if the result is read more than once, to materialize the slice boundary values.
    """
    lookups = [
        (name, column, "max_by", "lag") for name, column in (before or {}).items()
    ]
    lookups += [
        (name, column, "min_by", "lead") for name, column in (after or {}).items()
    ]

    boundaries_df = sliced_df.groupBy(key, "slice").agg(
        *(
            F.expr(f"{agg_fn}({col}, if({col} is null, null, {time})) as {name}")
            for name, col, agg_fn, _ in lookups
        )
    )
    if among is not None:
        boundaries_df = boundaries_df.join(among, key, "left_semi")
    key_window = f"ignore nulls over (partition by {key} order by slice)"
    fallback_df = boundaries_df.selectExpr(
        key,
        "slice",
        *(
            f"{offset_fn}({name}) {key_window} as {name}"
            for name, *_, offset_fn in lookups
        ),
    )

    slice_window = f"ignore nulls over (partition by {key}, slice order by {time})"
    return _join_slice_stats(
        sliced_df, materialize(fallback_df) if reused else fallback_df, key
    ).selectExpr(
        *sliced_df.columns,
        *(
            f"coalesce({offset_fn}({col}) {slice_window}, {name}) as {name}"
            for name, col, _, offset_fn in lookups
        ),
    )


def with_running_total(
    sliced_df: DataFrame, key: str, time: str, value: str, name: str
) -> DataFrame:
    """Add ``name``, the cumulative sum of ``value`` per key, including the current row.

    The input is scanned twice but shuffled once, which suits tables as large as the readings.
    """
    key_window = _cumulative_window(Window.partitionBy(key).orderBy("slice"))
    totals_df = sliced_df.groupBy(key, "slice").agg(F.sum(value).alias("_total"))
    offsets_df = totals_df.select(
        key,
        "slice",
        (F.sum("_total").over(key_window) - F.col("_total")).alias("_carried"),
    )

    slice_window = _cumulative_window(Window.partitionBy(key, "slice").orderBy(time))
    joined_df = _join_slice_stats(sliced_df, offsets_df, key)
    return joined_df.select(
        *sliced_df.columns,
        (F.col("_carried") + F.sum(value).over(slice_window)).alias(name),
    )


def with_row_number(
    sliced_df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add ``name``, the 1-based row number within ``keys``, ordered by slice and then by ``order``.

    The last row of each slice holds the slice's row count. A cumulative sum over those rows gives each
    slice's offset, which is added to the row numbers within the slice.
    """
    partition_cols = ", ".join(keys)
    order_cols = ", ".join(order)
    slice_window = f"over (partition by {partition_cols}, slice order by {order_cols})"
    offset_window = f"over (partition by {partition_cols}, if(_is_last, null, slice) order by slice rows unbounded preceding)"
    return (
        sliced_df.selectExpr(
            "*",
            f"row_number() {slice_window} as _rank",
            f"lead(slice) {slice_window} is null as _is_last",
        )
        .selectExpr(
            "*", f"if(_is_last, sum(_rank) {offset_window} - _rank, null) as _earlier"
        )
        .selectExpr(
            *sliced_df.columns,
            f"max(_earlier) over (partition by {partition_cols}, slice) + _rank as {name}",
        )
    )
