"""Skew-resistant joins and per-key deduplication, for data where one key holds a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum row count for broadcasting a narrow lookup table.
BROADCAST_ROWS = 500_000

# Maximum number of groups treated as skewed. Any other group holds less than 1 / HEAVY_GROUPS of all rows
# and is not split, so this limit affects performance but never the result.
HEAVY_GROUPS = 100_000

# Target number of rows per key and salt bucket in a salted join.
ROWS_PER_SALT = 200_000

# Maximum number of keys in an IN filter pushed down to the scan.
MAX_PUSHDOWN_KEYS = 1_000

# 64-bit words and keys per Bloom filter block, giving a false positive rate of about 1%.
_FILTER_WORDS, _FILTER_KEYS = 8, 32


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` to the ``key`` values in ``keys_df`` if few enough to push down; otherwise return all rows."""
    key_values = [
        row[0]
        for row in keys_df.select(key).distinct().limit(MAX_PUSHDOWN_KEYS + 1).collect()
    ]
    return (
        rows.filter(F.col(key).isin(key_values))
        if len(key_values) <= MAX_PUSHDOWN_KEYS
        else rows
    )


def prefilter_by_membership(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], num_keys: int
) -> DataFrame:
    """Filter ``rows`` with a Bloom filter on the ``keys`` of ``keys_df``, without shuffling ``rows``.

    Use this before an exact join with a table too large to broadcast. All matching rows are kept, along with some
    false positives. The broadcast filter is sized for ``num_keys`` keys and capped at ``BROADCAST_ROWS`` blocks,
    beyond which the false positive rate grows with the number of keys.
    """
    key_hash = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    num_blocks = max(min(num_keys // _FILTER_KEYS, BROADCAST_ROWS), 1)
    block_index = F.expr(f"shiftrightunsigned(_hash, 24) % {num_blocks}")
    word_index = f"int(pmod(shiftright(_hash, 18), {_FILTER_WORDS}))"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
    )

    word_aggs = ", ".join(
        f"bit_or(if({word_index} = {i}, {bit_mask}, 0L))" for i in range(_FILTER_WORDS)
    )
    # Shuffle the hashes before aggregating, as they are smaller than a full partial filter from every task.
    hashes_df = (
        keys_df.select(key_hash.alias("_hash"))
        .withColumn("_block", block_index)
        .repartition("_block")
    )
    bloom_filter_df = hashes_df.groupBy("_block").agg(
        F.expr(f"array({word_aggs}) as _words")
    )
    probe_df = (
        rows.withColumn("_hash", key_hash)
        .withColumn("_block", block_index)
        .join(F.broadcast(bloom_filter_df), "_block")
    )
    return probe_df.filter(f"(~_words[{word_index}] & ({bit_mask})) = 0").select(
        *rows.columns
    )


def heavy_groups(sizes_df: DataFrame, min_rows: int) -> DataFrame:
    """Return the largest groups with more than ``min_rows`` rows, limited so the result can be broadcast.

    ``sizes_df`` has one fixed-width row per group, with its hash ``_group`` and its row count ``_rows``.
    """
    return (
        sizes_df.filter(f"_rows > {min_rows}")
        .orderBy(F.desc("_rows"), "_group")
        .limit(HEAVY_GROUPS)
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting skewed keys to distribute their rows across tasks.

    The salt is a hash of ``spread_by``, so it is deterministic across task retries. A skewed key's rows in
    ``table`` are replicated for each salt value. Other keys are neither split nor replicated.
    """
    group_hash = F.xxhash64(*keys)
    sizes_df = rows.groupBy(group_hash.alias("_group")).agg(F.count("*").alias("_rows"))
    salt_counts_df = heavy_groups(sizes_df, ROWS_PER_SALT).selectExpr(
        "_group", f"ceil(_rows / {ROWS_PER_SALT}) as _shares"
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_group", group_hash)
            .join(F.broadcast(salt_counts_df), "_group", "left")
            .fillna(1, "_shares")
        )

    salted_df = with_salt_count(rows).select(
        *rows.columns, F.pmod(F.xxhash64(spread_by), "_shares").alias("_salt")
    )
    replicated_df = with_salt_count(table).select(
        *table.columns, F.expr("explode(sequence(0L, _shares - 1)) as _salt")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    max_table_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table``, using a broadcast join if it is small and ``salted_join`` otherwise.

    Pass an upper bound as ``max_table_rows`` to avoid counting the table.
    """
    table_row_count = table.count() if max_table_rows is None else max_table_rows
    if table_row_count <= BROADCAST_ROWS:
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, spread_by, how)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    max_groups: int,
    *agg_exprs: str,
) -> DataFrame:
    """Add per-group SQL aggregates to each row, avoiding a window that would put a whole group in one task.

    Adaptive query execution cannot split a skewed join with an aggregate on the same keys, so this uses
    ``lookup_join``.
    """
    aggregates_df = rows.groupBy(*keys).agg(*map(F.expr, agg_exprs))
    return lookup_join(rows, aggregates_df, keys, spread_by, max_table_rows=max_groups)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order`` for each key, using partial aggregation before the shuffle."""
    return _select_one_per_key(rows, keys, order, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the largest ``order`` for each key."""
    return _select_one_per_key(rows, keys, order, F.max_by)


def _select_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    non_key_struct = F.struct(*(name for name in rows.columns if name not in keys))
    deduplicated_df = rows.groupBy(*keys).agg(
        agg_fn(non_key_struct, F.struct(*order)).alias("_row")
    )
    return deduplicated_df.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )
