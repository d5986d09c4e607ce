"""Column helpers for operators implemented entirely as native Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PREFIX_SUM_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it repeatedly or inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from zero (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def total(numbers: Column, start: int | float = 0) -> Column:
    """Sum an array. The result has the same type as ``start``."""
    return F.aggregate(numbers, F.lit(start), lambda acc, x: acc + x)


def exclusive_prefix_sums(numbers: Column) -> Column:
    """Return the sum of the preceding elements for each element of an integer array.

    Appending to an array copies it, so the sums are computed in small blocks rather than in one long fold.
    """

    def scan_block(block: Column, start: Column) -> Column:
        sums = F.aggregate(
            block,
            F.array(start),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )
        return F.slice(sums, 1, F.size(block))

    def split_into_blocks(values: Column) -> Column:
        block_indices = index_range(
            F.ceil(F.size(values) / _PREFIX_SUM_BLOCK_SIZE).cast("int")
        )
        return F.transform(
            block_indices,
            lambda i: F.slice(
                values, i * _PREFIX_SUM_BLOCK_SIZE + 1, _PREFIX_SUM_BLOCK_SIZE
            ),
        )

    def scan_all_blocks(blocks: Column) -> Column:
        offsets = let(
            F.transform(blocks, lambda block: total(block)),
            lambda sums: scan_block(sums, F.lit(0)),
        )
        return F.flatten(F.zip_with(blocks, offsets, scan_block))

    return let(let(numbers, split_into_blocks), scan_all_blocks)
