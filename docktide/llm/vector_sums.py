"""Distributed element-wise sum of fixed-size vectors, one per partition."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SUM_CHUNK_SIZE = 1 << 13


def sum_partition_vectors(
    df: DataFrame,
    vector_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Return the element-wise sum of the vectors that ``vector_fn`` computes for each partition.

    Vectors are split into chunks that are shuffled and summed on the executors, so the driver collects only one vector.
    """

    def to_record_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
        serialized = pa.array(
            [chunk.tobytes() for chunk in chunks.values()], pa.binary()
        )
        return pa.record_batch(
            {"first": pa.array(list(chunks), pa.int64()), "stretch": serialized}
        )

    def compute_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = vector_fn(batches).astype(np.float64).ravel()
        chunks = {
            offset: vector[offset : offset + _SUM_CHUNK_SIZE]
            for offset in range(0, size, _SUM_CHUNK_SIZE)
        }
        yield to_record_batch(
            {offset: chunk for offset, chunk in chunks.items() if chunk.any()}
        )

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for offset, chunk in zip(batch["first"].to_pylist(), batch["stretch"]):
                sums[offset] = sums.get(offset, 0) + np.frombuffer(chunk.as_buffer())
        yield to_record_batch(sums)

    schema = "first long, stretch binary"
    total = np.zeros(size)
    for offset, chunk in (
        df.mapInArrow(compute_chunks, schema)
        .repartition("first")
        .mapInArrow(sum_chunks, schema)
        .collect()
    ):
        total[offset : offset + _SUM_CHUNK_SIZE] = np.frombuffer(chunk)
    return total
