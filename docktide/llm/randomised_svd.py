"""Truncated SVD of a sparse matrix whose rows are stored in a DataFrame.

Implements the randomised subspace iteration of Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011).
Rows are never collected to the driver. Each pass broadcasts a basis and aggregates one matrix of the same shape.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docktide.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets
from docktide.llm.vector_sums import sum_partition_vectors

OVERSAMPLING = 16
_ROW_BATCH_SIZE = 64


def randomised_svd(
    rows: DataFrame, n_columns: int, rank: int, n_passes: int = 3
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``rank`` singular values in descending order, and their right singular vectors as columns.

    Each row has either ``columns`` and ``weights`` arrays, or the ``entries`` column from ``pack_sparse_rows``.
    Components with a numerically zero singular value are dropped.
    """
    sketch = np.random.default_rng(0).standard_normal(
        (n_columns, min(rank + OVERSAMPLING, n_columns))
    )
    for _ in range(n_passes):
        basis = np.linalg.qr(sketch).Q
        sketch = _gram_product(rows, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[::-1][:rank]
    return np.sqrt(eigenvalues[top_indices]), basis @ eigenvectors[:, top_indices]


def pack_sparse_rows(
    columns: np.ndarray, weights: np.ndarray, offsets: np.ndarray, n_columns: int
) -> pa.RecordBatch:
    """Pack each sparse row into a binary ``entries`` value. Spark copies binary in bulk, but arrays per element."""
    entries = np.empty(len(columns), _entry_dtype(n_columns))
    entries["column"], entries["weight"] = columns, weights
    return pa.record_batch(
        {"entries": to_binary_array(entries.view(np.uint8), offsets * entries.itemsize)}
    )


def _entry_dtype(n_columns: int) -> np.dtype:
    return np.dtype(
        [("column", "<u2" if n_columns <= 1 << 16 else "<u4"), ("weight", "<f4")]
    )


def _unpack_sparse_rows(
    batch: pa.RecordBatch, n_columns: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened column indices and weights of all rows, and the length of each row."""
    if "entries" not in batch.column_names:
        columns, weights = (
            batch[name].flatten().to_numpy() for name in ("columns", "weights")
        )
        return columns, weights, batch["columns"].value_lengths().to_numpy()
    data, offsets = flatten_bytes(batch["entries"])
    entries = data.view(_entry_dtype(n_columns))
    return (
        entries["column"].astype(np.intp),
        entries["weight"].copy(),
        np.diff(offsets) // entries.itemsize,
    )


def _gram_product(rows: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, converting small batches of rows to dense matrices over the columns they use."""
    broadcast_basis = rows.sparkSession.sparkContext.broadcast(basis.astype(np.float32))

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(broadcast_basis.value.shape)
        for batch in batches:
            _add_gram_product(total, batch, broadcast_basis.value)
        return total

    result = sum_partition_vectors(rows, multiply_partition, basis.size).reshape(
        basis.shape
    )
    broadcast_basis.unpersist()
    return result


def _add_gram_product(
    total: np.ndarray, batch: pa.RecordBatch, basis: np.ndarray
) -> None:
    columns, weights, lengths = _unpack_sparse_rows(batch, len(basis))
    lengths = lengths[lengths > 0]
    offsets = lengths_to_offsets(lengths)
    row_indices = np.repeat(np.arange(len(lengths)) % _ROW_BATCH_SIZE, lengths)
    batch_total = np.zeros_like(basis)
    column_offsets = np.zeros(len(basis), np.intp)
    for start in range(0, len(lengths), _ROW_BATCH_SIZE):
        entry_slice = slice(
            offsets[start], offsets[min(start + _ROW_BATCH_SIZE, len(lengths))]
        )
        active_columns = np.flatnonzero(np.bincount(columns[entry_slice]) > 0)
        column_offsets[active_columns] = np.arange(
            0, len(active_columns) * _ROW_BATCH_SIZE, _ROW_BATCH_SIZE
        )
        dense_block = np.zeros((len(active_columns), _ROW_BATCH_SIZE), np.float32)
        dense_block.ravel()[
            column_offsets[columns[entry_slice]] + row_indices[entry_slice]
        ] = weights[entry_slice]
        product = dense_block @ (dense_block.T @ basis.take(active_columns, axis=0))
        product += batch_total.take(active_columns, axis=0)
        batch_total[active_columns] = product
    total += batch_total
