"""Exact substring deduplication: uses suffix arrays to remove long byte strings that occur in an earlier document.

A corpus is too large for one suffix array, so the text is sharded in a way that co-locates equal *windows*
(substrings of the minimum length) and skips text that cannot be a duplicate:

1. Documents are hash-partitioned into *blocks* of a few megabytes. A window's *anchor* is its minimizer, the minimum
   hash of its shorter substrings, so equal windows have equal anchors and adjacent windows usually share one.
2. Each block emits its distinct anchors. An anchor found in multiple documents gets a routing key (``home``): a hash
   of the page where it first occurs. Anchors in a copied passage share a key, so it is shuffled as one *segment*.
3. Segments with the same routing key go to the same shard, where suffix and LCP arrays identify equal windows.
4. A hot anchor (``crowded``) is salted across many shards. Each shard forwards only its earliest copy of each such
   window, and a second round of suffix arrays, sharded by window content, compares those copies.

Hashes are used only for routing. Every removal is based on an exact byte comparison.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from docktide.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
    run_offsets,
    to_utf8_bytes,
)
from docktide.llm.hashing import BYTE_MASKS, GOLDEN_RATIO_64, uint64_windows, mix64
from docktide.llm.suffix_arrays import build_lcp_array, build_suffix_array

PAGE_BYTES = 1 << 12
SHARDS_PER_BLOCK = 4

# Number of windows per chunk when computing anchors. Also the maximum number of windows in a segment.
_CHUNK_SIZE = 1 << 15

# There is about one anchor per ten bytes, so they are shuffled as packed arrays: one row per sender-receiver pair.
_OCCURRENCE_DTYPE = np.dtype(
    [("key", "u4"), ("page", "u2"), ("weight", "u2"), ("in_several", "?")]
)
_REPLY_DTYPE = np.dtype([("key", "u4"), ("home", "u4"), ("spread_bits", "u1")])
_MESSAGE_SCHEMA = "receiver int, sender long, records binary"

# A segment is a span of a block with its bytes. Once it is confirmed as a duplicate, its ``body`` is set to null.
_SEGMENT_SCHEMA = "shard int, block int, start long, end long, doc_id long, crowded boolean, body binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 50, block_bytes: int = 8 << 20, crowd: int = 512
) -> DataFrame:
    """Remove every ``min_length``-byte substring of ``text`` that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, the UTF-8 length ``n_bytes``, the maximal ``removed`` spans (``start``
    and exclusive ``end``) and the ``kept`` bytes. A span may split a multi-byte character. Matches are found in the
    original input and never cross document boundaries. ``block_bytes`` and ``crowd`` (the occurrence count above
    which an anchor is salted) affect performance only, not the result.

    Null text is treated as empty. Rows with the same id, including duplicate rows, are not deduplicated against each
    other. Rows with a null id are left intact and cause no removals. Other columns are never read, and empty input
    returns no rows.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes(F.col("text")).alias("body")
    )
    n_bytes = texts_df.agg(F.sum(F.length("body"))).first()[0] or 0
    n_blocks = max(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(n_bytes / block_bytes),
    )
    stages = _DedupStages(min_length, n_blocks, crowd)
    keyed_df = texts_df.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "body"), n_blocks).cast("int")
    )
    # Partition by id so each task gets one block. Hash partitioning would give some tasks none and others several.
    blocks_df = keyed_df.repartitionById(n_blocks, "block")

    def group_by_block() -> GroupedData:
        """Group the documents by block. All three calls reuse the same shuffle of the text."""
        return blocks_df.toDF(*blocks_df.columns).groupBy("block")

    def group_by_key(rows: DataFrame, key: str) -> GroupedData:
        return rows.repartitionById(n_blocks, key).groupBy(key)

    anchors_df = group_by_block().applyInArrow(
        lambda block: stages.report_anchors(block), _MESSAGE_SCHEMA
    )
    replies_df = group_by_key(anchors_df, "receiver").applyInArrow(
        lambda msgs: stages.assign_homes(msgs), _MESSAGE_SCHEMA
    )
    with_replies = group_by_block().cogroup(group_by_key(replies_df, "receiver"))
    segments_df = with_replies.applyInArrow(
        lambda block, msgs: stages.cut_pieces(block, msgs), _SEGMENT_SCHEMA
    )
    for _ in range(2):
        segments_df = group_by_key(segments_df, "shard").applyInArrow(
            lambda shard: stages.find_repeats(shard), _SEGMENT_SCHEMA
        )
    with_duplicates = group_by_block().cogroup(
        group_by_key(segments_df.select("block", "start", "end"), "block")
    )
    return with_duplicates.applyInArrow(_remove_spans, _RESULT_SCHEMA)


class _DocumentBlock:
    """The concatenated documents of a block, sorted deterministically so that offsets match across stages."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("body", "ascending")])
        self.number = rows["block"][0].as_py()
        self.ids = rows["doc_id"].combine_chunks()
        self.data, self.offsets = flatten_bytes(rows["body"].combine_chunks())

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


@dataclass(frozen=True)
class _DedupStages:
    length: int
    n_blocks: int
    crowd: int

    @property
    def _gram(self) -> int:
        """Length of the hashed n-grams. Longer n-grams match less often by chance; shorter ones yield fewer anchors."""
        return math.ceil(0.64 * self.length)

    def report_anchors(self, rows: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        anchors, starts, ends, row_idx = self._anchor_runs(block)
        order = np.argsort(anchors)
        groups = run_offsets(anchors[order])
        # Periodic text has long runs of one anchor. Weight by run length so it counts like other text of that length.
        weights = -((starts - ends) // (self.length - self._gram + 1))

        occurrences = np.empty(len(groups) - 1, _OCCURRENCE_DTYPE)
        receivers, occurrences["key"] = np.divmod(anchors[order[groups[:-1]]], 1 << 32)
        occurrences["page"] = (
            reduce_segments(np.minimum, starts[order], groups) // PAGE_BYTES
        )
        occurrences["weight"] = np.minimum(
            reduce_segments(np.add, weights[order], groups), 2**16 - 1
        )
        first_row, last_row = (
            reduce_segments(ufunc, row_idx[order], groups)
            for ufunc in (np.minimum, np.maximum)
        )
        occurrences["in_several"] = first_row != last_row
        return _pack_messages(occurrences, receivers, block.number)

    def assign_homes(self, messages: pa.Table) -> pa.Table:
        occurrences, senders = _unpack_messages(messages, _OCCURRENCE_DTYPE)
        order = np.sort(
            occurrences["key"].astype(np.int64) << 31 | np.arange(len(occurrences))
        ) % (1 << 31)
        groups = run_offsets(occurrences["key"][order])
        first, sizes = order[groups[:-1]], np.diff(groups)
        weights = reduce_segments(
            np.add, occurrences["weight"][order].astype(np.int64), groups
        )
        is_shared = (sizes > 1) | occurrences["in_several"][first]
        shared_idx = order[np.repeat(is_shared, sizes)]
        first = first[is_shared]
        sizes = sizes[is_shared]

        replies = np.empty(len(shared_idx), _REPLY_DTYPE)
        replies["key"] = occurrences["key"][shared_idx]
        replies["home"] = np.repeat(
            _position_hash(senders[first], occurrences["page"][first]), sizes
        )
        replies["spread_bits"] = np.repeat(
            np.frexp((weights[is_shared] - 1) // self.crowd)[1], sizes
        )
        block_order = np.argsort(shared_idx)
        return _pack_messages(
            replies[block_order],
            senders[shared_idx[block_order]],
            messages["receiver"][0].as_py(),
        )

    def cut_pieces(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        anchors, starts, ends, row_idx = self._anchor_runs(block)
        replies, senders = _unpack_messages(messages, _REPLY_DTYPE)
        reply_idx = (
            pc.index_in(anchors, pa.array(senders << 32 | replies["key"]))
            .fill_null(-1)
            .to_numpy()
        )
        matched = reply_idx >= 0
        starts = starts[matched]
        ends = ends[matched]
        row_idx = row_idx[matched]
        replies = replies[reply_idx[matched]]

        salt = _position_hash(block.number, starts // _CHUNK_SIZE) % (
            1 << replies["spread_bits"].astype(np.int64)
        )
        shard = (replies["home"] + salt) % (SHARDS_PER_BLOCK * self.n_blocks)
        is_hot = replies["spread_bits"] > 0
        skipped_before = starts - lengths_to_offsets(ends - starts)[:-1]
        segment_offsets = run_offsets(
            row_idx, skipped_before, starts // _CHUNK_SIZE, shard, is_hot
        )
        first = segment_offsets[:-1]
        last = segment_offsets[1:] - 1
        starts = starts[first]
        ends = ends[last] + self.length - 1
        bodies = to_binary_array(
            block.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )
        blocks = np.full(len(first), block.number)
        return _build_segment_table(
            shard[first],
            blocks,
            starts,
            ends,
            block.ids.take(row_idx[first]),
            is_hot[first],
            bodies,
        )

    def find_repeats(self, shard: pa.Table) -> pa.Table:
        """Return the shard's spans that duplicate an earlier document, plus unresolved windows with hot anchors."""
        resolved = shard.filter(shard["body"].is_null())
        segments = shard.filter(shard["body"].is_valid())
        if not len(segments):
            return resolved
        # Append a sentinel byte so that single-byte runs cannot extend across segments.
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(segments["body"].combine_chunks(), b"\xff", b"")
        )
        segment_idx = np.repeat(
            np.arange(len(segments), dtype=np.int32), np.diff(offsets)
        )
        is_window_start = np.zeros(len(data), bool)
        is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - self.length)] = (
            True
        )
        order = build_suffix_array(data, self.length)
        order = order[is_window_start[order]]
        window_ids = np.cumsum(build_lcp_array(data, order, self.length) < self.length)
        doc_ids = segments["doc_id"].to_numpy()[segment_idx[order]]
        groups = run_offsets(window_ids)
        is_duplicate = doc_ids > np.repeat(
            reduce_segments(np.minimum, doc_ids, groups), np.diff(groups)
        )

        def to_segments(
            positions: np.ndarray,
            lengths: np.ndarray,
            hashes: np.ndarray,
            bodies: pa.Array,
        ) -> pa.Table:
            source = segments.select(["block", "start", "doc_id"]).take(
                segment_idx[positions]
            )
            starts = (
                source["start"].to_numpy() + positions - offsets[segment_idx[positions]]
            )
            shards = mix64(hashes) % (SHARDS_PER_BLOCK * self.n_blocks)
            blocks = source["block"].to_numpy()
            is_hot = np.zeros(len(starts), bool)
            return _build_segment_table(
                shards,
                blocks,
                starts,
                starts + lengths,
                source["doc_id"],
                is_hot,
                bodies,
            )

        duplicate_starts = np.sort(order[is_duplicate])
        runs = run_offsets(duplicate_starts - np.arange(len(duplicate_starts)))
        first = duplicate_starts[runs[:-1]]
        extra_lengths = (
            segments["end"].to_numpy()
            - segments["start"].to_numpy()
            - (np.diff(offsets) - 1)
        )
        lengths = np.diff(runs) + self.length - 1 + extra_lengths[segment_idx[first]]
        position_hashes = _position_hash(segments["shard"][0].as_py(), first).astype(
            np.uint64
        )
        spans = to_segments(
            first, lengths, position_hashes, pa.nulls(len(first), pa.binary())
        )

        # Overlapping copies of a window, as in periodic text, are forwarded as one window representing the whole span.
        pending = np.flatnonzero(
            ~is_duplicate & segments["crowded"].to_numpy()[segment_idx[order]]
        )
        pending = pending[np.lexsort((order[pending], window_ids[pending]))]
        pos = order[pending]
        runs = run_offsets(
            window_ids[pending],
            segment_idx[pos],
            np.cumsum(pos - np.roll(pos, 1) > self.length),
        )
        first, last = pos[runs[:-1]], pos[runs[1:] - 1]
        widths = np.full(len(first), self.length)
        bodies = data[concat_ranges(first, widths)]
        hashes = _substring_hashes(bodies, self.length, step=self.length)
        windows = to_segments(
            first,
            last - first + widths,
            hashes,
            to_binary_array(bodies, lengths_to_offsets(widths)),
        )
        return pa.concat_tables([resolved.cast(spans.schema), spans, windows])

    def _anchor_runs(
        self, block: _DocumentBlock
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, start, exclusive end and row index of each run of windows that share an anchor."""
        limits = np.maximum(block.offsets[1:] - self.length + 1, block.offsets[:-1])
        n_windows = max(len(block.data) - self.length + 1, 0)
        is_run_start = np.zeros(len(block.data) + 1, bool)
        is_run_start[block.offsets] = is_run_start[limits] = is_run_start[
            ::_CHUNK_SIZE
        ] = True
        anchors = [np.empty(0, np.uint64)]
        for start in range(0, n_windows, _CHUNK_SIZE):
            hashes = _substring_hashes(
                block.data[start : start + _CHUNK_SIZE + self.length - 1], self._gram
            )
            min_hashes = _sliding_minimum(hashes, self.length - self._gram + 1)
            is_run_start[start + 1 : start + len(min_hashes)] |= (
                min_hashes[1:] != min_hashes[:-1]
            )
            anchors.append(min_hashes[is_run_start[start : start + len(min_hashes)]])
        boundaries = np.append(np.flatnonzero(is_run_start[:n_windows]), n_windows)
        row_idx = block.row_at(boundaries[:-1])
        is_valid = (boundaries[:-1] < limits[row_idx]) & block.ids.is_valid().to_numpy(
            zero_copy_only=False
        )[row_idx]
        # The high 32 bits select the receiver. Each gets about one block's anchors, so the low 32 bits rarely collide.
        anchors = (
            mix64(np.concatenate(anchors)[is_valid]) % (self.n_blocks << 32)
        ).astype(np.int64)
        return (
            anchors,
            boundaries[:-1][is_valid],
            boundaries[1:][is_valid],
            row_idx[is_valid],
        )


def _remove_spans(rows: pa.Table, spans: pa.Table) -> pa.Table:
    block = _DocumentBlock(rows)
    starts = np.sort(spans["start"].to_numpy())
    ends = np.sort(spans["end"].to_numpy())
    row_idx = block.row_at(starts)
    groups = run_offsets(row_idx, np.cumsum(starts > np.roll(ends, 1)))
    starts = starts[groups[:-1]]
    ends = ends[groups[1:] - 1]
    row_idx = row_idx[groups[:-1]]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(block.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(row_idx, np.arange(len(block.offsets)))
    removed = pa.StructArray.from_arrays(
        [starts - block.offsets[row_idx], ends - block.offsets[row_idx]],
        ["start", "end"],
    )
    kept = to_binary_array(
        block.data[keep_mask],
        block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
    columns = [
        block.ids,
        np.diff(block.offsets),
        to_list_array(removed, span_offsets),
        kept,
    ]
    return pa.table(columns, ["doc_id", "n_bytes", "removed", "kept"])


def _build_segment_table(
    shards: np.ndarray, blocks: np.ndarray, *other_columns: np.ndarray | pa.Array
) -> pa.Table:
    columns = [shards.astype(np.int32), blocks.astype(np.int32), *other_columns]
    return pa.table(
        columns, ["shard", "block", "start", "end", "doc_id", "crowded", "body"]
    )


def _substring_hashes(data: np.ndarray, length: int, step: int = 1) -> np.ndarray:
    """Hash the ``length``-byte substring at every ``step``-th position, skipping incomplete substrings at the end."""
    words = uint64_windows(data) & BYTE_MASKS[min(length, 8)]
    count = len(data) - length + 1
    hashes = np.zeros(len(range(0, count, step)), np.uint64)
    for offset in [*range(0, length - 8, 8), max(length - 8, 0)]:
        hashes ^= hashes >> 32
        hashes += words[offset : offset + count : step]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _position_hash(partition_id: np.ndarray | int, position: np.ndarray) -> np.ndarray:
    return (
        mix64((partition_id << 32 | position.astype(np.int64)).astype(np.uint64)) >> 32
    ).astype(np.int64)


def _pack_messages(records: np.ndarray, receivers: np.ndarray, sender: int) -> pa.Table:
    """Pack records into one message per run of equal receivers, transposing their bytes to improve compression."""
    runs = run_offsets(receivers)
    byte_matrix = records.view(np.uint8).reshape(-1, records.itemsize)
    payloads = pa.array(
        [byte_matrix[start:end].T.tobytes() for start, end in pairwise(runs)],
        pa.binary(),
    )
    columns = [
        receivers[runs[:-1]].astype(np.int32),
        np.full(len(payloads), sender),
        payloads,
    ]
    return pa.table(columns, ["receiver", "sender", "records"])


def _unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records of all messages ordered by sender, and the sender of each record."""
    messages = messages.sort_by("sender")
    buffers = [
        np.frombuffer(payload, np.uint8)
        for payload in [b"", *messages["records"].to_pylist()]
    ]
    byte_matrices = [buffer.reshape(dtype.itemsize, -1).T for buffer in buffers]
    records = np.ascontiguousarray(np.concatenate(byte_matrices)).ravel().view(dtype)
    return records, np.repeat(
        messages["sender"].to_numpy(), [len(matrix) for matrix in byte_matrices[1:]]
    )
