"""Byte-level BPE encoding and decoding with a given table of merge ranks.

A regex pre-tokenizes each text into pieces. Within a piece, the adjacent token pair with the lowest rank (leftmost
on ties) is merged until no mergeable pair remains. A segment tree over the piece's byte positions keeps that pair
at its root, and each merge updates three leaves, so a piece of n bytes takes O(n log n) steps. The trees of the
distinct pieces in a slice of text are packed into one array and updated together with vectorized operations.
"""

import base64
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.llm.batches import (
    flatten_bytes,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)

# The pre-tokenization regex of the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pieces are deduplicated within a slice before merging, so larger slices save more work.
_SLICE_BYTES = 2 << 20
_DECODE_BATCH_ROWS = 256

# A node packs the rank in its high bits and the position in its low bits, so the minimum is the leftmost lowest rank.
_POSITION_BITS = 32
_NO_RANK = 2**31 - 1
_MERGED_SENTINEL = -1


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id (null for unused ids) and the pre-tokenization regex. Ids are also merge ranks."""

    tokens: pa.Array
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. Only the driver needs access to the file."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(
            pa.array(
                [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
                pa.binary(),
            ),
            pattern,
        )


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text``, to every row.

    There are no special tokens. Null or empty text yields an empty list, and invalid UTF-8 is replaced with U+FFFD.
    An existing ``token_ids`` column is overwritten. Other columns and duplicate rows are preserved, and the input
    may be empty.
    """
    encode = _make_encoder(docs.sparkSession, vocabulary)
    return docs.withColumn(
        "token_ids", map_texts(encode, F.col("text"), "array<int>", _SLICE_BYTES)
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes decoded from ``token_ids``, to every row.

    An empty list yields empty bytes. The result is null if the list is null or contains a null or unknown id.
    An existing ``decoded`` column is overwritten. Other columns and duplicate rows are preserved, and the input
    may be empty.
    """
    return df.withColumn(
        "decoded",
        F.arrow_udf(_make_decoder(df.sparkSession, vocabulary), "binary")("token_ids"),
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``encode_texts`` and ``decode_tokens`` in a single UDF, so each task needs only one Python worker."""
    encode = _make_encoder(docs.sparkSession, vocabulary)
    decode = _make_decoder(docs.sparkSession, vocabulary)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "bytes"])

    result_col = map_texts(
        round_trip,
        F.col("text"),
        "struct<ids: array<int>, bytes: binary>",
        _SLICE_BYTES,
    )
    return docs.withColumn("token_ids", result_col).withColumns(
        {"token_ids": F.col("token_ids.ids"), "decoded": F.col("token_ids.bytes")}
    )


def _make_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.Array], pa.Array]:
    pattern = regex.compile(vocabulary.pattern)
    broadcast_tables = spark.sparkContext.broadcast(
        (vocabulary.tokens, *_build_merge_tables(vocabulary))
    )

    def encode(texts: pa.Array) -> pa.Array:
        pieces_per_text = [
            pa.array(pattern.findall(text.decode(errors="replace")), pa.string())
            for text in texts.to_pylist()
        ]
        pieces = pa.concat_arrays(pieces_per_text).cast(pa.binary()).dictionary_encode()
        encoded = (
            _PieceEncoder(*broadcast_tables.value)
            .encode(pieces.dictionary)
            .take(pieces.indices)
        )
        return to_list_array(
            encoded.values,
            encoded.offsets.to_numpy()[
                lengths_to_offsets(
                    [len(text_pieces) for text_pieces in pieces_per_text]
                )
            ],
        )

    return encode


def _make_decoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.Array], pa.Array]:
    broadcast_tokens = spark.sparkContext.broadcast(vocabulary.tokens)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        in_range = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(broadcast_tokens.value))
        )
        tokens = broadcast_tokens.value.take(pc.if_else(in_range, ids, None))
        decoded = pc.binary_join(
            to_list_array(
                tokens,
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            ),
            b"",
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    def decode(id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(id_lists), _DECODE_BATCH_ROWS)
        return pa.concat_arrays(
            [
                decode_batch(id_lists.slice(start, _DECODE_BATCH_ROWS))
                for start in starts
            ]
        )

    return decode


def _build_merge_tables(
    vocabulary: Vocabulary,
) -> tuple[np.ndarray, pd.Index, np.ndarray]:
    """Return the token id of each byte, all id pairs that concatenate to a token, and the ranks of those tokens."""
    ranks = {
        token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist()) if token
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    merges = {
        ranks[token[:split]] << _POSITION_BITS | ranks[token[split:]]: rank
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    }
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
    return (
        byte_ids,
        pd.Index(list(merges), dtype="int64"),
        np.array([*merges.values(), _NO_RANK]),
    )


@dataclass(frozen=True)
class _PieceEncoder:
    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    pair_ranks: np.ndarray

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece. A piece that is already in the vocabulary maps directly to its id."""
        data, offsets = flatten_bytes(pieces)
        lengths = np.diff(offsets)
        exact_match_ids = (
            pc.index_in(pieces, self.tokens).fill_null(_MERGED_SENTINEL).to_numpy()
        )
        ids = np.full(len(data), _MERGED_SENTINEL, np.int32)
        ids[offsets[:-1]] = exact_match_ids

        # Each tree has at least one more leaf than its piece has bytes. The padding prevents merges across pieces.
        heights = np.where(exact_match_ids == _MERGED_SENTINEL, np.frexp(lengths)[1], 0)
        for height in np.unique(heights[heights > 0]).tolist():
            piece_indices = np.flatnonzero(heights == height)
            byte_indices = concat_ranges(offsets[piece_indices], lengths[piece_indices])
            leaf_indices = concat_ranges(
                np.arange(len(piece_indices)) << height, lengths[piece_indices]
            )
            padded_ids = np.full(len(piece_indices) << height, _MERGED_SENTINEL)
            padded_ids[leaf_indices] = self.byte_ids[data[byte_indices]]
            self._merge(padded_ids, height)
            ids[byte_indices] = padded_ids[leaf_indices]
        return to_list_array(
            ids[ids != _MERGED_SENTINEL],
            lengths_to_offsets(ids != _MERGED_SENTINEL)[offsets],
        )

    def _merge(self, ids: np.ndarray, height: int) -> None:
        """Apply merges in place to pieces padded to ``2 ** height``. Each token stays at its first byte's position."""
        width = 1 << height
        positions = np.arange(len(ids))
        prev_pos = np.roll(positions, 1)
        next_pos = np.roll(positions, -1)

        def compute_leaf_values(pos: np.ndarray) -> np.ndarray:
            pair_indices = self.pairs.get_indexer(
                ids[pos] << _POSITION_BITS | ids[next_pos[pos]]
            )
            return self.pair_ranks[pair_indices] << _POSITION_BITS | pos

        trees = np.empty((len(ids) >> height, 2 * width), np.int64)
        trees[:, width:] = compute_leaf_values(positions).reshape(-1, width)
        for level_start in (1 << level for level in reversed(range(height))):
            children = trees[:, 2 * level_start : 4 * level_start]
            trees[:, level_start : 2 * level_start] = np.minimum(
                children[:, 0::2], children[:, 1::2]
            )
        nodes = trees.ravel()
        roots = np.arange(len(trees)) * 2 * width + 1

        while len(roots := roots[nodes[roots] >> _POSITION_BITS != _NO_RANK]):
            rank, left = np.divmod(nodes[roots], 1 << _POSITION_BITS)
            right = next_pos[left]
            ids[left], ids[right] = rank, _MERGED_SENTINEL
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left

            changed = np.concatenate([prev_pos[left], left, right])
            tree_offset = changed >> height << (height + 1)
            node = changed % width + width
            min_values = nodes[tree_offset + node] = compute_leaf_values(changed)
            for _ in range(height):
                min_values = np.minimum(min_values, nodes[tree_offset + (node ^ 1)])
                node >>= 1
                nodes[tree_offset + node] = min_values
