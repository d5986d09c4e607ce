"""Splits texts into overlapping passages of hashed terms and computes corpus-wide TF-IDF statistics."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from docktide.llm.batches import lengths_to_offsets, concat_ranges, iter_slices
from docktide.llm.hashing import build_normalization_table, hash_words
from docktide.llm.vector_sums import sum_partition_vectors

# A passage spans two adjacent strips (chunks of STRIDE_WORDS words), so consecutive passages overlap by half.
STRIDE_WORDS = 16
PASSAGE_WORDS = 2 * STRIDE_WORDS

# Words are hashed into a fixed-size vocabulary. Term 0 is reserved for end-of-text padding and has zero weight.
TERM_BITS = 20
N_TERMS = 1 << TERM_BITS

_NORMALIZATION_TABLE = build_normalization_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)

# Non-ASCII ranges: Latin-1, general and CJK punctuation, and the scripts written without spaces.
_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
_CJK_PATTERN = r"[\x{3040}-\x{30FF}\x{4E00}-\x{9FFF}]"


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and offsets, ignoring case and punctuation. Each Chinese or Japanese character is a word."""
    try:
        texts = texts.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([text.decode(errors="replace") for text in texts.to_pylist()])
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), _PUNCTUATION_PATTERN, " ")
    return hash_words(
        pc.replace_substring_regex(texts, _CJK_PATTERN, r" \0 "), _NORMALIZATION_TABLE
    )


def to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to its term id."""
    return np.maximum(word_hashes >> (64 - TERM_BITS), 1).astype(np.int32)


class Passages(NamedTuple):
    """A batch of passages: all ``strips`` of term ids, and the index of each one's first strip, text and first word."""

    strips: np.ndarray
    first_strip: np.ndarray
    text_no: np.ndarray
    first_word: np.ndarray

    @classmethod
    def of(cls, word_hashes: np.ndarray, offsets: np.ndarray) -> "Passages":
        """Split texts into passages covering every word. A text of up to ``PASSAGE_WORDS`` words is one passage."""
        counts = np.diff(offsets)
        n_passages = np.maximum(-(-counts // STRIDE_WORDS) - 1, counts > 0)
        strip_offsets = lengths_to_offsets(n_passages + 1)
        strips = np.zeros(strip_offsets[-1] * STRIDE_WORDS, np.int32)
        strips[concat_ranges(strip_offsets[:-1] * STRIDE_WORDS, counts)] = to_term_ids(
            word_hashes
        )
        text_no = np.repeat(np.arange(len(counts)), n_passages)
        passage_no = concat_ranges(0, n_passages)
        first_word = offsets[text_no] + passage_no * STRIDE_WORDS
        return cls(
            strips.reshape(-1, STRIDE_WORDS),
            strip_offsets[text_no] + passage_no,
            text_no,
            first_word,
        )

    def sorted_terms(self) -> np.ndarray:
        """Return one sorted row of term ids per passage."""
        return np.sort(
            np.hstack(
                [self.strips[self.first_strip], self.strips[self.first_strip + 1]]
            )
        )


def term_counts(sorted_terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term id and count of each distinct term in each row."""
    terms = sorted_terms.ravel()
    is_run_start = np.append(terms != np.roll(terms, 1), True)
    is_run_start[::PASSAGE_WORDS] = True
    boundaries = np.flatnonzero(is_run_start)
    return boundaries[:-1] // PASSAGE_WORDS, terms[boundaries[:-1]], np.diff(boundaries)


def tfidf_norms(sorted_terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each passage's TF-IDF vector."""
    rows, terms, counts = term_counts(sorted_terms)
    return np.sqrt(
        np.bincount(rows, np.square(idf[terms] * counts), len(sorted_terms))
    ).astype(np.float32)


def count_passage_frequencies(df: DataFrame) -> tuple[np.ndarray, int]:
    """Return the number of passages containing each term and the total passage count, over the ``body`` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(N_TERMS + 1)
        for batch in batches:
            for texts in iter_slices(batch["body"]):
                terms = Passages.of(*hash_normalized_words(texts)).sorted_terms()
                np.add.at(counts, term_counts(terms)[1], 1.0)
                counts[N_TERMS] += len(terms)
        counts[0] = 0
        return counts

    totals = sum_partition_vectors(df, count_partition, N_TERMS + 1)
    return totals[:N_TERMS], int(totals[N_TERMS])
