"""Detect benchmark items in training documents, including paraphrases, using latent semantic retrieval.

Documents and items are split into passages and weighted by corpus-wide TF-IDF. A randomised SVD of all item and
corpus passages yields a low-dimensional space in which every corpus passage is compared with every item passage by
cosine similarity. The few candidate pairs are then verified at word level, using the IDF-weighted longest common
subsequence, the longest common substring, and whether the item's answer appears nearby. Items too short for fuzzy
matching are matched exactly.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.llm.batches import map_texts, concat_ranges, iter_slices, to_utf8_bytes
from docktide.llm.hashing import mix64
from docktide.llm.passages import (
    N_TERMS,
    PASSAGE_WORDS,
    Passages,
    count_passage_frequencies,
    hash_normalized_words,
    term_counts,
    to_term_ids,
    tfidf_norms,
)
from docktide.llm.randomised_svd import pack_sparse_rows, randomised_svd
from docktide.session import materialize

# An item without an answer is treated as a completion task, with this many trailing words used as the answer.
SUFFIX_WORDS = 5

# Maximum distance in words between a passage and the answer, in addition to the item's own length.
ANSWER_WINDOW_WORDS = 64

# This many consecutive words of an item count as a leak regardless of item length (Brown et al., 2020, appendix C).
MIN_QUOTE_WORDS = 13

_SLICE_BYTES = 1 << 18
_CANDIDATE_BATCH_SIZE = 4096
_EMBEDDING_BATCH_SIZE = 256
_SVD_ROWS_PER_TASK = 1_000_000

_LEAKS_SCHEMA = "array<struct<item_id: long, overlap: double, cosine: double, first_word: long, has_answer: boolean>>"
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": "int64",
        "overlap": "float64",
        "cosine": "float64",
        "first_word": "int64",
        "has_answer": "bool",
    }
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Configuration for the benchmark leak search.

    Attributes:
        rank: Number of dimensions in the latent space.
        min_cosine: Minimum cosine similarity of a candidate, as a fraction of that of a verbatim copy. Scaled down
            proportionally when ``MIN_QUOTE_WORDS`` words make up less than ``min_overlap`` of an item passage.
        min_overlap: Fraction of an item passage's weight that must match, in order, to count as a leak.
        min_overlap_with_answer: Overlap threshold used when the answer appears nearby.
        min_item_words: Shorter items are matched exactly, because partial matches would occur by chance.
        block_bytes: Maximum size of the benchmark text in one index. A larger benchmark takes one pass per block.
    """

    rank: int = 128
    min_cosine: float = 0.35
    min_overlap: float = 0.55
    min_overlap_with_answer: float = 0.35
    min_item_words: int = 6
    block_bytes: int = 1 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each input row as a ``doc`` struct, along with the ``leaks`` found anywhere in its ``text``.

    ``benchmark`` has an integer ``item_id``, a ``text`` and optionally an ``answer``. Each leak holds the ``item_id``,
    the ``overlap``, ``cosine`` and ``first_word`` of the best-matching passage (the earliest on ties), and a
    ``has_answer`` flag. Leaks are sorted by item. Matching ignores case, punctuation and line breaks. A quote of
    ``MIN_QUOTE_WORDS`` words from anywhere in an item is a leak regardless of overlap.

    An item with fewer than ``min_item_words`` words is a leak if it matches exactly and its answer appears nearby.
    If it has no answer, the match must span whole lines; only then do line breaks matter. Its ``cosine`` is null.

    Text that is null or has no words has no leaks. Items with a null ID, null text or no words are skipped, and the
    count is logged as a warning. Duplicate items count once. Document IDs are never read, duplicate rows get the same
    leaks, and other columns are preserved in ``doc`` regardless of name. An empty benchmark yields no leaks, and an
    empty corpus yields no rows.
    """
    answer = to_utf8_bytes(
        F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    )
    items = benchmark.select(
        F.col("item_id").cast("long"),
        to_utf8_bytes(F.col("text")).alias("body"),
        answer.alias("key"),
    )
    size_expr = F.sum(
        F.when(F.col("item_id").isNotNull(), F.length("body") + F.length("key"))
    )
    n_bytes, n_skipped = items.distinct().agg(size_expr, F.count("*")).first()
    items = items.filter("item_id is not null").distinct()
    n_blocks = math.ceil((n_bytes or 0) / config.block_bytes)

    corpus_df = docs.select(to_utf8_bytes(F.col("text")).alias("body"))
    frequencies, n_passages = count_passage_frequencies(corpus_df)
    result_df = docs.select(
        F.struct("*").alias("doc"), F.array().cast(_LEAKS_SCHEMA).alias("leaks")
    )
    for block in range(n_blocks if n_passages else 0):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "body"), n_blocks) == block
        ).toArrow()
        block_items = block_items.sort_by(
            [("item_id", "ascending"), ("body", "ascending")]
        )
        n_skipped -= np.count_nonzero(
            np.diff(hash_normalized_words(block_items["body"].combine_chunks())[1])
        )
        leak_cols = []
        if index := _build_index(
            block_items, corpus_df, frequencies, n_passages, config
        ):
            leak_cols.append(_fuzzy_search_column(docs, index, config))
        if short_items := _group_short_items(block_items, config):
            leak_cols.append(_exact_search_column(docs, short_items))
        if leak_cols:
            # Materialize each pass before the next so that an executor holds only one index at a time.
            result_df = materialize(result_df) if block else result_df
            result_df = result_df.withColumn("leaks", F.concat("leaks", *leak_cols))
    if n_passages and n_skipped:
        logging.getLogger(__name__).warning(
            "Benchmark items left out for want of an id or of words: %d", n_skipped
        )
    return result_df.withColumn("leaks", F.sort_array("leaks"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows in which ``find_leaks`` finds no leaks, preserving all columns regardless of name."""
    return (
        find_leaks(docs, benchmark, config).filter(F.size("leaks") == 0).select("doc.*")
    )


class _ShortItemGroup(NamedTuple):
    """Items of ``length`` words, with their n-gram ``hashes`` and a ``by_words`` lookup of their IDs and answers."""

    length: int
    hashes: np.ndarray
    by_words: dict[bytes, list[tuple[int, bytes]]]


def _group_short_items(
    items: pa.Table, config: LeakSearchConfig
) -> list[_ShortItemGroup]:
    words, offsets = hash_normalized_words(items["body"].combine_chunks())
    answer_words, answer_offsets = hash_normalized_words(items["key"].combine_chunks())
    lengths, groups = np.diff(offsets), []
    for length in np.unique(
        lengths[(lengths > 0) & (lengths < config.min_item_words)]
    ).tolist():
        indices = np.flatnonzero(lengths == length)
        by_words = defaultdict(list)
        for i in indices:
            answer = answer_words[answer_offsets[i] : answer_offsets[i + 1]].tobytes()
            by_words[words[offsets[i] : offsets[i + 1]].tobytes()].append(
                (items["item_id"][i].as_py(), answer)
            )
        groups.append(
            _ShortItemGroup(
                length, _window_hashes(words, length)[offsets[indices]], dict(by_words)
            )
        )
    return groups


def _exact_search_column(docs: DataFrame, short_items: list[_ShortItemGroup]) -> Column:
    items_bc = docs.sparkSession.sparkContext.broadcast(short_items)
    return map_texts(
        lambda texts: _find_exact_leaks(texts, items_bc.value),
        F.col("doc.text"),
        _LEAKS_SCHEMA,
        _SLICE_BYTES,
    )


def _find_exact_leaks(texts: pa.Array, short_items: list[_ShortItemGroup]) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    words, line_offsets = hash_normalized_words(lines.flatten())
    offsets = line_offsets[lines.offsets.to_numpy()]
    line_breaks = set(line_offsets.tolist())
    leaks_by_doc = [{} for _ in range(len(texts))]
    for length, hashes, by_words in short_items:
        starts = np.flatnonzero(np.isin(_window_hashes(words, length), hashes))
        window = length + ANSWER_WINDOW_WORDS
        for start, doc_idx in zip(
            starts, np.searchsorted(offsets, starts, "right") - 1
        ):
            end = start + length
            doc_start = offsets[doc_idx]
            doc_end = offsets[doc_idx + 1]
            for item_id, answer in by_words.get(
                words[start : min(end, doc_end)].tobytes(), []
            ):
                if answer:
                    # Exclude the question itself, which may list the answer among its choices.
                    span = window + len(answer) // words.itemsize
                    contexts = (
                        words[max(start - span, doc_start) : start],
                        words[end : min(end + span, doc_end)],
                    )
                    is_leak = any(answer in context.tobytes() for context in contexts)
                else:
                    is_leak = start in line_breaks and end in line_breaks
                if is_leak:
                    leaks_by_doc[doc_idx].setdefault(
                        item_id, (item_id, 1.0, None, start - doc_start, bool(answer))
                    )
    return pa.array(
        [list(doc_leaks.values()) for doc_leaks in leaks_by_doc],
        pa.list_(_LEAK_ARROW_TYPE),
    )


def _window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` words."""
    hashes = words[: max(len(words) - length + 1, 0)]
    for step in range(1, length):
        hashes = mix64(hashes) + words[step : step + len(hashes)]
    return hashes


class _SearchIndex(NamedTuple):
    """Search index broadcast to tasks. The first three fields are per term; the rest are per item passage."""

    idf: np.ndarray
    column_of: np.ndarray
    term_vectors: np.ndarray
    directions: np.ndarray
    least_cosines: np.ndarray
    words: np.ndarray
    shares: np.ndarray
    item_ids: np.ndarray
    item_lengths: np.ndarray
    answers: list[bytes]


def _build_index(
    items: pa.Table,
    corpus_df: DataFrame,
    frequencies: np.ndarray,
    n_passages: int,
    config: LeakSearchConfig,
) -> _SearchIndex | None:
    words, offsets = hash_normalized_words(items["body"].combine_chunks())
    lengths = np.diff(offsets)
    n_chunks = -(-lengths // PASSAGE_WORDS) * (lengths >= config.min_item_words)
    if not n_chunks.any():
        return None
    item_idx, starts, ends = _split_item_passages(offsets, n_chunks)
    passage_words = _pad_word_ranges(words, starts, ends, PASSAGE_WORDS)
    terms = to_term_ids(passage_words) * (passage_words != 0)

    idf = (np.log((1 + n_passages) / (1 + frequencies)) + 1).astype(np.float32)
    idf[0] = 0
    # Only benchmark terms get a matrix column. Out-of-vocabulary words still contribute to a passage's norm.
    vocabulary = np.union1d(terms, [0])
    term_to_column = np.zeros(N_TERMS, np.int32)
    term_to_column[vocabulary] = np.arange(len(vocabulary))
    training_df = _build_training_rows(
        np.sort(terms), corpus_df, idf, term_to_column, n_passages
    )
    _, components = randomised_svd(training_df, len(vocabulary), config.rank)

    term_vectors = (components * idf[vocabulary, None]).astype(np.float32)
    vectors = _embed(terms, term_to_column, term_vectors)
    norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-6)
    # If a verbatim copy is shorter than a passage, assume the remaining words have average weight.
    filler_sq_norms = (PASSAGE_WORDS - (ends - starts)) * np.average(
        np.square(idf), weights=frequencies
    )
    verbatim_cosines = norms / np.sqrt(
        np.square(tfidf_norms(np.sort(terms), idf)) + filler_sq_norms
    )
    quote_factors = MIN_QUOTE_WORDS / np.maximum(
        config.min_overlap * (ends - starts), MIN_QUOTE_WORDS
    )
    min_cosines = (config.min_cosine * quote_factors * verbatim_cosines).astype(
        np.float32
    )

    answer_words, answer_offsets = hash_normalized_words(items["key"].combine_chunks())
    item_answers = np.split(answer_words, answer_offsets[1:-1])
    item_words = np.split(words, offsets[1:-1])
    answers = [
        item_answers[i].tobytes() or item_words[i][-SUFFIX_WORDS:].tobytes()
        for i in item_idx
    ]
    word_weights = idf[terms] / idf[terms].sum(axis=1, keepdims=True, dtype=np.float64)
    passage_fields = vectors / norms[:, None], min_cosines, passage_words, word_weights
    return _SearchIndex(
        idf,
        term_to_column,
        term_vectors,
        *passage_fields,
        items["item_id"].to_numpy()[item_idx],
        lengths[item_idx],
        answers,
    )


def _split_item_passages(
    offsets: np.ndarray, n_chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the item index, start and end of each passage.

    Items are split into equal chunks, with an extra passage over each boundary to catch quotes that cross it.
    """
    item_idx = np.repeat(np.arange(len(n_chunks)), n_chunks)
    chunk_idx = concat_ranges(0, n_chunks)
    starts, ends = (
        offsets[item_idx]
        + (chunk_idx + step) * np.diff(offsets)[item_idx] // n_chunks[item_idx]
        for step in (0, 1)
    )
    boundaries = starts[chunk_idx > 0]
    margin = MIN_QUOTE_WORDS - 1
    return (
        np.append(item_idx, item_idx[chunk_idx > 0]),
        np.append(starts, boundaries - margin),
        np.append(ends, boundaries + margin),
    )


def _build_training_rows(
    item_terms: np.ndarray,
    corpus_df: DataFrame,
    idf: np.ndarray,
    term_to_column: np.ndarray,
    n_passages: int,
) -> DataFrame:
    """Build L2-normalised TF-IDF rows for all item and corpus passages.

    Corpus rows are scaled so that their total weight does not exceed that of the item rows.
    """
    corpus_weight = min(1.0, math.sqrt(len(item_terms) / n_passages))
    n_columns = int(term_to_column.max()) + 1

    def to_sparse_rows(sorted_terms: np.ndarray, weight: float) -> pa.RecordBatch:
        rows, terms, counts = term_counts(sorted_terms)
        columns = term_to_column[terms]
        weights = idf[terms] * counts
        scales = weight / np.sqrt(
            np.bincount(rows, np.square(weights), len(sorted_terms))
        )
        in_vocab = np.flatnonzero(columns)
        offsets = np.searchsorted(rows[in_vocab], np.arange(len(sorted_terms) + 1))
        return pack_sparse_rows(
            columns[in_vocab],
            weights[in_vocab] * scales[rows[in_vocab]],
            offsets,
            n_columns,
        )

    def vectorize_corpus(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_slices(batch["body"], _SLICE_BYTES):
                yield to_sparse_rows(
                    Passages.of(*hash_normalized_words(texts)).sorted_terms(),
                    corpus_weight,
                )

    items_df = corpus_df.sparkSession.createDataFrame(
        pa.table(to_sparse_rows(item_terms, 1.0))
    ).coalesce(1)
    training_df = materialize(
        items_df.union(corpus_df.mapInArrow(vectorize_corpus, "entries binary"))
    )
    # Coalesce small partitions, because every task in an SVD pass emits a matrix the size of the basis.
    parallelism = corpus_df.sparkSession.sparkContext.defaultParallelism
    return training_df.coalesce(
        parallelism * math.ceil(n_passages / (parallelism * _SVD_ROWS_PER_TASK))
    )


def _fuzzy_search_column(
    docs: DataFrame, index: _SearchIndex, config: LeakSearchConfig
) -> Column:
    index_bc = docs.sparkSession.sparkContext.broadcast(tuple(index))
    text = F.col("doc.text")
    return map_texts(
        lambda texts: _find_fuzzy_leaks(texts, _SearchIndex(*index_bc.value), config),
        text,
        _LEAKS_SCHEMA,
        _SLICE_BYTES,
    )


def _find_fuzzy_leaks(
    texts: pa.Array, index: _SearchIndex, config: LeakSearchConfig
) -> pa.Array:
    words, offsets = hash_normalized_words(texts)
    passages = Passages.of(words, offsets)
    leaks_by_doc = [{} for _ in range(len(texts))]
    for passage_idx, target_idx, cosines in _iter_candidates(passages, index):
        doc_idx = passages.text_no[passage_idx]
        first_word = passages.first_word[passage_idx]
        doc_starts = offsets[doc_idx]
        doc_ends = offsets[doc_idx + 1]
        starts = np.maximum(first_word - PASSAGE_WORDS // 2, doc_starts)
        ends = np.minimum(starts + 2 * PASSAGE_WORDS, doc_ends)
        regions = _pad_word_ranges(words, starts, ends, 2 * PASSAGE_WORDS)
        overlaps, is_strong_match = _score_candidates(
            index.words[target_idx], index.shares[target_idx], regions, config
        )

        for k in np.flatnonzero(
            is_strong_match | (overlaps >= config.min_overlap_with_answer)
        ):
            window = index.item_lengths[target_idx[k]] + ANSWER_WINDOW_WORDS
            context = words[
                max(starts[k] - window, doc_starts[k]) : min(
                    ends[k] + window, doc_ends[k]
                )
            ]
            has_answer = index.answers[target_idx[k]] in context.tobytes()
            item_id, doc_leaks = (
                int(index.item_ids[target_idx[k]]),
                leaks_by_doc[doc_idx[k]],
            )
            if (has_answer or is_strong_match[k]) and overlaps[k] > doc_leaks.get(
                item_id, (0, 0)
            )[1]:
                doc_leaks[item_id] = (
                    item_id,
                    overlaps[k],
                    round(float(cosines[k]), 3),
                    first_word[k] - doc_starts[k],
                    has_answer,
                )
    return pa.array(
        [list(doc_leaks.values()) for doc_leaks in leaks_by_doc],
        pa.list_(_LEAK_ARROW_TYPE),
    )


def _iter_candidates(
    passages: Passages, index: _SearchIndex
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield candidate pairs in text order, as batches of corpus passage indices, item passage indices and cosines."""
    norms = tfidf_norms(passages.sorted_terms(), index.idf)
    for start in range(0, len(norms), _CANDIDATE_BATCH_SIZE):
        strip_idx = passages.first_strip[start : start + _CANDIDATE_BATCH_SIZE]
        strip_vectors = _embed(
            passages.strips[strip_idx[0] : strip_idx[-1] + 2],
            index.column_of,
            index.term_vectors,
        )
        vectors = (strip_vectors[:-1] + strip_vectors[1:])[
            strip_idx - strip_idx[0]
        ] / norms[start : start + _CANDIDATE_BATCH_SIZE, None]
        # Prune by vector norm, which is an upper bound on the cosine apart from rounding error.
        eligible = np.flatnonzero(
            1.001 * np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
            >= index.least_cosines.min()
        )
        cosines = vectors.take(eligible, axis=0) @ index.directions.T
        candidates = np.flatnonzero(cosines >= index.least_cosines)
        for batch in np.split(
            candidates,
            range(_CANDIDATE_BATCH_SIZE, len(candidates), _CANDIDATE_BATCH_SIZE),
        ):
            passage_idx, target_idx = np.divmod(batch, len(index.directions))
            yield start + eligible[passage_idx], target_idx, cosines[
                passage_idx, target_idx
            ]


def _score_candidates(
    patterns: np.ndarray,
    weights: np.ndarray,
    regions: np.ndarray,
    config: LeakSearchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's overlap and whether it counts as a leak even without the answer.

    Most candidates share too few words to be a leak in any order, so they skip alignment and get an overlap of zero.
    This prefilter compares 16 bits of each word hash, which admits a few false positives but no false negatives.
    """
    hashes_by_position = np.ascontiguousarray(patterns.astype(np.uint16).T)
    in_region = np.zeros(hashes_by_position.shape, bool)
    for word in np.ascontiguousarray(regions.astype(np.uint16).T):
        in_region |= hashes_by_position == word
    matched_weights = weights * in_region.T
    meets_threshold = matched_weights.sum(axis=1).round(6) >= min(
        config.min_overlap, config.min_overlap_with_answer
    )
    rows = np.flatnonzero(
        meets_threshold | (np.count_nonzero(matched_weights, axis=1) >= MIN_QUOTE_WORDS)
    )

    overlaps, run_lengths = np.zeros((2, len(patterns)))
    overlaps[rows] = weighted_common_subsequences(
        patterns[rows], weights[rows], regions[rows]
    ).round(6)
    run_lengths[rows] = longest_common_substrings(patterns[rows], regions[rows])
    return overlaps, (overlaps >= config.min_overlap) | (run_lengths >= MIN_QUOTE_WORDS)


def weighted_common_subsequences(
    patterns: np.ndarray, weights: np.ndarray, regions: np.ndarray
) -> np.ndarray:
    """Return the maximum total weight of a common subsequence for each pattern and its region."""
    best = np.zeros((len(regions), regions.shape[1] + 1))
    for word, weight in zip(patterns.T, weights.T):
        extended = best[:, :-1] + weight[:, None] * (regions == word[:, None])
        best[:, 1:] = np.maximum.accumulate(np.maximum(best[:, 1:], extended), axis=1)
    return best[:, -1]


def longest_common_substrings(patterns: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Return the longest common substring length, in words, for each pattern and its region. Zeros never match."""
    suffix_lengths = np.zeros((len(regions), regions.shape[1] + 1), np.int16)
    longest = suffix_lengths.copy()
    for word in patterns.T[:, :, None]:
        suffix_lengths[:, 1:] = (suffix_lengths[:, :-1] + 1) * (
            (regions == word) & (word != 0)
        )
        np.maximum(longest, suffix_lengths, out=longest)
    return longest.max(axis=1)


def _embed(
    terms: np.ndarray, term_to_column: np.ndarray, term_vectors: np.ndarray
) -> np.ndarray:
    """Project each row of terms into the latent space."""
    vectors = np.zeros((len(terms), term_vectors.shape[1]), np.float32)
    for start in range(0, len(terms), _EMBEDDING_BATCH_SIZE):
        batch = vectors[start : start + _EMBEDDING_BATCH_SIZE]
        for columns in term_to_column[terms[start : start + _EMBEDDING_BATCH_SIZE]].T:
            batch += term_vectors.take(columns, axis=0)
    return vectors


def _pad_word_ranges(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return one row per word range, zero-padded to ``width``."""
    if not len(starts):
        return np.zeros((0, width), words.dtype)
    padded = np.pad(words[starts.min() : ends.max()], (0, width))
    rows = np.lib.stride_tricks.sliding_window_view(padded, width)[
        starts - starts.min()
    ]
    short_rows = np.flatnonzero(ends - starts < width)
    rows[short_rows] *= np.arange(width) < (ends - starts)[short_rows, None]
    return rows
