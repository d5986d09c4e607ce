"""Language identification using prediction by partial matching (PPM).

Each language is modelled by a tree of byte contexts with static counts. A text is assigned to the language whose tree
encodes it in the fewest bits. Escapes follow method C with full exclusion (Moffat, "Implementing the PPM Data
Compression Scheme", 1990), so the code lengths match those of an arithmetic coder.

An *n-gram* is a context plus the next byte, packed into one integer: a leading 1 bit, then the bytes, oldest first.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docktide.llm.batches import (
    flatten_bytes,
    map_texts,
    reduce_segments,
    run_offsets,
    iter_slices,
    to_utf8_bytes,
)
from docktide.operators.skew import lookup_join
from docktide.session import materialize

UNDETERMINED = "und"
MAX_ORDER = 6

# The empty context backs off to a uniform distribution over the 256 byte values and the end-of-text symbol.
ALPHABET_SIZE = 257

_LENGTH_MARKERS = 256 ** np.arange(MAX_ORDER + 2)


class ContextTree(NamedTuple):
    """Code lengths in bits for each observed n-gram and for escaping from each observed context. Keys are sorted."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> "ContextTree":
        """Build a static tree from the counts of sorted n-grams of all orders."""
        offsets = run_offsets(ngrams >> 8)
        n_successors = np.diff(offsets)
        totals = reduce_segments(np.add, counts, offsets) + n_successors
        probs = counts / np.repeat(totals, n_successors)
        # An escape excludes the context's successors, so renormalize the shorter context without their probability.
        excluded = np.where(
            _ngram_length(ngrams) > 1,
            probs[np.searchsorted(ngrams, _backoff_ngrams(ngrams))],
            1 / ALPHABET_SIZE,
        )
        escape_weights = (
            n_successors / totals / (1 - reduce_segments(np.add, excluded, offsets))
        )
        return cls(
            ngrams, -np.log2(probs), ngrams[offsets[:-1]] >> 8, -np.log2(escape_weights)
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits needed to encode each n-gram's last byte, backing off to shorter contexts until a match."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        while len(pending):
            found, ngram_bits = _lookup_values(self.grams, self.gram_bits, ngrams)
            _, escape_bits = _lookup_values(
                self.contexts, self.escape_bits, ngrams >> 8
            )
            unseen = ~found & (_ngram_length(ngrams) == 1)
            bits[pending] += np.where(
                found, ngram_bits, escape_bits
            ) + unseen * np.log2(ALPHABET_SIZE)
            pending = pending[~found & ~unseen]
            ngrams = _backoff_ngrams(ngrams[~found & ~unseen])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, with contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]


def train_language_model(
    labelled_df: DataFrame,
    order: int = 4,
    bytes_per_language: int = 2_000_000,
    total_bytes: int = 64_000_000,
) -> LanguageModel:
    """Train a model using only the ``text`` and ``lang`` columns.

    Each language is trained on distinct, untruncated texts, sampled by hash until ``bytes_per_language`` or an equal
    share of ``total_bytes`` is reached. This bounds the size of the model, which is broadcast to every executor. Rows
    with a null label or a null or empty text are ignored, and duplicate rows count once. Empty input produces a model
    with no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}.")

    def count_ngrams(batches):
        for batch in batches:
            for lang in batch["lang"].unique():
                for texts in iter_slices(
                    batch["body"].filter(pc.equal(batch["lang"], lang))
                ):
                    longest_ngrams = _extract_ngrams(*flatten_bytes(texts), order)
                    for length in range(1, order + 2):
                        ngrams = _ngram_suffix(
                            longest_ngrams[longest_ngrams >= _LENGTH_MARKERS[length]],
                            length,
                        )
                        ngrams, counts = np.unique(ngrams, return_counts=True)
                        yield pa.record_batch(
                            {
                                "lang": pa.repeat(lang, len(ngrams)),
                                "gram": ngrams,
                                "n": counts,
                            }
                        )

    training_df = _sample_training_texts(labelled_df, bytes_per_language, total_bytes)
    partial_counts = training_df.mapInArrow(
        count_ngrams, "lang string, gram long, n long"
    )
    counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("gram")
    )
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree.from_counts(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy()
        )
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``code_bits`` columns, computed only from each row's full ``text``.

    ``score`` is the predicted language's posterior probability under a uniform prior, and ``code_bits`` is its code
    length. Ties go to the language that sorts first. If the text is null or contains no letters, or the model has no
    languages, the result is ``und`` with score 0 and a null code length. Existing columns with these three names are
    overwritten. Other columns and duplicate rows are preserved, and empty input produces no rows.
    """
    order, languages = model.order, list(model.trees)
    broadcast_trees = docs.sparkSession.sparkContext.broadcast(
        [tuple(tree) for tree in model.trees.values()]
    )

    def predict(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        ngrams = pa.array(_extract_ngrams(data, offsets, order)).dictionary_encode()
        unique_ngrams = ngrams.dictionary.to_numpy()
        indices = ngrams.indices.to_numpy().astype(np.intp)
        costs = (
            ContextTree(*tree).code_lengths(unique_ngrams)
            for tree in broadcast_trees.value
        )
        bits = np.array(
            [reduce_segments(np.add, cost[indices], offsets) for cost in costs]
        )
        min_bits = bits.min(axis=0)
        columns = [
            pa.array(languages).take(bits.argmin(axis=0)),
            1 / np.exp2(min_bits - bits).sum(axis=0),
            min_bits,
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "bits"])

    result_type = "struct<lang: string, score: double, bits: double>"
    best_match = (
        map_texts(predict, F.col("text"), result_type)
        if languages
        else F.lit(None).cast(result_type)
    )
    prediction = F.col("lang_pred")
    return docs.withColumn(
        "lang_pred", F.when(F.col("text").rlike(r"\p{L}"), best_match)
    ).withColumns(
        {
            "lang_pred": F.coalesce(prediction["lang"], F.lit(UNDETERMINED)),
            "score": F.coalesce(prediction["score"], F.lit(0.0)),
            "code_bits": prediction["bits"],
        }
    )


def _sample_training_texts(
    labelled_df: DataFrame, bytes_per_language: int, total_bytes: int
) -> DataFrame:
    """Sample each language to its byte budget, prefiltering to about twice that to keep window partitions small."""
    texts = labelled_df.select(
        F.col("lang").cast("string"), to_utf8_bytes(F.col("text")).alias("body")
    )
    texts = texts.filter("lang is not null and length(body) > 0").withColumn(
        "draw", F.xxhash64("body") / 2.0**64 + 0.5
    )
    totals = materialize(
        texts.groupBy("lang").agg(
            F.min("draw").alias("first"), F.sum(F.length("body")).alias("size")
        )
    )
    budget = min(bytes_per_language, total_bytes / max(totals.count(), 1))
    is_sampled = F.col("draw") <= F.col("first") + 2 * budget / F.col("size")
    sampled = lookup_join(texts, totals, ["lang"], "draw").filter(is_sampled).distinct()
    preceding_bytes = F.sum(F.length("body")).over(
        Window.partitionBy("lang").orderBy("draw", "body")
    ) - F.length("body")
    return (
        sampled.withColumn("before", preceding_bytes)
        .filter(F.col("before") < budget)
        .select("lang", "body")
    )


def _extract_ngrams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each byte, with up to ``order`` bytes of context from the same text."""
    windows = np.ndarray(
        len(data), ">i8", np.concatenate([np.zeros(7, np.uint8), data]), strides=(1,)
    )
    ngrams = _ngram_suffix(windows.astype(np.int64), order + 1)
    for context_length in range(order):
        positions = offsets[:-1][np.diff(offsets) > context_length] + context_length
        ngrams[positions] = _ngram_suffix(ngrams[positions], context_length + 1)
    return ngrams


def _ngram_length(ngrams: np.ndarray) -> np.ndarray:
    return np.searchsorted(_LENGTH_MARKERS, ngrams, "right") - 1


def _ngram_suffix(ngrams: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    return ngrams & (_LENGTH_MARKERS[length] - 1) | _LENGTH_MARKERS[length]


def _backoff_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return _ngram_suffix(ngrams, _ngram_length(ngrams) - 1)


def _lookup_values(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the query keys that were found, and their values (zero for missing keys)."""
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    found = keys[indices] == query_keys
    return found, values[indices] * found
