"""Near-duplicate detection: min-max hash LSH generates candidate pairs, and exact Jaccard similarity verifies them.

The algorithm neither generates all pairs in a bucket nor caps bucket sizes:

1. Documents with identical shingle sets are linked to the one with the smallest id, which represents them from then on.
2. The members of each bucket are compared with its leader, the smallest id. This resolves nearly all buckets.
3. A bucket that still spans several components may contain an undetected edge. Its documents are regrouped by their
   rarest shingles, at least one of which two similar sets must share (the prefix and positional filters of Xiao et al.,
   "Efficient Similarity Joins for Near Duplicate Detection", 2008). This prunes documents that only share boilerplate.
   The rest are compared with a growing number of leaders until each group is within one component or is exhausted.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.llm.batches import to_list_array, map_texts, reduce_segments
from docktide.llm.components import find_connected_components, add_component_labels
from docktide.llm.hashing import mix64
from docktide.llm.minmax_hashing import (
    compute_band_keys,
    required_band_count,
    compute_shingle_sets,
)
from docktide.llm.vector_sums import sum_partition_vectors
from docktide.operators.skew import lookup_join, salted_join
from docktide.session import materialize

# Initial number of leaders per group, and the factor by which it grows on each pass.
FIRST_LEADERS = 4
LEADER_GROWTH_FACTOR = 8

# Number of hash buckets for counting shingle frequencies. Any consistent shingle ordering finds all edges, so
# collisions only add comparisons.
SHINGLE_COUNTERS = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents share an edge if the Jaccard similarity of their full word shingle sets is at least ``threshold``.
    LSH misses a pair exactly at the threshold with ``miss_probability``, and more similar pairs far less often.
    ``component_id`` is the smallest id in the connected component, and that document is marked as ``kept``.

    Null texts and texts without words have no shingles and no edges. Rows with the same id, including duplicate rows,
    share a component, and each of their texts can contribute edges. Rows with a null id have no edges, get a null
    component and are kept. Other columns are never read, and empty input produces no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    texts = docs.select("doc_id", "text")
    sketches = materialize(
        _compute_sketches(
            texts, shingle_words, required_band_count(threshold, miss_probability)
        )
    )
    valid_sketches = sketches.filter("doc_id is not null and size > 0")

    exact_groups = _join_group_leader(valid_sketches, "digest", "left")
    representatives = exact_groups.filter("leader is null or leader = doc_id")
    doc_buckets = representatives.select("doc_id", F.explode("bands").alias("bucket"))
    members = materialize(_join_group_leader(doc_buckets, "bucket", "inner"))

    candidates = lookup_join(
        texts, materialize(members.select("doc_id").distinct()), ["doc_id"], "text"
    )
    shingle_sets = materialize(
        candidates.distinct().select(
            "doc_id", _shingles_column(shingle_words).alias("shingles")
        )
    )
    verifier = _JaccardVerifier(shingle_sets, threshold)
    labels = find_connected_components(
        exact_groups.select("doc_id", "leader").union(verifier.confirmed(members))
    )
    labels = _link_unresolved_ids(
        _find_unresolved_ids(members, labels), labels, verifier
    )

    sizes = sketches.select("doc_id", F.col("size").alias("n_shingles"), "digest")
    return add_component_labels(sizes, labels, "doc_id", "digest").selectExpr(
        "doc_id",
        "n_shingles",
        "component as component_id",
        "doc_id <=> component as kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups``, preserving all columns regardless of their names.

    Rows with the same id and text are deduplicated to a single row.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, threshold).filter(
        "doc_id is not null"
    )
    id_status = groups.groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    duplicate_ids = materialize(id_status.filter("not kept or n_rows > 1"))
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("doc")
    )

    unique_rows = lookup_join(
        rows, duplicate_ids, ["doc_id"], "version", "left"
    ).filter("kept is null")
    repeated_rows = lookup_join(
        rows, duplicate_ids.filter("kept"), ["doc_id"], "version"
    )
    deduplicated = repeated_rows.groupBy("doc_id", "version").agg(
        F.min_by("doc", F.xxhash64(F.to_json("doc"))).alias("doc")
    )
    return unique_rows.select("doc.*").union(deduplicated.select("doc.*"))


class _JaccardVerifier:
    """Verifies LSH candidate pairs by computing exact Jaccard similarity on their full shingle sets."""

    def __init__(self, shingle_sets: DataFrame, threshold: float):
        self.sets = shingle_sets
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)

    def reached(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets with this overlap meet the threshold, using integers to avoid rounding errors."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator)
            >= total_size.cast("long") * numerator
        )

    def sets_of(self, ids: DataFrame) -> DataFrame:
        """Return the shingle sets for distinct ``ids``. Filtering before a join avoids shuffling the other sets."""
        return lookup_join(self.sets, ids.toDF("doc_id"), ["doc_id"], "shingles")

    def confirmed(self, candidates: DataFrame) -> DataFrame:
        """Return the distinct ``doc_id`` and ``leader`` pairs that meet the similarity threshold."""
        pairs = materialize(
            candidates.select("doc_id", "leader").filter("doc_id != leader").distinct()
        )
        doc_sets, leader_sets = (
            self.sets_of(pairs.select(id_col).distinct()) for id_col in pairs.columns
        )
        pairs = salted_join(pairs, doc_sets, ["doc_id"], "leader")
        pairs = salted_join(
            pairs, leader_sets.toDF("leader", "others"), ["leader"], "doc_id"
        )
        overlap = F.size(F.array_intersect("shingles", "others"))
        return pairs.filter(
            self.reached(overlap, F.size("shingles") + F.size("others"))
        ).select("doc_id", "leader")


def _compute_sketches(texts: DataFrame, shingle_words: int, n_bands: int) -> DataFrame:
    """Return each row's id with the size, 128-bit digest and LSH band keys of its shingle set."""

    def sketch_batch(text_batch: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(text_batch, shingle_words)
        sums = np.column_stack(
            [
                reduce_segments(np.add, values, offsets)
                for values in (shingles, mix64(shingles))
            ]
        )
        band_keys = compute_band_keys(shingles, offsets, n_bands).ravel().view(np.int64)
        digests = pa.array([pair.tobytes() for pair in sums], pa.binary())
        columns = [
            np.diff(offsets),
            digests,
            to_list_array(band_keys, np.arange(len(offsets)) * n_bands),
        ]
        return pa.StructArray.from_arrays(columns, ["size", "digest", "bands"])

    sketch_col = map_texts(
        sketch_batch,
        F.col("text"),
        "struct<size: long, digest: binary, bands: array<long>>",
    )
    return texts.select("doc_id", sketch_col.alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _shingles_column(shingle_words: int) -> Column:
    def shingle_batch(text_batch: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(text_batch, shingle_words)
        return to_list_array(shingles.view(np.int64), offsets)

    return map_texts(shingle_batch, F.col("text"), "array<long>")


def _join_group_leader(df: DataFrame, key: str, how: str) -> DataFrame:
    """Join each row to its ``key`` group's ``leader`` (smallest id) and ``n_members``. Singletons have no match."""
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n_members")
    )
    return lookup_join(
        df, materialize(groups.filter("n_members > 1")), [key], "doc_id", how
    )


def _find_unresolved_ids(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ids in buckets that span multiple components and contain a pair not yet compared."""
    members = members.filter("n_members > 2").select("bucket", "doc_id")
    is_split = F.min("component") != F.max("component")
    buckets = (
        add_component_labels(members, labels, "doc_id", "bucket")
        .groupBy("bucket")
        .agg(is_split.alias("is_split"))
    )
    split_buckets = materialize(buckets.filter("is_split"))
    return materialize(
        lookup_join(members, split_buckets, ["bucket"], "doc_id")
        .select("doc_id")
        .distinct()
    )


def _link_unresolved_ids(
    unresolved_ids: DataFrame, labels: DataFrame, verifier: _JaccardVerifier
) -> DataFrame:
    """Merge all components connected by an edge among ``unresolved_ids`` and return the updated labels."""
    if unresolved_ids.isEmpty():
        return labels
    postings = _build_prefix_postings(unresolved_ids, verifier)
    n_leaders = FIRST_LEADERS
    while not (
        members := _find_unresolved_groups(postings, labels, verifier, n_leaders)
    ).isEmpty():
        leaders = members.filter("leads").select("shingle", F.struct("*").alias("head"))
        pairs = lookup_join(members, leaders, ["shingle"], "doc_id").filter(
            "component != head.component"
        )
        pairs = pairs.filter(
            verifier.reached(
                F.least("reach", "head.reach"), F.col("size") + F.col("head.size")
            )
        )
        pairs = pairs.filter("not leads or doc_id > head.doc_id").withColumn(
            "leader", F.col("head.doc_id")
        )
        edges = materialize(verifier.confirmed(pairs))
        if not edges.isEmpty():
            labels = find_connected_components(labels.union(edges))
        postings = members.filter("not leads").select(*postings.columns)
        n_leaders = n_leaders * LEADER_GROWTH_FACTOR
    return labels


def _build_prefix_postings(
    unresolved_ids: DataFrame, verifier: _JaccardVerifier
) -> DataFrame:
    """Build an inverted index on each set's prefix: the shingles that could be the rarest shared with a similar set.

    ``reach`` is the number of shingles from that position onward in rarest-first order, which is an upper bound on
    the pair's overlap.
    """
    shingle_sets = verifier.sets_of(unresolved_ids)
    threshold = verifier.threshold

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(SHINGLE_COUNTERS)
        for batch in batches:
            np.add.at(
                counts, batch["shingles"].flatten().to_numpy() % SHINGLE_COUNTERS, 1.0
            )
        return counts

    frequencies = shingle_sets.sparkSession.sparkContext.broadcast(
        sum_partition_vectors(shingle_sets, count_shingles, SHINGLE_COUNTERS)
    )

    def select_prefix(shingles: np.ndarray) -> np.ndarray:
        order = np.argsort(
            frequencies.value[shingles % SHINGLE_COUNTERS], kind="stable"
        )
        return shingles[
            order[: len(shingles) - math.ceil(threshold * len(shingles)) + 1]
        ]

    def select_prefixes(shingle_lists: pa.Array) -> pa.Array:
        return pa.array(
            [select_prefix(shingles.values.to_numpy()) for shingles in shingle_lists],
            pa.list_(pa.int64()),
        )

    exploded_prefix = F.posexplode(
        F.arrow_udf(select_prefixes, "array<long>")("shingles")
    ).alias("place", "shingle")
    postings = shingle_sets.select(
        "doc_id", F.size("shingles").alias("size"), "shingles"
    ).select("doc_id", "size", exploded_prefix)
    return materialize(
        postings.selectExpr("shingle", "doc_id", "size", "size - place as reach")
    )


def _find_unresolved_groups(
    postings: DataFrame, labels: DataFrame, verifier: _JaccardVerifier, n_leaders: int
) -> DataFrame:
    """Return the postings that could still connect two components, with ``leads`` flagging this pass's leaders.

    The smallest set in a group is a leader because it is the easiest to match. About ``n_leaders`` more are sampled
    from outside the group's largest component: once all of those members have been leaders, the group is resolved
    without any comparisons inside that component.
    """
    labelled = add_component_labels(postings, labels, "doc_id", "shingle")
    component_stats = labelled.groupBy("shingle", "component").agg(
        F.count("*").alias("n"), F.min(F.struct("size", "doc_id")).alias("smallest")
    )
    groups = component_stats.groupBy("shingle").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest"),
        (F.sum("n") - F.max("n")).alias("n_outside"),
        F.min("smallest").alias("smallest"),
    )
    members = lookup_join(
        labelled, materialize(groups.filter("n_outside > 0")), ["shingle"], "doc_id"
    )
    candidates = members.filter(
        verifier.reached(F.col("reach"), F.col("size") + F.col("smallest.size"))
    )
    is_sampled = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col(
        "n_outside"
    ) <= n_leaders
    is_leader = (F.col("doc_id") == F.col("smallest.doc_id")) | (
        (F.col("component") != F.col("largest")) & is_sampled
    )
    return materialize(candidates.select(*labelled.columns, is_leader.alias("leads")))
