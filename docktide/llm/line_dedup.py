"""Line-level deduplication: removes blocks of lines that align with an earlier document.

The shortest runs of lines that meet the minimum block size are hashed, at most two per line, and each document is
paired with the first document containing each of its runs. A run shared by a million documents therefore produces a
million pairs rather than a million squared. These runs cover every block found in any earlier document, so a duplicate
is detected even if it is very frequent or its individual lines first appeared elsewhere. Each pair is aligned by
patience diff on the line hashes, and the remaining lines are then matched to catch moved or repeated blocks. The text
is only needed again for the final removal step.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.llm.batches import to_list_array, lengths_to_offsets
from docktide.llm.expressions import index_range, let
from docktide.llm.hashing import GOLDEN_RATIO_64
from docktide.llm.patience_diff import find_copied_blocks
from docktide.operators.skew import lookup_join, salted_join
from docktide.session import materialize

# Lines by which a section extends into its neighbours, so a block spanning a boundary still meets the minimum size.
SECTION_OVERLAP_LINES = 64

_TRIM_CHARS = " \t\r\v\f"
_SECTION_BATCH_SIZE = 256


def remove_aligned_blocks(
    docs: DataFrame, min_block_chars: int = 1, section_lines: int = 2048
) -> DataFrame:
    """Return one row per input row: the original row as ``doc``, the deduplicated ``text``, and ``removed_lines``.

    Lines are split on ``\\n``, numbered from zero, and compared after trimming whitespace. A block is removed from the
    document with the larger ``doc_id`` if its lines total at least ``min_block_chars`` characters. By default, every
    non-blank line found in an earlier document is therefore removed, regardless of length, position or frequency.
    Blank lines are removed only as part of a block. All pairs are aligned on the original input, and lines that repeat
    only within one document are kept. Texts longer than ``section_lines`` lines are aligned in overlapping sections to
    bound the cost per pair.

    Null and empty texts are unchanged. Rows with the same id, including duplicate rows, are not deduplicated against
    each other. Rows with a null id are unchanged and do not affect other rows. Other columns are preserved inside
    ``doc`` regardless of their names, and empty input produces no rows.
    """
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("doc")
    )
    sections = materialize(
        _split_sections(rows.filter("doc_id is not null"), section_lines)
    )
    pairs = materialize(_find_overlapping_sections(sections, min_block_chars))

    earlier_sections = sections.select(
        F.col("section").alias("partner"), F.col("hashes").alias("earlier")
    )
    pairs = salted_join(pairs, earlier_sections, ["partner"], "section").join(
        sections, "section"
    )
    aligned_lines = _make_aligned_lines_udf(min_block_chars)(
        "earlier", "hashes", "widths", "section.first_line"
    )
    # Also include the shared runs: with repeated lines, the alignment can split a run and match its lines elsewhere.
    duplicate_lines = F.array_union(aligned_lines, "run_lines")
    lines_to_remove = pairs.select(
        "section.doc_id", "section.version", F.explode(duplicate_lines).alias("line_no")
    )
    removals = lines_to_remove.groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_set("line_no")).alias("removed")
    )

    text = F.col("doc.text")
    removed_lines = F.col("removed")
    return rows.join(removals, ["doc_id", "version"], "left").select(
        "doc",
        F.when(removed_lines.isNull(), text)
        .otherwise(_remove_lines(text, removed_lines))
        .alias("text"),
        F.coalesce(removed_lines, F.array()).alias("removed_lines"),
    )


def drop_aligned_blocks(docs: DataFrame, min_block_chars: int = 1) -> DataFrame:
    """Apply ``remove_aligned_blocks``, keeping the input columns and dropping rows that become blank as a result."""
    deduplicated = remove_aligned_blocks(docs, min_block_chars)
    retained = deduplicated.filter(
        (F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return retained.select(
        F.col("doc").withField("text", F.col("text")).alias("doc")
    ).select("doc.*")


def _split_sections(rows: DataFrame, section_lines: int) -> DataFrame:
    """Return each distinct ``section`` with its line ``hashes`` and ``widths``. Sections sort by document id."""

    def build_sections(lines: Column) -> Column:
        n_sections = F.ceil(F.size(lines) / section_lines).cast("int")
        length = F.ceil(F.size(lines) / n_sections).cast("int")

        def build_section(index: Column) -> Column:
            first_line = F.greatest(index * length - SECTION_OVERLAP_LINES, F.lit(0))
            line_slice = F.slice(
                lines, first_line + 1, length + 2 * SECTION_OVERLAP_LINES
            )
            return F.struct(
                first_line.alias("first_line"),
                F.transform(line_slice, lambda line: F.xxhash64(line)).alias("hashes"),
                F.transform(line_slice, lambda line: F.length(line)).alias("widths"),
            )

        return F.transform(index_range(n_sections), build_section)

    trimmed = F.transform(
        F.split(F.coalesce("doc.text", F.lit("")), "\n"),
        lambda line: F.btrim(line, F.lit(_TRIM_CHARS)),
    )
    sections = rows.select("doc_id", "version", F.inline(let(trimmed, build_sections)))
    return sections.select(
        F.struct("doc_id", "version", "first_line").alias("section"), "hashes", "widths"
    ).distinct()


def _find_overlapping_sections(sections: DataFrame, min_block_chars: int) -> DataFrame:
    """Pair each ``section`` with every earlier ``partner`` where one of its runs first occurs.

    ``run_lines`` lists the line numbers covered by those runs.
    """
    runs = sections.select(
        "section", F.inline(_make_run_hashes_udf(min_block_chars)("hashes", "widths"))
    )
    first_seen = runs.groupBy("hash").agg(
        F.min("section").alias("partner"), F.max("section.doc_id").alias("last_id")
    )
    shared_runs = materialize(
        first_seen.filter("last_id > partner.doc_id").drop("last_id")
    )
    duplicates = lookup_join(runs, shared_runs, ["hash"], "section").filter(
        "section.doc_id > partner.doc_id"
    )
    lines = F.expr(
        "sequence(section.first_line + start, section.first_line + stop - 1)"
    )
    return duplicates.groupBy("section", "partner").agg(
        F.array_distinct(F.flatten(F.array_agg(lines))).alias("run_lines")
    )


def _make_run_hashes_udf(min_block_chars: int) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``_hash_shortest_runs`` to each section."""

    def hash_runs(hashes: pa.Array, widths: pa.Array) -> pa.Array:
        chunks = (
            slice(start, start + _SECTION_BATCH_SIZE)
            for start in range(0, len(hashes) or 1, _SECTION_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [
                _hash_shortest_runs(hashes[chunk], widths[chunk], min_block_chars)
                for chunk in chunks
            ]
        )

    return F.arrow_udf(
        hash_runs, "array<struct<hash: long, start: int, stop: int>>"
    ).asNondeterministic()


def _hash_shortest_runs(hashes: pa.Array, widths: pa.Array, min_chars: int) -> pa.Array:
    """Hash the shortest runs of at least ``min_chars`` characters that start or end at each line of each section.

    In any block of that size, every line is either part of the block's first run or ends a run within the block.
    """
    counts = hashes.value_lengths().to_numpy()
    offsets = lengths_to_offsets(counts)
    char_offsets = lengths_to_offsets(widths.flatten().to_numpy())
    section_idx, line_idx = np.repeat(np.arange(len(counts)), 2 * counts), np.arange(
        offsets[-1]
    )
    forward_stops = np.maximum(
        np.searchsorted(char_offsets, char_offsets[:-1] + min_chars), line_idx + 1
    )
    backward_starts = np.minimum(
        np.searchsorted(char_offsets, char_offsets[1:] - min_chars, "right") - 1,
        line_idx,
    )
    starts, stops = (
        np.column_stack([line_idx, backward_starts]).ravel(),
        np.column_stack([forward_stops, line_idx + 1]).ravel(),
    )
    keep_mask = (starts >= offsets[section_idx]) & (stops <= offsets[section_idx + 1])
    keep_mask[1::2] &= forward_stops[backward_starts] != line_idx + 1
    section_idx, starts, stops = (
        section_idx[keep_mask],
        starts[keep_mask],
        stops[keep_mask],
    )

    # Polynomial rolling hash over the line hashes. The inverse powers make it independent of the run's start position.
    bases = GOLDEN_RATIO_64, pow(int(GOLDEN_RATIO_64), -1, 1 << 64)
    powers, inverse_powers = (
        np.cumprod(np.full(len(line_idx), base, np.uint64)) for base in bases
    )
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(hashes.flatten().to_numpy().view(np.uint64) * powers)
    )
    run_hashes = (
        (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]
    ).view(np.int64)
    bounds = (
        (bound - offsets[section_idx]).astype(np.int32) for bound in (starts, stops)
    )
    runs = pa.StructArray.from_arrays([run_hashes, *bounds], ["hash", "start", "stop"])
    return to_list_array(runs, np.searchsorted(section_idx, np.arange(len(offsets))))


def _make_aligned_lines_udf(min_block_chars: int) -> Callable[..., Column]:
    """Build an Arrow UDF that returns a section's line numbers in copied blocks of at least ``min_block_chars``."""

    def align(
        earlier: pa.Array, later: pa.Array, widths: pa.Array, first_lines: pa.Array
    ) -> pa.Array:
        line_numbers = []
        for row in zip(earlier, later, widths, first_lines):
            earlier_hashes, later_hashes, line_widths, first_line = (
                value.as_py() for value in row
            )
            blocks = (
                range(start, start + length)
                for _, start, length in find_copied_blocks(earlier_hashes, later_hashes)
            )
            long_blocks = (
                block
                for block in blocks
                if sum(line_widths[block.start : block.stop]) >= min_block_chars
            )
            line_numbers.append(
                [first_line + line for block in long_blocks for line in block]
            )
        return pa.array(line_numbers, pa.list_(pa.int32()))

    return F.arrow_udf(align, "array<int>")


def _remove_lines(text: Column, removed_lines: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(index_range(F.size(lines)), removed_lines),
            lambda line_no: lines[line_no],
        )

    return F.array_join(let(F.split(text, "\n"), filter_lines), "\n")
