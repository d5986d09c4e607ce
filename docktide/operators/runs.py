"""Detect maximal runs of consecutive rows with the same state (gaps and islands) in sliced data.

Each slice is first aggregated into *partial runs*. Only the first and last partial run of a slice can
continue in another slice, so only these *boundary* runs are shuffled to a single partition per key::

    slices       | a a b c c | c c c | c d e e |
    partial runs   a   b c     c       c d e       b and d are complete and stay partitioned by slice
    runs           a   b c . . . . . . . d e       a, c and e are resolved in the boundary partition
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.operators.sequences import (
    FIRST_SLICE,
    repartition_by_slice,
    get_planned_task_count,
)

_IS_BOUNDARY_ROW = "(prev_at is null or next_at is null)"


@dataclass(frozen=True)
class RunDetector:
    """Detect runs for a given set of keys, gap limit and measures.

    Input rows contain the ``keys``, ``slice``, ``state``, the ordering column ``at`` (unique per key) and the
    ``measures``. Each output run contains the keys, its first ``slice``, ``state``, ``n_rows``, the measures,
    its bounds ``first_at`` and ``last_at``, and the positions ``prev_at`` and ``next_at`` of the adjacent rows.
    """

    keys: Sequence[str]
    # Maximum gap between rows of a run, in microseconds, as a constant or column name. None or null means no limit.
    max_gap: int | str | None = None
    # Maps each column name to a SQL aggregate. The aggregate is applied to rows and again to partial results.
    measures: Mapping[str, str] = field(default_factory=dict)

    def find(
        self,
        sliced_df: DataFrame,
        where: str = "true",
        among: DataFrame | None = None,
        states: str | None = None,
    ) -> DataFrame:
        """Return the runs that match the SQL predicate ``where``, numbered from 1 per key in ``run_no``.

        ``among`` restricts the result to the keys it contains. It is unioned with the boundary runs, because
        joining it to the result would put all runs of a key in one partition. Without it, the optimizer skips
        a shuffle if ``run_no`` is unused.
        Pass a predicate on ``state`` alone as ``states``, which avoids merging the rows that do not match.
        """
        predicate = f"({states}) and ({where})" if states else where
        return self.across_slices(
            self.within_slices(sliced_df, states), predicate, among
        )

    def within_slices(
        self, sliced_df: DataFrame, states: str | None = None
    ) -> DataFrame:
        """Return the partial runs of each slice. Boundary runs have a null ``prev_at`` or ``next_at``.

        With ``states``, non-matching rows only supply adjacent positions and are kept only at slice boundaries.
        """
        slice_window = f"over (partition by {', '.join(self.keys)}, slice order by at)"
        prev_at_expr, next_at_expr = (
            f"{offset_fn}(at) {slice_window}" if states else "null"
            for offset_fn in ("lag", "lead")
        )
        single_rows_df = repartition_by_slice(sliced_df, *self.keys).selectExpr(
            *self.keys,
            "slice",
            "state",
            "at as first_at",
            "at as last_at",
            f"{prev_at_expr} as prev_at",
            f"{next_at_expr} as next_at",
            "1L as n_rows",
            *self.measures,
        )
        return self.rejoin(
            single_rows_df.filter(f"({states}) or {_IS_BOUNDARY_ROW}")
            if states
            else single_rows_df
        )

    def rejoin(self, partial_runs_df: DataFrame) -> DataFrame:
        """Merge, within each slice, partial runs that were detected with a stricter gap limit."""
        return self._merge(partial_runs_df, "slice", self.measures)

    def across_slices(
        self,
        partial_runs_df: DataFrame,
        where: str = "true",
        among: DataFrame | None = None,
        resume: DataFrame | None = None,
    ) -> DataFrame:
        """Merge boundary runs across slices, and number the runs that match ``where``.

        ``resume`` holds each key's last run from a previous batch, which the new partial runs may extend.
        """
        # A slice's last partial run carries its count of interior runs, so that boundary numbering includes them.
        interior_count = f"count_if(not {_IS_BOUNDARY_ROW}) over (partition by {', '.join(self.keys)}, slice)"
        tagged_df = partial_runs_df.filter(
            f"({where}) or {_IS_BOUNDARY_ROW}"
        ).selectExpr(
            "*",
            f"if({_IS_BOUNDARY_ROW}, null, slice) as _lane",
            f"if(next_at is null, {interior_count}, 0) as _behind",
        )
        if resume is not None:
            previous_runs_df = resume.selectExpr(
                "* except (run_no)", f"{FIRST_SLICE} as slice", "run_no - 1 as _behind"
            )
            tagged_df = tagged_df.unionByName(
                previous_runs_df, allowMissingColumns=True
            )
        if among is not None:
            # Add a marker row to each listed key's boundary partition. It has a null n_rows and sorts first.
            tagged_df = tagged_df.unionByName(
                among.select(*self.keys), allowMissingColumns=True
            )
        if tasks := get_planned_task_count(partial_runs_df):
            tagged_df = tagged_df.repartition(tasks, *self.keys, "_lane")
        runs_df = self._merge(
            tagged_df,
            "_lane",
            {**self.measures, "slice": "min(slice)", "_behind": "sum(_behind)"},
        )
        return self._number(runs_df, where, only_marked=among is not None, tasks=tasks)

    def _number(
        self, runs_df: DataFrame, where: str, only_marked: bool, tasks: int | None
    ) -> DataFrame:
        """Number each key's boundary runs in order, then each slice's runs backwards from its last boundary run."""
        predicate = f"(n_rows > 0 and ({where})) is true"
        asc_window = (
            f"over (partition by {', '.join(self.keys)}, _lane order by first_at)"
        )
        desc_window = (
            f"over (partition by {', '.join(self.keys)}, slice order by first_at desc)"
        )
        should_count = (
            f"bool_or(n_rows is null) {asc_window}" if only_marked else "_lane is null"
        )
        running_count = (
            f"if({should_count}, sum(_behind + int({predicate})) {asc_window}, null)"
        )
        counted_df = runs_df.selectExpr(
            "* except (_lane, _behind)", f"{running_count} as _count"
        )
        # Without markers run_no may be unused, and the optimizer cannot eliminate an explicit repartition.
        if tasks and only_marked:
            counted_df = counted_df.repartition(tasks, *self.keys, "slice")
        return counted_df.selectExpr(
            "* except (_count)",
            f"max(_count) {desc_window} - count_if({predicate}) {desc_window} + 1 as run_no",
        ).filter(f"{predicate} and run_no is not null" if only_marked else predicate)

    def _merge(
        self,
        partial_runs_df: DataFrame,
        partition_col: str,
        measures: Mapping[str, str],
    ) -> DataFrame:
        """Merge adjacent partial runs in each partition if they share a state and are within the gap limit."""
        continues_run = (
            "coalesce(prev_at, _before) = _before and state <=> _state_before"
        )
        if self.max_gap is not None:
            continues_run += f" and (unix_micros(first_at) - unix_micros(_before) > {self.max_gap}) is not true"
        window_spec = (
            f"partition by {', '.join(self.keys)}, {partition_col} order by first_at"
        )
        numbered_df = partial_runs_df.selectExpr(
            "*",
            f"lag(last_at) over ({window_spec}) as _before",
            f"lag(state) over ({window_spec}) as _state_before",
            f"lead(first_at) over ({window_spec}) as _after",
        ).selectExpr(
            "*",
            f"sum(if({continues_run}, 0, 1)) over ({window_spec} rows unbounded preceding) as _run",
        )
        merged_df = numbered_df.groupBy(*self.keys, partition_col, "_run", "state").agg(
            F.expr("min(first_at) as first_at"),
            F.expr("max(last_at) as last_at"),
            F.expr("min_by(coalesce(prev_at, _before), first_at) as prev_at"),
            F.expr("max_by(coalesce(next_at, _after), first_at) as next_at"),
            F.expr("sum(n_rows) as n_rows"),
            *(F.expr(f"{agg_expr} as {name}") for name, agg_expr in measures.items()),
        )
        return merged_df.drop("_run")
