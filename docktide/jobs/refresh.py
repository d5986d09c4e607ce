"""Incremental refresh of stored fact tables.

A refresh processes every reading added to the ``History`` since the previous refresh (from a collector, new files
or ``status_batch``), and backfills the full history of newly active stations. When only a few stations are
affected, their ids are pushed down to the scans so that all other stations are skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.jobs.history import History
from docktide.jobs.scope import StationScope, update_station_scope
from docktide.operators import changes, stations
from docktide.operators.episodes import episodes
from docktide.operators.hourly import (
    HOUR_KEY,
    hour_tallies,
    compute_hourly_rates,
    station_hour,
)
from docktide.operators.skew import prefilter_by_keys
from docktide.session import cached
from docktide.sources.store import Store, update


@dataclass(frozen=True)
class FactTable:
    """A fact table definition: ``build`` computes it from readings and ``merge`` upserts the affected hours."""

    name: str
    build: Callable[[DataFrame, DataFrame], DataFrame]
    merge: Callable[[Store, History, DataFrame], None]

    def set_up(self, store: Store, history: History) -> None:
        """Run the initial full load, unless the fact table is already initialized."""
        if not history.has_been_read:
            scope = self._widen_scope(store, history, history.unread())
            store.replace(self.name, self.build(history.read(), scope.active))
            history.mark_as_read()

    def catch_up(self, store: Store, history: History) -> None:
        """Merge the readings added to the history since the last refresh."""
        new_readings = history.unread()
        scope = self._widen_scope(store, history, new_readings)
        if scope.gained is not None:
            new_readings = new_readings.unionByName(
                scope.of_gained(history.read(), "snapshot_ts")
            )
        with cached(
            stations.filter_active(
                changes.find_affected_hours(new_readings), scope.active
            )
        ) as affected_hours:
            self.merge(store, history, affected_hours)
        history.mark_as_read()

    def _widen_scope(
        self, store: Store, history: History, readings: DataFrame
    ) -> StationScope:
        return update_station_scope(
            store, f"{self.name}_scope", readings, history.source.read("raw_info")
        )


def _merge_hours(store: Store, history: History, touched: DataFrame) -> None:
    days = store.days_of("station_hour", touched)
    readings = changes.filter_readings_by_hours(
        prefilter_by_keys(history.read(days), touched, "station_id"), touched
    )
    changes_df = changes.detect_hour_changes(
        store.read("station_hour", days), compute_hourly_rates(hour_tallies(readings))
    )
    store.upsert(
        "station_hour", store.replace("station_hour_changes", changes_df), HOUR_KEY
    )


def _merge_episodes(store: Store, history: History, touched: DataFrame) -> None:
    existing_df = prefilter_by_keys(store.read("episodes"), touched, "station_id")
    with cached(changes.find_resume_points(existing_df, touched)) as resume_points:
        days = store.days_of(
            "episodes", resume_points.selectExpr("from_ts as start_ts")
        )
        readings = prefilter_by_keys(
            history.read_from(min(days)) if days else history.read(days),
            resume_points,
            "station_id",
        )
        changes_df = store.replace(
            "episode_changes",
            changes.episode_changes(existing_df, readings, resume_points),
        )
    is_delete = F.expr("change_type = 'delete'")
    store.upsert(
        "episodes",
        changes_df.filter(~is_delete),
        changes.EPISODE_KEY,
        drop=changes_df.filter(is_delete),
    )


HOURLY_FACT = FactTable("station_hour", station_hour, _merge_hours)
EPISODE_FACT = FactTable("episodes", episodes, _merge_episodes)


def _refresh_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None, fact: FactTable
) -> Store:
    def open_history(store: Store) -> History:
        return History(Store(spark, data_dir), store, fact.name)

    def apply_increment(store: Store) -> None:
        history = open_history(store)
        if history.source.has("status_batch"):
            history.deliver(history.source.read("status_batch"))
        fact.catch_up(store, history)

    root = update(
        spark, output_dir, lambda store: fact.set_up(store, open_history(store))
    ).root
    return update(spark, root, apply_increment)


def refresh_station_hour(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new, late and replayed readings into the stored hourly fact table, and return the changed hours."""
    return _refresh_fact(spark, data_dir, output_dir, HOURLY_FACT).read(
        "station_hour_changes"
    )


def refresh_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored episodes that new and late readings extend, split or merge, and return the changes.

    Episodes that are only renumbered are rewritten but not returned.
    """
    changes_df = _refresh_fact(spark, data_dir, output_dir, EPISODE_FACT).read(
        "episode_changes"
    )
    return changes_df.filter("change_type <> 'renumber'").drop("episode_no")
