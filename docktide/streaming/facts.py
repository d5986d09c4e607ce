"""Streaming jobs that maintain the hourly fact table, episodes and stock-out alerts from stored readings.

Readings may arrive out of order and arbitrarily late, and a newly active station has its full history backfilled.
After every micro-batch, the tables match a full rebuild over all readings received so far.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.jobs.scope import StationScope, update_station_scope
from docktide.operators import changes, hourly, live_runs
from docktide.operators.skew import lookup_join, prefilter_by_keys
from docktide.operators.staging import clean_readings
from docktide.session import cached, materialize
from docktide.sources.store import Store
from docktide.streaming.runner import ONE_PASS, Schedule, follow_readings


def stream_station_hour(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = ONE_PASS,
) -> DataFrame:
    """Maintain the hourly fact table ``live_station_hour``, including the current partial hour."""

    def process_batch(store: Store, readings: DataFrame, scope: StationScope) -> None:
        has_prior_state = store.has("hour_tallies")
        partial_aggs = store.append("hour_tallies", hourly.hour_tallies(readings))
        if has_prior_state:
            if scope.gained is not None:
                partial_aggs = partial_aggs.unionByName(
                    scope.of_gained(store.read("hour_tallies"), "hour_ts")
                )
            affected_keys = materialize(
                partial_aggs.select(*hourly.HOUR_KEY).distinct()
            )
            partial_aggs = lookup_join(
                store.read_around("hour_tallies", affected_keys),
                affected_keys,
                hourly.HOUR_KEY,
                "last_reported",
            )
        with cached(
            hourly.compute_hourly_rates(partial_aggs).join(scope.active, "station_id")
        ) as hourly_rates:
            store.upsert("live_station_hour", hourly_rates, hourly.HOUR_KEY)

    return _run_readings_stream(
        "station_hour", spark, data_dir, output_dir, schedule, process_batch
    ).read("live_station_hour")


def stream_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = ONE_PASS,
) -> DataFrame:
    """Detect episodes as readings arrive, and return both closed and open episodes.

    A closed episode is appended to ``closed_episodes`` and changes only if a late reading extends, splits or
    renumbers it. Open episodes are stored in ``open_episodes``.
    """
    tracker = _EpisodeTracker("episodes")
    return tracker.episodes(
        _run_readings_stream(
            "episodes", spark, data_dir, output_dir, schedule, tracker.advance
        )
    )


def stream_stockout_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = ONE_PASS,
    patience: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Append one alert as soon as a station has been continuously empty or full for the ``patience`` threshold.

    A late reading can trigger new alerts, and updates or retracts any existing alerts that it invalidates.
    """

    def emit_alerts(store: Store, update: _RunUpdate) -> None:
        overdue_runs = live_runs.find_newly_overdue_runs(
            update.latest, update.runs, patience
        )
        update.record(
            store,
            "stockout_alerts",
            live_runs.build_alerts(overdue_runs, update.readings, patience),
        )

    process_batch = _EpisodeTracker("alert_episodes", emit_alerts).advance
    return _run_readings_stream(
        "stockout_alerts", spark, data_dir, output_dir, schedule, process_batch
    ).read("stockout_alerts")


def _run_readings_stream(
    name: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    schedule: Schedule,
    process_batch: Callable[[Store, DataFrame, StationScope], None],
) -> Store:
    def on_batch(store: Store, raw_status: DataFrame) -> None:
        readings = clean_readings(raw_status)
        scope = update_station_scope(
            store,
            f"stream_{name}_scope",
            readings,
            Store(store.spark, data_dir).read("raw_info"),
        )
        process_batch(store, readings.filter("is_operating"), scope)

    # Also run when idle: a station can appear in raw_info, and so become active, without any new readings.
    return follow_readings(
        name,
        Store(spark, data_dir),
        output_dir,
        schedule,
        on_batch,
        step_when_idle=True,
    )


@dataclass(frozen=True)
class _RunUpdate:
    """One micro-batch's ``runs``, built by extending the ``latest`` runs with ``readings``, and any ``resume`` points."""

    latest: DataFrame
    readings: DataFrame
    runs: DataFrame
    resume: DataFrame | None

    def record(self, store: Store, table: str, df: DataFrame) -> None:
        """Append the new episodes in ``df``. Existing rows from a resume point onward are updated or deleted to match."""
        if self.resume is not None:
            df = materialize(df)
            stored_df = prefilter_by_keys(store.read(table), self.resume, "station_id")
            previous_df = materialize(
                changes.from_resume_points(stored_df, self.resume, "start_ts").select(
                    *df.columns
                )
            )
            updated_df = df.exceptAll(previous_df).join(
                previous_df, changes.EPISODE_KEY, "left_semi"
            )
            store.upsert(
                table, updated_df, changes.EPISODE_KEY, drop=previous_df.exceptAll(df)
            )
            df = df.join(previous_df, changes.EPISODE_KEY, "left_anti").select(
                *df.columns
            )
        store.append(table, df)


class _EpisodeTracker:
    """Tracks a stream's episodes. In-order readings need only each station's latest run; late ones replay its history."""

    def __init__(
        self,
        name: str,
        on_progress: Callable[[Store, _RunUpdate], None] = lambda store, update: None,
    ):
        self._on_progress = on_progress
        self._closed = f"closed_{name}"
        self._open = f"open_{name}"
        self._latest = f"{name}_latest_runs"
        self._past = f"{name}_past"

    def episodes(self, store: Store) -> DataFrame:
        return store.read(self._closed).unionByName(store.read(self._open))

    def advance(self, store: Store, readings: DataFrame, scope: StationScope) -> None:
        has_prior_state = store.has(self._latest)
        store.create(self._latest, live_runs.RUN_SCHEMA)
        latest_runs = store.read(self._latest)
        readings = store.append(
            self._past, readings.select(*live_runs.READING_STATE_COLUMNS)
        )
        resume_points = (
            self._resume_points(store, readings, latest_runs, scope)
            if has_prior_state
            else None
        )
        if resume_points is not None:
            history = prefilter_by_keys(
                store.read(self._past), resume_points, "station_id"
            ).filter(changes.resume_pushdown_filter(resume_points))
            replayed_readings = changes.from_resume_points(
                history, resume_points, "snapshot_ts"
            )
            in_order_readings = lookup_join(
                readings, resume_points, ["station_id"], "snapshot_ts", "left"
            ).filter("from_ts is null")
            readings = materialize(
                in_order_readings.unionByName(replayed_readings).select(
                    *live_runs.READING_STATE_COLUMNS
                )
            )
            latest_runs = live_runs.rewind_latest_runs(latest_runs, resume_points)

        with cached(live_runs.extend_runs(latest_runs, readings, scope.active)) as runs:
            update = _RunUpdate(latest_runs, readings, runs, resume_points)
            open_runs = runs.filter("next_at is null")
            update.record(
                store,
                self._closed,
                live_runs.runs_to_episodes(runs.filter("next_at is not null")),
            )
            store.replace_all(
                {
                    self._open: live_runs.runs_to_episodes(open_runs),
                    self._latest: open_runs.select(*latest_runs.columns),
                }
            )
            self._on_progress(store, update)

    def _resume_points(
        self,
        store: Store,
        readings: DataFrame,
        latest_runs: DataFrame,
        scope: StationScope,
    ) -> DataFrame | None:
        """Return the resume points of stations that have late readings or are newly active, or None if there are none."""
        earliest_ts = F.min("snapshot_ts").alias("added_ts")
        affected_stations = readings.groupBy("station_id").agg(earliest_ts)
        affected_stations = (
            affected_stations.join(latest_runs, "station_id")
            .filter("added_ts <= last_at")
            .select(*affected_stations.columns)
        )
        if scope.gained is not None:
            backfill_readings = scope.of_gained(store.read(self._past), "snapshot_ts")
            affected_stations = affected_stations.union(
                backfill_readings.groupBy("station_id").agg(earliest_ts)
            )
        if (affected_stations := materialize(affected_stations)).isEmpty():
            return None
        return materialize(
            changes.find_resume_points(
                prefilter_by_keys(
                    self.episodes(store), affected_stations, "station_id"
                ),
                affected_stations,
            )
        )
