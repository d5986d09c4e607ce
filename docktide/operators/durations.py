"""Stock-out duration and concurrency metrics, and their sensitivity to the measurement method."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions.clock import (
    MINUTE,
    elapsed_micros,
    to_micros,
    add_duration,
    time_bucket_index,
)
from docktide.operators.episodes import (
    add_episode_columns,
    estimate_end_time,
    find_episodes,
    stockout_runs,
    stockout_states,
)
from docktide.operators.reports import summarize_episode_durations
from docktide.operators.stations import filter_active
from docktide.settings import MAX_GAP, POLL_INTERVAL


def time_weighted_rates(
    readings: DataFrame,
    active: DataFrame,
    max_gap: timedelta = MAX_GAP,
    nominal: timedelta = POLL_INTERVAL,
) -> DataFrame:
    """Return each active station's stock-out rate as a percentage of its readings and of its observed minutes."""
    gap_micros = to_micros(max_gap)
    # Within a run each reading lasts until the next, so their durations sum to the duration of the run.
    runs = stockout_runs(gap_micros).find(stockout_states(readings))
    station_rates = (
        runs.withColumn(
            "length",
            elapsed_micros(
                "first_at", estimate_end_time("last_at", "next_at", gap_micros, nominal)
            ),
        )
        .groupBy("station_id")
        .agg(
            F.expr("sum(n_rows) as n_readings"),
            F.expr(f"sum(length) / {to_micros(MINUTE)} as observed_min"),
            F.expr(f"sum(if(state, length, 0)) / {to_micros(MINUTE)} as stockout_min"),
            F.expr("100 * sum(if(state, n_rows, 0)) / sum(n_rows) as per_reading_pct"),
            F.expr("100D * sum(if(state, length, 0)) / sum(length) as per_minute_pct"),
        )
    )
    return filter_active(station_rates, active)


def gap_rule_sensitivity(
    readings: DataFrame,
    active: DataFrame,
    since: datetime,
    limits_min: Sequence[int] = (10, 15, 30, 60),
) -> DataFrame:
    """Summarize episode durations for each gap limit, and with no limit.

    Readings are sorted only once, for the strictest limit. The resulting runs are then merged for the looser limits.
    """
    strictest_detector = stockout_runs(to_micros(min(limits_min) * MINUTE))
    stack_args = ", ".join(
        f"'{limit}', {to_micros(limit * MINUTE)}L" for limit in limits_min
    )
    stack_expr = (
        f"stack({len(limits_min) + 1}, {stack_args}, 'none', null) as (gap_rule, gap)"
    )
    partial_runs = strictest_detector.within_slices(
        stockout_states(readings)
    ).selectExpr("*", stack_expr)
    detector = stockout_runs("gap", "gap_rule", "gap")
    runs = detector.across_slices(
        detector.rejoin(partial_runs),
        where="state",
        among=active.selectExpr("*", stack_expr),
    )
    return summarize_episode_durations(
        add_episode_columns(runs, "gap"), since, by=["gap_rule", "stockout_type"]
    )


def episode_survival(
    readings: DataFrame, active: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Compute the Kaplan-Meier curve of episode durations per stock-out type, for episodes with an observed start.

    An episode truncated by a collection gap is right-censored: its duration is only a lower bound.
    """
    # The windows below process one row per distinct duration, and there are only 14,400 of those per day.
    event_counts = (
        find_episodes(readings, active, max_gap)
        .filter("start_seen")
        .groupBy(
            "stockout_type",
            F.expr("cast(duration_min as decimal(12, 1)) as duration_min"),
        )
        .agg(
            F.expr("count_if(recovered) as n_recovered"),
            F.expr("count_if(not recovered) as n_censored"),
        )
    )
    type_window = Window.partitionBy("stockout_type")
    at_risk = F.sum(F.expr("n_recovered + n_censored")).over(
        type_window.orderBy(F.desc("duration_min"))
    )
    survival = F.product(F.expr("1 - n_recovered / n_at_risk")).over(
        type_window.orderBy("duration_min")
    )
    return event_counts.select(
        "stockout_type",
        "duration_min",
        at_risk.alias("n_at_risk"),
        "n_recovered",
        "n_censored",
    ).withColumn("survival", survival)


def concurrent_stockouts(
    episodes: DataFrame, membership: DataFrame, interval: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Count each network's stations in empty and full episodes, sampled every ``interval``."""
    minus_one_micro = -timedelta(microseconds=1)
    tick_ranges = episodes.select(
        "station_id",
        "stockout_type",
        (
            time_bucket_index(add_duration("start_ts", minus_one_micro), interval) + 1
        ).alias("first_tick"),
        time_bucket_index(add_duration("end_ts", minus_one_micro), interval).alias(
            "last_tick"
        ),
    ).filter("first_tick <= last_tick")
    return (
        tick_ranges.join(membership, "station_id")
        .selectExpr(
            "network_id",
            "stockout_type",
            "explode(sequence(first_tick, last_tick)) as tick",
        )
        .groupBy(
            "network_id",
            F.expr(f"timestamp_micros(tick * {to_micros(interval)}) as tick_ts"),
        )
        .agg(
            F.expr("count_if(stockout_type = 'empty') as n_empty"),
            F.expr("count_if(stockout_type = 'full') as n_full"),
        )
    )
