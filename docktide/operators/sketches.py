"""Approximate aggregates from mergeable sketches, for periods too long or too numerous to compute exactly."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions.clock import HOUR, SECOND, elapsed_time, to_micros, utc_date
from docktide.operators.skew import lookup_join

# 2**14 HyperLogLog buckets: at most 16 kB per sketch, with a standard error of 0.8 percent.
HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def build_daily_state_sketches(readings_df: DataFrame) -> DataFrame:
    """Return the count of operating readings and an HLL sketch of their distinct states per UTC day."""
    state_hash = "xxhash64(station_id, last_reported)"
    return (
        readings_df.filter("is_operating")
        .groupBy(utc_date("snapshot_ts").alias("utc_date"))
        .agg(
            F.expr("count(*) as n_readings"),
            F.expr(f"hll_sketch_agg({state_hash}, {HLL_BITS}) as states"),
        )
    )


def _estimate_oversampling_by_period(
    sketches_df: DataFrame, period: Column
) -> DataFrame:
    return (
        sketches_df.withColumn("period", period)
        .groupBy("period")
        .agg(
            F.expr("sum(n_readings) as n_readings"),
            F.expr(
                "least(hll_sketch_estimate(hll_union_agg(states)), sum(n_readings)) as n_states"
            ),
        )
        .selectExpr("*", "n_readings / n_states as factor")
    )


def estimate_oversampling(sketches_df: DataFrame) -> DataFrame:
    """Estimate readings per distinct state from ``build_daily_state_sketches``, per day and overall ('all')."""
    return _estimate_oversampling_by_period(
        sketches_df, F.expr("explode(array(string(utc_date), 'all'))")
    )


def estimate_oversampling_between(
    sketches_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate readings per distinct state over an inclusive date range."""
    return _estimate_oversampling_by_period(
        sketches_df.filter(F.col("utc_date").between(start_date, end_date)),
        F.lit(f"{start_date}/{end_date}"),
    )


def estimate_affected_stations(
    hourly_df: DataFrame, trailing_hours: int = 24
) -> DataFrame:
    """For each observed hour, estimate the distinct stations observed, empty and full over the trailing window."""
    conditions = {
        "n_observed": "true",
        "n_ran_empty": "n_empty > 0",
        "n_ran_full": "n_full > 0",
    }
    hourly_sketches_df = hourly_df.groupBy("hour_ts").agg(
        F.expr("sum(n_readings) as n_readings"),
        *(
            F.expr(
                f"hll_sketch_agg(if({condition}, xxhash64(station_id), null), {HLL_BITS}) as {name}"
            )
            for name, condition in conditions.items()
        ),
    )
    return (
        hourly_sketches_df.selectExpr(
            "*", f"explode(sequence(0L, {trailing_hours - 1})) as age"
        )
        .groupBy(
            F.expr(
                f"timestamp_micros(unix_micros(hour_ts) + age * {to_micros(HOUR)}) as hour_ts"
            )
        )
        .agg(
            F.expr("min(age) = 0 as is_observed"),
            F.expr("sum(n_readings) as n_readings"),
            *(
                F.expr(f"hll_sketch_estimate(hll_union_agg({name})) as {name}")
                for name in conditions
            ),
        )
        .filter("is_observed")
        .drop("is_observed")
    )


def _estimate_quantiles(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    quantiles: dict[str, float],
    count_col: str,
) -> DataFrame:
    probabilities = ", ".join(map(str, quantiles.values()))
    summary_df = df.groupBy(*keys).agg(
        F.expr(f"count(*) as {count_col}"),
        F.expr(
            f"percentile_approx({value_col}, array({probabilities}), {QUANTILE_ACCURACY}) as quantiles"
        ),
    )
    return summary_df.selectExpr(
        *keys,
        count_col,
        *(f"quantiles[{i}] as {name}" for i, name in enumerate(quantiles)),
    )


def estimate_episode_quantiles(episodes_df: DataFrame) -> DataFrame:
    """Estimate the 25th, 50th and 90th percentiles of episode duration per UTC day and stock-out type."""
    dated_df = episodes_df.withColumn("utc_date", utc_date("start_ts"))
    quantiles = {"p25_min": 0.25, "p50_min": 0.5, "p90_min": 0.9}
    return _estimate_quantiles(
        dated_df, ["utc_date", "stockout_type"], "duration_min", quantiles, "n_episodes"
    )


def estimate_reporting_delay(
    readings_df: DataFrame, membership_df: DataFrame
) -> DataFrame:
    """Estimate quantiles of the delay from last report to snapshot per network: its effective time resolution."""
    delays_df = readings_df.filter("last_reported is not null").select(
        "station_id",
        "snapshot_ts",
        elapsed_time("last_reported", "snapshot_ts", SECOND).alias("delay_s"),
    )
    network_delays_df = lookup_join(
        delays_df, membership_df, ["station_id"], "snapshot_ts"
    )
    return _estimate_quantiles(
        network_delays_df,
        ["network_id"],
        "delay_s",
        {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99},
        "n_readings",
    )
