"""Collector health metrics: freshness, coverage, continuous collection periods and outages.

These use every stored reading regardless of its status flags, because a reading from a closed station still
shows that the collector ran.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.functions.rounding import rounded_ratio
from docktide.operators.skew import lookup_join
from docktide.settings import ERROR_AFTER, MAX_GAP, POLL_INTERVAL, WARN_AFTER


def freshness_status(
    latest: Column | str,
    now: Column | str,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> Column:
    """Classify the age of ``latest`` at ``now`` as 'pass', 'warn' or 'error'. A null ``latest`` is an error."""
    return (
        F.when(clock.is_within_duration(latest, now, warn_after), "pass")
        .when(clock.is_within_duration(latest, now, error_after), "warn")
        .otherwise("error")
    )


def source_freshness(
    df: DataFrame,
    as_of: Sequence[datetime],
    time_col: str = "snapshot_ts",
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return the age and freshness status of the latest row at each ``as_of`` timestamp.

    A collector that never starts raises no error, so stale data is the only way to detect it.
    """
    latest = df.agg(F.max(time_col).alias("latest_ts"))
    return latest.select(
        F.explode(F.array(*map(clock.instant, as_of))).alias("as_of"), "latest_ts"
    ).select(
        "*",
        clock.elapsed_time("latest_ts", "as_of", clock.SECOND).alias("age_s"),
        freshness_status("latest_ts", "as_of", warn_after, error_after).alias("status"),
    )


def collection_coverage(
    readings: DataFrame, since: datetime, poll_interval: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Return one row comparing the snapshot count from ``since`` onward with the polling intervals they span."""
    snapshots = (
        readings.filter(clock.is_at_or_after("snapshot_ts", since))
        .select("snapshot_ts")
        .distinct()
    )
    summary = snapshots.selectExpr(
        "count(*) as n_snapshots",
        "min(snapshot_ts) as first_ts",
        "max(snapshot_ts) as last_ts",
    )
    n_intervals = rounded_ratio(
        "unix_micros(last_ts) - unix_micros(first_ts)",
        str(clock.to_micros(poll_interval)),
        0,
    )
    return summary.withColumn("n_expected", n_intervals.cast("bigint"))


def daily_coverage(
    readings: DataFrame, membership: DataFrame, poll_interval: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Return the percentage of polling slots with at least one reading, per network and UTC day.

    Each station-day is reduced to a bitmap with one bit per slot before the join. The bitmaps are then combined
    per network with a bitwise OR.
    """
    slots_per_day = clock.DAY // poll_interval
    bitmap_offsets = {
        f"slots_{offset}": offset for offset in range(0, slots_per_day, 64)
    }
    station_days = (
        readings.select(
            "station_id",
            clock.utc_date("snapshot_ts").alias("utc_date"),
            F.pmod(clock.time_bucket_index("snapshot_ts", poll_interval), slots_per_day)
            .cast("int")
            .alias("slot"),
        )
        .groupBy("station_id", "utc_date")
        .agg(
            F.expr("count(*) as n_readings"),
            *(
                F.expr(
                    f"bit_or(if(slot between {offset} and {offset + 63}, 1L << (slot - {offset}), 0L)) as {name}"
                )
                for name, offset in bitmap_offsets.items()
            ),
        )
    )
    slot_count_expr = " + ".join(
        f"bigint(bit_count(bit_or({name})))" for name in bitmap_offsets
    )
    return (
        station_days.join(membership, "station_id")
        .groupBy("network_id", "utc_date")
        .agg(
            F.expr(f"{slot_count_expr} as n_slots"),
            F.expr(f"100 * ({slot_count_expr}) / {slots_per_day} as coverage_pct"),
            F.expr("count(*) as n_stations"),
            F.expr("sum(n_readings) as n_readings"),
        )
    )


def collection_bursts(
    readings: DataFrame, membership: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Sessionize each network's readings into continuous bursts. The longest one bounds observed episode durations."""
    # A gap longer than max_gap cannot fit in a time bucket of that size, so the window needs only one row per bucket.
    buckets = (
        lookup_join(
            readings.select("station_id", "snapshot_ts"),
            membership,
            ["station_id"],
            "snapshot_ts",
        )
        .groupBy(
            "network_id", clock.time_bucket_index("snapshot_ts", max_gap).alias("slot")
        )
        .agg(
            F.expr("min(snapshot_ts) as first_ts"),
            F.expr("max(snapshot_ts) as last_ts"),
            F.expr("count(distinct snapshot_ts) as n_snapshots"),
        )
    )
    network_window = Window.partitionBy("network_id").orderBy("slot")
    is_new_burst = ~clock.is_within_duration(
        F.lag("last_ts").over(network_window), "first_ts", max_gap
    )
    return (
        buckets.withColumn("resumes", is_new_burst.cast("int"))
        .withColumn("burst_no", F.sum("resumes").over(network_window))
        .groupBy("network_id", "burst_no")
        .agg(
            F.expr("min(first_ts) as first_ts"),
            F.expr("max(last_ts) as last_ts"),
            F.expr("sum(n_snapshots) as n_snapshots"),
        )
        .withColumn("span_min", clock.elapsed_time("first_ts", "last_ts", clock.MINUTE))
    )


def collection_outages(
    readings: DataFrame,
    as_of: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return each station's collection gaps, up to ``as_of``, that would have raised a freshness warning or error."""
    now = clock.instant(as_of)
    # An outage cannot fit in a time bucket of size warn_after, so the window needs only one row per bucket.
    buckets = (
        readings.filter(F.col("snapshot_ts") <= now)
        .groupBy(
            "station_id",
            clock.time_bucket_index("snapshot_ts", warn_after).alias("slot"),
        )
        .agg(
            F.expr("min(snapshot_ts) as first_ts"),
            F.expr("max(snapshot_ts) as last_seen_ts"),
        )
    )
    gaps = buckets.selectExpr(
        "station_id",
        "last_seen_ts",
        "lead(first_ts) over (partition by station_id order by slot) as resumed_ts",
    )
    gap_end = F.coalesce("resumed_ts", now)
    return gaps.select(
        "*",
        clock.elapsed_time("last_seen_ts", gap_end, clock.HOUR).alias("silence_h"),
        freshness_status("last_seen_ts", gap_end, warn_after, error_after).alias(
            "status"
        ),
    ).filter("status <> 'pass'")
