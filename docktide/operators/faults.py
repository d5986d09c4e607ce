"""Station fault detection: service interruptions, frozen counters and inconsistent counters."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions.clock import to_micros, time_bucket_index, is_within_duration
from docktide.operators.episodes import estimate_end_time, slice_operating_readings
from docktide.operators.runs import RunDetector
from docktide.operators.sequences import assign_time_slices
from docktide.operators.skew import salted_join
from docktide.settings import MAX_GAP, POLL_INTERVAL

# Downtime causes in order of precedence. Each applies when its status flag is false or null.
DOWN_CAUSES = {
    "not_installed": "installed",
    "not_renting": "renting",
    "not_returning": "accepts_returns",
    "no_slots": "in_service",
}


def service_interruptions(
    readings: DataFrame,
    max_gap: timedelta = MAX_GAP,
    nominal: timedelta = POLL_INTERVAL,
) -> DataFrame:
    """Return each station's downtime periods, with the initial cause and whether recovery was observed."""
    # Encode causes as integers to keep the aggregation buffers fixed-width.
    when_clauses = " ".join(
        f"when {flag} is not true then {n}"
        for n, flag in enumerate(DOWN_CAUSES.values(), 1)
    )
    states = (
        assign_time_slices(readings, "station_id", "snapshot_ts")
        .selectExpr(
            "station_id",
            "slice",
            "snapshot_ts as at",
            f"case {when_clauses} end as cause_no",
        )
        .selectExpr("*", "cause_no is not null as state")
    )
    gap_micros = to_micros(max_gap)
    runs = RunDetector(
        ["station_id"], gap_micros, {"cause_no": "min_by(cause_no, first_at)"}
    ).find(states, where="state")
    return runs.select(
        "station_id",
        F.expr("first_at as start_ts"),
        estimate_end_time("last_at", "next_at", gap_micros, nominal).alias("end_ts"),
        F.elt("cause_no", *map(F.lit, DOWN_CAUSES)).alias("cause"),
        F.expr("n_rows as n_readings"),
        is_within_duration("last_at", "next_at", max_gap).alias("restored"),
    )


def frozen_counter_spells(
    readings: DataFrame, min_duration: timedelta = timedelta(hours=12)
) -> DataFrame:
    """Return runs of operating readings whose counters are unchanged for at least ``min_duration``.

    The diagnosis is 'stuck' if the station kept reporting (its bikes are probably unusable), and 'silent' otherwise.
    """
    states = slice_operating_readings(readings).selectExpr(
        "station_id", "slice", "snapshot_ts as at", "struct(bikes, docks) as state"
    )
    frozen_runs = (
        RunDetector(["station_id"])
        .find(
            states,
            where=f"unix_micros(last_at) - unix_micros(first_at) >= {to_micros(min_duration)}",
        )
        .selectExpr(
            "station_id",
            "first_at as first_ts",
            "last_at as last_ts",
            "state.*",
            "n_rows as n_readings",
        )
    )

    # Distinct counts are not additive across slices, so last_reported values are counted separately. A run is at least
    # one time bucket long, so it covers the start or end of each bucket it overlaps. A value therefore occurs within
    # the run if and only if its first or last reading in a bucket does.
    report_ranges = (
        readings.filter("is_operating")
        .groupBy(
            "station_id",
            time_bucket_index("snapshot_ts", min_duration).alias("slot"),
            "last_reported",
        )
        .agg(
            F.expr("min(snapshot_ts) as first_read"),
            F.expr("max(snapshot_ts) as last_read"),
        )
    )
    buckets = F.sequence(
        time_bucket_index("first_ts", min_duration),
        time_bucket_index("last_ts", min_duration),
    )
    return (
        salted_join(
            report_ranges,
            frozen_runs.withColumn("slot", F.explode(buckets)),
            ["station_id", "slot"],
            "last_reported",
        )
        .filter("first_read <= last_ts and last_read >= first_ts")
        .groupBy(*frozen_runs.columns)
        .agg(F.expr("count(distinct last_reported) as n_states"))
        .selectExpr("*", "if(n_states > 1, 'stuck', 'silent') as diagnosis")
    )


def counter_consistency(raw_status: DataFrame, raw_info: DataFrame) -> DataFrame:
    """Per station, count readings whose bike types do not sum to the total, and compare usable docks with capacity."""
    # Pre-aggregate by slot total so that the capacity join processes only a few rows per station.
    slot_counts = (
        raw_status.selectExpr(
            "station_id",
            "bigint(coalesce(num_bikes_total, 0)) + coalesce(num_docks_available, 0) as slots",
            "bigint(num_bikes_mecha) + num_bikes_ebike <> num_bikes_total as mismatch",
        )
        .groupBy("station_id", "slots")
        .agg(F.expr("count(*) as n"), F.expr("count_if(mismatch) as mismatches"))
    )
    station_stats = (
        slot_counts.join(
            raw_info.select("station_id", "capacity"), "station_id", "left"
        )
        .groupBy("station_id", "capacity")
        .agg(
            F.expr("sum(n) as n_readings"),
            F.expr("sum(mismatches) as n_split_mismatch"),
            F.expr(
                "sum(if(slots > 0, double(slots) * n, null)) / sum(if(slots > 0, n, null)) as avg_active_slots"
            ),
            F.expr("sum(n * int(slots > capacity)) as n_over_capacity"),
            F.expr(
                "sum(n * int(slots > 0) * int(slots < capacity)) as n_under_capacity"
            ),
        )
    )
    return station_stats.select(
        "station_id",
        "n_readings",
        "n_split_mismatch",
        "avg_active_slots",
        "capacity",
        "n_over_capacity",
        "n_under_capacity",
    )
