"""Usage metrics derived from station counters: bike flows, lost rides, bike type shortages and stock-out risk."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions.clock import (
    MINUTE,
    elapsed_micros,
    to_micros,
    time_bucket_index,
    utc_date,
    utc_hour,
    is_within_duration,
)
from docktide.operators.episodes import slice_operating_readings
from docktide.operators.sequences import with_nearest_non_null
from docktide.operators.staging import clean_readings
from docktide.operators.stations import filter_active
from docktide.settings import MAX_GAP, POLL_INTERVAL

HORIZON = timedelta(hours=2)

# Markov chain states: one fill level per quarter of capacity. Level 0 is a stock-out.
_LEVELS = range(1, 5)


def station_flows(
    readings: DataFrame, active_ids: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Sum bike inflow and outflow per station and UTC hour of day. Changes across a gap are unknown and excluded."""
    intervals = with_nearest_non_null(
        slice_operating_readings(readings).select(
            "station_id", "slice", "snapshot_ts", "bikes"
        ),
        "station_id",
        "snapshot_ts",
        before={"prev_ts": "snapshot_ts", "prev_bikes": "bikes"},
    ).filter(is_within_duration("prev_ts", "snapshot_ts", max_gap))
    flows = (
        intervals.withColumn("change", F.expr("bigint(bikes) - prev_bikes"))
        .groupBy("station_id", utc_hour("snapshot_ts").alias("hour_of_day"))
        .agg(
            F.expr("count(*) as n_steps"),
            F.expr("sum(greatest(change, 0)) as bikes_in"),
            F.expr("sum(greatest(-change, 0)) as bikes_out"),
            F.expr("sum(change) as net_flow"),
        )
    )
    return filter_active(flows, active_ids)


def lost_rides(
    readings: DataFrame, active_ids: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Return each station's minutes spent empty and full, and the estimated rentals and returns lost in that time.

    Demand is the rental rate while not empty, or the return rate while not full, at the same hour of day. Hours
    with no such observations fall back to the station's rate over all hours. Intervals across a gap are excluded.
    """
    sliced = slice_operating_readings(readings).select(
        "station_id", "slice", "snapshot_ts", "bikes", "is_empty", "is_full"
    )
    intervals = with_nearest_non_null(
        sliced,
        "station_id",
        "snapshot_ts",
        after={"next_ts": "snapshot_ts", "next_bikes": "bikes"},
    )
    intervals = intervals.filter(
        is_within_duration("snapshot_ts", "next_ts", max_gap)
    ).withColumns(
        {
            "length": elapsed_micros("snapshot_ts", "next_ts"),
            "rise": F.expr("bigint(next_bikes) - bikes"),
        }
    )
    ride_specs_by_state = {"empty": ("rentals", "-rise"), "full": ("returns", "rise")}
    sum_exprs, loss_exprs = [], []
    for state, (ride_type, delta_sql) in ride_specs_by_state.items():
        sum_exprs += [
            f"sum(if(is_{state}, length, 0)) as {state}_time",
            f"sum(if(is_{state}, null, length)) as {ride_type}_time",
            f"sum(if(is_{state}, null, greatest({delta_sql}, 0))) as {ride_type}",
        ]
        overall_rate_sql = " / ".join(
            f"sum({name}) over (partition by station_id)"
            for name in (ride_type, f"{ride_type}_time")
        )
        loss_exprs.append(
            f"{state}_time * coalesce({ride_type} / {ride_type}_time, {overall_rate_sql}, 0) as lost_{ride_type}"
        )
    hourly_sums = intervals.groupBy(
        "station_id", utc_hour("snapshot_ts").alias("hour_of_day")
    ).agg(*map(F.expr, sum_exprs))
    total_exprs = [
        (F.sum(f"{state}_time") / to_micros(MINUTE)).alias(f"{state}_min")
        for state in ride_specs_by_state
    ]
    total_exprs += [
        F.sum(f"lost_{ride_type}").alias(f"lost_{ride_type}")
        for ride_type, _ in ride_specs_by_state.values()
    ]
    return filter_active(
        hourly_sums.selectExpr("*", *loss_exprs)
        .groupBy("station_id")
        .agg(*total_exprs),
        active_ids,
    )


def bike_type_shortage(raw_status: DataFrame, active_ids: DataFrame) -> DataFrame:
    """Compute how often each station had bikes but none of one type, per UTC day. Null type counts are excluded."""
    with_type_counts = raw_status.filter(
        "num_bikes_mecha is not null and num_bikes_ebike is not null"
    )
    shortages = (
        clean_readings(with_type_counts)
        .filter("is_operating and bikes > 0")
        .groupBy("station_id", utc_date("snapshot_ts").alias("utc_date"))
        .agg(
            F.expr("count(*) as n_readings"),
            F.expr("100 * count_if(ebikes = 0) / count(*) as no_ebike_pct"),
            F.expr(
                "100 * count_if(mechanical_bikes = 0) / count(*) as no_mechanical_pct"
            ),
            F.expr("avg(ebikes) as avg_ebikes"),
            F.expr("avg(mechanical_bikes) as avg_mechanical"),
        )
    )
    return filter_active(shortages, active_ids)


def stockout_risk_by_fill(
    readings: DataFrame, active_ids: DataFrame, horizon: timedelta = HORIZON
) -> DataFrame:
    """Compute how often a station with bikes and docks stocks out within ``horizon``, by hour and fill decile."""
    sliced = slice_operating_readings(readings).selectExpr(
        "station_id",
        "slice",
        "snapshot_ts",
        "if(bikes > 0 and docks > 0, int(10L * bikes div active_slots), null) as fill_decile",
        "if(is_stockout, snapshot_ts, null) as stockout_ts",
        "if(is_stockout, is_empty, null) as ran_empty",
    )
    lead_columns = {
        "next_ts": "snapshot_ts",
        "next_stockout_ts": "stockout_ts",
        "runs_empty": "ran_empty",
    }
    observations = (
        with_nearest_non_null(
            sliced, "station_id", "snapshot_ts", after=lead_columns, among=active_ids
        )
        .filter(
            F.isnotnull("fill_decile")
            & is_within_duration("snapshot_ts", "next_ts", horizon)
        )
        .withColumn(
            "falls_out", is_within_duration("snapshot_ts", "next_stockout_ts", horizon)
        )
    )
    return observations.groupBy(
        utc_hour("snapshot_ts").alias("hour_of_day"), "fill_decile"
    ).agg(
        F.expr("count(*) as n_cases"),
        F.expr("count_if(falls_out and runs_empty) as n_to_empty"),
        F.expr("count_if(falls_out and not runs_empty) as n_to_full"),
        F.expr("100 * count_if(falls_out) / count(*) as risk_pct"),
    )


def stockout_outlook(
    readings: DataFrame,
    active_ids: DataFrame,
    horizon: timedelta = HORIZON,
    step: timedelta = POLL_INTERVAL,
) -> DataFrame:
    """Estimate the probability of a stock-out within ``horizon`` per station and fill level.

    Each station is modelled as a Markov chain fitted to its own transitions between consecutive time buckets.
    A stock-out is an absorbing state, as is any level with no observed outgoing transitions.
    """
    counts_sql = ", ".join(f"count_if(next_level = {level})" for level in (0, *_LEVELS))
    transition_counts = (
        _compute_level_transitions(readings, step)
        .groupBy("station_id", "level")
        .agg(
            F.expr(
                f"struct(count(*) as total, array({counts_sql}) as to_level) as moves"
            )
        )
        .groupBy("station_id")
        .agg(F.expr("map_from_entries(collect_list(struct(level, moves))) as moves"))
    )

    def build_backward_step_sql(level: int) -> str:
        weighted_risk_sql = " + ".join(
            f"moves[{level}].to_level[{to_level}] * risk[{to_level}]"
            for to_level in (0, *_LEVELS)
        )
        return f"coalesce(({weighted_risk_sql}) / moves[{level}].total, 0D)"

    risks_sql = (
        f"aggregate(sequence(1, {horizon // step}), array(1D, 0D, 0D, 0D, 0D), "
        f"(risk, step) -> array(1D, {', '.join(map(build_backward_step_sql, _LEVELS))}))"
    )
    return (
        filter_active(transition_counts, active_ids)
        .selectExpr("station_id", "moves", f"{risks_sql} as risks")
        .selectExpr("station_id", "risks", "explode(moves) as (fill_level, from_level)")
        .selectExpr(
            "station_id",
            "fill_level",
            "from_level.total as n_moves",
            "risks[fill_level] as risk",
        )
    )


def _compute_level_transitions(
    readings: DataFrame, step: timedelta, block_size: int = 12
) -> DataFrame:
    """Return one row per station and pair of consecutive time buckets, with the last fill level in each bucket.

    Buckets are aggregated into blocks, so the shuffle carries one row per block regardless of the sampling rate.
    """
    bucketed = readings.filter("is_operating").select(
        "station_id",
        "snapshot_ts",
        F.expr(
            "if(bikes > 0 and docks > 0, int(1 + 4L * bikes div active_slots), 0) as level"
        ),
        time_bucket_index("snapshot_ts", block_size * step).alias("block"),
        F.pmod(time_bucket_index("snapshot_ts", step), block_size).alias("place"),
    )
    last_levels_sql = ", ".join(
        f"max_by(level, if(place = {offset}, snapshot_ts, null))"
        for offset in range(block_size)
    )
    window_sql = "over (partition by station_id order by block)"
    return (
        bucketed.groupBy("station_id", "block")
        .agg(F.expr(f"array({last_levels_sql}) as levels"))
        .selectExpr(
            "*",
            f"if(lead(block) {window_sql} = block + 1, lead(levels[0]) {window_sql}, null) as following",
        )
        .selectExpr("*", "posexplode(levels) as (place, level)")
        .selectExpr(
            "station_id",
            "level",
            f"if(place = {block_size - 1}, following, levels[place + 1]) as next_level",
        )
        .filter("level > 0 and next_level is not null")
    )
