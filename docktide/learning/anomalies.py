"""Detection of hours in which a station deviates from its own daily pattern, to flag maintenance candidates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docktide.functions.clock import HOUR, add_duration, time_bucket_index
from docktide.learning.features import add_fill_ratio
from docktide.operators.hourly import HOUR_KEY
from docktide.plans.models import Models
from docktide.session import materialize

# The modified z-score above which a value is an outlier (Iglewicz and Hoaglin, 1993), and the factor that
# scales a median absolute deviation (MAD) to a standard deviation.
OUTLIER_THRESHOLD = 3.5
MAD_TO_SIGMA = 1.4826

# Lower bound on the spread, as a fraction of the station's slots, so that a low-variance station is not
# flagged for a difference of one or two bikes.
MIN_SPREAD = 0.08

# Minimum observed hours for a baseline, and minimum consecutive hours for an anomaly to warrant a visit.
MIN_HISTORY = 5
MIN_PERSISTENT_HOURS = 4


def detect_hourly_anomalies(
    hourly_df: DataFrame,
    min_history: int = MIN_HISTORY,
    threshold: float = OUTLIER_THRESHOLD,
) -> DataFrame:
    """Return one row per station-hour and ``anomaly``, with the ``observed`` and ``expected`` counts and a ``score``.

    'too_full' and 'too_empty' compare the bike count with the station's median fill at that hour of day and the
    two adjacent hours, and require ``min_history`` such observations. 'docks_lost' and 'docks_gained' compare
    bikes plus docks with their median. Using medians keeps the anomalies themselves from skewing the baseline.
    """
    # A station has at most 24 rows per day here, so exact medians are affordable and can share one shuffle.
    partitioned_df = (
        add_fill_ratio(hourly_df)
        .select(
            "station_id",
            "hour_ts",
            "bikes",
            "slots",
            "fill",
            time_bucket_index("hour_ts", HOUR).alias("hour_no"),
        )
        .repartition("station_id")
    )
    hour_window = "over (partition by station_id, pmod(hour_no + shift, 24))"
    station_window = "over (partition by station_id)"
    residuals_df = (
        partitioned_df.selectExpr("*", "explode(array(-1, 0, 1)) as shift")
        .selectExpr(
            "*",
            f"percentile(fill, 0.5) {hour_window} as usual_fill",
            f"count(*) {hour_window} as history",
        )
        .filter("shift = 0")
        .selectExpr(
            "*",
            f"percentile(slots, 0.5) {station_window} as usual_slots",
            f"count(*) {station_window} as n_hours",
        )
        .selectExpr(
            "*",
            "fill - usual_fill as fill_error",
            "slots / usual_slots - 1 as slots_error",
        )
    )

    def z_score_sql(error_col: str) -> str:
        return f"abs({error_col}) / greatest({MAD_TO_SIGMA}D * percentile(abs({error_col}), 0.5) {station_window}, {MIN_SPREAD}D)"

    scored_df = residuals_df.selectExpr(
        "*",
        f"{z_score_sql('fill_error')} as fill_score",
        f"{z_score_sql('slots_error')} as slots_score",
    )
    candidates_df = scored_df.selectExpr(
        "station_id",
        "hour_ts",
        """stack(2,
            if(fill_error > 0, 'too_full', 'too_empty'), bikes, usual_fill * slots, fill_score, history,
            if(slots_error > 0, 'docks_gained', 'docks_lost'), slots, usual_slots, slots_score, n_hours
        ) as (anomaly, observed, expected, score, n_history)""",
    )
    return candidates_df.filter(
        (F.col("score") > threshold) & (F.col("n_history") >= min_history)
    )


def detect_anomaly_periods(
    hourly_df: DataFrame,
    min_history: int = MIN_HISTORY,
    min_persistent_hours: int = MIN_PERSISTENT_HOURS,
) -> DataFrame:
    """Group a station's consecutive observed hours with the same ``anomaly`` into periods, one row each.

    Each period carries the metrics of its highest-scoring hour. ``verdict`` is 'lasting' for periods of at least
    ``min_persistent_hours`` and 'brief' otherwise. ``priority`` is the dense rank by length, with 1 for the longest.
    A station with too little history for a baseline gets a single 'not_judged' row.
    """
    station_window = Window.partitionBy("station_id").orderBy("hour_ts")
    hourly_df = materialize(
        hourly_df.withColumn("hour_rank", F.row_number().over(station_window))
    )
    anomalies_df = detect_hourly_anomalies(hourly_df, min_history).join(
        hourly_df.select("station_id", "hour_ts", "hour_rank"), HOUR_KEY
    )
    period_id = F.col("hour_rank") - F.row_number().over(
        Window.partitionBy("station_id", "anomaly").orderBy("hour_ts")
    )
    end_ts = add_duration(F.max("hour_ts"), HOUR)
    period_aggs = (
        F.min("hour_ts").alias("start_ts"),
        end_ts.alias("end_ts"),
        F.count("*").alias("n_hours"),
    )
    worst_hour = F.max(F.struct("score", "observed", "expected")).alias("worst")
    periods_df = (
        anomalies_df.withColumn("spell", period_id)
        .groupBy("station_id", "anomaly", "spell")
        .agg(*period_aggs, worst_hour)
    )
    periods_df = materialize(
        periods_df.select(
            "station_id", "anomaly", "start_ts", "end_ts", "n_hours", "worst.*"
        )
    )

    # The unpartitioned window stays small: distinct lengths are bounded by the number of hours in the history.
    lengths_df = periods_df.select("n_hours").distinct()
    priorities_df = lengths_df.withColumn(
        "priority", F.row_number().over(Window.orderBy(F.desc("n_hours")))
    )
    verdict = (
        F.when(F.col("n_hours") >= min_persistent_hours, "lasting")
        .otherwise("brief")
        .alias("verdict")
    )
    ranked_df = periods_df.join(F.broadcast(priorities_df), "n_hours").select(
        *periods_df.columns, verdict, "priority"
    )
    short_history_df = (
        hourly_df.groupBy("station_id")
        .agg(*period_aggs)
        .filter(F.col("n_hours") < min_history)
    )
    return ranked_df.unionByName(
        short_history_df.withColumn("verdict", F.lit("not_judged")),
        allowMissingColumns=True,
    )


def station_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a station's bikes or working docks deviated from its baseline, ranked by length."""
    return detect_anomaly_periods(Models.at(spark, data_dir).hours)
