"""Point-in-time features for each station-hour, with labels from the following two hours.

Every feature uses a window that ends at the current row, so there is no look-ahead leakage. The windows run
over the hourly fact table, which has at most 24 rows per station per day regardless of polling frequency.
"""

import math

from pyspark.sql import DataFrame

from docktide.functions.clock import HOUR, time_bucket_index

FORECAST_HORIZON_HOURS = 2

_STATION_WINDOW = "partition by station_id order by hour_no"
_CUMULATIVE_WINDOW = f"over ({_STATION_WINDOW} rows unbounded preceding)"

# The seasonal fill for an hour is a historical mean weighted by (1 + cos d)^2, where d is the angular distance in
# time of day. That weight expands to a sum of cosines, so running sums give the mean without a self-join.
_HARMONIC_WEIGHTS = {0: 3, 1: 4, 2: 1}
_FOURIER_TERMS = [
    (func, harmonic)
    for harmonic in _HARMONIC_WEIGHTS
    for func in ("cos", "sin")
    if harmonic or func == "cos"
]


def _fourier_term_sql(func: str, harmonic: int, hours_ahead: int = 0) -> str:
    return f"{func}(pmod(hour_no + {hours_ahead}, 24) * {harmonic * math.tau / 24}D)"


def _seasonal_fill_sql(hours_ahead: int) -> str:
    def weighted_sum_sql(prefix: str) -> str:
        return " + ".join(
            f"{_HARMONIC_WEIGHTS[n]} * {_fourier_term_sql(func, n, hours_ahead)} * {prefix}_{func}{n}"
            for func, n in _FOURIER_TERMS
        )

    return f"({weighted_sum_sql('fills')}) / ({weighted_sum_sql('hours')})"


def _future_max_sql(column: str, start: int, end: int) -> str:
    return f"max({column}) over ({_STATION_WINDOW} range between {start} following and {end} following)"


def add_fill_ratio(hourly_df: DataFrame) -> DataFrame:
    """Add the usable ``bikes``, ``docks`` and ``slots`` for each hour, and the ``fill`` ratio from 0 to 1."""
    return (
        hourly_df.selectExpr(
            "*", "greatest(avg_bikes, 0) as bikes", "greatest(avg_docks, 0) as docks"
        )
        .selectExpr("*", "greatest(bikes + docks, 1) as slots")
        .selectExpr("*", "bikes / slots as fill")
    )


def build_hourly_features(hourly_df: DataFrame) -> DataFrame:
    """Return one row per station-hour, with its features and the labels ``fell_out`` and ``actual_bikes``.

    A label is null when the future hours it depends on were not observed.
    """
    gap_hours = f"(hour_no - lag(hour_no) over ({_STATION_WINDOW}))"
    labeled_df = (
        add_fill_ratio(hourly_df)
        .withColumn("hour_no", time_bucket_index("hour_ts", HOUR))
        .selectExpr(
            "*",
            f"if({gap_hours} <= 2, (fill - lag(fill) over ({_STATION_WINDOW})) / {gap_hours}, null) as step",
            f"{_future_max_sql('n_stockout', 1, FORECAST_HORIZON_HOURS)} > 0 as fell_out",
            f"{_future_max_sql('avg_bikes', FORECAST_HORIZON_HOURS, FORECAST_HORIZON_HOURS)} as actual_bikes",
        )
    )
    cumulative_df = labeled_df.selectExpr(
        "*",
        f"coalesce(avg(abs(step)) {_CUMULATIVE_WINDOW}, 0) as volatility",
        f"avg(int(n_stockout > 0)) {_CUMULATIVE_WINDOW} as stockout_share",
        *(
            f"sum(fill * {_fourier_term_sql(func, n)}) {_CUMULATIVE_WINDOW} as fills_{func}{n}"
            for func, n in _FOURIER_TERMS
        ),
        *(
            f"sum({_fourier_term_sql(func, n)}) {_CUMULATIVE_WINDOW} as hours_{func}{n}"
            for func, n in _FOURIER_TERMS
        ),
    )
    return cumulative_df.selectExpr(
        "station_id",
        "hour_ts",
        "n_stockout",
        "avg_bikes",
        "bikes",
        "docks",
        "slots",
        "fill",
        "coalesce(step, 0) as trend",
        "volatility",
        "stockout_share",
        "fills_cos0 / hours_cos0 as mean_fill",
        f"{_seasonal_fill_sql(0)} as usual_now",
        f"{_seasonal_fill_sql(FORECAST_HORIZON_HOURS)} as usual_ahead",
        "fell_out",
        "actual_bikes",
    )
