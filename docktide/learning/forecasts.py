"""Two-hour forecasts of each station's stockout probability and bike count.

Every model is saved and reloaded before scoring. The two backtests train on examples whose label was known
before a cutoff, score the later ones, and write evaluation metrics against a naive baseline.
``current_forecast`` trains on all examples and predicts beyond the end of the history.
"""

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docktide.functions.clock import HOUR, is_at_or_after, time_bucket_index
from docktide.learning.features import FORECAST_HORIZON_HOURS, build_hourly_features
from docktide.operators.skew import last_per_key
from docktide.plans.models import Models
from docktide.session import materialize, new_checkpoint_path
from docktide.settings import PLANNING_TIME
from docktide.sources.store import Store, save, update

# Current and seasonally expected distance from empty or full, stockout rate, volatility, and trend toward either limit.
_EXPECTED_FILL = "least(greatest(fill + 2 * (usual_ahead - usual_now), 0), 1)"
STOCKOUT_FEATURES = [
    "log1p(least(bikes, docks))",
    "sqrt(least(fill, 1 - fill))",
    f"sqrt(least({_EXPECTED_FILL}, 1 - {_EXPECTED_FILL}))",
    "sqrt(stockout_share)",
    "sqrt(volatility)",
    "trend * signum(fill - 0.5)",
    "(usual_ahead - usual_now) * signum(fill - 0.5)",
]

# Measured in bikes: the seasonal change, reversion to the seasonal level and to the overall mean, and the latest trend.
BIKES_FEATURES = [
    "slots * (usual_ahead - usual_now)",
    "slots * (usual_now - fill)",
    "slots * (mean_fill - fill)",
    "slots * trend",
]

_STOCKOUT_EXAMPLE_FILTER = "n_stockout = 0 and fell_out is not null"
_BIKES_EXAMPLE_FILTER = "actual_bikes is not null"


def split_by_time(examples: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split into train and test sets. The two hours before ``cutoff`` are dropped, as their labels extend past it."""
    is_train = ~is_at_or_after("hour_ts", cutoff - FORECAST_HORIZON_HOURS * HOUR)
    return examples.filter(is_train), examples.filter(is_at_or_after("hour_ts", cutoff))


def predict_stockouts(train_df: DataFrame, df: DataFrame, model_dir: str) -> DataFrame:
    """Add the stockout ``probability``, and the stockout rate of the training set as ``baseline``.

    Unless the training set contains both classes, no model is fitted and the probability equals the baseline.
    """
    train_df = train_df.selectExpr("*", "double(fell_out) as label")
    base_rate = train_df.agg(F.avg("label")).first()[0] or 0.0
    df = df.withColumn("baseline", F.lit(base_rate))
    if base_rate in (0, 1):
        return df.withColumn("probability", F.col("baseline"))
    scored = _fit_and_score(
        LogisticRegression(regParam=1e-3, tol=1e-4),
        STOCKOUT_FEATURES,
        train_df,
        df,
        model_dir,
    )
    return scored.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )


def predict_bikes(train_df: DataFrame, df: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_bikes``. If the count never changes in training, skip fitting and predict the current count."""
    train_df = train_df.selectExpr("*", "actual_bikes - bikes as label")
    if train_df.filter("label <> 0").isEmpty():
        return df.withColumn("predicted_bikes", F.col("bikes"))
    estimator = LinearRegression(regParam=1e-3, solver="normal")
    scored = _fit_and_score(estimator, BIKES_FEATURES, train_df, df, model_dir)
    return scored.selectExpr(
        *df.columns, "least(greatest(bikes + prediction, 0), slots) as predicted_bikes"
    )


def _fit_and_score(
    estimator: Estimator,
    features: list[str],
    train_df: DataFrame,
    df: DataFrame,
    model_dir: str,
) -> DataFrame:
    feature_vector = array_to_vector(F.array(*map(F.expr, features)))
    model = estimator.fit(train_df.withColumn("features", feature_vector))
    model.save(model_dir)
    return (
        type(model).load(model_dir).transform(df.withColumn("features", feature_vector))
    )


def evaluate_stockouts(scored: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and the mean squared error of the model and of the baseline."""
    # Probabilities are bucketed into 10,001 bins, which bounds the input to the unpartitioned window.
    bins_df = scored.groupBy(F.expr("floor(probability * 10000) as step")).agg(
        F.expr("count_if(fell_out) as hits"),
        F.expr("count_if(not fell_out) as misses"),
        F.expr("sum(pow(probability - int(fell_out), 2)) as error"),
        F.expr("sum(pow(baseline - int(fell_out), 2)) as baseline_error"),
    )
    ranked_df = bins_df.withColumn(
        "outranked", F.sum("misses").over(Window.orderBy("step")) - F.col("misses") / 2
    )
    return ranked_df.selectExpr(
        "coalesce(sum(hits + misses), 0) as n_examples",
        "try_divide(sum(hits * outranked), double(sum(hits)) * sum(misses)) as auc",
        "sum(error) / sum(hits + misses) as mse",
        "sum(baseline_error) / sum(hits + misses) as baseline_mse",
    )


def evaluate_bikes(scored: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the model and of a persistence (no-change) baseline."""
    return scored.selectExpr(
        "count(*) as n_examples",
        "sqrt(avg(pow(predicted_bikes - actual_bikes, 2))) as rmse",
        "sqrt(avg(pow(current_bikes - actual_bikes, 2))) as baseline_rmse",
    )


def stockout_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = PLANNING_TIME,
) -> DataFrame:
    """Predict the probability that a working station becomes empty or full within two hours, from ``cutoff`` on."""

    def score(model_dir: str) -> DataFrame:
        examples = materialize(
            build_hourly_features(Models.at(spark, data_dir).hours).filter(
                _STOCKOUT_EXAMPLE_FILTER
            )
        )
        scored = predict_stockouts(*split_by_time(examples, cutoff), model_dir)
        return scored.select(
            "station_id", "hour_ts", "fell_out", "probability", "baseline"
        )

    return _run_backtest(
        spark, output_dir, "stockout_forecast", score, evaluate_stockouts
    ).drop("baseline")


def bikes_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = PLANNING_TIME,
) -> DataFrame:
    """Predict each station's mean bike count two hours ahead, for hours from ``cutoff`` on."""

    def score(model_dir: str) -> DataFrame:
        examples = materialize(
            build_hourly_features(Models.at(spark, data_dir).hours).filter(
                _BIKES_EXAMPLE_FILTER
            )
        )
        return predict_bikes(*split_by_time(examples, cutoff), model_dir).selectExpr(
            "station_id",
            "hour_ts",
            "avg_bikes as current_bikes",
            "actual_bikes",
            "predicted_bikes",
        )

    return _run_backtest(spark, output_dir, "bikes_forecast", score, evaluate_bikes)


def current_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each station's bike count and stockout probability for the two hours after its latest observed hour.

    The probability is null if the station already had a stockout in that hour. ``hours_behind`` is how far that
    hour lags the latest hour across all stations, and ``is_stale`` flags forecasts whose horizon has already passed.
    """
    root = output_dir or new_checkpoint_path(spark, "output")
    features_df = materialize(build_hourly_features(Models.at(spark, data_dir).hours))
    latest_df = last_per_key(features_df, ["station_id"], ["hour_ts"])
    latest_df = predict_stockouts(
        features_df.filter(_STOCKOUT_EXAMPLE_FILTER),
        latest_df,
        _new_model_dir(root, "current_stockouts"),
    )
    latest_df = predict_bikes(
        features_df.filter(_BIKES_EXAMPLE_FILTER),
        latest_df,
        _new_model_dir(root, "current_bikes"),
    )
    max_hour_index = features_df.agg(F.max(time_bucket_index("hour_ts", HOUR))).first()[
        0
    ]
    forecast_df = latest_df.withColumn(
        "hours_behind", F.lit(max_hour_index) - time_bucket_index("hour_ts", HOUR)
    ).selectExpr(
        "station_id",
        "hour_ts",
        "avg_bikes as current_bikes",
        "predicted_bikes",
        "if(n_stockout = 0, probability, null) as probability",
        "hours_behind",
        f"hours_behind >= {FORECAST_HORIZON_HOURS} as is_stale",
    )
    return save(root, "current_forecast", forecast_df)


def _new_model_dir(root: str, name: str) -> str:
    return f"{root}/models/{name}/{uuid.uuid4().hex}"


def _run_backtest(
    spark: SparkSession,
    output_dir: str | None,
    name: str,
    score: Callable[[str], DataFrame],
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write the scored examples together with their evaluation metrics, which record the model directory."""
    root = output_dir or new_checkpoint_path(spark, "output")
    model_dir = _new_model_dir(root, name)
    scored = score(model_dir)

    def write(store: Store) -> None:
        metrics_df = evaluate(store.replace(name, scored))
        store.replace(
            f"{name}_evaluation", metrics_df.withColumn("model_dir", F.lit(model_dir))
        )

    return update(spark, root, write).read(name)
