"""Tests that the ML models beat their baselines on held-out hours, avoid data leakage and detect injected anomalies."""

import math
import random
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from docktide.learning.anomalies import station_anomalies
from docktide.learning.forecasts import (
    bikes_forecast,
    current_forecast,
    stockout_forecast,
)
from docktide.learning.station_types import station_profile_clusters
from docktide.settings import PLANNING_TIME
from docktide.sources.store import Store
from tests.support import (
    add_input_file,
    assert_same_rows,
    at,
    make_reading,
    records,
    run_statement,
    station,
    to_sorted_tuples,
    write_tables,
)

HOUR = timedelta(hours=1)


def write_daily_cycle_data(
    data_dir,
    stations=6,
    start=at("00:00", 5),
    hours=168,
    change=lambda station_id, time, counts: counts,
):
    """Write hourly readings for 20-dock stations that fill and empty once a day."""
    rng, rows = random.Random(1), []
    for station_index in range(stations):
        for time in (start + n * HOUR for n in range(hours)):
            raw_bikes = (
                10
                + 11 * math.sin((time.hour + 12 * station_index) * math.tau / 24)
                + rng.uniform(-1, 1)
            )
            bikes = min(max(round(raw_bikes), 0), 20)
            rows.append(
                make_reading(
                    str(station_index),
                    time,
                    *change(str(station_index), time, (bikes, 20 - bikes)),
                )
            )
    return write_tables(
        data_dir,
        raw_status=rows,
        raw_info=[station(str(station_index)) for station_index in range(stations)],
    )


def test_stockout_forecast_beats_constant_baseline(spark, sample_dir, output_dir):
    forecast_df = stockout_forecast(spark, sample_dir, output_dir)
    assert_same_rows(
        forecast_df.drop("probability"), run_statement("stockout_examples", sample_dir)
    )

    scored_pdf = pd.DataFrame(records(forecast_df))
    positive_scores, negative_scores = (
        scored_pdf.probability[scored_pdf.fell_out == label].to_numpy()
        for label in (True, False)
    )
    (evaluation,) = records(
        Store(spark, output_dir).read("stockout_forecast_evaluation")
    )
    assert scored_pdf.probability.between(0, 1).all()
    assert evaluation["auc"] == pytest.approx(
        (positive_scores[:, None] > negative_scores).mean(), abs=1e-3
    )
    assert evaluation["mse"] == pytest.approx(
        ((scored_pdf.probability - scored_pdf.fell_out) ** 2).mean()
    )
    assert evaluation["auc"] > 0.75
    assert evaluation["mse"] < evaluation["baseline_mse"]
    assert Path(evaluation["model_dir"], "metadata").is_dir()


def test_bikes_forecast_beats_persistence_baseline(spark, sample_dir, output_dir):
    forecast_df = bikes_forecast(spark, sample_dir, output_dir)
    assert_same_rows(
        forecast_df.drop("predicted_bikes"), run_statement("bikes_examples", sample_dir)
    )

    scored_pdf = pd.DataFrame(records(forecast_df))
    (evaluation,) = records(Store(spark, output_dir).read("bikes_forecast_evaluation"))
    assert (scored_pdf.predicted_bikes >= 0).all()
    assert evaluation["rmse"] == pytest.approx(
        ((scored_pdf.predicted_bikes - scored_pdf.actual_bikes) ** 2).mean() ** 0.5
    )
    assert evaluation["rmse"] < 0.9 * evaluation["baseline_rmse"]


@pytest.mark.parametrize(
    ("job", "column"),
    [(stockout_forecast, "probability"), (bikes_forecast, "predicted_bikes")],
)
def test_predictions_do_not_leak_future_data(spark, tmp_path, job, column):
    def alter_future_readings(station_id, time, counts):
        return (0, 99) if time > PLANNING_TIME else counts

    original, altered = (
        job(spark, input_dir)
        .filter("hour_ts = timestamp '2026-09-11 00:00:00Z'")
        .select("station_id", column)
        .toArrow()
        for input_dir in (
            write_daily_cycle_data(tmp_path / "usual"),
            write_daily_cycle_data(tmp_path / "changed", change=alter_future_readings),
        )
    )
    assert original.num_rows == 6
    assert_same_rows(altered, original)


def test_current_forecast_predicts_beyond_end_of_history(spark, tmp_path):
    # The history ends at 02:00, when half of the stations are about to fill up and the others to run empty.
    history_dir, extended_dir = (
        write_daily_cycle_data(tmp_path / str(hours), hours=hours)
        for hours in (147, 149)
    )
    actual_bikes = {
        (row["station_id"], row["hour_ts"]): row["avg_bikes"]
        for row in records(run_statement("station_hour", extended_dir))
    }
    forecast = records(current_forecast(spark, history_dir))
    assert [row["hour_ts"] for row in forecast] == [at("02:00", 11)] * 6
    for row in forecast:
        actual = actual_bikes[row["station_id"], at("04:00", 11)]
        assert abs(row["predicted_bikes"] - actual) < abs(row["current_bikes"] - actual)
        assert row["probability"] > 0.2


def test_bikes_forecast_trains_on_single_example(spark, data_dir):
    write_daily_cycle_data(data_dir, stations=1, start=at("21:00", 10), hours=8)
    assert all(
        0 <= row["predicted_bikes"] <= 20
        for row in records(bikes_forecast(spark, data_dir))
    )


def test_forecasts_fall_back_to_baselines_without_training_data(spark, data_dir):
    write_daily_cycle_data(data_dir, start=PLANNING_TIME, hours=12)
    assert set(to_sorted_tuples(stockout_forecast(spark, data_dir), "probability")) == {
        (0.0,)
    }
    bikes = to_sorted_tuples(
        bikes_forecast(spark, data_dir), "current_bikes", "predicted_bikes"
    )
    assert [current == predicted for current, predicted in bikes] == [True] * 60


@pytest.mark.parametrize(
    "job",
    [stockout_forecast, bikes_forecast, station_profile_clusters, station_anomalies],
)
def test_extreme_counts_produce_finite_results(spark, awkward_dir, job):
    floats_pdf = pd.DataFrame(records(job(spark, awkward_dir))).select_dtypes("float")
    assert len(floats_pdf) > 0
    assert np.isfinite(floats_pdf.to_numpy()).all()


def test_station_clusters_explain_most_profile_variance(spark, sample_dir, output_dir):
    readings_pdf = run_statement("in_scope_readings", sample_dir).to_pandas()
    readings_pdf["fill"] = (
        readings_pdf.bikes / (readings_pdf.bikes + readings_pdf.docks)
    ).clip(0, 1)
    mean_fill = readings_pdf.groupby("station_id").fill.mean()
    hourly_fill = (
        readings_pdf.groupby(["station_id", readings_pdf.snapshot_ts.dt.hour])
        .fill.mean()
        .unstack()
    )
    profiles = hourly_fill.sub(mean_fill, axis=0).fillna(0)

    result_df = station_profile_clusters(spark, sample_dir, output_dir)
    clusters_pdf = pd.DataFrame(records(result_df)).set_index("station_id").sort_index()
    distances = (
        (profiles - profiles.groupby(clusters_pdf.cluster_id).transform("mean")) ** 2
    ).sum(axis=1) ** 0.5
    assert clusters_pdf.n_hours.to_dict() == hourly_fill.count(axis=1).to_dict()
    assert clusters_pdf.mean_fill.to_dict() == pytest.approx(mean_fill.to_dict())
    assert clusters_pdf.distance.to_dict() == pytest.approx(distances.to_dict())
    assert (distances**2).sum() < 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    cluster_sizes = to_sorted_tuples(
        Store(spark, output_dir).read("station_types"), "cluster_id", "n_stations"
    )
    assert dict(cluster_sizes) == clusters_pdf.cluster_id.value_counts().to_dict()

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "7")
    other_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(station_profile_clusters(other_session, sample_dir), result_df)


def test_identical_profiles_share_a_cluster(spark, data_dir):
    write_daily_cycle_data(
        data_dir,
        change=lambda station_id, time, counts: (
            1 + int(station_id),
            20 - int(station_id),
        ),
    )
    assert (
        to_sorted_tuples(
            station_profile_clusters(spark, data_dir), "cluster_id", "distance"
        )
        == [(0, pytest.approx(0))] * 6
    )


def test_detects_only_injected_anomalies(spark, data_dir):
    def inject_faults(station_id, time, counts):
        faults = {
            ("0", at("06:00")): (0, 20),
            ("1", at("06:00")): (20, 0),
            ("2", at("12:00")): (4, 4),
        }
        return faults.get((station_id, time), counts)

    anomalies_df = station_anomalies(
        spark, write_daily_cycle_data(data_dir, change=inject_faults)
    )
    assert to_sorted_tuples(anomalies_df, "station_id", "start_ts", "anomaly") == [
        ("0", at("06:00"), "too_empty"),
        ("1", at("06:00"), "too_full"),
        ("2", at("12:00"), "docks_lost"),
    ]


def test_persistent_anomaly_forms_one_interval_and_ranks_first(spark, data_dir):
    def inject_faults(station_id, time, counts):
        is_faulty = {
            "0": at("09:00") <= time < at("15:00"),
            "1": time == at("12:00"),
        }.get(station_id)
        return (counts[0] // 2, 10 - counts[0] // 2) if is_faulty else counts

    add_input_file(
        write_daily_cycle_data(data_dir, change=inject_faults),
        "raw_status",
        [make_reading("new", "08:00", 1, 1)],
    )
    add_input_file(data_dir, "raw_info", [station("new")])
    assert to_sorted_tuples(
        station_anomalies(spark, data_dir),
        "priority",
        "station_id",
        "end_ts",
        "n_hours",
        "verdict",
    ) == [
        (1, "0", at("15:00"), 6, "lasting"),
        (2, "1", at("13:00"), 1, "brief"),
        (None, "new", at("09:00"), 1, "not_judged"),
    ]


def test_forecast_from_outdated_readings_is_marked_stale(spark, data_dir):
    write_daily_cycle_data(data_dir, hours=147)
    add_input_file(
        data_dir,
        "raw_status",
        [make_reading(s, at(f"0{n}:30", 11), 1, 1) for n, s in enumerate("ab")],
    )
    add_input_file(data_dir, "raw_info", map(station, "ab"))
    lagging_df = current_forecast(spark, data_dir).filter(
        "hours_behind > 0 or is_stale"
    )
    assert to_sorted_tuples(lagging_df, "station_id", "hours_behind", "is_stale") == [
        ("a", 2, True),
        ("b", 1, False),
    ]
