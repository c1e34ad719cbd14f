"""Test ML models against brute force where an exact result exists, otherwise on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from ridetide.defaults import TRAINING_END
from ridetide.equivalent_sql import get_equivalent_sql
from ridetide.functions.clock import DAY, HOUR, timestamp_literal
from ridetide.learning import breakdowns, next_day, profiles, queries, ride_mix
from ridetide.learning.linear import read_metrics
from ridetide.sources.archive import read_tables
from ridetide.sources.tables import RAW_WAIT_TIMES, RAW_WEATHER
from tests.support import assert_same_rows, at, make_dataframe, run_sql, values, wait

MEASUREMENTS = ["temperature_f", "humidity_pct", "precipitation_mm", "wind_speed_kmh"]
CUTOFF = at("2025-11-05 17:00")

# Two weeks of training data and three days of test data.
HOURS = [str(TRAINING_END + offset * HOUR) for offset in range(-14 * 24, 3 * 24)]
EDGE_CASE_ROWS = [
    wait(HOURS[40], -5, "r2"),
    wait(HOURS[41], None, "r2"),
    wait(HOURS[42], 999, None),
    wait(HOURS[43], 999, "r2", status="operating"),
    wait(HOURS[-1], 15, "new"),
]


def load_profile_table(data_dir: str) -> pd.DataFrame:
    columns = run_sql(data_dir, get_equivalent_sql("ride_profiles")).to_pydict()
    return pd.DataFrame(
        columns["profile"], columns["ride_id"], profiles.PROFILE_HOURS
    ).sort_index()


def test_next_day_predictions_beat_ride_mean_baseline(spark, sample_dir, warehouse):
    location = warehouse.folder.location
    predictions_df = queries.predict_wait_next_day(
        spark, sample_dir, warehouse_dir=location
    )
    ride_hours = run_sql(sample_dir, get_equivalent_sql("ride_hours"))
    is_test = (ride_hours["wait_hour"].to_pandas() >= TRAINING_END).to_numpy()
    assert_same_rows(predictions_df.drop("predicted_wait"), ride_hours.filter(is_test))

    train_pdf = ride_hours.filter(~is_test).to_pandas()
    test_pdf = predictions_df.toArrow().to_pandas()
    ride_means = test_pdf.ride_id.map(train_pdf.groupby("ride_id").actual_wait.mean())
    baseline_mae = (
        (ride_means.fillna(train_pdf.actual_wait.mean()) - test_pdf.actual_wait)
        .abs()
        .mean()
    )
    model_mae = (test_pdf.predicted_wait - test_pdf.actual_wait).abs().mean()
    assert test_pdf.predicted_wait.between(0, np.inf, inclusive="left").all()
    assert model_mae <= 0.8 * baseline_mae
    metrics = read_metrics(warehouse, next_day.SCORES)
    assert metrics == pytest.approx(
        {"model_mae": model_mae, "baseline_mae": baseline_mae}
    )


def test_next_day_model_learns_daily_seasonality_despite_edge_cases(spark, warehouse):
    seasonal_rows = [
        wait(time, scale * (2 + hour % 12), f"r{scale}")
        for hour, time in enumerate(HOURS)
        for scale in (2, 5, 9)
    ]
    waits_df = make_dataframe(spark, RAW_WAIT_TIMES, seasonal_rows + EDGE_CASE_ROWS)
    weather_df = RAW_WEATHER.empty(spark)
    next_day.train(warehouse, waits_df, weather_df, TRAINING_END)
    predictions_df = next_day.predict(warehouse, waits_df, weather_df, TRAINING_END)
    metrics = next_day.evaluate(warehouse)
    assert metrics["model_mae"] <= 0.8 * metrics["baseline_mae"]
    ((new_ride_prediction,),) = values(
        predictions_df.where("ride_id = 'new'"), "predicted_wait"
    )
    assert 0 <= new_ride_prediction < np.inf


def test_next_day_predictions_have_no_leakage_from_preceding_24_hours(
    spark, awkward_dir, warehouse
):
    def predict_within_horizon(waits_df, weather_df):
        predictions_df = next_day.predict(
            warehouse, waits_df, weather_df, TRAINING_END
        ).drop("actual_wait")
        return predictions_df.where(col("wait_hour") <= timestamp_literal(CUTOFF + DAY))

    def perturb_after_cutoff(df, column):
        is_after_cutoff = col("collected_at") > timestamp_literal(CUTOFF)
        return df.withColumn(column, col(column) + 500 * is_after_cutoff.cast("int"))

    waits_df, weather_df = read_tables(spark, awkward_dir, RAW_WAIT_TIMES, RAW_WEATHER)
    next_day.train(warehouse, waits_df, weather_df, TRAINING_END)
    perturbed_waits_df = perturb_after_cutoff(waits_df, "standby_wait")
    perturbed_weather_df = perturb_after_cutoff(weather_df, "precipitation_mm")
    assert_same_rows(
        predict_within_horizon(perturbed_waits_df, perturbed_weather_df),
        predict_within_horizon(waits_df, weather_df),
    )


def test_breakdown_model_meets_auc_threshold_on_held_out_data(
    spark, data_root, warehouse
):
    data_dir = str(data_root / "sf0.1")
    location = warehouse.folder.location
    predictions_df = queries.predict_breakdown(spark, data_dir, warehouse_dir=location)
    examples_sql = f"""
        SELECT ride_id, collected_at, lead(state) OVER pulls = 'down' AS went_down
        FROM ({get_equivalent_sql("ride_states")})
        WINDOW pulls AS (PARTITION BY ride_id ORDER BY collected_at)
        QUALIFY state = 'operating' AND collected_at >= '{TRAINING_END}'
            AND lead(collected_at) OVER pulls <= collected_at + INTERVAL 90 MINUTE
    """
    assert_same_rows(predictions_df.drop("risk"), run_sql(data_dir, examples_sql))

    scored_pdf = predictions_df.toArrow().to_pandas()
    num_positive = scored_pdf.went_down.sum()
    num_negative = (~scored_pdf.went_down).sum()
    auc = (
        scored_pdf.risk.rank()[scored_pdf.went_down].mean() - (num_positive + 1) / 2
    ) / num_negative
    assert scored_pdf.risk.between(0, 1).all()
    assert auc >= 0.7
    assert read_metrics(warehouse, breakdowns.SCORES) == pytest.approx(
        {"area_under_curve": auc}
    )


def test_breakdown_model_identifies_unreliable_ride_despite_edge_cases(
    spark, warehouse
):
    polls = [
        wait(time, 10, ride_id, status="DOWN" if hour % period == 0 else "OPERATING")
        for hour, time in enumerate(HOURS)
        for ride_id, period in {"frail": 5, "sound": 100, "very sound": 1000}.items()
    ]
    waits_df = make_dataframe(
        spark, RAW_WAIT_TIMES, polls + polls[:50] + EDGE_CASE_ROWS
    )
    examples_df = breakdowns.build_breakdown_examples(
        waits_df, RAW_WEATHER.empty(spark)
    )
    breakdowns.train(warehouse, examples_df, TRAINING_END)
    breakdowns.score(warehouse, examples_df, TRAINING_END)
    assert breakdowns.evaluate(warehouse)["area_under_curve"] >= 0.8


def test_breakdown_features_do_not_leak_future_data(spark, awkward_dir):
    def build_features(waits_df, weather_df):
        return (
            breakdowns.build_breakdown_examples(waits_df, weather_df)
            .where(up_to_cutoff)
            .drop("went_down")
        )

    waits_df, weather_df = read_tables(spark, awkward_dir, RAW_WAIT_TIMES, RAW_WEATHER)
    up_to_cutoff = col("collected_at") <= timestamp_literal(CUTOFF)
    perturbed_waits_df = waits_df.withColumn(
        "status", when(up_to_cutoff, col("status")).otherwise("DOWN")
    )
    assert_same_rows(
        build_features(perturbed_waits_df, weather_df.where(up_to_cutoff)),
        build_features(waits_df, weather_df),
    )


def test_risk_is_zero_when_training_data_has_no_breakdowns(spark, warehouse):
    waits_df = make_dataframe(
        spark, RAW_WAIT_TIMES, [wait(f"2025-11-03 {hour:02}:00") for hour in range(8)]
    )
    examples_df = breakdowns.build_breakdown_examples(
        waits_df, RAW_WEATHER.empty(spark)
    )
    breakdowns.train(warehouse, examples_df, TRAINING_END)
    assert (
        values(breakdowns.score(warehouse, examples_df, TRAINING_END), "risk")
        == [(0.0,)] * 2
    )


@pytest.mark.parametrize("archive", ["sample_dir", "awkward_dir"])
def test_similar_rides_match_brute_force_nearest_neighbours(request, spark, archive):
    data_dir = request.getfixturevalue(archive)
    profiles_pdf = load_profile_table(data_dir)
    expected = []
    for ride_id, profile in profiles_pdf.iterrows():
        distances = np.sqrt(((profiles_pdf.drop(ride_id) - profile) ** 2).sum(axis=1))
        nearest = distances.sort_values(kind="stable").head(5).items()
        expected += [
            (ride_id, rank, *neighbour)
            for rank, neighbour in enumerate(nearest, start=1)
        ]
    assert expected and values(queries.similar_rides(spark, data_dir), "*") == expected


def test_clusters_are_compact_and_centroids_are_stored(spark, sample_dir, warehouse):
    clusters_df = queries.ride_profile_clusters(
        spark, sample_dir, warehouse.folder.location
    )
    rides_pdf = clusters_df.toArrow().to_pandas().set_index("ride_id")
    profiles_pdf = load_profile_table(sample_dir)
    assert rides_pdf.peak_hour.to_dict() == profiles_pdf.idxmax(axis=1).to_dict()

    rides_pdf = rides_pdf.sort_index()
    normalised_pdf = profiles_pdf.div(profiles_pdf.mean(axis=1), axis=0)
    centroids_pdf = normalised_pdf.groupby(rides_pdf.cluster).mean()
    distances = np.linalg.norm(
        normalised_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy(), axis=2
    )
    assert list(centroids_pdf.index) == [0, 1, 2, 3]
    assert list(rides_pdf.distance) == pytest.approx(
        distances[range(len(rides_pdf)), rides_pdf.cluster]
    )
    assert (distances.argmin(axis=1) == rides_pdf.cluster).mean() >= 0.99
    assert (rides_pdf.distance**2).sum() <= 0.3 * (
        (normalised_pdf - normalised_pdf.mean()) ** 2
    ).to_numpy().sum()
    stored_centroids = dict(
        values(warehouse.read(profiles.CLUSTER_CENTRES), "cluster", "centre")
    )
    assert np.allclose(list(stored_centroids.values()), centroids_pdf)


@pytest.mark.parametrize("shapes", [1, 4])
def test_rare_profiles_get_separate_clusters(spark, warehouse, shapes):
    peaks = [0] * 30 + [1, 30, 900][: shapes - 1]
    rows = [
        wait(f"2025-11-05 {hour}:00", 10 + peak * (hour == 15), f"r{ride_index}")
        for ride_index, peak in enumerate(peaks)
        for hour in range(15, 24)
    ]
    clusters_df = profiles.cluster_rides(
        warehouse, make_dataframe(spark, RAW_WAIT_TIMES, rows)
    )
    assert set(values(clusters_df, "cluster")) == {
        (cluster,) for cluster in range(shapes)
    }


@pytest.mark.parametrize("rides_per_group", [500, 2])
def test_mix_adjustment_is_independent_of_group_size(
    spark, awkward_dir, rides_per_group
):
    waits_pdf = run_sql(awkward_dir, get_equivalent_sql("ride_waits")).to_pandas()
    ride_hour_means = waits_pdf.groupby(
        ["park_id", "ride_id", "wait_hour"]
    ).standby_wait.mean()
    ride_keys = ["park_id", "ride_id"]
    hour_keys = ["park_id", "wait_hour"]
    hour_effect = 0
    for _ in range(10):
        ride_effect = (
            (ride_hour_means - hour_effect).groupby(ride_keys).transform("mean")
        )
        hour_effect = (
            (ride_hour_means - ride_effect).groupby(hour_keys).transform("mean")
        )
    mean_ride_effect = ride_effect.groupby(ride_keys).first().groupby("park_id").mean()
    expected = ride_hour_means.groupby(hour_keys).agg(rides="size", plain_wait="mean")
    expected["adjusted_wait"] = (
        hour_effect.groupby(hour_keys).first() + mean_ride_effect
    )

    (waits_df,) = read_tables(spark, awkward_dir, RAW_WAIT_TIMES)
    actual = ride_mix.compute_mix_adjusted_waits(
        waits_df, rides_per_group=rides_per_group
    )
    actual = actual.toArrow().to_pandas().set_index(hour_keys).sort_index()
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-9)


@pytest.mark.parametrize("archive", ["sample_dir", "awkward_dir"])
def test_weather_regression_matches_ridge_solution(request, spark, archive):
    data_dir = request.getfixturevalue(archive)
    training_sql = f"""
        WITH readings AS (
            SELECT time_bucket(INTERVAL 1 HOUR, collected_at) AS wait_hour,
                   avg(COLUMNS({MEASUREMENTS}))
            FROM raw_weather
            WHERE isfinite({" + ".join(MEASUREMENTS)})
            GROUP BY ALL
        )
        SELECT * FROM ({get_equivalent_sql("park_hour_means")}) JOIN readings USING (wait_hour)
        QUALIFY count(*) OVER (PARTITION BY park_name) >= 24
    """
    expected = {}
    for park_name, hourly_pdf in (
        run_sql(data_dir, training_sql).to_pandas().groupby("park_name")
    ):
        design_matrix = np.column_stack(
            [np.ones(len(hourly_pdf)), hourly_pdf[MEASUREMENTS]]
        )
        augmented_matrix = np.vstack([design_matrix, np.eye(5)[1:]])
        weights = np.linalg.lstsq(augmented_matrix, [*hourly_pdf.wait, 0, 0, 0, 0])[0]
        rmse = np.sqrt(np.mean((design_matrix @ weights - hourly_pdf.wait) ** 2))
        expected[park_name] = pytest.approx([len(hourly_pdf), *weights, rmse], rel=1e-7)
    actual = values(queries.weather_wait_regression(spark, data_dir), "*")
    assert (
        expected
        and {park_name: fit_stats for park_name, *fit_stats in actual} == expected
    )
