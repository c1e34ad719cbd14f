"""Small per-ride and per-park regressions, fitted together from aggregated moments."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    least,
    regr_intercept,
    regr_slope,
    when,
)

from ridetide.analytics.forecasts import compute_forecast_accuracy
from ridetide.functions.clock import timestamp_literal, utc_hour
from ridetide.functions.measures import is_finite
from ridetide.operators.grains import aggregate_park_hours
from ridetide.operators.joins import with_weather
from ridetide.operators.ridge import fit_ridge_by_group
from ridetide.sources.tables import Table

FORECAST_CALIBRATION = Table(
    "forecast_calibration",
    "ride_id string, train_hours bigint, intercept double, slope double, test_hours bigint, "
    "raw_mae double, calibrated_mae double",
)
WEATHER_RESPONSE = Table(
    "weather_response",
    "park_name string, hours bigint, intercept double, temperature_weight double, "
    "humidity_weight double, precipitation_weight double, wind_weight double, rmse double",
)

WEATHER_WEIGHTS = {
    "temperature_f": "temperature_weight",
    "humidity_pct": "humidity_weight",
    "precipitation_mm": "precipitation_weight",
    "wind_speed_kmh": "wind_weight",
}


def forecast_calibration(
    waits: DataFrame, forecasts: DataFrame, train_until: datetime, min_hours: int = 10
) -> DataFrame:
    """Fit a per-ride least-squares regression of the actual wait on the source's forecast.

    Hours before ``train_until`` are used for training; later hours measure the raw and calibrated
    errors. Rides with fewer than ``min_hours`` training hours or a constant forecast are excluded.
    """
    is_training = col("wait_hour") < timestamp_literal(train_until)
    ride_window = Window.partitionBy("ride_id")
    actual = col("actual_wait")
    train_forecast = when(is_training, col("predicted_wait"))
    fit_columns = {
        "train_hours": count(train_forecast).over(ride_window),
        "intercept": regr_intercept(actual, train_forecast).over(ride_window),
        "slope": regr_slope(actual, train_forecast).over(ride_window),
    }
    has_variance = F.min(train_forecast).over(ride_window) < F.max(train_forecast).over(
        ride_window
    )
    calibrated = col("intercept") + col("slope") * col("predicted_wait")
    return (
        compute_forecast_accuracy(waits, forecasts)
        .withColumns(fit_columns | {"has_spread": has_variance})
        .filter(col("has_spread") & (col("train_hours") >= min_hours))
        .groupBy("ride_id", *fit_columns)
        .agg(
            count_if(~is_training).alias("test_hours"),
            avg(when(~is_training, col("absolute_error"))).alias("raw_mae"),
            avg(when(~is_training, F.abs(calibrated - actual))).alias("calibrated_mae"),
        )
    )


def weather_response(
    waits: DataFrame, weather: DataFrame, parks: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Fit a ridge regression of hourly wait on the four weather features for each named park.

    The weights are minutes per unit of each feature. A ridge penalty of 1 keeps them defined
    even if a feature is constant, such as precipitation during a dry period.
    """
    hourly_weather = (
        weather.filter(
            least(*[is_finite(name).eqNullSafe(True) for name in WEATHER_WEIGHTS])
        )
        .groupBy(utc_hour().alias("wait_hour"))
        .agg(*[avg(name).alias(name) for name in WEATHER_WEIGHTS])
    )
    park_hours = aggregate_park_hours(waits, parks).dropna(subset="park_name")
    examples = with_weather(park_hours, hourly_weather)
    fits = fit_ridge_by_group(
        examples, ["park_name"], WEATHER_WEIGHTS, "mean_wait", penalty=1.0
    )
    return fits.withColumnRenamed("examples", "hours").filter(col("hours") >= min_hours)
