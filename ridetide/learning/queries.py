"""Entry points that train the models on the archive or warehouse in ``data_dir``.

Outputs are written to ``warehouse_dir``, or to a temporary warehouse if it is not set.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ridetide.defaults import TRAINING_END
from ridetide.learning import breakdowns, next_day, profiles, regressions, ride_mix
from ridetide.sources.archive import read_tables
from ridetide.sources.tables import PARKS, RAW_FORECAST, RAW_WAIT_TIMES, RAW_WEATHER
from ridetide.sources.warehouse import Warehouse


def predict_wait_next_day(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = TRAINING_END,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Train the day-ahead wait model and predict every ride-hour from ``training_end`` on."""
    waits, weather = read_tables(spark, data_dir, RAW_WAIT_TIMES, RAW_WEATHER)
    warehouse = Warehouse.at(spark, warehouse_dir)
    next_day.train(warehouse, waits, weather, training_end)
    predictions = next_day.predict(warehouse, waits, weather, training_end)
    next_day.evaluate(warehouse)
    return predictions.drop("baseline_wait")


def predict_breakdown(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = TRAINING_END,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Train the next-snapshot breakdown risk model and score examples from ``training_end`` on."""
    examples = breakdowns.build_breakdown_examples(
        *read_tables(spark, data_dir, RAW_WAIT_TIMES, RAW_WEATHER)
    )
    warehouse = Warehouse.at(spark, warehouse_dir)
    breakdowns.train(warehouse, examples, training_end)
    risks = breakdowns.score(warehouse, examples, training_end)
    breakdowns.evaluate(warehouse)
    return risks


def similar_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ride, find the five rides with the most similar hourly wait profiles."""
    return profiles.similar_rides(*read_tables(spark, data_dir, RAW_WAIT_TIMES))


def ride_profile_clusters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group rides into four clusters by hourly wait profile, such as morning or evening peak."""
    (waits,) = read_tables(spark, data_dir, RAW_WAIT_TIMES)
    return profiles.cluster_rides(Warehouse.at(spark, warehouse_dir), waits)


def mix_adjusted_park_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each park's hourly wait, adjusted for the mix of operating rides."""
    return ride_mix.compute_mix_adjusted_waits(
        *read_tables(spark, data_dir, RAW_WAIT_TIMES)
    )


def forecast_calibration(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = TRAINING_END,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Store and return a linear calibration of each ride's forecast, with its test error."""
    waits, forecasts = read_tables(spark, data_dir, RAW_WAIT_TIMES, RAW_FORECAST)
    calibrations = regressions.forecast_calibration(waits, forecasts, training_end)
    return Warehouse.at(spark, warehouse_dir).store(
        regressions.FORECAST_CALIBRATION, calibrations
    )


def weather_wait_regression(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return per-park regressions of wait on temperature, humidity, rain and wind."""
    tables = read_tables(spark, data_dir, RAW_WAIT_TIMES, RAW_WEATHER, PARKS)
    fits = regressions.weather_response(*tables)
    return Warehouse.at(spark, warehouse_dir).store(regressions.WEATHER_RESPONSE, fits)
