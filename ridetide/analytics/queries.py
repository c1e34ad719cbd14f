"""Report entry points that read from the archive or warehouse in ``data_dir``.

Reports that write tables use ``warehouse_dir``, or a temporary warehouse if it is omitted.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ridetide.analytics import (
    forecasts,
    identity,
    lightning_lane,
    parks,
    reliability,
    rides,
    series,
    sketches,
    weather,
)
from ridetide.defaults import FORECAST_BOARD_AS_OF
from ridetide.sources.archive import read_tables
from ridetide.sources.tables import (
    LIVE_DOCUMENTS,
    PARKS,
    RAW_FORECAST,
    RAW_WAIT_TIMES,
    RAW_WEATHER,
)
from ridetide.sources.warehouse import Warehouse


def ride_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's wait statistics by local weekday and hour."""
    return rides.compute_weekly_profile(*read_tables(spark, data_dir, RAW_WAIT_TIMES))


def best_hour_to_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local hours with each ride's shortest and longest mean wait."""
    return rides.find_best_and_worst_hours(
        *read_tables(spark, data_dir, RAW_WAIT_TIMES)
    )


def daily_top_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three rides by mean wait for each park and day."""
    return rides.daily_top_rides(*read_tables(spark, data_dir, RAW_WAIT_TIMES))


def ride_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's exact wait percentiles and its rank within its park."""
    return rides.compute_wait_percentiles(*read_tables(spark, data_dir, RAW_WAIT_TIMES))


def wait_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier waits far above the ride's median for that hour of day."""
    return rides.wait_spikes(*read_tables(spark, data_dir, RAW_WAIT_TIMES))


def hourly_wait_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one status and wait per ride and hour, forward-filling short collection gaps."""
    return series.resample_hourly(*read_tables(spark, data_dir, RAW_WAIT_TIMES))


def rolling_ride_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 24-hour wait metrics for each ride and pull."""
    return series.compute_rolling_waits(*read_tables(spark, data_dir, RAW_WAIT_TIMES))


def smoothed_ride_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's smoothed hourly wait and the wait expected from earlier hours."""
    return series.compute_smoothed_waits(*read_tables(spark, data_dir, RAW_WAIT_TIMES))


def wait_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wait totals per park and day, per park, per day and overall."""
    return parks.compute_wait_rollup(
        *read_tables(spark, data_dir, RAW_WAIT_TIMES, PARKS)
    )


def week_over_week_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each park's daily waits with the same rides and hours a week earlier."""
    return parks.compare_week_over_week(*read_tables(spark, data_dir, RAW_WAIT_TIMES))


def crowd_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crowd level (1 to 10) and peak hour for each park and day."""
    return parks.build_crowd_calendar(*read_tables(spark, data_dir, RAW_WAIT_TIMES))


def park_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each park's daily opening hours from ride statuses."""
    return parks.infer_opening_hours(*read_tables(spark, data_dir, RAW_WAIT_TIMES))


def downtime_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ride breakdown with its duration and outcome."""
    return reliability.downtime_episodes(*read_tables(spark, data_dir, RAW_WAIT_TIMES))


def ride_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's uptime share and breakdown frequency."""
    return reliability.ride_uptime(*read_tables(spark, data_dir, RAW_WAIT_TIMES))


def outage_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how waits at a park's other rides change while a given ride is down."""
    return reliability.outage_spillover(*read_tables(spark, data_dir, RAW_WAIT_TIMES))


def lightning_lane_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Lightning Lane availability per park and hour."""
    return lightning_lane.compute_availability(
        *read_tables(spark, data_dir, RAW_WAIT_TIMES, PARKS)
    )


def lightning_lane_sellout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Lightning Lane sellout time per ride and day."""
    return lightning_lane.compute_sellouts(
        *read_tables(spark, data_dir, RAW_WAIT_TIMES)
    )


def lightning_lane_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the standby time Lightning Lane saves with its return delay for each ride."""
    return lightning_lane.compute_value_by_ride(
        *read_tables(spark, data_dir, RAW_WAIT_TIMES)
    )


def snapshot_nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each wait snapshot to the weather reading nearest in time."""
    return weather.join_nearest_weather(
        *read_tables(spark, data_dir, RAW_WAIT_TIMES, RAW_WEATHER)
    )


def waits_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each park's waits by weather condition and temperature band."""
    tables = read_tables(spark, data_dir, RAW_WAIT_TIMES, RAW_WEATHER, PARKS)
    return weather.aggregate_waits_by_weather(*tables)


def temperature_wait_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation and slope of each park's hourly wait against temperature."""
    tables = read_tables(spark, data_dir, RAW_WAIT_TIMES, RAW_WEATHER, PARKS)
    return weather.compute_temperature_correlation(*tables)


def rain_effect_by_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ride's waits and downtime between wet and dry hours."""
    return weather.compute_rain_effect(
        *read_tables(spark, data_dir, RAW_WAIT_TIMES, RAW_WEATHER)
    )


def forecast_accuracy(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return predicted versus actual waits for each ride and hour."""
    mart = forecasts.compute_forecast_accuracy(
        *read_tables(spark, data_dir, RAW_WAIT_TIMES, RAW_FORECAST)
    )
    return Warehouse.at(spark, warehouse_dir).store(forecasts.ACCURACY_MART, mart)


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each park's forecast error by lead time."""
    return forecasts.compute_error_by_lead_time(
        *read_tables(spark, data_dir, RAW_WAIT_TIMES, RAW_FORECAST)
    )


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ride's forecast error with a naive previous-day baseline."""
    return forecasts.compute_forecast_skill(
        *read_tables(spark, data_dir, RAW_WAIT_TIMES, RAW_FORECAST)
    )


def forecast_local_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forecast waits by the local weekday and hour in the source documents."""
    return forecasts.aggregate_by_source_local_time(
        *read_tables(spark, data_dir, LIVE_DOCUMENTS)
    )


def latest_forecast_board(
    spark: SparkSession, data_dir: str, as_of: datetime = FORECAST_BOARD_AS_OF
) -> DataFrame:
    """Return each ride's latest forecast for upcoming hours, flagging the best hour."""
    return forecasts.build_latest_forecast_board(
        *read_tables(spark, data_dir, RAW_FORECAST), as_of
    )


def ride_name_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of ride names."""
    history = identity.build_name_history(*read_tables(spark, data_dir, RAW_WAIT_TIMES))
    return Warehouse.at(spark, warehouse_dir).store(identity.NAME_HISTORY, history)


def ride_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that refer to the same ride across name and id changes."""
    return identity.resolve_ride_identities(
        *read_tables(spark, data_dir, RAW_WAIT_TIMES)
    )


def approx_distinct_rides(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a sketch per park and day, then use them to estimate distinct operating rides."""
    daily_sketches = sketches.ride_sketches(
        *read_tables(spark, data_dir, RAW_WAIT_TIMES)
    )
    stored_sketches = Warehouse.at(spark, warehouse_dir).store(
        sketches.RIDE_SKETCHES, daily_sketches
    )
    return sketches.estimate_distinct_rides(stored_sketches)


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail waits per park and across all parks."""
    return sketches.estimate_wait_quantiles(
        *read_tables(spark, data_dir, RAW_WAIT_TIMES)
    )
