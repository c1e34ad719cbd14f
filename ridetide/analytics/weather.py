"""Analyze how wait times and ride downtime relate to regional weather."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from ridetide.functions.clock import HOUR, utc_hour
from ridetide.functions.measures import (
    has_status,
    is_finite,
    is_operating,
    mean_wait,
    merged_wait_totals,
    has_multiple_values,
)
from ridetide.models.staging import STG_WEATHER
from ridetide.operators.grains import (
    deduplicate_readings,
    filter_with_ride_id,
    aggregate_park_hours,
    get_hourly_rain_flags,
    get_latest_hourly_weather,
)
from ridetide.operators.joins import with_weather
from ridetide.operators.nearest_time import join_nearest


def join_nearest_weather(
    waits: DataFrame, weather: DataFrame, tolerance: timedelta = HOUR
) -> DataFrame:
    """Join each wait row to the weather reading nearest in time, even across hour boundaries."""
    readings = deduplicate_readings(weather).drop("humidity_pct", "wind_speed_kmh")
    snapshots = waits.select(
        "ride_id", "park_id", "collected_at", "status", "standby_wait"
    )
    return join_nearest(snapshots, readings, "collected_at", "weather_at", tolerance)


def aggregate_waits_by_weather(
    waits: DataFrame, weather: DataFrame, parks: DataFrame
) -> DataFrame:
    """Aggregate posted waits by park, hourly weather condition and temperature category."""
    hourly_weather = STG_WEATHER.derive(get_latest_hourly_weather(weather))
    group_cols = ["park_name", "weather_condition", "temp_category"]
    return (
        with_weather(aggregate_park_hours(waits, parks), hourly_weather, "left")
        .groupBy(*group_cols)
        .agg(count("*").alias("hours"), *merged_wait_totals())
        .select(
            *group_cols,
            "hours",
            "snapshots",
            mean_wait().alias("avg_wait_minutes"),
            (col("very_long_wait_count") / col("snapshots")).alias("very_long_share"),
        )
    )


def compute_temperature_correlation(
    waits: DataFrame, weather: DataFrame, parks: DataFrame
) -> DataFrame:
    """Compute the correlation and regression slope of hourly wait vs. temperature per named park.

    Both are null if there are fewer than three hours of data or either variable is constant.
    """
    wait_col, temp_col = "mean_wait", "temperature_f"
    park_hours = with_weather(
        aggregate_park_hours(waits, parks).dropna(subset="park_name"),
        get_latest_hourly_weather(weather.filter(is_finite(temp_col))),
    )
    is_defined = (
        (count("*") >= 3)
        & has_multiple_values(wait_col)
        & has_multiple_values(temp_col)
    )
    covariance = when(is_defined, covar_pop(wait_col, temp_col))
    stddev_product = stddev_pop(wait_col) * stddev_pop(temp_col)
    return park_hours.groupBy("park_name").agg(
        count("*").alias("hours"),
        try_divide(covariance, stddev_product).alias("correlation"),
        try_divide(covariance, var_pop(temp_col)).alias("minutes_per_degree"),
    )


def compute_rain_effect(waits: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare each ride's average wait and downtime share between wet and dry hours.

    An hour is wet if any of its readings shows rain. Hours without a valid reading are excluded.
    """
    in_service_waits = filter_with_ride_id(waits).filter(
        col("status").isin("OPERATING", "DOWN")
    )
    waits_with_hour = in_service_waits.withColumn("wait_hour", utc_hour())
    waits_with_rain = with_weather(waits_with_hour, get_hourly_rain_flags(weather))
    rain_filters = {"wet": col("is_wet"), "dry": ~col("is_wet")}
    measures = {
        "snapshots": (count, lit(1)),
        "avg_wait": (avg, when(is_operating(), col("standby_wait"))),
        "down_share": (avg, has_status("DOWN").cast("int")),
    }
    agg_exprs = [
        agg_func(when(predicate, value)).alias(f"{prefix}_{measure}")
        for measure, (agg_func, value) in measures.items()
        for prefix, predicate in rain_filters.items()
    ]
    wait_ratio = try_divide("wet_avg_wait", "dry_avg_wait")
    return (
        waits_with_rain.groupBy("ride_id")
        .agg(*agg_exprs)
        .withColumn("wait_ratio", wait_ratio)
    )
