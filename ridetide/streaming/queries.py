"""Queries that replay an archive folder through the streaming jobs.

Each query feeds full tables to its job in batches, stopping and restarting the job between
batches, and returns the job's final stored output.
"""

from pyspark.sql import DataFrame, SparkSession

from ridetide.plans.incremental import PARK_HISTORY_MART
from ridetide.sources.archive import Archive
from ridetide.sources.landing import LIVE
from ridetide.sources.tables import RAW_FORECAST, RAW_WAIT_TIMES, RAW_WEATHER
from ridetide.sources.warehouse import Warehouse
from ridetide.streaming import (
    closed_hours,
    forecast_error,
    ingestion,
    landing_health,
    marts,
    rides,
)
from ridetide.streaming.replay import DocumentReplayFeed, ReplayFeed, replay


def stream_ingest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest live documents as they land, then aggregate the raw tables by park and poll."""
    documents = _document_feed(spark, data_dir)
    job = ingestion.ingest_job({LIVE: documents.stream()})
    return ingestion.compute_pull_totals(replay(job, documents))


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each park-hour after its grace period and store late documents separately."""
    return closed_hours.read_published_hours(_run_until_hours_closed(spark, data_dir))


def backfill_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the published park-hours with late-arriving documents."""
    return closed_hours.restate_hours(_run_until_hours_closed(spark, data_dir))


def stream_landing_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track document counts, rejections and delays by park and landing hour."""
    documents = _document_feed(spark, data_dir)
    job = landing_health.landing_health_job(documents.stream())
    return replay(job, documents).read(landing_health.LANDING_HEALTH)


def stream_dedupe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate wait snapshots that were loaded more than once."""
    waits = _snapshot_feed(spark, data_dir)
    return replay(ingestion.dedupe_job(waits.stream()), waits).read(
        ingestion.DISTINCT_SNAPSHOTS
    )


def stream_park_hour_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the park-hour mart from wait snapshots, including late arrivals."""
    waits = _wait_feed(spark, data_dir)
    job = marts.park_hour_job(waits.stream(), Archive(spark, data_dir))
    return replay(job, waits).read(PARK_HISTORY_MART)


def stream_trailing_day_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-park wait metrics over a 24-hour window sliding hourly."""
    waits = _wait_feed(spark, data_dir)
    return replay(marts.trailing_day_job(waits.stream()), waits).read(
        marts.TRAILING_DAY_WAITS
    )


def stream_weather_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally join hourly park waits to weather readings from a second stream."""
    archive = Archive(spark, data_dir)
    waits = _wait_feed(spark, data_dir)
    weather = ReplayFeed(archive.read(RAW_WEATHER))
    job = marts.weather_mart_job(waits.stream(), weather.stream(), archive)
    return replay(job, waits, weather).read(marts.LIVE_WEATHER_MART)


def stream_ride_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest state of each ride in the ride board table."""
    waits = _snapshot_feed(spark, data_dir)
    return replay(rides.ride_board_job(waits.stream()), waits).read(rides.RIDE_BOARD)


def stream_long_wait_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per sustained session of very long waits at a ride."""
    waits = _wait_feed(spark, data_dir)
    return replay(rides.long_wait_alerts_job(waits.stream()), waits).read(
        rides.LONG_WAIT_ALERTS
    )


def stream_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track short-horizon forecast error by park and hour from the wait and forecast streams."""
    waits = _wait_feed(spark, data_dir)
    forecasts = ReplayFeed(
        Archive(spark, data_dir).read(RAW_FORECAST).drop("ride_name", "percentage")
    )
    job = forecast_error.forecast_error_job(waits.stream(), forecasts.stream())
    return replay(job, waits, forecasts).read(forecast_error.FORECAST_ERROR)


def _run_until_hours_closed(spark: SparkSession, data_dir: str) -> Warehouse:
    documents = _document_feed(spark, data_dir)
    warehouse = replay(closed_hours.closed_hours_job(documents.stream()), documents)
    closed_hours.close_all_hours(warehouse)
    return warehouse


def _snapshot_feed(spark: SparkSession, data_dir: str) -> ReplayFeed:
    return ReplayFeed(Archive(spark, data_dir).read(RAW_WAIT_TIMES))


def _wait_feed(spark: SparkSession, data_dir: str) -> ReplayFeed:
    """Return a feed of all snapshots, pruned to the columns that the wait-time jobs read."""
    snapshots = Archive(spark, data_dir).read(RAW_WAIT_TIMES)
    return ReplayFeed(
        snapshots.select("ride_id", "park_id", "status", "standby_wait", "collected_at")
    )


def _document_feed(spark: SparkSession, data_dir: str) -> DocumentReplayFeed:
    return DocumentReplayFeed(Archive(spark, data_dir).read(LIVE.documents), LIVE)
