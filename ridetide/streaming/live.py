"""Build streaming jobs that consume documents as they arrive in the landing zone."""

from pyspark.sql import DataFrame

from ridetide.plans.upsert import write_merge
from ridetide.sources.landing import LIVE, SOURCES, WEATHER, Landing, Source
from ridetide.sources.tables import (
    RAW_FORECAST,
    RAW_WAIT_TIMES,
    RAW_WEATHER,
    Table,
    TableSource,
)
from ridetide.streaming.closed_hours import closed_hours_job
from ridetide.streaming.forecast_error import forecast_error_job
from ridetide.streaming.ingestion import dedupe_job, ingest_job
from ridetide.streaming.job import StreamJob
from ridetide.streaming.landing_health import landing_health_job
from ridetide.streaming.marts import park_hour_job, trailing_day_job, weather_mart_job
from ridetide.streaming.rides import long_wait_alerts_job, ride_board_job


def create_live_job(
    name: str, landing: Landing, park_directory: TableSource
) -> StreamJob:
    """Create the named streaming job. Jobs that need park names read them from ``park_directory``."""

    def stream_table(source: Source, table: Table) -> DataFrame:
        return source.outputs[table](source.parse(landing.stream(source)))

    documents = landing.stream(LIVE)
    waits = stream_table(LIVE, RAW_WAIT_TIMES)
    job_factories = {
        "ingest": lambda: ingest_job(
            {source: landing.stream(source) for source in SOURCES}
        ),
        "keyed_snapshots": lambda: StreamJob(
            name, documents, write_merge, ignores_repeats=True
        ),
        "dedupe_snapshots": lambda: dedupe_job(waits),
        "park_hour_mart": lambda: park_hour_job(waits, park_directory),
        "trailing_day_waits": lambda: trailing_day_job(waits),
        "weather_mart": lambda: weather_mart_job(
            waits, stream_table(WEATHER, RAW_WEATHER), park_directory
        ),
        "closed_hours": lambda: closed_hours_job(documents),
        "ride_board": lambda: ride_board_job(waits),
        "long_wait_alerts": lambda: long_wait_alerts_job(waits),
        "forecast_error": lambda: forecast_error_job(
            waits, stream_table(LIVE, RAW_FORECAST)
        ),
        "landing_health": lambda: landing_health_job(documents),
    }
    if name not in job_factories:
        raise ValueError(
            f"no streaming job is called {name!r}; choose from {', '.join(job_factories)}"
        )
    return job_factories[name]()
