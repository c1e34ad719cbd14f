"""Poll the wait time and weather APIs and write the raw responses to the landing zone.

Requests run on the executors, with each task handling one partition of the park directory. Nothing
is parsed here: error pages are stored like any other response, and a request with no response is
stored with a null body. One park therefore cannot fail the poll, and failures show up in the
load's quarantine.
"""

import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from http.client import HTTPException
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    replace,
    timestamp_micros,
    url_encode,
    xxhash64,
)

from ridetide.functions.clock import timestamp_literal
from ridetide.operators.joins import union_by_name
from ridetide.session import run_concurrently, register_pickle_by_value
from ridetide.sources.documents import WEATHER_KEYS
from ridetide.sources.landing import LIVE, WEATHER, Landing, Source

register_pickle_by_value(__name__)

# Retryable HTTP status codes.
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)

# Limit the size of each output batch, since a large park's response can be several megabytes.
RESPONSES_PER_BATCH = 16


def http_get(
    url: str, timeout: float = 30, attempts: int = 3, pause: float = 1
) -> str | None:
    """GET a URL with exponential backoff. Return the last response body, or None if none arrived."""
    body = None
    for attempt in range(attempts):
        if attempt:
            time.sleep(pause * 2 ** (attempt - 1))
        try:
            with _http_get(url, timeout) as response:
                body = response.read().decode("utf-8", errors="replace")
                if response.status not in TRANSIENT_STATUSES:
                    break
        except (OSError, HTTPException):
            continue
    return body


def weather_url(endpoint: str, latitude: float, longitude: float) -> str:
    """Build the URL for a location's current weather, in the units of the raw weather table."""
    query = {
        "latitude": latitude,
        "longitude": longitude,
        "current": ",".join(WEATHER_KEYS),
        "temperature_unit": "fahrenheit",
    }
    return f"{endpoint}?{urlencode(query, safe=',')}"


@dataclass(frozen=True)
class PollingConfig:
    """Polling endpoints and concurrency settings. ``live_url`` has a ``{park_id}`` placeholder.

    Each task polls ``parks_per_task`` parks, with up to ``requests_per_task`` concurrent requests.
    """

    live_url: str
    weather_url: str
    fetch: Callable[[str], str | None] = http_get
    parks_per_task: int = 100
    requests_per_task: int = 4


def poll(
    parks: DataFrame, config: PollingConfig, landing: Landing, pulled_at: datetime
) -> DataFrame:
    """Land one response per park and one weather response, all timestamped ``pulled_at``.

    An optional ``url`` column in ``parks`` overrides the default endpoint for individual parks.
    Returns one row per landed document, with the length of its body.
    """
    encoded_park_id = replace(url_encode("park_id"), lit("+"), lit("%20"))
    park_url = replace(lit(config.live_url), lit("{park_id}"), encoded_park_id)
    if "url" in parks.columns:
        park_url = coalesce("url", park_url)
    num_partitions = max(1, math.ceil(parks.count() / config.parks_per_task))
    requests = {
        LIVE: parks.select("park_id", park_url.alias("url")).repartition(
            num_partitions
        ),
        WEATHER: landing.spark.range(1, numPartitions=1).select(
            lit(config.weather_url).alias("url")
        ),
    }

    def poll_source(source: Source) -> DataFrame:
        path = landing.land(
            source, _fetch_documents(requests[source], config, pulled_at)
        )
        return landing.read(source, [path]).withColumn("source", lit(source.name))

    landed_df = union_by_name(
        run_concurrently(
            landing.spark, *[partial(poll_source, source) for source in requests]
        )
    )
    body_length = length("body").alias("body_length")
    return landed_df.select(
        "source", "document_id", "park_id", "collected_at", body_length
    )


def _fetch_documents(
    requests: DataFrame, config: PollingConfig, pulled_at: datetime
) -> DataFrame:
    """Fetch one document per request.

    The document ID is a hash of the request and ``pulled_at``, so it is stable across task retries.
    """

    def fetch_url(url: str) -> tuple[str | None, int]:
        return config.fetch(url), time.time_ns() // 1000

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(config.requests_per_task) as pool:
            for batch in batches:
                for start in range(0, len(batch), RESPONSES_PER_BATCH):
                    request_batch = batch[start : start + RESPONSES_PER_BATCH]
                    bodies, timestamps = zip(
                        *pool.map(fetch_url, request_batch["url"].to_pylist())
                    )
                    response_batch = request_batch.append_column(
                        "body", pa.array(bodies, pa.string())
                    )
                    yield response_batch.append_column(
                        "landed_at", pa.array(timestamps, pa.int64())
                    )

    schema = f"{requests.schema.toDDL()}, body string, landed_at long"
    return requests.mapInArrow(fetch_batches, schema).withColumns(
        {
            "document_id": xxhash64(*requests.columns, timestamp_literal(pulled_at)),
            "collected_at": timestamp_literal(pulled_at),
            "landed_at": timestamp_micros("landed_at"),
        }
    )


def _http_get(url: str, timeout: float):
    """Send a GET request and return the response, even for an HTTP error status."""
    try:
        return urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as error_response:
        return error_response
