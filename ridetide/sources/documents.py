"""Parse and validate JSON API responses, and flatten them into raw table rows.

Each body is parsed once, as a variant. Unlike ``from_json``, a variant distinguishes a missing key,
which invalidates the document, from a null or unparseable value, which does not.

The ``parse_`` functions add a ``reason`` column. It is null for a valid document, otherwise the
first match among NOT_JSON (no JSON object), NO_PAYLOAD (no ``liveData`` array or ``current``
object) and MISSING_KEY (a required key is absent). An invalid document produces no rows.
"""

import uuid
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    forall,
    get,
    lit,
    map_contains_key,
    posexplode,
    size,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from ridetide.functions.json_values import (
    as_double,
    parse_zoned_timestamp,
    as_int,
    as_text,
)
from ridetide.sources.tables import RAW_FORECAST, RAW_WAIT_TIMES

# Numbers and timestamps are declared as strings because they may arrive quoted or malformed.
LIVE_BODY_SCHEMA = """
    name: variant,
    liveData: array<struct<
        id: variant, name: variant, entityType: variant, status: variant,
        queue: map<string, struct<waitTime: string, state: variant, returnStart: string>>,
        forecast: array<map<string, string>>>>"""
WEATHER_BODY_SCHEMA = "current: map<string, string>"

FORECAST_KEYS = ("time", "waitTime", "percentage")

# Maps each weather API key to its raw column name and cast function.
WEATHER_KEYS = {
    "temperature_2m": ("temperature_f", as_double),
    "relative_humidity_2m": ("humidity_pct", as_int),
    "precipitation": ("precipitation_mm", as_double),
    "weather_code": ("weather_code", as_int),
    "wind_speed_10m": ("wind_speed_kmh", as_double),
}


def parse_live(documents: DataFrame) -> DataFrame:
    """Parse live documents, adding ``content`` and a rejection ``reason`` (null if valid)."""
    return _with_content(documents, LIVE_BODY_SCHEMA).withColumn(
        "reason", _live_rejection_reason()
    )


def parse_weather(documents: DataFrame) -> DataFrame:
    """Parse weather documents, adding ``content`` and a rejection ``reason`` (null if valid)."""
    current = col("content.current")
    reason = _rejection_reason(current, complete=_has_keys(current, WEATHER_KEYS))
    return _with_content(documents, WEATHER_BODY_SCHEMA).withColumns(
        {"reason": reason, "park_id": lit(None).cast("string")}
    )


def is_valid_document() -> Column:
    """Return a predicate matching parsed documents that passed validation."""
    return col("reason").isNull()


def get_attractions() -> Column:
    """Return the ride entries of a parsed live document, excluding shows and restaurants."""
    return F.filter("content.liveData", _is_attraction)


def entries(parsed: DataFrame) -> DataFrame:
    """Explode valid live documents into one row per ``entry``, with its ``entry_position``."""
    return (
        parsed.filter(is_valid_document())
        .select("*", posexplode("content.liveData").alias("entry_position", "entry"))
        .drop("body", "content", "reason")
    )


def snapshots(parsed: DataFrame) -> DataFrame:
    """Return one row per attraction, with the raw wait columns and the document's metadata."""
    return (
        entries(parsed)
        .filter(_is_attraction(col("entry")))
        .withColumns(_snapshot_columns())
    )


def explode_forecast_items(parsed: DataFrame) -> DataFrame:
    """Return one row per attraction forecast item. ``written_time`` is the unparsed timestamp."""
    items = snapshots(parsed).withColumn("item", explode("entry.forecast"))
    return items.withColumns(_forecast_columns())


def wait_rows(parsed: DataFrame) -> DataFrame:
    """Extract ``raw_wait_times`` rows from parsed live documents."""
    return snapshots(parsed).select(*RAW_WAIT_TIMES.columns)


def forecast_rows(parsed: DataFrame) -> DataFrame:
    """Extract ``raw_forecast`` rows from parsed live documents."""
    return explode_forecast_items(parsed).select(*RAW_FORECAST.columns)


def weather_rows(parsed: DataFrame) -> DataFrame:
    """Extract ``raw_weather`` rows from parsed weather documents."""
    current = col("content.current")
    measurements = [
        cast(current[key]).alias(name) for key, (name, cast) in WEATHER_KEYS.items()
    ]
    return parsed.filter(is_valid_document()).select("collected_at", *measurements)


def _with_content(documents: DataFrame, fields: str) -> DataFrame:
    # Duplicate keys are valid JSON, and the last value wins. Spark rejects them by default and this
    # setting is the only override, so it must still be enabled when the plan executes.
    documents.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return documents.withColumn("content", _parse_body(fields))


# Cache the larger expressions so streaming queries do not rebuild them for every micro-batch.
@cache
def _parse_body(fields: str) -> Column:
    """Parse the body into a struct of ``fields``, or null unless it is exactly one JSON object."""
    # Spark ignores trailing content after the first JSON value. To detect it, wrap the body in an
    # array whose second and last element must be a random sentinel that no body could contain.
    sentinel = uuid.uuid4().hex
    variant_array = try_parse_json(
        concat(lit("["), "body", lit(f',{{"seal":"{sentinel}"}}]'))
    )
    struct_array = try_variant_get(
        variant_array, "$", f"array<struct<{fields}, seal: string>>"
    )

    def unwrap_body(parsed: Column) -> Column:
        is_single_value = (size(parsed) == 2) & (get(parsed, 1)["seal"] == sentinel)
        return when(is_single_value, get(parsed, 0))

    # The generator blocks predicate pushdown, which would otherwise reparse the body per filter.
    return explode(transform(array(struct_array), unwrap_body))


@cache
def _live_rejection_reason() -> Column:
    live_data = col("content.liveData")
    return _rejection_reason(live_data, complete=forall(live_data, _is_complete_entry))


@cache
def _snapshot_columns() -> dict[str, Column]:
    entry = col("entry")
    return_time = entry["queue"]["RETURN_TIME"]
    return {
        "ride_id": as_text(entry["id"]),
        "ride_name": as_text(entry["name"]),
        "status": as_text(entry["status"]),
        "standby_wait": as_int(entry["queue"]["STANDBY"]["waitTime"]),
        "lightning_lane_state": as_text(return_time["state"]),
        "lightning_lane_return_start": parse_zoned_timestamp(
            return_time["returnStart"]
        ),
    }


@cache
def _forecast_columns() -> dict[str, Column]:
    item = col("item")
    return {
        "written_time": item["time"],
        "forecasted_time": parse_zoned_timestamp(item["time"]),
        "wait_time": as_int(item["waitTime"]),
        "percentage": as_double(item["percentage"]),
    }


def _rejection_reason(payload: Column, complete: Column) -> Column:
    return (
        when(col("content").isNull(), "NOT_JSON")
        .when(payload.isNull(), "NO_PAYLOAD")
        .when(~complete, "MISSING_KEY")
    )


def _is_attraction(entry: Column) -> Column:
    return entry["entityType"].cast("string").eqNullSafe("ATTRACTION")


def _is_complete_entry(entry: Column) -> Column:
    forecast = entry["forecast"]
    has_attraction_keys = (
        entry["id"].isNotNull()
        & entry["name"].isNotNull()
        & (
            forecast.isNull()
            | forall(forecast, lambda item: _has_keys(item, FORECAST_KEYS))
        )
    )
    return entry["entityType"].isNotNull() & (
        ~_is_attraction(entry) | has_attraction_keys
    )


def _has_keys(map_col: Column, keys: Iterable[str]) -> Column:
    has_all_keys = map_col.isNotNull()
    for key in keys:
        has_all_keys &= map_contains_key(map_col, key)
    return has_all_keys
