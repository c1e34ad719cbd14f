"""Strict JSON value parsers. Values invalid for the target type become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, overlay, rint, substring, when

from ridetide.functions.measures import is_finite

# Decimal numbers only. Spark's cast would also accept "NaN", "1d" and hexadecimal.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"

# An ISO 8601 timestamp with an explicit UTC offset or Z suffix.
ZONED_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def as_text(value: Column) -> Column:
    """Extract a JSON string from a variant. Other types fail the binary cast and become null."""
    return value.try_cast("binary").cast("string")


def as_double(text: Column) -> Column:
    """Parse ``text`` as a finite double, or return null."""
    number = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & is_finite(number), number)


def as_int(text: Column) -> Column:
    """Parse ``text`` as an int, or return null if it is invalid, fractional or out of range."""
    number = text.try_cast("double")
    return when(
        text.rlike(NUMBER_PATTERN) & (number == rint(number)), number.try_cast("int")
    )


def parse_zoned_timestamp(text: Column) -> Column:
    """Parse ``text`` as an ISO 8601 timestamp, or return null if it is invalid or has no offset."""
    # Spark's cast only accepts an offset when seconds are present.
    with_seconds = when(substring(text, 17, 1) == ":", text).otherwise(
        overlay(text, lit(":00"), 17, 0)
    )
    return when(text.rlike(ZONED_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp"))
