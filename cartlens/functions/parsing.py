"""Parse raw strings into typed values.

Invalid input becomes null and never raises, with or without ANSI mode. Times are UTC
regardless of the session or system time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Validate the format first: Spark casts also accept whitespace, exponents, bare dates and time zones.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?: UTC)?\z"
)
_PRICE_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def _extract_timestamp_string(text: Column) -> Column:
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.substring(text, 1, len("yyyy-MM-dd HH:mm:ss"))
    )


def parse_instant(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, with an optional `` UTC`` suffix, as a UTC instant."""
    return F.concat(_extract_timestamp_string(text), F.lit("Z")).try_cast(
        "timestamp_ltz"
    )


def parse_clock(text: Column) -> Column:
    """Parse like ``parse_instant``, but as ``timestamp_ntz`` for extracting UTC hours and dates."""
    return _extract_timestamp_string(text).try_cast("timestamp_ntz")


def parse_price(text: Column) -> Column:
    """Parse a plain decimal string such as ``12.50`` or ``-3`` as a double."""
    return F.when(text.rlike(_PRICE_PATTERN), text.try_cast("double"))


def split_category_path(code: Column) -> Column:
    """Lowercase and trim a dot-separated category path, then split it into levels."""
    return F.split(F.trim(F.lower(code)), r"\.", -1)


def top_level_category(code: Column) -> Column:
    """Return the first level of a category path."""
    return F.get(split_category_path(code), 0)


def path_product_name(code: Column) -> Column:
    """Return the second level of a category path, or null if it has only one level."""
    return F.get(split_category_path(code), 1)


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Extract the hour, day of week (1 = Sunday), month and year from a ``timestamp_ntz``."""
    return {
        "hour": F.hour(timestamp),
        "day": F.dayofweek(timestamp),
        "month": F.month(timestamp),
        "year": F.year(timestamp),
    }


def period_number(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        period_number(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))
