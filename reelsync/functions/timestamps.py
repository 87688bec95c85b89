"""Timestamp parsing, formatting and date conversion. Nothing here depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    lpad,
    pmod,
    substring_index,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

# Time zone of producers that write local timestamps without a UTC offset.
LOCAL_ZONE = "Europe/Moscow"
# Placeholder strings that producers write for a null timestamp.
NULL_STRINGS = ("", "None")

MICROS_PER_SECOND = 1_000_000

_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?"
_LOCAL_TIMESTAMP_PATTERN = _DATETIME_PATTERN + r"\z"
_OFFSET_TIMESTAMP_PATTERN = _DATETIME_PATTERN + r"(Z|[+-]\d\d:\d\d)\z"


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def utc_date(instant: Column | str) -> Column:
    return to_utc_ntz(instant).cast("date")


def utc_text(instant: Column | str) -> Column:
    """Format a timestamp like `2024-05-30 08:15:00.250000+00:00`. The six fractional digits are omitted if all zero."""
    whole_seconds = substring_index(to_utc_ntz(instant).cast("string"), ".", 1)
    micros = pmod(unix_micros(instant), lit(MICROS_PER_SECOND))
    fraction = when(micros == 0, "").otherwise(
        concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    )
    return concat(whole_seconds, fraction, lit("+00:00"))


def floor_timestamp(instant: Column | str, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of length `seconds`."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def add_seconds(instant: Column | str, seconds: int) -> Column:
    return timestamp_micros(unix_micros(instant) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def offset_instant(text: Column) -> Column:
    """Parse a timestamp string ending in `Z` or a UTC offset, returning null for any other text."""
    return when(text.rlike(_OFFSET_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def local_instant(text: Column, zone: str = LOCAL_ZONE) -> Column:
    """Parse a timestamp string without an offset as local time in `zone`, returning null for any other text.

    Times that are ambiguous or skipped due to a clock change, such as DST, use the offset in effect before the change.
    """
    return when(
        text.rlike(_LOCAL_TIMESTAMP_PATTERN),
        concat(text, lit(f" {zone}")).try_cast("timestamp"),
    )


def classify_timestamp_format(text: Column, zone: str = LOCAL_ZONE) -> Column:
    """Classify a timestamp string as 'missing', 'offset', 'local' or 'invalid'."""
    return (
        when(text.isNull() | text.isin(*NULL_STRINGS), "missing")
        .when(offset_instant(text).isNotNull(), "offset")
        .when(local_instant(text, zone).isNotNull(), "local")
        .otherwise("invalid")
    )
