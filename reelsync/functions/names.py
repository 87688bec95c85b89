"""Person name formatting for documents and normalisation for matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    reflect,
    regexp_replace,
    trim,
)

# All Unicode whitespace (the highest code point is U+3000), plus the separator control characters U+001C to U+001F.
WHITESPACE_CHARS = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def stripped(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's `trim` would remove plain spaces only."""
    return btrim(text, lit(WHITESPACE_CHARS))


def display_name(
    first_name: Column | str = "first_name", last_name: Column | str = "last_name"
) -> Column:
    """Format the name as `First Last`, without trimming. Returns null if either part is null."""
    return concat(first_name, lit(" "), last_name)


def indexed_name(
    first_name: Column | str = "first_name", last_name: Column | str = "last_name"
) -> Column:
    """Format the name for the person index as `LastFirst`, without trimming. Null parts are treated as empty."""
    return concat_ws("", last_name, first_name)


def normalized_name(
    first_name: Column | str = "first_name", last_name: Column | str = "last_name"
) -> Column:
    """Normalise the display name's case, Unicode form and whitespace. A null or blank name becomes an empty string."""
    collapsed_name = trim(
        regexp_replace(
            display_name(first_name, last_name), f"[{WHITESPACE_CHARS}]+", " "
        )
    )
    return _normalize_nfc(lower(coalesce(collapsed_name, lit(""))))


def _normalize_nfc(text: Column) -> Column:
    """Normalise non-null text to Unicode NFC. Spark has no built-in function for this, but ships the ICU library."""
    return reflect(lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False))
