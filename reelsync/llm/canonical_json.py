"""JSON canonicalization with Spark built-in functions: sorted keys, no whitespace and normalized numbers.

Numbers are formatted as in RFC 8785, but from their exact decimal digits, so they are never rounded to a double.
Spark's variant type sorts keys and normalizes escapes. It would also reformat numbers, so they are encoded as tagged
strings for the round trip through it.
"""

from collections.abc import Callable
from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    exists,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    rpad,
    rtrim,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)

# Decimal point offsets, from the start of the first significant digit, for which a number is written with no exponent.
PLAIN_NOTATION_RANGE = (-5, 21)

_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_TOKEN_PATTERN = rf'"{_STRING_TAIL_PATTERN}|[-\d][-+.\deE]*+|[^-"\d]++'
_NUMBER_START_PATTERN = r"^[-\d]"


def canonical_json(text: Column) -> Column:
    """Return the canonical form of valid JSON text, or null for null input."""

    def tag_token(token: Column) -> Column:
        string_case = when(token.startswith('"'), overlay(token, lit('"s'), 1, 1))
        return string_case.when(
            token.rlike(_NUMBER_START_PATTERN),
            concat(lit('"n'), _canonicalize_number(token), lit('"')),
        ).otherwise(token)

    sorted_json = to_json(
        try_parse_json(array_join(transform(_tokenize(text), tag_token), ""))
    )
    return regexp_replace(
        sorted_json, rf'"n([^"]*+)"|(")s({_STRING_TAIL_PATTERN})', "$1$2$3"
    )


def has_oversized_number(text: Column) -> Column:
    """Check whether valid JSON text contains a number that overflows a double, which most parsers read as infinity."""
    return exists(
        _tokenize(text),
        lambda token: token.rlike(_NUMBER_START_PATTERN)
        & (F.abs(token.try_cast("double")) == inf),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    As a plain subexpression, it would be re-evaluated for every reference at every nesting level.
    """
    return transform(array(value), func)[0]


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _canonicalize_number(token: Column) -> Column:
    """Normalize a JSON number token. Numbers whose exponent has ten or more digits are left unchanged."""
    digits = regexp_replace(token, r"^[-0.]+|\.|[eE].*", "")
    exponent = when(
        token.rlike("[eE]"), regexp_extract(token, "[eE](.*)", 1).try_cast("decimal(9)")
    ).otherwise(0)
    point_pos = (
        length(digits)
        - length(regexp_extract(token, r"\.(\d+)", 1))
        + exponent.cast("int")
    )
    parts = struct(rtrim(digits, lit("0")).alias("digits"), point_pos.alias("point"))

    def format_with_sign(number: Column) -> Column:
        formatted = concat(
            regexp_extract(token, "^-?", 0),
            _format_number(number["digits"], number["point"]),
        )
        return when(number["digits"] == "", "0").otherwise(coalesce(formatted, token))

    return evaluate_once(parts, format_with_sign)


def _format_number(digits: Column, point_pos: Column) -> Column:
    """Format the value 0.`digits` * 10^`point_pos` in plain or scientific notation."""
    exponent = concat(
        when(point_pos > 0, "e+").otherwise("e"), (point_pos - 1).cast("string")
    )
    return (
        when(
            ~point_pos.between(*PLAIN_NOTATION_RANGE),
            concat(regexp_replace(digits, r"^\d\B", "$0."), exponent),
        )
        .when(point_pos <= 0, concat(lit("0."), repeat(lit("0"), -point_pos), digits))
        .when(point_pos < length(digits), overlay(digits, lit("."), point_pos + 1, 0))
        .otherwise(rpad(digits, point_pos, "0"))
    )
