"""JSON serialisation and parsing of documents, with strict validation of possibly truncated input."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    map_keys,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType

from reelsync.functions.timestamps import offset_instant, utc_text
from reelsync.schemas import DOUBLE, TIMESTAMP, TEXT

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
# A random sentinel key that should never occur in the input.
_MARKER = uuid4().hex


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one complete JSON object. The result is never null.

    `from_json` alone returns partial results for truncated input and ignores anything after the closing brace. The
    text is therefore wrapped in an object and followed by a sentinel key, which is parsed as the next key only if the
    text is well formed and has no trailing content.
    """
    wrapped_json = concat(lit('{"text":'), text, lit(f',"{_MARKER}":null}}'))
    keys = map_keys(
        parse_json_fields(wrapped_json, f"MAP<STRING, STRUCT<`{_MARKER}`: INT>>")
    )
    return coalesce(
        text.rlike(r"\A\s*\{") & (keys == lit(["text", _MARKER])), lit(False)
    )


def parse_json_fields(text: Column, schema: StructType | str) -> Column:
    """Parse the fields of `schema` from text known to be complete JSON. Non-object values yield no fields."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def json_object(text: Column, schema: StructType | str) -> Column:
    """Parse the fields of `schema` from one complete JSON object, returning null for any other text."""
    return when(is_json_object(text), parse_json_fields(text, schema))


def document_json(schema: StructType) -> Column:
    """Serialise the `schema` columns as a JSON line with explicit nulls, UTC timestamps and no NaN or infinity."""
    fields = [_json_value(field).alias(field.name) for field in schema]
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _json_value(field: StructField) -> Column:
    value = col(field.name)
    if field.dataType == TIMESTAMP:
        return utc_text(value)
    if field.dataType == DOUBLE:
        return when(F.abs(value) < float("inf"), value)
    return value


def parse_raw_document(text: Column, schema: StructType) -> Column:
    """Parse a complete JSON document into a struct, leaving timestamps as strings for `cast_document_fields`."""
    raw_fields = [
        StructField(field.name, TEXT) if field.dataType == TIMESTAMP else field
        for field in schema
    ]
    return parse_json_fields(text, StructType(raw_fields))


def cast_document_fields(raw_doc: Column, schema: StructType) -> list[Column]:
    """Return the typed fields of a `parse_raw_document` struct, except `id`. Unparseable timestamps become null."""
    return [
        (
            offset_instant(raw_doc[field.name])
            if field.dataType == TIMESTAMP
            else raw_doc[field.name]
        ).alias(field.name)
        for field in schema
        if field.name != "id"
    ]
