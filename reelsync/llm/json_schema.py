"""JSON Schema validation using built-in functions on Spark's variant type."""

import json
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    schema_of_variant,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from reelsync.llm.canonical_json import canonical_json, evaluate_once

# For each JSON type, a regex matching the start of the type name returned by `schema_of_variant`.
_VARIANT_TYPE_PATTERNS = {
    "object": "OBJECT",
    "array": "ARRAY",
    "string": "STRING",
    "boolean": "BOOLEAN",
    "null": "VOID",
    "number": "BIGINT|DECIMAL|DOUBLE",
}
_SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "minLength",
    "maxLength",
    "pattern",
    "minItems",
    "maxItems",
    "items",
}
_OBJECT_KEYWORDS = {"properties", "required", "additionalProperties"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a variant's schema violations, each as `path: keyword`. A missing value (SQL null) has none.

    Raises `ValueError` for unsupported keywords, so that no constraint is silently ignored.
    """
    if (
        unsupported := set(schema)
        - _SUPPORTED_KEYWORDS
        - _OBJECT_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"{path}: the schema keywords {sorted(unsupported)} are not supported."
        )

    def validate_value(variant: Column) -> Column:
        checks = [
            when(is_violated, f"{path}: {keyword}")
            for keyword, is_violated in _check_constraints(variant, schema)
        ]
        violations = [array_compact(array(*checks).cast("array<string>"))]
        if _OBJECT_KEYWORDS & set(schema):
            fields = _cast_if_type(variant, "object", "map<string, variant>")
            violations.append(
                evaluate_once(
                    fields,
                    lambda fields: concat(*_validate_properties(fields, schema, path)),
                )
            )
        if "items" in schema:
            violations.append(
                _validate_elements(
                    _cast_if_type(variant, "array", "array<variant>"),
                    schema["items"],
                    f"{path}[]",
                )
            )
        return _coalesce_empty(when(variant.isNotNull(), concat(*violations)))

    return evaluate_once(value, validate_value)


def _check_constraints(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield "type", ~array_contains(
            array(*(_has_type(value, json_type) for json_type in allowed_types)), True
        )
    if "enum" in schema:
        yield "enum", ~_matches_enum(value, schema["enum"])
    if "pattern" in schema:
        yield "pattern", ~_cast_if_type(value, "string", "string").rlike(
            schema["pattern"]
        )
    for min_keyword, max_keyword, actual in (
        ("minimum", "maximum", _cast_if_type(value, "number", "double")),
        ("minLength", "maxLength", length(_cast_if_type(value, "string", "string"))),
        (
            "minItems",
            "maxItems",
            array_size(_cast_if_type(value, "array", "array<variant>")),
        ),
    ):
        if min_keyword in schema:
            yield min_keyword, actual < schema[min_keyword]
        if max_keyword in schema:
            yield max_keyword, actual > schema[max_keyword]


def _matches_enum(value: Column, choices: Sequence) -> Column:
    """Return whether the value is one of `choices`. Numbers are compared by value at any nesting depth."""
    if all(isinstance(choice, str) for choice in choices):
        return _cast_if_type(value, "string", "string").isin(*choices).eqNullSafe(True)
    serialised = transform(
        array(to_json(value), *(lit(json.dumps(choice)) for choice in choices)),
        canonical_json,
    )
    return evaluate_once(
        serialised,
        lambda texts: array_contains(F.slice(texts, 2, len(choices)), texts[0]),
    )


def _validate_properties(
    fields: Column, schema: Mapping, path: str
) -> Iterator[Column]:
    properties = schema.get("properties", {})
    for name in schema.get("required", ()):
        yield _coalesce_empty(
            when(
                ~map_contains_key(fields, name), array(lit(f"{path}.{name}: required"))
            )
        )
    for name, field_schema in properties.items():
        yield find_violations(
            try_element_at(fields, lit(name)), field_schema, f"{path}.{name}"
        )
    additional_values = map_values(
        map_filter(fields, lambda name, _: ~name.isin(*properties))
    )
    additional_schema = schema.get("additionalProperties", True)
    if additional_schema is False:
        yield _coalesce_empty(
            when(
                array_size(additional_values) > 0,
                array(lit(f"{path}: additionalProperties")),
            )
        )
    else:
        yield _validate_elements(
            additional_values,
            {} if additional_schema is True else additional_schema,
            f"{path}.*",
        )


def _validate_elements(values: Column, schema: Mapping, path: str) -> Column:
    return _coalesce_empty(
        array_distinct(
            flatten(
                transform(values, lambda value: find_violations(value, schema, path))
            )
        )
    )


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return (_cast_if_type(value, "number", "double") % 1).eqNullSafe(0)
    return schema_of_variant(value).rlike(f"^({_VARIANT_TYPE_PATTERNS[json_type]})")


def _cast_if_type(value: Column, json_type: str, spark_type: str) -> Column:
    """Cast the value if it has the given JSON type, else return null. A plain cast would coerce "1" to a number."""
    return when(_has_type(value, json_type), try_variant_get(value, "$", spark_type))


def _coalesce_empty(violations: Column) -> Column:
    return coalesce(violations, array().cast("array<string>"))
