"""JSON Schema validation using built-in Spark expressions."""

import json
from collections.abc import Iterator, Mapping
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each JSON type to a regex matching the prefix of the corresponding Spark type names.
_TYPE_PATTERNS = {
    "array": "^ARRAY",
    "boolean": "^BOOLEAN",
    "null": "^VOID",
    "number": "^(BIGINT|DECIMAL|DOUBLE)",
    "object": "^OBJECT",
    "string": "^STRING",
}
_ANNOTATION_KEYWORDS = {"$schema", "default", "description", "examples", "title"}


def _try_cast_variant(value: Column, data_type: str) -> Column:
    return F.try_variant_get(value, "$", data_type)


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (
            _try_cast_variant(value, "double") % 1 == 0
        )
    return F.schema_of_variant(value).rlike(_TYPE_PATTERNS[json_type])


def _schema_conditions(value: Column, schema: Mapping[str, Any]) -> Iterator[Column]:
    fields = _try_cast_variant(value, "map<string, variant>")
    not_object, not_array, not_number, not_string = (
        ~_has_type(value, json_type)
        for json_type in ("object", "array", "number", "string")
    )
    for keyword, constraint in schema.items():
        match keyword:
            case "type":
                json_types = [constraint] if isinstance(constraint, str) else constraint
                yield reduce(
                    or_, [_has_type(value, json_type) for json_type in json_types]
                )
            case "enum":
                allowed = [
                    F.to_json(F.parse_json(F.lit(json.dumps(choice))))
                    for choice in constraint
                ]
                yield F.to_json(value).isin(allowed)
            case "minimum":
                yield not_number | (_try_cast_variant(value, "double") >= constraint)
            case "maximum":
                yield not_number | (_try_cast_variant(value, "double") <= constraint)
            case "minLength":
                yield not_string | (
                    F.length(_try_cast_variant(value, "string")) >= constraint
                )
            case "maxLength":
                yield not_string | (
                    F.length(_try_cast_variant(value, "string")) <= constraint
                )
            case "required":
                yield from (
                    not_object | F.map_contains_key(fields, name) for name in constraint
                )
            case "properties":
                for name, subschema in constraint.items():
                    field = F.try_element_at(fields, F.lit(name))
                    yield not_object | ~F.map_contains_key(
                        fields, name
                    ) | matches_schema(field, subschema)
            case "additionalProperties":
                declared_names = list(schema.get("properties", ()))
                extra_values = F.map_values(
                    F.map_filter(fields, lambda name, _: ~name.isin(declared_names))
                )
                yield not_object | F.forall(
                    extra_values, lambda extra: matches_schema(extra, constraint)
                )
            case "items":
                elements = _try_cast_variant(value, "array<variant>")
                yield not_array | F.forall(
                    elements, lambda element: matches_schema(element, constraint)
                )
            case _ if keyword not in _ANNOTATION_KEYWORDS:
                raise ValueError(f"The schema keyword {keyword!r} is not supported")


def matches_schema(value: Column, schema: Mapping[str, Any] | bool) -> Column:
    """Return whether a variant matches a JSON Schema. Unsupported keywords raise ``ValueError``.

    Supports ``type``, ``enum``, ``minimum``, ``maximum``, ``minLength``, ``maxLength``,
    ``required``, ``properties``, ``additionalProperties`` and ``items``, at any nesting depth.
    """
    if isinstance(schema, bool):
        return F.lit(schema)
    return F.coalesce(
        reduce(and_, _schema_conditions(value, schema), F.lit(True)), F.lit(False)
    )
