"""Infer field names and types from JSON strings without a schema."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflake.functions.binding import evaluate_once
from shelflake.functions.json_text import END_MARKER, SENTINEL_KEY, is_json_object

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_VALUE = rf'("{_STRING_CONTENT}"\s*+:)|("){_STRING_CONTENT}(")'


def field_types(text: Column, nested: str) -> Column:
    """Return the distinct fields of a JSON object and its `nested` object as "<type>:<field>"; null for non-objects.

    Fields of `nested` are named `<nested>.<key>`. Entries are strings because Spark deduplicates an array of
    structs by pairwise comparison.
    """
    return F.coalesce(
        _field_types_by_variant(text, nested), _field_types_by_text(text, nested)
    )


def _field_types_by_variant(text: Column, nested: str) -> Column:
    """Infer types with Spark's variant parser (fast path). The parser rejects duplicate keys, which yields null."""

    def infer_json_type(value: Column) -> Column:
        scalar_types = F.expr(
            "map('VOID', 'null', 'STRING', 'string', 'BOOLEAN', 'boolean')"
        )
        return (
            F.when(F.isnotnull(value.try_cast("struct<>")), "object")
            .when(F.isnotnull(value.try_cast("array<struct<>>")), "array")
            .otherwise(
                F.coalesce(
                    F.try_element_at(scalar_types, F.schema_of_variant(value)),
                    F.lit("number"),
                )
            )
        )

    def extract_fields(envelope: Column) -> Column:
        top_fields, nested_fields = (
            F.try_variant_get(envelope, path, "map<string,variant>")
            for path in ("$[0]", f"$[0].{nested}")
        )
        is_single_value = F.try_variant_get(envelope, f"$[1].{SENTINEL_KEY}", "boolean")
        return F.when(
            is_single_value,
            _format_typed_fields(top_fields, nested_fields, nested, infer_json_type),
        )

    return evaluate_once(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f",{END_MARKER}]"))),
        extract_fields,
    )


def _field_types_by_text(text: Column, nested: str) -> Column:
    """Infer types from each value's text after emptying all string values (slow path, works for any document)."""

    def infer_json_type(value: Column) -> Column:
        return (
            F.when(F.isnull(value), "null")
            .when(value == "", "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )

    def extract_fields(top_fields: Column) -> Column:
        nested_json = F.try_element_at(top_fields, F.lit(nested))
        nested_fields = F.when(
            nested_json.startswith("{"), F.from_json(nested_json, "map<string,string>")
        )
        return _format_typed_fields(top_fields, nested_fields, nested, infer_json_type)

    blanked_json = F.regexp_replace(text, _KEY_OR_STRING_VALUE, "$1$2$3")
    return F.when(
        is_json_object(text),
        evaluate_once(F.from_json(blanked_json, "map<string,string>"), extract_fields),
    )


def _format_typed_fields(
    top_fields: Column,
    nested_fields: Column,
    nested: str,
    infer_json_type: Callable[[Column], Column],
) -> Column:
    def format_fields(fields: Column, infix: str) -> Column:
        return F.transform(
            F.map_entries(fields),
            lambda entry: F.concat(
                infer_json_type(entry["value"]), F.lit(infix), entry["key"]
            ),
        )

    return F.array_union(
        format_fields(top_fields, ":"),
        F.coalesce(format_fields(nested_fields, f":{nested}."), F.array()),
    )
