"""Strict JSON parsing that validates a string and reads the declared fields in a single pass.

`from_json` alone cannot distinguish valid from malformed JSON: it stops after the first value, ignoring trailing
content, and it reports syntax errors and schema mismatches in the same way. The input is therefore parsed as
the first element of an array whose second element is an end marker. The parser finds the marker at that
position only if the input is exactly one well-formed value.

The few inputs that fail this pass are revalidated without a schema and, if valid, parsed level by level. Both
paths use the same parser, so neither validity nor any value depends on the requested fields. For duplicate keys,
the last value is used. The parser's limit is about 1,000 levels of nesting or digits in a number.
"""

import secrets
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

# The key is random so that no input can close the wrapper array or forge the end marker.
SENTINEL_KEY = f"end_{secrets.token_hex(8)}"
END_MARKER = f'{{"{SENTINEL_KEY}":true}}'

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error')"


def parse_document(text: Column, *fields: str) -> Column:
    """Return an array containing the parsed document, or null unless `text` is exactly one JSON value.

    `fields` declares what to read, each as "name type". Any part of the document that does not match its
    declared type is null, so valid JSON that is not an object returns an array with a single null.

    Exploding the result parses and filters in one step. A `where` on a parsed column would be pushed below
    the projection and parse every input a second time.
    """
    document_type = f"struct<{', '.join((*fields, f'{SENTINEL_KEY} string'))}>"
    envelope = F.concat(
        F.lit(f'{{"{SENTINEL_KEY}":['), text, F.lit(f",{END_MARKER}]}}")
    )
    return F.get(
        F.call_function(
            "transform", F.array(envelope), F.expr(_build_parser_sql(document_type))
        ),
        0,
    )


def parse_object(text: Column, *fields: str) -> Column:
    """Return a struct of the declared `fields`, or null unless `text` is exactly one JSON object."""
    return F.get(parse_document(text, *fields), 0)


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value. Never returns null."""
    return F.isnotnull(parse_document(text))


def is_json_object(text: Column) -> Column:
    """Check whether `text` is exactly one JSON object. Never returns null."""
    return F.isnotnull(parse_object(text))


@cache
def _build_parser_sql(document_type: str) -> str:
    """Build the SQL lambda that maps an envelope to the result of `parse_document`."""
    fast_path_sql = _single_item_sql(document_type, f".{SENTINEL_KEY} = 'true'")
    schemaless_sql = _single_item_sql("string", f" = '{END_MARKER}'")
    is_object = r"envelope RLIKE r'\A[^\[]*+\[\s*+\{'"
    # A value read as a string is treated as an object or array if it starts with a bracket. Temporarily prefix
    # actual strings that start with a bracket, so that they are not mistaken for one.
    escaped_sql = rf"""regexp_replace(valid, r'"(?=[{{\[])', '"{SENTINEL_KEY}')"""
    conformed_sql = f"replace(to_json({_conform_to_schema_sql(escaped_sql, DataType.fromDDL(document_type))}), '{SENTINEL_KEY}')"
    fallback_sql = f"transform({schemaless_sql}, valid -> if({is_object}, from_json({conformed_sql}, '{document_type}'), NULL))"
    return f"envelope -> coalesce({fast_path_sql}, {fallback_sql})"


def _single_item_sql(item_type: str, marker_check: str) -> str:
    """Build SQL that returns the envelope's value in an array, or null on malformed JSON or a type mismatch."""
    parsed = f"from_json(envelope, '{SENTINEL_KEY} array<{item_type}>, error string', {_STRICT_JSON_OPTIONS})"
    items = f"parsed.{SENTINEL_KEY}"
    is_valid = (
        f"parsed.error IS NULL AND size({items}) = 2 AND get({items}, 1){marker_check}"
    )
    return f"transform(array({parsed}), parsed -> if({is_valid}, slice({items}, 1, 1), NULL))[0]"


def _conform_to_schema_sql(value: str, data_type: DataType) -> str:
    """Build SQL that parses a JSON value level by level, nulling any part whose structure does not match the schema."""
    if isinstance(data_type, ArrayType):
        elements = f"transform(from_json({value}, 'array<string>'), item -> {_conform_to_schema_sql('item', data_type.elementType)})"
        return f"if(startswith({value}, '['), {elements}, NULL)"
    if isinstance(data_type, StructType):
        string_fields = ", ".join(f"{name} string" for name in data_type.names)
        members = f"from_json({value}, 'struct<{string_fields}>')"
        if any(
            isinstance(field.dataType, (ArrayType, StructType)) for field in data_type
        ):
            conformed_fields = ", ".join(
                f"'{field.name}', {_conform_to_schema_sql(f'texts.{field.name}', field.dataType)}"
                for field in data_type
            )
            members = f"transform(array({members}), texts -> named_struct({conformed_fields}))[0]"
        return f"if(startswith({value}, '{{'), {members}, NULL)"
    return value
