"""Strict JSON parsing.

Spark's parsers stop after the first value, so they accept ``{"items": []} <html>`` and read
``404 Not Found`` as a number. Wrapping the text in a JSON envelope forces them to parse all of it.
The keys before and after the text contain its hash, so input that closes the envelope early cannot forge them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'corrupt')"
)
_VALUE = "map_values(e.doc)[0][0]"


def _from_envelope(column: str, schema: str, result_expr: str) -> str:
    """Return SQL for ``result_expr``, or null if the envelope is invalid. ``_VALUE`` refers to the parsed value."""
    start_key = f"concat('<', xxhash64({column}))"
    end_key = f"concat('>', xxhash64({column}))"
    envelope = f"""concat('{{"doc":{{"', {start_key}, '":[', {column}, '],"', {end_key}, '":[]}}}}')"""
    parsed = f"from_json({envelope}, 'doc map<string, array<{schema}>>, corrupt string', {_STRICT_JSON_OPTIONS})"
    is_valid = f"e.corrupt IS NULL AND map_keys(e.doc) = array({start_key}, {end_key}) AND size(map_values(e.doc)[0]) = 1"
    # Bind the parsed value to a lambda variable so that the text is parsed once, however often it is referenced.
    return f"transform(array({parsed}), e -> IF({is_valid}, {result_expr}, NULL))[0]"


def parse_json_strict(column: str, schema: str) -> Column:
    """Parse the text as ``schema``. Return null unless it is exactly one JSON value of that type."""
    return expr(_from_envelope(column, schema, _VALUE))


def is_json(column: str) -> Column:
    """Check whether the text is exactly one valid JSON value. False for null and empty text."""
    return expr(f"{_from_envelope(column, 'string', 'true')} IS NOT NULL")


def string_field(column: str, field: str) -> Column:
    """Extract a top-level string field from a JSON object. Other types, such as numbers, give null."""
    value = f"{_VALUE}.{field}"
    as_string = f"IF(schema_of_variant({value}) = 'STRING', string({value}), NULL)"
    return expr(_from_envelope(column, f"struct<{field}: variant>", as_string))


def json_type(column: str) -> Column:
    """Return the JSON type name of a variant."""
    return expr(f"""CASE substring_index(schema_of_variant({column}), '<', 1)
            WHEN 'VOID' THEN 'null'
            WHEN 'STRING' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array'
            ELSE 'number' END""")
