"""Strict JSON parsing that keeps the last value of a duplicate key.

Spark's variant type rejects duplicate keys, and `from_json` cannot distinguish 1.5 from "1.5", so
every string is prefixed with a marker before parsing. Values are then read as *marked values*:
strings start with the marker, and all other types are raw JSON.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from outturn.functions.numbers import parse_decimal

_MARKER = "~"
_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def with_json_object(
    df: DataFrame, text: str, output_col: str, keys: Mapping[str, str]
) -> DataFrame:
    """Parse `text` into the struct `output_col`; null unless it is exactly one valid JSON object.

    `keys` maps each struct field to the JSON key whose marked value it holds. Spark's parser stops
    after the first value and ignores trailing content, so the text is wrapped in an array that ends
    with its own hash. Finding the hash as the second element proves there was no trailing content.
    """
    marked = f"""regexp_replace({text}, r'{_STRING}', '"{_MARKER}$1')"""
    wrapped = f"concat('[', {marked}, ',', xxhash64({text}), ']')"
    pair = f"from_json({wrapped}, 'array<string>', {_STRICT_JSON_OPTIONS})"
    parsed_pair = rf"CASE WHEN {text} RLIKE r'\A[ \t\r\n]*+\{{' THEN {pair} END"
    is_single_value = f"get(_pair, 1) = string(xxhash64({text}))"
    parsed_object = (
        f"CASE WHEN {is_single_value} THEN {_parse_fields_sql('_pair[0]', keys)} END"
    )
    # Without explode, both expressions would be inlined into every downstream filter using them.
    return (
        df.withColumn("_pair", expr(f"explode(array({parsed_pair}))"))
        .withColumn(output_col, expr(f"explode(array({parsed_object}))"))
        .drop("_pair")
    )


def json_member(value: str, key: str) -> str:
    """Return SQL for the marked value at `key`; null unless `value` is an object with that key."""
    return f"{_parse_fields_sql(value, {'member': key})}.member"


def json_entries(value: str) -> Column:
    """Return each member's `key` and marked `value`, if the marked value is an object."""
    entries = f"map_entries(from_json({value}, 'map<string, string>'))"
    is_last_occurrence = (
        "(entry, at) -> array_position(backwards.key, entry.key) = at + 1"
    )
    strip_key_marker = (
        "entry -> struct(substr(entry.key, 2) AS key, entry.value AS value)"
    )
    deduplicate = f"backwards -> transform(filter(backwards, {is_last_occurrence}), {strip_key_marker})"
    return expr(f"transform(array(reverse({entries})), {deduplicate})[0]")


def json_number(value: str) -> Column:
    """Parse a marked value as a double if it is a finite number. Strings like "1.5" give null."""
    return parse_decimal(value)


def json_text(value: str) -> Column:
    """Extract a JSON string from a marked value. Numbers, objects and other types give null."""
    return expr(
        f"CASE WHEN startswith({value}, '{_MARKER}') THEN substr({value}, 2) END"
    )


def _parse_fields_sql(value: str, keys: Mapping[str, str]) -> str:
    marked_schema = ", ".join(f"`{_MARKER}{key}` string" for key in keys.values())
    output_schema = ", ".join(f"{field} string" for field in keys)
    return f"cast(from_json({value}, '{marked_schema}') AS struct<{output_schema}>)"
