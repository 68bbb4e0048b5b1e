"""Strict parsers for a single CSV line or JSON object.

Spark's built-in readers tolerate stray quotes and ignore trailing text after a JSON value. Input
batches and requests that are malformed in these ways must be rejected instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    from_json,
    get,
    json_array_length,
    length,
    lit,
    map_keys,
    map_values,
    regexp_extract_all,
    replace,
    reverse,
    schema_of_variant,
    size,
    substring,
    transform,
    when,
)

from cellweek.functions.text import as_column

# An RFC 4180 field. Possessive quantifiers prevent a regex stack overflow on very long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def split_csv_line(line: Column | str) -> Column:
    """Split a CSV line into fields, preserving their quotes. Returns null if the quoting is invalid."""
    terminated_line = concat(as_column(line), lit(","))
    fields = regexp_extract_all(terminated_line, lit(f"({_FIELD}),"), 1)
    return when(terminated_line.rlike(rf"\A(?:{_FIELD},)++\z"), fields)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed CSV field and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_json_object(text: Column | str) -> Column:
    """Parse a JSON object's top-level members into a string map, returning null for any other input.

    Duplicate keys are preserved in the map; read values with ``get_last_json_value``.
    """
    text = as_column(text)
    # Trailing content would have to close both the array and the object wrapper to go undetected.
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    wrapped = concat(lit('{"members":'), when(is_single_value, text), lit("}"))
    options = _STRICT_JSON | {"columnNameOfCorruptRecord": "damage"}
    parsed = from_json(wrapped, "members map<string, string>, damage string", options)
    # Bind the result to a lambda variable so that it is referenced twice but parsed once.
    return transform(
        array(parsed), lambda record: when(record["damage"].isNull(), record["members"])
    )[0]


def get_last_json_value(json_map: Column, key: str) -> Column:
    """Return the last value for a key in a map from ``parse_json_object``, or null if the key is absent."""
    position_from_end = array_position(reverse(map_keys(json_map)), key).cast("int")
    return get(map_values(json_map), size(json_map) - position_from_end)


def extract_json_strings(text: Column | str, keys: Sequence[str]) -> dict[str, Column]:
    """Extract the last value of each given key from a JSON object, or null if it is not a JSON string."""
    values = from_json(
        text, ", ".join(f"`{key}` variant" for key in keys), _STRICT_JSON
    )
    return {
        key: when(
            schema_of_variant(values[key]) == "STRING", values[key].cast("string")
        )
        for key in keys
    }
