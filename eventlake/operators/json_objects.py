"""Strict parsing of JSON objects with `from_json`.

On its own `from_json` is too lenient for validation: it ignores trailing content after the first
value, does not distinguish `7` from `"7"` and converts decimals to doubles. The `VARIANT` functions
preserve types but reject duplicate keys, which clients do send. These operators address those
limitations while still parsing valid input only once.
"""

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    struct,
    substr,
    substring,
    transform_values,
    when,
    xxhash64,
)

from eventlake.functions.maps import deduplicate_map_keys

TEXT = "STRING"
TEXT_MAP = "MAP<STRING, STRING>"

_SEAL, _FAULT, _MARK = "_seal", "_fault", " "
# Escaped numbers are delimited by noncharacters, which Unicode reserves for internal use.
_NUMBER_OPENS = "\ufdd0number\ufdd1"
_NUMBER_CLOSES = "\ufdd2number\ufdd3"
# Group 1 skips strings and plain integers. Group 2 is the next number that parsing would reformat.
_LOSSY_NUMBER_PATTERN = (
    r'(?s)\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _FAULT,
}


def with_json_object(
    df: DataFrame, output_col: str, text: Column, types: Mapping[str, str]
) -> DataFrame:
    """Parse selected fields into a struct column, null unless `text` is exactly one JSON object.

    `types` maps each field to `TEXT`, which returns non-string values as JSON text, or to a map or
    array type, which returns null on a type mismatch. Duplicate keys keep their last value. The
    additional `exact` field is false if any value did not match its type.
    """
    trimmed, parsed, validated = _build_parse_expressions(tuple(types.items()))
    parsed_df = (
        df.withColumn("_json", text)
        .withColumn("_json", trimmed)
        .withColumn("_typed", parsed)
    )
    return parsed_df.select(*df.columns, validated.alias(output_col))


@functools.cache
def _build_parse_expressions(
    types: tuple[tuple[str, str], ...],
) -> tuple[Column, Column, Column]:
    """Build the expressions that trim `_json`, parse it into `_typed` and validate the result."""
    text, parsed = col("_json"), col("_typed")
    trimmed = when(text.endswith("}"), text).otherwise(rtrim(text, lit(" \t\r\n")))
    text_with_sentinel, sentinel = _append_hash_sentinel(text)
    is_complete = parsed[_SEAL] == sentinel
    is_exact = parsed[_FAULT].isNull()
    # Reparse corrupt records with all fields as strings to tell syntax errors from type mismatches.
    reparsed = _parse(
        _mark_strings(text_with_sentinel), {_MARK + key: TEXT for key, _ in types}
    )
    is_well_formed = when(
        is_complete, when(is_exact, True).otherwise(reparsed[_FAULT].isNull())
    )

    def extract_field(key: str, data_type: str) -> Column:
        value = parsed[key]
        bracket = "[" if data_type.startswith("ARRAY") else "{"
        if data_type != TEXT:
            value = when(is_exact, value).when(
                reparsed[_MARK + key].startswith(bracket), value
            )
        return value.alias(key.removeprefix(_MARK))

    fields = struct(
        *(extract_field(key, data_type) for key, data_type in types),
        is_exact.alias("exact"),
    )
    return (
        trimmed,
        _parse(text_with_sentinel, dict(types)),
        when(is_well_formed, fields),
    )


def with_marked_json_object(
    df: DataFrame, output_col: str, text: Column, types: Mapping[str, str]
) -> DataFrame:
    """Parse like `with_json_object`, but mark strings for use with `is_string` and `as_string`.

    A space is inserted after every quote before parsing. It is ignored after a closing quote, and
    after an opening quote it becomes the string's first character. No other value's JSON text
    starts with a space. Escaped quotes are first rewritten as Unicode escapes.
    """
    marked_types = {_MARK + key: data_type for key, data_type in types.items()}
    return with_json_object(df, output_col, _mark_strings(text), marked_types)


def is_string(marked: Column) -> Column:
    """Return whether a marked value is a JSON string. The result is never null."""
    return marked.startswith(_MARK).eqNullSafe(True)


def as_string(marked: Column) -> Column:
    """Strip the marker from a marked JSON string or key. Return null for any other value."""
    return when(marked.startswith(_MARK), substr(marked, lit(len(_MARK) + 1)))


def escape_numbers(text: Column) -> Column:
    """Escape floating-point numbers and `-0` as JSON strings. Reversed by `unescape_numbers`."""
    return regexp_replace(
        text, _LOSSY_NUMBER_PATTERN, f'$1"{_NUMBER_OPENS}$2{_NUMBER_CLOSES}"'
    )


def unescape_numbers(value: Column) -> Column:
    """Restore escaped numbers in a parsed value, including nested ones, to their original text."""
    delimiter_pattern = f'"?{_NUMBER_OPENS}|{_NUMBER_CLOSES}"?'
    unescaped = regexp_replace(value, delimiter_pattern, "")
    return when(value.contains(_NUMBER_OPENS), unescaped).otherwise(value)


def unescape_map_numbers(map_col: Column) -> Column:
    """Deduplicate a parsed map's keys and restore the escaped numbers in its values."""
    return transform_values(
        deduplicate_map_keys(map_col), lambda _, value: unescape_numbers(value)
    )


def _mark_strings(text: Column) -> Column:
    for old, new in ((r"\\", r"\u005c"), (r"\"", r"\u0022"), ('"', f'"{_MARK}')):
        text = replace(text, lit(old), lit(new))
    return text


def _append_hash_sentinel(text: Column) -> tuple[Column, Column]:
    """Insert a hash of `text` as a field before its last brace, and return the new text and hash.

    The parser stops after the first value, so it finds the hash only if nothing follows that value.
    """
    sentinel = xxhash64(text).cast("string")
    prefix = substring(text.cast("binary"), 1, octet_length(text) - 1).cast("string")
    comma = when(text.contains('"'), ",").otherwise("")
    text_with_sentinel = concat(prefix, comma, lit(f'"{_SEAL}":"'), sentinel, lit('"}'))
    return when(text.endswith("}"), text_with_sentinel), sentinel


def _parse(text_with_sentinel: Column, types: Mapping[str, str]) -> Column:
    fields = {**types, _SEAL: TEXT, _FAULT: TEXT}
    schema = ", ".join(f"`{key}` {data_type}" for key, data_type in fields.items())
    return from_json(text_with_sentinel, schema, _STRICT_JSON_OPTIONS)
