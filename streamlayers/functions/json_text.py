"""Expressions that read and rewrite JSON strings inside the JVM, preserving unknown fields.

Spark's JSON parsers normalise numbers: ``1.0`` becomes ``1``, ``1.50`` becomes ``1.5`` and long
numbers lose precision, which would corrupt ids, flags and amounts. These *lossy* numbers are
therefore encoded as marker-delimited strings before parsing and restored afterwards.
"""

import re
import secrets
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    from_json,
    length,
    lit,
    map_filter,
    regexp_count,
    regexp_replace,
    replace,
    substr,
    substring,
    to_json,
    to_variant_object,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)

# Maximum number of integer digits that Spark's VARIANT type represents exactly.
MAX_EXACT_DIGITS = 38

# JSON grammar fragments. _STRING_TAIL matches the rest of a string after its opening quote.
_STRING_TAIL = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
_ASCII_ESCAPE = r"\u00"
_AT_END_OF_VALUE = r"(?=\s*+[,}\]])"
_PLAIN_INTEGER = rf"(?!-0)-?\d{{1,{MAX_EXACT_DIGITS}}}+{_AT_END_OF_VALUE}"

# Each match is anchored to the end of the previous one, so none can start inside a string.
_NEXT_LOSSY_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_TAIL}|{_PLAIN_INTEGER})*+)({_NUMBER}){_AT_END_OF_VALUE}'
_NEXT_STRING_OR_NUMBER = (
    rf'\G((?:[^"\d-]++|"{_STRING_TAIL}\s*+:)*+)'
    rf'(?:(?<quote>"){_STRING_TAIL}|{_NUMBER}){_AT_END_OF_VALUE}'
)

# Any client could inject a fixed marker. These are generated randomly per process and stripped
# before a value is stored or sent, so they cannot appear in the input.
_OPEN, _CLOSE = (f"~{secrets.token_hex(12)}" for _ in range(2))


def may_contain_any(*keywords: str) -> Column:
    """Build a cheap prefilter on the raw ``value`` to skip parsing rows without any keyword.

    For keywords of ASCII letters, digits, ``_`` and ``-``, the only alternative JSON encoding is a
    Unicode escape, which also passes, so there are no false negatives. Any other keyword has more
    possible encodings and disables the filter.
    """
    if not all(re.fullmatch(r"[\w-]+", keyword, re.ASCII) for keyword in keywords):
        return lit(True)
    value = col("value")
    return reduce(
        or_, (value.contains(keyword) for keyword in (*keywords, _ASCII_ESCAPE))
    )


def to_integer(text: Column) -> Column:
    """Cast a string of 1 to 13 ASCII digits to BIGINT; return null for anything else."""
    return when(text.rlike(r"\A[0-9]{1,13}\z"), text.try_cast("bigint"))


def may_contain_lossy_number(text: Column) -> Column:
    """Build a cheap prefilter matching all JSON with a signed, fractional or exponent number."""
    return text.rlike(rf"[.eE-][-+]?\d++{_AT_END_OF_VALUE}")


def protect_numbers(text: Column, only_if: Column | None = None) -> Column:
    """Encode lossy JSON numbers as marker-delimited strings. Malformed JSON stays malformed.

    This costs about as much as parsing, so pass ``only_if`` when most rows have no lossy numbers.
    """
    protected = regexp_replace(text, _NEXT_LOSSY_NUMBER, f'$1"{_OPEN}$2{_CLOSE}"')
    return protected if only_if is None else when(only_if, protected).otherwise(text)


def restore_numbers(text: Column) -> Column:
    """Restore the numbers encoded by ``protect_numbers``."""
    return replace(replace(text, lit(f'"{_OPEN}')), lit(f'{_CLOSE}"'))


def conform_to_schema(text: Column, schema: str) -> Column:
    """Rewrite a JSON object so that ``from_json`` parses it losslessly with ``schema``.

    All leaf fields in the schema must be strings. Fields with a mismatched type become null,
    duplicate keys keep their last value, and numbers become strings with their original formatting.
    """
    parsed = try_variant_get(
        try_parse_json(protect_numbers(text)), "$", f"STRUCT<{schema}>"
    )
    # When an object is read as a string, its protected numbers are wrapped in escaped quotes.
    return regexp_replace(to_json(parsed), rf'(?:\\")?{_OPEN}|{_CLOSE}(?:\\")?', "")


def mask_json_values(text: Column) -> Column:
    """Mask every JSON string value and number. Malformed JSON stays malformed."""
    return regexp_replace(text, _NEXT_STRING_OR_NUMBER, "$1${quote}0${quote}")


def json_type_of(variant: Column) -> Column:
    """Infer the JSON type of a VARIANT from the first character of its serialized form."""
    first_char = substring(to_json(variant), 1, 1)
    return (
        when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _object_fields(variant: Column, path: str = "$") -> Column:
    return try_variant_get(variant, path, "MAP<STRING, VARIANT>")


def replace_field(text: Column, path: Sequence[str], replacement: str) -> Column:
    """Replace the string or number at ``path`` with a string that needs no escaping.

    If the key occurs only once, the JSON string is edited directly. Otherwise it must be parsed to
    locate the right occurrence.
    """

    def set_path(variant: Column, name: str, *subpath: str) -> Column:
        def update_value(key: Column, value: Column) -> Column:
            new_value = (
                set_path(value, *subpath)
                if subpath
                else lit(replacement).cast("variant")
            )
            return when(key == name, new_value).otherwise(value)

        return to_variant_object(
            transform_values(_object_fields(variant), update_value)
        )

    quoted_key = f'"{path[-1]}"'
    is_unambiguous = (regexp_count(text, lit(quoted_key)) == 1) & ~text.contains(
        _ASCII_ESCAPE
    )
    field_pattern = rf'({quoted_key}\s*+:\s*+)(?:"{_STRING_TAIL}|{_NUMBER})'
    edited = regexp_replace(text, field_pattern, f'$1"{replacement}"')
    rebuilt = restore_numbers(
        to_json(set_path(try_parse_json(protect_numbers(text)), *path))
    )
    return when(is_unambiguous, edited).otherwise(rebuilt)


def extract_nested_object(protected_json: Column, name: str) -> Column:
    """Return the object in a top-level field as JSON, with its numbers restored."""
    return restore_numbers(from_json(protected_json, f"{name} STRING")[name])


def select_fields(protected_json: Column, name: str, field_names: Column) -> Column:
    """Like ``extract_nested_object``, but keep only the fields in the ``field_names`` array."""
    fields = _object_fields(try_parse_json(protected_json), f"$.{name}")
    selected = map_filter(fields, lambda key, _: array_contains(field_names, key))
    return restore_numbers(to_json(selected))


def drop_field(text: Column, name: str) -> Column:
    """Drop a field from a Spark-serialized JSON object, parsing it only if it contains the key."""
    remaining = map_filter(
        _object_fields(try_parse_json(text)), lambda key, _: key != name
    )
    return when(text.contains(f'"{name}"'), to_json(remaining)).otherwise(text)


def merge_objects(left: Column, right: Column) -> Column:
    """Merge two Spark-serialized JSON objects. Their keys must be disjoint."""
    merged = concat(F.left(left, length(left) - 1), lit(","), substr(right, lit(2)))
    return when(left == "{}", right).when(right == "{}", left).otherwise(merged)
