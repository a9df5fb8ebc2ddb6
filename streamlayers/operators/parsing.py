"""Parse raw messages into typed columns, with one JSON parse per row.

The same parsing rules apply to both topics:

- A value must be exactly one standard JSON object. For duplicate keys, the last value is used.
- A field that is missing, JSON null, or not of the declared type is parsed as null.
- A field declared as a string accepts any JSON type; numbers keep their original formatting.

``from_json`` is fast, but follows these rules only for regular rows. The few *irregular* rows (type
mismatches, duplicate keys or numbers that may not round-trip) are normalised and parsed again.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    concat,
    crc32,
    from_json,
    get,
    inline,
    lit,
    map_keys,
    struct,
    transform,
    when,
)
from pyspark.sql.types import MapType, StructType

from streamlayers.functions.json_text import conform_to_schema, may_contain_lossy_number
from streamlayers.session import configure

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}


# Spark ignores trailing content after the first JSON value. To detect it, wrap the text in a
# two-element array with its checksum. The checksum parses as the second element only if nothing
# follows the object.
def _checksum() -> Column:
    return crc32("value").cast("string")


def _wrap_with_checksum() -> Column:
    return concat(
        lit('{"pair":['), "value", lit(',{"_seal":"'), _checksum(), lit('"}]}')
    )


def _verify_and_unwrap(parsed: Column) -> Column:
    pair = parsed["pair"]
    return when(get(pair, 1)["_seal"] == _checksum(), get(pair, 0))


def _is_irregular(parsed: Column, members: str) -> Column:
    irregular = parsed["mismatch"].isNotNull() | may_contain_lossy_number(col("value"))
    for field in StructType.fromDDL(members):
        if isinstance(field.dataType, MapType):
            keys = map_keys(get(parsed["pair"], 0)[field.name])
            irregular |= array_size(array_distinct(keys)) < array_size(keys)
    return irregular


@cache
def _parse_steps(members: str) -> tuple[Column, Column]:
    """Build the fast-path parse expression and the generator that produces the output columns."""
    schema = f"pair ARRAY<STRUCT<_seal STRING, {members}>>"
    parsed = col("_quick")
    reparsed = from_json(conform_to_schema(_wrap_with_checksum(), schema), schema)

    def build_result(body: Column, irregular: bool) -> Column:
        return struct(body.alias("body"), lit(irregular).alias("irregular"))

    result = when(
        _is_irregular(parsed, members),
        build_result(transform(array(reparsed), _verify_and_unwrap)[0], True),
    ).otherwise(build_result(_verify_and_unwrap(parsed), False))
    # Catalyst inlines a column's expression into every filter on it, but not a generator's output.
    # Exploding a one-element array therefore prevents repeated parsing.
    return (
        from_json(
            _wrap_with_checksum(), f"{schema}, mismatch STRING", _STRICT_JSON_OPTIONS
        ),
        inline(array(result)),
    )


def with_parsed_body(messages: DataFrame, members: str) -> DataFrame:
    """Parse ``value`` into ``body`` (null if malformed) and add the ``irregular`` flag.

    ``members`` is a DDL schema whose leaf fields are strings. Filters on the input columns are
    still pushed down and run before parsing.
    """
    configure(messages.sparkSession)
    fast_parse, output_columns = _parse_steps(members)
    return (
        messages.withColumn("_quick", fast_parse)
        .select("*", output_columns)
        .drop("_quick")
    )
