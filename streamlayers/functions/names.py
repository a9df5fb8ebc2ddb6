"""Conversions between the names used in rules and storage-safe identifiers."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when, xxhash64

_UNSAFE = re.compile(r"[^a-z0-9_]|^_|_(?=_|[^a-z0-9])")
_ESCAPE = re.compile(r"__([0-9a-f]*)_")


def camel_case(name: str) -> str:
    first, *rest = name.lower().split("_")
    return first + "".join(word.capitalize() for word in rest)


def storage_name(name: str) -> str:
    """Escape a name for use as a directory, table or column name.

    Rules are entered manually, so names may contain spaces or slashes, or differ only in case.
    Plain snake case is unchanged; any other character is escaped as ``__<hex code>_``. The result
    never starts with a single underscore, which reserves that prefix for metadata columns.
    """
    return _UNSAFE.sub(lambda match: f"__{ord(match[0]):x}_", name) or "___"


def decode_storage_name(encoded: str) -> str:
    """Decode a name escaped by ``storage_name``."""
    return _ESCAPE.sub(
        lambda match: chr(int(match[1], 16)) if match[1] else "", encoded
    )


def to_partition_value(column: str) -> Column:
    """Convert a column of table names to safe partition values.

    Snake case is unchanged. Names that are empty, too long or otherwise unsafe in a directory name
    are replaced by their hash.
    """
    name = col(column)
    hashed = concat(lit("name-"), F.hex(xxhash64(name)))
    return when(name.rlike(r"\A[a-z][a-z0-9_]{0,127}\z"), name).otherwise(hashed)


def sql_string(value: str) -> str:
    """Quote and escape a string literal for a DDL statement."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"
