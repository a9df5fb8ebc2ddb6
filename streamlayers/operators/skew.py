"""Skew-resistant joins and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, sha2, unhex, when

MAX_BROADCAST_ROWS = 500_000


def lookup(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a lookup table with one row per key.

    Adaptive query execution (AQE) broadcasts the table if it is small, and otherwise splits the
    skewed partitions of ``rows``. Skew join handling requires both sides to come directly from a
    shuffle, which is not the case if the table was just aggregated by the same keys. Wrapping the
    join keys in a no-op expression forces that shuffle.
    """
    wrapped_keys = {key: when(isnotnull(key), col(key)) for key in keys}
    return rows.join(table.withColumns(wrapped_keys), list(keys), how)


def size_aware_lookup(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join like ``lookup`` when ``rows`` is costly to shuffle and ``table`` is narrow and stored.

    AQE only learns a table's size after it has started shuffling both sides. Counting the table
    first avoids shuffling ``rows`` whenever the table is small enough to broadcast.
    """
    if table.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), list(keys), how)
    return lookup(rows, table, *keys, how=how)


def value_digest() -> Column:
    """Hash ``value`` with SHA-256 so messages can be compared without shuffling their full text."""
    return unhex(sha2("value", 256))


def deduplicate_messages(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate rows by ``value``, keeping the one with the lowest ``seq``.

    Returns ``seq`` and ``columns``, which must depend only on ``value``. Duplicates are combined
    map-side, and the raw text is never shuffled.
    """
    projected = rows.select("seq", value_digest().alias("_digest"), *columns)
    return (
        projected.groupBy(projected.columns[1:])
        .agg(F.min("seq").alias("seq"))
        .drop("_digest")
    )
