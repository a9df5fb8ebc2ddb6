"""Helpers for building complex column expressions."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    element_at,
    lit,
    sequence,
    size,
    sqrt,
    transform,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def working_name(purpose: str) -> str:
    """Generate a temporary column name that avoids collisions with the caller's columns."""
    return f"_{purpose}_{uuid.uuid4().int % 10**12}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``df`` as columns, evaluating the struct only once."""
    temp_col = working_name("fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row.

    Spark otherwise re-evaluates an expression inside an array lambda for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def running_totals(values: Column) -> Column:
    """Return the cumulative sums of an integer array.

    Appending copies the array, so the sums are accumulated in blocks of about sqrt(n) elements.
    """

    def add_value(acc: Column, value: Column) -> Column:
        return concat(acc, array(element_at(acc, -1) + value))

    def add_block(acc: Column, block: Column) -> Column:
        block_totals = aggregate(block, F.slice(acc, -1, 1), add_value)
        return concat(acc, F.slice(block_totals, 2, size(block)))

    def compute_totals(values: Column) -> Column:
        block_size = sqrt(size(values)).cast("int") + 1
        starts = sequence(lit(1), size(values) + 1, block_size)
        blocks = transform(starts, lambda start: F.slice(values, start, block_size))
        return F.slice(aggregate(blocks, array(lit(0)), add_block), 2, size(values))

    return bind(values, compute_totals)
