"""Parse and classify change data capture (CDC) events.

A *valid change* is a JSON object with a ``table`` and a ``data`` object that has a non-null field.
A *row change* is a valid change of a known type whose data has an ``id``. *Change order* sorts by
commit time (nulls first), then by arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    expr,
    length,
    map_values,
    struct,
    zeroifnull,
)

from streamlayers.functions.json_text import (
    MAX_EXACT_DIGITS,
    may_contain_any,
    extract_nested_object,
    select_fields,
    protect_numbers,
    to_integer,
)
from streamlayers.operators.parsing import with_parsed_body

ROW_CHANGE_TYPES = ("insert", "update", "delete", "bootstrap-insert")

_CHANGE_SCHEMA = """
    `database` STRING, `table` STRING, type STRING, ts STRING,
    xid STRING, xoffset STRING, `commit` STRING,
    data MAP<STRING, STRING>, old MAP<STRING, STRING>"""

_FAULT_EXPR = """CASE
    WHEN body IS NULL THEN 'not_json'
    WHEN source_table IS NULL THEN 'no_table'
    WHEN data IS NULL THEN 'no_data'
    WHEN array_max(map_values(data)) IS NULL THEN 'empty_data'
END"""


def parse_changes(messages: DataFrame) -> DataFrame:
    """Add the CDC envelope fields and a ``fault`` (null for a valid change) to raw messages.

    ``data`` (the changed row) and ``old`` (its previous values) map column names to strings.
    """
    int_columns = {name: to_integer(col(f"body.{name}")) for name in ("ts", "xoffset")}
    return (
        with_parsed_body(messages, _CHANGE_SCHEMA)
        .withColumns(int_columns)
        .selectExpr(
            "*",
            "body.`database`",
            "body.`table` AS source_table",
            "body.type AS operate_type",
            "body.xid",
            "body.`commit` <=> 'true' AS is_commit",
            "body.data.id AS row_id",
            "body.data",
            "body.old",
        )
        .withColumn("fault", expr(_FAULT_EXPR))
        .drop("body")
    )


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    return changes.filter("fault IS NULL")


def change_order() -> Column:
    return struct("ts", "seq")


def is_delete() -> Column:
    return col("operate_type") == "delete"


def cell(column: str) -> Column:
    """Extract ``column`` from the ``data`` map as a string, aliased to the same name."""
    return col("data")[column].alias(column)


def integer_field(column: str) -> Column:
    """Extract ``column`` from the ``data`` map as an integer, aliased to the same name."""
    return to_integer(col("data")[column]).alias(column)


def data_json(columns: Column | None = None) -> Column:
    """Return the changed row as JSON with values unmodified, optionally limited to ``columns``."""
    has_long_value = exists(
        map_values("data"), lambda text: length(text) > MAX_EXACT_DIGITS
    )
    protected = protect_numbers(col("value"), only_if=col("irregular") | has_long_value)
    if columns is None:
        return extract_nested_object(protected, "data")
    return select_fields(protected, "data", columns)


def line_cents() -> Column:
    """Compute the exact order line amount, which may exceed BIGINT. Null if either input is."""
    quantity, price = (
        integer_field(name).cast("decimal(13, 0)")
        for name in ("sku_num", "price_cents")
    )
    return (quantity * price).alias("amount_cents")


def exact_total(amounts: str) -> Column:
    """Sum a column, returning 0 if there are no values and null on BIGINT overflow."""
    total = zeroifnull(F.sum(col(amounts).cast("decimal(28, 0)")))
    return total.try_cast("bigint").alias(amounts)


def filter_row_changes(changes: DataFrame, *tables: str) -> DataFrame:
    """Return row changes for ``tables`` (default: all), prefiltering messages before parsing."""
    rows = changes.filter("source_table IS NOT NULL AND row_id IS NOT NULL").filter(
        col("operate_type").isin(*ROW_CHANGE_TYPES)
    )
    return (
        rows.filter(may_contain_any(*tables) & col("source_table").isin(*tables))
        if tables
        else rows
    )


def filter_by_operation(changes: DataFrame, operate_type: str) -> DataFrame:
    return changes.filter(
        may_contain_any(operate_type) & (col("operate_type") == operate_type)
    )


def filter_inserts(changes: DataFrame, *tables: str) -> DataFrame:
    return filter_by_operation(filter_row_changes(changes, *tables), "insert")


def get_first_inserts(
    changes: DataFrame, tables: list[str], *columns: Column
) -> DataFrame:
    """Get each row's first insert by arrival order, ignoring redeliveries and later changes.

    Returns ``source_table``, ``row_id``, ``seq``, ``ts`` and ``columns``.
    """
    return (
        filter_inserts(changes, *tables)
        .select("source_table", "row_id", struct("seq", "ts", *columns).alias("insert"))
        .groupBy("source_table", "row_id")
        .agg(F.min("insert").alias("insert"))
        .select("source_table", "row_id", "insert.*")
    )
