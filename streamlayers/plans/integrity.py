"""Checks that the change feed is complete and consistent with the stored dimensions."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    map_from_entries,
    some,
    struct,
    try_element_at,
    when,
)

from streamlayers.operators.changes import (
    cell,
    filter_valid_changes,
    filter_row_changes,
)
from streamlayers.operators.sequences import Previous, with_window_columns
from streamlayers.operators.skew import deduplicate_messages, lookup
from streamlayers.sources.feeds import read_all_changes
from streamlayers.sources.tables import DIMENSION_COLUMNS, read_table
from streamlayers.storage import materialize

# Fact table foreign keys as (source table, column, parent table).
FOREIGN_KEYS = (
    ("order_detail", "order_id", "order_info"),
    ("order_detail", "sku_id", "sku_info"),
    ("order_info", "user_id", "user_info"),
    ("order_info", "province_id", "base_province"),
    ("payment_info", "order_id", "order_info"),
)


def db_transaction_check(spark: SparkSession, source: str) -> DataFrame:
    """Find incomplete transactions in the change feed.

    A transaction is reported as ``no_commit`` if its last change is missing, and as ``gap`` if an
    earlier change is missing. Invalid changes count as missing.
    """
    offsets = materialize(
        filter_valid_changes(read_all_changes(spark, source))
        .dropna(subset=["xid", "xoffset"])
        .groupBy("xid", "xoffset")
        .agg(bool_or("is_commit").alias("is_commit"), F.min("seq").alias("seq"))
    )
    expected_counts = (
        offsets.filter("is_commit")
        .groupBy("xid")
        .agg((F.max("xoffset") + 1).alias("n_expected"))
    )

    n_expected = col("n_expected")
    problem = when(n_expected.isNull(), "no_commit").when(col("n_missing") > 0, "gap")
    return (
        lookup(offsets, expected_counts, "xid")
        .groupBy("xid", "n_expected")
        .agg(
            count("*").alias("n_seen"),
            (n_expected - count_if(col("xoffset") < n_expected)).alias("n_missing"),
            F.min("seq").alias("first_seq"),
        )
        .select(
            "xid",
            problem.alias("problem"),
            "n_seen",
            "n_expected",
            "n_missing",
            "first_seq",
        )
        .filter("problem IS NOT NULL")
    )


def _row_versions(changes: DataFrame, stored: DataFrame, table: str) -> DataFrame:
    """Union a dimension's stored rows with its deduplicated changes.

    ``cells`` holds the row's values and ``old`` holds an update's previous values. Both are arrays
    of key-value entries, because rows cannot be grouped by a map.
    """

    def get_dimension_entries(map_column: str) -> Column:
        return map_entries(
            map_filter(map_column, lambda name, _: name.isin(stored.columns))
        )

    old = when(col("operate_type") == "update", get_dimension_entries("old")).alias(
        "old"
    )
    change_versions = deduplicate_messages(
        filter_row_changes(changes, table),
        "row_id",
        "ts",
        get_dimension_entries("data").alias("cells"),
        old,
    )
    cells = map_entries(map_from_arrays(lit(stored.columns), array(*stored.columns)))
    initial_versions = stored.select(col("id").alias("row_id"), cells.alias("cells"))
    versions = change_versions.unionByName(initial_versions, allowMissingColumns=True)
    return versions.withColumn("source_table", lit(table))


def dim_missed_change_check(spark: SparkSession, source: str) -> DataFrame:
    """Detect missed user and item changes by comparing updates' old values to the last known state.

    The last known state is the row's previous change in change order, or its stored row if there
    is no previous change.
    """
    changes = read_all_changes(spark, source)
    users, items = (
        _row_versions(changes, read_table(spark, source, f"dim_{table}"), table)
        for table in ("user_info", "sku_info")
    )
    keys = ["source_table", "row_id"]
    expected = try_element_at(map_from_entries("known"), "column_name")
    return (
        with_window_columns(
            users.unionByName(items), keys, ["ts", "seq"], known=Previous(col("cells"))
        )
        .select("*", inline("old").alias("column_name", "reported"))
        .select("seq", *keys, "column_name", expected.alias("expected"), "reported")
        .filter("NOT expected <=> reported")
    )


def _foreign_key_references() -> Column:
    """Return an array of a changed row's foreign keys, each with its parent table and ID."""
    references = (
        when(
            col("source_table") == child,
            struct(
                lit(column).alias("column_name"),
                lit(parent).alias("parent_table"),
                cell(column).alias("parent_id"),
            ),
        )
        for child, column, parent in FOREIGN_KEYS
    )
    return array_compact(array(*references))


def fact_orphan_check(spark: SparkSession, source: str) -> DataFrame:
    """Check fact table foreign keys in arrival order, as a streaming join would see them.

    A foreign key in a row's first insert is valid if its parent is stored or has already arrived.
    Other keys are reported as ``null_key``, ``late`` (with ``parent_seq``) or ``missing``.
    """
    parent_tables = sorted({parent for _, _, parent in FOREIGN_KEYS})
    tables = sorted({child for child, _, _ in FOREIGN_KEYS}.union(parent_tables))
    insert = struct("seq", _foreign_key_references().alias("pointers"))
    rows = materialize(
        filter_row_changes(read_all_changes(spark, source), *tables)
        .withColumn("insert", when(col("operate_type") == "insert", insert))
        .groupBy("source_table", "row_id")
        .agg(F.min("seq").alias("first_seq"), F.min("insert").alias("insert"))
    )

    # Stored rows predate the feed, so they have no sequence number.
    stored_parents = (
        read_table(spark, source, f"dim_{table}").select(lit(table), "id", lit(None))
        for table in parent_tables
        if f"dim_{table}" in DIMENSION_COLUMNS
    )
    feed_parents = rows.filter(col("source_table").isin(parent_tables)).selectExpr(
        "source_table AS parent_table", "row_id AS parent_id", "first_seq"
    )
    parents = (
        reduce(DataFrame.union, stored_parents, feed_parents)
        .groupBy("parent_table", "parent_id")
        .agg(
            some(isnull("first_seq")).alias("stored"),
            F.min("first_seq").alias("parent_seq"),
        )
    )

    children = rows.select(
        "source_table", "row_id", "insert.seq", inline("insert.pointers")
    )
    status = (
        when(isnull("parent_id"), "null_key")
        .when(isnull("parent_seq"), "missing")
        .otherwise("late")
        .alias("status")
    )
    return (
        lookup(children, parents, "parent_table", "parent_id")
        .filter("(stored OR parent_seq < seq) IS NOT TRUE")
        .select(
            "source_table", "row_id", "column_name", "parent_id", status, "parent_seq"
        )
    )
