"""Batch jobs that build current snapshots, history tables and audit trails from the CDC feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    map_contains_key,
    max_by,
    struct,
    try_element_at,
    when,
)

from streamlayers.functions.names import to_partition_value
from streamlayers.operators.changes import (
    cell,
    change_order,
    filter_valid_changes,
    data_json,
    is_delete,
    filter_by_operation,
    filter_row_changes,
)
from streamlayers.operators.sequences import (
    Following,
    Previous,
    RunningSum,
    with_window_columns,
)
from streamlayers.operators.skew import deduplicate_messages
from streamlayers.sinks.tables import publish
from streamlayers.sources.feeds import read_all_changes
from streamlayers.sources.tables import DIMENSION_COLUMNS, read_table

USER_COLUMNS = [name for name in DIMENSION_COLUMNS["dim_user_info"] if name != "id"]
TRACKED_USER_COLUMNS = ("user_level", "nick_name", "gender")


def _last_write(column: str) -> Column:
    """Build an aggregate for the latest change that sets a column, with its value in ``content``."""
    sets_column = (col("operate_type") != "update") | map_contains_key("data", column)
    content = when(~is_delete(), cell(column)).alias("content")
    return F.max(when(sets_column, struct("ts", "seq", content)))


def dim_patch_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge a change feed that may contain partial updates into the user dimension.

    An update sets only the columns it includes, an insert sets all columns, and a delete clears
    them. The last write therefore wins for each column, so a single aggregation is enough.
    """
    last_writes = struct(
        *(_last_write(column).alias(column) for column in USER_COLUMNS)
    )
    patches = (
        filter_row_changes(read_all_changes(spark, source), "user_info")
        .groupBy(col("row_id").alias("id"))
        .agg(
            max_by(is_delete(), change_order()).alias("deleted"),
            last_writes.alias("writes"),
        )
    )

    def apply_patch(column: str) -> Column:
        write = col("writes")[column]
        return (
            when(write.isNull(), col(column)).otherwise(write["content"]).alias(column)
        )

    users = read_table(spark, source, "dim_user_info").join(patches, "id", "full")
    merged = users.filter("deleted IS NOT TRUE").select(
        "id", *map(apply_patch, USER_COLUMNS)
    )
    return publish(merged, output, "dim_user_info")


def dim_full_load_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert a full load into the user dimension and report the drift for each row.

    Each row's ``action`` is ``added``, ``corrected``, ``confirmed`` or ``untouched``. A load may
    be incomplete, so stored rows that are missing from it are kept.
    """
    loaded_rows = (
        filter_by_operation(
            filter_row_changes(read_all_changes(spark, source), "user_info"),
            "bootstrap-insert",
        )
        .groupBy(col("row_id").alias("id"))
        .agg(max_by(struct(*map(cell, USER_COLUMNS)), change_order()).alias("loaded"))
    )
    stored_rows = read_table(spark, source, "dim_user_info").select(
        "id", struct(*USER_COLUMNS).alias("stored")
    )

    loaded, stored = col("loaded"), col("stored")
    action = (
        when(loaded.isNull(), "untouched")
        .when(stored.isNull(), "added")
        .when(loaded.eqNullSafe(stored), "confirmed")
        .otherwise("corrected")
    )
    merged = (
        stored_rows.join(loaded_rows, "id", "full")
        .withColumn("merged", coalesce(loaded, stored))
        .select("id", "merged.*", action.alias("action"))
    )
    return publish(merged, output, "dim_user_info")


def dim_user_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each user's level, nickname and gender.

    A version starts when a tracked column changes and ends at the next version or a delete.
    Timestamps are epoch seconds and ``valid_to`` is exclusive. A stored row is the first version
    and has a null ``valid_from``.
    """
    # The outer struct distinguishes a deleted user (null tracked values) from no previous row.
    tracked = when(~is_delete(), struct(*map(cell, TRACKED_USER_COLUMNS)))
    change_states = (
        filter_row_changes(read_all_changes(spark, source), "user_info")
        .filter("ts IS NOT NULL")
        .groupBy(col("row_id").alias("user_id"), "ts")
        .agg(max_by(struct(tracked.alias("tracked")), "seq").alias("state"))
    )
    initial_states = read_table(spark, source, "dim_user_info").select(
        col("id").alias("user_id"),
        struct(struct(*TRACKED_USER_COLUMNS).alias("tracked")).alias("state"),
    )
    states = change_states.unionByName(initial_states, allowMissingColumns=True)

    transitions = (
        with_window_columns(states, ["user_id"], ["ts"], earlier=Previous(col("state")))
        .filter("NOT state.tracked <=> earlier.tracked")
        .select("user_id", "ts", "state.tracked")
    )
    starts_version = isnotnull("tracked")
    versioned = with_window_columns(
        transitions,
        ["user_id"],
        ["ts"],
        valid_to=Following(col("ts")),
        version=RunningSum(starts_version.cast("int")),
    )
    history = versioned.filter(starts_version).selectExpr(
        "user_id", "CAST(version AS INT)", "tracked.*", "ts AS valid_from", "valid_to"
    )
    return publish(history, output, "dim_user_history")


def source_table_mirror(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reconstruct the source database from the change feed, without using routing rules.

    Each row holds the JSON data of its latest change in change order. Rows whose latest change is
    a delete are excluded.
    """
    current_rows = (
        filter_row_changes(read_all_changes(spark, source))
        .withColumn(
            "change", struct("ts", "seq", "operate_type", data_json().alias("payload"))
        )
        .groupBy("source_table", "row_id")
        .agg(F.max("change").alias("last"), count("*").alias("n_changes"))
        .select("source_table", "row_id", "last.*", "n_changes")
        .filter(~is_delete())
        .select(
            "source_table",
            "row_id",
            "seq",
            "ts",
            "operate_type",
            "n_changes",
            "payload",
        )
    )
    with_partition = current_rows.withColumn(
        "source", to_partition_value("source_table")
    )
    return publish(with_partition, output, "source_table_mirror", ["source"]).drop(
        "source"
    )


def db_column_audit(spark: SparkSession, source: str) -> DataFrame:
    """Build an audit trail of old and new values, with one row per changed column per update.

    Only columns in the update's ``old`` map are included. Resent messages are deduplicated.
    """
    changed_columns = (
        filter_by_operation(
            filter_valid_changes(read_all_changes(spark, source)), "update"
        )
        .select("*", explode("old").alias("column_name", "old_value"))
        .withColumn("new_value", try_element_at("data", "column_name"))
        .filter("NOT old_value <=> new_value")
    )
    audit_columns = (
        "source_table",
        "row_id",
        "ts",
        "column_name",
        "old_value",
        "new_value",
    )
    return deduplicate_messages(changed_columns, *audit_columns).select(
        "seq", *audit_columns
    )
