"""Batch jobs that load and validate the routing rules and backfill change events."""

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    exists,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from streamlayers.functions.days import arrival_day
from streamlayers.functions.names import camel_case, to_partition_value
from streamlayers.operators.routing import (
    ANALYTIC,
    DIMENSION,
    FACT,
    OPERATIONS,
    RULE_KEY_COLUMNS,
    SINK_TYPES,
    parse_rules,
    may_match_rules,
    rule_column_names,
    outcome,
    route,
    build_rule_history,
    get_active_rules,
    snapshot,
    with_rule,
)
from streamlayers.sinks.dimension_store import (
    COLUMN_FAMILY,
    COLUMN_TYPE,
    DimensionStore,
)
from streamlayers.sinks.sink_tables import SinkTable, build_sink_tables
from streamlayers.sinks.tables import resolve_output_folder, publish
from streamlayers.sources.feeds import read_all_changes
from streamlayers.sources.rules import read_edits, read_rules, require_rules
from streamlayers.sources.tables import RULE_COLUMNS
from streamlayers.storage import run_concurrently, create_temp_folder

log = logging.getLogger(__name__)


def route_config_load(
    spark: SparkSession, source: str, camel: bool = True
) -> DataFrame:
    """Return the active routing rule for each source table and operation.

    If ``camel`` is true, column names are converted to camel case for applications that map them
    to objects. Raises an error if the rules table is empty.
    """
    rules = get_active_rules(require_rules(spark, source))
    return rules.toDF(*map(camel_case, rules.columns)) if camel else rules


def _build_rule_checks() -> dict[str, Column]:
    has_rule_key = isnotnull("source_table") & isnotnull("operate_type")
    latest_rule_no = F.max("rule_no").over(Window.partitionBy(RULE_KEY_COLUMNS))
    return {
        "no_source": isnull("source_table"),
        "bad_operation": isnull("operate_type")
        | ~col("operate_type").isin(*OPERATIONS),
        "bad_sink_type": isnull("sink_type") | ~col("sink_type").isin(*SINK_TYPES),
        "no_sink_table": isnull("sink_table"),
        "no_columns": size("listed") == 0,
        "padded_column": exists("listed", lambda name: name != trim(name)),
        "repeated_column": array_size(rule_column_names()) > size("listed"),
        "key_not_listed": (col("sink_type") == DIMENSION) & ~col("key_listed"),
        "superseded": has_rule_key & (col("rule_no") < latest_rule_no),
    }


def route_config_check(spark: SparkSession, source: str) -> DataFrame:
    """Validate the routing rules, since a typo in a rule silently drops changes.

    Returns one row per rule and failed check, including superseded rules. An empty result means
    that all checks passed.
    """
    checks = _build_rule_checks()
    return (
        parse_rules(read_rules(spark, source))
        .withColumns(checks)
        .unpivot(["rule_no", *RULE_KEY_COLUMNS], list(checks), "problem", "applies")
        .filter("applies")
        .select("rule_no", "problem", *RULE_KEY_COLUMNS)
    )


def dim_table_setup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    dimension_schema: str | None = None,
) -> DataFrame:
    """Create a deployment's dimension tables and return their column definitions.

    Each table is defined by its earliest insert rule. A table whose primary key is not among its
    columns is skipped with a warning, and existing tables are left unchanged.
    """
    definition = struct("listed", "key_column", "key_listed", "sink_extend")
    table_definitions = (
        parse_rules(require_rules(spark, source))
        .filter("usable AND operate_type = 'insert'")
        .filter(col("sink_type") == DIMENSION)
        .groupBy("sink_table")
        .agg(min_by(definition, "rule_no").alias("rule"))
        .select("sink_table", "rule.*")
    )

    rules = table_definitions.collect()
    for rule in rules:
        if not rule.key_listed:
            log.warning(
                "Skipped %r: key %r is not listed", rule.sink_table, rule.key_column
            )
    store = DimensionStore(
        spark, f"{resolve_output_folder(spark, output)}/dimensions", dimension_schema
    )
    created = store.create_missing(
        build_sink_tables(rule for rule in rules if rule.key_listed)
    )
    log.info("Created in schema %s: %s", store.schema, created)

    is_key = col("column_name") == col("key_column")
    return (
        table_definitions.filter("key_listed")
        .select("*", posexplode("listed").alias("pos", "column_name"))
        .select(
            "sink_table",
            "pos",
            "column_name",
            lit(COLUMN_TYPE).alias("column_type"),
            is_key.alias("is_key"),
            when(~is_key, COLUMN_FAMILY).alias("family"),
            coalesce("sink_extend", lit("")).alias("table_options"),
        )
    )


def fact_tables_backfill(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild the fact and analytic tables from retained changes, partitioned by arrival day.

    Changes are parsed and routed once into a staging table partitioned by rule, so each sink table
    reads only its own partitions. Returns the written tables unpivoted to one row per cell.
    """
    output = resolve_output_folder(spark, output)
    active_rules = parse_rules(get_active_rules(require_rules(spark, source)))
    rules = snapshot(
        active_rules.filter(col("usable") & (col("sink_type") != DIMENSION))
    )
    rule_rows = sorted(rules.collect(), key=lambda rule: rule.rule_no)

    metadata_columns = ["_seq", "_arrival_day", "_rule_no"]
    routed = (
        route(read_all_changes(spark, source), rules)
        .filter("outcome = 'routed'")
        .select("seq", arrival_day(), "rule.rule_no", "cells")
        .toDF(*metadata_columns, "cells")
    )
    staged = publish(
        routed, create_temp_folder(spark, "staging"), "routed", ["_rule_no"]
    )

    def rebuild_table(sink_type: str, table: SinkTable) -> DataFrame:
        sink = (sink_type, table.name)
        rule_ids = [
            rule.rule_no
            for rule in rule_rows
            if (rule.sink_type, rule.sink_table) == sink
        ]
        table_df = staged.filter(col("_rule_no").isin(rule_ids))
        table_df = table_df.select(*metadata_columns, *table.cells_to_columns())
        written = publish(
            table_df, output, f"{sink_type}/{table.folder}", ["_arrival_day"]
        )
        return written.select(
            *metadata_columns, table.columns_to_cells().alias("cells")
        )

    rebuild_tasks = [
        partial(rebuild_table, sink_type, table)
        for sink_type in (FACT, ANALYTIC)
        for table in build_sink_tables(
            rule for rule in rule_rows if rule.sink_type == sink_type
        )
    ]
    backfilled = reduce(
        DataFrame.union, run_concurrently(spark, rebuild_tasks) or [staged]
    )
    return (
        backfilled.join(broadcast(rules), col("_rule_no") == col("rule_no"))
        .withColumn("column_name", explode("listed"))
        .selectExpr(
            "_seq AS seq",
            "sink_type",
            "sink_table",
            "_arrival_day AS arrival_day",
            "column_name",
            "cells[column_name] AS cell",
        )
    )


def db_change_quarantine(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine the changes that routing rejects, with their raw text, for repair and replay.

    The table is partitioned by reason, which is the first that applies: ``not_json``,
    ``no_table``, ``no_data``, ``empty_data``, ``unrouted`` or ``no_key``.
    """
    outcomes = route(
        read_all_changes(spark, source), get_active_rules(read_rules(spark, source))
    )
    rejected = outcomes.filter("outcome != 'routed'").select(
        "seq", "reason", *RULE_KEY_COLUMNS, "value"
    )
    return publish(rejected, output, "db_change_quarantine", ["reason"])


def route_edit_backfill(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the past changes that must be replayed after a rule edit, partitioned by sink.

    A change needs replaying if the final rule routes it and the rule active on arrival did not
    route it, used a different sink, or listed different columns.
    """
    history = snapshot(
        build_rule_history(read_rules(spark, source), read_edits(spark, source))
    )
    edited_rules = history.filter("replaced_at IS NULL AND edit_no IS NOT NULL").select(
        *RULE_COLUMNS
    )
    changes = read_all_changes(spark, source).filter(may_match_rules(edited_rules))
    routed = route(changes, edited_rules).filter("outcome = 'routed'")

    old_rule, new_rule = col("was"), col("rule")
    sink_changed = (old_rule["sink_type"] != new_rule["sink_type"]) | (
        old_rule["sink_table"] != new_rule["sink_table"]
    )
    reason = (
        when(outcome(old_rule) != "routed", "newly_routed")
        .when(sink_changed, "new_sink")
        .when(
            sort_array(old_rule["listed"]) != sort_array(new_rule["listed"]),
            "new_columns",
        )
    )
    summary_columns = ["seq", "reason", "sink_type", "sink_table", "kept"]
    to_replay = (
        with_rule(routed, history, "was")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .select(*summary_columns, "operate_type", "ts", "row_key", "payload")
        .withColumn("sink", to_partition_value("sink_table"))
    )
    return publish(
        to_replay, output, "route_edit_backfill", ["sink_type", "sink"]
    ).select(summary_columns)
