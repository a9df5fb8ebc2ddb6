"""Route CDC events to sinks using a table of routing rules.

A rule maps a (source table, operation) pair to one sink table and lists the columns to keep. If
several rules share the same pair, the last one loaded is active.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    isnotnull,
    lead,
    lit,
    map_filter,
    map_keys,
    max_by,
    split,
    struct,
    try_element_at,
    when,
)

from streamlayers.functions.json_text import may_contain_any
from streamlayers.operators.changes import data_json

# The values of sink_type: fact topic, dimension table and analytic table.
FACT, DIMENSION, ANALYTIC = SINK_TYPES = ("kafka", "hbase", "clickhouse")
OPERATIONS = ("insert", "update", "delete")
DEFAULT_KEY_COLUMN = "id"

RULE_KEY_COLUMNS = ["source_table", "operate_type"]

# Rules are maintained by hand. More rows than this means that the wrong table is being read.
MAX_RULES = 100_000
# Searching a message for more table names than this takes longer than parsing it.
MAX_SEARCHED_TABLES = 16


class RulesError(ValueError):
    """Raised when the routing rules are missing or invalid."""


def snapshot(rules: DataFrame) -> DataFrame:
    """Collect a snapshot of the rules, checking that it is small enough to broadcast."""
    arrow_table = rules.limit(MAX_RULES + 1).toArrow()
    if arrow_table.num_rows > MAX_RULES:
        raise RulesError(f"Found more than {MAX_RULES} routing rules")
    return rules.sparkSession.createDataFrame(arrow_table, rules.schema)


def rule_column_names() -> Column:
    """Split ``sink_columns`` on commas and drop empty names, without trimming or deduplicating."""
    return array_remove(split("sink_columns", ","), "")


def parse_rules(rules: DataFrame) -> DataFrame:
    """Add the derived columns ``listed``, ``key_column``, ``key_listed`` and ``usable``."""
    is_known_sink = col("sink_type").isin(*SINK_TYPES).eqNullSafe(True)
    derived_columns = {
        "listed": coalesce(array_distinct(rule_column_names()), array()),
        "key_column": coalesce("sink_pk", lit(DEFAULT_KEY_COLUMN)),
        "usable": is_known_sink & isnotnull("sink_table") & isnotnull("sink_columns"),
    }
    key_listed = array_contains("listed", col("key_column"))
    return rules.withColumns(derived_columns).withColumn("key_listed", key_listed)


def get_active_rules(rules: DataFrame) -> DataFrame:
    """Return the rule with the highest ``rule_no`` for each source table and operation."""
    latest = max_by(struct(*rules.columns), "rule_no").alias("rule")
    return (
        rules.dropna(subset=RULE_KEY_COLUMNS)
        .groupBy(RULE_KEY_COLUMNS)
        .agg(latest)
        .select("rule.*")
    )


def build_rule_history(rules: DataFrame, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 rule history, each version valid over [``edited_at``, ``replaced_at``).

    Initial versions have a null ``edited_at`` and current versions have a null ``replaced_at``.
    Versions that never took effect are dropped.
    """
    edit_window = Window.partitionBy(RULE_KEY_COLUMNS).orderBy("edited_at", "edit_no")
    return (
        get_active_rules(rules)
        .unionByName(edits.dropna(subset=RULE_KEY_COLUMNS), allowMissingColumns=True)
        .withColumn("replaced_at", lead("edited_at").over(edit_window))
        .filter("(edited_at = replaced_at) IS NOT TRUE")
    )


def may_match_rules(rules: DataFrame) -> Column:
    """Build a cheap prefilter on raw messages that passes every change matching a rule."""
    tables = {
        rule.source_table
        for rule in snapshot(rules.dropna(subset=RULE_KEY_COLUMNS)).collect()
    }
    return (
        may_contain_any(*sorted(tables))
        if len(tables) <= MAX_SEARCHED_TABLES
        else lit(True)
    )


def with_rule(changes: DataFrame, rules: DataFrame, name: str = "rule") -> DataFrame:
    """Add each change's parsed rule as a struct column, or null if no rule matches.

    ``rules`` is either the active rules or the output of ``build_rule_history``. With a history,
    each change gets the version active at its arrival time. The rules are broadcast to avoid
    shuffling the changes.
    """
    rule = col(name)
    arrived_at = col("arrived_at")
    join_conditions = [col(column) == rule[column] for column in RULE_KEY_COLUMNS]
    if "replaced_at" in rules.columns:
        join_conditions.append(
            rule["edited_at"].isNull() | (arrived_at >= rule["edited_at"])
        )
        join_conditions.append(
            rule["replaced_at"].isNull() | (arrived_at < rule["replaced_at"])
        )
    rule_structs = parse_rules(snapshot(rules)).select(struct("*").alias(name))
    return changes.join(broadcast(rule_structs), join_conditions, "left")


def _row_key(rule: Column) -> Column:
    return when(rule["key_listed"], try_element_at("data", rule["key_column"]))


def outcome(rule: Column) -> Column:
    """Classify a parsed message under ``rule`` as dirty, unrouted, no_key or routed."""
    return (
        when(isnotnull("fault"), "dirty")
        .when(~rule["usable"].eqNullSafe(True), "unrouted")
        .when((rule["sink_type"] == DIMENSION) & _row_key(rule).isNull(), "no_key")
        .otherwise("routed")
    )


def route(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the matching ``rule`` and exactly one ``outcome`` to every parsed message, valid or not.

    Routed changes get ``sink_type``, ``sink_table``, ``row_key`` and the non-null columns listed in
    the rule: as names (``kept``), as a string map (``cells``) and as JSON (``payload``). All other
    rows get a ``reason``.
    """
    rule = col("rule")
    is_routed = col("outcome") == "routed"
    projected_data = map_filter(
        "data",
        lambda name, value: value.isNotNull() & array_contains(rule["listed"], name),
    )
    projected_names = array_intersect(rule["listed"], map_keys("cells"))
    routed_columns = {
        "sink_type": rule["sink_type"],
        "sink_table": rule["sink_table"],
        "row_key": _row_key(rule),
        "kept": array_join(projected_names, ","),
        "payload": data_json(map_keys("cells")),
    }
    return (
        with_rule(changes, rules)
        .withColumn("outcome", outcome(rule))
        .withColumn("cells", when(is_routed, projected_data))
        .withColumns(
            {name: when(is_routed, value) for name, value in routed_columns.items()}
        )
        .withColumn("reason", when(~is_routed, coalesce("fault", "outcome")))
    )
