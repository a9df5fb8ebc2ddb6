"""Data quality reports for the log and change feeds: arrival lag, schema and completeness."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    explode,
    inline,
    isnull,
    lit,
    map_entries,
    parse_json,
    split,
    struct,
    transform,
    try_variant_get,
    when,
)

from streamlayers.functions.days import (
    HOUR_MS,
    MINUTE_MS,
    arrival_day,
    arrival_ms,
    to_local_date,
    format_day,
    utc_midnight,
)
from streamlayers.functions.json_text import json_type_of, mask_json_values
from streamlayers.operators.changes import filter_valid_changes
from streamlayers.operators.parsing import with_parsed_body
from streamlayers.operators.routing import parse_rules, get_active_rules
from streamlayers.operators.sequences import RunningSum, with_window_columns
from streamlayers.operators.skew import lookup
from streamlayers.sources.feeds import read_all_changes, read_valid_records
from streamlayers.sources.rules import read_rules
from streamlayers.sources.tables import (
    CHANGE_TOPIC,
    LOG_TOPIC,
    read_messages,
    read_table,
)
from streamlayers.storage import materialize

# Nesting levels flattened per job. The first job covers a typical record; later jobs go deeper.
FIRST_LEVELS, FURTHER_LEVELS = 5, 20


def _lag_counts(topic: str, df: DataFrame, event_time_ms: Column) -> DataFrame:
    return df.groupBy(
        lit(topic).alias("topic"),
        arrival_day().alias("arrival_day"),
        (arrival_ms() - event_time_ms).alias("lag"),
    ).agg(count("*").alias("n"), count("ts").alias("n_timed"))


def arrival_lag_report(spark: SparkSession, source: str) -> DataFrame:
    """Report how long a stream must wait for late data, per topic and arrival day.

    Lag is arrival time minus event time. Percentiles are exact and are computed from a running
    count over the distinct lags, so no task has to hold a whole day of data.
    """
    keys = ["topic", "arrival_day"]
    log_counts = _lag_counts(LOG_TOPIC, read_valid_records(spark, source), col("ts"))
    change_counts = _lag_counts(
        CHANGE_TOPIC,
        filter_valid_changes(read_all_changes(spark, source)),
        col("ts") * 1000,
    )
    counts = materialize(log_counts.union(change_counts))
    ranked = with_window_columns(counts, keys, ["lag"], rank=RunningSum(col("n_timed")))
    totals = counts.groupBy(keys).agg(F.sum("n_timed").alias("total"))

    lag = col("lag")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(when(col("rank") * 100 >= col("total") * percent, lag))

    return (
        lookup(ranked, totals, *keys)
        .groupBy(keys)
        .agg(
            F.sum("n").alias("n_rows"),
            count_rows_where(lag.isNull()).alias("n_untimed"),
            count_rows_where(lag < 0).alias("n_ahead"),
            count_rows_where(lag > MINUTE_MS).alias("n_over_minute"),
            count_rows_where(lag > HOUR_MS).alias("n_over_hour"),
            percentile(50).alias("p50_ms"),
            percentile(99).alias("p99_ms"),
            F.max(lag).alias("max_ms"),
        )
    )


def _expand_json_nodes(nodes: DataFrame) -> DataFrame:
    """Replace each JSON ``node`` with its type (``kind``) and add a row per field or element."""
    node, null = col("node"), lit(None)

    def build_row(path_suffix: Column, node: Column, kind: Column) -> Column:
        path = concat("path", path_suffix)
        return struct(path.alias("path"), node.alias("node"), kind.alias("kind"))

    def build_child(path_suffix: Column, value: Column) -> Column:
        return build_row(path_suffix, coalesce(value, parse_json(lit("null"))), null)

    fields = map_entries(try_variant_get(node, "$", "MAP<STRING, VARIANT>"))
    elements = try_variant_get(node, "$", "ARRAY<VARIANT>")
    children = coalesce(
        transform(
            fields,
            lambda field: build_child(concat(lit("."), field["key"]), field["value"]),
        ),
        transform(elements, lambda element: build_child(lit("[]"), element)),
        array(),
    )
    parent = array(
        build_row(lit(""), null.cast("variant"), coalesce("kind", json_type_of(node)))
    )
    return nodes.select("first_seq", "records", inline(concat(parent, children)))


def log_field_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the app log by counting the occurrences of each JSON path and type.

    Records are first grouped by shape (their text with all values masked). Only the distinct
    shapes are parsed and flattened, several nesting levels per job.
    """
    shapes = (
        read_messages(spark, source, LOG_TOPIC)
        .groupBy(mask_json_values(col("value")).alias("value"))
        .agg(count("*").alias("records"), F.min("seq").alias("first_seq"))
    )
    roots = (
        with_parsed_body(shapes, "ts STRING")
        .filter("body IS NOT NULL")
        .selectExpr(
            "first_seq", "records", "'$' AS path", "try_parse_json(value) AS node"
        )
    )
    levels = []
    pending = roots.withColumn("kind", lit(None).cast("string"))
    while not levels or not pending.isEmpty():
        for _ in range(FURTHER_LEVELS if levels else FIRST_LEVELS):
            pending = _expand_json_nodes(pending)
        visited = materialize(pending)
        levels.append(visited.filter("kind IS NOT NULL AND path != '$'").drop("node"))
        pending = visited.filter("kind IS NULL")

    # first_seq uniquely identifies a shape.
    per_shape = (
        reduce(DataFrame.union, levels)
        .groupBy("path", "kind", "first_seq", "records")
        .agg(F.sum("records").alias("n_values"))
    )
    return per_shape.groupBy("path", "kind").agg(
        F.sum("n_values").alias("n_values"),
        F.sum("records").alias("n_records"),
        F.min("first_seq").alias("first_seq"),
    )


def landing_topic_reconcile(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the collector files with the log topic to find missing or duplicated lines.

    Only days present in both are compared. A topic value containing newlines counts as multiple
    lines, as it does in the files.
    """
    files = read_table(spark, source, "app_log_files").withColumnRenamed(
        "file_day", "date"
    )
    # The files' date range is pushed down to the topic scan to skip data outside it.
    start_time = files.select(utc_midnight(F.min("date"))).scalar()
    end_time = files.select(utc_midnight(date_add(F.max("date"), 1))).scalar()
    topic = (
        read_table(spark, source, LOG_TOPIC)
        .filter((col("arrived_at") >= start_time) & (col("arrived_at") < end_time))
        .withColumn("date", to_local_date(arrival_ms()))
    )
    # Small enough to broadcast: at most one row per calendar day.
    common_dates = (
        files.select("date").distinct().join(topic.select("date").distinct(), "date")
    )
    common_dates = broadcast(common_dates)

    file_rows = files.join(common_dates, "date", "left_semi").distinct()
    topic_rows = topic.join(common_dates, "date", "left_semi")
    lines = file_rows.selectExpr("date", "value AS line", "true AS in_file").union(
        topic_rows.select("date", explode(split("value", "\n")), lit(False))
    )
    in_file = col("in_file")
    return (
        lines.groupBy(format_day(col("date")).alias("day"), "line")
        .agg(
            count_if(in_file).alias("file_copies"),
            count_if(~in_file).alias("topic_copies"),
        )
        .filter("file_copies != topic_copies")
    )


def db_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Detect schema drift between the source database and the routing rules.

    A column is ``listed`` if it appears in both the change feed and a rule, ``dropped`` if it
    appears only in the feed, and ``never_seen`` if it appears only in a rule.
    """
    keys = ["source_table", "column_name"]
    observed_columns = (
        filter_valid_changes(read_all_changes(spark, source))
        .select("seq", "source_table", explode("data").alias("column_name", "held"))
        .groupBy(keys)
        .agg(
            count("*").alias("n_named"),
            count("held").alias("n_filled"),
            F.min("seq").alias("first_seq"),
        )
    )
    rule_columns = (
        parse_rules(get_active_rules(read_rules(spark, source)))
        .filter("usable")
        .selectExpr(
            "source_table", "explode(listed) AS column_name", "true AS is_listed"
        )
        .distinct()
    )
    status = (
        when(isnull("n_named"), "never_seen")
        .when(col("is_listed"), "listed")
        .otherwise("dropped")
    )
    return (
        observed_columns.join(rule_columns, keys, "full")
        .select(*keys, status.alias("status"), "n_named", "n_filled", "first_seq")
        .fillna(0, ["n_named", "n_filled"])
    )
