"""Change data capture (CDC) jobs that validate changes and route them to facts and dimensions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    isnull,
    lit,
    map_values,
    when,
)

from streamlayers.operators.changes import parse_changes
from streamlayers.operators.routing import (
    DEFAULT_KEY_COLUMN,
    DIMENSION,
    parse_rules,
    may_match_rules,
    route,
    get_active_rules,
    snapshot,
)
from streamlayers.sinks.dimension_store import DimensionStore
from streamlayers.sinks.sink_tables import SinkTable
from streamlayers.sinks.topics import echo
from streamlayers.sources.rules import require_rules
from streamlayers.sources.tables import CHANGE_TOPIC, DIMENSION_COLUMNS, read_table
from streamlayers.storage import cached, run_concurrently
from streamlayers.streaming.routed_sinks import (
    RefreshingRules,
    RoutedSinks,
    open_dimension_store,
    get_target_tables,
)
from streamlayers.streaming.runner import StreamJob
from streamlayers.streaming.settings import CATCH_UP_SETTINGS, StreamSettings

ECHO_LABEL = "mysql"


def db_change_intake_stream(
    spark: SparkSession, source: str, settings: StreamSettings = CATCH_UP_SETTINGS
) -> DataFrame:
    """Parse the change topic and separate valid changes from invalid ones.

    The output is partitioned by ``status``, which is ``clean`` or the reason a row is invalid.
    Returns the valid changes.
    """
    job = StreamJob(spark, source, settings, "db_change_intake")
    path = f"{job.output}/changes"
    changes = parse_changes(job.read(CHANGE_TOPIC)).select(
        "seq",
        "source_table",
        "operate_type",
        "ts",
        "row_id",
        array_size(array_compact(map_values("data"))).alias("n_members"),
        "value",
        coalesce("fault", lit("clean")).alias("status"),
    )
    file_writer = changes.writeStream.format("parquet").partitionBy("status")
    job.add_writer("intake", file_writer.option("path", path))
    if settings.echo:
        parsed = changes.filter("status != 'not_json'")
        job.add_stage("echo", parsed, lambda batch, _: echo(ECHO_LABEL, batch))
    job.run()
    return (
        spark.read.schema(changes.schema)
        .parquet(path)
        .filter("status = 'clean'")
        .drop("status")
    )


def db_change_route_stream(
    spark: SparkSession, source: str, settings: StreamSettings = CATCH_UP_SETTINGS
) -> DataFrame:
    """Route changes to fact topics, dimension tables and analytic tables.

    Rules are read once at startup and list the columns to keep. Every message is either routed or
    rejected with a reason. Returns the routed changes.
    """
    rules = require_rules(spark, source)
    job = StreamJob(spark, source, settings, "db_change_route")
    sinks = RoutedSinks(job)
    sinks.prepare(rules)
    write_batch = partial(sinks.write, rules=snapshot(get_active_rules(rules)))
    job.add_stage("route", job.read(CHANGE_TOPIC), write_batch)
    job.run()
    return sinks.routed.read().drop("edit_no", "sink")


def db_route_refresh_stream(
    spark: SparkSession,
    source: str,
    settings: StreamSettings = CATCH_UP_SETTINGS,
    refresh_seconds: int = 0,
) -> DataFrame:
    """Route changes using rules that can be edited without restarting the job.

    Each change uses the rule that was active when it arrived, so edits are never retroactive.
    Rules are reloaded before every micro-batch, or at most every ``refresh_seconds``. Returns the
    outcome of each valid change and the rule edit that determined it.
    """
    require_rules(spark, source)
    job = StreamJob(spark, source, settings, "db_route_refresh")
    sinks = RoutedSinks(job)
    rules = RefreshingRules(job, sinks, refresh_seconds)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write(batch, batch_id, rules.for_batch(batch_id))

    job.add_stage("route", job.read(CHANGE_TOPIC), write_batch)
    job.run()

    routed = sinks.routed.read().selectExpr(
        "seq", "edit_no", "'routed' AS outcome", "sink_type", "sink_table", "kept"
    )
    rejected = sinks.set_aside.read().selectExpr("seq", "edit_no", "reason AS outcome")
    valid_unrouted = rejected.filter("outcome IN ('unrouted', 'no_key')")
    return routed.unionByName(valid_unrouted, allowMissingColumns=True)


def _bootstrap_dimension_store(job: StreamJob, rules: DataFrame) -> DimensionStore:
    """Open the store with every dimension table in the rules and load the stored dimensions."""
    tables = {table.name: table for table in get_target_tables(rules, DIMENSION)}
    for name, columns in DIMENSION_COLUMNS.items():
        table = tables.get(name, SinkTable(name, (), DEFAULT_KEY_COLUMN))
        tables[name] = table.with_columns(columns)
    store = open_dimension_store(job)
    store.open(tables.values())
    loads = [
        partial(
            store.load,
            name,
            read_table(job.spark, job.source, name),
            DEFAULT_KEY_COLUMN,
        )
        for name in DIMENSION_COLUMNS
    ]
    run_concurrently(job.spark, loads)
    return store


def dim_upsert_stream(
    spark: SparkSession, source: str, settings: StreamSettings = CATCH_UP_SETTINGS
) -> DataFrame:
    """Upsert source database changes into the dimension tables, keeping one current row per key.

    The first run loads the stored dimensions. For each key, the latest routed change in change
    order wins, regardless of arrival order. Changes without a key are quarantined. Returns the
    store's contents, one row per non-null cell.
    """
    rules = require_rules(spark, source)
    job = StreamJob(spark, source, settings, "dim_upsert")
    quarantine = job.side_output("quarantine")
    store = _bootstrap_dimension_store(job, rules)
    has_key = isnull("reason")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            writes = [
                partial(store.merge, batch.filter(has_key), batch_id),
                partial(
                    quarantine.append,
                    batch.filter(~has_key).hint("rebalance"),
                    batch_id,
                ),
            ]
            run_concurrently(spark, writes)

    active_rules = parse_rules(get_active_rules(rules))
    dimension_rules = snapshot(
        active_rules.filter(col("usable") & (col("sink_type") == DIMENSION))
    )
    changes = parse_changes(
        job.read(CHANGE_TOPIC).filter(may_match_rules(dimension_rules))
    )
    dimension_changes = route(changes, dimension_rules).filter(
        "outcome IN ('routed', 'no_key')"
    )
    store_columns = ["seq", "ts", "operate_type", "sink_table", "row_key", "cells"]
    quarantine_columns = [
        "arrived_at",
        "reason",
        when(~has_key, col("value")).alias("value"),
    ]
    job.add_stage(
        "merge",
        dimension_changes.select(*store_columns, *quarantine_columns),
        write_batch,
    )
    job.run()
    return store.cells()
