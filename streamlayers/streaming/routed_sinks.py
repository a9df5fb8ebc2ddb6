"""Sinks for the routing jobs, and periodic reloading of their routing rules."""

import time
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, isnull, lit, when

from streamlayers.functions.names import to_partition_value
from streamlayers.operators.changes import parse_changes
from streamlayers.operators.routing import (
    ANALYTIC,
    DIMENSION,
    FACT,
    parse_rules,
    route,
    build_rule_history,
    snapshot,
)
from streamlayers.sinks.append_log import AppendLog
from streamlayers.sinks.dimension_store import DimensionStore
from streamlayers.sinks.sink_tables import SinkTable, build_sink_tables
from streamlayers.sinks.tables import publish, read_published
from streamlayers.sources.rules import read_edits, require_rules
from streamlayers.storage import cached, run_concurrently
from streamlayers.streaming.runner import StreamJob


def open_dimension_store(job: StreamJob) -> DimensionStore:
    return DimensionStore(
        job.spark, f"{job.output}/dimensions", job.settings.dimension_schema
    )


def _rule_sort_key(rule: Row) -> tuple:
    """Order rules for defining a table: inserts first, then loaded rules before edits."""
    return rule.operate_type != "insert", rule.rule_no is None, rule.rule_no


def get_target_tables(rules: DataFrame, sink_type: str) -> list[SinkTable]:
    """Return the tables of ``sink_type`` targeted by at least one usable rule."""
    usable_rules = parse_rules(snapshot(rules)).filter(
        col("usable") & (col("sink_type") == sink_type)
    )
    if sink_type == DIMENSION:
        usable_rules = usable_rules.filter("key_listed")
    return build_sink_tables(sorted(usable_rules.collect(), key=_rule_sort_key))


class RoutedSinks:
    """All sinks of a routing job.

    ``routed`` stores messages partitioned by sink; for facts, each partition acts as the topic.
    Dimension changes are also merged into the store, and analytic rows appended to their tables.
    """

    def __init__(self, job: StreamJob):
        self._job = job
        self._dimensions = open_dimension_store(job)
        self._analytic: dict[SinkTable, AppendLog] = {}
        self.set_aside = job.side_output("set_aside", "edit_no BIGINT")
        self.routed = job.append_log(
            "routed",
            f"seq {job.seq_type}, sink_type STRING, sink_table STRING, operate_type STRING, "
            "row_key STRING, kept STRING, payload STRING, edit_no BIGINT, sink STRING",
            partition_by=["sink_type", "sink"],
        )

    def prepare(self, rules: DataFrame) -> None:
        """Ensure that every target table in the rules exists and has the listed columns."""
        self._dimensions.open(get_target_tables(rules, DIMENSION))
        self._analytic = {
            table: self._open(table) for table in get_target_tables(rules, ANALYTIC)
        }

    def _open(self, table: SinkTable) -> AppendLog:
        schema = ", ".join([f"_seq {self._job.seq_type}", *table.column_definitions()])
        return self._job.append_log(f"analytic/{table.folder}", schema)

    def write(self, messages: DataFrame, batch_id: int, rules: DataFrame) -> None:
        """Route a micro-batch of raw messages once and write the result to all sinks."""
        sink_type = col("sink_type")
        is_routed = isnull("reason")
        edit_no = col("rule.edit_no") if "edit_no" in rules.columns else lit(None)
        change_columns = ["seq", "arrived_at", "ts", "operate_type"]
        route_columns = [
            "reason",
            "sink_type",
            "sink_table",
            "row_key",
            "kept",
            "payload",
        ]
        routing_results = route(parse_changes(messages), rules).select(
            *change_columns,
            *route_columns,
            to_partition_value("sink_table").alias("sink"),
            edit_no.cast("bigint").alias("edit_no"),
            when(sink_type != FACT, col("cells")).alias("cells"),
            when(~is_routed, col("value")).alias("value"),
        )

        # Without the rebalance, every task would write a small file for every sink.
        routed = routing_results.filter(is_routed).hint(
            "rebalance", "sink_type", "sink"
        )
        facts = routing_results.filter(sink_type == FACT).select(
            "sink_table", "payload", "seq"
        )
        writes = [
            partial(
                self._dimensions.merge,
                routing_results.filter(sink_type == DIMENSION),
                batch_id,
            ),
            partial(self.routed.append, routed, batch_id),
            partial(
                self.set_aside.append, routing_results.filter(~is_routed), batch_id
            ),
            partial(
                self._job.forward, facts.toDF("topic", "value", "message_id"), batch_id
            ),
        ]
        for table, sink in self._analytic.items():
            table_changes = routing_results.filter(
                (sink_type == ANALYTIC) & (col("sink_table") == table.name)
            )
            rows = table_changes.select(
                col("seq").alias("_seq"), *table.cells_to_columns()
            )
            writes.append(partial(sink.append, rows.hint("rebalance"), batch_id))
        with cached(routing_results):
            run_concurrently(self._job.spark, writes)


class RefreshingRules:
    """Routing rules and their edits, reloaded periodically while a job runs.

    Each version is saved to the checkpoint directory before use. A batch replayed after a failure
    reuses its original version, which keeps its outputs consistent.
    """

    def __init__(self, job: StreamJob, sinks: RoutedSinks, refresh_seconds: int):
        self._job = job
        self._sinks = sinks
        self._refresh_seconds = refresh_seconds
        self._next_refresh = time.monotonic()
        self._last_begun = job.last_begun_batch()
        self._history: DataFrame | None = None
        with suppress(FileNotFoundError):
            self._use(snapshot(read_published(job.spark, f"{job.checkpoint}/rules")))

    def for_batch(self, batch_id: int) -> DataFrame:
        is_refresh_due = (
            batch_id > self._last_begun and time.monotonic() >= self._next_refresh
        )
        if is_refresh_due or self._history is None:
            self._refresh()
        self._last_begun = batch_id
        return self._history

    def _refresh(self) -> None:
        spark, source = self._job.spark, self._job.source
        latest_history = snapshot(
            build_rule_history(require_rules(spark, source), read_edits(spark, source))
        )
        if self._history is None or set(latest_history.collect()) != set(
            self._history.collect()
        ):
            publish(latest_history, self._job.checkpoint, "rules")
            self._use(latest_history)
        self._next_refresh = time.monotonic() + self._refresh_seconds

    def _use(self, history: DataFrame) -> None:
        self._sinks.prepare(history)
        self._history = history
