"""Streaming job runner that manages sources, sinks, checkpoints and restarts."""

import json
import logging
import re
import uuid
from collections.abc import Callable, Sequence
from time import sleep

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from streamlayers.session import configure_state_store
from streamlayers.sinks.append_log import AppendLog
from streamlayers.sinks.keyed_table import KeyedTable
from streamlayers.sinks.topics import send_to_kafka
from streamlayers.sources.tables import read_table, repartition_for_parsing
from streamlayers.sources.topics import (
    find_out_of_order_file,
    read_file_stream,
    build_kafka_options,
    kafka_stream,
    parse_start_position,
)
from streamlayers.storage import Folder, get_scratch_path
from streamlayers.streaming.handover import BatchMetadataLog
from streamlayers.streaming.settings import StreamSettings

log = logging.getLogger(__name__)

BatchWriter = Callable[[DataFrame, int], None]

# Default micro-batch size for a backlog when no batch limit is set, in file bytes or Kafka records.
STEP_BYTES_PER_CORE = 64 << 20
STEP_RECORDS_PER_CORE = 500_000

_AQE_ENABLED_SETTING = "spark.sql.adaptive.enabled"
_CHECKPOINT_ID = "_checkpoint_id"
_OWNER = "_owner"


class StreamJob:
    """A job's sources, sinks and stages. Each stage is a streaming query with a checkpoint."""

    def __init__(
        self, spark: SparkSession, source: str, settings: StreamSettings, name: str
    ):
        self.spark = spark
        self.source = source
        self.settings = settings
        self.name = name
        self.output = settings.output or get_scratch_path(spark, name)
        self.checkpoint = settings.checkpoint or f"{self.output}/checkpoint"
        self.seq_type = "STRING" if settings.brokers else "BIGINT"
        self._cores = spark.sparkContext.defaultParallelism
        # Each layer of stages reads the output of the previous layer.
        self._layers: list[list[DataStreamWriter]] = [[]]
        self._claim_output()
        self._sent = BatchMetadataLog(spark, f"{self.checkpoint}/sent")

    def _claim_output(self) -> None:
        """Refuse the output of another checkpoint, whose batches would pass for this one's."""
        checkpoint_dir = Folder(self.spark, self.checkpoint)
        output_dir = Folder(self.spark, self.output)
        if not checkpoint_dir.holds(_CHECKPOINT_ID):
            checkpoint_dir.write_text(_CHECKPOINT_ID, uuid.uuid4().hex)
        owner = f"{self.name} {checkpoint_dir.read_text(_CHECKPOINT_ID)}"
        if not output_dir.holds(_OWNER):
            output_dir.write_text(_OWNER, owner)
        elif output_dir.read_text(_OWNER) != owner:
            raise ValueError(
                f"{self.output} was written by another job or with another checkpoint"
            )

    def read(self, topic: str) -> DataFrame:
        """Stream a raw topic from Kafka if brokers are set, otherwise from its directory."""
        settings = self.settings
        if settings.brokers:
            start = settings.start_position or "latest"
            limit = settings.batch_limit or STEP_RECORDS_PER_CORE * self._cores
            options = build_kafka_options(
                settings.brokers, topic, self.name, start, limit
            )
            return kafka_stream(self.spark, options)
        messages = self.read_folder(topic)
        # Only a catch-up run has bounded input, so only then can a small input be assumed to stay small.
        if settings.until_caught_up:
            return repartition_for_parsing(
                messages, scan=read_table(self.spark, self.source, topic)
            )
        return messages

    def read_folder(self, topic: str) -> DataFrame:
        """The messages in a raw topic's folder, from the start position on."""
        start_seq = self.first_seq(topic)
        start_filter = lit(True) if start_seq is None else col("seq") >= start_seq
        backlog = read_table(self.spark, self.source, topic).filter(start_filter)
        limits = self._file_limits(topic, backlog)
        return read_file_stream(self.spark, self.source, topic, **limits).filter(
            start_filter
        )

    def _file_limits(self, topic: str, backlog: DataFrame) -> dict[str, int]:
        """Return per-trigger rate limits. Out-of-order files must be read in a single batch."""
        if limit := self.settings.batch_limit:
            should_check_order = (
                self.last_begun_batch() < 0 and self.settings.check_order
            )
            if should_check_order and (
                out_of_order_file := find_out_of_order_file(backlog)
            ):
                raise ValueError(
                    f"{out_of_order_file} may be read after a file with later messages; "
                    "work off this backlog without a batch limit"
                )
            return {"maxFilesPerTrigger": limit}
        max_bytes = STEP_BYTES_PER_CORE * self._cores
        is_large = Folder(self.spark, self.source).size(f"{topic}.parquet") > max_bytes
        return (
            {"maxBytesPerTrigger": max_bytes}
            if is_large and not find_out_of_order_file(backlog)
            else {}
        )

    def first_seq(self, topic: str) -> int | None:
        """The lowest ``seq`` that the start position admits from a topic's folder, if it sets one.

        ``latest`` and a time are looked up once and saved. If nothing has arrived since that time
        yet, a live job waits for it, and one that only catches up takes nothing.
        """
        start = parse_start_position(self.settings.start_position or "earliest")
        if isinstance(start, dict):
            raise ValueError("Offsets are a start position only on Kafka")
        if start == "earliest" or isinstance(start, int):
            return None if start == "earliest" else start
        start_dir = Folder(self.spark, f"{self.checkpoint}/start")
        seq = col("seq")
        while not start_dir.holds(topic):
            backlog = read_table(self.spark, self.source, topic)
            start_filter = (
                lit(False) if start == "latest" else col("arrived_at") >= start
            )
            start_seq, next_seq = backlog.agg(
                F.min(when(start_filter, seq)), F.max(seq) + 1
            ).first()
            if start == "latest" or start_seq is not None:
                start_dir.write_text(
                    topic, json.dumps(next_seq if start_seq is None else start_seq)
                )
            elif self.settings.until_caught_up:
                return next_seq
            else:
                sleep(self.settings.checkpoint_seconds)
        return json.loads(start_dir.read_text(topic))

    def next_layer(self) -> None:
        """Start a new layer whose stages can read the output of the stages added so far."""
        self._layers.append([])

    def append_log(
        self, name: str, columns: str, partition_by: Sequence[str] = ()
    ) -> AppendLog:
        """Create an append-only sink."""
        return AppendLog(self.spark, f"{self.output}/{name}", columns, partition_by)

    def side_output(self, name: str, *extra_columns: str) -> AppendLog:
        """Create a dead-letter sink for raw messages and their rejection ``reason``."""
        columns = (
            f"seq {self.seq_type}, arrived_at TIMESTAMP, reason STRING, value STRING"
        )
        return self.append_log(name, ", ".join([columns, *extra_columns]))

    def result_table(
        self, name: str, columns: str, keys: Sequence[str], **merge_options
    ) -> KeyedTable:
        """Create an upsert sink with one row per key."""
        path = f"{self.output}/{name}"
        compaction_threshold = self.settings.fold_every
        table = KeyedTable(
            self.spark,
            path,
            columns,
            keys,
            fold_every=compaction_threshold,
            **merge_options,
        )
        table.share()
        return table

    def forward(self, messages: DataFrame, batch_id: int) -> None:
        """Publish a batch of (``topic``, ``value``, ``message_id``) rows to Kafka, if configured.

        A fully published batch is skipped on replay.
        """
        if self.settings.brokers and not self._sent.includes(batch_id):
            send_to_kafka(messages, self.settings.brokers)
            self._sent.write(batch_id)

    def add_writer(self, name: str, writer: DataStreamWriter) -> None:
        """Add a stage that writes to a built-in Spark sink."""
        self._layers[-1].append(
            writer.option("checkpointLocation", f"{self.checkpoint}/{name}")
        )

    def add_stage(self, name: str, rows: DataFrame, batch_writer: BatchWriter) -> None:
        """Add a stage that calls ``batch_writer`` with each micro-batch of ``rows`` and its ID."""

        def write_with_aqe(batch: DataFrame, batch_id: int) -> None:
            # Stateful streaming disables adaptive query execution, but joins within a batch need it.
            session = batch.sparkSession
            previous_aqe = session.conf.get(_AQE_ENABLED_SETTING)
            session.conf.set(
                _AQE_ENABLED_SETTING, self.spark.conf.get(_AQE_ENABLED_SETTING)
            )
            try:
                batch_writer(batch, batch_id)
            finally:
                session.conf.set(_AQE_ENABLED_SETTING, previous_aqe)

        self.add_writer(
            name, rows.writeStream.outputMode("update").foreachBatch(write_with_aqe)
        )

    def last_begun_batch(self) -> int:
        """Return the highest micro-batch ID started by any stage in any run, or -1 if none."""
        offset_files = Folder(self.spark, self.checkpoint).find("*/offsets/[0-9]*")
        return max(
            (int(re.search(r"/(\d+)", name)[1]) for name in offset_files), default=-1
        )

    def run(self) -> None:
        """Run the stages until they are caught up or stopped, restarting after a failure."""
        configure_state_store(self.spark)
        for restarts_left in range(self.settings.max_restarts, -1, -1):
            try:
                return self._run_once()
            except StreamingQueryException:
                if not restarts_left:
                    raise
                log.exception("%s failed; restarts left: %d", self.name, restarts_left)
                sleep(self.settings.restart_delay_seconds)

    def _run_once(self) -> None:
        if self.settings.until_caught_up:
            for layer in self._layers:
                _run_stages(
                    [stage.trigger(availableNow=True) for stage in layer], until=all
                )
        else:
            interval = f"{self.settings.checkpoint_seconds} seconds"
            stages = [stage for layer in self._layers for stage in layer]
            _run_stages(
                [stage.trigger(processingTime=interval) for stage in stages], until=any
            )


def _run_stages(
    stages: list[DataStreamWriter], until: Callable[[list[bool]], bool]
) -> None:
    """Run stages concurrently until all, or any, terminate. If one fails, stop the others."""
    queries = []
    try:
        for stage in stages:
            queries.append(stage.start())
        while not until([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
