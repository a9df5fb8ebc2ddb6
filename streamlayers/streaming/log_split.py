"""Jobs that land raw app logs from the collector and split them into detail-layer topics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, regexp_extract

from streamlayers.functions.days import arrival_ms, to_local_date
from streamlayers.operators.app_log import (
    TOPICS,
    filter_invalid_records,
    parse_records,
    select_split_inputs,
    split_messages,
    filter_valid_records,
)
from streamlayers.operators.visitors import repair_flags, update_flag_in_value
from streamlayers.sinks.topics import echo
from streamlayers.sources.tables import LOG_TOPIC, MESSAGE_SCHEMA
from streamlayers.storage import run_concurrently
from streamlayers.streaming.runner import StreamJob
from streamlayers.streaming.settings import CATCH_UP_SETTINGS, StreamSettings
from streamlayers.streaming.state import (
    add_keyed_stage,
    build_first_visit_state,
    share_scan_via_shuffle,
)


def raw_log_landing_stream(
    spark: SparkSession, source: str, settings: StreamSettings = CATCH_UP_SETTINGS
) -> DataFrame:
    """Archive raw app logs byte for byte and forward them to the raw topic.

    Nothing is parsed, so even malformed values are kept for a later backfill. The archive consists
    of text files partitioned by UTC arrival day. Input always comes from the collectors' directory,
    even when Kafka is the destination, and the output directory can serve as the source for the
    other log jobs. Returns the topic's messages and the archived lines.
    """
    job = StreamJob(spark, source, settings, "raw_log_landing")
    archive_path = f"{job.output}/files"
    topic_path = f"{job.output}/{LOG_TOPIC}.parquet"

    messages = job.read_folder(LOG_TOPIC).filter("value IS NOT NULL")
    archive_rows = messages.select(
        to_local_date(arrival_ms()).alias("file_day"), "value"
    )
    file_writer = (
        archive_rows.writeStream.format("text")
        .partitionBy("file_day")
        .option("lineSep", "\n")
    )
    job.add_writer("files", file_writer.option("path", archive_path))
    job.add_writer(
        "topic", messages.writeStream.format("parquet").option("path", topic_path)
    )
    if settings.brokers:
        kafka_messages = messages.withColumns(
            {"topic": lit(LOG_TOPIC), "message_id": col("seq")}
        )
        job.add_stage("kafka", kafka_messages, job.forward)
    job.run()

    topic_messages = spark.read.schema(MESSAGE_SCHEMA).parquet(topic_path)
    # Extract the day from the path, since the partition column only exists once a file is written.
    file_day = regexp_extract("_metadata.file_path", r"/file_day=([^/]+)/[^/]+$", 1)
    lines = spark.read.text(archive_path, lineSep="\n").select(
        lit("file"), file_day, "value"
    )
    return topic_messages.selectExpr(
        "'topic' AS sink", "NULL AS file_day", "value"
    ).union(lines)


class DetailTopics:
    """File and Kafka sinks for a job's start, page and display topics, plus its quarantine.

    ``extra_columns`` maps additional record columns to keep in the file output to their types.
    """

    def __init__(self, job: StreamJob, **extra_columns: str):
        self._job, self._more = job, extra_columns
        columns = [
            f"topic STRING, seq {job.seq_type}, pos INT, mid STRING, is_new STRING",
            "page_id STRING, item STRING, value STRING",
            *map(" ".join, extra_columns.items()),
        ]
        self._topics = job.append_log(
            "topics", ", ".join(columns), partition_by=["topic"]
        )
        self._quarantine = job.side_output("quarantine")

    def publish(
        self, repaired_records: DataFrame, rejected_records: DataFrame, batch_id: int
    ) -> None:
        """Split a batch's repaired records into topics and quarantine the rejected records.

        Kafka and the console read from the written output, so the split runs only once.
        """
        messages = split_messages(
            update_flag_in_value(repaired_records), "seq", *self._more
        )
        writes = [
            partial(self._topics.append, messages, batch_id),
            partial(
                self._quarantine.append, rejected_records.hint("rebalance"), batch_id
            ),
        ]
        run_concurrently(self._job.spark, writes)
        if self._job.settings.brokers or self._job.settings.echo:
            self._pass_on(self._topics.read(batch_id), batch_id)

    def _pass_on(self, messages: DataFrame, batch_id: int) -> None:
        message_id = concat_ws("/", "seq", "pos")
        self._job.forward(messages.withColumn("message_id", message_id), batch_id)
        if self._job.settings.echo:
            for label, topic in TOPICS.items():
                echo(label, messages.filter(col("topic") == topic))

    def read(self) -> DataFrame:
        return self._topics.read()


def log_split_stream(
    spark: SparkSession,
    source: str,
    settings: StreamSettings = CATCH_UP_SETTINGS,
    zone: str = "UTC",
) -> DataFrame:
    """Split the raw app log into three validated topics: launches, page views and displays.

    Each device's new-visitor flag is repaired against its first-visit day, which is computed in
    ``zone`` and never expires from state. Start and page messages contain the whole record; a
    display message contains one display element and its page ID. Invalid rows are quarantined
    instead of failing the job.
    """
    job = StreamJob(spark, source, settings, "log_split")
    topics = DetailTopics(job)

    def write_batch(rows: DataFrame, first_visits: DataFrame, batch_id: int) -> None:
        topics.publish(
            repair_flags(filter_valid_records(rows), first_visits),
            filter_invalid_records(rows),
            batch_id,
        )

    parsed = parse_records(job.read(LOG_TOPIC), zone, items=True)
    records = share_scan_via_shuffle(select_split_inputs(parsed, "seq", "arrived_at"))
    add_keyed_stage(
        job, "split", records, build_first_visit_state(records), write_batch
    )
    job.run()
    return topics.read()
