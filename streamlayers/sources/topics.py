"""Streaming readers for raw topics, returning ``seq`` (arrival order), ``arrived_at`` and ``value``.

Jobs use ``seq`` only for comparisons, so a source may use any orderable type. The only requirement
is that every value in a micro-batch is higher than those in earlier micro-batches.
"""

import json
import re
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag

from streamlayers.session import configure, get_kafka_client_options
from streamlayers.sources.tables import MESSAGE_SCHEMA
from streamlayers.storage import Folder


def parse_start_position(text: str) -> str | int | datetime | dict:
    """Parse ``earliest``, ``latest``, a ``seq``, a timestamp (UTC by default) or Kafka offsets."""
    try:
        if text in ("earliest", "latest"):
            return text
        if re.fullmatch(r"-?\d+|\{.*\}", text, re.DOTALL):
            return json.loads(text)
        timestamp = datetime.fromisoformat(text.replace("Z", "+00:00"))
        return timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)
    except ValueError:
        raise ValueError(f"Unknown start position: {text}") from None


def read_file_stream(
    spark: SparkSession, source: str, topic: str, **rate_limits: int
) -> DataFrame:
    """Stream a topic stored as Parquet files, processing the oldest files first."""
    reader = configure(spark).readStream.schema(MESSAGE_SCHEMA).options(**rate_limits)
    name = f"{topic}.parquet"
    # The file source accepts a folder or a glob pattern, but not the path of a single file.
    pattern = f"{{{name}}}" if Folder(spark, source).holds_file(name) else name
    return reader.parquet(f"{source}/{pattern}")


def find_out_of_order_file(topic_df: DataFrame) -> str | None:
    """Return a file, if any, that breaks ``seq`` order in an incremental, oldest-first read."""
    file_stats_df = topic_df.groupBy(
        "_metadata.file_path", "_metadata.file_modification_time"
    ).agg(F.min("seq").alias("lowest"), F.max("seq").alias("highest"))
    # Files with the same modification time may be read in any order, so assume the worst case.
    mtime_window = Window.orderBy("file_modification_time", desc("lowest"))
    flagged_df = file_stats_df.withColumn(
        "is_behind", col("lowest") < lag("highest").over(mtime_window)
    )
    out_of_order_row = flagged_df.filter("is_behind").first()
    return out_of_order_row and out_of_order_row.file_path


def build_kafka_options(
    brokers: str,
    topic: str,
    group_prefix: str,
    start_position: str,
    records_per_batch: int | None = None,
) -> dict[str, str]:
    """Build Kafka reader options. Offsets are checkpointed; the group only labels the consumer."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "groupIdPrefix": group_prefix,
    }
    start = parse_start_position(start_position)
    if isinstance(start, int):
        raise ValueError("Kafka has no seq to start from; give offsets or a time")
    if isinstance(start, datetime):
        options["startingTimestamp"] = str(round(start.timestamp() * 1000))
        options["startingOffsetsByTimestampStrategy"] = "latest"
    else:
        options["startingOffsets"] = start_position
    if records_per_batch:
        options["maxOffsetsPerTrigger"] = str(records_per_batch)
    return options


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    Kafka orders records only within a partition, so ``seq`` is a fixed-width string that sorts by
    micro-batch, then broker timestamp, partition and offset. In a stream, ``current_timestamp`` is
    the batch timestamp from the checkpoint, so a replayed batch gets the same values.
    """
    return records_df.selectExpr(
        "format_string('%013d-%013d-%06d-%019d', unix_millis(current_timestamp()), "
        "unix_millis(`timestamp`), `partition`, `offset`) AS seq",
        "`timestamp` AS arrived_at",
        "CAST(value AS STRING) AS value",
    )


def kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Read a Kafka topic as a stream. Requires Spark's Kafka connector on the classpath."""
    reader = (
        configure(spark)
        .readStream.format("kafka")
        .options(**get_kafka_client_options(spark))
    )
    # Use all cores for parsing, even if the topic has few partitions.
    reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
    return from_kafka_records(reader.options(**options).load())
