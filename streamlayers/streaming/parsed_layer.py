"""Streaming jobs that persist both topics in parsed form, so batch jobs can skip parsing.

Run both jobs on the batch jobs' source directory with the same output directory, and set
``spark.streamlayers.parsed.dir`` to that output directory.
"""

import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from streamlayers.operators.app_log import parse_records
from streamlayers.operators.changes import parse_changes
from streamlayers.sources.feeds import FILE_IDENTITY, get_origin_file
from streamlayers.sources.tables import CHANGE_TOPIC, LOG_TOPIC
from streamlayers.storage import Folder
from streamlayers.streaming.runner import StreamJob
from streamlayers.streaming.settings import CATCH_UP_SETTINGS, StreamSettings

JOB_NAME = "parsed_layer"


def _keep(
    job: StreamJob, topic: str, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Write parsed messages to Parquet, recording each one's input file for file sources."""
    messages = job.read(topic)
    output_dir = Folder(job.spark, job.output)
    if job.settings.brokers:
        origin = {"source": f"Kafka at {job.settings.brokers}"}
    else:
        origin = {
            "source": Folder(job.spark, job.source).path,
            "first_seq": job.first_seq(topic),
        }
        messages = messages.withColumn("file", expr(FILE_IDENTITY))
    if not output_dir.holds(get_origin_file(topic)):
        output_dir.create(topic)
        output_dir.write_text(get_origin_file(topic), json.dumps(origin))
    elif json.loads(output_dir.read_text(get_origin_file(topic))) != origin:
        raise ValueError(
            f"{job.output} was begun with another source or start position"
        )

    parsed = parse(messages)
    path = f"{job.output}/{topic}"
    job.add_writer(topic, parsed.writeStream.format("parquet").option("path", path))
    job.run()
    return job.spark.read.schema(parsed.schema).parquet(path)


def log_parse_stream(
    spark: SparkSession, source: str, settings: StreamSettings = CATCH_UP_SETTINGS
) -> DataFrame:
    """Persist every app-log message, valid or not, with all its fields as typed columns.

    Returns the columns that identify and classify each message.
    """
    job = StreamJob(spark, source, settings, JOB_NAME)
    parsed = _keep(job, LOG_TOPIC, partial(parse_records, items=True))
    return parsed.select(
        "seq", "fault", "mid", "uid", "claimed", "ts", "day", "is_start", "page_id"
    )


def db_parse_stream(
    spark: SparkSession, source: str, settings: StreamSettings = CATCH_UP_SETTINGS
) -> DataFrame:
    """Persist every CDC event, valid or not, with its envelope and row data as typed columns.

    Returns the columns that identify and classify each message.
    """
    job = StreamJob(spark, source, settings, JOB_NAME)
    parsed = _keep(job, CHANGE_TOPIC, parse_changes)
    return parsed.select(
        "seq", "fault", "source_table", "operate_type", "ts", "xid", "row_id"
    )
