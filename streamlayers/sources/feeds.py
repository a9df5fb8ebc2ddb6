"""Batch readers that return the parsed, retained messages of the two raw topics.

Parsing dominates the cost of a report. If ``spark.streamlayers.parsed.dir`` is set, the rows that
the parsing streams wrote to that folder are used instead of their source topic files, even after
those files expire, and only the remaining files are parsed. A parsed layer built from a different
source, or from Kafka, is rejected.
"""

import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_millis

from streamlayers.functions.days import to_local_day
from streamlayers.functions.names import sql_string
from streamlayers.operators.app_log import parse_records, filter_valid_records
from streamlayers.operators.changes import parse_changes
from streamlayers.sinks.tables import read_published
from streamlayers.sources.tables import (
    CHANGE_TOPIC,
    LOG_TOPIC,
    read_messages,
    read_table,
)
from streamlayers.storage import Folder

PARSED_FOLDER_SETTING = "spark.streamlayers.parsed.dir"

# Identifies a topic file and distinguishes it from earlier files with the same name.
FILE_IDENTITY = """concat_ws(' ',
    _metadata.file_name, _metadata.file_size, unix_millis(_metadata.file_modification_time))"""


def get_origin_file(topic: str) -> str:
    """Return the name of the parsed-layer file recording a topic's ``source`` and ``first_seq``."""
    return f"_{topic}_origin.json"


def _read_parsed_topic(
    spark: SparkSession,
    source: str,
    topic: str,
    parse: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    path = spark.conf.get(PARSED_FOLDER_SETTING, None)
    if path is None or not (parsed_folder := Folder(spark, path)).holds(
        get_origin_file(topic)
    ):
        return parse(read_messages(spark, source, topic))
    origin = json.loads(parsed_folder.read_text(get_origin_file(topic)))
    if origin["source"] != Folder(spark, source).path:
        raise ValueError(
            f"{path} holds the messages of {origin['source']}, not those of {source}"
        )

    messages_df = read_table(spark, source, topic)
    schema = parse(messages_df).withColumn("file", lit("")).schema
    parsed_df = spark.read.schema(schema).parquet(f"{path}/{topic}")
    # Safe to collect: there is one row per topic file, and Spark already holds that file listing.
    parsed_files = (
        sql_string(name) for (name,) in parsed_df.select("file").distinct().collect()
    )
    is_parsed = expr(
        f"{FILE_IDENTITY} IN ({', '.join([sql_string(''), *parsed_files])})"
    )
    unparsed_df = messages_df.filter(~is_parsed)
    if origin["first_seq"] is not None:
        unparsed_df = unparsed_df.union(
            messages_df.filter(is_parsed & (col("seq") < origin["first_seq"]))
        )
    return parsed_df.drop("file").unionByName(parse(unparsed_df))


def read_all_records(
    spark: SparkSession, source: str, items: bool = False, zone: str = "UTC"
) -> DataFrame:
    """Read all log topic messages, including their displays and actions if ``items`` is set."""
    records_df = _read_parsed_topic(
        spark, source, LOG_TOPIC, partial(parse_records, items=items)
    )
    return records_df.withColumn("day", to_local_day(col("ts"), zone))


def read_valid_records(
    spark: SparkSession, source: str, items: bool = False, zone: str = "UTC"
) -> DataFrame:
    return filter_valid_records(read_all_records(spark, source, items, zone))


def read_all_changes(spark: SparkSession, source: str) -> DataFrame:
    """Read all change topic messages, including dirty records."""
    return _read_parsed_topic(spark, source, CHANGE_TOPIC, parse_changes)


def get_last_arrival_day(spark: SparkSession, source: str) -> Column:
    """Return the latest arrival day in the app log as a literal column."""
    log_df = read_table(spark, source, LOG_TOPIC)
    return lit(
        log_df.select(to_local_day(unix_millis(F.max("arrived_at")))).first()[0]
    ).cast("string")


def read_first_visit_days(
    spark: SparkSession, source: str, published: str | None = None
) -> DataFrame:
    """Read devices with a known ``first_day`` from ``visitor_state`` or a ``published`` table."""
    if published:
        state_df = read_published(spark, published)
    else:
        state_df = read_table(spark, source, "visitor_state")
    return state_df.filter("first_day != ''").select("mid", "first_day")
