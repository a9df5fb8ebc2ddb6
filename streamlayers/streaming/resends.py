"""Streaming deduplication of redelivered messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from streamlayers.functions.days import MINUTE_US, arrival_us
from streamlayers.operators.app_log import parse_records, filter_valid_records
from streamlayers.operators.changes import filter_valid_changes, parse_changes
from streamlayers.operators.sequences import Previous, with_window_columns
from streamlayers.operators.skew import value_digest
from streamlayers.sinks.append_log import AppendLog
from streamlayers.sources.tables import CHANGE_TOPIC, LOG_TOPIC
from streamlayers.storage import cached, run_concurrently
from streamlayers.streaming.memory import (
    KeyedStateStore,
    BatchWithState,
    gap_since_last_arrival,
)
from streamlayers.streaming.runner import StreamJob
from streamlayers.streaming.settings import CATCH_UP_SETTINGS, StreamSettings
from streamlayers.streaming.state import (
    add_keyed_stage,
    build_first_arrival_state,
    share_scan_via_shuffle,
)


def _append_without_duplicates(
    output: AppendLog, rows: DataFrame, duplicates: DataFrame, batch_id: int
) -> None:
    # Duplicates are usually few. Caching gives Spark their size, so it can avoid shuffling messages.
    with cached(duplicates.select("seq")) as duplicate_seqs:
        output.append(rows.join(duplicate_seqs, "seq", "left_anti"), batch_id)


def _find_duplicates(
    arrivals: DataFrame, horizon_us: int, is_short_batch: bool
) -> DataFrame:
    """Return rows that arrived within the horizon of the previous row with the same digest.

    In a batch with a short time span, only the first row per digest can be a non-duplicate.
    """
    if is_short_batch:
        by_digest = arrivals.groupBy("digest")
        first_arrivals = by_digest.agg(
            F.min("seq").alias("seq"), gap_since_last_arrival().alias("gap")
        )
        non_duplicates = first_arrivals.filter(
            isnull("gap") | (col("gap") > horizon_us)
        )
        return arrivals.filter("seq IS NOT NULL").join(
            non_duplicates, "seq", "left_anti"
        )
    arrival_time = col("arrival_us")
    with_previous = with_window_columns(
        arrivals, ["digest"], ["seq"], previous_us=Previous(arrival_time)
    )
    return with_previous.filter(arrival_time - col("previous_us") <= horizon_us)


def log_resend_dedup_stream(
    spark: SparkSession,
    source: str,
    settings: StreamSettings = CATCH_UP_SETTINGS,
    horizon_minutes: int = 60,
) -> DataFrame:
    """Drop app-log records whose exact payload was last seen within the horizon.

    Every occurrence, even a dropped one, resets the horizon, so a client stuck in a retry loop
    stays suppressed. Active state holds one digest per recent payload until it is evicted.
    Eviction never affects results, no matter how far arrival times jump forward or backward.
    """
    job = StreamJob(spark, source, settings, "log_resend_dedup")
    output = job.append_log(
        "records", f"seq {job.seq_type}, mid STRING, ts BIGINT, value STRING"
    )
    horizon_us = horizon_minutes * MINUTE_US

    def write_batch(batch: BatchWithState) -> None:
        def write_deduplicated(arrivals: DataFrame) -> None:
            duplicates = _find_duplicates(arrivals, horizon_us, batch.is_brief)
            _append_without_duplicates(output, batch.rows, duplicates, batch.id)

        with cached(batch.sightings.drop("mid", "ts", "value")) as arrivals:
            run_concurrently(
                spark,
                [
                    partial(step, arrivals)
                    for step in (write_deduplicated, batch.remember)
                ],
            )

    records = filter_valid_records(parse_records(job.read(LOG_TOPIC))).select(
        "seq", "mid", "ts", "value", arrival_us(), value_digest().alias("digest")
    )
    KeyedStateStore(job, "dedup", "digest BINARY", horizon_us).add_stage(
        share_scan_via_shuffle(records), write_batch
    )
    job.run()
    return output.read()


def db_resend_dedup_stream(
    spark: SparkSession, source: str, settings: StreamSettings = CATCH_UP_SETTINGS
) -> DataFrame:
    """Deduplicate CDC events replayed when the change feed restarts from an earlier position.

    The deduplication key is the database, transaction ID and offset within the transaction, and
    its state never expires. Events without an ID or offset cannot be identified and are always kept.
    """
    job = StreamJob(spark, source, settings, "db_resend_dedup")
    output = job.append_log(
        "changes",
        f"seq {job.seq_type}, source_table STRING, operate_type STRING, xid STRING, "
        "xoffset BIGINT, value STRING",
    )
    has_dedup_key = isnotnull("xid") & isnotnull("xoffset")

    def write_batch(rows: DataFrame, first_arrivals: DataFrame, batch_id: int) -> None:
        duplicates = rows.filter(has_dedup_key).join(first_arrivals, "seq", "left_anti")
        _append_without_duplicates(output, rows, duplicates, batch_id)

    dedup_keys = ["database", "xid", "xoffset"]
    parsed = filter_valid_changes(parse_changes(job.read(CHANGE_TOPIC)))
    changes = share_scan_via_shuffle(
        parsed.select("seq", *dedup_keys, "source_table", "operate_type", "value")
    )
    state = build_first_arrival_state(changes.filter(has_dedup_key), *dedup_keys)
    add_keyed_stage(job, "dedup", changes, state, write_batch)
    job.run()
    return output.read()
