"""Streams based on each device's first visit: flag repair with state TTL, and daily uniques."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from streamlayers.functions.days import HOUR_US, arrival_us
from streamlayers.operators.app_log import parse_records, filter_valid_records
from streamlayers.operators.sequences import Following, Previous, with_window_columns
from streamlayers.operators.skew import lookup
from streamlayers.operators.visitors import (
    new_visitor_claim,
    when_claimed_new,
    repair_flags_as_of,
    repaired_flag,
)
from streamlayers.sources.tables import LOG_TOPIC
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
    filter_first_arrivals,
    share_scan_via_shuffle,
)


def _with_first_claim_per_session(rows: DataFrame, idle_us: int) -> DataFrame:
    """Add ``first``, the first new-visitor claim in the session, even if it is in a later row."""
    arrival = col("arrival_us")
    claim = new_visitor_claim()
    gaps = with_window_columns(
        rows,
        ["mid"],
        ["seq"],
        previous_us=Previous(arrival),
        next_claim=Following(claim),
    )
    is_session_start = isnull("previous_us") | (arrival - col("previous_us") > idle_us)
    # Wrap the claim in a struct so that a session without one still overrides the previous session.
    session = when(
        is_session_start, struct(coalesce(claim, "next_claim").alias("first"))
    )
    marked = gaps.select(*rows.columns, session.alias("spell"))
    forward_filled = with_window_columns(
        marked, ["mid"], ["seq"], running_spell=Previous(col("spell"))
    )
    first_claim = coalesce("spell", "running_spell")["first"]
    return forward_filled.select(*rows.columns, first_claim.alias("first"))


def _with_first_claim_per_batch(rows: DataFrame, idle_us: int) -> DataFrame:
    """Add ``first`` without sorting, for a batch too short to contain an idle timeout."""
    stored_claim = F.min(when(isnull("seq"), new_visitor_claim()))
    batch_claim = F.min(when(isnotnull("seq"), new_visitor_claim()))
    first_claim = coalesce(
        when(gap_since_last_arrival() <= idle_us, stored_claim), batch_claim
    )
    return lookup(rows, rows.groupBy("mid").agg(first_claim.alias("first")), "mid")


def visitor_flag_expiring_stream(
    spark: SparkSession,
    source: str,
    settings: StreamSettings = CATCH_UP_SETTINGS,
    zone: str = "UTC",
    idle_hours: int = 72,
) -> DataFrame:
    """Repair new-visitor flags, keeping state only for recently active devices.

    The trade-off is that a device idle for more than ``idle_hours`` of arrival time can count as
    new again. Expiry depends only on the device's own arrivals, so neither the wall clock nor a
    bad timestamp from another device affects the result.
    """
    job = StreamJob(spark, source, settings, "visitor_flag_expiring")
    output = job.append_log(
        "repaired", f"seq {job.seq_type}, mid STRING, is_new STRING, first_day STRING"
    )
    idle_us = idle_hours * HOUR_US

    def write_batch(batch: BatchWithState) -> None:
        # Treat a stored first-visit day as an extra claim that precedes the device's new rows.
        is_stored_claim = isnull("seq") & isnotnull("day")
        claimed = when(is_stored_claim, "1").otherwise(col("claimed"))
        rows = batch.sightings.withColumn("claimed", claimed)
        add_first_claim = (
            _with_first_claim_per_batch
            if batch.is_brief
            else _with_first_claim_per_session
        )
        with cached(add_first_claim(rows, idle_us)) as sessionized:
            writes = [
                partial(
                    output.append,
                    repair_flags_as_of(sessionized.filter("seq IS NOT NULL")),
                    batch.id,
                ),
                partial(
                    batch.remember, sessionized.withColumn("day", col("first.day"))
                ),
            ]
            run_concurrently(spark, writes)

    parsed = filter_valid_records(parse_records(job.read(LOG_TOPIC), zone))
    records = share_scan_via_shuffle(
        parsed.select("seq", arrival_us(), "mid", "claimed", "day")
    )
    KeyedStateStore(job, "repair", "mid STRING, day STRING", idle_us).add_stage(
        records, write_batch
    )
    job.run()
    return output.read()


def unique_visitor_stream(
    spark: SparkSession,
    source: str,
    settings: StreamSettings = CATCH_UP_SETTINGS,
    zone: str = "UTC",
) -> DataFrame:
    """Deduplicate entry pages by device and day, so that each row is one daily unique visitor.

    The first entry to arrive is kept, however late it is, and is emitted with the repaired
    new-visitor flag.
    """
    job = StreamJob(spark, source, settings, "unique_visitors")
    output = job.append_log(
        "entries",
        f"mid STRING, day STRING, seq {job.seq_type}, ts BIGINT, page_id STRING, channel STRING, "
        "is_new STRING",
    )

    def write_batch(rows: DataFrame, first_seen: DataFrame, batch_id: int) -> None:
        first_entries = filter_first_arrivals(
            rows.filter("is_entry"), first_seen.filter("scope != 'claims'")
        )
        first_visits = first_seen.filter("scope = 'claims'").select("mid", "first_day")
        is_new = repaired_flag(col("day"), col("first_day"))
        output.append(
            lookup(first_entries, first_visits, "mid").withColumn("is_new", is_new),
            batch_id,
        )

    records = share_scan_via_shuffle(
        filter_valid_records(parse_records(job.read(LOG_TOPIC), zone))
        .filter("ts IS NOT NULL AND (is_entry OR claimed = '1')")
        .select("mid", "day", "seq", "ts", "page_id", "channel", "claimed", "is_entry")
    )
    # A single aggregation tracks both a device's first claim and its first entry of each day.
    scopes = array(when_claimed_new(lit("claims")), when(col("is_entry"), col("day")))
    state = (
        records.withColumn("scope", explode(scopes))
        .filter("scope IS NOT NULL")
        .groupBy("mid", "scope")
        .agg(F.min("seq").alias("seq"), min_by("day", "seq").alias("first_day"))
    )
    add_keyed_stage(job, "filter", records, state, write_batch)
    job.run()
    return output.read()
