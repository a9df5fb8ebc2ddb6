"""Event-time page traffic streams: windowed aggregates and bounce detection.

Neither uses a watermark. Arrival times can jump forward or backward by any amount, so a window or
an entry can never be considered final. Both jobs keep updating their result table instead.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    min_by,
    sequence,
    some,
    struct,
    transform,
    when,
    zeroifnull,
)

from streamlayers.functions.days import MINUTE_MS, to_local_date, format_day
from streamlayers.operators.app_log import (
    parse_records,
    classify_timeliness,
    filter_valid_records,
)
from streamlayers.operators.skew import lookup
from streamlayers.operators.visitors import when_claimed_new, repair_flags
from streamlayers.sources.tables import LOG_TOPIC
from streamlayers.storage import run_concurrently
from streamlayers.streaming.runner import StreamJob
from streamlayers.streaming.settings import CATCH_UP_SETTINGS, StreamSettings
from streamlayers.streaming.state import (
    add_keyed_stage,
    flag_first_arrivals,
    share_scan_via_shuffle,
)

_WINDOW_KEYS = ["window_start", "channel", "version"]


def _build_first_seen_state(records: DataFrame, window_ms: int, zone: str) -> DataFrame:
    """Build state with each device's first ``seq`` per ``scope`` (window, flag and claim day).

    The null scope holds the device's first new-visitor claim. Flag repair can merge scopes within
    a window, so a page view also emits a no-op update for every scope its own could merge with.
    """

    def state_entry(claimed: Column, day: Column, seq: Column) -> Column:
        scope = struct(*_WINDOW_KEYS, claimed.alias("claimed"), day.alias("day"))
        return struct(scope.alias("scope"), seq.alias("seq"))

    start = col("window_start")
    seq = col("seq")
    null = lit(None)
    days = sequence(
        to_local_date(start, zone), to_local_date(start + window_ms - 1, zone)
    )
    view_updates = concat(
        array(state_entry(col("claimed"), when_claimed_new(col("day")), seq)),
        array(state_entry(lit("0"), null, null)),
        transform(days, lambda date: state_entry(lit("1"), format_day(date), null)),
    )
    device_updates = array(
        struct(null.alias("scope"), when_claimed_new(seq).alias("seq"))
    )
    updates = concat(
        device_updates, when(col("reason") == "timely", view_updates).otherwise(array())
    )
    return (
        records.select("mid", "day", inline(updates))
        .groupBy("mid", "scope")
        .agg(F.min("seq").alias("seq"), min_by("day", "seq").alias("first_day"))
        .filter("seq IS NOT NULL")
    )


def _get_first_views(state: DataFrame, first_visits: DataFrame) -> DataFrame:
    """Return the ``seq`` of each device's first page view per window and repaired flag."""
    window_state = state.filter("scope IS NOT NULL")
    scopes = window_state.selectExpr("mid", "seq", "scope.*", "true AS may_claim")
    grouped = repair_flags(scopes, first_visits).groupBy(*_WINDOW_KEYS, "is_new", "mid")
    return grouped.agg(F.min("seq").alias("seq"))


def visitor_stats_window_stream(
    spark: SparkSession,
    source: str,
    settings: StreamSettings = CATCH_UP_SETTINGS,
    window_minutes: int = 10,
    zone: str = "UTC",
) -> DataFrame:
    """Aggregate page traffic in tumbling event-time windows by channel, version and repaired flag.

    Records whose event time is more than an hour from their arrival time go to a side output. A
    window is emitted with its first record and updated incrementally. Each device is counted once
    per window, however late its records arrive. First-visit days use the time zone ``zone``.
    """
    job = StreamJob(spark, source, settings, "visitor_stats_window")
    keys = [*_WINDOW_KEYS, "is_new"]
    measures = {
        "page_views": count("*"),
        "entries": count_if("is_entry"),
        "devices": count_if("is_first"),
        "dwell_ms": zeroifnull(F.sum("during_ms")),
    }
    untimely = job.side_output("untimely", "is_new STRING")
    windows = job.result_table(
        "windows",
        "window_start BIGINT, channel STRING, version STRING, is_new STRING, "
        "page_views BIGINT, entries BIGINT, devices BIGINT, dwell_ms BIGINT",
        keys,
        combine={name: f"sum({name})" for name in measures},
    )
    is_timely = col("reason") == "timely"

    def write_batch(batch_df: DataFrame, state: DataFrame, batch_id: int) -> None:
        first_visits = state.filter("scope IS NULL")
        views = repair_flags(batch_df, first_visits)
        flagged = flag_first_arrivals(
            views.filter(is_timely), _get_first_views(state, first_visits)
        )
        deltas = flagged.groupBy(keys).agg(
            *(expr.alias(name) for name, expr in measures.items())
        )
        writes = [
            partial(windows.upsert, deltas, batch_id),
            partial(
                untimely.append, views.filter(~is_timely).hint("rebalance"), batch_id
            ),
        ]
        run_concurrently(spark, writes)

    ts = col("ts")
    window_ms = window_minutes * MINUTE_MS
    repair_cols = ["seq", "mid", "may_claim", "claimed", "day"]
    records = share_scan_via_shuffle(
        filter_valid_records(parse_records(job.read(LOG_TOPIC), zone))
        .filter("NOT is_start OR claimed = '1'")
        .withColumn("window_start", ts - ts % window_ms)
        .withColumn("reason", when(~col("is_start"), classify_timeliness()))
        .withColumn("value", when(~is_timely, col("value")))
        .select(
            *repair_cols,
            *_WINDOW_KEYS,
            "is_entry",
            "during_ms",
            "arrived_at",
            "reason",
            "value",
        )
    )
    add_keyed_stage(
        job,
        "windows",
        records,
        _build_first_seen_state(records, window_ms, zone),
        write_batch,
    )
    job.run()
    return windows.read()


def _time_slot(timeout_ms: int) -> Column:
    return floor(col("ts") / timeout_ms).alias("slot")


def _build_slot_state(pages: DataFrame, timeout_ms: int) -> DataFrame:
    """Build state with the first and last follow-up timestamps per device and time slot.

    Slots are ``timeout_ms`` wide, so an entry's timeout spans the end of its own slot and the
    start of the next. Both are flagged as ``awaited``.
    """
    is_entry = col("is_entry")
    slot = _time_slot(timeout_ms)
    slots = explode(sequence(slot, slot + is_entry.cast("int"))).alias("slot")
    follow_up_ts = when(~is_entry, col("ts"))
    return (
        pages.select("*", slots)
        .groupBy("mid", "slot")
        .agg(
            F.min(follow_up_ts).alias("first_ts"),
            F.max(follow_up_ts).alias("last_ts"),
            some(is_entry).alias("awaited"),
        )
    )


def _flag_followed_entries(
    entries: DataFrame, slots: DataFrame, timeout_ms: int
) -> DataFrame:
    """Add ``is_followed`` using two lookups, regardless of how many events the device has."""
    current_slot = slots.select("mid", "slot", "last_ts")
    next_slot = slots.selectExpr("mid", "slot - 1 AS slot", "first_ts")
    slotted = entries.select("*", _time_slot(timeout_ms))
    joined = lookup(
        lookup(slotted, current_slot, "mid", "slot"), next_slot, "mid", "slot"
    )
    ts = col("ts")
    is_followed = (col("last_ts") >= ts) | (col("first_ts") <= ts + timeout_ms)
    return joined.select(
        *entries.columns, is_followed.eqNullSafe(True).alias("is_followed")
    )


def bounce_detect_stream(
    spark: SparkSession,
    source: str,
    settings: StreamSettings = CATCH_UP_SETTINGS,
    patience_seconds: int = 60,
) -> DataFrame:
    """Detect entry page views that bounced, to identify underperforming landing pages.

    An entry bounces unless its device opens a follow-up page within ``patience_seconds``. Only
    timely page records count. An entry is written to ``bounces`` on arrival and retracted when its
    follow-up arrives, however late.
    """
    job = StreamJob(spark, source, settings, "bounce_detect")
    schema = (
        f"seq {job.seq_type}, mid STRING, ts BIGINT, page_id STRING, channel STRING"
    )
    bounces = job.result_table("bounces", schema, ["seq", "mid", "ts"])
    timeout_ms = patience_seconds * 1000

    def write_batch(batch_df: DataFrame, slots: DataFrame, batch_id: int) -> None:
        new_entries = _flag_followed_entries(
            batch_df.filter("is_entry"), slots, timeout_ms
        )
        # Use the state to limit the read to the devices and time range that may need retractions.
        affected_slots = slots.filter("awaited AND first_ts IS NOT NULL")
        min_ts, max_ts = affected_slots.agg(
            F.min("first_ts") - timeout_ms, F.max("last_ts")
        ).first()
        in_range = col("ts").between(min_ts, max_ts)
        candidates = bounces.read(batch_id, affected_slots.select("mid")).filter(
            in_range
        )
        retractions = _flag_followed_entries(candidates, slots, timeout_ms).filter(
            "is_followed"
        )
        bounces.upsert(
            new_entries.filter("NOT is_followed"), batch_id, retracted=retractions
        )

    pages = share_scan_via_shuffle(
        filter_valid_records(parse_records(job.read(LOG_TOPIC)))
        .filter("NOT is_start AND coalesce(page_id, last_page_id) IS NOT NULL")
        .filter(classify_timeliness() == "timely")
        .select("seq", "mid", "ts", "page_id", "channel", "is_entry")
    )
    add_keyed_stage(
        job,
        "detect",
        pages,
        _build_slot_state(pages, timeout_ms),
        write_batch,
        ordered=False,
    )
    job.run()
    return bounces.read()
