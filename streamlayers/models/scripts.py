"""Bot detection based on page view timing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, when

from streamlayers.functions.days import MINUTE_MS
from streamlayers.operators.sequences import Following, Previous, with_window_columns
from streamlayers.sinks.tables import publish
from streamlayers.sources.feeds import read_valid_records

# Dwell times below this are too short for a human to read the page.
SHORT_DWELL_MS = 1000
# Longer gaps are session boundaries and do not reflect timing within a session.
SESSION_GAP_MS = 30 * MINUTE_MS
# Two durations are close if they differ by at most this fraction of the longer one.
RELATIVE_TOLERANCE = 0.15
# Pseudo-count of human-like events added to each rate's denominator, so that a few page views are
# not enough to flag a device.
SMOOTHING_COUNT = 8


def _smoothed_rate(condition: Column) -> Column:
    """Aggregate the fraction of non-null ``condition`` values that are true, smoothed toward 0."""
    return count_if(condition) / (count(condition) + SMOOTHING_COUNT)


def _is_close(left: Column, right: Column) -> Column:
    return F.abs(left - right) <= RELATIVE_TOLERANCE * greatest(left, right)


def score_devices(records: DataFrame) -> DataFrame:
    """Return one row per device with three bot signals and their maximum as ``score``.

    The signals are the rates of short dwell times, of similar consecutive dwell times, and of
    similar consecutive page view intervals. Volume alone is not a signal, because a placeholder id
    shared by many users also has high volume.
    """
    # Deduplicate by device and timestamp, since resent records would look like perfect repeats.
    is_page_view = ~col("is_start")
    page_views = records.groupBy("mid", when(is_page_view, col("ts")).alias("ts")).agg(
        F.max(when(is_page_view, col("during_ms"))).alias("stay")
    )
    ts, dwell_ms = col("ts"), col("stay")
    with_lag_lead = with_window_columns(
        page_views,
        ["mid"],
        ["ts"],
        previous_ts=Previous(ts),
        next_ts=Following(ts),
        previous_stay=Previous(dwell_ms),
    )
    prev_interval = ts - col("previous_ts")
    next_interval = col("next_ts") - ts
    within_session = (prev_interval <= SESSION_GAP_MS) & (
        next_interval <= SESSION_GAP_MS
    )
    signals = {
        "hurried_share": _smoothed_rate(dwell_ms < SHORT_DWELL_MS),
        "even_stay_share": _smoothed_rate(_is_close(dwell_ms, col("previous_stay"))),
        "even_step_share": _smoothed_rate(
            when(within_session, _is_close(prev_interval, next_interval))
        ),
    }
    return (
        with_lag_lead.groupBy("mid")
        .agg(
            count(ts).alias("n_pages"),
            *(signal.alias(name) for name, signal in signals.items())
        )
        .withColumn("score", greatest(*signals))
    )


def scripted_device_detect(
    spark: SparkSession, source: str, output: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Assign every device a bot score from 0 to 1.

    Devices scoring at least ``threshold`` are flagged ``is_scripted`` so reports can exclude them.
    """
    scores = score_devices(read_valid_records(spark, source))
    flagged = scores.withColumn("is_scripted", col("score") >= threshold)
    return publish(flagged, output, "scripted_devices")
