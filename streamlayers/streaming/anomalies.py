"""Anomaly detection on the hourly volume and dirty-row ratio of the log and change topics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    percentile,
    sequence,
    sqrt,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
)

from streamlayers.functions.days import HOUR_MS, arrival_ms
from streamlayers.operators.app_log import parse_records
from streamlayers.operators.changes import parse_changes
from streamlayers.sources.tables import CHANGE_TOPIC, LOG_TOPIC
from streamlayers.storage import cached
from streamlayers.streaming.memory import batch_time
from streamlayers.streaming.runner import StreamJob
from streamlayers.streaming.settings import CATCH_UP_SETTINGS, StreamSettings

SERIES_KEYS = ["topic", "route"]
COUNT_COLUMNS = ["n_rows", "n_dirty"]
ALL_ROUTES = "*"

# Days of history a series needs before its hours are scored.
WARM_UP_DAYS = 3
# On a large feed even a small change is statistically significant, so alerts also require this relative change.
MIN_RELATIVE_CHANGE = 0.3
# Messages needed in the 24 hours starting at an hour to advance the clock to it. Guards against bad timestamps.
MIN_MESSAGES_TO_ADVANCE_CLOCK = 20


def _create_heartbeat_stream(job: StreamJob) -> DataFrame:
    """Emit the processing-time hour in rows without a topic, even when no messages arrive."""
    ticks = job.spark.readStream.format("rate").option("numPartitions", 1).load()
    return ticks.select(floor(unix_millis(batch_time()) / HOUR_MS).alias("hour"))


def _aggregate_hourly_counts(
    job: StreamJob, log_topic: str, change_topic: str
) -> DataFrame:
    """Count total and dirty rows per arrival hour, for each route and each topic overall."""

    def explode_routes(topic: str, rows: DataFrame, route: Column) -> DataFrame:
        return rows.select(
            lit(topic).alias("topic"),
            explode(array_distinct(array(lit(ALL_ROUTES), route))).alias("route"),
            floor(arrival_ms() / HOUR_MS).alias("hour"),
            "fault",
        )

    log_route = when(col("is_start"), "start").when(isnotnull("mid"), "page")
    records = explode_routes(log_topic, parse_records(job.read(log_topic)), log_route)
    changes = explode_routes(
        change_topic, parse_changes(job.read(change_topic)), col("source_table")
    )
    rows = records.union(changes).filter("route IS NOT NULL")
    if not job.settings.until_caught_up:
        rows = rows.unionByName(_create_heartbeat_stream(job), allowMissingColumns=True)
    by_hour = rows.groupBy(*SERIES_KEYS, "hour")
    return by_hour.agg(F.count("*").alias("n_rows"), F.count("fault").alias("n_dirty"))


def _infer_current_hour(counts: DataFrame) -> int | None:
    """Return the latest hour that is backed by enough messages or already recorded as empty."""
    totals = counts.filter(col("route") == ALL_ROUTES)
    next_day_window = Window.partitionBy("topic").orderBy("hour").rangeBetween(0, 23)
    confirmed_hours = totals.withColumn(
        "witnesses", F.sum("n_rows").over(next_day_window)
    ).filter((col("witnesses") >= MIN_MESSAGES_TO_ADVANCE_CLOCK) | (col("n_rows") == 0))
    return confirmed_hours.agg(F.max("hour")).first()[0]


def _fill_missing_hours(
    counts: DataFrame, history_hours: int, current_hour: int
) -> DataFrame:
    """Zero-fill gaps in each series, up to ``history_hours`` after an observed hour."""
    hour = col("hour")
    next_observed_hour = lead(hour).over(Window.partitionBy(SERIES_KEYS).orderBy(hour))
    fill_until = greatest(
        hour, least(next_observed_hour - 1, hour + history_hours, lit(current_hour))
    )
    is_observed = col("filled_hour") == hour
    return (
        counts.withColumn("until", fill_until)
        .withColumn("filled_hour", explode(sequence(hour, "until")))
        .select(
            *SERIES_KEYS,
            col("filled_hour").alias("hour"),
            *(
                when(is_observed, col(name)).otherwise(0).alias(name)
                for name in ("n_rows", "n_dirty")
            ),
        )
    )


def _poisson_z_score(count: Column, expected: Column) -> Column:
    """Return the z-score of a Poisson count, using the Anscombe transform."""
    return 2 * (sqrt(count + 3 / 8) - sqrt(expected + 3 / 8))


def score_hours(
    counts: DataFrame, current_hour: int, history_days: int, threshold: float
) -> DataFrame:
    """Score each hour of each series against the preceding ``history_days``.

    The expected volume is the median for the same hour of day. Traffic is bursty, so the volume
    z-score is scaled by the series' typical deviation from its expected volume.
    """
    hours = _fill_missing_hours(counts, 24 * history_days, current_hour)
    hour = col("hour")
    n_rows = col("n_rows")
    n_dirty = col("n_dirty")
    lookback = Window.orderBy(hour).rangeBetween(-24 * history_days, -1)
    history = lookback.partitionBy(SERIES_KEYS)
    same_hour = lookback.partitionBy(*SERIES_KEYS, hour % 24)

    has_enough_history = F.count("*").over(same_hour) >= WARM_UP_DAYS
    baseline_dirty_share = (F.sum(n_dirty).over(history) + 1) / (
        F.sum(n_rows).over(history) + 2
    )
    baselines = {
        "expected_rows": when(
            has_enough_history, percentile(n_rows, 0.5).over(same_hour)
        ),
        "expected_dirty_share": when(has_enough_history, baseline_dirty_share),
    }

    expected_rows = col("expected_rows")
    expected_dirty = n_rows * col("expected_dirty_share")
    # Estimate dispersion from all history, including warm-up days. The median absolute residual is
    # robust to past incidents, and dividing by 0.6745 converts it to a standard deviation.
    abs_residual = F.abs(
        _poisson_z_score(n_rows, percentile(n_rows, 0.5).over(same_hour))
    )
    dispersion = greatest(percentile("miss", 0.5).over(history) / 0.6745, lit(1))
    scores = {
        "volume_score": _poisson_z_score(n_rows, expected_rows) / dispersion,
        "dirty_score": _poisson_z_score(n_dirty, expected_dirty),
    }

    volume_score = col("volume_score")
    has_volume_change = (
        F.abs(n_rows - expected_rows) >= MIN_RELATIVE_CHANGE * expected_rows
    )
    has_dirty_increase = n_dirty >= (1 + MIN_RELATIVE_CHANGE) * expected_dirty
    alert = (
        when(has_dirty_increase & (col("dirty_score") >= threshold), "dirty_surge")
        .when(has_volume_change & (volume_score >= threshold), "volume_surge")
        .when(
            has_volume_change & (volume_score <= -threshold) & (hour < current_hour),
            "volume_drop",
        )
    )
    return (
        hours.withColumns({**baselines, "miss": abs_residual})
        .withColumns(scores)
        .withColumns({"alert": alert, "dirty_share": try_divide(n_dirty, n_rows)})
    )


def feed_volume_anomaly_stream(
    spark: SparkSession,
    source: str,
    settings: StreamSettings = CATCH_UP_SETTINGS,
    history_days: int = 7,
    threshold: float = 5.0,
    log_topic: str = LOG_TOPIC,
    change_topic: str = CHANGE_TOPIC,
) -> DataFrame:
    """Alert on volume drops, volume surges and dirty-row surges, adjusting for time of day.

    A route is ``start`` or ``page`` on the log topic, the source table on the change topic, and
    ``*`` for a whole topic. Returns actual and expected values per route and hour, including empty
    hours. ``alert`` is ``volume_drop``, ``volume_surge`` or ``dirty_surge`` for a deviation of at
    least ``threshold`` standard deviations, and null otherwise. The current, incomplete hour never
    triggers a drop alert.

    The current hour is inferred from message arrival times, ignoring outliers. An idle live job
    falls back to processing time, so a total outage triggers an alert as soon as an hour has passed.
    """
    job = StreamJob(spark, source, settings, "feed_volume_anomaly")
    scores_table = job.result_table(
        "hours",
        "topic STRING, route STRING, hour_start TIMESTAMP, n_rows BIGINT, expected_rows DOUBLE, "
        "volume_score DOUBLE, n_dirty BIGINT, dirty_share DOUBLE, expected_dirty_share DOUBLE, "
        "dirty_score DOUBLE, alert STRING",
        [*SERIES_KEYS, "hour_start"],
    )
    hour, last_heartbeat_hour = col("hour"), None

    def read_counts(batch_id: int, since: int | None = None) -> DataFrame:
        rows = scores_table.read(batch_id)
        if since is not None:
            rows = rows.filter(
                col("hour_start") >= timestamp_millis(lit(since * HOUR_MS))
            )
        return rows.select(
            *SERIES_KEYS,
            expr("unix_seconds(hour_start) DIV 3600 AS hour"),
            *COUNT_COLUMNS,
        )

    def upsert_scores(
        updated_counts: DataFrame, heartbeat_hour: int | None, batch_id: int
    ) -> None:
        def merge_counts(since: int | None = None) -> DataFrame:
            combined = updated_counts.unionByName(read_counts(batch_id, since))
            return combined.groupBy(*SERIES_KEYS, "hour").agg(
                *(F.max(c).alias(c) for c in COUNT_COLUMNS)
            )

        # Also rescore the hour that was still incomplete before this batch.
        candidate_hours = [
            updated_counts.agg(F.min(hour)).first()[0],
            _infer_current_hour(read_counts(batch_id)),
        ]
        if (
            rescore_from := min(
                (h for h in candidate_hours if h is not None), default=None
            )
        ) is None:
            return
        current_hour = max(
            _infer_current_hour(merge_counts()) or 0, heartbeat_hour or 0
        )
        # A score depends on the residuals in its lookback window, each of which needs its own lookback.
        observed = merge_counts(since=rescore_from - 3 * 24 * history_days).filter(
            "n_rows > 0"
        )
        scored = score_hours(observed, current_hour, history_days, threshold).filter(
            hour >= rescore_from
        )
        hour_start = timestamp_millis(hour * HOUR_MS)
        scores_table.upsert(scored.withColumn("hour_start", hour_start), batch_id)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal last_heartbeat_hour
        with cached(batch):
            updated_counts = batch.filter("topic IS NOT NULL")
            if not updated_counts.isEmpty():
                upsert_scores(updated_counts, None, batch_id)
            elif (
                heartbeat_hour := batch.agg(F.max(hour)).first()[0]
            ) != last_heartbeat_hour:
                upsert_scores(updated_counts, heartbeat_hour, batch_id)
                last_heartbeat_hour = heartbeat_hour

    job.add_stage(
        "watch", _aggregate_hourly_counts(job, log_topic, change_topic), write_batch
    )
    job.run()
    return scores_table.read()
