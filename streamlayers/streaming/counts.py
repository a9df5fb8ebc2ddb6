"""Running counts over the log and change topics, stored in result tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    row_number,
    when,
    xxhash64,
)

from streamlayers.functions.days import arrival_day
from streamlayers.functions.json_text import may_contain_any
from streamlayers.operators.app_log import (
    parse_records,
    build_impressions,
    filter_valid_records,
)
from streamlayers.operators.changes import parse_changes
from streamlayers.operators.routing import RULE_KEY_COLUMNS, route, get_active_rules
from streamlayers.operators.visitors import when_claimed_new, repair_flags
from streamlayers.sources.rules import read_rules
from streamlayers.sources.tables import CHANGE_TOPIC, LOG_TOPIC
from streamlayers.storage import cached
from streamlayers.streaming.attributes import AttributeLookups
from streamlayers.streaming.runner import StreamJob
from streamlayers.streaming.settings import CATCH_UP_SETTINGS, StreamSettings
from streamlayers.streaming.state import (
    add_keyed_stage,
    build_first_visit_state,
    share_scan_via_shuffle,
    make_upsert_writer,
)

# 2^13 registers: at most 8 KiB of state per item, for a standard error of about 1.2%.
REACH_SKETCH_PRECISION = 13


def log_route_counts_stream(
    spark: SparkSession,
    source: str,
    settings: StreamSettings = CATCH_UP_SETTINGS,
    zone: str = "UTC",
) -> DataFrame:
    """Count the messages the log split emits, as control totals for consumers of its three topics.

    Returns one row per event day, route and repaired new-visitor flag. Late records still count
    toward their event day.
    """
    job = StreamJob(spark, source, settings, "log_route_counts")
    keys = ["day", "route", "is_new"]
    counts = job.result_table(
        "counts",
        "day STRING, route STRING, is_new STRING, n_messages BIGINT",
        keys,
        combine={"n_messages": "sum(n_messages)"},
    )

    def write_batch(rows: DataFrame, first_visits: DataFrame, batch_id: int) -> None:
        pre_aggregated = rows.groupBy(
            "mid", "may_claim", "claimed", "day", "is_start"
        ).agg(count("*").alias("n"), F.sum("n_displays").alias("n_displays"))
        route_counts = repair_flags(pre_aggregated, first_visits).selectExpr(
            "day",
            "is_new",
            "stack(2, IF(is_start, 'start', 'page'), n, 'display', n_displays) AS (route, n)",
        )
        increments = (
            route_counts.filter("n > 0")
            .groupBy(keys)
            .agg(F.sum("n").alias("n_messages"))
        )
        counts.upsert(increments, batch_id)

    parsed = filter_valid_records(parse_records(job.read(LOG_TOPIC), zone))
    # Only records flagged as new need a device ID, so the rest aggregate to a few rows per task.
    flagged_mid = when_claimed_new(col("mid"))
    repair_columns = [
        flagged_mid.alias("mid"),
        flagged_mid.isNotNull().alias("may_claim"),
        "claimed",
        "day",
    ]
    records = share_scan_via_shuffle(
        parsed.select("seq", "fault", *repair_columns, "is_start", "n_displays")
    )
    add_keyed_stage(
        job, "count", records, build_first_visit_state(records), write_batch
    )
    job.run()
    return counts.read()


def db_route_counts_stream(
    spark: SparkSession, source: str, settings: StreamSettings = CATCH_UP_SETTINGS
) -> DataFrame:
    """Count all messages on the change topic by source and routing outcome.

    Returns one row per arrival day, source table, operation and outcome, with the sink for routed
    changes. ``last_seq`` is the latest sequence number in each group.
    """
    job = StreamJob(spark, source, settings, "db_route_counts")
    keys = ["arrival_day", *RULE_KEY_COLUMNS, "outcome", "sink_type", "sink_table"]
    counts = job.result_table(
        "counts",
        "arrival_day STRING, source_table STRING, operate_type STRING, outcome STRING, "
        f"sink_type STRING, sink_table STRING, n_changes BIGINT, last_seq {job.seq_type}",
        keys,
    )

    rules = get_active_rules(read_rules(spark, source))
    rule_keys_if_valid = {
        name: when(isnull("fault"), col(name)) for name in RULE_KEY_COLUMNS
    }
    totals = (
        route(parse_changes(job.read(CHANGE_TOPIC)), rules)
        .withColumns({"arrival_day": arrival_day(), **rule_keys_if_valid})
        .groupBy(keys)
        .agg(count("*").alias("n_changes"), F.max("seq").alias("last_seq"))
    )
    job.add_stage("count", totals, make_upsert_writer(counts))
    job.run()
    return counts.read()


def _read_displayed_items(job: StreamJob, zone: str = "UTC") -> DataFrame:
    records = filter_valid_records(parse_records(job.read(LOG_TOPIC), zone, items=True))
    return build_impressions(records.filter(may_contain_any("displays")))


def top_displayed_items_stream(
    spark: SparkSession,
    source: str,
    settings: StreamSettings = CATCH_UP_SETTINGS,
    zone: str = "UTC",
    places: int = 10,
) -> DataFrame:
    """Maintain the top ``places`` items by impression count for each day and page.

    Counts never decrease, so only the previous top items and those updated in the batch need to be
    reranked. Ties are broken by item ID in ascending lexicographic order.
    """
    job = StreamJob(spark, source, settings, "top_displayed_items")
    leaderboard = job.result_table(
        "leaders",
        "day STRING, page_id STRING, place INT, item STRING, n_displays BIGINT, sku_name STRING",
        ["day", "page_id", "place"],
    )
    sku_name_lookup = AttributeLookups(job, "sku_name")
    keys = ["day", "page_id", "item"]
    rank_window = Window.partitionBy("day", "page_id").orderBy(
        desc("n_displays"), "item"
    )

    def write_batch(updated_counts: DataFrame, batch_id: int) -> None:
        with cached(updated_counts):
            previous_top_items = leaderboard.read(
                batch_id, updated_counts.select("day", "page_id").distinct()
            )
            top_items = (
                updated_counts.unionByName(
                    previous_top_items.select(*updated_counts.columns)
                )
                .groupBy(keys)
                .agg(F.max("n_displays").alias("n_displays"))
                .withColumn("place", row_number().over(rank_window))
                .filter(col("place") <= places)
            )
            leaderboard.upsert(sku_name_lookup.add_to(top_items), batch_id)

    impressions = _read_displayed_items(job, zone).dropna(subset=["ts", "page_id"])
    job.add_stage(
        "rank",
        impressions.groupBy(keys).agg(count("*").alias("n_displays")),
        write_batch,
    )
    job.run()
    return leaderboard.read()


def item_reach_approx_stream(
    spark: SparkSession, source: str, settings: StreamSettings = CATCH_UP_SETTINGS
) -> DataFrame:
    """Track each item's impression count and approximate reach (distinct devices).

    Reach is estimated with a HyperLogLog sketch, which limits state to a few kilobytes per item
    regardless of cardinality. The impression count is exact.
    """
    job = StreamJob(spark, source, settings, "item_reach")
    table = job.result_table(
        "reach", "item STRING, n_displays BIGINT, reach BIGINT", ["item"]
    )
    # Hash the ID first: the sketch skips empty strings, but an empty ID still counts as a device.
    reach = hll_sketch_estimate(hll_sketch_agg(xxhash64("mid"), REACH_SKETCH_PRECISION))
    totals = (
        _read_displayed_items(job)
        .groupBy("item")
        .agg(count("*").alias("n_displays"), reach.alias("reach"))
    )
    job.add_stage("estimate", totals, make_upsert_writer(table))
    job.run()
    return table.read()
