"""Test physical plan properties that determine performance on a large cluster."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from streamlayers.operators.app_log import parse_records
from streamlayers.operators.routing import route, get_active_rules
from streamlayers.operators.skew import lookup
from streamlayers.operators.visitors import filter_new_visitor_claims
from streamlayers.plans.log_detail import (
    log_split_backfill,
    page_log_detail,
    start_log_detail,
)
from streamlayers.plans.traffic import (
    app_release_health,
    daily_visitors,
    visit_sessions,
)
from streamlayers.plans.visitor_flags import (
    visitor_flag_repair,
    visitor_flag_repair_local_day,
)
from streamlayers.sources.feeds import read_all_changes, read_valid_records
from streamlayers.sources.rules import read_rules
from streamlayers.sources.tables import LOG_TOPIC, read_table
from streamlayers.streaming.counts import log_route_counts_stream
from streamlayers.streaming.log_split import log_split_stream
from streamlayers.streaming.runner import StreamJob
from streamlayers.streaming.settings import CATCH_UP_SETTINGS
from streamlayers.streaming.state import (
    union_with_state,
    build_first_arrival_state,
    share_scan_via_shuffle,
)
from streamlayers.streaming.traffic import visitor_stats_window_stream


@pytest.fixture
def plan_of(capsys):
    def explain(query) -> str:
        query.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def nothing_is_small(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.shuffle.partitions", 16)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")


@pytest.mark.parametrize("job", [daily_visitors, visit_sessions, app_release_health])
def test_reports_scan_and_parse_log_once(spark, small_shop, plan_of, job):
    plan = plan_of(job(spark, small_shop))

    assert plan.count("FileScan") == 1
    # One parse for every row, plus a fallback parse that runs only on irregular rows.
    assert (plan.count("from_json"), plan.count("columnNameOfCorruptRecord")) == (2, 1)
    assert "arrived_at" not in plan
    assert "Python" not in plan


def test_new_visitor_prefilter_runs_before_parsing(spark, small_shop, plan_of):
    plan = plan_of(
        filter_new_visitor_claims(read_valid_records(spark, small_shop)).select("mid")
    )

    assert plan.index("from_json") < plan.index('"is_new"')


def test_records_and_state_share_one_scan(spark, small_shop, plan_of):
    job = StreamJob(spark, small_shop, CATCH_UP_SETTINGS, "shared_read")
    records = share_scan_via_shuffle(
        parse_records(job.read(LOG_TOPIC)).select("seq", "mid", "is_start")
    )
    union_df = union_with_state(
        records.filter("is_start"), build_first_arrival_state(records, "mid")
    )
    writer = (
        union_df.writeStream.format("noop")
        .outputMode("update")
        .trigger(availableNow=True)
    )

    query = writer.option("checkpointLocation", job.checkpoint).start()
    query.awaitTermination()

    assert plan_of(query).count("columnNameOfCorruptRecord") == 1
    assert (
        query.lastProgress.numInputRows
        == read_table(spark, small_shop, LOG_TOPIC).count()
    )


@pytest.mark.parametrize(
    "job", [log_split_stream, log_route_counts_stream, visitor_stats_window_stream]
)
def test_log_streams_read_topic_once(spark, odd_shop, monkeypatch, job):
    original_start = DataStreamWriter.start
    queries = []

    def start_and_capture_query(writer):
        queries.append(original_start(writer))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_capture_query)
    job(spark, odd_shop)

    rows_read = sum(
        batch.numInputRows for query in queries for batch in query.recentProgress
    )
    assert rows_read == read_table(spark, odd_shop, LOG_TOPIC).count()


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    original_parquet = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    "job",
    [
        visitor_flag_repair,
        visitor_flag_repair_local_day,
        start_log_detail,
        page_log_detail,
    ],
)
def test_batch_repairs_parse_new_visitor_claims_and_other_records_once_each(
    spark, odd_shop, plan_of, written_plans, job
):
    plans = [plan_of(job(spark, odd_shop)), *written_plans]

    assert sum(plan.count("columnNameOfCorruptRecord") for plan in plans) == 2


def test_backfill_shuffles_archive_once_without_caching(spark, odd_shop, written_plans):
    log_split_backfill(spark, odd_shop)

    (split_plan,) = (plan for plan in written_plans if "posexplode" in plan)
    assert split_plan.count("Exchange hashpartitioning(file_day") == 1
    assert "REBALANCE" not in split_plan
    assert not any("InMemoryRelation" in plan for plan in written_plans)


def test_user_spark_config_is_not_overridden(spark, small_shop, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")

    read_table(spark, small_shop, LOG_TOPIC)

    assert spark.conf.get("spark.sql.adaptive.enabled") == "false"
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"


def test_routing_always_uses_broadcast_join(
    spark, small_shop, plan_of, nothing_is_small
):
    rules = get_active_rules(read_rules(spark, small_shop))

    plan = plan_of(route(read_all_changes(spark, small_shop), rules))

    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_lookup_splits_skewed_join_key(spark, plan_of, nothing_is_small):
    skewed_df = spark.range(0, 90_000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key",
        "sha2(CAST(id AS STRING), 256) AS payload",
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
    sizes_df = joined_df.groupBy(spark_partition_id()).agg(
        count("count"), F.max("payload")
    )

    rows_per_partition = [row[1] for row in sizes_df.collect()]

    assert "skew=true" in plan_of(sizes_df)
    assert sum(rows_per_partition) == 90_000
    assert max(rows_per_partition) < 9000
