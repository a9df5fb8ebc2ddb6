"""Streaming order jobs. Each counts only a row's first insert, so duplicates have no effect."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from streamlayers.functions.days import MINUTE_US, arrival_us
from streamlayers.operators.changes import (
    integer_field,
    cell,
    filter_inserts,
    line_cents,
    parse_changes,
)
from streamlayers.operators.skew import lookup
from streamlayers.sinks.keyed_table import KeyedTable
from streamlayers.sources.tables import CHANGE_TOPIC
from streamlayers.storage import cached, run_concurrently
from streamlayers.streaming.attributes import AttributeLookups
from streamlayers.streaming.handover import Relay
from streamlayers.streaming.runner import StreamJob
from streamlayers.streaming.settings import CATCH_UP_SETTINGS, StreamSettings
from streamlayers.streaming.state import (
    add_keyed_stage,
    filter_first_arrivals,
    build_first_arrival_state,
    flag_first_arrivals,
    share_scan_via_shuffle,
)

ORDERS_TABLE = "order_info"


def _is_order() -> Column:
    return col("source_table") == ORDERS_TABLE


def _read_inserts(job: StreamJob, tables: list[str], *columns: Column) -> DataFrame:
    """Read the CDC inserts for ``tables``, including duplicates, with the given ``columns``."""
    inserts = filter_inserts(parse_changes(job.read(CHANGE_TOPIC)), *tables)
    return share_scan_via_shuffle(
        inserts.select("seq", "ts", "source_table", "row_id", *columns)
    )


def _build_first_insert_state(inserts: DataFrame, order_struct: Column) -> DataFrame:
    """Build state holding each row's first insert ``seq`` and, for orders, ``order_struct``.

    An order line or payment also updates its parent order's key, so the order is emitted to the
    batch no matter how long ago it arrived. That key tracks the minimum ``child_seq``, which lets
    a late-arriving order detect pending child rows.
    """
    order_details = when(_is_order(), order_struct).alias("order")
    row_entry = struct(
        "source_table", "row_id", "seq", order_details, lit(None).alias("child_seq")
    )
    parent_entry = struct(
        lit(ORDERS_TABLE).alias("source_table"),
        col("order_id").alias("row_id"),
        lit(None).alias("seq"),
        lit(None).alias("order"),
        when(~_is_order(), col("seq")).alias("child_seq"),
    )
    return (
        inserts.select(inline(array(row_entry, parent_entry)))
        .groupBy("source_table", "row_id")
        .agg(
            F.min("seq").alias("seq"),
            min_by("order", "seq").alias("order"),
            F.min("child_seq").alias("child_seq"),
        )
        .filter("seq IS NOT NULL")
    )


def _get_known_orders(state: DataFrame) -> DataFrame:
    return state.filter(_is_order()).select(col("row_id").alias("order_id"), "order")


def _release_pending_rows(
    pending_table: KeyedTable, rows: DataFrame, state: DataFrame, batch_id: int
) -> DataFrame:
    """Return pending rows from earlier batches whose ``order`` arrived in this batch.

    The state shows whether any exist and gives their minimum ``seq``, so most batches read nothing.
    """
    late_orders = state.filter("child_seq < seq").join(
        rows.select("seq"), "seq", "left_semi"
    )
    late_orders = late_orders.filter(col("child_seq") < rows.agg(F.min("seq")).scalar())
    min_child_seq = late_orders.agg(F.min("child_seq")).first()[0]
    orders = _get_known_orders(late_orders)
    pending = pending_table.read(batch_id, orders.select("order_id")).filter(
        col("seq") >= lit(min_child_seq)
    )
    return lookup(pending, orders, "order_id")


def order_wide_stream(
    spark: SparkSession,
    source: str,
    settings: StreamSettings = CATCH_UP_SETTINGS,
    wait_minutes: int = 60,
) -> DataFrame:
    """Denormalize order lines with their order, user, province and product for reporting.

    A line joins its order if they arrive at most ``wait_minutes`` apart, whichever comes first.
    Other lines are written to ``unmatched`` and retracted if any later batch brings an order within
    that interval. Amounts that overflow BIGINT are set to null and recorded in ``overflows``.
    """
    job = StreamJob(spark, source, settings, "order_wide")
    line_columns = (
        "detail_id STRING, order_id STRING, sku_id STRING, amount_cents BIGINT"
    )
    unmatched = job.result_table(
        "unmatched",
        f"seq {job.seq_type}, {line_columns}, arrival_us BIGINT",
        ["seq", "order_id"],
    )
    overflows = job.append_log(
        "overflows", "detail_id STRING, exact_cents DECIMAL(27, 0)"
    )
    order_wide = job.append_log(
        "order_wide",
        f"{line_columns}, order_ts BIGINT, user_id STRING, province_id STRING, gender STRING, "
        "province_name STRING, category_id STRING",
    )
    attributes = AttributeLookups(job, "gender", "province_name", "category_id")
    arrival_gap_us = F.abs(col("arrival_us") - col("order.arrival_us"))
    in_window = (arrival_gap_us <= wait_minutes * MINUTE_US).eqNullSafe(True)

    def write_batch(rows: DataFrame, state: DataFrame, batch_id: int) -> None:
        lines = filter_first_arrivals(rows.filter(~_is_order()), state).selectExpr(
            *(
                "seq",
                "row_id AS detail_id",
                "order_id",
                "sku_id",
                "arrival_us",
                "exact_cents",
            ),
            "try_cast(exact_cents AS BIGINT) AS amount_cents",
        )
        released = _release_pending_rows(unmatched, rows, state, batch_id).withColumn(
            "waited", lit(True)
        )
        all_lines = lookup(lines, _get_known_orders(state), "order_id").unionByName(
            released, True
        )
        with cached(all_lines) as candidates:
            matched_lines = (
                candidates.filter(in_window).drop("arrival_us").select("*", "order.*")
            )
            unmatched_lines = candidates.filter(~in_window & isnull("waited"))
            overflow_lines = candidates.filter(
                "amount_cents IS NULL AND exact_cents IS NOT NULL"
            )
            writes = [
                partial(order_wide.append, attributes.add_to(matched_lines), batch_id),
                partial(
                    unmatched.upsert,
                    unmatched_lines,
                    batch_id,
                    candidates.filter(in_window).filter("waited"),
                ),
                partial(overflows.append, overflow_lines, batch_id),
            ]
            run_concurrently(spark, writes)

    id_columns = map(cell, ("order_id", "sku_id", "user_id", "province_id"))
    exact_cents = line_cents().alias("exact_cents")
    inserts = _read_inserts(
        job, [ORDERS_TABLE, "order_detail"], *id_columns, exact_cents, arrival_us()
    )
    order_struct = struct(
        "arrival_us", col("ts").alias("order_ts"), "user_id", "province_id"
    )
    add_keyed_stage(
        job,
        "join",
        inserts,
        _build_first_insert_state(inserts, order_struct),
        write_batch,
    )
    job.run()
    return order_wide.read()


def _compute_payment_deltas(
    orders: DataFrame, payments: DataFrame, timeout_seconds: int
) -> DataFrame:
    """Compute per-order result deltas from new orders and newly matched payments."""
    delay = col("ts") - col("order.ts")
    on_time_payments = payments.filter(delay.between(0, timeout_seconds)).select(
        "order_id", "order", "row_id", "ts", struct("ts", "seq").alias("paid_at")
    )
    n_payments = count("paid_at")
    return (
        on_time_payments.unionByName(
            orders.filter("order.ts IS NOT NULL"), allowMissingColumns=True
        )
        .groupBy("order_id", col("order.ts").alias("order_ts"))
        .agg(
            when(n_payments > 0, "paid").otherwise("timed_out").alias("status"),
            n_payments.alias("n_payments"),
            min_by("row_id", "paid_at").alias("payment_id"),
            F.min(delay).alias("seconds_to_pay"),
            F.min("paid_at").alias("paid_at"),
        )
    )


def order_payment_timeout_stream(
    spark: SparkSession,
    source: str,
    settings: StreamSettings = CATCH_UP_SETTINGS,
    timeout_seconds: int = 1800,
) -> DataFrame:
    """Classify each order as ``paid`` within the timeout or ``timed_out``.

    The timeout is measured between commit timestamps. An order stays ``timed_out`` until a
    qualifying payment arrives, which may be days later. Payments that arrive before their order
    are buffered in ``early_payments``.
    """
    job = StreamJob(spark, source, settings, "order_payment_timeout")
    early_payments = job.result_table(
        "early_payments",
        f"order_id STRING, row_id STRING, ts BIGINT, seq {job.seq_type}",
        ["seq", "order_id"],
    )
    results = job.result_table(
        "orders",
        "order_id STRING, order_ts BIGINT, status STRING, n_payments BIGINT, payment_id STRING, "
        f"seconds_to_pay BIGINT, paid_at STRUCT<ts BIGINT, seq {job.seq_type}>",
        ["order_id", "order_ts"],
        combine={
            "status": "max_by(status, n_payments)",
            "n_payments": "sum(n_payments)",
            "payment_id": "min_by(payment_id, paid_at)",
            "seconds_to_pay": "min(seconds_to_pay)",
            "paid_at": "min(paid_at)",
        },
    )

    def write_batch(rows: DataFrame, state: DataFrame, batch_id: int) -> None:
        released = _release_pending_rows(early_payments, rows, state, batch_id)
        with cached(
            lookup(
                filter_first_arrivals(rows, state), _get_known_orders(state), "order_id"
            )
        ) as joined:
            orders = joined.filter(_is_order()).select("order_id", "order")
            payments = joined.filter(~_is_order()).drop("source_table")
            deltas = _compute_payment_deltas(
                orders, payments.unionByName(released), timeout_seconds
            )
            unmatched_payments = payments.filter(
                isnull("order") & isnotnull("order_id")
            )
            writes = [
                partial(results.upsert, deltas, batch_id),
                partial(
                    early_payments.upsert,
                    unmatched_payments,
                    batch_id,
                    retracted=released,
                ),
            ]
            run_concurrently(spark, writes)

    order_id = (
        when(_is_order(), col("row_id")).otherwise(cell("order_id")).alias("order_id")
    )
    inserts = _read_inserts(job, [ORDERS_TABLE, "payment_info"], order_id)
    add_keyed_stage(
        job,
        "match",
        inserts,
        _build_first_insert_state(inserts, struct("ts")),
        write_batch,
    )
    job.run()
    return results.read().drop("paid_at")


def _add_order_dedup_stage(job: StreamJob) -> Relay:
    """Add a deduplication stage that queues each order's first insert for downstream stages."""
    columns = "ts BIGINT, province_id STRING, user_id STRING, total_cents BIGINT"
    order_queue = Relay(
        job.spark, f"{job.checkpoint}/placed", f"seq {job.seq_type}, {columns}"
    )

    def write_batch(rows: DataFrame, first_arrivals: DataFrame, batch_id: int) -> None:
        order_queue.send(filter_first_arrivals(rows, first_arrivals), batch_id)

    orders = _read_inserts(
        job,
        [ORDERS_TABLE],
        cell("province_id"),
        cell("user_id"),
        integer_field("total_cents"),
    )
    add_keyed_stage(
        job, "orders", orders, build_first_arrival_state(orders, "row_id"), write_batch
    )
    job.next_layer()
    return order_queue


def province_order_stats_stream(
    spark: SparkSession, source: str, settings: StreamSettings = CATCH_UP_SETTINGS
) -> DataFrame:
    """Aggregate hourly order count, distinct buyers and revenue by province for a sales map.

    Late orders still count toward their event-time hour. A buyer is counted on their first order
    per hour and province, so every metric is additive and no task holds a province's buyer set.
    """
    job = StreamJob(spark, source, settings, "province_order_stats")
    keys = ["hour_start", "province_id"]
    stats = job.result_table(
        "stats",
        "hour_start BIGINT, province_id STRING, province_name STRING, n_orders BIGINT, "
        "buyers BIGINT, total_cents BIGINT",
        keys,
        combine={
            "province_name": "max_by(province_name, _batch)",
            "n_orders": "sum(n_orders)",
            "buyers": "sum(buyers)",
            "total_cents": "sum(total_cents)",
        },
    )
    province_names = AttributeLookups(job, "province_name")
    order_queue = _add_order_dedup_stage(job)

    def write_batch(rows: DataFrame, first_arrivals: DataFrame, batch_id: int) -> None:
        deltas = (
            flag_first_arrivals(rows.filter("ts IS NOT NULL"), first_arrivals)
            .groupBy(keys)
            .agg(
                count("*").alias("n_orders"),
                count_if("is_first").alias("buyers"),
                zeroifnull(F.sum("total_cents")).alias("total_cents"),
            )
        )
        stats.upsert(province_names.add_to(deltas), batch_id)
        order_queue.acknowledge(rows.agg(F.max("sent_in")).first()[0], batch_id)

    orders = order_queue.stream().withColumn("hour_start", col("ts") - col("ts") % 3600)
    buyer_state = build_first_arrival_state(
        orders.dropna(subset=["ts", "user_id"]), *keys, "user_id"
    )
    add_keyed_stage(job, "sum", orders, buyer_state, write_batch, ordered=False)
    job.run()
    return stats.read()
