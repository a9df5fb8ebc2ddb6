"""Test streaming behaviour across micro-batches: late matches, corrections and alerts."""

from dataclasses import replace

import pytest

from streamlayers.sinks.keyed_table import read_result_table
from streamlayers.sources.tables import CHANGE_TOPIC, LOG_TOPIC
from streamlayers.streaming.anomalies import feed_volume_anomaly_stream
from streamlayers.streaming.log_split import log_split_stream
from streamlayers.streaming.orders import (
    order_payment_timeout_stream,
    order_wide_stream,
)
from streamlayers.streaming.resends import log_resend_dedup_stream
from streamlayers.streaming.settings import CATCH_UP_SETTINGS
from streamlayers.streaming.traffic import (
    bounce_detect_stream,
    visitor_stats_window_stream,
)
from streamlayers.streaming.visitors import visitor_flag_expiring_stream
from tests.warehouse import (
    add_file,
    change,
    message,
    record,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on one topic, with one micro-batch per list of messages."""

    def run_job(job, topic, first_batch, *later_batches):
        source = write_tables(tmp_path / "source", **{topic: first_batch})
        for rows in later_batches:
            add_file(source, topic, rows)
        settings = replace(
            CATCH_UP_SETTINGS, output=str(tmp_path), batch_limit=1, fold_every=1
        )
        return job(spark, source, settings)

    return run_job


def test_first_arriving_new_visitor_claim_sets_first_visit_day(run):
    result = run(
        log_split_stream,
        LOG_TOPIC,
        [message(1, record("a", "0", day=0)), message(2, record("a", "1", day=2))],
        [
            message(3, record("a", "1", day=1)),
            message(4, record("a", "1", day=2, ms=5)),
            message(5, record("a", "1", day=3)),
            message(6, record("a", " 1", day=3)),
        ],
    )

    assert [flag for _, flag in collect_sorted_tuples(result, "seq", "is_new")] == [
        "0",
        "1",
        "0",
        "1",
        "0",
        " 1",
    ]


def test_idle_device_state_expires(run):
    result = run(
        visitor_flag_expiring_stream,
        LOG_TOPIC,
        [
            message(seq, record(mid, "1"))
            for seq, mid in enumerate(["on time", "too late", "gone"])
        ],
        [
            message(3, record("on time", "1", day=3), hours=72),
            message(4, record("too late", "1", day=3), hours=72, microseconds=1),
            message(5, record("on time", "0", day=3), hours=80),
        ],
    )

    assert collect_sorted_tuples(
        result.filter("seq IN (3, 4)"), "mid", "is_new", "first_day"
    ) == [
        ("on time", "0", "20240301"),
        ("too late", "1", "20240304"),
    ]


def test_each_duplicate_resets_dedup_window(run):
    result = run(
        log_resend_dedup_stream,
        LOG_TOPIC,
        [
            message(1, record("once")),
            message(2, record("a")),
            message(3, record("a"), minutes=50),
        ],
        [message(4, record("a"), minutes=110), message(5, record("a"), minutes=171)],
    )

    assert collect_sorted_tuples(result, "seq") == [(1,), (2,), (5,)]


def test_follow_up_page_view_prevents_bounce_in_any_arrival_order(spark, run, tmp_path):
    entry_page = {"page_id": "home"}
    next_page = {"page_id": "cart", "last_page_id": "home"}

    result = run(
        bounce_detect_stream,
        LOG_TOPIC,
        [
            message(1, record("late follow-up", page=entry_page)),
            message(2, record("late entry", ms=60_000, page=next_page)),
            message(3, record("slow", page=entry_page)),
        ],
        [
            message(4, record("late follow-up", ms=60_000, page=next_page), minutes=59),
            message(5, record("late entry", page=entry_page), minutes=59),
            message(6, record("slow", ms=60_001, page=next_page), minutes=59),
            message(7, record("open", day=1, page=entry_page), days=1),
        ],
    )

    assert collect_sorted_tuples(result, "mid") == [("open",), ("slow",)]
    assert collect_sorted_tuples(
        read_result_table(spark, f"{tmp_path}/bounces")
    ) == collect_sorted_tuples(result)


def test_windows_count_distinct_devices_and_reject_invalid_event_times(
    spark, run, tmp_path
):
    result = run(
        visitor_stats_window_stream,
        LOG_TOPIC,
        [
            message(1, record("a")),
            message(2, record("a", day=1)),
            message(3, {"common": {"mid": ""}}),
        ],
        [
            message(4, record("a"), hours=1),
            message(5, record("b"), hours=1, milliseconds=1),
        ],
    )

    rejected = spark.read.parquet(f"{tmp_path}/untimely")
    assert collect_sorted_tuples(result, "page_views", "devices") == [(2, 1)]
    assert collect_sorted_tuples(rejected, "seq", "reason") == [
        (2, "early"),
        (3, "untimed"),
        (5, "late"),
    ]


def test_order_lines_join_orders_within_one_hour(spark, run, tmp_path):
    def make_order_line(detail_id, order_id):
        return change("order_detail", "insert", id=detail_id, order_id=order_id)

    result = run(
        order_wide_stream,
        CHANGE_TOPIC,
        [
            message(1, change("order_info", "insert", id=1)),
            message(2, make_order_line("early", 2)),
            message(3, make_order_line("orphan", 3)),
        ],
        [
            message(4, change("order_info", "insert", id=2), hours=1),
            message(5, make_order_line("late", 1), hours=1),
            message(6, make_order_line("too late", 1), hours=1, microseconds=1),
            message(7, make_order_line("hopeful", 4), hours=5),
        ],
    )

    unmatched = read_result_table(spark, f"{tmp_path}/unmatched")
    assert collect_sorted_tuples(result, "detail_id") == [("early",), ("late",)]
    assert collect_sorted_tuples(unmatched, "detail_id") == [
        ("hopeful",),
        ("orphan",),
        ("too late",),
    ]


def test_order_line_amount_overflow_is_reported(spark, run, tmp_path):
    order_line = change(
        "order_detail", "insert", id=7, order_id=1, sku_num=10**12, price_cents=10**12
    )

    result = run(
        order_wide_stream,
        CHANGE_TOPIC,
        [message(1, order_line)],
        [message(2, change("order_info", "insert", id=1)), message(3, order_line)],
    )

    overflows = spark.read.parquet(f"{tmp_path}/overflows")
    assert collect_sorted_tuples(result, "detail_id", "amount_cents") == [("7", None)]
    assert collect_sorted_tuples(overflows, "detail_id", "exact_cents") == [
        ("7", 10**24)
    ]


def test_payments_match_orders_regardless_of_arrival_time(spark, run, tmp_path):
    def make_payment(payment_id, order_id, ts):
        return change("payment_info", "insert", ts, id=payment_id, order_id=order_id)

    result = run(
        order_payment_timeout_stream,
        CHANGE_TOPIC,
        [
            message(1, change("order_info", "insert", 0, id=1)),
            message(2, change("order_info", "insert", 0, id=3)),
            message(3, make_payment("early", 2, 30)),
        ],
        [
            message(4, make_payment("late", 1, 1800), days=9),
            message(5, change("order_info", "insert", 0, id=2), days=9),
            message(6, make_payment("sooner", 2, 20), days=9),
            message(7, make_payment("overdue", 3, 1801), days=9),
        ],
        [
            message(8, change("order_info", "insert", 0, id=2), days=10),
            message(9, make_payment("late", 1, 1800), days=10),
            message(10, make_payment("orphan", 4, 5), days=10),
        ],
    )

    assert collect_sorted_tuples(result) == [
        ("1", 0, "paid", 1, "late", 1800),
        ("2", 0, "paid", 2, "sooner", 20),
        ("3", 0, "timed_out", 0, None, None),
    ]
    assert collect_sorted_tuples(
        read_result_table(spark, f"{tmp_path}/early_payments"), "row_id"
    ) == [("orphan",)]


def test_alerts_on_outage_volume_surge_and_malformed_surge_but_not_daily_peak(run):
    incidents = {(4, 12): 0, (5, 2): 90}
    values = [
        ("cut off" if (day, hour) == (5, 13) and n % 2 else record("a"), day, hour)
        for day in range(6)
        for hour in range(24)
        for n in range(
            incidents.get((day, hour), (80 if 10 <= hour < 16 else 10) + day % 3)
        )
    ]
    log = [
        message(seq, value, days=d, hours=h) for seq, (value, d, h) in enumerate(values)
    ]
    future_dated = [
        message(-2, record("a"), days=400),
        message(-1, record("a"), days=6, hours=15),
    ]

    hourly_stats = run(
        feed_volume_anomaly_stream, LOG_TOPIC, future_dated + log[:3000], log[3000:]
    )

    alerts = hourly_stats.filter("route = '*' AND alert IS NOT NULL")
    assert collect_sorted_tuples(
        alerts.selectExpr("alert", "unix_seconds(hour_start) DIV 3600 % 24")
    ) == [
        ("dirty_surge", 13),
        ("volume_drop", 12),
        ("volume_surge", 2),
    ]
