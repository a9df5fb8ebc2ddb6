"""Example-based job tests with small inputs and hand-computed expected results."""

from datetime import date, timedelta

import pytest

from streamlayers.jobs import JOBS
from tests.warehouse import (
    START,
    START_MS,
    change,
    message,
    record,
    collect_sorted_tuples,
    write_tables,
)

DAY_1 = "20240301"
DAY_2 = "20240302"
DAY_3 = "20240303"
HOME = {"page_id": "home"}
CLICK = [{"action_id": "click", "item": "7"}]
LARGE_INT = 3_000_000_000
# Unicode noncharacters: reserved for internal use, but any client can still send them.
RESERVED = "\ufdd0\ufdd1x\ufdd2\ufdd3"
ORDER_RULE = (1, "order_info", "insert", "kafka", "dwd_order", "id,total")
USER_RULE = (2, "user_info", "insert", "hbase", "dim_user", "id,name")


def user(operation: str, ts: int | None, **data) -> dict:
    return change("user_info", operation, ts, **data)


def order(operation: str = "insert", ts: int | None = 1, **data) -> dict:
    return change("order_info", operation, ts, **data)


def order_detail_insert(**data) -> dict:
    return change("order_detail", "insert", **data)


def transaction_change(xid: int, xoffset: int | None, **fields) -> dict:
    return order(id=1) | {"xid": xid, "xoffset": xoffset, **fields}


def view(mid: str, item: str, minutes: int) -> dict:
    return record(
        mid, ms=minutes * 60_000, page={"page_id": "goods_detail", "item": item}
    )


def make_example(columns: str, *expected: tuple, log=(), changes=(), **tables) -> tuple:
    """Build a test case. Messages not given as full rows are numbered from 1 and arrive at START."""
    for topic, values in {"ods_base_log": log, "ods_base_db_m": changes}.items():
        rows = enumerate(values, 1)
        tables[topic] = [
            row if isinstance(row, tuple) else message(seq, row) for seq, row in rows
        ]
    return tables, columns.split(), list(expected)


EXAMPLES = {
    "dim_patch_merge": make_example(
        "id login_name nick_name",
        ("1", "ann", None),
        ("2", None, "replaced"),
        ("3", None, "revived"),
        ("5", "later", None),
        dim_user_info=[(str(n), "ann", "annie") for n in (1, 2, 3, 4)],
        changes=[
            user("update", 1, id=1, nick_name=None, unknown="x"),
            user("bootstrap-insert", 1, id=2, nick_name="replaced"),
            user("update", 2, id=3, nick_name="revived"),
            user("delete", 1, id=3),
            user("delete", 1, id=4),
            user("update", 2, id=5, login_name="later"),
            user("update", None, id=5, login_name="undated"),
        ],
    ),
    "dim_full_load_merge": make_example(
        "id login_name action",
        ("1", "ann", "confirmed"),
        ("2", None, "corrected"),
        ("3", "ann", "untouched"),
        ("4", "last", "added"),
        dim_user_info=[(str(n), "ann") for n in (1, 2, 3)],
        changes=[
            user("bootstrap-insert", 1, id=1, login_name="ann", email="dropped"),
            user("bootstrap-insert", 1, id=2),
            user("delete", 1, id=3),
            user("bootstrap-insert", 2, id=4, login_name="last"),
            user("bootstrap-insert", 1, id=4, login_name="first"),
        ],
    ),
    "dim_missed_change_check": make_example(
        "seq column_name expected reported",
        (2, "login_name", "bea", "cay"),
        (3, "gender", None, "F"),
        dim_user_info=[("1", "ann")],
        changes=[
            user("update", 1, id=1, login_name="bea") | {"old": {"login_name": "ann"}},
            user("update", 2, id=1, login_name="dee")
            | {"old": {"login_name": "cay", "x": 1}},
            user("update", 1, id=2) | {"old": {"gender": "F", "birthday": None}},
        ],
    ),
    "db_column_audit": make_example(
        "seq column_name old_value new_value",
        (1, "gone", "x", None),
        (1, "note", None, "hi"),
        changes=2
        * [order("update", n=1, note="hi") | {"old": dict(n="1", note=None, gone="x")}],
    ),
    "route_config_check": make_example(
        "rule_no problem",
        (1, "superseded"),
        (3, "key_not_listed"),
        (3, "padded_column"),
        (3, "repeated_column"),
        (4, "bad_operation"),
        (4, "bad_sink_type"),
        (4, "no_columns"),
        (4, "no_sink_table"),
        (4, "no_source"),
        table_process=[
            ORDER_RULE,
            USER_RULE,
            (3, "order_info", "insert", "hbase", "dim_order", " id,a,a"),
            (4, None, "Insert", "Kafka", None, ","),
        ],
    ),
    "route_edit_backfill": make_example(
        "seq reason sink_table kept",
        (1, "new_columns", "dwd_order", "note,id"),
        (2, "new_sink", "dim_people", "id"),
        (3, "newly_routed", "dwd_cart", ""),
        table_process=[ORDER_RULE, USER_RULE],
        table_process_edits=[
            (edit_no, START + timedelta(hours=1), table, "insert", *sink)
            for edit_no, (table, *sink) in enumerate(
                [
                    ("order_info", "kafka", "dwd_order", "note,id"),
                    ("user_info", "hbase", "dim_people", "id,name"),
                    ("cart_info", "kafka", "dwd_cart", "sku_id"),
                ]
            )
        ],
        changes=[
            order(id=1, note="hi"),
            user("insert", 1, id=1),
            change("cart_info", "insert", id=1),
            user("insert", 1, name="keyless"),
            message(5, order(id=2), hours=1),
        ],
    ),
    "db_change_quarantine": make_example(
        "seq reason",
        *enumerate(
            ["not_json", "no_table", "no_data", "empty_data", "unrouted", "no_key"], 1
        ),
        table_process=[ORDER_RULE, USER_RULE],
        changes=[
            None,
            {"data": {"id": 1}},
            order() | {"data": [1]},
            order(id=None),
            order("delete", id=1),
            user("insert", 1, name="keyless"),
            order(note="routed without a key"),
        ],
    ),
    "db_route_counts_stream": make_example(
        "outcome source_table sink_table n_changes last_seq",
        ("dirty", None, None, 1, 3),
        ("routed", "order_info", "dwd_order", 2, 2),
        ("unrouted", "user_info", None, 1, 4),
        table_process=[ORDER_RULE],
        changes=[order(id=1), order(id=1), order(), user("insert", 1, id=1)],
    ),
    "db_schema_drift": make_example(
        "column_name status n_named n_filled first_seq",
        ("id", "listed", 2, 2, 1),
        ("note", "dropped", 1, 0, 2),
        ("total", "never_seen", 0, 0, None),
        table_process=[ORDER_RULE],
        changes=[order(id=1), order("update", id=1, note=None)],
    ),
    "db_resend_dedup_stream": make_example(
        "seq",
        *((seq,) for seq in (1, 3, 4, 5)),
        changes=[
            transaction_change(1, 0),
            transaction_change(1, 0, ts=9),
            transaction_change(1, 0, database="b"),
            *[transaction_change(1, None)] * 2,
        ],
    ),
    "db_transaction_check": make_example(
        "xid problem n_seen n_expected n_missing first_seq",
        ("2", "no_commit", 1, None, None, 3),
        ("3", "gap", 3, 3, 1, 5),
        changes=[
            *(transaction_change(1, 1, commit=True), transaction_change(1, 0)),
            *(transaction_change(2, 0), transaction_change(2, 0)),
            *(
                transaction_change(3, 0),
                transaction_change(3, 2, commit="true"),
                transaction_change(3, 7),
            ),
            transaction_change(4, None),
        ],
    ),
    "fact_orphan_check": make_example(
        "source_table column_name parent_id status parent_seq",
        ("order_detail", "order_id", "1", "late", 2),
        ("order_info", "province_id", None, "null_key", None),
        ("order_info", "user_id", "9", "missing", None),
        dim_sku_info=[("7",)],
        changes=[
            order_detail_insert(id=1, order_id=1, sku_id=7),
            order("delete", id=1),
            order(id=1, user_id=9),
            change("payment_info", "insert", id=1, order_id=1),
            order_detail_insert(id=1, order_id=404),
        ],
    ),
    "order_lifecycle": make_example(
        "order_id status total_cents created_ts paid_ts shipped_ts paid_cents refund_cents",
        ("1", "shipped", 90, 1, 4, 9, 100, 30),
        ("3", "paid", None, None, 2, None, 0, 0),
        changes=[
            order("update", 9, id=1, order_status="shipped", total_cents=90),
            order("insert", 1, id=1, order_status="unpaid", total_cents=100),
            *(order("update", ts, id=1, order_status="paid") for ts in (5, 4)),
            *(
                change("payment_info", "insert", id=n, order_id=1, amount_cents=50)
                for n in "112"
            ),
            change("order_refund_info", "insert", id=1, order_id=1, refund_cents=30),
            *(order("delete", 2, id=2), order("insert", 1, id=2)),
            order("update", 2, id=3, order_status="paid"),
        ],
    ),
    "province_order_stats_stream": make_example(
        "hour_start province_id province_name n_orders buyers total_cents",
        (0, "1", "North", 3, 1, 30),
        (3600, None, None, 1, 1, 0),
        dim_base_province=[("1", "North")],
        changes=[
            order(ts=3600, id=4, user_id=1),
            order(ts=0, id=1, province_id=1, user_id=1, total_cents=10),
            order(ts=3599, id=2, province_id=1, user_id=1, total_cents=20),
            order(ts=5, id=3, province_id=1),
            order(ts=5, id=1, province_id=1, user_id=2, total_cents=999),
            order(ts=None, id=5, province_id=1, user_id=3),
        ],
    ),
    "category_sales_rollup": make_example(
        "category_id n_ancestors in_loop n_lines amount_cents",
        ("empty", 0, False, 0, 0),
        ("leaf", 1, False, 2, 6),
        ("loop", 0, True, 2, None),
        ("root", 0, False, 2, 6),
        dim_base_category=[
            ("root",),
            ("leaf", "", "root"),
            ("loop", "", "loop"),
            ("empty",),
        ],
        dim_sku_info=[("7", "", "", "", "leaf"), ("8", "", "", "", "loop")],
        changes=[
            *(
                order_detail_insert(id=1, sku_id=7, sku_num=2, price_cents=3),
                order_detail_insert(id=2, sku_id=7, sku_num=1),
            ),
            *(
                order_detail_insert(
                    id=n, sku_id=8, sku_num=LARGE_INT, price_cents=LARGE_INT
                )
                for n in (3, 4)
            ),
        ],
    ),
    "item_daily_stats": make_example(
        "item units order_cents",
        ("7", LARGE_INT, LARGE_INT**2),
        ("8", 2 * LARGE_INT, None),
        ("9", 2 * LARGE_INT, None),
        changes=[
            *(
                order_detail_insert(
                    id=n, sku_id=min(n, 8), sku_num=LARGE_INT, price_cents=LARGE_INT
                )
                for n in (7, 8, 80)
            ),
            order_detail_insert(
                id=9, sku_id=9, sku_num=2 * LARGE_INT, price_cents=LARGE_INT
            ),
        ],
    ),
    "unique_visitor_stream": make_example(
        "seq day is_new",
        (3, DAY_1, "0"),
        (5, DAY_2, "1"),
        log=[
            record("a", "1", day=1, start={"entry": "icon"}, page=HOME),
            record("a", page=HOME | {"last_page_id": "cart"}),
            record("a", "1", ms=9, page=HOME),
            record("a", "1", ms=1, page=HOME),
            *[record("a", "1", day=1, page=HOME)] * 2,
        ],
    ),
    "log_route_counts_stream": make_example(
        "day route is_new n_messages",
        (None, "page", None, 1),
        (DAY_1, "start", "1", 1),
        (DAY_2, "display", "0", 2),
        (DAY_2, "page", "0", 1),
        log=[
            record("a", "1", start={"entry": None}, page=HOME, displays=[{}]),
            record("a", "1", day=1, page=HOME, displays=[{}, {}]),
            {"common": {"mid": ""}},
        ],
    ),
    "log_split_stream": make_example(
        "pos mid item",
        (-1, RESERVED, None),
        (0, RESERVED, RESERVED),
        log=[record(RESERVED, fraction=0.5, page={}, displays=[{"item": RESERVED}])],
    ),
    "db_change_route_stream": make_example(
        "payload",
        (f'{{"id":"{RESERVED}","total":0.5}}',),
        table_process=[ORDER_RULE],
        changes=[order(id=RESERVED, total=0.5)],
    ),
    "top_displayed_items_stream": make_example(
        "place item n_displays sku_name",
        (1, "7", 2, "Lamp"),
        (2, "10", 1, None),
        (3, "9", 1, None),
        dim_sku_info=[("7", "Lamp")],
        log=[
            record("a", page=HOME, displays=[{"item": n} for n in (9, 7, 10, 7, None)])
        ],
    ),
    "display_click_through": make_example(
        "pos n_displays n_clicked click_rate",
        (0, 2, 1, 0.5),
        (2, 1, 1, 1.0),
        log=[
            *2
            * [
                record(
                    "a",
                    page=HOME,
                    displays=[{"item": 7}, {}, {"item": 7}],
                    actions=CLICK,
                )
            ],
            record("b", page=HOME, displays=[{"item": 8}], actions=CLICK),
        ],
    ),
    "search_keyword_stats": make_example(
        "word searches devices searches_clicked",
        ("red", 2, 1, 1),
        ("Éa", 1, 1, 0),
        log=[
            record("a", page={"keyword": " Red\tred\nÉA"}),
            record("a", page={"keyword": "RED"}, actions=CLICK),
        ],
    ),
    "item_browse_rank": make_example(
        "item in_weight out_weight score",
        ("7", 1, 1, pytest.approx(0.5)),
        ("8", 1, 1, pytest.approx(0.5)),
        log=[
            view("a", "8", 30),
            view("a", "7", 0),
            view("a", "7", 31),
            view("a", "9", 62),
        ],
    ),
    "page_transitions": make_example(
        "from_page to_page n_moves devices share",
        (None, "cart", 1, 1, 0.25),
        (None, "home", 3, 2, 0.75),
        ("home", "home", 1, 1, 1.0),
        log=[
            *(record(mid, ms=ms, page=HOME) for mid, ms in zip("aaab", (0, 0, 1, 0))),
            record("a", page={"page_id": "cart"}),
            record("a", page=HOME | {"last_page_id": "home"}),
        ],
    ),
    "new_visitor_retention": make_example(
        "cohort_day days_after cohort_size retained retention",
        (DAY_1, 1, 2, 0, 0.0),
        (DAY_1, 2, 2, 1, 0.5),
        log=[*map(record, "abc", "110"), message(4, record("a", day=2), days=2)],
    ),
    "device_user_identity": make_example(
        "mid visitor_id n_devices n_users",
        ("1", "1", 1, 0),
        *((mid, "a", 3, 2) for mid in "abc"),
        log=[
            {"common": {"mid": mid, "uid": uid}}
            for mid, uid in zip("cbba1", [*"2211", None])
        ],
    ),
    "visitor_flag_repair_event_time": make_example(
        "seq earliest_day is_new is_new_live needs_correction",
        (2, DAY_2, "0", "1", True),
        (3, DAY_2, "1", "0", True),
        (4, DAY_2, "0", "0", False),
        log=[record("a"), *(record("a", "1", day=day) for day in (2, 1, 3))],
    ),
    "visitor_flag_repair_local_day": make_example(
        "local_day is_new_local is_new_utc",
        (DAY_2, "1", "0"),
        (DAY_2, "1", "1"),
        (DAY_3, "0", "0"),
        log=[record("a", "1", ms=hour * 3_600_000) for hour in (16, 24, 40)],
    ),
    "visitor_flag_audit": make_example(
        "n_records n_claimed n_repaired n_odd devices_repaired repaired_share",
        (6, 4, 2, 1, 1, 0.5),
        log=[
            *(record("a", "1", day=day) for day in (0, 0, 1, 2)),
            record("a"),
            record("a", " 1"),
        ],
    ),
    "arrival_lag_report": make_example(
        "n_rows n_untimed n_ahead n_over_minute n_over_hour p50_ms p99_ms max_ms",
        (5, 1, 1, 2, 1, 60_000, 3_600_001, 3_600_001),
        log=[
            {"common": {"mid": "a"}, "ts": lag and START_MS - lag}
            for lag in (None, -1, 60_000, 3_600_000, 3_600_001)
        ],
    ),
    "log_field_profile": make_example(
        "path kind n_values n_records first_seq",
        ("$.a", "array", 2, 2, 1),
        ("$.a[]", "null", 1, 1, 2),
        ("$.a[]", "number", 3, 2, 1),
        *(("$.b" + "[]" * depth, "array", 1, 1, 3) for depth in range(30)),
        log=[
            {"a": [1, 2.5]},
            {"a": [3, None]},
            '{"b":' + "[" * 30 + "]" * 30 + "}",
            "[1]",
        ],
    ),
    "landing_topic_reconcile": make_example(
        "day line file_copies topic_copies",
        (DAY_1, "b", 0, 1),
        (DAY_1, "lost", 2, 0),
        app_log_files=[
            *(
                ("east", START.date(), line_no, text)
                for line_no, text in ((1, "a"), (1, "a"), (2, "lost"))
            ),
            ("west", START.date(), 2, "lost"),
            ("east", date(2024, 1, 1), 1, "another day"),
        ],
        log=["a\nb", None],
    ),
}


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(spark, tmp_path, side_by_side, job):
    def check_example(job_name: str) -> None:
        tables, columns, expected = EXAMPLES[job_name]
        result = JOBS[job_name](spark, write_tables(tmp_path / job_name, **tables))
        assert collect_sorted_tuples(result, *columns) == expected

    side_by_side(check_example)
