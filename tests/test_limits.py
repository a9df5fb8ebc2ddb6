"""Boundary and tie-breaking tests, with a case on each side of every boundary."""

from streamlayers.functions.days import DAY_MS
from streamlayers.plans.dimensions import dim_user_history
from streamlayers.plans.orders import (
    channel_conversion,
    order_click_attribution,
    order_line_as_of,
)
from streamlayers.plans.sketches import hot_devices_approx
from streamlayers.plans.traffic import FUNNEL_PAGES, purchase_funnel
from tests.warehouse import (
    START_MS,
    change,
    message,
    record,
    collect_sorted_tuples,
    write_tables,
)

START_S = START_MS // 1000


def write_topics(folder, log=(), changes=()) -> str:
    topics = {"ods_base_log": log, "ods_base_db_m": changes}
    tables = {
        name: [message(*row) for row in enumerate(rows)]
        for name, rows in topics.items()
    }
    return write_tables(folder, **tables)


def signed_in_record(name: str, ms: int, **fields) -> dict:
    """Build a new-visitor record that uses `name` as its device ID, user ID and channel."""
    common = {"mid": name, "is_new": "1", "uid": name, "channel": name}
    return {"common": common, "ts": START_MS + ms, **fields}


def make_order_changes(user_id: str) -> list[dict]:
    return [
        change("order_info", "insert", START_S, id=user_id, user_id=user_id),
        change(
            "order_detail", "insert", START_S, id=user_id, order_id=user_id, sku_id=7
        ),
    ]


def test_click_attribution_window_is_one_day_inclusive(spark, tmp_path):
    click_offsets = {
        "too early": -DAY_MS - 1,
        "earliest": -DAY_MS,
        "latest": 0,
        "too late": 1,
    }
    click = [{"action_id": "click", "item": "7"}]
    log = [
        signed_in_record(user_id, ms, actions=click)
        for user_id, ms in click_offsets.items()
    ]
    changes = [row for user_id in click_offsets for row in make_order_changes(user_id)]

    order_lines = order_click_attribution(spark, write_topics(tmp_path, log, changes))

    assert collect_sorted_tuples(order_lines, "user_id", "click_seq") == [
        ("earliest", 1),
        ("latest", 2),
        ("too early", None),
        ("too late", None),
    ]


def test_conversion_window_is_one_week_inclusive(spark, tmp_path):
    visit_offsets = {
        "too early": -7 * DAY_MS - 1,
        "earliest": -7 * DAY_MS,
        "latest": 0,
        "too late": 1,
    }
    log = [signed_in_record(user_id, ms) for user_id, ms in visit_offsets.items()]
    changes = [row for user_id in visit_offsets for row in make_order_changes(user_id)]

    channels = channel_conversion(spark, write_topics(tmp_path, log, changes))

    assert collect_sorted_tuples(channels, "channel", "converted_devices") == [
        ("earliest", 1),
        ("latest", 1),
        ("too early", 0),
        ("too late", 0),
    ]


def test_order_line_uses_last_price_update_in_same_second(spark, tmp_path):
    prices = [
        (START_S, 100),
        (START_S, 200),
        (START_S + 1, 300),
        (START_S - 1, 400),
        (None, 500),
    ]
    updates = [
        change("sku_info", "update", ts, id=7, price_cents=cents)
        for ts, cents in prices
    ]

    order_lines = order_line_as_of(
        spark, write_topics(tmp_path, changes=make_order_changes("a") + updates)
    )

    assert collect_sorted_tuples(order_lines, "origin", "list_cents") == [
        ("change", 200)
    ]


def test_funnel_steps_require_strictly_increasing_timestamps(spark, tmp_path):
    times_by_day = [
        (1, 1, 2, 3),
        (1, 2, 2, 3),
        (1, 2, 3, 3),
        (1, 2, 3, 4),
        (1, 3, 2, 4),
    ]
    log = [
        record("a", day=day, ms=ms, page={"page_id": page})
        for day, times in enumerate(times_by_day)
        for page, ms in zip(FUNNEL_PAGES, times)
    ]

    daily_rows = collect_sorted_tuples(
        purchase_funnel(spark, write_topics(tmp_path, log))
    )

    assert [sum(row[2:]) for row in daily_rows] == [1, 2, 3, 4, 2]


def test_user_version_closes_on_delete_but_not_on_same_second_revert(spark, tmp_path):
    update_and_revert = [("update", 2, 9), ("update", 2, 1)]
    events = [("insert", 1, 1), *update_and_revert, ("delete", 3, 1), ("insert", 5, 1)]
    changes = [
        change("user_info", op, ts, id=1, user_level=level) for op, ts, level in events
    ]

    history = dim_user_history(spark, write_topics(tmp_path, changes=changes))

    assert collect_sorted_tuples(history, "version", "valid_from", "valid_to") == [
        (1, 1, 3),
        (2, 5, None),
    ]


def test_hot_device_threshold_is_one_percent_inclusive(spark, tmp_path):
    log = (
        [record("")] * 197 + [record("just hot")] * 2 + [record("quiet"), "not counted"]
    )

    hot_devices = hot_devices_approx(spark, write_topics(tmp_path, log))

    assert collect_sorted_tuples(hot_devices) == [("", 197, 200), ("just hot", 2, 200)]
