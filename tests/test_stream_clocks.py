"""Test that streaming results are unaffected by arrival time jumps or batch processing time."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from streamlayers.sources.tables import CHANGE_TOPIC, LOG_TOPIC
from streamlayers.streaming import memory
from streamlayers.streaming.handover import Relay
from streamlayers.streaming.orders import order_wide_stream
from streamlayers.streaming.resends import log_resend_dedup_stream
from streamlayers.streaming.settings import CATCH_UP_SETTINGS
from streamlayers.streaming.traffic import (
    bounce_detect_stream,
    visitor_stats_window_stream,
)
from streamlayers.streaming.visitors import visitor_flag_expiring_stream
from tests.warehouse import (
    add_file,
    assert_meets_spec,
    change,
    message,
    record,
    collect_sorted_tuples,
    write_tables,
)

ENTRY = {"page_id": "home"}
ONWARD = {"page_id": "cart", "last_page_id": "home"}

# Maps each job to two related messages and its expected output by column.
PAIRS = {
    order_wide_stream: (
        change("order_detail", "insert", id="a", order_id=1),
        change("order_info", "insert", id=1),
        {"detail_id": ["a"]},
    ),
    bounce_detect_stream: (
        record("a", page=ENTRY),
        record("a", page=ONWARD),
        {"mid": ["ahead"]},
    ),
    visitor_stats_window_stream: (record("a"), record("b"), {"devices": [1, 2]}),
    log_resend_dedup_stream: (record("a"), record("a"), {"seq": [1, 2]}),
    visitor_flag_expiring_stream: (
        record("a", "1"),
        record("a", "1", day=1),
        {"is_new": ["0", "0", "1"]},
    ),
}


def check_pair(spark, folder, job, **settings) -> None:
    first, second, expected = PAIRS[job]
    reads_log = job is not order_wide_stream
    future_event = (
        record("ahead", day=9, page=ENTRY)
        if reads_log
        else change("order_info", "insert", id=2)
    )
    source = write_tables(folder / job.__name__)
    for row in (
        message(1, first),
        message(2, future_event, days=9),
        message(3, second, seconds=5),
    ):
        add_file(source, LOG_TOPIC if reads_log else CHANGE_TOPIC, [row])

    result = job(spark, source, replace(CATCH_UP_SETTINGS, **settings))

    assert {
        name: [value for (value,) in collect_sorted_tuples(result, name)]
        for name in expected
    } == expected


@pytest.mark.parametrize("job", PAIRS)
def test_handles_future_dated_row_in_same_batch(spark, tmp_path, side_by_side, job):
    side_by_side(lambda job: check_pair(spark, tmp_path, job))


@pytest.mark.parametrize("job", PAIRS)
def test_handles_future_dated_row_in_separate_batch(spark, tmp_path, side_by_side, job):
    side_by_side(lambda job: check_pair(spark, tmp_path, job, batch_limit=1))


@pytest.mark.parametrize("job", [log_resend_dedup_stream, visitor_flag_expiring_stream])
def test_short_out_of_order_batches_match_spec(spark, tmp_path, side_by_side, job):
    def check(job) -> None:
        rng = random.Random(1)
        source = write_tables(tmp_path / job.__name__)
        for batch_id, hours in enumerate([0, 1, 73, 0, 146, 73]):
            values = [
                record(*map(rng.choice, ("abcdefgh", "01", [0, 1]))) for _ in range(20)
            ]
            rows = enumerate(values, 20 * batch_id)
            messages = [
                message(*row, hours=hours, minutes=rng.choice([0, 60])) for row in rows
            ]
            add_file(source, LOG_TOPIC, messages)

        assert_meets_spec(
            job, job(spark, source, replace(CATCH_UP_SETTINGS, batch_limit=1)), source
        )

    side_by_side(check)


def test_evicts_state_and_reads_archive_only_for_late_rows(
    spark, tmp_path, monkeypatch
):
    source = write_tables(tmp_path / "source")
    original_read = Relay.read
    batches_read = []

    def read_and_capture_batches(queue, batches):
        batches_read.extend(batches)
        return original_read(queue, batches)

    def run_batch(processing_hour: int, *rows) -> list[int]:
        monkeypatch.setattr(
            memory, "batch_time", lambda: timestamp_seconds(lit(3600 * processing_hour))
        )
        add_file(source, LOG_TOPIC, rows)
        result = log_resend_dedup_stream(
            spark, source, replace(CATCH_UP_SETTINGS, output=str(tmp_path))
        )
        return [seq for (seq,) in collect_sorted_tuples(result, "seq")]

    def count_digests_in_state() -> int:
        state = spark.read.format("statestore").load(f"{tmp_path}/checkpoint/dedup")
        return state.select("key.digest").dropna().distinct().count()

    monkeypatch.setattr(Relay, "read", read_and_capture_batches)
    run_batch(101, *(message(seq, record(mid)) for seq, mid in enumerate("abc", 1)))
    assert run_batch(102, message(4, record("a"), hours=1)) == [1, 2, 3]
    assert (count_digests_in_state(), batches_read) == (3, [])

    assert run_batch(110, message(5, record("a"), hours=9)) == [1, 2, 3, 5]
    assert (count_digests_in_state(), batches_read) == (1, [])

    assert run_batch(110, message(6, record("b"), minutes=1)) == [1, 2, 3, 5]
    assert batches_read
    # Simulate the system clock moving backwards.
    assert run_batch(
        90, message(7, record("c")), message(8, record("a"), hours=10)
    ) == [1, 2, 3, 5]
