"""Tests for resuming from a previous deployment using a business time zone."""

import json
from dataclasses import replace
from datetime import date

from streamlayers.functions.days import HOUR_MS
from streamlayers.plans.log_detail import (
    display_log_detail,
    page_log_detail,
    start_log_detail,
)
from streamlayers.plans.traffic import daily_visitors
from streamlayers.plans.visitor_flags import (
    visitor_first_day_merge,
    visitor_flag_repair,
)
from streamlayers.streaming.log_split import log_split_stream
from streamlayers.streaming.settings import CATCH_UP_SETTINGS
from streamlayers.streaming.takeover import (
    log_takeover_stream,
    visitor_flag_resume_stream,
)
from streamlayers.streaming.traffic import visitor_stats_window_stream
from tests.warehouse import message, record, collect_sorted_tuples, write_tables

ZONE = "Asia/Shanghai"


def make_claim_message(seq: int, mid: str, utc_hour: int, **fields) -> tuple:
    """Build a log message flagged as a new visitor. Midnight in Shanghai is 16:00 UTC."""
    return message(
        seq, record(mid, "1", ms=utc_hour * HOUR_MS, **fields), hours=utc_hour
    )


LOG = [
    make_claim_message(1, "a", 15),
    make_claim_message(2, "b", 17),
    make_claim_message(3, "a", 17, page={}, displays=[{}], kept=1.50),
    make_claim_message(4, "b", 25),
    make_claim_message(5, "b", 26, start={"entry": "icon"}),
]


def test_merge_and_resume_match_uninterrupted_run(spark, tmp_path):
    before_source = write_tables(tmp_path / "before", ods_base_log=LOG[:2])
    after_source = write_tables(tmp_path / "after", ods_base_log=LOG[2:])
    full_source = write_tables(tmp_path / "whole", ods_base_log=LOG)
    state_path = f"{tmp_path}/visitor_state"

    visitor_first_day_merge(spark, before_source, str(tmp_path), zone=ZONE)
    merged_df = visitor_first_day_merge(
        spark, after_source, str(tmp_path), state_path, ZONE
    )
    settings = replace(
        CATCH_UP_SETTINGS, output=f"{tmp_path}/resumed", start_position="3"
    )
    resumed_df = visitor_flag_resume_stream(
        spark, full_source, settings, ZONE, state_path
    )

    assert collect_sorted_tuples(merged_df) == [
        ("a", "20240301", "saved", None),
        ("b", "20240302", "saved", None),
    ]
    assert (
        collect_sorted_tuples(resumed_df, "is_new", "first_day")
        == [("0", "20240301")] + [("1", "20240302")] * 2
    )
    written_rows = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/resumed/repaired"), "seq", "value"
    )
    uninterrupted_df = log_split_stream(spark, full_source, zone=ZONE).filter(
        "seq >= 3 AND pos = -1"
    )
    assert written_rows == collect_sorted_tuples(uninterrupted_df, "seq", "value")
    assert json.loads(written_rows[0][1]) == json.loads(LOG[2][2].replace('"1"', '"0"'))


def test_takeover_bootstraps_state_from_files_and_publishes_from_start_position(
    spark, tmp_path
):
    log_file_rows = [("east", date(2024, 3, 1), 1, LOG[0][2])]
    log = [*LOG, message(6, record("c")), message(7, "faulty")]
    source = write_tables(
        tmp_path / "source", ods_base_log=log, app_log_files=log_file_rows
    )
    settings = replace(
        CATCH_UP_SETTINGS, output=str(tmp_path), start_position="2024-03-01T16:00:00Z"
    )

    published_df = log_takeover_stream(spark, source, settings)

    assert collect_sorted_tuples(published_df.drop("value", "mid")) == [
        (2, "dwd_page_log", "1", "20240302", "topic", 0),
        (3, "dwd_page_log", "0", "20240301", "files", 1),
        (4, "dwd_page_log", "1", "20240302", "topic", 0),
        (5, "dwd_start_log", "1", "20240302", "topic", 0),
        (6, "dwd_page_log", "0", None, None, 0),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/topics").filter("pos = 0"), "seq"
    ) == [(3,)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine"), "seq"
    ) == [(7,)]


def test_flag_repair_jobs_use_business_time_zone_for_day_boundaries(spark, tmp_path):
    source = write_tables(tmp_path, ods_base_log=LOG)

    def run_and_collect(job, *columns: str) -> list[tuple]:
        return collect_sorted_tuples(job(spark, source, zone=ZONE), *columns)

    expected_flags = [(1, "1"), (2, "1"), (3, "0"), (4, "1"), (5, "1")]
    assert run_and_collect(visitor_flag_repair, "seq", "is_new") == expected_flags
    assert run_and_collect(page_log_detail, "seq", "is_new") == expected_flags[:4]
    assert run_and_collect(start_log_detail, "seq", "is_new") == expected_flags[4:]
    assert run_and_collect(display_log_detail, "seq", "day") == [(3, "20240302")]
    assert run_and_collect(daily_visitors, "day", "devices", "new_devices") == [
        ("20240301", 1, 1),
        ("20240302", 2, 1),
    ]
    windows = run_and_collect(visitor_stats_window_stream, "window_start", "is_new")
    assert [flag for _, flag in windows] == ["1", "0", "1", "1"]
