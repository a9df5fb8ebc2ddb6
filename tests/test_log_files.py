"""Tests for backfilling from plain-text log files."""

import gzip
import os
from datetime import date

from streamlayers.plans.log_detail import log_split_backfill
from streamlayers.sources.log_files import read_text_files
from streamlayers.streaming.log_split import log_split_stream, raw_log_landing_stream
from streamlayers.streaming.settings import StreamSettings
from tests.odd_shop import generate_fuzz_tables
from tests.warehouse import START, collect_sorted_tuples, write_tables


def test_reader_preserves_line_order_across_splits_and_sets_file_day(
    spark, tmp_path, set_conf
):
    lines = [str(number) if number > 400 else "" for number in range(700)]
    (tmp_path / "app.2024-02-28.log").write_text("\n".join(lines))
    (tmp_path / "app.2024-02-29.log.gz").write_bytes(gzip.compress(b"packed\r\n"))
    (tmp_path / "app.log").write_text("current\n")
    os.utime(tmp_path / "app.log", (START.timestamp(),) * 2)
    set_conf("spark.sql.files.maxPartitionBytes", 150)

    rows = collect_sorted_tuples(
        read_text_files(spark, str(tmp_path)), "file_day", "line_no", "value"
    )

    assert [value for _, _, value in rows[:-2]] == lines
    assert len({line_no for _, line_no, _ in rows[:-2]}) == len(lines)
    assert rows[-2:] == [
        (date(2024, 2, 29), 1, "packed\r"),
        (START.date(), 1, "current"),
    ]


def test_backfill_from_landed_files_matches_streaming_output(spark, tmp_path):
    log = [
        row
        for row in generate_fuzz_tables(seed=4)["ods_base_log"]
        if "\n" not in (row[2] or "")
    ]
    source = write_tables(tmp_path / "source", ods_base_log=log)
    raw_log_landing_stream(
        spark, source, StreamSettings(str(tmp_path), until_caught_up=True)
    )

    backfilled = log_split_backfill(spark, source, text_files=f"{tmp_path}/files")

    columns = ("topic", "pos", "mid", "is_new", "value")
    assert collect_sorted_tuples(backfilled, *columns) == collect_sorted_tuples(
        log_split_stream(spark, source), *columns
    )
