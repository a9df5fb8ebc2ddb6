"""Tests for running jobs from the command line."""

import pytest

from streamlayers import cli
from streamlayers.jobs import JOBS
from streamlayers.plans.log_detail import InvalidRecordError
from streamlayers.sinks.tables import read_published
from tests.warehouse import message, record, collect_sorted_tuples, write_tables

# The second record is on the next day in Shanghai, but not in UTC.
LOG = [
    message(1, record("a", "1")),
    message(2, record("a", "1", ms=17 * 3_600_000)),
    message(3, {"common": {"mid": "undated"}}),
    message(4, "{}"),
]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    source = write_tables(tmp_path / "source", ods_base_log=LOG)
    return lambda job, *args: cli.main(
        [job, "--source", source, "--output", str(tmp_path), *args]
    )


@pytest.mark.parametrize("name", JOBS)
def test_help_shows_job_description(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])

    assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out


def test_streams_keep_running_with_checkpoints_and_restarts_by_default():
    options = cli.build_parser().parse_args(
        ["db_change_intake_stream", "--source", "tables"]
    )

    assert not options.until_caught_up
    assert options.checkpoint_seconds == 10
    assert (options.max_restarts, options.restart_delay_seconds) == (2, 60)


def test_stream_uses_configured_paths_and_time_zone(spark, run, tmp_path):
    options = ["--checkpoint", f"{tmp_path}/progress", "--zone", "Asia/Shanghai"]

    run("log_split_stream", "--until-caught-up", *options)

    messages_df = spark.read.parquet(f"{tmp_path}/topics")
    assert collect_sorted_tuples(messages_df, "seq", "is_new") == [
        (1, "1"),
        (2, "0"),
        (3, None),
    ]
    assert (tmp_path / "progress/split/commits/0").exists()


def test_report_is_published_under_job_name(spark, run, tmp_path):
    run("visit_sessions", "--gap-minutes", "1440")

    assert collect_sorted_tuples(
        read_published(spark, f"{tmp_path}/visit_sessions"), "page_views"
    ) == [(2,)]


def test_detail_table_is_partitioned_by_day_and_keeps_null_dates(spark, run, tmp_path):
    run("page_log_detail")

    detail_df = read_published(spark, f"{tmp_path}/page_log_detail")
    assert collect_sorted_tuples(detail_df, "seq", "day") == [
        (1, "20240301"),
        (2, "20240301"),
        (3, None),
    ]
    assert len(list(tmp_path.glob("page_log_detail/*/day=*"))) == 2


def test_strict_mode_raises_after_quarantining_invalid_record(run, tmp_path):
    with pytest.raises(InvalidRecordError, match="Record 4 is faulty: no_device"):
        run("log_quarantine", "--strict")

    assert list(tmp_path.glob("log_quarantine/*/arrival_day=20240301/reason=no_device"))
