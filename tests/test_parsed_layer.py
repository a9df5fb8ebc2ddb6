"""Test that reports give the same results from a parsed layer that started late and has gaps."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from streamlayers.operators.app_log import parse_records
from streamlayers.plans.dimensions import source_table_mirror
from streamlayers.plans.log_detail import log_quarantine
from streamlayers.plans.merchandising import item_daily_stats
from streamlayers.plans.traffic import daily_visitors
from streamlayers.plans.visitor_flags import visitor_flag_repair
from streamlayers.sources import feeds
from streamlayers.sources.feeds import PARSED_FOLDER_SETTING, read_all_records
from streamlayers.sources.tables import CHANGE_TOPIC, LOG_TOPIC
from streamlayers.streaming.parsed_layer import db_parse_stream, log_parse_stream
from streamlayers.streaming.settings import CATCH_UP_SETTINGS
from tests.odd_shop import generate_fuzz_tables
from tests.warehouse import add_file, assert_meets_spec, write_tables


@pytest.fixture(scope="module")
def source_and_layer(spark, tmp_path_factory) -> tuple[str, str]:
    """Build a parsed layer that starts mid-file and lacks two later files, one mid-sequence."""
    tables = generate_fuzz_tables(seed=1)
    streams = {LOG_TOPIC: log_parse_stream, CHANGE_TOPIC: db_parse_stream}
    initial_rows = {
        topic: tables[topic][:300] + tables[topic][400:600] for topic in streams
    }
    source = write_tables(tmp_path_factory.mktemp("source"), **tables | initial_rows)
    parsed_dir = str(tmp_path_factory.mktemp("parsed"))
    for topic, stream in streams.items():
        start = str(tables[topic][100][0])
        stream(
            spark,
            source,
            replace(CATCH_UP_SETTINGS, output=parsed_dir, start_position=start),
        )
        add_file(source, topic, tables[topic][300:400])
        add_file(source, topic, tables[topic][600:])
    return source, parsed_dir


@pytest.fixture
def source(source_and_layer, set_conf) -> str:
    set_conf(PARSED_FOLDER_SETTING, source_and_layer[1])
    return source_and_layer[0]


@pytest.mark.parametrize(
    "job",
    [
        daily_visitors,
        item_daily_stats,
        log_quarantine,
        source_table_mirror,
        visitor_flag_repair,
    ],
)
def test_results_from_parsed_layer_match_spec(spark, source, job):
    assert_meets_spec(job, job(spark, source), source)


def test_stored_rows_are_not_reparsed(spark, source, monkeypatch):
    def parse_and_tag(messages, items):
        return parse_records(messages, items=items).withColumn(
            "fault", lit("parsed now")
        )

    monkeypatch.setattr(feeds, "parse_records", parse_and_tag)

    assert read_all_records(spark, source).filter("fault = 'parsed now'").count() == 300


def test_rejects_mismatched_source(spark, source, odd_shop):
    with pytest.raises(ValueError, match="not those of"):
        read_all_records(spark, odd_shop)
