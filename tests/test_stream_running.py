"""How streams are deployed: triggers, restarts, start positions, Kafka and live rule edits."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from streamlayers.session import get_kafka_client_options
from streamlayers.sinks.topics import to_kafka_records
from streamlayers.sources.feeds import PARSED_FOLDER_SETTING, read_all_records
from streamlayers.sources.tables import CHANGE_TOPIC, LOG_TOPIC
from streamlayers.sources.topics import (
    read_file_stream,
    from_kafka_records,
    build_kafka_options,
)
from streamlayers.streaming import attributes, runner
from streamlayers.streaming.anomalies import feed_volume_anomaly_stream
from streamlayers.streaming.change_routing import (
    db_change_intake_stream,
    db_change_route_stream,
    db_route_refresh_stream,
)
from streamlayers.streaming.log_split import log_split_stream, raw_log_landing_stream
from streamlayers.streaming.parsed_layer import log_parse_stream
from streamlayers.streaming.resends import log_resend_dedup_stream
from streamlayers.streaming.runner import StreamJob
from streamlayers.streaming.settings import CATCH_UP_SETTINGS, StreamSettings
from tests.warehouse import (
    START,
    add_file,
    change,
    message,
    record,
    collect_sorted_tuples,
    write_tables,
)

LOG = [
    message(1, record("a", "1", start={"entry": "icon"})),
    message(
        2, record("a", "1", day=1, page={"page_id": "home"}, displays=[{"item": "7"}])
    ),
    message(3, "not a record"),
]
CHANGES = [
    message(9, change("user_info", "insert", id=1, name="first")),
    message(10, change("user_info", "insert", id=1, name="second")),
    message(11, change("order_info", "insert", id=5)),
    message(12, change("order_info", "insert")),
]
RULES = [
    (1, "order_info", "insert", "kafka", "dwd_order", "id"),
    (2, "user_info", "insert", "hbase", "dim_user", "id,name"),
]


@pytest.fixture
def source(tmp_path):
    return write_tables(
        tmp_path / "source",
        ods_base_log=LOG,
        ods_base_db_m=CHANGES,
        table_process=RULES,
    )


@pytest.fixture
def settings(tmp_path):
    return replace(
        CATCH_UP_SETTINGS,
        output=str(tmp_path / "output"),
        checkpoint=str(tmp_path / "progress"),
    )


@pytest.fixture
def kafka(monkeypatch, source):
    """Mock the Kafka connector: serve source files as Kafka records and capture sent messages."""
    captured = {"options": None, "sent": [], "ids": []}

    def fake_kafka_stream(spark, options):
        captured["options"] = options
        records_df = read_file_stream(spark, source, options["subscribe"]).selectExpr(
            "arrived_at AS timestamp",
            "0 AS partition",
            "seq AS offset",
            "binary(value) AS value",
        )
        return from_kafka_records(records_df)

    def fake_send_to_kafka(messages_df, brokers):
        captured["sent"] += collect_sorted_tuples(messages_df, "topic", "value")
        records = to_kafka_records(messages_df).collect()
        captured["ids"] += [dict(row.headers)["message_id"] for row in records]

    monkeypatch.setattr(runner, "kafka_stream", fake_kafka_stream)
    monkeypatch.setattr(runner, "send_to_kafka", fake_send_to_kafka)
    return captured


@pytest.mark.parametrize("failures", [2, 3])
def test_job_restarts_at_most_twice_with_one_minute_delay(
    spark, source, monkeypatch, failures
):
    delays, attempts = [], []
    monkeypatch.setattr(runner, "sleep", delays.append)

    def write_batch(batch_df, batch_id):
        attempts.append(batch_id)
        if len(attempts) <= failures:
            raise RuntimeError("simulated failure")

    job = StreamJob(spark, source, StreamSettings(until_caught_up=True), "flaky")
    job.add_stage("only", job.read(LOG_TOPIC), write_batch)
    if failures > 2:
        with pytest.raises(StreamingQueryException):
            job.run()
    else:
        job.run()

    assert (attempts, delays) == ([0, 0, 0], [60, 60])


def test_latest_start_position_skips_backlog_only_on_first_run(spark, source, settings):
    settings = replace(settings, start_position="latest")
    assert db_change_intake_stream(spark, source, settings).isEmpty()

    add_file(source, CHANGE_TOPIC, [message(20, change("order_info", "insert", id=6))])

    assert collect_sorted_tuples(
        db_change_intake_stream(spark, source, settings), "seq"
    ) == [(20,)]


def test_output_cannot_be_reused_by_another_job_or_checkpoint(spark, source, settings):
    StreamJob(spark, source, settings, "first")
    StreamJob(spark, source, settings, "first")

    with pytest.raises(ValueError, match="another job"):
        StreamJob(spark, source, settings, "second")
    with pytest.raises(ValueError, match="another checkpoint"):
        StreamJob(spark, source, replace(settings, checkpoint=None), "first")


def test_out_of_order_files_require_single_batch(spark, source):
    add_file(source, LOG_TOPIC, [message(0, record("a", "1", day=1))])

    with pytest.raises(ValueError, match="part-1.parquet may be read after"):
        log_split_stream(spark, source, replace(CATCH_UP_SETTINGS, batch_limit=1))
    records_df = log_split_stream(spark, source).filter("pos = -1")
    assert collect_sorted_tuples(records_df, "seq", "is_new") == [
        (0, "1"),
        (1, "0"),
        (2, "1"),
    ]


def test_out_of_order_message_in_later_file_fails_job(spark, source, settings):
    log_split_stream(spark, source, settings)
    add_file(source, LOG_TOPIC, [message(0, record("a", "1", day=1))])

    with pytest.raises(StreamingQueryException, match="seq 0 came after 3"):
        log_split_stream(spark, source, settings)
    assert spark.read.parquet(f"{settings.output}/topics").filter("seq = 0").isEmpty()
    assert (
        log_split_stream(spark, source, replace(settings, check_order=False)).count()
        == 4
    )


def test_large_backlog_is_split_into_micro_batches(
    spark, source, settings, monkeypatch
):
    monkeypatch.setattr(runner, "STEP_BYTES_PER_CORE", 1)
    add_file(source, LOG_TOPIC, [message(4, record("b"))])
    job = StreamJob(spark, source, settings, "steps")
    batch_sizes = []

    job.add_stage(
        "count", job.read(LOG_TOPIC), lambda df, _: batch_sizes.append(df.count())
    )
    job.run()

    assert batch_sizes == [3, 1]


@pytest.mark.parametrize(
    "position, first",
    [("earliest", None), ("2", 2), ("2024-03-01T09:00:00+08:00", 5), ("2030-01-01", 8)],
)
def test_file_source_start_position_resolves_to_seq(
    spark, source, settings, position, first
):
    add_file(
        source,
        LOG_TOPIC,
        [message(5, "", hours=2), message(6, ""), message(7, "", hours=1)],
    )

    job = StreamJob(
        spark, source, replace(settings, start_position=position), "positioned"
    )

    assert job.first_seq(LOG_TOPIC) == first


def test_kafka_start_position_accepts_offsets_or_timestamp():
    offsets = '{"raw": {"0": 23}}'

    assert build_kafka_options("", "raw", "", offsets)["startingOffsets"] == offsets
    assert (
        build_kafka_options("", "raw", "", "1970-01-01T00:00:02Z")["startingTimestamp"]
        == "2000"
    )
    with pytest.raises(ValueError, match="offsets or a time"):
        build_kafka_options("", "raw", "", "17")


def test_large_dimension_lookup_prunes_bucket_partitions(
    spark, source, settings, monkeypatch
):
    monkeypatch.setattr(attributes, "BUCKET_BYTES", 1000)
    add_file(source, "dim_base_province", [(str(n), f"name {n}") for n in range(200)])
    lookups = attributes.AttributeLookups(
        StreamJob(spark, source, settings, "wide"), "province_name"
    )

    enriched_df = lookups.add_to(spark.sql("VALUES '7', NULL AS batch(province_id)"))

    assert collect_sorted_tuples(enriched_df) == [(None, None), ("7", "name 7")]
    assert (
        "PartitionFilters: [bucket"
        in enriched_df._jdf.queryExecution().executedPlan().toString()
    )


def test_rejects_unknown_start_position():
    with pytest.raises(ValueError, match="start position"):
        StreamSettings(start_position="middle")


def test_echo_prints_every_message_with_label_prefix(spark, source, capsys):
    add_file(source, LOG_TOPIC, [message(seq, record("b")) for seq in range(4, 50)])

    log_split_stream(spark, source, replace(CATCH_UP_SETTINGS, echo=True))
    db_change_intake_stream(spark, source, replace(CATCH_UP_SETTINGS, echo=True))

    labels = [line.split("> ")[0] for line in capsys.readouterr().out.splitlines()]
    assert labels == ["start"] + ["page"] * 47 + ["display"] + ["mysql"] * len(CHANGES)


def test_log_split_reads_raw_landing_output(spark, source, settings, tmp_path):
    raw_log_landing_stream(spark, source, settings)

    (landed_file,) = tmp_path.glob("output/files/file_day=2024-03-01/*.txt")
    assert landed_file.read_text() == "".join(f"{value}\n" for _, _, value in LOG)
    messages_df = log_split_stream(spark, settings.output)
    assert collect_sorted_tuples(messages_df, "seq", "pos") == [
        (1, -1),
        (2, -1),
        (2, 0),
    ]


def test_log_split_reads_from_and_publishes_to_kafka(spark, source, settings, kafka):
    result_df = log_split_stream(
        spark, source, replace(settings, brokers="broker.invalid:9092")
    )

    assert kafka["options"] == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": LOG_TOPIC,
        "groupIdPrefix": "log_split",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000000",
    }
    assert kafka["sent"] == collect_sorted_tuples(result_df, "topic", "value")
    assert collect_sorted_tuples(result_df, "topic", "is_new") == [
        ("dwd_display_log", "0"),
        ("dwd_page_log", "0"),
        ("dwd_start_log", "1"),
    ]
    quarantine_df = spark.read.parquet(f"{settings.output}/quarantine")
    assert collect_sorted_tuples(quarantine_df, "reason", "value") == [
        ("not_json", "not a record")
    ]


def test_replaying_completed_batch_sends_no_duplicates(
    spark, source, settings, kafka, tmp_path
):
    settings = replace(settings, brokers="broker.invalid:9092")
    log_split_stream(spark, source, settings)
    for commit in tmp_path.glob("progress/split/commits/*"):
        commit.unlink()

    log_split_stream(spark, source, settings)

    assert (tmp_path / "progress/split/commits/0").exists()
    assert len(kafka["sent"]) == len(set(kafka["ids"])) == 3


def test_rejects_parsed_layer_built_from_kafka(
    spark, source, settings, kafka, set_conf
):
    log_parse_stream(spark, source, replace(settings, brokers="broker.invalid:9092"))
    set_conf(PARSED_FOLDER_SETTING, settings.output)

    with pytest.raises(ValueError, match="messages of Kafka"):
        read_all_records(spark, source)


def test_kafka_client_options_are_read_from_session_conf(spark, set_conf):
    set_conf("spark.streamlayers.kafka.security.protocol", "SASL_SSL")

    assert get_kafka_client_options(spark) == {"kafka.security.protocol": "SASL_SSL"}


def test_cdc_routing_preserves_kafka_order_and_publishes_only_facts(
    spark, source, settings, kafka
):
    settings = replace(
        settings, brokers="broker.invalid:9092", dimension_schema="from_kafka"
    )

    db_change_route_stream(spark, source, settings)

    assert kafka["sent"] == [("dwd_order", '{"id":5}')]
    assert collect_sorted_tuples(spark.table("from_kafka.dim_user")) == [
        ("1", "second")
    ]


def run_live(spark, job, source: str, settings: StreamSettings, callback):
    """Run a job in a background thread until ``callback(wait_for_batch)`` returns."""
    settings = replace(settings, until_caught_up=False, checkpoint_seconds=1)

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not any(Path(settings.checkpoint).glob(f"*/commits/{batch_id}")):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(job, spark, source, settings)
        try:
            callback(wait_for_batch)
        finally:
            for query in spark.streams.active:
                query.stop()
    return future.result()


def test_running_job_applies_rule_edit_and_creates_sink_table(spark, source, settings):
    settings = replace(settings, dimension_schema="edited_live")
    rule_edit = (
        1,
        START + timedelta(hours=1),
        "order_info",
        "insert",
        "hbase",
        "dim_order",
        "id",
    )

    def edit_rule_and_insert_order(wait_for_batch) -> None:
        wait_for_batch(0)
        add_file(source, "table_process_edits", [rule_edit])
        add_file(
            source,
            CHANGE_TOPIC,
            [message(20, change("order_info", "insert", id=6), hours=1)],
        )
        wait_for_batch(1)

    result_df = run_live(
        spark, db_route_refresh_stream, source, settings, edit_rule_and_insert_order
    )

    assert collect_sorted_tuples(
        result_df.filter("seq > 10"), "seq", "edit_no", "sink_table"
    ) == [
        (11, None, "dwd_order"),
        (20, 1, "dim_order"),
    ]
    assert collect_sorted_tuples(spark.table("edited_live.dim_order")) == [("6",)]


def test_running_job_loads_its_inbox_entries_into_state(
    spark, source, settings, tmp_path
):
    def send_duplicates(wait_for_batch) -> None:
        # Each input file triggers two micro-batches: one for its data, one for its state entries.
        for file_index, minutes in enumerate([60, 400 * 1440, 30]):
            wait_for_batch(2 * file_index + 1)
            add_file(
                source,
                LOG_TOPIC,
                [message(10 + file_index, LOG[0][2], minutes=minutes)],
            )
        wait_for_batch(7)

    result_df = run_live(
        spark, log_resend_dedup_stream, source, settings, send_duplicates
    )

    assert collect_sorted_tuples(result_df, "seq") == [(1,), (2,), (11,)]
    assert len(list(tmp_path.glob("progress/memory/dedup/inbox/*"))) == 1


def test_ongoing_total_outage_raises_volume_drop_alerts(spark, settings, tmp_path):
    last_arrival = datetime.now(timezone.utc) - timedelta(hours=3)
    arrival_times = [
        last_arrival - timedelta(hours=offset) for offset in reversed(range(100))
    ]
    log = [
        (seq, arrived_at, "{}")
        for seq, arrived_at in enumerate(sorted(arrival_times * 30))
    ]
    source = write_tables(tmp_path / "source", ods_base_log=log)

    result_df = run_live(
        spark, feed_volume_anomaly_stream, source, settings, lambda wait: wait(1)
    )

    # A third hourly window may have closed while the test ran.
    alerts = collect_sorted_tuples(
        result_df.filter("alert IS NOT NULL"), "alert", "n_rows"
    )
    assert alerts in ([("volume_drop", 0)] * 2, [("volume_drop", 0)] * 3)
