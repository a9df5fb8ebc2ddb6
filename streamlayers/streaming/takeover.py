"""Resume visitor flag repair from a previous deployment without marking known devices as new."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, size, when

from streamlayers.operators.app_log import (
    filter_invalid_records,
    parse_records,
    select_split_inputs,
    filter_valid_records,
)
from streamlayers.operators.skew import lookup
from streamlayers.operators.visitors import (
    new_visitor_claim,
    first_visits,
    repair_flags_as_of,
    update_flag_in_value,
)
from streamlayers.sources.feeds import read_first_visit_days
from streamlayers.sources.log_files import line_order, read_archive
from streamlayers.sources.tables import LOG_TOPIC, SCHEMAS
from streamlayers.streaming.handover import Relay
from streamlayers.streaming.log_split import DetailTopics
from streamlayers.streaming.runner import StreamJob
from streamlayers.streaming.settings import CATCH_UP_SETTINGS, StreamSettings
from streamlayers.streaming.state import add_keyed_stage, share_scan_via_shuffle

# Default cutover time, used when the settings specify no start position.
TAKEOVER_AT = "2024-02-24T00:00:00+00:00"


def _build_first_claim_state(
    job: StreamJob, records: DataFrame, initial_visits: DataFrame
) -> DataFrame:
    """Build state holding each device's earliest new-visitor claim as ``first``.

    ``initial_visits`` is saved on the job's first start and bootstraps the state in the first
    micro-batch, as claims that sort before every record.
    """
    bootstrap_queue = Relay(
        job.spark, f"{job.checkpoint}/saved_days", SCHEMAS["visitor_state"]
    )
    bootstrap_queue.send(initial_visits, batch_id=0)
    saved_claims = bootstrap_queue.stream().selectExpr(
        "mid", "'1' AS claimed", "first_day AS day"
    )
    all_claims = records.select("seq", *saved_claims.columns).unionByName(
        saved_claims, True
    )
    return all_claims.groupBy("mid").agg(F.min(new_visitor_claim()).alias("first"))


def visitor_flag_resume_stream(
    spark: SparkSession,
    source: str,
    settings: StreamSettings = CATCH_UP_SETTINGS,
    zone: str = "UTC",
    saved_days: str | None = None,
) -> DataFrame:
    """Resume visitor flag repair from the first-visit days saved by a previous deployment.

    The days are read from ``visitor_state`` or the published table ``saved_days``, and must have
    been computed in time zone ``zone``. Each record is written in full, with the repaired flag in
    its JSON. Returns the flags and the device's first-visit day as of each record.
    """
    job = StreamJob(spark, source, settings, "visitor_flag_resume")
    output = job.append_log(
        "repaired",
        f"seq {job.seq_type}, mid STRING, is_new STRING, first_day STRING, value STRING",
    )

    def write_batch(rows: DataFrame, visitor_state: DataFrame, batch_id: int) -> None:
        output.append(
            update_flag_in_value(
                repair_flags_as_of(lookup(rows, visitor_state, "mid"))
            ),
            batch_id,
        )

    parsed = filter_valid_records(parse_records(job.read(LOG_TOPIC), zone))
    records = share_scan_via_shuffle(
        parsed.select("seq", "mid", "claimed", "day", "value")
    )
    state = _build_first_claim_state(
        job, records, read_first_visit_days(spark, source, saved_days)
    )
    add_keyed_stage(job, "repair", records, state, write_batch)
    job.run()
    return output.read().drop("value")


def log_takeover_stream(
    spark: SparkSession,
    source: str,
    settings: StreamSettings = CATCH_UP_SETTINGS,
    zone: str = "Asia/Shanghai",
    text_files: str | None = None,
) -> DataFrame:
    """Resume the log split from the position of a previous consumer whose state was lost.

    First-visit days are rebuilt in time zone ``zone`` from the log collectors' archive: the
    ``app_log_files`` table, or the text files under ``text_files``. Records before the start
    position are not published. Returns each published record with its device's first-visit day and
    that day's ``origin`` (``files`` or ``topic``).
    """
    settings = replace(settings, start_position=settings.start_position or TAKEOVER_AT)
    job = StreamJob(spark, source, settings, "log_takeover")
    topics = DetailTopics(job, first_day="STRING", origin="STRING", n_displays="INT")
    origin = when(isnull("first.seq"), "files").otherwise("topic")
    extra_columns = {
        "origin": when(isnotnull("first_day"), origin),
        "n_displays": size("display_items"),
    }

    def write_batch(rows: DataFrame, visitor_state: DataFrame, batch_id: int) -> None:
        repaired = repair_flags_as_of(
            lookup(filter_valid_records(rows), visitor_state, "mid")
        )
        topics.publish(
            repaired.withColumns(extra_columns), filter_invalid_records(rows), batch_id
        )

    archive_lines = read_archive(spark, source, text_files)
    archived_visits = first_visits(parse_records(archive_lines), line_order(), zone)
    parsed = parse_records(job.read(LOG_TOPIC), zone, items=True)
    records = share_scan_via_shuffle(select_split_inputs(parsed, "seq", "arrived_at"))
    add_keyed_stage(
        job,
        "split",
        records,
        _build_first_claim_state(job, filter_valid_records(records), archived_visits),
        write_batch,
    )
    job.run()
    published = topics.read().filter("pos = -1")
    return published.select(
        "seq", "topic", "mid", "is_new", "first_day", *extra_columns, "value"
    )
