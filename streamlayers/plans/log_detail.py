"""Batch jobs for the app log detail layer: quarantine, topic backfill and typed tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    when,
)

from streamlayers.functions.days import arrival_day
from streamlayers.functions.json_text import may_contain_any
from streamlayers.operators.app_log import (
    explode_displays,
    filter_invalid_records,
    parse_records,
    select_split_inputs,
    split_messages,
    filter_valid_records,
)
from streamlayers.operators.skew import lookup
from streamlayers.operators.visitors import (
    first_visits,
    with_first_visit,
    update_flag_in_value,
)
from streamlayers.sinks.tables import resolve_output_folder, publish
from streamlayers.sources.feeds import read_all_records, read_valid_records
from streamlayers.sources.log_files import line_order, read_archive
from streamlayers.sources.tables import repartition_for_parsing
from streamlayers.storage import run_concurrently, materialize_as_parquet

VISITOR_COLUMNS = ("seq", "ts", "day", "mid", "uid", "area", "channel", "version")
# The backfill shuffles each file in chunks of this many lines.
LINES_PER_CHUNK = 100_000


class InvalidRecordError(ValueError):
    """Raised when an invalid app record is found in strict mode."""


def log_quarantine(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine invalid app records, partitioned by arrival day and reason.

    The reason is the first that applies: ``not_json``, ``no_device``, ``bad_ts``, ``bad_start`` or
    ``bad_displays``. With ``strict``, any invalid records fail the job after they are written.
    """
    invalid_records = filter_invalid_records(read_all_records(spark, source))
    with_arrival_day = invalid_records.select(
        "seq", arrival_day().alias("arrival_day"), "reason", "value"
    )
    quarantine = publish(
        with_arrival_day, output, "log_quarantine", ["arrival_day", "reason"]
    )
    if strict and (first := quarantine.select("seq", "reason").orderBy("seq").first()):
        raise InvalidRecordError(f"Record {first.seq} is faulty: {first.reason}")
    return quarantine


def log_quarantine_recover(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Recover incorrectly wrapped records from quarantine so they can be replayed.

    Some clients URL-encode a record twice or send it as a single-element array. A row is
    recovered if unwrapping it yields a valid record; ``wrapping`` indicates which case applied.
    """
    array_content = regexp_extract("value", r"(?s)\A\s*\[(.*)\]\s*\z", 1)
    unwrapped = (
        filter_invalid_records(
            read_all_records(spark, source).filter(~col("value").startswith("{"))
        )
        .withColumn("in_array", nullif(array_content, lit("")))
        .selectExpr(
            "seq",
            "IF(in_array IS NULL, 'url_encoded', 'array') AS wrapping",
            "ifnull(in_array, try_url_decode(value)) AS value",
        )
    )
    recovered = filter_valid_records(parse_records(unwrapped)).select(
        "seq", "wrapping", "mid", "day", "value"
    )
    return publish(recovered, output, "log_quarantine_recover")


def log_split_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    zone: str = "UTC",
    text_files: str | None = None,
) -> DataFrame:
    """Backfill the log split from the daily archive, for data past the raw topic's retention.

    Lines are read from the ``app_log_files`` table, deduplicating any that were shipped twice, or
    from the text files under ``text_files``. Arrival order is file day, collector, line number.
    Invalid lines are quarantined.
    """
    output = resolve_output_folder(spark, output)
    line_key = ["collector", "file_day", "line_no"]
    lines = read_archive(spark, source, text_files)

    # The first pass keeps only new-visitor claims and invalid lines, then finds the false claims.
    parsed = parse_records(
        repartition_for_parsing(lines, scan=lines, by="line_no"), zone
    )
    repair_columns = ["mid", "ts", "day", "claimed", "may_claim", "fault"]
    new_or_invalid = materialize_as_parquet(
        parsed.filter("claimed = '1' OR fault IS NOT NULL").select(
            *line_key,
            *repair_columns,
            when(isnotnull("fault"), col("value")).alias("value"),
        )
    )
    claims = lookup(
        filter_valid_records(new_or_invalid),
        first_visits(new_or_invalid, line_order(), zone),
        "mid",
    )
    false_claims = claims.filter("day != first_day").select(
        *line_key, lit("0").alias("is_new")
    )

    # A single shuffle deduplicates lines, attaches flag corrections and clusters rows for writing.
    chunk_id = floor(col("line_no") / LINES_PER_CHUNK)
    # Parsing is expensive relative to data size, so Spark must not coalesce these partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    deduplicated = (
        lines.unionByName(false_claims, allowMissingColumns=True)
        .withColumn("stretch", chunk_id)
        .repartition(num_partitions, "file_day", "collector", "stretch")
        .groupBy(*line_key, "stretch")
        .agg(F.max("value").alias("value"), F.max("is_new").alias("verdict"))
    )
    records = filter_valid_records(
        select_split_inputs(
            parse_records(deduplicated, zone, items=True), *line_key, "verdict"
        )
    )
    corrected = records.withColumn("is_new", coalesce("verdict", "claimed"))
    messages = split_messages(update_flag_in_value(corrected), *line_key)
    quarantine = (
        filter_invalid_records(new_or_invalid)
        .select(*line_key, "reason", "value")
        .distinct()
    )
    writes = [
        partial(
            publish, messages, output, "messages", ["topic", "file_day"], gathered=True
        ),
        partial(publish, quarantine, output, "quarantine", ["file_day"]),
    ]
    written_messages, _ = run_concurrently(spark, writes)
    return written_messages


def _select_visitor_details(
    records: DataFrame, condition: Column, zone: str, *detail_columns: str
) -> DataFrame:
    corrected = with_first_visit(
        records, *VISITOR_COLUMNS, *detail_columns, zone=zone, only=condition
    )
    return corrected.select(*VISITOR_COLUMNS, "is_new", *detail_columns)


def start_log_detail(
    spark: SparkSession, source: str, output: str | None = None, zone: str = "UTC"
) -> DataFrame:
    """Build the app launch detail table, with the visitor, entry point and loading time.

    One row per start record, including resends, with ``is_new`` corrected. Partitioned by day.
    """
    records = read_valid_records(spark, source, zone=zone)
    is_start = may_contain_any("start") & col("is_start")
    launches = _select_visitor_details(
        records, is_start, zone, "entry", "loading_ms", "error_code"
    )
    return publish(launches, output, "start_log_detail", ["day"])


def page_log_detail(
    spark: SparkSession, source: str, output: str | None = None, zone: str = "UTC"
) -> DataFrame:
    """Build the page view detail table, with the visitor, page, previous page and duration.

    One row per page record, including resends, with ``is_new`` corrected. Partitioned by day.
    """
    records = read_valid_records(spark, source, zone=zone).withColumnRenamed(
        "page_item", "item"
    )
    detail_columns = (
        "page_id",
        "last_page_id",
        "item",
        "keyword",
        "during_ms",
        "n_displays",
    )
    page_views = _select_visitor_details(
        records, ~col("is_start"), zone, *detail_columns
    )
    return publish(page_views, output, "page_log_detail", ["day"])


def display_log_detail(
    spark: SparkSession, source: str, output: str | None = None, zone: str = "UTC"
) -> DataFrame:
    """Build the display detail table, with one row per item impression.

    Unlike messages on the display topic, each row includes the device and timestamp of its source
    record. Partitioned by day.
    """
    records = read_valid_records(spark, source, items=True, zone=zone).filter(
        may_contain_any("displays")
    )
    displays = explode_displays(records).select(
        "seq",
        "pos",
        "ts",
        "day",
        "mid",
        "uid",
        "page_id",
        "item",
        "display_type",
        "display_order",
    )
    return publish(displays, output, "display_log_detail", ["day"])
