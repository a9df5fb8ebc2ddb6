"""Batch jobs that repair and audit the new-visitor flag and persist first-visit days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    min_by,
    try_divide,
    when,
)

from streamlayers.functions.days import to_local_day
from streamlayers.operators.skew import lookup
from streamlayers.operators.visitors import (
    first_claim_seq,
    filter_new_visitor_claims,
    first_visits,
    when_claimed_new,
    repaired_flag,
    with_first_visit,
    update_flag_in_value,
)
from streamlayers.sinks.tables import publish
from streamlayers.sources.feeds import read_first_visit_days, read_valid_records
from streamlayers.storage import materialize


def visitor_flag_repair(
    spark: SparkSession, source: str, zone: str = "UTC"
) -> DataFrame:
    """Correct false new-visitor claims in the stored log, and return the corrected records.

    ``claimed`` is the client-reported flag and ``is_new`` the repaired one, which is also written
    into the JSON in ``value``. Nothing else in a record changes, so the repair is idempotent.
    """
    records = read_valid_records(spark, source, zone=zone)
    repaired = update_flag_in_value(with_first_visit(records, "value", zone=zone))
    return repaired.select("seq", "mid", "day", "claimed", "is_new", "value")


def visitor_first_day_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    saved_days: str | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Merge newly seen devices into the saved first-visit days, leaving existing days unchanged.

    The output table can be passed as ``saved_days`` to a later run, or to the resumed repair
    stream, in place of the source's ``visitor_state``. All runs must use the same ``zone``.
    """
    saved_visits = read_first_visit_days(spark, source, saved_days).withColumnRenamed(
        "first_day", "saved_day"
    )
    log_visits = first_visits(read_valid_records(spark, source), zone=zone)
    is_unsaved = isnull("saved_day")
    merged = log_visits.join(saved_visits, "mid", "full").select(
        "mid",
        coalesce("saved_day", "first_day").alias("first_day"),
        when(is_unsaved, "log").otherwise("saved").alias("origin"),
        when(is_unsaved, col("first_seq")).alias("first_seq"),
    )
    return publish(merged, output, "visitor_state")


def visitor_flag_repair_event_time(
    spark: SparkSession, source: str, zone: str = "UTC"
) -> DataFrame:
    """Flag new-visitor claims that the streaming repair misclassified due to late-arriving data.

    The streaming job takes the first-visit day from the first claim to arrive (``is_new_live``).
    The correct day is the earliest by event time (``is_new``). Returns every claim with both flags.
    """
    records = read_valid_records(spark, source, zone=zone)
    claims = materialize(filter_new_visitor_claims(records).select("seq", "mid", "day"))
    first_days = claims.groupBy("mid").agg(
        F.min("day").alias("earliest_day"), min_by("day", "seq").alias("first_day")
    )
    on_earliest_day = col("day") == col("earliest_day")
    on_first_day = col("day") == col("first_day")
    return lookup(claims, first_days, "mid").select(
        "seq",
        "mid",
        "day",
        "earliest_day",
        when(on_earliest_day, "1").otherwise("0").alias("is_new"),
        when(on_first_day, "1").otherwise("0").alias("is_new_live"),
        (on_earliest_day != on_first_day).alias("needs_correction"),
    )


def visitor_flag_repair_local_day(
    spark: SparkSession, source: str, zone: str = "Asia/Shanghai"
) -> DataFrame:
    """Compare the repaired new-visitor flag between a local time zone and UTC.

    A first visit that spans midnight in one zone can fall within a single day in another. Returns
    each valid record with its flag repaired using both ``zone`` and UTC day boundaries.
    """
    local_day = to_local_day(col("ts"), zone)
    return with_first_visit(read_valid_records(spark, source)).select(
        "seq",
        "mid",
        local_day.alias("local_day"),
        repaired_flag(local_day, to_local_day(col("first_ts"), zone)).alias(
            "is_new_local"
        ),
        repaired_flag(col("day"), col("first_day")).alias("is_new_utc"),
    )


def visitor_flag_audit(
    spark: SparkSession, source: str, zone: str = "UTC"
) -> DataFrame:
    """Compute data quality metrics for the new-visitor flag per app version and channel.

    ``repaired_share`` is the fraction of new-visitor claims that the repair corrected. ``n_odd``
    counts invalid flags: those that are missing or neither "0" nor "1".
    """
    is_invalid = isnull("claimed") | ~col("claimed").isin("0", "1")
    flag_counts = materialize(
        read_valid_records(spark, source, zone=zone)
        .groupBy(
            "mid", "version", "channel", when_claimed_new(col("day")).alias("claim_day")
        )
        .agg(
            first_claim_seq(),
            count("*").alias("n"),
            count_if(is_invalid).alias("n_odd"),
        )
    )
    first_days = flag_counts.groupBy("mid").agg(
        min_by("claim_day", "claim_seq").alias("first_day")
    )

    n_records = col("n")
    is_repaired = col("claim_day") != col("first_day")
    return (
        lookup(flag_counts, first_days, "mid")
        .groupBy("version", "channel")
        .agg(
            F.sum(n_records).alias("n_records"),
            F.sum(when(isnotnull("claim_day"), n_records).otherwise(0)).alias(
                "n_claimed"
            ),
            F.sum(when(is_repaired, n_records).otherwise(0)).alias("n_repaired"),
            F.sum("n_odd").alias("n_odd"),
            count_distinct(when(is_repaired, col("mid"))).alias("devices_repaired"),
        )
        .withColumn("repaired_share", try_divide("n_repaired", "n_claimed"))
    )
