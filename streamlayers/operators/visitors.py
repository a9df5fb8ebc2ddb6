"""Repair the new-visitor flag (``is_new``).

Apps report a device as new again after a reinstall or a cleared cache. A *claim* is a valid record
flagged "1". A device's first claim, in arrival order, determines its *first-visit day*; a claim on
any other day, even an earlier one, is reset to "0". Other flag values are left unchanged and do not
affect the first-visit day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, min_by, struct, when

from streamlayers.functions.days import to_local_day
from streamlayers.functions.json_text import replace_field
from streamlayers.operators.skew import lookup
from streamlayers.storage import materialize_as_parquet


def when_claimed_new(value: Column) -> Column:
    """Return ``value`` for new-visitor claims and null otherwise, for conditional aggregation."""
    return when(col("claimed") == "1", value)


def repaired_flag(day: Column, first_day: Column) -> Column:
    return when(when_claimed_new(day != first_day), "0").otherwise(col("claimed"))


def new_visitor_claim() -> Column:
    """Return a claim's (``seq``, ``day``) struct. A null ``seq`` sorts before all records."""
    return when_claimed_new(struct("seq", "day"))


def repair_flags_as_of(records: DataFrame) -> DataFrame:
    """Repair flags using the device's ``first`` claim column, effective from its arrival onward."""
    has_arrived = isnull("first.seq") | (col("first.seq") <= col("seq"))
    first_day = when(has_arrived, col("first.day"))
    is_new = repaired_flag(col("day"), first_day)
    return records.withColumns({"is_new": is_new, "first_day": first_day})


def filter_new_visitor_claims(records: DataFrame) -> DataFrame:
    """Return the new-visitor claims, using a prefilter to skip parsing non-candidate records."""
    return records.filter("may_claim AND claimed = '1' AND fault IS NULL")


def first_visits(
    records: DataFrame, order: Column | str = "seq", zone: str = "UTC"
) -> DataFrame:
    """Return ``first_seq``, ``first_ts`` and ``first_day`` of each device's first claim to arrive."""
    return (
        filter_new_visitor_claims(records)
        .groupBy("mid")
        .agg(F.min(order).alias("first_seq"), min_by("ts", order).alias("first_ts"))
        .withColumn("first_day", to_local_day(col("first_ts"), zone))
    )


def join_first_visits(records: DataFrame, visits: DataFrame) -> DataFrame:
    """Join candidate claims to ``visits`` by device. Other records bypass the join's shuffle."""
    joined = lookup(records.filter("may_claim"), visits, "mid")
    return joined.unionByName(records.filter("NOT may_claim"), allowMissingColumns=True)


def repair_flags(records: DataFrame, visits: DataFrame) -> DataFrame:
    """Add the repaired ``is_new`` flag to valid records using each device's ``first_day``."""
    return (
        join_first_visits(records, visits.select("mid", "first_day"))
        .withColumn("is_new", repaired_flag(col("day"), col("first_day")))
        .drop("first_day")
    )


def with_first_visit(
    records: DataFrame, *columns: str, zone: str = "UTC", only: Column | None = None
) -> DataFrame:
    """Add first-visit columns and the repaired flag to the valid records of a stored log.

    ``only`` filters the output; first visits are still computed from all claims. Returns
    ``columns``, the repair's input columns, ``is_new`` and, for claims, the device's first visit.
    Candidate claims are parsed once and materialized for reuse in the aggregation and the join.
    All other records are also parsed once, and are never shuffled.
    """
    selected_columns = dict.fromkeys(
        ["seq", "mid", "ts", "day", "claimed", "may_claim", "fault", *columns]
    )
    output_filter = lit(True) if only is None else only
    candidates = materialize_as_parquet(
        records.filter("may_claim").select(
            *selected_columns, output_filter.alias("is_wanted")
        )
    )
    visits = first_visits(candidates, zone=zone)
    joined = lookup(candidates.filter("is_wanted").drop("is_wanted"), visits, "mid")
    non_candidates = records.filter(~col("may_claim") & output_filter).select(
        *selected_columns
    )
    combined = joined.unionByName(non_candidates, allowMissingColumns=True)
    return combined.withColumn("is_new", repaired_flag(col("day"), col("first_day")))


def update_flag_in_value(records: DataFrame) -> DataFrame:
    """Write the repaired flag to the JSON in ``value``. Unchanged records keep their exact text."""
    value = col("value")
    updated_value = replace_field(value, ["common", "is_new"], "0")
    flag_changed = col("is_new") != col("claimed")
    return records.withColumn(
        "value", when(flag_changed, updated_value).otherwise(value)
    )


def first_claim_seq() -> Column:
    """Return an aggregate expression for the ``seq`` of a group's first claim."""
    return F.min(when_claimed_new(col("seq"))).alias("claim_seq")


def with_first_day(device_days: DataFrame, *device_keys: str) -> DataFrame:
    """Add ``first_day`` to daily per-device aggregates that include ``claim_seq``.

    Each window partition has one row per calendar day, regardless of the device's record count.
    """
    device_window = Window.partitionBy(*device_keys)
    return device_days.withColumn(
        "first_day", min_by("day", "claim_seq").over(device_window)
    )


def aggregate_device_days(records: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate ``measures`` by device and day and add ``first_day``, in a single scan."""
    device_days = (
        records.filter("ts IS NOT NULL")
        .groupBy("mid", "day")
        .agg(first_claim_seq(), *measures)
    )
    return with_first_day(device_days, "mid")
