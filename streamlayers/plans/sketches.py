"""Approximate aggregates and hot-key detection that scale to large numbers of devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from streamlayers.functions.days import format_day, parse_day
from streamlayers.functions.json_text import may_contain_any
from streamlayers.sinks.tables import publish
from streamlayers.sources.feeds import read_valid_records
from streamlayers.storage import materialize

# 2^14 registers: at most 16 KiB per sketch, for a standard error of about 0.8%.
DEVICE_SKETCH_PRECISION = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2000
DWELL_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def estimate_devices_between(
    summaries: DataFrame, start_day: str, end_day: str
) -> DataFrame:
    """Estimate distinct devices per channel over an inclusive date range from stored sketches."""
    return (
        summaries.filter(col("day").between(start_day, end_day))
        .groupBy("channel")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("devices"))
    )


def rolling_devices_approx(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate daily and rolling 7-day active devices per channel, to within a few percent.

    Writes one HyperLogLog sketch per day and channel to ``device_summaries``, which
    ``estimate_devices_between`` can query for any other date range without rescanning the log.
    """
    # Hash the id first: an empty id is a valid device, but the sketch skips empty strings.
    sketch = hll_sketch_agg(xxhash64("mid"), DEVICE_SKETCH_PRECISION)
    sketches = (
        read_valid_records(spark, source)
        .filter("ts IS NOT NULL")
        .groupBy("day", "channel")
        .agg(count("*").alias("n_records"), sketch.alias("sketch"))
    )
    summaries = publish(sketches, output, "device_summaries")

    week_ending = format_day(date_add(parse_day("day"), "age"))
    is_report_day = col("age") == 0
    return (
        summaries.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(week_ending.alias("day"), "channel")
        .agg(
            F.max(when(is_report_day, col("n_records"))).alias("n_records"),
            F.max(when(is_report_day, hll_sketch_estimate("sketch"))).alias(
                "devices_1d"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("devices_7d"),
        )
        .filter("n_records IS NOT NULL")
    )


def page_dwell_quantiles_approx(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate dwell time quantiles per day and page.

    Quantiles are used because apps left open distort the mean. Counts and maxima are exact.
    """
    views = (
        read_valid_records(spark, source)
        .filter(may_contain_any("during_ms"))
        .filter("NOT is_start")
    )
    quantiles = percentile_approx(
        "during_ms", list(DWELL_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        views.dropna(subset=["ts", "page_id", "during_ms"])
        .groupBy("day", "page_id")
        .agg(
            count("*").alias("n_views"),
            F.max("during_ms").alias("max_ms"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DWELL_QUANTILES)
            ),
        )
    )


def hot_devices_approx(
    spark: SparkSession, source: str, percent: float = 1.0
) -> DataFrame:
    """Find the devices that account for at least ``percent`` percent of the valid log records.

    These point to placeholder ids or misbehaving clients. Partial aggregation shuffles only one
    count per device and task, which is cheap enough to need no sketch, so the counts are exact.
    """
    records = read_valid_records(spark, source)
    counts = materialize(records.groupBy("mid").agg(count("*").alias("n_records")))
    with_total = counts.withColumn(
        "n_total", counts.select(F.sum("n_records")).scalar()
    )
    return with_total.filter(col("n_records") * 100 >= col("n_total") * percent)
