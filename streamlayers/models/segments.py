"""Segment devices by activity using k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_distinct,
    count_if,
    lit,
    log1p,
    stddev_pop,
)

from streamlayers.sinks.tables import resolve_output_folder, publish
from streamlayers.sources.feeds import read_valid_records
from streamlayers.storage import materialize, run_concurrently

COUNT_COLUMNS = ["launches", "page_views", "active_days", "searches", "payments"]
# k-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def device_activity(records: DataFrame) -> DataFrame:
    """Aggregate records into one row per device with the counts in ``COUNT_COLUMNS``."""
    is_page = ~col("is_start")
    return records.groupBy("mid").agg(
        count_if("is_start").alias("launches"),
        count_if(is_page).alias("page_views"),
        count_distinct("day").alias("active_days"),
        count_if(is_page & (col("page_id") == "search")).alias("searches"),
        count_if(is_page & (col("page_id") == "payment")).alias("payments"),
    )


def _scaled_features(model: Row) -> Column:
    """Build the feature array of standardised log counts, using 0 for zero-variance features."""
    return array(
        *(
            (log1p(column) - mean) / stddev if stddev else lit(0.0)
            for column, mean, stddev in zip(
                COUNT_COLUMNS, model.means, model.deviations
            )
        )
    )


def fit_segments(devices: DataFrame, segments: int) -> DataFrame:
    """Fit the scaling and k-means, returning one row of ``means``, ``deviations`` and ``centres``.

    Devices with identical counts are clustered as one weighted point, which keeps iterations cheap
    regardless of the number of devices.
    """
    scaling_stats = devices.agg(
        array(*(avg(log1p(column)) for column in COUNT_COLUMNS)).alias("means"),
        array(*(stddev_pop(log1p(column)) for column in COUNT_COLUMNS)).alias(
            "deviations"
        ),
    )
    features = array_to_vector(_scaled_features(scaling_stats.first())).alias(
        "features"
    )
    points = materialize(
        devices.groupBy(COUNT_COLUMNS).count().select(features, "count")
    )

    centres = [[0.0] * len(COUNT_COLUMNS)]
    if points.count() > 1:
        estimators = [
            KMeans(k=segments, weightCol="count", seed=seed, maxIter=50)
            for seed in SEEDS
        ]
        models = run_concurrently(
            devices.sparkSession, [partial(kmeans.fit, points) for kmeans in estimators]
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centres = sorted(centre.tolist() for centre in best_model.clusterCenters())
    return scaling_stats.withColumn("centres", lit(centres))


def assign_segments(devices: DataFrame, model: Row) -> DataFrame:
    """Add ``segment``, the index of the nearest cluster centre, to ``device_activity`` rows."""
    point = col("point")
    distances = array(
        *(
            sum((point[i] - coord) ** 2 for i, coord in enumerate(centre))
            for centre in model.centres
        )
    )
    nearest_index = array_position("distances", array_min("distances")) - 1
    return (
        devices.withColumn("point", _scaled_features(model))
        .withColumn("distances", distances)
        .select(*devices.columns, nearest_index.cast("int").alias("segment"))
    )


def device_segments(
    spark: SparkSession, source: str, output: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster devices by activity with k-means, numbering segments by ascending launch count.

    The cluster centres and scaling statistics are saved as a single row in ``<output>/model``,
    which can be passed to ``assign_segments`` to segment new devices.
    """
    output = resolve_output_folder(spark, output)
    devices = materialize(device_activity(read_valid_records(spark, source)))
    model = publish(fit_segments(devices, segments), output, "model")
    return publish(assign_segments(devices, model.first()), output, "device_segments")
