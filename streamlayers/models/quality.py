"""Evaluate models on held-out data and report the metrics."""

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from streamlayers.sinks.tables import publish

log = logging.getLogger(__name__)


def classifier_quality(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with the example count, positive rate, mean score and ROC AUC.

    AUC is null unless both classes are present.
    """
    labelled = predictions.withColumn("label", col(label_col).cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
        labelled
    )
    return labelled.agg(
        count("*").alias("n_examples"),
        avg("label").alias("positive_rate"),
        avg(probability_col).alias("mean_score"),
        when(F.min("label") < F.max("label"), auc).alias("auc"),
    )


def report_quality(metrics: DataFrame, output: str) -> None:
    """Publish one row of test metrics to ``<output>/quality`` and log it."""
    log.info("Test quality: %s", publish(metrics, output, "quality").first().asDict())
