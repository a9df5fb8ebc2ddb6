"""Predict whether a new device will return, based on its first-day activity."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log1p, some

from streamlayers.functions.days import days_between
from streamlayers.models.quality import classifier_quality, report_quality
from streamlayers.operators.visitors import aggregate_device_days
from streamlayers.sinks.tables import (
    commit_version,
    get_current_version_path,
    get_next_version_path,
    resolve_output_folder,
    publish,
)
from streamlayers.sources.feeds import get_last_arrival_day, read_valid_records
from streamlayers.storage import materialize

FEATURES = ["log_launches", "log_page_views", "signed_in", "had_error", "channel"]
HASHED_FEATURES = 1 << 10
# L2 penalty expressed as a number of examples, so regularization weakens as the log grows.
REGULARIZATION_EXAMPLES = 5.0


def build_first_day_features(records: DataFrame, return_days: int) -> DataFrame:
    """Return one row per new device with its first-day ``FEATURES`` and ``returned`` label."""
    device_days = aggregate_device_days(
        records,
        log1p(count_if("is_start")).alias("log_launches"),
        log1p(count_if(~col("is_start"))).alias("log_page_views"),
        (count("uid") > 0).alias("signed_in"),
        (count("error_code") > 0).alias("had_error"),
        F.min("channel").alias("channel"),
    )
    age_days = days_between("first_day", "day")
    returned = some(age_days.between(1, return_days)).over(Window.partitionBy("mid"))
    return (
        device_days.withColumn("returned", returned)
        .filter("day = first_day")
        .select("mid", "first_day", "returned", *FEATURES)
    )


def fit_return_model(devices: DataFrame) -> PipelineModel:
    # Add one featureless example per class so the fit is defined even on a nearly empty log.
    dummy_examples = devices.sparkSession.range(2, numPartitions=1).toDF("label")
    labelled = devices.withColumn("label", col("returned").cast("bigint"))
    examples = labelled.unionByName(dummy_examples, allowMissingColumns=True)
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=HASHED_FEATURES
    )
    classifier = LogisticRegression(
        family="binomial",
        regParam=REGULARIZATION_EXAMPLES / examples.count(),
        standardization=False,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, classifier]).fit(examples)


def load_return_model(spark: SparkSession, path: str) -> PipelineModel:
    return PipelineModel.load(get_current_version_path(spark, path))


def score_returns(model: PipelineModel, devices: DataFrame) -> DataFrame:
    """Add ``p_return`` to the output of ``build_first_day_features``."""
    p_return = vector_to_array(col("probability"))[1].alias("p_return")
    return model.transform(devices).select(*devices.columns, p_return)


def new_visitor_return_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    return_days: int = 3,
    test_days: int = 4,
) -> DataFrame:
    """Identify new visitors at risk of churn early enough to re-engage them.

    ``p_return`` is the probability of returning within ``return_days``. The last ``test_days``
    cohorts with mature labels are held out and scored by a logistic regression trained on earlier
    cohorts. The model is saved to ``<output>/model``.
    """
    output = resolve_output_folder(spark, output)
    devices = materialize(
        build_first_day_features(read_valid_records(spark, source), return_days)
    )
    label_age_days = (
        days_between("first_day", get_last_arrival_day(spark, source)) - return_days
    )

    model = fit_return_model(devices.filter(label_age_days >= test_days))
    version_path = get_next_version_path(spark, f"{output}/model")
    model.save(version_path)
    commit_version(spark, version_path, ", ".join(FEATURES))

    predictions = score_returns(
        model, devices.filter(label_age_days.between(0, test_days - 1))
    )
    scores = publish(
        predictions.select("mid", "first_day", "returned", "p_return"), output, "scores"
    )
    report_quality(classifier_quality(scores, "returned", "p_return"), output)
    return scores
