"""Position-based click model: click probability is placement CTR times item attractiveness.

Both factors are ratios of counts, so fitting takes a few aggregations and no iterations. The model
is a set of distributed tables that scales with the catalogue and is never collected onto a single
machine.
"""

from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    zeroifnull,
)

from streamlayers.functions.days import arrival_day, days_between
from streamlayers.functions.json_text import may_contain_any
from streamlayers.models.quality import classifier_quality, report_quality
from streamlayers.operators.app_log import build_impressions
from streamlayers.operators.skew import lookup
from streamlayers.sinks.tables import resolve_output_folder, publish, read_published
from streamlayers.sources.feeds import get_last_arrival_day, read_valid_records
from streamlayers.storage import materialize, run_concurrently

# Smoothing priors: pseudo-impressions at the overall CTR for each placement, and pseudo-clicks at
# average attractiveness for each item. They prevent extreme scores for rare placements and items.
PRIOR_DISPLAYS = 50
PRIOR_CLICKS = 4


def _place() -> Column:
    return struct("page_id", "display_type", "pos").alias("place")


@dataclass(frozen=True)
class ClickModel:
    """Tables of ``overall`` CTR, placement CTR (``places``) and item attractiveness (``items``)."""

    overall: DataFrame
    places: DataFrame
    items: DataFrame

    @classmethod
    def fit(cls, impressions: DataFrame) -> "ClickModel":
        """Fit on ``build_impressions`` output. A placement is a page, display type and position."""
        counts = materialize(
            impressions.groupBy(_place(), "item").agg(
                count("*").alias("shown"), count_if("clicked").alias("clicks")
            )
        )
        impression_count = zeroifnull(F.sum("shown"))
        click_count = zeroifnull(F.sum("clicks"))
        overall = counts.agg(((click_count + 1) / (impression_count + 2)).alias("rate"))

        smoothed_ctr = (click_count + PRIOR_DISPLAYS * overall.first().rate) / (
            impression_count + PRIOR_DISPLAYS
        )
        placements = counts.groupBy("place").agg(smoothed_ctr.alias("rate"))

        expected_clicks = F.sum(col("shown") * col("rate"))
        attractiveness = (click_count + PRIOR_CLICKS) / (expected_clicks + PRIOR_CLICKS)
        items = (
            lookup(counts, placements, "place")
            .groupBy("item")
            .agg(attractiveness.alias("appeal"))
        )
        return cls(overall, placements, items)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClickModel":
        return cls(
            *(read_published(spark, f"{path}/{table.name}") for table in fields(cls))
        )

    def save(self, path: str) -> "ClickModel":
        """Write the model's tables and return a model backed by the saved tables."""
        writes = [partial(publish, df, path, name) for name, df in vars(self).items()]
        return ClickModel(*run_concurrently(self.overall.sparkSession, writes))

    def score(self, impressions: DataFrame) -> DataFrame:
        """Add ``p_click``. Unseen placements get the overall CTR; unseen items count as average."""
        with_ctr = lookup(impressions.select("*", _place()), self.places, "place")
        raw_score = coalesce("rate", self.overall.scalar()) * coalesce("appeal", lit(1))
        p_click = least(raw_score, lit(1.0)).alias("p_click")
        return lookup(with_ctr, self.items, "item").select(
            *impressions.columns, p_click
        )


def display_click_model(
    spark: SparkSession, source: str, output: str | None = None, test_days: int = 3
) -> DataFrame:
    """Train and evaluate the click model, which helps choose the items for each placement.

    Impressions from the log's last ``test_days`` arrival days are held out and returned with their
    scores. The model is saved to ``<output>/model`` and can be loaded with ``ClickModel.load`` to
    score new records.
    """
    output = resolve_output_folder(spark, output)
    is_test = (
        days_between(arrival_day(), get_last_arrival_day(spark, source)) < test_days
    )
    records = materialize(
        read_valid_records(spark, source, items=True)
        .filter(may_contain_any("displays"))
        .select("seq", "page_id", "displays", "clicked_items", is_test.alias("is_test"))
    )
    model = ClickModel.fit(build_impressions(records.filter("NOT is_test"))).save(
        f"{output}/model"
    )

    predictions = model.score(build_impressions(records.filter("is_test")))
    scores = publish(
        predictions.select("seq", "pos", "item", "clicked", "p_click"), output, "scores"
    )
    report_quality(classifier_quality(scores, "clicked", "p_click"), output)
    return scores
