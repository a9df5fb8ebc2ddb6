"""Per-device item recommendations, using collaborative filtering on item page views.

Scoring every item for every device would require a cross join. Instead, matrix factorisation
embeds the devices, k-means clusters them (the ``taste`` column), and items are ranked once per
cluster. Each device gets the top unseen items from its cluster's ranking and the global ranking.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    first,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    some,
    xxhash64,
)

from streamlayers.functions.days import arrival_day, days_between
from streamlayers.functions.json_text import may_contain_any
from streamlayers.models.quality import report_quality
from streamlayers.operators.app_log import ITEM_PAGE, is_item_view
from streamlayers.operators.sequences import RunningSum, with_window_columns
from streamlayers.operators.skew import lookup
from streamlayers.sinks.tables import resolve_output_folder, publish
from streamlayers.sources.feeds import get_last_arrival_day, read_valid_records
from streamlayers.storage import materialize

# Sentinel cluster id for the global popularity ranking, which covers every item.
GLOBAL_CLUSTER_ID = -1
# An item's score is its share of a cluster's views plus this weight times its share of all views.
# Clustering on past views overstates preferences at any size, so popularity must still contribute.
POPULARITY_WEIGHT = 2.0
# Smoothing prior added to a cluster's view count, so small clusters cannot inflate an item's share.
PRIOR_VIEWS = 100
# ALS processes one block per task, and each device or item belongs to one block. To limit skew, hot
# keys are split into shards with separate ids; a device's shards are merged again after fitting.
VIEWS_PER_BLOCK = 250_000
VIEWS_PER_SHARD = 10_000
# Capped because each ALS task also keeps a buffer for every pair of blocks.
MAX_BLOCKS = 512
# For devices with many viewed items, rank lookups run in parallel chunks of this size.
RANKS_PER_STRETCH = 1000
SEED = 7


def _numbered(views: DataFrame, name: str, shard: Column, number: str) -> DataFrame:
    """Add an integer id column ``number``, unique per shard and value of column ``name``."""
    sharded = views.withColumn("shard", shard)
    shard_keys = sharded.select(lit(0).alias("all"), name, "shard").distinct()
    indexed = with_window_columns(
        shard_keys, ["all"], [name, "shard"], place=RunningSum(lit(1))
    )
    id_mapping = indexed.select(name, "shard", col("place").cast("int").alias(number))
    return lookup(sharded, id_mapping, name, "shard").drop("shard")


def _build_ratings(views: DataFrame) -> DataFrame:
    """Convert views to implicit ratings with the integer ids ALS requires, sharding hot keys."""

    def assign_shard(n_views: str, hash_col: str) -> Column:
        return pmod(xxhash64(hash_col), ceil(col(n_views) / VIEWS_PER_SHARD))

    with_user_ids = _numbered(views, "mid", assign_shard("n_seen", "item"), "user")
    indexed = _numbered(
        materialize(with_user_ids), "item", assign_shard("n_viewers", "mid"), "item_no"
    )
    # Cap each device's total weight at 20 views so crawlers and shared devices do not dominate.
    weight = least(20 / col("n_seen"), lit(1))
    return indexed.select(
        "mid", "user", col("item_no").alias("item"), weight.alias("rating")
    )


def _cluster_devices(views: DataFrame, n_views: int, tastes: int) -> DataFrame:
    """Assign each device a cluster id (``taste``) by running k-means on its ALS embedding."""
    single_cluster = views.select("mid", lit(0).alias("taste")).distinct()
    if not n_views or tastes < 2:
        return single_cluster
    ratings = materialize(_build_ratings(views))
    num_blocks = min(n_views // VIEWS_PER_BLOCK + 2, MAX_BLOCKS)
    als = ALS(
        implicitPrefs=True, rank=16, regParam=5.0, alpha=30.0, maxIter=6, seed=SEED
    )
    factors = (
        als.setNumBlocks(num_blocks)
        .fit(ratings)
        .userFactors.withColumnRenamed("id", "user")
    )
    shard_factors = ratings.select("mid", "user").distinct().join(factors, "user")
    embeddings = shard_factors.groupBy("mid").agg(
        Summarizer.sum(array_to_vector("features")).alias("raw")
    )
    normalized = materialize(
        Normalizer(inputCol="raw", outputCol="features").transform(embeddings)
    )
    if normalized.select(
        F.min(F.hash("features")) == F.max(F.hash("features"))
    ).first()[0]:
        return single_cluster

    kmeans_model = KMeans(k=tastes, predictionCol="taste", maxIter=10, seed=SEED).fit(
        normalized
    )
    return kmeans_model.transform(normalized).select("mid", "taste")


def _rank_items(views: DataFrame, devices: DataFrame, n_views: int) -> DataFrame:
    """Compute ``score`` and ``rank`` for each cluster's viewed items and for all items globally."""
    popularity = first("n_viewers") * POPULARITY_WEIGHT / max(n_views, 1)
    cluster_share = count("*") / (first("taste_views") + PRIOR_VIEWS)
    cluster_totals = devices.groupBy("taste").agg(F.sum("n_seen").alias("taste_views"))
    cluster_scores = (
        lookup(views, lookup(devices.drop("n_seen"), cluster_totals, "taste"), "mid")
        .groupBy("taste", "item")
        .agg((cluster_share + popularity).alias("score"))
    )
    global_scores = (
        views.withColumn("taste", lit(GLOBAL_CLUSTER_ID))
        .groupBy("taste", "item")
        .agg(popularity)
    )
    scores = cluster_scores.union(global_scores).withColumn("order", -col("score"))
    return with_window_columns(
        scores, ["taste"], ["order", "item"], rank=RunningSum(lit(1))
    ).drop("order")


def _unseen_candidates(
    device_clusters: DataFrame, rankings: DataFrame, views: DataFrame, places: int
) -> DataFrame:
    """Return candidates that include the top ``places`` unseen items per device and cluster.

    Only the first ``places + n_seen`` ranks are needed, so the cost is linear in the view count.
    """
    max_rank = col("n_seen") + places
    start = col("start")
    chunk_starts = sequence(lit(1), max_rank, lit(RANKS_PER_STRETCH))
    ranks = sequence(start, least(start + RANKS_PER_STRETCH - 1, max_rank))
    candidate_ranks = (
        device_clusters.withColumn("start", explode(chunk_starts))
        .repartition("mid", "start")
        .select("mid", "taste", explode(ranks).alias("rank"))
    )
    candidates = lookup(candidate_ranks, rankings, "taste", "rank", how="inner")
    return candidates.join(views, ["mid", "item"], "left_anti")


def _select_top_items(candidates: DataFrame, places: int) -> DataFrame:
    rank_window = Window.partitionBy("mid").orderBy(desc("score"), "item")
    return (
        candidates.groupBy("mid", "item")
        .agg(F.max("score").alias("score"))
        .select("mid", row_number().over(rank_window).alias("place"), "item")
        .filter(col("place") <= places)
    )


def _hit_counts(
    recommendations: DataFrame, baseline: DataFrame, test_views: DataFrame
) -> DataFrame:
    """Return one row counting test devices and those with a hit from the model or the baseline."""
    with_hits = test_views
    for hit_col, top_items in (
        ("hits", recommendations),
        ("popularity_hits", baseline),
    ):
        hit_flags = top_items.select("mid", "item", lit(True).alias(hit_col))
        with_hits = with_hits.join(hit_flags, ["mid", "item"], "left")
    devices = with_hits.groupBy("mid").agg(
        some("hits").alias("hits"), some("popularity_hits").alias("popularity_hits")
    )
    return devices.agg(
        count("*").alias("n_devices"),
        count("hits").alias("hits"),
        count("popularity_hits").alias("popularity_hits"),
    )


def item_recommendations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    places: int = 10,
    test_days: int = 3,
    tastes: int = 40,
) -> DataFrame:
    """Recommend up to ``places`` unseen items per device, based on what similar devices viewed.

    Devices are grouped into at most ``tastes`` clusters; more views support more clusters. Globally
    popular items are ranked alongside each cluster's items. Views from the log's last ``test_days``
    arrival days are held out to compare hit counts against a popularity baseline.
    """
    output = resolve_output_folder(spark, output)
    is_train = (
        days_between(arrival_day(), get_last_arrival_day(spark, source)) >= test_days
    )
    views = materialize(
        read_valid_records(spark, source)
        .filter(may_contain_any(ITEM_PAGE) & is_item_view())
        .groupBy("mid", col("page_item").alias("item"))
        .agg(some(is_train).alias("is_earlier"))
    )
    train_pairs = views.filter("is_earlier").select("mid", "item")
    device_counts = train_pairs.groupBy("mid").agg(count("*").alias("n_seen"))
    item_counts = train_pairs.groupBy("item").agg(count("*").alias("n_viewers"))
    train_views = materialize(
        lookup(lookup(train_pairs, device_counts, "mid"), item_counts, "item")
    )
    n_views = train_views.count()

    devices = materialize(
        device_counts.join(_cluster_devices(train_views, n_views, tastes), "mid")
    )
    device_clusters = devices.union(devices.withColumn("taste", lit(GLOBAL_CLUSTER_ID)))
    candidates = materialize(
        _unseen_candidates(
            device_clusters,
            _rank_items(train_views, devices, n_views),
            train_views,
            places,
        )
    )
    recommendations = publish(
        _select_top_items(candidates, places), output, "recommendations"
    )

    test_views = views.filter("NOT is_earlier").join(devices, "mid", "left_semi")
    baseline = _select_top_items(
        candidates.filter(col("taste") == GLOBAL_CLUSTER_ID), places
    )
    report_quality(_hit_counts(recommendations, baseline, test_views), output)
    return recommendations
