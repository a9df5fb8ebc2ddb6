"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

Training has three stages and uses out-of-fold inputs to prevent label leakage between them:

1. Count words and stems in the labelled texts with Spark to build a lexicon of toxic terms.
2. Fit the trees on features computed from out-of-fold lexicons.
3. Fit the calibration on out-of-fold scores from the trees.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    pmod,
    xxhash64,
    zeroifnull,
)

from streamlayers.llm.boosting import BoostedTrees, Calibration, fit_isotonic, fit_trees
from streamlayers.llm.tables import text_or_empty
from streamlayers.llm.tasks import text_udf_column, map_slices
from streamlayers.llm.toxicity_features import (
    FEATURES,
    LEXICON_FEATURES,
    Lexicon,
    NormalizedTexts,
)
from streamlayers.llm.words import shingle_sets
from streamlayers.storage import materialize_as_parquet

TOXICITY_THRESHOLD = 0.7
FOLDS = 5
MIN_TERM_WEIGHT = 0.1
FAMILY_SHINGLE_WORDS = 3


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration

    def score(self, texts: pa.Array) -> pa.Array:
        features = NormalizedTexts(texts).features(self.lexicon)
        return pa.array(self.calibration.apply(self.trees.log_odds(features)))


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash, shared by duplicates and most near duplicates."""
    sets = shingle_sets(texts, FAMILY_SHINGLE_WORDS)
    return pa.array(
        [int(shingles[0]) if len(shingles) else 0 for shingles in sets], pa.int64()
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample one text per near-duplicate group (``family``) and label, and assign it a ``fold``.

    Without deduplication, every rare word in a heavily duplicated toxic text would appear toxic.
    """
    valid_labels = labels.filter(
        col("toxic").cast("int").isin(0, 1) & isnotnull("doc_id")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("long")).alias("toxic")
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id").distinct()
    sample = matched_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    hashed_texts = texts.withColumn(
        "family", text_udf_column(texts, _min_shingle_hashes, "BIGINT")
    )
    examples = hashed_texts.groupBy("family", "toxic").agg(F.min("text").alias("text"))
    return materialize_as_parquet(examples.withColumn("fold", pmod("family", FOLDS)))


def _term_weight(toxic_count, clean_count, base_rate: float):
    """Measure how far a term's toxicity rate exceeds the base rate, penalizing low counts.

    The counts may be NumPy arrays or Spark columns.
    """
    return ((toxic_count - 1) / (toxic_count + clean_count + 2) - base_rate) / (
        1 - base_rate
    )


def _build_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by a lexicon built from all folds."""
    base_rate = examples.agg(zeroifnull(F.sum("toxic")) / (count("*") + 1)).first()[0]

    def count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        groups = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        return NormalizedTexts(batch["text"]).term_counts(groups)

    def count_out_of_fold(fold: int, label: int):
        return expr(f"sum(IF(`group` DIV 2 != {fold} AND `group` % 2 = {label}, n, 0))")

    weights = [
        _term_weight(count_out_of_fold(fold, 1), count_out_of_fold(fold, 0), base_rate)
        for fold in range(FOLDS + 1)
    ]
    counts = map_slices(examples, count_terms, "term STRING, `group` BIGINT, n BIGINT")
    term_weights = counts.groupBy("term").agg(array(*weights).alias("weights"))
    max_weight = array_max("weights")
    candidate_terms = term_weights.filter(max_weight >= MIN_TERM_WEIGHT)
    top_terms = (
        candidate_terms.orderBy(max_weight.desc(), "term").limit(max_terms).toArrow()
    )
    terms = pa.array(top_terms["term"].to_pylist(), pa.string())
    fold_weights = np.array(top_terms["weights"].to_pylist()).reshape(-1, FOLDS + 1).T
    return [
        Lexicon(terms.filter(row >= MIN_TERM_WEIGHT), row[row >= MIN_TERM_WEIGHT])
        for row in fold_weights
    ]


def _training_table(
    examples: DataFrame, lexicons: list[Lexicon], max_examples: int
) -> pa.Table:
    broadcast_lexicons = examples.sparkSession.sparkContext.broadcast(lexicons)

    def extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        folds = batch["fold"].to_numpy()
        features = np.empty((len(FEATURES), len(batch)))
        for fold in np.unique(folds):
            normalized = NormalizedTexts(batch["text"].filter(folds == fold))
            features[:, folds == fold] = normalized.features(
                broadcast_lexicons.value[fold]
            ).T
        passthrough_columns = {
            name: batch[name] for name in ("family", "toxic", "fold")
        }
        return pa.record_batch(passthrough_columns | dict(zip(FEATURES, features)))

    columns = ", ".join(f"{name} DOUBLE" for name in FEATURES)
    features_df = map_slices(
        examples,
        extract_features,
        f"family BIGINT, toxic BIGINT, fold BIGINT, {columns}",
    )
    return (
        features_df.orderBy(xxhash64("family"), "toxic").limit(max_examples).toArrow()
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 50_000,
    num_trees: int = 40,
) -> ToxicityModel:
    """Train a model on the texts whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Training samples at most ``max_examples`` texts and collects only their features to the driver.
    The lexicon is limited to ``max_terms`` terms. Null labels and IDs are ignored, and conflicting
    labels resolve to 1. With a single class, the model predicts that class for every text; with no
    labels, it always scores 0.
    """
    examples = _sample_examples(docs, labels, max_examples)
    *fold_lexicons, lexicon = _build_lexicons(examples, max_terms)
    table = _training_table(examples, fold_lexicons, max_examples)
    features = np.column_stack([table[name].to_numpy() for name in FEATURES])
    targets = table["toxic"].to_numpy()
    folds = table["fold"].to_numpy()

    is_monotonic = np.isin(FEATURES, LEXICON_FEATURES)
    out_of_fold_scores = np.zeros(len(features))
    for fold in range(FOLDS):
        fold_model = fit_trees(
            features[folds != fold], targets[folds != fold], is_monotonic, num_trees
        )
        out_of_fold_scores[folds == fold] = fold_model.log_odds(features[folds == fold])
    calibration = fit_isotonic(out_of_fold_scores, targets)
    return ToxicityModel(
        lexicon, fit_trees(features, targets, is_monotonic, num_trees), calibration
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that each full text is toxic, without a shuffle.

    Identical texts get identical scores, and null text is scored as an empty string.
    """
    return docs.withColumn("score", text_udf_column(docs, model.score, "DOUBLE"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs.filter(text_udf_column(docs, model.score, "DOUBLE") < threshold)
