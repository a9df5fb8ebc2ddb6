import random

import numpy as np
import pyarrow as pa
import pytest

from streamlayers.llm.boosting import fit_isotonic, fit_trees
from streamlayers.llm.jobs import toxicity_scores
from streamlayers.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from streamlayers.llm.toxicity_features import FEATURES, Lexicon, NormalizedTexts
from tests.llm.corpus import collect_by_doc_id, make_documents, make_df, generate_text

# The abusive words and sentences in this module are synthetic test data.
SLURS = ["grobnik", "zlurf", "pflonk"]
LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def generate_toxic_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        [generate_text(rng, n_words), *rng.choices(SLURS, k=3), generate_text(rng, 5)]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    texts = [generate_toxic_text(rng, rng.randint(5, 400)) for _ in range(60)]
    texts += [f"{texts[0]} harmless daffodil"] * 50
    texts += [generate_text(rng, rng.randint(1, 400)) for _ in range(400)]
    labels = [(doc_id, int(doc_id < 110)) for doc_id in range(len(texts))]
    labels += [(None, 1), (200, None), (5, 1), (5, 0), (9999, 1)]
    return train_toxicity_model(
        make_documents(spark, texts), make_df(spark, labels, LABEL_SCHEMA)
    )


def test_detects_learned_terms_in_long_and_obfuscated_texts(spark, model):
    rng = random.Random(11)
    obfuscated = f"{generate_text(rng, 30)} GR0BN1K, z.l.u.r.f!"
    toxic = [generate_toxic_text(rng, 30), generate_toxic_text(rng, 50_000), obfuscated]
    clean = [
        generate_text(rng, 30),
        generate_text(rng, 50_000),
        "harmless daffodil",
        "",
        None,
    ]
    docs_df = make_documents(spark, toxic + clean)
    scores = collect_by_doc_id(score_toxicity(docs_df, model), "score")
    assert [score >= 0.7 for score in scores] == [True] * 3 + [False] * 5
    assert scores[-1] == scores[-2] >= 0
    assert collect_by_doc_id(drop_toxic(docs_df, model), "text") == clean


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(0, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    docs_df = make_documents(spark, ["some text", None, "other words"])
    constant_model = train_toxicity_model(docs_df, make_df(spark, labels, LABEL_SCHEMA))
    assert (
        collect_by_doc_id(score_toxicity(docs_df, constant_model), "score")
        == [score] * 3
    )


def test_features_are_independent_of_other_texts_in_batch():
    lexicon = Lexicon(pa.array(["zlurf", "zlurf-"]), np.array([0.5, 0.2]))
    texts = ["hello you", "zlurf zlurfs", "", "YOU absolute 1d10t!! ok"]
    batch_features = NormalizedTexts(pa.array(texts)).features(lexicon)
    for text, features in zip(texts, batch_features):
        assert (
            NormalizedTexts(pa.array([text])).features(lexicon)[0].tolist()
            == features.tolist()
        )
    assert {
        name: value for name, value in zip(FEATURES, batch_features[3]) if value
    } == {
        "insult_count": 1,
        "insult_density": 1 / 4,
        "densest_passage": 1,
        "second_person_proximity": 1 / 2,
        "log_words": np.log1p(4),
        "second_person_rate": 1 / 4,
        "capitals_rate": 1 / 4,
        "exclamation_rate": 2 / 4,
        "punctuation_rate": 2 / 4,
        "obfuscation_rate": 1 / 4,
    }


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(12).random((3000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)
    trees = fit_trees(features[:2000], labels[:2000], np.zeros(3, bool), 30)
    assert np.mean((trees.log_odds(features[2000:]) > 0) == labels[2000:]) > 0.97


def test_isotonic_calibration_pools_adjacent_violators_and_ties():
    calibration = fit_isotonic(
        np.array([1.0, 2, 3, 4, 5, 5]), np.array([0, 1, 0, 0, 1, 0])
    )
    assert calibration.apply(np.array([0, 1, 3, 5, 9])).tolist() == [
        0,
        0,
        1 / 3,
        1 / 2,
        1 / 2,
    ]


def test_held_out_metrics_on_sample_corpus(spark, large_shop):
    labels_df = spark.read.parquet(f"{large_shop}/labels.parquet")
    held_out = (
        toxicity_scores(spark, large_shop)
        .join(labels_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.85
    assert held_out.toxic[held_out.predicted == 1].mean() >= 0.95
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)
