import random

import numpy as np
import pyarrow as pa
import pytest

from streamlayers.llm.byte_network import ByteNetwork
from streamlayers.llm.jobs import document_languages
from streamlayers.llm.language_id import (
    split_into_windows,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import collect_by_doc_id, make_documents, make_df, generate_text

# Synthetic languages. The first two have the same letter frequencies but a different letter order.
SYLLABLES = {"abc": "abc def ghi", "cba": "cba fed ihg", "kana": "か き さ ん"}
LABELLED_SCHEMA = "text STRING, lang STRING"


def make_labelled_rows() -> list[tuple]:
    rng = random.Random(7)
    rows = [
        (generate_text(rng, 20, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for _ in range(40)
    ]
    return rows + [(None, "abc"), ("", "cba"), ("unlabelled", None), ("123", "digits")]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_df(spark, make_labelled_rows(), LABELLED_SCHEMA), steps=80
    )


def test_classifies_unseen_documents_using_full_text(spark, model):
    rng = random.Random(8)
    texts = [generate_text(rng, 6, syllables) for syllables in SYLLABLES.values()]
    texts.append(
        generate_text(rng, 3_000, SYLLABLES["abc"])
        + generate_text(rng, 60_000, SYLLABLES["cba"])
    )
    predictions = identify_languages(make_documents(spark, texts), model)
    assert collect_by_doc_id(predictions, "lang_pred") == [*SYLLABLES, "cba"]
    assert all(0.9 < score <= 1 for score in collect_by_doc_id(predictions, "score"))


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = sorted(
        identify_languages(
            make_documents(spark, ["ж", None, "", "12 €😀"]), model
        ).collect()
    )
    assert rows[0].lang_pred in SYLLABLES
    assert {(row.lang_pred, row.score) for row in rows[1:]} == {("und", 0)}


def test_training_ignores_row_order_and_duplicates(spark, model):
    rows = make_labelled_rows()
    retrained = train_language_model(
        make_df(spark, rows[::-1] + rows[:1] * 200, LABELLED_SCHEMA), steps=80
    )
    assert retrained.languages == model.languages == tuple(SYLLABLES)
    assert all(map(np.array_equal, retrained.network, model.network))


def test_windows_cover_every_byte():
    windows, starts = split_into_windows(pa.array(["", "é" * 31, "x" * 60]))
    assert starts.tolist() == [0, 1, 3]
    expected = ["", "é" * 31, "é", "x" * 60]
    assert [window.tobytes().decode().strip() for window in windows] == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(9)
    network = ByteNetwork(
        *(rng.normal(size=s) for s in [(256, 3), (4, 3, 5), 5, (5, 2), 2])
    )
    windows = rng.integers(256, size=(6, 12), dtype=np.uint8)
    targets = np.eye(2)[[0, 1] * 3]

    def loss(network: ByteNetwork) -> float:
        return -(network.log_probabilities(windows) * targets).sum(axis=1).mean()

    for name, gradient in network.gradients(windows, targets)._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + step})
        assert loss(perturbed) - loss(network) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_held_out_accuracy_on_sample_corpus(spark, small_shop):
    docs = spark.read.parquet(f"{small_shop}/documents.parquet")
    rows = (
        document_languages(spark, small_shop)
        .join(docs, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) > 200
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.97
