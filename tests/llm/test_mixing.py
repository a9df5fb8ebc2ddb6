import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from streamlayers.llm import mixing
from streamlayers.llm.jobs import training_mix
from streamlayers.llm.mixing import Marginal, Mix, mix_documents, mixing_rates
from streamlayers.llm.profiles import keyword_topic, word_count
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    make_df,
    uses_python_workers,
)

SCHEMA = "doc_id BIGINT, source STRING, lang STRING, topic STRING, n_tokens BIGINT"
TARGETS = {
    "source": {"web": 0.5, "books": 0.3, None: 0.2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"law": 0.45, "sport": 0.55},
}
MARGINALS = [Marginal(column, shares) for column, shares in TARGETS.items()]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(18)
    rows = []
    for doc_id in range(20_000):
        source = rng.choice(["web"] * 5 + ["books", "books", None])
        lang = rng.choice(["en", "de", "en" if source == "web" else "de"])
        topic = rng.choice(["law", "sport", "law" if lang == "de" else "sport"])
        rows.append((doc_id, source, lang, topic, rng.randint(1, 300)))
    return make_df(spark, rows, SCHEMA)


@pytest.mark.parametrize("cells_in_one_task", [0, 100])
def test_rates_match_numpy_raking(corpus, monkeypatch, cells_in_one_task):
    monkeypatch.setattr(mixing, "MAX_CELLS_IN_ONE_TASK", cells_in_one_task)
    tokens, rates = np.zeros((2, 3, 2, 2))
    for row in mixing_rates(
        corpus, Mix(MARGINALS, volume=0.2, tolerance=1e-6)
    ).collect():
        idx = tuple(
            list(shares).index(level)
            for shares, level in zip(TARGETS.values(), row.cell)
        )
        tokens[idx], rates[idx] = row.tokens, row.rate
    raked = tokens.copy()
    for axis, shares in list(enumerate(TARGETS.values())) * 50:
        for level_slice, share in zip(np.moveaxis(raked, axis, 0), shares.values()):
            level_slice *= 0.2 * tokens.sum() * share / level_slice.sum()
    assert rates == pytest.approx(raked / tokens, rel=1e-4)


@pytest.mark.parametrize("volume, max_copies", [(0.58, 1), (1.5, 4)])
def test_sampled_tokens_match_target_marginals(corpus, volume, max_copies):
    total_tokens = corpus.agg(F.sum("n_tokens")).first()[0]
    sampled = mix_documents(corpus, Mix(MARGINALS, volume, max_copies)).collect()
    assert max(Counter(row.doc_id for row in sampled).values()) <= max_copies
    for column, shares in TARGETS.items():
        for level, share in shares.items():
            tokens = sum(row.n_tokens for row in sampled if row[column] == level)
            assert tokens == pytest.approx(share * volume * total_tokens, rel=0.04)


def test_small_levels_are_fully_sampled_and_unlisted_levels_excluded(spark):
    sizes = {"large": 800, "medium": 198, "tiny": None, "empty": 0, "unlisted": 5000}
    docs = make_df(
        spark, [(1, source, None, None, size) for source, size in sizes.items()], SCHEMA
    )
    shares = {"large": 3, "medium": 1, "tiny": 5, "empty": 5, "absent": 9}
    rates = mixing_rates(
        docs, Mix([Marginal("source", shares)], volume=0.402)
    ).collect()
    expected = {"large": 300 / 800, "medium": 100 / 198, "tiny": 1, "empty": 1}
    assert {row.cell[0]: row.rate for row in rates} == pytest.approx(expected)


def test_sampling_depends_on_seed_but_not_partitioning(corpus):
    mix = Mix([Marginal("source", exponent=0.5)])
    baseline = collect_by_doc_id(mix_documents(corpus, mix), "doc_id")
    assert (
        collect_by_doc_id(mix_documents(corpus.repartition(5, "topic"), mix), "doc_id")
        == baseline
    )
    assert collect_by_doc_id(mix_documents(corpus, mix, seed=1), "doc_id") != baseline


def test_topics_and_word_counts(spark):
    docs = make_documents(spark, [None, "", " a\tb | License", "x = 1"])
    text = col("text")
    profiled = docs.withColumns(
        {"topic": keyword_topic(text), "words": word_count(text)}
    )
    assert collect_by_doc_id(profiled, "topic") == [
        "general",
        "general",
        "legal",
        "software",
    ]
    assert collect_by_doc_id(profiled, "words") == [0, 0, 4, 3]


def test_sample_corpus_is_mixed_without_python_workers(spark, small_shop):
    sampled = training_mix(spark, small_shop)
    assert not uses_python_workers(sampled)
    rates = dict(sampled.groupBy("lang").avg("probability").collect())
    assert 0 < rates["en"] < rates["es"] <= 1
