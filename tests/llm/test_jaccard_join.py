import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamlayers.llm import jaccard_join
from streamlayers.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from streamlayers.llm.set_matching import PrefixIndex, Threshold
from streamlayers.operators import skew
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_df,
    generate_text,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(
    sets: list[set], threshold: float
) -> list[tuple[int, int]]:
    return [
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    ]


def find_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_texts() -> list[str | None]:
    """Generate chain and star clusters of near-duplicates, texts sharing a passage, and edge cases."""
    rng = random.Random(3)

    def mutate(text: str) -> str:
        words = text.split()
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
        return " ".join(words)

    texts = []
    for size in (8, 25, 40, 60, 90, 200):
        texts.append(generate_text(rng, size))
        for _ in range(8):
            texts.append(mutate(texts[-1]))
    base_text = generate_text(rng, 70)
    passage = generate_text(rng, 60)
    texts += (
        [mutate(base_text) for _ in range(60)] + [base_text] * 20 + [base_text.upper()]
    )
    texts += [
        f"{passage}\n{generate_text(rng, extra_words)}" for extra_words in range(25)
    ]
    texts += EDGE_CASE_TEXTS * 2 + [
        "É b c",
        "é b c",
        "same",
        "same same same same same",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, similarity, cluster_sets",
    [(3, 0.9, 500), (5, 0.8, 4), (1, 0.35, 15), (2, 1.0, 500)],
)
def test_components_match_brute_force(spark, width, similarity, cluster_sets):
    texts = make_near_duplicate_texts()
    sets = [shingles(text, width) for text in texts]
    edges = brute_force_similar_pairs(sets, similarity)
    degrees = Counter(node for edge in edges for node in edge)
    expected = [
        (doc_id, len(sets[doc_id]), label, degrees[doc_id])
        for doc_id, label in enumerate(find_connected_components(len(texts), edges))
    ]
    actual = similarity_components(
        make_documents(spark, texts), width, similarity, cluster_sets
    )
    assert sorted(map(tuple, actual.collect())) == expected


@pytest.mark.parametrize("width, similarity, cluster_sets", [(3, 0.9, 3), (5, 0.8, 6)])
def test_components_match_brute_force_without_edge_counts(
    spark, width, similarity, cluster_sets
):
    texts = make_near_duplicate_texts()
    edges = brute_force_similar_pairs(
        [shingles(text, width) for text in texts], similarity
    )
    actual = similarity_components(
        make_documents(spark, texts), width, similarity, cluster_sets, False
    )
    assert collect_by_doc_id(actual, "component_id") == find_connected_components(
        len(texts), edges
    )


@pytest.fixture
def verified(monkeypatch) -> list[int]:
    """Record the verified edge count of each set that has edges in a tile."""
    original_forest = jaccard_join._forest
    edge_counts = []

    def forest_spy(*args):
        df = original_forest(*args)
        edge_counts.extend(row.links for row in df.collect())
        return df

    monkeypatch.setattr(jaccard_join, "_forest", forest_spy)
    return edge_counts


@pytest.mark.parametrize("form", ["{text} {high}-{low}", "{high} {text} {low}"])
def test_large_cluster_is_connected_without_all_pairs_comparison(spark, verified, form):
    text = generate_text(random.Random(5), 80)
    texts = [
        form.format(text=text, high=high, low=low)
        for high in range(40)
        for low in range(50)
    ]
    components = similarity_components(
        make_documents(spark, texts), cluster_sets=20, count_links=False
    )
    assert set(collect_by_doc_id(components, "component_id")) == {0}
    assert sum(verified) < 2000 * 100


def test_template_edges_are_counted_without_pairwise_verification(spark, verified):
    text = generate_text(random.Random(5), 80)
    texts = [text, *(f"{text} {number}" for number in range(3000))]
    components = similarity_components(make_documents(spark, texts), cluster_sets=20)
    assert {(row.component_id, row.n_links) for row in components.collect()} == {
        (0, 3000)
    }
    assert sorted(verified) == [1, 3000]


def test_template_variants_below_threshold_connect_only_transitively(spark):
    texts = ["a b c d 1", "a b c d 2", "a b c d", "e f g h 3", "e f g h 4", "e f g h 4"]
    components = similarity_components(
        make_documents(spark, texts), width=1, similarity=0.8
    )
    actual = [(row.component_id, row.n_links) for row in sorted(components.collect())]
    assert actual == [(0, 1), (0, 1), (0, 2), (3, 0), (4, 1), (4, 1)]


def test_similar_pairs_of_distinct_sets_are_emitted_once(spark):
    texts = make_near_duplicate_texts()
    sets = [shingles(text, 5) for text in texts]
    canonical_ids = [sets.index(s) if s else doc_id for doc_id, s in enumerate(sets)]
    expected = [
        (left, right, len(sets[left] & sets[right]) / len(sets[left] | sets[right]))
        for left, right in brute_force_similar_pairs(sets, 0.8)
        if canonical_ids[left] == left and canonical_ids[right] == right
    ]
    pairs, membership = similar_pairs(make_documents(spark, texts), cluster_sets=5)
    assert sorted(map(tuple, pairs.collect())) == expected
    assert sorted(map(tuple, membership.collect())) == list(enumerate(canonical_ids))


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i j",
        "a b c d e f g h i",
        "k l m n o p q r s",
        "k l m n o p q r",
    ]
    components = similarity_components(
        make_documents(spark, texts), width=1, similarity=0.9
    )
    assert [row.component_id for row in sorted(components.collect())] == [0, 0, 2, 3]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_keeps_one_row_per_component(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(4)
    text_a, text_b, text_c = (generate_text(rng, 100) for _ in range(3))
    rows = [
        (7, text_a),
        (3, f"{text_a} more"),
        (3, f"{text_a} more"),
        (None, text_a),
        (3, text_b),
        (None, text_c),
    ]
    deduplicated = drop_near_duplicates(
        make_df(spark, [*rows, (8, None), (9, ""), (None, text_c)])
    )
    expected = [(3, f"{text_a} more"), (3, text_b), (None, text_c), (8, None), (9, "")]
    assert Counter(map(tuple, deduplicated.collect())) == Counter(expected)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.frozensets(st.integers(0, 24), max_size=7), min_size=2, max_size=12),
    st.sampled_from([0.1, 0.5, 0.75, 0.8, 0.9, 1.0]),
)
def test_prefix_index_filters_have_no_false_negatives(changes, similarity):
    sets = sorted((frozenset(range(3, 19)) ^ change for change in changes), key=len)
    doc_freq = Counter(element for s in sets for element in s)
    shared = [
        np.sort([doc_freq[x] * 100 + x for x in s if doc_freq[x] > 1]) for s in sets
    ]
    index = PrefixIndex(
        shared, np.array([len(s) for s in sets]), Threshold.of(similarity)
    )
    actual = [
        (left, right)
        for right, matches, _ in index.links(np.arange(len(sets)))
        for left in matches
    ]
    assert sorted(actual) == brute_force_similar_pairs(sets, similarity)
