"""Jaccard similarity self-join on the word n-grams of documents, with no false negatives.

Text is split on ASCII whitespace, and only A to Z are lowercased. A document's shingle set holds
its distinct n-grams of ``width`` words, or its whole word sequence if that is shorter. A null or
blank text has an empty set and matches nothing. Shingles are compared by 58-bit hashes.

1. Identical sets are deduplicated, so duplicate documents add no further work.
2. Shingles are ordered by ascending frequency. Most sets have only unique shingles in their
   prefix and are pruned here.
3. Sets of equal size that differ only in shingles found in no other set are *twins*, such as
   templated pages with serial numbers. They have the same overlap with every other set, so only
   one representative is compared.
4. Representatives are grouped into *families*, which keep near duplicates together and are split
   into *clusters* of bounded size. Families are joined on their prefix shingles. A *tile* pairs a
   cluster with itself or with a matching cluster, and receives only its candidate sets.
5. Each pair of sets belongs to at most one tile, where it goes through the length, positional and
   suffix filters and is verified once.

A very large family of near duplicates is therefore spread over many tiles, and its pairs are never
materialized as rows. Counting its links (similar pairs) requires verifying every pair of its
representatives. If only connected components are needed, the work is linear rather than quadratic
in the number of representatives, because sets already known to be connected are not compared.

Rows are compared by text, and ids are only labels: repeated rows count as duplicates, and null ids
sort last. Other columns are ignored. Empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from streamlayers.llm.expressions import expand_struct, working_name
from streamlayers.llm.set_matching import PrefixIndex, Threshold
from streamlayers.llm.shingle_order import ordered_sets, set_summary
from streamlayers.llm.tables import text_or_empty
from streamlayers.operators.graphs import connected_components
from streamlayers.operators.skew import size_aware_lookup, lookup
from streamlayers.storage import materialize_as_parquet

SHINGLE_WIDTH = 5
SIMILARITY_THRESHOLD = 0.8
SETS_PER_CLUSTER = 500
SHINGLES_PER_CLUSTER = 500_000
BYTES_PER_WORD = 6

# Identifies a row by its id and text hash. Sorts by ascending id, nulls last.
_ROW_KEY = (
    "struct(doc_id IS NULL AS unnamed, doc_id AS doc_id, xxhash64(text) AS text_hash)"
)
_SET_METADATA_COLUMNS = ("set_id", "node", "size", "copies")


@dataclass(frozen=True)
class _JoinContext:
    """Join settings and materialized intermediates: all rows, distinct sets and candidate sets."""

    threshold: Threshold
    cluster_sets: int
    members: DataFrame
    sets: DataFrame
    ordered: DataFrame


def _assign_clusters(
    sets: DataFrame, cluster_sets: int, connected_to: Column | None = None
) -> DataFrame:
    """Add the ``family`` and ``part`` columns, which together identify a set's cluster.

    A family holds the sets that share an anchor or are known to be ``connected_to`` the same node.
    """
    node = lit(None) if connected_to is None else connected_to
    family = struct(
        node.isNotNull().alias("connected"), coalesce(node, "anchor").alias("id")
    )
    sets = sets.select(
        *_SET_METADATA_COLUMNS, "anchor", "prefix", family.alias("family")
    )
    load = greatest(count("*") / cluster_sets, F.sum("size") / SHINGLES_PER_CLUSTER)
    with_part_counts = lookup(
        sets, sets.groupBy("family").agg(ceil(load).alias("parts")), "family"
    )
    return materialize_as_parquet(
        with_part_counts.withColumn("part", pmod(xxhash64("set_id", "parts"), "parts"))
    )


def _group_by_tile(
    join: _JoinContext, clustered: DataFrame, first_parts_only: bool = False
) -> GroupedData:
    """Group sets by tile, keyed by the tile's ``low`` and ``high`` cluster ids.

    With ``first_parts_only``, at least one of the two clusters must be part 0 of its family.
    """
    set_cols = [*_SET_METADATA_COLUMNS, "family", "part"]
    threshold = join.threshold
    postings = clustered.select(*set_cols, explode("prefix").alias("shingle"))
    family_bounds = postings.groupBy("shingle", col("family").alias("other")).agg(
        *(F.min("size").alias("smallest"), F.max("size").alias("largest")),
        *(F.min("part").alias("first"), F.max("part").alias("last")),
    )
    probes_all_parts = (col("part") == 0) | (not first_parts_only)
    family_matches = (
        postings.join(family_bounds, "shingle")
        .filter(~col("family.connected") | (col("family") != col("other")))
        .filter(col("size") * threshold.part <= col("largest") * threshold.whole)
        .filter(col("smallest") * threshold.part <= col("size") * threshold.whole)
        .filter(probes_all_parts | (col("first") == 0))
        .groupBy(*set_cols, "other")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    parts = sequence("first", when(probes_all_parts, col("last")).otherwise(0))
    assignments = family_matches.withColumn("other_part", explode(parts)).selectExpr(
        *_SET_METADATA_COLUMNS,
        "xxhash64(family, part) AS cluster",
        "least(cluster, xxhash64(other, other_part)) AS low",
        "greatest(cluster, xxhash64(other, other_part)) AS high",
    )
    tile_sets = assignments.join(
        join.ordered.select("set_id", "shared"), "set_id"
    ).drop("set_id")
    return tile_sets.groupBy("low", "high")


def _select_representatives(join: _JoinContext) -> DataFrame:
    """Return the lowest node of each candidate twin group, with the group's total ``copies``."""
    twin_groups = join.ordered.join(join.sets, "set_id").groupBy(
        "twin_id", "twins_link", "size"
    )
    return materialize_as_parquet(
        twin_groups.agg(
            min_by("set_id", "node").alias("set_id"),
            F.min("node").alias("node"),
            F.sum("copies").alias("copies"),
        )
    )


def _cluster_candidates(join: _JoinContext, sets: DataFrame) -> DataFrame:
    return _assign_clusters(join.ordered.join(sets, "set_id"), join.cluster_sets)


def _prepare_join(
    docs: DataFrame, width: int, similarity: float, cluster_sets: int
) -> _JoinContext:
    if width < 1:
        raise ValueError("A shingle needs at least one word")
    threshold = Threshold.of(similarity)
    members = materialize_as_parquet(
        expand_struct(docs.select("doc_id", "text"), set_summary(docs, width)).select(
            expr(_ROW_KEY).alias("key"),
            "set_id",
            "size",
            octet_length(text_or_empty()).alias("bytes"),
        )
    )
    by_set = members.filter("size > 0").groupBy("set_id", "size")
    sets = materialize_as_parquet(
        by_set.agg(
            F.min("key").alias("first"),
            count("*").alias("copies"),
            F.max("bytes").alias("bytes"),
        ).withColumn("node", monotonically_increasing_id())
    )
    estimated_words = (sets.agg(F.sum("bytes")).first()[0] or 0) // BYTES_PER_WORD
    ordered = materialize_as_parquet(
        ordered_sets(docs, width, threshold, estimated_words)
    )
    return _JoinContext(threshold, cluster_sets, members, sets, ordered)


def _find_similar_rows(
    tile: pa.Table, threshold: Threshold
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (row index, matching row indices, overlaps), reporting each pair in the tile once."""
    if len(tile) < 2:
        return
    sizes = tile["size"].to_numpy()
    order = np.argsort(sizes)
    packed = tile["shared"].to_pylist()
    shared = [np.frombuffer(packed[row], np.uint64) for row in order]
    # In a two-cluster tile, skip intra-cluster pairs: they belong to that cluster's own tile.
    sides = (
        order
        if tile["low"][0] == tile["high"][0]
        else tile["cluster"].to_numpy()[order]
    )
    for probe, matches, overlaps in PrefixIndex(shared, sizes[order], threshold).links(
        sides
    ):
        yield order[probe], order[matches], overlaps


def _tile_pairs(tile: pa.Table, threshold: Threshold) -> pa.Table:
    nodes = tile["node"].to_numpy()
    pairs = [np.empty((3, 0), np.int64)]
    for row, matches, overlaps in _find_similar_rows(tile, threshold):
        pairs.append(
            np.stack([np.full(len(matches), nodes[row]), nodes[matches], overlaps])
        )
    return pa.table(list(np.hstack(pairs)), names=["node", "other", "overlap"])


def _tile_spanning_forest(tile: pa.Table, threshold: Threshold) -> pa.Table:
    """Reduce a tile's similar pairs to one row per matched set.

    ``root`` is the lowest connected node in the tile, and ``links`` counts matching documents.
    """
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    for row, matches, _ in _find_similar_rows(tile, threshold):
        link_counts[row] += copies[matches].sum()
        link_counts[matches] += copies[row]
        roots_to_merge = np.unique(roots[np.append(matches, row)])
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    linked = link_counts > 0
    return pa.table(
        {"node": nodes[linked], "root": roots[linked], "links": link_counts[linked]}
    )


def _forest(join: _JoinContext, tiles: GroupedData) -> DataFrame:
    threshold = join.threshold
    schema = "node BIGINT, root BIGINT, links BIGINT"
    return materialize_as_parquet(
        tiles.applyInArrow(lambda tile: _tile_spanning_forest(tile, threshold), schema)
    )


def _merge_forests(forest: DataFrame) -> DataFrame:
    """Merge per-tile forests into one row per node, with the lowest connected node as ``root``."""
    edges = forest.filter("node != root").selectExpr("node AS high", "root AS low")
    roots = connected_components(edges).selectExpr(
        "high AS node", "low AS root", "0L AS links"
    )
    by_node = forest.unionByName(roots).groupBy("node")
    return by_node.agg(F.min("root").alias("root"), F.sum("links").alias("links"))


def _build_spanning_forest(join: _JoinContext, candidates: DataFrame) -> DataFrame:
    """Build a spanning forest of the similarity graph without comparing every pair.

    The first pass compares all sets with part 0 of each family, which is usually its only part.
    This connects most of a large family. The second pass compares the remaining pairs, skipping
    those within the same large component.
    """
    forest = _forest(join, _group_by_tile(join, candidates, first_parts_only=True))
    if (remaining := candidates.filter("part > 0")).isEmpty():
        return forest
    remaining = remaining.join(_merge_forests(forest), "node", "left")
    large_components = (
        remaining.groupBy("root").count().filter(col("count") > join.cluster_sets)
    )
    tagged = lookup(
        remaining, large_components.selectExpr("root", "root AS bulk"), "root"
    )
    reclustered = _assign_clusters(tagged, join.cluster_sets, connected_to=col("bulk"))
    return forest.union(_forest(join, _group_by_tile(join, reclustered)))


def _resolve_set_components(join: _JoinContext, count_links: bool) -> DataFrame:
    """Return each candidate set with the component and link counts of its representative.

    ``root`` is null if the twins match neither each other nor any other set. ``links`` counts
    similar documents outside the twin group, and ``within`` counts the group's own documents if
    the twins match each other.
    """
    representatives = _select_representatives(join)
    candidates = _cluster_candidates(join, representatives)
    forest = (
        _forest(join, _group_by_tile(join, candidates))
        if count_links
        else _build_spanning_forest(join, candidates)
    )
    components = representatives.join(
        _merge_forests(forest), "node", "left"
    ).selectExpr(
        "twin_id",
        "ifnull(root, IF(twins_link, node, NULL)) AS root",
        "links",
        "IF(twins_link, copies, NULL) AS within",
    )
    return lookup(join.ordered.select("set_id", "twin_id"), components, "twin_id")


def _members_with_components(join: _JoinContext, count_links: bool) -> DataFrame:
    """Add ``leader`` and ``links`` to each row with a non-empty shingle set.

    ``leader`` is the smallest row key in its component, and ``links`` counts the matches found.
    """
    sets = join.sets.join(
        _resolve_set_components(join, count_links), "set_id", "left"
    ).selectExpr(
        "set_id",
        "first",
        "ifnull(root, node) AS root",
        "ifnull(links, 0) + ifnull(within, copies) - 1 AS links",
    )
    canonical_keys = sets.groupBy("root").agg(F.min("first").alias("leader"))
    components = lookup(sets, canonical_keys, "root").select(
        "set_id", "leader", "links"
    )
    return lookup(join.members, components, "set_id")


def similarity_components(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    similarity: float = SIMILARITY_THRESHOLD,
    cluster_sets: int = SETS_PER_CLUSTER,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    ``component_id`` is the smallest id in the row's connected component, including its own.
    ``n_links`` is the number of other rows similar to it, and is omitted if ``count_links`` is
    false. ``cluster_sets`` only affects how the work is partitioned.
    """
    join = _prepare_join(docs, width, similarity, cluster_sets)
    components = _members_with_components(join, count_links).selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "ifnull(leader, key).doc_id AS component_id",
        "ifnull(links, 0) AS n_links",
    )
    return components if count_links else components.drop("n_links")


def similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    similarity: float = SIMILARITY_THRESHOLD,
    cluster_sets: int = SETS_PER_CLUSTER,
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs of distinct shingle sets, and a mapping from each row to its set.

    A set is represented by its smallest document id. The first DataFrame has ``doc_id``,
    ``other_id`` (the larger id) and ``similarity``; the second has ``doc_id`` and
    ``representative_id``. The number of pairs can be quadratic in a family's size, so prefer
    ``similarity_components``.
    """
    join = _prepare_join(docs, width, similarity, cluster_sets)
    threshold = join.threshold
    edges = _group_by_tile(join, _cluster_candidates(join, join.sets)).applyInArrow(
        lambda tile: _tile_pairs(tile, threshold),
        "node BIGINT, other BIGINT, overlap BIGINT",
    )
    nodes = join.sets.selectExpr("node", "first.doc_id AS a", "size AS size_a")
    edges = lookup(
        lookup(edges, nodes, "node"), nodes.toDF("other", "b", "size_b"), "other"
    )
    pairs = edges.selectExpr(
        "least(a, b) AS doc_id",
        "IF(a IS NULL OR b IS NULL, NULL, greatest(a, b)) AS other_id",
        "overlap / (size_a + size_b - overlap) AS similarity",
    )
    membership = lookup(
        join.members, join.sets.select("set_id", "first"), "set_id"
    ).selectExpr("key.doc_id", "ifnull(first, key).doc_id AS representative_id")
    return pairs, membership


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep one full row per near-duplicate component, choosing the smallest ``doc_id``.

    Rows with null or blank text match nothing and are always kept.
    """
    key_col = working_name("key")
    is_canonical_col = working_name("leads")
    join = _prepare_join(docs, width, similarity, SETS_PER_CLUSTER)
    members = _members_with_components(join, count_links=False)
    matched = members.filter("links > 0").selectExpr(
        f"key AS {key_col}", f"key = leader AS {is_canonical_col}"
    )
    matched_keys = materialize_as_parquet(matched.distinct())
    keyed_docs = docs.withColumn(key_col, expr(_ROW_KEY))
    unmatched_docs = size_aware_lookup(
        keyed_docs, matched_keys, key_col, how="left_anti"
    )
    canonical_docs = size_aware_lookup(
        keyed_docs, matched_keys.filter(is_canonical_col), key_col, how="left_semi"
    )
    return unmatched_docs.union(canonical_docs.dropDuplicates([key_col])).drop(key_col)
