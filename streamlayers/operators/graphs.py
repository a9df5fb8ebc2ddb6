"""DataFrame graph algorithms that checkpoint to the shared folder to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, zeroifnull

from streamlayers.operators.skew import lookup
from streamlayers.storage import materialize, materialize_as_parquet

ITERATIONS_PER_CHECKPOINT = 5


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _attach_higher_neighbours(edges: DataFrame) -> DataFrame:
    """Connect each edge's ``high`` node to the lowest neighbour of ``low`` (large-star step)."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, "low").selectExpr(
        "high", "ifnull(lowest, low) AS low"
    )


def _attach_lower_neighbours(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them (small-star step)."""
    return lookup(edges, _lowest_neighbours(edges), "high").selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or("points_down").alias("is_leaf")
    )
    return degrees.filter("is_leaf AND degree > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node to the lowest node in its connected component.

    Input and output are pairs with ``high`` > ``low``; the lowest node has no row of its own. Uses
    the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014): the edge count never grows, and a chain converges in O(log n) iterations.
    """
    edges = materialize_as_parquet(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_attach_higher_neighbours(edges).distinct())
        edges = materialize_as_parquet(_attach_lower_neighbours(edges).distinct())
    return edges


def find_ancestors(parents: DataFrame) -> DataFrame:
    """Compute the transitive closure of ``parents`` as (``node``, ``ancestor``) pairs.

    ``parents`` has at most one ``ancestor`` per ``node``. The search depth doubles each iteration.
    A node in a cycle is returned as its own ancestor.
    """
    hops, depth = col("hops"), 1
    closure = materialize(parents.selectExpr("node", "ancestor", "1L AS hops"))
    while not (frontier := closure.filter(hops == depth)).isEmpty():
        extensions = closure.withColumnRenamed("node", "via").withColumn(
            "hops", hops + depth
        )
        new_paths = (
            frontier.selectExpr("node", "ancestor AS via")
            .join(extensions, "via")
            .drop("via")
        )
        all_paths = closure.unionByName(new_paths)
        closure = materialize_as_parquet(
            all_paths.groupBy("node", "ancestor").agg(F.min(hops).alias("hops"))
        )
        depth *= 2
    return closure.select("node", "ancestor")


def _transition_probabilities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the transition probability (``share``) from each ``sender`` to each ``receiver``.

    Dangling nodes (no outgoing edges) distribute their scores over all nodes. To avoid an edge for
    every such pair, a virtual node, represented by null, receives a copy of every contribution to
    a dangling node and has one edge to every node.
    """
    out_weights = nodes.selectExpr("node AS source", "out_weight")
    normalised_edges = lookup(edges, out_weights, "source").selectExpr(
        "source AS sender", "target AS node", "weight / out_weight AS share"
    )
    virtual_edges = nodes.select(lit(None), "node", lit(1 / max(nodes.count(), 1)))
    receiver_expr = (
        "explode(IF(out_weight = 0, array(node, NULL), array(node))) AS receiver"
    )
    transitions = lookup(normalised_edges.union(virtual_edges), nodes, "node")
    return transitions.selectExpr("sender", "share", receiver_expr)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over edges with ``source``, ``target`` and ``weight`` columns.

    Returns ``node``, ``in_weight``, ``out_weight`` and ``score``. The scores sum to 1.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, ins, outs)"
    )
    weights = F.sum("ins").alias("in_weight"), F.sum("outs").alias("out_weight")
    nodes = materialize(endpoints.groupBy("node").agg(*weights))
    # Wrap the join key in a struct to make the join null-safe for the virtual node.
    transitions = materialize(
        _transition_probabilities(edges, nodes).selectExpr(
            "struct(sender AS node) AS holder",
            "struct(receiver AS node) AS receiver",
            "share",
            "IF(sender IS NULL, share, 0) AS even_share",
        )
    )

    receiver = col("receiver").alias("holder")
    uniform_prob = col("even_share")
    contribution = (1 - damping) * uniform_prob + damping * col("share") * zeroifnull(
        "score"
    )
    new_score = F.sum(contribution).alias("score")
    scores = transitions.groupBy(receiver).agg(F.sum(uniform_prob).alias("score"))
    for iteration in range(1, iterations + 1):
        scores = lookup(transitions, scores, "holder").groupBy(receiver).agg(new_score)
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return nodes.join(scores.select("holder.node", "score"), "node")
