"""Test the generic operators against brute-force reference implementations."""

import random
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from streamlayers.functions.days import to_local_day, days_between
from streamlayers.functions.names import (
    camel_case,
    decode_storage_name,
    sql_string,
    storage_name,
)
from streamlayers.operators.graphs import (
    find_ancestors,
    connected_components,
    page_rank,
)
from streamlayers.operators.sequences import (
    Following,
    Previous,
    RunningSum,
    with_window_columns,
    as_of_join,
)
from tests.warehouse import START_MS, collect_sorted_tuples

EDGE_CASE_NAMES = [
    "id",
    "Id",
    " id",
    "",
    "_",
    "_key",
    "a__b",
    "a_ b",
    "a/b",
    "__41_",
    "名",
    "'\\",
    "${x}",
]


def make_df(spark, rows: list[tuple], *columns: str):
    return spark.createDataFrame(pa.table(list(map(list, zip(*rows))), names=columns))


@pytest.fixture
def many_slices(set_conf):
    """Use enough shuffle partitions that most keys span several, even on small inputs."""
    set_conf("spark.sql.shuffle.partitions", 17)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_window_columns_propagate_values_across_partitions(spark, many_slices):
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["a", "b", "z", None]
    rows = [(rng.choice(keys), ts, rng.choice([None] * 15 + [ts])) for ts in range(300)]
    value = col("value")

    result = with_window_columns(
        make_df(spark, rows, "key", "at", "value"),
        ["key"],
        ["at"],
        before=Previous(value),
        after=Following(value),
        total=RunningSum(value),
    ).collect()

    assert len(result) == len(rows)
    for row in result:
        values = [
            value for key, _, value in rows if key == row.key and value is not None
        ]
        assert row.before == max(
            (value for value in values if value < row.at), default=None
        )
        assert row.after == min(
            (value for value in values if value > row.at), default=None
        )
        assert row.total == sum(value for value in values if value <= row.at)


def test_window_columns_distribute_hot_key_across_partitions(spark, many_slices):
    df = spark.range(5000).withColumn("key", lit("hot"))

    numbered = with_window_columns(df, ["key"], ["id"], n=RunningSum(lit(1))).filter(
        "n = id + 1"
    )
    sizes = [
        size for _, size in numbered.groupBy(spark_partition_id()).count().collect()
    ]

    assert sum(sizes) == 5000
    assert max(sizes) < 5000 / 3


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_event_including_exact_matches(
    spark, many_slices, forward
):
    rng = random.Random(2)
    rows = [
        (row_id, rng.choice(["a", "a", "b", None]), rng.randrange(40))
        for row_id in range(150)
    ]
    events = [(key, ts, ts) for key in "ab" for ts in rng.sample(range(40), 6)]

    matched = as_of_join(
        make_df(spark, rows, "id", "key", "at"),
        make_df(spark, events, "key", "at", "event"),
        keys=["key"],
        time="at",
        row_id="id",
        value="event",
        forward=forward,
    )

    def find_nearest_event(key, ts):
        times = [time for event_key, time, _ in events if event_key == key]
        if forward:
            return min((time for time in times if time >= ts), default=None)
        return max((time for time in times if time <= ts), default=None)

    assert collect_sorted_tuples(matched) == [
        (*row, find_nearest_event(*row[1:])) for row in rows
    ]


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    nodes = random.Random(3).sample(range(1000), 260)
    chain = nodes[:150]
    star = nodes[150:250]
    ring = nodes[250:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(ring, ring[1:] + ring),
        *((star[0], n) for n in star[1:]),
    ]

    result = connected_components(
        make_df(spark, [(max(e), min(e)) for e in edges], "high", "low")
    )

    expected = [
        (n, min(group))
        for group in (chain, star, ring)
        for n in group
        if n != min(group)
    ]
    assert collect_sorted_tuples(result) == sorted(expected)


def test_connected_components_does_not_inflate_plan_size_estimates(spark, capsys):
    result = connected_components(
        spark.range(30).selectExpr("id + 1 AS high", "id AS low")
    )

    result.explain("cost")

    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", capsys.readouterr().out)


def test_find_ancestors_handles_deep_hierarchies_and_cycles(spark):
    parents = [(n, n + 1) for n in range(20)] + [(50, 51), (51, 52), (52, 51)]

    rows = collect_sorted_tuples(
        find_ancestors(make_df(spark, parents, "node", "ancestor"))
    )

    ancestors = {
        node: [pair[1] for pair in pairs]
        for node, pairs in groupby(rows, lambda p: p[0])
    }
    assert ancestors == {
        **{n: list(range(n + 1, 21)) for n in range(20)},
        **dict.fromkeys([50, 51, 52], [51, 52]),
    }


@pytest.mark.parametrize("dead_ends", [[], [(0, 3, 2), (2, 4, 1), (5, 4, 1)]])
def test_page_rank_matches_power_iteration(spark, dead_ends):
    edges = [(0, 1, 3), (1, 2, 1), (2, 0, 1), (1, 0, 4), *dead_ends]
    n_nodes = 1 + max(max(edge[:2]) for edge in edges)
    weights = np.zeros((n_nodes, n_nodes))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(n_nodes, 1 / n_nodes)
    for _ in range(6):
        expected = 0.2 / n_nodes + 0.8 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    ranked = page_rank(
        make_df(spark, edges, "source", "target", "weight"), iterations=6, damping=0.8
    )

    assert [
        score for _, score in collect_sorted_tuples(ranked, "node", "score")
    ] == pytest.approx(expected)


def test_day_functions_use_given_timezone_not_session_timezone(spark):
    before_midnight_ms = lit(START_MS - 1)
    midnight_ms = lit(START_MS)

    result = spark.range(1).select(
        to_local_day(before_midnight_ms),
        to_local_day(midnight_ms),
        to_local_day(before_midnight_ms, "Asia/Shanghai"),
        to_local_day(midnight_ms, "America/Chicago"),
        to_local_day(lit(0)),
        to_local_day(lit(9_999_999_999_999)),
        days_between(lit("20240228"), lit("20240311")),
    )

    expected = (
        "20240229",
        "20240301",
        "20240301",
        "20240229",
        "19700101",
        "22861120",
        12,
    )
    assert tuple(result.first()) == expected


def test_storage_names_are_unique_and_round_trip():
    encoded = [storage_name(name) for name in EDGE_CASE_NAMES]

    assert [decode_storage_name(name) for name in encoded] == EDGE_CASE_NAMES
    assert all(
        name.isascii() and name.isidentifier() and name == name.lower()
        for name in encoded
    )
    assert storage_name("dim_user_info") == "dim_user_info"


def test_sql_string_escapes_special_characters(spark):
    assert (
        list(spark.sql(f"SELECT {', '.join(map(sql_string, EDGE_CASE_NAMES))}").first())
        == EDGE_CASE_NAMES
    )


def test_camel_case():
    assert [camel_case(name) for name in ("sink_pk", "RULE_NO", "id")] == [
        "sinkPk",
        "ruleNo",
        "id",
    ]
