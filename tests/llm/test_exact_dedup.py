import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from streamlayers.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    misra_gries,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text


def make_rows_with_duplicates() -> list[tuple]:
    rng = random.Random(1)
    texts = [generate_text(rng, 4) for _ in range(60)]
    texts += [
        rng.choice(["hot text", "hot  text", "ho t\ttext", "hottext"])
        for _ in range(90)
    ]
    texts += (
        [f" {text}" for text in texts[:20]]
        + EDGE_CASE_TEXTS * 2
        + ["Hot text", "hot\u00a0text"]
    )
    rows = list(enumerate(texts, start=-5))
    return (
        rows
        + rows[55:75]
        + [(None, "ho t\ttext"), (None, "nameless"), (None, "nameless")]
    )


def brute_force_groups(rows) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        groups[re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")].append(row)
    return groups


@pytest.mark.parametrize("counters", [1, 6, 10_000])
def test_groups_are_independent_of_heavy_hitter_count(spark, counters):
    rows = make_rows_with_duplicates()
    expected = Counter(
        (
            doc_id,
            group[0][0],
            len(group),
            rank == 0,
            hashlib.sha256(text.encode()).digest(),
        )
        for text, group in brute_force_groups(rows).items()
        for rank, (doc_id, _) in enumerate(group)
    )
    actual = exact_duplicate_groups(make_df(spark, rows), counters)
    assert Counter(map(tuple, actual.collect())) == expected


@pytest.mark.parametrize("counters", [3, 10_000])
def test_keeps_only_top_ranked_row_per_group(spark, counters):
    rows = make_rows_with_duplicates()
    deduplicated = drop_exact_duplicates(make_df(spark, rows), counters).collect()
    assert Counter(map(tuple, deduplicated)) == Counter(
        g[0] for g in brute_force_groups(rows).values()
    )


def test_misra_gries_size_and_undercount_are_bounded():
    rng = random.Random(2)
    stream = [b"%d" % int(rng.paretovariate(0.5)) for _ in range(5000)]
    batches = pa.table({"digest": stream}).to_batches(max_chunksize=170)
    summary = pa.Table.from_batches(misra_gries(iter(batches), counters=9)).to_pydict()
    counts = dict(zip(summary["digest"], summary["rows"]))
    assert len(counts) <= 9
    for digest, true_count in Counter(stream).items():
        assert true_count - len(stream) / 10 <= counts.get(digest, 0) <= true_count
