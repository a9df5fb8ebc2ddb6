"""Exact deduplication that avoids skew by keeping heavy hitters out of the shuffle.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
empty. Each group keeps the row with the most code points, breaking ties by smallest ``doc_id``
(nulls last). If rows tie on both, as fully identical rows do, exactly one is kept.

Each task reduces its digests to a Misra-Gries summary. The summaries are merged into at most
``counters`` candidates (Agarwal et al., "Mergeable Summaries", 2012), which include every digest
found in more than ``1 / (counters + 1)`` of the rows. A second pass computes each candidate's exact
count and surviving row, and the result is broadcast. Only the remaining digests are shuffled, so
no task receives a group larger than that fraction of the rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    sha2,
    struct,
    unhex,
)

from streamlayers.llm.expressions import ASCII_WHITESPACE, working_name
from streamlayers.llm.tables import text_or_empty
from streamlayers.llm.tasks import prepare_tasks
from streamlayers.storage import materialize_as_parquet

MAX_HEAVY_HITTERS = 10_000


def _text_digest() -> Column:
    text = text_or_empty()
    for character in ASCII_WHITESPACE:
        text = replace(text, lit(character))
    return unhex(sha2(text, 256))


def _dedup_sort_key() -> Column:
    """Return a sort key that orders the row to keep before its duplicates."""
    return struct(
        (-length(text_or_empty())).alias("shortness"),
        isnull("doc_id").alias("unnamed"),
        col("doc_id").alias("doc_id"),
    )


def misra_gries(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Reduce a stream of ``digest`` values to at most ``counters`` lower bounds on their counts."""
    state = []
    for batch in batches:
        incoming = pa.table(
            {"digest": batch["digest"], "rows": np.ones(len(batch), np.int64)}
        )
        groups = pa.concat_tables([*state, incoming]).group_by(
            "digest", use_threads=False
        )
        merged = groups.aggregate([("rows", "sum")])
        counts = merged["rows_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        state = [
            pa.table({"digest": merged["digest"], "rows": counts}).filter(counts > 0)
        ]
    for summary in state:
        yield from summary.to_batches()


def _materialize_keys(docs: DataFrame) -> DataFrame:
    """Materialize each document's keys, making ``row`` a stable id even for identical rows."""
    entry = struct(
        _dedup_sort_key().alias("claim"), monotonically_increasing_id().alias("row")
    )
    return materialize_as_parquet(
        docs.select(_text_digest().alias("digest"), entry.alias("entry"))
    )


def _heavy_hitter_groups(keys: DataFrame, counters: int) -> DataFrame:
    """Return the exact ``winner`` and ``group_size`` of at most ``counters`` frequent digests."""
    if counters < 1:
        raise ValueError("counters must be at least 1")
    prepare_tasks(keys.sparkSession)
    summaries = keys.select("digest").mapInArrow(
        partial(misra_gries, counters=counters), "digest BINARY, rows BIGINT"
    )
    merged = summaries.groupBy("digest").agg(F.sum("rows").alias("rows"))
    candidates = merged.orderBy(desc("rows"), "digest").limit(counters)
    verified = (
        keys.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("entry").alias("winner"), count("*").alias("group_size"))
    )
    return materialize_as_parquet(
        verified.filter(col("group_size") > max(keys.count() // (counters + 1), 1))
    )


def exact_duplicate_groups(
    docs: DataFrame, counters: int = MAX_HEAVY_HITTERS
) -> DataFrame:
    """Return the duplicate group of every row.

    The columns are ``doc_id``, ``keep_id`` (the surviving row's id), ``group_size``, ``kept`` and
    ``digest`` (SHA-256 of the text without whitespace). Texts are read once and never shuffled.
    Other input columns are ignored, and empty input produces empty output.
    """
    keys = _materialize_keys(docs)
    heavy_hitters = broadcast(_heavy_hitter_groups(keys, counters))
    window = Window.partitionBy("digest")
    infrequent = keys.join(heavy_hitters, "digest", "left_anti").withColumns(
        {"winner": F.min("entry").over(window), "group_size": count("*").over(window)}
    )
    grouped = keys.join(heavy_hitters, "digest").unionByName(infrequent)
    return grouped.selectExpr(
        "entry.claim.doc_id",
        "winner.claim.doc_id AS keep_id",
        "group_size",
        "entry.row = winner.row AS kept",
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = MAX_HEAVY_HITTERS
) -> DataFrame:
    """Keep one row per duplicate group, preserving all columns.

    Lower-ranked rows in heavy-hitter groups are filtered out map-side, before the shuffle.
    """
    digest_col, best_key_col, rank_col = map(working_name, ("digest", "claim", "place"))
    heavy_hitters = _heavy_hitter_groups(_materialize_keys(docs), counters).select(
        col("digest").alias(digest_col), col("winner.claim").alias(best_key_col)
    )
    candidates = (
        docs.withColumn(digest_col, _text_digest())
        .join(broadcast(heavy_hitters), digest_col, "left")
        .filter(isnull(best_key_col) | (col(best_key_col) == _dedup_sort_key()))
    )
    window = Window.partitionBy(digest_col).orderBy(_dedup_sort_key(), "text")
    ranked = candidates.withColumn(rank_col, row_number().over(window))
    return ranked.filter(col(rank_col) == 1).drop(digest_col, best_key_col, rank_col)
