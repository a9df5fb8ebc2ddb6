"""Sort the shingles of each distinct set by global frequency, rarest first.

Sets are partitioned into *blocks* by digest, and shingles into *shards* by hash. Each block sends
each shard one packed row of local counts and receives the global frequency levels of those
shingles in the same order. A shingle is therefore shuffled once per block, regardless of how many
documents contain it, at a cost of about five bytes.

Within a shard, shingles are keyed by 32 bits. A collision inflates the frequency of both shingles,
which moves them later in the order consistently for all sets and cannot change the join result.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from streamlayers.llm.set_matching import Threshold
from streamlayers.llm.tables import text_or_empty
from streamlayers.llm.tasks import text_udf_column, struct_of, text_slices
from streamlayers.llm.words import SHINGLE_BITS, offsets_of, shingle_sets

SHINGLES_PER_BLOCK = 500_000
SHINGLES_PER_SHARD = 1_500_000
MAX_CACHED_SETS = 200_000

_ORDERED_SET = pa.schema(
    {
        "set_id": pa.binary(),
        "shared": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "anchor": pa.int64(),
        "twin_id": pa.binary(),
        "twins_link": pa.bool_(),
    }
)


def _set_id(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def set_summary(docs: DataFrame, width: int) -> Column:
    """Return a struct with the digest (``set_id``) and ``size`` of each text's shingle set."""

    def summarize(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        return struct_of(set_id=list(map(_set_id, sets)), size=list(map(len, sets)))

    return text_udf_column(docs, summarize, "set_id BINARY, size BIGINT")


def _deduplicate_by_shingle_set(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield one text per non-empty shingle set, deduplicating within a task before the shuffle."""
    seen: set[bytes] = set()
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            texts = batch["text"][chunk]
            sets = enumerate(shingle_sets(texts, width))
            row_by_set_id = {
                _set_id(shingles): row for row, shingles in sets if len(shingles)
            }
            unseen = {
                set_id: row
                for set_id, row in row_by_set_id.items()
                if set_id not in seen
            }
            if len(seen) > MAX_CACHED_SETS:
                seen.clear()
            seen.update(row_by_set_id)
            if unseen:
                yield pa.record_batch(
                    {"set_id": list(unseen), "text": texts.take(list(unseen.values()))}
                )


def _block_sets(block: pa.Table, width: int) -> dict[bytes, np.ndarray]:
    row_by_set_id = {
        set_id: row for row, set_id in enumerate(block["set_id"].to_pylist())
    }
    texts = block["text"].take(list(row_by_set_id.values())).combine_chunks()
    sets = (
        shingles
        for chunk in text_slices(texts)
        for shingles in shingle_sets(texts[chunk], width)
    )
    return dict(zip(row_by_set_id, sets))


def _count_block(block: pa.Table, width: int, num_shards: int) -> pa.Table:
    all_shingles = np.concatenate(list(_block_sets(block, width).values()))
    hashes, counts = np.unique(all_shingles, return_counts=True)
    shard_ids = (hashes >> np.uint64(32)).astype(np.int64) * num_shards >> (
        SHINGLE_BITS - 32
    )
    target_shards, starts = np.unique(shard_ids, return_index=True)
    keys, counts = np.split(hashes.astype("<u4"), starts[1:]), np.split(
        counts, starts[1:]
    )
    return pa.table(
        {
            "shard": target_shards,
            "block": np.full(len(target_shards), block["block"][0].as_py()),
            "keys": [part.tobytes() for part in keys],
            "counts": [
                part.astype(np.min_scalar_type(part.max())).tobytes() for part in counts
            ],
        }
    )


def _compute_frequency_levels(questions: pa.Table) -> pa.Table:
    """Return each shingle's frequency *level*: floor(log2(number of sets containing it))."""
    keys = [np.frombuffer(packed, "<u4") for packed in questions["keys"].to_pylist()]
    counts = [
        np.frombuffer(packed, f"u{len(packed) // len(block_keys)}")
        for packed, block_keys in zip(questions["counts"].to_pylist(), keys)
    ]
    _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    levels = np.log2(np.bincount(inverse, np.concatenate(counts))).astype(np.uint8)[
        inverse
    ]
    packed_levels = [
        part.tobytes() for part in np.split(levels, offsets_of([*map(len, keys)])[1:-1])
    ]
    return pa.table(
        {
            "asker": questions["block"],
            "shard": questions["shard"],
            "levels": packed_levels,
        }
    )


def _order_block(
    block: pa.Table, shard_levels: pa.Table, width: int, threshold: Threshold
) -> pa.Table:
    sets = _block_sets(block, width)
    hashes, inverse = np.unique(
        np.concatenate(list(sets.values())), return_inverse=True
    )
    levels = np.frombuffer(
        b"".join(shard_levels.sort_by("shard")["levels"].to_pylist()), np.uint8
    )
    if len(levels) != len(hashes):
        raise RuntimeError(
            "The documents changed while their shingles were being counted"
        )
    shift = np.uint64(SHINGLE_BITS)
    sort_keys = (levels.astype(np.uint64) << shift | hashes)[inverse]

    rows = []
    for set_id, (start, end) in zip(
        sets, pairwise(offsets_of([*map(len, sets.values())]))
    ):
        elements = sort_keys[start:end]
        shared = elements[elements >> shift > 0]
        prefix_size = threshold.probing_prefix(len(elements)) - (
            len(elements) - len(shared)
        )
        if prefix_size > 0:
            shared.sort()
            level_start = np.searchsorted(
                shared, shared[prefix_size - 1] >> shift << shift
            )
            prefix = shared[:prefix_size].view(np.int64)
            group_id = _set_id(np.append(shared, np.uint64(len(elements))))
            group_is_similar = len(shared) >= threshold.least_overlap(
                len(elements), len(elements)
            )
            values = (
                set_id,
                shared.tobytes(),
                prefix,
                prefix[level_start],
                group_id,
                group_is_similar,
            )
            rows.append(dict(zip(_ORDERED_SET.names, values)))
    return pa.Table.from_pylist(rows, _ORDERED_SET)


def ordered_sets(
    docs: DataFrame, width: int, threshold: Threshold, num_words: int
) -> DataFrame:
    """Return the distinct sets whose prefix shares a shingle with another set.

    Only these sets can have a match. ``num_words`` estimates the total word count of all distinct
    sets and only affects partitioning. The output columns are:

    * ``set_id``: the digest of the set.
    * ``shared``: the shingles that also occur in other sets, sorted and packed.
    * ``prefix``: the shared shingles in the probing prefix.
    * ``anchor``: the smallest hash in the frequency level where the prefix ends, which is usually
      the same for near duplicates.
    * ``twin_id``: a group key for sets with the same size and ``shared`` shingles.
    * ``twins_link``: whether two sets in that group meet the similarity threshold.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks, num_shards = (
        max(parallelism, num_words // size)
        for size in (SHINGLES_PER_BLOCK, SHINGLES_PER_SHARD)
    )
    # Both passes reuse the output of this shuffle.
    by_block = (
        docs.select(text_or_empty().alias("text"))
        .mapInArrow(
            partial(_deduplicate_by_shingle_set, width=width),
            "set_id BINARY, text STRING",
        )
        .withColumn("block", pmod(xxhash64("set_id"), num_blocks))
        .repartition("block")
        .groupBy("block")
    )
    partial_counts = by_block.applyInArrow(
        lambda block: _count_block(block, width, num_shards),
        "shard BIGINT, block BIGINT, keys BINARY, counts BINARY",
    )
    frequency_levels = partial_counts.groupBy("shard").applyInArrow(
        _compute_frequency_levels, "asker BIGINT, shard BIGINT, levels BINARY"
    )
    return by_block.cogroup(frequency_levels.groupBy("asker")).applyInArrow(
        lambda block, levels: _order_block(block, levels, width, threshold),
        from_arrow_schema(_ORDERED_SET),
    )
