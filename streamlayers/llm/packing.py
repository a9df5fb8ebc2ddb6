"""Packs documents into training sequences, splitting only those that are longer than a sequence.

``tokenize_and_chunk`` produces token chunks, ``pack_chunks`` assigns each a sequence and offset,
and ``assemble_sequences`` concatenates the chunks of each sequence. Bin packing is global: it is
planned from the histogram of chunk lengths, which has at most ``capacity`` entries, and each
chunk's position follows from its rank among chunks of the same length. The number of sequences is
therefore independent of partitioning.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from streamlayers.llm.bin_plan import BinPlan
from streamlayers.llm.expressions import expand_struct, working_name
from streamlayers.llm.tables import text_or_empty
from streamlayers.llm.tasks import map_slices, prepare_tasks, struct_of
from streamlayers.llm.token_ids import ID_BYTES, TokenEncoder, pack_ids
from streamlayers.storage import materialize_as_parquet

CAPACITY = 2048
SALTS_PER_PARTITION = 4


def tokenize_and_chunk(
    docs: DataFrame, encoder: TokenEncoder, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and the packed ``ids``. A null or empty text yields one chunk containing
    only ``eos_id``. Duplicate rows and null ids are processed normally. Other columns are ignored.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    packed_eos = pack_ids([eos_id])
    chunk_bytes = capacity * ID_BYTES

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded_docs = (
            ids + packed_eos for ids in broadcast_encoder.value.encode(batch["text"])
        )
        chunks = [
            (row, start // chunk_bytes, ids[start : start + chunk_bytes])
            for row, ids in enumerate(encoded_docs)
            for start in range(0, len(ids), chunk_bytes)
        ]
        rows, chunk_indices, ids = map(list, zip(*chunks))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "piece": np.int32(chunk_indices),
                "ids": ids,
            }
        )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_slices(
        texts, chunk_batch, "doc_id BIGINT, piece INT, ids BINARY"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "ids",
    )


def _rank_within_length(chunks: DataFrame, rank_col: str) -> DataFrame:
    """Rank the chunks of each length from 0, salting to avoid skew on common lengths."""
    salted_key = working_name("share")
    offset_col = working_name("before")
    n_salts = SALTS_PER_PARTITION * int(
        chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt = pmod(xxhash64(rank_col), n_salts)
    salted = chunks.withColumn(salted_key, col("length").cast("long") * n_salts + salt)
    counts = salted.groupBy(salted_key).count()
    running_total = F.sum("count").over(
        Window.partitionBy(expr(f"{salted_key} DIV {n_salts}")).orderBy(salted_key)
    )
    offsets = counts.select(
        salted_key, (running_total - col("count")).alias(offset_col)
    )
    local_rank = row_number().over(Window.partitionBy(salted_key).orderBy(rank_col))
    ranked = salted.withColumn(rank_col, local_rank).join(offsets, salted_key)
    return ranked.withColumn(rank_col, col(offset_col) + col(rank_col) - 1).drop(
        salted_key, offset_col
    )


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0, and their chunks are contiguous from offset 0. Chunks of equal
    length, including duplicate rows, are interchangeable and each get a distinct position. Null or
    out-of-range lengths are rejected. Empty input produces empty output.
    """
    prepare_tasks(chunks.sparkSession)
    rank_col = working_name("rank")
    # Materialize the row ids so that ordering is stable across task retries.
    materialized = materialize_as_parquet(
        chunks.withColumn(rank_col, monotonically_increasing_id())
    )
    histogram = materialized.groupBy("length").count().limit(capacity + 1).collect()
    plan = BinPlan(dict(histogram), capacity)

    def assign_positions(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        sequence_ids, offsets = plan.place(lengths.to_numpy(), ranks.to_numpy())
        return struct_of(sequence_id=sequence_ids, offset=offsets)

    positions = arrow_udf(assign_positions, "sequence_id BIGINT, offset BIGINT")(
        "length", rank_col
    )
    return expand_struct(_rank_within_length(materialized, rank_col), positions).drop(
        rank_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its packed ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
