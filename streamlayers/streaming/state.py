"""Skew-resistant keyed state.

Shuffling every record to the task that owns its key's state would overload one core with a hot key,
such as a placeholder device ID or a message resent a million times. State is kept as a streaming
aggregate instead, so each task pre-aggregates its rows and only one row per key reaches the state
store. In update mode, the aggregate emits the state of every key in the micro-batch. These rows are
unioned with the records and passed to the batch function, which combines them in a skew-aware join.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, min_by, struct, xxhash64

from streamlayers.operators.visitors import filter_new_visitor_claims
from streamlayers.sinks.keyed_table import KeyedTable
from streamlayers.storage import cached
from streamlayers.streaming.handover import BatchMetadataLog
from streamlayers.streaming.runner import BatchWriter, StreamJob

KeyedWriter = Callable[[DataFrame, DataFrame, int], None]


def share_scan_via_shuffle(rows: DataFrame) -> DataFrame:
    """Add a shuffle so the record and state branches scan and parse ``rows`` only once.

    Spark reuses an exchange only if both consumers need the same rows and columns. The generator
    blocks predicate and projection pushdown into the exchange.
    """
    return rows.repartition(xxhash64("seq")).select(inline(array(struct("*"))))


def union_with_state(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Union ``rows`` with the updates of a streaming aggregate, nested in ``_state``."""
    return rows.unionByName(
        state.select(struct("*").alias("_state")), allowMissingColumns=True
    )


@contextmanager
def apart(batch: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split a ``union_with_state`` micro-batch into its rows and the state of their keys.

    The batch is fully materialized even if a replay has nothing to write, because doing so commits
    the state. Caching the state separately gives Spark its size, so small state is broadcast and
    the rows are not shuffled.
    """
    batch.persist()
    try:
        with cached(batch.filter("_state IS NOT NULL").select("_state.*")) as state:
            yield batch.filter("_state IS NULL").drop("_state"), state
    finally:
        batch.unpersist()


def _validate_batch_order(
    rows: DataFrame, batch_id: int, max_seq_log: BatchMetadataLog
) -> None:
    min_seq, max_seq = rows.agg(F.min("seq"), F.max("seq")).first()
    if min_seq is None:
        return
    previous_max_seq = max_seq_log.before(batch_id)
    if previous_max_seq is not None and min_seq <= int(previous_max_seq):
        raise ValueError(
            f"seq {min_seq} came after {previous_max_seq} had been read, so earlier results may be wrong; "
            "start a new output, or go on with check_order off"
        )
    max_seq_log.write(batch_id, str(max_seq))


def add_keyed_stage(
    job: StreamJob,
    name: str,
    rows: DataFrame,
    state: DataFrame,
    keyed_writer: KeyedWriter,
    ordered: bool = True,
) -> None:
    """Add a stage that calls ``keyed_writer`` with each micro-batch's rows, keyed state and ID.

    An ``ordered`` stage requires ``seq`` to increase across batches and fails before writing an
    out-of-order batch. Kafka sources always meet this requirement.
    """
    should_check_order = (
        ordered and job.settings.check_order and not job.settings.brokers
    )
    max_seq_log = BatchMetadataLog(job.spark, f"{job.checkpoint}/highest_seq/{name}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with apart(batch) as (batch_rows, batch_state):
            if should_check_order:
                _validate_batch_order(batch_rows, batch_id, max_seq_log)
            keyed_writer(batch_rows, batch_state, batch_id)

    job.add_stage(name, union_with_state(rows, state), write_batch)


def make_upsert_writer(table: KeyedTable) -> BatchWriter:
    """Return a batch function that upserts a streaming aggregate's updates into ``table``."""

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        if table.includes(batch_id):
            # A replayed batch has nothing to write, but must still be evaluated to commit the state.
            updates.count()
        else:
            table.upsert(updates, batch_id)

    return write_batch


def build_first_arrival_state(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Build state holding the minimum ``seq`` seen per key. Key comparison is null-safe."""
    return rows.groupBy(*keys).agg(F.min("seq").alias("seq")).select("seq")


def filter_first_arrivals(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Keep rows that are their key's first occurrence, per ``build_first_arrival_state``."""
    return rows.join(state.select("seq"), "seq", "left_semi")


def flag_first_arrivals(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Return all rows, with ``is_first`` true on those ``filter_first_arrivals`` would keep."""
    return rows.join(state.selectExpr("seq", "true AS is_first"), "seq", "left")


def build_first_visit_state(records: DataFrame) -> DataFrame:
    """Build state holding each device's first-visit day. The state never expires."""
    return (
        filter_new_visitor_claims(records)
        .groupBy("mid")
        .agg(min_by("day", "seq").alias("first_day"))
    )
