"""Keyed state with time-based eviction that stays exact even when arrival times jump.

Some jobs need each key's latest row from earlier micro-batches, but only if it arrived within a
lookback *horizon* of the key's next row. Each batch writes one entry per key to a ``Relay``.
The next batch loads those entries into Spark's state store and looks them up by key.

Eviction uses processing time, so message timestamps cannot affect it. State is grouped into
*generations*: an entry is stored in its batch's generation and the next one, and each batch queries
its own generation. Processing time only determines where an entry is read from. Queued batches
that the current generation does not cover are read from the queue's archive if they contain
arrivals within the horizon. A feed that runs on time never needs this fallback.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from streamlayers.functions.days import DAY_US, MINUTE_US
from streamlayers.storage import Folder
from streamlayers.streaming.handover import Relay
from streamlayers.streaming.runner import StreamJob
from streamlayers.streaming.state import add_keyed_stage

_GENERATION_US = "generation_us"


def batch_time() -> Column:
    """Return the micro-batch's processing time. Spark checkpoints it, so it is stable on replay."""
    return current_timestamp()


class BatchWithState(NamedTuple):
    """A micro-batch together with the stored state for its keys.

    ``sightings`` is the union of ``rows`` and their keys' state entries, which have a null ``seq``.
    It must be passed to ``remember``, which saves the latest row per key. ``is_brief`` is true if
    the batch's own arrival times span no more than the horizon, as is typical for a live feed.
    """

    id: int
    rows: DataFrame
    sightings: DataFrame
    is_brief: bool
    remember: Callable[[DataFrame], None]


def gap_since_last_arrival() -> Column:
    """Aggregate a key's ``sightings`` to the time between its state entry and its first new row."""
    return min_by("arrival_us", "seq") - F.max(when(isnull("seq"), col("arrival_us")))


class _Label(NamedTuple):
    """Metadata encoded in the name of a queued batch directory."""

    batch_id: int
    generation: int
    reach_us: int

    @classmethod
    def of(cls, parcel: str) -> "_Label":
        return cls(*map(int, parcel.rpartition("/")[2].split("_")))


def _shelf_of(parcel: str) -> int:
    return _Label.of(parcel).reach_us // DAY_US


class KeyedStateStore:
    """Stores ``arrival_us`` and additional columns from the latest row of each key.

    The first of ``columns`` is the key, which is never null. Each entry also has ``reach_us``, the
    maximum arrival time seen for its key. It never decreases, so if an entry falls outside the
    horizon, so do all earlier entries for that key.
    """

    def __init__(self, job: StreamJob, name: str, columns: str, horizon_us: int):
        self._job = job
        self._name = name
        self._horizon_us = horizon_us
        self._key, *self._values = StructType.fromDDL(
            f"{columns}, arrival_us BIGINT"
        ).names
        folder = Folder(job.spark, f"{job.checkpoint}/memory/{name}")
        entry_schema = (
            f"{columns}, arrival_us BIGINT, reach_us BIGINT, generation BIGINT"
        )
        self._relay = Relay(job.spark, folder.path, entry_schema, _shelf_of)
        # Persist the generation length on the first run; changing it would break generation ordering.
        if not folder.holds(_GENERATION_US):
            length_us = horizon_us + job.settings.state_margin_minutes * MINUTE_US
            folder.write_text(_GENERATION_US, str(max(length_us, MINUTE_US)))
        self._generation_us = int(folder.read_text(_GENERATION_US))

    def add_stage(
        self, records: DataFrame, process_batch: Callable[[BatchWithState], None]
    ) -> None:
        """Add a stage that calls ``process_batch`` for each non-empty micro-batch of ``records``."""
        current_generation = floor(unix_micros(batch_time()) / self._generation_us)
        records = records.withColumn("generation", current_generation)

        def write_batch(rows: DataFrame, state: DataFrame, batch_id: int) -> None:
            progress = state.filter(isnull(self._key)).first()
            last_consumed_id = self._relay.acknowledge(
                progress and progress.sent_in, batch_id
            )
            bounds = rows.agg(
                F.max("generation"), F.min("arrival_us"), F.max("arrival_us")
            )
            generation, earliest_us, latest_us = bounds.first()
            if generation is None:
                return

            def is_in_state(label: _Label) -> bool:
                # An expired generation stays closed if the clock moves back, so the state returns nothing.
                is_current = progress is not None and generation - label.generation in (
                    0,
                    1,
                )
                return is_current and label.batch_id <= last_consumed_id

            def save_state(rows_with_state: DataFrame) -> None:
                self._remember(rows_with_state, batch_id, generation)

            since_us = earliest_us - self._horizon_us
            fallback_dirs = [
                batch_dir
                for batch_dir in self._relay.parcels(from_shelf=since_us // DAY_US)
                if (label := _Label.of(batch_dir)).reach_us >= since_us
                if label.batch_id < batch_id and not is_in_state(label)
            ]
            entries = self._recall(rows, state, fallback_dirs, since_us)
            rows_with_state = rows.unionByName(entries, allowMissingColumns=True)
            is_within_horizon = latest_us - earliest_us <= self._horizon_us
            process_batch(
                BatchWithState(
                    batch_id, rows, rows_with_state, is_within_horizon, save_state
                )
            )

        add_keyed_stage(
            self._job,
            self._name,
            records,
            self._state(records, current_generation),
            write_batch,
        )

    def _latest(self) -> list[Column]:
        names = [*self._values, "reach_us", "sent_in"]
        return [max_by(name, "sent_in").alias(name) for name in names]

    def _state(self, records: DataFrame, current_generation: Column) -> DataFrame:
        """Return the latest entry per generation and key. The null key tracks the last consumed batch."""

        def explode_state_keys(*generations: Column) -> Column:
            entry_keys = (
                struct(generation.alias("generation"), self._key)
                for generation in generations
            )
            progress_key = struct(
                current_generation.alias("generation"), lit(None).alias(self._key)
            )
            return inline(array(*entry_keys, progress_key))

        entry_generation = col("generation")
        entries = self._relay.stream().select(
            explode_state_keys(entry_generation, entry_generation + 1),
            *self._values,
            "reach_us",
            "sent_in",
        )
        combined = entries.unionByName(
            records.select(explode_state_keys(current_generation)),
            allowMissingColumns=True,
        )
        # Encode each generation as one second, so the latest two stay above the watermark.
        timestamped = combined.withColumn("generation", timestamp_seconds("generation"))
        watermarked = timestamped.withWatermark("generation", "1500 milliseconds")
        return (
            watermarked.groupBy("generation", self._key)
            .agg(*self._latest())
            .drop("generation")
        )

    def _recall(
        self, rows: DataFrame, state: DataFrame, fallback_dirs: list[str], since_us: int
    ) -> DataFrame:
        if fallback_dirs:
            state = state.unionByName(
                self._relay.read(fallback_dirs).drop("generation")
            )
        entries = state.filter(col("reach_us") >= since_us)
        matched_entries = entries.join(
            rows.select(self._key).distinct(), self._key, "left_semi"
        )
        return matched_entries.groupBy(self._key).agg(*self._latest()).drop("sent_in")

    def _remember(
        self, rows_with_state: DataFrame, batch_id: int, generation: int
    ) -> None:
        max_arrival = F.max(greatest("arrival_us", "reach_us")).alias("reach_us")
        latest_values = (max_by(name, "seq").alias(name) for name in self._values)
        label = f"{generation}_{rows_with_state.agg(max_arrival).first().reach_us}"
        entries = rows_with_state.groupBy(self._key).agg(*latest_values, max_arrival)
        self._relay.send(
            entries.withColumn("generation", lit(generation)), batch_id, label
        )
