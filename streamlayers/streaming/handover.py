"""Metadata and rows passed between micro-batches, stored with the job's checkpoint."""

import uuid
from collections.abc import Callable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from streamlayers.sinks.append_log import BATCHES_PER_GROUP
from streamlayers.storage import Folder


class BatchMetadataLog:
    """A log with one short text entry per micro-batch.

    A replayed batch needs the previous entry, so each run retains its last two.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        latest_ids = sorted(map(int, self._folder.find("[0-9]*")))[-2:]
        self._notes = {
            batch_id: self._folder.read_text(str(batch_id)) for batch_id in latest_ids
        }
        self._own: set[int] = set()

    def includes(self, batch_id: int) -> bool:
        """Return whether the log has an entry for this batch or a later one."""
        return any(logged_id >= batch_id for logged_id in self._notes)

    def before(self, batch_id: int) -> str | None:
        """Return the latest entry before ``batch_id``, if any."""
        earlier_entries = [
            text for logged_id, text in self._notes.items() if logged_id < batch_id
        ]
        return earlier_entries[-1] if earlier_entries else None

    def write(self, batch_id: int, text: str = "") -> None:
        if self.includes(batch_id):
            return
        self._folder.write_text(str(batch_id), text)
        self._notes = dict([*self._notes.items()][-1:]) | {batch_id: text}
        for expired_id in self._own - set(self._notes):
            self._folder.remove(str(expired_id))
        self._own = self._own & set(self._notes) | {batch_id}


def parse_batch_id(batch_dir: str) -> int:
    """Parse the micro-batch ID from the prefix of a batch directory's name."""
    return int(batch_dir.rpartition("/")[2].partition("_")[0])


class Relay:
    """A file-based queue that passes rows from a batch function to a streaming query.

    Each micro-batch writes one batch directory (``parcel``). Spark lists a stream's entire source
    directory on every trigger, so batch directories stay in ``inbox`` only until the consumer has
    committed them. They then move to a partition (``shelf``) of ``archive``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        partitioner: Callable[[str], int] = lambda batch_dir: parse_batch_id(batch_dir)
        // BATCHES_PER_GROUP,
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(f"{columns}, sent_in BIGINT")
        self._shelf_of = partitioner
        self._shelves: dict[int, list[str]] = {}
        self._taken = BatchMetadataLog(spark, f"{path}/taken")
        self._folder = Folder(spark, path)
        self._folder.create("inbox")

    def send(self, rows: DataFrame, batch_id: int, label: str = "") -> None:
        """Write a batch's rows to the inbox, skipping batches that were already enqueued."""
        batch_dir = f"{batch_id}_{label}"
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        if self._folder.find(f"inbox/{batch_id}_*") or self._folder.holds(
            self._place(batch_dir)
        ):
            return
        tagged_rows = rows.withColumn("sent_in", lit(batch_id)).select(
            *self._schema.names
        )
        tagged_rows.to(self._schema).write.parquet(f"{self._folder.path}/{staging_dir}")
        self._folder.rename(staging_dir, f"inbox/{batch_dir}")

    def stream(self) -> DataFrame:
        """Stream all enqueued rows, with the producer's batch ID in ``sent_in``."""
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(f"{self._folder.path}/inbox")

    def read(self, batch_dirs: list[str]) -> DataFrame:
        paths = (f"{self._folder.path}/{batch_dir}" for batch_dir in batch_dirs)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def acknowledge(self, last_consumed_id: int | None, batch_id: int) -> int:
        """Record the latest producer batch ID, if any, read by consumer batch ``batch_id``.

        The consumer batch may still be replayed, so only data consumed by earlier batches is
        archived. Returns the latest producer batch ID consumed so far, or -1.
        """
        committed_id = int(self._taken.before(batch_id) or -1)
        for batch_dir in self._folder.find("inbox/*"):
            if parse_batch_id(batch_dir) <= committed_id:
                archive_path = self._place(batch_dir.removeprefix("inbox/"))
                self._folder.rename(batch_dir, archive_path)
                self._shelves.get(self._shelf_of(batch_dir), []).append(archive_path)
        if last_consumed_id is None or last_consumed_id <= committed_id:
            return committed_id
        self._taken.write(batch_id, str(last_consumed_id))
        return last_consumed_id

    def parcels(self, from_shelf: int) -> list[str]:
        """List batch directories in the inbox and in archive partitions from ``from_shelf`` onward.

        Each partition's listing is cached while the partition is in use.
        """
        partitions = (
            int(name.removeprefix("archive/"))
            for name in self._folder.find("archive/*")
        )
        self._shelves = {
            partition: self._shelves.get(partition)
            or self._folder.find(f"archive/{partition}/*")
            for partition in partitions
            if partition >= from_shelf
        }
        return [
            *self._folder.find("inbox/*"),
            *chain.from_iterable(self._shelves.values()),
        ]

    def _place(self, batch_dir: str) -> str:
        return f"archive/{self._shelf_of(batch_dir)}/{batch_dir}"
