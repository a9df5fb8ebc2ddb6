"""A persistent dimension table stored as Parquet, with one row per key, bucketed by key hash.

A merge rewrites only the affected *buckets*, into a new folder. A small *snapshot* file then
records the current folder of every bucket. The snapshot is committed atomically, so a reader in any
process sees the table either before or after a merge, and needs only the table's location.
"""

import json
import uuid
from collections import deque
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, pmod, struct, xxhash64

from streamlayers.sinks.sink_tables import SinkTable
from streamlayers.storage import Folder

# Always a power of two, so a key's bucket ID determines its ID at any smaller bucket count.
INITIAL_BUCKET_COUNT = 8
MAX_BUCKET_BYTES = 32 << 20
# Number of recent snapshots whose files a run retains for in-flight readers.
KEPT_SNAPSHOTS = 60

METADATA_COLUMNS = {"_key": "STRING", "_version": "STRING", "_deleted": "BOOLEAN"}


def compute_bucket_id(key: Column | str, buckets: int) -> Column:
    return pmod(xxhash64(key), buckets)


@dataclass(frozen=True)
class Snapshot:
    definition: SinkTable
    number: int = 0
    batch_id: int | None = None
    buckets: int = INITIAL_BUCKET_COUNT
    folders: dict[int, str] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "Snapshot":
        data = json.loads(text)
        definition = SinkTable(**data["definition"]).with_columns(())
        folders = {int(bucket): folder for bucket, folder in data["folders"].items()}
        return cls(**data | {"definition": definition, "folders": folders})

    @property
    def file(self) -> str:
        return f"snapshots/{self.number:012}.json"


class DimensionTable:
    """The dimension table at ``path``, created from ``definition`` if it does not exist.

    Each row stores the ``_version`` of the change that wrote it, and deleted rows are retained as
    tombstones, so a late-arriving change never overwrites a newer one.
    """

    def __init__(
        self, spark: SparkSession, path: str, definition: SinkTable | None = None
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._recent: deque[Snapshot] = deque(maxlen=KEPT_SNAPSHOTS)
        self._own: set[str] = set()
        if snapshot_files := self._folder.find("snapshots/*.json"):
            self._recent.append(
                Snapshot.from_json(self._folder.read_text(snapshot_files[-1]))
            )
        elif definition:
            self._commit(Snapshot(definition))
        else:
            raise FileNotFoundError(f"No dimension table in {path}")

    @property
    def snapshot(self) -> Snapshot:
        return self._recent[-1]

    @property
    def definition(self) -> SinkTable:
        return self.snapshot.definition

    def pattern(self) -> str | None:
        """Return a glob pattern for the current data files, or None if there are none."""
        folders = ",".join(self.snapshot.folders.values())
        return f"{self._folder.path}/{{{folders}}}" if folders else None

    def read(self) -> DataFrame:
        """Return the current rows, including the ``_key`` column."""
        return self._live(self.snapshot.folders)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys`` on ``_key``, scanning only their buckets."""
        buckets = (
            keys.select(compute_bucket_id("_key", self.snapshot.buckets))
            .distinct()
            .collect()
        )
        return self._live([bucket for (bucket,) in buckets]).join(
            keys, "_key", "left_semi"
        )

    def includes(self, batch_id: int) -> bool:
        return self.snapshot.batch_id is not None and self.snapshot.batch_id >= batch_id

    def merge(
        self, rows: DataFrame, batch_id: int, bucket_ids: Collection[int] | None = None
    ) -> None:
        """Upsert ``rows``, keeping the highest version of each key.

        ``bucket_ids`` must include the bucket of every input row. By default, all buckets are
        rewritten.
        """
        if self.includes(batch_id):
            return
        existing_df = self._scan(
            self.snapshot.folders if bucket_ids is None else bucket_ids
        )
        combined_df = rows.unionByName(existing_df, allowMissingColumns=True)
        new_folders = self._write(combined_df, self.snapshot.buckets)
        self._advance(batch_id=batch_id, folders=self.snapshot.folders | new_folders)

        bucket_bytes = (
            self._folder.size(min(new_folders.values())) if new_folders else 0
        )
        if bucket_bytes > MAX_BUCKET_BYTES:
            self._grow()

    def widen(self, columns: Iterable[str]) -> None:
        """Add any missing columns to the schema, rewriting all data files if it changes."""
        new_definition = self.definition.with_columns(columns)
        if new_definition != self.definition:
            df = self._scan(self.snapshot.folders, new_definition)
            self._advance(
                definition=new_definition,
                folders=self._write(df, self.snapshot.buckets),
            )

    def _grow(self) -> None:
        """Double the bucket count until the average bucket size is below ``MAX_BUCKET_BYTES``."""
        total_bytes = sum(map(self._folder.size, self.snapshot.folders.values()))
        num_buckets = 1 << (total_bytes // MAX_BUCKET_BYTES).bit_length()
        if num_buckets > self.snapshot.buckets:
            df = self._scan(self.snapshot.folders)
            self._advance(buckets=num_buckets, folders=self._write(df, num_buckets))

    def _scan(
        self, buckets: Iterable[int], definition: SinkTable | None = None
    ) -> DataFrame:
        folders = filter(None, map(self.snapshot.folders.get, buckets))
        paths = [f"{self._folder.path}/{folder}" for folder in folders]
        columns = (definition or self.definition).column_definitions()
        schema = ", ".join([*columns, *map(" ".join, METADATA_COLUMNS.items())])
        return self._spark.read.schema(schema).parquet(*paths).filter(lit(bool(paths)))

    def _live(self, buckets: Iterable[int]) -> DataFrame:
        return self._scan(buckets).filter("NOT _deleted").drop("_version", "_deleted")

    def _write(self, rows: DataFrame, buckets: int) -> dict[int, str]:
        """Write the highest version of each key, with one file per bucket, sorted by key."""
        name = f"rows-{uuid.uuid4().hex}"
        bucketed_df = rows.withColumn(
            "_bucket", compute_bucket_id("_key", buckets)
        ).repartition("_bucket")
        values = struct(*(column for column in rows.columns if column != "_key"))
        latest_df = bucketed_df.groupBy("_bucket", "_key").agg(
            max_by(values, "_version").alias("_row")
        )
        sorted_df = latest_df.select("_bucket", "_key", "_row.*").sortWithinPartitions(
            "_bucket", "_key"
        )
        sorted_df.write.partitionBy("_bucket").parquet(f"{self._folder.path}/{name}")
        folders = self._folder.find(f"{name}/_bucket=*")
        self._own |= {name, *folders}
        return {int(folder.rpartition("=")[2]): folder for folder in folders}

    def _advance(self, **changes) -> None:
        self._commit(replace(self.snapshot, number=self.snapshot.number + 1, **changes))

    def _commit(self, snapshot: Snapshot) -> None:
        self._folder.write_text(snapshot.file, json.dumps(asdict(snapshot)))
        self._recent.append(snapshot)
        retained_paths = {
            name
            for snap in self._recent
            for name in (snap.file, *snap.folders.values())
        }
        retained_paths |= {name.partition("/")[0] for name in retained_paths}
        for expired_path in self._own - retained_paths:
            self._folder.remove(expired_path)
        self._own = self._own & retained_paths | {snapshot.file}


def open_dimension(spark: SparkSession, store: str, name: str) -> DimensionTable:
    """Open a table in the dimension store at ``store`` for reading, without using a catalog."""
    return DimensionTable(spark, f"{store}/{SinkTable(name, (), '').folder}")
