"""A Parquet result table with one row per key, maintained by streaming upserts."""

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, some
from pyspark.sql.types import StructType

from streamlayers.storage import Folder

_SUCCESS_MARKER = "_SUCCESS"
_DEFINITION_FILE = "_table.json"


class _Segment(NamedTuple):
    """A folder containing the rows of micro-batches ``first`` through ``last``."""

    first: int
    last: int
    name: str


class KeyedTable:
    """A merge-on-read table that writes each micro-batch to its own segment.

    The cost of an upsert depends on the batch size, not the table size. Once there are
    ``fold_every`` segments, the newest are compacted into one. Batches that have already been
    written are skipped, so replays are idempotent.

    By default, each key takes its row from the latest batch. With ``combine``, each column is
    merged using its own SQL aggregate instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        *,
        combine: Mapping[str, str] | None = None,
        fold_every: int = 30,
    ):
        self._spark = spark
        self._columns = columns
        self._stored = StructType.fromDDL(
            f"{columns}, _retracted BOOLEAN, _batch BIGINT"
        )
        self._names = self._stored.names[:-2]
        self._keys = list(keys)
        self._combine = combine
        self._fold_every = fold_every
        self._folder = Folder(spark, path)
        self._own_parts: set[str] = set()

    def share(self) -> None:
        """Save the table definition alongside the data so ``read_result_table`` can load it."""
        definition = {
            "columns": self._columns,
            "keys": self._keys,
            "combine": self._combine,
        }
        if not self._folder.holds(_DEFINITION_FILE):
            self._folder.write_text(_DEFINITION_FILE, json.dumps(definition))

    def read(
        self, before: int | None = None, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per key.

        ``before`` selects the table state prior to that batch, which a replayed batch must see.
        ``keys_df`` contains key columns and restricts the read to matching rows before aggregation.
        Filters on the result's key columns are pushed down to the file scan.
        """
        df = self._scan(self._live_parts(before))
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi")
        return self._merge(df).filter("NOT _retracted").drop("_retracted")

    def includes(self, batch_id: int) -> bool:
        """Return whether this batch, or a later one, has been written."""
        return any(segment.last >= batch_id for segment in self._live_parts())

    def upsert(
        self, df: DataFrame, batch_id: int, retracted: DataFrame | None = None
    ) -> None:
        """Upsert a batch and permanently delete the previously written rows in ``retracted``."""
        if self.includes(batch_id):
            return
        df = df.select(*self._names, lit(False).alias("_retracted"))
        if retracted is not None:
            df = df.union(retracted.select(*self._names, lit(True)))
        segments = self._live_parts()
        if len(segments) < self._fold_every:
            self._write(df, batch_id, batch_id)
            return
        # Compact an older segment only once the newer ones cover half as many batches as it does.
        # This limits write amplification, as rows are rewritten less often as they age.
        first_batch_id, to_compact = batch_id, []
        for segment in reversed(segments):
            if segment.last - segment.first >= 2 * (batch_id - segment.last):
                break
            first_batch_id = segment.first
            to_compact.append(segment)
        merged_df = self._merge(
            self._scan(to_compact).unionByName(self._numbered(df, batch_id))
        )
        # A full compaction leaves no older segments to mask, so tombstones can be dropped.
        is_full_compaction = len(to_compact) == len(segments)
        self._write(
            merged_df.filter("NOT _retracted") if is_full_compaction else merged_df,
            first_batch_id,
            batch_id,
        )

    @cached_property
    def _parts(self) -> list[_Segment]:
        """The committed segments, listed only once because a table has a single writer."""
        names = (
            marker.split("/")[0]
            for marker in self._folder.find(f"batches_*/{_SUCCESS_MARKER}")
        )
        return [_Segment(*map(int, name.split("_")[1:3]), name) for name in names]

    def _live_parts(self, before: int | None = None) -> list[_Segment]:
        """Return the committed segments not superseded by a later compaction, oldest first."""
        live_segments = []
        for segment in sorted(self._parts, key=lambda segment: -segment.last):
            if before is None or segment.last < before:
                live_segments.append(segment)
                before = segment.first
        return live_segments[::-1]

    def _write(self, df: DataFrame, first_batch_id: int, batch_id: int) -> None:
        # Retain the segments that were live before this batch, since a replay still needs them.
        live_segments = self._live_parts()
        retained_paths = {segment.name for segment in live_segments}
        name = f"batches_{first_batch_id}_{batch_id}_{uuid.uuid4().hex}"
        writer = self._numbered(df, batch_id).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(f"{self._folder.path}/{name}")
        self._parts = [*live_segments, _Segment(first_batch_id, batch_id, name)]
        for expired_path in self._own_parts - retained_paths:
            self._folder.remove(expired_path)
        self._own_parts = (self._own_parts & retained_paths) | {name}

    def _numbered(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("_batch", lit(batch_id)).to(self._stored)

    def _scan(self, segments: list[_Segment]) -> DataFrame:
        paths = [f"{self._folder.path}/{segment.name}" for segment in segments]
        df = self._spark.read.schema(self._stored).parquet(*paths)
        # A constant false filter tells Catalyst the scan is empty, so it can prune joins on it.
        return df if segments else df.filter("false")

    def _merge(self, df: DataFrame) -> DataFrame:
        value_columns = (name for name in self._names if name not in self._keys)
        agg_exprs = self._combine or {
            name: f"max_by({name}, _batch)" for name in value_columns
        }
        aggregates = (F.expr(expr).alias(name) for name, expr in agg_exprs.items())
        merged_df = df.groupBy(*self._keys).agg(
            *aggregates, some("_retracted").alias("_retracted")
        )
        return merged_df.select(*self._names, "_retracted")


def read_result_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a result table maintained by a streaming job."""
    definition = json.loads(Folder(spark, path).read_text(_DEFINITION_FILE))
    return KeyedTable(spark, path, **definition).read()
