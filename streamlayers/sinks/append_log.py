"""An append-only Parquet sink that writes each micro-batch exactly once."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from streamlayers.storage import Folder

# About one day of micro-batches at the default trigger interval.
BATCHES_PER_GROUP = 10_000


class AppendLog:
    """An append-only Parquet table partitioned as ``<path>/batch_group=<n>/micro_batch=<id>``.

    Spark's built-in file sink supports one output per query. This sink lets a single query, with a
    single checkpoint, write to several. Each batch is written to a hidden staging folder and then
    renamed, so the commit is atomic and a replayed batch is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(columns)
        self._partition_by = partition_by
        self._folder = Folder(spark, path)
        self._folder.create()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df``, projected to the log's columns, unless the batch is already committed."""
        staging_path = f"_draft-{uuid.uuid4().hex}"
        batch_path = _get_partition_path(batch_id)
        if not self._folder.holds(batch_path):
            writer = df.select(*self._schema.names).write.partitionBy(
                *self._partition_by
            )
            writer.parquet(f"{self._folder.path}/{staging_path}")
            self._folder.rename(staging_path, batch_path)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read all rows, or a single batch without listing the other partitions."""
        path = self._folder.path + (
            "" if batch_id is None else f"/{_get_partition_path(batch_id)}"
        )
        return (
            self._spark.read.schema(self._schema)
            .parquet(path)
            .select(*self._schema.names)
        )


def _get_partition_path(batch_id: int) -> str:
    return f"batch_group={batch_id // BATCHES_PER_GROUP}/micro_batch={batch_id}"
