"""Enrich micro-batches with attributes from stored dimension tables."""

from contextlib import suppress
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from streamlayers.operators.skew import lookup
from streamlayers.sinks.dimension_table import compute_bucket_id
from streamlayers.sinks.tables import publish, read_published
from streamlayers.sources.tables import read_table
from streamlayers.storage import Folder
from streamlayers.streaming.runner import StreamJob

BUCKET_BYTES = 16 << 20

# Attribute name -> (join key, dimension table, dimension column).
ATTRIBUTES = {
    "gender": ("user_id", "dim_user_info", "gender"),
    "province_name": ("province_id", "dim_base_province", "name"),
    "category_id": ("sku_id", "dim_sku_info", "category_id"),
    "sku_name": ("item", "dim_sku_info", "sku_name"),
}


class _AttributeLookup:
    """Lookup for a single column of a stored dimension table.

    A dimension can be far larger than a batch. Large dimensions are bucketed by join key once, so
    each batch reads only the buckets that contain its keys.
    """

    def __init__(self, job: StreamJob, name: str):
        self._job, self._name = job, name
        self.key, self._table, self._column = ATTRIBUTES[name]
        size_bytes = Folder(job.spark, job.source).size(f"{self._table}.parquet")
        self._buckets = size_bytes // BUCKET_BYTES + 1

    def _stored(self) -> DataFrame:
        table = read_table(self._job.spark, self._job.source, self._table)
        return table.select("id", self._column).toDF(self.key, self._name)

    @cached_property
    def _divided(self) -> DataFrame:
        folder = f"{self._job.checkpoint}/attributes"
        name = f"{self._name}-{self._buckets}"
        with suppress(FileNotFoundError):
            return read_published(self._job.spark, f"{folder}/{name}")
        rows = self._stored().withColumn(
            "bucket", compute_bucket_id(self.key, self._buckets)
        )
        return publish(rows, folder, name, ["bucket"])

    def of(self, rows: DataFrame) -> DataFrame:
        keys = rows.select(self.key).distinct()
        if self._buckets == 1:
            return self._stored().join(keys, self.key, "left_semi")
        bucket_ids = keys.agg(
            collect_set(compute_bucket_id(self.key, self._buckets))
        ).first()[0]
        pruned_dimension = self._divided.filter(col("bucket").isin(bucket_ids)).drop(
            "bucket"
        )
        return pruned_dimension.join(keys, self.key, "left_semi")


class AttributeLookups:
    """Enriches a job's micro-batches with a subset of ``ATTRIBUTES``."""

    def __init__(self, job: StreamJob, *names: str):
        self._attributes = [_AttributeLookup(job, name) for name in names]

    def add_to(self, rows: DataFrame) -> DataFrame:
        """Join the attributes onto ``rows``, with nulls for unmatched keys."""
        enriched = rows
        for attribute in self._attributes:
            enriched = lookup(enriched, attribute.of(rows), attribute.key)
        return enriched
