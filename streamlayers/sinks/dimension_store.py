"""The dimension store: tables of string columns with one current row per primary key."""

from collections.abc import Iterable
from functools import partial, reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, lit, max_by, struct

from streamlayers.functions.names import sql_string, storage_name
from streamlayers.sinks.dimension_table import (
    METADATA_COLUMNS,
    DimensionTable,
    Snapshot,
    compute_bucket_id,
)
from streamlayers.sinks.sink_tables import SinkTable
from streamlayers.storage import Folder, run_concurrently

# The declared type of every dimension column, and the column family of non-key columns.
COLUMN_TYPE = "varchar"
COLUMN_FAMILY = "info"

INITIAL_LOAD_BATCH_ID = -1

# A version string that sorts in change order, whether seq is numeric or already a sortable string.
_VERSION_EXPR = """concat(
    lpad(ifnull(ts + 1, 0), 14, '0'), '/',
    ifnull(lpad(try_cast(seq AS BIGINT) + 9223372036854775808, 20, '0'), CAST(seq AS STRING)))"""


def unpivot_to_cells(df: DataFrame, table: SinkTable) -> DataFrame:
    """Unpivot the rows of a dimension table to one row per non-null cell."""
    return df.select(
        lit(table.name).alias("sink_table"),
        col("_key").alias("row_key"),
        explode(table.columns_to_cells()).alias("column_name", "cell"),
    ).filter("cell IS NOT NULL")


class DimensionStore:
    """Dimension tables under one folder, each with a view of its current files in one schema."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._tables: dict[str, DimensionTable] = {}
        self._exposed: dict[str, Snapshot] = {}
        # A schema maps to one folder, so the default name is derived from the folder's path.
        self._id = f"dim_{sha256(self._folder.path.encode()).hexdigest()[:12]}"
        self.schema = storage_name((schema or self._id).lower())
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.schema}` LOCATION {sql_string(self._folder.path)}"
        )

    def create_missing(self, tables: Iterable[SinkTable]) -> list[str]:
        """Create any missing tables and return their names. Existing tables are left unchanged."""
        missing = [table for table in tables if not self._exists(table)]
        run_concurrently(
            self._spark, [partial(self._attach, table) for table in missing]
        )
        return [table.name for table in missing]

    def open(self, tables: Iterable[SinkTable]) -> None:
        """Open tables for writing, creating them or adding missing columns as needed."""
        run_concurrently(self._spark, [partial(self._open, table) for table in tables])

    def load(self, name: str, df: DataFrame, key_column: str) -> None:
        """Run the initial load of an open table, unless it already has data.

        Loaded rows get the lowest version, so any change supersedes them.
        """
        metadata = {
            "_key": col(key_column),
            "_version": lit(""),
            "_deleted": lit(False),
        }
        self._tables[name].merge(df.withColumns(metadata), INITIAL_LOAD_BATCH_ID)
        self._expose(self._tables[name])

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Merge a cached batch of routed changes; the latest per key upserts or deletes the row."""
        versions = changes.selectExpr(
            "sink_table",
            "row_key AS _key",
            f"{_VERSION_EXPR} AS _version",
            "operate_type = 'delete' AS _deleted",
            "cells",
        )
        latest_change = max_by(
            struct("_version", "_deleted", "cells"), "_version"
        ).alias("last")

        def merge_into(table: DimensionTable, bucket_ids: list[int]) -> None:
            table_changes = versions.filter(col("sink_table") == table.definition.name)
            deduplicated = (
                table_changes.groupBy("_key")
                .agg(latest_change)
                .select("_key", "last.*")
            )
            updates = deduplicated.select(
                *table.definition.cells_to_columns(), *METADATA_COLUMNS
            )
            table.merge(
                updates,
                batch_id,
                {bucket_id % table.snapshot.buckets for bucket_id in bucket_ids},
            )
            self._expose(table)

        max_buckets = max(
            (table.snapshot.buckets for table in self._tables.values()), default=1
        )
        # Safe to collect: at most one row per rule.
        affected_buckets = versions.groupBy("sink_table").agg(
            collect_set(compute_bucket_id("_key", max_buckets))
        )
        merge_tasks = [
            partial(merge_into, self._tables[name], bucket_ids)
            for name, bucket_ids in affected_buckets.collect()
        ]
        run_concurrently(self._spark, merge_tasks)

    def cells(self) -> DataFrame:
        """Return the current contents of the open tables, one row per non-null cell."""
        cell_dfs = (
            unpivot_to_cells(table.read(), table.definition)
            for table in self._tables.values()
        )
        return reduce(DataFrame.union, cell_dfs)

    def _view(self, table: SinkTable) -> str:
        return f"`{self.schema}`.`{table.identifier}`"

    def _exists(self, table: SinkTable) -> bool:
        return self._spark.catalog.tableExists(self._view(table))

    def _attach(self, definition: SinkTable) -> DimensionTable:
        """Register a table, restoring it from any existing files, which can outlive the catalog."""
        table = DimensionTable(
            self._spark, f"{self._folder.path}/{definition.folder}", definition
        )
        self._expose(table)
        return table

    def _open(self, definition: SinkTable) -> None:
        if definition.name not in self._tables:
            if self._exists(definition):
                self._require_own(definition)
            self._tables[definition.name] = self._attach(definition)
        table = self._tables[definition.name]
        table.widen(definition.columns)
        self._expose(table)

    def _require_own(self, table: SinkTable) -> None:
        """Refuse a table of another folder, whose readers would never see this store's changes."""
        properties = dict(
            self._spark.sql(f"SHOW TBLPROPERTIES {self._view(table)}").collect()
        )
        if properties.get("store") != self._id:
            raise ValueError(
                f"{self._view(table)} is kept in another folder; use another schema"
            )

    def _expose(self, table: DimensionTable) -> None:
        """Create or replace the table's view so that it reads the current snapshot."""
        definition = table.definition
        if self._exposed.get(definition.name) is table.snapshot:
            return
        columns = [f"`{storage_name(column)}`" for column in definition.columns]
        if pattern := table.pattern():
            escaped_pattern = pattern.replace("`", "``")
            query = f"SELECT {', '.join(columns)} FROM parquet.`{escaped_pattern}` WHERE NOT _deleted"
        else:
            query = f"SELECT {', '.join(f'string(NULL) AS {name}' for name in columns)} WHERE false"
        self._spark.sql(f"""CREATE OR REPLACE VIEW {self._view(definition)}
            TBLPROPERTIES (
                store = '{self._id}',
                primary_key = {sql_string(definition.key_column)},
                column_family = '{COLUMN_FAMILY}',
                table_options = {sql_string(definition.options)})
            AS {query}""")
        self._exposed[definition.name] = table.snapshot
