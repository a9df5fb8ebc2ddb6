"""Key lookups against the dimension store, as used by downstream jobs."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, create_map, explode, lit, split

from streamlayers.sinks.dimension_store import unpivot_to_cells
from streamlayers.sinks.dimension_table import open_dimension
from streamlayers.sources.feeds import read_valid_records
from streamlayers.storage import get_scratch_path, materialize_as_parquet
from streamlayers.streaming.change_routing import dim_upsert_stream
from streamlayers.streaming.settings import CATCH_UP_SETTINGS

# The app record field used as the join key for each dimension.
DIMENSION_JOIN_KEYS = {
    "dim_user_info": "uid",
    "dim_base_province": "area",
    "dim_sku_info": "page_item",
}


def _build_dimension_store(spark: SparkSession, source: str) -> str:
    output = get_scratch_path(spark, "dim_upsert")
    dim_upsert_stream(spark, source, replace(CATCH_UP_SETTINGS, output=output))
    return f"{output}/dimensions"


def dim_key_lookup(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    table: str | None = None,
    keys: str | None = None,
) -> DataFrame:
    """Look up current dimension rows by key, directly from the store's files.

    Looks up the comma-separated ``keys`` in ``table``, or by default the users, provinces and items
    referenced in the app log. ``store`` is the ``dimensions`` folder of a job that maintains them;
    if omitted, the store is first built from the source. Each key returns one row per non-null
    cell, or a single row with ``found`` false. Only the buckets of the requested keys are read.
    """
    if (table is None) != (keys is None):
        raise ValueError("Give both a table and its keys, or neither")
    if table is None:
        map_args = (
            arg
            for name, join_key in DIMENSION_JOIN_KEYS.items()
            for arg in (lit(name), join_key)
        )
        lookup_keys = read_valid_records(spark, source).select(
            explode(create_map(*map_args))
        )
    else:
        lookup_keys = spark.range(1).select(lit(table), explode(split(lit(keys), ",")))
    grouped_keys = (
        lookup_keys.toDF("sink_table", "row_key")
        .dropna()
        .groupBy("sink_table", "row_key")
    )
    requests = materialize_as_parquet(grouped_keys.agg(count("*").alias("n_requests")))
    store = store or _build_dimension_store(spark, source)

    def lookup_cells(table_name: str) -> DataFrame:
        dimension = open_dimension(spark, store, table_name)
        table_keys = requests.filter(col("sink_table") == table_name).selectExpr(
            "row_key AS _key"
        )
        return unpivot_to_cells(dimension.lookup(table_keys), dimension.definition)

    cells = reduce(
        DataFrame.union,
        map(lookup_cells, DIMENSION_JOIN_KEYS if table is None else [table]),
    )
    return requests.join(cells, ["sink_table", "row_key"], "left").selectExpr(
        "sink_table",
        "row_key",
        "column_name",
        "cell",
        "cell IS NOT NULL AS found",
        "n_requests",
    )
