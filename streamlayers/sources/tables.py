"""The warehouse's input tables, stored as ``<folder>/<name>.parquet`` (a file or a folder)."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from streamlayers.session import configure

LOG_TOPIC = "ods_base_log"
CHANGE_TOPIC = "ods_base_db_m"

RULE_COLUMNS = (
    "source_table",
    "operate_type",
    "sink_type",
    "sink_table",
    "sink_columns",
    "sink_pk",
    "sink_extend",
)

DIMENSION_COLUMNS = {
    "dim_user_info": (
        "id",
        "login_name",
        "nick_name",
        "user_level",
        "gender",
        "birthday",
        "create_time",
    ),
    "dim_sku_info": (
        "id",
        "sku_name",
        "price_cents",
        "tm_id",
        "category_id",
        "weight_kg",
        "sku_desc",
        "create_time",
    ),
    "dim_base_province": ("id", "name", "region_id"),
    "dim_base_category": ("id", "name", "parent_id"),
}


def _build_string_schema(column_names: Iterable[str]) -> str:
    return ", ".join(f"{name} STRING" for name in column_names)


MESSAGE_SCHEMA = "seq BIGINT, arrived_at TIMESTAMP, value STRING"

SCHEMAS = {
    LOG_TOPIC: MESSAGE_SCHEMA,
    CHANGE_TOPIC: MESSAGE_SCHEMA,
    "app_log_files": "collector STRING, file_day DATE, line_no BIGINT, value STRING",
    "visitor_state": "mid STRING, first_day STRING",
    "table_process": f"rule_no BIGINT, {_build_string_schema(RULE_COLUMNS)}",
    "table_process_edits": f"edit_no BIGINT, edited_at TIMESTAMP, {_build_string_schema(RULE_COLUMNS)}",
    **{
        name: _build_string_schema(columns)
        for name, columns in DIMENSION_COLUMNS.items()
    },
}


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table. Names not in ``SCHEMAS`` are read as topics using ``MESSAGE_SCHEMA``."""
    schema = SCHEMAS.get(name, MESSAGE_SCHEMA)
    return configure(spark).read.schema(schema).parquet(f"{source}/{name}.parquet")


def repartition_for_parsing(
    messages_df: DataFrame, scan: DataFrame, by: str = "seq"
) -> DataFrame:
    """Repartition messages across all cores if ``scan`` has at most half as many splits as cores.

    Tables with enough splits, including all large tables, are parsed without a shuffle.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    if 2 * scan.rdd.getNumPartitions() <= parallelism:
        return messages_df.repartition(parallelism, by)
    return messages_df


def read_messages(spark: SparkSession, source: str, topic: str) -> DataFrame:
    """Read the retained messages of a raw topic, partitioned for parallel parsing."""
    messages_df = read_table(spark, source, topic)
    return repartition_for_parsing(messages_df, scan=messages_df)
