"""Readers for routing rules and their edits, from the input folder or a relational database.

The database is used when ``spark.streamlayers.rules.url`` is set. The ``query``, ``editsQuery``,
``user``, ``password`` and ``driver`` settings share the same prefix, so credentials never appear in
code or job arguments.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from streamlayers.operators.routing import RulesError, snapshot
from streamlayers.sources.tables import SCHEMAS, read_table

SETTINGS_PREFIX = "spark.streamlayers.rules."
CONNECTION_SETTINGS = ("url", "user", "password", "driver")


def query_database(spark: SparkSession, query: str) -> DataFrame:
    """Run a SQL query against the rules database over JDBC."""
    settings = {
        name: spark.conf.get(SETTINGS_PREFIX + name, None)
        for name in CONNECTION_SETTINGS
    }
    jdbc_options = {
        name: value for name, value in settings.items() if value is not None
    }
    return spark.read.format("jdbc").options(query=query, **jdbc_options).load()


def _read_rule_table(
    spark: SparkSession, source: str, table: str, query_setting: str
) -> DataFrame:
    if spark.conf.get(SETTINGS_PREFIX + "url", None) is None:
        return snapshot(read_table(spark, source, table))
    query = spark.conf.get(SETTINGS_PREFIX + query_setting, f"SELECT * FROM {table}")
    schema = StructType.fromDDL(SCHEMAS[table])
    typed_columns = [
        col(field.name).cast(field.dataType).alias(field.name) for field in schema
    ]
    return snapshot(query_database(spark, query).select(typed_columns))


def read_rules(spark: SparkSession, source: str) -> DataFrame:
    """Read a snapshot of the current rules, for reports that tolerate an empty rules table."""
    return _read_rule_table(spark, source, "table_process", "query")


def require_rules(spark: SparkSession, source: str) -> DataFrame:
    """Read the rules and raise if there are none, so a job cannot silently drop every change."""
    rules_df = read_rules(spark, source)
    if rules_df.isEmpty():
        raise RulesError("The routing rules table is empty")
    return rules_df


def read_edits(spark: SparkSession, source: str) -> DataFrame:
    """Read the rule edits that administrators made while the jobs were running."""
    return _read_rule_table(spark, source, "table_process_edits", "editsQuery")
