"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "12 345 !!!",
    "naïve 東京 😀 e\u0301 \u0301 İß\u00a0x\u2003y\x00z\x1c",
    "same " * 40,
    "x" * 30_000,
]


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ren tu sha vo nek"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_df(
    spark: SparkSession, rows, schema: str = "doc_id BIGINT, text STRING"
) -> DataFrame:
    """Create a DataFrame from tuples, spread across three partitions."""
    empty_df = spark.createDataFrame([], schema)
    columns = dict(zip(empty_df.columns, map(list, zip(*rows))))
    if not columns:
        return empty_df
    return spark.createDataFrame(pa.table(columns), empty_df.schema).repartition(3)


def make_documents(spark: SparkSession, texts) -> DataFrame:
    return make_df(spark, list(enumerate(texts)))


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    return any(
        node in get_physical_plan(df) for node in ("Python", "InArrow", "InPandas")
    )
