"""Helpers for corpus tables, stored as ``<folder>/<name>.parquet`` (a file or a directory)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from streamlayers.session import configure


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{source}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``.

    Evaluates to false for a null ``doc_id``.
    """
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
