"""Readers for the collectors' daily plain-text log files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    struct,
    unix_millis,
)

from streamlayers.functions.days import to_local_date
from streamlayers.session import configure
from streamlayers.sources.tables import read_table


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files in a folder into the ``app_log_files`` schema.

    ``file_day`` is the last ``yyyy-MM-dd`` in the file path, or the UTC modification date if the
    file has not been rotated yet. The path is used as the ``collector``. Large files are read in
    splits, so ``line_no`` increases monotonically within a file but has gaps at split boundaries.
    """
    reader = configure(spark).read.option("recursiveFileLookup", "true")
    path_date = regexp_extract(
        "_metadata.file_path", r".*(\d{4}-\d\d-\d\d)", 1
    ).try_cast("date")
    modified_date = to_local_date(unix_millis("_metadata.file_modification_time"))
    lines_df = reader.text(folder, lineSep="\n").select(
        col("_metadata.file_path").alias("collector"),
        coalesce(path_date, modified_date).alias("file_day"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_order"),
        "value",
    )
    split_window = Window.partitionBy("collector", "split_start").orderBy("read_order")
    # Double the offset to avoid overlapping line numbers: a split has at most one line per byte,
    # plus one that starts exactly at its end.
    line_no = 2 * col("split_start") + row_number().over(split_window)
    return lines_df.select("collector", "file_day", line_no.alias("line_no"), "value")


def read_archive(
    spark: SparkSession, source: str, text_files: str | None = None
) -> DataFrame:
    """Read log lines from ``text_files`` if set, else ``app_log_files``, which has duplicates."""
    if text_files:
        return read_text_files(spark, text_files)
    return read_table(spark, source, "app_log_files")


def line_order() -> Column:
    """Return the sort key that defines the arrival order of archived log lines."""
    return struct("file_day", "collector", "line_no")
