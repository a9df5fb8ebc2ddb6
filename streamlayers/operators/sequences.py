"""Skew-resistant window functions that distribute a key's ordered rows across multiple tasks."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from streamlayers.storage import materialize


def _rows_before(window: WindowSpec, order: Column) -> WindowSpec:
    return window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


class WindowFunction(ABC):
    """Base class for window functions that ``with_window_columns`` evaluates in three steps."""

    def __init__(self, value: Column):
        self.value = value

    @abstractmethod
    def summary(self, order: Column) -> Column:
        """Return the partial aggregate of a key's rows within one partition."""

    @abstractmethod
    def gather(self, values: Column, window: WindowSpec, order: Column) -> Column:
        """Apply the window function over the other rows, or the other partitions' summaries."""

    @abstractmethod
    def combine(self, local_result: Column, carry_in: Column) -> Column:
        """Merge a row's partition-local result with the value carried in from other partitions."""


class Previous(WindowFunction):
    """The last non-null ``value`` before the current row."""

    def summary(self, order):
        return max_by(self.value, when(self.value.isNotNull(), order))

    def gather(self, values, window, order):
        return last(values, ignorenulls=True).over(_rows_before(window, order))

    def combine(self, local_result, carry_in):
        return coalesce(local_result, carry_in)


class Following(WindowFunction):
    """The first non-null ``value`` after the current row."""

    def summary(self, order):
        return min_by(self.value, when(self.value.isNotNull(), order))

    def gather(self, values, window, order):
        return last(values, ignorenulls=True).over(_rows_before(window, order.desc()))

    def combine(self, local_result, carry_in):
        return coalesce(local_result, carry_in)


class RunningSum(WindowFunction):
    """The cumulative sum of ``value``, including the current row. Nulls count as zero."""

    def summary(self, order):
        return F.sum(self.value)

    def gather(self, values, window, order):
        return F.sum(values).over(_rows_before(window, order))

    def combine(self, local_result, carry_in):
        return zeroifnull(carry_in) + zeroifnull(local_result) + zeroifnull(self.value)


def _carry_across_partitions(
    partitioned: DataFrame, columns: dict[str, WindowFunction]
) -> DataFrame:
    """Compute each partition's carry-in values for keys that span multiple partitions.

    Only the last key in a partition can continue into the next one. The result therefore has at
    most two rows per partition, which is small enough to broadcast.
    """
    boundary_keys = (
        partitioned.groupBy("_slice").agg(F.max("_key").alias("_key")).select("_key")
    )
    summaries = (
        partitioned.join(broadcast(boundary_keys), "_key", "left_semi")
        .groupBy("_key", "_slice")
        .agg(
            *(func.summary(col("_order")).alias(name) for name, func in columns.items())
        )
    )
    carry_in_columns = (
        func.gather(col(name), Window.partitionBy("_key"), col("_slice")).alias(
            f"_{name}"
        )
        for name, func in columns.items()
    )
    return summaries.select("_key", "_slice", *carry_in_columns)


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: WindowFunction,
) -> DataFrame:
    """Add ``columns`` computed over a window partitioned by ``keys`` and sorted by ``order``.

    ``order`` must be unique within a key; nulls sort first. Rows are range-partitioned by
    (keys, order), so a hot key spans many partitions. Windows run within each partition, and one
    summary per partition carries values across the boundaries. Spark samples ``rows`` to find the
    range bounds, so they should come from a shuffle or storage, not directly from the parser.
    """
    repartitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", spark_partition_id()
    )
    materialized = materialize(repartitioned)
    struct_columns = {"_key": struct(*keys), "_order": struct(*order)}
    carry_ins = broadcast(
        _carry_across_partitions(materialized.withColumns(struct_columns), columns)
    )

    def build_column(name: str, func: WindowFunction) -> Column:
        local_window = Window.partitionBy("_slice", *keys)
        local_result = func.gather(func.value, local_window, col("_order"))
        return func.combine(local_result, col(f"_{name}")).alias(name)

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        materialized.repartitionById(num_partitions, "_slice")
        .withColumns(struct_columns)
        .join(carry_ins, ["_key", "_slice"], "left")
        .select(
            *rows.columns, *(build_column(name, func) for name, func in columns.items())
        )
    )


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    *,
    keys: Sequence[str],
    time: str,
    row_id: str,
    value: str,
    forward: bool = False,
) -> DataFrame:
    """Add ``value`` from the latest event with matching keys at or before each row's time.

    If ``forward`` is true, use the earliest event at or after that time. ``events`` must be unique
    on (keys, time) and have no null keys. ``row_id`` breaks ties between rows with the same keys
    and time. The inputs are unioned into one sequence, avoiding the row explosion of a range join.
    """
    combined = rows.withColumn("_side", lit(0)).unionByName(
        events.select(*keys, time, value, lit(1 if forward else -1).alias("_side")),
        allowMissingColumns=True,
    )
    nearest = Following(col(value)) if forward else Previous(col(value))
    matched = with_window_columns(
        combined, keys, [time, "_side", row_id], nearest=nearest
    )
    return matched.filter("_side = 0").select(
        *rows.columns, col("nearest").alias(value)
    )
