"""Run Arrow and NumPy code in Spark tasks on size-bounded slices of text."""

import io
import threading
from collections.abc import Callable, Iterator
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from streamlayers.llm.tables import text_or_empty
from streamlayers.storage import Folder, create_temp_folder

SLICE_BYTES = 4 << 20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_OWN_BATCH_BYTES = "spark.streamlayers.llm.lastBatchBytes"
_PACKAGE = Path(__file__).parents[1]
_ARCHIVE = f"{_PACKAGE.name}-modules.zip"
_ship_lock = threading.Lock()


def prepare_tasks(spark: SparkSession, slice_bytes: int = SLICE_BYTES) -> None:
    """Configure the Arrow batch size and ship this library to the executors.

    Batches are limited to one slice unless the user has configured another size. Larger batches
    would only sit in off-heap buffers, with several copies per running task. The setting is
    session-wide, so the most recently applied operator determines it; results are unaffected.
    """
    if spark.conf.get(_BATCH_BYTES, None) in (
        None,
        spark.conf.get(_OWN_BATCH_BYTES, None),
    ):
        for config_key in (_BATCH_BYTES, _OWN_BATCH_BYTES):
            spark.conf.set(config_key, str(slice_bytes))
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on all executors, including those added later."""
    with _ship_lock:
        is_shipped = any(
            name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
        )
        # If the package is not a directory, it is in an archive that spark-submit already shipped.
        if is_shipped or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE.parent))
        folder = Folder(spark, create_temp_folder(spark, "library"))
        folder.write_bytes(_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{_ARCHIVE}")


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``slice_bytes`` of text each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def text_udf_column(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``text`` as an Arrow UDF, treating null as an empty string."""
    prepare_tasks(docs.sparkSession, slice_bytes)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in text_slices(texts, slice_bytes)]
        )

    return arrow_udf(apply_in_slices, return_type)(text_or_empty())


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Map each slice of ``df`` to any number of output rows. ``text`` must not be null."""
    prepare_tasks(df.sparkSession)

    def apply_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (func(batch[chunk]) for chunk in text_slices(batch["text"]))

    return df.mapInArrow(apply_in_slices, schema)


def struct_of(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
