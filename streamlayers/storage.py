"""Shared storage utilities: scratch folders, reliable checkpoints and file system operations."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from streamlayers.session import is_local

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a single-process session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="streamlayers-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def get_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder in shared storage that is deleted when the driver exits."""
    folder = Folder(spark, get_scratch_path(spark, prefix))
    folder.create()
    folder.remove_on_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table so that Spark has accurate size statistics.

    The checkpoint used by ``materialize`` inherits the size estimate of its source plan. Iterative
    self-joins square that estimate on each iteration, until computing it takes longer than the
    joins themselves. The table is deleted when the driver exits.
    """
    path = create_temp_folder(rows.sparkSession, "rows")
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for reuse across multiple writes, and unpersist on exit."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class Folder:
    """A folder on a Hadoop-compatible file system. Names are paths relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(root).toString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self, name: str = "") -> None:
        self._files.mkdirs(self._at(name))

    def holds(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def holds_file(self, name: str) -> bool:
        return self._files.isFile(self._at(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._files.globStatus(self._at(pattern)) or []
        return sorted(
            match.getPath().toString()[len(self.path) + 1 :] for match in matches
        )

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._at(name))) as stream:
            return stream.readAllBytes().decode()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small new file atomically by renaming a temporary file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(self._files.create(self._at(temp_name))) as stream:
            stream.write(content)
        self.rename(temp_name, name)

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def rename(self, name: str, new_name: str) -> None:
        if parent := new_name.rpartition("/")[0]:
            self.create(parent)
        if self.holds(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def remove_on_exit(self) -> None:
        """Delete this folder on exit. Use only for a working folder the caller just created."""
        self._files.deleteOnExit(self._at(""))

    def remove(self, name: str) -> None:
        """Recursively delete a path. Use only for working data the caller wrote in this run."""
        self._files.delete(self._at(name), True)
