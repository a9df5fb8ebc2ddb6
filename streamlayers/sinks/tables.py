"""Versioned tables and models that batch jobs fully refresh.

Each run writes a new numbered version, such as ``<table>/v000001``, and readers use the latest
committed version. A rerun therefore replaces its earlier output atomically, a failed run has no
visible effect, and a job can read the table it is replacing. Cleanup of older versions is left to
the storage retention policy.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from streamlayers.storage import Folder, get_scratch_path

# Written last, so it also serves as the commit marker. It stores the table schema, which cannot be
# inferred from the data files for partition columns or empty tables.
_MANIFEST = "_PUBLISHED"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch path in the shared folder."""
    return output or get_scratch_path(spark, "output")


def get_next_version_path(spark: SparkSession, path: str) -> str:
    """Return the path for the next version of a table or model."""
    table_folder = Folder(spark, path)
    latest_version = max(
        (int(version[1:]) for version in table_folder.find("v[0-9]*")), default=0
    )
    return f"{table_folder.path}/v{latest_version + 1:06d}"


def commit_version(spark: SparkSession, version_path: str, manifest: str) -> None:
    Folder(spark, version_path).write_text(_MANIFEST, manifest)


def get_current_version_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest committed version of a table or model."""
    table_folder = Folder(spark, path)
    manifests = table_folder.find(f"v[0-9]*/{_MANIFEST}")
    if not manifests:
        raise FileNotFoundError(f"No complete version in {path}")
    return f"{table_folder.path}/{manifests[-1].split('/')[0]}"


def publish(
    rows: DataFrame,
    output: str | None,
    name: str,
    partition_by: Sequence[str] = (),
    gathered: bool = False,
) -> DataFrame:
    """Write ``rows`` as a new version of ``<output>/<name>`` and return the written table.

    Set ``gathered`` to skip the shuffle when each task already holds only a few output partitions.
    """
    spark = rows.sparkSession
    version_path = get_next_version_path(
        spark, f"{resolve_output_folder(spark, output)}/{name}"
    )
    # Rebalancing gives small partitions one file each and splits the large ones across tasks.
    output_df = (
        rows.hint("rebalance", *partition_by) if partition_by and not gathered else rows
    )
    output_df.write.partitionBy(*partition_by).parquet(version_path)
    commit_version(spark, version_path, rows.schema.toNullable().toDDL())
    return _read_version(spark, version_path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a published table."""
    return _read_version(spark, get_current_version_path(spark, path))


def _read_version(spark: SparkSession, version_path: str) -> DataFrame:
    schema = StructType.fromDDL(Folder(spark, version_path).read_text(_MANIFEST))
    return spark.read.schema(schema).parquet(version_path).select(*schema.names)
