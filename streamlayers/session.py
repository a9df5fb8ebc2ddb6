"""Spark session settings that the jobs depend on."""

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # JSON objects may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied only if not already set on the session.
TUNING_DEFAULTS = {
    # Let AQE split joins skewed by a hot device, user or item, even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark detects skewed partitions by their compressed size, and a hot key's rows compress well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Avoid a sort in tasks that write only a few output partitions, such as the three log topics.
    "spark.sql.maxConcurrentOutputFileWriters": "6",
}

# Keyed state grows with devices and orders, so store it on disk rather than on the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _set_config_defaults(spark: SparkSession, defaults: dict[str, str]) -> None:
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and tuning defaults.

    The readers and the parser call this, so sessions do not need to be configured in advance.
    """
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    _set_config_defaults(spark, TUNING_DEFAULTS)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def configure_state_store(spark: SparkSession) -> None:
    """Apply the state store defaults without overriding existing settings."""
    _set_config_defaults(spark, STATE_STORE_DEFAULTS)
    if is_local(spark):
        # Each state partition is a RocksDB instance, and the default 200 is too many for one host.
        cores = spark.sparkContext.defaultParallelism
        _set_config_defaults(spark, {"spark.sql.shuffle.partitions": str(cores)})


def get_kafka_client_options(spark: SparkSession) -> dict[str, str]:
    """Return Kafka client options, such as authentication, from ``spark.streamlayers.kafka.*``."""
    return {
        key.removeprefix("spark.streamlayers."): value
        for key, value in spark.conf.getAll.items()
        if key.startswith("spark.streamlayers.kafka.")
    }


def build_session(app_name: str) -> SparkSession:
    """Return a session for a command-line run; master and resources come from ``spark-submit``."""
    return configure(
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Streams build a plan for every micro-batch; capturing call sites slows that down.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
