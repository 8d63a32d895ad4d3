"""Spark session settings and the shared working folder.

Stored tables, models and streaming checkpoints live under the folder the
cluster names in ``spark.checkpoint.dir``: a shared, fault-tolerant location
that every executor can reach. Nothing here falls back to a machine-local
folder; a caller that runs without that setting must set it first (tests do).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: naive timestamps stay wall-clock times, AQE
# re-plans shuffles and splits skewed join partitions at run time, and
# streaming state lives in RocksDB (on local disk, checkpointed as changelogs)
# rather than in executor memory.
SESSION_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "lapselens", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def workspace(spark: SparkSession) -> str:
    """The shared folder for stored tables, models and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Raises when neither is set, rather than guessing a local path.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: configure a shared folder for stored tables and checkpoints"
    )
