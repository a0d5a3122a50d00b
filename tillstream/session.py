"""Recommended Spark session settings for this package's jobs. They do not affect results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STORAGE_SETTINGS = {
    # Window state can outgrow the heap, so use RocksDB and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Unlike the legacy INT96 default, this type has statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_LOCAL_MODE_SETTINGS = {
    # On local disk, the default manager spawns several processes per checkpoint and state file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

SESSION_SETTINGS = {
    **STORAGE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep the application's many concurrent queries from evicting each other's generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings."""
    builder = SparkSession.builder.appName("tillstream")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def storage_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset `STORAGE_SETTINGS` during a write or query startup."""
    settings, sc = dict(STORAGE_SETTINGS), spark.sparkContext
    if sc.master.startswith("local"):
        # Each state partition is a RocksDB instance; the default of 200 overloads a single machine.
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        settings |= _LOCAL_MODE_SETTINGS
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
