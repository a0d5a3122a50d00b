"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_staged_in_scope: ContextVar[list[str]] = ContextVar("staged_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillstream-")
    if urlparse(checkpoint_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tillstream-{purpose}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage so it can be reused without recomputing."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_to_parquet(rows: DataFrame) -> DataFrame:
    """Like `checkpoint_dataframe`, but use Parquet to give the planner accurate size statistics."""
    return stage_and_clean_up(rows.sparkSession, lambda: rows)


def stage_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``compute`` to Parquet, then delete any intermediate data it staged."""
    path = new_scratch_path(spark, "stage")
    _staged_in_scope.get([]).append(path)
    with staging_scope(spark):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data this thread staged within the block, e.g. after a micro-batch."""
    staged_paths: list[str] = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for parent, _, name in (path.rpartition("/") for path in staged_paths):
            Folder(spark, parent).remove(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
