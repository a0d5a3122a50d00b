"""Stage corpus-sized intermediate tables in shared storage while minimising disk usage."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from tillstream.sources.scratch import stage_and_clean_up

_STAGING_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def stages_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to stage its result and delete its intermediate tables."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        spark = rows.sparkSession
        unset_keys = [
            key for key in _STAGING_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STAGING_SETTINGS[key])
        try:
            return stage_and_clean_up(spark, lambda: step(rows, *args, **kwargs))
        finally:
            for key in unset_keys:
                spark.conf.unset(key)

    return wrapper


@stages_result
def staged(rows: DataFrame) -> DataFrame:
    """Materialise the DataFrame in a staging table that survives executor loss."""
    return rows
