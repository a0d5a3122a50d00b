"""Parquet output tables with exactly-once writes per batch ID.

Each batch is written to a hidden directory and then renamed to ``batches=<numbers>``, so readers
never see a partial write and a replayed batch is detected by its ID. A keyed table returns the
latest row per key, or the sum per key. A table with no key and no compaction is a plain Parquet
dataset, as is one whose last write was a full overwrite. Like Spark's streaming checkpoints, this
requires a file system with atomic renames and a single writer per table.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.clock import DAY, to_micros, utc_date
from tillstream.session import storage_defaults
from tillstream.sources.folders import Folder
from tillstream.sources.scratch import stage_to_parquet

logger = logging.getLogger(__name__)

_BATCHES_COLUMN = "batches"
_DATE_COLUMN = "utc_date"
_IS_DELETED_COLUMN = "is_deleted"
_RELEASED = "_released"
_RETIRED_PREFIX = "_retired-"
_COMPACTION_THRESHOLD = 8


@dataclass(frozen=True)
class TableSpec:
    """Schema and storage settings of a stored table.

    ``dated_by`` names a timestamp column whose UTC date partitions the table, nested under the
    ``folders_by`` partitions. Its value must never change for a key. ``compact_after`` is the
    number of small batches that triggers compaction; leave it unset for a streaming source. The
    ``summed`` columns are summed, grouped by all other columns.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    folders_by: tuple[str, ...] = ()
    compact_after: int | None = None
    summed: tuple[str, ...] = ()


def keyed_table(
    name: str,
    schema: str,
    key: Sequence[str],
    dated_by: str | None = None,
    folders_by: Sequence[str] = (),
) -> TableSpec:
    """Define a table that is maintained by upserts."""
    return TableSpec(
        name, schema, tuple(key), dated_by, tuple(folders_by), _COMPACTION_THRESHOLD
    )


def history_table(name: str, schema: str, dated_by: str | None = None) -> TableSpec:
    """Define an append-only table for looking up rows from earlier batches."""
    return TableSpec(
        name, schema, dated_by=dated_by, compact_after=_COMPACTION_THRESHOLD
    )


def totals_table(
    name: str, schema: str, summed: Sequence[str], dated_by: str | None = None
) -> TableSpec:
    """Define a table of totals. Each batch appends deltas without reading the existing rows.

    Rows whose sums are all zero are dropped.
    """
    return TableSpec(
        name,
        schema,
        dated_by=dated_by,
        compact_after=_COMPACTION_THRESHOLD,
        summed=tuple(summed),
    )


class _BatchRange(NamedTuple):
    """The inclusive range of batch IDs in one directory, and its rewrite count."""

    first: int
    last: int
    edition: int = 0

    @property
    def folder(self) -> str:
        return f"{_BATCHES_COLUMN}={self.first:012d}-{self.last:012d}-{self.edition}"


class StoredTable:
    """A Parquet table stored in a directory.

    Obsolete batch directories are deleted only if this instance wrote them. Those from earlier
    runs are renamed so that Parquet readers ignore them.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.schema = StructType.fromDDL(spec.schema)
        self.columns = self.schema.fieldNames()
        self._folder = Folder(spark, path)
        self._written: set[_BatchRange] = set()

    @property
    def path(self) -> str:
        """The table's root directory."""
        return self._folder.path

    def create(self) -> StoredTable:
        """Create an empty table if it does not exist."""
        self._folder.create()
        return self

    def read(
        self,
        since: Column | None = None,
        until: Column | None = None,
        before_batch: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
        during: Sequence[tuple[int, int]] | None = None,
    ) -> DataFrame:
        """Read the table, raising `FileNotFoundError` if it was never created.

        ``since`` and ``until`` are inclusive bounds on the ``dated_by`` column and prune date
        partitions. ``during`` does the same for multiple ranges of epoch microseconds.
        ``before_batch`` returns the table as it was before the latest batch, so a batch retried
        after a failure starts from the same rows. ``narrow`` filters on columns that never change
        for a key, so only matching rows are shuffled to find the latest row per key.
        """
        if not self._folder.exists():
            raise FileNotFoundError(
                f"table {self.spec.name} does not exist at {self.path}"
            )
        ranges = [
            r
            for r in self._live_spans()
            if before_batch is None or r.last < before_batch
        ]
        df = self._scan(ranges)
        for bound, compare in ((since, Column.__ge__), (until, Column.__le__)):
            if bound is not None and ranges:
                time_filter = compare(F.col(self.spec.dated_by), bound)
                df = df.filter(
                    compare(F.col(_DATE_COLUMN), utc_date(bound)) & time_filter
                )
        if during is not None:
            df = df.filter(self._within(during))
        if narrow and ranges:
            df = narrow(df)
        if self.spec.summed:
            df = self._sums(df)
        if self.spec.key:
            df = (self._newest(df) if len(ranges) > 1 else df).filter(
                ~F.col(_IS_DELETED_COLUMN)
            )
        return df.select(*self.columns)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read back the rows appended by the latest batch for further processing in a stream."""
        ranges = [r for r in self._live_spans() if r.first == r.last == batch_id]
        return self._scan(ranges).select(*self.columns)

    def read_stream(self) -> DataFrame:
        """Stream the rows of an append-only table as its batches are committed."""
        if self.spec.key or self.spec.compact_after:
            raise ValueError(
                f"table {self.spec.name} is rewritten, so it cannot be streamed"
            )
        self.create()
        # `release` may remove a directory while the table is being listed.
        options = {"recursiveFileLookup": True, "ignoreMissingFiles": True}
        return (
            self.spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(self.path)
        )

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if there are no batches."""
        return max((r.last for r in self._spans()), default=-1)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether an incoming batch has already been committed."""
        if not (self.spec.compact_after or self.spec.dated_by):
            # These tables are never rewritten and may have many directories, so avoid listing them.
            return bool(self._folder.names(_BatchRange(batch_id, batch_id).folder))
        return bool(self._folder.names(f"{_BATCHES_COLUMN}=*-{batch_id:012d}-*"))

    def has_batches_before(self, batch_id: int) -> bool:
        """Return whether the table contains any batch earlier than ``batch_id``."""
        return any(r.first < batch_id for r in self._spans())

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append rows as the given batch, unless that batch is already committed."""
        self._commit(df, batch_id)

    def append_new(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append only rows whose key is not in an earlier batch, making reruns idempotent."""
        last_batch_id = self.last_batch()
        if last_batch_id >= 0:
            existing_keys = stage_to_parquet(
                self.read().select(*key_columns).distinct()
            )
            df = df.join(existing_keys, list(key_columns), "anti")
        self._commit(df, last_batch_id + 1)

    def append_missing(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Like `append_new`, but append duplicates until each key has as many rows as in ``df``."""
        last_batch_id = self.last_batch()
        keys = list(key_columns)
        if last_batch_id >= 0:
            missing = stage_to_parquet(
                df.select(*keys).exceptAll(self.read().select(*keys))
            )
            df = missing.join(df.join(missing, keys, "semi").dropDuplicates(keys), keys)
        self._commit(df, last_batch_id + 1)

    def upsert(
        self, df: DataFrame, batch_id: int, replacing: DataFrame | None = None
    ) -> None:
        """Insert or update rows by key, unless the batch is already committed.

        ``replacing`` contains the existing rows being replaced; those whose key is absent from
        ``df`` are deleted.
        """
        changes = df.select(*self.columns).withColumn(_IS_DELETED_COLUMN, F.lit(False))
        if replacing is not None and self.last_batch() >= 0:
            deletes = replacing.select(*self.columns).withColumn(
                _IS_DELETED_COLUMN, F.lit(True)
            )
            changes = self._first_per_key(
                changes.unionByName(deletes), F.asc(_IS_DELETED_COLUMN)
            )
        self._commit(changes, batch_id)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. The old rows stay readable until the write completes."""
        self._write(df, _BatchRange(0, self.last_batch() + 1), many_dates=True)
        self._retire(self._superseded_spans())

    def expire(self, cutoff: Column) -> None:
        """Keep only rows dated after the cutoff. A stream can still resume on the table."""
        is_retained = (F.col(_DATE_COLUMN) >= utc_date(cutoff)) & (
            F.col(self.spec.dated_by) > cutoff
        )
        is_expired = (F.col(_DATE_COLUMN) <= utc_date(cutoff)) & (
            F.col(self.spec.dated_by) <= cutoff
        )
        for batch_range in self._live_spans():
            df = self._scan([batch_range])
            if not df.filter(is_expired).isEmpty():
                self._write(
                    df.filter(is_retained),
                    batch_range._replace(edition=batch_range.edition + 1),
                )
        self._retire(self._superseded_spans())

    def release(self, through_batch: int) -> None:
        """Drop batches up to and including this one, once the writer and all readers are done."""
        if ranges := [r for r in self._spans() if r.last <= through_batch]:
            Folder(self.spark, self._folder.child(_RELEASED)).create()
            self._retire(ranges)

    def has_released(self) -> bool:
        """Return whether `release` has dropped any batches."""
        return bool(self._folder.names(_RELEASED))

    def superseded_folders(self) -> list[str]:
        """List directories that are no longer read. Those from earlier runs need manual cleanup."""
        superseded = [r.folder for r in self._superseded_spans()]
        return sorted(
            map(
                self._folder.child,
                superseded + self._folder.names(f"{_RETIRED_PREFIX}*"),
            )
        )

    def _commit(self, df: DataFrame, batch_id: int) -> None:
        if self.has_batch(batch_id):
            return
        self._write(df, _BatchRange(batch_id, batch_id))
        if self.spec.compact_after:
            # Exclude the latest batch from compaction: it is the only one a stream may replay.
            self._compact(self._live_spans()[:-1])

    def _compact(self, ranges: list[_BatchRange]) -> None:
        """Compact the latest directories once enough of them are eligible.

        A directory is eligible if it spans no more batches than all later ones combined. Compacted
        ranges double in size, so a row is rewritten only a logarithmic number of times.
        """
        to_merge, older = ranges[-1:], ranges[:-1]
        while (
            older
            and older[-1].last - older[-1].first
            <= to_merge[-1].last - to_merge[0].first
        ):
            to_merge.insert(0, older.pop())
        if len(to_merge) < self.spec.compact_after:
            return
        # Cleanup from the previous compaction is deferred until now so active readers can finish.
        self._retire(self._superseded_spans())
        df = (
            self._newest(self._scan(to_merge))
            if self.spec.key
            else self._scan(to_merge)
        )
        if self.spec.summed:
            df = self._sums(df)
        if self.spec.key and not older:
            df = df.filter(~F.col(_IS_DELETED_COLUMN))
        self._write(
            df, _BatchRange(to_merge[0].first, to_merge[-1].last), many_dates=True
        )

    def _write(
        self, df: DataFrame, batch_range: _BatchRange, many_dates: bool = False
    ) -> None:
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        partition_columns = list(self.spec.folders_by)
        if self.spec.key:
            is_deleted = (
                F.col(_IS_DELETED_COLUMN)
                if _IS_DELETED_COLUMN in df.columns
                else F.lit(False)
            )
            columns.append(is_deleted.alias(_IS_DELETED_COLUMN))
        if self.spec.dated_by:
            columns.append(utc_date(self.spec.dated_by).alias(_DATE_COLUMN))
            partition_columns.append(_DATE_COLUMN)
        df = df.select(*columns)
        # Rebalancing by date avoids small files. Only adaptive execution splits a skewed date.
        aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        if many_dates and self.spec.dated_by and aqe_enabled:
            df = df.hint("rebalance", *partition_columns)
        if self.spec.dated_by:
            # The writer sorts by partition anyway. Sorting by time too enables data skipping.
            df = df.sortWithinPartitions(*partition_columns, self.spec.dated_by)
        pending_dir = f"_pending-{uuid.uuid4().hex}"
        with storage_defaults(df.sparkSession):
            df.write.partitionBy(*partition_columns).parquet(
                self._folder.child(pending_dir)
            )
        self._folder.rename(pending_dir, batch_range.folder)
        self._written.add(batch_range)
        logger.info("Committed %s", self._folder.child(batch_range.folder))

    def _scan(self, ranges: list[_BatchRange]) -> DataFrame:
        schema = f"{self.spec.schema}, {_BATCHES_COLUMN} string"
        schema += f", {_IS_DELETED_COLUMN} boolean" if self.spec.key else ""
        schema += f", {_DATE_COLUMN} date" if self.spec.dated_by else ""
        if not ranges:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0"
            )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(self._folder.child(r.folder) for r in ranges))

    def _within(self, time_ranges: Sequence[tuple[int, int]]) -> Column:
        def build_filter(column: str, sql_func: str, unit_micros: int) -> str:
            bounds = (
                (f"{sql_func}({ts // unit_micros})" for ts in pair)
                for pair in time_ranges
            )
            predicates = (
                f"{column} >= {start} AND {column} <= {end}" for start, end in bounds
            )
            return " OR ".join(["false", *predicates])

        date_filter = build_filter(_DATE_COLUMN, "date_from_unix_date", to_micros(DAY))
        return F.expr(date_filter) & F.expr(
            build_filter(self.spec.dated_by, "timestamp_micros", 1)
        )

    def _sums(self, df: DataFrame) -> DataFrame:
        sum_columns = self.spec.summed
        grouped = df.groupBy(
            *(name for name in self.columns if name not in sum_columns)
        )
        sums = (
            F.sum(name).cast(self.schema[name].dataType).alias(name)
            for name in sum_columns
        )
        return grouped.agg(*sums).filter(
            " OR ".join(f"{name} != 0" for name in sum_columns)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return self._first_per_key(df, F.desc(_BATCHES_COLUMN))

    def _first_per_key(self, df: DataFrame, order_by: Column) -> DataFrame:
        """Keep the first row per key. Windows are small: at most one row per key per directory."""
        row_number = F.row_number().over(
            Window.partitionBy(*self.spec.key).orderBy(order_by)
        )
        return (
            df.withColumn("_place", row_number)
            .filter(F.col("_place") == 1)
            .drop("_place")
        )

    def _spans(self) -> list[_BatchRange]:
        names = self._folder.names(f"{_BATCHES_COLUMN}=*")
        return [
            _BatchRange(*map(int, name.partition("=")[2].split("-"))) for name in names
        ]

    def _live_spans(self) -> list[_BatchRange]:
        active: list[_BatchRange] = []
        for batch_range in sorted(
            self._spans(), key=lambda r: (r.first, -r.last, -r.edition)
        ):
            if not active or batch_range.last > active[-1].last:
                active.append(batch_range)
        return active

    def _superseded_spans(self) -> set[_BatchRange]:
        return set(self._spans()) - set(self._live_spans())

    def _retire(self, ranges: Iterable[_BatchRange]) -> None:
        for batch_range in ranges:
            if batch_range in self._written:
                self._folder.remove(batch_range.folder)
                self._written.discard(batch_range)
            else:
                self._folder.rename(
                    batch_range.folder,
                    f"{_RETIRED_PREFIX}{batch_range.last}-{uuid.uuid4().hex}",
                )
