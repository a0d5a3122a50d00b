"""Streaming queries that share a workspace and are started, awaited and stopped together."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from itertools import count
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.functions.clock import to_interval_string
from tillstream.session import storage_defaults
from tillstream.sources.scratch import staging_scope
from tillstream.sources.tables import StoredTable, TableSpec
from tillstream.sources.workspace import Workspace

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]

RESTART_PAUSE_SECONDS = 30


class _BatchLimitReached(Exception):
    """Raised to stop a query between batches once it reaches ``max_batches``."""


class StreamGroup:
    """Context manager that awaits its queries on exit. A failed query does not stop the others.

    By default the queries process all available input and terminate, and the first failure is then
    raised. With ``max_batches``, each stops after that many batches. With ``trigger_every``, they
    run continuously and failed queries are restarted after a delay.
    """

    def __init__(
        self,
        workspace: Workspace,
        trigger_every: timedelta | None = None,
        max_batches: int | None = None,
    ) -> None:
        self.workspace = workspace
        self.queries: list[StreamingQuery] = []
        self._trigger_every = trigger_every
        self._max_batches = max_batches
        self._writers: list[DataStreamWriter] = []
        self._at_limit: set[str] = set()
        self._restart_at: dict[int, float] = {}
        self._hand_offs: list[StoredTable] = []
        self._noted: tuple[datetime, list[int]] | None = None
        self._should_stop = False

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        try:
            if exc_type is None:
                self.wait()
                if not (self.keeps_running or self._should_stop or self._max_batches):
                    for table in self._hand_offs:
                        table.release(table.last_batch())
        finally:
            self.stop()

    @property
    def keeps_running(self) -> bool:
        """Whether the queries wait for more input after processing all available data."""
        return self._trigger_every is not None

    def read_hand_off(self, table: StoredTable, query_name: str) -> DataFrame:
        """Stream a staging table whose batches are dropped once the whole group has read them.

        A query added after batches were dropped would silently miss rows, so it is rejected.
        """
        if table.has_released() and not self.workspace.has_progress(query_name):
            raise ValueError(
                f"{table.path} has dropped rows that query {query_name} has not read"
            )
        if table not in self._hand_offs:
            self._hand_offs.append(table)
        return table.read_stream()

    def tables(self, query_name: str, *specs: TableSpec) -> list[StoredTable]:
        """Create a query's output tables.

        Tables deduplicate writes by batch ID, so they would ignore batches from a query that has
        lost its checkpoint and restarted from zero. That case raises `ValueError` instead.
        """
        tables = [self.workspace.table(spec).create() for spec in specs]
        if not self.workspace.has_progress(query_name):
            for table in tables:
                if table.last_batch() >= 0:
                    raise ValueError(
                        f"{table.path} has rows that query {query_name} did not write"
                    )
        return tables

    def start(self, name: str, stream: DataFrame, handle_batch: BatchHandler) -> None:
        """Start a query with its own checkpoint. A batch may be replayed after a failure."""
        # Active queries need unique names, so the checkpoint path is also used as the query name.
        checkpoint_path = self.workspace.progress_path(name)
        batch_counter = count()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if next(batch_counter) == self._max_batches:
                self._at_limit.add(checkpoint_path)
                raise _BatchLimitReached(f"{name} stops as planned")
            with staging_scope(batch_df.sparkSession):
                handle_batch(batch_df, batch_id)

        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        writer = writer.queryName(checkpoint_path).option(
            "checkpointLocation", checkpoint_path
        )
        if self._trigger_every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=to_interval_string(self._trigger_every)
            )
        self.queries.append(self._launch(writer))
        self._writers.append(writer)

    def keep(self, spec: TableSpec, stream: DataFrame) -> StoredTable:
        """Write a stream's new and updated rows to a table, upserting if the table has a key."""
        (table,) = self.tables(spec.name, spec)
        write = table.upsert if spec.key else table.append

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_batch(batch_id):
                # The batch is already committed, but must be computed for query state to advance.
                batch_df.write.format("noop").mode("append").save()
            else:
                write(batch_df, batch_id)

        self.start(spec.name, stream, write_batch)
        return table

    def catch_up(self) -> None:
        """Wait for ``availableNow`` queries to finish before downstream queries are started."""
        if not self.keeps_running:
            self.wait()

    def drain(self) -> None:
        """Block until each query in turn has processed all available input, without stopping it."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until all queries have terminated or a stop is requested."""
        while self.keeps_running and not self._should_stop:
            self.tend()
            time.sleep(1)
        failures = []
        for query in self.queries:
            try:
                while not (self._should_stop or query.awaitTermination(0.1)):
                    continue
            except StreamingQueryException as exc:
                if query.name not in self._at_limit:
                    failures.append(exc)
        if failures:
            raise failures[0]

    def tend(self) -> None:
        """Restart failed queries and drop consumed batches. Called by `wait` every second."""
        for index, query in enumerate(self.queries):
            if query.isActive:
                continue
            if index not in self._restart_at:
                logger.error(
                    "Query %s failed and will restart: %s",
                    query.name,
                    query.exception(),
                )
                self._restart_at[index] = time.monotonic() + RESTART_PAUSE_SECONDS
            if time.monotonic() >= self._restart_at[index]:
                del self._restart_at[index]
                self.queries[index], self._noted = (
                    self._launch(self._writers[index]),
                    None,
                )
        self._release_read_batches()

    def request_stop(self) -> None:
        """Signal `wait` to return. Unlike `stop`, this is safe to call from a signal handler."""
        self._should_stop = True

    def stop(self) -> None:
        """Stop all queries. On restart, each resumes after its last completed batch."""
        for query in self.queries:
            query.stop()

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        with storage_defaults(self.workspace.spark):
            return writer.start()

    def _release_read_batches(self) -> None:
        """Release the staged batches that every query has consumed.

        Every trigger except a query's first reads all the data available when it starts.
        """
        progress = [query.lastProgress for query in self.queries]
        if None in progress:
            return
        if self._noted is None:
            last_batch_ids = [table.last_batch() for table in self._hand_offs]
            self._noted = datetime.now(UTC), last_batch_ids
        elif all(
            datetime.fromisoformat(report.timestamp) > self._noted[0]
            for report in progress
        ):
            for table, last_batch_id in zip(self._hand_offs, self._noted[1]):
                table.release(last_batch_id)
            self._noted = None
