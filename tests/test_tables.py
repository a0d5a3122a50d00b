"""Test stored tables: exactly-once batches, upserts, compaction, expiry and safe file cleanup."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.compare import to_sorted_rows
from tests.support.data import DAY, timestamp_at, create_df
from tillstream.functions.clock import timestamp_literal
from tillstream.sources.tables import StoredTable, TableSpec

SCHEMA = "key int, day timestamp, value int"
KEYED_SPEC = TableSpec("keyed", SCHEMA, ("key",), "day", compact_after=3)
UNKEYED_SPEC = TableSpec("plain", SCHEMA)


@pytest.fixture
def rows(spark):
    def build_df(values_by_key):
        records = [
            {"key": key, "day": timestamp_at(key * DAY), "value": v}
            for key, v in values_by_key.items()
        ]
        return create_df(spark, records, SCHEMA).coalesce(1)

    return build_df


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda spec: StoredTable(spark, str(tmp_path / spec.name), spec)


def collect_values_by_key(df):
    return {key: value for key, _, value in to_sorted_rows(df)}


def test_missing_table_raises_and_new_table_is_empty(open_table):
    table = open_table(KEYED_SPEC)
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.create().read().count() == 0


def test_replayed_batch_is_ignored(spark, open_table, rows):
    for batch_id, value in ((0, 1), (1, 2), (1, 3)):
        open_table(UNKEYED_SPEC).append(rows({value: value}), batch_id)
    assert collect_values_by_key(open_table(UNKEYED_SPEC).read()) == {1: 1, 2: 2}
    assert spark.read.parquet(open_table(UNKEYED_SPEC).path).count() == 2


def test_failed_write_preserves_existing_rows(open_table, rows):
    table = open_table(UNKEYED_SPEC)
    table.replace(rows({1: 1}))
    with pytest.raises(Exception, match="outage"):
        table.replace(rows({2: 2}).withColumn("value", F.raise_error("outage")))
    assert collect_values_by_key(table.read()) == {1: 1}


def test_upserts_and_deletes_match_reference_dict_across_compactions(open_table, rows):
    table = open_table(KEYED_SPEC)
    expected = {}
    rng = random.Random(7)
    for batch_id in range(11):
        upserts = dict.fromkeys(rng.sample(range(6), 2), batch_id)
        deletes = dict.fromkeys(rng.sample(range(6), 1), 0)
        previous = expected
        expected = {
            key: value for key, value in previous.items() if key not in deletes
        } | upserts
        table.upsert(rows(upserts), batch_id, replacing=rows(deletes))
        assert collect_values_by_key(table.read()) == expected
        if batch_id % 3 == 0:
            assert collect_values_by_key(table.read(before_batch=batch_id)) == previous
    batch_dirs = list(Path(table.path).glob("batches=*"))
    assert len(batch_dirs) - len(table.superseded_folders()) <= 4


def test_time_range_read_prunes_date_partitions(open_table, rows):
    table = open_table(KEYED_SPEC)
    table.replace(rows({0: 0, 1: 1, 2: 2, 3: 3}))
    # Corrupt a partition outside the range so that the read fails unless it is pruned.
    (out_of_range_file,) = Path(table.path).glob("*/utc_date=2024-01-01/*.parquet")
    out_of_range_file.write_bytes(b"not parquet")
    assert collect_values_by_key(
        table.read(
            timestamp_literal(timestamp_at(DAY)),
            timestamp_literal(timestamp_at(2 * DAY)),
        )
    ) == {1: 1, 2: 2}


def test_expiry_is_idempotent_and_allows_subsequent_batches(open_table, rows):
    table = open_table(KEYED_SPEC)
    table.upsert(rows({0: 0, 1: 1}), 0)
    table.upsert(rows({2: 2}), 1)
    for _ in range(2):
        table.expire(timestamp_literal(timestamp_at(DAY)))
        assert collect_values_by_key(table.read()) == {2: 2}
    assert not list(Path(table.path).glob("*/utc_date=2024-01-01"))
    assert collect_values_by_key(table.read(before_batch=1)) == {}
    table.upsert(rows({3: 3}), 2)
    assert collect_values_by_key(table.read()) == {2: 2, 3: 3}
    table.expire(timestamp_literal(timestamp_at(DAY)))
    assert collect_values_by_key(table.read(before_batch=2)) == {2: 2}


def test_directories_from_previous_run_are_superseded_but_not_deleted(open_table, rows):
    open_table(UNKEYED_SPEC).replace(rows({1: 1}))
    table = open_table(UNKEYED_SPEC)
    table.replace(rows({2: 2}))
    table.replace(rows({3: 3}))
    assert collect_values_by_key(table.read()) == {3: 3}
    assert table.spark.read.parquet(table.path).count() == 1
    (superseded_dir,) = table.superseded_folders()
    assert collect_values_by_key(
        table.spark.read.parquet(f"{superseded_dir}/*.parquet")
    ) == {1: 1}


def test_sums_are_preserved_by_compaction_and_zero_sums_are_dropped(open_table, rows):
    table = open_table(
        TableSpec("sums", SCHEMA, dated_by="day", compact_after=2, summed=("value",))
    )
    for batch_id, deltas in enumerate([{0: 1, 1: 5}, {0: 2}, {1: -5, 2: 1}, {0: 4}]):
        table.append(rows(deltas), batch_id)
    assert collect_values_by_key(table.read()) == {0: 7, 2: 1}


def test_released_batches_are_deleted(open_table, rows):
    table = open_table(UNKEYED_SPEC)
    for batch_id in range(3):
        table.append(rows({batch_id: 0}), batch_id)
    table.release(1)
    assert (
        collect_values_by_key(table.read()) == {2: 0}
        and len(list(Path(table.path).rglob("*.parquet"))) == 1
    )
