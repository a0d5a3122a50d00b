"""Change data capture (CDC) for the orders table: parsing, history and current state."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillstream.functions.clock import HOUR, floor_time, try_from_millis
from tillstream.functions.evaluation import pushdown_barrier
from tillstream.functions.strict_json import NUMBER, OBJECT, STRING, JsonSchema
from tillstream.operators.groups import first_per_key, with_group_totals
from tillstream.operators.json_ingest import ORDER_SHAPE, with_order
from tillstream.operators.ordered import next_value, running_count, with_window_measures
from tillstream.schemas import LARGE_SALES_TYPE, POSITION_COLUMNS, SALES_TYPE
from tillstream.sources.scratch import checkpoint_dataframe, stage_to_parquet

SNAPSHOT = "r"
CREATE = "c"
UPDATE = "u"
DELETE = "d"
OPERATIONS = (SNAPSHOT, CREATE, UPDATE, DELETE)
CANCELLED = "CANCELLED"

STATE_COLUMNS = ("customer_id", "quantity", "price", "status")
CHANGE_SORT_COLUMNS = ("changed_at", *POSITION_COLUMNS)

_ENVELOPE = JsonSchema(
    {"before": OBJECT, "after": OBJECT, "source": OBJECT, "op": STRING, "ts_ms": NUMBER}
)


def parse_change_feed(records: DataFrame) -> DataFrame:
    """Parse CDC records, adding ``record_type`` and, for valid changes, the change fields.

    The types are 'change', 'tombstone' and 'invalid'. Deletes are read from the ``before``
    image and all other changes from the ``after`` image; the record key is never trusted.
    """
    envelope = _ENVELOPE.fields("_envelope")
    op = envelope.string("op")
    row_image = F.when(op == DELETE, envelope.nested("before")).otherwise(
        envelope.nested("after")
    )
    with_envelope = records.withColumn(
        "_envelope", pushdown_barrier(_ENVELOPE.read(F.col("record_value")))
    )
    validated = with_order(
        with_envelope, ORDER_SHAPE.read_nested(row_image), F.lit(False)
    ).withColumn(
        "_changed_at", try_from_millis(envelope.unquoted("ts_ms").try_cast("bigint"))
    )
    is_change = (
        op.isin(*OPERATIONS) & F.isnotnull("_changed_at") & F.isnull("reject_reason")
    )
    record_type = (
        F.when(F.isnull("record_value"), "tombstone")
        .when(is_change, "change")
        .otherwise("invalid")
    )
    change = F.struct(
        op.alias("op"),
        F.col("_changed_at").alias("changed_at"),
        *(f"order.{name}" for name in ("order_id", *STATE_COLUMNS)),
    )
    classified = validated.withColumns(
        {"record_type": record_type, "_change": F.when(is_change, change)}
    )
    return classified.select(*records.columns, "record_type", "_change.*")


def validate_changes(parsed: DataFrame) -> DataFrame:
    """Set ``reject_reason`` on invalid records and replace valid payloads with a ``change_id``.

    The id is a hash of the payload, so all replays of a change share the same id.
    """
    payload = F.col("record_value")
    record_type = F.col("record_type")
    return parsed.withColumns(
        {
            "change_id": F.when(record_type == "change", F.unhex(F.sha2(payload, 256))),
            "record_value": F.when(record_type == "invalid", payload),
            "reject_reason": F.when(record_type == "invalid", record_type),
        }
    )


def usable_changes(checked: DataFrame, *further_columns: str) -> DataFrame:
    """Select the changes from `validate_changes`, dropping tombstones and invalid records."""
    columns = [
        "change_id",
        "order_id",
        "op",
        *STATE_COLUMNS,
        *CHANGE_SORT_COLUMNS,
        *further_columns,
    ]
    return checked.where(F.col("record_type") == "change").select(*columns)


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate by ``change_id``, keeping the first record by partition and offset."""
    value_columns = changes.drop("change_id").columns
    return first_per_key(changes, ["change_id"], POSITION_COLUMNS, value_columns)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes at each order's latest change timestamp.

    Older changes are permanently superseded. Ties are kept because a duplicate of the last change
    may still arrive at an earlier position and alter the tie-break. Duplicates share an order id
    and timestamp, so deduplication can run after filtering. The input is read more than once:
    cache it if it is expensive to compute.
    """
    with_max_time = with_group_totals(changes, ["order_id"], _last=F.max("changed_at"))
    latest = with_max_time.where(F.col("changed_at") == F.col("_last")).drop("_last")
    return deduplicate_changes(stage_to_parquet(latest))


def track_order_updates(changes: DataFrame) -> DataFrame:
    """Emit each affected order's latest change ``before`` and ``after`` a streaming micro-batch.

    State holds only an order's `latest_changes`, so the cost of a batch does not grow with history.
    Spark creates new pandas objects for every order and column, which costs far more than the merge
    itself. Each change is therefore serialized into one column, and the result is returned as a
    single pandas block.
    """
    output_columns = pd.Index(["order_id", "before", "after"])

    def parse_change(line: str) -> tuple[int, int, int, str, str]:
        changed_at, partition, offset, change_id, payload = line.split(" ", 4)
        return int(changed_at), int(partition), int(offset), change_id, payload

    def apply_changes(
        key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_changes = (
            [tuple(change) for change in state.get[0]] if state.exists else []
        )
        new_changes = [
            parse_change(line) for pdf in batches for _, line in pdf.to_numpy()
        ]
        sorted_changes = sorted(stored_changes + new_changes)
        changes_by_id: dict[str, tuple] = {}
        for change in sorted_changes:
            if change[0] == sorted_changes[-1][0]:
                changes_by_id.setdefault(change[3], change)
        latest = list(changes_by_id.values())
        state.update((latest,))
        before = stored_changes[-1][4] if stored_changes else None
        after = latest[-1][4]
        yield pd.DataFrame(
            [[*key, before, after]], columns=output_columns, dtype=object
        )

    changed_at = F.unix_micros("changed_at").alias("at")
    payload = F.to_json(F.struct("op", *STATE_COLUMNS, changed_at))
    # Null positions sort first, matching Spark's null ordering.
    position = (F.coalesce(name, F.lit(-1)) for name in POSITION_COLUMNS)
    serialized_change = F.concat_ws(
        " ", changed_at, *position, F.hex("change_id"), payload
    )
    updates = (
        changes.select("order_id", serialized_change.alias("change"))
        .groupBy("order_id")
        .applyInPandasWithState(
            apply_changes,
            "order_id string, before string, after string",
            "latest array<struct<at: long, part: int, offset: long, id: string, content: string>>",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    payload_schema = (
        f"op string, {changes.select(*STATE_COLUMNS).schema.toDDL()}, at bigint"
    )
    return updates.withColumns(
        {side: F.from_json(side, payload_schema) for side in ("before", "after")}
    )


def select_existing_orders(updates: DataFrame, side: str) -> DataFrame:
    """Select the orders that exist on the 'before' or 'after' side of `track_order_updates`."""
    existing = updates.select("order_id", f"{side}.*").where(F.col("op") != DELETE)
    return existing.select(
        "order_id", *STATE_COLUMNS, F.timestamp_micros("at").alias("changed_at")
    )


def compute_net_sales_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute each customer's change in order count and net sales, excluding cancelled orders."""
    deltas = before.select(
        "customer_id", "status", F.lit(-1).alias("orders"), -F.col("price")
    )
    deltas = after.select(
        "customer_id", "status", F.lit(1).alias("orders"), "price"
    ).union(deltas)
    return (
        deltas.where(F.col("status") != CANCELLED)
        .groupBy("customer_id")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("price").cast(SALES_TYPE).alias("net_sales"),
        )
    )


def build_order_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per order state and its validity interval."""
    numbered = with_window_measures(
        checkpoint_dataframe(deduplicate_changes(changes).drop("change_id")),
        ["order_id"],
        CHANGE_SORT_COLUMNS,
        change_no=running_count(),
        valid_to=next_value(F.col("changed_at")),
    )
    return numbered.where(F.col("op") != DELETE).select(
        "order_id",
        "change_no",
        *STATE_COLUMNS,
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def find_change_gaps(parsed: DataFrame) -> DataFrame:
    """Find changes inconsistent with the order's previous change, which suggests a missing event.

    ``finding`` is 'lost_create' for an update or delete of an order that was deleted or never seen,
    'lost_delete' for a create of an existing order, and 'lost_update' when the ``before`` image
    differs from the previous state. ``lost_after`` is null for an order's first change.
    """
    with_envelope = parsed.withColumn(
        "_envelope", _ENVELOPE.read(F.col("record_value"))
    )
    before_image = ORDER_SHAPE.read_nested(
        _ENVELOPE.fields("_envelope").nested("before")
    )
    before_state = F.when(
        F.isnull("reject_reason"), F.struct(*(f"order.{c}" for c in STATE_COLUMNS))
    )
    validated = validate_changes(
        with_order(with_envelope, before_image, F.lit(False)).withColumn(
            "before", before_state
        )
    )
    changes = checkpoint_dataframe(
        deduplicate_changes(usable_changes(validated, "before")).drop("change_id")
    )

    next_change = next_value(F.struct("op", "before", *CHANGE_SORT_COLUMNS))
    with_next = with_window_measures(
        changes,
        ["order_id"],
        CHANGE_SORT_COLUMNS,
        next=next_change,
        place=running_count(),
    )
    is_deleted = F.col("op") == DELETE
    next_requires_order = F.col("next.op").isin(UPDATE, DELETE)
    finding = (
        F.when(is_deleted, F.when(next_requires_order, "lost_create"))
        .when(F.col("next.op") == CREATE, "lost_delete")
        .when(
            next_requires_order & (F.col("next.before") != F.struct(*STATE_COLUMNS)),
            "lost_update",
        )
    )
    gaps = with_next.where(finding.isNotNull()).select(
        *(f"next.{name}" for name in POSITION_COLUMNS),
        "order_id",
        F.col("changed_at").alias("lost_after"),
        F.col("next.changed_at").alias("lost_before"),
        finding.alias("finding"),
    )
    orphan_changes = with_next.where(
        (F.col("place") == 1) & F.col("op").isin(UPDATE, DELETE)
    )
    return gaps.union(
        orphan_changes.select(
            *POSITION_COLUMNS,
            "order_id",
            F.lit(None),
            "changed_at",
            F.lit("lost_create"),
        )
    )


def compute_status_backlog(history: DataFrame) -> DataFrame:
    """Compute the hourly order entries, exits and end-of-hour backlog for each status."""
    status_events = history.select(
        "status",
        "price",
        F.posexplode(F.array("valid_from", "valid_to")).alias("is_exit", "at"),
    ).where(F.isnotnull("at"))
    is_exit = F.col("is_exit") == 1
    hourly_totals = status_events.groupBy(
        "status", floor_time("at", HOUR).alias("window_start")
    ).agg(
        F.count_if(~is_exit).alias("entered_count"),
        F.count_if(is_exit).alias("left_count"),
        F.sum(F.when(is_exit, -F.col("price")).otherwise(F.col("price"))).alias(
            "sales_change"
        ),
    )
    # Window partitions stay small: each status has one row per hour, regardless of order volume.
    running_window = Window.partitionBy("status").orderBy("window_start")
    return hourly_totals.withColumns(
        {
            "standing_count": F.sum(F.col("entered_count") - F.col("left_count")).over(
                running_window
            ),
            "standing_sales": F.sum("sales_change")
            .over(running_window)
            .cast(LARGE_SALES_TYPE),
        }
    ).drop("sales_change")
