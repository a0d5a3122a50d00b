"""Schema registry access for Avro writer schemas."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple
from urllib.request import urlopen

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillstream.functions.avro_schema import AvroField, AvroSchema, UnsupportedSchema
from tillstream.schemas import SCHEMA_VERSION
from tillstream.sources.inputs import read_input
from tillstream.sources.tables import TableSpec
from tillstream.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Schemas are embedded in the query plan, so limit how many a job can load.
MAX_SCHEMAS = 10_000
# Stores the base schema alongside the output topic when a job falls back to it for publishing.
LOCAL_SCHEMA_VERSIONS = TableSpec("schema_versions", SCHEMA_VERSION)
# Registries assign ids in ascending order, so the base schema takes the highest unused id.
_MAX_SCHEMA_ID = 2**31 - 1

# The subject, statuses and initial schema of Avro orders. Other services depend on these.
ORDER_SUBJECT = "orders-avro-value"
ORDER_STATUSES = ("PENDING", "CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED")
_BASE_ORDER_FIELDS = {
    "orderId": "string",
    "customerId": "string",
    "quantity": "int",
    "price": {"type": "bytes", "logicalType": "decimal", "precision": 10, "scale": 2},
    "status": {"type": "enum", "name": "OrderStatus", "symbols": ORDER_STATUSES},
    "createdAt": {"type": "long", "logicalType": "timestamp-millis"},
    "updatedAt": {"type": "long", "logicalType": "timestamp-millis"},
    "version": "long",
}
BASE_ORDER_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "OrderEntity",
        "fields": [
            {"name": name, "type": avro_type}
            for name, avro_type in _BASE_ORDER_FIELDS.items()
        ],
    }
)
ORDER_FIELDS: tuple[AvroField, ...] = AvroSchema.from_json(0, BASE_ORDER_SCHEMA).fields


class SchemaVersion(NamedTuple):
    """A single schema registry entry."""

    schema_id: int
    subject: str
    schema_version: int
    schema_json: str


class SchemaRegistry:
    """A snapshot of the schema registry, with an optional ``source`` callable for reloading it."""

    def __init__(
        self,
        versions: Iterable[SchemaVersion],
        source: Callable[[], SchemaRegistry] | None = None,
    ) -> None:
        self.versions = sorted(versions)
        self._source = source
        if len(self.versions) > MAX_SCHEMAS:
            raise ValueError(f"the registry holds more than {MAX_SCHEMAS} schemas")

    @classmethod
    def from_service(cls, url: str, timeout_seconds: float = 30) -> SchemaRegistry:
        """Load a snapshot from the ``/schemas`` endpoint of a schema registry service."""
        with urlopen(f"{url.rstrip('/')}/schemas", timeout=timeout_seconds) as response:
            entries = json.load(response)
        versions = (
            SchemaVersion(s["id"], s["subject"], s["version"], s["schema"])
            for s in entries
        )
        return cls(versions, partial(cls.from_service, url, timeout_seconds))

    def reloaded(self) -> SchemaRegistry:
        """Return a fresh snapshot, or this one if it has no source."""
        return self._source() if self._source else self

    def writer_schemas(self) -> list[AvroSchema]:
        """Return the supported writer schemas. Any other schema is treated as unknown on decode."""
        supported = []
        for version in self.versions:
            try:
                supported.append(
                    AvroSchema.from_json(version.schema_id, version.schema_json)
                )
            except UnsupportedSchema as error:
                logger.warning(
                    "Records of an unsupported schema will be quarantined: %s", error
                )
        return supported

    def latest_order_schema(self) -> AvroSchema:
        """Return the writer schema for new orders. Use `for_publishing` if it might be missing."""
        latest = self._latest_order_version()
        if latest is None:
            raise LookupError(f"no schema is registered for {ORDER_SUBJECT}")
        return AvroSchema.from_json(latest.schema_id, latest.schema_json)

    def for_publishing(self, workspace: Workspace) -> SchemaRegistry:
        """Like `with_own_schemas`, but first store the base schema if no order schema exists."""
        if self.with_own_schemas(workspace)._latest_order_version() is None:
            used_ids = {version.schema_id for version in self.versions}
            free_id = next(i for i in range(_MAX_SCHEMA_ID, 0, -1) if i not in used_ids)
            base_version = SchemaVersion(free_id, ORDER_SUBJECT, 0, BASE_ORDER_SCHEMA)
            columns = (
                F.lit(value).alias(name)
                for name, value in base_version._asdict().items()
            )
            workspace.table(LOCAL_SCHEMA_VERSIONS).replace(
                workspace.spark.range(1).select(*columns)
            )
            logger.warning(
                "No order schema is registered; stored the base one as id %d", free_id
            )
        return self.with_own_schemas(workspace)

    def with_own_schemas(self, workspace: Workspace) -> SchemaRegistry:
        """Return this registry plus a workspace's `LOCAL_SCHEMA_VERSIONS`, to decode its topics."""
        table = workspace.table(LOCAL_SCHEMA_VERSIONS)
        if table.last_batch() < 0:
            return self
        versions = {
            *self.versions,
            *(SchemaVersion(*row) for row in table.read().collect()),
        }
        return SchemaRegistry(
            versions, lambda: self.reloaded().with_own_schemas(workspace)
        )

    def before_latest_order_schema(self) -> SchemaRegistry:
        """Return a snapshot without the latest order schema, as seen by an outdated consumer."""
        latest = self._latest_order_version()
        return SchemaRegistry(version for version in self.versions if version != latest)

    def _latest_order_version(self) -> SchemaVersion | None:
        order_versions = (
            version for version in self.versions if version.subject == ORDER_SUBJECT
        )
        return max(
            order_versions, key=lambda v: (v.schema_version, v.schema_id), default=None
        )


def read_registry(spark: SparkSession, data_dir: str) -> SchemaRegistry:
    """Load the registry from the data directory's ``schema_versions`` table."""
    df = read_input(spark, data_dir, "schema_versions").select(*SchemaVersion._fields)
    versions = (SchemaVersion(*row) for row in df.take(MAX_SCHEMAS + 1))
    return SchemaRegistry(versions, partial(read_registry, spark, data_dir))
