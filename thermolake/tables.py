"""Table specifications: the warehouse schema in one place.

Each spec gives the typed columns of a stored table, which of them are
required, the UTF-8 byte limit of bounded text columns, load defaults and the
layout key. The loaders, the schema check and the DDL all read from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    required: bool = True
    max_bytes: int | None = None
    default: str | None = None  # SQL expression used when a load omits it


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    layout_key: str = "id"
    generated: tuple[str, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.type}" for c in self.columns)


# The star schema as the warehouse stores it. Text limits are bytes.
READING = TableSpec(
    "reading",
    (
        Column("id", "bigint"),
        Column("guid", "string", max_bytes=36),
        Column("ts", "bigint"),
        Column("temp", "decimal(5,2)"),
        Column("created", "timestamp_ntz", required=False, default="localtimestamp()"),
    ),
    layout_key="ts",
    generated=("id",),
)

SENSOR_SITE = TableSpec(
    "sensor_site",
    (
        Column("id", "bigint"),
        Column("long", "decimal(10,7)"),
        Column("lat", "decimal(10,7)"),
        Column("description", "string", required=False, max_bytes=256),
    ),
)

SERVICE_EVENT = TableSpec(
    "service_event",
    (
        Column("id", "bigint"),
        Column("serviced", "bigint"),
        Column("action", "string", max_bytes=20),
        Column("technician_id", "int"),
        Column("notes", "string", required=False, max_bytes=256),
    ),
)

SENSOR_DEVICE = TableSpec(
    "sensor_device",
    (
        Column("id", "bigint"),
        Column("guid", "string", max_bytes=36),
        Column("mac", "string", max_bytes=18),
        Column("sku", "string", max_bytes=18),
        Column("upc", "string", max_bytes=12),
        Column("active", "boolean", required=False, default="true"),
        Column("notes", "string", required=False, max_bytes=256),
    ),
)

MAKER = TableSpec(
    "maker",
    (
        Column("id", "bigint"),
        Column("name", "string", max_bytes=100),
        Column("website", "string", max_bytes=100),
        Column("notes", "string", required=False, max_bytes=256),
    ),
)

SENSOR_LINK = TableSpec(
    "sensor_link",
    (
        Column("id", "bigint"),
        Column("sensor_id", "bigint"),
        Column("manufacturer_id", "bigint"),
        Column("location_id", "bigint"),
        Column("history_id", "bigint"),
        Column("message_guid", "string", max_bytes=36),
    ),
    generated=("id",),
)

STAR_TABLES = (SENSOR_DEVICE, SENSOR_SITE, SERVICE_EVENT, MAKER, SENSOR_LINK)

# The warehouse's own names for the star tables, used by the load report.
WAREHOUSE_NAMES = {
    "sensor_device": "sensor",
    "sensor_site": "location",
    "service_event": "history",
    "maker": "manufacturer",
    "sensor_link": "sensors",
    "reading": "message",
}

LOAD_ERROR_DDL = (
    "starttime timestamp_ntz, table_name string, file string, pos bigint, "
    "record string, problems array<struct<column_name:string,raw_value:string,reason:string>>"
)

# The stages a delivery-log row can stand for.
STAGING, LOADING = "staging", "loading"

DELIVERY_ENTRY_DDL = (
    "logged_at timestamp_ntz, stage string, batch_id bigint, file string, "
    "records bigint, rejected bigint, status string"
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))
