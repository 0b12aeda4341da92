"""Builders for small test inputs. All names, addresses and requests are synthetic."""

import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bucketmeter import schemas
from bucketmeter.operators.egress import NetworkRanges
from bucketmeter.operators.workspaces import Workspaces
from bucketmeter.periods import DAY, HOUR, TimestampLike, utc
from bucketmeter.sources.tables import TABLE_SCHEMAS

GIB = 2**30
HOME_ADDRESS = "10.1.0.7"
CLOUD_ADDRESS = "10.200.0.7"
INTERNET_ADDRESS = "203.0.113.7"
RANGES = [
    {"cidr": "10.0.0.0/8", "region": "south-1"},
    {"cidr": "10.1.0.0/16", "region": "north-1"},
    {"cidr": "2001:db8:1::/48", "region": "north-1"},
]

Row = dict[str, Any]


def to_naive_utc(timestamp: TimestampLike) -> datetime:
    """Convert a timestamp to naive UTC, matching the output of ``collect_rows``."""
    return utc(timestamp).replace(tzinfo=None)


def make_arrow_table(schema: StructType, records: Iterable[Row]) -> pa.Table:
    """Build an Arrow table from dicts, filling missing fields with null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, records: Iterable[Row | tuple]
) -> DataFrame:
    """Build a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    dicts = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    return spark.createDataFrame(make_arrow_table(schema, dicts), schema)


def write_tables(output_dir: Path, **tables: list[Row]) -> str:
    """Write all of a deployment's tables as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def workspaces(spark: SparkSession, *names: str) -> Workspaces:
    return Workspaces(make_df(spark, "workspace string", [(name,) for name in names]))


def ranges(spark: SparkSession, records: Iterable[Row] = RANGES) -> NetworkRanges:
    return NetworkRanges(make_df(spark, schemas.IP_RANGES, records), "north-1")


def logs(spark: SparkSession, *requests: Row) -> DataFrame:
    return make_df(spark, schemas.ACCESS_LOGS, requests)


def make_request(
    time: TimestampLike = "2025-03-05T12:00", key: str | None = "ws/a", **fields: Any
) -> Row:
    """Build a successful GET from the internet, logged under its request date and delivered an hour later."""
    time = utc(time)
    return dict.fromkeys(schemas.LOG_FIELDS, "-") | {
        "bucket": "tenant-store",
        "requestdatetime": time.strftime("%d/%b/%Y:%H:%M:%S %z"),
        "remoteip": INTERNET_ADDRESS,
        "operation": "REST.GET.OBJECT",
        "key": key,
        "request_uri": f'"GET /{key} HTTP/1.1"',
        "httpstatus": "200",
        "bytessent": GIB,
        "objectsize": None,
        "log_date": time.date(),
        "delivered_at": time + HOUR,
        **fields,
    }


def listing(time: TimestampLike, prefix: str, **fields: Any) -> Row:
    """Build a request that lists the keys under a prefix."""
    uri = f'"GET /?list-type=2&prefix={prefix} HTTP/1.1"'
    return make_request(
        time,
        **{"key": "-", "operation": "REST.GET.BUCKET", "request_uri": uri, **fields},
    )


def format_log_line(record: Row) -> str:
    """Format a request as an object store access log line."""
    tokens = {
        name: "-" if record[name] is None else str(record[name])
        for name in schemas.LOG_FIELDS
    }
    return " ".join(
        (tokens | {"requestdatetime": f"[{tokens['requestdatetime']}]"}).values()
    )


def raw_line(record: Row) -> Row:
    """Convert a request to a row of the raw log table."""
    return {
        "log_file": f"{record['delivered_at']:%j-%H}",
        "line": format_log_line(record),
        **record,
    }


def record_id(workspace: str, sku: str, time: TimestampLike) -> str:
    return str(
        uuid.uuid5(
            uuid.NAMESPACE_DNS, "-".join((workspace, sku, utc(time).isoformat()))
        )
    )


def make_event(
    workspace: str,
    start: TimestampLike,
    quantity: float,
    sku: str = schemas.CALLS_SKU,
    length: timedelta = DAY,
    **fields: Any,
) -> Row:
    """Build a billing event row for the billing ledger."""
    start = utc(start)
    return {
        "uuid": record_id(workspace, sku, start),
        "event_start": start.isoformat(),
        "event_end": (start + length).isoformat(),
        "sku": sku,
        "workspace": workspace,
        "quantity": float(quantity),
        "message_id": 1,
        "published_at": start + length + 3 * HOUR,
        **fields,
    }


def sample(workspace: str, time: TimestampLike, rate: float, **fields: Any) -> Row:
    """Build a storage sample row for the sample ledger."""
    return {
        "uuid": record_id(workspace, schemas.STORAGE_SKU, time),
        "sample_time": utc(time).isoformat(),
        "sku": schemas.STORAGE_SKU,
        "workspace": workspace,
        "rate": float(rate),
        "message_id": 1,
        "published_at": utc(time),
        **fields,
    }


def make_inventory_object(
    snapshot_time: TimestampLike, key: str, size: int | None = GIB, **fields: Any
) -> Row:
    """Build an inventory snapshot row for one object."""
    return {
        "snapshot_time": utc(snapshot_time),
        "bucket": "tenant-store",
        "key": key,
        "size": size,
        **fields,
    }
