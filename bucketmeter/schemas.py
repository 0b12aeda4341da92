"""Explicit schemas for all inputs and records, plus the billing SKUs. Schema inference is never used."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The fields of a server access log record, in the order in which they are logged.
LOG_RECORD = build_schema(
    bucket_owner=TEXT,
    bucket=TEXT,
    requestdatetime=TEXT,
    remoteip=TEXT,
    requester=TEXT,
    requestid=TEXT,
    operation=TEXT,
    key=TEXT,
    request_uri=TEXT,
    httpstatus=TEXT,
    errorcode=TEXT,
    bytessent=LONG,
    objectsize=LONG,
    totaltime=TEXT,
    turnaroundtime=TEXT,
    referrer=TEXT,
    useragent=TEXT,
    versionid=TEXT,
    hostid=TEXT,
    sigv=TEXT,
    ciphersuite=TEXT,
    authtype=TEXT,
    endpoint=TEXT,
    tlsversion=TEXT,
    accesspointarn=TEXT,
)
LOG_FIELDS = tuple(LOG_RECORD.names)
BILLED_FIELDS = ("requestdatetime", "remoteip", "key", "request_uri", "bytessent")

LOG_TABLE = build_schema(LOG_RECORD, log_date=DATE)
ACCESS_LOGS = build_schema(LOG_TABLE, delivered_at=TIMESTAMP)
# Ingestion output. Raw text is kept only for malformed lines. The last two columns are partition columns.
INGESTED_LOGS = build_schema(
    LOG_RECORD,
    delivered_at=TIMESTAMP,
    log_file=TEXT,
    line=TEXT,
    is_valid=BooleanType(),
    log_date=DATE,
)
RAW_LOGS = build_schema(log_file=TEXT, log_date=DATE, delivered_at=TIMESTAMP, line=TEXT)

ACCESS_POINT = build_schema(bucket=TEXT, name=TEXT)
ACCESS_POINT_PAGES = build_schema(
    page_id=LONG, access_point_list=ArrayType(ACCESS_POINT), next_token=TEXT
)

LISTING_ENTRY = build_schema(
    key=TEXT, size=LONG, last_modified=TIMESTAMP, etag=TEXT, storage_class=TEXT
)
LISTING_PAGES = build_schema(
    page_id=LONG, bucket=TEXT, contents=ArrayType(LISTING_ENTRY), next_token=TEXT
)
OBJECTS = build_schema(build_schema(bucket=TEXT), LISTING_ENTRY)
OBJECT_INVENTORY = build_schema(build_schema(snapshot_time=TIMESTAMP), OBJECTS)

IP_RANGES = build_schema(cidr=TEXT, region=TEXT, service=TEXT)
BILLING_REQUESTS = build_schema(
    request_id=LONG,
    workspace=TEXT,
    bucket_name=TEXT,
    interval_start=TIMESTAMP,
    interval_end=TIMESTAMP,
)

# Supported billing SKUs. A transfer SKU is the prefix followed by an egress class.
CALLS_SKU = "AWS-S3-API-CALLS"
STORAGE_SKU = "AWS-S3-STORAGE"
TRANSFER_SKU_PREFIX = "AWS-S3-DATA-TRANSFER-OUT-"
EGRESS_CLASSES = ("REGION", "INTERREGION", "INTERNET")


@dataclass(frozen=True)
class RecordKind:
    """A published record type: either an event (usage over an interval) or a sample (a point-in-time measurement)."""

    name: str
    topic: str
    schema: StructType
    time_column: str
    amount_column: str

    @property
    def ledger_schema(self) -> StructType:
        """The record schema as seen by consumers, including the message ID and publish time."""
        return build_schema(self.schema, message_id=LONG, published_at=TIMESTAMP)


EVENTS = RecordKind(
    name="event",
    topic="billing-events",
    schema=build_schema(
        uuid=TEXT,
        event_start=TEXT,
        event_end=TEXT,
        sku=TEXT,
        user=TEXT,
        workspace=TEXT,
        quantity=DOUBLE,
    ),
    time_column="event_start",
    amount_column="quantity",
)
SAMPLES = RecordKind(
    name="sample",
    topic="billing-events-consumption-rate-samples",
    schema=build_schema(
        uuid=TEXT, sample_time=TEXT, sku=TEXT, user=TEXT, workspace=TEXT, rate=DOUBLE
    ),
    time_column="sample_time",
    amount_column="rate",
)
