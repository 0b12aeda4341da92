"""Read exported listings of the account's access points and bucket objects.

JSON exports contain one storage API response page per line and use the API's field names.
A malformed file fails the read, because skipping it would silently under-bill.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from bucketmeter.schemas import (
    ACCESS_POINT,
    LISTING_ENTRY,
    LONG,
    OBJECTS,
    TEXT,
    TIMESTAMP,
    build_schema,
)

ACCESS_POINT_RESPONSE = build_schema(
    AccessPointList=ArrayType(build_schema(Bucket=TEXT, Name=TEXT)), NextToken=TEXT
)
LISTING_RESPONSE = build_schema(
    Name=TEXT,
    Contents=ArrayType(
        build_schema(
            Key=TEXT, Size=LONG, LastModified=TIMESTAMP, ETag=TEXT, StorageClass=TEXT
        )
    ),
    NextContinuationToken=TEXT,
)

LISTING_FORMATS = ("json", "csv", "parquet")

# Use RFC 4180 quoting and preserve whitespace, since object keys may contain any character.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def flatten_access_points(pages: DataFrame) -> DataFrame:
    """Explode ``access_point_list`` into ``bucket`` and ``name`` rows, dropping those where either is null."""
    return pages.select(F.inline("access_point_list")).filter(
        "bucket IS NOT NULL AND name IS NOT NULL"
    )


def flatten_listing(pages: DataFrame) -> DataFrame:
    """Explode ``contents`` into one row per object, skipping empty pages and entries with a null key."""
    return pages.select("bucket", F.inline("contents")).filter("key IS NOT NULL")


def read_access_points(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``bucket`` and ``name`` of each access point from the JSON pages at ``path``."""
    responses = spark.read.json(path, ACCESS_POINT_RESPONSE, mode="FAILFAST")
    entries = F.col("AccessPointList").cast(ArrayType(ACCESS_POINT))
    return flatten_access_points(responses.select(entries.alias("access_point_list")))


def check_listing_format(file_format: str) -> None:
    """Raise ``ValueError`` if ``file_format`` is not a supported listing format."""
    if file_format not in LISTING_FORMATS:
        raise ValueError(
            f"unknown listing format {file_format!r}; use one of {', '.join(LISTING_FORMATS)}"
        )


def read_object_inventory(
    spark: SparkSession, path: str, file_format: str = "json"
) -> DataFrame:
    """Read one row per object from JSON response pages or a flat CSV or Parquet export."""
    check_listing_format(file_format)
    if file_format == "parquet":
        objects = spark.read.schema(OBJECTS).parquet(path)
    elif file_format == "csv":
        objects = spark.read.options(**CSV_OPTIONS).csv(
            path, OBJECTS, mode="FAILFAST", enforceSchema=False
        )
        # CSV cannot distinguish empty keys from nulls. Every exported row is an object, so treat null keys as empty.
        objects = objects.fillna({"key": ""})
    else:
        responses = spark.read.json(path, LISTING_RESPONSE, mode="FAILFAST")
        entries = F.col("Contents").cast(ArrayType(LISTING_ENTRY))
        objects = responses.select(F.col("Name").alias("bucket"), F.inline(entries))
    return objects.filter("key IS NOT NULL")
