"""Read the cloud provider's published IP ranges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from bucketmeter.schemas import IP_RANGES, TEXT, build_schema

# Schema of the provider's public ip-ranges.json.
PUBLISHED_RANGES = build_schema(
    prefixes=ArrayType(build_schema(ip_prefix=TEXT, region=TEXT, service=TEXT)),
    ipv6_prefixes=ArrayType(build_schema(ipv6_prefix=TEXT, region=TEXT, service=TEXT)),
)


def read_ip_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Read ``cidr``, ``region`` and ``service`` rows from the provider's ``.json`` document or from Parquet."""
    if not path.endswith(".json"):
        return spark.read.schema(IP_RANGES).parquet(path)
    raw_df = spark.read.json(path, PUBLISHED_RANGES, multiLine=True, mode="FAILFAST")
    ranges_by_family = F.array(
        *(F.col(family).cast(ArrayType(IP_RANGES)) for family in PUBLISHED_RANGES.names)
    )
    return raw_df.select(F.inline(F.flatten(F.array_compact(ranges_by_family))))
