"""Convert measured quantities into the records that billing consumes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketmeter.functions.quantities import bytes_to_gib, round_six_decimals
from bucketmeter.functions.records import uuid5
from bucketmeter.functions.times import format_iso_timestamp
from bucketmeter.schemas import EVENTS, SAMPLES, STORAGE_SKU, RecordKind


def with_record_id(df: DataFrame, time_column: str) -> DataFrame:
    """Add a deterministic ``uuid`` from workspace, SKU and timestamp string, so rebilling yields the same ID."""
    return df.withColumn(
        "uuid", uuid5(f"concat_ws('-', workspace, sku, {time_column})")
    )


def to_billing_events(quantities: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert rows of workspace, interval bounds, SKU and quantity to events, appending the ``keep`` columns."""
    fields = {
        "event_start": format_iso_timestamp("interval_start"),
        "event_end": format_iso_timestamp("interval_end"),
        "quantity": round_six_decimals(F.col("quantity")),
    }
    return _select_record_columns(quantities.withColumns(fields), EVENTS, keep)


def to_rate_samples(sizes: DataFrame) -> DataFrame:
    """Convert rows of ``workspace``, ``snapshot_time`` and ``bytes`` to storage samples."""
    fields = {
        "sample_time": format_iso_timestamp("snapshot_time"),
        "sku": F.lit(STORAGE_SKU),
        "rate": round_six_decimals(bytes_to_gib("bytes")),
    }
    return _select_record_columns(sizes.withColumns(fields), SAMPLES, ())


def _select_record_columns(
    df: DataFrame, kind: RecordKind, keep: Sequence[str]
) -> DataFrame:
    # Usage is billed at the workspace level, so ``user`` is always null.
    df = with_record_id(df, kind.time_column).withColumn("user", F.expr("string(NULL)"))
    return df.select(*kind.schema.names, *keep)
