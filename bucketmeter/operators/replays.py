"""Deduplicate replayed records. Rebilling a period emits the same record IDs, possibly with new values."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KeepStrategy = Literal["first", "latest"]

EVENT_VALUE_COLUMNS = ("workspace", "sku", "event_start", "event_end", "quantity")

_PUBLISH_ORDER = ("published_at", "message_id")


def deduplicate_messages(
    messages: DataFrame, keep: KeepStrategy = "first", **extra_aggs: Column
) -> DataFrame:
    """Return the first or latest message per ``uuid`` in publish order, plus any aggregates in ``extra_aggs``.

    Uses an aggregate instead of a window, so a heavily replayed ID is reduced map-side before the shuffle.
    """
    if keep not in ("first", "latest"):
        raise ValueError(f"keep the 'first' or the 'latest' message, not {keep!r}")
    columns = [name for name in messages.columns if name not in extra_aggs]
    value_columns = [name for name in columns if name not in ("uuid", *_PUBLISH_ORDER)]
    agg_func = F.min if keep == "first" else F.max
    aggregates = {
        "chosen": agg_func(F.struct(*_PUBLISH_ORDER, *value_columns))
    } | extra_aggs
    return (
        messages.groupBy("uuid")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .selectExpr(
            *(name if name == "uuid" else f"chosen.{name}" for name in columns),
            *extra_aggs,
        )
    )


def get_billable_records(messages: DataFrame, *columns: str) -> DataFrame:
    """Return the billable records: the first message for each ID.

    Catalyst cannot prune fields of the aggregated struct, so callers that need only some ``columns`` should list them.
    """
    return deduplicate_messages(
        messages.select("uuid", *_PUBLISH_ORDER, *columns) if columns else messages,
        "first",
    )


def anti_join_by_uuid(records: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the records whose ``uuid`` is not in ``excluded``."""
    return records.join(excluded.select("uuid"), "uuid", "left_anti")
