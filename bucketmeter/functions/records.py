"""ID generation and predicates for published records."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from bucketmeter.functions.times import parse_iso_timestamp
from bucketmeter.periods import DAY, MICROSECOND
from bucketmeter.schemas import CALLS_SKU


def uuid5(name: str) -> Column:
    """Return the version 5 UUID of a string in the DNS namespace (RFC 4122, section 4.3)."""
    digest = f"sha1(concat(X'{uuid.NAMESPACE_DNS.hex}', binary({name})))"
    variant = (
        f"translate(substr({digest}, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab')"
    )
    return F.expr(f"""
        concat_ws('-', substr({digest}, 1, 8), substr({digest}, 9, 4), '5' || substr({digest}, 14, 3),
                  {variant} || substr({digest}, 18, 3), substr({digest}, 21, 12))
    """)


def is_calls_event() -> Column:
    """Return whether the event has the API calls SKU."""
    return F.expr(f"sku = '{CALLS_SKU}'")


def is_daily() -> Column:
    """Return whether the event spans exactly one UTC calendar day."""
    start, end = (
        F.unix_micros(parse_iso_timestamp(column))
        for column in ("event_start", "event_end")
    )
    day_micros = DAY // MICROSECOND
    return (start % day_micros == 0) & (end - start == day_micros)
