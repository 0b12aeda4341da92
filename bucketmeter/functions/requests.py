"""Predicates for classifying requests in the access log."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_direct_request() -> Column:
    """Return whether the client accessed the store directly. Address ``-`` marks CDN traffic, billed separately."""
    return F.expr("remoteip IS NOT NULL AND remoteip != '-'")


def is_successful() -> Column:
    """Return whether the response has a 2xx HTTP status."""
    return F.expr("startswith(httpstatus, '2')")


def is_object_read() -> Column:
    """Return whether the request is a successful object GET."""
    return F.expr("operation = 'REST.GET.OBJECT'") & is_successful()
