"""Usage metering for tenants that share an object-storage bucket, built on PySpark."""

from bucketmeter.periods import Intervals
from bucketmeter.settings import Settings

__all__ = ["Intervals", "Settings"]
__version__ = "0.1.0"
