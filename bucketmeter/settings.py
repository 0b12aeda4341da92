"""Deployment-specific configuration."""

from dataclasses import dataclass
from datetime import timedelta

from bucketmeter.periods import DELIVERY_GRACE_PERIOD


@dataclass(frozen=True)
class Settings:
    """Configuration for the shared bucket, tenant access points and accounting rules.

    Attributes:
        bucket: The bucket shared by all workspaces.
        name_prefix: The common prefix of workspace access point names.
        home_region: The cloud region that hosts the bucket.
        strict: Use exact accounting, in which nothing is billed twice or to a workspace with a
            similar name. See the README for how the two rule sets differ.
        allowance: The grace period for late-arriving logs after an interval ends.
    """

    bucket: str = "tenant-store"
    name_prefix: str = "lab-prod-k7-"
    home_region: str = "north-1"
    strict: bool = False
    allowance: timedelta = DELIVERY_GRACE_PERIOD


DEFAULTS = Settings()
