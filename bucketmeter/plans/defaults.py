"""The default billing period for jobs."""

START = "2025-03-01"
END = "2025-04-01"
# The earliest time at which the whole period can be billed.
CLOCK = "2025-04-01T03:00:01"
