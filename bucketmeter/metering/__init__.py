"""Jobs that persist state: metering runs, progress tracking, the ledger and the object history."""
