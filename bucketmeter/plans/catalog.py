"""Registry of batch and streaming jobs, keyed by name for the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from bucketmeter.plans import (
    billing,
    insights,
    ledger,
    logs,
    steps,
    storage,
    streams,
    traffic,
)


def _collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = _collect_public_functions(
    billing, ledger, storage, traffic, logs, insights, steps
)
STREAMS = _collect_public_functions(streams)
