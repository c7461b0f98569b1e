"""Registry of named queries for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerloom.plans import (
    controls,
    extracts,
    ledger,
    listings,
    payables,
    predictions,
    snapshots,
    streams,
    summaries,
    workbooks,
)

_QUERY_MODULES = (
    summaries,
    ledger,
    controls,
    extracts,
    workbooks,
    listings,
    snapshots,
    payables,
    streams,
    predictions,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
