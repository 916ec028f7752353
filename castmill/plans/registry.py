"""Registry of plan functions, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from castmill.plans import (
    analytics,
    changes,
    ingest,
    quality,
    refresh,
    steps,
    streams,
    warehouse,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (
        refresh,
        ingest,
        warehouse,
        quality,
        changes,
        streams,
        analytics,
        steps,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
