"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans import estimates, gold, ingest, monitors, reports, serving

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return the public functions of the plan modules, keyed by name, in pipeline order."""
    return {
        name: member
        for module in (ingest, gold, serving, monitors, reports, estimates)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
