"""Query discovery for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from offerlens.plans import (
    curation,
    dashboard,
    demand,
    estimates,
    history,
    ingestion,
    learning,
    matching,
    salaries,
    steps,
    streams,
    upkeep,
    workflows,
)

_MODULES = (
    ingestion,
    curation,
    workflows,
    dashboard,
    salaries,
    demand,
    history,
    upkeep,
    estimates,
    matching,
    learning,
    streams,
    steps,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
