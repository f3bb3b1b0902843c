"""Named queries that run a job or analysis on a directory of tables and return the result.

Every query takes ``(spark, data_dir)``. Queries that write data also take an ``output`` directory,
which defaults to a new directory under ``spark.checkpoint.dir``. Queries that depend on registry
codes also take ``settings``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rollcall.queries import (
    archives,
    estimates,
    extract_steps,
    health,
    histories,
    identity,
    quality,
    reconcile_steps,
    reconciliation,
    reports,
    requests,
    streams,
)

MODULES = (
    requests,
    reconciliation,
    reports,
    archives,
    health,
    histories,
    quality,
    streams,
    identity,
    estimates,
    extract_steps,
    reconcile_steps,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries (the public functions defined in ``MODULES``), keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
