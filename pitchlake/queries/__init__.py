"""Named queries: job and report entry points that take a SparkSession and an input directory.

The directory contains either the input tables or the output of an upstream job. Queries that
publish tables also take an ``output_dir`` and never write to the input directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pitchlake.queries import (
    analysis,
    dashboard,
    folders,
    ingest,
    quality,
    streams,
    warehouse,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: member
        for module in (
            ingest,
            warehouse,
            quality,
            dashboard,
            analysis,
            streams,
            folders,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
