"""Catalog for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarterbook.queries import (
    accounts,
    discovery,
    exports,
    files,
    history,
    ingest,
    models,
    quality,
    reports,
    streams,
    transform,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    discovery,
    files,
    ingest,
    transform,
    exports,
    warehouse,
    reports,
    history,
    accounts,
    quality,
    streams,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the ``TOPICS`` modules by name, in pipeline stage order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
