"""Query registry for looking up and running a query by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartload.plans import (
    catalog,
    insights,
    landing,
    loads,
    merges,
    profiles,
    quality,
    streams,
    tables,
    time_travel,
    workbooks,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    loads,
    merges,
    time_travel,
    tables,
    catalog,
    landing,
    workbooks,
    profiles,
    quality,
    insights,
    streams,
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
