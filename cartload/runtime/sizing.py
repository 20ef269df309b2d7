"""Size estimates that let small inputs skip safeguards needed only at scale."""

import math

from pyspark.sql import DataFrame

# Compressed bytes (about a million rows) that one task can process without becoming a straggler.
ONE_TASK_BYTES = 16 * 2**20

# Plan nodes whose output can be any multiple of their input, e.g. reading the files in a listing.
_EXPANDING_PLAN_NODES = ("Generate", "MapInArrow", "MapInPandas")


def input_bytes(df: DataFrame) -> float:
    """Return the size of the source files and cached data, or infinity if the plan expands them."""
    return _input_bytes(df.select("*")._jdf.queryExecution().withCachedData())


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the DataFrame is small enough that skew does not matter."""
    return input_bytes(df) <= ONE_TASK_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's total input is within the session's broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return input_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def _input_bytes(node) -> float:
    if node.nodeName() in _EXPANDING_PLAN_NODES:
        return math.inf
    children = node.children()
    if children.isEmpty():
        return int(node.stats().sizeInBytes())
    return sum(_input_bytes(children.apply(index)) for index in range(children.size()))
