"""Approximate distinct counts using fixed-size, mergeable HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**15 buckets take 32 KB and give a standard error of 0.6%.
_LOG_BUCKETS = 15


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch."""
    # Hash first to support any data type and to count empty strings, which the sketch would skip.
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), _LOG_BUCKETS)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count from a sketch, independent of row order and partitioning."""
    # Union the sketch with itself: the estimate depends on update order until a sketch is merged.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
