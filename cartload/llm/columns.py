"""Helpers for adding columns to DataFrames with arbitrary schemas."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cartload.operators.joins import lookup
from cartload.runtime.frames import unique_column_name

# An Arrow batch has 10,000 rows. Limit how many bytes are converted to Python objects at a time.
_SLICE_BYTES = 2**20


def apply_batch_udf(
    func: Callable[..., Iterable], return_type: str, *inputs: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes a list per text input and returns a value per row."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        results = [
            pa.array(list(func(*columns)), arrow_type)
            for columns in iter_slices(*arrays)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(process_batch, data_type).asNondeterministic()(*inputs)


def iter_slices(*arrays: pa.Array, size: int = _SLICE_BYTES) -> Iterator[list[list]]:
    """Yield batch columns as lists, in slices of about ``size`` bytes of the first (text) column."""
    end_offsets = np.cumsum(pc.binary_length(arrays[0]).fill_null(0).to_numpy())
    _, starts = np.unique(end_offsets // size, return_index=True)
    for start, stop in pairwise([*starts, len(end_offsets)]):
        yield [array[start:stop].to_pylist() for array in arrays]


def with_fields(df: DataFrame, struct_col: Column, **aliases: str) -> DataFrame:
    """Evaluate a struct once and extract fields as columns, given as ``field="column_name"``."""
    temp_col = unique_column_name("result", df)
    fields = {alias: F.col(temp_col)[field] for field, alias in aliases.items()}
    return df.withColumn(temp_col, struct_col).withColumns(fields).drop(temp_col)


def join_on(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    how: str = "left",
    join_func: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Join each row of ``df`` to the ``lookup_df`` row whose first column equals ``join_key``.

    The remaining lookup columns are added. For a null-safe join, wrap both keys in a struct.
    """
    temp_col = unique_column_name("key", df, lookup_df)
    value_cols = lookup_df.columns[1:]
    keyed_df = df.withColumn(temp_col, join_key).drop(*value_cols)
    return join_func(
        keyed_df, lookup_df.toDF(temp_col, *value_cols), temp_col, how
    ).drop(temp_col)
