"""Run Python functions on the executors, exchanging data as Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 10_000
_BATCH_BYTES = 8 * 2**20


def expand_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    output_ddl: str,
) -> DataFrame:
    """Flat-map each row to one row per tuple that ``func`` yields for its ``input_cols`` values.

    Tuple values are appended as the columns declared in ``output_ddl``. Results are streamed in
    bounded batches, so a single row may expand to more data than fits in memory.
    """
    added_schema = StructType.fromDDL(output_ddl)
    added_fields = list(to_arrow_schema(added_schema))

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            input_rows = zip(*(batch.column(name).to_pylist() for name in input_cols))
            results = (
                (index, *result)
                for index, row in enumerate(input_rows)
                for result in func(*row)
            )
            for chunk in _chunks(results):
                row_indices, *columns = zip(*chunk)
                expanded = batch.take(pa.array(row_indices))
                for field, values in zip(added_fields, columns):
                    expanded = expanded.append_column(
                        field, pa.array(values, field.type)
                    )
                yield expanded

    return df.mapInArrow(
        expand_batches, StructType(df.schema.fields + added_schema.fields)
    )


def for_each_row(df: DataFrame, action: Callable[..., None]) -> None:
    """Call ``action`` with the values of each row. Task retries may repeat calls."""

    def run_action(*values) -> Iterable[tuple]:
        action(*values)
        return ()

    expand_rows(df, run_action, df.columns, "done boolean").collect()


def map_partitions(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], output_ddl: str
) -> DataFrame:
    """Apply ``func`` to each non-empty partition. The caller must ensure each fits in memory."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            yield from func(pa.Table.from_batches(buffered_batches)).to_batches()

    return df.mapInArrow(process_partition, output_ddl)


def _chunks(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    chunk, chunk_bytes = [], 0
    for row in rows:
        chunk.append(row)
        chunk_bytes += sum(len(value) for value in row if isinstance(value, bytes))
        if len(chunk) == _BATCH_ROWS or chunk_bytes >= _BATCH_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk
