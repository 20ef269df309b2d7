"""Shuffle billions of small integer records as a few compressed blocks (parcels).

Shuffling a row costs about twenty bytes and a microsecond. Records for the same partition are
therefore sorted by key and packed together, which reduces each to a few bytes.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartload.runtime.frames import union_by_name

# Fibonacci hashing: 2**64 divided by the golden ratio spreads consecutive keys evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RECORDS_PER_BATCH = 2**19
_VALUES_PER_BATCH = 2**20
# Stable sort merges presorted runs, which is only faster when there are few of them.
_RUN_COUNT_THRESHOLD = 8

Batches = Iterator[pa.RecordBatch]


def shuffle_and_sum_by_key(
    sources: Iterable[tuple[DataFrame, Callable[[Batches], Iterable[np.ndarray]]]],
    column_names: Sequence[str],
    num_shards: int,
) -> DataFrame:
    """Extract records from each (DataFrame, extractor) source and sum them by key.

    Extractors yield matrices with one row of keys and one row per value field, all named by
    ``column_names``. After the shuffle, each task holds one shard's distinct keys in memory.
    """

    def map_partition(extract_records: Callable, batches: Batches) -> Batches:
        for records in partial_sum_by_key(extract_records(batches)):
            partitions = partition_keys(records[0], num_shards)
            shard_ids, payloads = zip(
                *((shard, pack(*records[:, indices])) for shard, indices in partitions)
            )
            yield pa.record_batch(
                {"shard": pa.array(shard_ids, pa.int32()), "parcel": pa.array(payloads)}
            )

    def reduce_partition(batches: Batches) -> Batches:
        unpacked = (
            unpack(payload.as_py()) for batch in batches for payload in batch["parcel"]
        )
        totals = np.empty((len(column_names), 0), np.int64)
        for records in partial_sum_by_key(unpacked):
            totals = _sum_by_key([totals, records])
        yield from pa.table(list(totals), list(column_names)).to_batches(
            max_chunksize=2**16
        )

    shuffled_df = union_by_name(
        df.mapInArrow(
            partial(map_partition, extract_records), "shard int, parcel binary"
        )
        for df, extract_records in sources
    ).repartitionById(num_shards, "shard")
    return shuffled_df.mapInArrow(
        reduce_partition, ", ".join(f"{name} bigint" for name in column_names)
    )


def partition_keys(
    sorted_keys: np.ndarray, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition keys, yielding each non-empty shard and its key indices in ascending order."""
    shard_ids = (
        sorted_keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)
    ) % np.uint64(num_shards)
    shard_ids = shard_ids.astype(np.min_scalar_type(num_shards))
    order = np.argsort(shard_ids, kind="stable")
    boundaries = np.flatnonzero(np.diff(shard_ids[order])) + 1
    return (
        (int(shard_ids[indices[0]]), indices)
        for indices in np.split(order, boundaries)
        if len(indices)
    )


def pack(sorted_keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Delta-encode keys and compress all fields as byte planes, omitting high-order zero planes."""
    records = np.stack([np.diff(sorted_keys, prepend=0), *values], dtype="<i8")
    widths = [
        (int(max_value).bit_length() + 7) // 8
        for max_value in records.view(np.uint64).max(axis=1)
    ]
    byte_view = records.view(np.uint8).reshape(*records.shape, 8)
    planes = b"".join(
        field[:, :width].T.tobytes() for field, width in zip(byte_view, widths)
    )
    header = len(sorted_keys).to_bytes(8) + bytes([len(widths), *widths])
    return header + pa.compress(planes, "zstd", asbytes=True)


def unpack(payload: bytes) -> np.ndarray:
    """Decode the output of ``pack`` into a matrix with a row of keys and a row per value field."""
    num_records = int.from_bytes(payload[:8])
    widths = payload[9 : 9 + payload[8]]
    decompressed = pa.decompress(
        payload[9 + len(widths) :], sum(widths) * num_records, "zstd", asbytes=True
    )
    planes = iter(np.frombuffer(decompressed, np.uint8).reshape(-1, num_records))
    records = np.zeros((len(widths), num_records), "<i8")
    for field, width in zip(records.view(np.uint8), widths):
        for byte_idx in range(width):
            field[byte_idx::8] = next(planes)
    np.cumsum(records[0], out=records[0])
    return records


def rebatch_records(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the records unchanged, in non-empty batches of bounded size."""
    buffer, size = [], 0
    for records in matrices:
        buffer.append(records)
        size += records.size
        if size >= _VALUES_PER_BATCH:
            batch, buffer, size = np.hstack(buffer), [], 0
            yield batch
    if size:
        yield np.hstack(buffer)


def partial_sum_by_key(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield non-empty batches of bounded size, each summed and sorted by key."""
    buffer, size = [], 0
    for records in matrices:
        buffer.append(records)
        size += records.shape[1]
        if size >= _RECORDS_PER_BATCH:
            summed, buffer, size = _sum_by_key(buffer), [], 0
            yield summed
    if size:
        yield _sum_by_key(buffer)


def _sum_by_key(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Sum records by key, one field at a time to avoid copying all values at once."""
    fields = map(np.concatenate, zip(*matrices))
    keys = next(fields)
    order = np.argsort(keys, stable=len(matrices) <= _RUN_COUNT_THRESHOLD)
    keys = keys[order]
    group_starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    summed = np.empty((len(matrices[0]), len(group_starts)), np.int64)
    summed[0] = keys[group_starts]
    for totals, values in zip(summed[1:], fields):
        np.add.reduceat(values[order], group_starts, out=totals)
    return summed
