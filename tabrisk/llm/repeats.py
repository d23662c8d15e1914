"""Find keys shared by multiple items in a corpus, without materializing the many unshared keys as DataFrame rows.

A *record* is a row of 64-bit integers. Records are shuffled in packed blocks, first by key and then, for shared keys
only, by item.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabrisk.llm.corpus import lengths_to_offsets, slice_batches
from tabrisk.runtime import materialize_and_release_shuffles

# Sentinel head values: CROWDED marks a hot key with too many items, REDUNDANT one with an earlier key's exact item set.
CROWDED, REDUNDANT = -1, -2

# Number of records a task buffers before packing them into blocks or evicting the excess records of hot keys.
_MAX_BUFFERED_RECORDS = 1 << 20

# Minimum number of buckets per task. A task processes one bucket at a time.
_PARTITIONS_PER_TASK = 8

_SHUFFLE_BLOCK_SCHEMA = "piece int, records binary"


def _buffer_records(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, num_buffered = [], 0
    for part in filter(len, parts):
        buffer.append(part)
        if (num_buffered := num_buffered + len(part)) >= _MAX_BUFFERED_RECORDS:
            yield np.concatenate(buffer)
            buffer, num_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _pack_shuffle_blocks(
    parts: Iterable[np.ndarray], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Bucket records by their first field and pack them into blocks, transposing the bytes for better compression."""
    for records in _buffer_records(parts):
        bucket_ids = (records[:, 0] % num_buckets).astype(
            np.min_scalar_type(num_buckets - 1)
        )
        offsets = lengths_to_offsets(np.bincount(bucket_ids))
        record_bytes = records.take(np.argsort(bucket_ids, kind="stable"), axis=0).view(
            np.uint8
        )
        nonempty_buckets = np.flatnonzero(np.diff(offsets)).astype(np.int32)
        blocks = [
            record_bytes[offsets[bucket] : offsets[bucket + 1]].T.copy().tobytes()
            for bucket in nonempty_buckets
        ]
        yield pa.record_batch({"piece": nonempty_buckets, "records": blocks})


def _unpack_shuffle_blocks(
    batches: Iterable[pa.RecordBatch], num_fields: int
) -> Iterator[Iterator[np.ndarray]]:
    """Yield an iterator over each bucket's records. The input blocks must be sorted by bucket (``piece``)."""

    def unpack(block: pa.Scalar) -> np.ndarray:
        return (
            np.frombuffer(block.as_buffer(), np.uint8)
            .reshape(8 * num_fields, -1)
            .T.copy()
            .view(np.int64)
        )

    blocks = (
        row
        for batch in batches
        for row in zip(batch["piece"].to_pylist(), batch["records"], strict=True)
    )
    for _, bucket_blocks in groupby(blocks, itemgetter(0)):
        yield _buffer_records(unpack(block) for _, block in bucket_blocks)


def _differs_from_previous(columns: np.ndarray) -> np.ndarray:
    """Return a mask of the records that differ from the previous record in any of ``columns``."""
    is_new = np.ones(columns.shape[1], bool)
    is_new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_new


def _deduplicate_records(records: np.ndarray) -> np.ndarray:
    """Return the distinct records in sorted order."""
    table = pa.record_batch(
        {f"number{i}": column for i, column in enumerate(records.T)}
    )
    sorted_records = records.take(
        pc.sort_indices(table, [(name, "ascending") for name in table.schema.names]),
        axis=0,
    )
    return sorted_records.compress(_differs_from_previous(sorted_records.T), axis=0)


def _prefilter_shared_keys(records: np.ndarray) -> np.ndarray:
    """Keep the (key, item) records whose key has the same low bits as a key of another item."""
    index_bits = len(records).bit_length()
    sort_keys = np.sort(records[:, 0] << index_bits | np.arange(len(records)))
    order = sort_keys & (1 << index_bits) - 1
    is_first = _differs_from_previous(sort_keys[None] >> index_bits)
    run_ids = np.cumsum(is_first)
    is_shared = np.zeros(len(records) + 1, bool)
    is_shared[run_ids[_differs_from_previous(records[None, order, 1]) & ~is_first]] = (
        True
    )
    return records.take(order[is_shared[run_ids]], axis=0)


def _find_key_memberships(
    parts: Iterable[np.ndarray], max_items: int
) -> Iterator[np.ndarray]:
    """Yield an (item, digest of the key's item set, key, head) record for each item of each shared key.

    For a hot key, only enough items are buffered to show it exceeds ``max_items``, and the key is used as the digest.
    """
    buffer = np.empty((0, 2), np.int64)
    for part in parts:
        buffer = _deduplicate_records(buffer)
        overflow_idx = np.flatnonzero(
            buffer[max_items + 1 :, 0] == buffer[: -max_items - 1, 0]
        )
        keys, items = buffer[overflow_idx].T
        yield np.column_stack([items, keys, keys, np.full_like(keys, CROWDED)])
        buffer = np.concatenate([np.delete(buffer, overflow_idx, axis=0), part])
    keys, items = _deduplicate_records(_prefilter_shared_keys(buffer)).T
    group_starts = np.flatnonzero(_differs_from_previous(keys[None]))
    sizes = np.diff(group_starts, append=len(keys))
    sizes, digests, heads = np.repeat(
        [sizes, np.bitwise_xor.reduceat(items, group_starts), items[group_starts]],
        sizes,
        axis=1,
    )
    digests = np.where(sizes > max_items, keys, digests)
    heads = np.where(sizes > max_items, CROWDED, heads)
    yield np.column_stack([items, digests, keys, heads]).compress(sizes > 1, axis=0)


def _group_keys_by_item(parts: Iterable[np.ndarray]) -> pa.RecordBatch:
    """Aggregate a bucket's membership records into one row per item."""
    items, _, keys, heads = columns = _deduplicate_records(
        np.concatenate(list(parts))
    ).T
    heads[~_differs_from_previous(columns[:2])] = REDUNDANT
    group_starts = np.flatnonzero(_differs_from_previous(columns[:1]))
    list_arrays = (
        pa.ListArray.from_arrays(np.append(group_starts, len(items)), values)
        for values in (keys, heads)
    )
    return pa.record_batch(
        [items[group_starts], *list_arrays], ["item", "keys", "heads"]
    )


def find_shared_keys(
    texts: DataFrame,
    extract_records: Callable[[pa.RecordBatch], np.ndarray],
    max_items: int,
) -> DataFrame:
    """Return each ``item`` that shares ``keys`` with other items, and the ``heads`` of those keys.

    All items list their keys in the same order. ``extract_records`` maps a slice of ``texts`` to (key, item) records;
    both fields are hashes, and items must be non-negative. A key's head is its smallest item, :data:`CROWDED` if it
    has more than ``max_items`` items, or :data:`REDUNDANT`. Both shuffles are released before this function returns.
    """
    num_tasks = max(
        texts.rdd.getNumPartitions(), texts.sparkSession.sparkContext.defaultParallelism
    )
    # Round up to a multiple of 256 so that all records in a bucket start with the same byte.
    num_buckets = 256 * math.ceil(_PARTITIONS_PER_TASK * num_tasks / 256)

    def bucket_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_shuffle_blocks(
            map(extract_records, slice_batches(batches)), num_buckets
        )

    def bucket_by_item(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_shuffle_blocks(
            (
                records
                for bucket in _unpack_shuffle_blocks(batches, 2)
                for records in _find_key_memberships(bucket, max_items)
            ),
            num_buckets,
        )

    shuffled = texts
    for bucket_fn in (bucket_by_key, bucket_by_item):
        shuffled = (
            shuffled.mapInArrow(bucket_fn, _SHUFFLE_BLOCK_SCHEMA)
            .repartitionById(num_tasks, "piece")
            .sortWithinPartitions("piece")
        )
    schema = "item bigint, keys array<bigint>, heads array<bigint>"
    return materialize_and_release_shuffles(
        shuffled.mapInArrow(
            lambda batches: map(
                _group_keys_by_item, _unpack_shuffle_blocks(batches, 4)
            ),
            schema,
        )
    )
