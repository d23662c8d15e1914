"""Exact search for pairs of 64-bit fingerprints within a small Hamming distance.

By the pigeonhole principle, two fingerprints within distance d match exactly on at least one of d + 1 segments, so each
fingerprint is assigned to one *bucket* per segment. Oversized buckets are split recursively by the same principle,
using the bits that still vary within them. No task holds or compares more than ``bucket_rows`` fingerprints of a
bucket, and no matching pair is missed.

The pigeonring principle (Qin and Xiao, 2018) gives a stronger filter. With the segments arranged in a ring, a matching
pair has a starting segment from which every chain of consecutive segments stays within its proportional share of the
distance. A pair that fails this test from its bucket's segment is pruned before the full distance check; if it is a
match, another bucket finds it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    transform,
    xxhash64,
)

from tabrisk.llm.components import find_local_roots
from tabrisk.operators.joins import lookup_join
from tabrisk.runtime import materialize_and_count, materialize, get_parallelism

BUCKET_ROWS = 4096

# Broadcast up to this many skewed buckets; above that, use a shuffle join.
_MAX_BROADCAST_BUCKETS = 200_000


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch], min_batch_bytes: int = 0
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``bucket`` so that no bucket spans two batches."""
    buffered = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*buffered, batch])
        buckets = combined["bucket"].to_numpy()
        split_index = (
            int(np.searchsorted(buckets, buckets[-1]))
            if combined.nbytes >= min_batch_bytes
            else 0
        )
        if split_index:
            yield combined.slice(0, split_index)
        buffered = [combined.slice(split_index)]
    yield from buffered


def map_buckets(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    min_batch_bytes: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``func`` to batches of complete buckets, which is much cheaper than one call per bucket.

    Spark's Arrow batches are concatenated until they reach ``min_batch_bytes``.
    """
    partitioned = df.repartition(
        num_partitions or get_parallelism(df.sparkSession), "bucket"
    ).sortWithinPartitions("bucket")
    return partitioned.mapInArrow(
        lambda batches: map(func, _rebatch_by_bucket(batches, min_batch_bytes)), schema
    )


@dataclass(frozen=True)
class HammingSearch:
    """Find pairs within Hamming distance ``max_distance``. A ``chain_length`` of 1 is the plain pigeonhole filter."""

    max_distance: int = 3
    chain_length: int = 1
    bucket_rows: int = BUCKET_ROWS

    def __post_init__(self):
        if (
            not 0 <= self.max_distance <= 8
            or self.chain_length < 1
            or self.bucket_rows < 2
        ):
            raise ValueError(
                "max_distance must be 0 to 8, chain_length positive and bucket_rows at least 2"
            )

    @property
    def segments(self) -> np.ndarray:
        """The bitmask of each segment."""
        segment_bits = np.array_split(np.arange(64), self.max_distance + 1)
        return np.array(
            [sum(1 << bit for bit in bits.tolist()) for bits in segment_bits], np.uint64
        )

    def _parts(self, varying_mask: Column) -> Column:
        """Distribute the set bits of ``varying_mask`` round-robin into one mask per segment."""
        num_segments = self.max_distance + 1
        bits = lit(
            (np.uint64(1) << np.arange(64, dtype=np.uint64)).view(np.int64).tolist()
        )
        varying_bits = F.filter(bits, lambda bit: bit.bitwiseAND(varying_mask) != 0)

        def build_mask(segment: Column) -> Column:
            segment_bits = F.filter(
                varying_bits, lambda _, i: i % num_segments == segment
            )
            return aggregate(
                segment_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
            )

        return transform(sequence(lit(0), lit(num_segments - 1)), build_mask)

    def buckets(self, items: DataFrame) -> DataFrame:
        """Explode the materialised ``items`` into one row per ``bucket``, with the bucket's source ``segment``.

        Only a few items may share a ``fingerprint``, because identical fingerprints cannot be split across buckets.
        """
        columns = [*items.columns, "segment"]

        def assign_buckets(df: DataFrame, parent_col: str) -> DataFrame:
            masked_bits = col("fingerprint").bitwiseAND(col("mask"))
            return df.select(
                *columns, xxhash64(parent_col, "mask", masked_bits).alias("bucket")
            )

        masks = lit(self.segments.view(np.int64).tolist()).cast("array<bigint>")
        pending = assign_buckets(
            items.select("*", posexplode(masks).alias("segment", "mask")), "segment"
        )
        finalized = []
        while True:
            varying_mask = (
                bit_or("fingerprint")
                .bitwiseXOR(bit_and("fingerprint"))
                .alias("varying")
            )
            bucket_stats = pending.groupBy("bucket").agg(
                count("*").alias("rows"), varying_mask
            )
            splittable = bucket_stats.filter(
                (col("rows") > self.bucket_rows)
                & (bit_count("varying") > self.max_distance)
            )
            skewed, num_skewed = materialize_and_count(
                splittable.select("bucket", self._parts(col("varying")).alias("masks"))
            )
            if not num_skewed:
                return reduce(DataFrame.unionByName, finalized, pending)
            if num_skewed <= _MAX_BROADCAST_BUCKETS:
                joined = pending.join(broadcast(skewed), "bucket", "left")
            else:
                joined = materialize(
                    lookup_join(
                        pending, skewed, "bucket", spread_by="fingerprint", how="left"
                    )
                )
            finalized.append(joined.filter("masks IS NULL").drop("masks"))
            pending = materialize(
                assign_buckets(joined.withColumn("mask", explode("masks")), "bucket")
            )

    def near_pairs(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the matching pairs assigned to a batch of complete buckets. Runs on executors.

        Buckets are sorted largest first, so all pairs at a given lag can be compared using two overlapping slices.
        """
        _, bucket_ids, sizes = np.unique(
            batch["bucket"].to_numpy(), return_inverse=True, return_counts=True
        )
        order = np.argsort(-sizes[bucket_ids], kind="stable")
        buckets = bucket_ids[order]
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)[order]
        (first_masks, first_threshold), *remaining_filters = self._tests(
            batch["segment"].to_numpy()[order]
        )
        left_indices = [np.empty(0, np.int64)]
        right_indices = [np.empty(0, np.int64)]
        lags = np.arange(1, sizes.max())
        for lag, end in zip(
            lags.tolist(), np.searchsorted(-sizes[buckets], -lags).tolist(), strict=True
        ):
            diff_bits = fingerprints[: end - lag] ^ fingerprints[lag:end]
            left = np.flatnonzero(
                np.bitwise_count(diff_bits & first_masks[: end - lag])
                <= first_threshold
            )
            for masks, threshold in remaining_filters:
                left = left[
                    np.bitwise_count(diff_bits[left] & masks[left]) <= threshold
                ]
            left_indices.append(left[buckets[left] == buckets[left + lag]])
            right_indices.append(left_indices[-1] + lag)
        return order[np.concatenate(left_indices)], order[np.concatenate(right_indices)]

    def _tests(self, start_segments: np.ndarray) -> list[tuple[np.ndarray, int]]:
        """Return (masks, distance threshold) filters for growing chains from ``start_segments``, then for all bits."""
        filters, segments = [], self.segments
        chain_masks = segments
        for length in range(2, min(self.chain_length, len(segments)) + 1):
            chain_masks = chain_masks | np.roll(segments, 1 - length)
            filters.append(
                (
                    chain_masks[start_segments],
                    length * self.max_distance // len(segments),
                )
            )
        return [
            *filters,
            (np.full(len(start_segments), segments.sum()), self.max_distance),
        ]

    def spanning_links(self, items: DataFrame, id_col: str) -> DataFrame:
        """Return edges between integer ``id_col`` values that give the same connected components as all matching pairs.

        A task emits fewer edges than it has input rows, regardless of how many pairs match.
        """

        def find_edges(batch: pa.RecordBatch) -> pa.RecordBatch:
            roots = find_local_roots(len(batch), *self.near_pairs(batch))
            non_root_rows = np.flatnonzero(roots != np.arange(len(batch)))
            return pa.record_batch(
                {
                    "left": batch[id_col].take(non_root_rows),
                    "right": batch[id_col].take(roots[non_root_rows]),
                }
            )

        return map_buckets(self.buckets(items), find_edges, "left bigint, right bigint")
