"""Near-duplicate document detection using SimHash (Charikar, 2002) and the pigeonring filter."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from tabrisk.llm.components import connected_components
from tabrisk.llm.corpus import map_slices, lengths_to_offsets, select_texts
from tabrisk.llm.hamming import BUCKET_ROWS, HammingSearch
from tabrisk.operators.joins import lookup_join
from tabrisk.runtime import materialize

SEED = 42

_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bitwise strict majority of each group of hashes delimited by ``offsets``, as a signed integer.

    Eight bit positions are counted at once, one per byte lane, in chunks of at most 255 hashes so no lane overflows.
    """
    sizes = np.diff(offsets)
    chunk_counts = -(-sizes // 255)
    chunk_offsets = lengths_to_offsets(chunk_counts)
    starts = np.repeat(
        offsets[:-1] - 255 * chunk_offsets[:-1], chunk_counts
    ) + 255 * np.arange(chunk_offsets[-1])
    counts = np.zeros((len(starts) + 1, 8, 8), np.int64)
    lanes = np.empty_like(hashes)
    for bit in range(8):
        np.right_shift(hashes, bit, out=lanes)
        lanes &= _LOW_BIT_OF_EACH_BYTE
        counts[1:, :, bit] = (
            np.add.reduceat(lanes, starts).astype("<u8").view(np.uint8).reshape(-1, 8)
        )
    votes = np.diff(np.cumsum(counts.reshape(-1, 64), axis=0)[chunk_offsets], axis=0)
    return (
        np.packbits(2 * votes > sizes[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(words[shift:] for shift in range(min(shingle_words, len(words)))),
        strict=False
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` for each row.

    Text is ASCII-lowercased and split on ASCII whitespace. Shingles are hashed with XXH64 and weighted by frequency.
    A text with fewer than ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> tuple:
        hashes = [
            _shingle_hashes(text, shingle_words)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        return batch["doc_id"], majority_bits(
            np.concatenate(hashes), lengths_to_offsets([len(h) for h in hashes])
        )

    return map_slices(
        select_texts(docs), fingerprint_batch, "doc_id bigint, fingerprint bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    chain_length: int = 3,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including those with no duplicates.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in the
    connected component. Fingerprints are deduplicated before the search, so exact duplicates add no search cost. All
    texts with no words are duplicates of each other. ``chain_length`` and ``bucket_rows`` only affect performance.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    edges = HammingSearch(max_distance, chain_length, bucket_rows).spanning_links(
        nodes, "node"
    )
    components = nodes.join(connected_components(edges), "node", "left")
    labels = components.select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    labelled = lookup_join(fingerprints, labels, "fingerprint", spread_by="doc_id")
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, with all its columns, breaking ties by ``text``."""
    canonical_ids = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    rows = docs.join(canonical_ids, "doc_id", "left_semi").select(
        "doc_id", struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return rows.withColumn("place", row_number).filter("place = 1").select("row.*")
