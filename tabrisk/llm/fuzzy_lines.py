"""Corpus-wide removal of lines that are exact or near duplicates of an earlier line.

Two normalised lines are connected if they share a blocking key and have a high edit similarity. Each connected
component keeps its earliest occurrence. The cost of a large cluster of near duplicates is linear in its size:

1. Exact duplicates are reduced to their first occurrence, which becomes a graph *node*.
2. A node's blocking keys are its SimHash and its bottom-k shingle hashes. Edits change a SimHash a lot, but leave some
   shingles intact. Nodes that share a key form a *bucket*, and buckets with identical members are deduplicated.
3. A pair is verified in the bucket of its first shared key, unless it is already connected there. Its other buckets
   skip it, unless that key is rare in them.
4. In a skewed bucket, nodes are first verified against a pivot. Matches form the *pivot cluster* (``family``). The
   *outliers* (``strays``) are compared with that cluster and with each other in sub-buckets of bounded size.

Most shingle hashes are unique to one line. A first pass over the corpus finds the shared ones, and only those are
stored. Buckets with the same minimum line digest (``head``) mostly hold the same lines, so they are verified as one
*bucket group* and a line is shuffled once per group. Groups are processed in rounds, and each round's shuffle is
released before the next starts.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    arrow_udf,
    bit_xor,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tabrisk.llm.components import connected_components, find_local_roots
from tabrisk.llm.corpus import (
    count_set_bits,
    remove_text_spans,
    map_slices,
    lengths_to_offsets,
    select_texts,
)
from tabrisk.llm.edit_distance import SimilarityBounds, is_similar
from tabrisk.llm.hamming import BUCKET_ROWS, map_buckets
from tabrisk.llm.normalize import has_words, hash_ngrams, extract_nonempty_lines
from tabrisk.llm.repeats import CROWDED, REDUNDANT, find_shared_keys
from tabrisk.operators.joins import lookup_join
from tabrisk.runtime import materialize_and_release_shuffles

MIN_SIMILARITY = 0.8
NUM_SHINGLES = 32

_NODE_TYPE = "struct<doc_id: bigint, unit: int>"

# A line's digest is the low bits of Spark's xxhash64. A digest collision only adds extra candidate pairs.
_DIGEST_SEED, _DIGEST_MASK = 42, (1 << 48) - 1

# Lines are grouped into length classes by edit budget. Longer lines keep longer substrings intact and need wider
# shingles to separate them from unrelated lines. The widths are multiples of the mean gap between two edits.
_LENGTH_CLASS_EDITS = (4, 8, 16, 32, 64)
_LENGTH_CLASS_SHINGLE_WIDTHS = (1, 2, 3, 4, 5, 6)

# Initial and maximum batch size for pair verification. Later batches skip pairs that are already connected.
_VERIFIED_PAIRS = 1 << 13
_MOST_VERIFIED_PAIRS = 1 << 18

# Target bytes per task and per verification batch. Large batches provide many pairs of similar length.
_TASK_BYTES, _VERIFIED_BYTES = 28 << 20, 36 << 20

# Target rows shuffled per distinct line in each round, and the minimum row target for a round.
_TURN_SHARE, _LEAST_TURN_ROWS = 0.5, 100_000

# Lines are hashed in chunks of this many bytes so that the arrays stay in the CPU cache.
_CHUNK_BYTES = 1 << 15

# Digits are masked if changing all of them would use at most this fraction of a line's edit budget.
_INCIDENTAL_EDITS = 0.75
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values into well-distributed hashes in place, using the SplitMix64 multipliers."""
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        values *= np.uint64(multiplier)
        values ^= values >> 32
    return values


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. The input is sorted in place."""
    values.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values.compress(is_first)


def _mask_digits(line: bytes, max_digit_ratio: float) -> bytes:
    """Replace each digit with 0, unless there are so many that unrelated numeric lines would become equal."""
    masked = line.translate(_DIGITS_AS_ZERO)
    return (
        masked
        if masked == line or masked.count(b"0") <= max_digit_ratio * len(line.decode())
        else line
    )


def compute_line_simhashes(
    lines: list[bytes], min_similarity: float = MIN_SIMILARITY
) -> np.ndarray:
    """Return each digit-masked line's SimHash. Four-byte shingles are deduplicated so no repeated word dominates."""
    masked_lines = [
        _mask_digits(line, _INCIDENTAL_EDITS * (1 - min_similarity)) for line in lines
    ]
    sizes = np.array([len(line) + 3 for line in lines], np.int64)
    padded = b"   ".join([b"", *masked_lines, bytes(sizes.max() + 15)])
    starts = lengths_to_offsets(sizes)
    windows = sliding_window_view(
        np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,)), sizes.max() + 15
    )
    order = np.argsort(sizes)
    simhashes = np.empty(len(lines), np.int64)
    is_boundary = np.diff(np.cumsum(sizes[order]) // _CHUNK_BYTES) | np.diff(
        np.frexp(sizes[order])[1]
    )
    # Stack lines of similar length into one matrix, padding each row with its first shingle.
    for chunk in np.split(order, np.flatnonzero(is_boundary) + 1):
        min_size = sizes[chunk[0]]
        width = 15 * math.ceil(sizes[chunk[-1]] / 15)
        shingles = windows[starts[chunk], :width]
        np.copyto(
            shingles[:, min_size:],
            shingles[:, :1],
            where=np.arange(min_size, width) >= sizes[chunk, None],
        )
        shingles.sort()
        columns = np.ascontiguousarray(shingles.T)
        is_first = columns[1:] != columns[:-1]
        columns[1:] *= is_first
        bit_counts = count_set_bits(_mix_hashes(columns.astype(np.uint64)))
        num_distinct = 1 + is_first.sum(axis=0, dtype=np.uint32)
        simhashes[chunk] = np.packbits(
            bit_counts > num_distinct[:, None] // 2, bitorder="little"
        ).view("<i8")
    return simhashes


def _bottom_k_shingles(
    lines: list[str], width: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return line indices and the ``k`` smallest distinct shingle hashes of each line.

    Shingles wrap around, with a line feed between the end and the start of the line. Only the roughly ``2 * k`` hashes
    below a per-line threshold are sorted. A line left with too few is retried without a threshold.
    """
    circular_lines = [
        f"{line}\n" + (f"{line[:width]}\n" * (width // len(line) + 1))[: width - 1]
        for line in lines
    ]
    code_points = np.frombuffer(
        "".join([*circular_lines, " " * (width - 1)]).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    sizes = np.fromiter(map(len, circular_lines), np.int64, len(circular_lines))
    hashes = _mix_hashes(hash_ngrams(code_points, width))
    offsets = lengths_to_offsets(sizes)
    high_bits = (hashes >> 48).astype(np.uint16)
    cross_line_positions = offsets[1:, None] - np.arange(1, width)
    k = min(k, len(hashes))
    thresholds = np.minimum((2 * k << 16) // (sizes - width + 1), 0xFFFF).astype(
        np.uint16
    )
    line_prefixes = np.arange(len(lines) + 1, dtype=np.uint64) << 48
    while True:
        is_candidate = high_bits <= np.repeat(thresholds, sizes)
        is_candidate[cross_line_positions] = False
        candidates = np.flatnonzero(is_candidate)
        sorted_hashes = _sorted_unique(
            np.repeat(line_prefixes[:-1], np.diff(np.searchsorted(candidates, offsets)))
            | hashes[candidates] >> 16
        )
        line_starts = np.searchsorted(sorted_hashes, line_prefixes)
        if not (
            needs_retry := (np.diff(line_starts) < k) & (thresholds < 0xFFFF)
        ).any():
            break
        thresholds[needs_retry] = 0xFFFF
    counts = np.minimum(np.diff(line_starts), k)
    rows = np.repeat(np.arange(len(lines)), counts)
    bottom_k = sorted_hashes[
        np.arange(len(rows)) + (line_starts - lengths_to_offsets(counts))[rows]
    ]
    return rows, (bottom_k & (1 << 48) - 1).view(np.int64)


def _shingle_keys(
    lines: list[str], min_similarity: float, shingles: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return line indices and bottom-k shingle hashes for each line's length class and those of its longer matches."""
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    edit_ratio = 1 - min_similarity
    max_match_sizes = np.floor(sizes / min_similarity + 1e-6)
    min_class, max_class = (
        np.searchsorted(_LENGTH_CLASS_EDITS, edit_ratio * lengths + 1e-9, "right")
        for lengths in (sizes, max_match_sizes)
    )
    line_indices = [np.empty(0, np.int64)]
    keys = [np.empty(0, np.int64)]
    for length_class, width_factor in enumerate(
        _LENGTH_CLASS_SHINGLE_WIDTHS if edit_ratio else ()
    ):
        mean_edit_gap = min_similarity / edit_ratio + 1e-9
        width = max(
            math.floor(width_factor * mean_edit_gap), math.floor(mean_edit_gap) + 1
        )
        members = np.flatnonzero(
            (min_class <= length_class)
            & (length_class <= max_class)
            & (edit_ratio * max_match_sizes + 1e-9 >= 1)
        )
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes[members] + width) // _CHUNK_BYTES))
            + 1
        )
        for chunk in filter(len, np.split(members, split_points)):
            rows, hashes = _bottom_k_shingles(
                [lines[row] for row in chunk.tolist()], width, shingles
            )
            line_indices.append(chunk[rows])
            keys.append(hashes)
    return np.concatenate(line_indices), np.concatenate(keys)


def compute_blocking_keys(
    lines: list[str],
    min_similarity: float = MIN_SIMILARITY,
    shingles: int = NUM_SHINGLES,
) -> pa.Array:
    """Return the blocking keys of each non-empty line: its SimHash, followed by its bottom-k shingle hashes."""
    line_indices, keys = _shingle_keys(lines, min_similarity, shingles)
    line_indices = np.append(np.arange(len(lines)), line_indices)
    keys = np.append(
        compute_line_simhashes([line.encode() for line in lines], min_similarity), keys
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(line_indices)),
        keys[np.argsort(line_indices, kind="stable")],
    )


def _first_line_occurrences(
    batch: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a batch's distinct non-empty normalised lines, with the doc ID and line number where each first occurs."""
    lines, rows, line_numbers = extract_nonempty_lines(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()[rows]
    encoded = lines.dictionary_encode()
    order = np.lexsort((line_numbers, doc_ids))
    first_indices = order[
        np.unique(encoded.indices.to_numpy()[order], return_index=True)[1]
    ]
    return encoded.dictionary, doc_ids[first_indices], line_numbers[first_indices]


def _distinct_lines(
    texts: DataFrame,
    min_similarity: float,
    shingles: int,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return each distinct non-empty ``line`` with its first occurrence (``node``), shared ``keys`` and ``heads``."""

    def compute_key_digest_pairs(batch: pa.RecordBatch) -> np.ndarray:
        lines = (
            extract_nonempty_lines(batch["text"])[0]
            .unique()
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        if not lines:
            return np.empty((0, 2), np.int64)
        keys = compute_blocking_keys(lines, min_similarity, shingles)
        digests = [
            xxhash.xxh64_intdigest(line.encode(), _DIGEST_SEED) & _DIGEST_MASK
            for line in lines
        ]
        return np.column_stack([keys.values, np.repeat(digests, keys.value_lengths())])

    shared_keys = find_shared_keys(texts, compute_key_digest_pairs, bucket_rows)
    occurrences = map_slices(
        texts, _first_line_occurrences, "line string, doc_id bigint, unit int"
    )
    partitioned = occurrences.withColumn(
        "item", xxhash64("line").bitwiseAND(_DIGEST_MASK)
    ).repartition("item")
    first_occurrences = partitioned.groupBy("item", "line").agg(
        F.min(struct("doc_id", "unit")).alias("node")
    )
    array_cols = (coalesce(name, array()).alias(name) for name in ("keys", "heads"))
    return first_occurrences.join(shared_keys.hint("merge"), "item", "left").select(
        "node", "line", *array_cols
    )


def _build_nodes(lines: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Materialise the nodes for the distinct ``lines`` and return them with the totals used to size rounds and tasks.

    ``homes`` lists the bucket groups that a line is shuffled to. A line with no shared key does not need its text.
    """
    projected = lines.select(
        "node",
        when(size("keys") > 0, col("line")).alias("line"),
        F.filter("keys", lambda _, i: col("heads")[i] != REDUNDANT).alias("keys"),
        array_remove("heads", REDUNDANT).alias("heads"),
    ).withColumn("homes", array_distinct(array_remove("heads", CROWDED)))
    metrics = {
        "lines": lit(1),
        "rows": size("homes"),
        "bytes": size("homes").cast("bigint")
        * (octet_length("line") + 8 * size("keys")),
        "crowded": array_contains("heads", CROWDED).cast("int"),
    }
    observation = Observation()
    nodes = materialize_and_release_shuffles(
        projected.observe(
            observation,
            *(F.sum(metric).alias(name) for name, metric in metrics.items()),
        )
    )
    return nodes, {name: observation.get.get(name) or 0 for name in metrics}


def _assign_buckets(
    batch: pa.RecordBatch, group_ids: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row, bucket and preceding keys of each key flagged ``is_due``, sorted by bucket and line length."""
    keys = batch["keys"].flatten().to_numpy()
    offsets = lengths_to_offsets(batch["keys"].value_lengths())
    positions = np.flatnonzero(batch["is_due"].flatten().to_numpy(zero_copy_only=False))
    rows = np.searchsorted(offsets, positions, "right") - 1
    key_ids = pa.array(keys[positions]).dictionary_encode().indices.to_numpy()
    buckets = (
        pa.array(group_ids[rows] << 32 | key_ids)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    order = np.argsort(buckets << 32 | sizes[rows])
    rows, positions = rows[order], positions[order]
    prefix_offsets = lengths_to_offsets(positions - offsets[rows])
    preceding_keys = keys[
        np.arange(prefix_offsets[-1])
        + np.repeat(positions - prefix_offsets[1:], np.diff(prefix_offsets))
    ]
    return (
        rows,
        buckets[order],
        pa.LargeListArray.from_arrays(prefix_offsets, preceding_keys),
    )


def _generate_candidate_pairs(
    rows: np.ndarray,
    buckets: np.ndarray,
    marks: np.ndarray,
    bounds: SimilarityBounds,
    roots: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield batches of (shorter, longer) row pairs that share a bucket, could be similar and have different ``roots``.

    ``rows`` must be sorted by bucket and length, so that a row's candidates directly precede it. Pairs whose bitmasks
    in ``marks`` overlap are left to another bucket.
    """
    sort_keys = (buckets << 32) + bounds.sizes[rows]
    longer = np.arange(len(buckets))
    window_sizes = longer - np.searchsorted(sort_keys, sort_keys - bounds.budgets[rows])
    buffered = []
    num_buffered = 0
    batch_size = _VERIFIED_PAIRS
    for lag in range(1, (max_lag := window_sizes.max()) + 1):
        longer = longer[window_sizes[longer] >= lag]
        candidates = longer[marks[longer - lag] & marks[longer] == 0]
        candidates = candidates[
            roots[rows[candidates - lag]] != roots[rows[candidates]]
        ]
        candidates = candidates[
            bounds.share_bigrams(rows[candidates - lag], rows[candidates])
        ]
        buffered.append(np.stack([candidates - lag, candidates]))
        if (
            num_buffered := num_buffered + len(candidates)
        ) >= batch_size or lag == max_lag:
            pairs = np.hstack(buffered)
            yield rows[pairs[:, bounds.share_phrases(rows, *pairs)]]
            buffered, num_buffered, batch_size = (
                [],
                0,
                min(8 * num_buffered, _MOST_VERIFIED_PAIRS),
            )


def _frequent_key_bitmasks(buckets: np.ndarray, keys: pa.ListArray) -> np.ndarray:
    """Return a bitmask per row of which of its bucket's 64 most frequent ``keys`` it has. Rows are sorted by bucket."""
    rows = np.repeat(np.arange(len(keys)), keys.value_lengths().to_numpy())
    key_row_pairs = np.sort(
        keys.flatten().dictionary_encode().indices.to_numpy().astype(np.int64) << 32
        | rows
    )
    rows = key_row_pairs & 0xFFFFFFFF
    bitmasks = np.zeros(len(keys), np.uint64)
    run_starts = np.flatnonzero(
        np.diff(key_row_pairs - rows + buckets[rows], prepend=-1)
    )
    run_buckets = buckets[rows[run_starts]]
    key_counts = np.diff(run_starts, append=len(key_row_pairs))
    order = np.argsort((run_buckets << 32) - key_counts)
    ranks = np.empty(len(run_starts), np.uint64)
    ranks[order] = np.arange(len(order)) - np.searchsorted(
        run_buckets[order], run_buckets[order]
    )
    np.bitwise_or.at(
        bitmasks,
        rows,
        np.repeat((ranks < 64).astype(np.uint64) << ranks % 64, key_counts),
    )
    return bitmasks


def _find_spanning_edges(
    batch: pa.RecordBatch, min_similarity: float
) -> pa.RecordBatch:
    """Return edges that connect the similar pairs assigned to a batch of complete buckets. Runs on executors."""
    lines = batch["line"].to_numpy(zero_copy_only=False).tolist()
    group_ids = np.searchsorted(batch["bucket"], batch["bucket"])
    cluster_rows = np.flatnonzero(batch["family"].to_numpy(zero_copy_only=False))
    initial_roots = find_local_roots(
        len(lines),
        cluster_rows,
        cluster_rows[np.searchsorted(group_ids[cluster_rows], group_ids[cluster_rows])],
    )
    roots = initial_roots.copy()
    bounds = SimilarityBounds(lines, min_similarity)
    rows, buckets, preceding_keys = _assign_buckets(batch, group_ids, bounds.sizes)
    for pairs in _generate_candidate_pairs(
        rows, buckets, _frequent_key_bitmasks(buckets, preceding_keys), bounds, roots
    ):
        is_possible_match, is_certain_match = bounds.verdicts(*pairs)
        roots[:] = find_local_roots(len(lines), *roots[pairs[:, is_certain_match]])[
            roots
        ]
        pairs, parents = (
            pairs[:, is_possible_match & (roots[pairs[0]] != roots[pairs[1]])],
            {},
        )
        for left, right, *pair_roots in np.vstack([pairs, roots[pairs]]).T.tolist():
            min_root, max_root = sorted(
                _find_root(parents, root) for root in pair_roots
            )
            if min_root != max_root and is_similar(
                lines[left], lines[right], min_similarity
            ):
                parents[max_root] = min_root
        if parents:
            roots[:] = find_local_roots(len(lines), *np.array(list(parents.items())).T)[
                roots
            ]
    merged_rows = np.flatnonzero(
        (roots != initial_roots) & (initial_roots == np.arange(len(lines)))
    )
    return pa.record_batch(
        [
            batch["node"].take(endpoints)
            for endpoints in (merged_rows, roots[merged_rows])
        ],
        ["left", "right"],
    )


def _verify_candidates(
    df: DataFrame, min_similarity: float, num_partitions: int | None = None
) -> DataFrame:
    """Return edges between similar rows of each ``bucket`` that share a key flagged ``is_due``.

    Rows in the pivot cluster (``family``) are already connected and need no edges to each other.
    """
    projected = df.select("bucket", "keys", "is_due", "node", "line", "family")
    find_edges = partial(_find_spanning_edges, min_similarity=min_similarity)
    return materialize_and_release_shuffles(
        map_buckets(
            projected,
            find_edges,
            f"left {_NODE_TYPE}, right {_NODE_TYPE}",
            _VERIFIED_BYTES,
            num_partitions,
        )
    )


def _find_root(parents: dict[int, int], row: int) -> int:
    while row in parents:
        parents[row] = row = parents.get(parents[row], parents[row])
    return row


def _get_skewed_buckets(nodes: DataFrame) -> DataFrame:
    """Return the lines of each skewed ``bucket``, deduplicating buckets with identical members."""
    exploded = nodes.select(
        "node", "line", "keys", posexplode("heads").alias("place", "head")
    )
    exploded = exploded.filter(col("head") == CROWDED).withColumn(
        "bucket", get("keys", "place")
    )
    signatures = exploded.groupBy("bucket").agg(
        count("*").alias("size"), bit_xor(xxhash64("line")).alias("lines")
    )
    buckets = materialize_and_release_shuffles(
        signatures.groupBy("size", "lines")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket")
    )
    is_bucket_key = transform("keys", lambda key: key == col("bucket")).alias("is_due")
    members = lookup_join(exploded, buckets, "bucket", spread_by="node")
    return materialize_and_release_shuffles(
        members.select("bucket", "node", "line", "keys", is_bucket_key)
    )


def _assign_pivot_clusters(members: DataFrame, min_similarity: float) -> DataFrame:
    """Add each bucket's pivot node as ``head``, and whether each line is similar to the pivot as ``family``.

    The pivot is sampled by hash, so it most likely belongs to the bucket's largest cluster.
    """

    @arrow_udf("boolean")
    def matches_pivot(lines: pa.Array, pivots: pa.Array) -> pa.Array:
        pairs = zip(lines.to_pylist(), pivots.to_pylist(), strict=True)
        return pa.array(
            [is_similar(line, pivot, min_similarity) for line, pivot in pairs]
        )

    pivot_candidate = struct(xxhash64("bucket", "line"), "node", "line")
    joined = lookup_join(
        members,
        members.groupBy("bucket").agg(F.min(pivot_candidate).alias("drawn")),
        "bucket",
        spread_by="node",
    )
    pivot_cols = {
        "head": col("drawn.node"),
        "family": matches_pivot("line", "drawn.line"),
    }
    return materialize_and_release_shuffles(
        joined.withColumns(pivot_cols).drop("drawn")
    )


def _split_skewed_buckets(members: DataFrame, chunk_rows: int) -> DataFrame:
    """Split buckets into sub-buckets that pair each outlier chunk with itself, later ones and each cluster chunk."""
    outlier_chunks, cluster_chunks = (
        ceil(count_if(col("family") == in_cluster) / chunk_rows)
        for in_cluster in (False, True)
    )
    chunk_counts = members.groupBy("bucket").agg(
        outlier_chunks.alias("strays"),
        (outlier_chunks + cluster_chunks).alias("pieces"),
    )
    chunked = lookup_join(
        members, chunk_counts.filter("strays > 0"), "bucket", spread_by="node"
    ).withColumn(
        "piece",
        expr(
            "IF(family, strays + pmod(hash(node), pieces - strays), pmod(hash(node), strays))"
        ),
    )
    replicated = chunked.withColumn(
        "other", expr("explode(sequence(0L, IF(family, strays, pieces) - 1))")
    )
    return replicated.withColumn(
        "bucket",
        xxhash64("bucket", least("piece", "other"), greatest("piece", "other")),
    )


def _build_similarity_edges(
    nodes: DataFrame, totals: dict[str, int], min_similarity: float, bucket_rows: int
) -> DataFrame:
    """Return edges that give the same connected components as all similar pairs sharing a blocking key."""
    num_rounds = math.ceil(
        (totals["rows"] or 1) / max(_TURN_SHARE * totals["lines"], _LEAST_TURN_ROWS)
    )
    num_cores = nodes.sparkSession.sparkContext.defaultParallelism
    edge_dfs = []
    num_partitions = num_cores * math.ceil(
        (totals["bytes"] or 1) / num_rounds / num_cores / _TASK_BYTES
    )
    exploded = nodes.withColumn("bucket", explode("homes"))
    flag_cols = {
        "is_due": transform("heads", lambda group_id: group_id == col("bucket")),
        "family": lit(False),
    }
    for round_index in range(num_rounds):
        round_df = exploded.filter(
            pmod("bucket", lit(num_rounds)) == round_index
        ).withColumns(flag_cols)
        edge_dfs.append(_verify_candidates(round_df, min_similarity, num_partitions))
    if totals["crowded"]:
        members = _assign_pivot_clusters(_get_skewed_buckets(nodes), min_similarity)
        edge_dfs.append(
            _verify_candidates(
                _split_skewed_buckets(members, bucket_rows // 2), min_similarity
            )
        )
        edge_dfs.append(members.filter("family").select("node", "head"))
    return reduce(DataFrame.union, edge_dfs)


def _duplicate_line_spans(text: str, marks: list[int]) -> list[tuple[int, int]]:
    """Return the character spans of the duplicate lines in ``text``.

    ``marks`` holds the line number n of each node, plus ``~n`` if that node is connected to an earlier one.
    """
    lines = text.split("\n")
    retained = set(marks) - {~mark for mark in marks}
    is_duplicate = [
        line_number not in retained and has_words(line)
        for line_number, line in enumerate(lines)
    ]
    if not any(is_duplicate):
        return []
    last_retained = max(
        (
            line_number
            for line_number, duplicate in enumerate(is_duplicate)
            if not duplicate
        ),
        default=-1,
    )
    spans, start = [], 0
    for line_number, line in enumerate(lines):
        end = start + len(line) + 1
        if is_duplicate[line_number]:
            spans.append(
                (start, end)
                if line_number < last_retained
                else (max(start - 1, 0), end - 1)
            )
        start = end
    return spans


def remove_near_duplicate_lines(
    docs: DataFrame,
    *,
    shingles: int = NUM_SHINGLES,
    min_similarity: float = MIN_SIMILARITY,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Deduplicate similar lines across ``docs``, adding the ``removed`` spans and their total length ``removed_chars``.

    Comparison ignores case, punctuation and spacing. Two lines match if they share a blocking key and
    ``1 - edit_distance / max_length`` is at least ``min_similarity``, which also sets the shingle width. With the
    defaults, all similar lines under 20 characters share a key. Longer ones can be missed if they have many evenly
    spread edits; more ``shingles`` per line improve recall. If a line has few digits (under 15% by default), one key
    ignores their values, so a changed year does not hide a duplicate.

    Each cluster keeps the occurrence with the smallest ``doc_id``, then position. Lines without letters or digits are
    always kept, so a text with only such lines is unchanged. A text that loses all its lines becomes empty. Each span
    covers a line and one line feed, as offsets into the original text. Rows that share an ID are all returned and are
    not deduplicated against each other. ``bucket_rows`` never affects the result.
    """
    if not 0 < min_similarity <= 1 or shingles < 1 or bucket_rows < 2:
        raise ValueError(
            "min_similarity must be above 0 and at most 1, shingles positive and bucket_rows at least 2"
        )
    nodes, totals = _build_nodes(
        _distinct_lines(select_texts(docs), min_similarity, shingles, bucket_rows)
    )
    duplicates = connected_components(
        _build_similarity_edges(nodes, totals, min_similarity, bucket_rows).distinct()
    )
    marks = nodes.select("node.*").union(
        duplicates.select("node.doc_id", bitwise_not("node.unit"))
    )
    return remove_text_spans(docs, marks, _duplicate_line_spans)
