"""Exact top-k cosine similarity search over sparse unit vectors, without shuffling the candidate pairs.

Short texts are grouped by term, each with its *suffix*: its weights from that term through to the most frequent one. A
pair's full similarity is computed in the group of its rarest shared term. By Cauchy-Schwarz, a pair can be pruned
unless the product of its suffix norms reaches the threshold. If a text still has many candidates, they are partitioned
recursively by a second shared term, then a third, with ever shorter suffixes, so a larger corpus increases the
recursion depth rather than the number of candidates.

Long texts share terms with nearly all others, so they are compared with every text by matrix multiplication in tiles
of bounded size.
"""

import math
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, lit, pmod, size, when

from tabrisk.runtime import materialize, get_parallelism

# Similarities are rounded to this many decimals for ranking; pruning bounds use a slightly larger tolerance.
SIMILARITY_DECIMALS = 9
SIMILARITY_TOLERANCE = 1e-8

# Texts with up to this many terms use the suffix search; longer ones use tiled multiplication.
MAX_SHORT_TEXT_TERMS = 96

# To limit skew, the suffixes of a more frequent term are split into buckets of about this size and compared pairwise.
PIECE_TAILS = 50_000

# Approximate number of weights per task: for the suffix search, and for each side of a tile.
BUNDLE_WEIGHTS = 1_000_000
BLOCK_WEIGHTS = 2_000_000

# Approximate number of entries in each batch's temporary arrays.
LOT_ENTRIES = 1 << 18

# A text's candidates are scored directly unless they outnumber its remaining terms by more than this.
DIRECT_COMPARE_CANDIDATES = 4

# This many of a tile's most frequent terms are multiplied as dense matrices.
DENSE_TERMS = 128


def find_top_k_matches(vectors_df: DataFrame, count: int) -> DataFrame:
    """Find the ``count`` most similar ``other`` profiles that share a term with each ``profile``.

    Ties go to the lower profile. ``vectors_df`` holds each profile's ``terms`` from rarest to most frequent, their
    document frequencies (``dfs``) and ``weights``, and the minimum similarity (``needed``). The result may also include
    matches outside the top k, whose ``similarity`` may be underestimated.
    """
    vectors_df = materialize(
        vectors_df.filter("profile IS NOT NULL AND size(terms) > 0")
    )
    num_terms = size("terms").cast("bigint")
    is_short = num_terms <= MAX_SHORT_TEXT_TERMS
    size_aggs = (
        F.sum(when(is_short, num_terms * (num_terms + 1) / 2)),
        F.sum(when(~is_short, num_terms)),
        F.sum(num_terms),
    )
    suffix_nnz, long_nnz, total_nnz = (
        total or 1 for total in vectors_df.agg(*size_aggs).first()
    )
    min_tasks = min(
        get_parallelism(vectors_df.sparkSession),
        math.ceil((suffix_nnz + total_nnz) / LOT_ENTRIES),
    )

    num_suffix_tasks = max(math.ceil(suffix_nnz / BUNDLE_WEIGHTS), min_tasks)
    suffixes_df = _build_suffix_groups(vectors_df.filter(is_short)).withColumn(
        "task", pmod("group", lit(num_suffix_tasks)).cast("int")
    )
    matches_df = _run_search_tasks(suffixes_df, num_suffix_tasks, _search_groups, count)

    num_long_blocks = math.ceil(long_nnz / BLOCK_WEIGHTS)
    num_blocks = max(
        math.ceil(total_nnz / BLOCK_WEIGHTS), math.ceil(min_tasks / num_long_blocks)
    )
    if long_nnz > MAX_SHORT_TEXT_TERMS:
        long_texts_df = _replicate_across_blocks(
            vectors_df.filter(~is_short), num_long_blocks, num_blocks
        ).withColumn("task", expr(f"own * {num_blocks} + met"))
        all_texts_df = _replicate_across_blocks(
            vectors_df, num_blocks, num_long_blocks
        ).withColumn("task", expr(f"met * {num_blocks} + own"))
        tiles_df = long_texts_df.withColumn("is_column", lit(True)).union(
            all_texts_df.withColumn("is_column", lit(False))
        )
        matches_df = matches_df.union(
            _run_search_tasks(
                tiles_df.drop("dfs", "own", "met"),
                num_long_blocks * num_blocks,
                _score_tile,
                count,
            )
        )
    return materialize(
        matches_df.groupBy("profile", "other").agg(
            F.max("similarity").alias("similarity")
        )
    )


def _build_suffix_groups(vectors_df: DataFrame) -> DataFrame:
    """Explode each text into its suffixes and assign each a ``group`` key.

    Frequent terms are salted across several groups, after pruning suffixes whose norm is too small to yield a match.
    """
    slice_exprs = [
        f"slice({name}, at + 1, size(terms)) AS {name}" for name in ("terms", "weights")
    ]
    suffixes_df = vectors_df.selectExpr("*", "posexplode(terms) AS (at, term)")
    suffixes_df = suffixes_df.selectExpr(
        "profile", "needed", "term", "dfs[at] AS df", *slice_exprs
    )
    suffix_norm = expr(
        "sqrt(aggregate(weights, 0D, (total, weight) -> total + weight * weight))"
    )
    frequent_df = materialize(
        suffixes_df.filter(col("df") > PIECE_TAILS).withColumn("rest", suffix_norm)
    )
    min_norms_df = frequent_df.groupBy("term").agg(expr("min(needed / rest) AS least"))
    candidates_df = frequent_df.join(broadcast(min_norms_df), "term").filter(
        "rest >= needed OR rest >= least"
    )
    bucket_counts_df = candidates_df.groupBy("term").agg(
        ceil(F.count("*") / PIECE_TAILS).alias("pieces")
    )
    salted_df = candidates_df.join(broadcast(bucket_counts_df), "term").selectExpr(
        "*",
        "pmod(xxhash64(profile), pieces) AS own",
        "explode(sequence(0L, pieces - 1)) AS met",
    )
    bucket_pairs_df = salted_df.filter("own != met OR pieces = 1")
    output_cols = "profile", "needed", "terms", "weights"
    rare_df = suffixes_df.filter(col("df") <= PIECE_TAILS).selectExpr(
        *output_cols, "xxhash64(term) AS group"
    )
    return rare_df.union(
        bucket_pairs_df.selectExpr(
            *output_cols, "xxhash64(term, least(own, met), greatest(own, met))"
        )
    )


def _replicate_across_blocks(
    vectors_df: DataFrame, num_blocks: int, num_other_blocks: int
) -> DataFrame:
    """Hash each text to a block (``own``) and replicate it once for each block on the other side (``met``)."""
    block_expr = f"pmod(hash(profile), {num_blocks}) AS own"
    other_block_expr = f"explode(sequence(0, {num_other_blocks - 1})) AS met"
    return vectors_df.selectExpr("*", block_expr, other_block_expr)


def _run_search_tasks(
    rows: DataFrame, num_tasks: int, search_fn: Callable, count: int
) -> DataFrame:
    """Partition the rows by ``task`` and return the top matches that ``search_fn`` finds within each task."""

    def search_task(table: pa.Table) -> pa.Table:
        search_fn(state := _TopKSearchState(table, count), table)
        query_ids, match_ids, similarity = state.best()
        columns = (
            table["profile"].take(query_ids),
            table["profile"].take(match_ids),
            np.minimum(similarity, 1),
        )
        return pa.table(list(columns), ["profile", "other", "similarity"])

    schema = rows.selectExpr(
        "profile", "profile AS other", "needed AS similarity"
    ).schema
    return (
        rows.repartitionById(num_tasks, "task")
        .groupBy("task")
        .applyInArrow(search_task, schema)
    )


def _expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two parallel arrays: the index of the source range, and the value."""
    range_ids = np.arange(len(sizes)).repeat(sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(sizes) + sizes)[range_ids],
    )


def _batch_by_cost(items: np.ndarray, costs: np.ndarray) -> Iterator[np.ndarray]:
    return filter(
        len,
        np.split(items, np.flatnonzero(np.diff(np.cumsum(costs) // LOT_ENTRIES)) + 1),
    )


class _TopKSearchState:
    """A task's flattened vectors and each one's running top-k matches, which raise its threshold (``needed``)."""

    def __init__(self, table: pa.Table, count: int):
        self.ranks = pc.rank(table["profile"], tiebreaker="dense").to_numpy()
        self.needed = np.maximum(table["needed"].to_numpy(), np.finfo(float).tiny)
        self.sizes = pc.list_value_length(table["terms"]).to_numpy().astype(np.intp)
        self.starts, self.owners = np.cumsum(self.sizes) - self.sizes, np.arange(
            len(table)
        ).repeat(self.sizes)
        encoded_terms = (
            pc.list_flatten(table["terms"]).combine_chunks().dictionary_encode()
        )
        self.terms = encoded_terms.indices.to_numpy()
        self.vocabulary = len(encoded_terms.dictionary)
        self.weights = pc.list_flatten(table["weights"]).to_numpy()
        self._count, self._offered, self._found = (
            count,
            0,
            [(self.sizes[:0], self.sizes[:0], self.needed[:0])],
        )

    @cached_property
    def rests(self) -> np.ndarray:
        """The squared norm of the suffix starting at each entry, rounded up."""
        squares = np.ceil(self.weights**2 * 2.0**32).astype(np.int64)
        prefix_sums = np.cumsum(squares)
        return (
            prefix_sums[self.starts + self.sizes - 1][self.owners]
            - prefix_sums
            + squares
        ) / 2.0**32

    @cached_property
    def _by_text_and_term(self) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys := self.owners * self.vocabulary + self.terms)
        return keys[order], self.weights[order]

    def compare(self, query_ids: np.ndarray, match_ids: np.ndarray) -> None:
        """Compute the dot product of each pair and record it as a candidate match."""
        (keys, weights), (pair_ids, entries) = self._by_text_and_term, _expand_ranges(
            self.starts[match_ids], self.sizes[match_ids]
        )
        positions = np.searchsorted(
            keys,
            lookup_keys := (query_ids * self.vocabulary)[pair_ids]
            + self.terms[entries],
        )
        hits = np.flatnonzero(keys.take(positions, mode="clip") == lookup_keys)
        self.offer(
            query_ids,
            match_ids,
            np.bincount(
                pair_ids[hits],
                weights[positions[hits]] * self.weights[entries[hits]],
                len(query_ids),
            ),
        )

    def offer(
        self, query_ids: np.ndarray, match_ids: np.ndarray, similarity: np.ndarray
    ) -> None:
        accepted = np.flatnonzero(
            (similarity >= self.needed[query_ids])
            & (self.ranks[query_ids] != self.ranks[match_ids])
        )
        self._found.append(
            (query_ids[accepted], match_ids[accepted], similarity[accepted])
        )
        self._offered += len(accepted)
        if self._offered > len(self._found[0][0]):
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate the recorded matches and return the top k for each text, discarding the rest."""
        query_ids, match_ids, similarity = map(np.concatenate, zip(*self._found))
        order = np.lexsort(
            (
                match_ids,
                self.ranks[match_ids],
                -similarity.round(SIMILARITY_DECIMALS),
                query_ids,
            )
        )
        order = order[
            np.diff((query_ids * len(self.sizes) + match_ids)[order], prepend=-1) != 0
        ]
        match_ranks = np.arange(len(order)) - np.searchsorted(
            query_ids[order], query_ids[order]
        )
        top_k = order[match_ranks < self._count]
        kth = order[match_ranks == self._count - 1]
        np.maximum.at(
            self.needed, query_ids[kth], similarity[kth] - SIMILARITY_TOLERANCE
        )
        self._offered, self._found = 0, [
            (query_ids[top_k], match_ids[top_k], similarity[top_k])
        ]
        return self._found[0]


class _CandidateGroups(NamedTuple):
    """Texts grouped by shared terms, with each group stored contiguously.

    For each member, ``entries`` indexes the last shared term and ``squares`` sums the squared weights of all shared
    terms. Its candidates are the first ``partners`` members of its group, which starts at ``firsts``. ``origins`` holds
    its index before sorting.
    """

    entries: np.ndarray
    squares: np.ndarray
    firsts: np.ndarray
    partners: np.ndarray
    origins: np.ndarray


def _build_candidate_groups(
    texts: _TopKSearchState,
    group_ids: np.ndarray,
    entries: np.ndarray,
    prefix_squares: np.ndarray,
    suffix_squares: np.ndarray,
) -> _CandidateGroups:
    """Sort each group by descending norm bound and count each member's candidates.

    The bound combines the squared weights shared before the member's entry (``prefix_squares``) with those it could
    still share (``suffix_squares``).
    """
    quantization_levels = 1 << 24
    norms = np.sqrt(prefix_squares + suffix_squares)
    source_indices = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
    sort_keys = group_ids[source_indices] * 4 * quantization_levels - np.ceil(
        norms[source_indices] * quantization_levels
    ).astype(np.intp)
    order = np.argsort(sort_keys)
    source_indices = source_indices[order]
    sort_keys = sort_keys[order]
    base_keys = group_ids[source_indices] * 4 * quantization_levels
    entries = entries[source_indices]
    min_norms = np.minimum(
        texts.needed[texts.owners[entries]] / norms[source_indices], 2
    )
    group_starts = np.searchsorted(base_keys, base_keys)
    candidate_counts = (
        np.searchsorted(
            sort_keys,
            base_keys - (min_norms * quantization_levels).astype(np.intp),
            "right",
        )
        - group_starts
    )
    return _CandidateGroups(
        entries,
        prefix_squares[source_indices] + texts.weights[entries] ** 2,
        group_starts,
        candidate_counts,
        source_indices,
    )


def _score_candidates(
    texts: _TopKSearchState, groups: _CandidateGroups, queries: np.ndarray
) -> None:
    for batch in _batch_by_cost(
        queries, groups.partners[queries] * (len(texts.terms) // len(texts.sizes))
    ):
        batch_indices, candidates = _expand_ranges(
            groups.firsts[batch], groups.partners[batch]
        )
        non_self_pairs = np.flatnonzero(batch[batch_indices] != candidates)
        texts.compare(
            *(
                texts.owners[groups.entries[side[non_self_pairs]]]
                for side in (batch[batch_indices], candidates)
            )
        )


def _search_candidates(
    texts: _TopKSearchState, groups: _CandidateGroups, is_query: np.ndarray
) -> None:
    """Score each query's candidates directly if that is cheaper; otherwise recurse on the next shared term."""
    entries, shared_squares, group_starts, candidate_counts, _ = groups
    remaining_terms = (texts.starts + texts.sizes)[texts.owners[entries]] - entries - 1
    try_split = is_query & (
        candidate_counts > remaining_terms + DIRECT_COMPARE_CANDIDATES
    )
    _score_candidates(texts, groups, np.flatnonzero(is_query & ~try_split))
    max_candidates = np.zeros(len(entries), np.intp)
    np.maximum.at(max_candidates, group_starts[try_split], candidate_counts[try_split])
    members = np.flatnonzero(
        try_split
        | (np.arange(len(entries)) - group_starts < max_candidates[group_starts])
    )
    # Assign each group's total cost to its first member so that no group spans two batches.
    for batch in _batch_by_cost(
        members,
        np.bincount(group_starts[members], remaining_terms[members], len(entries))[
            members
        ],
    ):
        terminal_groups = _build_candidate_groups(
            texts,
            group_starts[batch],
            entries[batch],
            shared_squares[batch],
            np.zeros(len(batch)),
        )
        parents, next_entries = _expand_ranges(
            entries[batch] + 1, remaining_terms[batch]
        )
        parents = batch[parents]
        subgroup_ids = (
            pa.array(
                group_starts[parents] * texts.vocabulary + texts.terms[next_entries]
            )
            .dictionary_encode()
            .indices
        )
        subgroups = _build_candidate_groups(
            texts,
            subgroup_ids.to_numpy().astype(np.intp),
            next_entries,
            shared_squares[parents],
            texts.rests[next_entries],
        )
        parents = parents[subgroups.origins]
        should_recurse = try_split & (
            np.bincount(parents, subgroups.partners, len(entries)) < candidate_counts
        )
        _score_candidates(
            texts, groups, batch[try_split[batch] & ~should_recurse[batch]]
        )
        _score_candidates(
            texts,
            terminal_groups,
            np.flatnonzero(should_recurse[batch[terminal_groups.origins]]),
        )
        _search_candidates(texts, subgroups, should_recurse[parents])


def _search_groups(texts: _TopKSearchState, table: pa.Table) -> None:
    group_ids = np.unique(table["group"].to_numpy(), return_inverse=True)[1]
    groups = _build_candidate_groups(
        texts, group_ids, texts.starts, np.zeros(len(table)), texts.rests[texts.starts]
    )
    _search_candidates(texts, groups, np.ones(len(groups.entries), bool))


def _score_tile(texts: _TopKSearchState, table: pa.Table) -> None:
    """Score every row-column pair in a tile and record the matches in both directions."""
    is_column = table["is_column"].to_numpy()
    rows = np.flatnonzero(~is_column)
    columns = np.flatnonzero(is_column)
    is_column_entry = is_column[texts.owners]
    row_term_counts, posting_counts = (
        np.bincount(texts.terms[mask], minlength=texts.vocabulary)
        for mask in (~is_column_entry, is_column_entry)
    )
    dense_terms = np.argsort(-row_term_counts * posting_counts)[:DENSE_TERMS]
    dense_indices = np.full(texts.vocabulary, DENSE_TERMS)
    dense_indices[dense_terms], posting_counts[dense_terms] = (
        np.arange(len(dense_terms)),
        0,
    )

    def build_dense_matrix(text_ids: np.ndarray) -> np.ndarray:
        row_indices, entries = _expand_ranges(
            texts.starts[text_ids], texts.sizes[text_ids]
        )
        matrix = np.zeros((len(text_ids), DENSE_TERMS + 1))
        matrix[row_indices, dense_indices[texts.terms[entries]]] = texts.weights[
            entries
        ]
        return matrix[:, :DENSE_TERMS]

    postings = np.flatnonzero(is_column_entry & (posting_counts > 0)[texts.terms])
    postings = postings[np.argsort(texts.terms[postings])]
    posting_starts = np.cumsum(posting_counts) - posting_counts
    column_matrix = build_dense_matrix(columns).T
    posting_columns = np.searchsorted(columns, texts.owners[postings])
    posting_weights = texts.weights[postings]
    for batch in _batch_by_cost(
        rows,
        np.add.reduceat(posting_counts[texts.terms], texts.starts)[rows]
        + len(columns)
        + DENSE_TERMS,
    ):
        dot_products, (row_indices, entries) = build_dense_matrix(
            batch
        ) @ column_matrix, _expand_ranges(texts.starts[batch], texts.sizes[batch])
        entry_indices, posting_indices = _expand_ranges(
            posting_starts[texts.terms[entries]], posting_counts[texts.terms[entries]]
        )
        flat_indices = (row_indices * len(columns))[entry_indices] + posting_columns[
            posting_indices
        ]
        np.add.at(
            dot_products.reshape(-1),
            flat_indices,
            texts.weights[entries][entry_indices] * posting_weights[posting_indices],
        )
        flat_indices = np.flatnonzero(
            dot_products >= np.minimum.outer(texts.needed[batch], texts.needed[columns])
        )
        left = batch[flat_indices // len(columns)]
        right = columns[flat_indices % len(columns)]
        texts.offer(left, right, dot_products.take(flat_indices))
        texts.offer(right, left, dot_products.take(flat_indices))
