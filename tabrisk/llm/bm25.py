"""An in-memory BM25 index that answers threshold queries using block-max WAND (Ding and Suel, 2011).

Scores are normalised by each entry's self-score, so 1 means that the query contains all of the entry's terms and a
single threshold works for entries of any length.
"""

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np

K1 = 1.2
B = 0.75
BLOCK_POSTINGS = 16


def term_weights(
    term_freq: np.ndarray,
    doc_length: np.ndarray,
    doc_freq: np.ndarray,
    entries: int,
    mean_length: float,
) -> np.ndarray:
    """Compute BM25 term weights for a corpus of ``entries`` documents averaging ``mean_length`` terms."""
    idf = np.log1p((entries - doc_freq + 0.5) / (doc_freq + 0.5))
    return (
        idf
        * term_freq
        * (K1 + 1)
        / (term_freq + K1 * (1 - B + B * doc_length / mean_length))
    )


@dataclass(frozen=True)
class InvertedIndex:
    """Concatenated posting lists sorted by term and entry, with the maximum impact per term and per block."""

    terms: np.ndarray
    offsets: np.ndarray
    term_max: np.ndarray
    entries: np.ndarray
    impacts: np.ndarray
    block_max: np.ndarray
    block_last: np.ndarray

    @classmethod
    def build(
        cls,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        boosts: np.ndarray | float = 1.0,
    ) -> "InvertedIndex":
        """Build an index from one or more postings, each a unique (term, entry id) pair with a weight.

        Posting impacts are multiplied by ``boosts``, which lets some entries reach a threshold more easily.
        """
        order = np.lexsort((entries, terms))
        impacts = (boosts * weights / np.bincount(entries, weights)[entries])[order]
        entries = entries[order]
        unique_terms, starts, sizes = np.unique(
            terms[order], return_index=True, return_counts=True
        )
        block_starts = np.flatnonzero(
            (np.arange(len(order)) - np.repeat(starts, sizes)) % BLOCK_POSTINGS == 0
        )
        block_sizes = np.diff(block_starts, append=len(order))
        return cls(
            terms=unique_terms,
            offsets=np.append(starts, len(order)),
            term_max=np.maximum.reduceat(impacts, starts),
            entries=entries,
            impacts=impacts,
            block_max=np.repeat(
                np.maximum.reduceat(impacts, block_starts), block_sizes
            ),
            block_last=np.repeat(entries[block_starts + block_sizes - 1], block_sizes),
        )

    def search(self, query: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """Return all (entry, score) pairs that reach the positive ``threshold`` for a query of unique term indices."""
        entries = memoryview(self.entries)
        impacts = memoryview(self.impacts)
        block_max = memoryview(self.block_max)
        block_last = memoryview(self.block_last)
        posting_lists = zip(
            *(
                x.tolist()
                for x in (
                    self.offsets[query],
                    self.offsets[query + 1],
                    self.term_max[query],
                )
            )
        )
        cursors = [(entries[pos], pos, end, bound) for pos, end, bound in posting_lists]
        hits = []
        while True:
            cursors.sort()
            pivot = _find_pivot(cursors, threshold)
            if pivot is None:
                return hits
            n_active = bisect_left(cursors, (pivot + 1,))
            active = [
                (bisect_left(entries, pivot, pos, end), end, bound)
                for _, pos, end, bound in cursors[:n_active]
            ]
            active = [cursor for cursor in active if cursor[0] < cursor[1]]
            if sum(block_max[pos] for pos, _, _ in active) >= threshold:
                score = sum(
                    impacts[pos] for pos, _, _ in active if entries[pos] == pivot
                )
                if score >= threshold:
                    hits.append((pivot, score))
                target = pivot + 1
            else:
                # Skip ahead: no entry can reach the threshold until a current block ends or the next cursor is reached.
                next_entries = [
                    cursor[0] for cursor in cursors[n_active : n_active + 1]
                ]
                target = min(
                    [block_last[pos] + 1 for pos, _, _ in active] + next_entries,
                    default=pivot + 1,
                )
            advanced = (
                (bisect_left(entries, target, pos, end), end, bound)
                for pos, end, bound in active
            )
            cursors[:n_active] = [
                (entries[pos], pos, end, bound)
                for pos, end, bound in advanced
                if pos < end
            ]


def _find_pivot(cursors: list[tuple], threshold: float) -> int | None:
    """Return the first entry at which the sorted cursors' cumulative maximum impact reaches the threshold, or None."""
    upper_bound = 0.0
    for entry, _, _, max_impact in cursors:
        upper_bound += max_impact
        if upper_bound >= threshold:
            return entry
    return None
