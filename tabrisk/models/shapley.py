"""Margins and exact Shapley values for ensembles of shallow trees, computed in batches with lookup tables.

A leaf's effect on a row's margin and on each input's contribution depends only on the outcomes of the split conditions
on its path. Both are precomputed for every combination of outcomes, so evaluating a row only takes table lookups.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Adjacent leaves share a table as long as they use at most this many split conditions; a tree of depth 3 needs 7.
_TESTS_PER_TABLE = 8

# Gauss-Legendre nodes and weights on the unit interval, as column vectors. Entry i is the rule with i + 1 points.
_QUADRATURES = [
    ((x[:, None] + 1) / 2, w[:, None] / 2)
    for x, w in map(np.polynomial.legendre.leggauss, range(1, 17))
]


class Test(NamedTuple):
    """A split condition: whether the model input at index ``input`` exceeds the threshold ``cut``."""

    input: int
    cut: float


class PathEdge(NamedTuple):
    """An edge on a root-to-leaf path, taken when ``test`` evaluates to ``exceeds``.

    ``share`` is the fraction of the parent node's training rows that take it.
    """

    test: Test
    exceeds: bool
    share: float


class Leaf(NamedTuple):
    value: float
    path: tuple[PathEdge, ...]


class _LookupTable(NamedTuple):
    tests: list[int]
    margins: np.ndarray
    contributions: dict[int, np.ndarray]


def estimate_table_entries(leaves: Sequence[Leaf]) -> int:
    """Return an upper bound on the number of entries that :class:`LeafLookupTables` would store."""
    return sum(
        (len(leaf.path) + 1) << max(len(leaf.path), _TESTS_PER_TABLE) for leaf in leaves
    )


def expected_value(leaves: Sequence[Leaf]) -> float:
    """Return the leaves' mean contribution to the margin over the training rows."""
    return sum(
        leaf.value * math.prod(edge.share for edge in leaf.path) for leaf in leaves
    )


class LeafPathEvaluator(NamedTuple):
    """Computes margins by traversing leaf paths, which is slower than lookup tables but works at any depth."""

    leaves: Sequence[Leaf]
    base_margin: float

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Return the margin of each applicant."""
        margins = np.full(inputs.shape[1], self.base_margin)
        for leaf in self.leaves:
            row_indices = np.arange(len(margins))
            for (input_index, threshold), exceeds, _ in leaf.path:
                row_indices = row_indices[
                    (inputs[input_index, row_indices] > threshold) == exceeds
                ]
            margins[row_indices] += leaf.value
        return margins


class LeafLookupTables:
    """Precomputed lookup tables for an ensemble. Batches have one row per model input and one column per applicant.

    If ``explaining`` is false, only the margins are precomputed.
    """

    def __init__(self, leaves: Sequence[Leaf], base_margin: float, explaining: bool):
        splits = sorted({edge.test for leaf in leaves for edge in leaf.path})
        split_indices = {split: index for index, split in enumerate(splits)}
        self.tested = np.array([split.input for split in splits], dtype=int)
        self.cuts = np.array([split.cut for split in splits], dtype=float)
        self.tables = [
            _build_lookup_table(group, split_indices, explaining)
            for group in _group_leaves(leaves)
        ]
        self.base_margin = base_margin
        self.base_value = base_margin + expected_value(leaves)

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Return the margin of each applicant."""
        margins = np.full(inputs.shape[1], self.base_margin)
        for table, bitmasks in self._cases(inputs):
            margins += table.margins.take(bitmasks)
        return margins

    def explain(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the margins and each input's contribution to them."""
        margins = np.full(inputs.shape[1], self.base_margin)
        contributions = np.zeros(inputs.shape)
        for table, bitmasks in self._cases(inputs):
            margins += table.margins.take(bitmasks)
            for input_index, values in table.contributions.items():
                contributions[input_index] += values.take(bitmasks)
        return margins, contributions

    def _cases(self, inputs: np.ndarray) -> Iterator[tuple[_LookupTable, np.ndarray]]:
        outcomes = [
            (inputs[input_index] > threshold).view(np.uint8)
            for input_index, threshold in zip(self.tested, self.cuts, strict=True)
        ]
        for table in self.tables:
            bitmasks = np.zeros(
                inputs.shape[1], np.min_scalar_type(len(table.margins) - 1)
            )
            for split_index in reversed(table.tests):
                bitmasks += bitmasks
                bitmasks += outcomes[split_index]
            yield table, bitmasks.astype(np.intp)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))


def _group_leaves(leaves: Sequence[Leaf]) -> list[list[Leaf]]:
    groups, group_splits = [], set()
    for leaf in leaves:
        leaf_splits = {edge.test for edge in leaf.path}
        if not groups or len(group_splits | leaf_splits) > max(
            _TESTS_PER_TABLE, len(leaf_splits)
        ):
            groups.append([])
            group_splits = set()
        groups[-1].append(leaf)
        group_splits |= leaf_splits
    return groups


def _build_lookup_table(
    leaves: Sequence[Leaf], split_indices: dict[Test, int], explaining: bool
) -> _LookupTable:
    """Build the lookup table for a group of leaves, covering every combination of their split outcomes."""
    splits = sorted({edge.test for leaf in leaves for edge in leaf.path})
    bitmasks = np.arange(1 << len(splits))
    outcomes = {
        split: (bitmasks >> bit & 1).astype(bool) for bit, split in enumerate(splits)
    }
    margins = np.zeros(len(bitmasks))
    contributions = {}
    for leaf in leaves:
        follows_path, cover_fractions = {}, {}
        for edge in leaf.path:
            input_index = edge.test.input
            follows_path[input_index] = follows_path.get(input_index, True) & (
                outcomes[edge.test] == edge.exceeds
            )
            cover_fractions[input_index] = (
                cover_fractions.get(input_index, 1.0) * edge.share
            )
        margins += leaf.value * math.prod(follows_path.values())
        if explaining:
            for input_index, shapley_values in _compute_product_shapley_values(
                follows_path, cover_fractions
            ):
                contributions[input_index] = (
                    contributions.get(input_index, 0.0) + leaf.value * shapley_values
                )
    return _LookupTable(
        [split_indices[split] for split in splits], margins, contributions
    )


def _compute_product_shapley_values(
    present_factors: dict[int, np.ndarray], absent_factors: dict[int, float]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each input's Shapley value for a product with one factor per input.

    Each factor depends on whether its input is present in the coalition. The Shapley value is the integral of a
    polynomial (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.
    """
    nodes, weights = _QUADRATURES[len(present_factors) // 2]
    interpolated_factors = {
        index: nodes * present_factors[index] + (1 - nodes) * absent_factors[index]
        for index in present_factors
    }
    product = weights * math.prod(interpolated_factors.values())
    for index, factor in interpolated_factors.items():
        yield index, (present_factors[index] - absent_factors[index]) * (
            product / factor
        ).sum(axis=0)
