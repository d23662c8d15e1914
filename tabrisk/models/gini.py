"""Growing one randomised Gini tree inside a task, many nodes at a time."""

import math
from functools import reduce
from operator import iadd
from typing import NamedTuple

import numpy as np

from tabrisk.models.bins import FeatureBins

LEAF = -1

# Nodes are divided together while their histograms have at most this many cells.
_MAX_CELLS_PER_BATCH = 1 << 17

_HISTOGRAM_CHUNK_SIZE = 1 << 16


class TreeParams(NamedTuple):
    """The most levels, the fewest rows in a leaf, the features tried per node, and what a good and a bad row weigh."""

    depth: int
    min_leaf: int
    features: int
    class_weights: np.ndarray


class FlatTree(NamedTuple):
    """Arrays by node, root first: the bin it is split at, its left child (the right one follows), rows and bad share.

    ``gains`` has each feature's share of the tree's decrease in impurity.
    """

    split: np.ndarray
    child: np.ndarray
    cover: np.ndarray
    value: np.ndarray
    gains: np.ndarray


def _gini_impurity(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    good = counts[0] * weights[0]
    bad = counts[1] * weights[1]
    return good * bad / (good + bad)


def _find_valid_splits(
    histogram: np.ndarray,
    sizes: np.ndarray,
    bins: FeatureBins,
    min_leaf: int,
    is_tried: np.ndarray | bool = True,
) -> list[np.ndarray]:
    """The tried splits that leave enough rows on both sides: their node, bin, and rows and bad rows on the right."""
    both = histogram[0] + histogram[1]
    filled = np.flatnonzero((both > 0) & is_tried)
    node = filled // len(bins.tests)
    split = filled - node * len(bins.tests)
    # A split sends the filled bins from its own to the last of its node and feature to the right.
    feature = node * len(bins.features) + bins.feature.take(split)
    ends = np.bincount(feature).cumsum().take(feature)
    rows_before, bad_before = (
        np.append(0, each.take(filled).cumsum()) for each in (both, histogram[1])
    )
    size = rows_before.take(ends) - rows_before[:-1]
    valid = np.flatnonzero(np.minimum(size, sizes.take(node) - size) >= min_leaf)
    bad = bad_before.take(ends.take(valid)) - bad_before.take(valid)
    return [node.take(valid), split.take(valid), size.take(valid), bad]


def _find_best_splits(
    histogram: np.ndarray,
    totals: np.ndarray,
    bins: FeatureBins,
    rule: TreeParams,
    random: np.random.Generator,
) -> tuple[np.ndarray, ...]:
    """For the nodes that can be split: their place, the bin, the class counts on its right and the gain.

    A node tries features in a random order, and goes on beyond its quota until one of them can part its rows.
    All counts are indexed by class first.
    """
    sizes = totals[0] + totals[1]
    weights = rule.class_weights
    turns = random.random((len(sizes), len(bins.features)), np.float32)
    in_quota = turns <= np.sort(turns, axis=1)[:, rule.features - 1, None]
    tried = _find_valid_splits(
        histogram, sizes, bins, rule.min_leaf, in_quota.take(bins.feature, axis=1)
    )
    if len(stuck := np.flatnonzero(np.bincount(tried[0], minlength=len(sizes)) == 0)):
        owner, split, *counts = _find_valid_splits(
            histogram.take(stuck, axis=1), sizes[stuck], bins, rule.min_leaf
        )
        turn = turns[stuck[owner], bins.feature[split]]
        earliest = np.ones(len(stuck), np.float32)
        np.minimum.at(earliest, owner, turn)
        first = np.flatnonzero(turn == earliest[owner])
        tried = [
            np.append(own, more[first])
            for own, more in zip(tried, (stuck[owner], split, *counts))
        ]

    node, split, size, bad = tried
    right = np.array([size - bad, bad])
    left = totals.take(node, axis=1) - right
    gain = (
        _gini_impurity(totals, weights)[node]
        - _gini_impurity(right, weights)
        - _gini_impurity(left, weights)
    )
    highest = np.full(len(sizes), 1e-12)
    np.maximum.at(highest, node, gain)
    best = np.flatnonzero(gain == highest[node])
    best = best[np.unique(node[best], return_index=True)[1]]
    return node[best], split[best], right[:, best], gain[best]


def grow_tree(
    binned: np.ndarray,
    labels: np.ndarray,
    bins: FeatureBins,
    rule: TreeParams,
    random: np.random.Generator,
) -> FlatTree:
    """A tree of as many rows as there are, drawn with replacement.

    While nodes are large only the smaller child of a split is counted; the other is what remains of its parent.
    """
    copies = np.bincount(
        random.integers(len(labels), size=len(labels)), minlength=len(labels)
    )
    drawn = np.flatnonzero(copies)
    capacity = min(2 * len(labels), 2 << rule.depth)
    splits, children = np.full((2, capacity), LEAF, np.int32)
    counts = np.zeros((2, capacity), np.int64)
    gains = np.zeros(len(bins.features))
    size = 1
    counts[:, 0] = np.bincount(labels, copies, 2)

    def count(rows: np.ndarray, places: np.ndarray, nodes: int) -> np.ndarray:
        starts = (labels.take(rows) * nodes + places) * len(bins.tests)
        times = copies.take(rows)
        return _build_histogram(
            binned,
            rows.repeat(times),
            starts.repeat(times),
            (2, nodes, len(bins.tests)),
        )

    work = [(np.array([0]), drawn, np.zeros_like(drawn), 1, None)]
    while work:
        nodes, rows, places, level, histogram = work.pop()
        if (half := len(nodes) // 2) and len(nodes) * len(
            bins.tests
        ) > _MAX_CELLS_PER_BATCH:
            for part, inside in (
                (slice(0, half), places < half),
                (slice(half, None), places >= half),
            ):
                own = np.flatnonzero(inside)
                known = None if histogram is None else histogram[:, part]
                work.append(
                    (
                        nodes[part],
                        rows.take(own),
                        places.take(own) - part.start,
                        level,
                        known,
                    )
                )
            continue
        if histogram is None:
            histogram = count(rows, places, len(nodes))
        divided, split, right, gain = _find_best_splits(
            histogram, counts.take(nodes, axis=1), bins, rule, random
        )
        parents = nodes[divided]
        born = counts[:, size : size + 2 * len(divided)]
        splits[parents], children[parents] = split, size + 2 * np.arange(len(divided))
        born[:, ::2], born[:, 1::2] = counts[:, parents] - right, right
        np.add.at(gains, bins.feature[split], gain)
        is_open = (born.min(axis=0) > 0) & (
            (covers := born.sum(axis=0)) >= 2 * rule.min_leaf
        )
        if level < rule.depth and len(opened := np.flatnonzero(is_open)):
            if len(divided) < len(nodes):
                moving = np.flatnonzero((splits[nodes] != LEAF).take(places))
                rows, places = rows.take(moving), places.take(moving)
            reached = (children[nodes].astype(np.intp) - size).take(places)
            reached += goes_right(
                binned, rows, splits[nodes].astype(np.intp).take(places), bins
            )
            known = None
            if len(rows) * binned.shape[1] > 2 * histogram.size:
                is_smaller = np.arange(len(covers)) % 2 == (
                    covers[1::2] < covers[::2]
                ).repeat(2)
                few = np.flatnonzero(is_smaller.take(reached))
                known = count(
                    rows.take(few), reached.take(few) // 2, len(divided)
                ).take(opened // 2, axis=1)
                larger = np.flatnonzero(~is_smaller[opened])
                known[:, larger] = (
                    histogram[:, divided[opened[larger] // 2]] - known[:, larger]
                )
            if len(opened) < len(is_open):
                staying = np.flatnonzero(is_open.take(reached))
                rows, reached = rows.take(staying), (np.cumsum(is_open) - 1).take(
                    reached.take(staying)
                )
            work.append((size + opened, rows, reached, level + 1, known))
        size += 2 * len(divided)
    weighted = counts[:, :size] * rule.class_weights[:, None]
    cover = counts[:, :size].sum(axis=0)
    value = weighted[1] / weighted.sum(axis=0)
    return FlatTree(
        splits[:size],
        children[:size],
        cover.astype(np.int32),
        value,
        gains / (gains.sum() or 1),
    )


def _build_histogram(
    binned: np.ndarray, rows: np.ndarray, starts: np.ndarray, shape: tuple[int, ...]
) -> np.ndarray:
    """Count each row's bins from its start on, in stretches whose arrays stay in the processor's cache."""
    cells = math.prod(shape)
    step = max(_HISTOGRAM_CHUNK_SIZE, 2 * cells) // binned.shape[1]
    stretches = (slice(first, first + step) for first in range(0, len(rows), step))
    places = (
        binned.take(rows[each], axis=0).ravel() + starts[each].repeat(binned.shape[1])
        for each in stretches
    )
    return reduce(
        iadd, (np.bincount(each, minlength=cells) for each in places)
    ).reshape(shape)


def goes_right(
    binned: np.ndarray, rows: np.ndarray, splits: np.ndarray, bins: FeatureBins
) -> np.ndarray:
    """Whether each of ``rows`` goes to the right at its split."""
    own = binned.take(rows * binned.shape[1] + bins.predictor.take(splits))
    return (splits <= own) & (own <= bins.last.take(splits))


def predict_leaf_values(
    binned: np.ndarray,
    split: np.ndarray,
    child: np.ndarray,
    value: np.ndarray,
    bins: FeatureBins,
) -> np.ndarray:
    """The value of the leaf that each row reaches in one tree."""
    nodes = np.zeros(len(binned), np.intp)
    moving = np.arange(len(binned))
    while len(moving := moving[split[nodes[moving]] != LEAF]):
        at = nodes[moving]
        nodes[moving] = child[at] + goes_right(binned, moving, split[at], bins)
    return value[nodes]
