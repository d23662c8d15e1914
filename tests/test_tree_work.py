"""Tests that bound the per-row cost of histogram building and split finding in the tree learners."""

import numpy as np
import pyarrow as pa

from tabrisk.models import gini
from tabrisk.models.bins import UNSEEN_BIN, FeatureBins
from tabrisk.models.preprocessing import CategoricalFeature, Preprocessor


def test_tree_builds_histograms_only_for_smaller_child(monkeypatch):
    rng = np.random.default_rng(1)
    input_sizes = []
    original_bincount = np.bincount
    bins = FeatureBins(
        Preprocessor(
            [],
            [
                CategoricalFeature(f"field{i}", list("abcd"), [0.25] * 4)
                for i in range(20)
            ],
        ),
        {},
    )
    binned = rng.integers(4, size=(20_000, 20)) + 4 * np.arange(20)
    labels = rng.integers(2, size=20_000)
    monkeypatch.setattr(
        np,
        "bincount",
        lambda x, *args, **kwargs: input_sizes.append(len(x))
        or original_bincount(x, *args, **kwargs),
    )
    tree = gini.grow_tree(
        binned,
        labels,
        bins,
        gini.TreeParams(6, 1, 80, np.ones(2)),
        np.random.default_rng(2),
    )
    assert sum(input_sizes) < 3 * binned.size
    bootstrap_indices = np.random.default_rng(2).integers(len(labels), size=len(labels))
    leaf_ids = gini.predict_leaf_values(
        binned[bootstrap_indices],
        tree.split,
        tree.child,
        np.arange(len(tree.split)),
        bins,
    )
    assert (original_bincount(leaf_ids)[leaf_ids] == tree.cover[leaf_ids]).all()
    np.testing.assert_allclose(
        original_bincount(leaf_ids, labels[bootstrap_indices])[leaf_ids],
        (tree.value * tree.cover)[leaf_ids],
    )


def test_split_search_evaluates_only_sampled_features_and_still_yields_pure_leaves(
    monkeypatch,
):
    rng = np.random.default_rng(1)
    input_sizes = []
    original_bincount = np.bincount
    bins = FeatureBins(
        Preprocessor(
            [],
            [
                CategoricalFeature(f"field{i}", list("abcd"), [0.25] * 4)
                for i in range(20)
            ],
        ),
        {},
    )
    binned = bins.of(
        pa.table({name: rng.choice(list("abcd"), 2_000) for name in bins.columns})
    )
    tree = gini.grow_tree(
        binned,
        rng.integers(2, size=2_000),
        bins,
        gini.TreeParams(30, 1, 1, np.ones(2)),
        rng,
    )
    assert set(tree.value[(tree.split == gini.LEAF) & (tree.cover < 4)]) == {0, 1}
    monkeypatch.setattr(
        np,
        "bincount",
        lambda x, *args, **kwargs: input_sizes.append(len(x))
        or original_bincount(x, *args, **kwargs),
    )
    gini._find_best_splits(
        np.full((2, 100, 80), 5),
        np.full((2, 100), 20),
        bins,
        gini.TreeParams(1, 1, 8, np.ones(2)),
        rng,
    )
    assert max(input_sizes) == 100 * 8
    assert binned.itemsize == 1
    assert (
        bins.of(pa.table({name: ["x"] for name in bins.columns})) == UNSEEN_BIN
    ).all()
