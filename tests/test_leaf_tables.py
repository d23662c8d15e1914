"""Test peak memory usage during batch scoring."""

import tracemalloc

import numpy as np

from tabrisk.models import shapley


def test_batch_scoring_uses_about_one_byte_per_row_per_split():
    leaves = [
        shapley.Leaf(1.0, (shapley.PathEdge(shapley.Test(0, threshold), True, 0.5),))
        for threshold in range(1_000)
    ]
    lookup_tables = shapley.LeafLookupTables(leaves, 0.0, False)
    inputs = np.arange(10_000.0)[None]
    tracemalloc.start()
    try:
        margins = lookup_tables.margins(inputs)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert list(margins) == list(np.minimum(inputs[0], 1_000))
    assert peak_bytes < 2 * len(leaves) * inputs.size
