"""Test top-k text similarity search against a brute-force baseline, and check that it prunes candidate pairs."""

import numpy as np
import pyarrow as pa
import pytest

from tabrisk.operators import best_matches, cosine


def generate_word_counts(num_docs: int, vocab_size: int) -> np.ndarray:
    """Generate synthetic word counts with a few very common words and some long, empty or duplicate documents."""
    rng = np.random.default_rng(1)
    word_weights = 1 / np.arange(2, vocab_size + 2)
    lengths = np.where(
        np.arange(num_docs) % 40 == 0, 400, rng.integers(25, size=num_docs)
    )
    counts = rng.multinomial(lengths, word_weights / word_weights.sum())
    counts[-6:] = counts[1]
    return counts


def to_unit_vectors(counts: np.ndarray) -> np.ndarray:
    tfidf = counts * (
        1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    )
    return tfidf / np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1)


@pytest.mark.parametrize(
    "limits", [{}, {"PIECE_TAILS": 50, "BUNDLE_WEIGHTS": 9_000, "BLOCK_WEIGHTS": 2_000}]
)
def test_top_k_matches_are_exact_without_shuffling_candidate_pairs(
    table, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(best_matches, name, value)
    pair_counts = []
    original_join = cosine.with_both_sides
    monkeypatch.setattr(
        cosine,
        "with_both_sides",
        lambda *args: pair_counts.append(args[0].count()) or original_join(*args),
    )
    counts = generate_word_counts(600, 500)
    rows = [
        (i, " ".join(f"w{word}" for word in np.arange(500).repeat(doc_counts)))
        for i, doc_counts in enumerate(counts)
    ]
    actual = sorted(
        cosine.find_most_similar(
            table(rows, "key bigint, text string"), "key", "text", 3
        ).collect()
    )
    similarities = to_unit_vectors(counts) @ to_unit_vectors(counts).T - 2 * np.eye(
        len(counts)
    )
    expected_ids = np.argsort(-similarities.round(9), axis=1, kind="stable")[:, :3]
    assert [row.match_id for row in actual] == expected_ids.ravel().tolist()
    np.testing.assert_allclose(
        [row.similarity for row in actual],
        np.take_along_axis(similarities, expected_ids, 1).ravel(),
    )
    assert sum(pair_counts) < len(rows)


def test_prunes_comparisons_between_documents_sharing_a_common_term(monkeypatch):
    counts = np.delete(generate_word_counts(2_000, 2_000), np.s_[::40], axis=0)[:, ::-1]
    counts[:, 0] = 1
    vectors = to_unit_vectors(counts)
    similarities = vectors @ vectors.T - 2 * np.eye(len(counts))
    expected_ids = np.argsort(-similarities.round(9), axis=1, kind="stable")[:, :3]
    columns = {
        "terms": [np.flatnonzero(vec) for vec in vectors],
        "weights": [vec[vec > 0] for vec in vectors],
    }
    columns |= {"profile": np.arange(len(counts)), "group": np.zeros(len(counts), int)}
    arrow_table = pa.table(
        columns
        | {"needed": 0.9 * similarities[columns["profile"], expected_ids[:, -1]]}
    )
    state = best_matches._TopKSearchState(arrow_table, 3)
    comparison_counts = []
    original_compare = state.compare
    monkeypatch.setattr(
        state,
        "compare",
        lambda left, right: comparison_counts.append(len(left))
        or original_compare(left, right),
    )
    monkeypatch.setattr(best_matches, "LOT_ENTRIES", 500)
    best_matches._search_groups(state, arrow_table)
    assert state.best()[1].tolist() == expected_ids.ravel().tolist()
    assert sum(comparison_counts) < similarities.size / 20
