"""Tests for the Bradley-Terry quality filter. The low-quality texts are synthetic."""

import zlib

import numpy as np
import pytest

from tabrisk.llm import queries
from tabrisk.llm.quality import (
    drop_low_quality,
    fit_logistic,
    score_quality,
    train_on_preferences,
    train_quality_model,
)
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, assign_ids, generate_text
from tests.support import load

LABELS_SCHEMA = "doc_id bigint, quality int"
PREFERENCES_SCHEMA = "winner_id bigint, loser_id bigint"
HIGH_QUALITY_TEXTS = [generate_text(seed, 40 + seed) + "." for seed in range(30)]
LOW_QUALITY_TEXTS = [
    generate_text(seed, 40 + seed, 9).upper().replace(" ", "$$$ ") for seed in range(10)
]


@pytest.fixture
def docs(table):
    return table(assign_ids(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS), DOCS_SCHEMA)


@pytest.fixture
def model(table, docs):
    valid_labels = [
        (doc_id, int(doc_id < len(HIGH_QUALITY_TEXTS))) for doc_id in range(0, 40, 2)
    ]
    return train_quality_model(
        docs,
        table(
            [*valid_labels, (1, None), (3, 7), (5, 0), (5, 1), (None, 1), (99, 0)],
            LABELS_SCHEMA,
        ),
    )


def test_fit_recovers_true_weights_from_simulated_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([1.5, -0.5, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_wins = rng.random(len(differences)) < 1 / (
        1 + np.exp(-differences @ true_weights)
    )
    winner_minus_loser = np.where(first_wins[:, None], differences, -differences)
    assert fit_logistic(
        winner_minus_loser, np.ones(len(differences)), 1e-3
    ) == pytest.approx(true_weights, abs=0.05)


def test_drops_labelled_and_unlabelled_low_quality_documents(docs, model):
    assert sorted(map(tuple, drop_low_quality(docs, model).collect())) == assign_ids(
        HIGH_QUALITY_TEXTS
    )


def test_model_trained_on_noisy_preferences_ranks_unseen_documents(table):
    def generate_corrupted_text(doc_id):
        words = generate_text(doc_id, 100).split()
        return " ".join(
            [f"{word.upper()}$$$" for word in words[: 20 * (doc_id % 5)]]
            + words[20 * (doc_id % 5) :]
        )

    docs = table(
        [(doc_id, generate_corrupted_text(doc_id)) for doc_id in range(100)],
        DOCS_SCHEMA,
    )
    rng = np.random.default_rng(1)
    sampled_pairs = rng.integers(60, size=(900, 2)).tolist()
    judgements = [
        sorted(pair, key=lambda doc_id: doc_id % 5 + rng.gumbel())
        for pair in sampled_pairs
    ]
    model = train_on_preferences(
        docs, table(judgements + [(4, 0)] * 500, PREFERENCES_SCHEMA), max_pairs=600
    )
    accepted_df = drop_low_quality(docs.where("doc_id >= 60"), model, reject_share=0.4)
    assert sorted(row.doc_id for row in accepted_df.collect()) == [
        doc_id for doc_id in range(60, 100) if doc_id % 5 < 3
    ]


@pytest.mark.parametrize(
    "judgements",
    [[], [(None, 1), (2, None), (3, 3), (99, 0), (0, -1)], [(0, 35), (35, 0)]],
)
def test_accepts_all_documents_when_preferences_are_empty_invalid_or_tied(
    table, docs, judgements
):
    scored = score_quality(
        docs, train_on_preferences(docs, table(judgements, PREFERENCES_SCHEMA))
    ).collect()
    assert {(row.score, row.accepted) for row in scored} == {(0.7, True)}


@pytest.mark.parametrize("share", [0.0, 0.1, 0.6, 1.0])
def test_threshold_is_an_exact_quantile(docs, model, share):
    ranked = sorted(
        score_quality(docs, model, reject_share=share).collect(),
        key=lambda row: row.strength,
    )
    assert [row.accepted for row in ranked] == [
        rank >= 40 * share for rank in range(40)
    ]
    assert [row.score for row in ranked] == sorted(row.score for row in ranked)


def test_accepts_ties_at_threshold(table, model):
    assert all(
        row.accepted
        for row in score_quality(
            table(assign_ids(HIGH_QUALITY_TEXTS[:1] * 4), DOCS_SCHEMA), model, 0.5
        ).collect()
    )


def test_edge_case_scores_depend_only_on_text(table, model):
    rows = [
        *assign_ids(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 300_000),
                HIGH_QUALITY_TEXTS[0],
                HIGH_QUALITY_TEXTS[0],
            ]
        ),
        (3, "one"),
    ]
    docs = table(
        [(*row, 2.0) for row in [*rows, (None, "x")]], f"{DOCS_SCHEMA}, strength double"
    )
    scored = score_quality(docs, model).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] and scores[len(rows) - 2] == scores[len(rows) - 3]
    assert score_quality(table([], DOCS_SCHEMA), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)], [(35, 0)]])
def test_accepts_all_documents_when_labels_yield_no_training_pairs(table, docs, labels):
    scored = score_quality(
        docs, train_quality_model(docs, table(labels, LABELS_SCHEMA))
    ).collect()
    assert {(row.score, row.accepted) for row in scored} == {(0.7, True)}


def test_predicts_held_out_labels_without_leakage(spark, medium, data_with):
    docs = load(medium, "documents")
    labels = load(medium, "labels")
    scores = (
        queries.quality_scores(spark, medium)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in sorted(docs.doc_id)
    ]
    assert (scores.predicted == (scores.score >= 0.7)).all()
    held_out = scores[scores.held_out].merge(labels)
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9

    labels.loc[labels.doc_id.isin(held_out.doc_id), "quality"] ^= 1
    flipped_labels_dir = data_with(
        documents=docs[["doc_id", "text"]].to_dict("records")[::-1],
        labels=labels.to_dict("records"),
    )
    assert (
        queries.quality_scores(spark, flipped_labels_dir)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
        .equals(scores)
    )
