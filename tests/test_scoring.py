"""Tests for the deployed model, SHAP explanations and form scoring jobs. Invalid models and forms are synthetic."""

import json
import math
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tabrisk.credit import PROBABILITY_COLUMN
from tabrisk.errors import InputError, ModelError
from tabrisk.models.bundle import ModelBundle, load_model
from tabrisk.models.ensemble import Node, TreeEnsemble
from tabrisk.sources.storage import resolve_current_version
from tabrisk.sources.tables import read_table
from tests.support import form

INPUT_FEATURES = "abcde"


def _build_random_tree(rng, tree_id, node_id=1, cover=10_000) -> list[Node]:
    if node_id >= 64 or cover < 2 or (node_id > 3 and rng.random() < 0.25):
        return [Node(tree_id, node_id, cover, leaf_value=rng.normal())]
    left_cover = int(rng.integers(1, cover))
    descendants = _build_random_tree(
        rng, tree_id, 2 * node_id, left_cover
    ) + _build_random_tree(rng, tree_id, 2 * node_id + 1, cover - left_cover)
    return [
        Node(
            tree_id,
            node_id,
            cover,
            str(rng.choice(list(INPUT_FEATURES))),
            cut=float(rng.integers(3)),
        ),
        *descendants,
    ]


def _expected_tree_value(
    nodes: dict, tree_id: int, row: dict, known_features: set, node_id: int = 1
) -> float:
    node = nodes[tree_id, node_id]
    if node.feature is None:
        return node.leaf_value
    if node.feature in known_features:
        return _expected_tree_value(
            nodes,
            tree_id,
            row,
            known_features,
            2 * node_id + (row[node.feature] > node.cut),
        )
    return sum(
        nodes[tree_id, child_id].cover
        / node.cover
        * _expected_tree_value(nodes, tree_id, row, known_features, child_id)
        for child_id in (2 * node_id, 2 * node_id + 1)
    )


def test_contributions_match_exact_shapley_values_on_deep_unbalanced_trees(table):
    rng = np.random.default_rng(5)
    nodes = [
        Node(0, 1, 9, leaf_value=0.3),
        *_build_random_tree(rng, 1),
        *_build_random_tree(rng, 2),
    ]
    model = TreeEnsemble(-0.5, dict.fromkeys(INPUT_FEATURES, "0"), nodes)
    nodes_by_id = {node[:2]: node for node in nodes}
    df = table(
        rng.integers(4, size=(6, 5)).tolist(),
        ", ".join(f"{name} int" for name in INPUT_FEATURES),
    )
    for row in model.score(model.with_contributions(df)).collect():
        shapley_values = dict.fromkeys(INPUT_FEATURES, 0.0)
        for feature_order in permutations(INPUT_FEATURES):
            coalition_values = [
                sum(
                    _expected_tree_value(
                        nodes_by_id, tree_id, row, set(feature_order[:size])
                    )
                    for tree_id in range(3)
                )
                - 0.5
                for size in range(6)
            ]
            for name, marginal_contribution in zip(
                feature_order, np.diff(coalition_values), strict=True
            ):
                shapley_values[name] += marginal_contribution / math.factorial(5)
        assert row.contributions == pytest.approx(
            list(shapley_values.values()), abs=1e-12
        )
        assert (model.base_value, row[PROBABILITY_COLUMN]) == pytest.approx(
            (coalition_values[0], 1 / (1 + math.exp(-coalition_values[-1])))
        )


def _build_stump_bundle(leaf_value: float) -> ModelBundle:
    splits = [("job", "A171"), ("age_years", None), ("housing", "A151")]
    nodes = [
        Node(tree_id, 1, 2, *split, cut=0.5) for tree_id, split in enumerate(splits)
    ]
    nodes += [
        Node(tree_id, 2 + side, 1, leaf_value=leaf_value * side)
        for tree_id in range(3)
        for side in (0, 1)
    ]
    ensemble = TreeEnsemble(
        0.0, {"job": "A171", "age_years": "30", "housing": "A152", "unused": "1"}, nodes
    )
    return ModelBundle(ensemble, "stumps", 0.5, ensemble.columns)


@pytest.fixture
def blank_applicant(table):
    return table(
        [(None,) * 4], "job string, age_years bigint, housing string, unused int"
    )


@pytest.mark.parametrize(
    "damage, message",
    [
        ({"classes": [0]}, "bad class"),
        ({"threshold": 0.99}, "disagrees"),
        ({"model_name": "x"}, "disagrees"),
        ({}, "Forbidden"),
    ],
)
def test_load_model_rejects_invalid_models(spark, small, data_with, damage, message):
    (saved_model,) = pq.read_table(f"{small}/saved_model.parquet").to_pylist()
    target_leakage_override = {
        "features": [
            *saved_model["features"],
            {"feature": "is_bad_risk", "fill_value": "0"},
        ]
    }
    with pytest.raises(ModelError, match=message):
        load_model(
            spark,
            data_with(saved_model=[saved_model | (damage or target_leakage_override)]),
        )


def test_scoring_reports_missing_feature_columns(spark, small):
    with pytest.raises(InputError, match="job, purpose"):
        load_model(spark, small).score(
            read_table(spark, small, "applicants").drop("purpose", "job")
        )


@pytest.fixture
def two_forms(data_with):
    submissions = [
        {"submission_id": 1, **form(age_years="\t+40 ")},
        {"submission_id": 2, **form(age_years=" 17", job="")},
    ]
    scenario_changes = [[], [("duration_months", "60")], [("duration_months", "600")]]
    scenarios = [
        {"scenario_id": scenario_id, "submission_id": 1, "changes": changes}
        for scenario_id, changes in enumerate(scenario_changes)
    ]
    return data_with(submissions=submissions * 2, scenarios=scenarios)


def _read_published_table(spark, destination, name):
    return spark.read.parquet(
        f"{resolve_current_version(spark, str(destination))}/{name}"
    )
