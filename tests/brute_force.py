"""Brute-force reference implementations of the model computations, for checking results on small datasets."""

import math
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd

from tabrisk.credit import CATEGORICAL_COLUMNS, FORBIDDEN_PREDICTORS, NUMERIC_COLUMNS
from tests.support import load


def encode(
    train_df: pd.DataFrame, df: pd.DataFrame, scale: bool = True
) -> pd.DataFrame:
    """Impute, optionally standardise, and one-hot encode ``df`` using statistics fitted on ``train_df``."""
    features = {}
    for column in NUMERIC_COLUMNS:
        if train_df[column].notna().any():
            median = train_df[column].median()
            imputed = train_df[column].fillna(median)
            mean, std = (imputed.mean(), imputed.std(ddof=0) or 1) if scale else (0, 1)
            features[column] = (df[column].fillna(median) - mean) / std
    for column in CATEGORICAL_COLUMNS:
        for code in sorted(train_df[column].dropna().unique()):
            features[f"{column}_{code}"] = (
                df[column].fillna(train_df[column].mode()[0]) == code
            ).astype(float)
    return pd.DataFrame(features)


def fit_logistic_weights(
    features: pd.DataFrame, labels: pd.Series, C: float, balanced: bool = False
) -> pd.Series:
    """Fit L2-regularised logistic regression with Newton's method and return the weights, ``intercept`` first."""
    design_matrix = np.column_stack([np.ones(len(features)), features])
    y = labels.to_numpy()
    sample_weights = C * (
        len(y) / (2 * np.bincount(y)[y]) if balanced else np.ones(len(y))
    )
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        probability = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (sample_weights * (probability - y)) + penalty @ weights
        )
        weights -= np.linalg.solve(
            design_matrix.T
            * (sample_weights * probability * (1 - probability))
            @ design_matrix
            + penalty,
            gradient,
        )
    return pd.Series(weights, ["intercept", *features.columns])


def logistic_probabilities(
    train_df: pd.DataFrame, df: pd.DataFrame, C: float, balanced: bool = False
) -> np.ndarray:
    weights = fit_logistic_weights(
        encode(train_df, train_df), (train_df.credit_risk == 2).astype(int), C, balanced
    )
    return (
        1 / (1 + np.exp(-weights["intercept"] - encode(train_df, df) @ weights[1:]))
    ).to_numpy()


def build_greedy_tree_leaves(
    splits, targets, depth, min_leaf=1, copies=1, weights=1, node=None
) -> list[np.ndarray]:
    """Grow a tree by greedily minimising weighted squared error and return its leaves as boolean row masks."""
    node = np.ones(len(targets), bool) if node is None else node

    def score_node(mask: np.ndarray) -> float:
        return (mask * copies * weights * targets).sum() ** 2 / (
            mask * copies * weights
        ).sum()

    candidate_splits = [(node & ~right, node & right) for right in splits]
    valid_splits = [
        pair
        for pair in candidate_splits
        if min((mask * copies).sum() for mask in pair) >= min_leaf
    ]
    best_split = max(
        valid_splits, key=lambda pair: sum(map(score_node, pair)), default=None
    )
    if (
        not depth
        or best_split is None
        or sum(map(score_node, best_split)) <= score_node(node) + 1e-12
    ):
        return [node]
    left, right = (
        build_greedy_tree_leaves(
            splits, targets, depth - 1, min_leaf, copies, weights, mask
        )
        for mask in best_split
    )
    return left + right


def _iter_deployed_leaves(
    data_dir: str, df: pd.DataFrame
) -> Iterator[tuple[float, dict, dict]]:
    """Yield each leaf's value and, per feature on its path, the mask of matching rows and the cover fraction."""
    fill_values = {
        entry["feature"]: entry["fill_value"]
        for entry in load(data_dir, "saved_model").features[0]
    }
    imputed_df = df.fillna(
        {
            name: float(fill) if name in NUMERIC_COLUMNS else fill
            for name, fill in fill_values.items()
        }
    )
    nodes = {
        (node.tree_id, node.node_no): node
        for node in load(data_dir, "tree_nodes").itertuples()
    }
    for (tree_id, node_no), leaf in nodes.items():
        path_masks, cover_fractions = {}, {}
        while leaf.is_leaf and node_no > 1:
            parent = nodes[tree_id, node_no // 2]
            name, values = (
                "_".join(filter(None, [parent.feature, parent.code])),
                imputed_df[parent.feature].to_numpy(),
            )
            goes_right = (values == parent.code if parent.code else values) > parent.cut
            path_masks[name] = path_masks.get(name, 1) * (goes_right == node_no % 2)
            cover_fractions[name] = (
                cover_fractions.get(name, 1)
                * nodes[tree_id, node_no].cover
                / parent.cover
            )
            node_no //= 2
        if leaf.is_leaf:
            yield leaf.leaf_value, path_masks, cover_fractions


def deployed_probabilities(data_dir: str, df: pd.DataFrame) -> np.ndarray:
    """Return the deployed model's predicted probability for each row."""
    margins = sum(
        value * math.prod(path_masks.values())
        for value, path_masks, _ in _iter_deployed_leaves(data_dir, df)
    )
    return 1 / (1 + np.exp(-load(data_dir, "saved_model").base_margin[0] - margins))


def deployed_shapley_values(data_dir: str, df: pd.DataFrame) -> pd.DataFrame:
    """Compute per-row Shapley values by averaging marginal contributions over all orderings of each leaf's features."""
    shapley_values = {}
    for value, path_masks, cover_fractions in _iter_deployed_leaves(data_dir, df):
        for permutation in permutations(path_masks):
            factors = dict(cover_fractions)
            for name in permutation:
                previous_weight, factors[name] = (
                    math.prod(factors.values()),
                    path_masks[name],
                )
                contribution = (
                    value
                    * (math.prod(factors.values()) - previous_weight)
                    / math.factorial(len(permutation))
                )
                shapley_values[name] = shapley_values.get(name, 0) + contribution
    return pd.DataFrame(shapley_values)


def validate_and_score_submissions(
    data_dir: str, forms: pd.DataFrame | None = None
) -> pd.DataFrame:
    """Deduplicate submissions and add a ``valid`` flag, plus ``probability`` and ``band`` for the valid rows."""
    forms = (load(data_dir, "submissions") if forms is None else forms).drop_duplicates(
        "submission_id"
    )
    codebook = load(data_dir, "codebook")
    is_valid = forms.extra_fields.map(
        lambda names: names is None or not set(names) & set(FORBIDDEN_PREDICTORS)
    )
    for field in load(data_dir, "field_specs").query("kind != 'target'").itertuples():
        values = forms[field.feature].fillna("").str.strip()
        if field.kind == "coded":
            is_valid &= values.isin(codebook.code[codebook.feature == field.feature])
        else:
            values = values.map(
                lambda text: (
                    float(text) if re.fullmatch("[+-]?[0-9]+", text) else np.nan
                )
            )
            is_valid &= values.between(field.min_value, field.max_value)
        forms[field.feature] = values
    probability = pd.Series(deployed_probabilities(data_dir, forms), forms.index).where(
        is_valid
    )
    return forms.assign(
        valid=is_valid, probability=probability, band=assign_risk_bands(probability)
    )


def assign_risk_bands(probabilities: pd.Series) -> pd.Series:
    return pd.cut(
        100 * probabilities,
        [0, 30, 60, 101],
        right=False,
        labels=["LOW", "MODERATE", "HIGH"],
    ).astype(object)


def auc(labels: pd.Series, probabilities: pd.Series) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    score_diffs = np.subtract.outer(
        probabilities[labels == 1].to_numpy(), probabilities[labels == 0].to_numpy()
    )
    return float((np.sign(score_diffs).mean() + 1) / 2)
