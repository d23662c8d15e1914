"""Document quality filter trained on pairwise preferences (Bradley and Terry, 1952).

A document's *strength* is linear in its features, and one document is preferred to another with probability
``sigmoid(difference of strengths)``. The weights minimise the logistic loss on the feature differences of preference
pairs, which are either provided by raters or derived from good/bad labels. Strengths only define a ranking, so the
filter threshold is a quantile of the strengths across the whole corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    exp,
    greatest,
    least,
    when,
    xxhash64,
)

from tabrisk.llm.corpus import map_slices, select_texts
from tabrisk.llm.quality_features import FEATURES, extract_features
from tabrisk.operators.joins import lookup_join
from tabrisk.operators.ordering import add_running_totals
from tabrisk.runtime import local_frame, materialize

MAX_EXAMPLES = 20_000

# Standardised features are clipped, then expanded into a piecewise linear basis with these knots.
_ZSCORE_CLIP = 6.0
_KNOTS = (-1.0, 1.0)


@dataclass(frozen=True)
class QualityModel:
    """Predicts log-odds: of good quality if trained on labels, otherwise of being preferred to the average example."""

    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    offset: float = 0.0

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Return the clipped, standardised features and their hinge terms."""
        z_scores = np.clip(
            (features - self.means) / self.scales, -_ZSCORE_CLIP, _ZSCORE_CLIP
        )
        return np.hstack(
            [
                z_scores,
                *(np.maximum(np.sign(knot) * (z_scores - knot), 0) for knot in _KNOTS),
            ]
        )

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """Return the strength for each row of ``features``."""
        return (self.inputs(features) * self.weights).sum(axis=1) + self.offset


def fit_logistic(inputs: np.ndarray, targets: np.ndarray, penalty: float) -> np.ndarray:
    """Fit logistic regression weights by Newton's method, with an L2 term of ``penalty / 2`` times the squared norm."""

    def loss(weights: np.ndarray) -> float:
        margins = inputs @ weights
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + penalty / 2 * weights @ weights

    weights = np.zeros(inputs.shape[1])
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -inputs @ weights))
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (probs - targets) + penalty * weights
        )
        prev_loss = loss(weights)
        while loss(weights - step) > prev_loss:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _collect_features(docs: DataFrame, doc_ids: np.ndarray) -> np.ndarray:
    """Collect one feature row per id. ``doc_ids`` must be sorted, bounded in size and all present in ``docs``."""

    def featurize(batch: pa.RecordBatch) -> tuple:
        return batch["doc_id"], list(extract_features(batch["text"]))

    ids_df = broadcast(
        local_frame(docs.sparkSession, zip(doc_ids.tolist()), "doc_id bigint")
    )
    features_df = map_slices(
        select_texts(docs).join(ids_df, "doc_id"),
        featurize,
        "doc_id bigint, features array<double>",
    )
    rows = (
        features_df.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return (
        rows["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )


def _null_model() -> QualityModel:
    return QualityModel(
        np.zeros(len(FEATURES)),
        np.ones(len(FEATURES)),
        np.zeros(len(FEATURES) * (1 + len(_KNOTS))),
    )


def _fit_pairwise_model(
    features: np.ndarray, pairs: Sequence[np.ndarray], win_rates: np.ndarray
) -> QualityModel:
    """Fit a model to ``pairs``, two arrays of row indices into ``features``, given the first row's win rate per pair.

    The L2 penalty is the number of pairs per row, so comparing the same rows more often does not weaken regularisation.
    """
    model = replace(
        _null_model(),
        means=features.mean(axis=0),
        scales=np.maximum(features.std(axis=0), 0.05),
    )
    inputs = model.inputs(features)
    weights = fit_logistic(
        inputs[pairs[0]] - inputs[pairs[1]],
        win_rates,
        penalty=len(win_rates) / len(features),
    )
    return replace(model, weights=weights, offset=-inputs.mean(axis=0) @ weights)


def train_on_preferences(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_EXAMPLES
) -> QualityModel:
    """Train a model on ``preferences``, where each row rates document ``winner_id`` above ``loser_id``.

    Judgements of the same two documents are aggregated into one pair with a win rate. At most ``max_pairs`` pairs are
    sampled by id hash, which bounds the data collected to the driver. Judgements with a null or unknown id, or the
    same id on both sides, are ignored. If no pairs remain, all texts get strength 0. Preferences do not define an
    absolute quality threshold, so pass a ``reject_share`` when filtering with this model.
    """
    id_cols = [col(name).cast("bigint") for name in ("winner_id", "loser_id")]
    grouped = preferences.filter(id_cols[0] != id_cols[1]).groupBy(
        least(*id_cols).alias("low"), greatest(*id_cols).alias("high")
    )
    pairs = grouped.agg(avg((id_cols[0] < id_cols[1]).cast("int")).alias("low_wins"))
    known_ids = select_texts(docs).select("doc_id")
    for join_key, salt_col in (("low", "high"), ("high", "low")):
        pairs = lookup_join(
            materialize(pairs),
            known_ids.distinct().toDF(join_key),
            join_key,
            spread_by=salt_col,
        )
    sample = (
        pairs.orderBy(xxhash64("low", "high"), "low", "high").limit(max_pairs).toArrow()
    )
    if not len(sample):
        return _null_model()
    doc_ids, row_idx = np.unique(
        np.concatenate([sample["low"], sample["high"]]), return_inverse=True
    )
    return _fit_pairwise_model(
        _collect_features(docs, doc_ids),
        np.split(row_idx, 2),
        sample["low_wins"].to_numpy(),
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    pairs_per_example: int = 4,
    seed: int = 42,
) -> QualityModel:
    """Train a model on ``labels`` (``doc_id``, ``quality``), preferring documents labelled 1 to those labelled 0.

    At most ``max_examples`` labelled documents are sampled by id hash, which bounds the data collected to the driver.
    Labels that are null, not 0 or 1, conflicting, or have no matching document are ignored. If either class is
    missing, no pairs can be formed and all texts get strength 0.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(quality) AS quality"
    ).filter("quality IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter("label IN (0, 1)")
    )
    matched_labels = consistent_labels.join(
        select_texts(docs).select("doc_id"), "doc_id", "left_semi"
    )
    sample = (
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        .toArrow()
        .sort_by("doc_id")
    )
    is_positive = sample["label"].to_numpy() == 1
    positives = np.flatnonzero(is_positive)
    negatives = np.flatnonzero(~is_positive)
    if not len(positives) or not len(negatives):
        return _null_model()
    features = _collect_features(docs, sample["doc_id"].to_numpy())
    rng = np.random.default_rng(seed)
    num_pairs = pairs_per_example * len(features)
    model = _fit_pairwise_model(
        features,
        [rng.permutation(np.resize(idx, num_pairs)) for idx in (positives, negatives)],
        np.ones(num_pairs),
    )
    # Platt scaling with smoothed targets keeps the slope finite when the classes are perfectly separable.
    targets = np.where(
        is_positive,
        (len(positives) + 1) / (len(positives) + 2),
        1 / (len(negatives) + 2),
    )
    calibration_inputs = np.column_stack(
        [model.inputs(features) @ model.weights, np.ones(len(features))]
    )
    slope, offset = fit_logistic(calibration_inputs, targets, penalty=1e-6)
    return replace(model, weights=max(slope, 1e-6) * model.weights, offset=offset)


def _quantile_threshold(strengths: DataFrame, fraction: float | None) -> float:
    """Return a threshold with exactly ``fraction`` of the rows below it, or fewer if that would split ties."""
    counts = materialize(strengths.groupBy("strength").agg(count("*").alias("n")))
    num_rows, num_negative = counts.selectExpr(
        "sum(n)", "sum(IF(strength < 0, n, 0))"
    ).first()
    if not num_rows:
        return 0.0
    num_rejected = num_negative if fraction is None else round(fraction * num_rows)
    cumulative_counts = add_running_totals(counts, ["strength"], ["n"])
    max_rejected, min_accepted = cumulative_counts.agg(
        F.max(when(col("n_through") <= num_rejected, col("strength"))),
        F.min(when(col("n_through") > num_rejected, col("strength"))),
    ).first()
    if max_rejected is None or min_accepted is None:
        return (
            min(min_accepted, 0.0)
            if max_rejected is None
            else max(max_rejected + 1, 0.0)
        )
    return (max_rejected + min_accepted) / 2


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    reject_share: float | None = None,
    pass_mark: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``strength``, a ``score`` between 0 and 1 and an ``accepted`` flag for every row.

    The lowest ``reject_share`` of rows by strength is rejected, using an exact quantile; ties at the threshold are all
    accepted. The default is the fraction of rows that are more likely bad than good. The score increases with strength
    and equals ``pass_mark`` at the threshold. Empty texts are scored like any other.
    """

    def predict_strengths(batch: pa.RecordBatch) -> tuple:
        return batch["doc_id"], model.strengths(extract_features(batch["text"])).round(
            9
        )

    strengths = materialize(
        map_slices(
            select_texts(docs), predict_strengths, "doc_id bigint, strength double"
        )
    )
    odds_against = (1 - pass_mark) * exp(
        _quantile_threshold(strengths, reject_share) - col("strength")
    )
    scored = strengths.withColumn("score", pass_mark / (pass_mark + odds_against))
    return scored.withColumn("accepted", col("score") >= pass_mark)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, reject_share: float | None = None
) -> DataFrame:
    """Return the accepted documents with all columns. Rows that share an id are all kept if any one is accepted."""
    return docs.join(
        score_quality(docs, model, reject_share).filter("accepted").select("doc_id"),
        "doc_id",
        "left_semi",
    )
