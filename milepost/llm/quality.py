"""A document quality classifier trained by positive-unlabelled (PU) learning.

The corpus is a mixture of good (positive) and bad (negative) documents. Given the class prior, the
loss on negatives is the loss on the corpus minus the prior times the loss on trusted positives.
Training minimises this unbiased risk with the sigmoid loss, clamping the negative term at zero
(Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017). The prior
comes from best bin estimation on an initial ranking (Garg et al., "Mixture Proportion Estimation
and PU Learning", 2021).

Training is full-batch, with no sampling. Each step is one pass over the statistics of all documents
(a few dozen bytes each) and returns fixed-size aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from milepost.llm.batches import map_slices
from milepost.llm.text_statistics import Statistics, text_statistics
from milepost.sources.scratch import materialize

_NUM_STATISTICS = len(Statistics._fields)
_NUM_FEATURES = 1 + 2 * _NUM_STATISTICS

# Minimum standard deviation, for statistics that are nearly constant among trusted documents.
_MIN_SPREAD = 0.01

_RANKING_BINS = 512

# Initial log-odds of a document with no outlying statistics.
_INITIAL_LOG_ODDS = 4


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over each statistic's deviation from its mean among trusted documents."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, statistics: np.ndarray) -> np.ndarray:
        """Build the features: an intercept and each z-score's excess beyond +/-1, in [0, 1]."""
        z_scores = (statistics - self.centre) / self.spread
        excess = np.maximum(np.hstack([z_scores, -z_scores]) - 1, 0)
        return np.hstack([np.ones((len(statistics), 1)), np.tanh(excess / 6)])

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Return the quality score for each row of statistics."""
        return _sigmoid(self.inputs(statistics) @ self.weights)


def compute_document_statistics(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, the ``statistics`` of ``text``, and whether the id is in ``trusted``.

    Returns one row per row of ``docs``, even if ``trusted`` has duplicates. A null id is never
    trusted. Texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    trusted_ids = trusted.select("doc_id", lit(True).alias("trusted")).distinct()
    doc_stats = docs.select("doc_id", text_statistics("text").alias("statistics"))
    return materialize(
        doc_stats.join(trusted_ids, "doc_id", "left").fillna(False, "trusted"),
        "measured",
    )


def fit_quality_model(
    doc_stats: DataFrame,
    prior: float | None = None,
    penalty: float = 0.01,
    passes: int = 10,
) -> QualityModel:
    """Fit on the output of :func:`compute_document_statistics`; all rows form the unlabelled set.

    ``prior`` is estimated if omitted. The L2 regularisation strength is ``penalty`` divided by the
    number of trusted documents, and the risk is evaluated at most ``passes`` times. Texts without
    words are excluded and rows are not deduplicated. With no trusted documents, the model is
    untrained and scores every text 0.5.
    """
    doc_stats = doc_stats.filter(col("statistics").isNotNull()).select(
        "statistics", "trusted"
    )
    stat_cols = [col("statistics")[i] for i in range(_NUM_STATISTICS)]
    aggregates = (
        array(*map(avg, stat_cols)),
        array(*map(stddev_pop, stat_cols)),
        count("*"),
    )
    mean, stddev, n_trusted = doc_stats.filter("trusted").agg(*aggregates).first()
    model = QualityModel(
        np.zeros(_NUM_STATISTICS),
        np.ones(_NUM_STATISTICS),
        np.zeros(_NUM_FEATURES),
        0.5,
    )
    if not n_trusted:
        return model
    model = replace(
        model, centre=np.array(mean), spread=np.maximum(stddev, _MIN_SPREAD)
    )
    model = _fit_initial_model(doc_stats, model, prior)
    return _minimise_risk(doc_stats, model, penalty / n_trusted, passes)


def quality_score(statistics: Column, model: QualityModel) -> Column:
    """Score a ``text_statistics`` column from 0 to 1; higher means more likely to be good.

    Null texts and texts without words score 0. Identical texts get the same score.
    """

    def score_batch(batch: pa.Array) -> pa.Array:
        scores = np.zeros(len(batch))
        scores[batch.is_valid().to_numpy(zero_copy_only=False)] = model.scores(
            _to_matrix(batch)
        )
        return pa.array(scores)

    return map_slices(statistics, score_batch, pa.float64())


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the positive class prior from two score histograms, ordered from worst to best.

    Above a threshold that excludes all negatives, the unlabelled tail fraction is ``prior`` times
    the trusted one; at lower thresholds it is larger. The threshold that minimises the upper
    confidence bound on this ratio is used.
    """
    trusted_tail = _tail_fractions(trusted)
    unlabelled_tail = _tail_fractions(unlabelled)
    margin = sum(
        np.sqrt(np.log(40) / (2 * counts.sum())) for counts in (trusted, unlabelled)
    )
    trusted_tail, unlabelled_tail = (
        trusted_tail[trusted_tail > 0],
        unlabelled_tail[trusted_tail > 0],
    )
    best_bin = np.argmin((unlabelled_tail + margin) / trusted_tail)
    return min(1.0, float(unlabelled_tail[best_bin] / trusted_tail[best_bin]))


def non_negative_risk(
    prior: float, trusted_score: float, unlabelled_score: float
) -> float:
    """Compute the sigmoid-loss PU risk from the mean scores of the trusted set and the corpus."""
    return prior * (1 - trusted_score) + max(
        0.0, unlabelled_score - prior * trusted_score
    )


def _fit_initial_model(
    doc_stats: DataFrame, model: QualityModel, prior: float | None
) -> QualityModel:
    """Rank the documents, estimate the prior from the ranking, and pick the minimum-risk threshold.

    The ranking is a least-squares fit of the trusted-to-corpus density ratio, which is 0 for
    negatives and slightly above 1 for positives.
    """
    trusted, unlabelled = _sum_trusted_and_all(
        doc_stats, lambda rows: _weighted_gram_matrix(model.inputs(rows))
    )
    # Regularise more strongly when there are few trusted documents, to avoid overfitting.
    ridge = np.diag([0] + [_NUM_FEATURES / trusted[0]] * (_NUM_FEATURES - 1))
    moments = unlabelled.reshape(_NUM_FEATURES, _NUM_FEATURES) / unlabelled[0]
    ratio_coefs = np.linalg.solve(moments + ridge, trusted[:_NUM_FEATURES] / trusted[0])
    edges = np.linspace(0, 2 * max(ratio_coefs[0], 1), _RANKING_BINS + 1)

    def compute_histogram(rows: np.ndarray) -> np.ndarray:
        return np.histogram(
            np.clip(model.inputs(rows) @ ratio_coefs, 0, edges[-1]), edges
        )[0]

    trusted, unlabelled = _sum_trusted_and_all(doc_stats, compute_histogram)
    prior = estimate_prior(trusted, unlabelled) if prior is None else prior
    tails = zip(_tail_fractions(trusted), _tail_fractions(unlabelled))
    risks = [
        non_negative_risk(prior, trusted_tail, unlabelled_tail)
        for trusted_tail, unlabelled_tail in tails
    ]
    threshold = np.median(edges[:-1][np.isclose(risks, min(risks))])
    scale = _INITIAL_LOG_ODDS / max(ratio_coefs[0] - threshold, edges[1])
    weights = scale * np.append(ratio_coefs[0] - threshold, ratio_coefs[1:])
    return replace(model, weights=weights, prior=prior)


def _minimise_risk(
    doc_stats: DataFrame, model: QualityModel, penalty: float, passes: int
) -> QualityModel:
    """Minimise the risk with Newton-like steps, halving any step that does not reduce it."""
    best_risk, step = np.inf, np.zeros(_NUM_FEATURES)
    for _ in range(passes):
        candidate = replace(model, weights=model.weights + step)
        risk, next_step = _compute_risk_and_step(doc_stats, candidate, penalty)
        if risk >= best_risk:
            step = step / 2
        elif best_risk - risk < 1e-5:
            return candidate
        else:
            model = candidate
            best_risk = risk
            step = next_step
    return model


def _compute_risk_and_step(
    doc_stats: DataFrame, model: QualityModel, penalty: float
) -> tuple[float, np.ndarray]:
    def compute_partial_sums(rows: np.ndarray) -> np.ndarray:
        features = model.inputs(rows)
        scores = _sigmoid(features @ model.weights)
        return np.append(
            [len(rows), scores.sum()],
            _weighted_gram_matrix(features, scores * (1 - scores)),
        )

    trusted, unlabelled = (
        sums[1:] / sums[0]
        for sums in _sum_trusted_and_all(doc_stats, compute_partial_sums)
    )
    ridge = np.append(penalty / 100, np.full(_NUM_FEATURES - 1, penalty))
    risk = (
        non_negative_risk(model.prior, trusted[0], unlabelled[0])
        + ridge @ model.weights**2 / 2
    )

    # These bound the curvature of the mean scores. The first feature is 1, so row 0 is the gradient.
    pos_gram = model.prior * trusted[1:].reshape(_NUM_FEATURES, _NUM_FEATURES)
    unlabelled_gram = unlabelled[1:].reshape(_NUM_FEATURES, _NUM_FEATURES)
    neg_risk = unlabelled[0] - model.prior * trusted[0]
    neg_gradient = unlabelled_gram[0] - pos_gram[0]
    descent_directions = np.column_stack(
        [pos_gram[0] - ridge * model.weights, -neg_gradient]
    )
    pos_step, neg_step = np.linalg.solve(
        unlabelled_gram + np.diag(ridge), descent_directions
    ).T
    # Descend on the negative-class risk only until it reaches zero.
    neg_step_size = (neg_risk + neg_gradient @ pos_step) / max(
        -neg_gradient @ neg_step, 1e-18
    )
    return risk, pos_step + np.clip(neg_step_size, 0, 1) * neg_step


def _sum_trusted_and_all(
    doc_stats: DataFrame, aggregate: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute an additive, vector-valued ``aggregate`` over the trusted rows and over all rows."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trusted_sum = total_sum = aggregate(np.empty((0, _NUM_STATISTICS))).astype(
            float
        )
        for batch in batches:
            rows = _to_matrix(batch["statistics"])
            trusted_sum = trusted_sum + aggregate(
                rows[batch["trusted"].to_numpy(zero_copy_only=False)]
            )
            total_sum = total_sum + aggregate(rows)
        yield pa.record_batch(
            {
                "entry": np.arange(len(total_sum)),
                "trusted": trusted_sum,
                "every": total_sum,
            }
        )

    partial_sums = doc_stats.mapInArrow(
        aggregate_partition, "entry bigint, trusted double, every double"
    )
    _, trusted_sum, total_sum = np.array(
        sorted(partial_sums.groupBy("entry").sum("trusted", "every").collect())
    ).T
    return trusted_sum, total_sum


def _tail_fractions(histogram: np.ndarray) -> np.ndarray:
    return np.cumsum(histogram[::-1])[::-1] / histogram.sum()


def _weighted_gram_matrix(
    features: np.ndarray, weights: np.ndarray | int = 1
) -> np.ndarray:
    return (features.T * weights @ features).ravel()


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, _NUM_STATISTICS)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
