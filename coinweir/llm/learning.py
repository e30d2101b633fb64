"""Training utilities shared by the two classifiers: bounded sampling of labelled texts and logistic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinweir.llm.tasks import sanitize_text

_NEWTON_STEPS = 50


def deterministic_uniform(*columns: str) -> Column:
    """Hash the columns to a uniform value in [0, 1), so that a retried task samples the same rows."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def draw(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Uniformly sample at most ``limit`` rows. Rows should be unique on ``keys``, which defaults to all columns."""
    keys = keys or df.columns
    # Pre-filter, or every partition would send up to `limit` rows to the task that applies the limit.
    candidates = df.filter(
        deterministic_uniform(*keys) < 2 * limit / max(df.count(), 1)
    )
    return candidates.orderBy(deterministic_uniform(*keys), *keys).limit(limit)


def join_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Join the full ``text`` on ``doc_id`` to a sample that is small enough to broadcast.

    Null text is treated as empty. If several documents share an id, the lexicographically smallest text is used.
    """
    examples = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return examples.groupBy(*sample.columns).agg(F.min("text").alias("text"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Uniformly sample at most ``max_examples`` documents, returning ``doc_id``, ``label`` and the full ``text``.

    ``labels`` must have ``doc_id`` and ``label`` columns. Null ids, labels other than 0 and 1, and documents
    with conflicting labels are excluded.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    return join_texts(
        docs,
        draw(
            consistent_labels.withColumn("label", F.col("label").cast("int")),
            max_examples,
            "doc_id",
        ),
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, ridge: float, sample_weight=1
) -> np.ndarray:
    """Fit L2-regularized logistic regression with Newton's method, scaling each row's loss by ``sample_weight``."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            sample_weight * (np.logaddexp(0, logits) - targets * logits)
        ).sum() + ridge * (weights @ weights) / 2

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (sample_weight * (probs - targets)) + ridge * weights
        hessian = (
            features.T * (sample_weight * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        if gradient @ step < 1e-9:
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and intercept that map ``scores`` to the log-odds of label 1.

    Targets are smoothed as in Platt (1999), so the odds stay finite even for perfectly separable classes.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    slope, intercept = fit_logistic(
        np.column_stack([scores, np.ones(len(scores))]), targets, ridge=1e-6
    )
    return float(slope), float(intercept)
