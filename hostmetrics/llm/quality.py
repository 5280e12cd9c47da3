"""Document quality classifier: kernel ridge regression on text statistics, with probability calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces training to one small
linear system. Each partition computes partial sums of the normal equations, and Spark aggregates them. Isotonic
regression then maps scores to probabilities. It is fitted on leave-one-out scores, which ridge regression gives in
closed form, so every labelled row is used for both training and calibration without label leakage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostmetrics.llm.sieve import BloomFilter
from hostmetrics.llm.text_statistics import STATISTICS, text_statistics
from hostmetrics.sources.scratch import materialize

_EXAMPLES_PER_TASK = 20_000
_BATCH_SIZE = 2048
# Regression targets are 0 or 1. For calibration, raw scores are clipped to [-1, 2] and binned in steps of 0.001.
_SCORE_DECIMALS, _SCORE_RANGE = 3, (-1.0, 2.0)


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose inner product approximates ``exp(-|x - y|^2 / (2 bandwidth^2))`` on standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, spread: np.ndarray, count: int, bandwidth: float
    ) -> "FourierFeatures":
        directions = np.random.default_rng(0).standard_normal((len(centre), count // 2))
        return cls(
            centre,
            directions / bandwidth / np.where(spread > 1e-9, spread, 1.0)[:, None],
        )

    def __call__(self, statistics: pa.ListArray) -> Iterator[np.ndarray]:
        """Yield feature matrices in batches of at most ``_BATCH_SIZE`` rows."""
        rows = statistics.flatten().to_numpy().reshape(-1, len(self.centre))
        for start in range(0, len(rows), _BATCH_SIZE):
            angles = (
                rows[start : start + _BATCH_SIZE] - self.centre
            ) @ self.frequencies
            yield np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
                angles.shape[1]
            )


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    prior: float
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: Column | str) -> Column:
        """Return the calibrated probability that a text with these ``text_statistics`` is labelled 1."""

        def predict(rows: pa.Array) -> pa.Array:
            scores = self.prior + np.concatenate(
                [feature_batch @ self.weights for feature_batch in self.features(rows)]
            )
            # Floating-point error varies with a row's position in the batch. Round so identical texts score the same.
            return pa.array(np.interp(scores.round(6), self.scores, self.probabilities))

        return F.arrow_udf(predict, "double")(statistics)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and ``statistics`` for every row, so training and scoring need not reread the text."""
    return materialize(docs.select("doc_id", text_statistics().alias("statistics")))


def compute_labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run ``compute_document_statistics`` for training only.

    A Bloom filter skips nearly all unlabelled documents without shuffling any text.
    """
    key = F.xxhash64(F.col("doc_id").cast("long"))
    return compute_document_statistics(
        docs.where(BloomFilter(labels.select(key.alias("key")), "key").condition(key))
    )


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 8.0,
    ridge: float = 0.03,
) -> QualityModel:
    """Fit a model on the documents whose ``quality`` in ``labels`` is 0 or 1, using only their statistics as inputs.

    Null labels and labels with a null ID are ignored, and multiple labels for one ID are averaged. Document rows are
    not deduplicated. With no training examples, the model always returns a probability of 0.5.
    """
    mean_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    examples = materialize(
        doc_stats.join(materialize(mean_labels), "doc_id").select("statistics", "label")
    )
    columns = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    moments = (
        F.array([F.coalesce(moment(c), F.lit(0.0)) for c in columns])
        for moment in (F.avg, F.stddev_pop)
    )
    n_examples, prior, means, stddevs = examples.agg(
        F.count("*"), F.avg("label"), *moments
    ).first()
    feature_map = FourierFeatures.draw(
        np.array(means), np.array(stddevs), n_features, bandwidth
    )
    feature_dim = 2 * feature_map.frequencies.shape[1]
    if not n_examples:
        return QualityModel(
            feature_map, 0.5, np.zeros(feature_dim), np.zeros(1), np.full(1, 0.5)
        )

    examples = examples.repartition(math.ceil(n_examples / _EXAMPLES_PER_TASK))
    equations = _normal_equations(examples, feature_map, prior, feature_dim)
    # Avoid np.linalg.inv: OpenBLAS's threaded LU can deadlock after a fork, and launching the JVM forks this process.
    gram_inverse = np.linalg.pinv(
        equations[:, :-1] + ridge * np.eye(feature_dim), hermitian=True
    )
    weights = gram_inverse @ equations[:, -1]
    histogram = _leave_one_out_histogram(
        examples, feature_map, prior, weights, gram_inverse
    )
    return QualityModel(feature_map, prior, weights, *fit_isotonic_curve(histogram))


def score_documents(
    doc_stats: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row of ``doc_stats``.

    Null text is scored as empty, and long texts are not truncated. Identical texts get the same score regardless of
    their IDs or other columns. Duplicate rows and null IDs are preserved, and empty input produces empty output.
    """
    scored = doc_stats.select("doc_id", model.probability("statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the rows for which ``score_documents`` would predict 1. Preserves all columns and needs no shuffle."""
    return docs.where(model.probability(text_statistics()) >= threshold)


def _labelled_features(
    batches: Iterator[pa.RecordBatch], feature_map: FourierFeatures
) -> Iterator[tuple]:
    for batch in batches:
        labels = batch["label"].to_numpy()
        for feature_batch in feature_map(batch["statistics"]):
            yield feature_batch, labels[: len(feature_batch)]
            labels = labels[len(feature_batch) :]


def _normal_equations(
    examples: DataFrame, feature_map: FourierFeatures, prior: float, feature_dim: int
) -> np.ndarray:
    """Return the Gram matrix ``Z.T @ Z`` augmented with ``Z.T @ (y - prior)`` as its last column."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((feature_dim, feature_dim + 1))
        for feature_batch, labels in _labelled_features(batches, feature_map):
            sums += feature_batch.T @ np.column_stack([feature_batch, labels - prior])
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = examples.mapInArrow(sum_partition, "cell long, value double")
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return totals["value"].to_numpy().reshape(feature_dim, feature_dim + 1)


def _leave_one_out_histogram(
    examples: DataFrame,
    feature_map: FourierFeatures,
    prior: float,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> list[tuple[float, int, float]]:
    """Return (score, example count, label sum) for each bin of leave-one-out scores."""

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for feature_batch, labels in _labelled_features(batches, feature_map):
            leverage = ((feature_batch @ gram_inverse) * feature_batch).sum(axis=1)
            scores = (prior + feature_batch @ weights - leverage * labels) / (
                1 - leverage
            )
            yield pa.record_batch(
                {
                    "score": scores.clip(*_SCORE_RANGE).round(_SCORE_DECIMALS),
                    "label": labels,
                }
            )

    scored = examples.mapInArrow(score_leave_one_out, "score double, label double")
    return [
        tuple(row)
        for row in scored.groupBy("score").agg(F.count("*"), F.sum("label")).collect()
    ]


def fit_isotonic_curve(
    histogram: list[tuple[float, int, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit by pooling adjacent violators (PAVA). Return the sorted scores and the mean label of each score's pool."""
    histogram, pools = sorted(histogram), []
    for _, count, positives in histogram:
        pool = np.array([1, count, positives])
        while pools and pools[-1][2] / pools[-1][1] >= pool[2] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    bins_per_pool, counts, positives = np.array(pools).T
    return np.array([score for score, _, _ in histogram]), np.repeat(
        positives / counts, bins_per_pool.astype(int)
    )
