import numpy as np
import pyarrow as pa
import pytest

from hostmetrics.llm import quality
from hostmetrics.llm.quality import (
    FourierFeatures,
    compute_document_statistics,
    drop_low_quality,
    fit_quality_model,
)
from hostmetrics.llm.recipe import fit_on_training_labels, is_held_out
from tests.llm.corpora import (
    collect_by_id,
    make_good_text,
    junk,
    make_documents,
    with_conflicting_columns,
)
from tests.support import make_table, values


def make_labels(spark, labels):
    return with_conflicting_columns(
        make_table(spark, labels, "doc_id long, quality int")
    )


@pytest.fixture(scope="module")
def described(spark):
    texts = {n: make_good_text(n, 30 + 7 * n) if n % 4 else junk(n) for n in range(400)}
    return compute_document_statistics(make_documents(spark, texts))


@pytest.fixture(scope="module")
def labels(spark):
    return make_labels(
        spark,
        [(n, int(n % 4 > 0)) for n in range(300)]
        + [(1, 1), (2, None), (None, 0), (999, 0)],
    )


@pytest.fixture(scope="module")
def model(described, labels):
    return fit_quality_model(described, labels)


def test_classifies_unlabeled_documents(described, model):
    predicted = collect_by_id(
        quality.score_documents(described, model).where("doc_id >= 300"), "predicted"
    )
    assert predicted == {n: int(n % 4 > 0) for n in range(300, 400)}


def test_distributed_fit_satisfies_ridge_normal_equations(
    described, labels, monkeypatch
):
    monkeypatch.setattr(quality, "_EXAMPLES_PER_TASK", 70)
    model = fit_quality_model(described, labels, n_features=32, ridge=0.5)
    examples = described.where("doc_id < 300").toArrow()
    (features,) = model.features(examples["statistics"].combine_chunks())
    residuals = (
        (examples["doc_id"].to_numpy() % 4 > 0) - 0.75 - features @ model.weights
    )
    assert features.T @ residuals == pytest.approx(0.5 * model.weights, abs=1e-8)


def test_held_out_labels_do_not_affect_model(described, labels):
    flipped_labels = labels.withColumn(
        "quality", (labels["quality"] + is_held_out().cast("int")) % 2
    )
    baseline_model, flipped_model = (
        fit_on_training_labels(described, df) for df in (labels, flipped_labels)
    )
    assert baseline_model.weights == pytest.approx(flipped_model.weights)
    assert baseline_model.probabilities == pytest.approx(flipped_model.probabilities)


def test_scores_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, make_good_text(1)),
        (3, make_good_text(1)),
        (None, make_good_text(1), None),
        (4, junk(1)),
        (5, make_good_text(2, 200_000)),
    ]
    docs = make_documents(spark, rows)
    scored = values(
        quality.score_documents(compute_document_statistics(docs), model),
        "doc_id",
        "score",
    )
    scores = dict(scored)
    assert len(scored) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == scores[2] and scores[3] == scores[None] > scores[4]
    filtered = drop_low_quality(docs, model, threshold=scores[3])
    assert filtered.columns == docs.columns
    assert sorted(values(filtered, "doc_id"), key=str) == sorted(
        (doc_id for doc_id, score in scored if score >= scores[3]), key=str
    )
    assert drop_low_quality(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("few", "expected"), [([], 0.5), ([(1, 1)], 1), ([(1, 0), (2, 0)], 0)]
)
def test_insufficient_labels_produce_constant_score(spark, described, few, expected):
    model = fit_quality_model(described, make_labels(spark, few))
    assert set(values(quality.score_documents(described, model), "score")) == {expected}


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    (features,) = FourierFeatures.draw(np.zeros(3), np.ones(3), 20_000, bandwidth=2)(
        pa.array(list(points))
    )
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_isotonic_regression_pools_adjacent_violators():
    scores, probabilities = quality.fit_isotonic_curve(
        [(0.9, 2, 2), (0.1, 4, 0), (0.4, 1, 1), (0.6, 3, 1)]
    )
    assert (list(scores), list(probabilities)) == (
        [0.1, 0.4, 0.6, 0.9],
        [0, 0.5, 0.5, 1],
    )
