"""Test the ordinal model on simulated grades, and the scorer on held-out documents.

The insults here are made up for the tests.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wardwatch.llm import jobs
from wardwatch.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal, loss_gradient
from wardwatch.llm.toxicity import TrainingConfig, train_severity, with_severity

LABEL_SCHEMA = "doc_id bigint, grade int"
INSULTS = ["", "grumbix", "snarlox", "vilequor"]


def generate_training_data(count: int, weights: np.ndarray, thresholds: list[float]):
    rng = np.random.default_rng(11)
    feature_mask = rng.random((count, len(weights))) < 0.3
    features = SparseRows(*np.nonzero(feature_mask), np.ones(count), len(weights))
    return features, np.searchsorted(
        thresholds, feature_mask @ weights + rng.logistic(size=count)
    )


def test_loss_gradient_matches_finite_differences():
    features, labels = generate_training_data(
        200, np.array([1.0, 2.0, 0.0]), [0.5, 1.5, 3.0]
    )
    params = np.array([0.3, 1.0, 0.2, 0.4, -0.5, 0.6])

    def loss(theta):
        model = OrdinalModel(
            theta[:3], np.cumsum([theta[3], *np.exp(theta[4:])]), np.arange(4)
        )
        return -np.log(
            model.probabilities(features.times(theta[:3]))[np.arange(200), labels]
        ).sum()

    expected = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(6)
    ]
    assert loss_gradient(features, labels, params) == pytest.approx(expected, abs=1e-4)


def test_fit_recovers_weights_and_thresholds():
    weights = np.array([0.0, 0.5, 1.0, 3.0, 0.0])
    thresholds = [0.5, 2.0, 4.5]
    model = fit_ordinal(
        *generate_training_data(20_000, weights, thresholds), l1=0.05, l2=0.2
    )
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)


@pytest.fixture(scope="module")
def graded_model(spark):
    suffixes = random.Random(12).choices(["", "es", "ing", "er", "y"], k=400)
    rows = [
        (n, f"{generate_text(n, 60)} {INSULTS[n % 4]}{suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    labels = [(n, n % 4) for n in range(400)] + [
        (3, 0),
        (4, None),
        (None, 3),
        (9999, 3),
        (1000, 0),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows + edge_case_rows()))
    return train_severity(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), TrainingConfig(300)
    )


def test_predicts_held_out_grades_with_unseen_inflections(spark, graded_model):
    rows = [
        (n, f"{generate_text(n, 60)},{INSULTS[n % 4].upper()}ISH!")
        for n in range(500, 540)
    ]
    for row in with_severity(documents(spark, rows), graded_model).collect():
        assert (row.severity_grade, row.toxic) == (row.doc_id % 4, row.doc_id % 4 > 0)
        assert row.expected_severity == pytest.approx(row.doc_id % 4, abs=0.5)


def test_detects_toxicity_at_end_of_long_text(spark, graded_model):
    docs_df = documents(
        spark, [(1, f"{generate_text(1, 200_000)} {' '.join(INSULTS)}")]
    )
    assert with_severity(docs_df, graded_model).first().toxic


def test_edge_case_rows_are_scored_as_non_toxic(spark, graded_model):
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()))
    scored_rows = with_severity(docs_df, graded_model).collect()
    assert [(row.toxic, row.kept) for row in scored_rows] == [(False, "mine")] * len(
        edge_case_rows()
    )
    assert with_severity(docs_df.limit(0), graded_model).isEmpty()


@pytest.mark.parametrize("labels, severity", [([], 0), ([(1, 0)], 0), ([(1, 2)], 2)])
def test_severity_is_constant_with_fewer_than_two_grades(spark, labels, severity):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    model = train_severity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert {
        row.expected_severity for row in with_severity(docs_df, model).collect()
    } == {severity}


def test_classifies_held_out_sample_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    docs_df = jobs.read_table(spark, data_dir)
    labels_df = jobs.read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    model = train_severity(docs_df, labels_df.filter("doc_id % 4 != 0"))
    assert model.ordinal.grades.tolist() == [0, 1, 2, 3]
    scored_df = with_severity(
        docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"), model
    )
    toxic_rates = dict(
        scored_df.groupBy("grade").agg(F.avg(F.col("toxic").cast("int"))).collect()
    )
    assert toxic_rates[1] > 0.9 and toxic_rates[0] < 0.01
