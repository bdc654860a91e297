"""Fitted linear models are the optimum of the objective that their penalty is stated for."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from anchorwin.plans.modelling import elastic_net, fit_classifiers, ridge

N, K = 150, 4


@pytest.fixture(scope="module")
def features():
    return np.random.default_rng(6).normal(size=(N, K)) * [1.0, 3.0, 0.5, 1.0] + [0.0, 5.0, 0.0, -1.0]


@pytest.fixture(scope="module")
def regression(spark, features):
    y = features @ [1.0, -0.5, 2.0, 0.0] + np.random.default_rng(7).normal(size=N) * 2 + 3
    return y, spark.createDataFrame([(float(t), Vectors.dense(x)) for t, x in zip(y, features)], ["y", "features"])


def test_ridge(regression, features):
    y, df = regression
    x = features - features.mean(axis=0)
    want = np.linalg.solve(x.T @ x + 25.0 * np.eye(K), x.T @ (y - y.mean()))
    model = ridge(df, "y", 25.0).fit(df)
    assert model.coefficients.toArray() == pytest.approx(want, rel=1e-6)
    assert model.intercept == pytest.approx(y.mean() - features.mean(axis=0) @ want)


def test_elastic_net(regression, features):
    y, df = regression
    alpha, l1 = 0.3, 0.4
    model = elastic_net(df, "y", alpha, l1, 5000).fit(df)
    b = model.coefficients.toArray()
    slope = features.T @ (y - features @ b - model.intercept) / N - alpha * (1 - l1) * b  # of all but the absolute values
    assert np.all(np.where(b != 0, np.abs(slope - alpha * l1 * np.sign(b)), np.maximum(np.abs(slope) - alpha * l1, 0)) < 1e-3)
    assert np.count_nonzero(b) >= 2


@pytest.mark.parametrize("classes", [["short", "long"], ["short", "medium", "long"]])
def test_logistic(spark, features, classes):
    random = np.random.default_rng(8)
    score = features @ random.normal(size=(K, len(classes))) + random.gumbel(size=(N, len(classes)))
    label = np.argmax(score - np.median(score, axis=0), axis=1)
    df = spark.createDataFrame([(classes[i], Vectors.dense(x)) for i, x in zip(label, features)], ["label", "features"])
    model = fit_classifiers(df, classes, kinds=["logistic"])["logistic"]
    p = np.array([r["probability"].toArray() for r in model.transform(df).select("probability").collect()])
    weight = N / (len(classes) * np.bincount(label))[label]  # classes of equal total weight
    miss = weight[:, None] * (np.eye(len(classes))[label] - p)
    b = model.coefficientMatrix.toArray()
    pull = features.T @ miss
    pull = pull[:, 1:].T if len(classes) == 2 else pull.T  # two classes have one row of coefficients
    assert b == pytest.approx(pull, abs=2e-2)
    assert np.abs(miss.sum(axis=0)).max() < 2e-2
    assert np.mean(p.argmax(axis=1) == label) > 0.6


def test_logistic_with_features_that_nearly_agree(spark, features):
    # Twins such as the mean and the median of a day: the optimum is far along a narrow valley.
    random = np.random.default_rng(9)
    x = np.column_stack([features, 30 * features + random.normal(size=features.shape) * 0.01])
    label = (features[:, 0] - features[:, 1] / 3 + random.normal(size=N) > -1.5).astype(int)
    df = spark.createDataFrame([(["short", "long"][i], Vectors.dense(v)) for i, v in zip(label, x)], ["label", "features"])
    model = fit_classifiers(df, ["short", "long"], kinds=["logistic"])["logistic"]
    b, weight = model.coefficients.toArray(), N / (2 * np.bincount(label))[label]
    miss = weight * (label - 1 / (1 + np.exp(-x @ b - model.intercept)))
    assert b == pytest.approx(x.T @ miss, abs=1e-4)
