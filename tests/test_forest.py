"""Forests whose branches grow in tasks, against the rules that they must keep."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from anchorwin.models import forest
from anchorwin.models.blocks import one_of_each


@pytest.fixture(scope="module")
def rows(spark):
    # made-up rows: the class depends on two features together, the third is noise, the fourth constant
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(size=(900, 3)), np.ones(900)])
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    values = [(list(map(float, a)), float(b), 1.0 + i % 2) for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(values, "x array<double>, label double, weight double").select(array_to_vector("x").alias("features"), "label", "weight")


def test_large_nodes_split_as_small_ones_do(rows, monkeypatch):
    settings = RandomForestClassifier(weightCol="weight", numTrees=7, minInstancesPerNode=8, featureSubsetStrategy="all", maxDepth=30, maxBins=255, seed=5)
    in_tasks = forest.fit_forest(settings, rows)
    monkeypatch.setattr(forest, "LOCAL_ROWS", 60)
    monkeypatch.setattr(forest, "HISTOGRAM_ROWS", 20)
    over_the_cluster = forest.fit_forest(settings, rows)
    both = [[r.probability[0] for r in m.transform(rows).collect()] for m in (in_tasks, over_the_cluster)]
    assert both[0] == pytest.approx(both[1], abs=1e-9)
    assert in_tasks.totalNumNodes == over_the_cluster.totalNumNodes > 7 * 20
    assert in_tasks.transform(rows).where("prediction = label").count() > 850
    weights = in_tasks.featureImportances.toArray()
    assert len(weights) == 4 and weights[3] == 0
    assert min(weights[0], weights[1]) > 3 * weights[2]


def test_regression_leaves_hold_the_mean_of_enough_rows(spark, rows, tmp_path):
    model = forest.fit_forest(RandomForestRegressor(numTrees=3, minInstancesPerNode=10, featureSubsetStrategy="all", maxDepth=30, maxBins=255, seed=1), rows)
    model.save(str(tmp_path / "model"))
    nodes = spark.read.parquet(str(tmp_path / "model/data")).select("treeID", "nodeData.*")
    leaves = nodes.where("leftChild < 0").agg(F.min("rawCount").alias("least"), F.max(F.abs(F.col("prediction") - F.col("impurityStats")[1] / F.col("impurityStats")[0])).alias("off")).first()
    assert leaves.least >= 10 and leaves.off < 1e-12
    inner = nodes.where("leftChild >= 0").alias("a").join(nodes.alias("b"), F.expr("a.treeID = b.treeID AND b.id IN (a.leftChild, a.rightChild)"))
    sums = inner.groupBy("a.treeID", "a.id").agg(F.first("a.rawCount").alias("whole"), F.sum("b.rawCount").alias("parts"))
    assert sums.count() > 10 and sums.where("whole <> parts").count() == 0


def test_a_forest_starts_from_a_row_of_each_class_and_keeps_its_settings(rows):
    settings = RandomForestClassifier(weightCol="weight", numTrees=4, minInstancesPerNode=8, maxDepth=30, maxBins=255, featureSubsetStrategy="sqrt", seed=5)
    start = one_of_each(rows, settings)
    assert [r.label for r in start.collect()] == [0.0, 1.0] and start.first().features.size == 4
    model = forest.fit_forest(settings, rows)
    assert (model.getNumTrees, len(model.trees), model.getMaxDepth(), model.getMinInstancesPerNode(), model.numFeatures, model.numClasses) == (4, 4, 30, 8, 4, 2)
