"""Orderings, ROC areas and survival curves over many distinct values, against NumPy."""

import numpy as np
import pandas as pd

from anchorwin.operators.evaluation import roc_auc
from anchorwin.operators.ordering import grouped_quantiles, positions_within_groups, running_sums
from anchorwin.operators.splits import stratified_group_folds

N = 200_000


def test_running_sums_and_positions_do_not_depend_on_size(spark):
    random = np.random.default_rng(3)
    values = random.permutation(N).astype(float)
    df = spark.createDataFrame(pd.DataFrame({"g": np.arange(N) % 2, "v": values, "n": 1, "extra": "x"}))
    want = pd.Series(values).groupby(np.arange(N) % 2).rank().to_numpy()
    for out, col in ((running_sums(df, ["g"], ["v"], ["n"]), "cum_n"), (positions_within_groups(df, ["g"], "v"), "position")):
        got = out.select("v", col).toPandas().set_index("v")[col]
        assert (got.loc[values].to_numpy() == want).all()


def test_roc_area_over_many_scores(spark):
    random = np.random.default_rng(4)
    score, label = random.random(N), random.integers(0, 2, N)
    rank = pd.Series(score).rank()
    ones = label.sum()
    want = (rank[label == 1].sum() - ones * (ones + 1) / 2) / (ones * (N - ones))
    got = roc_auc(spark.createDataFrame(pd.DataFrame({"label": label, "score": score})), "label", "score").first()["auc"]
    assert abs(got - want) < 1e-9


def test_quantiles_with_a_value_that_most_rows_share(spark):
    values = np.where(np.arange(N) % 10 < 9, 1.0, np.arange(N) / 100)
    probs = [0.01, 0.5, 0.93, 0.999]
    got = grouped_quantiles(spark.createDataFrame(pd.DataFrame({"v": values})), [], "v", probs, list("abcd")).first()
    assert np.allclose(list(got), np.quantile(values, probs))


def test_folds_are_even_when_every_group_is_different(spark):
    rows = pd.DataFrame({"p": np.repeat(np.arange(300), np.arange(300) % 7 + 1)})
    rows["c"] = np.where(np.arange(len(rows)) % 5 == 0, "a", "b")
    folds = stratified_group_folds(spark.createDataFrame(rows), "p", "c", ["a", "b"]).toPandas()
    assert folds.groupby("p").fold.nunique().max() == 1
    sizes = folds.groupby("fold").size()
    assert sizes.max() - sizes.min() <= 0.05 * len(rows)
