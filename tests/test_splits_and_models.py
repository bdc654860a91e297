"""Splits, encoder and metrics against direct computations on small rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from anchorwin.models.encoding import FeatureEncoder
from anchorwin.operators import evaluation as EV
from anchorwin.plans import splits
from anchorwin.sources.tables import read_table


def test_patient_holdout_keeps_patients_whole(spark, sf001):
    out = splits.patient_holdout_split(read_table(spark, sf001, "icu_stays"))
    sides = out.groupBy("subject_id").agg(F.count_distinct("side").alias("n")).where("n > 1").count()
    assert sides == 0
    shares = {r["side"]: r["c"] for r in out.groupBy("side").agg(F.count_distinct("subject_id").alias("c")).collect()}
    assert 0.08 < shares["test"] / sum(shares.values()) < 0.35


def test_stratified_folds_never_split_a_patient(spark, sf001):
    out = splits.stratified_patient_folds(read_table(spark, sf001, "icu_stays"))
    assert out.groupBy("subject_id").agg(F.count_distinct("fold").alias("n")).where("n > 1").count() == 0
    assert {r["fold"] for r in out.select("fold").distinct().collect()} == {0, 1, 2, 3, 4}


def test_stay_row_split_uses_the_regression_cohort(spark, sf001):
    stays = read_table(spark, sf001, "icu_stays")
    out = splits.stay_row_split(stays)
    assert out.count() == stays.where("los >= 1").count()


def test_encoder_fills_scales_and_one_hots(spark):
    # made-up rows with a null number, a null category and a constant column
    rows = [(1, 1.0, "a", 5.0), (2, None, "b", 5.0), (3, 3.0, None, 5.0), (4, 8.0, "a", 5.0)]
    df = spark.createDataFrame(rows, "id int, x double, c string, k double")
    model = FeatureEncoder(["x", "k"], ["c"], numeric_impute="median", categorical_impute="mode").fit(df)
    assert [s for s, _ in model.slots] == ["num__x", "num__k", "cat__c_a", "cat__c_b"]
    got = {r["id"]: r["x"] for r in model.transform_array(df, ["id"]).collect()}
    x = np.array([1.0, 3.0, 3.0, 8.0])              # median 3 fills the null
    z = (x - x.mean()) / x.std()
    for i, row in enumerate([1, 2, 3, 4]):
        assert got[row][0] == pytest.approx(z[i])
        assert got[row][1] == 0.0                   # constant column
    assert got[3][2:] == [1.0, 0.0]                 # null category takes the mode 'a'


def test_regression_metrics_match_direct_formulas(spark):
    rng = np.random.default_rng(0)
    y, p = rng.gamma(2.0, size=50), rng.gamma(2.0, size=50) - 0.5
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "y double, p double")
    row = EV.regression_metrics(df.withColumn("p", F.greatest("p", F.lit(0.0))), "y", "p").first()
    pc = np.clip(p, 0, None)
    assert row["mae_days"] == pytest.approx(np.abs(y - pc).mean())
    assert row["rmse_days"] == pytest.approx(math.sqrt(((y - pc) ** 2).mean()))
    assert row["r2"] == pytest.approx(1 - ((y - pc) ** 2).sum() / ((y - y.mean()) ** 2).sum())


def test_roc_auc_counts_ties_half(spark):
    rows = [(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1), (0, 0.5), (1, 0.7)]
    df = spark.createDataFrame(rows, "y int, s double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    brute = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    assert EV.roc_auc(df, "y", "s").first()["auc"] == pytest.approx(brute)


def test_grouped_quantiles_match_numpy_with_a_hot_and_a_null_group(spark):
    from anchorwin.operators.ordering import grouped_quantiles

    rng = np.random.default_rng(11)
    rows = [("hot", float(v)) for v in np.round(rng.exponential(2.0, 600), 1)]     # ties and a large group
    rows += [("small", float(v)) for v in rng.normal(size=7)] + [(None, 1.0), (None, 4.0), ("one", 3.0)]
    rows += [("hot", None), ("hot", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r["g"]: [r[f"q{i}"] for i in range(len(probs))]
           for r in grouped_quantiles(df, ["g"], "v", probs, [f"q{i}" for i in range(len(probs))]).collect()}
    for g in ["hot", "small", None, "one"]:
        vals = np.array([v for k, v in rows if k == g and v is not None and not math.isnan(v)])
        assert got[g] == pytest.approx(list(np.quantile(vals, probs)), rel=1e-12), g


def test_sides_depend_only_on_the_patient_and_seed(spark, sf001):
    stays = read_table(spark, sf001, "icu_stays")
    full = {r["stay_id"]: r["side"] for r in splits.patient_holdout_split(stays).collect()}
    subset = stays.where("stay_id % 3 = 0").repartition(7)
    part = {r["stay_id"]: r["side"] for r in splits.patient_holdout_split(subset).collect()}
    assert part and all(full[k] == v for k, v in part.items())
    other_seed = {r["stay_id"]: r["side"] for r in splits.patient_holdout_split(stays, seed=7).collect()}
    assert other_seed != full
