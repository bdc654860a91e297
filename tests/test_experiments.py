"""The modelling experiments end to end, and what later jobs read from their stored outputs."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from anchorwin.functions.columns import known
from anchorwin.plans import modelling
from anchorwin.plans.store import RunStore
from anchorwin.sources.tables import read_table


def error_of_the_median(spark, root):
    """Mean absolute error in days of always predicting the training stays' median."""
    stays = modelling.S.split_rows(read_table(spark, root, "icu_stays").where("los >= 1"), "stay_id", 0.2, modelling.SEED)
    days = {side: [r.d for r in stays.where(F.col("side") == side).select((F.col("los") - 1).alias("d")).collect()] for side in ("train", "test")}
    return statistics.mean(abs(d - statistics.median(days["train"])) for d in days["test"])


@pytest.mark.parametrize("run", [modelling.run_vitals_experiment, modelling.run_clinical_experiment])
def test_first_day_values_against_the_median(spark, sf0001, run):
    rows = sorted(run(spark, sf0001).collect(), key=lambda r: r.rank)
    assert {r.model for r in rows} == {"median", "ridge", "gradient_boosting"}
    r2 = [r.r2 for r in rows if r.r2 is not None]  # none with a single test stay
    assert r2 == sorted(r2, reverse=True)
    assert {r.model: r.mae_days for r in rows}["median"] == pytest.approx(error_of_the_median(spark, sf0001))


def test_metrics_follow_from_the_stored_predictions(spark, sf001):
    st = RunStore(spark, sf001)
    models = [("median", "median", {}), ("ridge", "ridge", {"alpha": 2.0}), ("elastic_net", "elastic_net", {"alpha": 0.1, "l1_ratio": 0.2, "max_iter": 100}),
              ("gbt", "boosted", {"rounds": 3, "min_leaf": 20, "l2": 0.05})]
    metrics = modelling.regression_experiment(st, "small_text_models", modelling.BASE_NUMERIC, modelling.P.CAT8, "mode", models, text_k=4,
                                              write_predictions=True).collect()
    stays = {r.stay_id: r.los for r in read_table(spark, sf001, "icu_stays").collect()}
    scored = spark.read.csv(st.path("small_text_models/test_predictions"), header=True, inferSchema=True).collect()
    assert len(metrics) == 4 and len(scored) > 10
    for m in metrics:
        errors = [max(r[f"pred_{m.model}"], 0) - (stays[r.stay_id] - 1) for r in scored]
        assert m.mae_days == pytest.approx(statistics.mean(map(abs, errors)))
        assert m.rmse_days == pytest.approx(math.sqrt(statistics.mean(e * e for e in errors)))


def test_notes_with_and_without_their_text(spark, sf0001):
    rows = sorted(modelling.run_notes_experiment(spark, sf0001).collect(), key=lambda r: r.rank)
    assert {r.model for r in rows} == {"ridge_structured", "ridge_text"} and rows[0].mae_days <= rows[1].mae_days


def test_extreme_effects_and_best_models(spark):
    effects = [(f"c{i:02}", 0.5 + i / 10, 0.0001 if i % 2 else 0.2) for i in range(12)]
    got = modelling.extreme_effects(spark.createDataFrame(effects, "covariate string, hazard_ratio double, p double"), k=2).collect()
    assert {(r.covariate, r.direction) for r in got} == {("c01", "longer stay"), ("c03", "longer stay"), ("c09", "sooner discharge"), ("c11", "sooner discharge")}
    best = modelling.best_model_per_task(
        spark.createDataFrame([("majority", None), ("logistic", 0.7), ("forest", 0.7)], "model string, roc_auc_short double"),
        spark.createDataFrame([("majority", 0.2), ("logistic", 0.4)], "model string, macro_f1 double"),
        spark.createDataFrame([("cox", 0.6)], "model string, test_concordance_index double")).collect()
    assert [(r.task, r.model, r.metric_value) for r in best] == [
        ("classification_binary", "forest", 0.7), ("classification_three_class", "logistic", 0.4), ("survival", "cox", 0.6)]


def test_median_model_and_forest_importances(spark, sf0001):
    metrics = {r.model: r for r in modelling.run_baseline_experiment(spark, sf0001).collect()}
    assert metrics["median"].mae_days == pytest.approx(error_of_the_median(spark, sf0001))
    stored = modelling.stored_output(RunStore(spark, sf0001), "baseline_experiment", "importances_table").collect()
    assert len(stored) == 14 and sum(r.importance for r in stored) == pytest.approx(1)


def test_survival_outputs_agree_with_each_other(spark, sf0001):
    rows = modelling.run_survival_coefficients(spark, sf0001).collect()
    assert len({r.covariate for r in rows}) == len(rows) > 100
    for r in rows:
        assert r.hazard_ratio == pytest.approx(math.exp(r.coef)) and r.z == pytest.approx(r.coef / r.se)
        assert r.hazard_ratio_lower_95 < r.hazard_ratio < r.hazard_ratio_upper_95
    curves = modelling.run_kaplan_meier_risk_groups(spark, sf0001).collect()
    for group in ("low", "medium", "high"):
        curve = sorted((r for r in curves if r.risk_group == group), key=lambda r: r.duration_days)
        size, gone = sum(r.events for r in curve), 0
        for r in curve:
            assert r.at_risk == size - gone
            gone += r.events
            assert r.survival == pytest.approx(1 - gone / size, abs=1e-9)


def test_changed_source_files_are_noticed(spark, tmp_path):
    (tmp_path / "data").mkdir()
    (tmp_path / "data" / "notes.csv").write_text("a\n1\n")
    st = RunStore(spark, str(tmp_path / "data"), str(tmp_path / "out"))
    assert not st.finished("job")
    st.finish("job", st.source_state())
    assert st.finished("job")
    (tmp_path / "data" / "notes.csv").write_text("a\n1\n2\n")
    assert not st.finished("job")
