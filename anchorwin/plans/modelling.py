"""Length-of-stay modelling workflows: regression, classification and survival.

Each workflow builds its model frame, splits it, fits the encoder on the
training rows once, persists the encoded rows, fits its MLlib (or Cox)
models and evaluates them on the held-out rows. Metric tables, reports,
predictions and models are stored under the run's output folder.

Penalties follow the usual least-squares and logistic objectives: with
``n`` training rows and ``sy`` the label's population deviation, ridge
``alpha`` is ``regParam = alpha * sy / n``; elastic net ``(alpha, r)`` is
``regParam = alpha * r + alpha * (1 - r) * sy`` with
``elasticNetParam = alpha * r / regParam``; logistic ``C`` with balanced
weights is ``regParam = 1 / (C * sum of weights)``.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anchorwin.functions import columns as C
from anchorwin.models.boosting import fit_boosted_trees
from anchorwin.models.cox import CoxModel, fit_cox
from anchorwin.models.encoding import EncoderModel, FeatureEncoder
from anchorwin.models.forest import fit_forest
from anchorwin.models.logistic import fit_logistic
from anchorwin.operators import evaluation as EV
from anchorwin.operators.ordering import grouped_quantiles
from anchorwin.operators import splits as S
from anchorwin.operators import survival as SV
from anchorwin.operators import text as TX
from anchorwin.plans import presets as P
from anchorwin.plans.frame import BASE_NUMERIC, ModelFrame, block_tables, build_model_frame
from anchorwin.plans.store import RunStore
from anchorwin.plans.textjobs import NoteText, note_terms
from anchorwin.session import run_together
from anchorwin.sources.sinks import write_report

SEED = 42
FOREST_STAYS = 100_000
FOREST_DEPTH = 30  # the most that Spark allows; the leaf size ends the growth before
TREE_BINS = 255

REGRESSION_SCHEMA = "model string, mae_days double, rmse_days double, r2 double, rank int"


# ---------------------------------------------------------------- shared steps

def add_text_components(frame: DataFrame, train_ids: DataFrame, k: int, store_at: str | None = None,
                        terms: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Fit vocabulary and SVD on training stays' note texts; add ``k`` component columns.

    ``terms`` are the stays' term counts, if they are known (``note_terms``).

    With ``store_at`` the vocabulary and loadings are stored there, so
    later scoring can compute the same components for new stays.
    """
    docs = frame.select("stay_id", "rad_text_24h")
    text = NoteText(docs, fit_ids=train_ids, tf=terms)
    fit_weights = text.weights.join(train_ids, "stay_id", "left_semi")
    terms, vectors = text.fit_components(k, fit_weights)
    loadings = TX.loadings_frame(frame.sparkSession, terms, vectors)
    if store_at:
        text.vocabulary.select("term", "idf").write.mode("overwrite").parquet(f"{store_at}/vocabulary")
        loadings.write.mode("overwrite").parquet(f"{store_at}/loadings")
    comps = TX.wide_components(text.weights, docs.select("stay_id").distinct(), "stay_id", loadings, k)
    names = [f"text__svd_{c}" for c in range(1, k + 1)]
    return frame.join(comps, "stay_id", "left"), names


def regression_scores(pred: DataFrame, name: str, prediction: str = "prediction", log_scale: bool = True) -> dict:
    days = C.to_days(prediction) if log_scale else F.greatest(F.col(prediction), F.lit(0.0))
    row = EV.regression_metrics(pred.withColumn("__p", days), "days", "__p").first()
    return {"model": name, "mae_days": row["mae_days"], "rmse_days": row["rmse_days"], "r2": row["r2"]}


def ranked(spark: SparkSession, rows: list[dict], schema: str, order: list) -> DataFrame:
    cols = [c.split()[0] for c in schema.split(",") if c.split()[0] != "rank"]
    df = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows],
                               ", ".join(c for c in schema.split(",") if not c.strip().startswith("rank")))
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order, F.asc("model"))).cast("int"))


def _label_std(train: DataFrame, col: str) -> tuple[float, int]:
    r = train.agg(F.stddev_pop(col).alias("s"), F.count(F.lit(1)).alias("n")).first()
    return float(r["s"] or 0.0), int(r["n"])


def ridge(train: DataFrame, label: str, alpha: float) -> LinearRegression:
    sy, n = _label_std(train, label)
    reg = alpha * sy / max(n, 1)
    return LinearRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=0.0,
                            standardization=False, solver="normal")


def elastic_net(train: DataFrame, label: str, alpha: float, l1_ratio: float, max_iter: int) -> LinearRegression:
    sy, _ = _label_std(train, label)
    reg = alpha * l1_ratio + alpha * (1 - l1_ratio) * sy
    return LinearRegression(featuresCol="features", labelCol=label, regParam=reg,
                            elasticNetParam=(alpha * l1_ratio / reg) if reg > 0 else 0.0,
                            standardization=False, maxIter=max_iter)


def grouped_importances(model, encoder: EncoderModel) -> list[tuple[str, float]]:
    """Impurity importance per source column, unused ones included; all text slots form one group."""
    groups = dict.fromkeys([*encoder.state.numeric, *encoder.state.categorical], 0.0)
    for (_, source), v in zip(encoder.slots, model.featureImportances.toArray()):
        source = "radiology_text" if source == "text" else source
        groups[source] = groups.get(source, 0.0) + float(v)
    return sorted(groups.items(), key=lambda kv: (-kv[1], kv[0]))


def save_importances(st: RunStore, name: str, model, encoder: EncoderModel) -> None:
    """Store a forest's importances per source column and, as CSV, per encoded feature."""
    rows = [(source, v, i) for i, (source, v) in enumerate(grouped_importances(model, encoder), 1)]
    grouped = st.save(st.spark.createDataFrame(rows, "source_column string, importance double, rank int"), f"{name}/importances_table")
    write_report(grouped, st.path(f"{name}/importances"))
    slots = [(slot, float(v)) for (slot, _), v in zip(encoder.slots, model.featureImportances.toArray())]
    write_report(st.spark.createDataFrame(slots, "feature string, importance double"), st.path(f"{name}/feature_importances"))


# ---------------------------------------------------------------- regression

def regression_experiment(st: RunStore, name: str, numeric: Sequence[str], categorical: Sequence[str],
                          categorical_impute: str, models: Sequence[tuple], text_k: int = 0,
                          with_block_flags: bool = False, order: list | None = None,
                          write_predictions: bool = False, importances: bool = False,
                          split: str = "rows", mf: ModelFrame | None = None) -> DataFrame:
    """Fit and evaluate remaining-days regressors on one feature set.

    ``models`` holds ``(kind, name, params)`` with kind in 'median',
    'ridge', 'elastic_net', 'forest', 'gbt'. Targets are ``log(1 + days)``;
    metrics are in days after ``exp(p) - 1`` clipped at 0.
    """
    spark, state = st.spark, st.state_with(models=models, text_k=text_k)
    mf = mf or build_model_frame(st, "regression", blocks=False)
    frame = mf.df
    nums = list(numeric) + (mf.block_features + mf.missing_flags if with_block_flags else [])
    if split == "rows":
        frame = S.split_rows(frame, "stay_id", 0.2, SEED)
    else:
        frame = S.split_groups(frame, "subject_id", 0.2, SEED)
    train_ids = frame.where(F.col("side") == "train").select("stay_id")
    text_cols: list[str] = []
    if text_k:
        frame, text_cols = add_text_components(frame, train_ids, text_k, terms=note_terms(st))
    # A stored copy cuts the wide join plan, so later steps start from files.
    frame = st.save(frame, f"{name}/model_frame")
    train = frame.where(F.col("side") == "train")
    encoder = FeatureEncoder(nums, categorical, text_cols, numeric_impute="median",
                             categorical_impute=categorical_impute, scale=True).fit(train)
    keep = ["stay_id", "days", "y_log", "side"]
    # Fits run hundreds of small jobs; over stored rows none of them carries the encoding with it.
    enc = st.save(encoder.transform(frame, keep), f"{name}/encoded")
    tr, te = enc.where(F.col("side") == "train"), enc.where(F.col("side") == "test")
    results, preds = [], te.select("stay_id", "days")
    for kind, model_name, params in models:
        if kind == "median":
            med = grouped_quantiles(tr, [], "days", [0.5], ["m"]).first()["m"]
            p = te.withColumn("prediction", F.lit(float(med)))
            results.append(regression_scores(p, model_name, log_scale=False))
            preds = preds.join(p.select("stay_id", F.col("prediction").alias(f"pred_{model_name}")), "stay_id")
            continue
        if kind == "ridge":
            est = ridge(tr, "y_log", params["alpha"])
        elif kind == "elastic_net":
            est = elastic_net(tr, "y_log", params["alpha"], params["l1_ratio"], params["max_iter"])
        elif kind == "forest":
            est = RandomForestRegressor(featuresCol="features", labelCol="y_log", numTrees=params["trees"],
                                        minInstancesPerNode=params["min_leaf"], featureSubsetStrategy="all",
                                        maxDepth=FOREST_DEPTH, maxBins=TREE_BINS, seed=SEED)
        elif kind == "gbt" and "l2" not in params:
            est = GBTRegressor(featuresCol="features", labelCol="y_log", maxIter=params["rounds"], stepSize=0.05,
                               maxDepth=3, maxBins=TREE_BINS, minInstancesPerNode=params["min_leaf"],
                               seed=SEED)
        elif kind != "gbt":
            raise ValueError(kind)
        model = (fit_boosted_trees(tr, "y_log", params["rounds"], params["l2"], min_leaf=params["min_leaf"], bins=TREE_BINS, seed=SEED)
                 if "l2" in params else fit_forest(est, tr) if kind == "forest" else est.fit(tr))
        p = st.save(model.transform(te).select("stay_id", "days", "prediction"), f"{name}/scored_{model_name}")
        results.append(regression_scores(p, model_name))
        preds = preds.join(p.select("stay_id", F.expm1("prediction").alias(f"pred_{model_name}")), "stay_id")
        if importances and kind == "forest":
            save_importances(st, name, model, encoder)
    metrics = ranked(spark, results, REGRESSION_SCHEMA, order or [F.asc("mae_days")])
    write_report(metrics, st.path(f"{name}/metrics"))
    if write_predictions:
        write_report(preds, st.path(f"{name}/test_predictions"), single_file=False)
    stored = st.save(metrics, f"{name}/metrics_table")
    st.finish(name, state)
    return stored


CONTEXT_CATS = [*P.CAT8, "icu_admit_weekend", "has_rad_24h"]
BASELINE_MODELS = [("median", "median", {}), ("ridge", "ridge", {"alpha": 1.0}),
                   ("forest", "random_forest", {"trees": 300, "min_leaf": 10})]


def run_baseline_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Median, ridge and forest regressors of remaining days on admission context."""
    return regression_experiment(RunStore(spark, root), "baseline_experiment", P.CONTEXT_NUMERIC, CONTEXT_CATS,
                                 "mode", BASELINE_MODELS, write_predictions=True, importances=True)


def run_vitals_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Median, ridge and boosted trees on age, first-day vitals and stay categories."""
    from anchorwin.plans.features import vital_columns

    st = RunStore(spark, root)
    vitals = vital_columns()
    numeric = ["anchor_age", *vitals, *[f"{c}_missing" for c in vitals], "any_vital_missing", "all_vital_missing"]
    models = [("median", "median", {}), ("ridge", "ridge", {"alpha": 1.0}),
              ("gbt", "gradient_boosting", {"rounds": 200, "min_leaf": 50})]
    return _vitals_regression(st, numeric, models)


def _vitals_regression(st: RunStore, numeric: list[str], models) -> DataFrame:
    from anchorwin.plans import feature_jobs as FJ
    from anchorwin.plans.features import vital_columns

    vitals = vital_columns()
    clean = FJ.build_vital_features_clean(st)
    miss = FJ.vital_missingness(clean).select("stay_id", *[f"{c}_missing" for c in vitals],
                                              "any_vital_missing", "all_vital_missing")
    base = build_model_frame(st, "regression", blocks=False, notes=False, admissions=False)
    mf = ModelFrame(base.df.join(clean, "stay_id", "left").join(miss, "stay_id", "left"), [], [])
    return regression_experiment(st, "vitals_experiment", numeric, P.CAT4, "missing", models,
                                 order=[F.desc("r2")], mf=mf)


def run_clinical_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Median, ridge and boosted trees on all six structured first-day blocks."""
    models = [("median", "median", {}), ("ridge", "ridge", {"alpha": 1.0}),
              ("gbt", "gradient_boosting", {"rounds": 220, "min_leaf": 50})]
    st = RunStore(spark, root)
    return regression_experiment(st, "clinical_experiment", ["anchor_age"], P.CAT4, "missing", models, with_block_flags=True,
                                 order=[F.desc("r2")], mf=build_model_frame(st, "regression", notes=False, admissions=False))


def run_notes_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Ridge on note flags alone against flags plus 80 text components."""
    from anchorwin.plans.cohort import flag_coverage

    st = RunStore(spark, root)
    a = regression_experiment(st, "notes_experiment/structured", BASE_NUMERIC, P.CAT8, "mode",
                              [("ridge", "ridge_structured", {"alpha": 1.0})])
    b = regression_experiment(st, "notes_experiment/text", BASE_NUMERIC, P.CAT8, "mode",
                              [("ridge", "ridge_text", {"alpha": 2.0})], text_k=80)
    t = st.tables
    from anchorwin.plans.features import note_features
    notes = note_features(t["icu_radiology_notes"], t["icu_stays"])
    write_report(notes, st.path("notes_experiment/note_features"), single_file=False)
    write_report(flag_coverage(notes, t["icu_stays"]), st.path("notes_experiment/flag_coverage"))
    both = a.drop("rank").unionByName(b.drop("rank"))
    metrics = both.withColumn("rank", F.row_number().over(Window.orderBy(F.asc("mae_days"), F.asc("model"))).cast("int"))
    write_report(metrics, st.path("notes_experiment/metrics"))
    return metrics


def run_text_models_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Median, ridge, elastic net and boosted trees with 40 text components; keeps test predictions."""
    models = [("median", "median", {}), ("ridge", "ridge", {"alpha": 2.0}),
              ("elastic_net", "elastic_net", {"alpha": 0.0008, "l1_ratio": 0.2, "max_iter": 5000}),
              ("gbt", "gradient_boosting", {"rounds": 120, "min_leaf": 60, "l2": 0.05})]
    return regression_experiment(RunStore(spark, root), "text_models_experiment", BASE_NUMERIC, P.CAT8, "mode",
                                 models, text_k=40, order=[F.desc("r2"), F.asc("mae_days")], write_predictions=True)


# ---------------------------------------------------------------- classification

BINARY_SCHEMA = ("model string, accuracy double, precision_short double, recall_short double, f1_short double, "
                 "macro_f1 double, weighted_f1 double, roc_auc_short double, rank int")
REPORT_SCHEMA = "model string, label string, precision double, recall double, f1 double, support bigint"
THREE_SCHEMA = "model string, accuracy double, macro_f1 double, weighted_f1 double, rank int"


def _balanced_weights(train: DataFrame, label: str, classes: Sequence[str]):
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    w = F.lit(1.0)
    for cls, cnt in counts.items():
        w = F.when(F.col(label) == F.lit(cls), F.lit(n / (len(classes) * cnt))).otherwise(w)
    return w, n


CLASSIFIERS = {"text_k": 60, "trees": 300, "min_leaf": 8}


def fit_classifiers(train: DataFrame, classes: Sequence[str], trees: int = CLASSIFIERS["trees"], min_leaf: int = CLASSIFIERS["min_leaf"],
                    kinds: Sequence[str] = ("logistic", "forest")) -> dict:
    """The chosen models on encoded rows (``features``, ``label``), with classes of equal total weight.

    The logistic penalty is L2 with C 1.
    """
    weight, n = _balanced_weights(train, "label", classes)
    rows = train.withColumns({"label_idx": (F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("label")) - 1).cast("double"), "weight": weight})
    shared = {"featuresCol": "features", "labelCol": "label_idx", "weightCol": "weight"}
    estimators = {"logistic": LogisticRegression(**shared, family="binomial" if len(classes) == 2 else "multinomial", regParam=1.0 / max(n, 1),
                                                 elasticNetParam=0.0, standardization=False, maxIter=3000),
                  "forest": RandomForestClassifier(**shared, numTrees=trees, minInstancesPerNode=min_leaf, featureSubsetStrategy="sqrt",
                                                   maxDepth=FOREST_DEPTH, maxBins=TREE_BINS, seed=SEED)}
    fits = {"logistic": fit_logistic, "forest": fit_forest}
    return dict(zip(kinds, run_together(train.sparkSession, [functools.partial(fits[kind], estimators[kind], rows) for kind in kinds])))


def classification_experiment(st: RunStore, task: str, classes: Sequence[str], text_k: int = CLASSIFIERS["text_k"],
                              trees: int = CLASSIFIERS["trees"], min_leaf: int = CLASSIFIERS["min_leaf"]) -> DataFrame:
    """Majority, logistic and forest classifiers on all first-day features, fold 0 held out."""
    from anchorwin.plans.splits import stratified_patient_folds

    spark, state = st.spark, st.state_with(text_k=text_k, trees=trees, min_leaf=min_leaf)
    name = "binary_experiment" if task == "binary" else "three_class_experiment"
    mf = build_model_frame(st, task, blocks=True)
    label_col = "binary_class" if task == "binary" else "three_class"
    folds = stratified_patient_folds(st.tables["icu_stays"], label_col).select("stay_id", "fold")
    frame = mf.df.join(folds, "stay_id", "inner").withColumn("side", F.when(F.col("fold") == 0, "test").otherwise("train"))
    train_ids = frame.where(F.col("side") == "train").select("stay_id")
    frame, text_cols = (add_text_components(frame, train_ids, text_k, st.path(f"{name}/models/text"), note_terms(st))
                        if text_k else (frame, []))
    frame = st.save(frame, f"{name}/model_frame")
    train = frame.where(F.col("side") == "train")
    numeric = BASE_NUMERIC + mf.block_features + mf.missing_flags
    encoder = FeatureEncoder(numeric, P.CAT8, text_cols, numeric_impute="median", categorical_impute="mode").fit(train)
    enc = st.save(encoder.transform(frame, ["stay_id", "subject_id", "label", "side"]), f"{name}/encoded")
    tr, te = enc.where(F.col("side") == "train"), enc.where(F.col("side") == "test")
    fitted = fit_classifiers(tr, classes, trees, min_leaf)
    majority = train.groupBy("label").count().orderBy(F.desc("count"), F.asc("label")).first()["label"]
    class_arr = F.array(*[F.lit(c) for c in classes])

    def evaluate(mname: str) -> tuple[dict, list[tuple]]:
        """The model's metrics and its report."""
        if mname in fitted:
            out = fitted[mname].transform(te).withColumn("__prob", vector_to_array("probability"))
            # Every metric reads these rows; stored, they are scored once.
            sc = st.save(out.select("stay_id", "label",
                                    F.element_at(class_arr, F.col("prediction").cast("int") + 1).alias("pred"),
                                    F.col("__prob")[0].alias("p_short")), f"{name}/scored_{mname}")
        else:
            sc = te.select("stay_id", "label", F.lit(majority).alias("pred"), F.lit(None).cast("double").alias("p_short"))
        summary = EV.classification_summary(sc, "label", "pred", classes)
        row = {"model": mname, "accuracy": summary["accuracy"], "macro_f1": summary["macro_f1"],
               "weighted_f1": summary["weighted_f1"]}
        if task == "binary":
            short = summary["per_class"].get("short", {})
            auc = None
            if mname != "majority":
                auc = EV.roc_auc(sc.withColumn("__y", (F.col("label") == "short").cast("int")), "__y", "p_short").first()["auc"]
            row.update(precision_short=short.get("precision", 0.0), recall_short=short.get("recall", 0.0),
                       f1_short=short.get("f1", 0.0), roc_auc_short=auc)
        report = EV.classification_report(summary)
        write_report(spark.createDataFrame(report, "label string, precision double, recall double, f1 double, support bigint"),
                     st.path(f"{name}/report_{mname}"))
        write_report(EV.confusion_counts(sc, "label", "pred", classes).drop("actual__pos", "predicted__pos"),
                     st.path(f"{name}/confusion_{mname}"))
        return row, [(mname, *r) for r in report]

    *found, _ = run_together(spark, [*[functools.partial(evaluate, m) for m in ("majority", *fitted)],
                                     functools.partial(save_importances, st, name, fitted["forest"], encoder)])
    rows, reports = [row for row, _ in found], [line for _, report in found for line in report]
    if task == "binary":
        metrics = ranked(spark, rows, BINARY_SCHEMA, [F.desc_nulls_last("f1_short"), F.desc_nulls_last("roc_auc_short"),
                                                      F.desc_nulls_last("accuracy")])
    else:
        metrics = ranked(spark, rows, THREE_SCHEMA, [F.desc("macro_f1"), F.desc("weighted_f1"), F.desc("accuracy")])
        from anchorwin.plans.cohort import class_distribution
        write_report(class_distribution(st.tables["icu_stays"]), st.path(f"{name}/class_distribution"))
    write_report(metrics, st.path(f"{name}/metrics"))
    split_audit = frame.groupBy("side").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("subject_id").alias("patients"))
    write_report(split_audit, st.path(f"{name}/split_sizes"))
    sizes = {r["side"]: r["rows"] for r in split_audit.collect()}
    st.save(spark.createDataFrame(reports, REPORT_SCHEMA), f"{name}/reports_table")
    for mname, model in fitted.items():
        path = st.path(f"{name}/models/{mname}")
        model.write().overwrite().save(path + "/model")
        meta = {"task": "classification_binary" if task == "binary" else "classification_three_class", "model_name": mname,
                "training_rows": sizes.get("train", 0), "test_rows": sizes.get("test", 0),
                "feature_count": len(numeric) + len(P.CAT8) + (1 if text_k else 0),
                "text_components": text_k, "text_model": st.path(f"{name}/models/text") if text_k else None,
                "target": "los_class", "classes": list(classes), "positive_label": classes[0],
                "feature_columns": [s for s, _ in encoder.slots], "encoder": json.loads(encoder.to_json()),
                "model_type": type(model).__name__}
        spark.createDataFrame([(json.dumps(meta),)], "metadata string").coalesce(1).write.mode("overwrite").text(path + "/metadata")
    stored = st.save(metrics, f"{name}/metrics_table")
    st.finish(name, state)
    return stored


def run_binary_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Short (at most two days) against longer stays with majority, logistic and forest models."""
    return classification_experiment(RunStore(spark, root), "binary", P.BINARY_CLASSES)


def run_three_class_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Short, medium or long stays with majority, multinomial logistic and forest models."""
    return classification_experiment(RunStore(spark, root), "three_class", P.THREE_CLASSES)


# ---------------------------------------------------------------- survival

SURVIVAL_SCHEMA = ("model string, train_concordance_index double, test_concordance_index double, rows_used bigint, "
                   "num_features_after_encoding int, train_patients bigint, test_patients bigint")


def coefficient_table(spark: SparkSession, model: CoxModel) -> DataFrame:
    """A fitted model's coefficients and hazard ratios with their 95% limits."""
    coefs = spark.createDataFrame(model.summary_rows(), "covariate string, coef double, hazard_ratio double, se double, z double, p double, "
                                  "coef_lower_95 double, coef_upper_95 double")
    return coefs.withColumns({f"hazard_ratio_{side}_95": F.exp(f"coef_{side}_95") for side in ("lower", "upper")})


def survival_experiment(st: RunStore, penalizer: float = 0.1) -> DataFrame:
    """Cox model of time to discharge after day one; returns its metrics row."""
    spark, state = st.spark, st.state_with(penalizer=penalizer)
    mf = build_model_frame(st, "survival", blocks=True)
    frame = st.save(S.split_groups(mf.df, "subject_id", 0.2, SEED), "survival_experiment/model_frame")
    train = frame.where(F.col("side") == "train")
    numeric = BASE_NUMERIC + mf.block_features + mf.missing_flags
    encoder = FeatureEncoder(numeric, P.CAT8, (), numeric_impute="median", categorical_impute="missing").fit(train)
    # Constant slots carry no information and are left out of the fit.
    slots = [s for s, src in encoder.slots if not (s.startswith("num__") and encoder.state.stds.get(src, 0.0) == 0.0)]
    enc = st.save(encoder.transform_array(frame, ["stay_id", "subject_id", "duration", "event", "side"], "x", slots), "survival_experiment/encoded")
    tr, te = enc.where(F.col("side") == "train"), enc.where(F.col("side") == "test")
    model = fit_cox(tr, "x", slots, penalizer=penalizer, unit_deviation=True)
    # Concordance, risk groups and the baseline read the hazards; stored, they are worked out once.
    scored = st.save(enc.withColumn("hazard", model.partial_hazard("x")).drop("x"), "survival_experiment/hazards")
    train_scored, test_scored = (scored.where(F.col("side") == side) for side in ("train", "test"))

    def save_coefficients() -> None:
        coefs = st.save(coefficient_table(spark, model), "survival_experiment/coefficients_table")
        write_report(coefs.orderBy(F.asc_nulls_last("p"), F.asc("covariate")).limit(25), st.path("survival_experiment/top_coefficients"))
        write_report(coefs, st.path("survival_experiment/coefficients"))

    def save_curves() -> None:
        groups = SV.risk_groups(test_scored, "hazard", "stay_id")
        curves = st.save(SV.kaplan_meier(groups, "duration", "event", ["risk_group"]).withColumnRenamed("time", "duration_days"),
                         "survival_experiment/curves_table")
        write_report(curves, st.path("survival_experiment/kaplan_meier"), single_file=False)

    c_train, c_test, counts, *_ = run_together(spark, [
        lambda: SV.concordance_index(train_scored, "duration", "hazard", "event"),
        lambda: SV.concordance_index(test_scored, "duration", "hazard", "event"),
        lambda: scored.groupBy("side").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("subject_id").alias("p")).collect(),
        save_coefficients, save_curves,
        lambda: st.save(SV.baseline_hazard_steps(train_scored, "duration", "event", "hazard"), "survival_experiment/models/cox/baseline_hazard")])
    sizes, pats = ({r["side"]: r[c] for r in counts} for c in ("n", "p"))
    metrics = spark.createDataFrame([("cox", float(c_train), float(c_test), sum(sizes.values()), len(slots),
                                      int(pats.get("train", 0)), int(pats.get("test", 0)))], SURVIVAL_SCHEMA)
    meta = {"task": "survival", "model_name": "cox", "target": "time_to_icu_discharge_after_24h", "classes": [], "feature_columns": slots,
            "feature_count": len(numeric) + len(P.CAT8), "training_rows": sizes.get("train", 0), "test_rows": sizes.get("test", 0),
            "encoder": json.loads(encoder.to_json()), "model": json.loads(model.to_json()),
            "baseline_hazard": st.path("survival_experiment/models/cox/baseline_hazard")}
    spark.createDataFrame([(json.dumps(meta),)], "metadata string").coalesce(1).write.mode("overwrite") \
        .text(st.path("survival_experiment/models/cox/metadata"))
    write_report(metrics, st.path("survival_experiment/metrics"))
    stored = st.save(metrics, "survival_experiment/metrics_table")
    st.finish("survival_experiment", state)
    return stored


def run_survival_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Penalised Cox model of remaining ICU days with train and test concordance."""
    return survival_experiment(RunStore(spark, root))


def extreme_effects(coefs: DataFrame, k: int = 8, max_p: float = 0.001) -> DataFrame:
    """The ``k`` lowest and ``k`` highest hazard ratios among significant covariates."""
    sig = coefs.where(F.col("p") < F.lit(max_p))
    low = sig.orderBy(F.asc("hazard_ratio"), F.asc("covariate")).limit(k)
    high = sig.orderBy(F.desc("hazard_ratio"), F.asc("covariate")).limit(k)
    both = low.unionByName(high).dropDuplicates(["covariate"])
    return both.select("covariate", "hazard_ratio", "p",
                       F.when(F.col("hazard_ratio") > 1, "sooner discharge").otherwise("longer stay").alias("direction"))


EXPERIMENTS = {"baseline_experiment": run_baseline_experiment, "binary_experiment": run_binary_experiment,
               "three_class_experiment": run_three_class_experiment, "survival_experiment": run_survival_experiment}
SETTINGS = {"baseline_experiment": {"models": BASELINE_MODELS, "text_k": 0}, "binary_experiment": CLASSIFIERS,
            "three_class_experiment": CLASSIFIERS, "survival_experiment": {"penalizer": 0.1}}
TASKS = {"classification_binary": "binary_experiment", "classification_three_class": "three_class_experiment"}


def stored_output(st: RunStore, experiment: str, table: str = "metrics_table") -> DataFrame:
    """A stored table of an experiment, which runs first unless it has with its full settings over the present source files."""
    if not st.finished(experiment, st.state_with(**SETTINGS[experiment])):
        EXPERIMENTS[experiment](st.spark, st.root)
    return st.spark.read.parquet(st.path(f"{experiment}/{table}"))


def run_missing(st: RunStore, experiments: Sequence[str]) -> None:
    """Run those of ``experiments`` whose stored outputs are missing or old.

    They run side by side, as most of their jobs are too small to fill a cluster.
    Over more than ``FOREST_STAYS`` stays only the survival model runs beside the
    others, so that Spark's driver holds one forest at a time.
    """
    due = [e for e in experiments if not st.finished(e, st.state_with(**SETTINGS[e]))]
    if len(due) > 1:
        run_together(st.spark, [lambda: note_terms(st), lambda: block_tables(st)])  # what all of them read is stored before they start
    if len(due) > 1 and st.tables["icu_stays"].count() > FOREST_STAYS:
        lines = [[e for e in due if (e == "survival_experiment") == survival] for survival in (False, True)]
    else:
        lines = [[e] for e in due]
    run_together(st.spark, [functools.partial(lambda line: [EXPERIMENTS[e](st.spark, st.root) for e in line], line) for line in lines if line])


def run_cox_extreme_effects(spark: SparkSession, root: str) -> DataFrame:
    """Strongest and weakest significant hazard ratios of the survival model, with direction."""
    st = RunStore(spark, root)
    coefs = stored_output(st, "survival_experiment", "coefficients_table")
    return extreme_effects(coefs)


def best_model_per_task(binary: DataFrame, three: DataFrame, survival: DataFrame) -> DataFrame:
    """Best model of each task by its own metric; null metrics never win; ties by model name."""
    parts = [binary.select(F.lit("classification_binary").alias("task"), "model",
                           F.lit("roc_auc_short").alias("metric_name"), F.col("roc_auc_short").alias("metric_value")),
             three.select(F.lit("classification_three_class").alias("task"), "model",
                          F.lit("macro_f1").alias("metric_name"), F.col("macro_f1").alias("metric_value")),
             survival.select(F.lit("survival").alias("task"), "model",
                             F.lit("test_concordance_index").alias("metric_name"),
                             F.col("test_concordance_index").alias("metric_value"))]
    allm = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("metric_value").isNotNull())
    w = Window.partitionBy("task").orderBy(F.desc("metric_value"), F.asc("model"))
    return allm.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r").orderBy("task")


def run_best_model_per_task(spark: SparkSession, root: str) -> DataFrame:
    """Best model per task from the stored experiment metric tables (run when absent)."""
    st, experiments = RunStore(spark, root), (*TASKS.values(), "survival_experiment")
    run_missing(st, experiments)
    return best_model_per_task(*[stored_output(st, e) for e in experiments])


def run_classification_reports(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall and F1 of every stay-length classifier, with accuracy and means."""
    st = RunStore(spark, root)
    run_missing(st, [*TASKS.values()])
    two, three = (stored_output(st, e, "reports_table").select(F.lit(task).alias("task"), "*") for task, e in TASKS.items())
    return two.unionByName(three)


def run_feature_importances(spark: SparkSession, root: str) -> DataFrame:
    """Source columns of the remaining-days and short-stay forests by impurity importance."""
    st = RunStore(spark, root)
    run_missing(st, ["baseline_experiment", "binary_experiment"])
    days, short = (stored_output(st, e, "importances_table").select(F.lit(task).alias("task"), "*")
                   for task, e in (("regression", "baseline_experiment"), ("classification_binary", "binary_experiment")))
    return days.unionByName(short)


def run_survival_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """All coefficients of the survival model with standard errors and limits."""
    return stored_output(RunStore(spark, root), "survival_experiment", "coefficients_table")


def run_kaplan_meier_risk_groups(spark: SparkSession, root: str) -> DataFrame:
    """Survival curves of the test stays whose predicted discharge hazard is low, medium or high."""
    return stored_output(RunStore(spark, root), "survival_experiment", "curves_table")


def run_saved_model_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every saved model with its task, classes, input size and numbers of stays, from its metadata."""
    st, paths = RunStore(spark, root), []
    run_missing(st, [*TASKS.values(), "survival_experiment"])
    for experiment, models in [*((e, ("logistic", "forest")) for e in TASKS.values()), ("survival_experiment", ("cox",))]:
        paths += [st.path(f"{experiment}/models/{m}/metadata") for m in models]
    fields = "task string, model_name string, target string, classes array<string>, feature_count int, training_rows bigint, test_rows bigint"
    return spark.read.text(paths).select(F.from_json("value", fields).alias("m")).select("m.*").withColumnRenamed("model_name", "model")
