"""What each first-day feature block adds to the prediction of short stays."""

from __future__ import annotations

import functools

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorwin.models.encoding import FeatureEncoder
from anchorwin.operators import evaluation as EV
from anchorwin.plans import presets as P
from anchorwin.plans.frame import BASE_NUMERIC, build_model_frame
from anchorwin.plans.modelling import fit_classifiers
from anchorwin.plans.splits import stratified_patient_folds
from anchorwin.plans.store import RunStore
from anchorwin.session import run_together
from anchorwin.sources.sinks import write_report

ADMISSION = [*P.CONTEXT_NUMERIC, "icu_admit_weekend", *P.CAT8]
NOTES = ["rad_note_count_24h", "has_rad_24h", *P.NOTE_FLAGS]


def feature_sets(blocks: dict[str, list[str]]) -> dict[str, list[str]]:
    """Input columns of each feature set: admission context alone, with one block, and with all."""
    added = {name: [*cols, *[f"{c}_missing" for c in cols]] for name, cols in blocks.items()} | {"notes": NOTES}
    return {"admission": ADMISSION, **{name: ADMISSION + cols for name, cols in added.items()},
            "all": ADMISSION + [c for cols in added.values() for c in cols]}


def feature_block_ablation(st: RunStore) -> DataFrame:
    """Fit the logistic short-stay model on each feature set and compare the models on the same test stays.

    All features are encoded once; each set is a slice of the feature vector.
    """
    name = "feature_block_ablation"
    mf = build_model_frame(st, "binary")
    folds = stratified_patient_folds(st.tables["icu_stays"]).select("stay_id", "fold")
    frame = st.save(mf.df.join(folds, "stay_id"), f"{name}/model_frame")
    numeric = BASE_NUMERIC + mf.block_features + mf.missing_flags
    encoder = FeatureEncoder(numeric, P.CAT8, numeric_impute="median", categorical_impute="mode").fit(frame.where("fold != 0"))
    encoded = st.save(encoder.transform(frame, ["stay_id", "label", "fold"]), f"{name}/encoded")

    def measure(feature_set: str, columns: list[str]) -> tuple:
        wanted = set(columns)
        slots = [i for i, (_, source) in enumerate(encoder.slots) if source in wanted]
        part = VectorSlicer(inputCol="everything", outputCol="features", indices=slots).transform(encoded.withColumnRenamed("features", "everything")).drop("everything").persist()
        model = fit_classifiers(part.where("fold != 0"), P.BINARY_CLASSES, kinds=["logistic"])["logistic"]
        scored = model.transform(part.where("fold = 0")).select(
            "label", (F.col("label") == "short").cast("int").alias("short"), vector_to_array("probability")[0].alias("score"),
            F.when(F.col("prediction") == 0, "short").otherwise("longer").alias("predicted")).persist()
        summary = EV.classification_summary(scored, "label", "predicted", P.BINARY_CLASSES)
        row = feature_set, len(columns), EV.roc_auc(scored, "short", "score").first()["auc"], summary["per_class"].get("short", {}).get("f1", 0.0)
        scored.unpersist()
        part.unpersist()
        return row

    rows = run_together(st.spark, [functools.partial(measure, *each) for each in feature_sets(mf.blocks).items()])
    result = st.spark.createDataFrame([(*r, None if r[2] is None or rows[0][2] is None else r[2] - rows[0][2]) for r in rows],
                                      "feature_set string, source_columns int, roc_auc_short double, f1_short double, auc_gain double")
    write_report(result, st.path(f"{name}/comparison"))
    return st.save(result, f"{name}/comparison_table")


def run_feature_block_ablation(spark: SparkSession, root: str) -> DataFrame:
    """How well short stays are predicted from admission context and each first-day block."""
    return feature_block_ablation(RunStore(spark, root))
