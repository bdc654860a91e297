"""Train/test assignments of stays: by patient, by stay, and patient folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorwin.functions import columns as C
from anchorwin.operators import splits as S
from anchorwin.plans import presets as P
from anchorwin.plans.store import RunStore

SEED = 42
TEST_FRACTION = 0.2
FOLDS = 5


def patient_holdout_split(stays: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Every stay on the side of its patient; about ``test_fraction`` of patients are test."""
    return S.split_groups(stays.select("stay_id", "subject_id"), "subject_id", test_fraction, seed)


def stay_row_split(stays: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Random stay-level split of the regression cohort (los >= 1)."""
    return S.split_rows(stays.where(F.col("los") >= 1).select("stay_id"), "stay_id", test_fraction, seed)


def stratified_patient_folds(stays: DataFrame, label: str = "binary_class", k: int = FOLDS,
                             seed: int = SEED) -> DataFrame:
    """Class-balanced patient folds of the stays with a known length; fold 0 is the test set."""
    if label == "binary_class":
        lab, classes = C.binary_class("los"), P.BINARY_CLASSES
    else:
        lab, classes = C.three_class("los"), P.THREE_CLASSES
    labelled = stays.where(C.known("los")).select("stay_id", "subject_id", lab.alias("__label"))
    return S.stratified_group_folds(labelled, "subject_id", "__label", classes, k, seed) \
        .select("stay_id", "subject_id", "fold")


def run_patient_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Patient-level train/test side of every stay."""
    return patient_holdout_split(RunStore(spark, root).tables["icu_stays"])


def run_stay_row_split(spark: SparkSession, root: str) -> DataFrame:
    """Stay-level train/test side of the regression cohort."""
    return stay_row_split(RunStore(spark, root).tables["icu_stays"])


def run_stratified_patient_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five class-balanced patient folds of the short-versus-longer task."""
    return stratified_patient_folds(RunStore(spark, root).tables["icu_stays"])
