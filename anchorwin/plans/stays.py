"""Stay-level tables: context, targets, buckets, note flags, weights and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorwin.functions import columns as C
from anchorwin.models.encoding import FeatureEncoder
from anchorwin.operators.windows import has_event_in_window
from anchorwin.plans import features as FT
from anchorwin.plans import presets as P
from anchorwin.plans.store import RunStore


def stay_context(stays: DataFrame, patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Every stay with patient and admission context and admission timing.

    Patients join on subject, admissions on subject and admission; stays
    without a match keep nulls. The admission's own type and location are
    kept as ``*_adm`` next to the stay's.
    """
    adm = admissions.select("subject_id", "hadm_id", "admittime", "edregtime", "edouttime",
                            F.col("admission_type").alias("admission_type_adm"),
                            F.col("admission_location").alias("admission_location_adm"),
                            "insurance", "language", "marital_status", "race")
    pat = patients.select("subject_id", "gender", "anchor_age")
    joined = stays.join(pat, "subject_id", "left").join(adm, ["subject_id", "hadm_id"], "left")
    return joined.select(
        "stay_id", "subject_id", "hadm_id", "first_careunit", "admission_type", "admission_location",
        "admission_type_adm", "admission_location_adm", "gender", "anchor_age", "insurance", "language",
        "marital_status", "race",
        C.hours_between("admittime", "intime").alias("hours_from_hosp_admit_to_icu"),
        C.hours_between("edregtime", "edouttime").alias("ed_length_hours"),
        C.hour_of_day("intime").alias("icu_admit_hour"),
        C.weekend_flag("intime").alias("icu_admit_weekend"))


def stay_targets(stays: DataFrame) -> DataFrame:
    """Regression, classification and survival targets of stays with a known length."""
    los = F.col("los")
    rem = C.remaining_days(los)
    return stays.where(C.known(los)).select(
        "stay_id", "subject_id", "los",
        rem.alias("remaining_days"),
        F.log1p(rem).alias("log_remaining"),
        C.binary_class(los).alias("binary_class"),
        C.three_class(los).alias("three_class"),
        (los >= 1).cast("int").alias("eligible_24h"),
        rem.alias("duration_days"),
        F.when(los >= 1, F.lit(1)).alias("event_observed"))


def stay_buckets(stays: DataFrame, patients: DataFrame, notes: DataFrame) -> DataFrame:
    """Length-of-stay, age and first-day note-count buckets of every stay."""
    counts = FT.stay_note_counts(notes, stays)
    base = stays.select("stay_id", "subject_id", "los").join(patients.select("subject_id", "anchor_age"),
                                                             "subject_id", "left").join(counts, "stay_id", "left")
    los_b, los_o = C.bucketize("los", *P.LOS_BUCKETS)
    age_b, age_o = C.bucketize("anchor_age", *P.AGE_BUCKETS)
    note_b, note_o = C.bucketize("note_count", *P.NOTE_COUNT_BUCKETS)
    return base.select("stay_id", los_b.alias("los_bucket"), los_o.alias("los_ord"),
                       age_b.alias("age_bucket"), age_o.alias("age_ord"),
                       F.coalesce(F.col("note_count"), F.lit(0)).cast("bigint").alias("note_count"),
                       note_b.alias("note_bucket"), note_o.alias("note_ord"))


def first_day_note_flag(stays: DataFrame, notes: DataFrame) -> DataFrame:
    """1 for stays with any note charted in their first 24 hours (no outtime cap)."""
    return has_event_in_window(stays.select("stay_id", "intime", "outtime"), notes.select("stay_id", "charttime"),
                               "charttime", flag="has_note_24h").select("stay_id", "has_note_24h")


def class_balanced_weights(stays: DataFrame) -> DataFrame:
    """Weight ``n / (2 * n_class)`` for the short-versus-longer task.

    The two class counts come from one aggregation and become literals.
    """
    labelled = stays.where(C.known("los")).select("stay_id", C.binary_class("los").alias("binary_class"))
    counts = {r["binary_class"]: r["n"] for r in labelled.groupBy("binary_class").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    k = len(P.BINARY_CLASSES)
    weight = F.lit(None).cast("double")
    for cls, cnt in counts.items():
        weight = F.when(F.col("binary_class") == F.lit(cls), F.lit(n / (k * cnt))).otherwise(weight)
    return labelled.withColumn("weight", weight)


def context_imputed_scaled(context: DataFrame) -> DataFrame:
    """Admission context of the regression cohort, imputed and standardised.

    Numerics take the cohort's exact median for nulls and then become
    ``(x - mean) / population deviation`` (0 for a constant column);
    categories take the cohort's most frequent value (smallest on ties).
    The learned numbers are model-sized and applied as column expressions.
    """
    cohort = context.where(F.col("los") >= 1)
    model = FeatureEncoder(P.CONTEXT_NUMERIC, P.CAT8, numeric_impute="median", categorical_impute="mode",
                           scale=True).fit(cohort, categories=False)
    return cohort.selectExpr("stay_id", *model.imputed_columns())


# ---------------------------------------------------------------- jobs

def run_stay_context(spark: SparkSession, root: str) -> DataFrame:
    """Patient and admission context of every stay."""
    t = RunStore(spark, root).tables
    return stay_context(t["icu_stays"], t["icu_patients"], t["admissions"])


def run_stay_targets(spark: SparkSession, root: str) -> DataFrame:
    """Targets of every stay with a known length of stay."""
    return stay_targets(RunStore(spark, root).tables["icu_stays"])


def run_stay_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Labelled length-of-stay, age and note-count buckets of every stay."""
    t = RunStore(spark, root).tables
    return stay_buckets(t["icu_stays"], t["icu_patients"], t["icu_radiology_notes"])


def run_first_day_note_flag(spark: SparkSession, root: str) -> DataFrame:
    """Whether each stay has a radiology note in its first 24 hours."""
    t = RunStore(spark, root).tables
    return first_day_note_flag(t["icu_stays"], t["icu_radiology_notes"])


def run_context_imputed_scaled(spark: SparkSession, root: str) -> DataFrame:
    """Imputed, standardised admission context of stays lasting at least a day."""
    t = RunStore(spark, root).tables
    ctx = stay_context(t["icu_stays"], t["icu_patients"], t["admissions"])
    return context_imputed_scaled(ctx.join(t["icu_stays"].select("stay_id", "los"), "stay_id"))


def run_class_balanced_weights(spark: SparkSession, root: str) -> DataFrame:
    """Class-balancing weights of the short-versus-longer task."""
    return class_balanced_weights(RunStore(spark, root).tables["icu_stays"])
