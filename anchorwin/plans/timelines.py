"""Jobs that follow stays and patients through time: hourly vitals, lab links, history, ventilation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anchorwin.functions.columns import hours_between
from anchorwin.operators.windows import window_end
from anchorwin.plans import presets as P
from anchorwin.plans.features import vital_readings
from anchorwin.plans.store import RunStore


def vital_hourly_series(chartevents: DataFrame, d_items: DataFrame, stays: DataFrame) -> DataFrame:
    """Six vital signs for every hour of each stay's first day.

    An hour without plausible readings of a vital takes its value from the
    latest earlier hour that has some. ``readings`` counts the hour's own, so
    0 marks a row that is carried forward whole. Hours that begin after
    ``outtime`` have no row.
    """
    readings = vital_readings(chartevents, d_items, stays)
    means, plausible = [], F.lit(False)
    for vital in P.VITALS:
        low, high = P.VITAL_BOUNDS[vital]
        hit = F.col("vital") == vital
        plausible = plausible | (hit & F.col("v").between(low, high))
        means.append(F.avg(F.when(hit, F.col("v"))).alias(vital))
    hourly = (readings.where(plausible)
              .groupBy("stay_id", F.floor(hours_between("intime", "charttime")).cast("int").alias("hour"))
              .agg(*means, F.count(F.lit(1)).alias("readings")))
    hours = (stays.select("stay_id", "intime", "outtime", F.explode(F.sequence(F.lit(0), F.lit(P.HORIZON_HOURS - 1))).alias("hour"))
             .where(hours_between("intime", "outtime") >= F.col("hour")).select("stay_id", "hour"))
    so_far = Window.partitionBy("stay_id").orderBy("hour")  # at most 24 rows
    return hours.join(hourly, ["stay_id", "hour"], "left").select(
        "stay_id", "hour", *[F.last(v, ignorenulls=True).over(so_far).alias(v) for v in P.VITALS],
        F.coalesce("readings", F.lit(0)).alias("readings"))


def lab_admission_link(labevents: DataFrame, admissions: DataFrame, stays: DataFrame) -> DataFrame:
    """The admission and ICU stay in which each lab sample was drawn.

    A result without an admission id gets the patient's admission whose time
    span, emergency visit included, holds ``charttime``; the latest one if
    several do. A patient's admissions and an admission's stays are few, so
    each lab row meets them as one array and is never multiplied.
    """
    labs = labevents.select("labevent_id", "subject_id", "hadm_id", "charttime")
    begin = F.least("admittime", "edregtime")
    of_patient = admissions.groupBy("subject_id").agg(
        F.collect_list(F.struct("admittime", F.col("hadm_id").alias("id"), begin.alias("begin"), F.col("dischtime").alias("end"))).alias("spans"))
    of_admission = stays.groupBy(F.col("hadm_id").alias("linked_hadm_id")).agg(
        F.collect_list(F.struct("intime", F.col("stay_id").alias("id"), F.col("intime").alias("begin"), F.col("outtime").alias("end"))).alias("spans"))

    def latest():
        t = F.col("charttime")
        return F.array_max(F.filter("spans", lambda s: (s["begin"] <= t) & (t <= s["end"])))["id"]

    recorded = labs.where("hadm_id IS NOT NULL").withColumns({"linked_hadm_id": F.col("hadm_id"), "link": F.lit("recorded")})
    others = (labs.where("hadm_id IS NULL").join(of_patient, "subject_id", "left").withColumn("linked_hadm_id", latest())
              .withColumn("link", F.when(F.col("linked_hadm_id").isNull(), "none").otherwise("recovered")).drop("spans"))
    return (recorded.unionByName(others).join(of_admission, "linked_hadm_id", "left")
            .select("labevent_id", "hadm_id", "linked_hadm_id", latest().alias("stay_id"), "link"))


def patient_history_features(stays: DataFrame, admissions: DataFrame) -> DataFrame:
    """Earlier ICU stays and admissions of each stay's patient, as known at its ``intime``.

    Only what had ended by then counts. Counts and sums are 0 without history;
    ``days_since_icu`` and ``previous_careunit`` are null.
    """
    now = stays.select("stay_id", "subject_id", "hadm_id", "intime")
    past = stays.select("subject_id", F.col("stay_id").alias("past_stay"), F.col("hadm_id").alias("past_hadm"),
                        F.col("outtime").alias("past_end"), "last_careunit", F.coalesce(F.nanvl("los", F.lit(0.0)), F.lit(0.0)).alias("past_days"))
    icu = (now.join(past, "subject_id").where("past_stay != stay_id AND past_end <= intime").groupBy("stay_id")
           .agg(F.count(F.lit(1)).alias("prior_icu_stays"), F.sum("past_days").alias("prior_icu_days"),
                F.min(hours_between("past_end", "intime") / 24).alias("days_since_icu"),
                F.max(F.struct("past_end", "past_stay", "last_careunit"))["last_careunit"].alias("previous_careunit"),
                F.max((F.col("past_hadm") == F.col("hadm_id")).cast("int")).alias("returned_same_admission")))
    earlier = admissions.select("subject_id", F.col("hadm_id").alias("past_hadm"), "dischtime")
    hospital = (now.join(earlier, "subject_id").where("past_hadm != hadm_id AND dischtime <= intime")
                .groupBy("stay_id").agg(F.count(F.lit(1)).alias("prior_admissions")))
    return (now.join(icu, "stay_id", "left").join(hospital, "stay_id", "left")
            .fillna(0, ["prior_icu_stays", "prior_icu_days", "returned_same_admission", "prior_admissions"])
            .select("stay_id", "prior_icu_stays", "prior_icu_days", "days_since_icu", "previous_careunit",
                    "returned_same_admission", "prior_admissions"))


def ventilation_episodes(procedureevents: DataFrame, stays: DataFrame) -> DataFrame:
    """Continuous ventilation of each stay: orders that overlap or touch, merged.

    An order without a valid end lasts no time. ``hours_24h`` is the part of
    an episode that lies in the stay's first day.
    """
    end = F.greatest("starttime", "endtime")  # skips a null end
    orders = (procedureevents.where((F.lower("ordercategoryname") == "ventilation") & F.col("starttime").isNotNull())
              .groupBy("stay_id", "starttime").agg(F.max(end).alias("endtime"), F.count(F.lit(1)).alias("orders")))
    by_start = Window.partitionBy("stay_id").orderBy("starttime")
    before = F.max("endtime").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    merged = (orders.withColumn("opens", F.coalesce((F.col("starttime") > before).cast("int"), F.lit(1)))
              .withColumn("episode", F.sum("opens").over(by_start).cast("int"))
              .groupBy("stay_id", "episode").agg(F.min("starttime").alias("starttime"), F.max("endtime").alias("endtime"), F.sum("orders").alias("orders")))
    first_day = hours_between(F.greatest("starttime", "intime"), F.least("endtime", window_end(F.col("intime"))))
    return merged.join(stays.select("stay_id", "intime"), "stay_id").select(
        "stay_id", "episode", "starttime", "endtime", hours_between("starttime", "endtime").alias("hours"),
        F.greatest(first_day, F.lit(0.0)).alias("hours_24h"), "orders")


def run_vital_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """Hourly first-day vital signs of every stay, gaps filled from earlier hours."""
    t = RunStore(spark, root).tables
    return vital_hourly_series(t["chartevents"], t["d_items"], t["icu_stays"])


def run_lab_admission_link(spark: SparkSession, root: str) -> DataFrame:
    """Every lab result with its admission and ICU stay, recovered by time where no id was recorded."""
    t = RunStore(spark, root).tables
    return lab_admission_link(t["labevents"], t["admissions"], t["icu_stays"])


def run_patient_history_features(spark: SparkSession, root: str) -> DataFrame:
    """What was known of each patient's earlier stays and admissions at ICU admission."""
    t = RunStore(spark, root).tables
    return patient_history_features(t["icu_stays"], t["admissions"])


def run_ventilation_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Ventilation episodes of every stay."""
    t = RunStore(spark, root).tables
    return ventilation_episodes(t["procedureevents"], t["icu_stays"])
