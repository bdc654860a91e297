"""Cohort statistics: the tables behind length-of-stay charts and reports.

Every statistic is a distributed aggregation. Only model-sized results
(a handful of top categories, histogram bounds, quantile edges) reach the
driver, where they become literals of the next step.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anchorwin.functions import columns as C
from anchorwin.operators.ordering import grouped_quantiles, positions_within_groups
from anchorwin.operators.relational import complete_categories, domain_frame, top_values
from anchorwin.plans import feature_jobs as FJ
from anchorwin.plans import features as FT
from anchorwin.plans import presets as P
from anchorwin.plans import stays as ST
from anchorwin.plans.store import RunStore


def _known_los(stays: DataFrame) -> DataFrame:
    return stays.where(C.known("los"))


def _join_groups(left: DataFrame, right: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Left join on group columns where a null group matches a null group."""
    if not group_cols:
        return left.crossJoin(right)
    r = right.select(*[F.col(g).alias(f"__g{i}") for i, g in enumerate(group_cols)],
                     *[c for c in right.columns if c not in group_cols])
    cond = [F.col(g).eqNullSafe(F.col(f"__g{i}")) for i, g in enumerate(group_cols)]
    return left.join(r, cond, "left").drop(*[f"__g{i}" for i in range(len(group_cols))])


def box_stats_by(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """n, quartiles (linear interpolation) and 1.5-IQR whiskers per group.

    Quartiles come from one aggregation; the whiskers need the quartiles,
    so the per-group quartile rows (one per group) are joined back and a
    second conditional aggregation finds the extreme values inside the
    fences.
    """
    counts = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
    quart = grouped_quantiles(df, group_cols, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = _join_groups(counts, quart, group_cols).select(*group_cols, "n", "q1", "median", "q3")
    iqr = F.col("q3") - F.col("q1")
    fenced = df.join(q.select(*group_cols, "q1", "q3"), list(group_cols), "inner")
    whiskers = fenced.groupBy(*group_cols).agg(
        F.min(F.when(F.col(value) >= F.col("q1") - 1.5 * iqr, F.col(value))).alias("lower_whisker"),
        F.max(F.when(F.col(value) <= F.col("q3") + 1.5 * iqr, F.col(value))).alias("upper_whisker"))
    return q.join(whiskers, list(group_cols), "left")


# ---------------------------------------------------------------- length of stay

def describe_outcome(stays: DataFrame) -> DataFrame:
    """Count, mean, quartiles, 90th percentile and maximum of the stay length."""
    los = _known_los(stays)
    totals = los.agg(F.count(F.lit(1)).alias("n"), F.avg("los").alias("mean_los"), F.max("los").alias("max_los"))
    quant = grouped_quantiles(los, [], "los", [0.25, 0.5, 0.75, 0.9], ["p25", "median", "p75", "p90"])
    return _join_groups(totals, quant, []).select("n", "mean_los", "p25", "median", "p75", "p90", "max_los")


OUTCOME_GROUPINGS = ["age_bucket", "gender", "first_careunit", "admission_type", "admission_location", "note_bucket"]


def outcome_by_group(stays: DataFrame, patients: DataFrame, notes: DataFrame) -> DataFrame:
    """Count, mean and median stay length per value of six groupings (null kept)."""
    buckets = ST.stay_buckets(stays, patients, notes).select("stay_id", "age_bucket", "note_bucket")
    base = (_known_los(stays).select("stay_id", "subject_id", "los", "first_careunit", "admission_type",
                                     "admission_location")
            .join(patients.select("subject_id", "gender"), "subject_id", "left")
            .join(buckets, "stay_id", "left"))
    long = base.select("los", *[F.col(g).cast("string").alias(g) for g in OUTCOME_GROUPINGS]) \
        .unpivot(["los"], OUTCOME_GROUPINGS, "grouping", "group_value")
    stats = long.groupBy("grouping", "group_value").agg(F.count(F.lit(1)).alias("n"), F.avg("los").alias("mean_los"))
    medians = grouped_quantiles(long, ["grouping", "group_value"], "los", [0.5], ["median_los"])
    return _join_groups(stats, medians, ["grouping", "group_value"]).select(
        "grouping", "group_value", "n", "mean_los", "median_los")


def class_distribution(stays: DataFrame) -> DataFrame:
    """Percent of stays per class of both target definitions, every class listed."""
    spark = stays.sparkSession
    los = _known_los(stays).select(C.binary_class("los").alias("binary"), C.three_class("los").alias("three"))
    counts = los.unpivot([], ["binary", "three"], "target", "class").groupBy("target", "class").count()
    domain = spark.createDataFrame(
        [("binary", c, i) for i, c in enumerate(P.BINARY_CLASSES)] +
        [("three_class", c, i + 10) for i, c in enumerate(P.THREE_CLASSES)],
        "target string, class string, __pos int")
    counts = counts.withColumn("target", F.when(F.col("target") == "three", "three_class").otherwise(F.col("target")))
    out = complete_categories(counts.withColumnRenamed("count", "n"), domain, ["target", "class"], {"n": 0})
    total = F.sum("n").over(Window.partitionBy("target"))
    return out.select("target", "class", F.col("n").cast("bigint").alias("n"),
                      (F.lit(100.0) * F.col("n") / total).alias("pct"), "__pos") \
        .orderBy("__pos").drop("__pos")


def eligibility_summary(stays: DataFrame) -> DataFrame:
    """Stays with (and without) a complete first-day window, in count and percent."""
    spark = stays.sparkSession
    flags = stays.select(F.coalesce(F.col("los") >= 1, F.lit(False)).alias("eligible"))
    flags = flags.withColumn("eligible", F.when(F.isnan(F.col("eligible").cast("double")), False).otherwise(F.col("eligible")))
    counts = flags.groupBy("eligible").count()
    domain = spark.createDataFrame([(True, 0), (False, 1)], "eligible boolean, __pos int")
    out = complete_categories(counts.withColumnRenamed("count", "n"), domain, ["eligible"], {"n": 0})
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return out.select("eligible", F.col("n").cast("bigint").alias("n"),
                      F.try_divide(F.lit(100.0) * F.col("n"), total).alias("pct"), "__pos") \
        .orderBy("__pos").drop("__pos")


def los_histogram(stays: DataFrame, bins: int = 50, max_value: float = 15.0) -> DataFrame:
    """Equal-width histogram of stay lengths up to ``max_value`` days.

    The range is one aggregation; each value's bin is then computed in
    place and counted, and every bin is listed, empty ones with 0.
    """
    spark = stays.sparkSession
    vals = _known_los(stays).where(F.col("los") <= F.lit(max_value)).select("los")
    r = vals.agg(F.min("los").alias("lo"), F.max("los").alias("hi")).first()
    if r["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n bigint")
    lo, hi = float(r["lo"]), float(r["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("los") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = vals.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    edges = spark.createDataFrame([(i, lo + i * width, lo + (i + 1) * width) for i in range(bins)],
                                  "bin int, lower double, upper double")
    return edges.join(counts, "bin", "left").select("bin", "lower", "upper",
                                                   F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")) \
        .orderBy("bin")


def box_stats(stays: DataFrame, top: int = 8) -> DataFrame:
    """Box statistics of stay length for the largest first care units, ranked by median."""
    los = _known_los(stays)
    units = top_values(los, "first_careunit", top)
    stats = box_stats_by(los.where(F.col("first_careunit").isin(units)), ["first_careunit"], "los")
    ord_ = F.row_number().over(Window.orderBy(F.desc("median"), F.asc("first_careunit")))
    return stats.select("first_careunit", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                        ord_.alias("ord"))


def density_by_group(stays: DataFrame, patients: DataFrame, grid: int = 100) -> DataFrame:
    """Gaussian kernel density of remaining days per age band, with quartiles.

    Bandwidth is Scott's rule ``s * n^(-1/5)``. Equal values are counted
    first; each different one then meets the group's grid points (a fixed
    number per group).
    """
    age_b, _ = C.bucketize("anchor_age", *P.AGE_BUCKETS)
    base = (stays.where(F.col("los") >= 1).select("subject_id", (F.col("los") - 1).alias("r"))
            .join(patients.select("subject_id", "anchor_age"), "subject_id", "left")
            .select(age_b.alias("age_bucket"), "r").where(F.col("age_bucket").isNotNull()))
    stats = base.groupBy("age_bucket").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("r").alias("s"), F.min("r").alias("lo"),
        F.max("r").alias("hi"))
    quart = grouped_quantiles(base, ["age_bucket"], "r", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    # At least two distinct values: the range is not empty.
    stats = stats.where(F.col("hi") > F.col("lo")).join(quart, "age_bucket").select(
        "age_bucket", (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"), "lo", "hi",
        "q1", "median", "q3")
    points = stats.select("age_bucket", "h", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point"))
    points = points.withColumn("x", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(grid - 1))
    # At most ``grid`` points per age band (four bands): a bounded broadcast.
    z = (F.col("x") - F.col("r")) / F.col("h")
    values = base.where("r IS NOT NULL").groupBy("age_bucket", "r").agg(F.count(F.lit(1)).alias("times"))
    dens = values.join(F.broadcast(points.select("age_bucket", "point", "x", "h")), "age_bucket") \
        .groupBy("age_bucket", "point").agg(
            (F.sum(F.col("times") * F.exp(-0.5 * z * z)) / F.sum("times") / F.lit(math.sqrt(2 * math.pi)) / F.first("h")).alias("density"),
            F.first("x").alias("x"))
    return dens.join(stats.select("age_bucket", "q1", "median", "q3"), "age_bucket") \
        .select("age_bucket", "point", "x", "density", "q1", "median", "q3")


def _crosstab(stays: DataFrame, col: str, value_of, n_expr, min_count: int, top: int, out_name: str):
    """Cells of the top units by the top values of ``col``; ``value_of(rows, keys)`` gives ``__v`` per cell."""
    spark = stays.sparkSession
    units = top_values(stays, "first_careunit", top)
    others = top_values(stays, col, top)
    keys = ["first_careunit", col]
    rows = stays.where(F.col("first_careunit").isin(units) & F.col(col).isin(others))
    cells = rows.groupBy(*keys).agg(n_expr.alias("n")).join(value_of(rows, keys), keys, "left")
    domain = domain_frame(spark, {"first_careunit": units, col: others})
    out = complete_categories(cells, domain, ["first_careunit", col], {"n": 0})
    return out.select("first_careunit", col, F.col("n").cast("bigint").alias("n"),
                      F.when(F.col("n") >= F.lit(min_count), F.col("__v")).alias(out_name),
                      "first_careunit__pos", f"{col}__pos") \
        .orderBy("first_careunit__pos", f"{col}__pos").drop("first_careunit__pos", f"{col}__pos")


def crosstab_median(stays: DataFrame, min_count: int = 75, top: int = 6) -> DataFrame:
    """Median stay length for the top units by top admission types; small cells null."""
    def medians(rows: DataFrame, keys: list[str]) -> DataFrame:
        return grouped_quantiles(rows, keys, "los", [0.5], ["__v"])

    return _crosstab(stays, "admission_type", medians, F.count_if(C.known("los")), min_count, top, "median_los")


def crosstab_rate(stays: DataFrame, min_count: int = 75, top: int = 6) -> DataFrame:
    """Percent of stays under one day for the top units by top admission locations."""
    short = F.coalesce(F.col("los") < 1, F.lit(False)) & ~F.coalesce(F.isnan(F.col("los")), F.lit(False))
    def rates(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.groupBy(*keys).agg((F.lit(100.0) * F.avg(short.cast("double"))).alias("__v"))

    return _crosstab(stays, "admission_location", rates, F.count(F.lit(1)), min_count, top, "short_pct")


def flag_coverage(notes_features: DataFrame, stays: DataFrame) -> DataFrame:
    """Percent of eligible stays with each finding flag, most common first."""
    base = notes_features.join(stays.where(F.col("los") >= 1).select("stay_id"), "stay_id", "inner")
    wide = base.agg(*[(F.lit(100.0) * F.avg(F.col(f))).alias(f) for f in P.NOTE_FLAGS])
    long = wide.unpivot([], P.NOTE_FLAGS, "flag", "pct")
    return long.withColumn("ord", F.row_number().over(Window.orderBy(F.desc_nulls_last("pct"), F.asc("flag")))) \
        .orderBy("ord")


def flag_prevalence(notes_features: DataFrame, stays: DataFrame) -> DataFrame:
    """Percent of stays with each flag per length bucket (all declared) and per care unit."""
    spark = stays.sparkSession
    los_b, _ = C.bucketize("los", *P.LOS_BUCKETS)
    base = notes_features.join(stays.where(C.known("los")).select("stay_id", "first_careunit", los_b.alias("los_bucket")),
                               "stay_id", "inner")
    long = base.select("los_bucket", "first_careunit", *P.NOTE_FLAGS) \
        .unpivot(["los_bucket", "first_careunit"], P.NOTE_FLAGS, "flag", "v")
    by_los = long.where(F.col("los_bucket").isNotNull()).groupBy(F.col("los_bucket").alias("group_value"), "flag") \
        .agg(F.count(F.lit(1)).alias("n"), (F.lit(100.0) * F.avg("v")).alias("pct"))
    domain = domain_frame(spark, {"group_value": P.LOS_BUCKETS[2], "flag": P.NOTE_FLAGS})
    by_los = complete_categories(by_los, domain, ["group_value", "flag"], {"n": 0}) \
        .select(F.lit("los_bucket").alias("grouping"), "group_value", "flag",
                F.col("n").cast("bigint").alias("n"), "pct")
    by_unit = long.groupBy(F.col("first_careunit").alias("group_value"), "flag") \
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), (F.lit(100.0) * F.avg("v")).alias("pct")) \
        .select(F.lit("first_careunit").alias("grouping"), "group_value", "flag", "n", "pct")
    return by_los.unionByName(by_unit)


def outcome_by_flag(notes_features: DataFrame, stays: DataFrame) -> DataFrame:
    """Box statistics of remaining days with each finding present and absent."""
    spark = stays.sparkSession
    base = notes_features.join(stays.where(F.col("los") >= 1).select("stay_id", (F.col("los") - 1).alias("r")),
                               "stay_id", "inner")
    long = base.select("r", *P.NOTE_FLAGS).unpivot(["r"], P.NOTE_FLAGS, "flag", "v") \
        .withColumn("status", F.when(F.col("v") == 1, "Present").otherwise("Absent"))
    stats = box_stats_by(long, ["flag", "status"], "r")
    domain = domain_frame(spark, {"flag": P.NOTE_FLAGS, "status": ["Present", "Absent"]})
    out = complete_categories(stats, domain, ["flag", "status"], {"n": 0})
    return out.select("flag", "status", F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
                      "lower_whisker", "upper_whisker")


def class_mix(stays: DataFrame, top: int = 6) -> DataFrame:
    """Short, medium and long shares inside each of the largest care units."""
    spark = stays.sparkSession
    los = _known_los(stays)
    units = top_values(los, "first_careunit", top)
    counts = los.where(F.col("first_careunit").isin(units)) \
        .groupBy("first_careunit", C.three_class("los").alias("class")).agg(F.count(F.lit(1)).alias("n"))
    domain = domain_frame(spark, {"first_careunit": units, "class": P.THREE_CLASSES})
    out = complete_categories(counts, domain, ["first_careunit", "class"], {"n": 0})
    total = F.sum("n").over(Window.partitionBy("first_careunit"))
    return out.select("first_careunit", "class", (F.col("first_careunit__pos") + 1).alias("ord"),
                      F.col("n").cast("bigint").alias("n"), F.try_divide(F.col("n").cast("double"), total).alias("share"),
                      "class__pos").orderBy("ord", "class__pos").drop("class__pos")


CLASS_PROFILE_FEATURES = ["heart_rate_mean", "resp_rate_mean", "spo2_min", "lab_creat_max", "lab_wbc_max",
                          "input_total_ml_24h", "output_total_ml_24h", "rx_order_count_24h",
                          "proc_event_count_24h", "rad_note_count_24h"]


def class_profile(stays: DataFrame, blocks: Sequence[DataFrame]) -> DataFrame:
    """Median of ten first-day features per three-class group, z-scored across classes.

    Missing values are first filled with the feature's median over all
    labelled stays, so a stay without events counts at the median.
    """
    from anchorwin.operators.cleaning import fill_median
    from anchorwin.operators.relational import zscore_within_group

    base = _known_los(stays).select("stay_id", C.three_class("los").alias("class"))
    for block in blocks:
        cols = [c for c in CLASS_PROFILE_FEATURES if c in block.columns]
        base = base.join(block.select("stay_id", *cols), "stay_id", "left")
    for c in CLASS_PROFILE_FEATURES:
        if c not in base.columns:
            base = base.withColumn(c, F.lit(None).cast("double"))
    filled = fill_median(base, CLASS_PROFILE_FEATURES)
    values = filled.select("class", *[F.col(c).cast("double").alias(c) for c in CLASS_PROFILE_FEATURES]) \
        .unpivot(["class"], CLASS_PROFILE_FEATURES, "feature", "value")
    medians = grouped_quantiles(values, ["feature", "class"], "value", [0.5], ["median"])
    long = values.select("feature", "class").distinct().join(medians, ["feature", "class"], "left")
    return zscore_within_group(long, ["feature"], "median").select("feature", "class", "median", "z")


OUTCOME_QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def outcome_quantiles_approx(stays: DataFrame, probs: Sequence[float] = tuple(OUTCOME_QUANTILES),
                             accuracy: int = 100_000) -> DataFrame:
    """Approximate percentiles of stay length per care unit, for very large tables.

    ``percentile_approx`` keeps a bounded summary per group and merges
    summaries across tasks, so no group is ever held whole; the rank error
    is at most ``n / accuracy``.
    """
    los = _known_los(stays)
    agg = los.groupBy("first_careunit").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("los", list(probs), accuracy).alias("__v"))
    return agg.select("first_careunit", F.posexplode("__v").alias("__i", "value"), "n") \
        .select("first_careunit", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("__i") + 1).alias("p"),
                "n", "value")


def empirical_survival(stays: DataFrame, top: int = 5, max_value: float = 15.0) -> DataFrame:
    """Share of stays still in the unit after each sorted stay length, per large unit.

    Values above ``max_value`` are dropped before dividing, so each curve
    ends at 0. Positions are computed by the range-partitioned ordering
    helper, so a unit with many stays is not sorted in a single task.
    """
    units = top_values(stays, "first_careunit", top)
    vals = _known_los(stays).where(F.col("first_careunit").isin(units) & (F.col("los") <= F.lit(max_value))) \
        .select("first_careunit", "los")
    pos = positions_within_groups(vals, ["first_careunit"], "los")
    return pos.select("first_careunit", F.col("position").cast("bigint").alias("position"), "los",
                      (F.lit(1.0) - F.col("position") / F.col("position_count")).alias("survival"))


# ---------------------------------------------------------------- jobs

def run_describe_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of ICU length of stay."""
    return describe_outcome(RunStore(spark, root).tables["icu_stays"])


def run_outcome_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Stay length by age band, gender, unit, admission type and location, and note band."""
    t = RunStore(spark, root).tables
    return outcome_by_group(t["icu_stays"], t["icu_patients"], t["icu_radiology_notes"])


def run_class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Class percentages of both length-of-stay targets."""
    return class_distribution(RunStore(spark, root).tables["icu_stays"])


def run_eligibility_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stays with and without a complete first-day window."""
    return eligibility_summary(RunStore(spark, root).tables["icu_stays"])


def run_los_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Fifty-bin histogram of stay lengths up to fifteen days."""
    return los_histogram(RunStore(spark, root).tables["icu_stays"])


def run_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of stay length for the eight largest care units."""
    return box_stats(RunStore(spark, root).tables["icu_stays"])


def run_density_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Kernel density of remaining days per age band."""
    t = RunStore(spark, root).tables
    return density_by_group(t["icu_stays"], t["icu_patients"])


def run_crosstab_median(spark: SparkSession, root: str) -> DataFrame:
    """Median stay by top unit and admission type."""
    return crosstab_median(RunStore(spark, root).tables["icu_stays"])


def run_crosstab_rate(spark: SparkSession, root: str) -> DataFrame:
    """Short-stay percent by top unit and admission location."""
    return crosstab_rate(RunStore(spark, root).tables["icu_stays"])


def _note_block(st: RunStore) -> DataFrame:
    return FT.note_features(st.tables["icu_radiology_notes"], st.tables["icu_stays"])


def run_flag_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Percent of eligible stays with each first-day finding."""
    st = RunStore(spark, root)
    return flag_coverage(_note_block(st), st.tables["icu_stays"])


def run_flag_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """Finding prevalence by stay-length bucket and by care unit."""
    st = RunStore(spark, root)
    return flag_prevalence(_note_block(st), st.tables["icu_stays"])


def run_outcome_by_flag(spark: SparkSession, root: str) -> DataFrame:
    """Remaining-days box statistics with each finding present and absent."""
    st = RunStore(spark, root)
    return outcome_by_flag(_note_block(st), st.tables["icu_stays"])


def run_class_mix(spark: SparkSession, root: str) -> DataFrame:
    """Three-class shares in the six largest care units."""
    return class_mix(RunStore(spark, root).tables["icu_stays"])


def run_class_profile(spark: SparkSession, root: str) -> DataFrame:
    """Standardised class medians of ten first-day features."""
    st = RunStore(spark, root)
    t = st.tables
    blocks = [FJ.build_vital_features_clean(st), FJ.build_lab_features(st),
              FT.input_features(t["inputevents"], t["icu_stays"]),
              FT.output_features(t["outputevents"], t["icu_stays"]),
              FT.prescription_features(t["prescriptions"], t["icu_stays"]),
              FT.procedure_features(t["procedureevents"], t["icu_stays"]),
              _note_block(st)]
    return class_profile(t["icu_stays"], blocks)


def run_outcome_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate stay-length percentiles per care unit."""
    return outcome_quantiles_approx(RunStore(spark, root).tables["icu_stays"])


def run_empirical_survival(spark: SparkSession, root: str) -> DataFrame:
    """Empirical stay curves of the five largest care units."""
    return empirical_survival(RunStore(spark, root).tables["icu_stays"])
