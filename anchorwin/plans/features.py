"""First-day feature blocks: one row per stay and source.

Each block is one windowed join of an event table to the stays followed
by one aggregation keyed on the stay, generated from the presets. The
functions here take and return DataFrames; ``plans.jobs`` wires them to
stored tables.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anchorwin.operators import aggregates as A
from anchorwin.operators.cleaning import mask_inconsistent, mask_out_of_range
from anchorwin.operators.relational import bounded_broadcast
from anchorwin.operators.windows import (join_interval_overlap, join_note_window,
                                         join_parent_overlap, join_parent_window,
                                         join_point_window)
from anchorwin.plans import presets as P

STAY_KEYS = ["subject_id", "hadm_id", "stay_id"]

# Upper bound on dictionary rows accepted for a broadcast join.
DICTIONARY_MAX_ROWS = 1_000_000


def _snake(text: str) -> str:
    return text.replace(" ", "_").replace("/", "_")


# ---------------------------------------------------------------- vitals

def vital_item_map(d_items: DataFrame) -> DataFrame:
    """Chart items whose lower-cased label is a synonym of one of six vitals."""
    low = F.lower(F.col("label"))
    vital = functools.reduce(
        lambda acc, kv: acc.when(low.isin(kv[1]), F.lit(kv[0])),
        list(P.VITAL_LABELS.items())[1:],
        F.when(low.isin(P.VITAL_LABELS[P.VITALS[0]]), F.lit(P.VITALS[0])))
    return (d_items.select("itemid", "label")
            .withColumn("vital", vital)
            .where(F.col("vital").isNotNull())
            .withColumn("is_fahrenheit", (F.col("label") == F.lit(P.FAHRENHEIT_LABEL)).cast("int")))


def vital_columns() -> list[str]:
    return [f"{v}_{s}" for v in P.VITALS for s in P.VITAL_STATS]


def vital_readings(chartevents: DataFrame, d_items: DataFrame, stays: DataFrame) -> DataFrame:
    """Single vital-sign readings (``vital``, ``v``) of each stay's first 24 hours.

    Events must match the stay on subject, admission and stay, fall in
    ``[intime, intime + 24h)`` and not after ``outtime``. Readings of the
    item labelled exactly 'Temperature Fahrenheit' are converted to Celsius.
    """
    items = bounded_broadcast(vital_item_map(d_items).select("itemid", "vital", "is_fahrenheit"),
                              DICTIONARY_MAX_ROWS)
    ev = (chartevents.select(*STAY_KEYS, "charttime", "itemid", "valuenum")
          .where(F.col("valuenum").isNotNull() & F.col("charttime").isNotNull())
          .join(items, "itemid"))
    ev = ev.withColumn("v", F.when(F.col("is_fahrenheit") == 1,
                                   (F.col("valuenum") - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0))
                       .otherwise(F.col("valuenum")))
    return join_point_window(ev, stays, STAY_KEYS, "charttime")


def vital_features(chartevents: DataFrame, d_items: DataFrame, stays: DataFrame) -> DataFrame:
    """Min, max and mean of six vitals over each stay's first 24 hours.

    One row per stay with at least one reading that ``vital_readings`` keeps.
    """
    kept = vital_readings(chartevents, d_items, stays)
    aggs = []
    for vital in P.VITALS:
        hit = F.col("vital") == F.lit(vital)
        aggs += [A.min_where("v", hit).alias(f"{vital}_min"),
                 A.max_where("v", hit).alias(f"{vital}_max"),
                 A.mean_where("v", hit).alias(f"{vital}_mean")]
    return kept.groupBy("stay_id", "subject_id", "hadm_id").agg(*aggs)


def attach_to_stays(stays: DataFrame, block: DataFrame, key: str = "stay_id") -> DataFrame:
    """Left-join a feature block to every stay; stays without events keep nulls."""
    extra = [c for c in block.columns if c in stays.columns and c != key]
    return stays.join(block.drop(*extra), key, "left")


def vital_range_masked(stays_with_vitals: DataFrame) -> DataFrame:
    """Vital summaries with values outside their plausible range nulled."""
    bounds = {f"{v}_{s}": P.VITAL_BOUNDS[v] for v in P.VITALS for s in P.VITAL_STATS}
    return mask_out_of_range(stays_with_vitals.select("stay_id", *vital_columns()), bounds)


def vital_features_clean(stays_with_vitals: DataFrame) -> DataFrame:
    """Range mask, then order mask, on the first-day vital summaries.

    The masks work on the summaries, so an outlier can null the maximum
    while still inside the mean. One row per input stay.
    """
    triples = [(f"{v}_min", f"{v}_mean", f"{v}_max") for v in P.VITALS]
    return mask_inconsistent(vital_range_masked(stays_with_vitals), triples, P.ORDER_TOLERANCE) \
        .select("stay_id", *vital_columns())


def vital_consistency_audit(range_masked: DataFrame) -> DataFrame:
    """Per vital: stays with all of min, mean and max, and those out of order."""
    from anchorwin.operators.cleaning import order_violation

    aggs = []
    for v in P.VITALS:
        lo, mid, hi = F.col(f"{v}_min"), F.col(f"{v}_mean"), F.col(f"{v}_max")
        present = lo.isNotNull() & mid.isNotNull() & hi.isNotNull()
        aggs += [A.count_where(present).alias(f"{v}__all"),
                 A.count_where(order_violation(lo, mid, hi, P.ORDER_TOLERANCE)).alias(f"{v}__bad")]
    wide = range_masked.agg(*aggs)
    stack = ", ".join(f"'{v}', `{v}__all`, `{v}__bad`" for v in P.VITALS)
    return wide.selectExpr(f"stack({len(P.VITALS)}, {stack}) as (vital, stays_with_all_three, violations)")


# ---------------------------------------------------------------- labs

def lab_item_map(d_labitems: DataFrame) -> DataFrame:
    """Blood lab items mapped to 13 concepts by the first matching label substring."""
    low = F.lower(F.col("label"))
    name = functools.reduce(lambda acc, rule: acc.when(low.contains(rule[0]), F.lit(rule[1])),
                            P.LAB_RULES[1:],
                            F.when(low.contains(P.LAB_RULES[0][0]), F.lit(P.LAB_RULES[0][1])))
    return (d_labitems.select("itemid", "label", "fluid")
            .where(F.lower(F.col("fluid")) == F.lit(P.LAB_FLUID))
            .withColumn("lab_name", name)
            .where(F.col("lab_name").isNotNull()))


def lab_long_table(labevents: DataFrame, d_labitems: DataFrame, stays: DataFrame) -> DataFrame:
    """Every mapped blood lab result in a stay's first 24 hours, via its admission.

    A result joins every stay of its admission whose window contains it,
    so one result can appear for two stays.
    """
    items = bounded_broadcast(lab_item_map(d_labitems).select("itemid", "lab_name"), DICTIONARY_MAX_ROWS)
    ev = (labevents.select("hadm_id", "charttime", "itemid", "valuenum")
          .where(F.col("valuenum").isNotNull() & F.col("hadm_id").isNotNull())
          .join(items, "itemid"))
    kept = join_parent_window(ev, stays, "hadm_id", "charttime", carry=("stay_id", "subject_id"))
    return kept.select("subject_id", "hadm_id", "stay_id", "charttime", "itemid", "lab_name", "valuenum")


def lab_columns() -> list[str]:
    return [f"lab_{n}_{s}" for n in P.LAB_NAMES for s in P.LAB_STATS]


def lab_features(long: DataFrame) -> DataFrame:
    """Thirteen labs by seven statistics (min, max, mean, sample sd, first, last, count).

    A narrow aggregation per stay and lab, then a pivot to fixed columns;
    a lab a stay lacks is null, its count included. First and last take
    the value at the earliest and latest time, ties by value.
    """
    summary = A.summarize_measurements(long, ["stay_id"], "lab_name", "valuenum", time="charttime")
    return A.pivot_concepts(summary, ["stay_id"], "lab_name", P.LAB_NAMES, P.LAB_STATS, prefix="lab_")


# ---------------------------------------------------------------- inputs

def input_features(inputevents: DataFrame, stays: DataFrame) -> DataFrame:
    """Forty counts, volumes and flags of inputs overlapping the first 24 hours."""
    ev = join_interval_overlap(inputevents, stays, ["stay_id"], "starttime", "endtime")
    ev = ev.withColumns({"__desc": A.norm_lower("ordercategorydescription"),
                         "__cat": A.norm_lower("ordercategoryname"),
                         "__ml": A.norm_lower("amountuom") == F.lit("ml"),
                         "__tml": A.norm_lower("totalamountuom") == F.lit("ml")})
    cat, desc = F.col("__cat"), F.col("__desc")
    p = "input_"
    aggs: list[Column] = [
        F.count(F.lit(1)).alias(f"{p}event_count_24h"),
        A.exact_distinct("itemid").alias(f"{p}unique_item_count_24h"),
        A.exact_distinct("ordercategoryname").alias(f"{p}unique_category_count_24h"),
        A.sum_where("amount", F.col("__ml")).alias(f"{p}total_ml_24h"),
        A.sum_where("totalamount", F.col("__tml")).alias(f"{p}totalamount_ml_24h"),
        A.mean_nonzero("patientweight").alias(f"{p}avg_patientweight_24h"),
    ]
    aggs += [A.count_where(desc == F.lit(code)).alias(f"{p}{stem}_24h") for code, stem in P.INPUT_DESCRIPTIONS]
    aggs += [A.count_where(cat == F.lit(code)).alias(f"{p}{stem}_24h") for code, stem, _, _ in P.INPUT_CATEGORIES]
    aggs += [A.sum_where("amount", (cat == F.lit(code)) & F.col("__ml")).alias(f"{p}{ml}_24h")
             for code, _, ml, _ in P.INPUT_CATEGORIES if ml]
    aggs += [A.any_where(cat == F.lit(code)).alias(f"{p}{flag}_24h")
             for code, _, _, flag in P.INPUT_CATEGORIES if flag]
    return ev.groupBy("stay_id").agg(*aggs)


# ---------------------------------------------------------------- outputs

def output_features(outputevents: DataFrame, stays: DataFrame) -> DataFrame:
    """Fifteen output volumes and counts over the first 24 hours (capped at outtime)."""
    ev = join_point_window(outputevents, stays, ["stay_id"], "charttime")
    ml = A.norm_lower("valueuom") == F.lit("ml")
    p = "output_"
    aggs = [F.count(F.lit(1)).alias(f"{p}event_count_24h"),
            A.exact_distinct("itemid").alias(f"{p}unique_item_count_24h"),
            A.sum_where("value", ml).alias(f"{p}total_ml_24h"),
            A.mean_where("value", ml).alias(f"{p}mean_ml_24h"),
            A.max_where("value", ml).alias(f"{p}max_ml_24h")]
    for item in P.OUTPUT_ITEMS:
        hit = F.col("itemid") == F.lit(item)
        aggs += [A.sum_where("value", hit & ml).alias(f"{p}item_{item}_ml_24h"),
                 A.count_where(hit).alias(f"{p}item_{item}_count_24h")]
    return ev.groupBy("stay_id").agg(*aggs)


# ---------------------------------------------------------------- prescriptions

def prescription_features(prescriptions: DataFrame, stays: DataFrame) -> DataFrame:
    """Orders, routes, drugs and drug classes active in the first 24 hours.

    Orders belong to the admission, so one order counts for every stay of
    it whose window it overlaps.
    """
    ev = join_parent_overlap(prescriptions, stays, "hadm_id", "starttime", "stoptime")
    ev = ev.withColumns({"__drug": A.norm_lower("drug"), "__route": A.norm_upper("route")})
    drug, route = F.col("__drug"), F.col("__route")
    p = "rx_"
    aggs = [F.count(F.lit(1)).alias(f"{p}order_count_24h"),
            A.exact_distinct(drug).alias(f"{p}unique_drug_count_24h"),
            A.exact_distinct(route).alias(f"{p}unique_route_count_24h"),
            A.mean_nonzero("doses_per_24_hrs").alias(f"{p}mean_doses_per_24h")]
    aggs += [A.count_where(route == F.lit(code)).alias(f"{p}route_{stem}_count_24h") for code, stem in P.RX_ROUTES]
    aggs += [A.any_where(drug.contains(d)).alias(f"{p}any_{_snake(d)}_24h") for d in P.RX_DRUGS]
    for cls, members in P.RX_CLASSES.items():
        hit = functools.reduce(lambda a, b: a | b, [drug.contains(d) for d in members])
        aggs.append(A.any_where(hit).alias(f"{p}any_{cls}_24h"))
    return ev.groupBy("stay_id").agg(*aggs)


# ---------------------------------------------------------------- procedures

def procedure_features(procedureevents: DataFrame, stays: DataFrame) -> DataFrame:
    """Category counts, flags and per-item statistics of overlapping procedures."""
    ev = join_interval_overlap(procedureevents, stays, ["stay_id"], "starttime", "endtime")
    ev = ev.withColumn("__cat", A.norm_lower("ordercategoryname"))
    cat = F.col("__cat")
    p = "proc_"
    aggs = [F.count(F.lit(1)).alias(f"{p}event_count_24h"),
            A.exact_distinct("itemid").alias(f"{p}unique_item_count_24h"),
            A.exact_distinct("ordercategoryname").alias(f"{p}unique_category_count_24h")]
    aggs += [A.count_where(cat == F.lit(c)).alias(f"{p}{_snake(c)}_count_24h") for c in P.PROC_CATEGORIES]
    aggs += [A.any_where(cat == F.lit(c)).alias(f"{p}{stem}_24h") for stem, c in P.PROC_FLAGS]
    for item in P.PROC_ITEMS:
        hit = F.col("itemid") == F.lit(item)
        aggs += [A.count_where(hit).alias(f"{p}item_{item}_count_24h"),
                 A.mean_where("value", hit).alias(f"{p}item_{item}_mean_value_24h")]
    return ev.groupBy("stay_id").agg(*aggs)


# ---------------------------------------------------------------- notes

def note_flag_expr(pattern: str, text: Column) -> Column:
    """Unicode-aware regular-expression search in lower-cased text, null as false."""
    return F.coalesce(F.lower(text).rlike("(?U)" + pattern), F.lit(False))


def note_aggregates() -> list[Column]:
    aggs = [A.any_where(note_flag_expr(pat, F.col("text"))).alias(name) for name, pat in P.NOTE_PATTERNS.items()]
    aggs.append(F.count(F.lit(1)).alias("rad_note_count_24h"))
    kept = F.col("text").isNotNull() & (F.col("text") != F.lit(""))
    aggs.append(F.collect_list(F.when(kept, F.struct("charttime", "text"))).alias("__texts"))
    return aggs


def finish_note_rows(agg: DataFrame) -> DataFrame:
    """Order each stay's texts by (charttime, text) and join them with a blank line."""
    texts = F.transform(F.array_sort(F.col("__texts")), lambda s: s["text"])
    return (agg.withColumn("rad_text_24h", F.array_join(texts, P.NOTE_SEPARATOR))
            .withColumn("has_rad_24h", (F.col("rad_note_count_24h") > 0).cast("int"))
            .drop("__texts"))


NOTE_COLUMNS = [*P.NOTE_FLAGS, "rad_note_count_24h", "has_rad_24h", "rad_text_24h"]


def note_features_for_noted_stays(notes: DataFrame, stays: DataFrame) -> DataFrame:
    """Note features of the stays with at least one note in the first 24 hours."""
    kept = join_note_window(notes.select("stay_id", "charttime", "text"), stays)
    return finish_note_rows(kept.groupBy("stay_id").agg(*note_aggregates())).select("stay_id", *NOTE_COLUMNS)


def note_features(notes: DataFrame, stays: DataFrame) -> DataFrame:
    """Thirteen finding flags, note count, presence and joined text for every stay.

    Notes count when charted in ``[intime, intime + 24h)``, with no cap at
    ``outtime``. Flags ignore negation. Stays without notes get zeros and
    an empty text.
    """
    noted = note_features_for_noted_stays(notes, stays)
    fill = {c: 0 for c in [*P.NOTE_FLAGS, "rad_note_count_24h", "has_rad_24h"]}
    fill["rad_text_24h"] = ""
    return (stays.select("stay_id").join(noted, "stay_id", "left").fillna(fill)
            .select("stay_id", *NOTE_COLUMNS))


def stay_note_counts(notes: DataFrame, stays: DataFrame) -> DataFrame:
    """Number of notes charted in each stay's first 24 hours (0 when none), every stay."""
    counts = join_note_window(notes.select("stay_id", "charttime"), stays).groupBy("stay_id") \
        .agg(F.count(F.lit(1)).alias("note_count"))
    return stays.select("stay_id").join(counts, "stay_id", "left") \
        .withColumn("note_count", F.coalesce(F.col("note_count"), F.lit(0)).cast("bigint"))
