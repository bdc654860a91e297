"""Feature-table jobs: read the raw tables under ``root``, build, store, return.

Every job takes ``(spark, root)`` and returns a DataFrame read back from
what it stored, so callers start from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorwin.plans import features as FT
from anchorwin.plans import presets as P
from anchorwin.plans.store import RunStore
from anchorwin.sources.sinks import fingerprint, load_or_build
from anchorwin.sources.tables import TableMissingError


def run_vital_item_map(spark: SparkSession, root: str) -> DataFrame:
    """Chart dictionary entries mapped to six vital-sign concepts."""
    return FT.vital_item_map(RunStore(spark, root).tables["d_items"])


def run_lab_item_map(spark: SparkSession, root: str) -> DataFrame:
    """Lab dictionary entries mapped to thirteen lab concepts (blood only)."""
    return FT.lab_item_map(RunStore(spark, root).tables["d_labitems"])


def _vitals(st: RunStore) -> DataFrame:
    t = st.tables
    return FT.vital_features(t["chartevents"], t["d_items"], t["icu_stays"])


def build_vital_features(spark: SparkSession, root: str) -> DataFrame:
    """First-day vital summaries as a lazy plan over the raw tables, nothing stored."""
    return _vitals(RunStore(spark, root))


def run_vital_features(spark: SparkSession, root: str) -> DataFrame:
    """First-day vital summaries; also stores the stay table with them attached."""
    st = RunStore(spark, root)
    block = st.save(_vitals(st), "vital_features")
    st.save(FT.attach_to_stays(st.tables["icu_stays"], block), "stays_with_vitals")
    return block


def build_vital_features_clean(st: RunStore) -> DataFrame:
    stays_with_vitals = FT.attach_to_stays(st.tables["icu_stays"], _vitals(st))
    return FT.vital_features_clean(stays_with_vitals)


def run_vital_features_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned first-day vital summaries, one row per stay."""
    st = RunStore(spark, root)
    return st.save(build_vital_features_clean(st), "vital_features_clean")


def run_vital_consistency_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per vital, stays with min, mean and max all present, and those out of order."""
    st = RunStore(spark, root)
    masked = FT.vital_range_masked(FT.attach_to_stays(st.tables["icu_stays"], _vitals(st)))
    return FT.vital_consistency_audit(masked)


def run_lab_long_table(spark: SparkSession, root: str) -> DataFrame:
    """Mapped blood lab results in each stay's first 24 hours (long form)."""
    st = RunStore(spark, root)
    t = st.tables
    return st.save(FT.lab_long_table(t["labevents"], t["d_labitems"], t["icu_stays"]), "lab_long_table")


def build_lab_features(st: RunStore) -> DataFrame:
    t = st.tables
    return FT.lab_features(FT.lab_long_table(t["labevents"], t["d_labitems"], t["icu_stays"]))


def run_lab_features(spark: SparkSession, root: str) -> DataFrame:
    """Thirteen labs by seven first-day statistics, one row per stay with labs."""
    st = RunStore(spark, root)
    return st.save(build_lab_features(st), "lab_features")


# A decimal number: optional sign, digits, optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def lab_value_parse(labevents: DataFrame) -> DataFrame:
    """Parse the free-text result next to the stored number and compare them."""
    text = F.btrim(F.col("value"), F.lit(" \t\n\v\f\r"))
    parsed = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    a, b = F.col("value_parsed"), F.col("valuenum")
    close = F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
    return (labevents.select("labevent_id", "value", "valuenum")
            .withColumn("value_parsed", parsed)
            .withColumn("agrees", F.when(a.isNotNull() & b.isNotNull(), close.cast("int"))))


def run_lab_value_parse(spark: SparkSession, root: str) -> DataFrame:
    """Lab results with the text value parsed as a number."""
    return lab_value_parse(RunStore(spark, root).tables["labevents"])


def run_input_features(spark: SparkSession, root: str) -> DataFrame:
    """Forty first-day input counts, volumes and flags per stay."""
    st = RunStore(spark, root)
    t = st.tables
    return st.save(FT.input_features(t["inputevents"], t["icu_stays"]), "input_features")


def run_output_features(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen first-day output volumes and counts per stay."""
    st = RunStore(spark, root)
    t = st.tables
    return st.save(FT.output_features(t["outputevents"], t["icu_stays"]), "output_features")


def run_prescription_features(spark: SparkSession, root: str) -> DataFrame:
    """First-day medication order, route and drug-class columns per stay."""
    st = RunStore(spark, root)
    t = st.tables
    return st.save(FT.prescription_features(t["prescriptions"], t["icu_stays"]), "prescription_features")


def run_procedure_features(spark: SparkSession, root: str) -> DataFrame:
    """First-day procedure category counts, flags and item statistics per stay."""
    st = RunStore(spark, root)
    t = st.tables
    return st.save(FT.procedure_features(t["procedureevents"], t["icu_stays"]), "procedure_features")


NOTE_RULES = {"patterns": P.NOTE_PATTERNS, "horizon_hours": P.HORIZON_HOURS,
              "separator": P.NOTE_SEPARATOR, "order": ["charttime", "text"]}


def build_note_features(st: RunStore) -> DataFrame:
    """Note features for every stay, reusing the stored table when it still fits.

    The stored table is reused only when its fingerprint (the flag rules, the
    window and the state of the source files) matches; otherwise it is rebuilt.
    """
    t = st.tables
    stays = t["icu_stays"]
    fp = fingerprint({"rules": NOTE_RULES, "sources": st.source_state(), "root": st.root})
    return load_or_build(st.spark, st.path("note_features"),
                         lambda: FT.note_features(t["icu_radiology_notes"], stays), fp)


def run_note_features(spark: SparkSession, root: str) -> DataFrame:
    """First-day radiology flags, note count, presence and text for every stay.

    Also writes the table as CSV with a header.
    """
    st = RunStore(spark, root)
    notes = build_note_features(st)
    st.report(notes, "note_features_csv", single_file=False)
    return notes


# ---------------------------------------------------------------- feature store

# Block name -> (source tables it needs, builder).
BLOCKS = {
    "vital_features_clean": (("chartevents", "d_items"), build_vital_features_clean),
    "lab_features": (("labevents", "d_labitems"), build_lab_features),
    "input_features": (("inputevents",), lambda st: FT.input_features(st.tables["inputevents"], st.tables["icu_stays"])),
    "output_features": (("outputevents",), lambda st: FT.output_features(st.tables["outputevents"], st.tables["icu_stays"])),
    "prescription_features": (("prescriptions",), lambda st: FT.prescription_features(st.tables["prescriptions"], st.tables["icu_stays"])),
    "procedure_features": (("procedureevents",), lambda st: FT.procedure_features(st.tables["procedureevents"], st.tables["icu_stays"])),
    "note_features": (("icu_radiology_notes",), lambda st: FT.note_features(st.tables["icu_radiology_notes"], st.tables["icu_stays"])),
}


def build_feature_store(st: RunStore) -> dict[str, DataFrame]:
    """Build and store every block whose sources exist; return the stored tables."""
    if not st.tables.has("icu_stays"):
        raise TableMissingError(["icu_stays"], st.root)
    stored = {}
    for name, (sources, build) in BLOCKS.items():
        if not all(st.tables.has(s) for s in sources):
            continue
        stored[name] = st.save(build(st), f"feature_store/{name}")
    return stored


def run_feature_store_build(spark: SparkSession, root: str) -> DataFrame:
    """Build all seven first-day blocks in one run, store them and check their grain.

    Fails when a block has more than one row for a stay.
    """
    st = RunStore(spark, root)
    stored = build_feature_store(st)
    rows = []
    for name, df in stored.items():
        r = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("stay_id").alias("d")).first()
        if r["n"] != r["d"]:
            raise ValueError(f"{name}: {r['n'] - r['d']} repeated stay rows")
        rows.append((name, int(r["n"]), int(r["d"]), len(df.columns)))
    return spark.createDataFrame(rows, "table_name string, rows bigint, distinct_stays bigint, columns int")


GRAIN_BLOCKS = {
    "vital_features": _vitals,
    "lab_features": BLOCKS["lab_features"][1],
    "input_features": BLOCKS["input_features"][1],
    "output_features": BLOCKS["output_features"][1],
    "prescription_features": BLOCKS["prescription_features"][1],
    "procedure_features": BLOCKS["procedure_features"][1],
    "note_features": BLOCKS["note_features"][1],
}


def run_feature_grain_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct stays, repeated keys and stay coverage of each feature table."""
    st = RunStore(spark, root)
    n_stays = st.tables["icu_stays"].count()
    parts = []
    for name, build in GRAIN_BLOCKS.items():
        df = build(st)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"),
                            F.count_distinct("stay_id").alias("distinct_stays"))
                     .select(F.lit(name).alias("table_name"), "rows", "distinct_stays"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rows", "distinct_stays",
                      (F.col("rows") - F.col("distinct_stays")).alias("duplicate_keys"),
                      (F.lit(100.0) * F.col("distinct_stays") / F.lit(float(max(n_stays, 1)))).alias("stays_covered_pct"))


# ---------------------------------------------------------------- vital follow-ups

def vital_missingness(clean: DataFrame) -> DataFrame:
    """Missing flags of the cleaned vital summaries, plus any- and all-missing flags."""
    from anchorwin.operators.cleaning import add_missing_indicators, add_row_missingness

    cols = FT.vital_columns()
    flagged = add_missing_indicators(clean.select("stay_id", *cols), cols)
    flags = [f"{c}_missing" for c in cols]
    return add_row_missingness(flagged, flags, "any_vital_missing", "all_vital_missing") \
        .select("stay_id", *flags, "any_vital_missing", "all_vital_missing")


def run_vital_missingness(spark: SparkSession, root: str) -> DataFrame:
    """Per-stay missing flags of the cleaned first-day vitals."""
    return vital_missingness(build_vital_features_clean(RunStore(spark, root)))


def run_vital_features_median_filled(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned first-day vitals with nulls filled by the cohort median of each column."""
    from anchorwin.operators.cleaning import fill_median

    clean = build_vital_features_clean(RunStore(spark, root))
    return fill_median(clean, FT.vital_columns()).select("stay_id", *FT.vital_columns())
