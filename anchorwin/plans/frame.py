"""The per-task modelling table: cohort, context, feature blocks, missing flags, targets."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorwin.functions import columns as C
from anchorwin.plans import feature_jobs as FJ
from anchorwin.plans import features as FT
from anchorwin.plans import presets as P
from anchorwin.plans import stays as ST
from anchorwin.plans.store import RunStore
from anchorwin.session import run_together

# Context numerics, weekend flag, note count and presence, and the 13 finding flags.
BASE_NUMERIC = [*P.CONTEXT_NUMERIC, "icu_admit_weekend", "rad_note_count_24h", "has_rad_24h", *P.NOTE_FLAGS]

TASKS = ("regression", "binary", "three_class", "survival")


@dataclass
class ModelFrame:
    df: DataFrame                 # one row per cohort stay
    block_features: list[str]     # the structured first-day feature columns
    missing_flags: list[str]      # their missing indicators
    blocks: dict[str, list[str]] = field(default_factory=dict)  # the feature columns of each block


def block_tables(st: RunStore, names: Sequence[str] = ("vitals", "labs", "inputs", "outputs", "prescriptions", "procedures")) -> dict[str, DataFrame]:
    """The structured first-day blocks (vitals cleaned, for every stay), stored for all jobs that read them."""
    t = st.tables
    builds = {"vitals": lambda: FJ.build_vital_features_clean(st), "labs": lambda: FJ.build_lab_features(st),
              "inputs": lambda: FT.input_features(t["inputevents"], t["icu_stays"]),
              "outputs": lambda: FT.output_features(t["outputevents"], t["icu_stays"]),
              "prescriptions": lambda: FT.prescription_features(t["prescriptions"], t["icu_stays"]),
              "procedures": lambda: FT.procedure_features(t["procedureevents"], t["icu_stays"])}
    return dict(zip(names, run_together(st.spark, [functools.partial(st.cached, f"blocks/{name}", builds[name]) for name in names])))


def note_block(st: RunStore) -> DataFrame:
    """First-day note features of every stay, stored for all jobs that read them."""
    return st.cached("blocks/notes", lambda: FT.note_features(st.tables["icu_radiology_notes"], st.tables["icu_stays"]))


def cohort_filter(task: str):
    if task in ("regression", "survival"):
        return F.col("los") >= 1
    if task == "score":
        return F.lit(True)
    return C.known("los")


def build_model_frame(st: RunStore, task: str = "binary", blocks: bool = True, notes: bool = True,
                      admissions: bool = True) -> ModelFrame:
    """Join context, note features and (optionally) every feature block to the task's cohort.

    Without ``admissions`` the context is what stays and patients tell.

    Missing flags are taken before any filling. Targets: ``days`` (remaining
    days) and ``y_log`` for regression, ``label`` for classification,
    ``duration``/``event`` for survival.
    """
    t = st.tables
    stays = t["icu_stays"]
    noted, tables = run_together(st.spark, [lambda: note_block(st) if notes else None, lambda: block_tables(st) if blocks else {}])
    cohort = stays.where(cohort_filter(task)).select("stay_id", "los")
    if admissions:
        ctx = ST.stay_context(stays, t["icu_patients"], t["admissions"]).drop("hadm_id")
    else:
        ctx = stays.select("stay_id", "subject_id", *P.CAT4[1:]).join(t["icu_patients"].select("subject_id", "gender", "anchor_age"), "subject_id", "left")
    df = cohort.join(ctx, "stay_id", "inner")
    if notes:
        df = df.join(noted, "stay_id", "left")
    sources = {name: [c for c in block.columns if c not in ("stay_id", "subject_id", "hadm_id")] for name, block in tables.items()}
    feats = [c for cols in sources.values() for c in cols]
    flags = [f"{c}_missing" for c in feats]
    if blocks:
        context = df.columns
        for name, cols in sources.items():
            # As one column, a block passes the later joins whole instead of value by value.
            df = df.join(tables[name].select("stay_id", F.struct(*cols).alias(f"__{name}")), "stay_id", "left")
        values = {c: f"`__{name}`.`{c}`" for name, cols in sources.items() for c in cols}
        df = df.selectExpr(*[f"`{c}`" for c in context], *[f"{v} AS `{c}`" for c, v in values.items()],
                           *[f"CAST({v} IS NULL AS INT) AS `{c}_missing`" for c, v in values.items()])
    los = F.col("los")
    targets = {
        "regression": {"days": los - 1, "y_log": F.log1p(los - 1)},
        "binary": {"label": C.binary_class(los)},
        "three_class": {"label": C.three_class(los)},
        "survival": {"duration": los - 1, "event": F.lit(1)},
        "score": {},
    }[task]
    return ModelFrame(df.withColumns(targets) if targets else df, feats, flags, sources)


def run_model_frame(spark: SparkSession, root: str) -> DataFrame:
    """Modelling table of the short-versus-longer task: every labelled stay, all features."""
    st = RunStore(spark, root)
    return st.save(build_model_frame(st, "binary").df, "model_frame_binary")
