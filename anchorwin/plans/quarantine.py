"""Set aside event rows that contradict their stay, admission or dictionary."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorwin.operators.relational import bounded_broadcast
from anchorwin.plans.store import RunStore

COPIES_AT_ONCE = 100_000


@dataclass(frozen=True)
class EventChecks:
    """What the rows of an event table must agree with."""

    parent: str = "stay_id"          # 'stay_id' of icu_stays or 'hadm_id' of admissions
    dictionary: str | None = None    # table that must hold the itemid
    end: str | None = None           # column that must not be before starttime


EVENT_TABLES = {
    "chartevents": EventChecks(dictionary="d_items"),
    "inputevents": EventChecks(dictionary="d_items", end="endtime"),
    "outputevents": EventChecks(dictionary="d_items"),
    "procedureevents": EventChecks(dictionary="d_items", end="endtime"),
    "icu_radiology_notes": EventChecks(),
    "labevents": EventChecks(parent="hadm_id", dictionary="d_labitems"),
    "prescriptions": EventChecks(parent="hadm_id", end="stoptime"),
}


def check_events(events: DataFrame, parents: DataFrame, checks: EventChecks, dictionary: DataFrame | None = None) -> DataFrame:
    """Each different row of ``events`` once, with ``copies`` and ``failed``, the names of the checks it fails.

    'parent': its stay or admission is unknown (a null admission passes);
    'owner': patient or admission differ from the parent's; 'item': the
    dictionary lacks its item; 'interval': it ends before it starts.
    """
    key = checks.parent
    owner = parents.select(F.col(key).alias("__key"), F.col("subject_id").alias("__subject"), F.col("hadm_id").alias("__hadm"))
    rows = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("copies")).join(owner, F.col(key) == F.col("__key"), "left")
    unknown = F.col("__key").isNull()
    if key == "hadm_id":
        unknown = unknown & F.col(key).isNotNull()
    other = ~F.col("subject_id").eqNullSafe(F.col("__subject")) | F.coalesce(F.col("hadm_id") != F.col("__hadm"), F.lit(False))
    failed: dict[str, Column] = {"parent": unknown, "owner": F.col("__key").isNotNull() & other}
    if dictionary is not None:
        items = dictionary.select(F.col("itemid").alias("__item"))
        rows = rows.join(bounded_broadcast(items, 1_000_000), F.col("itemid") == F.col("__item"), "left")
        failed["item"] = F.col("__item").isNull()
    if checks.end:
        failed["interval"] = F.coalesce(F.col(checks.end) < F.col("starttime"), F.lit(False))
    names = F.array_compact(F.array(*[F.when(test, name) for name, test in failed.items()]))
    return rows.select(*events.columns, "copies", names.alias("failed"))


def quarantined_rows(checked: DataFrame) -> DataFrame:
    """All rows that fail a check; of equal rows, all but one also fail 'repeat'."""
    first = checked.where(F.size("failed") > 0).drop("copies")
    left = F.col("copies") - 1
    # Two steps, so that no row ever carries a long array however often it repeats.
    repeats = (checked.where("copies > 1").withColumn("__from", F.explode(F.sequence(F.lit(0), left - 1, F.lit(COPIES_AT_ONCE))))
               .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.least(left - F.col("__from"), F.lit(COPIES_AT_ONCE)))))
               .withColumn("failed", F.array_append("failed", "repeat")).drop("copies", "__from", "__copy"))
    return first.unionByName(repeats)


def run_event_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split every event table into accepted and quarantined rows and count the rows that fail each check.

    Stores ``event_quarantine/<table>/accepted`` and ``.../quarantined``, the
    latter with the names of all checks that a row fails.
    """
    st = RunStore(spark, root)
    counts = []
    for name, checks in EVENT_TABLES.items():
        parents = st.tables["icu_stays" if checks.parent == "stay_id" else "admissions"]
        dictionary = st.tables[checks.dictionary] if checks.dictionary else None
        checked = st.save(check_events(st.tables[name], parents, checks, dictionary), f"event_quarantine/{name}/checked")
        st.save(checked.where(F.size("failed") == 0).drop("copies", "failed"), f"event_quarantine/{name}/accepted")
        st.save(quarantined_rows(checked), f"event_quarantine/{name}/quarantined")
        kinds = ["parent", "owner", *(["item"] if checks.dictionary else []), *(["interval"] if checks.end else [])]
        sums = {k: F.sum(F.when(F.array_contains("failed", k), F.col("copies"))) for k in kinds}
        sums |= {"repeat": F.sum(F.col("copies") - 1), "accepted": F.count_if(F.size("failed") == 0)}
        wide = checked.agg(*[F.coalesce(v, F.lit(0)).alias(k) for k, v in sums.items()])
        counts.append(wide.unpivot([], list(sums), "check", "rows").select(F.lit(name).alias("table_name"), "check", "rows"))
    return reduce(DataFrame.unionByName, counts)
