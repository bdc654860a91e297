"""Typed copies of the raw source tables with a row census.

Each raw table is read in whatever stored form exists (Parquet, or CSV
with a header and quoted multi-line text), bound to its declared schema by
column name, coerced (unparseable numbers and times become null, nothing
is dropped) and written as typed Parquet. The census counts the rows of
each written copy and the rows whose key column is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorwin.plans.store import RunStore
from anchorwin.sources.schemas import OPTIONAL_TABLES, RAW_SCHEMAS, REQUIRED_TABLES
from anchorwin.sources.tables import TableMissingError, read_table

RAW_ORDER = ("icu_stays", "icu_patients", "admissions", "d_items", "chartevents", "d_labitems", "labevents",
             "inputevents", "outputevents", "prescriptions", "procedureevents", "icu_radiology_notes")


def load_raw_tables(spark: SparkSession, root: str, out: RunStore) -> dict[str, DataFrame]:
    """Store typed copies of every raw table present; fail naming absent required ones."""
    missing = [n for n in REQUIRED_TABLES if read_table(spark, root, n, required=False) is None]
    if missing:
        raise TableMissingError(missing, root)
    stored = {}
    for name in RAW_ORDER:
        df = read_table(spark, root, name, required=name not in OPTIONAL_TABLES)
        if df is None:
            continue
        stored[name] = out.save(df, f"raw/{name}")
    return stored


def census(stored: dict[str, DataFrame]) -> DataFrame:
    """One row per stored table: rows written and rows with a null key."""
    parts = []
    for name, df in stored.items():
        key = RAW_SCHEMAS[name].fields[0].name
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                            F.count_if(F.col(key).isNull()).alias("null_key_rows"))
                     .select(F.lit(name).alias("table_name"), "row_count", "null_key_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_raw_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed Parquet copies of the raw tables and their row census."""
    return census(load_raw_tables(spark, root, RunStore(spark, root)))
