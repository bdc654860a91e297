"""Declared schemas of the raw source tables.

Columns are bound by name. The first column of each table is its key (or
the first id column for event tables); the raw-load census counts rows
where it is null.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S, I, TS = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "icu_stays": _schema(
        ("stay_id", L), ("subject_id", L), ("hadm_id", L), ("first_careunit", S),
        ("last_careunit", S), ("intime", TS), ("outtime", TS), ("los", D),
        ("admission_type", S), ("admission_location", S)),
    "icu_patients": _schema(("subject_id", L), ("gender", S), ("anchor_age", I)),
    "admissions": _schema(
        ("hadm_id", L), ("subject_id", L), ("admittime", TS), ("dischtime", TS),
        ("admission_type", S), ("admission_location", S), ("insurance", S),
        ("language", S), ("marital_status", S), ("race", S), ("edregtime", TS),
        ("edouttime", TS)),
    "d_items": _schema(
        ("itemid", L), ("label", S), ("abbreviation", S), ("linksto", S),
        ("category", S), ("unitname", S)),
    "d_labitems": _schema(("itemid", L), ("label", S), ("fluid", S), ("category", S)),
    "chartevents": _schema(
        ("subject_id", L), ("hadm_id", L), ("stay_id", L), ("charttime", TS),
        ("storetime", TS), ("itemid", L), ("valuenum", D), ("valueuom", S)),
    "labevents": _schema(
        ("labevent_id", L), ("subject_id", L), ("hadm_id", L), ("itemid", L),
        ("charttime", TS), ("storetime", TS), ("value", S), ("valuenum", D),
        ("valueuom", S), ("flag", S)),
    "inputevents": _schema(
        ("subject_id", L), ("hadm_id", L), ("stay_id", L), ("starttime", TS),
        ("endtime", TS), ("itemid", L), ("amount", D), ("amountuom", S), ("rate", D),
        ("rateuom", S), ("orderid", L), ("ordercategoryname", S),
        ("ordercategorydescription", S), ("statusdescription", S),
        ("patientweight", D), ("totalamount", D), ("totalamountuom", S)),
    "outputevents": _schema(
        ("subject_id", L), ("hadm_id", L), ("stay_id", L), ("charttime", TS),
        ("storetime", TS), ("itemid", L), ("value", D), ("valueuom", S)),
    "prescriptions": _schema(
        ("subject_id", L), ("hadm_id", L), ("pharmacy_id", L), ("starttime", TS),
        ("stoptime", TS), ("drug_type", S), ("drug", S), ("dose_val_rx", S),
        ("dose_unit_rx", S), ("doses_per_24_hrs", D), ("route", S)),
    "procedureevents": _schema(
        ("subject_id", L), ("hadm_id", L), ("stay_id", L), ("starttime", TS),
        ("endtime", TS), ("storetime", TS), ("itemid", L), ("value", D),
        ("valueuom", S), ("orderid", L), ("ordercategoryname", S),
        ("ordercategorydescription", S), ("statusdescription", S)),
    "icu_radiology_notes": _schema(
        ("note_id", S), ("subject_id", L), ("hadm_id", L), ("stay_id", L),
        ("note_type", S), ("charttime", TS), ("storetime", TS), ("text", S)),
}

# Tables without which no first-day feature can be built.
REQUIRED_TABLES = ("icu_stays", "icu_patients", "admissions", "d_items", "d_labitems")

# Event tables; a missing one only skips the blocks built from it.
OPTIONAL_TABLES = ("chartevents", "labevents", "inputevents", "outputevents",
                   "prescriptions", "procedureevents", "icu_radiology_notes")

# Tables whose text may span lines inside quotes when stored as CSV.
MULTILINE_TABLES = ("icu_radiology_notes", "d_items", "d_labitems", "labevents", "prescriptions")
