"""Raw tables stored as CSV: bound by name, coerced, counted; missing tables reported."""

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest

from anchorwin.plans.raw_load import RAW_ORDER, run_raw_table_load
from anchorwin.sources.tables import TableMissingError, read_table


def write_csv_copy(src_root: str, skip=()) -> str:
    """CSV copies of the raw tables with columns in reversed order and one extra column."""
    dest = tempfile.mkdtemp(prefix="raw-csv-")
    for name in RAW_ORDER:
        if name in skip:
            continue
        df = pq.read_table(os.path.join(src_root, f"{name}.parquet")).to_pandas()
        df = df[df.columns[::-1]]
        df["unused_extra"] = "x"
        df.to_csv(os.path.join(dest, f"{name}.csv"), index=False)
    return dest


def test_csv_tables_load_with_the_same_census(spark, sf0001):
    root = write_csv_copy(sf0001)
    got = {r["table_name"]: (r["row_count"], r["null_key_rows"]) for r in run_raw_table_load(spark, root).collect()}
    for name in RAW_ORDER:
        want = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        assert got[name][0] == want.num_rows, name
    notes_csv = read_table(spark, root, "icu_radiology_notes").where("text like '%\n%'").count()
    notes_pq = read_table(spark, sf0001, "icu_radiology_notes").where("text like '%\n%'").count()
    assert notes_csv == notes_pq


def test_missing_required_table_is_named(spark, sf0001):
    root = write_csv_copy(sf0001, skip=("icu_patients",))
    with pytest.raises(TableMissingError, match="icu_patients"):
        run_raw_table_load(spark, root)


def test_missing_optional_table_is_skipped(spark, sf0001):
    root = write_csv_copy(sf0001, skip=("procedureevents",))
    names = {r["table_name"] for r in run_raw_table_load(spark, root).collect()}
    assert "procedureevents" not in names and "icu_stays" in names


def test_unparseable_numbers_become_null(spark):
    root = tempfile.mkdtemp(prefix="raw-bad-")
    # made-up rows: a bad age, an id written with a decimal point, a bad time
    pd.DataFrame({"subject_id": ["7", "8.0", "9"], "gender": ["F", "M", None], "anchor_age": ["70", "old", "55"]}) \
        .to_csv(os.path.join(root, "icu_patients.csv"), index=False)
    rows = {r["subject_id"]: r["anchor_age"] for r in read_table(spark, root, "icu_patients").collect()}
    assert rows == {7: 70, 8: None, 9: 55}
