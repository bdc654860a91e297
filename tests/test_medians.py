"""Medians of many columns at once, against NumPy."""

import numpy as np
import pytest

from anchorwin.operators.cleaning import column_medians, fill_median


def test_medians_of_many_columns(spark):
    random = np.random.default_rng(5)
    n = 501
    columns = {
        "normal": random.normal(size=n), "tiny": random.normal(size=n) * 1e-300, "whole": random.integers(-3, 4, n).astype(float),
        "hot": np.where(random.random(n) < 0.6, 98.6, random.random(n)), "zeros": np.where(random.random(n) < 0.5, -0.0, 0.0),
        "gaps": np.where(random.random(n) < 0.4, np.nan, random.exponential(size=n)), "wide": np.where(np.arange(n) % 2 == 0, -np.inf, 5.0),
        "none": np.full(n, np.nan), "two": np.where(np.arange(n) == 7, 1.0, np.where(np.arange(n) == 9, 4.0, np.nan)),
    }
    rows = [tuple(None if np.isnan(v) and i % 2 else float(v) for v in row) for i, row in enumerate(zip(*columns.values()))]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` double" for c in columns)).repartition(5)
    got = column_medians(df, list(columns))
    for name, values in columns.items():
        kept = values[~np.isnan(values)]
        assert got[name] == (np.median(kept) if len(kept) else None), name
    assert column_medians(df.limit(0), ["normal", "hot"]) == {"normal": None, "hot": None}


def test_nulls_take_the_median_of_the_reference_rows(spark):
    df = spark.createDataFrame([(1, None, 2), (2, 5.0, None)], "id int, a double, b int")
    reference = spark.createDataFrame([(1.0, 7), (2.0, 8), (9.0, None), (None, None)], "a double, b int")
    got = {r["id"]: (r["a"], r["b"]) for r in fill_median(df, ["a", "b"], reference).collect()}
    assert got == {1: (pytest.approx(2.0), 2.0), 2: (5.0, 7.5)}
