"""Compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

RAW = ["icu_patients", "admissions", "icu_stays", "d_items", "d_labitems", "chartevents", "labevents",
       "inputevents", "outputevents", "prescriptions", "procedureevents", "icu_radiology_notes"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(v):
    """Sort key that puts values of any type (and nulls) in a total order."""
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float)):
        return (1, float("-inf") if isinstance(v, float) and math.isnan(v) else v)
    if hasattr(v, "isoformat"):
        return (2, v.isoformat())
    return (3, str(v))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return int(a) == int(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isnan(a) or isinstance(b, float) and math.isnan(b):
            return isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return a.isoformat() == b.isoformat()
    return a == b


def compare(spark_df, root: str, sql: str, rel: float = 1e-9):
    """Assert the Spark rows equal the SQL rows as multisets.

    Rows are matched after sorting both sides on all columns; floats agree
    within ``rel`` (relative, and absolute near zero).
    """
    con = duck(root)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    sql_rows = [tuple(r) for r in res.fetchall()]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    spark_rows = [tuple(r) for r in spark_df.collect()]
    assert len(spark_rows) == len(sql_rows), (len(spark_rows), len(sql_rows))

    def order(rows):
        return sorted(rows, key=lambda r: tuple(_key(v) for v in r))

    for a, b in zip(order(spark_rows), order(sql_rows)):
        bad = [c for c, x, y in zip(cols, a, b) if not _same(x, y, rel)]
        assert not bad, f"rows differ in {bad}: spark {a} vs sql {b}"
    return len(spark_rows)
