"""Column cleaning: range and order masks, missing flags and fills."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from anchorwin.sources.scratch import stored

TOP_BIT = np.uint64(1 << 63)


def mask_out_of_range(df: DataFrame, bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Null every listed column whose value lies outside ``[lo, hi]`` (bounds valid)."""
    return df.withColumns({c: F.when(F.col(c).between(lo, hi), F.col(c)) for c, (lo, hi) in bounds.items()})


def order_violation(lo: Column, mid: Column, hi: Column, tol: float) -> Column:
    """True when all three are present and ``lo <= mid <= hi`` fails beyond ``tol``."""
    present = lo.isNotNull() & mid.isNotNull() & hi.isNotNull()
    return present & ((lo > mid + F.lit(tol)) | (mid > hi + F.lit(tol)))


def mask_inconsistent(df: DataFrame, triples: Sequence[tuple[str, str, str]], tol: float = 1e-9) -> DataFrame:
    """Null a (min, mean, max) triple when all three are present but out of order."""
    out = {}
    for lo, mid, hi in triples:
        bad = order_violation(F.col(lo), F.col(mid), F.col(hi), tol)
        for c in (lo, mid, hi):
            out[c] = F.when(~bad, F.col(c))
    return df.withColumns(out)


def add_missing_indicators(df: DataFrame, cols: Sequence[str], suffix: str = "_missing") -> DataFrame:
    """Add a 0/1 ``<col>_missing`` flag per column, before any filling."""
    return df.withColumns({f"{c}{suffix}": F.col(c).isNull().cast("int") for c in cols})


def add_row_missingness(df: DataFrame, flag_cols: Sequence[str], any_name: str, all_name: str) -> DataFrame:
    """Row-level flags: any of the flags set, and all of them set."""
    flags = [F.col(c) for c in flag_cols]
    return df.withColumns({any_name: F.greatest(*flags).cast("int"),
                           all_name: F.least(*flags).cast("int")})



def fill_median(df: DataFrame, cols: Sequence[str], reference: DataFrame | None = None) -> DataFrame:
    """Fill nulls with each column's exact median over ``reference`` (default: ``df``).

    All medians come from one aggregation whose single row (one number
    per column) becomes literals, so the fill is a map-side projection. A
    column without values stays null.
    """
    if not cols:
        return df
    medians = column_medians(reference if reference is not None else df, cols)
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c]).cast("double"))
                           for c in cols})


def _sortable(values: np.ndarray) -> np.ndarray:
    """Doubles as unsigned integers in the same order."""
    bits = (values + 0.0).view(np.uint64)  # adding 0 makes -0.0 equal to 0.0
    return np.where(bits & TOP_BIT, ~bits, bits | TOP_BIT)


def _from_sortable(key: int) -> float:
    key = np.array([key], np.uint64)
    return float(np.where(key & TOP_BIT, key ^ TOP_BIT, ~key).view(np.float64)[0])


def _value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Stored distinct values of each column in each batch of rows: ``place`` of the column, sorted ``keys``, their counts ``n`` and the sum ``rows``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for column in batch.columns:
                values = column.to_numpy(zero_copy_only=False)
                found.append(np.unique(_sortable(values[~np.isnan(values)]), return_counts=True))
            yield pa.RecordBatch.from_pydict({"place": pa.array(range(len(found)), pa.int32()), "keys": [k.tobytes() for k, _ in found],
                                              "n": [n.astype(np.int64).tobytes() for _, n in found], "rows": pa.array([int(n.sum()) for _, n in found], pa.int64())})

    wide = df.selectExpr(*[f"CAST(`{c}` AS DOUBLE) AS c{i}" for i, c in enumerate(cols)])
    return stored(wide.mapInArrow(run, "place int, keys binary, n binary, rows long"), "value-counts")


def _digit_counts(values: DataFrame, prefixes: Mapping[int, Sequence[int]], known: int, bits: int) -> DataFrame:
    """How often each next ``bits`` bits follow the ``known`` leading bits of the values looked for: (place, prefix, digit, n).

    ``prefixes`` holds those leading bits for each column's place.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for place, keys, n in zip(*(batch.column(c).to_pylist() for c in ("place", "keys", "n"))):
                keys, n = np.frombuffer(keys, np.uint64), np.frombuffer(n, np.int64)
                for prefix in prefixes.get(place, ()):
                    first, last = prefix << 64 - known, (prefix + 1 << 64 - known) - 1
                    near = slice(np.searchsorted(keys, np.uint64(first)), np.searchsorted(keys, np.uint64(last), "right"))
                    digits = keys[near] >> np.uint64(64 - known - bits) & np.uint64((1 << bits) - 1)
                    if len(digits):
                        starts = np.flatnonzero(np.append(True, digits[1:] != digits[:-1]))
                        found.append((np.full(len(starts), place, np.int32), np.full(len(starts), prefix, np.int64), digits[starts].astype(np.int32), np.add.reduceat(n[near], starts)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["place", "prefix", "digit", "n"])

    return values.mapInArrow(run, "place int, prefix long, digit int, n long").groupBy("place", "prefix", "digit").agg(F.sum("n").alias("n"))


def _sums_by_column(wide: DataFrame, measure: Callable[[int, pa.Array], tuple[float, ...]], names: Sequence[str]) -> dict[int, Row]:
    """The numbers that ``measure`` gives for each column of a batch, added up: one small row a column, however many columns there are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measure(i, column) for i, column in enumerate(batch.columns)], float)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found), dtype=np.int32)), *map(pa.array, found.T)], names=["place", *names])

    sums = wide.mapInArrow(run, ", ".join(["place int", *[f"{n} double" for n in names]])).groupBy("place").agg(*[F.sum(n).alias(n) for n in names])
    return {r["place"]: r for r in sums.collect()}


def column_moments(df: DataFrame, cols: Sequence[str], around: Mapping[str, float], filled: bool) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column, in one pass.

    ``around`` holds a value within the range of each column, from which
    differences are taken; with ``filled``, nulls count as this value.
    """
    centre = [around[c] for c in cols]

    def measure(i: int, column: pa.Array) -> tuple[float, ...]:
        far = column.drop_null().to_numpy(zero_copy_only=False) - centre[i]
        return len(column) if filled else len(far), far.sum(), far @ far

    sums = _sums_by_column(df.selectExpr(*[f"CAST(`{c}` AS DOUBLE) AS c{i}" for i, c in enumerate(cols)]), measure, ["n", "s", "ss"])
    out = {}
    for i, c in enumerate(cols):
        n, s, ss = (sums[i][k] for k in ("n", "s", "ss"))
        variance = ss / n - (s / n) ** 2
        # What rounding leaves of a constant is not a deviation.
        out[c] = centre[i] + s / n, 0.0 if variance <= 1e-14 * ss / n else math.sqrt(variance)
    return out


def column_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column (mean of the two middle values when even).

    All columns are searched together, in three passes over the stored distinct
    values of each batch of rows. Each pass counts the next 21 or 22 bits of the
    values that may still be the median, so no task holds a column. Nulls and NaN
    don't count; a column without values gives None.
    """
    if not cols:
        return {}
    values = _value_counts(df, cols)
    sizes = {r["place"]: r["n"] for r in values.groupBy("place").agg(F.sum("rows").alias("n")).collect()}
    # What is looked for: a column's place, the leading bits found so far and the rank among the values that begin with them.
    middles = [(i, 0, rank) for i, n in sorted(sizes.items()) if n for rank in ((n - 1) // 2, n // 2)]
    known = 0
    for bits in (21, 21, 22) if middles else ():
        prefixes: dict[int, list[int]] = {}
        for place, prefix, _ in dict.fromkeys((i, prefix, 0) for i, prefix, _ in middles):
            prefixes.setdefault(place, []).append(prefix)
        upto = F.sum("n").over(Window.partitionBy("place", "prefix").orderBy("digit"))
        ranks: dict[tuple[int, int], set[int]] = {}
        for place, prefix, rank in middles:
            ranks.setdefault((place, prefix), set()).add(rank)
        ends = ", ".join(f"({place}, {prefix}L, {min(r)}L, {max(r)}L)" for (place, prefix), r in ranks.items())  # at most two rows a column
        places = df.sparkSession.sql(f"SELECT * FROM VALUES {ends} AS t(place, prefix, low, high)")
        reached = (_digit_counts(values, prefixes, known, bits).withColumn("upto", upto).join(F.broadcast(places), ["place", "prefix"])
                   .where("upto > low AND upto - n <= high").select("place", "prefix", "digit", "n", "upto").collect())
        steps: dict[tuple[int, int], list] = {}
        for r in reached:
            steps.setdefault((r["place"], r["prefix"]), []).append(r)
        middles = [next((place, prefix << bits | r["digit"], rank - (r["upto"] - r["n"])) for r in steps[place, prefix] if r["upto"] - r["n"] <= rank < r["upto"])
                   for place, prefix, rank in middles]
        known += bits
    found: dict[int, list[float]] = {}
    for place, key, _ in middles:
        found.setdefault(place, []).append(_from_sortable(key))
    return {c: found[i][0] + (found[i][1] - found[i][0]) / 2 if i in found and found[i][0] != found[i][1] else found.get(i, [None])[0]
            for i, c in enumerate(cols)}
