"""Aggregate expression builders for per-episode feature blocks.

Each builder returns a Column to place in one ``groupBy(...).agg(...)``,
so a whole feature block is a single aggregation with map-side partial
aggregation: a stay holding a large share of the events is reduced inside
each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def norm_lower(col: str | Column) -> Column:
    """Lower-cased text with null as '' (no trimming)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.coalesce(c, F.lit("")))


def norm_upper(col: str | Column) -> Column:
    """Upper-cased text with null as '' (no trimming)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.coalesce(c, F.lit("")))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` holds; 0 when none (bigint)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))



def exact_distinct(col: str | Column) -> Column:
    """Exact distinct non-null count for small per-group domains.

    A set per group is kept instead of a distinct-count rewrite, which
    would multiply the rows of the shuffle; the sets are bounded by the
    size of the domain (item dictionaries, category codes, routes).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.size(F.collect_set(c)).cast("bigint")


def sum_where(value: str | Column, cond: Column) -> Column:
    """Sum of ``value`` on rows where ``cond`` holds, other rows adding 0.

    The result is null only when every row matches and has a null value.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(F.coalesce(cond, F.lit(False)), v).otherwise(F.lit(0.0)))


def mean_where(value: str | Column, cond: Column) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.avg(F.when(cond, v))


def max_where(value: str | Column, cond: Column) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.max(F.when(cond, v))


def min_where(value: str | Column, cond: Column) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.min(F.when(cond, v))


def mean_nonzero(value: str | Column) -> Column:
    """Mean that treats 0 (and null) as missing."""
    v = F.col(value) if isinstance(value, str) else value
    return F.avg(F.nullif(v, F.lit(0)))


def any_where(cond: Column) -> Column:
    """0/1 flag: 1 when some row satisfies ``cond``."""
    return F.max(F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))).cast("int")


def first_by_time(value: str, time: str, cond: Column | None = None) -> Column:
    """Value at the earliest time; ties go to the smallest value."""
    order = F.struct(F.col(time), F.col(value))
    if cond is not None:
        return F.min_by(F.when(cond, F.col(value)), F.when(cond, order))
    return F.min_by(F.col(value), order)


def last_by_time(value: str, time: str, cond: Column | None = None) -> Column:
    """Value at the latest time; ties go to the largest value."""
    order = F.struct(F.col(time), F.col(value))
    if cond is not None:
        return F.max_by(F.when(cond, F.col(value)), F.when(cond, order))
    return F.max_by(F.col(value), order)


def summarize_measurements(events: DataFrame, keys: Sequence[str], concept: str, value: str,
                           time: str | None = None) -> DataFrame:
    """Long summary: min, max, mean, sample deviation and count per key and concept.

    With ``time`` also the first and last value by time. A single reading
    gives a null deviation.
    """
    aggs = [F.min(value).alias("min"), F.max(value).alias("max"), F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std")]
    if time is not None:
        aggs += [first_by_time(value, time).alias("first"), last_by_time(value, time).alias("last")]
    aggs.append(F.count(F.lit(1)).alias("count"))
    return events.groupBy(*keys, concept).agg(*aggs)


def pivot_concepts(summary: DataFrame, keys: Sequence[str], concept: str, concepts: Sequence[str],
                   stats: Sequence[str], prefix: str = "", suffix: str = "") -> DataFrame:
    """Long to wide with fixed columns ``<prefix><concept>_<stat><suffix>``.

    The concept list is given, so no job runs to discover pivot values; an
    absent concept gives nulls, its count included.
    """
    cols = []
    for name in concepts:
        hit = F.col(concept) == F.lit(name)
        for stat in stats:
            cols.append(F.max(F.when(hit, F.col(stat))).alias(f"{prefix}{name}_{stat}{suffix}"))
    return summary.groupBy(*keys).agg(*cols)
