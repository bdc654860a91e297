"""Column expressions: time features, labelled buckets, targets, recoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from anchorwin.plans import presets as P


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Signed fractional hours from ``start`` to ``end``; null if either is null."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / F.lit(3.6e9)


def hour_of_day(ts: str | Column) -> Column:
    return F.hour(_c(ts)).cast("int")


def weekend_flag(ts: str | Column) -> Column:
    """1 on Saturday or Sunday, 0 otherwise, also for a null time."""
    return F.coalesce(F.weekday(_c(ts)).isin(5, 6), F.lit(False)).cast("int")


def known(col: str | Column) -> Column:
    """Non-null and not NaN."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c)


def bucketize(col: str | Column, edges: Sequence[float], closed: str,
              labels: Sequence[str]) -> tuple[Column, Column]:
    """Labelled bins over ``edges`` and their 0-based positions.

    ``closed='left'`` gives ``[e_i, e_i+1)``, ``'right'`` gives
    ``(e_i, e_i+1]``. Values outside all bins (and nulls) give null.
    """
    c = _c(col).cast("double")
    label, ordinal = None, None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        if closed == "left":
            hit = (c >= F.lit(lo)) & (c < F.lit(hi))
        else:
            hit = (c > F.lit(lo)) & (c <= F.lit(hi))
        label = F.when(hit, F.lit(labels[i])) if label is None else label.when(hit, F.lit(labels[i]))
        ordinal = F.when(hit, F.lit(i)) if ordinal is None else ordinal.when(hit, F.lit(i))
    return label, ordinal.cast("int")


def binary_class(los: str | Column, cut: float = P.BINARY_CUT_DAYS) -> Column:
    """'short' when the stay lasts at most ``cut`` days, else 'longer'."""
    c = _c(los)
    return F.when(c.isNull(), F.lit(None)).when(c <= F.lit(cut), F.lit("short")).otherwise(F.lit("longer"))


def three_class(los: str | Column, cuts: tuple[float, float] = P.THREE_CLASS_CUTS_DAYS) -> Column:
    """'short' below the first cut, 'medium' between the cuts (inclusive), 'long' above."""
    c = _c(los)
    low, high = cuts
    return (F.when(c.isNull(), F.lit(None)).when(c < F.lit(low), F.lit("short"))
            .when(c <= F.lit(high), F.lit("medium")).otherwise(F.lit("long")))


def remaining_days(los: str | Column, horizon_days: float = 1.0) -> Column:
    """Days left after the first-day window; null for stays shorter than it."""
    c = _c(los)
    return F.when(c >= F.lit(horizon_days), c - F.lit(horizon_days))


def to_days(log_prediction: str | Column, clip: bool = True) -> Column:
    """Back-transform a log(1 + days) prediction, floored at 0 when ``clip``."""
    days = F.expm1(_c(log_prediction))
    return F.greatest(days, F.lit(0.0)) if clip else days
