"""Anchored-window joins: events that fall in an episode's first hours.

Every join has an equality key (the stay, or its parent admission), and
the time conditions are residual predicates on that join, so Spark plans a
hash or sort-merge join on the key and never a nested loop. The stay table
is not broadcast by hand: adaptive execution broadcasts it at run time
when it is small, and splits a stay whose events form a skewed partition.

Three window rules exist and are kept distinct on purpose:

- point events (measurements):  intime <= t < intime + h  and  t <= outtime
- documents (notes):            intime <= t < intime + h, no outtime cap
- intervals (infusions, orders): start < intime + h and coalesce(end, start) >= intime
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anchorwin.plans.presets import HORIZON_HOURS


def window_end(intime: Column, horizon_hours: float = HORIZON_HOURS) -> Column:
    """``intime`` plus the horizon, as a time-zone-free timestamp."""
    whole = int(horizon_hours)
    if whole == horizon_hours:
        return intime + F.make_dt_interval(F.lit(0), F.lit(whole))
    return intime + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(horizon_hours) * 3600.0))


def _stay_side(stays: DataFrame, keys: Sequence[str], carry: Sequence[str]) -> DataFrame:
    cols = list(dict.fromkeys([*keys, *carry, "intime", "outtime"]))
    return stays.select(*cols).where(F.col("intime").isNotNull())


def join_point_window(events: DataFrame, stays: DataFrame, keys: Sequence[str], time_col: str,
                      horizon_hours: float = HORIZON_HOURS, cap_at_end: bool = True,
                      carry: Sequence[str] = ()) -> DataFrame:
    """Inner join of point events to the stays whose first hours contain them.

    With ``cap_at_end`` an event after ``outtime`` is dropped and a stay
    with a null ``outtime`` matches nothing. ``carry`` names stay columns to
    bring along (besides the keys, ``intime`` and ``outtime``).
    """
    side = _stay_side(stays, keys, carry)
    ev = events.drop(*[c for c in carry if c in events.columns and c not in keys])
    t = F.col(time_col)
    cond = (t >= F.col("intime")) & (t < window_end(F.col("intime"), horizon_hours))
    if cap_at_end:
        cond = cond & (t <= F.col("outtime"))
    return ev.where(t.isNotNull()).join(side, list(keys), "inner").where(cond)


def join_parent_window(events: DataFrame, stays: DataFrame, parent_key: str, time_col: str,
                       horizon_hours: float = HORIZON_HOURS, cap_at_end: bool = True,
                       carry: Sequence[str] = ("stay_id", "subject_id")) -> DataFrame:
    """Point-window join through a parent key (e.g. admission-level labs).

    One event may fall in the window of several stays of the same parent
    and then appears once per stay.
    """
    return join_point_window(events, stays, [parent_key], time_col, horizon_hours,
                             cap_at_end, carry=carry)


def join_interval_overlap(events: DataFrame, stays: DataFrame, keys: Sequence[str],
                          start_col: str, end_col: str, horizon_hours: float = HORIZON_HOURS,
                          carry: Sequence[str] = ()) -> DataFrame:
    """Inner join of intervals that overlap the stay's first hours.

    An interval counts when it starts before the window ends and its end
    (its start when the end is missing) is not before ``intime``. There is
    no cap at ``outtime``, and the whole interval counts.
    """
    side = _stay_side(stays, keys, carry)
    ev = events.drop(*[c for c in carry if c in events.columns and c not in keys])
    start, end = F.col(start_col), F.coalesce(F.col(end_col), F.col(start_col))
    cond = (start < window_end(F.col("intime"), horizon_hours)) & (end >= F.col("intime"))
    return ev.where(start.isNotNull()).join(side, list(keys), "inner").where(cond)


def join_parent_overlap(events: DataFrame, stays: DataFrame, parent_key: str, start_col: str,
                        end_col: str, horizon_hours: float = HORIZON_HOURS,
                        carry: Sequence[str] = ("stay_id",)) -> DataFrame:
    """Interval overlap through a parent key; an order may count for several stays."""
    return join_interval_overlap(events, stays, [parent_key], start_col, end_col,
                                 horizon_hours, carry=carry)


def join_note_window(notes: DataFrame, stays: DataFrame, time_col: str = "charttime",
                     horizon_hours: float = HORIZON_HOURS, keys: Sequence[str] = ("stay_id",)) -> DataFrame:
    """Documents charted in the stay's first hours, with no cap at ``outtime``."""
    return join_point_window(notes, stays, list(keys), time_col, horizon_hours, cap_at_end=False)


def has_event_in_window(stays: DataFrame, events: DataFrame, time_col: str = "charttime",
                        horizon_hours: float = HORIZON_HOURS, keys: Sequence[str] = ("stay_id",),
                        cap_at_end: bool = False, flag: str = "has_event") -> DataFrame:
    """Every stay with a 0/1 flag telling whether any event falls in its window.

    The matching stays are found with a semi join, so repeated events do
    not multiply rows, and are attached back with a left join.
    """
    matched = join_point_window(events.select(*keys, time_col), stays, list(keys), time_col,
                                horizon_hours, cap_at_end).select(*keys).distinct() \
        .withColumn(flag, F.lit(1))
    return stays.join(matched, list(keys), "left") \
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(0)).cast("int"))
