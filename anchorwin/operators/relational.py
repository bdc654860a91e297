"""Relational helpers: bounded broadcasts, top values, complete category tables."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    Beyond the bound the frame is returned unhinted and Spark shuffles
    both sides instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def top_values(df: DataFrame, col: str, k: int) -> list:
    """The ``k`` most frequent non-null values of ``col``, ties by value.

    Counting is a distributed aggregation; only the ``k`` winners reach
    the driver.
    """
    rows = (df.where(F.col(col).isNotNull()).groupBy(col).count()
            .orderBy(F.desc("count"), F.asc(col)).limit(k).collect())
    return [r[col] for r in rows]





def domain_frame(spark: SparkSession, domains: Mapping[str, Sequence], types: Mapping[str, T.DataType] | None = None,
                 ordinals: bool = True) -> DataFrame:
    """Every combination of declared category values, with their positions.

    The domains are declared lists (or top-k lists), so the product is
    built on the driver and stays small; it is used to emit categories
    that the data may lack.
    """
    names = list(domains)
    types = types or {}
    fields, rows = [], []
    for n in names:
        fields.append(T.StructField(n, types.get(n, T.StringType()), True))
    if ordinals:
        fields += [T.StructField(f"{n}__pos", T.IntegerType(), False) for n in names]
    for combo in itertools.product(*[list(enumerate(domains[n])) for n in names]):
        vals = [v for _, v in combo]
        if ordinals:
            vals += [i for i, _ in combo]
        rows.append(tuple(vals))
    return spark.createDataFrame(rows, T.StructType(fields))


def complete_categories(df: DataFrame, domain: DataFrame, keys: Sequence[str],
                        fill: Mapping[str, object]) -> DataFrame:
    """Left-join aggregated rows onto the full domain so unseen categories appear.

    The domain side is small and declared; the join uses null-safe
    equality so a null category can be part of a domain.
    """
    cond = [domain[k].eqNullSafe(df[k]) for k in keys]
    other = [c for c in df.columns if c not in keys]
    out = domain.join(df, cond, "left").select(*[domain[c] for c in domain.columns], *[df[c] for c in other])
    return out.fillna(dict(fill)) if fill else out



def zscore_within_group(df: DataFrame, group: Sequence[str], value: str, name: str = "z") -> DataFrame:
    """Population z-score inside each group; 0 when the deviation is 0."""
    w = Window.partitionBy(*group)
    mean, sd = F.avg(value).over(w), F.stddev_pop(value).over(w)
    return df.withColumn(name, F.when(sd > 0, (F.col(value) - mean) / sd).otherwise(F.lit(0.0)))
