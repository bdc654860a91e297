"""Reproducible train/test splits and folds keyed by hashes, not row order.

A side or fold depends only on the id and the seed, so it is the same on
every run, for any partitioning and whatever other rows exist.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anchorwin.operators.ordering import positions_within_groups

_SCALE = 2 ** 53


def hash_unit(cols: Sequence[str | Column], seed: int) -> Column:
    """A uniform number in [0, 1) from the seed and the given columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(_SCALE)).cast("double") / F.lit(float(_SCALE))


def split_rows(df: DataFrame, id_col: str, test_fraction: float = 0.2, seed: int = 42,
               name: str = "side") -> DataFrame:
    """Random row split: each row is 'test' with probability ``test_fraction``."""
    return df.withColumn(name, F.when(hash_unit([id_col], seed) < F.lit(test_fraction), "test").otherwise("train"))


def split_groups(df: DataFrame, group_col: str, test_fraction: float = 0.2, seed: int = 42,
                 name: str = "side") -> DataFrame:
    """Group split: all rows of a group share one side."""
    return split_rows(df, group_col, test_fraction, seed, name)


def stratified_group_folds(df: DataFrame, group_col: str, label_col: str, classes: Sequence[str],
                           k: int = 5, seed: int = 42, name: str = "fold") -> DataFrame:
    """Class-balanced folds that never split a group.

    Groups are sorted by their vector of class counts and then by a seeded
    hash, and dealt to the folds in turn. The turn goes on from one vector to
    the next, so every fold gets about the same number of each kind of group,
    rare ones included.
    """
    counts = df.groupBy(group_col).agg(*[F.count_if(F.col(label_col) == F.lit(c)).alias(f"__n{i}")
                                         for i, c in enumerate(classes)])
    profile = F.struct(*[F.col(f"__n{i}") for i in range(len(classes))], hash_unit([group_col], seed).alias("h"))
    pos = positions_within_groups(counts.select(group_col, profile.alias("__profile")), [], "__profile", name="__pos")
    folds = pos.select(group_col, F.pmod(F.col("__pos") - 1, F.lit(k)).cast("int").alias(name))
    return df.join(folds, group_col, "inner")
