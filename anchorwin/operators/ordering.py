"""Positions and running totals in a sorted order without sending a whole group to one task.

A window such as ``row_number() OVER (PARTITION BY unit ORDER BY los)``
runs each group in a single task, and a window without a partition runs
the whole table in one. Here the rows are range-partitioned on
``(group, order)`` instead, so a large group spans many partitions. They are
stored with the number of their partition, so that all later steps see the
same boundaries. A window numbers or sums the rows of each partition, and the
totals of the earlier partitions (one small row per partition and group) are
added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anchorwin.operators.relational import bounded_broadcast
from anchorwin.sources.scratch import stored

# Offsets tables above this many rows are joined with a shuffle instead of a broadcast.
OFFSETS_MAX_ROWS = 2_000_000


def positions_within_groups(df: DataFrame, group_cols: Sequence[str], order_col: str,
                            name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row within its group, ordered by ``order_col``.

    Rows with equal order values get consecutive positions in some order.
    Also adds ``<name>_count``, the group size. Nulls in ``order_col`` sort
    first.
    """
    ordered = df.withColumns({"__one": F.lit(1).cast("long"), "__tie": F.rand(7)})  # so equal values may span partitions
    counted = running_sums(ordered, group_cols, [F.col(order_col).asc_nulls_first(), F.col("__tie")], ["__one"], "__at", num_partitions)
    sizes = counted.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(f"{name}_count"))
    sizes = bounded_broadcast(sizes.withColumnsRenamed({g: f"__sg{i}" for i, g in enumerate(group_cols)}), OFFSETS_MAX_ROWS)
    same = [F.col(g).eqNullSafe(F.col(f"__sg{i}")) for i, g in enumerate(group_cols)]
    joined = counted.join(sizes, same, "inner") if same else counted.crossJoin(sizes)  # one row without groups
    return joined.select(*[F.col(c) for c in df.columns], F.col("__at__one").alias(name), F.col(f"{name}_count"))


def running_sums(df: DataFrame, group_cols: Sequence[str], order: Sequence, sums: Sequence[str],
                 prefix: str = "cum_", num_partitions: int | None = None) -> DataFrame:
    """Running totals of ``sums`` within each group along ``order``, without a one-task window.

    ``order`` holds sort expressions (columns, ``F.desc(...)``); rows that tie
    on them should have been reduced to one row first. The rows are
    range-partitioned on ``(group, order)``; every partition sums its own
    rows with a window keyed by the partition, and the totals of earlier
    partitions (one small row per partition and group) are added back
    through a size-checked broadcast.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    ranged = stored(df.repartitionByRange(n, *[F.col(g) for g in group_cols], *order)
                    .withColumn("__pid", F.spark_partition_id()), "ranges")
    local_w = Window.partitionBy("__pid", *group_cols).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumns({f"__l_{c}": F.sum(c).over(local_w) for c in sums})
    totals = ranged.groupBy("__pid", *group_cols).agg(*[F.sum(c).alias(f"__t_{c}") for c in sums])
    before = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(1))) \
        .orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", *[F.col(g).alias(f"__og{i}") for i, g in enumerate(group_cols)],
                            *[F.coalesce(F.sum(f"__t_{c}").over(before), F.lit(0)).alias(f"__o_{c}") for c in sums])
    offsets = bounded_broadcast(offsets.withColumnRenamed("__pid", "__opid"), OFFSETS_MAX_ROWS)
    cond = [F.col("__pid") == F.col("__opid"),
            *[F.col(g).eqNullSafe(F.col(f"__og{i}")) for i, g in enumerate(group_cols)]]
    joined = local.join(offsets, cond, "inner")
    return joined.select(*[F.col(c) for c in df.columns],
                         *[(F.col(f"__l_{c}") + F.col(f"__o_{c}")).alias(f"{prefix}{c}") for c in sums])


def grouped_quantiles(df: DataFrame, group_cols: Sequence[str], value: str, probs: Sequence[float],
                      names: Sequence[str]) -> DataFrame:
    """Exact quantiles (linear interpolation, as ``percentile``) per group.

    ``percentile`` keeps every distinct value of a group in one aggregation
    buffer. Here equal values are first counted, so a value that most rows
    share is one row; running totals of the counts then show which values
    stand around each quantile. Groups without non-null values are absent.
    """
    v = df.select(*group_cols, F.col(value).cast("double").alias("__v")) \
        .where(F.col("__v").isNotNull() & ~F.isnan(F.col("__v")))
    counts = v.groupBy(*group_cols, "__v").agg(F.count(F.lit(1)).alias("__c"))
    upto = running_sums(counts, group_cols, ["__v"], ["__c"], "__upto")
    sizes = upto.groupBy(*group_cols).agg(F.sum("__c").alias("__n"))
    sizes = bounded_broadcast(sizes.withColumnsRenamed({g: f"__sg{i}" for i, g in enumerate(group_cols)}), OFFSETS_MAX_ROWS)
    same = [F.col(g).eqNullSafe(F.col(f"__sg{i}")) for i, g in enumerate(group_cols)]
    pos = upto.join(sizes, same, "inner") if same else upto.crossJoin(sizes)
    aggs = [F.first("__n").alias("__n")]
    for i, p in enumerate(probs):
        h = (F.col("__n") - 1) * F.lit(float(p))
        aggs += [F.min(F.when(F.col("__upto__c") > F.floor(h), F.col("__v"))).alias(f"__lo{i}"),
                 F.min(F.when(F.col("__upto__c") > F.ceil(h), F.col("__v"))).alias(f"__hi{i}")]
    agg = pos.groupBy(*group_cols).agg(*aggs)
    out = []
    for i, (p, name) in enumerate(zip(probs, names)):
        position = (F.col("__n") - 1) * F.lit(float(p))
        lower, upper = F.floor(position), F.ceil(position)
        # Equal neighbours give that value exactly (no rounding from interpolation).
        out.append(F.when((lower == upper) | (F.col(f"__lo{i}") == F.col(f"__hi{i}")), F.col(f"__lo{i}"))
                   .otherwise((upper - position) * F.col(f"__lo{i}") + (position - lower) * F.col(f"__hi{i}"))
                   .alias(name))
    return agg.select(*group_cols, *out)
