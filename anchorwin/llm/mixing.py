"""Mixing sources to target weights by repeating documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorwin.operators.relational import bounded_broadcast


def poisson_steps(rate: str) -> str:
    """SQL for the distribution function of a Poisson variable at 0, 1, 2, ... as an array."""
    return f"""aggregate(sequence(1, cast({rate} + 12 * sqrt({rate}) + 20 as int)),
        named_struct('log_p', -{rate}, 'steps', array(exp(-{rate}))),
        (s, k) -> named_struct('log_p', s.log_p + ln({rate} / k),
                               'steps', array_append(s.steps, element_at(s.steps, -1) + exp(s.log_p + ln({rate} / k)))),
        s -> s.steps)"""


def repetition_rates(docs: DataFrame, source_col: str, text_col: str, weights: Mapping[str, float] | None, flatten: float) -> DataFrame:
    """How often each source's documents should occur on average: (source, rate)."""
    size = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(
        F.sum(F.coalesce(F.length(text_col), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        weighted = size.withColumn("weight", F.pow("size", F.lit(flatten)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        weighted = size.join(given, F.col("source").eqNullSafe(F.col("name")), "left").drop("name").fillna(0.0, ["weight"])
    total = weighted.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    return weighted.crossJoin(F.broadcast(total)).select(  # one row of totals
        "source", F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")).otherwise(0.0).alias("rate"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                weights: Mapping[str, float] | None = None, flatten: float = 0.7, seed: int = 17, copy_col: str | None = None) -> DataFrame:
    """Repeat or leave out documents until each source has its target share of the text, in random order.

    ``weights`` gives the shares; they need not add up to 1, and a source that
    it doesn't name gets none. Without it a source's share follows its size to
    the power ``flatten``: 1 leaves all as it is, 0 makes all equal. The whole
    keeps about its size. A null source is a source of its own.

    A document's number of copies is Poisson distributed around its source's
    rate. It comes from a hash of the id and ``seed``, so every run, and every
    rerun of a lost task, gives the same copies; rows that repeat an id get
    the same number. Returns the columns of ``docs``, and the number of the
    copy from 1 in ``copy_col`` if that is named.
    """
    rates = repetition_rates(docs, source_col, text_col, weights, flatten)
    steps = rates.where("rate > 0").select("source", F.expr(poisson_steps("rate")).alias("steps"))
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).cast("string").alias("of"),
                       (F.xxhash64(F.col(id_col), F.lit(seed)) / F.lit(2.0 ** 64) + 0.5).alias("chance"))
    copies = (rows.join(bounded_broadcast(steps), F.col("of").eqNullSafe(F.col("source")))
              .withColumn("copies", F.expr("size(filter(steps, s -> s <= chance))")).where("copies > 0")
              .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    place = F.xxhash64(F.col(f"row.`{id_col}`"), F.col("copy"), F.lit(seed + 1))
    mixed = copies.withColumn("place", place).repartition("place").sortWithinPartitions("place", "copy")
    return mixed.select("row.*", *[F.col("copy").alias(copy_col)] if copy_col else [])
