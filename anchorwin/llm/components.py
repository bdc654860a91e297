"""Connected groups of a link table, found with joins and minimum aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorwin.sources.scratch import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` holds pairs of ids in either order, repeated or not; a row with a
    null, or of an id with itself, adds nothing. Returns (id, component_id)
    for every id that has a link to another, itself the smallest or not.

    Each round first ties every id's larger neighbours to the smallest id next
    to it, then its smaller ones. Chains shorten by a factor each round, and
    the table never holds more rows than the links. An id with very many
    links is one aggregated row and a side of a join that Spark can split.
    """
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = stored(large.join(small, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .unionByName(small.select("u", F.col("m").alias("v"))).distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())
