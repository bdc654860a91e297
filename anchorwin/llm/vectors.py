"""Near-duplicate vectors by an epsilon grid order join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorwin.llm.components import connected_components
from anchorwin.sources.scratch import stored

AXES = 6
BLOCK_BITS = 11  # 2048 vectors in a block
ROW_BITS = 33 - BLOCK_BITS  # of a block's number within its partition
SAMPLE_ROWS = 10_000
LEAF = 512


def principal_axes(vectors: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[int, np.ndarray]:
    """For each vector length, the directions in which a bounded sample of unit vectors varies most.

    Any axes give the same links; good ones let more blocks be skipped.
    """
    sample = vectors.select("vector").orderBy(F.xxhash64("vector")).limit(sample_rows).toArrow()["vector"].to_pylist()
    axes = {}
    for size in {len(v) for v in sample}:
        rows = np.array([v for v in sample if len(v) == size], np.float64)
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        axes[size] = np.linalg.eigh(np.cov(rows.T, bias=True).reshape(size, size))[1][:, ::-1][:, :AXES]
    return axes


def _placed(vectors: DataFrame, axes: dict[int, np.ndarray], reach: float) -> DataFrame:
    """Unit vectors with their coordinates on the axes and the grid cell, of side ``reach``, that holds them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, places, cells = [], [], []
            for v in batch.column(1):
                v = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
                v = v / np.abs(v).max()
                v /= np.linalg.norm(v)
                place = v @ axes[len(v)] if len(v) in axes else np.zeros(0)
                place = np.pad(place, (0, AXES - len(place)))
                units.append(v)
                places.append(place)
                cells.append(np.floor(place / reach).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.list_(pa.float64())), pa.array(places, pa.list_(pa.float64())),
                                              pa.array(cells, pa.list_(pa.int32()))], names=["id", "unit", "place", "cell"])

    ready = vectors.select("id", "vector", "class", "copies")
    return ready.select("id", "vector").mapInArrow(run, "id long, unit array<double>, place array<double>, cell array<int>").join(ready.drop("vector"), "id")


def _near_blocks(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks (class, a, b) that may hold vectors within ``reach``.

    Blocks follow each other in grid order. From the longest intervals down,
    each pair of intervals whose boxes are close enough is replaced by the
    pairs of their parts, so distant parts of the sequence never meet.
    """
    top = blocks.agg(F.max("block")).first()[0] or 0
    levels = [0, 5]
    while top >> levels[-1]:
        levels.append(max(ROW_BITS, levels[-1] + 5))

    def boxes(shift: int, parent: int, name: str) -> DataFrame:
        part = blocks.groupBy("class", F.shiftright("block", shift).alias(name))
        return (part.agg(*[f(f"{e}{i}").alias(f"{name}_{e}{i}") for i in range(AXES) for e, f in (("low", F.min), ("high", F.max))])
                .withColumn(f"{name}_in", F.shiftright(name, parent - shift)))

    pairs = blocks.select("class", F.lit(0).cast("long").alias("a_in"), F.lit(0).cast("long").alias("b_in")).distinct()
    for shift, parent in reversed(list(zip(levels, levels[1:]))):
        gaps = [F.greatest(F.col(f"a_low{i}") - F.col(f"b_high{i}"), F.col(f"b_low{i}") - F.col(f"a_high{i}"), F.lit(0.0)) for i in range(AXES)]
        pairs = (pairs.join(boxes(shift, parent, "a"), ["class", "a_in"]).join(boxes(shift, parent, "b"), ["class", "b_in"])
                 .where((F.col("a") <= F.col("b")) & (sum(g * g for g in gaps) <= reach ** 2))
                 .select("class", F.col("a").alias("a_in"), F.col("b").alias("b_in")))
    return pairs.toDF("class", "a", "b")


def _links(units_a: np.ndarray, units_b: np.ndarray, place_a: np.ndarray, place_b: np.ndarray, same: bool, cosine: float, reach: float,
           at_a: int = 0, at_b: int = 0) -> Iterator[tuple[int, int, np.ndarray]]:
    """Join two intervals in halves; yields where each pair of close parts begins and which of their vectors are linked."""
    gap = np.maximum(np.maximum(place_a.min(0) - place_b.max(0), place_b.min(0) - place_a.max(0)), 0)
    if (gap ** 2).sum() > reach ** 2:
        return
    if max(len(units_a), len(units_b)) <= LEAF:
        linked = units_a @ units_b.T >= cosine
        if same and at_a == at_b:
            np.fill_diagonal(linked, False)
        if linked.any():
            yield at_a, at_b, linked
        return
    cuts = [[(0, len(u) // 2), (len(u) // 2, len(u))] if len(u) > LEAF else [(0, len(u))] for u in (units_a, units_b)]
    for a, b in cuts[0]:
        for c, d in cuts[1]:
            if not same or at_a + a <= at_b + c:
                yield from _links(units_a[a:b], units_b[c:d], place_a[a:b], place_b[c:d], same, cosine, reach, at_a + a, at_b + c)


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str | None = "label",
                 cosine: float = 0.93) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine`` and group what is linked.

    Returns one row per input row: ``id_col``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id that links reach) and ``kept``
    (whether that is the row's own). A vector that is null, empty, zero or
    holds a null, NaN or infinite number has no links, nor has one with a
    null label, or of another length than the other. Without ``label_col`` all are compared.

    Equal vectors are first reduced to one that counts for all. The rest is
    sorted by label and grid cell on the principal axes and cut into blocks;
    only blocks that can hold close vectors are joined. A task joins two blocks
    and returns, for each vector, its number of links and one link per part,
    enough to keep the group together, never all pairs.
    """
    reach = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9  # between unit vectors
    label = F.col(label_col) if label_col else F.lit(0)
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("vector", lambda x: x != 0)
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), label.alias("label"))
    rows = rows.withColumn("class", F.when(F.col("label").isNotNull() & F.col("id").isNotNull() & F.coalesce(usable, F.lit(False)),
                                           F.struct("label", F.size("vector").alias("length"))))
    distinct = stored(rows.where("class IS NOT NULL").groupBy("class", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    placed = stored(_placed(distinct, principal_axes(distinct), reach), "placed-vectors")

    partitions = max(1, math.ceil(placed.count() / (32 << BLOCK_BITS)))
    ordered = stored(placed.repartitionByRange(partitions, "class", "cell", "id").sortWithinPartitions("class", "cell", "id")
                     .withColumn("order", F.monotonically_increasing_id()).withColumn("block", F.shiftright("order", BLOCK_BITS)), "ordered-vectors")
    blocks = stored(ordered.groupBy("class", "block").agg(*[f(F.col("place")[i]).alias(f"{e}{i}") for i in range(AXES)
                                                            for e, f in (("low", F.min), ("high", F.max))]), "blocks")
    pairs = stored(_near_blocks(blocks, reach), "near-blocks")

    def join(group: pa.Table) -> pa.Table:
        group = group.sort_by("order").combine_chunks()
        block, ids = group["block"].to_numpy(), group["id"].to_numpy()
        copies = group["copies"].to_numpy()
        units, place = (np.stack(group[c].to_numpy()) for c in ("unit", "place"))
        cut = int(np.searchsorted(block, block[0], "right"))
        same = cut == len(block)
        a, b = slice(0, cut), slice(0 if same else cut, len(block))
        out: list[list[np.ndarray]] = [[], [], []]
        for at_a, at_b, linked in _links(units[a], units[b], place[a], place[b], same, cosine, reach):
            left, right = np.arange(at_a, at_a + linked.shape[0]), np.arange(at_b, at_b + linked.shape[1]) + b.start
            root_a, root_b = ids[left], ids[right]
            while True:  # the smallest id that each reaches in this part
                new_a = np.minimum(root_a, np.where(linked, root_b, np.iinfo(np.int64).max).min(1))
                new_b = np.minimum(root_b, np.where(linked, new_a[:, None], np.iinfo(np.int64).max).min(0))
                if (new_a == root_a).all() and (new_b == root_b).all():
                    break
                root_a, root_b = new_a, new_b
            sides = [(left, linked @ copies[right], root_a)]
            if not (same and at_a == at_b):
                sides.append((right, copies[left] @ linked, root_b))
            for side, n, root in sides:
                for column, values in zip(out, (ids[side][n > 0], n[n > 0], root[n > 0])):
                    column.append(values)
        return pa.table([pa.array(np.concatenate(c) if c else [], pa.int64()) for c in out], names=["id", "n", "root"])

    sides = pairs.select("class", "a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    found = stored(sides.join(ordered.select("class", "block", "order", "id", "copies", "unit", "place"), ["class", "block"])
                   .groupBy("class", "a", "b").applyInArrow(join, "id long, n long, root long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(found, "id", "root")
    result = (distinct.join(counts, "id", "left").join(groups, "id", "left")
              .select("class", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))
    linked = rows.where("class IS NOT NULL").join(result, ["class", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where("class IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
