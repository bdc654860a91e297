"""Near-duplicate documents by b-bit MinHash, confirmed on the full shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anchorwin.llm.components import connected_components
from anchorwin.llm.memory import tidy
from anchorwin.llm.shingles import U64, constants, mix64, shingle_sets
from anchorwin.operators.relational import bounded_broadcast
from anchorwin.sources.scratch import stored

BITS = 4  # kept of each minimum
MAX_IDS_TO_BROADCAST = 2_000_000
SMALL_BUCKET = 16
BLOCK_ROWS = 1000


@dataclass(frozen=True)
class NearDuplicateRule:
    """When two documents are near-duplicates, and how surely candidates are found.

    Documents are linked when ``100 * |A & B| >= percent * |A | B|`` for their
    sets of ``shingle_words`` words. Pairs at exactly that similarity share no
    band with a chance of at most ``miss``; more similar ones less often.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 4
    miss: float = 1e-6

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.miss) / math.log(1 - (self.percent / 100) ** self.band_rows))

    @property
    def minima(self) -> int:
        per_word = 64 // BITS
        return max(128, math.ceil(self.bands * self.band_rows / per_word) * per_word)

    @property
    def least_matches(self) -> int:
        """Equal codes below which a linked pair is six deviations away.

        Two different minima still agree in their low bits once in 2**BITS,
        so a similarity of s shows as s + (1 - s) / 2**BITS equal codes.
        """
        s = self.percent / 100
        p = s + (1 - s) / 2 ** BITS
        return math.floor(self.minima * p - 6 * math.sqrt(self.minima * p * (1 - p)))


def _minima(shingles: np.ndarray, flips: np.ndarray, factors: np.ndarray) -> np.ndarray:
    out = np.full(len(flips), np.iinfo(U64).max, U64)
    for i in range(0, len(shingles), 512):
        np.minimum(out, ((shingles[i:i + 512, None] ^ flips) * factors).min(axis=0), out=out)
    return out


def signatures(docs: DataFrame, id_col: str, text_col: str, rule: NearDuplicateRule) -> DataFrame:
    """One row per document: set size, a 128-bit digest of the set, packed low bits and band keys."""
    n, rows, bands = rule.minima, rule.band_rows, rule.bands

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips, factors, in_band = constants(n, 3), constants(n, 4), constants(rows, 5)
        band_salt, shifts = constants(bands, 6), np.arange(64 // BITS, dtype=U64) * U64(BITS)
        for batch in batches:
            size, digest_a, digest_b, packed, keys = [], [], [], [], []
            for s in shingle_sets(batch.column(1), rule.shingle_words):
                size.append(len(s))
                digest_a.append(mix64(s).sum())
                digest_b.append(mix64(s ^ U64(7)).sum())
                if not len(s):
                    packed.append([])
                    keys.append([])
                    continue
                m = _minima(s, flips, factors)
                low = (m & U64(2 ** BITS - 1)).reshape(-1, 64 // BITS)
                packed.append(np.bitwise_or.reduce(low << shifts, axis=1).view(np.int64))
                keys.append(mix64((m[:bands * rows].reshape(bands, rows) * in_band).sum(axis=1) + band_salt).view(np.int64))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(size, pa.int64()), pa.array(np.array(digest_a, U64).view(np.int64)),
                 pa.array(np.array(digest_b, U64).view(np.int64)), pa.array(packed, longs), pa.array(keys, longs)],
                names=["id", "n_shingles", "set_a", "set_b", "codes", "bands"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        tidy(run), "id long, n_shingles long, set_a long, set_b long, codes array<long>, bands array<long>")


def equal_codes(a: str, b: str, minima: int) -> Column:
    """How many of two packed signatures' codes agree, by counting bits."""
    ones = sum(1 << i for i in range(0, 64, BITS))
    ones -= (1 << 64) * (ones >> 63)
    folded = " | ".join(["(x ^ y)", *(f"shiftrightunsigned(x ^ y, {i})" for i in range(1, BITS))])
    return F.expr(f"{minima} - aggregate(zip_with({a}, {b}, (x, y) -> bit_count(({folded}) & {ones}L)), 0, (n, x) -> n + x)")


def _texts(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text) of the documents that ``ids`` names."""
    wanted = bounded_broadcast(ids.distinct(), MAX_IDS_TO_BROADCAST)
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).join(wanted, "id")


def _confirmed(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, rule: NearDuplicateRule) -> DataFrame:
    """The candidate pairs (a, b) whose full shingle sets are similar enough."""
    texts = _texts(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")), id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, kept = None, None
        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            links = []
            for i, s in enumerate(shingle_sets(batch.column(2), rule.shingle_words)):
                if b[i] != last:  # rows come sorted by b, so its set is made once
                    last, kept = b[i], next(shingle_sets(batch.column(3).slice(i, 1), rule.shingle_words))
                both = len(np.intersect1d(s, kept, assume_unique=True))
                if 100 * both >= rule.percent * (len(s) + len(kept) - both) > 0:
                    links.append((a[i], b[i]))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(tidy(run), "a long, b long"))


def _joined_in_blocks(members: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Links (a, b) that join groups inside large buckets.

    ``members`` has band, rows (of the bucket), id, component_id, codes and text. A
    bucket is cut into blocks and each task compares two of them. It passes
    over pairs whose groups are already one, also by a link it has just found,
    so it returns fewer links than it has documents.
    """
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    dealt = (members.withColumn("own", F.pmod(F.xxhash64("id"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, of = group["id"].to_numpy(), group["component_id"].to_numpy().copy()
        codes = np.stack(group["codes"].to_numpy()).view(U64)
        ones, links = U64(sum(1 << i for i in range(0, 64, BITS))), []
        sets = list(shingle_sets(group["text"].combine_chunks(), rule.shingle_words))
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        words = np.unique(np.concatenate(sets), return_inverse=True)[1]
        values, counts = np.unique(of, return_counts=True)
        for i in np.flatnonzero(of != values[counts.argmax()]):  # all but the largest group's
            apart = codes ^ codes[i]
            for k in range(1, BITS):
                apart = apart | ((codes ^ codes[i]) >> U64(k))
            equal = rule.minima - np.bitwise_count(apart & ones).sum(axis=1, dtype=np.int64)
            near = np.flatnonzero((equal >= rule.least_matches) & (of != of[i]))
            if not len(near):
                continue
            own = np.zeros(len(words), bool)
            own[words[starts[i]:starts[i] + sizes[i]]] = True
            both = np.add.reduceat(own[words], starts, dtype=np.int64)[near]
            for j in near[100 * both >= rule.percent * (sizes[near] + sizes[i] - both)]:
                if of[i] != of[j]:
                    links.append((ids[i], ids[j]))
                    of[of == of[i]] = of[j]
        return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return (dealt.select("band", "low", "high", "id", "component_id", "codes", "text")
            .groupBy("band", "low", "high").applyInArrow(run, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          rule: NearDuplicateRule = NearDuplicateRule()) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar wording.

    Returns one row per input row: ``id_col``, ``n_shingles``, ``component_id``
    (the smallest id of the group) and ``kept`` (whether the row's id is that
    one). A null, empty or blank text has no shingles and is a group of its
    own; a null id is never linked and has a null component.

    Documents with equal sets are first reduced to one. Documents that share a
    band key are candidates. In each bucket all are compared with its smallest
    id; where that leaves several groups in a bucket, the members outside the
    largest group are compared with the members of the other groups, in large
    buckets block by block. So a bucket of n copies costs about n comparisons,
    while no pair of a bucket that could join two groups is left out. A
    candidate's similarity is first estimated from the packed codes, then
    confirmed on both full sets.
    """
    signed = stored(signatures(docs, id_col, text_col, rule), "signatures")
    sets = stored(signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_a", "set_b", "n_shingles")
                  .agg(F.min("id").alias("id"), F.first("codes").alias("codes"), F.first("bands").alias("bands")), "sets")
    members = sets.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("id").alias("pivot"), F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = stored(members.join(shared.drop("n"), "band"), "buckets")

    def similar(pairs: DataFrame) -> DataFrame:
        codes = sets.select("id", "codes")
        near = (pairs.distinct().join(codes.select(F.col("id").alias("a"), F.col("codes").alias("codes_a")), "a")
                .join(codes.select(F.col("id").alias("b"), F.col("codes").alias("codes_b")), "b")
                .where(equal_codes("codes_a", "codes_b", rule.minima) >= rule.least_matches).select("a", "b"))
        return stored(_confirmed(stored(near, "candidates"), docs, id_col, text_col, rule), "similar")

    links = similar(buckets.where("id != pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")))
    groups = connected_components(links)
    grouped = (buckets.select("band", "id").join(groups, "id", "left")
               .select("band", "id", F.coalesce("component_id", "id").alias("component_id")))
    sizes = grouped.groupBy("band", "component_id").agg(F.count(F.lit(1)).alias("n"))
    open_buckets = (sizes.groupBy("band").agg(F.max_by("component_id", F.struct("n", "component_id")).alias("main"),
                                              F.count(F.lit(1)).alias("groups"), F.sum("n").alias("rows")).where("groups > 1").drop("groups"))
    still_open = stored(grouped.join(open_buckets, "band"), "open-buckets")
    small = still_open.where(F.col("rows") <= SMALL_BUCKET)
    outside = small.where("component_id != main").select("band", F.col("id").alias("a"), F.col("component_id").alias("of_a"))
    others = small.select("band", F.col("id").alias("b"), F.col("component_id").alias("of_b"), "main")
    rest = similar(outside.join(others, "band").where("of_a != of_b AND (of_b = main OR a < b)")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    large = still_open.where(F.col("rows") > SMALL_BUCKET).drop("main")
    in_blocks = stored(_joined_in_blocks(large.join(sets.select("id", "codes"), "id").join(_texts(docs, large.select("id"), id_col, text_col), "id"), rule), "similar")
    groups = connected_components(links.unionByName(rest).unionByName(in_blocks))

    by_set = (sets.select("set_a", "set_b", "n_shingles", F.col("id").alias("first_id"))
              .join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
              .select("set_a", "set_b", "n_shingles", F.coalesce("component_id", "first_id").alias("component_id")))
    return (signed.select("id", "n_shingles", "set_a", "set_b").join(by_set, ["set_a", "set_b", "n_shingles"], "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
