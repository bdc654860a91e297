"""Passages of a fixed number of bytes that occur again, removed everywhere but in their first place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anchorwin.operators.ordering import positions_within_groups
from anchorwin.sources.scratch import stored

ANCHORS = 32, 64  # bytes of the names that the rounds before the last one sort
PIECE = 1 << 17  # bytes named at once; below 2**20, as places in a piece take 20 bits
RANDOM = np.random.default_rng(11).integers(0, 2**64, 512, dtype=np.uint64)
BYTE_NAMES, ODD = RANDOM[:256], RANDOM[256:] | np.uint64(1)
PLACE = np.uint64(2**20 - 1)
BLOCK = "m long, name long, key long, start long, count long, data binary"


def _pair(left: np.ndarray, right: np.ndarray, level: int) -> np.ndarray:
    """The 64-bit name of the pair of two names."""
    name = left * ODD[level]
    name ^= name >> np.uint64(31)
    name += right
    name *= ODD[level + 100]
    name ^= name >> np.uint64(32)
    return name


def _grown(names: np.ndarray, have: int, want: int) -> np.ndarray:
    """Names of all strings of ``want`` bytes from those of ``have`` bytes, by pairs at growing offsets."""
    while have < want:
        offset = min(have, want - have)
        names = _pair(names[:len(names) - offset], names[offset:], have)
        have += offset
    return names


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    have = 1
    while have < width:
        offset = min(have, width - have)
        values = np.minimum(values[:len(values) - offset], values[offset:])
        have += offset
    return values


def _blocks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int, anchor_size: int) -> Iterator[np.ndarray]:
    """Name all windows of ``size`` bytes of the texts ``data[start:end]``, neighbours with one anchor together.

    The anchor of a window is the string of ``anchor_size`` bytes in it with the
    least name, the first if several have it. Yields rows of anchor name, name
    of the bytes that the windows cover, first window and number of windows.
    """
    for low in range(0, len(data) - size + 1, PIECE):
        piece = data[low:low + PIECE + size - 1]
        anchors = _grown(BYTE_NAMES[piece], 1, anchor_size)
        names = _grown(anchors, anchor_size, size)
        n = len(names)
        least = _least((anchors & ~PLACE) | np.arange(len(anchors), dtype=np.uint64), size - anchor_size + 1)
        anchor = (least & PLACE).astype(np.int64)
        first, last = np.searchsorted(ends, low, "right"), np.searchsorted(starts, low + n, "left")
        begins = np.maximum(starts[first:last] - low, 0)
        new = np.ones(n, bool)
        new[1:] = anchor[1:] != anchor[:-1]
        new[begins] = True
        at = np.flatnonzero(new)
        text = np.searchsorted(begins, at, "right") - 1
        end = np.minimum(np.append(at[1:], n), ends[first:last][text] - low - size + 1)
        inside = end > at  # no window reaches into the next text
        at, end = at[inside], end[inside]
        name = _pair(names[at], names[end - 1] + (end - at).astype(np.uint64), 99)
        yield np.stack([anchors[anchor[at]].view(np.int64), name.view(np.int64), at + low, end - at])


def _first_places(rows: np.ndarray, key: np.ndarray, start: np.ndarray, data: np.ndarray, size: int) -> pa.RecordBatch:
    """Blocks in order of place: the first of each name, and the others, joined where they touch, without a name.

    So of a passage that fills a batch only one row is dealt out by its anchor.
    With ``data``, the first ones keep the bytes that they cover.
    """
    m, name, at, count = rows
    order = np.lexsort((m, name))  # a stable sort
    again = np.zeros(len(m), bool)
    again[order[1:]] = (name[order[1:]] == name[order[:-1]]) & (m[order[1:]] == m[order[:-1]])
    gone, kept = np.flatnonzero(again), np.flatnonzero(~again)
    new = np.ones(len(gone), bool)
    new[1:] = (key[gone[1:]] != key[gone[:-1]]) | (start[gone[1:]] != (start + count)[gone[:-1]])
    heads = np.flatnonzero(new)
    joined = np.add.reduceat(count[gone], heads) if len(heads) else count[:0]
    heads = gone[heads]
    spread = _pair(key[heads].view(np.uint64), start[heads].astype(np.uint64), 98).view(np.int64)
    nothing = pa.nulls(len(heads), pa.int64())
    covered = [data[a:b].tobytes() for a, b in zip(at[kept], at[kept] + count[kept] + size - 1)] if len(data) else [None] * len(kept)
    return pa.RecordBatch.from_arrays([pa.array(np.append(m[kept], spread)), pa.concat_arrays([pa.array(name[kept]), nothing]), pa.array(np.append(key[kept], key[heads])),
                                       pa.array(np.append(start[kept], start[heads])), pa.array(np.append(count[kept], joined)),
                                       pa.array(covered + [None] * len(heads), pa.binary())], names=["m", "name", "key", "start", "count", "data"])


def _repeated(pieces: DataFrame, size: int, anchor_size: int, carry: bool = False) -> DataFrame:
    """Blocks of windows of the ``pieces`` (key, start, data) that occur ``again`` as a whole, or may do so in part.

    All others have an anchor that occurs once. With ``carry`` blocks keep their bytes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.array(np.lexsort((batch.column(1).to_numpy(), batch.column(0).to_numpy()))))
            key, origin, parts = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_pylist()
            ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
            starts = ends - [len(p) for p in parts]
            data = np.frombuffer(b"".join(parts), np.uint8)
            found = list(_blocks(data, starts, ends, size, anchor_size))
            if found:
                rows = np.concatenate(found, 1)
                part = np.searchsorted(ends, rows[2], "right")
                yield _first_places(rows, key[part], rows[2] - starts[part] + origin[part], data if carry else data[:0], size)

    same = Window.partitionBy("m")
    return (pieces.mapInArrow(run, BLOCK)
            .withColumns({"n": F.count("name").over(same), "low": F.min("name").over(same), "high": F.max("name").over(same)})
            .where("name IS NULL OR n > 1")
            .withColumn("nth", F.row_number().over(Window.partitionBy("m", "name").orderBy("key", "start")))
            .withColumn("again", F.expr("name IS NULL OR nth > 1"))
            .where("again OR low < high")
            .select("key", "start", "count", "again", "data"))


def _without(texts: DataFrame, size: int) -> DataFrame:
    """Cut what the repeated windows (list of start and count) cover out of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for text, windows in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                cuts: list[list[int]] = []
                for start, end in sorted((w["start"], w["start"] + w["count"] + size - 1) for w in windows or []):
                    if cuts and start <= cuts[-1][1]:
                        cuts[-1][1] = max(cuts[-1][1], end)
                    else:
                        cuts.append([start, end])
                edges = [0, *(x for cut in cuts for x in cut), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in cuts])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(t) for t in batch.column(1).to_pylist()], pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())],
                                             names=["key", "n_bytes", "removed", "kept"])

    return texts.mapInArrow(run, "key long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame | None]:
    """Texts with keys that are unique and sort as the ids, and the id of each key unless the ids themselves can serve."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    if texts.groupBy("id").count().where("id IS NULL OR count > 1").isEmpty():
        return texts.select(F.coalesce("id", F.lit(0)).alias("key"), "text"), None
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    order = positions_within_groups(texts.select("row", "id", F.struct("id", "row").alias("place")), [], "place", name="key")
    order = stored(order.select("row", "id", F.coalesce("key", F.lit(0)).alias("key")), "text-keys")
    return texts.drop("id").join(order, "row").select("key", "text"), order.select("key", "id")


def remove_repeated_passages(docs: DataFrame, size: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of ``size`` bytes which also starts earlier.

    Texts are UTF-8 bytes. Earlier means in a row with a smaller id, or in the
    same text before it; the two may overlap. A null id comes first, and rows
    that repeat an id count as texts of their own in some fixed order. Strings
    are judged on the input. Returns one row per input row: ``id_col``,
    ``n_bytes``, ``removed`` (start and end of each stretch that went) and
    ``kept``, the bytes that remain, which may begin inside a character. A
    null or empty text has no bytes. ``size`` must be over 64.

    Prefix doubling: the name of a string is the pair of the names of its
    halves, so the names of longer strings come from a few steps at growing
    offsets. Spark sorts (name, place) rows in rounds of 32, 64 and ``size`` bytes
    and goes on only with what a round leaves open. It ranks the places whose
    name is the least of a window of ``size`` bytes, which equal windows share:
    one in 35, then one in 18, then all. Where the name occurs once, so do the
    windows around it. Where all bytes of these windows occur before, they are
    repeated. Only windows that differ in part go to the next round.
    """
    texts, ids = _keyed(docs, id_col, text_col)
    blocks = _repeated(texts.select("key", F.lit(0).cast("long").alias("start"), "text"), size, ANCHORS[0])
    blocks = stored(blocks.drop("data"), "repeated-blocks")

    def by_text(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.coalesce("key", F.lit(0)).alias("key")).agg(F.collect_list(F.struct("start", "count")).alias("windows"))

    # Both joins deal the texts out in the same way, which Spark then does once.
    cut = F.expr(f"transform(windows, w -> struct(w.start, substring(text, int(w.start + 1), int(w.count + {size - 1})) AS data))")
    pieces = texts.join(by_text(blocks.where("NOT again")), "key").select("key", F.explode(cut).alias("piece")).select("key", "piece.start", "piece.data")
    longer = _repeated(pieces, size, ANCHORS[1], carry=True)
    windows = _repeated(longer.where("NOT again").select("key", "start", "data"), size, size)
    repeated = blocks.where("again").select("key", "start", "count")
    for found in (longer, windows):
        repeated = repeated.unionByName(found.where("again").select("key", "start", "count"))
    kept = _without(texts.join(by_text(repeated), "key", "left").select("key", "text", "windows"), size)
    return kept.withColumnRenamed("key", id_col) if ids is None else kept.join(ids, "key").select(F.col("id").alias(id_col), *kept.columns[1:])
