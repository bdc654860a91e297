"""Lines that many documents repeat, dropped by per-document bitmaps."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorwin.operators.relational import bounded_broadcast
from anchorwin.sources.scratch import stored

SPACE = " \t\n\v\f\r"
MAX_BITMAPS_TO_BROADCAST = 200_000


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, rows, positions = [], [], [], []
            for doc, row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                for i, line in enumerate((text.as_py() or "").split("\n")):
                    line = line.strip(SPACE)
                    if len(line) >= min_chars:
                        keys.append(xxhash.xxh3_128_digest(line.encode().lower()))  # bytes: A-Z only
                        ids.append(doc)
                        rows.append(row)
                        positions.append(i)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64()), pa.array(rows, pa.int64()),
                                              pa.array(positions, pa.int32())], names=["key", "id", "row", "line"])

    return docs.mapInArrow(run, "key binary, id long, row long, line int")


def _repeats(sorted_lines: DataFrame, min_docs: int) -> DataFrame:
    """Stream lines sorted by key, falling id and falling row; return those to drop.

    The first document of a key keeps its lines. Those of the next
    ``min_docs - 2`` wait until one more document shows that the key is
    common; all later ones go at once. A key at the edge of a task may go on in
    the next one. What still waits there comes back with the key (``state`` 1),
    and its last document and number of documents with ``state`` 2.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, doc, top, count, first_run, waiting = None, None, (None, None), 0, True, []
        for batch in batches:
            out: list[tuple] = []
            for k, i, d, line in zip(*(c.to_pylist() for c in batch.columns)):
                if k != key:
                    if key is not None and first_run:
                        out += [(key, *w, 1) for w in waiting] + [(key, *top, count, 2)]
                        first_run = False
                    key, doc, count, waiting = k, None, 0, []
                if d != doc:
                    doc, count = d, count + 1
                    if count == min_docs and not first_run:
                        out += [(None, *w, 0) for w in waiting if w[1] != top[1]]
                        waiting = []
                    if count == 1:
                        top = i, d
                if count < min_docs:
                    waiting.append((i, d, line))
                else:
                    out.append((None, i, d, line, 0))
            yield _rows(out)
        if key is not None:
            settled = not first_run and count >= min_docs
            yield _rows([(key, *w, 1) for w in waiting if not settled] + [(key, *top, count, 2)])

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], names=["key", "id", "row", "line", "state"])

    return sorted_lines.mapInArrow(run, "key binary, id long, row long, line int, state int")


def repeated_line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_chars: int = 20, min_docs: int = 3, row_col: str | None = None) -> DataFrame:
    """Mark the lines to keep when common lines stay only in the document with the largest id.

    Lines are compared without white space at the ends and with A-Z in lower
    case. A line of at least ``min_chars`` characters that occurs in at least
    ``min_docs`` (2 or more) documents is dropped everywhere but in the largest
    id that has it. Every row is a document of its own, also if ids repeat; a
    null id is smaller than all others, and of rows with the same id the one
    with the largest row key keeps the line. Returns one row per input row:
    ``id_col``, ``n_lines``, ``n_dropped`` and ``keep_bitmap``: one bit per
    line, first line first, compressed with zlib.

    ``row_col`` names a stored column of whole numbers, unique and never null,
    that is returned too and leads back from a bitmap to its row. Without it
    rows are numbered here.

    Only a hash, the id, the row key and the line number are shuffled. They are dealt out by
    ranges of hash and id, so a line that a third of all documents share
    spans many tasks; the few rows at their edges are settled afterwards.
    """
    row = F.monotonically_increasing_id() if row_col is None else F.col(row_col).cast("long")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), row.alias("row"), F.col(text_col).cast("string").alias("text"))
    if row_col is None:
        texts = stored(texts, "numbered-texts")
    lines = stored(_line_keys(texts, min_chars), "line-keys")
    order = [F.col("key"), F.col("id").desc(), F.col("row").desc(), F.col("line")]
    found = stored(_repeats(lines.repartitionByRange(*order[:3]).sortWithinPartitions(*order), min_docs), "repeated-lines")
    at_edge = (found.where("state > 0").groupBy("key")  # two keys of each task at most
               .agg(F.max(F.struct("id", "row")).alias("top"), F.sum(F.when(F.col("state") == 2, F.col("line"))).alias("documents")))
    late = found.where("state = 1").join(at_edge, "key").where((F.col("documents") >= min_docs) & (F.col("row") != F.col("top.row")))
    dropped = found.where("state = 0").select("row", "line").unionByName(late.select("row", "line")).groupBy("row").agg(F.collect_list("line").alias("lines"))

    def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for n, gone in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                keep = np.ones(n, np.uint8)
                keep[gone or []] = 0
                out.append(zlib.compress(np.packbits(keep).tobytes(), 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([len(x or []) for x in batch.column(3).to_pylist()], pa.int64()),
                                              pa.array(out, pa.binary())], names=["id", "row", "n_lines", "n_dropped", "keep_bitmap"])

    text = F.coalesce("text", F.lit(""))
    counted = texts.select("id", "row", (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"))
    marked = (counted.join(dropped, "row", "left").select("id", "row", "n_lines", "lines")
              .mapInArrow(bitmaps, "id long, row long, n_lines long, n_dropped long, keep_bitmap binary"))
    return marked.select(F.col("id").alias(id_col), *[F.col("row").alias(row_col)] if row_col else [], "n_lines", "n_dropped", "keep_bitmap")


def keep_marked_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """(``id_col``, ``text_col``) with each text reduced to the lines that its bitmap keeps.

    Where ids repeat or are null, ``row_col`` must name the row key that
    ``repeated_line_bitmaps`` was given; it is returned too.
    """
    key = row_col or id_col
    changed = bounded_broadcast(bitmaps.where("n_dropped > 0").select(F.col(key).alias("row"), "keep_bitmap"), MAX_BITMAPS_TO_BROADCAST)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, bitmap in zip(batch.column(2), batch.column(3)):
                text = text.as_py() or ""
                if bitmap.is_valid:
                    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap.as_py()), np.uint8))
                    text = "\n".join(line for line, k in zip(text.split("\n"), keep) if k)
                texts.append(text)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["id", "row", "text"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(key).cast("long").alias("row"), F.col(text_col).cast("string").alias("text"))
    kept = texts.join(changed, "row", "left").select("id", "row", "text", "keep_bitmap").mapInArrow(run, "id long, row long, text string")
    return kept.select(F.col("id").alias(id_col), *[F.col("row").alias(row_col)] if row_col else [], F.col("text").alias(text_col))
