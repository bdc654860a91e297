"""A training corpus as packed token ids, stored in blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anchorwin.llm.tokenize import text_encoder
from anchorwin.operators.relational import bounded_broadcast

BLOCK_IDS = 1 << 16
BLOCK = "part int, block int, first_id long, bits int, doc_ids array<long>, doc_starts array<long>, ids binary"


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Store each id in ``bits`` bits, lowest bit first, without gaps."""
    as_bits = np.unpackbits(np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(as_bits.ravel(), bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of a packed block, without reading those before them."""
    at = np.arange(start, end, dtype=np.int64) * bits
    low = int(at[0] >> 3) if len(at) else 0
    window = np.frombuffer(packed[low:((end * bits + 7) >> 3)] + bytes(8), np.uint8)
    words = np.lib.stride_tricks.as_strided(window.view(np.uint8)[:8].view("<u8"), (len(window) - 7,), (1,))
    return ((words[(at >> 3) - low] >> (at & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts in ascending id order and write them to ``path``.

    A null text is empty and has only its end id; rows that repeat an id stand
    next to each other. The files are Parquet, one row per block of whole
    documents: ``ids`` holds the block's token ids in as few bits as the
    vocabulary needs, ``doc_starts`` where each document of ``doc_ids`` begins
    in it (and the end), ``first_id`` the number of ids before it in the same
    ``part``. Parts follow each other in id order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, end_id)
        bits = max(encoder.tokenizer.get_vocab_size() - 1, end_id, 1).bit_length()
        part, block, first = TaskContext.get().partitionId(), 0, 0
        docs, starts, texts = [], [0], []

        def flush() -> pa.RecordBatch:
            nonlocal block, first, docs, starts, texts
            packed = pack_ids(np.frombuffer(b"".join(texts), "<u4"), bits)
            row = {"part": part, "block": block, "first_id": first, "bits": bits, "doc_ids": docs, "doc_starts": starts, "ids": packed}
            block, first, docs, starts, texts = block + 1, first + starts[-1], [], [0], []
            longs = pa.list_(pa.int64())
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int32(), longs, longs, pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), kinds)], names=list(row))

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(t.as_py() for t in batch.column(1))):
                texts.append(ids)
                docs.append(doc)
                starts.append(starts[-1] + len(texts[-1]) // 4)
                if starts[-1] >= BLOCK_IDS:
                    yield flush()
        if docs:
            yield flush()

    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, BLOCK).write.parquet(path))


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Documents of ``path``: ``id_col``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it in the whole corpus.
    ``ids`` are little-endian unsigned 32-bit integers in bytes.
    """
    blocks = spark.read.schema(BLOCK).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum(F.element_at("doc_starts", -1)).alias("n"))  # one row per file
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = bounded_broadcast(parts.select("part", F.coalesce(before, F.lit(0)).alias("before")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                starts = row["doc_starts"]
                ids = unpack_ids(row["ids"], row["bits"], 0, starts[-1]).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([row["before"] + row["first_id"] + s for s in starts[:-1]], pa.int64()),
                     pa.array(np.diff(starts), pa.int64()), pa.array([ids[4 * a:4 * b] for a, b in zip(starts, starts[1:])], pa.binary())],
                    names=["id", "start", "n_tokens", "ids"])

    return blocks.join(offsets, "part").mapInArrow(run, "id long, start long, n_tokens long, ids binary").withColumnRenamed("id", id_col)
