"""Packing documents into training sequences of several context lengths."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorwin.llm.memory import tidy
from anchorwin.llm.tokenize import REMEMBERED_WORDS, text_encoder

CONTEXTS = (256, 512, 1024, 2048, 4096)
STEP_TOKENS = 1 << 18
ROUND_TOKENS = 1 << 21


class SequencePacker:
    """Fill sequences of the lengths ``contexts`` (each twice the one before) without gaps.

    A document goes to the shortest context that holds it; what exceeds the
    longest one fills sequences of its own first. From the longest context
    down, each document opens a sequence, shorter ones that fit fill the rest
    of it, and one more is cut where the sequence ends. Every step of a run
    trains on sequences of one context and on the same number of tokens.
    """

    def __init__(self, contexts: tuple[int, ...], first_sequence: int):
        self.contexts, self.next = contexts, first_sequence
        self.pools: dict[int, deque] = {c: deque() for c in contexts}
        self.waiting, self.made, self.first = 0, dict.fromkeys(contexts, 0), first_sequence
        self.out: list[tuple] = []

    def add(self, doc: int | None, ids: bytes) -> None:
        size, start, total = self.contexts[-1], 0, len(ids) // 4
        while total - start >= size:
            self._write(size, [(doc, start, size, total, ids)])
            start += size
        if start < total:
            self._put((doc, start, total - start, total, ids))
            self.waiting += total - start

    def _put(self, piece: tuple) -> None:
        self.pools[next(c for c in self.contexts if c >= piece[2])].append(piece)

    def _write(self, context: int, pieces: list[tuple]) -> None:
        steps = max(1, STEP_TOKENS // context)
        step = self.first + (self.made.setdefault(context, 0) // steps) * 64 + context.bit_length()
        self.made[context] += 1
        offset = 0
        for doc, start, length, total, ids in pieces:
            self.out.append((doc, start, length, ids[4 * start:4 * (start + length)], total, self.next, offset, context, step))
            offset += length
        self.next += 1

    def pack(self) -> None:
        """Write all sequences that can be filled; the rest waits for more documents."""
        for i in range(len(self.contexts) - 1, -1, -1):
            context, pool = self.contexts[i], self.pools[self.contexts[i]]
            while pool:
                pieces, gap = [pool.popleft()], context
                gap -= pieces[0][2]
                for shorter in reversed(self.contexts[:i]):
                    while gap and self.pools[shorter] and self.pools[shorter][0][2] <= gap:
                        pieces.append(self.pools[shorter].popleft())
                        gap -= pieces[-1][2]
                while gap and (source := next((self.pools[c] for c in reversed(self.contexts[:i + 1]) if self.pools[c]), None)):
                    self._cut(source.popleft(), gap, pieces)
                    gap -= pieces[-1][2]
                if gap:
                    for piece in pieces:
                        self._put(piece)
                    break
                self._write(context, pieces)
        self.waiting = sum(p[2] for pool in self.pools.values() for p in pool)

    def _cut(self, piece: tuple, room: int, pieces: list[tuple]) -> None:
        doc, start, length, total, ids = piece
        pieces.append((doc, start, min(room, length), total, ids))
        if length > room:
            self._put((doc, start + room, length - room, total, ids))

    def finish(self) -> None:
        """Write what still waits: full sequences, then ever shorter powers of two, so none needs padding."""
        self.pack()
        size = self.contexts[-1]
        while self.waiting:
            while size > self.waiting:
                size //= 2
            pieces, gap = [], size
            while gap:
                self._cut(next(p for p in self.pools.values() if p).popleft(), gap, pieces)
                gap -= pieces[-1][2]
            self._write(size, pieces)
            self.waiting -= size


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                   contexts: tuple[int, ...] = CONTEXTS, remember: int = REMEMBERED_WORDS, forget: bool = False) -> DataFrame:
    """Cut all documents into pieces and lay these out in training sequences.

    Returns one row per piece: ``id_col``, ``start`` (ids of its document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit integers in
    bytes), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, its
    ``context`` length and ``step_id``, the group of sequences that one
    training step takes. Each document ends with ``end_id``; a null or empty
    text is that id alone. Rows that repeat an id are documents of their own.

    Each task packs the documents it reads, about two million ids at a time,
    so nothing is shuffled and no task holds more than that and one document,
    beside the ids of up to twice ``remember`` words, which save time only.
    With ``forget`` a task frees these at its end instead of leaving them to the
    next one, so that steps which follow in the same workers have the memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, end_id, remember)
        packer = SequencePacker(contexts, TaskContext.get().partitionId() << 40)
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
        names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context", "step_id"]

        def rows() -> pa.RecordBatch:
            out, packer.out = packer.out, []
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(kinds)], names=names)

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(t.as_py() for t in batch.column(1))):
                packer.add(doc, ids)
                if packer.waiting >= ROUND_TOKENS:
                    packer.pack()
                    yield rows()
        packer.finish()
        if forget:
            text_encoder.cache_clear()
        yield rows()

    return (docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
            .mapInArrow(tidy(run), "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, context int, step_id long")
            .withColumnRenamed("id", id_col))
