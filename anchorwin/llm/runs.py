"""Stretches of text that repeat themselves, found in a grammar of the words."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_RUN = 12
# A run of MIN_RUN words and two periods repeats a sequence of half as many words at once.
REPEATED = MIN_RUN // 2
MIX = np.random.default_rng(7).integers(1, 2**63, REPEATED, dtype=np.uint64) | np.uint64(1)


def repair(ids: list[int]) -> tuple[list[tuple[int, int, np.ndarray]], list[tuple[int, int]]]:
    """Replace the most frequent pair of neighbours by a new symbol until no pair occurs twice.

    Negative ids never join a pair. Returns the rules, each as the lengths of
    both halves in words and all places where it stands in the derivation, and
    the (place, length) of each symbol that remains.
    """
    n = len(ids)
    symbols, after, before = [*ids, -1], [*range(1, n + 1), n], [*range(-1, n)]
    length, places = defaultdict(lambda: 1), defaultdict(list)
    for i, pair in enumerate(zip(ids, ids[1:])):
        places[pair].append(i)
    places = {p: at for p, at in places.items() if len(at) > 1 and min(p) >= 0}
    queue = [(-len(at), pair) for pair, at in places.items()]
    heapq.heapify(queue)
    rules, new = [], max(ids, default=0)
    while queue:
        _, pair = heapq.heappop(queue)
        left, right = pair
        at, taken = [], -1
        for i in places.pop(pair, ()):  # some are gone, as a neighbour joined another pair
            if i != taken and symbols[i] == left and symbols[j := after[i]] == right:
                at.append(i)
                taken = j if left == right else -1
        if len(at) < 2:
            continue
        if queue and len(at) < -queue[0][0]:
            places[pair] = at
            heapq.heappush(queue, (-len(at), pair))
            continue
        new += 1
        length[new] = length[left] + length[right]
        rules.append((length[left], length[right], np.array(at)))
        found = defaultdict(list)
        for i in at:
            j = after[i]
            symbols[i], symbols[j] = new, -1
            after[i] = k = after[j]
            before[k] = i
            if (h := before[i]) >= 0 and symbols[h] >= 0:
                found[symbols[h], new].append(h)
            if symbols[k] >= 0:
                found[new, symbols[k]].append(i)
        for p, where in found.items():
            if len(where) > 1:
                places[p] = where
                heapq.heappush(queue, (-len(where), p))
    rest, i = [], 0
    while i < n:
        rest.append((i, length[symbols[i]] if symbols[i] >= 0 else 0))
        i = after[i]
    return rules, rest


def crossing_runs(ids: np.ndarray, triples: np.ndarray, low: int, middle: int, high: int) -> list[tuple[int, int, int]]:
    """Runs inside ``ids[low:high]`` with words on both sides of ``middle``, as (start, end, period).

    Words that equal those one period later form a stretch of at least a
    period. It holds the place one period before the middle or the last one
    before the middle, and three equal words beside that place give the period.
    """
    before = [a - low - np.flatnonzero(triples[low:a] == triples[a]) for a in (middle, middle - 2) if a > low]
    ahead = [1 + np.flatnonzero(triples[a + 1:high] == triples[a]) for a in (middle - 1, middle - 3) if a >= low]
    out: list[tuple[int, int, int]] = []
    for periods in (before, ahead):
        def new(qs: np.ndarray, start: int, end: int, q: int) -> np.ndarray:
            """Without multiples of the period ``q`` that would give its run again."""
            return qs[(qs % q != 0) | (qs > (middle - start if periods is before else end - middle))]

        qs = np.unique(np.concatenate(periods))
        qs = qs[qs <= (high - low) // 2]
        for found in out:
            qs = new(qs, *found)
        while len(qs):
            q, qs = int(qs[0]), qs[1:]
            place = middle - q if periods is before else middle - 1
            if place + q >= high:
                continue
            breaks = np.flatnonzero(ids[low:high - q] != ids[low + q:high])
            k = int(np.searchsorted(breaks, place - low))
            start = low + int(breaks[k - 1]) + 1 if k else low
            end = low + int(breaks[k]) + q if k < len(breaks) else high
            if end - start >= max(MIN_RUN, 2 * q) and start < middle < end:
                out.append((start, end, q))
                qs = new(qs, start, end, q)
    return out


def find_runs(ids: np.ndarray) -> np.ndarray:
    """All maximal runs of at least ``MIN_RUN`` words and two periods: rows of start, length and smallest period.

    Every word of such a run lies in a sequence of ``REPEATED`` words that
    occurs again, so stretches without one are left out of the grammar.
    """
    none = np.zeros((0, 3), np.int64)
    if len(ids) < MIN_RUN:
        return none
    n = len(ids) - REPEATED + 1
    grams = sum((ids[k:n + k].astype(np.uint64) * MIX[k] for k in range(REPEATED)), np.zeros(n, np.uint64))
    order = np.argsort(grams)
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    if not len(same):
        return none
    edges = np.zeros(len(ids) + 1, np.int64)
    again = np.union1d(order[same], order[same + 1])
    np.add.at(edges, again, 1)
    np.add.at(edges, again + REPEATED, -1)
    kept = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
    cuts = np.flatnonzero(np.diff(kept) > 1) + 1
    # Each stretch is followed by a number of its own, which equals no other.
    words = np.insert(ids[kept], cuts, -1 - np.arange(len(cuts)))
    origin = np.insert(kept, cuts, -1)
    triples = words.copy()
    triples[:-2] = (words[:-2].astype(np.uint64) * MIX[0] + words[1:-1].astype(np.uint64) * MIX[1] + words[2:].astype(np.uint64) * MIX[2]).view(np.int64)

    rules, rest = repair(words.tolist())
    found = []

    def cross(left: int, right: int, places: np.ndarray) -> None:
        if left + right >= MIN_RUN:
            first = int(places[0])
            for start, end, q in crossing_runs(words, triples, first, first + left, first + left + right):
                found.append(np.stack([places + (start - first), places + (end - first), np.full(len(places), q)], 1))

    for left, right, places in rules:
        cross(left, right, places)
    for joins, stretch in groupby(rest, key=lambda part: part[1] > 0):
        parts = list(stretch) if joins else []
        while len(parts) > 1:  # neighbours that remain join two by two
            for (i, left), (_, right) in zip(parts[::2], parts[1::2]):
                cross(left, right, np.array([i]))
            parts = [(i, left + right) for (i, left), (_, right) in zip(parts[::2], parts[1::2])] + parts[len(parts) // 2 * 2:]
    if not found:
        return none
    runs = np.concatenate(found)
    # A run cut off at the end of a rule lies inside the whole one, which has the same period.
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = runs[:, 1] + runs[:, 2] * (len(words) + 1)
    whole = np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1])
    runs = runs[whole]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.append(True, (np.diff(runs[:, 0]) != 0) | (np.diff(runs[:, 1]) != 0))
    runs = runs[smallest]
    runs = np.stack([origin[runs[:, 0]], runs[:, 1] - runs[:, 0], runs[:, 2]], 1)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find where a text says the same words over and over, and say them once.

    Words are what white space parts. A run is a stretch of at least twelve
    words and twice its smallest period q in which words q apart are equal, and
    that no neighbour extends. Returns one row per input row: ``id_col``,
    ``runs`` (start, length and period in words, by start, then period) and
    ``collapsed``, the text without all words that follow the first period of
    a run, joined by single spaces. A null or empty text has no runs and an
    empty ``collapsed``; rows that repeat an id are texts of their own.

    Re-Pair turns the word ids of a text into a grammar. Runs that cross the
    middle of a rule are computed once for each rule and carried to all its
    places. Texts are taken one by one where they lie; nothing is shuffled.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                number = {w: i for i, w in enumerate(dict.fromkeys(words))}
                found = find_runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
                if len(found):
                    gone = np.zeros(len(words) + 1, np.int64)
                    np.add.at(gone, found[:, 0] + found[:, 2], 1)
                    np.add.at(gone, found[:, 0] + found[:, 1], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found.tolist()])
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())], names=["id", "runs", "collapsed"])

    return (docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string").cast("binary"))
            .mapInArrow(run, "id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
            .withColumnRenamed("id", id_col))
