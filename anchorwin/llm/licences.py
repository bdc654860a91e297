"""Finding licence notices in texts by patience alignment."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorwin.llm.licence_names import named_licences
from anchorwin.llm.notices import LICENCE_NOTICES

WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
MARKED = re.compile(r"\[\[(.*?)\]\]", re.DOTALL)


def _increasing(places: Sequence[int]) -> list[int]:
    """Positions of a longest increasing subsequence."""
    tails, at, before = [], [], []
    for i, p in enumerate(places):
        k = bisect_left(tails, p)
        tails[k:k + 1] = [p]
        at[k:k + 1] = [i]
        before.append(at[k - 1] if k else -1)
    chain, i = [], at[-1] if at else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def align(text: Sequence, template: Sequence) -> list[tuple[int, int]]:
    """Pairs of equal words of ``text`` and ``template`` in the same order.

    Equal words at both ends are paired first. Of the rest, words that occur
    once in each are anchors; a longest run of them in the same order stays,
    and the gaps between them are aligned in the same way. A gap without such
    a word gives no pairs.
    """
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(text[a:b], a) if here[w] == 1}
        anchors = [(place[w], j) for j, w in enumerate(template[c:d], c) if there[w] == 1 and w in place]
        anchors = [anchors[i] for i in _increasing([x for x, _ in anchors])]
        pairs += anchors
        if anchors:
            for (i, j), (k, m) in zip([(a - 1, c - 1), *anchors], [*anchors, (b, d)]):
                gaps.append((i + 1, k, j + 1, m))
    return sorted(pairs)


class NoticeFinder:
    """Look for several templates, and for licences named in passing, in the words of a text."""

    def __init__(self, templates: Mapping[str, str | Sequence[str]], coverage: float, names: bool = True):
        wordings = [(name, text) for name, texts in templates.items() for text in ([texts] if isinstance(texts, str) else texts)]
        self.templates = [(name, WORD.findall(text.lower()), [f" {' '.join(WORD.findall(p.lower()))} " for p in MARKED.findall(text)])
                          for name, text in wordings]
        vocabulary = sorted({w for _, words, _ in self.templates for w in words})
        self.codes = {w: i + 1 for i, w in enumerate(vocabulary)}
        self.coverage = coverage
        self.names = names

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """(template, coverage, first word, end word) of each place that holds enough of a template.

        Where several fit, the one with the most words in the text counts.
        """
        words = WORD.findall(text.lower())
        joined = f" {' '.join(words)} "
        found = [(end - first, 1.0, f"{name} (reference)", first, end) for name, first, end in named_licences(joined[1:-1])] if self.names else []
        own, codes = set(words), None
        for name, template, marked in self.templates:
            least = int(np.ceil(self.coverage * len(template)))
            if len(set(template) - own) > len(template) - least or not all(m in joined for m in marked):
                continue
            if codes is None:
                codes = np.fromiter((self.codes.get(w, 0) for w in words), np.int32, len(words))
            found += [(n, n / len(template), name, first, end) for n, first, end in self._places(words, codes, template, marked, least)]
        best: list[tuple[str, float, int, int]] = []
        for _, share, name, first, end in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[3])):
            if all(2 * (min(end, e) - max(first, s)) <= min(end - first, e - s) for _, _, s, e in best):
                best.append((name, share, first, end))
        return sorted(best, key=lambda b: b[2:])

    def _places(self, words: list[str], codes: np.ndarray, template: list[str], marked: list[str], least: int) -> Iterator[tuple[int, int, int]]:
        """(words found, first word, end word) of each place with at least ``least`` words of ``template`` and all that is marked.

        A place can only qualify if a window of the template's length with a
        quarter added holds enough of its words, so only such windows are aligned.
        """
        span = int(len(template) * 1.25)
        ours = np.zeros(len(self.codes) + 1, bool)
        ours[[self.codes[w] for w in template]] = True
        places = np.flatnonzero(ours[codes])
        if len(places) < least:
            return
        dense = np.flatnonzero(places[least - 1:] - places[:len(places) - least + 1] < span)
        end = 0
        for i in dense:
            start = int(places[i])
            if start < end:
                continue
            window = words[start:int(places[i + least - 1]) + 1 + span - least]
            pairs = align(window, template)
            if len(pairs) >= least:
                held = f" {' '.join(window[pairs[0][0]:pairs[-1][0] + 1])} "
                if all(m in held for m in marked):
                    end = start + pairs[-1][0] + 1
                    yield len(pairs), start + pairs[0][0], end


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: Mapping[str, str | Sequence[str]] = LICENCE_NOTICES, coverage: float = 0.8, names: bool = True) -> DataFrame:
    """One row per licence notice in a text: ``id_col``, ``licence``, ``coverage``, ``first_word``, ``end_word``.

    ``coverage`` is the share of the notice's words that the text has in the
    same order; case, punctuation and line breaks don't count. What a template
    has in double brackets must be there as it stands. With ``names``, licences
    that are only named ("under the MIT License") are found too and marked as
    references. Each place has one row, for the notice with the most words there. Words of the
    text are counted from 0 and ``end_word`` is the one after the last. A text
    with several notices has several rows; a null or empty one, or one without
    a notice, has none. Rows that repeat an id are searched each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(templates, coverage, names)
        for batch in batches:
            found = [(doc, *hit) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)) for hit in finder.find(text.as_py() or "")]
            kinds = (batch.column(0).type, pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate(kinds)],
                                             names=["id", "licence", "coverage", "first_word", "end_word"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "id long, licence string, coverage double, first_word long, end_word long").withColumnRenamed("id", id_col)
