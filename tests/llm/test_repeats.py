"""Word use of sources, repeated passages and stretches that repeat themselves, against plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from anchorwin.llm.divergence import source_divergence
from anchorwin.llm.passages import remove_repeated_passages
from anchorwin.llm.runs import find_runs, periodic_runs

SCHEMA = "doc_id long, text string, lang string, source string, key string, n long"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with shared passages, odd texts, null ids and repeated ids and rows."""
    random = np.random.default_rng(5)
    words = [f"w{i}" if i % 9 else f"É{i}" for i in range(400)]
    passage = " ".join(random.choice(words, 60))
    texts = [None, "", " \n", "x" * 3000, "ab" * 900, passage, passage[3:200] + passage, "Zebra zebra ZEBRA \x00 9", "é" * 300]
    for i in range(40):
        own = " ".join(random.choice(words, random.integers(1, 120)))
        cut = int(random.integers(0, 200))
        texts.append(own + passage[cut:cut + int(random.integers(80, 250))] + own[:150] if i % 3 else own + " " + own)
    out = [(i, t, ["en", "de", None][i % 3], f"s{i % 4}" if i % 7 else None, "k", i) for i, t in enumerate(texts)]
    return out + [out[6], out[12], (None, passage, "en", "s1", "k", 0), (None, None, "", "", "k", 0), (3, passage + "!", "a b\nc", "s9", "k", 0)]


@pytest.mark.parametrize("unique", [True, False])
def test_passages_stay_only_where_they_occur_first(spark, rows, unique):
    rows = rows[:45] if unique else rows  # rows with one id are equal or share no passage, so their order doesn't matter
    seen, want = set(), Counter()
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if (part := data[k:k + 100]) in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(part)
        cuts = tuple(m.span() for m in re.finditer(b"\1+", bytes(gone)))
        want[doc_id, len(data), cuts, bytes(b for b, g in zip(data, gone) if not g)] += 1
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert Counter((r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in got) == want


def brute_runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(12, 2 * q):
                found.setdefault((start, i + q), q)
            i += i == start
    return sorted((s, e - s, q) for (s, e), q in found.items())


def test_runs_of_number_sequences():
    random = np.random.default_rng(0)
    for n in range(600):
        words = random.integers(0, 1 + n % 5 if n % 2 else 60, random.integers(0, 150))
        for start in random.integers(0, 100, n % 4):
            period = int(random.integers(1, 20))
            for i in range(start + period, min(len(words), start + int(random.integers(5, 90)))):
                words[i] = words[i - period]
        assert list(map(tuple, find_runs(words.astype(np.int64)).tolist())) == brute_runs(words.tolist())


def test_periodic_runs_of_texts(spark, rows):
    rows = rows + [(90, "a b c\t" * 50 + "end", "en", "s", "k", 0), (91, "same " * 11, "en", "s", "k", 0), (92, "same\n" * 12, "en", "s", "k", 0)]
    got = periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    want = []
    for doc_id, text, *_ in rows:
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        runs = brute_runs(words)
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        want.append((doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    key = lambda r: (r[0] is None, r[0] or 0, r[2])
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=key) == sorted(want, key=key)


def test_source_divergence(spark, rows):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add((lang, source))
        counts[lang, source].update(words)
        documents[lang].update(set(words))
    want = set()
    for lang in {g[0] for g in groups}:
        terms = [t for t, n in documents[lang].items() if n >= 4]

        def shares(count):
            total = sum(count[t] for t in terms) + 5 * len(terms)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in terms}

        sources = {s: shares(counts[lang, s]) for g, s in groups if g == lang}
        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s, own in sources.items():
            pairs = [(-sum(abs(own[t] - other[t]) for t in terms), o) for o, other in sources.items() if o != s]
            typical = [(usual[t] - own[t], t) for t in terms if counts[lang, s][t] and own[t] > usual[t]]
            for part, items in (("pair", pairs), ("term", typical)):
                ranked = sorted(items, key=lambda x: (x[0], x[1].encode()))[:None if part == "pair" else 6]
                want |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    assert {tuple(r) for r in source_divergence(spark.createDataFrame(rows, SCHEMA), min_docs=4, top_terms=6).collect()} == want


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert [f(none).count() for f in (remove_repeated_passages, periodic_runs, source_divergence)] == [0, 0, 0]
