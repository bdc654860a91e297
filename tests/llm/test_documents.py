"""Document jobs on small made-up rows, against plain Python."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

import corpus_pipeline
from anchorwin.llm.exact import exact_duplicates
from anchorwin.llm.licences import NoticeFinder, align, find_licences
from anchorwin.llm.lines import keep_marked_lines, repeated_line_bitmaps
from anchorwin.llm.minhash import NearDuplicateRule, near_duplicate_groups
from anchorwin.llm.mixing import mix_sources
from anchorwin.llm.notices import LICENCE_NOTICES
from anchorwin.llm.quality import FactorisationMachine, score_quality, train_quality
from anchorwin.llm.queries import repeated_lines
from anchorwin.sources.scratch import stored

SCHEMA = "doc_id long, text string, source string, n_chars long, kept string, id string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def near_copies(random, groups, size):
    """Made-up texts; each copy has a few other words than the first."""
    out = []
    for _ in range(groups):
        first = random.integers(0, 5000, 120)
        for _ in range(size):
            words = first.copy()
            words[random.integers(0, 120, random.integers(0, 5))] = random.integers(0, 5000)
            out.append(" ".join(f"w{w}" for w in words))
    return out


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(1)
    shared = "A line that many of these made-up documents share."
    odd = [None, "", " \n\t", "one", "ONE", "two words", "é É", "É é", "x" * 5000, "a\n\nb", shared, shared.upper() + " ", "\n".join([shared] * 3),
           f"  {shared}\nown text", " ".join(f"long{i}" for i in range(30_000))]
    return [*odd, *near_copies(random, 12, 3), *near_copies(random, 1, 60), *odd[:4]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 5 else None, len(t or ""), "k", "z") for i, t in enumerate(texts)], SCHEMA).repartition(7)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, none, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[lower(t)].append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r)[:5] for r in exact_duplicates(docs).collect()} == want
    assert exact_duplicates(none).count() == 0


def test_exact_duplicates_meet_earlier_documents(docs, tmp_path):
    exact_duplicates(docs.where("doc_id = 3"), state_dir=str(tmp_path))
    later = exact_duplicates(docs.where("doc_id = 4"), state_dir=str(tmp_path)).first()
    assert (later["keep_id"], later["group_size"]) == (4, 2)


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, none, texts, words, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    got = near_duplicate_groups(docs, rule=NearDuplicateRule(words, percent)).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {(i, len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    assert near_duplicate_groups(none).count() == 0


@pytest.mark.parametrize("partitions", [1, 40])
def test_repeated_lines(spark, docs, none, texts, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        owners = defaultdict(set)
        for i, t in enumerate(texts):
            for line in lower(t).split("\n"):
                owners[line.strip(" \t\n\v\f\r")].add(i)

        def stays(i, line):
            own = owners[lower(line).strip(" \t\n\v\f\r")]
            return len(lower(line).strip(" \t\n\v\f\r")) < 20 or len(own) < 3 or max(own) == i

        want = {i: "\n".join(x for x in (t or "").split("\n") if stays(i, x)) for i, t in enumerate(texts)}
        marked = repeated_line_bitmaps(docs)
        assert {r["doc_id"]: r["text"] for r in keep_marked_lines(docs, marked).collect()} == want
        assert sum(r["n_dropped"] for r in marked.collect()) == sum((t or "").count("\n") + 1 - sum(stays(i, x) for x in (t or "").split("\n")) for i, t in enumerate(texts))
        assert repeated_line_bitmaps(none).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("partitions", [1, 40])
def test_repeated_lines_of_rows_without_an_id_of_their_own(spark, tmp_path, partitions):
    common = "A line that all of these made-up rows share."
    rows = [(7, f"{common}\nx\ny"), (7, common), (7, common), (None, f"a\n{common}"), (None, f"b\n{common}"), (3, None), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = repeated_lines(spark, str(tmp_path)).collect()
        assert sum(r["n_dropped"] for r in repeated_line_bitmaps(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == 4
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted((str(r["doc_id"]), r["n_lines"]) for r in got) == sorted((str(i), (t or "").count("\n") + 1) for i, t in rows)
    assert sum(r["n_dropped"] for r in got) == 4 and max(r["n_dropped"] for r in got) == 1
    assert sum(r["n_dropped"] for r in got if r["doc_id"] is None) == 2
    texts = [hashlib.sha256(t.encode()).hexdigest() for t in ("a", "b", "")]
    assert sorted(r["kept_sha256"] for r in got if r["doc_id"] is None) == sorted(texts)


def test_alignment_goes_on_between_anchors():
    pairs = align("x the a the b the c".split(), "the a new the b the c".split())
    assert pairs == [(1, 0), (2, 1), (3, 3), (4, 4), (5, 5), (6, 6)]


def test_licences(spark, none):
    notice = "Licensed under the Apache License,\n Version 2.0"
    rows = [(1, f"the word {notice} and more {notice}"), (2, None), (3, ""), (4, "a license for the version"), (5, "word " * 20_000 + notice.upper())]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["first_word"], r["coverage"]) for r in found) == [(1, 2, 1.0), (1, 11, 1.0), (5, 20_000, 1.0)]
    assert find_licences(none).count() == 0


@pytest.mark.parametrize("text, want", [  # sentences made up for the test
    ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]),
    ("Text: CC BY-SA 4.0", ["CC-BY-SA-4.0"]),
    ("Shared by us, licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("Creative Commons Attribution 4.0 International", ["CC-BY-4.0"]),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License.", ["CC-BY-NC-ND-3.0"]),
    ("Released under the BSD License.", ["BSD"]),
    ("Released under the MIT License.", ["MIT"]),
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", ["LGPL-3.0"]),
    ("Distributed under the terms of the GPLv3", ["GPL-3.0"]),
    ("Licensed under the Mozilla Public License 2.0 or the ISC License", ["MPL-2.0", "ISC"]),
    ("Licensed under either of the popular Apache License, Version 2.0 or the MIT license", ["Apache-2.0", "MIT"]),
    ("They studied under the MIT professor and under pressure.", []),
])
def test_named_licences_are_told_apart(text, want):
    assert [name for name, *_ in NoticeFinder(LICENCE_NOTICES, 0.8).find(text)] == [f"{w} (reference)" for w in want]


def test_each_published_notice_is_found_as_itself():
    finder = NoticeFinder(LICENCE_NOTICES, 0.8)
    for name, texts in LICENCE_NOTICES.items():
        for text in [texts] if isinstance(texts, str) else texts:
            text = text.replace("[[", "").replace("]]", "")
            assert [hit[:2] for hit in finder.find(f"Some words before. {text} And some after.")] == [(name, 1.0)]


def test_factor_sums_equal_all_pairs():
    random = np.random.default_rng(2)
    m = FactorisationMachine(0.5, random.random(40_000), random.random((40_000, 3)), np.zeros(2), np.ones(2))
    slots, values, starts = m.rows([(np.array([1, 7]), np.array([0.5, 2.0]), np.array([1.0, -1.0]))])
    pairs = sum(m.factors[slots[i]] @ m.factors[slots[j]] * values[i] * values[j] for i in range(4) for j in range(i))
    assert np.isclose(m.margins(slots, values, starts)[0][0], 0.5 + m.linear[slots] @ values + pairs)


def test_quality_of_texts_not_trained_on(spark, none):
    random = np.random.default_rng(3)
    good = [" ".join(f"word{w}" for w in random.integers(0, 300, 80)) for _ in range(150)]
    rows = [(i, t if i % 2 else t.upper().replace(" ", "!! "), 1, "mine") for i, t in enumerate(good)] + [(900, None, None, "x"), (901, "", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, score string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")).where("doc_id < 900")
    model = train_quality(docs, labels, usable=F.col("doc_id") < 100, metadata=["n_chars"])
    scored = {r["doc_id"]: r["score"] for r in score_quality(docs, model, metadata=["n_chars"]).collect()}
    assert len(scored) == len(rows) and all(0 <= s <= 1 for s in scored.values())
    assert np.mean([(scored[i] >= 0.5) == bool(i % 2) for i in range(100, 150)]) > 0.95
    assert score_quality(none, train_quality(none, labels)).count() == 0


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    other = " ".join(f"w{i}" for i in range(60))
    rows = [(1, "same text"), (1, "same text"), (None, "same text"), (None, "no id"), (None, "no id"), (2, "first of two"), (2, "second of two"),
            (3, other), (3, other + " more"), (None, other + " end")]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string").withColumn("row_key", F.monotonically_increasing_id()), "rows")
    once = stored(corpus_pipeline.drop_copies(spark, docs, ""), "once")
    assert sorted(map(str, once.select("doc_id", "text").collect())) == sorted(
        str(Row(doc_id=i, text=t)) for i, t in {(1, "same text"), *rows[4:]})
    left = corpus_pipeline.drop_near_copies(spark, once, "").collect()
    assert sorted(map(str, left)) == sorted(str(Row(doc_id=i, text=t)) for i, t in {(1, "same text"), *rows[4:8]})


def test_mix_reaches_its_weights(spark, none):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("abc").alias("text"), F.lit("x").alias("copies"),
                                      F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 2 == 0, "small").alias("source"))
    got = {r["source"]: r["count"] for r in mix_sources(docs, weights={"big": 1, "small": 3}).groupBy("source").count().collect()}
    assert set(got) == {"big", "small"} and abs(got["big"] - 7500) < 400 and abs(got["small"] - 22_500) < 800
    copies = mix_sources(docs, flatten=1.0, copy_col="n").groupBy("doc_id").count().groupBy("count").count().collect()
    share = {r[0]: r[1] / 30_000 for r in copies}
    assert abs(share[1] - np.exp(-1)) < 0.02 and abs(share[2] - np.exp(-1) / 2) < 0.02
    assert mix_sources(docs).columns == docs.columns and mix_sources(none).count() == 0
