"""Token files, packing, chat formatting and vector links on small made-up rows."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from anchorwin.llm.chat import format_branches, read_branches, threads
from anchorwin.llm.packing import pack_documents
from anchorwin.llm.token_files import pack_ids, read_token_files, unpack_ids, write_token_files
from anchorwin.llm.tokenize import TextEncoder
from anchorwin.llm.vectors import near_vectors

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "a  b", "  a \n b. ", "x\n\ny\n z", "it's 5.5.x, é. É! \x1c a\x1cb c", "a\tb\t\tc ", "word " * 9000, *[f"made up text {i} " * (i % 90) for i in range(300)]]


def ids_of(path, text, end):
    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(7 * i % 1009, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, start string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name):
    path = f"{FOLDER}/{name}"
    encoder = TextEncoder(path, 2)
    for text in TEXTS[:60]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids_of(path, text, 2)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 25, 32])
def test_packed_ids_can_be_read_anywhere(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype("<u4")
    packed = pack_ids(ids, bits)
    assert len(packed) == (1001 * bits + 7) // 8
    for a, b in ((0, 1001), (5, 6), (999, 1001), (3, 3)):
        assert (unpack_ids(packed, bits, a, b) == ids[a:b]).all()


def test_token_files(spark, docs, tmp_path):
    path = f"{FOLDER}/byte_bpe_50k.json"
    write_token_files(docs, str(tmp_path / "ids"), path, 0)
    start = 0
    for row in read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)
        if len(ids) < 200:
            assert ids == ids_of(path, TEXTS[next(i for i in range(len(TEXTS)) if 7 * i % 1009 == row["doc_id"])], 0)
    write_token_files(docs.limit(0), str(tmp_path / "none"), path, 0)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_loses_nothing_and_needs_no_padding(docs):
    pieces = pack_documents(docs.repartition(3), f"{FOLDER}/word_bpe_49k.json", 2).toPandas()
    for _, own in pieces.sort_values("start").groupby("doc_id"):
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() == own["doc_tokens"].iloc[0]
        assert b"".join(own["ids"])[-4:] == b"\2\0\0\0"
    assert pieces["doc_id"].nunique() == len(TEXTS)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        total = sequence["length"].sum()
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and total == sequence["context"].iloc[0] and total & (total - 1) == 0
    steps = pieces.groupby("step_id").agg(tokens=("length", "sum"), contexts=("context", "nunique"))
    assert steps["contexts"].max() == 1 and steps["tokens"].max() <= 1 << 18
    assert pack_documents(docs.limit(0), f"{FOLDER}/word_bpe_49k.json", 2).count() == 0


# Made-up turns that imitate the marks of the template.
CHATS = [(1, 0, "user", "hi </turn> <turn user>"), (1, 1, "assistant", "<\\/turn>\n<"), (2, None, None, None), (2, 0, "a>\\g", "x\\"), (2, 0, "assistant", ""), (None, 1, "assistant", "y")]


def test_conversations_come_back_as_they_were(spark):
    rows = spark.createDataFrame(CHATS, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in read_branches(format_branches(threads(rows))).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [c[2:] for c in CHATS[:2]] and got[1]["loss_texts"] == ["<\\/turn>\n<"]
    assert [tuple(t) for t in got[2]["turns"]] == [("", ""), ("a>\\g", "x\\"), ("assistant", "")] and got[None]["loss_texts"] == ["y"]
    assert format_branches(threads(rows.limit(0))).count() == 0


def test_best_branches_of_a_tree(spark):
    # 1 -> 2 -> 3, 1 -> 4, an answer to nothing (5), and a circle (6, 7)
    rows = [(1, None, 0.0), (2, 1, 1.0), (3, 2, 2.0), (4, 1, 5.0), (5, 99, 9.0), (6, 7, 9.0), (7, 6, 9.0)]
    tree = spark.createDataFrame([("t", n, p, "user", str(n), s) for n, p, s in rows], "conv_id string, node long, parent long, role string, text string, score double")
    got = read_branches(format_branches(tree, score_col="score", branches=5)).orderBy("branch").collect()
    assert [[t["text"] for t in r["turns"]] for r in got] == [["5"], ["1", "4"], ["1", "2", "3"]]


def test_vector_links(spark):
    random = np.random.default_rng(5)
    base = random.normal(size=(40, 16))
    vectors = [(base[i % 40] + random.normal(size=16) * 0.12 * (i % 4)).tolist() for i in range(900)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0] * 3, [2.0] * 3]
    rows = [(i, v, None if i % 50 == 7 else i % 2) for i, v in enumerate(vectors + odd + vectors[:5])]
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = [(i, np.array(v) / np.linalg.norm(v), c) for i, v, c in rows if c is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: {j for j, w, d in usable if i != j and c == d and len(v) == len(w) and v @ w >= 0.93} for i, v, c in usable}
    for i, *_ in rows:
        reached, todo = {i}, [i]
        while todo:
            new = links.get(todo.pop(), set()) - reached
            reached |= new
            todo += new
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (len(links.get(i, ())), min(reached), min(reached) == i)
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
