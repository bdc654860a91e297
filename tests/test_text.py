"""Text weights and components against direct NumPy computations on made-up notes."""

import numpy as np
import pytest

from anchorwin.operators import text as TX

# made-up report snippets for the test
DOCS = [(1, "No effusion. Small left pleural effusion."), (2, "Portable chest radiograph: new consolidation."),
        (3, "Endotracheal tube ends above the carina; chest radiograph stable."), (4, ""),
        (5, "Pleural effusion and consolidation, left lower lobe."), (6, "Stable portable chest radiograph.")]


def test_components_match_numpy_svd(spark):
    docs = spark.createDataFrame(DOCS, "stay_id long, rad_text_24h string")
    stops = TX.default_stop_words(spark)
    tf = TX.term_frequencies(docs, "stay_id", "rad_text_24h", stops)
    vocab = TX.choose_vocabulary(tf, docs.count(), min_df=1, max_features=50)
    weights = TX.tfidf(tf, vocab, "stay_id")
    terms, vectors, sing = TX.fit_svd(weights, vocab, "stay_id", k=3)
    index = {t: j for j, t in enumerate(terms)}
    ids = sorted(d for d, _ in DOCS)
    x = np.zeros((len(ids), len(terms)))
    for r in weights.collect():
        x[ids.index(r["stay_id"]), index[r["term"]]] = r["weight"]
    assert np.allclose(np.linalg.norm(x[np.abs(x).sum(axis=1) > 0], axis=1), 1.0)   # rows are unit length
    want = np.linalg.svd(x, compute_uv=False)[:3]
    assert sing == pytest.approx(want, rel=1e-8)
    assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-8)
    proj = {(r["stay_id"], r["component"]): r["value"]
            for r in TX.project(weights, docs.select("stay_id"), "stay_id", terms, vectors).collect()}
    for i, sid in enumerate(ids):
        for c in range(3):
            assert proj[(sid, c + 1)] == pytest.approx(float(x[i] @ vectors[:, c]), abs=1e-10)


def test_components_beyond_the_rank_are_zero(spark):
    docs = spark.createDataFrame(DOCS, "stay_id long, rad_text_24h string")
    tf = TX.term_frequencies(docs, "stay_id", "rad_text_24h", TX.default_stop_words(spark))
    vocab = TX.choose_vocabulary(tf, docs.count(), min_df=1, max_features=50)
    _, vectors, sing = TX.fit_svd(TX.tfidf(tf, vocab, "stay_id"), vocab, "stay_id", k=12)
    assert np.abs(vectors[:, :5]).max(axis=0).min() > 0 and sing[4] > 1e-3  # five notes have words
    assert not vectors[:, 5:].any()
