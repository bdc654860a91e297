"""Note text jobs: vocabulary, TF-IDF weights and dense components per stay.

Documents are each stay's first-day radiology text (``rad_text_24h``),
one per stay, empty ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anchorwin.operators import text as TX
from anchorwin.plans import features as FT
from anchorwin.plans.frame import note_block
from anchorwin.plans.store import RunStore
from anchorwin.sources.scratch import stored

MIN_DF = 10
MAX_FEATURES = 600
COMPONENTS = 60


class NoteText:
    """Term counts, vocabulary and weights of a set of stay documents; the vocabulary is that of ``fit_ids``, if given.

    ``tf`` holds the counts if they are known; it may have more stays than ``docs``.
    """

    def __init__(self, docs: DataFrame, min_df: int = MIN_DF, max_features: int = MAX_FEATURES,
                 fit_ids: DataFrame | None = None, tf: DataFrame | None = None):
        spark = docs.sparkSession
        self.stop_words = TX.default_stop_words(spark)
        self.docs = docs
        # Stored, each text is taken apart once, not again for the vocabulary, the fit and the weights.
        self.tf = tf if tf is not None else stored(TX.term_frequencies(docs, "stay_id", "rad_text_24h", self.stop_words), "term-counts")
        fit_tf, fit_docs = (self.tf, docs) if fit_ids is None else (t.join(fit_ids, "stay_id", "left_semi") for t in (self.tf, docs))
        self.vocabulary = TX.choose_vocabulary(fit_tf, fit_docs.count(), min_df, max_features).cache()
        self.weights = TX.tfidf(self.tf, self.vocabulary, "stay_id")

    def components(self, k: int, fit_weights: DataFrame | None = None) -> DataFrame:
        terms, vectors = self.fit_components(k, fit_weights)
        return TX.project(self.weights, self.docs.select("stay_id"), "stay_id", terms, vectors)

    def fit_components(self, k: int, fit_weights: DataFrame | None = None):
        """(terms, terms-by-k loadings) of the leading singular directions."""
        terms, vectors, _ = TX.fit_svd(fit_weights if fit_weights is not None else self.weights,
                                       self.vocabulary, "stay_id", k)
        self.terms, self.vectors = terms, vectors
        return terms, vectors


def note_terms(st: RunStore) -> DataFrame:
    """Term counts of every stay's first-day note text, stored for all jobs that read them."""
    notes = note_block(st)
    return st.cached("blocks/note_terms", lambda: TX.term_frequencies(notes, "stay_id", "rad_text_24h", TX.default_stop_words(st.spark)))


def stay_documents(st: RunStore) -> DataFrame:
    t = st.tables
    return FT.note_features(t["icu_radiology_notes"], t["icu_stays"]).select("stay_id", "rad_text_24h")


def run_note_text_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Unigram and bigram vocabulary of first-day note texts with df and idf."""
    return NoteText(stay_documents(RunStore(spark, root))).vocabulary


def run_note_text_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Normalised TF-IDF weight of each vocabulary term in each stay's note text."""
    return NoteText(stay_documents(RunStore(spark, root))).weights


def run_note_text_components(spark: SparkSession, root: str) -> DataFrame:
    """Projection of each stay's TF-IDF weights on the leading singular directions."""
    st = RunStore(spark, root)
    text = NoteText(st.save(stay_documents(st), "note_documents"))
    return text.components(COMPONENTS)
