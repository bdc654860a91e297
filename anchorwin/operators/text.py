"""Note text features: tokens, vocabulary, TF-IDF weights and SVD components.

Tokenising, counting and weighting are JVM-side DataFrame expressions.
The only driver-side state is model-sized: the vocabulary (at most
``max_features`` terms) and the term-by-term Gram matrix from which the
singular directions are found. The Gram matrix is accumulated per
partition with NumPy and summed by Spark, so no pair of terms is ever
emitted as a row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anchorwin.models.linalg import single_threaded_blas

# Maximal runs of two or more letters, digits or underscores (any script).
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def default_stop_words(spark) -> list[str]:
    """Spark's built-in English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    spark.sparkContext  # the list is loaded through the JVM
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def terms_expr(text: Column, stop_words: Sequence[str]) -> Column:
    """Unigrams and adjacent-token bigrams of lower-cased text, stop words removed first."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    kept = F.filter(tokens, lambda t: ~t.isin(list(stop_words)))  # a hash set, unlike an array of the words
    nxt = F.slice(kept, 2, F.greatest(F.size(kept) - 1, F.lit(0)))
    bigrams = F.filter(F.zip_with(kept, nxt, lambda a, b: F.when(b.isNotNull(), F.concat(a, F.lit(" "), b))),
                       lambda x: x.isNotNull())
    return F.concat(kept, bigrams)


def term_frequencies(docs: DataFrame, id_col: str, text_col: str, stop_words: Sequence[str]) -> DataFrame:
    """Long table of (id, term, tf): the count of each term in each document."""
    return (docs.select(id_col, F.explode(terms_expr(F.col(text_col), stop_words)).alias("term"))
            .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf")))


def choose_vocabulary(tf: DataFrame, n_docs: int, min_df: int = 10, max_features: int = 600) -> DataFrame:
    """Terms in at least ``min_df`` documents; the ``max_features`` most frequent overall.

    Ties in total count go to the smaller term. ``idf = ln((1 + n) / (1 + df)) + 1``.
    """
    stats = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total_count"))
    top = stats.where(F.col("df") >= F.lit(min_df)).orderBy(F.desc("total_count"), F.asc("term")).limit(max_features)
    return top.select("term", F.col("df").cast("bigint").alias("df"), F.col("total_count").cast("bigint").alias("total_count"),
                      (F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"))


def tfidf(tf: DataFrame, vocabulary: DataFrame, id_col: str) -> DataFrame:
    """(id, term, tf, weight): tf * idf, L2-normalised per document, vocabulary terms only.

    The vocabulary has at most ``max_features`` rows, so it is broadcast.
    """
    raw = tf.join(F.broadcast(vocabulary.select("term", "idf")), "term").withColumn("raw", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", F.col("tf").cast("bigint").alias("tf"), (F.col("raw") / norm).alias("weight"))


def _indexed(vocabulary: DataFrame) -> tuple[list[str], DataFrame]:
    terms = sorted(r["term"] for r in vocabulary.select("term").collect())
    spark = vocabulary.sparkSession
    index = spark.createDataFrame([(t, i) for i, t in enumerate(terms)], "term string, __j int")
    return terms, index


def _gram_partials(dim: int):
    def add(gram: np.ndarray, pdf: pd.DataFrame) -> None:
        if pdf.empty:
            return
        _, rows = np.unique(pdf["__id"].to_numpy(), return_inverse=True)
        x = np.zeros((rows.max() + 1, dim))
        np.add.at(x, (rows, pdf["__j"].to_numpy()), pdf["weight"].to_numpy())
        gram += x.T @ x

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((dim, dim))
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            # Rows arrive sorted by document; the last document may continue
            # in the next batch, so it is held back until then.
            last = pdf["__id"].iloc[-1]
            tail = (pdf["__id"] == last).to_numpy()
            add(gram, pdf[~tail])
            carry = pdf[tail]
        if carry is not None:
            add(gram, carry)
        i, j = np.nonzero(np.triu(gram))
        yield pd.DataFrame({"i": i.astype("int32"), "j": j.astype("int32"), "v": gram[i, j]})
    return run


def fit_svd(weights: DataFrame, vocabulary: DataFrame, id_col: str, k: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Leading right singular vectors of the document-by-term weight matrix (no centring).

    Returns the terms (sorted), the vectors as a terms-by-k array, each
    signed so that its largest-magnitude entry is positive, and the
    singular values. Vectors beyond the rank of the matrix are zero.
    """
    terms, index = _indexed(vocabulary)
    dim = len(terms)
    if dim == 0:
        return terms, np.zeros((0, k)), np.zeros(k)
    rows = (weights.join(F.broadcast(index), "term").select(F.col(id_col).alias("__id"), "__j", "weight")
            .repartition(F.col("__id")).sortWithinPartitions("__id"))
    # Each task adds up x x' over the documents it holds; one document's terms are
    # all in one task because of the repartition on the document id.
    partial = rows.mapInPandas(_gram_partials(dim), "i int, j int, v double")
    i, j, v = (c.to_numpy() for c in partial.groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow().columns)
    gram = np.zeros((dim, dim))
    gram[i, j] = gram[j, i] = v
    single_threaded_blas()
    vals, vecs = np.linalg.eigh(gram)
    order = np.argsort(vals)[::-1][: min(k, dim)]
    # Directions in which no document points hold only rounding errors, which a model would scale up.
    vecs = vecs[:, order] * (vals[order] > vals.max() * 1e-12)
    for c in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, c])), c] < 0:
            vecs[:, c] = -vecs[:, c]
    missing = max(0, k - dim)  # a small vocabulary has no more directions; the rest is zero
    return terms, np.pad(vecs, ((0, 0), (0, missing))), np.pad(np.sqrt(np.clip(vals[order], 0.0, None)), (0, missing))


def project(weights: DataFrame, ids: DataFrame, id_col: str, terms: Sequence[str], vectors: np.ndarray) -> DataFrame:
    """(id, component, value) for every id and component; ids without terms get 0.

    The terms-by-k loadings are model-sized and broadcast; the projection
    is a join on the term and a sum per document and component.
    """
    spark = weights.sparkSession
    k = vectors.shape[1] if vectors.ndim == 2 else 0
    load_rows = [(t, c + 1, float(vectors[i, c])) for i, t in enumerate(terms) for c in range(k)]
    loadings = spark.createDataFrame(load_rows, T.StructType([
        T.StructField("term", T.StringType()), T.StructField("component", T.IntegerType()),
        T.StructField("loading", T.DoubleType())]))
    scores = (weights.join(F.broadcast(loadings), "term")
              .groupBy(id_col, "component").agg(F.sum(F.col("weight") * F.col("loading")).alias("value")))
    grid = ids.select(id_col, F.explode(F.sequence(F.lit(1), F.lit(max(k, 1)))).alias("component"))
    if k == 0:
        grid = grid.where(F.lit(False))
    return grid.join(scores, [id_col, "component"], "left") \
        .select(id_col, F.col("component").cast("int").alias("component"),
                F.coalesce(F.col("value"), F.lit(0.0)).alias("value"))


def wide_components(weights: DataFrame, ids: DataFrame, id_col: str, loadings: DataFrame, k: int, prefix: str = "text__svd_") -> DataFrame:
    """One column per component for each of ``ids`` (for model matrices); ids without terms get 0.

    ``loadings`` (``term``, ``component``, ``loading``) becomes one broadcast row a
    term, so each weight is one row of the sums, however many components there are.
    """
    names = [f"{prefix}{c}" for c in range(1, k + 1)]
    by_term = loadings.groupBy("term").agg(*[F.max(F.when(F.col("component") == c, F.col("loading"))).alias(n) for c, n in enumerate(names, 1)])
    scores = weights.join(F.broadcast(by_term), "term").groupBy(id_col).agg(*[F.sum(F.col("weight") * F.col(n)).alias(n) for n in names])
    return ids.join(scores, id_col, "left").fillna(0.0, subset=names)


def loadings_frame(spark, terms: Sequence[str], vectors: np.ndarray) -> DataFrame:
    """The terms-by-k loadings as a (term, component, loading) table, for storing with a model."""
    k = vectors.shape[1] if vectors.ndim == 2 else 0
    rows = [(t, c + 1, float(vectors[i, c])) for i, t in enumerate(terms) for c in range(k)]
    return spark.createDataFrame(rows, "term string, component int, loading double")


def apply_text_model(docs: DataFrame, id_col: str, text_col: str, vocabulary: DataFrame, loadings: DataFrame,
                     k: int, stop_words: Sequence[str], prefix: str = "text__svd_") -> DataFrame:
    """Dense text components of new documents from a stored vocabulary and loadings.

    Both stored tables are model-sized (at most the vocabulary size times
    ``k`` rows) and broadcast; documents without vocabulary terms get 0.
    """
    weights = tfidf(term_frequencies(docs, id_col, text_col, stop_words), vocabulary, id_col)
    return wide_components(weights, docs.select(id_col), id_col, loadings, k, prefix)
