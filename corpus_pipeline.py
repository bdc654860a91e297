"""From raw documents to packed training sequences, in five steps.

Poor texts go first, so that later steps have less to compare. Copies go
before the mix, because it repeats documents on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorwin.llm.exact import exact_duplicates
from anchorwin.llm.minhash import near_duplicate_groups
from anchorwin.llm.mixing import mix_sources
from anchorwin.llm.packing import pack_documents
from anchorwin.llm.quality import score_quality, train_quality
from anchorwin.llm.queries import table, tokenizer_file
from anchorwin.operators.relational import bounded_broadcast
from anchorwin.sources.scratch import stored

MAX_IDS_TO_BROADCAST = 2_000_000
ROW = "row_key"  # tells rows apart, as ids can repeat or be null


def _one_of_each(docs: DataFrame, groups: DataFrame, group_col: str, newest: bool) -> DataFrame:
    """One row of each group: that with the largest id or the smallest, and of rows that share it the same end by row key."""
    rows = groups.select(ROW, group_col).join(docs.select(ROW, "doc_id"), ROW)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW) if not newest else F.struct("doc_id", ROW)
    stay = rows.groupBy(group_col).agg((F.max if newest else F.min)(place).alias("place")).select(f"place.{ROW}")
    gone = stored(rows.select(ROW).join(stay, ROW, "left_anti"), "dropped-rows")
    return docs.join(bounded_broadcast(gone, MAX_IDS_TO_BROADCAST), ROW, "left_anti").select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality model finds more likely good than poor, and number their rows.

    The numbers hold once the result is stored, which the next steps need.
    """
    model = train_quality(docs, table(spark, sf_dir, "labels"), metadata=["n_chars"])
    scored = score_quality(docs, model, metadata=["n_chars"], score_col="quality_score")
    return scored.where("quality_score >= 0.5").select(*docs.columns, F.monotonically_increasing_id().alias(ROW))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return _one_of_each(docs, exact_duplicates(docs, id_col=ROW), "keep_id", newest=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return _one_of_each(docs, near_duplicate_groups(docs, id_col=ROW), "component_id", newest=False).drop(ROW)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources and thin out large ones."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' token ids out in training sequences, with little memory, as earlier steps' workers still hold some."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2, remember=250_000, forget=True)


STAGES = [("quality", drop_poor), ("exact copies", drop_copies), ("near copies", drop_near_copies), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All steps over the documents of ``sf_dir``; returns the pieces of the packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stored(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
