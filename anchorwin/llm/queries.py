"""The corpus jobs over the tables of a data folder, one function each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorwin.llm.divergence import source_divergence
from anchorwin.llm.exact import exact_duplicates
from anchorwin.llm.licences import find_licences
from anchorwin.llm.lines import keep_marked_lines, repeated_line_bitmaps
from anchorwin.llm.minhash import NearDuplicateRule, near_duplicate_groups
from anchorwin.llm.mixing import mix_sources
from anchorwin.llm.packing import pack_documents
from anchorwin.llm.passages import remove_repeated_passages
from anchorwin.llm.quality import score_quality, train_quality
from anchorwin.llm.runs import periodic_runs
from anchorwin.llm.token_files import read_token_files, write_token_files
from anchorwin.llm.vectors import near_vectors
from anchorwin.session import scratch_path
from anchorwin.sources.scratch import stored


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.93 or more."""
    return near_vectors(table(spark, root, "embeddings"), cosine=0.93)


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents, with its place and how much of its wording is there."""
    return find_licences(table(spark, root, "documents"))


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and check them: place, length and checksum of each document as read back."""
    path = scratch_path(spark, "token-files")
    write_token_files(table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return near_duplicate_groups(table(spark, root, "documents"), rule=NearDuplicateRule(shingle_words=3, percent=85))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document when lines found in three or more stay only in the newest."""
    docs = table(spark, root, "documents").select("doc_id", "text", F.monotonically_increasing_id().alias("row_key"))
    docs = stored(docs, "numbered-documents")
    marked = stored(repeated_line_bitmaps(docs, row_col="row_key"), "line-bitmaps")
    texts = keep_marked_lines(docs, marked, row_col="row_key").select("row_key", F.sha2("text", 256).alias("kept_sha256"))
    return marked.join(texts, "row_key").select("doc_id", "n_lines", "n_dropped", "kept_sha256")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by a checksum of their id, whose labels only serve to judge a model."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score the quality of every document with a model that never saw the held-out labels."""
    docs = table(spark, root, "documents")
    model = train_quality(docs, table(spark, root, "labels"), metadata=["n_chars"], usable=~held_out())
    return (score_quality(docs.select("doc_id", "text", "n_chars"), model, metadata=["n_chars"])
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def identical_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose texts differ at most in the case of A-Z."""
    return exact_duplicates(table(spark, root, "documents")).drop("locator")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of up to 4096 tokens."""
    pieces = pack_documents(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step_id")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents, repeated or left out so that large sources weigh less, in random order."""
    return mix_sources(table(spark, root, "documents"), copy_col="copy")


def source_word_use(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's words lie from those of the others of its language, and which words mark it."""
    return source_divergence(table(spark, root, "documents"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """The stretches in which each document repeats itself: number, longest one and checksums of all and of what else remains."""
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document goes when passages of 100 bytes stay only where they occur first."""
    found = remove_repeated_passages(table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, cut: total + cut["end"] - cut["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
