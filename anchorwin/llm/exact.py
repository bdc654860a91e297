"""Exact duplicate documents, found by a stream that keeps its state on disk."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorwin.operators.relational import bounded_broadcast
from anchorwin.session import scratch_path
from anchorwin.sources.scratch import stored

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PREALLOCATE = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
MAX_IDS_TO_BROADCAST = 2_000_000


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is; a null is an empty text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def fingerprints(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text_sha256, locator) of each document; the locator is the file that holds its text."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256"),
                       F.input_file_name().alias("locator"))


def remember(prints: DataFrame, state_dir: str) -> None:
    """Stream new fingerprints into the state kept in ``state_dir``, which never expires.

    The state has one entry per digest: how many documents had it, the largest
    id among them and where that document's text is. It lives in RocksDB on
    the executors' disks and is saved to ``state_dir``. A later call with the
    same folder goes on from there, so new documents meet all earlier ones.
    """
    spark = prints.sparkSession
    prints.write.mode("append").parquet(f"{state_dir}/arrived")
    arriving = spark.readStream.schema(prints.schema).parquet(f"{state_dir}/arrived")
    before = {name: spark.conf.get(name, None) for name in (PROVIDER, PREALLOCATE)}
    spark.conf.set(PROVIDER, ROCKSDB)
    spark.conf.set(PREALLOCATE, "false")  # else each partition takes megabytes of disk, however small its state
    try:
        (arriving.groupBy("text_sha256").agg(F.max(F.struct("id", "locator")).alias("newest"), F.count(F.lit(1)).alias("group_size"))
         .writeStream.format("noop").outputMode("update").option("checkpointLocation", f"{state_dir}/seen")
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def remembered(spark: SparkSession, state_dir: str) -> DataFrame:
    """The state as a table: text_sha256, keep_id, locator, group_size."""
    state = spark.read.format("statestore").load(f"{state_dir}/seen")
    newest, count = [f"value.`{c}`" for c in state.schema["value"].dataType.names]
    return state.select("key.text_sha256", F.expr(f"{newest}.id").alias("keep_id"),
                        F.expr(f"{newest}.locator").alias("locator"), F.expr(count).alias("group_size"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", state_dir: str | None = None) -> DataFrame:
    """Group documents whose normalised texts are identical; the largest id of a group stays.

    Returns one row per input row: ``id_col``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256`` and ``locator``, the file with the kept text.
    Null and empty texts are equal. Rows that repeat the kept id stay with it.
    A null id stays only where the whole group has none. With a ``state_dir``
    from an earlier call, groups include the documents of that call.

    Digests find the groups; the texts of every hit are then compared in full
    with the text that stays. Should two texts ever share a digest, their
    groups are made anew from the texts themselves.
    """
    spark = docs.sparkSession
    prints = stored(fingerprints(docs, id_col, text_col), "fingerprints")
    state_dir = state_dir or scratch_path(spark, "seen-texts")
    remember(prints, state_dir)
    grouped = stored(prints.drop("locator").join(remembered(spark, state_dir), "text_sha256"), "exact-groups")

    texts = docs.select(F.col(id_col).cast("long").alias("id"), normalised(F.col(text_col)).alias("text"))
    hits = grouped.where("id != keep_id").select("id", "keep_id", "text_sha256")
    wanted = bounded_broadcast(hits.select(F.explode(F.array("id", "keep_id")).alias("id")).distinct(), MAX_IDS_TO_BROADCAST)
    held = texts.join(wanted, "id")
    unequal = (hits.join(held, "id").join(held.select(F.col("id").alias("keep_id"), F.col("text").alias("keep_text")), "keep_id")
               .where("text != keep_text").select("text_sha256").distinct())
    unequal = stored(unequal, "unequal-texts")
    if not unequal.isEmpty():
        again = texts.withColumn("text_sha256", F.sha2("text", 256)).join(unequal, "text_sha256")
        apart = again.groupBy("text_sha256", "text").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        apart = again.join(apart, ["text_sha256", "text"]).withColumn("locator", F.lit(""))
        grouped = grouped.join(unequal, "text_sha256", "left_anti").unionByName(apart.select(grouped.columns))
    return grouped.select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                          "text_sha256", "locator")
