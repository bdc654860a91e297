"""First-day features maintained while events arrive as a stream.

Chart events (or notes) are read with Structured Streaming; the item
dictionary and the stay table are static sides of stream-static joins.
The first-day window is a predicate anchored on each stay, not a clock
window, so no watermark applies: a row counts whenever it arrives, however
late. The running aggregation keeps one small state row per stay (running
min, max, sum and count per vital, or note flags, count and texts), which
grows with the number of stays, not with the events.

Each micro-batch emits the updated rows of the stays it touched. The sink
writes them under ``batch_id=<n>``, replacing that folder when a batch is
replayed after a failure, so a restart from the checkpoint neither loses
nor repeats rows. The current table is the newest version of each stay
(:func:`latest_rows`); :func:`compact` rewrites it as one plain table.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from anchorwin.operators import aggregates as A
from anchorwin.operators.relational import bounded_broadcast
from anchorwin.operators.windows import join_note_window, join_point_window
from anchorwin.plans import features as FT
from anchorwin.plans import presets as P
from anchorwin.session import local_path
from anchorwin.sources.schemas import RAW_SCHEMAS

VERSION_COL = "batch_id"


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw table ``name`` under ``root`` read as a file stream with its declared schema.

    The table is a folder ``<name>.parquet`` of Parquet files that grows as
    files arrive, or a single ``<name>.parquet`` file, which is then picked
    out of ``root`` by name.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = f"{root.rstrip('/')}/{name}.parquet"
    local = local_path(folder)
    if local is not None and os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(folder)


def vital_running_state(chartevents: DataFrame, d_items: DataFrame, stays: DataFrame) -> DataFrame:
    """Running per-stay min, max, sum and count of each vital over first-day events.

    The rules are those of the batch vital features: the same item map,
    Fahrenheit conversion and window (in the first 24 hours and not after
    ``outtime``).
    """
    items = bounded_broadcast(FT.vital_item_map(d_items).select("itemid", "vital", "is_fahrenheit"),
                              FT.DICTIONARY_MAX_ROWS)
    ev = (chartevents.select(*FT.STAY_KEYS, "charttime", "itemid", "valuenum")
          .where(F.col("valuenum").isNotNull() & F.col("charttime").isNotNull())
          .join(items, "itemid"))
    ev = ev.withColumn("v", F.when(F.col("is_fahrenheit") == 1,
                                   (F.col("valuenum") - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0))
                       .otherwise(F.col("valuenum")))
    kept = join_point_window(ev, stays, FT.STAY_KEYS, "charttime")
    aggs = []
    for vital in P.VITALS:
        hit = F.col("vital") == F.lit(vital)
        aggs += [A.min_where("v", hit).alias(f"{vital}_min"), A.max_where("v", hit).alias(f"{vital}_max"),
                 F.sum(F.when(hit, F.col("v"))).alias(f"{vital}__sum"),
                 F.count(F.when(hit, F.col("v"))).alias(f"{vital}__n")]
    return kept.groupBy("stay_id", "subject_id", "hadm_id").agg(*aggs)


def finish_vital_rows(state: DataFrame) -> DataFrame:
    """Turn running sums and counts into means, in the batch column order."""
    cols = ["stay_id", "subject_id", "hadm_id"]
    for vital in P.VITALS:
        mean = F.when(F.col(f"{vital}__n") > 0, F.col(f"{vital}__sum") / F.col(f"{vital}__n"))
        cols += [F.col(f"{vital}_min"), F.col(f"{vital}_max"), mean.alias(f"{vital}_mean")]
    return state.select(*cols)


def note_running_state(notes: DataFrame, stays: DataFrame) -> DataFrame:
    """Running per-stay note flags, count and texts over first-day notes (no outtime cap)."""
    kept = join_note_window(notes.select("stay_id", "charttime", "text"), stays)
    return kept.groupBy("stay_id").agg(*FT.note_aggregates())


def finish_note_rows(state: DataFrame) -> DataFrame:
    return FT.finish_note_rows(state).select("stay_id", *FT.NOTE_COLUMNS)


def _versioned_sink(path: str, finish):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Replaying a batch overwrites its own folder only.
        (finish(batch).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{VERSION_COL}={batch_id}"))
    return write


def start_upserting(state: DataFrame, finish, table_path: str, checkpoint: str,
                    available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start the stream: updated rows of each micro-batch go to ``table_path``."""
    writer = (state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_versioned_sink(table_path, finish)))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_rows(spark: SparkSession, table_path: str, key: Sequence[str] = ("stay_id",)) -> DataFrame:
    """The newest version of each key's row (a shuffle by key, no global order)."""
    versions = spark.read.parquet(table_path)
    cols = [c for c in versions.columns if c != VERSION_COL]
    newest = versions.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col(VERSION_COL)).alias("__row"))
    return newest.select("__row.*").select(*cols)


def compact(spark: SparkSession, table_path: str, out_path: str, key: Sequence[str] = ("stay_id",)) -> DataFrame:
    """Write the current table as one plain Parquet table and return it."""
    latest_rows(spark, table_path, key).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
