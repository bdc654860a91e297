"""Streaming jobs: first-day vital and note features kept current as rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anchorwin.plans.store import RunStore
from anchorwin.streaming import first_day as S


def run_vital_features_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the chart events into the first-day vital table and return its current rows.

    The stream resumes from its checkpoint, so running the job again only
    processes files that arrived since the last run.
    """
    st = RunStore(spark, root)
    t = st.tables
    state = S.vital_running_state(S.stream_table(spark, root, "chartevents"),
                                  t["d_items"], t["icu_stays"])
    table = st.path("streams/vital_features/table")
    S.start_upserting(state, S.finish_vital_rows, table, st.path("streams/vital_features/checkpoint"),
                      query_name="vital_features_stream").awaitTermination()
    return S.latest_rows(spark, table)


def run_note_features_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the radiology notes into the first-day note table and return its current rows."""
    st = RunStore(spark, root)
    t = st.tables
    state = S.note_running_state(S.stream_table(spark, root, "icu_radiology_notes"),
                                 t["icu_stays"])
    table = st.path("streams/note_features/table")
    S.start_upserting(state, S.finish_note_rows, table, st.path("streams/note_features/checkpoint"),
                      query_name="note_features_stream").awaitTermination()
    return S.latest_rows(spark, table)
