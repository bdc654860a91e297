"""Intermediate tables of a job, written to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from anchorwin.session import scratch_path


def written(df: DataFrame, name: str) -> str:
    """Write ``df`` to a new folder under the shared checkpoint folder and return its path."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder and read back.

    The plan that follows starts from files every executor can read, so a
    lost executor never repeats the work before this point.
    """
    return df.sparkSession.read.schema(df.schema).parquet(written(df, name))
