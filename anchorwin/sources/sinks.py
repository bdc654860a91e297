"""Writing feature tables, reports and cached builds."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_features(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as Parquet, replacing old output, and return the stored copy.

    Reading the stored copy back cuts the lineage, so later steps start
    from the written files instead of recomputing the build.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_value(spark: SparkSession, name: str, value: str) -> DataFrame:
    """A table of one text, which a single task writes without Python."""
    return spark.range(0, 1, 1, 1).select(F.lit(value).alias(name))


def write_report(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Store a small result table as CSV with a header (quotes escaped).

    Reports are model-sized tables (metrics, coefficients), so one file is
    written by default; per-stay outputs pass ``single_file=False``.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", "true").option("escape", '"').csv(path)


def fingerprint(spec: object) -> str:
    """Stable digest of a JSON-serialisable description of a build."""
    text = json.dumps(spec, sort_keys=True, default=str)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def load_or_build(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                  spec_fingerprint: str) -> DataFrame:
    """Reuse the table stored at ``path`` when its fingerprint matches.

    The fingerprint covers the rules and the source files, so a table built from
    other data or by older rules is rebuilt instead of reused. The stored
    table carries its fingerprint in a one-row side table ``path + '.fp'``.
    """
    fp_path = path.rstrip("/") + ".fp"
    try:
        stored = spark.read.parquet(fp_path).first()
        if stored is not None and stored["fingerprint"] == spec_fingerprint:
            return spark.read.parquet(path)
    except AnalysisException:
        pass
    result = write_features(build(), path)
    one_value(spark, "fingerprint", spec_fingerprint).write.mode("overwrite").parquet(fp_path)
    return result
