"""Where a job run stores its tables, and shared cached inputs of a run."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorwin.session import output_root
from anchorwin.sources.sinks import fingerprint, load_or_build, one_value, write_features, write_report
from anchorwin.sources.tables import Tables

# Raise this number when a feature or model is computed in another way, so stored ones are not used again.
RULES = 5


class RunStore:
    """Output folders of the jobs run over one data root.

    Outputs of different roots never overwrite each other: each root gets
    its own folder, named by a digest of the root path.
    """

    def __init__(self, spark: SparkSession, root: str, out_dir: str | None = None):
        self.spark = spark
        self.root = root
        digest = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
        self.base = (out_dir or output_root(spark)).rstrip("/") + f"/{digest}"
        self.tables = Tables(spark, root)

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Store a table as Parquet (replacing old output) and return the stored copy."""
        return write_features(df, self.path(name))

    def source_state(self) -> str:
        """Digest of the names, sizes and times of all files under the data root; no file is opened."""
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(self.root)
        row = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h")).agg(F.count("h"), F.sum("h")).first()
        return f"{row[0]}:{row[1]}"

    def finish(self, job: str, state: str) -> None:
        """Note that the outputs of ``job`` belong to ``state``."""
        self.save(one_value(self.spark, "state", state), f"{job}/sources")

    def state_with(self, **settings) -> str:
        """State of the source files, the library's rules and a job's settings together."""
        return f"{self.source_state()}:{fingerprint({'rules': RULES, **settings})}"

    def cached(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table ``name``, built again only if the source files or the rules have changed."""
        return load_or_build(self.spark, self.path(name), build, self.state_with())

    def finished(self, job: str, state: str | None = None) -> bool:
        """Whether ``job`` has run to its end in ``state`` (by default: over the source files as they are now)."""
        try:
            return self.spark.read.parquet(self.path(f"{job}/sources")).first()["state"] == (state or self.source_state())
        except AnalysisException:
            return False

    def report(self, df: DataFrame, name: str, single_file: bool = True) -> None:
        write_report(df, self.path(name), single_file=single_file)
