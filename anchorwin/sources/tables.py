"""Reading raw and feature tables.

A table ``name`` under ``root`` may be stored as Parquet (``name.parquet``
or a ``name`` folder of Parquet files) or as CSV with a header
(``name.csv.gz`` then ``name.csv``). The first candidate that exists wins.
Paths go through Spark's own readers, so any Hadoop file system works.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anchorwin.sources.schemas import MULTILINE_TABLES, RAW_SCHEMAS


class TableMissingError(FileNotFoundError):
    """Raised when no stored form of a required table exists."""

    def __init__(self, names: Iterable[str], root: str):
        self.names = sorted(names)
        super().__init__(f"missing required table(s) under {root}: {', '.join(self.names)}")


def _join(root: str, leaf: str) -> str:
    return root.rstrip("/") + "/" + leaf


def _is_missing(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def _try_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if _is_missing(err):
            return None
        raise


def _try_csv(spark: SparkSession, path: str, multiline: bool) -> DataFrame | None:
    reader = spark.read.option("header", "true").option("inferSchema", "false").option("escape", '"')
    if multiline:
        reader = reader.option("multiLine", "true")
    try:
        df = reader.csv(path)
    except AnalysisException as err:
        if _is_missing(err):
            return None
        raise
    if multiline:
        # Whole-file CSV cannot be split while reading; spread it out again.
        df = df.repartition(spark.sparkContext.defaultParallelism)
    return df


def read_first_available(spark: SparkSession, root: str, name: str,
                         required: bool = True) -> DataFrame | None:
    """The first stored form of ``name`` that exists, untyped.

    Returns None for a missing optional table; raises TableMissingError for
    a missing required one.
    """
    multiline = name in MULTILINE_TABLES
    for path in (_join(root, f"{name}.parquet"), _join(root, name)):
        df = _try_parquet(spark, path)
        if df is not None:
            return df
    for path in (_join(root, f"{name}.csv.gz"), _join(root, f"{name}.csv")):
        df = _try_csv(spark, path, multiline)
        if df is not None:
            return df
    if required:
        raise TableMissingError([name], root)
    return None


def _coerce(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """Convert one column, turning unparseable values into null."""
    if source == target:
        out = col
    elif isinstance(target, (T.LongType, T.IntegerType)) and isinstance(source, T.StringType):
        # Ids exported as "12.0" do not cast straight to an integer.
        out = F.coalesce(col.try_cast(target), F.trim(col).try_cast("decimal(38,6)").try_cast(target))
    else:
        out = col.try_cast(target)
    if isinstance(target, (T.DoubleType, T.FloatType)):
        out = F.when(F.isnan(out), F.lit(None).cast(target)).otherwise(out)
    return out


def coerce_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema`` by column name.

    Columns are matched case-insensitively; absent columns become typed
    nulls, extra columns are dropped, bad numbers and times become null and
    NaN becomes null. No row is removed.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(_coerce(F.col(f"`{src.name}`"), src.dataType, field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None,
               required: bool = True, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a raw table with its declared schema, optionally a column subset."""
    raw = read_first_available(spark, root, name, required=required)
    if raw is None:
        return None
    schema = schema or RAW_SCHEMAS.get(name)
    if schema is None:
        return raw if columns is None else raw.select(*columns)
    if columns is not None:
        wanted = {c.lower() for c in columns}
        schema = T.StructType([f for f in schema.fields if f.name.lower() in wanted])
    return coerce_types(raw, schema)




class Tables:
    """Lazy, cached access to the raw tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame | None] = {}

    def get(self, name: str, required: bool = True) -> DataFrame | None:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, required=False)
        df = self._cache[name]
        if df is None and required:
            raise TableMissingError([name], self.root)
        return df

    def __getitem__(self, name: str) -> DataFrame:
        return self.get(name, required=True)

    def has(self, name: str) -> bool:
        return self.get(name, required=False) is not None
