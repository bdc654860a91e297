"""Feature encoding learned from training rows: impute, scale, one-hot, assemble.

The learned state (medians, modes, means, deviations, category lists) is
model-sized, so it is kept as plain numbers and applied as column
expressions; the encoded rows never leave the executors. Every encoded
slot is named ``num__<col>``, ``cat__<col>_<value>`` or ``text__<col>``
and keeps a record of its source column.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorwin.operators.cleaning import column_medians, column_moments


@dataclass
class EncoderState:
    numeric: list[str]
    categorical: list[str]
    text: list[str]
    numeric_fill: dict[str, float | None] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)
    categorical_fill: dict[str, str | None] = field(default_factory=dict)
    categories: dict[str, list[str]] = field(default_factory=dict)
    dropped: list[str] = field(default_factory=list)
    scale: bool = True


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value) -> str:
    """A Python number or string as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(float(value)) + "D"


class FeatureEncoder:
    """Fit on training rows; transform any rows into a ``features`` vector.

    ``numeric_impute`` is 'median' (exact training median), 'approx_median'
    (``percentile_approx``, whose memory does not grow with the distinct
    values of a column, for very large training tables) or None (the
    caller filled nulls already); ``categorical_impute`` is 'mode' (most
    frequent training value, smallest on ties) or a constant such as
    'missing'. Numeric columns that are all null in training are dropped.

    Wide encodings (hundreds of columns) are written as SQL expression
    strings and handed to Spark in one ``selectExpr`` call each, so the
    cost of building a plan does not grow with per-column client calls.
    """

    def __init__(self, numeric: Sequence[str], categorical: Sequence[str] = (), text: Sequence[str] = (),
                 numeric_impute: str | None = "median", categorical_impute: str = "mode", scale: bool = True):
        self.numeric, self.categorical, self.text = list(numeric), list(categorical), list(text)
        self.numeric_impute, self.categorical_impute, self.scale = numeric_impute, categorical_impute, scale

    def fit(self, train: DataFrame, categories: bool = True) -> "EncoderModel":
        """Learn fills, scales and (unless ``categories`` is False) category lists."""
        st = EncoderState(self.numeric, self.categorical, self.text, scale=self.scale)
        if self.numeric and self.numeric_impute == "approx_median":
            num = [f"CAST({quote(c)} AS DOUBLE)" for c in self.numeric]
            row = train.selectExpr(*[f"percentile_approx({c}, 0.5, 100000) AS m{i}" for i, c in enumerate(num)]).first()
            medians = {c: row[f"m{i}"] for i, c in enumerate(self.numeric)}
        elif self.numeric:
            # Exact medians without holding a whole column in one task.
            medians = column_medians(train, self.numeric)
        for c in self.numeric:
            if medians[c] is None:
                st.dropped.append(c)
            st.numeric_fill[c] = medians[c] if self.numeric_impute in ("median", "approx_median") else None
        kept = [c for c in self.numeric if c not in st.dropped]
        if kept and self.scale:
            moments = column_moments(train, kept, medians, filled=self.numeric_impute is not None)
            st.means, st.stds = ({c: m[i] for c, m in moments.items()} for i in (0, 1))
        cats = [f"CAST({quote(c)} AS STRING)" for c in self.categorical]
        if cats and self.categorical_impute == "mode":
            row = train.selectExpr(*[f"mode({c}, true) AS m{i}" for i, c in enumerate(cats)]).first()
            st.categorical_fill = {c: row[f"m{i}"] for i, c in enumerate(self.categorical)}
        else:
            st.categorical_fill = {c: self.categorical_impute for c in self.categorical}
        if cats and categories:
            # Category lists are bounded by the distinct values of each column.
            filled = [f"coalesce({c}, {sql_literal(st.categorical_fill[n])})" for c, n in zip(cats, self.categorical)]
            row = train.selectExpr(*[f"array_sort(collect_set({f})) AS v{i}" for i, f in enumerate(filled)]).first()
            st.categories = {c: list(row[f"v{i}"]) for i, c in enumerate(self.categorical)}
        return EncoderModel(st)


def _filled_numeric(col: str, fill) -> str:
    x = f"CAST({quote(col)} AS DOUBLE)"
    return f"coalesce({x}, {sql_literal(fill)})" if fill is not None else x


class EncoderModel:
    def __init__(self, state: EncoderState):
        self.state = state

    @property
    def slots(self) -> list[tuple[str, str]]:
        """(slot name, source column) in vector order."""
        st = self.state
        out = [(f"num__{c}", c) for c in st.numeric if c not in st.dropped]
        for c in st.categorical:
            out += [(f"cat__{c}_{v}", c) for v in st.categories[c]]
        out += [(f"text__{c}", "text") for c in st.text]
        return out

    def _numeric_sql(self, c: str) -> str:
        st = self.state
        x = _filled_numeric(c, st.numeric_fill.get(c))
        if st.scale:
            sd = st.stds.get(c, 0.0)
            x = f"(({x}) - {sql_literal(st.means.get(c, 0.0))}) / {sql_literal(sd)}" if sd > 0 else f"0.0D * ({x})"
        return x

    def _category_sql(self, c: str) -> str:
        return f"coalesce(CAST({quote(c)} AS STRING), {sql_literal(self.state.categorical_fill.get(c))})"

    def encoded_sql(self) -> list[str]:
        """One SQL expression per slot, in vector order."""
        st = self.state
        cols = [self._numeric_sql(c) for c in st.numeric if c not in st.dropped]
        for c in st.categorical:
            v = self._category_sql(c)
            cols += [f"coalesce(CAST({v} = {sql_literal(val)} AS DOUBLE), 0.0D)" for val in st.categories[c]]
        cols += [f"coalesce(CAST({quote(c)} AS DOUBLE), 0.0D)" for c in st.text]
        return cols

    def imputed_columns(self) -> list[str]:
        """Each source column imputed (and scaled), unencoded and named as its source.

        Numerics that were all null in training stay null.
        """
        st = self.state
        cols = []
        for c in st.numeric:
            x = f"CAST({quote(c)} AS DOUBLE)" if c in st.dropped else self._numeric_sql(c)
            cols.append(f"{x} AS {quote(c)}")
        cols += [f"{self._category_sql(c)} AS {quote(c)}" for c in st.categorical]
        return cols

    def transform(self, df: DataFrame, keep: Sequence[str] = (), vector: str = "features") -> DataFrame:
        """Keep columns plus the encoded slots assembled into one vector column."""
        exprs = self.encoded_sql()
        names = [f"__s{i}" for i in range(len(exprs))]
        enc = df.selectExpr(*[quote(k) for k in keep], *[f"{e} AS {n}" for e, n in zip(exprs, names)])
        if not names:
            return enc.withColumn(vector, F.lit(None))
        return VectorAssembler(inputCols=names, outputCol=vector, handleInvalid="keep").transform(enc) \
            .select(*keep, vector)

    def transform_array(self, df: DataFrame, keep: Sequence[str] = (), name: str = "x",
                        slots: Sequence[str] | None = None) -> DataFrame:
        """Keep columns plus the chosen slots (default all) as an array column."""
        wanted = None if slots is None else set(slots)
        exprs = [e for (s, _), e in zip(self.slots, self.encoded_sql()) if wanted is None or s in wanted]
        return df.selectExpr(*[quote(k) for k in keep], f"array({', '.join(exprs)}) AS {quote(name)}")

    def to_json(self) -> str:
        return json.dumps(asdict(self.state), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "EncoderModel":
        return cls(EncoderState(**json.loads(text)))
