"""Rows as stored blocks of numbers, and sums over them that tasks form with NumPy.

Fits that pass over their rows many times read these blocks instead of
decoding every row again. What a pass returns is model-sized: each task adds up
its blocks, and Spark adds up the tasks' sums in slices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import Classifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorwin.sources.scratch import stored

BLOCK_ROWS = 2_000
SLICE = 1 << 15  # numbers in one slice of a sum (256 KB)


def one_of_each(rows: DataFrame, estimator) -> DataFrame:
    """A row for each label of a classifier's training rows, or one row for a regression, with features that are all 0.

    A model fitted on these knows the classes and the number of features without a pass over the rows.
    """
    label, features = estimator.getLabelCol(), estimator.getFeaturesCol()
    labels = [r[0] for r in rows.select(label).distinct().collect()] if isinstance(estimator, Classifier) else [0.0]
    zeros = Vectors.sparse(len(rows.select(features).first()[0]), {})
    columns = [label, features, *([estimator.getWeightCol()] if estimator.isDefined("weightCol") else [])]
    return rows.sparkSession.createDataFrame([(float(v), zeros, 1.0)[:len(columns)] for v in sorted(labels)], columns)


def row_blocks(rows: DataFrame, features: str, others: Sequence[str]) -> DataFrame:
    """Stored blocks of at most ``BLOCK_ROWS`` rows in their order: ``block``, ``x`` and one column for each of ``others``.

    ``features`` is a vector or an array column. Numbers of blocks rise with the
    partition and the place in it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                numbers = [part.column(0).flatten(), *part.columns[1:]]
                yield pa.RecordBatch.from_pydict({"block": [block], **{n: [c.to_numpy(zero_copy_only=False).astype(float).tobytes()]
                                                                        for n, c in zip(("x", *others), numbers)}})
                block += 1

    array = vector_to_array(features) if dict(rows.dtypes)[features] == "vector" else F.col(features)
    plain = rows.select(array.alias("x"), *[F.col(c).cast("double") for c in others])
    return stored(plain.mapInArrow(run, ", ".join(["block long", *[f"{n} binary" for n in ("x", *others)]])), "row-blocks")


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, ...]]:
    """Number, feature matrix and other columns of each block."""
    for batch in batches:
        for number, x, *others in zip(*(c.to_pylist() for c in batch.columns)):
            columns = [np.frombuffer(c) for c in others]
            yield number, np.frombuffer(x).reshape(len(columns[0]), -1), *columns


def sum_over_blocks(blocks: DataFrame, size: int, terms: Callable[..., Sequence[np.ndarray | float]]) -> np.ndarray:
    """The sum over all blocks of ``terms(number, x, *others)``, whose arrays are laid end to end (``size`` numbers)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, first = None, 0
        for block in read_blocks(batches):
            found = terms(*block)
            first = block[0] if total is None else first
            total = found if total is None else [a + b for a, b in zip(total, found)]
        if total is not None:
            flat = np.concatenate([np.ravel(t) for t in total])
            for i in range(0, size, SLICE):
                yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int64()), "first": pa.array([first], pa.int64()), "part": [flat[i:i + SLICE].tobytes()]})

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Added in the order of their blocks, parts give the same sum on every run.
        parts = sorted((row["first"], row["part"]) for batch in batches for row in batch.select(["first", "part"]).to_pylist())
        total = sum(np.frombuffer(part) for _, part in parts)
        yield pa.RecordBatch.from_pydict({"slice": pa.array([key[0].as_py()], pa.int64()), "part": [total.tobytes()]})

    whole = np.zeros(size)
    for r in blocks.mapInArrow(run, "slice long, first long, part binary").groupBy("slice").applyInArrow(add, "slice long, part binary").collect():
        part = np.frombuffer(r["part"])
        whole[r["slice"]:r["slice"] + len(part)] = part
    return whole
