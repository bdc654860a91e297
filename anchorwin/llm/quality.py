"""A text quality classifier: a factorisation machine over words and structure."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anchorwin.llm.memory import tidy
from anchorwin.llm.shingles import IS_SPACE, U64, text_runs, word_hashes

WORD_SLOTS = 1 << 15
STATS = 12  # measures of a text's structure
TRAINING_ROWS = 20_000

KINDS = np.zeros((5, 256), np.int64)  # bytes that are upper case, digits, other ASCII signs, new lines, not ASCII
KINDS[0, 65:91] = 1
KINDS[1, 48:58] = 1
KINDS[2, 33:127] = 1
KINDS[2, [*range(48, 58), *range(65, 91), *range(97, 123)]] = 0
KINDS[3, 10] = 1
KINDS[4, 128:] = 1


def text_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text: slots of its hashed words, their weights (unit length) and its structure measures."""
    for _, offsets, data in text_runs(column):
        words, bounds = word_hashes(offsets, data)
        counts = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(offsets[:-1], offsets[1:])])
        shares = counts @ KINDS.T / np.maximum(1, np.diff(offsets))[:, None]
        spaces = counts @ IS_SPACE
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            own, n = words[a:b], max(1, b - a)
            slots, times = np.unique((own & U64(WORD_SLOTS - 1)).astype(np.int32), return_counts=True)
            weights = np.sqrt(times)
            size = offsets[i + 1] - offsets[i]
            stats = [*shares[i], (size - spaces[i]) / n / 10, len(slots) / n, times.max(initial=0) / n,
                     (own[1:] == own[:-1]).mean() if n > 1 else 0, np.log1p(size) / 10, np.log1p(n) / 10, spaces[i] / max(1, size)]
            yield slots, (weights / max(1.0, np.sqrt((weights ** 2).sum()))).astype(np.float32), np.array(stats, np.float32)


@dataclass
class FactorisationMachine:
    """Weights of each feature and low-rank weights of each pair of features."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray

    def rows(self, features: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Concatenated slots and values of several texts, and where each begins. Structure slots follow the words'."""
        own = WORD_SLOTS + np.arange(len(self.mean), dtype=np.int32)
        slots = [np.concatenate([s, own]) for s, _, _ in features]
        values = [np.concatenate([v, np.clip((stats - self.mean) / self.deviation, -5, 5)]) for _, v, stats in features]
        return np.concatenate(slots), np.concatenate(values).astype(np.float32), np.cumsum([0, *map(len, slots[:-1])])

    def margins(self, slots: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, in time linear in its features, and the factor sums they use.

        The sum over all pairs of <v_i, v_j> x_i x_j is half of the squared
        sum of v_i x_i less the sum of their squares.
        """
        scaled = self.factors[slots] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = (sums ** 2 - np.add.reduceat(scaled ** 2, starts)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.linear[slots] * values, starts) + pairs, sums


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_machine(features: list, labels: np.ndarray, rank: int = 8, epochs: int = 5, rate: float = 0.1,
                penalty: float = 1e-5, seed: int = 5) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the log loss, both classes weighing the same."""
    n_stats = len(features[0][2]) if features else STATS
    stats = np.stack([f[2] for f in features]) if features else np.zeros((1, n_stats))
    random = np.random.default_rng(seed)
    size = WORD_SLOTS + n_stats
    m = FactorisationMachine(0.0, np.zeros(size, np.float32), random.normal(0, 0.01, (size, rank)).astype(np.float32),
                             stats.mean(axis=0), np.maximum(stats.std(axis=0), 1e-3))
    ones = labels.mean() if len(labels) else 0.5
    if ones in (0, 1):
        m.bias = 3.0 * (2 * ones - 1)
        return m
    if not len(labels):
        return m
    class_weight = np.where(labels == 1, 0.5 / ones, 0.5 / (1 - ones))
    seen_linear, seen_factors, seen_bias = np.full(size, 1e-6, np.float32), np.full((size, rank), 1e-6, np.float32), 1e-6
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for at in range(0, len(order), 128):
            batch = order[at:at + 128]
            slots, values, starts = m.rows([features[i] for i in batch])
            margin, sums = m.margins(slots, values, starts)
            error = ((_probability(margin) - labels[batch]) * class_weight[batch] / len(batch)).astype(np.float32)
            lengths = np.diff([*starts, len(slots)])
            by_value = np.repeat(error, lengths) * values
            used, place = np.unique(slots, return_inverse=True)
            linear = np.bincount(place, by_value, len(used)) + penalty * m.linear[used]
            change = by_value[:, None] * (np.repeat(sums, lengths, axis=0) - m.factors[slots] * values[:, None])
            pairs = np.stack([np.bincount(place, change[:, f], len(used)) for f in range(rank)], axis=1) + penalty * m.factors[used]
            seen_linear[used] += linear ** 2
            seen_factors[used] += pairs ** 2
            seen_bias += float(error.sum()) ** 2
            m.linear[used] -= rate * linear / np.sqrt(seen_linear[used])
            m.factors[used] -= rate / 4 * pairs / np.sqrt(seen_factors[used])
            m.bias -= rate * float(error.sum()) / np.sqrt(seen_bias)
    return m


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  metadata: Sequence[str] = (), usable: Column | None = None, max_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Learn to tell texts labelled 1 from those labelled 0.

    At most ``max_rows`` labelled rows, chosen by a hash of their id, are read
    for this; ``usable`` can leave out others, such as a held-out part. Rows
    with another label or none are ignored. ``metadata`` names numeric columns
    of ``docs`` to use beside the text.
    """
    rows = labels.where(F.col(label_col).isin(0, 1))
    rows = rows if usable is None else rows.where(usable)
    chosen = (rows.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("id"), *_inputs(text_col, metadata))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_features(batch, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([f[i] for f in found], pa.list_(t)) for i, t in enumerate((pa.int32(), pa.float32(), pa.float32())))],
                names=["label", "slots", "weights", "stats"])

    table = (texts.join(F.broadcast(chosen), "id").select("label", "text", "numbers")  # max_rows pairs of numbers
             .mapInArrow(tidy(run), "label int, slots array<int>, weights array<float>, stats array<float>").toArrow())
    columns = [c.combine_chunks() for c in table.columns[1:]]
    return fit_machine([tuple(c[i].values.to_numpy() for c in columns) for i in range(table.num_rows)], table.column(0).to_numpy())


def _inputs(text_col: str, metadata: Sequence[str]) -> list[Column]:
    numbers = [F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))) / 10 for c in metadata]
    return [F.col(text_col).cast("string").alias("text"), F.array(*numbers).cast("array<float>").alias("numbers")]


def _features(batch: pa.RecordBatch, text_at: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for (slots, weights, stats), numbers in zip(text_features(batch.column(text_at)), batch.column(text_at + 1)):
        yield slots, weights, np.concatenate([stats, numbers.values.to_numpy(zero_copy_only=False)]).astype(np.float32)


def score_quality(docs: DataFrame, model: FactorisationMachine, id_col: str = "doc_id", text_col: str = "text",
                  metadata: Sequence[str] = (), score_col: str = "score") -> DataFrame:
    """All columns of ``docs`` but one called like ``score_col``, and the chance that a text's label is 1.

    A null or empty text gets the score of a text without words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, waiting = [], []
            for found in _features(batch, 1):
                waiting.append(found)
                if len(waiting) == 128:
                    scores.append(model.margins(*model.rows(waiting))[0])
                    waiting = []
            if waiting:
                scores.append(model.margins(*model.rows(waiting))[0])
            score = _probability(np.concatenate(scores)) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64())], names=["row", "score"])

    kept = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != score_col]).alias("row"), *_inputs(text_col, metadata))
    schema = f"row {kept.schema['row'].dataType.simpleString()}, score double"
    return kept.mapInArrow(tidy(run), schema).select("row.*", F.col("score").alias(score_col))
