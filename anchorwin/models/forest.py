"""Random forests whose cost grows with the rows, not with nodes times rows.

Spark's own forests pass over all rows for each group of nodes, and deep trees
have a node for every few rows. Here only nodes with more than ``LOCAL_ROWS``
rows are split by histograms summed over the cluster. The rows of each smaller
node then go to one task, which grows the rest of that branch. The result is
one of Spark's forest models, so it scores, saves and loads like any other.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorwin.models.blocks import one_of_each
from anchorwin.session import scratch_path
from anchorwin.sources.scratch import stored

LOCAL_ROWS = 50_000
HISTOGRAM_ROWS = 1_000  # smaller nodes are split faster by sorting
SAMPLE_ROWS = 65_025    # rows that cut points are taken from, as for Spark's trees with 255 bins
NODE = "left array<int>, right array<int>, feature array<int>, bin array<int>, gain array<double>, stats array<double>"


@dataclass
class Tree:
    """Nodes in an order that puts parents first; a leaf has feature -1.

    ``stats`` holds each node's row count, then the weight of each class, or
    the weight and the weighted sums of the label and its square.
    """

    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    feature: list[int] = field(default_factory=list)
    bin: list[int] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)
    stats: list[np.ndarray] = field(default_factory=list)

    def add(self, stats: np.ndarray) -> int:
        for column, value in ((self.left, -1), (self.right, -1), (self.feature, -1), (self.bin, -1), (self.gain, -1.0), (self.stats, stats)):
            column.append(value)
        return len(self.left) - 1

    def split(self, node: int, feature: int, cut: int, gain: float, left: int, right: int) -> None:
        self.feature[node], self.bin[node], self.gain[node], self.left[node], self.right[node] = feature, cut, gain, left, right

    def place(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        feature, cut, left, right = map(np.array, (self.feature, self.bin, self.left, self.right))
        at = np.zeros(len(bins), np.int64)
        while len(rows := np.flatnonzero(feature[at] >= 0)):
            node = at[rows]
            at[rows] = np.where(bins[rows, feature[node]] <= cut[node], left[node], right[node])
        return at


@dataclass
class Growth:
    """How the trees of one forest grow."""

    classes: int  # 0 for regression
    tries: int    # features tried at each node
    features: int
    min_leaf: int
    max_depth: int
    seed: int

    def row_stats(self, label: np.ndarray, weight: np.ndarray, drawn: np.ndarray) -> np.ndarray:
        w = weight * drawn
        parts = [w * (label == c) for c in range(self.classes)] if self.classes else [w, w * label, w * label * label]
        return np.stack([drawn, *parts], axis=1).astype(np.float64)

    def purity(self, stats: np.ndarray) -> np.ndarray:
        """What a split maximises over both sides: the weight times one minus the Gini impurity, or the sum of squares that a mean explains.

        The first axis holds the stats, as NumPy adds up a few long rows much faster than many short ones.
        """
        with np.errstate(divide="ignore", invalid="ignore"):
            if self.classes:
                return np.square(stats[1:]).sum(axis=0) / stats[1:].sum(axis=0)
            return np.square(stats[2]) / stats[1]

    def weight(self, stats: np.ndarray) -> np.ndarray:
        return stats[1:].sum(axis=0) if self.classes else stats[1]

    def tried(self, rng: np.random.Generator) -> np.ndarray:
        return rng.permutation(self.features)[:self.tries] if self.tries < self.features else np.arange(self.features)

    def best(self, below: np.ndarray, total: np.ndarray, allowed=True) -> tuple[float, int, int] | None:
        """Gain, row and column of the best cut, given the stats ``below`` each cut (stats by tried features by cuts)."""
        at = np.flatnonzero(allowed & (below[0] >= self.min_leaf) & (total[0] - below[0] >= self.min_leaf))
        if not len(at):
            return None
        side = below.reshape(len(below), -1)[:, at]
        score = self.purity(side) + self.purity(total[:, None] - side)
        score[np.isnan(score)] = -np.inf
        k = score.argmax()
        gain = float((score[k] - self.purity(total)) / self.weight(total))
        return (gain, *divmod(int(at[k]), below.shape[2])) if gain > 1e-12 else None

    def grow(self, bins: np.ndarray, stats: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
        """A whole branch over rows in memory, from a node at ``depth``."""
        tree, columns = Tree(), np.ascontiguousarray(bins.T)
        todo = [(np.arange(len(bins)), depth, -1)]
        while todo:
            rows, depth, parent = todo.pop()
            here, total = stats[rows], stats[rows].sum(axis=0)
            node = tree.add(total)
            if parent >= 0:  # the left child comes first
                (tree.left if tree.left[parent] < 0 else tree.right)[parent] = node
            if depth >= self.max_depth or total[0] < 2 * self.min_leaf:
                continue
            tried = self.tried(rng)
            codes = columns[tried[:, None], rows]
            if len(rows) > HISTOGRAM_ROWS:
                found = self.best(histogram(codes, here).cumsum(axis=2), total)
                cut = found and found[2]
            else:
                order = np.argsort(codes, axis=1, kind="stable")
                values = np.take_along_axis(codes, order, axis=1)
                below = np.take(np.ascontiguousarray(here.T), order[:, :-1], axis=1).cumsum(axis=2)
                found = self.best(below, total, values[:, :-1] != values[:, 1:])
                cut = found and int(values[found[1], found[2]])
            if found:
                below = codes[found[1]] <= cut
                tree.split(node, int(tried[found[1]]), cut, found[0], -1, -1)
                todo += [(rows[~below], depth + 1, node), (rows[below], depth + 1, node)]
        return tree


def histogram(codes: np.ndarray, stats: np.ndarray) -> np.ndarray:
    """Sums by stat, feature and bin."""
    flat = (codes + 256 * np.arange(len(codes))[:, None]).ravel()
    return np.stack([np.bincount(flat, np.tile(s, len(codes)), 256 * len(codes)) for s in stats.T]).reshape(-1, len(codes), 256)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def cut_points(rows: DataFrame, features: int, bins: int) -> list[np.ndarray]:
    """At most ``bins - 1`` values between which each feature may be cut: all midpoints, or those nearest to even shares of the rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(c, return_counts=True) for c in _matrix(batch.column(0), features).T]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(features, dtype=np.int32)), pa.array([v for v, _ in found]), pa.array([n for _, n in found])],
                                             names=["feature", "value", "n"])

    def cuts(table: pa.Table) -> pa.Table:
        value, n = (table[c].combine_chunks().flatten().to_numpy() for c in ("value", "n"))
        values, places = np.unique(value[~np.isnan(value)], return_inverse=True)
        upto = np.bincount(places, n[~np.isnan(value)]).cumsum()
        at = np.arange(len(values) - 1)
        if len(at) >= bins:
            at = np.unique(np.searchsorted(upto, upto[-1] * np.arange(1, bins) / bins))
            at = at[at < len(values) - 1]
        middle = values[at] + (values[at + 1] - values[at]) / 2 if len(at) else np.empty(0)
        return pa.table({"feature": table["feature"][:1], "cuts": pa.array([middle], pa.list_(pa.float64()))})

    share = min(1.0, SAMPLE_ROWS / max(rows.count(), 1))
    values = (rows if share == 1 else rows.sample(share, seed=1)).select(vector_to_array("features"))
    found = values.mapInArrow(count, "feature int, value array<double>, n array<long>").groupBy("feature").applyInArrow(cuts, "feature int, cuts array<double>")
    by_feature = {r["feature"]: np.array(r["cuts"], float) for r in found.collect()}
    return [by_feature[i] for i in range(features)]


def binned_rows(rows: DataFrame, label: str, weight: str | None, cuts: list[np.ndarray]) -> DataFrame:
    """Blocks of rows with a byte for each feature, stored, as all trees read them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, batch in enumerate(batches):
            values = _matrix(batch.column(0), len(cuts))
            codes = np.stack([np.searchsorted(c, v).astype(np.uint8) for c, v in zip(cuts, values.T)], axis=1)
            block = TaskContext.get().partitionId() << 32 | i
            yield pa.RecordBatch.from_pydict({"block": [block], "bins": [codes.tobytes()], **{n: [batch.column(n).to_numpy().tobytes()] for n in ("label", "weight")}})

    plain = rows.select(vector_to_array("features").alias("features"), F.col(label).cast("double").alias("label"),
                        (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("weight"))
    return stored(plain.repartition(rows.sparkSession.sparkContext.defaultParallelism)
                  .mapInArrow(run, "block long, bins binary, label binary, weight binary"), "binned-rows")


def _bags(growth: Growth, trees: list[Tree], wanted: list[set[int]], make: Callable) -> Callable:
    """For each tree, the block's rows drawn for it (with repeats) in each wanted node, as ``make`` writes them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                label, weight = np.frombuffer(row["label"]), np.frombuffer(row["weight"])
                bins = np.frombuffer(row["bins"], np.uint8).reshape(len(label), -1)
                for t, tree in enumerate(trees):
                    if not wanted[t]:
                        continue
                    drawn = np.random.default_rng([growth.seed, t, row["block"]]).poisson(1.0, len(label))
                    if not drawn.any():
                        drawn[:] = 1  # a tree needs rows, however few there are
                    kept = np.flatnonzero(drawn)
                    at = tree.place(bins[kept]) if len(tree.left) > 1 else np.zeros(len(kept), int)
                    for node in wanted[t]:
                        mine = kept[at == node]
                        if len(mine):
                            data = make(t, node, bins[mine], growth.row_stats(label[mine], weight[mine], drawn[mine]))
                            yield pa.RecordBatch.from_pydict({"tree": pa.array([t], pa.int32()), "node": pa.array([node], pa.int32()), **{k: [v] for k, v in data.items()}})
    return run


def _split_large(blocks: DataFrame, growth: Growth, trees: list[Tree], large: list[set[int]]) -> list:
    """The best split of each large node, from histograms summed over all tasks."""
    def tried(t: int, node: int) -> np.ndarray:
        return growth.tried(np.random.default_rng([growth.seed, t, node]))

    def sums(t: int, node: int, bins: np.ndarray, stats: np.ndarray) -> dict:
        return {"sums": histogram(np.ascontiguousarray(bins[:, tried(t, node)].T), stats).tobytes()}

    def choose(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t, node = (k.as_py() for k in key)
        total = 0
        for batch in batches:
            for part in batch.column("sums"):
                total = total + np.frombuffer(part.as_buffer())
        below = total.reshape(-1, growth.tries, 256).cumsum(axis=2)
        everything = below[:, 0, -1]
        found = growth.best(below, everything)
        gain, i, cut = found or (-1.0, 0, 0)
        yield pa.RecordBatch.from_pydict({"tree": pa.array([t], pa.int32()), "node": pa.array([node], pa.int32()), "gain": [gain], "all": [everything],
                                          "feature": pa.array([int(tried(t, node)[i]) if found else -1], pa.int32()), "bin": pa.array([cut], pa.int32()), "below": [below[:, i, cut]]})

    parts = blocks.mapInArrow(_bags(growth, trees, large, sums), "tree int, node int, sums binary").groupBy("tree", "node")
    return parts.applyInArrow(choose, "tree int, node int, gain double, all array<double>, feature int, bin int, below array<double>").collect()


def _grow_trees(blocks: DataFrame, rows: int, count: int, growth: Growth) -> DataFrame:
    """All nodes of each tree, one row a tree."""
    trees, depths = [Tree() for _ in range(count)], [[0] for _ in range(count)]
    for tree in trees:
        tree.add(np.zeros(1))
    small = [set() if rows > LOCAL_ROWS else {0} for _ in trees]
    large = [{0} if rows > LOCAL_ROWS else set() for _ in trees]
    while any(large):
        splits, large = _split_large(blocks, growth, trees, large), [set() for _ in trees]
        for s in splits:
            t, node, tree = s["tree"], s["node"], trees[s["tree"]]
            tree.stats[node] = np.array(s["all"])
            if s["feature"] < 0 or depths[t][node] >= growth.max_depth:
                continue
            below = np.array(s["below"])
            children = [tree.add(part) for part in (below, tree.stats[node] - below)]
            depths[t] += [depths[t][node] + 1] * 2
            tree.split(node, s["feature"], s["bin"], s["gain"], *children)
            for child in children:
                (large if tree.stats[child][0] > LOCAL_ROWS else small)[t].add(child)

    def ship(t: int, node: int, bins: np.ndarray, stats: np.ndarray) -> dict:
        return {"bins": bins.tobytes(), "stats": stats.tobytes()}

    def branch(key: tuple, table: pa.Table) -> pa.Table:
        t, node = (k.as_py() for k in key)
        bins, stats = (b"".join(table[c].to_pylist()) for c in ("bins", "stats"))
        bins = np.frombuffer(bins, np.uint8).reshape(-1, growth.features)
        tree = growth.grow(bins, np.frombuffer(stats).reshape(len(bins), -1), depths[t][node], np.random.default_rng([growth.seed, t, node, 1]))
        return pa.table({"tree": pa.array([t], pa.int32()), "node": pa.array([node], pa.int32()), **_columns(tree)})

    def join(key: tuple, table: pa.Table) -> pa.Table:
        """The branches of a tree under its top, each root in the place of the leaf that it grew from."""
        whole = trees[key[0].as_py()]
        for part in table.to_pylist():
            shift, root = len(whole.left) - 1, part["node"]
            stats = np.array(part["stats"]).reshape(len(part["left"]), -1)
            for i, (left, right, *rest) in enumerate(zip(*(part[c] for c in ("left", "right", "feature", "bin", "gain")))):
                node = root if i == 0 else whole.add(stats[i])
                whole.stats[node] = stats[i]
                whole.split(node, *rest, *(c + shift if c > 0 else -1 for c in (left, right)))
        return pa.table({"tree": pa.array([key[0].as_py()], pa.int32()), **_columns(whole)})

    shipped = blocks.mapInArrow(_bags(growth, trees, small, ship), "tree int, node int, bins binary, stats binary").repartition(count, "tree", "node")
    branches = shipped.groupBy("tree", "node").applyInArrow(branch, f"tree int, node int, {NODE}")
    return branches.groupBy("tree").applyInArrow(join, f"tree int, {NODE}")


def _columns(tree: Tree) -> dict:
    ints = {c: pa.array([getattr(tree, c)], pa.list_(pa.int32())) for c in ("left", "right", "feature", "bin")}
    return {**ints, "gain": [tree.gain], "stats": [np.concatenate(tree.stats)]}


def _node_rows(trees: DataFrame, growth: Growth, cuts: list[np.ndarray]) -> DataFrame:
    """One row a node, as Spark stores the nodes of its forests."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in range(batch.num_rows):
                tree = {c: batch.column(c)[t].values.to_numpy() for c in ("left", "right", "feature", "bin", "gain", "stats")}
                n = len(tree["left"])
                stats = tree.pop("stats").reshape(n, -1)
                mean = stats[:, 1:].argmax(axis=1) if growth.classes else stats[:, 2] / stats[:, 1]
                weight, purity = growth.weight(stats.T), growth.purity(stats.T)
                whole = weight if growth.classes else stats[:, 3]
                yield pa.RecordBatch.from_pydict({
                    "tree": np.full(n, batch.column("tree")[t].as_py(), np.int32), "id": np.arange(n, dtype=np.int32), "prediction": mean.astype(float),
                    "impurity": np.maximum((whole - purity) / weight, 0.0), "stats": pa.array(list(stats[:, 1:])), "n": stats[:, 0].astype(np.int64),
                    **{c: tree[c] for c in ("gain", "left", "right", "feature")}, "cut": pa.array([[float(cuts[f][b])] if f >= 0 else [] for f, b in zip(tree["feature"], tree["bin"])], pa.list_(pa.float64()))})

    flat = trees.mapInArrow(run, "tree int, id int, prediction double, impurity double, stats array<double>, n long, gain double, left int, right int, feature int, cut array<double>")
    return flat.selectExpr("tree AS treeID", """named_struct('id', id, 'prediction', prediction, 'impurity', impurity, 'impurityStats', stats, 'rawCount', n, 'gain', gain,
        'leftChild', left, 'rightChild', right, 'split', named_struct('featureIndex', feature, 'leftCategoriesOrThreshold', cut, 'numCategories', -1)) AS nodeData""")


def fit_forest(estimator, rows: DataFrame):
    """Fit a ``RandomForestClassifier`` or ``RandomForestRegressor`` with its settings for trees, leaf size, depth, bins (up to 255), features and seed.

    Features count as numbers; the bags are drawn with replacement.
    """
    spark = rows.sparkSession
    # A model of one node knows the classes and features; its stored form takes the trees.
    root = estimator.copy({estimator.maxDepth: 0, estimator.numTrees: 1}).fit(one_of_each(rows, estimator))
    features, classes = root.numFeatures, getattr(root, "numClasses", 0)
    tries = {"all": features, "sqrt": int(np.ceil(np.sqrt(features)))}[estimator.getFeatureSubsetStrategy()]
    growth = Growth(classes, tries, features, estimator.getMinInstancesPerNode(), estimator.getMaxDepth(), estimator.getSeed())
    cuts = cut_points(rows, features, estimator.getMaxBins())
    weight = estimator.getWeightCol() if estimator.isDefined("weightCol") else None
    trees = _grow_trees(binned_rows(rows, estimator.getLabelCol(), weight, cuts), rows.count(), estimator.getNumTrees(), growth)
    path, count = scratch_path(spark, "forest"), estimator.getNumTrees()
    root.save(f"{path}/root")
    about = json.loads(spark.read.text(f"{path}/root/metadata").first()[0])
    about["numTrees"] = count
    about["paramMap"] |= {"numTrees": count, "maxDepth": estimator.getMaxDepth()}
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(f"{path}/grown/metadata")
    tree = spark.read.parquet(f"{path}/root/treesMetadata")
    number, *others = tree.columns
    spark.range(count).select(F.col("id").cast("int").alias(number)).crossJoin(tree.select(*others)).write.parquet(f"{path}/grown/treesMetadata")
    _node_rows(trees, growth, cuts).write.parquet(f"{path}/grown/data")
    return type(root).load(f"{path}/grown")
