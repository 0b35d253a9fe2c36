"""Deep entropy forests, grown by all workers where nodes are large and in one task each where they are small.

A deep tree has about as many nodes as rows, nearly all of them with few rows.  To summarize
each of them over the whole table takes time and traffic that grow with rows times nodes.
Here only nodes of more than ``TASK_ROWS`` rows are summarized over the table.  The rows of a smaller
node meet in one task, which grows the rest of its branch.  The result is a forest model of ``pyspark.ml``.

The rows that a tree sees depend on their values and the seed alone, not on partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.session import Scratch

TASK_ROWS = 1 << 15
BINS = 32
QUANTILE_ERROR = 0.0005
#: A bootstrap sample holds a row k times with the probability of k in a Poisson distribution of mean 1.
REPEATS = np.cumsum(np.exp(-1) / np.cumprod([1, 1, 2, 3, 4, 5, 6, 7, 8])).tolist()
BRANCHES = "tree int, root int, id int, stats array<double>, gain double, left int, right int, feature int, threshold double"


@dataclass
class Node:
    """Rows by class, and where a split sends them: to ``left`` if the bin of ``feature`` is at most ``cut``."""

    stats: np.ndarray
    depth: int
    final: bool = False
    gain: float = -1.0
    left: int = -1
    right: int = -1
    feature: int = -1
    cut: int = -1


@dataclass
class Rules:
    """What limits the trees."""

    classes: int
    features: int
    tried: int
    min_rows: int
    max_depth: int
    seed: int

    def node(self, stats: np.ndarray, depth: int) -> Node:
        return Node(stats, depth, depth >= self.max_depth or stats.sum() < 2 * self.min_rows or stats.max() == stats.sum())

    def draws(self, tree: int, node: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**63, tree, node])

    def some_features(self, draws: np.random.Generator) -> np.ndarray:
        return draws.permutation(self.features)[: self.tried]

    def tally(self, bins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Rows by feature, bin and class."""
        n = bins.shape[1]
        cells = (np.arange(n) * BINS + bins) * self.classes + labels[:, None]
        return np.bincount(cells.ravel(), np.repeat(weights, n), n * BINS * self.classes).reshape(n, BINS, self.classes)

    def best_split(self, tally: np.ndarray) -> tuple[int, int, float, np.ndarray] | None:
        """(place of the feature, cut, gain, rows on the left) of the split that lowers entropy most."""
        left = tally.cumsum(1)
        total = left[0, -1]
        right = total - left
        sizes = left.sum(2), right.sum(2)
        bits = _x_log_x(sizes[0]) + _x_log_x(sizes[1]) - _x_log_x(left).sum(2) - _x_log_x(right).sum(2)
        gain = entropy(total) - bits / total.sum()
        gain[np.minimum(*sizes) < self.min_rows] = -1
        place, cut = np.unravel_index(gain.argmax(), gain.shape)
        return (int(place), int(cut), float(gain[place, cut]), left[place, cut]) if gain[place, cut] > 1e-12 else None

    def split(self, nodes: list[Node], node: Node, feature: int, cut: int, gain: float, left: np.ndarray) -> None:
        node.feature, node.cut, node.gain, node.left, node.right = feature, cut, gain, len(nodes), len(nodes) + 1
        nodes += [self.node(left, node.depth + 1), self.node(node.stats - left, node.depth + 1)]


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log2(np.maximum(x, 1))


def entropy(stats: np.ndarray) -> float:
    n = stats.sum()
    return float((_x_log_x(n) - _x_log_x(stats).sum()) / n) if n else 0.0


def grow(bins: np.ndarray, labels: np.ndarray, weights: np.ndarray, depth: int, rules: Rules, draws: np.random.Generator) -> list[Node]:
    """The branch below a node with these rows; children come after their parents."""
    nodes, rows = [rules.node(np.bincount(labels, weights, rules.classes), depth)], [np.arange(len(labels))]
    for at, node in enumerate(nodes):
        own, rows[at] = rows[at], None
        found = None
        if not node.final:
            features = rules.some_features(draws)
            found = rules.best_split(rules.tally(bins[np.ix_(own, features)], labels[own], weights[own]))
        if found:
            rules.split(nodes, node, int(features[found[0]]), *found[1:])
            left = bins[own, node.feature] <= node.cut
            rows += [own[left], own[~left]]
    return pruned(nodes)


def pruned(nodes: list[Node]) -> list[Node]:
    """``nodes`` without pairs of leaves that predict the same class."""
    for node in reversed(nodes):
        if node.left >= 0:
            pair = nodes[node.left], nodes[node.right]
            if all(child.left < 0 for child in pair) and pair[0].stats.argmax() == pair[1].stats.argmax():
                node.left = node.right = node.feature = node.cut = -1
                node.gain = -1.0
    kept = [nodes[0]]
    for node in kept:
        if node.left >= 0:
            children = [nodes[node.left], nodes[node.right]]
            node.left, node.right = len(kept), len(kept) + 1
            kept += children
    return kept


def leaves(nodes: list[Node], bins: np.ndarray) -> np.ndarray:
    """The leaf of each row."""
    at = np.zeros(len(bins), np.int64)
    for place, node in enumerate(nodes):
        if node.left >= 0:
            here = np.flatnonzero(at == place)
            at[here] = np.where(bins[here, node.feature] <= node.cut, node.left, node.right)
    return at


def _unpack(bins: pa.Array | pd.Series) -> np.ndarray:
    values = bins.to_pylist() if isinstance(bins, pa.Array) else bins
    return np.frombuffer(b"".join(values), np.uint8).reshape(len(bins), -1)


def binned(rows: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """(label, weights, bins) of ``rows`` (label, weights, x): a byte per feature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(edges))
            bins = np.stack([np.searchsorted(cuts, x[:, i]) for i, cuts in enumerate(edges)], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([row.tobytes() for row in bins], pa.binary())], ["label", "weights", "bins"])

    return rows.select("label", "weights", "x").mapInArrow(run, "label int, weights array<int>, bins binary")


def split_large(rows: DataFrame, n_trees: int, rules: Rules) -> list[list[Node]]:
    """The top of each tree, down to nodes of at most ``TASK_ROWS`` rows."""
    stats = np.zeros((n_trees, rules.classes))
    for row in rows.select("label", F.posexplode("weights").alias("tree", "n")).groupBy("tree", "label").agg(F.sum("n").alias("n")).collect():
        stats[row.tree, row.label] = row.n
    trees = [[rules.node(own, 0)] for own in stats]
    while large := [(t, at) for t, nodes in enumerate(trees) for at, node in enumerate(nodes) if node.left < 0 and not node.final and node.stats.sum() > TASK_ROWS]:

        def tallies(batches: Iterator[pa.RecordBatch], large: list = large) -> Iterator[pa.RecordBatch]:
            sums = {}
            for batch in batches:
                labels, bins = batch.column(0).to_numpy(), _unpack(batch.column(2))
                weights = batch.column(1).flatten().to_numpy().reshape(len(bins), -1)
                at = {t: leaves(trees[t], bins) for t in {t for t, _ in large}}
                for t, place in large:
                    own = np.flatnonzero((at[t] == place) & (weights[:, t] > 0))
                    features = rules.some_features(rules.draws(t, place))
                    sums[t, place] = sums.get((t, place), 0) + rules.tally(bins[np.ix_(own, features)], labels[own], weights[own, t])
            if sums:
                places = np.array(list(sums), np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(places[:, 0]), pa.array(places[:, 1]), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["tree", "node", "tally"])

        def choose(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
            tally = sum(np.frombuffer(part) for part in parts["tally"]).reshape(-1, BINS, rules.classes)
            found = rules.best_split(tally)
            if not found:
                return pd.DataFrame([[*key, -1, -1, -1.0, []]])
            return pd.DataFrame([[*key, int(rules.some_features(rules.draws(*key))[found[0]]), *found[1:]]])

        found = rows.mapInArrow(tallies, "tree int, node int, tally binary").groupBy("tree", "node").applyInPandas(choose, "tree int, node int, feature int, cut int, gain double, left array<double>")
        for row in sorted(found.collect()):
            node = trees[row.tree][row.node]
            if row.feature < 0:
                node.final = True
            else:
                rules.split(trees[row.tree], node, row.feature, row.cut, row.gain, np.array(row.left))
    return trees


def branches(rows: DataFrame, trees: list[list[Node]], edges: list[np.ndarray], rules: Rules) -> DataFrame:
    """All nodes below the open leaves of ``trees``, numbered within their branch."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = _unpack(batch.column(2))
            weights = batch.column(1).flatten().to_numpy().reshape(len(bins), -1)
            for t, nodes in enumerate(trees):
                at = leaves(nodes, bins)
                own = np.flatnonzero((weights[:, t] > 0) & ~np.array([node.final for node in nodes])[at])
                columns = [np.full(len(own), t, np.int32), at[own].astype(np.int32), weights[own, t]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), batch.column(0).take(pa.array(own)), batch.column(2).take(pa.array(own))], ["tree", "root", "weight", "label", "bins"])

    def finish(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        top = trees[key[0]][key[1]]
        nodes = grow(_unpack(part["bins"]), part["label"].to_numpy(), part["weight"].to_numpy(), top.depth, rules, rules.draws(*key))
        return pd.DataFrame([(*key, at, node.stats, node.gain, node.left, node.right, node.feature, threshold(node, edges)) for at, node in enumerate(nodes)])

    n_open = sum(node.left < 0 and not node.final for nodes in trees for node in nodes)
    dealt = rows.mapInArrow(deal, "tree int, root int, weight int, label int, bins binary")
    return dealt.repartition(max(n_open, 1), "tree", "root").groupBy("tree", "root").applyInPandas(finish, BRANCHES)


def threshold(node: Node, edges: list[np.ndarray]) -> float | None:
    return float(edges[node.feature][node.cut]) if node.left >= 0 else None


def node_table(trees: list[list[Node]], below: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """The nodes of all trees as a saved forest model holds them."""
    spark, ends, shifts = below.sparkSession, [len(nodes) for nodes in trees], []
    for row in sorted(below.groupBy("tree", "root").count().collect()):
        shifts.append((row.tree, row.root, ends[row.tree] - 1))
        ends[row.tree] += row["count"] - 1
    grown = {shift[:2] for shift in shifts}
    top = [(t, at, at, node.stats.tolist(), node.gain, node.left, node.right, node.feature, threshold(node, edges)) for t, nodes in enumerate(trees) for at, node in enumerate(nodes) if (t, at) not in grown]
    moved = below.join(F.broadcast(spark.createDataFrame(shifts, "tree int, root int, shift int")), ["tree", "root"])
    nodes = moved.unionByName(spark.createDataFrame(top, BRANCHES).withColumn("shift", F.lit(0)))

    def place(name: str) -> Column:
        return F.when(F.col(name) > 0, F.col(name) + F.col("shift")).otherwise(F.col("root") if name == "id" else F.lit(-1)).cast("int")

    total = F.aggregate("stats", F.lit(0.0), lambda a, b: a + b)
    bits = F.aggregate("stats", F.lit(0.0), lambda a, b: a - F.when(b > 0, b / total * F.log2(b / total)).otherwise(0.0))
    split = F.struct(F.col("feature").alias("featureIndex"), F.array_compact(F.array("threshold")).alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories"))
    columns = {
        "id": place("id"),
        "prediction": (F.array_position("stats", F.array_max("stats")) - 1).cast("double"),
        "impurity": bits,
        "impurityStats": F.col("stats"),
        "rawCount": total.cast("long"),
        "gain": F.col("gain"),
        "leftChild": place("left"),
        "rightChild": place("right"),
        "split": split,
    }
    return nodes.select(F.col("tree").alias("treeID"), F.struct(*(column.alias(name) for name, column in columns.items())).alias("nodeData"))


class DeepForestClassifier(RandomForestClassifier):
    """``RandomForestClassifier`` with entropy and a number of features per split, for trees of any depth."""

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        # The roots alone: checks the labels, and is saved to receive the other nodes.
        model = RandomForestClassifier._fit(self.copy({self.maxDepth: 0}), dataset)
        rules = Rules(model.numClasses, model.numFeatures, int(self.getFeatureSubsetStrategy()), self.getMinInstancesPerNode(), self.getMaxDepth(), self.getSeed())
        trees = F.sequence(F.lit(0), F.lit(self.getNumTrees() - 1))
        drawn = F.transform(trees, lambda tree: F.pmod(F.xxhash64(F.lit(self.getSeed()), tree, "key"), F.lit(2**52)) / 2.0**52)

        def times(share: Column) -> Column:
            if not self.getBootstrap():
                return (share < self.getSubsamplingRate()).cast("int")
            return sum(((share >= limit).cast("int") for limit in REPEATS), F.lit(0))

        with Scratch(dataset.sparkSession, "forest") as tables:
            label, x = F.col(self.getLabelCol()).cast("int"), vector_to_array(self.getFeaturesCol())
            # The key is written, so that a row's values are hashed once and not again for each tree.
            key = F.xxhash64(*(label if name == self.getLabelCol() else name for name in dataset.columns))
            keyed = tables.table(dataset.select(label.alias("label"), key.alias("key"), x.alias("x")))
            values = keyed.select(*(F.col("x")[i].alias(f"x{i}") for i in range(rules.features)))
            edges = [np.unique(found) for found in values.approxQuantile(values.columns, (np.arange(1, BINS) / BINS).tolist(), QUANTILE_ERROR)]
            rows = tables.table(binned(keyed.withColumn("weights", F.transform(drawn, times)), edges))
            trees = split_large(rows, self.getNumTrees(), rules)
            below = tables.table(branches(rows, trees, edges, rules))
            path = tables.path()
            model.write().save(path)
            node_table(trees, below, edges).write.mode("overwrite").parquet(f"{path}/data")
            return self._copyValues(RandomForestClassificationModel.load(path))
