"""Boosted regression trees with early stopping on a validation split.

The model starts from a constant (the train mean, or the log odds) and adds one small tree
per round, fitted to what is left and weighted by the learning rate. After every round the
loss is taken over all rows of both splits; fitting stops when ``patience`` rounds brought
no improvement of the validation loss, and the trees up to the best round are kept.

Trees split at quantiles of the train rows. A tree grows level by level: every task sums
gradients by node, column and quantile over its own rows, and the best split of each node
is read from the sum over all tasks. With a leaf limit the most useful splits stay, which
are those that growing the best leaf first would make.

Rows are held in blocks of up to ``BLOCK_ROWS``. The rows of one block need no summing
across tasks, so a single task runs all rounds. More rows are spread over all cores: every
level is a Spark job that returns histograms, and the blocks stay on the executors with
their scores. Both ways run the same code and give the same trees.
"""

from __future__ import annotations

import logging
import math
import pickle
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# A block of this size takes some 60 MB. Its sums for one level take about as long as starting a Spark job.
BLOCK_ROWS = 1_000_000
# Rounds after which scores are taken anew from the stored rows, so that no lineage grows.
FRESH_ROUNDS = 50
# Gains that differ by less than this share are equal: sums depend on the order of their parts.
EQUAL = 1e-9
# Accuracy of the quantiles at which columns are cut; exact for up to half as many rows.
QUANTILE_ACCURACY = 100_000


@dataclass(frozen=True)
class BoostingSettings:
    """``max_leaves`` and ``max_depth`` limit a tree (None: no limit); ``leaf_penalty`` is an L1 penalty on leaf values."""

    step_size: float
    max_depth: int | None
    row_share: float = 1.0
    column_share: float = 1.0
    max_bins: int = 32
    max_iter: int = 1000
    patience: int = 100
    seed: int = 42
    max_leaves: int | None = None
    leaf_penalty: float = 0.0


# The CLV regressor, the depth-limited churn classifier, and the leaf-limited one.
CLV_SETTINGS = BoostingSettings(0.01, 8, 0.7, 0.9, 512, max_iter=5000, patience=1000, max_leaves=128)
CHURN_SETTINGS = BoostingSettings(0.01, 4, 0.6, 0.6, 256, max_iter=15_000, patience=100, leaf_penalty=1.0)
CHURN_HISTORY_SETTINGS = BoostingSettings(0.001, None, 1.0, 0.6, 255, max_iter=15_000, patience=100, max_leaves=40)


@dataclass
class Tree:
    """Nodes from the root on. Node i is a leaf if its feature is -1; else its children are left[i] and the next one."""

    feature: list[int] = field(default_factory=lambda: [-1])
    cut: list[float] = field(default_factory=lambda: [0])
    value: list[float] = field(default_factory=lambda: [0.0])
    left: list[int] = field(default_factory=lambda: [0])

    def split(self, node: int, feature: int, cut: float, values: tuple[float, float]) -> int:
        """Turn a leaf into a split and return its left child."""
        self.feature[node], self.cut[node], self.left[node] = feature, cut, len(self.feature)
        for part, new in ((self.feature, (-1, -1)), (self.cut, (0, 0)), (self.value, values), (self.left, (0, 0))):
            part.extend(new)
        return self.left[node]

    def compact(self) -> "Tree":
        """The tree without nodes that can't be reached any more."""
        kept = Tree(value=[self.value[0]])
        nodes = [(0, 0)]
        for old, new in nodes:
            if self.feature[old] >= 0:
                child = self.left[old]
                at = kept.split(new, self.feature[old], self.cut[old], (self.value[child], self.value[child + 1]))
                nodes += [(child, at), (child + 1, at + 1)]
        return kept

    def leaves(self, x: np.ndarray, node: np.ndarray | None = None) -> np.ndarray:
        return _leaves(x, *(np.array(part) for part in (self.feature, self.cut, self.left)), node)


@dataclass(frozen=True)
class Trees:
    """A start value and trees; row r of each array is tree r (see :class:`Tree`). Values are already weighted."""

    features: tuple[str, ...]
    start: float
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    left: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for feature, cut, value, left in zip(self.feature, self.cut, self.value, self.left):
            total += value[_leaves(x, feature, cut, left)]
        return total


def _leaves(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, left: np.ndarray, node: np.ndarray | None = None) -> np.ndarray:
    """The node where each row ends, from the root or from the ``node`` that it has reached."""
    node = np.zeros(len(x), dtype=np.int64) if node is None else node.copy()
    values, width = x.ravel(), x.shape[1]
    rows = np.nonzero(feature[node] >= 0)[0]
    at = node[rows]
    while len(rows):
        at = left[at] + (values[rows * width + feature[at]] > cut[at])
        node[rows] = at
        inner = feature[at] >= 0
        if not inner.all():
            rows, at = rows[inner], at[inner]
    return node


@dataclass
class Block:
    """Rows of one task: the quantile that each value lies in, the label, a hash, the split and the current score."""

    codes: np.ndarray
    y: np.ndarray
    key: np.ndarray
    held_out: np.ndarray
    score: np.ndarray

    def slopes(self, kind: str) -> tuple[np.ndarray, np.ndarray]:
        if kind == "regressor":
            return self.y - self.score, np.ones(len(self.y))
        p = 1 / (1 + np.exp(-self.score))
        return self.y - p, p * (1 - p)

    def drawn(self, turn: int, share: float) -> np.ndarray:
        """Train rows that take part in a round. The draw depends on the rows, not on their order or place."""
        if share >= 1:
            return ~self.held_out
        mixed = (self.key + np.uint64(turn * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
        return ~self.held_out & ((mixed >> np.uint64(11)) < share * 2.0**53)

    def grown(self, trees: list[Tree]) -> "Block":
        return Block(self.codes, self.y, self.key, self.held_out, self.score + sum(np.array(t.value)[t.leaves(self.codes)] for t in trees))

    def losses(self, kind: str) -> np.ndarray:
        """Summed squared error or log loss of the train and of the validation rows."""
        each = (self.y - self.score) ** 2 if kind == "regressor" else np.logaddexp(0, self.score) - self.y * self.score
        return np.array([each[~self.held_out].sum(), each[self.held_out].sum()])

    def sizes(self) -> np.ndarray:
        return np.array([(~self.held_out).sum(), self.held_out.sum(), self.y[~self.held_out].sum()], dtype=float)


class Drawn:
    """The rows of a block that take part in one round, with their slopes and the node that each has reached."""

    def __init__(self, block: Block, kind: str, columns: np.ndarray, turn: int, share: float):
        rows = np.nonzero(block.drawn(turn, share))[0]
        self.codes = block.codes[rows]
        self.by_column = np.ascontiguousarray(self.codes[:, columns].T)
        slope, curve = block.slopes(kind)
        # Without weights the rows are counted, as all curvatures of a regressor are 1.
        self.weights = (slope[rows], None if kind == "regressor" else curve[rows])
        self.node = np.zeros(len(rows), dtype=np.int64)

    def histogram(self, tree: Tree, level: list[int], bins: int) -> np.ndarray:
        """Sums of both slopes by node of ``level``, column and quantile."""
        self.node = tree.leaves(self.codes, self.node)
        place = np.full(len(tree.feature), -1)
        place[level] = np.arange(len(level))
        at = place[self.node]
        rows = slice(None) if (at >= 0).all() else np.nonzero(at >= 0)[0]
        first, weights = at[rows] * bins, [w if w is None else w[rows] for w in self.weights]
        sums = np.empty((2, len(level), len(self.by_column), bins))
        for i, codes in enumerate(self.by_column):
            cell = first + codes[rows]
            for total, w in zip(sums, weights):
                total[:, i] = np.bincount(cell, w, minlength=len(level) * bins).reshape(len(level), bins)
        return sums


class OneBlock:
    """All rows in the memory of this process."""

    def __init__(self, block: Block):
        self.block = block

    def total(self, part) -> np.ndarray:
        return part(self.block)

    def histogram(self, tree: Tree, level: list[int], bins: int, *draw) -> np.ndarray:
        if level == [0]:
            self.drawn = Drawn(self.block, *draw)
        return self.drawn.histogram(tree, level, bins)

    def grow(self, trees: list[Tree], part) -> np.ndarray:
        self.block = self.block.grown(trees[-1:])
        return part(self.block)


class ManyBlocks:
    """Blocks on the executors. A lost one is made anew from the stored rows and the trees so far."""

    def __init__(self, stored):
        self.stored = stored
        self.now = stored.persist(StorageLevel.MEMORY_AND_DISK)

    def total(self, part) -> np.ndarray:
        return self.now.map(part).treeReduce(np.add)

    def histogram(self, tree: Tree, level: list[int], bins: int, *draw) -> np.ndarray:
        return self.total(lambda b: Drawn(b, *draw).histogram(tree, level, bins))

    def grow(self, trees: list[Tree], part) -> np.ndarray:
        """Add the newest tree to the scores; the same job sums ``part`` over the blocks."""
        fresh = len(trees) % FRESH_ROUNDS == 0
        new, before = list(trees if fresh else trees[-1:]), self.now
        self.now = (self.stored if fresh else before).map(lambda b: b.grown(new)).persist(StorageLevel.MEMORY_AND_DISK)
        found = self.total(part)
        if before is not self.stored:
            before.unpersist()
        return found


def _shrunk(g: np.ndarray, penalty: float) -> np.ndarray:
    return np.sign(g) * np.maximum(np.abs(g) - penalty, 0) if penalty else g


def _grow(rows, kind: str, settings: BoostingSettings, columns: np.ndarray, bins: int, turn: int) -> Tree:
    """One tree of the splits that leave the least loss; cuts are places of quantiles."""
    tree, level, depth, share = Tree(), [0], 0, settings.row_share
    # What a split is worth: its gain, or that of the least useful split above it.
    worth: dict[int, float] = {}
    above = {0: math.inf}
    while level and (settings.max_depth is None or depth < settings.max_depth):
        g, h = rows.histogram(tree, level, bins, kind, columns, turn, share)
        if depth == 0 and not h.any():
            share = 1.0  # no row was drawn
            g, h = rows.histogram(tree, level, bins, kind, columns, turn, share)
        left_g, left_h = g.cumsum(2), h.cumsum(2)
        all_g, all_h = left_g[:, :1, -1:], left_h[:, :1, -1:]
        if depth == 0:
            tree.value[0] = float(settings.step_size * _shrunk(all_g, settings.leaf_penalty)[0, 0, 0] / max(all_h[0, 0, 0], 1e-9))
        right_g, right_h = all_g - left_g, all_h - left_h
        use = lambda g, h: _shrunk(g, settings.leaf_penalty) ** 2 / np.maximum(h, 1e-9)
        gain = use(left_g, left_h) + use(right_g, right_h)
        gain = np.where((left_h > 1e-9) & (right_h > 1e-9), gain - use(all_g, all_h), -np.inf).reshape(len(level), -1)
        least = 1e-12 + EQUAL * use(all_g, all_h).ravel()
        top = gain.max(1)
        children = []
        for i, node in enumerate(level):
            if top[i] > least[i]:
                at = int((gain[i] >= top[i] * (1 - EQUAL)).argmax())
                column, code = divmod(at, bins)
                sums = ((left_g[i, column, code], left_h[i, column, code]), (right_g[i, column, code], right_h[i, column, code]))
                values = tuple(float(settings.step_size * _shrunk(g, settings.leaf_penalty) / h) for g, h in sums)
                worth[node] = min(above[node], float(top[i]))
                child = tree.split(node, int(columns[column]), code, values)
                above[child] = above[child + 1] = worth[node]
                children.append((node, child))
        if settings.max_leaves and len(worth) >= settings.max_leaves:
            for node in sorted(worth, key=lambda n: (-worth[n], n))[settings.max_leaves - 1 :]:
                tree.feature[node] = -1
                del worth[node]
        level = [c for node, child in children if node in worth for c in (child, child + 1)]
        depth += 1
    return tree.compact()


def _boost(rows, kind: str, settings: BoostingSettings, n_columns: int, bins: int) -> tuple[list[Tree], list[np.ndarray], int, str]:
    """Trees, both losses of every round, the best round and what ended the fit."""
    sizes = rows.total(Block.sizes)[:2]
    random = np.random.default_rng(settings.seed)
    trees, curve, best, ended_by = [], [], 0, "limit"
    for turn in range(1, settings.max_iter + 1):
        columns = np.sort(random.choice(n_columns, max(1, round(settings.column_share * n_columns)), replace=False))
        trees.append(_grow(rows, kind, settings, columns, bins, turn + settings.seed))
        loss = rows.grow(trees, lambda b: b.losses(kind)) / sizes
        curve.append(np.sqrt(loss) if kind == "regressor" else loss)
        if not best or curve[-1][1] < curve[best - 1][1]:
            best = turn
        elif turn - best >= settings.patience:
            ended_by = "patience"
            break
    return trees, curve, best, ended_by


@dataclass(frozen=True)
class BoostedFit:
    model: Trees
    best_round: int
    ended_by: str
    train_curve: tuple[float, ...]
    validation_curve: tuple[float, ...]

    def curve_table(self, spark: SparkSession, metric: str) -> DataFrame:
        """The loss after every round, the round that was kept, and whether patience or the limit ended the fit."""
        curves = {"train": self.train_curve, "validation": self.validation_curve}
        rows = [(i, split, metric, v) for split, curve in curves.items() for i, v in enumerate(curve, start=1)]
        df = spark.createDataFrame(rows, "round INT, split STRING, metric STRING, value DOUBLE")
        return df.withColumns({"best_round": F.lit(self.best_round), "ended_by": F.lit(self.ended_by)})


def _blocks(edges: list[np.ndarray], start: float):
    """Gather the rows of a task into blocks."""

    def gathered(batches):
        parts, size = [], 0
        for rows in batches:
            x = rows.iloc[:, 3:].to_numpy(dtype=float)
            codes = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1).astype(np.int16)
            y = rows["_y"].to_numpy(dtype=float)
            parts.append((codes, y, rows["_key"].to_numpy().view(np.uint64), rows["_held_out"].to_numpy(dtype=bool), np.full(len(y), start)))
            size += len(y)
            if size >= BLOCK_ROWS:
                yield Block(*map(np.concatenate, zip(*parts)))
                parts, size = [], 0
        if parts:
            yield Block(*map(np.concatenate, zip(*parts)))

    return gathered


def fit_early_stopped(
    kind: str, train: DataFrame, validation: DataFrame, features: list[str], label: str, settings: BoostingSettings
) -> BoostedFit:
    """Add trees until the validation loss stops improving; keep those up to the best round."""
    columns = [F.col(c).cast("double").alias(c) for c in features]
    chosen = lambda df, held_out: df.select(
        F.col(label).cast("double").alias("_y"), F.xxhash64(*features, label).alias("_key"), F.lit(held_out).alias("_held_out"), *columns
    )
    places = [i / settings.max_bins for i in range(1, settings.max_bins)]
    cuts = [F.percentile_approx(c, places, QUANTILE_ACCURACY).alias(f"q{i}") for i, c in enumerate(features)]
    known = chosen(train, False).agg(F.count("*").alias("n"), F.avg("_y").alias("mean"), *cuts).first()
    held_out = validation.count()
    if not known["n"] or not held_out:
        raise ValueError("boosted trees need train and validation rows")
    share = min(max(known["mean"], 1e-6), 1 - 1e-6)
    start = known["mean"] if kind == "regressor" else math.log(share / (1 - share))
    edges = [np.unique(known[f"q{i}"]) for i in range(len(features))]
    bins = max(map(len, edges)) + 1

    both = chosen(train, False).unionByName(chosen(validation, True))
    tasks = -(-(known["n"] + held_out) // BLOCK_ROWS)
    gathered = _blocks(edges, start)
    if tasks == 1:

        def fitted(batches):
            whole = reduce(lambda a, b: Block(*(np.concatenate(p) for p in zip(vars(a).values(), vars(b).values()))), gathered(batches))
            yield pd.DataFrame({"fit": [pickle.dumps(_boost(OneBlock(whole), kind, settings, len(features), bins))]})

        trees, curve, best, ended_by = pickle.loads(both.repartition(1).mapInPandas(fitted, "fit binary").first()["fit"])
    else:
        tasks = max(tasks, both.sparkSession.sparkContext.defaultParallelism)
        stored = both.repartition(tasks).mapInPandas(lambda batches: (pd.DataFrame({"b": [pickle.dumps(b)]}) for b in gathered(batches)), "b binary")
        rows = ManyBlocks(stored.rdd.map(lambda r: pickle.loads(r["b"])))
        trees, curve, best, ended_by = _boost(rows, kind, settings, len(features), bins)
        rows.now.unpersist()
        rows.stored.unpersist()
    train_curve, validation_curve = (tuple(float(v) for v in losses) for losses in zip(*curve))
    log.info("boosting: best round %d of %d, ended by %s (validation loss %.6f)", best, len(trees), ended_by, validation_curve[best - 1])
    return BoostedFit(_model(tuple(features), start, trees[:best], edges), best, ended_by, train_curve, validation_curve)


def _model(features: tuple[str, ...], start: float, trees: list[Tree], edges: list[np.ndarray]) -> Trees:
    """The trees in arrays, with values for cuts instead of places of quantiles."""
    shape = (len(trees), max(len(t.feature) for t in trees))
    feature, cut, value, left = np.full(shape, -1), np.zeros(shape), np.zeros(shape), np.zeros(shape, dtype=int)
    for i, t in enumerate(trees):
        n = len(t.feature)
        feature[i, :n], value[i, :n], left[i, :n] = t.feature, t.value, t.left
        cut[i, :n] = [edges[f][int(c)] if f >= 0 else 0.0 for f, c in zip(t.feature, t.cut)]
    return Trees(features, start, feature, cut, value, left)


def predict(model: Trees, df: DataFrame, keep: list[str], name: str, kind: str) -> DataFrame:
    """Predicted value, or probability for a classifier, of every row."""

    @F.pandas_udf("double")
    def scored(rows: pd.DataFrame) -> pd.Series:
        score = model.score(rows.to_numpy(dtype=float))
        return pd.Series(score if kind == "regressor" else 1 / (1 + np.exp(-score)))

    return df.select(*keep, scored(F.struct(*model.features)).alias(name))


def save(model: Trees, path: str) -> None:
    """One row per tree; row 0 holds the start value and the feature names."""
    parts = (model.feature, model.cut, model.value, model.left)
    rows = [(0, [], [], [model.start], [], list(model.features))]
    rows += [(i, *(p.tolist() for p in tree), None) for i, tree in enumerate(zip(*parts), start=1)]
    schema = "tree INT, feature ARRAY<INT>, cut ARRAY<DOUBLE>, value ARRAY<DOUBLE>, left ARRAY<INT>, names ARRAY<STRING>"
    SparkSession.active().createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


def load(path: str) -> Trees:
    first, *trees = SparkSession.active().read.parquet(path).orderBy("tree").collect()
    return Trees(tuple(first["names"]), first["value"][0], *(np.array([t[part] for t in trees]) for part in ("feature", "cut", "value", "left")))
