"""Boosted trees with second-order gains, many models grown together.

Features are cut into at most BINS bins once. The levels of a tree are grown from sums of gradients per
node, feature and bin. Over a large table, one Spark job sums up the next level of every model, and only
sums reach the driver. Over a small one, tasks grow whole models: the start of a job takes longer than its sums.

Gradients are whole multiples of 1 / UNIT. Their sums are exact in any order, so a model doesn't depend
on how the rows are dealt out over a cluster."""

import gc
import heapq
import uuid
from collections.abc import Generator, Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.session import ship_package, stage_path, stage_root
from flowguard.stages import remove_made

BINS, UNIT = 64, 2.0**20
#: Rows of a table up to which a task grows whole models. They take 1 byte for each feature, and 1 to 3 more for groups of features.
FEW_ROWS = 524_288
#: Rows of one block.
BLOCK_ROWS = 65_536
#: Models that grow together over a large table, and nodes that one job sums up at most.
MODELS_TOGETHER, NODES_PER_JOB = 8, 1_024
#: Trees after which the margins of all rows are stored, so that a lost task repeats little work.
TREES_PER_SAVE = 20
#: Combinations of bins that features are counted by together, and rows that a node has on average when that pays.
CELLS, ROWS_OF_LARGE_NODES = 4_096, 1_024
#: Rows that are summed up at a time. Their number and second-order weights share one exact sum, in units of ONE_ROW.
ROWS_AT_ONCE, ONE_ROW = 65_536, 2.0**35

NODE_FIELDS = ["feature", "bin", "left", "right", "gain", "g", "h", "rows"]


class BoostSpec(NamedTuple):
    """Settings of one model. ``leaves`` limits a tree to its best leaves (0: no limit); ``l2`` shrinks
    leaf values; a leaf needs ``least_rows`` rows and the second-order weight ``least_weight``."""

    features: tuple[str, ...]
    trees: int = 200
    depth: int = 6
    rate: float = 0.3
    leaves: int = 0
    l2: float = 1.0
    least_rows: int = 1
    least_weight: float = 1.0


class Tree:
    """Nodes in parallel arrays; ``feature`` is -1 at leaves, which lead to themselves."""

    def __init__(self, **fields):
        self.__dict__.update(fields)

    @classmethod
    def root(cls, rows: int):
        return cls(**{k: np.array([v]) for k, v in zip(NODE_FIELDS, (-1, 0, 0, 0, 0.0, 0.0, 0.0, float(rows)))})

    def leaf_of(self, bins: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """The leaf of each row below its node ``at`` (the root). ``bins`` holds one row per feature."""
        at, line = np.zeros(bins.shape[1], np.int64) if at is None else at, np.arange(bins.shape[1])
        while (self.feature[at] >= 0).any():
            at = np.where(bins[self.feature[at], line] <= self.bin[at], self.left[at], self.right[at])
        return at

    def split(self, nodes: np.ndarray, feature, last, gain, sides: np.ndarray) -> None:
        """Give each of ``nodes`` two leaves. ``sides`` (3, node, 2) has their gradients, weights and rows."""
        first = len(self.feature) + 2 * np.arange(len(nodes))
        for k, v in (("feature", feature), ("bin", last), ("gain", gain), ("left", first), ("right", first + 1)):
            getattr(self, k)[nodes] = v
        n = 2 * len(nodes)
        places = len(self.feature) + np.arange(n)
        for k, v in zip(NODE_FIELDS, (np.full(n, -1), np.zeros(n, int), places, places, np.zeros(n), *sides.reshape(3, n))):
            setattr(self, k, np.concatenate([getattr(self, k), v]))

    def best_leaves(self, leaves: int) -> None:
        """Keep the splits that growth by best leaf makes: always the open one of the largest gain."""
        kept, open_ = set(), [(-self.gain[0], 0)]
        while open_ and len(kept) < leaves - 1:
            _, i = heapq.heappop(open_)
            if self.feature[i] >= 0:
                kept.add(i)
                for child in (int(self.left[i]), int(self.right[i])):
                    heapq.heappush(open_, (-self.gain[child], child))
        cut = np.array([i not in kept for i in range(len(self.feature))])
        self.feature[cut] = -1
        self.left[cut] = self.right[cut] = np.flatnonzero(cut)

    def values(self, spec: BoostSpec) -> np.ndarray:
        return -spec.rate * self.g / np.maximum(self.h + spec.l2, 1e-12)


def best_splits(sums: np.ndarray, spec: BoostSpec):
    """The best split of each node from ``sums`` (3, node, feature, bin) of gradients, second-order
    weights and rows: feature, last bin to the left, gain, and the sums of the left side. Of equal
    gains the first feature's lowest bin counts. A gain of 0 means that no split is allowed."""
    left = sums.cumsum(axis=3)[..., :-1]
    total = sums[:, :, :1].sum(axis=3, keepdims=True)
    right = total - left

    def worth(side):
        return side[0] ** 2 / np.maximum(side[1] + spec.l2, 1e-12)

    allowed = np.minimum(left[1], right[1]) >= spec.least_weight
    allowed &= np.minimum(left[2], right[2]) >= spec.least_rows
    gain = np.where(allowed, worth(left) + worth(right) - worth(total), 0.0).reshape(sums.shape[1], -1)
    best = gain.argmax(axis=1)
    nodes = np.arange(len(best))
    return best // left.shape[3], best % left.shape[3], np.maximum(gain[nodes, best], 0.0), left.reshape(3, len(best), -1)[:, nodes, best]


class Joined(NamedTuple):
    """Features whose bins are counted together. ``cells`` numbers each row's combination of their bins,
    the first feature's bin being the most significant one."""

    features: list[int]
    widths: list[int]
    cells: np.ndarray


def join_features(bins: np.ndarray, most: int) -> list[Joined]:
    """All features in groups whose bins have ``most`` combinations or fewer, so that one pass over the rows
    serves several features. Features with few bins, such as indicators, share a group with many others."""
    widths, groups = bins.max(axis=1, initial=0).astype(int) + 1, [[]]
    for f in np.argsort(widths, kind="stable").tolist():
        if groups[-1] and np.prod(widths[[*groups[-1], f]]) > most:
            groups.append([])
        groups[-1].append(f)
    joined = []
    for own in groups:
        cells = bins[own[0]].astype(np.uint16)
        for f in own[1:]:
            cells *= np.uint16(widths[f])
            cells += bins[f]
        joined.append(Joined(own, widths[own].tolist(), cells))
    return joined


def sum_rows(few: list[Joined], many: list[Joined], rows: np.ndarray, sizes: np.ndarray, g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Gradients, weights and rows for each node, feature and bin. ``rows`` lists the first node's rows, then
    the next one's, ``sizes`` says how many each has. Small nodes are summed up in groups of ``few``
    combinations, large ones in groups of ``many``."""
    found = np.zeros((3, len(sizes), sum(len(x.features) for x in few), BINS))
    node = np.repeat(np.arange(len(sizes)), sizes)
    for start in range(0, len(rows), ROWS_AT_ONCE):
        part = slice(start, start + ROWS_AT_ONCE)
        own, (low, high) = rows[part], node[part][[0, -1]]
        nodes, weights, both = high - low + 1, g[own], h[own] + ONE_ROW
        for x in many if len(own) >= ROWS_OF_LARGE_NODES * nodes else few:
            width = int(np.prod(x.widths))
            cells = (node[part] - low) * width + x.cells.take(own)
            sums = np.stack([np.bincount(cells, v, nodes * width) for v in (weights, both)])
            for f, n in zip(x.features, x.widths):
                sums = sums.reshape(2, nodes, n, -1)
                gradient, packed = sums.sum(axis=3)
                counted = np.floor(packed / ONE_ROW)
                found[:, low:high + 1, f, :n] += gradient, packed - counted * ONE_ROW, counted
                sums = sums.sum(axis=2)
    found[:2] /= UNIT
    return found


def node_sums(bins: np.ndarray, node: np.ndarray, g: np.ndarray, h: np.ndarray, nodes: int) -> np.ndarray:
    """Gradients, weights and rows for each node, feature and bin. ``bins`` holds one row per feature;
    rows with a negative ``node`` are left out."""
    rows = np.flatnonzero(node >= 0)
    rows = rows[np.argsort(node[rows].astype(np.int16), kind="stable")]
    return sum_rows(join_features(bins, BINS), join_features(bins, CELLS), rows, np.bincount(node[rows], minlength=nodes), g, h)


def gradients(margins: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p = 1 / (1 + np.exp(-margins))
    return np.rint((p - labels) * UNIT), np.rint(p * (1 - p) * UNIT)


def growth(spec: BoostSpec, rows: int) -> Generator[tuple[Tree, np.ndarray], np.ndarray, Tree]:
    """Grow a tree level by level. It asks for the sums of some leaves, as (tree, leaves), and returns the
    tree. Only the smaller of two siblings is asked for; the other one has the rest of their parent."""
    tree, level = Tree.root(rows), np.array([0])
    sums = yield tree, level
    tree.g, tree.h = (s[0, 0].sum(keepdims=True) for s in sums[:2])
    for depth in range(1, spec.depth + 1):
        feature, last, gain, left = best_splits(sums, spec)
        split = np.flatnonzero(gain > 0)
        right = sums[:, split, 0].sum(axis=2) - left[:, split]
        tree.split(level[split], feature[split], last[split], gain[split], np.stack([left[:, split], right], axis=2))
        if spec.leaves:  # a split that is not among the best now won't be when there are more
            tree.best_leaves(spec.leaves)
        split = split[tree.feature[level[split]] >= 0]
        children = np.stack([tree.left[level[split]], tree.right[level[split]]], axis=1)
        large = (tree.h[children] >= 2 * spec.least_weight) & (tree.rows[children] >= 2 * spec.least_rows)  # the others can't be split again
        split, children, large = (x[large.any(axis=1)] for x in (split, children, large))
        if depth == spec.depth or not len(split):
            break
        pair, small = np.arange(len(split)), tree.rows[children].argmin(axis=1)
        found = yield tree, children[pair, small]
        both = np.empty((3, len(split), 2, *sums.shape[2:]))
        both[:, pair, small], both[:, pair, 1 - small] = found, sums[:, split] - found
        level, sums = children[large], both[:, large]
    return tree


class BoostedModel:
    """A fitted model: ``base`` plus the leaf values of all trees is the margin, its logistic the score."""

    def __init__(self, features, base: float, nodes: pd.DataFrame):
        self.features, self.base, self.nodes = list(features), base, nodes
        self.trees = [tuple(t[k].to_numpy() for k in ("feature", "threshold", "left", "right", "value")) for _, t in nodes.groupby("tree")]

    def margins(self, x: np.ndarray) -> np.ndarray:
        """``x`` holds one row per feature. Missing values count as 0."""
        x, line = np.nan_to_num(x, posinf=np.inf, neginf=-np.inf), np.arange(x.shape[1])
        total = np.full(x.shape[1], self.base)
        for feature, threshold, left, right, value in self.trees:
            at = np.zeros(x.shape[1], np.int64)
            while (feature[at] >= 0).any():
                at = np.where(x[feature[at], line] <= threshold[at], left[at], right[at])
            total += value[at]
        return total

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Attack probabilities."""
        return 1 / (1 + np.exp(-self.margins(x)))

    def save(self, spark: SparkSession, path: str) -> None:
        table = self.nodes.assign(base=self.base, features=",".join(self.features))
        spark.createDataFrame(table).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str):
        nodes = spark.read.parquet(path).toPandas().sort_values(["tree", "node"], ignore_index=True)
        return cls(nodes["features"][0].split(","), float(nodes["base"][0]), nodes.drop(columns=["base", "features"]))


def bin_bounds(rows: DataFrame, features) -> dict[str, np.ndarray]:
    """Upper bounds of the bins of each feature, the last bin excepted, at its approximate quantiles."""
    probs = F.lit([i / (BINS - 1) for i in range(BINS)])
    found = rows.agg(*[F.percentile_approx(F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)), probs, 20 * BINS).alias(c)
                       for c in features]).first()
    return {c: np.unique(found[c] or [0.0])[:-1] for c in features}


def pack_blocks(rows: DataFrame, label: str, bounds: dict[str, np.ndarray], blocks: int) -> DataFrame:
    """The rows as ``blocks`` blocks or more of bins, one feature after the other, and labels."""
    names = list(bounds)

    def run(batches):
        held, labels = [], []

        def block():
            found = pa.RecordBatch.from_pydict({"bins": [np.concatenate(held, axis=1).tobytes()], "labels": [np.concatenate(labels).tobytes()]})
            held.clear(), labels.clear()
            return found

        for batch in batches:
            x = [np.nan_to_num(batch[c].to_numpy(zero_copy_only=False).astype(float), posinf=np.inf, neginf=-np.inf) for c in names]
            held.append(np.stack([np.searchsorted(bounds[c], v, side="left") for c, v in zip(names, x)]).astype(np.uint8))
            labels.append(batch["_label"].to_numpy(zero_copy_only=False).astype(np.uint8))
            if sum(map(len, labels)) >= BLOCK_ROWS:
                yield block()
        if any(map(len, labels)):
            yield block()

    table = rows.select(F.col(label).cast("int").alias("_label"), *[F.col(c).cast("double").alias(c) for c in names])
    return table.repartition(blocks).mapInArrow(run, "bins binary, labels binary")


def _arrays(row) -> tuple[np.ndarray, np.ndarray]:
    labels = np.frombuffer(row["labels"], np.uint8)
    return np.frombuffer(row["bins"], np.uint8).reshape(-1, len(labels)), labels


def part_rows(tree: Tree, bins: np.ndarray, held: dict[int, np.ndarray], parents: dict[int, int]) -> None:
    """Hand the rows that ``held`` lists for nodes with a split to their children, down to the leaves.
    ``parents`` notes where they came from."""
    waiting = [i for i in held if tree.feature[i] >= 0]
    while waiting:
        i = waiting.pop()
        rows, left, right = held.pop(i), int(tree.left[i]), int(tree.right[i])
        first = bins[tree.feature[i]].take(rows) <= tree.bin[i]
        held[left], held[right] = rows[first], rows[~first]
        parents[left] = parents[right] = i
        waiting += [child for child in (left, right) if tree.feature[child] >= 0]


def grow_model(bins: np.ndarray, labels: np.ndarray, spec: BoostSpec, base: float) -> list[Tree]:
    """All trees of a model from rows that one task holds."""
    margins, trees = np.full(len(labels), base), []
    few, many = join_features(bins, BINS), join_features(bins, CELLS)
    for _ in range(spec.trees):
        (g, h), steps = gradients(margins, labels), growth(spec, len(labels))
        held, parents = {0: np.arange(len(labels))}, {}
        try:
            tree, nodes = next(steps)
            while True:
                part_rows(tree, bins, held, parents)
                own = [held[i] for i in nodes.tolist()]
                tree, nodes = steps.send(sum_rows(few, many, np.concatenate(own), np.array([len(x) for x in own]), g, h))
        except StopIteration as end:
            trees.append(end.value)
        part_rows(trees[-1], bins, held, parents)
        values = trees[-1].values(spec)
        for i, rows in held.items():
            leaf = i
            while i in parents:  # a split that was given up later has left its rows with nodes below the leaf
                i = parents[i]
                leaf = i if trees[-1].feature[i] < 0 else leaf
            margins[rows] += values[leaf]
    return trees


def grow_apart(blocks: RDD, specs: list[BoostSpec], columns: list[np.ndarray], base: float) -> list[list[Tree]]:
    """The trees of each model. Every task gets all blocks and some of the models."""
    tasks = min(len(specs), 4 * blocks.context.defaultParallelism)

    def run(task: int, found: Iterable) -> Iterable:
        bins, labels = (np.concatenate(x, axis=-1) for x in zip(*(block for _, block in found)))
        return ((m, grow_model(bins[columns[m]], labels, specs[m], base)) for m in range(task, len(specs), tasks))

    copies = blocks.flatMap(lambda block: ((task, block) for task in range(tasks))).partitionBy(tasks, int)
    grown = dict(copies.mapPartitionsWithIndex(run).collect())
    return [grown[m] for m in range(len(specs))]


def filled_cells(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cells of ``sums`` (3, node, feature, bin) that have rows, and their three sums."""
    flat = sums.reshape(3, -1)
    cells = np.flatnonzero(flat[2]).astype(np.int32)
    return cells, flat[:, cells]


def _sum_up(state: RDD, asked: dict[int, tuple[Tree, np.ndarray]], columns: list[np.ndarray]) -> dict[int, np.ndarray]:
    """The sums of the nodes that each model asks for. A job takes NODES_PER_JOB of them at most."""

    def run(blocks: Iterable) -> Iterable:
        if not gc.get_freeze_count():  # a worker looks for garbage after every task, and need not search all modules each time
            gc.freeze()
        totals = {}
        for bins, labels, margins in blocks:
            for m, (tree, nodes) in part.items():
                own = bins[columns[m]]
                place = np.full(len(tree.rows), -1)
                place[nodes] = np.arange(len(nodes))
                totals[m] = totals.get(m, 0) + node_sums(own, place[tree.leaf_of(own)], *gradients(margins[m], labels), len(nodes))
        return [(m, filled_cells(x)) for m, x in totals.items()]

    found, waiting = {m: [] for m in asked}, {m: nodes for m, (_, nodes) in asked.items()}
    while waiting:
        part, room = {}, NODES_PER_JOB
        for m, nodes in list(waiting.items()):
            if room:
                part[m], waiting[m] = (asked[m][0], nodes[:room]), nodes[room:]
                room -= len(part[m][1])
        waiting = {m: nodes for m, nodes in waiting.items() if len(nodes)}
        sums = {m: np.zeros((3, len(nodes) * len(columns[m]) * BINS)) for m, (_, nodes) in part.items()}
        for m, (cells, x) in state.mapPartitions(run).collect():
            sums[m][:, cells] += x
        for m, x in sums.items():
            found[m].append(x.reshape(3, -1, len(columns[m]), BINS))
    return {m: np.concatenate(x, axis=1) for m, x in found.items()}


def _add_trees(state: RDD, grown: dict[int, Tree], specs: list[BoostSpec], columns: list[np.ndarray]) -> RDD:
    values = {m: tree.values(specs[m]) for m, tree in grown.items()}

    def add(block):
        bins, labels, margins = block
        margins = margins.copy()
        for m, tree in grown.items():
            margins[m] += values[m][tree.leaf_of(bins[columns[m]])]
        return bins, labels, margins

    return state.map(add).persist(StorageLevel.MEMORY_AND_DISK)


def grow_together(spark: SparkSession, blocks: RDD, specs: list[BoostSpec], columns: list[np.ndarray], base: float, rows: int) -> list[list[Tree]]:
    """The trees of each model. Every job sums up the next level of all models over the blocks."""
    state = blocks.map(lambda block: (*block, np.full((len(specs), len(block[1])), base))).persist(StorageLevel.MEMORY_AND_DISK)
    trees, old, saved = [[] for _ in specs], None, None
    for i in range(max(s.trees for s in specs)):
        steps = {m: growth(s, rows) for m, s in enumerate(specs) if i < s.trees}
        asked, grown = {m: next(x) for m, x in steps.items()}, {}
        while asked:
            sums, asked = _sum_up(state, asked, columns), {}
            for m, x in sums.items():
                try:
                    asked[m] = steps[m].send(x)
                except StopIteration as end:
                    grown[m] = end.value
            if old:
                old.unpersist()
                old = None
        for m, tree in grown.items():
            trees[m].append(tree)
        if i and i % TREES_PER_SAVE == 0:  # this state has been stored by its first job
            if saved:
                remove_made(spark, saved)
            saved = state.getCheckpointFile()
        old, state = state, _add_trees(state, grown, specs, columns)
        if (i + 1) % TREES_PER_SAVE == 0:
            state.checkpoint()
    for x in (old, state):
        x.unpersist()
    if saved:
        remove_made(spark, saved)
    return trees


def fit_boosted(rows: DataFrame, label: str, specs: list[BoostSpec]) -> list[BoostedModel]:
    """Fit one model for each of ``specs`` on the same rows. Rows without a label are left out; a
    missing feature value counts as 0. Without any rows, a model scores 0.5 everywhere."""
    spark = rows.sparkSession
    ship_package(spark)
    names = sorted({f for s in specs for f in s.features})
    rows = rows.filter(F.col(label).isNotNull())
    bounds = bin_bounds(rows, names)
    size = rows.agg(F.count("*").alias("rows"), F.sum(F.col(label).cast("double")).alias("ones")).first()
    share = ((size["ones"] or 0) + 0.5) / (size["rows"] + 1)
    base = float(np.log(share / (1 - share)))
    if not size["rows"]:
        return [BoostedModel(s.features, base, _table(0, Tree.root(0), s, bounds, [0])) for s in specs]
    # a feature with a single bin can't split anything
    used = [[i for i, f in enumerate(s.features) if len(bounds[f])] or [0] for s in specs]
    columns = [np.array([names.index(s.features[i]) for i in own]) for s, own in zip(specs, used)]
    tasks = spark.sparkContext.defaultParallelism
    packed = pack_blocks(rows, label, bounds, max(-(-size["rows"] // BLOCK_ROWS), min(tasks, -(-size["rows"] // 4096))))
    if size["rows"] <= FEW_ROWS:
        trees = grow_apart(packed.rdd.map(_arrays), specs, columns, base)
    else:
        stage_root(spark)  # for the checkpoints
        path, trees = stage_path(spark, "boosting", uuid.uuid4().hex), []
        packed.write.parquet(path)
        blocks = spark.read.schema(packed.schema).parquet(path).rdd.map(_arrays)
        for i in range(0, len(specs), MODELS_TOGETHER):
            own = slice(i, i + MODELS_TOGETHER)
            trees += grow_together(spark, blocks, specs[own], columns[own], base, size["rows"])
        remove_made(spark, path)
    return [BoostedModel(s.features, base, pd.concat([_table(i, tree, s, bounds, own) for i, tree in enumerate(grown)], ignore_index=True))
            for s, own, grown in zip(specs, used, trees)]


def _table(number: int, tree: Tree, spec: BoostSpec, bounds: dict[str, np.ndarray], used: list[int]) -> pd.DataFrame:
    """The nodes of a tree, with thresholds in place of bins. Its features are numbered as in ``used``."""
    feature = np.where(tree.feature >= 0, np.array(used)[tree.feature], -1)
    limits = [bounds[spec.features[f]][b] if f >= 0 else 0.0 for f, b in zip(feature, tree.bin)]
    return pd.DataFrame({"tree": number, "node": np.arange(len(feature)), "feature": feature, "threshold": np.array(limits, float),
                         "left": tree.left, "right": tree.right, "value": tree.values(spec), "cover": tree.rows})
