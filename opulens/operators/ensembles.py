"""Growing many boosted-tree ensembles together.

A settings search fits hundreds of ensembles on nearly the same rows.  Here all
of them are grown at once over the same binned blocks of rows, each block with
the current margins of a group of ensembles.  A task serves one block and one
group, so a small table still uses every core, and a large one is never
gathered.

Where the rows fill several blocks, one job per tree level sums the gradient
histograms of all ensembles over the blocks and hands back only the best
splits.  Rows of a single block need no exchange, so its tasks simply go on to
the last tree.  Both ways run the same steps.  Gradients are rounded to a fixed
grid, whose sums are exact, and rows are sampled by a hash of their content, so
both give the same trees, whatever the order and the blocks of the rows.

Rows with the same bins are in the same leaf of every tree.  A block therefore
numbers its different combinations of bins (cells), and keeps one margin for each.
A tree first adds up the derivatives of the rows that it sees per cell, and its
levels read only the cells.  The sums, and so the trees, are those of all rows.

Trees are grown with second-order steps (Friedman 2001; Chen and Guestrin 2016).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opulens.operators.boosting import BoostSettings
from opulens.sources.storage import shared_dir

BINS = 32
#: A task holds a block's bins and its group's margins, some 100 bytes a row.
ROWS_PER_BLOCK = 1 << 20
#: Tasks per core: ensembles are dealt over groups until there are so many.
TASKS_PER_CORE = 4
#: Added to a leaf's second derivatives; keeps small leaves modest.
SHRINKAGE = 1.0
GRID = float(1 << 20)
#: Margins are checkpointed after so many rounds.
ROUNDS_PER_CHECKPOINT = 25


@dataclass
class GrownTree:
    """A tree in heap order: the children of node j are 2j + 1 and 2j + 2.
    Rows go left where the feature's bin is at most ``cut``; leaves have
    feature -1."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    @classmethod
    def of_depth(cls, depth: int) -> "GrownTree":
        n = (2 << depth) - 1
        return cls(np.full(n, -1, np.int16), np.zeros(n, np.int16), np.zeros(n))

    def step(self, bins: np.ndarray, at: np.ndarray) -> np.ndarray:
        """One level down from the nodes ``at``; rows stay on leaves."""
        feature = self.feature[at]
        right = bins[np.arange(len(bins)), feature] > self.cut[at]
        return np.where(feature >= 0, 2 * at + 1 + right, at)

    def values(self, bins: np.ndarray) -> np.ndarray:
        at = np.zeros(len(bins), np.int64)
        for _ in range(int(np.log2(len(self.feature) + 1)) - 1):
            at = self.step(bins, at)
        return self.value[at]

    def split(self, nodes: np.ndarray, found: tuple[np.ndarray, ...]) -> np.ndarray:
        """Enter the splits of ``nodes`` and return their children."""
        feature, cut, own, left, right = found
        self.feature[nodes], self.cut[nodes], self.value[nodes] = feature, cut, own
        done = feature >= 0
        lefts = 2 * nodes[done] + 1
        self.value[lefts], self.value[lefts + 1] = left[done], right[done]
        return np.sort(np.concatenate([lefts, lefts + 1]))


@dataclass
class Ensemble:
    """One fit: its settings, the fold that it must not see (-1: none), and what
    it has become."""

    settings: BoostSettings
    held_out: int = -1
    base: float = 0.0
    trees: list[GrownTree] = field(default_factory=list)


def bin_edges(df: DataFrame, features: list[str], bins: int = BINS) -> list[np.ndarray]:
    """Per feature up to ``bins`` - 1 increasing thresholds, from approximate
    quantiles."""
    shares = [i / bins for i in range(1, bins)]
    found = df.agg(*[F.percentile_approx(F.col(f).cast("double"), shares, 10_000).alias(f"q{i}") for i, f in enumerate(features)]).first()
    top = df.agg(*[F.max(F.col(f).cast("double")) for f in features]).first()
    return [np.array(sorted({v for v in q or [] if v < m})) for q, m in zip(found, top)]


def to_bins(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Columns of values as bin numbers: how many thresholds each exceeds."""
    return np.stack([np.searchsorted(e, values[:, i], side="left") for i, e in enumerate(edges)], axis=1).astype(np.uint8)


def _drawn(draw: np.ndarray, seed: int, round_: int, share: float) -> np.ndarray | None:
    """Which rows a tree sees: a hash of the row, mixed with the round."""
    if share >= 1:
        return None
    mixed = (draw ^ np.uint64((seed * 1_000_003 + round_) & 0xFFFFFFFF)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(11)) < np.uint64(int(share * (1 << 53)))


def _features_of(settings: BoostSettings, round_: int, n: int) -> np.ndarray:
    """Which features a tree may split on."""
    kept = max(1, round(settings.feature_fraction * n))
    allowed = np.zeros(n, bool)
    allowed[np.random.default_rng([settings.seed, round_]).permutation(n)[:kept]] = True
    return allowed


def _steps(kind: str, margin: np.ndarray, label: np.ndarray, positive_weight: float) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the loss, on the grid."""
    if kind == "regressor":
        return np.rint((margin - label) * GRID) / GRID, np.ones(len(label))
    p = 1 / (1 + np.exp(-margin))
    weight = np.where(label == 1, positive_weight, 1.0)
    return np.rint((p - label) * weight * GRID) / GRID, np.rint(p * (1 - p) * weight * GRID) / GRID


class _Sample:
    """The cells of a block, with the summed derivatives of those of their rows
    that one tree learns from, and the node that each cell has reached."""

    def __init__(self, kind: str, block: dict, margin: np.ndarray, ensemble: Ensemble, round_: int) -> None:
        s = ensemble.settings
        seen = block["fold"] != ensemble.held_out
        drawn = _drawn(block["draw"], s.seed, round_, s.subsampling_rate)
        rows = np.flatnonzero(seen if drawn is None else seen & drawn)
        cell = block["cell"][rows]
        first, second = _steps(kind, margin[cell], block["label"][rows], s.positive_weight)
        self.bins = block["bins"]
        self.counts_only = kind == "regressor"
        count = np.bincount(cell, None, len(self.bins))
        self.cells = np.flatnonzero(count)
        self.count = count[self.cells].astype(float)
        self.first = np.bincount(cell, first, len(self.bins))[self.cells]
        self.second = self.count if self.counts_only else np.bincount(cell, second, len(self.bins))[self.cells]
        self.node = np.zeros(len(self.bins), np.int64)

    def descend(self, tree: GrownTree) -> None:
        self.node = tree.step(self.bins, self.node)

    def _sums(self, place: np.ndarray, n_nodes: int) -> np.ndarray:
        """Sums of (rows, first, second derivatives) per place, feature and bin."""
        picked = np.flatnonzero(place >= 0)
        start, bins = place[picked] * BINS, self.bins[self.cells[picked]]
        rows, first, second = self.count[picked], self.first[picked], self.second[picked]
        out = np.empty((3, n_nodes, bins.shape[1], BINS))
        for f in range(bins.shape[1]):
            at = start + bins[:, f]
            count = np.bincount(at, rows, n_nodes * BINS)
            curvature = count if self.counts_only else np.bincount(at, second, n_nodes * BINS)
            for i, part in enumerate((count, np.bincount(at, first, n_nodes * BINS), curvature)):
                out[i, :, f] = part.reshape(n_nodes, BINS)
        return out

    def histogram(self, tree: GrownTree, nodes: np.ndarray, parents: np.ndarray | None = None) -> np.ndarray:
        """The sums of each node.  With those of their ``parents``, only the
        smaller child of each is added up; its sibling has the (exact) rest."""
        order = np.full(len(tree.feature), -1)
        order[nodes] = np.arange(len(nodes))
        place = order[self.node[self.cells]]
        if parents is None:
            return self._sums(place, len(nodes))
        # Siblings are neighbours; -1 counts as place 0.
        sizes = np.bincount(place + 1, None, len(nodes) + 1)[1:]
        smaller = np.arange(0, len(nodes), 2) + (sizes[1::2] < sizes[::2])
        pair = np.full(len(nodes) + 1, -1)
        pair[smaller] = np.arange(len(smaller))
        out = np.empty((3, len(nodes), *parents.shape[2:]))
        out[:, smaller] = self._sums(pair[place], len(smaller))
        out[:, smaller ^ 1] = parents - out[:, smaller]
        return out


def _best_splits(sums: np.ndarray, settings: BoostSettings, usable: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per open node: feature (-1: stays a leaf), cut, and the values of the
    node, its left and its right child."""
    left = sums.cumsum(axis=3)
    whole = left[:, :, :1, -1:]
    right = whole - left
    score = lambda part: part[1] ** 2 / (part[2] + SHRINKAGE)
    gain = score(left) + score(right) - score(whole)
    least = max(1, settings.min_instances_per_node)
    allowed = (left[0] >= least) & (right[0] >= least) & usable[None, :, None]
    gain = np.where(allowed, gain, -np.inf).reshape(sums.shape[1], -1)
    best = gain.argmax(axis=1)
    every = np.arange(len(best))
    enough = gain[every, best] > np.maximum(settings.min_info_gain * whole[0, :, 0, 0], 1e-9)
    value = lambda part: -settings.step_size * part[1] / (part[2] + SHRINKAGE)
    sides = [part.reshape(3, len(best), -1)[:, every, best] for part in (left, right)]
    return np.where(enough, best // BINS, -1), best % BINS, value(whole[:, :, 0, 0]), value(sides[0]), value(sides[1])


def cells_of(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows of ``bins``, and the number of each row's among them."""
    cell = np.zeros(len(bins), np.int64)
    for column in bins.T:
        cell = np.unique(cell * BINS + column, return_inverse=True)[1]
    return bins[np.unique(cell, return_index=True)[1]], cell.astype(np.int32)


def _blocks(batches: Iterable[pa.RecordBatch], edges: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A partition's rows as one record of packed arrays."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    columns = [c.to_numpy() for c in table.columns]
    packed = [*cells_of(to_bins(np.stack(columns[3:], axis=1), edges)), columns[0].astype(float), columns[1].astype(np.int32), columns[2].astype(np.int64)]
    yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in packed], names=["bins", "cell", "label", "fold", "draw"])


def _starting_state(df: DataFrame, features: list[str], label: str, fold: str | None, edges: list[np.ndarray], bases: list[float]) -> tuple[RDD, int, list[list[int]]]:
    """Blocks of rows, once per group of ensembles, with the first margins."""
    content = F.xxhash64(*[F.col(f) for f in features], F.col(label))
    rows = df.select(F.col(label).cast("double"), (F.col(fold) if fold else F.lit(0)).cast("int"), content, *[F.col(f).cast("double") for f in features])
    n_blocks = -(-max(1, df.count()) // ROWS_PER_BLOCK)
    n_groups = min(len(bases), -(-TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism // n_blocks))
    groups = [list(range(g, len(bases), n_groups)) for g in range(n_groups)]
    packed = rows.repartition(n_blocks).mapInArrow(lambda batches: _blocks(batches, edges), "bins binary, cell binary, label binary, fold binary, draw binary")
    n_features = len(features)

    def spread(number: int, records: Iterator) -> Iterator[tuple[int, dict]]:
        for r in records:
            bins = np.frombuffer(r["bins"], np.uint8).reshape(-1, n_features)
            for g, members in enumerate(groups):
                yield number * n_groups + g, {
                    "members": members, "bins": bins, "cell": np.frombuffer(r["cell"], np.int32), "label": np.frombuffer(r["label"]),
                    "fold": np.frombuffer(r["fold"], np.int32), "draw": np.frombuffer(r["draw"], np.uint64),
                    "margin": np.repeat(np.array([[bases[e]] for e in members]), len(bins), axis=1), "trees": {},
                }

    dealt = packed.rdd.mapPartitionsWithIndex(spread).partitionBy(n_blocks * n_groups, lambda key: key)
    return dealt.values().persist(StorageLevel.MEMORY_AND_DISK), n_blocks, groups


def grow_together(
    kind: str, df: DataFrame, features: list[str], label: str, ensembles: list[Ensemble], *,
    fold: str | None = None, edges: list[np.ndarray] | None = None, keep_trees: bool = True,
) -> RDD:
    """Fit every ensemble to the rows outside its held-out fold.

    ``kind`` is ``classifier`` (log loss, labels 0 and 1) or ``regressor``
    (squared error).  Features and labels must not be null.  Fills in ``base``
    and, unless told otherwise, ``trees`` of each ensemble.  Returns the
    persisted blocks with the final margins of all cells: dicts with ``members``
    (numbers of the block's ensembles), ``margin`` (a line for each), and each
    row's ``cell``, ``label`` and ``fold``."""
    edges = edges or bin_edges(df, features)
    _set_bases(kind, df, label, ensembles, fold)
    shared_dir(df.sparkSession)
    start, n_blocks, groups = _starting_state(df, features, label, fold, edges, [e.base for e in ensembles])
    # Settings travel with the tasks, the trees grown so far don't.
    plans = [Ensemble(e.settings, e.held_out) for e in ensembles]
    if n_blocks > 1:
        return _grow_by_level(kind, start, plans, ensembles if keep_trees else plans, keep_trees)
    done = start.map(lambda block: _grow_whole(kind, block, plans, keep_trees)).persist(StorageLevel.MEMORY_AND_DISK)
    for i, trees in done.flatMap(lambda block: block["trees"].items()).collect():
        ensembles[i].trees = trees
    start.unpersist()
    return done


def _grow_whole(kind: str, block: dict, plans: list[Ensemble], keep_trees: bool) -> dict:
    """All trees of a group whose rows are all in this block."""
    margins, kept = block["margin"].copy(), {}
    for margin, i in zip(margins, block["members"]):
        plan = plans[i]
        for round_ in range(plan.settings.max_iter):
            tree, nodes = GrownTree.of_depth(plan.settings.max_depth), np.array([0])
            sample = _Sample(kind, block, margin, plan, round_)
            usable, parents = _features_of(plan.settings, round_, block["bins"].shape[1]), None
            for level in range(plan.settings.max_depth):
                sums = sample.histogram(tree, nodes, parents)
                found = _best_splits(sums, plan.settings, usable)
                nodes, parents = tree.split(nodes, found), sums[:, found[0] >= 0]
                if not len(nodes):
                    break
                sample.descend(tree)
            margin += tree.value[sample.node]
            if keep_trees:
                kept.setdefault(i, []).append(tree)
    return {**block, "margin": margins, "trees": kept}


def _grow_by_level(kind: str, state: RDD, plans: list[Ensemble], ensembles: list[Ensemble], keep_trees: bool) -> RDD:
    """One job per round and level, which adds up the blocks' histograms."""
    for round_ in range(max((p.settings.max_iter for p in plans), default=0)):
        trees = {i: GrownTree.of_depth(p.settings.max_depth) for i, p in enumerate(plans) if round_ < p.settings.max_iter}
        open_ = {i: np.array([0]) for i in trees}
        level = 0
        while open_:
            for i, found in _level(kind, state, plans, trees, open_, level, round_):
                open_[i] = trees[i].split(open_[i], found)
            level += 1
            open_ = {i: nodes for i, nodes in open_.items() if len(nodes) and level < plans[i].settings.max_depth}
        if keep_trees:
            for i, tree in trees.items():
                ensembles[i].trees.append(tree)
        state = _with_trees(state, trees, checkpoint=round_ % ROUNDS_PER_CHECKPOINT == ROUNDS_PER_CHECKPOINT - 1)
    return state


def _set_bases(kind: str, df: DataFrame, label: str, ensembles: list[Ensemble], fold: str | None) -> None:
    """Start from the mean label (its log-odds) of the rows that are seen."""
    sums = df.groupBy((F.col(fold) if fold else F.lit(0)).alias("fold")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("double")).alias("s")).collect()
    for e in ensembles:
        seen = [r for r in sums if r["fold"] != e.held_out]
        n, s = sum(r["n"] for r in seen), sum(r["s"] for r in seen)
        if kind == "regressor":
            e.base = s / n if n else 0.0
        else:
            positive = e.settings.positive_weight * s
            e.base = float(np.log((positive + 1) / (n - s + 1)))


def _level(kind: str, state: RDD, plans: list[Ensemble], trees: dict, open_: dict, level: int, round_: int) -> list:
    """The best splits of every open node of every ensemble."""

    def sums(block: dict) -> Iterator[tuple[int, np.ndarray]]:
        for margin, i in zip(block["margin"], block["members"]):
            if i in open_:
                sample = _Sample(kind, block, margin, plans[i], round_)
                for _ in range(level):
                    sample.descend(trees[i])
                yield i, sample.histogram(trees[i], open_[i])

    def best(item: tuple[int, np.ndarray]) -> tuple[int, tuple]:
        i, whole = item
        return i, _best_splits(whole, plans[i].settings, _features_of(plans[i].settings, round_, whole.shape[2]))

    return state.flatMap(sums).reduceByKey(np.add, min(len(open_), state.getNumPartitions())).map(best).collect()


def _with_trees(state: RDD, trees: dict[int, GrownTree], checkpoint: bool) -> RDD:
    """The blocks with the new trees' values added to the margins."""

    def add(block: dict) -> dict:
        new = [trees[i].values(block["bins"]) if i in trees else 0.0 for i in block["members"]]
        return {**block, "margin": np.stack([m + v for m, v in zip(block["margin"], new)])}

    after = state.map(add).persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint:
        after.checkpoint()
    after.foreachPartition(lambda _: None)
    state.unpersist()
    return after


def held_out_margins(state: RDD, plans: list[Ensemble]) -> DataFrame:
    """(ensemble, label, margin) of every row of each ensemble's held-out fold."""

    def rows(block: dict) -> Iterator[tuple[int, list[float], list[float]]]:
        for margin, i in zip(block["margin"], block["members"]):
            unseen = block["fold"] == folds[i]
            yield i, block["label"][unseen].tolist(), margin[block["cell"][unseen]].tolist()

    folds = [p.held_out for p in plans]
    packed = state.flatMap(rows).toDF("ensemble int, labels array<double>, margins array<double>")
    return packed.select("ensemble", F.explode(F.arrays_zip("labels", "margins")).alias("row")).select(
        "ensemble", F.col("row.labels").alias("label"), F.col("row.margins").alias("margin")
    )


def predict_margin(ensemble: Ensemble, bins: np.ndarray) -> np.ndarray:
    """The ensemble's output for binned rows."""
    return sum((tree.values(bins) for tree in ensemble.trees), np.full(len(bins), ensemble.base))
