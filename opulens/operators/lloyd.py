"""Many k-means runs over one pass of the points per iteration.

Choosing the number of segments takes several starts for each number, which
are separate runs over the same points.  Here every iteration reads the points
once: a task assigns its points under the centroids of all runs that still
move, and only sums per centroid leave it.

Coordinates are rounded to a fixed grid, whose sums are exact, and starts are
drawn from a sample chosen by content.  So a run gives the same centroids
whatever other runs go along, and however the points are partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

GRID = float(1 << 20)
#: Starting centroids come from the points with the smallest hashes, so many at most.
START_SAMPLE = 4096
#: An iteration is short, so tasks are few: starting one takes as long as a pass of
#: many thousand points.
POINTS_PER_TASK = 1 << 18


@dataclass
class Run:
    """One k-means run: ``k`` centroids from the start with this number, and the
    sum of squared distances to them."""

    k: int
    start: int
    centers: np.ndarray | None = None
    cost: float = float("inf")


def _distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return sum((points[:, j, None] - centers[None, :, j]) ** 2 for j in range(points.shape[1]))


def _squares(columns: np.ndarray, center: Iterable) -> np.ndarray:
    return sum((x - c) ** 2 for x, c in zip(columns, center))


#: Distances from the matrix product are exact to far less than this share of the squares.
ROUNDING = 1e-13


def _members(columns: np.ndarray, centers: np.ndarray, largest: float) -> np.ndarray:
    """Per centroid, which points have it as their nearest, the first on ties.
    Points are columns here, with a last row of ones; ``largest`` is their largest
    square.

    One matrix product gives all squared distances, less the square of the point
    itself.  Points for which it can't tell the nearest centroids apart are
    compared once more, by their differences."""
    squares = (centers**2).sum(axis=1)
    distances = np.column_stack([-2 * centers, squares]) @ columns
    near = distances <= distances.min(axis=0) + ROUNDING * (largest + squares.max())
    if np.count_nonzero(near) > columns.shape[1]:
        tied = np.flatnonzero(near.sum(axis=0) > 1)
        own = np.argmin([_squares(columns[:-1, tied], center) for center in centers], axis=0)
        near[:, tied] = np.arange(len(centers))[:, None] == own
    return near


def nearest(columns: np.ndarray, centers: np.ndarray, largest: float) -> np.ndarray:
    """The nearest centroid of each point, as ``_members`` finds it."""
    return _members(columns, centers, largest).argmax(axis=0)


def starting_sample(rows: DataFrame, seed: int, n: int) -> list[Row]:
    """Of ``n`` rows, those with the smallest hashes, ``START_SAMPLE`` at most.

    Each task hands its own smallest rows to the driver.  So only rows below a bound
    take part, which about twice as many as needed keep; it is raised where they
    are too few."""
    content = F.xxhash64(F.lit(seed), *rows.columns)
    share = 2 * START_SAMPLE / max(n, 1)
    while True:
        low = rows.where(content < int((share - 0.5) * 2.0**64)) if share < 1 else rows
        found = low.orderBy(content, *rows.columns).limit(START_SAMPLE).collect()
        if share >= 1 or len(found) == START_SAMPLE:
            return found
        share *= 4


def _starting_centers(sample: np.ndarray, k: int, seed: int, start: int) -> np.ndarray:
    """k-means++ on the sample; fewer centroids where it has fewer points."""
    rng = np.random.default_rng([seed, k, start])
    chosen = [sample[rng.integers(len(sample))]]
    nearest = _distances(sample, chosen[0][None])[:, 0]
    while len(chosen) < k and nearest.sum() > 0:
        chosen.append(sample[rng.choice(len(sample), p=nearest / nearest.sum())])
        nearest = np.minimum(nearest, _distances(sample, chosen[-1][None])[:, 0])
    return np.array(chosen)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = np.stack([c.to_numpy() for c in batch.columns], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array([points.tobytes()], pa.binary())], names=["points"])


def _add_up(points: RDD, runs: dict[int, np.ndarray], of_run: Callable[[np.ndarray, np.ndarray, float], np.ndarray]) -> dict[int, np.ndarray]:
    """Per run, what ``of_run`` gives for its centroids and a block of points,
    added up over all blocks."""

    def sums(blocks: Iterator[np.ndarray]) -> Iterator[dict]:
        total: dict = {}
        for block in blocks:
            columns = np.vstack([block.T, np.ones(len(block))])
            largest = (block**2).sum(axis=1).max()
            for i, centers in runs.items():
                found = of_run(columns, centers, largest)
                total[i] = found if i not in total else total[i] + found
        yield total

    def add(a: dict, b: dict) -> dict:
        return {i: a[i] + b[i] if i in a and i in b else a[i] if i in a else b[i] for i in a.keys() | b.keys()}

    # A few partial sums go straight to the driver, many are added up on the way.
    return points.mapPartitions(sums).treeReduce(add, depth=1 if points.getNumPartitions() <= 64 else 3)


def _sums(columns: np.ndarray, centers: np.ndarray, largest: float) -> np.ndarray:
    """The sum of each centroid's points, and their number."""
    return _members(columns, centers, largest).astype(float) @ columns.T


def _cost(columns: np.ndarray, centers: np.ndarray, largest: float) -> np.ndarray:
    """The sum of squared distances to the nearest centroids."""
    return _squares(columns[:-1], centers[nearest(columns, centers, largest)].T).sum()


def run_together(df: DataFrame, columns: list[str], runs: list[Run], *, seed: int = 42, max_iter: int = 300) -> list[Run]:
    """Fill in the centroids and cost of every run, over the rows of ``df``.

    ``columns`` must not be null.  A run ends when its centroids stay where they
    are, or after ``max_iter`` iterations; a centroid without points stays too.
    There are fewer than ``k`` centroids where the points allow no more."""
    # Rounded first: the last digits of scaled values may differ between runs.
    rows = df.select(*[(F.rint(F.col(c) * GRID) / GRID).alias(f"x{i}") for i, c in enumerate(columns)])
    n = df.count()
    sample = np.array([tuple(r) for r in starting_sample(rows, seed, n)], float).reshape(-1, len(columns))
    if not len(sample):
        return runs
    width = len(columns)
    # As many tasks for every core, so that none waits for the last.
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = cores * max(1, -(-n // (POINTS_PER_TASK * cores)))
    packed = rows.repartition(parts).mapInArrow(_blocks, "points binary")
    points = packed.rdd.map(lambda r: np.frombuffer(r["points"]).reshape(-1, width)).persist(StorageLevel.MEMORY_AND_DISK)
    for run in runs:
        run.centers = _starting_centers(sample, run.k, seed, run.start)
    moving = {i: run.centers for i, run in enumerate(runs)}
    for iteration in range(max_iter + 1):
        for i, sums in _add_up(points, moving, _sums).items():
            count = sums[:, -1:]
            after = np.where(count > 0, sums[:, :-1] / np.maximum(count, 1), runs[i].centers)
            if iteration == max_iter or np.array_equal(after, runs[i].centers):
                del moving[i]
            else:
                runs[i].centers = moving[i] = after
        if not moving:
            break
    for i, cost in _add_up(points, {i: run.centers for i, run in enumerate(runs)}, _cost).items():
        runs[i].cost = float(cost)
    points.unpersist()
    return runs
