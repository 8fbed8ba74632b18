"""Mixing sources to target weights under a hierarchical token budget.

The levels (say domain, language, source) form a tree.  A token budget flows
from the root to the leaves in proportion to the weights of siblings.  A leaf
can give at most ``max_epochs`` times its own tokens; what it can't use goes to
its siblings first, and only what a whole branch can't use goes up to the
branch's siblings.  Every leaf then gives whole epochs, and the start of one
more, in an order seeded by the epoch, as near to its budget as whole rows allow.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opulens.operators.lookup import join_groups
from opulens.sources.storage import write_job_table

#: Each leaf's last epoch is measured in this many slices of its seeded order.
SLICES = 4096


def _share(budget: float, weights: Mapping, capacity: Mapping) -> dict:
    """Split a budget among siblings by weight, none above its capacity."""
    out, open_, left = {}, dict(weights), budget
    while open_:
        total = sum(open_.values())
        full = [k for k, w in open_.items() if total <= 0 or left * w / total >= capacity[k]]
        if not full:
            return out | {k: left * w / total for k, w in open_.items()}
        for k in full if total > 0 else open_:
            out[k] = min(capacity[k], left if total > 0 else 0.0)
        left -= sum(out[k] for k in full)
        open_ = {k: w for k, w in open_.items() if k not in out}
    return out


def leaf_budgets(tokens: Mapping[tuple, float], weights: Mapping[tuple, float], budget: float, max_epochs: float) -> dict[tuple, float]:
    """The token budget of each leaf.

    ``tokens`` maps leaf paths to the tokens they hold.  ``weights`` maps paths
    of any length to their weight among siblings; a path without one weighs as
    many tokens as lie below it."""
    below: dict[tuple, float] = {}
    children: dict[tuple, dict] = {}
    for path, n in tokens.items():
        for depth in range(len(path) + 1):
            below[path[:depth]] = below.get(path[:depth], 0.0) + n
            if depth:
                children.setdefault(path[: depth - 1], {})[path[:depth]] = None
    out, todo = {}, [((), min(budget, below.get((), 0.0) * max_epochs))]
    while todo:
        path, given = todo.pop()
        if path not in children:
            out[path] = given
            continue
        own = {c: weights.get(c, below[c]) for c in children[path]}
        todo += _share(given, own, {c: below[c] * max_epochs for c in own}).items()
    return {p: b for p, b in out.items() if p in tokens}


def least_budgets(tokens: Mapping[tuple, float], weights: Mapping[tuple, float], max_epochs: float) -> dict[tuple, float]:
    """``leaf_budgets`` of the smallest budget with which every leaf can give all
    its tokens once.  Leaves of no weight give theirs once in addition."""
    low, high = 0.0, sum(tokens.values()) * max_epochs
    most = leaf_budgets(tokens, weights, high, max_epochs)
    served = [p for p in tokens if most[p] >= tokens[p]]
    while high - low > 1e-9 * high:
        middle = (low + high) / 2
        given = leaf_budgets(tokens, weights, middle, max_epochs)
        if all(given[p] >= tokens[p] for p in served):
            high = middle
        else:
            low = middle
    return {p: max(b, tokens[p]) for p, b in leaf_budgets(tokens, weights, high, max_epochs).items()}


def tokens_of(text: Column) -> Column:
    """Estimated tokens: a quarter of the UTF-8 bytes, at least one."""
    return F.greatest(F.lit(1), F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4)).cast("long")


def mix_sources(
    df: DataFrame,
    levels: Sequence[Column],
    *,
    weights: Mapping[tuple, float] | None = None,
    budget: float | None = None,
    temperature: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    epoch: str | None = None,
) -> DataFrame:
    """Rows of ``df``, some left out and some repeated, that hold the weighted
    mixture; ``epoch`` names an optional column for the repetition, from 0.

    Leaves are the values of ``levels`` from the root down; null is a value.
    Without a weight a branch weighs its tokens to the power ``temperature``.
    Without a ``budget``, it is the smallest with which every leaf gives each of
    its rows at least once: no row is lost, and light leaves repeat.

    Rows of a leaf that share a ``key`` stand together in its order, so they are
    taken or left together.  The number of leaves is that of the sources, not of
    the rows: their totals go to the driver, and one cut per leaf comes back.
    An empty table stays empty."""
    path = F.array(*[c.cast("string") for c in levels])
    held = df.withColumn("__leaf", F.to_json(path))
    leaves = held.groupBy("__leaf").agg(F.first(path).alias("path"), F.sum(tokens_of(F.col(text))).alias("n")).collect()
    totals = {tuple(r["path"]): float(r["n"]) for r in leaves}
    if not totals:
        return df.withColumn(epoch, F.lit(0)) if epoch else df
    below: dict[tuple, float] = {}
    for path, n in totals.items():
        for depth in range(1, len(path) + 1):
            below[path[:depth]] = below.get(path[:depth], 0.0) + n
    wanted = {p: n**temperature for p, n in below.items()} | dict(weights or {})
    given = least_budgets(totals, wanted, max_epochs) if budget is None else leaf_budgets(totals, wanted, budget, max_epochs)
    whole = {p: int(b / totals[p] + 1e-9) for p, b in given.items()}
    rest = {p: max(0.0, given[p] - whole[p] * totals[p]) for p in given}

    rows = [(r["__leaf"], whole[tuple(r["path"])], rest[tuple(r["path"])]) for r in leaves]
    plan = df.sparkSession.createDataFrame(rows, "__leaf string, __whole int, __rest double")
    # Tables of one row per leaf have at most this size; texts stay where they are.
    size = sum(len(leaf.encode()) + 64 for leaf, *_ in rows)
    planned = join_groups(held, plan, ["__leaf"], size=size)
    # The order of the last epoch: a hash of the key, seeded by the epoch.
    planned = planned.withColumn("__order", F.xxhash64(F.lit(seed), "__whole", F.col(key)))
    slice_ = F.floor(F.shiftright("__order", 32) * F.lit(SLICES) / F.lit(1 << 32))

    narrow = planned.where("__rest > 0").select("__leaf", F.col("__rest").alias("rest"), "__order", slice_.alias("slice"), tokens_of(F.col(text)).alias("n"))
    by_slice = narrow.groupBy("__leaf", "rest", "slice").agg(F.sum("n").alias("n"))
    before = Window.partitionBy("__leaf").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    crossing = by_slice.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).where("before <= rest AND before + n > rest")
    # Only the slice in which the budget ends is ordered row by row.
    inside = join_groups(narrow, crossing.select("__leaf", "slice", "before"), ["__leaf", "slice"], size=size)
    inside = inside.groupBy("__leaf", "rest", "slice", "before", "__order").agg(F.sum("n").alias("n"))
    running = Window.partitionBy("__leaf", "slice").orderBy("__order")
    over = inside.withColumn("upto", F.col("before") + F.sum("n").over(running)).where("upto > rest")
    # The row that crosses the budget is taken if that lands nearer to it.
    nearer = (F.col("upto") - F.col("rest") < F.col("rest") - F.col("upto") + F.col("n")).cast("long")
    cuts = write_job_table(over.groupBy("__leaf").agg(F.min_by(F.col("__order") + nearer, "__order").alias("__cut")), "mixture_cuts")

    cut = join_groups(planned, cuts, ["__leaf"], "left", size=size)
    times = F.col("__whole") + F.when((F.col("__rest") > 0) & F.coalesce(F.col("__order") < F.col("__cut"), F.lit(False)), 1).otherwise(0)
    taken = cut.withColumn("__times", times).where("__times > 0")
    taken = taken.withColumn("__epoch", F.explode(F.sequence(F.lit(0), F.col("__times") - 1)))
    return taken.select(*df.columns, *([F.col("__epoch").alias(epoch)] if epoch else []))
