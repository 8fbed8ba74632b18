"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opulens.sources.storage import materialize


def _star(edges: DataFrame) -> DataFrame:
    """Link the far end of every (node, other) edge to the smallest node that
    ``node`` knows, itself included."""
    smallest = edges.groupBy("node").agg(F.min("other").alias("m")).select(F.col("node").alias("n"), F.least("n", "m").alias("least"))
    linked = edges.join(smallest, edges["node"] == smallest["n"])
    return linked.select("node", "other", "least")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): every node that has an edge to another node, with the
    smallest node of its component.

    Both ends are longs.  Edges may repeat, point either way or form loops;
    those with a null end are ignored.  Each round links nodes to smaller ones
    through their neighbours, so chains shorten geometrically.  No step gathers
    a node's neighbours: they are reduced to a minimum, then joined.  Every
    round is checkpointed."""
    now = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    now = materialize(now.distinct())
    before = None
    while True:
        # Larger neighbours link to the smallest node that their neighbour knows.
        both = now.unionByName(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _star(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        # Then a node's smaller neighbours, and the node, link to their smallest.
        small = _star(large)
        small = small.select("node", F.col("least").alias("other")).unionByName(
            small.select(F.col("other").alias("node"), F.col("least").alias("other"))
        )
        now = materialize(small.where("node <> other").distinct())
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            return now.select("node", F.col("other").alias("component"))
        before = state
