"""Weighted rendezvous sharding.

Every (record key, shard) pair gets a reproducible pseudo-random cost, and the
record goes to the shard with the lowest cost.  A shard's weight divides its
costs, so shards receive records in proportion to their weights.  A new shard
only adds one more cost per record: records either stay or move into it.
Removing a shard moves only its own records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opulens.operators.ordered import prefix_by_block

ROWS_PER_BLOCK = 50_000


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0-based int) of a record key.

    ``weights`` has one number per shard; a shard of weight 0 receives nothing.
    Equal keys always share a shard, null being one key.  Equal costs go to the
    smaller shard number."""
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError("weights must be non-negative, one of them positive")
    costs = []
    for shard, weight in enumerate(weights):
        if weight:
            # 53 bits of the hash, kept strictly between 0 and 1.
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
            costs.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("cost"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*costs))["shard"]


def assign_shards(df: DataFrame, key: str, weights: Sequence[float], shard: str = "shard", slot: str | None = "slot") -> DataFrame:
    """Add the ``shard`` of each row and, unless ``slot`` is None, its place
    within the shard, counted from 0 without gaps.

    Places follow a hash of the key (then the key itself), so they are the same
    for any partitioning as long as keys are distinct.  The high bits of that
    hash cut the rows into blocks of about ROWS_PER_BLOCK, and each shard's part
    of a block is numbered by itself.  An empty table stays empty; other columns are kept,
    except that existing columns named as the new ones are replaced."""
    out = df.withColumn(shard, shard_of(F.col(key), weights))
    if slot is None:
        return out
    half = -(-df.count() // (2 * ROWS_PER_BLOCK)) or 1  # blocks on either side of 0
    out = out.withColumns({
        "__order": F.xxhash64(F.lit("slot"), F.col(key)),
        "__one": F.lit(1).cast("long"),
    })
    # Arithmetic shift keeps the sign, so blocks rise with the signed hash.
    out = out.withColumn("__block", F.floor(F.shiftright("__order", 31) * F.lit(half) / F.lit(1 << 32)))
    out = prefix_by_block(out, [shard], "__block", ["__order", key], ["__one"])
    return out.withColumn(slot, F.col("__one_before")).drop("__order", "__one", "__block", "__one_before", "__one_total")


def write_shards(df: DataFrame, path: str, shard: str = "shard") -> None:
    """Write one Parquet folder per shard under the new folder ``path``."""
    df.write.mode("errorifexists").partitionBy(shard).parquet(path)
