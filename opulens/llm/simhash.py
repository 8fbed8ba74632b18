"""Near-duplicate documents by SimHash, found with a Gray-order index.

A document's fingerprint has 64 bits; documents link when at most MAX_DISTANCE
bits differ, and near-duplicate groups are the components of those links.

Two fingerprints with at most four differing bits agree on two of six bit
blocks, so every fingerprint is dealt out once per pair of blocks, and all
fingerprints that agree on the pair meet.  There they are sorted by Gray rank,
which puts similar bit patterns side by side.  Runs of neighbours become the
nodes of a tree, and each node keeps the bits that all its members share.  Two
nodes are compared by those bits alone: once their accumulated difference is
over the limit, no pair below them is looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opulens.llm.components import connected_components
from opulens.operators.lookup import join_groups
from opulens.sources.storage import write_job_table

MAX_DISTANCE = 4
SHINGLE_WORDS = 4
SEED = 42
BLOCK_BITS = (11, 11, 11, 11, 10, 10)
FAN_OUT = 8
#: Pairs of nodes looked at together, which bounds the memory of a search.
PAIRS_AT_ONCE = 1 << 18
#: Fingerprints that agree on a pair of blocks are searched in parts of this size.
PART_ROWS = 50_000


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text.

    Words are runs without ASCII white space, A-Z lower-cased.  A text of fewer
    than ``words`` words is one shingle; one without words has fingerprint 0."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    if len(tokens) <= words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = [*accumulate(len(t) + 1 for t in tokens)]
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[words - 1 :])], dtype="<u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def add_simhash(df: DataFrame, text: str, keep: list[str], words: int = SHINGLE_WORDS, name: str = "simhash") -> DataFrame:
    """``keep`` columns and the fingerprint as a signed long.  Null text counts
    as empty."""
    kept = df.select(*keep, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("__text"))
    schema = kept.drop("__text").withColumn(name, F.lit(0).cast("long")).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([simhash(t.as_py(), words) for t in batch.column(len(keep))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(codes.view(np.int64))], names=[*keep, name])

    return kept.mapInArrow(add, schema)


def block_masks() -> list[int]:
    """A mask for every pair of bit blocks."""
    masks, at = [], 0
    for width in BLOCK_BITS:
        masks.append(((1 << width) - 1) << at)
        at += width
    return [a | b for a, b in combinations(masks, 2)]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the reflected Gray order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Nodes:
    """One level of the tree: node k holds the members ``first[k]`` up to
    ``first[k + 1]`` of the level below, and the bits that these share."""

    def __init__(self, first: np.ndarray, ones: np.ndarray, zeros: np.ndarray, group: np.ndarray, leaf: np.ndarray) -> None:
        self.first, self.ones, self.zeros, self.group, self.leaf = first, ones, zeros, group, leaf


def _tree(codes: np.ndarray, group: np.ndarray) -> list[_Nodes]:
    """Levels from single codes up to one node per group."""
    n = len(codes)
    levels = [_Nodes(np.arange(n + 1), codes, ~codes, group, np.arange(n + 1))]
    while True:
        below = levels[-1]
        starts = np.flatnonzero(np.r_[True, below.group[1:] != below.group[:-1]])
        if len(starts) == len(below.group):
            return levels
        place = np.arange(len(below.group)) - np.repeat(starts, np.diff(np.r_[starts, len(below.group)]))
        first = np.flatnonzero(place % FAN_OUT == 0)
        levels.append(_Nodes(
            np.r_[first, len(below.group)],
            np.bitwise_and.reduceat(below.ones, first),
            np.bitwise_and.reduceat(below.zeros, first),
            below.group[first],
            below.leaf[np.r_[first, len(below.group)]],
        ))


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components of each pair; ``root`` gives every member's root."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root = up


def link_codes(codes: np.ndarray, group: np.ndarray, limit: int = MAX_DISTANCE) -> np.ndarray:
    """For codes sorted by (group, Gray rank): each code's component root, an
    index, where codes of a group link at up to ``limit`` differing bits.

    Work goes depth first, in bounded portions.  A pair of nodes whose members
    all belong to one component already is not followed."""
    root = np.arange(len(codes))
    if not len(codes):
        return root
    levels = _tree(codes, group)
    tops = np.arange(len(levels[-1].group))
    stack = [(len(levels) - 1, tops, tops, np.zeros(len(tops), np.uint64), np.zeros(len(tops), np.int64))]
    while stack:
        level, a, b, seen, apart = stack.pop()
        if len(a) > PAIRS_AT_ONCE:
            for at in range(0, len(a), PAIRS_AT_ONCE):
                stack.append((level, *(x[at : at + PAIRS_AT_ONCE] for x in (a, b, seen, apart))))
            continue
        nodes = levels[level]
        # Bits that both nodes settle and that no node above them has counted.
        shared = (nodes.ones[a] | nodes.zeros[a]) & (nodes.ones[b] | nodes.zeros[b])
        apart = apart + np.bitwise_count((nodes.ones[a] ^ nodes.ones[b]) & shared & ~seen)
        near = apart <= limit
        if level == 0:
            near &= a < b
            root = _unite(root, a[near], b[near])
            continue
        low, high = (f.reduceat(root, nodes.leaf[:-1]) for f in (np.minimum, np.maximum))
        near &= (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
        a, b, shared, apart = a[near], b[near], shared[near], apart[near]
        n_a, n_b = nodes.first[a + 1] - nodes.first[a], nodes.first[b + 1] - nodes.first[b]
        pairs = n_a * n_b
        which = np.repeat(np.arange(len(a)), pairs)
        place = np.arange(len(which)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        x, y = nodes.first[a][which] + place // n_b[which], nodes.first[b][which] + place % n_b[which]
        once = x <= y
        if once.any():
            stack.append((level - 1, x[once], y[once], shared[which][once], apart[which][once]))
    return root


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints of this partition that were dealt the same key, and
    return for each the smallest of its component."""
    read = [(b.column(0).to_numpy(zero_copy_only=False), b.column(1).to_numpy(zero_copy_only=False)) for b in batches]
    if not read:
        return
    key, codes = (np.concatenate(x) for x in zip(*read))
    codes = codes.view(np.uint64)
    order = np.lexsort((gray_rank(codes), key))
    key, codes = key[order], codes[order]
    alone = np.r_[True, key[1:] != key[:-1]] & np.r_[key[1:] != key[:-1], True]
    key, codes = key[~alone], codes[~alone]
    root = link_codes(codes, key)
    linked = root != np.arange(len(root))
    yield pa.RecordBatch.from_arrays([pa.array(codes[linked].view(np.int64)), pa.array(codes[root[linked]].view(np.int64))], names=["a", "b"])


def fingerprint_links(codes: DataFrame, name: str = "simhash") -> DataFrame:
    """Edges (a, b) that connect exactly the distinct fingerprints that links of
    up to MAX_DISTANCE bits connect; far fewer than all links.

    Fingerprints that share a pair of blocks with more than PART_ROWS others are
    cut into parts, and every two parts meet in a task of their own."""
    def key(mask_no: Column, masked: Column) -> Column:
        return F.xxhash64(mask_no, masked)

    keys = F.array(*[key(F.lit(i), F.col(name).bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m))) for i, m in enumerate(block_masks())])
    dealt = codes.select(name).where(F.col(name).isNotNull()).distinct().select(F.explode(keys).alias("key"), F.col(name).alias("code"))
    large = dealt.groupBy("key").count().where(F.col("count") > PART_ROWS).select("key", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts"))
    parted = join_groups(dealt, large, ["key"], "left")
    own = F.pmod(F.xxhash64(F.lit("part"), "code"), "parts")
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.xxhash64("key", F.least(p, own), F.greatest(p, own)))
    parted = parted.select(F.explode(F.coalesce(meets, F.array("key"))).alias("key"), "code")
    return parted.repartition("key").mapInArrow(_search, "a long, b long").distinct()


def near_duplicate_groups(df: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, simhash, component): the smallest id reachable from each document.

    One row per input row.  Documents without words share fingerprint 0 and link
    like any others.  A null id takes part in the links but never names a
    component that has another; an empty table gives an empty one."""
    codes = write_job_table(add_simhash(df, text, [doc]), "simhash")
    distinct = codes.groupBy("simhash").agg(F.min(doc).alias("first"))
    groups = connected_components(fingerprint_links(codes))
    grouped = distinct.join(groups, F.col("simhash") == F.col("node"), "left").select("simhash", "first", F.coalesce("component", "simhash").alias("group"))
    # A fingerprint without links names its group by itself.
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    named = join_groups(grouped, smallest, ["group"], "left").select(F.col("simhash").alias("code"), F.coalesce("component", "first").alias("component"))
    return codes.join(named, F.col("simhash") == F.col("code")).select(doc, "simhash", "component")


def keep_one_of_each_group(df: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` without those documents that have a near duplicate of
    smaller id.  Rows that repeat an id stay or go together; rows without an id
    stay."""
    groups = near_duplicate_groups(df, doc, text)
    extra = groups.where(F.col(doc) != F.col("component")).select(F.col(doc).alias("__extra"))
    return df.join(extra, F.col(doc) == F.col("__extra"), "left_anti")
