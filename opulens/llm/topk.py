"""Exact top-k search by inner product, with an impact-ordered index.

Vectors are whole numbers after scaling.  A block of candidates is held as
segments of postings, each segment of one impact, a power of two, the largest
first.  A component has a posting in a segment if that brings the sum of its
postings nearer to its value, so what is left halves with every segment and is
zero after the last.

A search adds segment after segment to the scores of many queries at once.  By
the Cauchy-Schwarz inequality, a score can still change by at most the length
of what is left times the query's.  That proves which candidates can't reach
the k best any more.  The search stops once so few can that scoring them
exactly costs less than adding another segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
#: Vector components in a block of candidates; a vector counts at least LEAST_LENGTH.
VALUES_PER_BLOCK, LEAST_LENGTH = 1 << 19, 64
QUERIES_AT_ONCE = 512
#: An exact score costs about as much as adding a segment to this many scores.
WORTH_RESCORING = 32


class ImpactIndex:
    """The posting segments of a block of integer vectors (rows)."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.length = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        rest = vectors.astype(np.float64)
        largest = np.abs(rest).max(initial=0.0)
        impact = 2.0 ** np.ceil(np.log2(largest)) if largest else 0.0
        #: (postings, length of what is left of each vector after them)
        self.segments: list[tuple[np.ndarray, np.ndarray]] = []
        while impact >= 1:
            postings = np.round(rest / impact) * impact
            rest -= postings
            self.segments.append((postings.astype(np.float32), np.sqrt((rest**2).sum(axis=1))))
            impact /= 2

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """(query, candidate) places that include each query's ``k`` best and
        all ties with the k-th, and how many segments it took to prove that."""
        length = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))[:, None].astype(np.float32)
        score = np.zeros((len(queries), len(self.length)), np.float32)
        possible, used, k = np.ones(score.shape, bool), 0, min(k, score.shape[1])
        asked = queries.astype(np.float32)
        # Sums of n products of 24-bit numbers are off by at most n units in the
        # last place of the lengths' product; four times that covers all segments.
        rounding = 4 * (queries.shape[1] + len(self.segments)) * 2.0**-24 * self.length
        for postings, left in self.segments:
            score += asked @ postings.T
            used += 1
            slack = length * (left + rounding).astype(np.float32)
            sure = np.partition(score - slack, -k, axis=1)[:, -k, None]
            possible = score + slack >= sure
            if np.count_nonzero(possible) * WORTH_RESCORING <= possible.size:
                break
        return *np.nonzero(possible), used


def usable(vector: str) -> Column:
    """Whether a vector column is filled with finite numbers throughout."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite, F.lit(False))


def _best(names: np.ndarray, held: np.ndarray, index: ImpactIndex, ids: np.ndarray, asked: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` best candidates of each query in one block, itself left out."""
    # The query itself may be among the best, so one more is looked for.
    query, candidate, _ = index.search(asked, k + 1)
    other = names[candidate] != ids[query]
    query, candidate = query[other], candidate[other]
    score = np.empty(len(query), np.int64)
    for at in range(0, len(query), 1 << 16):
        part = slice(at, at + (1 << 16))
        score[part] = (asked[query[part]] * held[candidate[part]]).sum(axis=1)
    order = np.lexsort((names[candidate], -score, query))
    query, candidate, score = query[order], candidate[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids[query[kept]], names[candidate[kept]], score[kept])], ["query_id", "id", "score"])


def top_k(queries: DataFrame, candidates: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, ``key``, score): each query's ``k`` candidates of the
    highest integer inner product, ties to the smaller key, without itself.

    Components are scaled by SCALE and rounded down first.  Vectors that are
    null or hold null or non-finite components take no part; vectors of unequal
    lengths are not compared.  Scores must stay below 2**53.  Keys are unique.

    Candidates are dealt into blocks of bounded size.  One task indexes a block
    once and streams all queries past it; each block returns its own best, and
    the best of these are kept."""

    def rows(df: DataFrame, asks: bool) -> DataFrame:
        return df.where(usable(vector) & F.col(key).isNotNull()).select(
            F.col(key).cast("long").alias("id"), F.size(vector).alias("d"), F.lit(asks).alias("asks"), F.col(vector).alias("v")
        )

    held, asked = rows(candidates, False), rows(queries, True)
    values = held.agg(F.sum(F.greatest("d", F.lit(LEAST_LENGTH)).cast("long"))).first()[0] or 0
    n = -(-values // VALUES_PER_BLOCK) or 1
    held = held.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    dealt = held.unionByName(asked).repartitionById(n, F.col("block")).sortWithinPartitions("block", "d", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, vectors, index, current = [], [], None, None
        for batch in batches:
            ids, d, asks, block = (batch[c].to_numpy(zero_copy_only=False) for c in ("id", "d", "asks", "block"))
            # Runs of rows of one block, vector length and kind.
            cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(d) != 0) | (asks[1:] != asks[:-1])) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(ids)]):
                if start == stop:
                    continue
                if current != (block[start], d[start]):
                    names, vectors, index, current = [], [], None, (block[start], d[start])
                values = batch["v"].slice(start, stop - start).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                whole = np.floor(values * SCALE).astype(np.int64).reshape(stop - start, d[start])
                if not asks[start]:
                    names.append(ids[start:stop])
                    vectors.append(whole)
                elif names:
                    if index is None:
                        names, vectors = [np.concatenate(names)], [np.concatenate(vectors)]
                        index = ImpactIndex(vectors[0])
                    for at in range(0, len(whole), QUERIES_AT_ONCE):
                        part = slice(at, at + QUERIES_AT_ONCE)
                        yield _best(names[0], vectors[0], index, ids[start:stop][part], whole[part], k)

    found = dealt.mapInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
