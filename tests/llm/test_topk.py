"""Search results against all inner products."""

from __future__ import annotations

import math

import numpy as np

from opulens.llm import topk
from opulens.llm.topk import ImpactIndex, top_k


def test_same_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERIES_AT_ONCE", 40)
    monkeypatch.setattr(topk, "VALUES_PER_BLOCK", 200 * topk.LEAST_LENGTH)
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.2, (900, 12))
    vectors[100:300] = vectors[100]  # a large group of equal vectors
    vectors[5] = 0
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2010, [math.nan] * 12), (2020, [None] + [0.1] * 11), (2030, [math.inf] * 12), (2040, [0.5, 0.5]), (2041, [9.0, -1.0]), (2050, [])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    got = [tuple(r) for r in top_k(df.where("vec_id % 10 = 0"), df, 5).collect()]
    whole = {i: [math.floor(float(np.float32(x)) * 256) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(got) == sorted(expected)
    assert top_k(df.limit(0), df, 5).count() == 0


def test_search_stops_early_on_proof():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(5000, 64))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.int64)
    index, queries = ImpactIndex(vectors), vectors[::50]
    assert np.array_equal(sum(postings for postings, _ in index.segments), vectors)
    query, candidate, used = index.search(queries, 6)
    assert used < len(index.segments) and len(query) < 0.04 * len(queries) * len(vectors)
    score = queries @ vectors.T
    needed = score >= np.sort(score, axis=1)[:, -6, None]
    found = np.zeros_like(needed)
    found[query, candidate] = True
    assert not (needed & ~found).any()
    assert len(ImpactIndex(np.zeros((3, 4), np.int64)).search(np.ones((2, 4), np.int64), 5)[0]) == 6
