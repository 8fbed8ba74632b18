"""Counts and base scores by definition; the model on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from opulens.llm import language_model
from opulens.llm.language_model import score_texts, unit_log_probabilities


def made_up(rng):
    """Made-up texts in two invented languages, told apart by word beginnings."""
    starts, n = rng.choice([("ba", "do", "gu"), ("mi", "ne", "lo")]), rng.randrange(0, 60)
    return " ".join(rng.choice(starts) + rng.choice("aeiou") + rng.choice("rstn") for _ in range(n))


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)
    rng = random.Random(1)
    rows = [(i, made_up(rng)) for i in range(600)] + [(900, None), (901, "Unseen WORDS\tunseen"), (902, "ba " * 30_000), (599, "repeated row"), (599, "repeated row"), (None, "no id")]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, block int")
    got = score_texts(df, F.col("doc_id") < 500).collect()
    assert len(got) == len(rows)
    split = [(i, (t or "").lower().split() + ["</end>"]) for i, t in rows]
    c = Counter(w for i, t in split if i is not None and i < 500 for w in t)
    total = sum(c.values())
    expected = sorted(
        (str(i), len(t), sum(c[w] > 0 for w in t), total, round(sum(math.log10((c[w] + 0.1) / (total + 0.1 * (len(c) + 1))) for w in t), 4)) for i, t in split
    )
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 4)) for r in got) == expected
    held_out = [r for r in got if r["doc_id"] is not None and 500 <= r["doc_id"] < 599]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out) + 0.1 * sum(r["n_tokens"] for r in held_out)
    assert score_texts(df.limit(0), F.lit(True)).count() == 0


def test_unit_probabilities():
    pairs = np.array([[30, 10, 0], [0, 20, 50], [90, 0, 0]])
    p = np.exp(unit_log_probabilities(pairs))
    np.testing.assert_allclose(p.sum(axis=1), np.ones(3))
    assert (p.argmax(axis=1) == pairs.argmax(axis=1)).all()
    np.testing.assert_allclose(np.exp(unit_log_probabilities(np.zeros((4, 4)))), np.full((4, 4), 0.25), atol=1e-3)


def test_next_word_probabilities_sum_to_one(spark, monkeypatch):
    # With all units equally likely, a text of one word has the probability of
    # the word, given its unit, over units squared.
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 20)
    monkeypatch.setattr(language_model, "CLASSES", 7)
    monkeypatch.setattr(language_model, "UNITS", 28)
    monkeypatch.setattr(language_model, "unit_log_probabilities", lambda pairs: np.full(pairs.shape, -np.log(28)))
    rng = random.Random(5)
    rows = [(i, made_up(rng)) for i in range(300)]
    known = {w for _, t in rows for w in t.split()}
    unseen = {language_model.word_class(w.encode()): w for w in map(str, range(1000, 1200))}
    probes = [*known, *unseen.values()]
    assert len(known) > 20 and len(unseen) == 7
    df = spark.createDataFrame(rows + [(1000 + i, w) for i, w in enumerate(probes)], "doc_id long, text string")
    scores = [r["score"] for r in score_texts(df, F.col("doc_id") < 1000).where("doc_id >= 1000").collect()]
    assert math.isclose(sum(10**s for s in scores) * 28 * 28, 27, rel_tol=1e-4)


def test_block_counts():
    texts = [b"aa bb aa", b"", b"cc", b"", b"bb aa"]
    learn = [True, True, True, True, False]
    got = language_model._count(pa.table({"block": pa.array([4] * 5), "text": pa.array(texts, pa.binary()), "learn": learn})).to_pylist()
    assert {r["word"]: r["n"] for r in got} == {b"aa": 2, b"bb": 1, b"cc": 1} and {r["block"] for r in got} == {4}


def test_word_order_within_a_class(spark):
    # Made-up texts: all words begin alike, so only their own vectors tell what follows.
    words = [f"same{i}" for i in range(40)]
    rng = random.Random(3)
    starts = [rng.randrange(40) for _ in range(300)]
    rows = [(i, " ".join(words[(s + j) % 40] for j in range(30))) for i, s in enumerate(starts)]
    rows += [(1000, " ".join(words[:30])), (1001, " ".join(words[29::-1]))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in score_texts(df, F.col("doc_id") < 1000).where("doc_id >= 1000").collect()}
    assert got[1000]["score"] > got[1000]["base_score"] + 0.3 * 31
    assert got[1000]["score"] > got[1001]["score"] + 0.3 * 31
