"""The field's marginals against all taggings, and its documents on odd rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from opulens.llm import toxicity
from opulens.llm.toxicity import ToxicityModel, chain, score_toxicity, train_toxicity


def test_marginals_by_enumeration(monkeypatch):
    rng = np.random.default_rng(2)
    lengths = [1, 5, 7, 2, 6]
    odds, t, start = np.exp(rng.normal(size=sum(lengths))), np.array([[0.8, 0.2], [0.4, 0.6]]), np.array([0.7, 0.3])
    expected, at = [], 0
    for n in lengths:
        weights = np.zeros((n, 2))
        for tags in itertools.product((0, 1), repeat=n):
            w = start[tags[0]] * np.prod([t[a, b] for a, b in zip(tags, tags[1:])]) * np.prod([odds[at + k] if y else 1 for k, y in enumerate(tags)])
            for k, y in enumerate(tags):
                weights[k, y] += w
        expected += list(weights[:, 1] / weights.sum(axis=1))
        at += n
    for steps in (4, 16, 256):  # several columns per sequence, and several sequences per column
        monkeypatch.setattr(toxicity, "STEPS", steps)
        forward, backward = chain(odds, toxicity._firsts(lengths), t, start)
        both = forward * backward
        np.testing.assert_allclose(both[1] / both.sum(axis=0), expected, rtol=1e-9)


def made_up(rng, toxic):
    """Made-up text; two invented insults stand for toxic words."""
    words = [f"{rng.choice('bdfgklm')}{rng.choice('aeiou')}{rng.choice('nrst')}{rng.choice('aeiou')}" for _ in range(rng.randrange(5, 60))]
    for _ in range(3 if toxic else 0):
        words.insert(rng.randrange(len(words)), rng.choice(["Grobnik", "zwarfle!"]))
    return " ".join(words)


def test_held_out_documents_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, toxic_spans string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 200] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    got = {r["doc_id"]: r for r in score_toxicity(docs, model).collect()}
    assert sum((got[i]["toxicity"] >= 0.7) == bool(y) for i, _, y in rows[200:]) >= 196
    text = "fine words, Grobnik zwarfle! and more"
    odd = spark.createDataFrame([(1, text), (1, text), (2, None), (3, ""), (None, "fine " * 200_000 + "grobnik")], "doc_id long, text string")
    found = score_toxicity(odd, model).collect()
    assert [text[s["start"] : s["end"]] for s in found[1]["toxic_spans"]] == ["Grobnik zwarfle!"]
    assert found[0] == found[1] and found[0]["toxicity"] > 0.7 > found[2]["toxicity"] == found[3]["toxicity"]
    assert [(s["start"], s["end"]) for s in found[4]["toxic_spans"]] == [(1_000_000, 1_000_007)]
    assert score_toxicity(odd.limit(0), model).count() == 0


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["toxicity"] for r in score_toxicity(docs, model).collect()] == [0.0]
    assert ToxicityModel().mark([b""])[1] == [0]


def test_long_documents_are_replaced_or_reported(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_PER_LABEL", 20)
    rng = random.Random(5)
    # Made-up documents; two thirds are too long to learn from.
    rows = [(i, made_up(rng, i % 2 == 0) + " fine" * (2_000 if i % 3 else 0), int(i % 2 == 0)) for i in range(240)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    learned = []
    monkeypatch.setattr(ToxicityModel, "fit", lambda self, texts, labels: learned.extend(labels) or self)
    train_toxicity(docs, labels)
    assert (learned.count(0), learned.count(1)) == (20, 20)
    with pytest.raises(ValueError, match="labelled documents"):
        train_toxicity(docs, labels, F.expr("toxic = 0 or doc_id % 3 > 0"))
