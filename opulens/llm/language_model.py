"""A log-bilinear language model that scores whole documents.

The softmax has two levels.  On the first, the FREQUENT_WORDS most frequent
words stand for themselves, and all others fall into CLASSES by how they begin.
Within its class, a word's probability follows its count in the training
documents, and one share per class is kept for unseen words.

On the first level every unit, word or class, has a context and a target vector.
Their product, with a bias, says how likely one unit follows another.  The
vectors are trained in numpy by noise-contrastive estimation on the counts of
all neighbouring units of all training documents.  There are only so many pairs
of units, whatever the corpus.  So the noise need not be drawn: each step is a
few matrix products over all pairs, with the noise's expected counts.  One more
product then gives the normalised log-probabilities of all units after each.

Counting and scoring words runs on blocks of documents.  A block only needs the
counts of its own words, so no task holds the whole vocabulary.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opulens.sources.storage import write_job_table

FREQUENT_WORDS, CLASSES, BEGINNING_BYTES = 1536, 511, 3
#: The end of a text, which also stands before its first word, is unit 0.
END, UNITS = 0, 1 + FREQUENT_WORDS + CLASSES
DIMENSIONS, NOISE_RATIO, STEPS, RATE = 64, 20.0, 120, 0.1
#: Units seen less often than STEADY move less; PENALTY keeps vectors short.
STEADY, PENALTY = 10.0, 3.0
SMOOTHING = 0.1
BLOCK_BYTES = 12_000_000
REMEMBERED_WORDS = 500_000


def word_class(word: bytes) -> int:
    """The unit of a word that isn't frequent."""
    return 1 + FREQUENT_WORDS + zlib.crc32(word[:BEGINNING_BYTES]) % CLASSES


def _class_column(word: Column) -> Column:
    return F.lit(1 + FREQUENT_WORDS) + F.crc32(F.substring(word, 1, BEGINNING_BYTES)) % CLASSES


def unit_log_probabilities(pairs: np.ndarray) -> np.ndarray:
    """Natural logarithms of P(unit | unit before), a line per unit before, from
    the counts of neighbouring units in the same layout."""
    pairs = pairs.astype(np.float32)
    n, rng, shift = len(pairs), np.random.default_rng(0), float(np.log(NOISE_RATIO))
    before, after = pairs.sum(axis=1), pairs.sum(axis=0)
    usual = (after + 1) / (after.sum() + n)
    noise = NOISE_RATIO * before[:, None] * usual
    context, target = rng.normal(0, 0.1, (2, n, DIMENSIONS)).astype(np.float32)
    values = [context, target, np.zeros(n, np.float32)]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1):
        # Scores are relative to the noise; what isn't noise is to be told from it.
        real = 1 / (1 + np.exp(np.clip(shift - context @ target.T - values[2], -60, 60)))
        off = pairs - (pairs + noise) * real
        slopes = (
            (off @ target - PENALTY * context) / (before + STEADY)[:, None],
            (off.T @ context - PENALTY * target) / (after + STEADY)[:, None],
            off.sum(axis=0) / (after + STEADY),
        )
        rate = RATE if step <= 2 * STEPS / 3 else RATE / 3
        for value, slope, mean, square in zip(values, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value += rate * (mean / (1 - 0.9**step)) / np.sqrt(square / (1 - 0.99**step) + 1e-12)
    scores = (context @ target.T + values[2] + np.log(usual)).astype(np.float64)
    top = scores.max(axis=1, keepdims=True)
    return scores - top - np.log(np.exp(scores - top).sum(axis=1, keepdims=True))


def _count(table: pa.Table) -> pa.Table:
    """A block's words with their training counts, 0 for those only seen elsewhere."""
    types: dict[bytes, int] = {}
    taught = [np.zeros(0, np.int64)]
    for text, learn in zip(table["text"], table["learn"]):
        codes = [types.setdefault(w, len(types)) for w in text.as_py().lower().split()]
        if learn.as_py():
            taught.append(np.array(codes, np.int64))
    counts = np.bincount(np.concatenate(taught), minlength=len(types))
    block = table["block"][0].as_py() if table.num_rows else 0
    return pa.table({"block": pa.array([block] * len(types), pa.int64()), "word": pa.array(list(types), pa.binary()), "n": pa.array(counts, pa.int64())})


def _count_pairs(batches: Iterable[pa.RecordBatch], frequent: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """A task's counts of neighbouring units."""
    known, counts = dict(frequent), np.zeros(UNITS * UNITS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            words = text.as_py().lower().split()
            units = [known.get(w) or known.setdefault(w, word_class(w)) for w in words]
            if len(known) > REMEMBERED_WORDS:
                known = dict(frequent)
            codes = np.array([END, *units, END], np.int64)
            np.add.at(counts, codes[:-1] * UNITS + codes[1:], 1)
    found = np.flatnonzero(counts)
    for some in np.array_split(found, 1 + len(found) // 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(counts[some])], names=["pair", "n"])


def score_texts(df: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text, learned from the rows where
    ``learn`` holds.

    Words are runs without ASCII white space, A-Z lower-cased; every text ends
    with one more token.  Columns: the key, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (word counts alone) and
    ``score`` (the model).  Null text counts as empty; repeated rows are scored
    and counted each; an empty table stays empty."""
    spark = df.sparkSession
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    docs = df.select(
        F.pmod(F.xxhash64(F.col(key), F.crc32(body)), F.lit(blocks)).cast("long").alias("block"), F.col(key).alias("key"),
        body.alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"),
    )
    counted = write_job_table(docs.select("block", "text", "learn").groupBy("block").applyInArrow(_count, "block long, word binary, n long"), "word_counts")
    words = write_job_table(counted.groupBy("word").agg(F.sum("n").alias("c")), "vocabulary")
    seen = words.where("c > 0")
    frequent = {bytes(r["word"]): i for i, r in enumerate(seen.orderBy(F.desc("c"), "word").limit(FREQUENT_WORDS).collect(), 1)}

    pairs = docs.where("learn").select("text").mapInArrow(lambda batches: _count_pairs(batches, frequent), "pair int, n long")
    # At most one row per pair of units.
    found = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(UNITS * UNITS)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    table = table.reshape(UNITS, UNITS)
    ends = int(table[:, END].sum())
    after = spark.sparkContext.broadcast((unit_log_probabilities(table) / np.log(10)).astype(np.float32))

    per_class = seen.groupBy(_class_column(F.col("word")).cast("int").alias("k")).agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("v")).collect()
    total, distinct = sum(r["n"] for r in per_class) + ends, sum(r["v"] for r in per_class) + (ends > 0)
    # What a class's words have together, without the frequent ones.
    mass = np.full(UNITS, SMOOTHING)
    for r in per_class:
        mass[r["k"]] += r["n"] + SMOOTHING * r["v"]
    for word, unit in frequent.items():
        mass[word_class(word)] -= table[:, unit].sum() + SMOOTHING
    mass, base = np.log10(np.maximum(mass, SMOOTHING)), np.log10(total + SMOOTHING * (distinct + 1))

    def score(docs: pa.Table, vocabulary: pa.Table) -> pa.Table:
        types = {w: i for i, w in enumerate(vocabulary["word"].to_pylist())}
        count = np.r_[vocabulary["c"].to_numpy(), ends]
        units = np.array([*(frequent.get(w) or word_class(w) for w in types), END], np.int64)
        weight = np.log10(count + SMOOTHING)
        inside = np.where(units > FREQUENT_WORDS, weight - mass[units], 0.0)
        rows = []
        for body in docs["text"]:
            codes = np.array([*map(types.__getitem__, body.as_py().lower().split()), len(types)], np.int64)
            unit = units[codes]
            model = after.value[np.r_[END, unit[:-1]], unit].sum(dtype=float) + inside[codes].sum()
            rows.append((len(codes), int((count[codes] > 0).sum()), float(weight[codes].sum() - len(codes) * base), float(model)))
        n, known, plain, model = zip(*rows) if rows else ((), (), (), ())
        return pa.table({
            "key": docs["key"], "n_tokens": pa.array(n, pa.int64()), "n_known": pa.array(known, pa.int64()),
            "train_tokens": pa.array([total] * len(n), pa.int64()), "base_score": pa.array(plain, pa.float64()), "score": pa.array(model, pa.float64()),
        })

    lookup = counted.select("block", "word").join(words, "word").select("block", "word", "c")
    schema = docs.select("key").withColumns({c: F.lit(0).cast("long") for c in ("n_tokens", "n_known", "train_tokens")} | {c: F.lit(0.0) for c in ("base_score", "score")}).schema
    scored = docs.drop("learn").groupBy("block").cogroup(lookup.groupBy("block")).applyInArrow(score, schema)
    return scored.withColumnRenamed("key", key)
