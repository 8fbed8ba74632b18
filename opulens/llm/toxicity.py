"""Toxic spans and document scores from a linear-chain conditional random field.

The field tags every word as clean or toxic from its spelling and its
neighbours.  Only whole documents are labelled, so the words of the training
documents are labelled first: in a toxic document, those whose spelling speaks
most clearly for toxic documents.  The forward-backward pass gives each word's
probability of being toxic; a document's score comes from these alone.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bounds of the training sample: documents per label, and bytes of a document.
SAMPLE_PER_LABEL, SAMPLE_BYTES = 700, 6_000
PREFIXES = (4, 5, 6, 7)
PUNCTUATION = b".,;:!?\"'()[]{}|*#%_-~`<>"
#: Evidence (in nats) below which no word counts as toxic.
LEAST_EVIDENCE = 4.0
TRAINING_STEPS, LEARNING_RATE, PENALTY = 40, 0.5, 0.02
TOXIC_SHARE = 0.15
STEPS = 256
PORTION_BYTES = 4_000_000
REMEMBERED_WORDS = 500_000
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def spellings(word: bytes) -> set[bytes]:
    """The features of a word: itself without outer punctuation, and how it
    begins.  A leading = tells whole words from beginnings."""
    bare = word.strip(PUNCTUATION)
    return {b"=" + bare, *(bare[:n] for n in PREFIXES if len(bare) >= n)} if bare else set()


def chain(odds: np.ndarray, first: np.ndarray, transition: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages (2 x n, each pair scaled to sum 1) of many
    sequences at once.

    ``odds`` is each word's weight of the toxic against the clean state, and
    ``first`` marks where a sequence begins; there the transition forgets the
    state before.  The words are laid out in columns of STEPS and all columns
    advance together.  What enters a column follows from the columns' transfer
    matrices, which are computed first, one row for each entering state."""
    n = len(odds)
    lanes = max(1, -(-n // STEPS))
    e, goes_on = np.ones(lanes * STEPS), np.zeros(lanes * STEPS)
    e[:n], goes_on[:n] = odds, ~first
    e, goes_on = (np.ascontiguousarray(x.reshape(lanes, STEPS).T) for x in (e, goes_on))
    # The next state's clean and toxic weight, from a clean (c) and a toxic (t) one.
    c0, c1, t0, t1 = (goes_on * (transition[i, j] - start[j]) + start[j] for i in (0, 1) for j in (0, 1))
    c1, t1 = c1 * e, t1 * e

    rows = []
    for clean in (1.0, 0.0):
        x, y, scale = np.full(lanes, clean), np.full(lanes, 1 - clean), np.zeros(lanes)
        for k in range(STEPS):
            x, y = x * c0[k] + y * t0[k], x * c1[k] + y * t1[k]
            if k % 8 == 7:
                total = x + y
                x, y, scale = x / total, y / total, scale + np.log(total)
        rows.append((x, y, scale))
    top = np.maximum(rows[0][2], rows[1][2])
    (p00, p01), (p10, p11) = ((x * np.exp(scale - top), y * np.exp(scale - top)) for x, y, scale in rows)
    enter, leave = np.empty((2, lanes)), np.empty((2, lanes))
    columns = list(zip(*(p.tolist() for p in (p00, p01, p10, p11))))
    x = y = 0.5
    for k, (a, b, c, d) in enumerate(columns):
        enter[:, k] = x, y
        x, y = x * a + y * c, x * b + y * d
        x, y = x / (x + y), y / (x + y)
    x = y = 0.5
    for k in range(lanes - 1, -1, -1):
        a, b, c, d = columns[k]
        leave[:, k] = x, y
        x, y = a * x + b * y, c * x + d * y
        x, y = x / (x + y), y / (x + y)

    forward, backward = np.empty((2, lanes, STEPS)), np.empty((2, lanes, STEPS))
    x, y = enter
    for k in range(STEPS):
        x, y = x * c0[k] + y * t0[k], x * c1[k] + y * t1[k]
        total = x + y
        x, y = x / total, y / total
        forward[0, :, k], forward[1, :, k] = x, y
    x, y = leave
    for k in range(STEPS - 1, -1, -1):
        backward[0, :, k], backward[1, :, k] = x, y
        x, y = c0[k] * x + c1[k] * y, t0[k] * x + t1[k] * y
        total = x + y
        x, y = x / total, y / total
    return forward.reshape(2, -1)[:, :n], backward.reshape(2, -1)[:, :n]


def document_features(toxic: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
    """Per document: its clearest word, and how many words are toxic by weight."""
    ends = np.cumsum(lengths)
    out = np.zeros((len(ends), 2))
    full = np.asarray(lengths) > 0
    starts = (ends - lengths)[full]
    if len(starts):
        out[full, 0] = np.maximum.reduceat(toxic, starts)
        out[full, 1] = np.log1p(np.add.reduceat(toxic**2, starts))
    return out


class ToxicityModel:
    """Weights of the field and of the document score.  Until it is fitted, and
    where one label is missing, every score is 0."""

    def __init__(self) -> None:
        self.weights: dict[bytes, float] = {}
        self.bias, self.transition, self.start = -6.0, np.full((2, 2), 0.5), np.full(2, 0.5)
        self.document = None
        self.known: dict[bytes, float] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def _odds(self, word: bytes) -> float:
        odds = math.exp(max(-30.0, min(30.0, self.bias + sum(self.weights.get(s, 0.0) for s in spellings(word)))))
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        self.known[word] = odds
        return odds

    def mark(self, texts: Sequence[bytes]) -> tuple[np.ndarray, list[int]]:
        """Each word's probability of being toxic, and each text's word count."""
        words = [t.lower().split() for t in texts]
        known = self.known
        lengths = [len(w) for w in words]
        odds = np.fromiter((known.get(x) or self._odds(x) for w in words for x in w), float, sum(lengths))
        return self._marginals(odds, lengths), lengths

    def _marginals(self, odds: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
        forward, backward = chain(odds, _firsts(lengths), self.transition, self.start)
        clean, toxic = forward * backward
        return toxic / (clean + toxic)

    def score(self, toxic: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
        if self.document is None:
            return np.zeros(len(lengths))
        x = document_features(toxic, lengths)
        return 1 / (1 + np.exp(-np.clip(x @ self.document[:2] + self.document[2], -30, 30)))

    def fit(self, texts: Sequence[bytes], labels: Sequence[int]) -> ToxicityModel:
        y = np.asarray(labels, bool)
        if not y.any() or y.all():
            return self
        types: dict[bytes, int] = {}
        coded = [np.array([types.setdefault(w, len(types)) for w in t.lower().split()], np.int64) for t in texts]
        lengths = [len(c) for c in coded]
        tokens = np.concatenate(coded)
        numbers: dict[bytes, int] = {}
        of_type = np.array([(i, numbers.setdefault(f, len(numbers))) for i, w in enumerate(types) for f in sorted(spellings(w))], np.int64).reshape(-1, 2)
        in_toxic, in_clean = _documents_with(of_type, tokens, np.repeat(np.arange(len(texts)), lengths), y, len(types), len(numbers))
        repeated = in_toxic + in_clean > 1
        of_type = of_type[repeated[of_type[:, 1]]]

        # Word labels.
        share = y.mean()
        a, b = in_toxic, in_clean
        evidence = np.where(a > (a + b) * share, a * np.log((a + 0.1) / (a + b + 0.2) / share), 0) - 3 * b
        by_type = np.zeros(len(types))
        np.maximum.at(by_type, of_type[:, 0], evidence[of_type[:, 1]])
        clear = by_type[tokens]
        best = np.zeros(len(texts))
        full = np.array(lengths) > 0
        if full.any():
            best[full] = np.maximum.reduceat(clear, (np.cumsum(lengths) - lengths)[full])
        marked = np.repeat(y, lengths) & (clear >= np.maximum(LEAST_EVIDENCE, 0.5 * np.repeat(best, lengths)))

        # The field's weights, by gradient steps on the conditional likelihood.
        first = _firsts(lengths)
        inner = np.flatnonzero(~first)
        seen_pairs = np.bincount(2 * marked[inner - 1] + marked[inner], minlength=4).reshape(2, 2)
        self.transition = (seen_pairs + 1) / (seen_pairs.sum(axis=1, keepdims=True) + 2)
        self.start = np.array([np.sum(~marked[first]) + 1, np.sum(marked[first]) + 1]) / (first.sum() + 2)
        log_t = np.log(self.transition)
        weights, bias = np.zeros(len(numbers)), 0.0
        g_w, g_b, g_t = np.full(len(numbers), 1e-6), 1e-6, np.full((2, 2), 1e-6)
        for _ in range(TRAINING_STEPS):
            by_type = bias + np.bincount(of_type[:, 0], weights[of_type[:, 1]], len(types))
            odds = np.exp(np.clip(by_type, -30, 30))[tokens]
            forward, backward = chain(odds, first, np.exp(log_t), self.start)
            clean, toxic = forward * backward
            off = marked - toxic / (clean + toxic)
            t = np.exp(log_t)
            later = backward[0, inner], backward[1, inner] * odds[inner]
            pairs = [[forward[i, inner - 1] * t[i, j] * later[j] for j in (0, 1)] for i in (0, 1)]
            total = pairs[0][0] + pairs[0][1] + pairs[1][0] + pairs[1][1]
            d_t = seen_pairs - np.array([[np.sum(p / total) for p in row] for row in pairs])
            d_w = np.bincount(of_type[:, 1], np.bincount(tokens, off, len(types))[of_type[:, 0]], len(numbers)) - PENALTY * weights
            d_b = off.sum()
            g_w, g_b, g_t = g_w + d_w**2, g_b + d_b**2, g_t + d_t**2
            weights += LEARNING_RATE * d_w / np.sqrt(g_w)
            bias += LEARNING_RATE * d_b / np.sqrt(g_b)
            log_t += LEARNING_RATE * d_t / np.sqrt(g_t)
        self.weights = {f: float(w) for f, w in zip(numbers, weights) if abs(w) > 1e-3}
        self.bias, self.transition, self.known = float(bias), np.exp(log_t), {}

        # The document score, as if TOXIC_SHARE of the documents were toxic.
        x = np.c_[document_features(self._marginals(np.exp(np.clip(bias + np.bincount(of_type[:, 0], weights[of_type[:, 1]], len(types)), -30, 30))[tokens], lengths), lengths), np.ones(len(y))]
        weight = np.where(y, TOXIC_SHARE / y.mean(), (1 - TOXIC_SHARE) / (1 - y.mean())) / len(y)
        self.document = np.zeros(3)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ self.document, -30, 30)))
            slope = x.T @ (weight * (y - p)) - 0.002 * self.document
            curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.002 * np.eye(3)
            self.document += np.linalg.solve(curve, slope)
        return self


def _documents_with(of_type: np.ndarray, tokens: np.ndarray, document: np.ndarray, toxic: np.ndarray, n_types: int, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """How many toxic and how many clean documents have each feature."""
    each = np.unique(document * n_types + tokens)
    document, word = each // n_types, each % n_types
    n = np.bincount(of_type[:, 0], minlength=n_types)
    first = np.cumsum(n) - n
    place = np.arange(n[word].sum()) - np.repeat(np.cumsum(n[word]) - n[word], n[word])
    pairs = np.unique(np.repeat(document, n[word]) * n_features + of_type[np.repeat(first[word], n[word]) + place, 1])
    is_toxic = toxic[pairs // max(1, n_features)]
    return tuple(np.bincount(pairs[x] % max(1, n_features), minlength=n_features).astype(float) for x in (is_toxic, ~is_toxic))


def _firsts(lengths: Sequence[int]) -> np.ndarray:
    n = int(np.sum(lengths))
    first = np.zeros(n, bool)
    starts = np.cumsum(lengths) - lengths if len(lengths) else np.zeros(0, np.int64)
    first[starts[np.asarray(lengths) > 0].astype(np.int64)] = True
    return first


def train_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, doc: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit a model to labelled documents.

    Of each label, the SAMPLE_PER_LABEL rows with the smallest hash of their id
    are used, among those whose text has at most SAMPLE_BYTES bytes.  ``learn``
    restricts the labelled rows.  Labels other than 0 and 1, and rows without an
    id or text, are left out.  Without any labelled document nothing is toxic;
    if only one of the labels has usable documents, or none has, it's an error."""
    rows = labels.where(learn) if learn is not None else labels
    rows = rows.select(F.col(doc).alias("id"), F.col(label).cast("int").alias("y")).where("id is not null and y in (0, 1)")
    texts = docs.select(F.col(doc).alias("id"), F.col(text).cast("binary").alias("text")).where("text is not null")
    short = texts.where(F.octet_length("text") <= SAMPLE_BYTES)
    usable = rows.join(short.select("id"), "id", "left_semi")
    chosen = {r["id"]: r["y"] for y in (0, 1) for r in usable.where(F.col("y") == y).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_PER_LABEL).collect()}
    if len(set(chosen.values())) < 2 and not rows.join(texts.select("id"), "id", "left_semi").isEmpty():
        raise ValueError(f"toxic and clean labelled documents of at most {SAMPLE_BYTES} bytes are needed, found only labels {sorted(set(chosen.values()))}")
    sample = sorted((str(r["id"]), bytes(r["text"]), chosen[r["id"]]) for r in short.where(F.col("id").isin(list(chosen))).collect())
    return ToxicityModel().fit([t for _, t, _ in sample], [y for *_, y in sample])


def _spans(text: str, toxic: np.ndarray) -> list[dict]:
    """Character ranges of runs of words that are more likely toxic than not."""
    spans: list[dict] = []
    joined = False
    for word, p in zip(WORD.finditer(text), toxic):
        if p >= 0.5 and joined:
            spans[-1]["end"] = word.end()
        elif p >= 0.5:
            spans.append({"start": word.start(), "end": word.end()})
        joined = p >= 0.5
    return spans


def portions(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about PORTION_BYTES of text each."""
    sizes = np.cumsum([0, *(len(t.as_buffer()) if t.is_valid else 0 for t in texts)])
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + PORTION_BYTES, side="right")) - 1)
        yield at, end
        at = end


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (by default all) with ``toxicity`` (0 to 1) and
    ``toxic_spans``, the character ranges (start, end) of the offending words.

    Texts are read whole; null counts as empty, which has no toxic word.  Kept
    columns named like an added one are dropped."""
    added = ("toxicity", "toxic_spans")
    kept = [c for c in (df.columns if keep is None else keep) if c not in added]
    rows = df.select(*kept, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("__text"))
    spans = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("end")))
    schema = rows.drop("__text").withColumns({"toxicity": F.lit(0.0), "toxic_spans": spans}).schema
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    # Plain values travel to the executors, which need not know the class.
    shared = df.sparkSession.sparkContext.broadcast(vars(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel()
        vars(model).update(shared.value)
        for batch in batches:
            for at, end in portions(batch.column(len(kept))):
                part = batch.slice(at, end - at)
                texts = part.column(len(kept)).to_pylist()
                toxic, lengths = model.mark(texts)
                ends = np.cumsum(lengths)
                most = document_features(toxic, lengths)[:, 0]
                found = [_spans(t.decode(), toxic[e - n : e]) if m >= 0.5 else [] for t, e, n, m in zip(texts, ends, lengths, most)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(model.score(toxic, lengths)), pa.array(found, span_type)], names=[*kept, *added]
                )

    return rows.mapInArrow(score, schema)
