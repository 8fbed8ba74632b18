"""Byte-level BPE encoding in linear time, and decoding.

A text is cut by the vocabulary's split pattern, and every piece is encoded by
itself.  Instead of merging pairs again and again, the encoder walks through a
piece with the longest token that starts at each place, found by an
Aho-Corasick automaton.  A token may follow another only if merging would have
left the two side by side.  Where it may not, a shorter token is tried, then
the previous one is taken back.  The result equals that of the merges.

The automaton works on strings, so bytes are mapped to the 256 Latin-1
characters.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import partial

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: How many pieces, and of what length, an encoder remembers.
REMEMBERED_PIECES, REMEMBERED_LENGTH = 400_000, 40
ROWS_PER_BATCH = 500


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A rank file: per line a token in base64 and its rank.  The vocabulary is
    a fixed file of some ten thousand lines."""
    lines = (r[0].split() for r in spark.read.text(path).collect())
    return {base64.b64decode(parts[0]): int(parts[1]) for parts in lines if parts}


class Encoder:
    """Encodes and decodes UTF-8 bytes with the given ranks, where lower ranks
    merge first and every single byte has a rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks, self.pattern = ranks, pattern
        self.tokens = dict(sorted((i, t) for t, i in ranks.items()))
        self.packed = {i: i.to_bytes(4, "little") for i in self.tokens}
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.shorter = {i: next((ranks[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in ranks), None) for i, t in self.tokens.items()}
        for i, t in self.tokens.items():
            left = self.shorter[i]
            while left is not None:
                right = ranks.get(t[len(self.tokens[left]) :])
                if left < i and right is not None and right < i and self._stay_apart(left, right):
                    self.merged[left, right] = i
                    self.parts[i] = (left, right)
                    break
                left = self.shorter[left]
        self.fits.clear()
        self._prepare()

    def _prepare(self) -> None:
        self.find = regex.compile(self.pattern).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self.known: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("find", "automaton", "known")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the merges of both tokens' bytes end in these two tokens.

        The last merges are undone one by one, on whichever side came later.
        At each step the two tokens at the border must not have had a merge of
        their own that would have come first."""
        before = 1 << 62
        while True:
            joint = self.merged.get((left, right))
            if joint is not None and joint < before:
                return False
            sides = ((left, True), (right, False)) if left > right else ((right, False), (left, True))
            for token, is_left in sides:
                if token in self.parts:
                    # A merge on the right loses against an equal one further left.
                    before = token if is_left else token + 1
                    left, right = (self.parts[token][1], right) if is_left else (left, self.parts[token][0])
                    break
            else:
                return True

    def _may_follow(self, left: int, right: int) -> bool:
        pair = (left, right)
        if pair not in self.fits:
            if len(self.fits) >= REMEMBERED_PIECES:
                self.fits.clear()
            self.fits[pair] = self._stay_apart(left, right)
        return self.fits[pair]

    def encode_piece(self, piece: bytes) -> list[int]:
        longest: list[int] = [0] * len(piece)
        for end, (length, rank) in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - length] = rank  # ends rise, so the longest comes last
        out: list[int] = []
        at, token = 0, longest[0] if piece else None
        dead = bytearray(len(piece) + 1)  # places from where the rest can't be encoded
        while at < len(piece):
            end = at + len(self.tokens[token]) if token is not None else 0
            if token is None:
                dead[at] = 1
                token = out.pop()
                at -= len(self.tokens[token])
                token = self.shorter[token]
            elif not dead[end] and (not out or self._may_follow(out[-1], token)):
                out.append(token)
                at = end
                token = longest[at] if at < len(piece) else None
            else:
                token = self.shorter[token]
        return out

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        known, out = self.known, []
        for piece in self.find(text):
            ids = known.get(piece)
            if ids is None:
                ids = b"".join(map(self.packed.__getitem__, self.encode_piece(piece.encode())))
                if len(piece) <= REMEMBERED_LENGTH:
                    if len(known) >= REMEMBERED_PIECES:
                        known.clear()
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


def _shared_encoder(values: dict) -> Encoder:
    """The encoder with these values, made once per Python worker."""
    if "encoder" not in values:
        coder = Encoder.__new__(Encoder)
        coder.__setstate__(values["state"])
        values["encoder"] = coder
    return values["encoder"]


def _code(batches: Iterable[pa.RecordBatch], encoder) -> Iterator[pa.RecordBatch]:
    coder = _shared_encoder(encoder.value)
    for large in batches:
        for at in range(0, large.num_rows, ROWS_PER_BATCH):
            batch = large.slice(at, ROWS_PER_BATCH)
            ids = [coder.encode(t.as_py() or "") for t in batch.column(batch.num_columns - 1)]
            added = [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array([coder.decode(i) for i in ids], pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], names=[*batch.schema.names[:-1], "n_tokens", "ids", "decoded"])
    # The worker may live on for other work.
    coder.known.clear()
    coder.fits.clear()


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The ``keep`` columns (by default all but the text) and, per row,
    ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``, the bytes that the ids stand for.

    Texts are encoded whole; null counts as empty, which has no ids.  Kept
    columns named like an added one are dropped.  ``vocabulary`` is a rank file
    that the session can read.  Special tokens are ordinary text."""
    spark = df.sparkSession
    # Plain values travel to the executors, which need not know the class.
    encoder = spark.sparkContext.broadcast({"state": Encoder(read_ranks(spark, vocabulary), pattern).__getstate__()})
    added = ("n_tokens", "ids", "decoded")
    kept = [c for c in (keep if keep is not None else [c for c in df.columns if c != text]) if c not in added]
    rows = df.select(*kept, F.col(text).alias("__text"))
    schema = rows.drop("__text").withColumns({"n_tokens": F.lit(0).cast("long"), "ids": F.lit(b""), "decoded": F.lit(b"")}).schema
    return rows.mapInArrow(partial(_code, encoder=encoder), schema)
