"""Order-independent document fingerprints that can be edited in place.

A document is taken as the multiset of its paragraphs.  Every paragraph hashes
to a wide vector, and the document's fingerprint is the sum of those vectors,
each lane modulo a power of two.  Sums do not depend on order, and a paragraph
can be added to or removed from a fingerprint without reading the document.

Two kinds of lanes make up the vector.  VOTES lanes add one hash bit per
paragraph; centred, they are a random projection of the paragraph counts, so
their cosine estimates how much two documents share.  CHECKS lanes add wide
hash parts, which makes equal sums of different multisets improbable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two 30-bit counters, each with a spare bit above it, share one long.  No text
# that fits a row has as many paragraphs as they can count.
FIELD, STEP, PER_LONG = 30, 31, 2
VOTE_WORDS = 31
VOTES = VOTE_WORDS * PER_LONG
VOTE_BITS = sum(1 << (STEP * i) for i in range(PER_LONG))
VOTE_MASK = sum(((1 << FIELD) - 1) << (STEP * i) for i in range(PER_LONG))
# The check lanes add 32-bit hash parts modulo 2**60.
CHECKS = 2
CHECK_MASK = (1 << 60) - 1
#: Long lines are cut at the ends of sentences: ``. `` starts a new paragraph.
SENTENCE_END, SENTENCE_BREAK = ". ", ".\n "


def paragraph_hashes(text: Column) -> Column:
    """One 64-bit hash per paragraph.  Null counts as empty text, which has one
    empty paragraph."""
    return F.transform(F.split(F.replace(F.coalesce(text, F.lit("")), F.lit(SENTENCE_END), F.lit(SENTENCE_BREAK)), "\n"), lambda p: F.xxhash64(p))


def _vote(h: Column, word: int) -> Column:
    return F.shiftrightunsigned(h, word).bitwiseAND(F.lit(VOTE_BITS))


def _check(h: Column, lane: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(h, F.lit(lane)), 32)


def fingerprint(hashes: Column) -> Column:
    """The fingerprint of a multiset of paragraph hashes: an array of longs, the
    number of paragraphs first.  Every element is a sum of masked parts, so no
    intermediate sum leaves the range of a long."""

    def total(part, mask: int) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda acc, h: (acc + part(h)).bitwiseAND(F.lit(mask)))

    votes = [total(lambda h, w=w: _vote(h, w), VOTE_MASK) for w in range(VOTE_WORDS)]
    checks = [total(lambda h, c=c: _check(h, c), CHECK_MASK) for c in range(CHECKS)]
    return F.array(F.size(hashes).cast("long"), *votes, *checks)


def _masks() -> Column:
    return F.array(*[F.lit(m) for m in [CHECK_MASK] + [VOTE_MASK] * VOTE_WORDS + [CHECK_MASK] * CHECKS])


def insert(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of ``a`` and ``b`` together."""
    both = F.arrays_zip(a.alias("a"), b.alias("b"), _masks().alias("m"))
    return F.transform(both, lambda x: (x["a"] + x["b"]).bitwiseAND(x["m"]))


def delete(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the paragraphs of ``b``: each lane adds
    the complement of ``b`` to its power of two."""
    # One more than the mask in every counter of the element.
    ones = F.array(*[F.lit(m) for m in [1] + [VOTE_BITS] * VOTE_WORDS + [1] * CHECKS])
    both = F.arrays_zip(a.alias("a"), b.alias("b"), _masks().alias("m"), ones.alias("o"))
    return F.transform(both, lambda x: (x["a"] + (x["m"] - x["b"] + x["o"]).bitwiseAND(x["m"])).bitwiseAND(x["m"]))


def to_text(fp: Column) -> Column:
    """Fixed-width lowercase hexadecimal form."""
    return F.lower(F.array_join(F.transform(fp, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def _centred(fp: Column) -> Column:
    """The vote lanes as differences between set and clear bits."""
    n = F.element_at(fp, 1)
    words = F.slice(fp, 2, VOTE_WORDS)
    low = F.lit((1 << FIELD) - 1)
    return F.flatten(F.transform(words, lambda w: F.array(*[
        (F.shiftright(w, STEP * i).bitwiseAND(low) * 2 - n).cast("double") for i in range(PER_LONG)
    ])))


def likeness(a: Column, b: Column) -> Column:
    """Between 0 and 1: 1 for equal fingerprints, else the cosine of the vote
    lanes, negative ones as 0.  It estimates the paragraphs in common over the
    geometric mean of both counts, with an error of about 1 / sqrt(VOTES)."""
    products = F.zip_with(_centred(a), _centred(b), lambda x, y: F.struct((x * y).alias("xy"), (x * x).alias("xx"), (y * y).alias("yy")))
    cosine = F.aggregate(
        products,
        F.struct(F.lit(0.0).alias("xy"), F.lit(0.0).alias("xx"), F.lit(0.0).alias("yy")),
        lambda acc, p: F.struct(*[(acc[k] + p[k]).alias(k) for k in ("xy", "xx", "yy")]),
        lambda acc: F.when((acc["xx"] > 0) & (acc["yy"] > 0), acc["xy"] / F.sqrt(acc["xx"]) / F.sqrt(acc["yy"])).otherwise(0.0),
    )
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def add_fingerprint(df: DataFrame, text: str, name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of the text column ``text``.

    Texts of any length are read whole; null counts as empty.  The hashes get a
    column of their own first, so that they are computed once for all lanes."""
    hashed = df.withColumn("__hashes", paragraph_hashes(F.col(text)))
    return hashed.withColumn(name, fingerprint(F.col("__hashes"))).drop("__hashes")
