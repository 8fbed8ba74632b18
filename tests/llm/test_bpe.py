"""The encoder against a library that merges, on real vocabulary files."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from opulens.llm.bpe import SPLIT_PATTERN, Encoder, encode_texts, read_ranks


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def texts():
    rng = random.Random(3)
    alphabet = "aaabcdeeeinorst  \n\t'ÄéßñЖ中文🙂0123½Ⅷ.,!?<|>  \u0085\x1ć"
    yield from ["", " ", "a", "aaaaaaaaaaaaaaaaaaaaaaaaa", "it's they'll  we'd\n\n  x ", "<|endoftext|>", "internationalization" * 40, "é" * 500, "=" * 3000]
    for _ in range(400):
        yield "".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 200)))


def test_same_ids_as_merging(spark, vocabulary):
    ranks = read_ranks(spark, vocabulary)
    ours = Encoder(ranks)
    merging = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in texts():
        ids = ours.encode(text)
        assert list(memoryview(ids).cast("I")) == merging.encode_ordinary(text), text
        assert ours.decode(ids) == text.encode()


def test_table_with_odd_rows(spark, vocabulary):
    rows = [(1, "plain words", "x"), (1, "plain words", "x"), (2, None, None), (None, "", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = encode_texts(df, vocabulary)
    assert got.columns == ["doc_id", "n_tokens", "ids", "decoded"]
    assert sorted((str(r["doc_id"]), r["n_tokens"], bytes(r["decoded"])) for r in got.collect()) == [
        ("1", 2, b"plain words"), ("1", 2, b"plain words"), ("2", 0, b""), ("None", 0, b"")
    ]
    assert encode_texts(df.limit(0), vocabulary).count() == 0
