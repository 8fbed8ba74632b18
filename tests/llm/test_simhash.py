"""Near-duplicate groups against all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from opulens.llm.components import connected_components
from opulens.llm.simhash import add_simhash, gray_rank, keep_one_of_each_group, link_codes, near_duplicate_groups, simhash


def components_by_pairs(codes, limit=4):
    root = list(range(len(codes)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(codes)):
        for j in range(i):
            if (int(codes[i]) ^ int(codes[j])).bit_count() <= limit:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(codes))]


def near_codes(seed, n):
    rng = random.Random(seed)
    codes = [rng.getrandbits(64) for _ in range(n // 4)]
    while len(codes) < n:
        code = rng.choice(codes)
        for bit in rng.sample(range(64), rng.choice([1, 2, 4, 5, 9])):
            code ^= 1 << bit
        codes.append(code)
    return codes


def test_index_finds_the_components_of_all_pairs():
    codes = np.array(sorted(set(near_codes(1, 700))), dtype=np.uint64)
    codes = codes[np.argsort(gray_rank(codes))]
    got = link_codes(codes, np.zeros(len(codes), np.int64))
    assert got.tolist() == components_by_pairs(codes)


def test_fingerprint_by_definition():
    text = "The cat  SAT\ton the mat\nand the cat sat on the mat Ärger"
    words = [b"the", b"cat", b"sat", b"on", b"the", b"mat", b"and", b"the", b"cat", b"sat", b"on", b"the", b"mat", "Ärger".encode()]
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash(text.encode()) == expected
    assert simhash(b" \t\n") == 0
    assert simhash(b"One two") == xxhash.xxh64_intdigest(b"one two", 42)


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_groups_of_odd_rows(spark):
    # Made-up texts: a long one with near copies, repeated rows, empty and null texts.
    rng = random.Random(5)
    base = [f"w{rng.randrange(5000)}" for _ in range(3000)]
    rows = [(3, " ".join(base)), (9, " ".join(base[:-1] + ["other"])), (12, "  ".join(base)), (4, ""), (5, None), (6, "lone words here"), (6, "lone words here"), (None, "lone words here")]
    rows += [(100 + i, " ".join(f"v{rng.randrange(9000)}" for _ in range(80))) for i in range(20)]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component string, simhash int")
    codes = add_simhash(df, "text", ["doc_id"]).collect()
    roots = components_by_pairs([r["simhash"] % (1 << 64) for r in codes])
    smallest = {}
    for r, root in zip(codes, roots):
        if r["doc_id"] is not None:
            smallest[root] = min(smallest.get(root, 1 << 60), r["doc_id"])
    expected = sorted((str(r["doc_id"]), smallest[root]) for r, root in zip(codes, roots))
    assert sorted((str(r["doc_id"]), r["component"]) for r in near_duplicate_groups(df).collect()) == expected
    kept = sorted(str(r["doc_id"]) for r in keep_one_of_each_group(df).collect())
    assert kept == sorted(["3", "4", "6", "6", "None"] + [str(100 + i) for i in range(20)])
    assert near_duplicate_groups(df.limit(0)).count() == 0
