"""The prefix trie against a plain dictionary of openings.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from opulens.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, node int, depth string"


def openings(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children.update(n[:-1] for n in members if n)
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    out = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(convs), len(node), parent, len(convs), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("limits", [(2048, 1 << 18), (3, 7)])
def test_nodes_match_plain_openings(spark, monkeypatch, limits):
    # The small limits end blocks inside conversations.
    monkeypatch.setattr(trie, "CONVERSATIONS_PER_BLOCK", limits[0])
    monkeypatch.setattr(trie, "TURNS_PER_BLOCK", limits[1])
    pick = random.Random(7)
    talks = {c: [("ua"[d % 2], pick.choice(["", "yes", "é" * 3])) for d in range(pick.randint(1, 9))] for c in range(-20, 80)}
    talks |= {c: [("u", "hello"), ("a", "hello")] for c in range(100, 180)} | {500: [("u", "hello")] * 40}
    rows = [(c, t, r or None, x or None, 1, "x") for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    pick.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in [*talks, 900]], "conv_id long")
    got = [tuple(r) for r in trie.prefix_trie(df, ids).collect()]
    assert len(got) == len(set(got))
    assert set(got) == openings(talks | {900: []})


def test_empty_table_and_missing_values(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert trie.prefix_trie(empty).count() == 0
    # Null turns come first, null ids belong to no conversation.
    df = spark.createDataFrame([(1, 5, "a", "b", 0, ""), (1, None, None, None, 0, ""), (None, 1, "a", "b", 0, "")], SCHEMA)
    assert {tuple(r) for r in trie.prefix_trie(df).collect()} == openings({1: [("", ""), ("a", "b")]})
