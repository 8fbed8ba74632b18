"""Cheapest repairs against a search over all edits.  All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random

from opulens.llm.dialogue_repair import FOLLOWS, Grammar, conversation_digests, diagnose, repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string, place int"


def cheapest(symbols: str) -> tuple[int, str]:
    """Dijkstra's search over (turns done, state), least edits first."""
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, audit, i, state = heapq.heappop(heap)
        if i == len(symbols) and state in (0, 3):
            return cost, audit
        if (i, state) in done:
            continue
        done.add((i, state))
        moves = [(5, "I", 0, FOLLOWS[s][state]) for s in "ua" if state in FOLLOWS[s]]
        if i < len(symbols):
            moves.append((2, "D", 1, state))
            own, late = symbols[i].lower(), 5 * symbols[i].isupper()
            if own != "-":
                moves += [(late, "K", 1, FOLLOWS[own][state])] if state in FOLLOWS.get(own, {}) else []
                moves += [(late + 1, "R", 1, FOLLOWS[s][state]) for s in "ua" if state in FOLLOWS[s]]
        for more, letter, step, after in moves:
            heapq.heappush(heap, (cost + more, audit + letter, i + step, after))


def test_grammar_finds_the_cheapest_edits():
    pick = random.Random(3)
    strings = ["".join(pick.choices("suaxSUAX-", [1, 6, 6, 1, 1, 1, 1, 1, 2], k=pick.randint(0, 12))) for _ in range(1500)]
    grammar = Grammar()
    for part in (strings[:500], strings[500:]):
        grammar.learn(p for p in part if p)
    assert len(grammar.rules) > 50
    for s in strings:
        assert grammar.cheapest(s) == cheapest(s), s


def test_long_conversations_are_put_together_from_pieces():
    grammar, text = Grammar(), "s" + "ua" * 4000 + "-" + "au" * 30
    grammar.learn(text[i : i + 64] for i in range(0, len(text), 64))
    assert grammar.cheapest(text) == cheapest(text)


def test_diagnosis_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello! "),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 4, "user", " \n"), (2, 5, "user", "Well?"),
        (3, None, None, None), (4, 7, "tool", "Ends early"), (5, 1, "assistant", "A."), (5, 2, "user", "B."), (None, 1, "user", "Lost."),
    ]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    report = diagnose(df)
    got = {r[0]: tuple(r)[1:] for r in report.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 0, 3, 5, "KDDR"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        4: (0, 0, 0, 1, 0, 2, "D"),
        5: (0, 0, 0, 0, 0, 2, "RR"),
    }
    fixed = repair(df, report)
    turns = {(r["conv_id"], r["place"]): (r["role"], r["text"], r["edit"]) for r in fixed.collect()}
    assert turns == {
        (1, 1): ("system", "Be brief.", "K"), (1, 2): ("user", "Hi.", "K"), (1, 3): ("assistant", "Hello! ", "K"),
        (2, 1): ("user", "Hi.", "K"), (2, 2): ("assistant", "Well?", "R"), (5, 1): ("user", "A.", "R"), (5, 2): ("assistant", "B.", "R"),
    }
    digests = {r[0]: r[1] for r in conversation_digests(fixed).collect()}
    assert digests == {1: _sha("system:Be brief.\nuser:Hi.\nassistant:Hello! "), 2: _sha("user:Hi.\nassistant:Well?"), 5: _sha("user:A.\nassistant:B.")}
    empty = df.limit(0)
    assert diagnose(empty).count() == 0 and repair(empty, diagnose(empty)).count() == 0


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
