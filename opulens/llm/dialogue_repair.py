"""Mending the structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation, ending with an assistant turn.  Turns can be
kept, given to the other speaker, deleted, or inserted without text; each edit
has its cost, and blank and repeated turns must go.

What an edit may do depends only on a turn's speaker and fault, so a
conversation is a string over a few symbols.  Between the states "nothing yet",
"after system", "after user" and "after assistant", every symbol has a matrix of
least costs, and the matrix of a longer string is the min-plus product of those
of its parts.  Conversations repeat the same runs of symbols over and over.
Re-Pair grammar compression replaces the most frequent pair of symbols by a
rule, again and again, so each run is worked out once and shared.  With every
cost goes the list of edits that has it, as a rope: a tree of shared pieces
that is only written out for the result.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST_REROLE, COST_DELETE, COST_INSERT, COST_TRUNCATED = 1, 2, 5, 5
FAULTS = ("blank", "duplicate", "truncated")
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SPEAKERS = (("u", "user"), ("a", "assistant"))
FOLLOWS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Strings are compressed and remembered in pieces of this many symbols.
PIECE = 64
CONVERSATIONS_AT_ONCE, REMEMBERED = 4096, 200_000

#: A rope is a string or a pair of ropes; a matrix has a (cost, rope) for each
#: pair of states that the symbols can lead through.
Rope = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def letters(rope: Rope) -> Iterator[str]:
    stack = [rope]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            yield from part
        else:
            stack += (part[1], part[0])


def _before(a: Rope, b: Rope) -> bool:
    if a is b:
        return False
    return next((x < y for x, y in zip_longest(letters(a), letters(b), fillvalue="") if x != y), False)


def _offer(table: dict, key, cost: int, rope: Rope) -> None:
    """Keep the cheaper edits, and of equal ones the first in ASCII order."""
    held = table.get(key)
    if held is None or cost < held[0] or (cost == held[0] and _before(rope, held[1])):
        table[key] = (cost, rope)


def _insertions() -> Matrix:
    """The fewest insertions that lead from one state to another."""
    out: Matrix = {(p, p): (0, "") for p in range(4)}
    for _ in range(3):
        for (p, q), (cost, rope) in list(out.items()):
            for speaker in "ua":
                if q in FOLLOWS[speaker]:
                    _offer(out, (p, FOLLOWS[speaker][q]), cost + COST_INSERT, rope + INSERT)
    return out


INSERTIONS = _insertions()


def symbol_matrix(symbol: str) -> Matrix:
    """The edits of one turn, with insertions before it.  Symbols are the first
    letter of the role, as a capital for truncated turns, ``x`` for any other
    role, and ``-`` for turns that must go."""
    out: Matrix = {}
    for (p, q), (cost, rope) in INSERTIONS.items():
        _offer(out, (p, q), cost + COST_DELETE, rope + DELETE)
        if symbol == "-":
            continue
        left = cost + (COST_TRUNCATED if symbol.isupper() else 0)
        after = FOLLOWS.get(symbol.lower(), {}).get(q)
        if after is not None:
            _offer(out, (p, after), left, rope + KEEP)
        for speaker in "ua":
            if q in FOLLOWS[speaker]:
                _offer(out, (p, FOLLOWS[speaker][q]), left + COST_REROLE, rope + REROLE)
    return out


def product(a: Matrix, b: Matrix) -> Matrix:
    """Min-plus product: the cheapest way through both parts.  Every rope ends
    with the letter of its last turn, so none is the start of an equal-cost one
    and the order of ropes survives joining."""
    out: Matrix = {}
    for (p, q), (cost, rope) in a.items():
        for r in range(4):
            if (q, r) in b:
                more, rest = b[q, r]
                _offer(out, (p, r), cost + more, (rope, rest))
    return out


class Grammar:
    """Re-Pair rules with one transfer matrix each."""

    def __init__(self) -> None:
        self.matrices: list[Matrix] = []
        self.terminals: dict[str, int] = {}
        self.rules: dict[tuple[int, int], int] = {}
        self.pieces: dict[str, Matrix] = {}

    def _terminal(self, symbol: str) -> int:
        if symbol not in self.terminals:
            self.terminals[symbol] = len(self.matrices)
            self.matrices.append(symbol_matrix(symbol))
        return self.terminals[symbol]

    def _rule(self, pair: tuple[int, int]) -> int:
        if pair not in self.rules:
            self.rules[pair] = len(self.matrices)
            self.matrices.append(product(self.matrices[pair[0]], self.matrices[pair[1]]))
        return self.rules[pair]

    def learn(self, pieces: Iterable[str]) -> None:
        """Compress new pieces together and work out their matrices."""
        if len(self.pieces) > REMEMBERED:
            self.__init__()
        new = [p for p in dict.fromkeys(pieces) if p not in self.pieces]
        texts = [[self._terminal(s) for s in p] for p in new]
        counts: Counter = Counter()
        places: dict[tuple[int, int], set[int]] = defaultdict(set)

        def count(i: int, sign: int) -> None:
            for pair in zip(texts[i], texts[i][1:]):
                counts[pair] += sign
                places[pair].add(i)

        for i in range(len(texts)):
            count(i, 1)
        # Counts in the heap may be out of date; the true one is looked up.
        heap = [(-n, pair) for pair, n in counts.items()]
        heapify(heap)
        while heap:
            n, pair = heappop(heap)
            if counts[pair] != -n:
                if counts[pair] > 1:
                    heappush(heap, (-counts[pair], pair))
                continue
            if n > -2:
                break
            rule = self._rule(pair)
            for i in places.pop(pair):
                count(i, -1)
                texts[i] = _replace(texts[i], pair, rule)
                count(i, 1)
                for new_pair in zip(texts[i], texts[i][1:]):
                    if rule in new_pair:
                        heappush(heap, (-counts[new_pair], new_pair))
        for piece, text in zip(new, texts):
            whole = self.matrices[text[0]]
            for symbol in text[1:]:
                whole = product(whole, self.matrices[symbol])
            self.pieces[piece] = whole

    def cheapest(self, symbols: str) -> tuple[int, str]:
        """The least cost of a conversation's edits, and their letters."""
        if not symbols:
            return 0, ""
        parts = [self.pieces[piece] for piece in _pieces(symbols)]
        while len(parts) > 1:
            parts = [product(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        best: dict = {}
        for (p, q), (cost, rope) in parts[0].items():
            for end in (NOTHING, ASSISTANT):
                if p == NOTHING and (q, end) in INSERTIONS:
                    more, rest = INSERTIONS[q, end]
                    _offer(best, 0, cost + more, (rope, rest))
        cost, rope = best[0]
        return cost, "".join(letters(rope))


def _pieces(symbols: str) -> list[str]:
    return [symbols[i : i + PIECE] for i in range(0, len(symbols), PIECE)]


def _replace(text: list[int], pair: tuple[int, int], rule: int) -> list[int]:
    out, i = [], 0
    while i < len(text):
        if i + 1 < len(text) and (text[i], text[i + 1]) == pair:
            out.append(rule)
            i += 2
        else:
            out.append(text[i])
            i += 1
    return out


_REPORT_ARROW = pa.schema([("conv", pa.int64()), *((c, pa.int64()) for c in ("gaps", *FAULTS, "illegal", "cost")), ("audit", pa.string())])
_REPORT = "conv long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_LEGAL = {"su", "ua", "au"}


def _report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, from narrow rows in order."""
    grammar = Grammar()
    held: list[tuple[list[int], str]] = []

    def solve() -> pa.RecordBatch:
        grammar.learn(piece for _, symbols in held for piece in _pieces(symbols))
        rows = [(*counts, *grammar.cheapest(symbols)) for counts, symbols in held]
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _REPORT_ARROW)], schema=_REPORT_ARROW)

    now = None
    for batch in batches:
        for conv, turn, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv", "turn", "initial", "fault"))):
            if now is None or conv != now[0]:
                if now is not None:
                    held.append(_counted(*now))
                    if len(held) == CONVERSATIONS_AT_ONCE:
                        yield solve()
                now = (conv, [None, None, 0], Counter(), bytearray(), [None])
            _, turns, counts, symbols, last = now
            if turn is not None and turn != turns[1]:
                turns[:] = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
            counts[fault] += 1
            counts["illegal"] += last[0] is not None and last[0] + initial not in _LEGAL
            last[0] = initial
            symbol = initial if initial in ("s", "u", "a") else "x"
            symbols += ("-" if fault in FAULTS[:2] else symbol.upper() if fault else symbol).encode()
    if now is not None:
        held.append(_counted(*now))
        yield solve()


def _counted(conv: int, turns: list, counts: Counter, symbols: bytearray, _) -> tuple[list[int], str]:
    gaps = turns[1] - turns[0] + 1 - turns[2] if turns[2] else 0
    return [conv, gaps, *(counts[f] for f in FAULTS), counts["illegal"]], symbols.decode()


def _turns(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Rows with clean names, and the hash that breaks ties of ``turn``."""
    rows = df.select(
        F.col(conversation).cast("long").alias("conv"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).where("conv IS NOT NULL")
    return rows.withColumns({"high": F.xxhash64(F.lit(1), "role", "text"), "low": F.xxhash64(F.lit(2), "role", "text")})


#: The order of a conversation's turns; Spark sorts nulls first.
ORDER = ["turn", "high", "low"]


def diagnose(df: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``gaps`` (missing turn numbers), the numbers of
    ``blank``, ``duplicate`` and ``truncated`` turns (the first fault of a turn
    counts), ``illegal`` (neighbouring speakers that may not follow each other),
    and the ``cost`` and ``audit`` of the cheapest repair.  The audit has a
    letter per edit, in order: K keep, R give to user or assistant, D delete,
    I insert.  Of equally cheap repairs the first in ASCII order is taken.

    A turn is blank without anything but white space, a duplicate if its role
    and text occurred earlier in the conversation, and truncated if it doesn't
    end with . ! or ?.  Null role or text counts as empty.  Turns go by
    ``turn``, null first, ties in the order of a hash.  Rows with a null id are
    left out, other columns ignored; an empty table gives an empty one.

    Texts stay where they are; only hashes and flags are shuffled.  A task
    reads a conversation turn by turn and holds one byte for each."""
    rows = _turns(df, conversation, turn, role, text)
    words = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    flaw = F.when(words == "", "blank").when(~F.right(words, F.lit(1)).isin(*SENTENCE_ENDS), "truncated")
    narrow = rows.select("conv", "turn", "high", "low", F.left("role", F.lit(1)).alias("initial"), flaw.alias("fault")).repartition("conv")
    earlier = F.row_number().over(Window.partitionBy("conv", "high", "low").orderBy("turn")) > 1
    fault = F.when((F.col("fault") == "blank") | ~F.col("earlier"), F.col("fault")).otherwise("duplicate")
    marked = narrow.withColumn("earlier", earlier).select("conv", "turn", "high", "low", "initial", fault.alias("fault"))
    report = marked.sortWithinPartitions("conv", *ORDER).mapInArrow(_report, _REPORT)
    return report.withColumnRenamed("conv", conversation)


_REPAIRED_ARROW = pa.schema([("conv", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])


def _apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns.  A conversation's audit comes first, then its turns."""
    conv, edits, state, place = None, iter(()), NOTHING, 0
    out: list[tuple] = []

    def add(speaker: str, role: str, text: str, edit: str) -> None:
        nonlocal state, place
        state, place = FOLLOWS[speaker][state], place + 1
        out.append((conv, place, role, text, edit))

    def next_edit() -> str | None:
        """The edit of the next turn, after the insertions before it."""
        for edit in edits:
            if edit != INSERT:
                return edit
            add(*SPEAKERS[state == USER], "", INSERT)
        return None

    for batch in batches:
        for new, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "audit", "role", "text"))):
            if audit is not None:
                next_edit()
                conv, edits, state, place = new, iter(audit), NOTHING, 0
                continue
            edit = next_edit()
            if edit == KEEP:
                add(role[0], role, text, edit)
            elif edit == REROLE:
                add(*SPEAKERS[state == USER], text, edit)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _REPAIRED_ARROW)], schema=_REPAIRED_ARROW)
            out.clear()
    next_edit()
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _REPAIRED_ARROW)], schema=_REPAIRED_ARROW)


def repair(
    df: DataFrame, report: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns of all conversations after the edits of ``report``, which is
    what ``diagnose`` says of the same rows.

    Columns: the conversation id, ``place`` (from 1), ``role``, ``text`` and
    ``edit`` (K, R or I).  Inserted turns have an empty text.  A conversation's
    turns are neighbouring rows, in order.  Texts are shuffled once and pass
    through the task one by one."""
    audits = report.select(F.col(conversation).alias("conv"), "audit")
    rows = _turns(df, conversation, turn, role, text).unionByName(audits, allowMissingColumns=True)
    placed = rows.repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), *ORDER).select("conv", "audit", "role", "text")
    return placed.mapInArrow(_apply, "conv long, place long, role string, text string, edit string").withColumnRenamed("conv", conversation)


_DIGEST_ARROW = pa.schema([("conv", pa.int64()), ("sha256", pa.string())])


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, digest = None, None
    for batch in batches:
        done = []
        for conv, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if conv != now:
                if digest:
                    done.append((now, digest.hexdigest()))
                now, digest = conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), _DIGEST_ARROW)], schema=_DIGEST_ARROW)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([now], pa.int64()), pa.array([digest.hexdigest()])], schema=_DIGEST_ARROW)


def conversation_digests(repaired: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """SHA-256 of every conversation that ``repair`` left a turn: one line
    ``role:text`` per turn."""
    rows = repaired.select(conversation, "role", "text")
    return rows.mapInArrow(_digest, "conv long, sha256 string").withColumnRenamed("conv", conversation)
