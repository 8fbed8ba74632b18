"""A prefix trie over all conversations.

Conversations that start with the same turns share the nodes of those turns,
so the trie tells how often each opening occurs, where conversations part, and
how many bytes of repeated context a cache would save.

The conversations are dealt into ranges of ids, and each task reads its range
in blocks.  A block keeps vertical bitmaps: for every (position, turn) the set
of the block's conversations that have this turn there.  Going depth first, the
intersection of a node's set with the sets of the next position gives its
children; the set's size and the conversations that end there are what the
block adds to the node.  Nodes are then added up over all blocks.

Sums over whole subtrees need each node once, though many blocks hold a part
of it.  A node is therefore counted for its smallest member only.  Whoever is
the smallest member of a node is so in all deeper nodes on its path, so one
depth per conversation says which nodes count for it.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opulens.sources.storage import materialize

#: A block ends after this many conversations, or turns, whichever comes first.
#: It may end inside a conversation, which the next block then continues.
CONVERSATIONS_PER_BLOCK, TURNS_PER_BLOCK = 2048, 1 << 18
ROWS_PER_BATCH = 10_000
ROOT = 0
#: Node keys are 128-bit numbers; a child's follows from its parent's and the turn.
_STEP, _KEY = 0x2D358DCCAA6C78A58BB84B93962EACC9, (1 << 128) - 1


@dataclass
class _Conversation:
    """The part of a conversation that a block holds.  ``depth``, ``node`` and
    ``size`` are the turns before it, their node and their bytes."""

    id: int
    facts: tuple
    depth: int = 0
    node: int = ROOT
    size: int = 0
    turns: list[tuple[int, int]] = field(default_factory=list)
    ended: bool = True

    def rest(self) -> "_Conversation":
        node, size = self.node, self.size
        for key, length in self.turns:
            node, size = _child(node, key), size + length
        return _Conversation(self.id, self.facts, self.depth + len(self.turns), node, size)


def _child(node: int, turn: int) -> int:
    return (node * _STEP + turn + 1) & _KEY


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[_Conversation]]:
    """Blocks of conversations from rows in order of conversation and turn."""
    block: list[_Conversation] = []
    n_turns = 0
    for batch in batches:
        for conv, high, low, size, *facts in zip(*(c.to_pylist() for c in batch.columns)):
            new = not block or block[-1].id != conv
            if block and (n_turns >= TURNS_PER_BLOCK or (new and len(block) >= CONVERSATIONS_PER_BLOCK)):
                last = block[-1]
                last.ended = new
                yield block
                block, n_turns = [] if new else [last.rest()], 0
            if new:
                block.append(_Conversation(conv, tuple(facts)))
            if high is not None:
                block[-1].turns.append(((high & (1 << 64) - 1) << 64 | low & (1 << 64) - 1, size))
                n_turns += 1
    if block:
        yield block


@dataclass
class _Part:
    """What a block knows of a node."""

    node: int
    parent: int
    depth: int
    before: int
    size: int
    members: int
    ended: int


def _bits(members: int) -> Iterator[int]:
    while members:
        lowest = members & -members
        yield lowest.bit_length() - 1
        members ^= lowest


def _walk(block: list[_Conversation]) -> Iterator[_Part]:
    """All nodes of a block, depth first."""
    having: dict[tuple[int, int], int] = defaultdict(int)
    stopping: dict[int, int] = defaultdict(int)
    starts: dict[tuple[int, int, int], int] = defaultdict(int)
    unfinished = 0
    for i, c in enumerate(block):
        bit = 1 << i
        starts[c.depth, c.node, c.size] |= bit
        for at, (turn, _) in enumerate(c.turns, c.depth + 1):
            having[at, turn] |= bit
        stopping[c.depth + len(c.turns)] |= bit
        unfinished |= 0 if c.ended else bit
    for (start, node, before), members in starts.items():
        # A continued conversation was counted where it left off.
        stack = [_Part(node, ROOT, start, before, 0, members, 0)]
        while stack:
            part = stack.pop()
            stopped = part.members & stopping.get(part.depth, 0)
            part.ended = stopped & ~unfinished
            if part.depth > start or start == 0:
                yield part
            elif part.ended:
                yield _Part(part.node, ROOT, part.depth, part.before, 0, 0, part.ended)
            going = part.members & ~stopped
            while going:
                first = block[(going & -going).bit_length() - 1]
                turn, size = first.turns[part.depth - first.depth]
                same = going & having[part.depth + 1, turn]
                stack.append(_Part(_child(part.node, turn), part.node, part.depth + 1, part.before + part.size, size, same, 0))
                going ^= same


def _packed(number: int) -> bytes:
    return number.to_bytes(16, "big")


def _emit(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_PER_BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_PARTS = "node binary, parent binary, depth long, before long, size long, members long, smallest long, first_end long, ends string"
_PARTS_ARROW = pa.schema(
    [("node", pa.binary()), ("parent", pa.binary()), *((c, pa.int64()) for c in ("depth", "before", "size", "members", "smallest", "first_end")), ("ends", pa.string())]
)


def _node_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every block's share of every node, with the ids that end there."""

    def rows() -> Iterator[tuple]:
        for block in _blocks(batches):
            for p in _walk(block):
                ends = [block[i].id for i in _bits(p.ended)]
                smallest = block[next(_bits(p.members))].id if p.members else None
                yield (
                    _packed(p.node), _packed(p.parent) if p.members and p.depth else None, p.depth, p.before, p.size, p.members.bit_count(), smallest,
                    ends[0] if ends else None, ",".join(map(str, ends)),
                )

    return _emit(rows(), _PARTS_ARROW)


_NODES = "node binary, parent binary, depth long, before long, size long, members long, smallest long, ends_sha256 string"
_NODES_ARROW = pa.schema(
    [("node", pa.binary()), ("parent", pa.binary()), *((c, pa.int64()) for c in ("depth", "before", "size", "members", "smallest")), ("ends_sha256", pa.string())]
)


def _merge_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes from their parts, which come in order of node and ids.  The lists
    of ids pass through the digest one by one."""

    def rows() -> Iterator[tuple]:
        now, digest, listed = None, None, False
        for batch in batches:
            for node, parent, depth, before, size, members, smallest, _, ends in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or node != now[0]:
                    if now is not None:
                        yield (*now, digest.hexdigest())
                    now, digest, listed = [node, parent, depth, before, size, 0, None], hashlib.sha256(), False
                now[5] += members
                if members:
                    now[1], now[3], now[4] = parent, before, size
                    now[6] = smallest if now[6] is None else min(now[6], smallest)
                if ends:
                    digest.update((("," if listed else "") + ends).encode())
                    listed = True
        if now is not None:
            yield (*now, digest.hexdigest())

    return _emit(rows(), _NODES_ARROW)


_SUMS_ARROW = pa.schema([("node", pa.binary()), ("leaves", pa.int64()), ("shared", pa.int64())])


def _subtree_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every block's share of the sums over subtrees.  A conversation's facts
    are the first depth where it is the smallest member, the bytes before that
    depth, and whether it stands for a leaf."""

    def rows() -> Iterator[tuple]:
        for block in _blocks(batches):
            for p in _walk(block):
                leaves = shared = 0
                for i in _bits(p.members):
                    own_from, known, is_leaf = block[i].facts
                    leaves += is_leaf
                    # Up to there, its turns repeat those of a smaller member.
                    shared += known - p.before if own_from > p.depth else 0
                if leaves or shared:
                    yield _packed(p.node), leaves, shared

    return _emit(rows(), _SUMS_ARROW)


def _in_order(rows: DataFrame) -> DataFrame:
    """Ranges of conversations, each with its turns in order."""
    return rows.repartitionByRange("conv").sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "high", "low").drop("turn")


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per distinct opening, that is, per sequence of first turns (role
    and text) that some conversation starts with, from the empty one on.

    Columns: ``conv_id`` (the smallest conversation with this opening),
    ``depth`` (its turns), ``parent_conv_id`` (that of the opening one turn
    shorter), ``n_convs``, ``n_children``, ``n_leaves`` (openings in its subtree
    that none continues), ``saved_bytes`` (bytes of last texts in its subtree
    that other conversations repeat) and ``ends_sha256`` (digest of the ids of
    conversations that consist of just this opening, ascending, with commas).

    Turns go by ``turn``, null first, ties in the order of a hash.  Null role or
    text counts as empty; rows with a null id belong to no conversation.
    Conversations without turns take part if ``conversations`` lists their ids.
    Other columns are ignored; no conversations give an empty table.

    Turns are told apart by a 128-bit hash, and only the hash leaves the scan.
    One task reads a conversation's turns one after the other."""
    parts = [F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))]
    rows = turns.select(
        F.col(conversation).cast("long").alias("conv"), F.col(turn).alias("turn"),
        F.xxhash64(F.lit(1), *parts).alias("high"), F.xxhash64(F.lit(2), *parts).alias("low"), F.octet_length(parts[1]).cast("long").alias("size"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conversation).cast("long").alias("conv")).distinct(), allowMissingColumns=True)
    rows = materialize(rows.where("conv IS NOT NULL"))

    shares = _in_order(rows).mapInArrow(_node_parts, _PARTS)
    nodes = shares.repartition("node").sortWithinPartitions("node", F.col("first_end").asc_nulls_first()).mapInArrow(_merge_parts, _NODES)
    nodes = materialize(nodes)
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))

    own = nodes.groupBy(F.col("smallest").alias("conv")).agg(
        F.min("depth").alias("own_from"), F.min_by("before", "depth").alias("known"), F.max((F.col("n_children") == 0).cast("long")).alias("is_leaf")
    )
    whole = rows.groupBy("conv").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("whole"))
    facts = whole.join(own, "conv", "left").select(
        "conv", F.coalesce("own_from", F.lit((1 << 63) - 1)).alias("own_from"), F.coalesce("known", "whole").alias("known"), F.coalesce("is_leaf", F.lit(0)).alias("is_leaf")
    )
    sums = _in_order(rows.join(facts, "conv")).mapInArrow(_subtree_sums, "node binary, leaves long, shared long")
    sums = sums.groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("shared").alias("saved_bytes"))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("smallest").alias("parent_conv_id"))
    return nodes.join(sums, "node", "left").join(parents, "parent", "left").select(
        F.col("smallest").alias("conv_id"), "depth", "parent_conv_id", F.col("members").alias("n_convs"), "n_children",
        "n_leaves", "saved_bytes", "ends_sha256",
    )
