"""Formatting conversations as training windows of bounded length.

A long conversation does not fit one training example.  Running token totals
cut it into spans of whole turns; every span becomes a window that starts with
the conversation's system turn and the last few turns before the span, as
context.  Each assistant turn is a training target in exactly one window; where
it is repeated as context it is masked.

Template: ``### <role>: <text></turn>`` and a line feed per turn.  Control
strings inside a text are broken up with a backslash, reversibly, so no text
can forge a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opulens.sources.storage import write_job_table

TARGET_ROLE = "assistant"
SYSTEM_ROLE = "system"
TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
TURNS_PER_BLOCK = 1024
CHARS_PER_TOKEN = 4
#: Turns repeated from earlier blocks sort by their place less this, so first.
GUEST = 1 << 62


def escape(text: Column) -> Column:
    """Break up the template's control strings: backslashes are doubled, then a
    single backslash goes between two #, and into ``</turn>``."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.regexp_replace(doubled, "#(?=#)", r"#\\"), F.lit("</turn>"), F.lit("<\\/turn>"))


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    joined = F.regexp_replace(F.replace(text, F.lit("<\\/turn>"), F.lit("</turn>")), r"#\\(?=#)", "#")
    return F.replace(joined, F.lit("\\\\"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.regexp_replace(escape(role), ":(?= )", r":\\")


def _unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(role, r":\\(?= )", ":"))


def format_windows(
    turns: DataFrame,
    *,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    budget: int = 2048,
    history: int = 2,
    history_tokens: int = 512,
) -> DataFrame:
    """One row per training window.

    ``budget`` bounds the tokens of a window's new turns; only a single turn
    that is longer by itself exceeds it, in a window of its own.  Up to
    ``history`` preceding turns whose start lies within ``history_tokens`` are
    repeated, and the system turn (a first turn of role ``system``) always is.
    A turn's tokens are estimated as its formatted characters over four.  Spans
    also end where the turn number passes a multiple of TURNS_PER_BLOCK, so that
    a very long conversation is the work of many tasks.

    Columns: the conversation id, ``first_turn`` (0-based place of the first new
    turn), ``n_turns`` and ``n_repeated`` (turns in the window, repeated ones
    first), ``text``, and ``targets``, an array of (start, length) character
    ranges, 0-based, to train on.

    Null role or text counts as empty.  Turns are ordered by ``turn``, null
    first, ties by role, then text; repeated rows are separate turns.  Null ids
    form one conversation.  Other columns are ignored; an empty table gives an
    empty one.
    """
    rows = turns.select(
        F.col(conversation).alias("conv"),
        F.coalesce(F.col(turn).cast("long"), F.lit(-(1 << 62))).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).withColumn("block", F.floor(F.col("turn") / TURNS_PER_BLOCK))
    own = rows.withColumns({"ahead": F.lit(0).cast("long"), "base": F.lit(0).cast("long")})
    blocks = _blocks_of_long_conversations(rows)
    if not blocks.isEmpty():
        own = own.unionByName(_earlier_turns(rows, blocks, history))
    guest = F.col("ahead") < 0

    # Texts are shuffled here, and not again until the windows are complete.
    order = Window.partitionBy("conv", "block").orderBy("ahead", "turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    head = F.concat(F.lit(TURN_START), _escape_role(F.col("role")), F.lit(ROLE_END))
    placed = own.withColumns({"head": head, "body": escape(F.col("text"))}).withColumn("piece", F.concat("head", "body", F.lit(TURN_END)))
    placed = placed.withColumn("chars", F.length("piece").cast("long")).withColumn("tokens", F.ceil(F.col("chars") / CHARS_PER_TOKEN))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(before), F.lit(0))

    placed = placed.select(
        "conv", "block", "role", "piece", "chars", "tokens", "ahead", "turn", "text",
        F.length("head").alias("head_chars"), F.length("body").cast("long").alias("body_chars"),
        F.when(guest, F.col("ahead") + GUEST).otherwise(F.first("base").over(order) + total((~guest).cast("long"))).alias("place"),
        total(F.col("tokens")).alias("start"), total(F.col("chars")).alias("at"), total(F.when(~guest, F.col("tokens"))).alias("spent"),
    )
    # New turns of a span start within one half budget.  A turn of more than the
    # other half is the last to start there, and gets a span of its own.
    half = budget // 2
    span = 2 * F.floor(F.col("spent") / half) + (F.col("tokens") > half).cast("long")
    turn_before = F.struct("place", "start", "role", "piece", "chars")
    recent = F.collect_list(turn_before).over(order.rowsBetween(-history, -1)) if history else F.array().cast("array<struct<place:long,start:long,role:string,piece:string,chars:long>>")
    placed = placed.withColumns({"span": span, "opening": F.first(turn_before).over(order), "recent": recent}).where(~guest)

    target = F.when(F.col("role") == TARGET_ROLE, F.struct((F.col("at") + F.col("head_chars")).alias("start"), F.col("body_chars").alias("length")))
    spans = placed.groupBy("conv", "block", "span").agg(
        F.min_by(F.struct("place", "start", "at", "opening", "recent"), "place").alias("first"),
        F.array_sort(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
        F.array_sort(F.collect_list(target)).alias("targets"),
    )
    first, opening = F.col("first"), F.col("first.opening")
    is_system = (opening["role"] == SYSTEM_ROLE) & (first["place"] > 0)
    near = F.filter(first["recent"], lambda t: (t["place"] > 0) | ~is_system)
    near = F.filter(near, lambda t: t["start"] >= first["start"] - history_tokens)
    spans = spans.withColumn("again", F.concat(F.when(is_system, F.array(opening)).otherwise(F.slice(near, 1, 0)), near))
    shift = F.aggregate("again", F.lit(0).cast("long"), lambda n, t: n + t["chars"]) - first["at"]
    return spans.select(
        F.col("conv").alias(conversation), first["place"].alias("first_turn"),
        (F.size("pieces") + F.size("again")).cast("long").alias("n_turns"), F.size("again").cast("long").alias("n_repeated"),
        F.concat(F.array_join("again.piece", ""), F.array_join("pieces.piece", "")).alias("text"),
        F.transform("targets", lambda t: F.struct((t["start"] + shift).alias("start"), t["length"].alias("length"))).alias("targets"),
    )


def _blocks_of_long_conversations(rows: DataFrame) -> DataFrame:
    """(conv, block, n, base): the blocks of conversations with several, their
    turns, and the turns before them.  Reads no texts.  Written, so that Spark
    knows its size when it plans the joins."""
    blocks = rows.groupBy("conv", "block").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("conv")
    blocks = blocks.withColumns({
        "base": F.coalesce(F.sum("n").over(whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "most": F.sum("n").over(whole),
    })
    return write_job_table(blocks.where("most > n").drop("most"), "long_conversations")


def _earlier_turns(rows: DataFrame, blocks: DataFrame, history: int) -> DataFrame:
    """For every later block of a conversation, its guests: the first turn of the
    conversation and the last ``history`` turns before the block."""
    held = blocks.select(F.col("conv").alias("c"), F.col("block").alias("b"), "n", "base")
    ends = rows.join(held, rows["conv"].eqNullSafe(held["c"]) & (rows["block"] == held["b"])).drop("c", "b", "block")
    number = F.row_number().over(Window.partitionBy("conv", "base").orderBy("turn", "role", "text"))
    ends = ends.withColumn("number", number).withColumn("place", F.col("base") + F.col("number") - 1)
    ends = ends.where((F.col("place") == 0) | (F.col("number") > F.col("n") - history)).drop("number", "n", "base")
    places = F.array(F.lit(0).cast("long"))
    if history:
        places = F.array_union(places, F.sequence(F.greatest(F.col("base") - history, F.lit(0)), F.col("base") - 1))
    wanted = blocks.where("base > 0").select(F.col("conv").alias("c"), "block", "base", F.explode(places).alias("p"))
    guests = ends.join(wanted, ends["conv"].eqNullSafe(wanted["c"]) & (ends["place"] == wanted["p"]))
    return guests.select("conv", "turn", "role", "text", "block", (F.col("place") - GUEST).alias("ahead"), "base")


def read_turns(text: Column) -> Column:
    """The turns of a formatted window, as an array of (role, text)."""
    pieces = F.split(text, TURN_END)
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        cut = F.locate(ROLE_END, piece)
        role = F.substring(piece, F.lit(len(TURN_START) + 1), cut - 1 - len(TURN_START))
        return F.struct(_unescape_role(role).alias("role"), unescape(F.substring(piece, cut + len(ROLE_END), F.length(piece))).alias("text"))

    return F.transform(pieces, turn)


def read_targets(text: Column, targets: Column) -> Column:
    """The texts under the training mask, unescaped, in order."""
    return F.transform(targets, lambda t: unescape(F.substring(text, (t["start"] + 1).cast("int"), t["length"].cast("int"))))


def conversation_digests(windows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Per conversation, digests of what its formatted windows say: all turns
    once (role, line feed, text, line feed), and all text to train on."""
    # Windows travel as they are, and are read where a conversation comes together.
    window = F.struct("first_turn", "n_repeated", "n_turns", "text", "targets")
    whole = windows.groupBy(conversation).agg(
        F.sum(F.col("n_turns") - F.col("n_repeated")).alias("n_turns"), F.sum(F.length("text")).alias("formatted_chars"),
        F.array_sort(F.collect_list(window)).alias("windows"),
    )

    def fresh(w: Column) -> Column:
        new = F.slice(read_turns(w["text"]), w["n_repeated"].cast("int") + 1, w["n_turns"].cast("int"))
        return F.array_join(F.transform(new, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")

    read = whole.withColumns({
        "turns": F.array_join(F.transform("windows", fresh), ""),
        "loss": F.array_join(F.transform("windows", lambda w: F.array_join(read_targets(w["text"], w["targets"]), "")), ""),
    })
    return read.select(
        conversation, "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
