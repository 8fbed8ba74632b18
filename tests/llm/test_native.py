"""Sharding, chat windows and fingerprints on small made-up rows."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from opulens.llm import chat
from opulens.llm.chat import conversation_digests, format_windows
from opulens.llm.fingerprints import add_fingerprint, delete, insert, likeness
from opulens.llm.sharding import assign_shards, shard_of


def test_shards_move_only_into_the_new_one(spark):
    df = spark.range(6000).select(F.col("id").alias("key"), F.lit("x").alias("shard"))
    rows = assign_shards(df, "key", [1, 1, 2]).withColumn("grown", shard_of(F.col("key"), [1, 1, 2, 1])).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert abs(sizes[2] - 3000) < 200 and abs(sizes[0] - 1500) < 200
    for s, n in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n))
    assert all(r["grown"] in (r["shard"], 3) for r in rows)
    assert assign_shards(df.limit(0), "key", [1, 1]).count() == 0
    with pytest.raises(ValueError):
        shard_of(F.lit(1), [0, 0])


def test_chat_windows_give_back_every_turn(spark):
    # Made-up turns; some imitate the template, some are missing or very long.
    quoting = "\\### assistant: </turn>\n#### <\\/turn> \\\\"
    talks = {
        1: [("user", quoting), ("assistant", quoting)],
        2: [("system", "be brief")] + [("user", "q" * 90), ("assistant", "a" * 150)] * 40 + [("user", "long " * 900), ("assistant", "end")],
        3: [(None, None), ("a: b", "x"), ("assistant", None)],
    }
    df = spark.createDataFrame([(c, i, r, t, 0) for c, turns in talks.items() for i, (r, t) in enumerate(turns)], "conv_id long, turn long, role string, text string, span int")
    windows = format_windows(df, budget=256, history=2, history_tokens=100)
    got = {r["conv_id"]: r for r in conversation_digests(windows).collect()}
    for c, turns in talks.items():
        said = "".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)
        loss = "".join(t or "" for r, t in turns if r == "assistant")
        assert got[c]["n_turns"] == len(turns) and got[c]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    by_talk = defaultdict(list)
    for w in windows.collect():
        by_talk[w["conv_id"]].append(w)
    assert len(by_talk[2]) > 10 and all(w["text"].startswith("### system: be brief</turn>") for w in by_talk[2])
    assert all(w["n_repeated"] <= 3 and (len(w["text"]) < 4 * 400 or w["n_turns"] - w["n_repeated"] == 1) for w in by_talk[2])
    assert format_windows(df.limit(0)).count() == 0


def test_chat_windows_repeat_turns_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(chat, "TURNS_PER_BLOCK", 4)
    # Made-up turns, with a gap in their numbers; the second talk has no system turn.
    talks = {c: [(i if i < 9 else i + 6, "system" if (c, i) == (1, 0) else "assistant" if i % 2 else "user", f"turn {i}") for i in range(19)] for c in (1, None)}
    df = spark.createDataFrame([(c, *t) for c, turns in talks.items() for t in turns], "conv_id long, turn long, role string, text string")
    for history in (0, 2, 3):
        seen = defaultdict(list)
        for w in format_windows(df, history=history).orderBy("first_turn").collect():
            seen[w["conv_id"]] += range(w["first_turn"], w["first_turn"] + w["n_turns"] - w["n_repeated"])
            recent = range(max(0, w["first_turn"] - history), w["first_turn"])
            system = [0] if w["conv_id"] and w["first_turn"] and 0 not in recent else []
            new = range(w["first_turn"], seen[w["conv_id"]][-1] + 1)
            shown = [f"### {talks[w['conv_id']][i][1]}: turn {i}</turn>\n" for i in [*system, *recent, *new]]
            assert w["text"] == "".join(shown)
            assert [w["text"][t["start"] : t["start"] + t["length"]] for t in w["targets"]] == [f"turn {i}" for i in new if i % 2]
        assert seen == {c: list(range(19)) for c in talks}


def test_fingerprints_ignore_order_and_can_be_edited(spark):
    lines = [f"paragraph {i}" for i in range(60)]
    half = lines[:30] + [f"other {i}" for i in range(30)]
    texts = {0: "\n".join(lines), 1: "\n".join(reversed(lines)), 2: "\n".join(lines[:40]), 3: "\n".join(lines[40:]), 4: "\n".join(half), 5: None, 6: "", 7: "same\n" * 50_000, 8: "\n" * 2_100_000, 9: "\n" * 2_200_000}
    df = add_fingerprint(spark.createDataFrame(list(texts.items()), "id long, text string"), "text")
    fp = {r["id"]: r["fingerprint"] for r in df.collect()}
    assert fp[0] == fp[1] and fp[5] == fp[6] and len({tuple(f) for f in fp.values()}) == 8

    def both(f, a, b):
        row = spark.createDataFrame([(fp[a], fp[b])], "a array<long>, b array<long>")
        return row.select(f(F.col("a"), F.col("b"))).first()[0]

    assert both(insert, 2, 3) == fp[0] and both(delete, 0, 3) == fp[2]
    assert both(likeness, 0, 1) == 1 and 0.2 < both(likeness, 0, 4) < 0.8 and both(likeness, 3, 7) < 0.4
    assert both(likeness, 8, 9) > 0.99  # more equal paragraphs than 20 bits can count
