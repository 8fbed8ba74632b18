"""The corpus pipeline from raw documents to token ids, on made-up texts."""

from __future__ import annotations

import base64
import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once(spark, tmp_path, monkeypatch):
    ranks = b"".join(base64.b64encode(bytes([i])) + b" %d\n" % i for i in range(256))
    (tmp_path / "byte_bpe_50k.tiktoken").write_bytes(ranks)
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    pick = random.Random(4)
    words = ["".join(pick.choices("aeioulmnrst", k=6)) for _ in range(400)]
    texts = {i: " ".join(pick.choices(words, k=40)) for i in range(300)}
    toxic = {i for i in texts if i % 5 == 0}
    for i in toxic:
        texts[i] += " vile grubnak"
    texts |= {1000: texts[1], 1001: texts[1], 1002: None, 1003: ""}
    # Extra columns are named like those that stages add on the way.
    docs = [(i, t, "en", f"src_{i % 7}", len(t or ""), 9.5, "own") for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, toxicity double, rest string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i in toxic)) for i in range(300)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    stage = dict(corpus_pipeline.STAGES)["toxicity"]
    first = spark.read.parquet(str(tmp_path / "documents.parquet"))
    left = stage(spark, first, str(tmp_path))
    assert left.columns == first.columns and left.where("toxicity <> 9.5").count() == 0

    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"] for r in got}
    clean = set(range(300)) - toxic - {1}
    assert clean <= kept and not toxic & kept
    assert len(kept & {1, 1000, 1001}) == 1 and len(kept & {1002, 1003}) == 1
    # One token per byte: ids give the text back.
    assert all(bytes(r["ids"][::4]).decode() == (texts[r["doc_id"]] or "") for r in got)
