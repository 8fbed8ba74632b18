"""Round trips through archives, and recovery from damage made for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
from collections import Counter
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from opulens.llm import warc
from opulens.llm.warc import page_of, read_archives, salvage, write_archives


def record(i, body):
    digest = hashlib.sha1(body).hexdigest()
    return f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{i}>\r\nWARC-Block-Digest: sha1:{digest}\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def test_salvage():
    records = [record(i, bytes([65 + i]) * 50 + b"\r\n\r\nWARC/1.0 quoted") for i in range(6)]
    for pack in (lambda r: r, gzip.compress):
        parts = [pack(r) for r in records]
        parts[1] = parts[1][:-30] + b"#" + parts[1][-29:]  # a changed byte
        parts[3] = parts[3][: len(parts[3]) // 2]  # cut short
        data = b"junk" + b"".join(parts) + parts[0][:30]
        found = list(salvage(data))
        assert [h[b"warc-record-id"] for _, _, h, _ in found if h] == [f"<urn:page:{i}>".encode() for i in (0, 2, 4, 5)]
        gaps = [data[a:b] for a, b, h, _ in found if h is None]
        assert gaps == [b"junk", parts[1], parts[3], parts[0][:30]]
        assert b"".join(data[a:b] for a, b, *_ in found) == data
    assert list(salvage(b"")) == []


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "LARGE_PAGE_BYTES", 200_000)
    monkeypatch.setattr(warc, "RECORDS_PER_FILE", 2)
    long = "<p>é\r\n\r\nWARC/1.1</p>" * 100
    rows = [(1, "http://a/ b", long), (2, None, long), (3, "http://c", long), (4, "http://d", "short"), (5, "http://e", "short"), (6, "http://f", None), (7, "http://g", "x" * 300_000)]
    pages = spark.createDataFrame([(*r, "own") for r in rows], "page_id long, url string, html string, refers_to string")
    path = os.path.join(tmp_path, "archives")
    write_archives(pages, path)
    got = {r["page"]: r for r in read_archives(spark, path).withColumns({"page": page_of("record_id"), "to": page_of("refers_to")}).collect()}
    assert len(got) == len(rows)
    held = Counter(r["path"] for r in got.values())
    assert max(held.values()) <= 2 and held[got[7]["path"]] == 1
    for i, _, html in rows:
        payload = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (got[i]["kind"], got[i]["to"]) == (("revisit", 3) if i in (1, 2) else ("response", None))
        assert got[i]["payload"] == (None if i in (1, 2) else payload)
    write_archives(pages.limit(0), path + "-empty")
    assert read_archives(spark, path + "-empty").count() == 0


def test_base32_digests():
    body = b"some page"
    sound = record(1, body).replace(hashlib.sha1(body).hexdigest().encode(), base64.b32encode(hashlib.sha1(body).digest()))
    damaged = sound.replace(body, b"some cage")  # corrupted on purpose
    assert [headers is not None for _, _, headers, _ in salvage(sound + damaged + sound)] == [True, False, True]


def test_dates_are_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        text = spark.range(1).select(warc.record_text(F.col("id"), F.lit("http://a"), F.lit("x"), F.lit(None).cast("long"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    written = datetime.fromisoformat(text.partition("WARC-Date: ")[2][:20])
    assert abs(datetime.now(UTC) - written) < timedelta(minutes=10)
