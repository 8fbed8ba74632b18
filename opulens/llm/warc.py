"""Writing pages as WARC archives, and reading archives that may be damaged.

The reader checks every record: its version line, its headers, its length and
its digest.  Where a check fails, it searches for the next place that could
start a compressed member or a record, and goes on from the first that passes.
What lies between is reported as a gap, so that it can be quarantined.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opulens.sources.storage import write_job_table

VERSION, MEMBER, LINE = b"WARC/1.", b"\x1f\x8b\x08", b"\r\n"
RECORD_END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Payloads shorter than this are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000
#: An archive is read whole, so these two bound it: larger pages get one each.
RECORDS_PER_FILE, LARGE_PAGE_BYTES = 1000, 1 << 20
INFLATED_AT_ONCE = 1 << 16
RECORD_URN = "urn:page:"

SCHEMA = (
    "path string, start long, stop long, kind string, record_id string, url string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def with_revisits(pages: DataFrame, page: str = "page_id", html: str = "html") -> DataFrame:
    """Add ``refers_to``: for a page of LEAST_REVISIT_BYTES or more whose payload
    another page shares, the largest page id that does; null for that page.

    Only pages with an equal partner enter the list of revisits.  It is written
    first, so Spark knows its size when it plans the join to the pages."""
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    digests = pages.where(F.octet_length(html) >= LEAST_REVISIT_BYTES).select(F.col(page).alias("__page"), F.sha1(payload).alias("digest"))
    shared = digests.groupBy("digest").agg(F.max("__page").alias("refers_to"), F.min("__page").alias("other")).where("refers_to > other")
    revisits = digests.join(shared, "digest").where("__page < refers_to").select("__page", "refers_to").distinct()
    revisits = write_job_table(revisits, "revisits")
    return pages.drop("refers_to").join(revisits, F.col(page) == F.col("__page"), "left").drop("__page")


def record_text(page: Column, url: Column, html: Column, refers_to: Column) -> Column:
    """One WARC record, without the two line ends that close it."""
    payload = F.coalesce(html, F.lit(""))
    revisit = refers_to.isNotNull()
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, F.lit("")).otherwise(payload))

    def urn(i: Column) -> Column:
        return F.concat(F.lit(f"<{RECORD_URN}"), F.coalesce(i.cast("string"), F.lit("none")), F.lit(">"))

    headers = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", urn(page)),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20]", "")),
        ("WARC-Block-Digest", F.concat(F.lit("sha1:"), F.sha1(block.cast("binary")))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1(payload.cast("binary")))),
        ("X-Payload-Length", F.octet_length(payload).cast("string")),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in headers]
    refers = F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn(refers_to), F.lit("\r\n"))).otherwise("")
    return F.concat(F.lit("WARC/1.1\r\n"), *lines, refers, F.lit("\r\n"), block)


def write_archives(pages: DataFrame, path: str, page: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record per page into archives under the new folder ``path``.

    Null html is an empty payload.  Rows of equal page id are written as they
    are.  Spark's text writer appends the closing line ends to each record, so
    archives land wherever Spark can write and only whole tasks count.  An
    archive holds up to RECORDS_PER_FILE records; one whose html exceeds
    LARGE_PAGE_BYTES gets an archive of its own."""
    marked = with_revisits(pages, page, html)
    record = record_text(F.col(page), F.col(url), F.col(html), F.col("refers_to")).alias("value")
    large = F.coalesce(F.octet_length(html), F.lit(0)) > LARGE_PAGE_BYTES
    for rows, mode, most in [(marked.where(~large), "errorifexists", RECORDS_PER_FILE), (marked.where(large), "append", 1)]:
        rows.select(record).write.mode(mode).option("lineSep", RECORD_END).option("maxRecordsPerFile", most).text(path)


def _record(data: bytes, at: int) -> tuple[dict[bytes, bytes], bytes, int] | None:
    """Headers and block of the record at a place, and where it ends; None if
    any check fails."""
    if not data.startswith(VERSION, at):
        return None
    head_end = data.find(LINE * 2, at)
    if head_end < 0:
        return None
    headers = {}
    for line in data[at:head_end].split(LINE)[1:]:
        name, colon, value = line.partition(b":")
        name = name.strip().lower()
        # Headers that repeat come from a record that breaks off into the next.
        if not colon or name in headers and name != b"warc-concurrent-to":
            return None
        headers[name] = value.strip()
    length = headers.get(b"content-length", b"")
    if not length.isdigit():
        return None
    start = head_end + 4
    end = start + int(length)
    block = data[start:end]
    if data[end : end + 4] != LINE * 2:
        return None
    digest = headers.get(b"warc-block-digest", b"")
    if digest.startswith(b"sha1:"):
        given, found = digest[5:].upper(), hashlib.sha1(block).digest()
        # Archives give digests in hexadecimal or in base32 form.
        if given != {40: found.hex().upper().encode(), 32: base64.b32encode(found)}.get(len(given), given):
            return None
    return headers, block, end + 4


def _member(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at a place, and where it ends."""
    inflate, view, content, stop = zlib.decompressobj(31), memoryview(data), [], at
    try:
        while not inflate.eof and stop < len(data):
            content.append(inflate.decompress(view[stop : stop + INFLATED_AT_ONCE]))
            stop = min(stop + INFLATED_AT_ONCE, len(data))
    except zlib.error:
        return None
    return (b"".join(content), stop - len(inflate.unused_data)) if inflate.eof else None


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[bytes, bytes] | None, bytes]]:
    """(start, stop, headers, block) of every sound record of an archive, plain
    or compressed, and (start, stop, None, b"") of every gap between them.
    Places count bytes of the file; records in one member share its range."""
    at = sound = 0
    while at < len(data):
        found, stop = [], at
        if data.startswith(MEMBER, at) and (member := _member(data, at)):
            content, stop = member
            inner = [(h, b) for _, _, h, b in salvage(content)]
            found = [(at, stop, h, b) for h, b in inner]
        elif record := _record(data, at):
            headers, block, stop = record
            found = [(at, stop, headers, block)]
        if found:
            if at > sound:
                yield sound, at, None, b""
            yield from found
            at = sound = stop
        else:
            places = [p for p in (data.find(VERSION, at + 1), data.find(MEMBER, at + 1)) if p >= 0]
            at = min(places, default=len(data))
    if sound < len(data):
        yield sound, len(data), None, b""


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every sound record and every gap of the archives under ``path``.

    ``kind`` is the record's type, or ``gap`` for quarantined bytes.  ``start``
    and ``stop`` are byte places in the file.  A revisit has no payload; its
    length and digest are those its headers give.  ``payloads=False`` leaves the
    payloads themselves null.  An archive is read whole by one task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("path", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("kind", pa.string()), ("record_id", pa.string()), ("url", pa.string()),
            ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows, held = [], 0
                for start, stop, headers, block in salvage(content.as_py()):
                    row = {"path": name.as_py(), "start": start, "stop": stop, "kind": "gap"}
                    if headers is not None:
                        text = {k: v.decode("utf-8", "replace") for k, v in headers.items()}
                        http = text.get(b"content-type", "").startswith("application/http")
                        payload = block.partition(LINE * 2)[2] if http else block
                        kind = text.get(b"warc-type", "")
                        revisit = kind == "revisit"
                        row |= {
                            "kind": kind, "record_id": text.get(b"warc-record-id"), "url": text.get(b"warc-target-uri"), "refers_to": text.get(b"warc-refers-to"),
                            "payload_bytes": int(text.get(b"x-payload-length", 0)) if revisit else len(payload),
                            "payload_digest": text.get(b"warc-payload-digest", "").removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
                            "payload": payload if payloads and not revisit else None,
                        }
                    rows.append(row)
                    held += len(row.get("payload") or b"")
                    if held > 8_000_000 or len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, SCHEMA)


def page_of(urn: str) -> Column:
    """The page id in a column of record ids that ``write_archives`` gave."""
    return F.regexp_extract(F.col(urn), f"{RECORD_URN}(-?[0-9]+)", 1).try_cast("long")
