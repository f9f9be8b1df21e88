"""WARC archives: a writer, and a reader that salvages damaged files.

Archives hold one gzip member a record (more for records over 8 MiB).  They
are written through Spark's text sink, so any storage that Spark writes to
will do.  The sink ends each row with a line separator; a gzip member ends
in the high byte of its length, zero below 16 MiB, so the separator is a
zero byte and takes that byte's place.

The reader checks every record.  Where a check fails it searches for the next
gzip member or version line that starts a valid record, goes on from there,
and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import sys
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_BYTES = 8 << 20
FED_BYTES = 1 << 16
BLOCKS_A_FILE = 16
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
RECORD = ("archive string, offset long, length long, gap string, record_id string, record_type string, refers_to string, "
          "target_uri string, payload_bytes long, payload_digest string, payload binary")


def digest(data: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record: a response, or a revisit of ``refers_to`` with the payload left out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>",
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}"}
    if uri is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", uri)
    if refers_to:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<{refers_to}>"}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def members(record: bytes) -> bytes:
    """The record as gzip members of bounded size."""
    out = []
    for at in range(0, len(record), MEMBER_BYTES):
        squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
        out.append(squeeze.compress(record[at:at + MEMBER_BYTES]) + squeeze.flush())
    return b"".join(out)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html",
                   min_revisit_bytes: int = 0, archive_bytes: int = 64 << 20) -> None:
    """Write one record a page to new archives of about ``archive_bytes`` at most in the folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest id is a response and later ones revisit it.  Null
    payloads are empty.  Repeated rows of the smallest id are all responses;
    a page without an id only ever revisits, and is a response if no page
    with an id has its payload.  Only a record that is
    large itself makes an archive larger.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("rank"), F.col(uri_col).cast("string").alias("uri"), payload.alias("payload"))
    seen = rows.where(F.length("payload") >= min_revisit_bytes).select("id", "rank", F.sha1("payload").alias("sha1"))
    first = (seen.groupBy("sha1").agg(F.min("rank").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null").drop("n"))
    revisits = (seen.join(first, "sha1").where("rank is null or rank > first")
                .select(F.coalesce("id", F.lit("")).alias("key"), "sha1", F.col("first").cast("string")).distinct())

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        named = lambda v: None if v is None or pd.isna(v) else f"urn:page:{v}"
        block = bytearray()
        for batch in batches:
            for i, u, p, f in zip(batch["id"], batch["uri"], batch["payload"], batch["first"], strict=True):
                block += members(record_bytes(named(i) or "urn:page:", u, p, named(f)))
                if len(block) > archive_bytes // BLOCKS_A_FILE:
                    yield pd.DataFrame({"block": [bytes(block[:-1])]})
                    block.clear()
        if block:
            yield pd.DataFrame({"block": [bytes(block[:-1])]})

    (rows.withColumn("key", F.coalesce("id", F.lit(""))).withColumn("sha1", F.sha1("payload")).join(revisits, ["key", "sha1"], "left")
     .select("id", "uri", "payload", "first").mapInPandas(build, "block binary")
     .select(F.col("block").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", BLOCKS_A_FILE).text(path))


def _inflated(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The gzip member at ``at`` and where it ends, if it is whole and its checksum holds."""
    unzip, out = zlib.decompressobj(31), []
    while not unzip.eof and at < len(data):
        fed = data[at:at + FED_BYTES]
        try:
            out.append(unzip.decompress(fed))
        except zlib.error:
            return None
        at += len(fed)
    return (b"".join(out), at - len(unzip.unused_data)) if unzip.eof else None


def _record_at(data: bytes, at: int) -> tuple[dict, bytes, int] | str:
    """Header fields, block and end of the record at ``at``, or why there is none."""
    plain = data.startswith(b"WARC/", at)
    if plain:
        text, start, end = data, at, len(data)
    else:
        member = _inflated(data, at)
        if member is None:
            return "damaged member"
        (text, end), start = member, 0
    head = text.find(b"\r\n\r\n", start)
    if not text.startswith(b"WARC/", start) or head < 0:
        return "no record header"
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in text[start:head].decode("utf-8", "replace").split("\r\n")[1:])}
    if not fields.get("content-length", "").isdigit():
        return "no length"
    size = head + 4 + int(fields["content-length"])
    parts, length = [text], len(text)
    while not plain and length < size + 4:
        member = _inflated(data, end)
        if member is None or member[0][:5] == b"WARC/":
            return "truncated record"
        parts.append(member[0])
        length, end = length + len(member[0]), member[1]
    text = b"".join(parts) if len(parts) > 1 else text
    block = text[head + 4:size]
    if text[size:size + 4] != b"\r\n\r\n":
        return "wrong length"
    if fields.get("warc-block-digest", f"sha1:{digest(block)}") != f"sha1:{digest(block)}":
        return "wrong block digest"
    return fields, block, size + 4 if plain else end


def salvage(archive: str, data: bytes) -> Iterator[tuple]:
    """Rows of ``RECORD`` for the valid records and the gaps of one file, in order."""
    at, gap, reason = 0, None, ""
    while at < len(data):
        found = _record_at(data, at) if START.match(data, at) else "no record start"
        if isinstance(found, str):
            if gap is None:
                gap, reason = at, found
            next_start = START.search(data, at + 1)
            at = next_start.start() if next_start else len(data)
            continue
        if gap is not None:
            yield (archive, gap, at - gap, reason, *[None] * 7)
            gap = None
        fields, block, end = found
        http, _, body = block.partition(b"\r\n\r\n")
        revisit = fields.get("warc-type") == "revisit"
        length = re.search(rb"(?im)^content-length:\s*(\d+)", http) if revisit else None
        yield (archive, at, end - at, None, fields.get("warc-record-id", "").strip("<>"), fields.get("warc-type"),
               fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None, fields.get("warc-target-uri"),
               int(length[1]) if length else len(body), fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else digest(body),
               None if revisit else body)
        at = end
    if gap is not None:
        yield (archive, gap, len(data) - gap, reason, *[None] * 7)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All valid records of the archives in ``path``, and the gaps between them (``gap`` says why, else null).

    Payload length and digest are of the full payload, also for revisits,
    which carry no payload themselves.
    """
    names = [c.split()[0] for c in RECORD.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, data in zip(batch["path"], batch["content"], strict=True):
                rows, size = [], 0
                for row in salvage(archive, data):
                    rows.append(row)
                    size += len(row[-1] or b"")
                    if size > 8 << 20:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names, dtype=object)

    # Files differ much in size, and one at a time bounds a task's memory.
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(run, RECORD)
