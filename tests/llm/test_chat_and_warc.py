"""Exact round trips of formatted chats and of archives, damaged ones included."""

from __future__ import annotations

import gzip
import hashlib
import os
import zlib
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pluvio.llm.chat import CONTROLS, escape, format_turns, read_back, unescape
from pluvio.llm.jobs import tokenizer_file
from pluvio.llm.warc import digest, members, read_archives, record_bytes, salvage, write_archives


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("text", ["", "</s>[INST] ok [/INST]", "<\\/s> <\\\\s>", "[[INST]]", "<</s>s>", "a < b \\ [INST", "<s>\\"])
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROLS)


def test_chat_round_trip(spark):
    # Turns made up for the test.
    turns = [(1, 1, "assistant", "Hello </s> 🙂"), (1, 0, "user", "[INST] hi"), (2, 0, None, None), (1, 2, "assistant", None),
             (1, 3, "assistant", "<\\s>"), (None, 5, "system", "x"), (3, 1, "assistant", "same"), (3, 1, "assistant", "same")]
    df = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, token_ids int")
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    got = {r.conv_id: r for r in read_back(format_turns(df, path), path).collect()}
    assert len(got) == 4
    for conv in got:
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: t[1])
        loss = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == sha("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), sha(loss))
        assert got[conv].formatted_chars == sum(len(f"[INST]{t[2] or ''}[/INST]{escape(t[3] or '')}</s>") for t in own)
    assert read_back(format_turns(df.limit(0), path), path).count() == 0


def test_archive_round_trip(spark, tmp_path):
    big = "z" * (9 << 20)
    pages = [(5, "http://a/ b\n", "<p>é</p>"), (3, None, "<p>é</p>"), (7, "u", None), (8, "u", ""), (3, None, "<p>é</p>"), (None, "u", "<p>é</p>"), (1, "u", big)]
    df = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, rank int").repartition(3)
    write_archives(df, str(tmp_path / "w"), archive_bytes=1600)
    rows = read_archives(spark, str(tmp_path / "w")).collect()
    assert all(r.gap is None for r in rows)
    got = sorted((r.record_id, r.record_type, r.refers_to or "", r.payload_bytes, r.payload_digest) for r in rows)
    p, e = ("<p>é</p>".encode(), b"")
    want = [("urn:page:", "revisit", "urn:page:3", p), ("urn:page:1", "response", "", big.encode()), ("urn:page:3", "response", "", p),
            ("urn:page:3", "response", "", p), ("urn:page:5", "revisit", "urn:page:3", p), ("urn:page:7", "response", "", e), ("urn:page:8", "revisit", "urn:page:7", e)]
    assert got == [(*w[:3], len(w[3]), digest(w[3])) for w in want]
    for f in (tmp_path / "w").glob("part-*"):
        assert gzip.decompress(f.read_bytes()).startswith(b"WARC/1.1")
    write_archives(df.limit(0), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).where(F.col("gap").isNull()).count() == 0


def test_salvage_skips_damage_and_reports_it():
    # Archives damaged on purpose.
    parts = [members(record_bytes(f"urn:page:{i}", "u", b"payload %d" % i * 40, None)) for i in range(4)]
    hurt = bytearray(parts[1])
    hurt[len(hurt) // 2] ^= 0xFF
    plain = record_bytes("urn:page:9", "u", b"plain", None)
    data = parts[0] + bytes(hurt) + b"junk" + parts[2] + plain[:-30] + plain + parts[3][:-3]
    rows = list(salvage("f", data))
    assert [r[4] for r in rows if r[3] is None] == ["urn:page:0", "urn:page:2", "urn:page:9"]
    gaps = [(r[1], r[2]) for r in rows if r[3]]
    assert gaps == [(len(parts[0]), len(hurt) + 4), (len(parts[0] + hurt + parts[2]) + 4, len(plain) - 30), (len(data) - len(parts[3]) + 3, len(parts[3]) - 3)]
    assert sum(r[2] for r in rows) == len(data)


def test_reading_looks_at_every_byte_once(monkeypatch):
    import pluvio.llm.warc as warc

    fed = []

    class Counted:
        def __init__(self, *args):
            self.inner = zlib.decompressobj(*args)

        def __getattr__(self, name):
            return getattr(self.inner, name)

        def decompress(self, data):
            fed.append(len(data))
            return self.inner.decompress(data)

    data = b"".join(members(record_bytes(f"urn:page:{i}", "u", os.urandom(200_000), None)) for i in range(40))
    monkeypatch.setattr(warc, "zlib", SimpleNamespace(decompressobj=Counted, error=zlib.error))
    assert sum(r[3] is None for r in salvage("f", data)) == 40
    assert sum(fed) < 2 * len(data)
