"""Token counts and encoding against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import sys

import pytest
import tiktoken
from tokenizers import Tokenizer

from pluvio.llm.byte_bpe import decode_ids, encode_texts, load_ranks, read_bytes
from pluvio.llm.jobs import tokenizer_file
from pluvio.llm.token_counts import SPLIT_PATTERN, count_tokens

ODD = [None, "", " ", "a", "  two  spaces \n\n x", "don't we'll 'S 12345 ½ ²", "aaaaaaa" * 40, "x" * 5000,
       "<|endoftext|>", "a<|endoftext|><|endoftext|> b", "日本語のテキスト 漢字", "e\u0301 \u00a0\u2003 \x1c\x1f \x85 z",
       "🙂🙂 👩‍👩‍👧", "\t\tif x:\r\n\t  y", "''s ''''ll", "The\x00end", "word " * 3000,
       "".join("etaoinshrdlu"[i * i * 7919 % 8191 % 12] for i in range(30_000)) + " tail", "ab" * 2000 + "a" * 3001]


@pytest.fixture(scope="module")
def texts():
    points = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    blocks = ["".join(points[i:i + 4000]) for i in range(0, 0x30000, 4000)]
    spaced = [" ".join(points[i:i + 2000]) for i in range(0, 0x3000, 2000)]
    return ODD + blocks + spaced


def test_counts_equal_the_library(spark, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    path = tokenizer_file("byte_bpe_50k.json")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(df, path).collect()}
    library = Tokenizer.from_file(path)
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    assert got == want


def test_ids_equal_plain_encoding_and_decode_to_the_text(spark, texts):
    texts = texts + [("ab " * 37 + "\n\n  don't ") * 40, "y" * 700 + " z" * 700, "q " * 300 + "y" * 900 + " z" * 900,
                     "  \n" * 500, "''s" * 400] * 2
    df = spark.createDataFrame([(i if i else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    ids = encode_texts(df, path, chunk_chars=256, overlap=48)
    got = {r.doc_id or 0: r for r in decode_ids(ids, path).collect()}
    plain = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(read_bytes(path)), special_tokens={})
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert got[i].token_ids == plain.encode_ordinary(t or ""), i
        assert bytes(got[i].decoded) == (t or "").encode()


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(df, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert encode_texts(df, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
    assert os.path.exists(tokenizer_file("byte_bpe_50k.json"))
