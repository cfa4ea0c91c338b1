"""Packed sequences put back together give every document's tokens, on texts made up for these tests."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from cairn.llm.packing import TOKENIZER_FILE, WordEncoder, binary_lengths, pack_documents, packed_documents, write_buckets

TEXTS = [None, "", " \n\t", "One", "it's 2024, isn't it?  <|endoftext|>", "ÉCOLE école ΣΑΣ straße x 日本語 🙂", "naïve-word " * 3000, "mixed Words and 12345 numbers!? " * 70_000, "z" * 5000]


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_lengths_are_powers_of_two_that_add_up():
    assert binary_lengths(9, 4) == [4, 4, 1] and binary_lengths(4096) == [4096] and binary_lengths(0) == []
    for n in range(200):
        lengths = binary_lengths(n, 32)
        assert sum(lengths) == n and all(k & (k - 1) == 0 and k <= 32 for k in lengths) and len(set(lengths) - {32}) == sum(k < 32 for k in lengths)


def test_every_token_is_packed_once(spark, tokenizer_file, encode):
    rows = [(i, text, "clash") for i, text in enumerate([*TEXTS, "One"])] + [(3, "One", "clash")]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(2), tokenizer_file).collect()
    assert len({r.sequence_id for r in got}) == len(got)
    parts = defaultdict(dict)
    for r in got:
        assert r.offset == 0 and 4 * r.length == len(r.ids) and r.length & (r.length - 1) == 0 and r.length <= 4096
        parts[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
    for i, text, _ in rows[:-1]:
        ids = [token for start in sorted(parts[i]) for token in parts[i][start]]
        assert ids == encode(text), (text or "")[:40]
    assert sum(r.doc_id == 3 for r in got) == 2 * len(parts[3])
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file).count() == 0


def test_words_encoded_together_keep_their_own_tokens(tokenizer_file, encode):
    # Made-up words with combining marks, other scripts' spaces and no tokens at all.
    words = ["e\u0301te\u0301", "\u0301x", "a\u00a0b", "\u00a0", "I\u0307", "'s", "x'", "\u1112\u1161\u11ab", "<|endoftext|>", "\u3000", "🙂z", "q\u0323\u0307", "end"]
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    ids, sizes = encoder.encode([w.encode() for w in words], np.arange(len(words), dtype=np.uint64))
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [encode(w)[:-1] for w in words]


def test_stored_documents(spark, sf001, encode, tmp_path):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = packed_documents(spark, sf001).groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == {i: (len(encode(t)),) * 2 for i, t in texts.items()}
    write_buckets(packed_documents(spark, sf001), f"{tmp_path}/buckets")
    assert {p.name for p in tmp_path.glob("buckets/length=*")} <= {f"length={1 << k}" for k in range(13)}
