"""Periodic runs against a brute-force search, on small texts made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from cairn.llm.long_texts import cut_at_spaces, hashed_texts
from cairn.llm.periodic_runs import find_runs, periodic_runs, run_digests


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period that has no smaller one."""
    found, n = [], len(words)
    for q in range(1, n):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            if length >= max(6, 4 * q):
                own = words[start : start + length]
                if not any(own[p:] == own[:-p] for p in range(1, q)):
                    found.append((start, length, q))
            start = end + 1
    return sorted(found)


def kept(words: list[str]) -> str:
    gone = {i for s, length, q in brute_runs(words) for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "a " * 5, "a " * 6, "a b " * 3, "a b " * 4, "x " * 50 + "y " * 9, "é ü " * 7 + " end"]
    for _ in range(300):
        words = [rng.choice("abc"[: rng.choice((2, 3))]) for _ in range(rng.randrange(60))]
        block = [rng.choice("abcde") for _ in range(rng.randrange(1, 30))]
        texts.append(" ".join(words + (block * 12)[: rng.randrange(1, 12 * len(block))] + words[:9]))
    return texts


def test_runs_and_collapsed_texts(spark):
    texts = made_up_texts()
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").repartition(3)).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for r in got:
        words = (texts[r.doc_id] or "").encode().split()
        words = [w.decode() for w in words]
        assert [tuple(x) for x in r.runs] == brute_runs(words), texts[r.doc_id]
        assert (r.n_words, r.collapsed_text) == (len(words), kept(words))


def test_digests_name_the_longest_run(spark):
    texts = spark.createDataFrame([(1, "a " * 7 + "b c " * 6), (2, "nothing"), (2, "nothing"), (None, "a " * 9 + "b " * 9)], "doc_id long, text string")
    got = [tuple(r)[:6] for r in run_digests(periodic_runs(texts)).collect()]
    assert sorted(got, key=str) == sorted([(1, 2, 7, 12, 2, 6000), (2, 0, None, None, None, None), (2, 0, None, None, None, None), (None, 2, 0, 9, 1, 9000)], key=str)
    assert run_digests(periodic_runs(texts.limit(0))).count() == 0


def test_long_text_in_pieces():
    # A phrase of 1000 words for three megabytes, with a word longer than a piece behind it.
    phrase = " ".join(f"w{i}" for i in range(1000)) + " "
    text = phrase * 600 + "z" * (1 << 21) + " end"
    assert b"".join(cut_at_spaces(text.encode())) == text.encode()
    (hashed,) = hashed_texts(pa.array([text]))
    assert len(hashed.pieces) > 3
    assert find_runs(hashed.hashes, hashed.first).tolist() == [[0, 600_000, 1000]]


def test_one_word_a_million_times():
    hashes = np.full(1_000_000, 7, np.uint64)
    assert find_runs(hashes, np.array([0, 400_000, 1_000_000])).tolist() == [[0, 400_000, 1], [400_000, 600_000, 1]]
