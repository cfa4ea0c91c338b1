"""Corpus operators against brute-force versions on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import pytest

from cairn.llm import decontamination, exact_dedup, ngram_join, repeated_passages, source_mix
from cairn.llm.components import connected_components
from cairn.sources.tables import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = [f"w{i}" for i in range(120)]
TEXTS = {
    1: " ".join(LONG),
    2: " ".join(LONG),
    3: " ".join(LONG[:60] + ["changed"] + LONG[61:]),
    4: " ".join(["own"] + LONG[20:70] + ["end"]),
    5: None,
    6: "",
    7: " \t\n",
    8: "same " * 90,
    9: "Two Words",
    10: "two  words",
    11: "é" * 5 + " x",
    12: "é" * 5 + " x",
}


@pytest.fixture(scope="module", autouse=True)
def shared_folder(spark, tmp_path_factory):
    before = spark.conf.get("spark.checkpoint.dir", None)
    if before is None:
        spark.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
    yield
    if before is None:
        spark.conf.unset("spark.checkpoint.dir")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", None if i % 3 else "s") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, size string, source string").repartition(3)


def test_exact_duplicates(docs):
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs, table_bytes=1).collect()}
    for i, text in TEXTS.items():
        same = [k for k, t in TEXTS.items() if (t or "") == (text or "")]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert tuple(got[i]) == (i, max(same), len(same), i == max(same), digest)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages(docs):
    words = {i: WORD.findall(t or "") for i, t in TEXTS.items()}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert len(got) == len(TEXTS)
    for i, w in words.items():
        gone = {j for s in range(len(w) - 34) if seen[tuple(w[s : s + 35])] > 1 for j in range(s, s + 35)}
        assert got[i].kept_text == " ".join(x for j, x in enumerate(w) if j not in gone), i


def test_repeated_passages_of_rows_without_own_ids(spark):
    shared, twice = " ".join(f"s{i}" for i in range(40)), " ".join(f"t{i}" for i in range(50))
    rows = [(None, f"one {shared}"), (None, "alone"), (1, f"{shared} two"), (2, twice), (2, twice), (3, f"three {shared} " + "long " * 9), (3, "short"), (None, None)]
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    want = [(None, "one"), (None, "alone"), (1, "two"), (2, ""), (2, ""), (3, "three" + " long" * 9), (3, "short"), (None, "")]
    assert Counter((r.doc_id, r.kept_text) for r in got) == Counter(want)


def test_similar_groups(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs).collect()}
    assert {got[i][1] for i in (1, 2, 3)} == {1}
    assert got[4] == (48, 4) and got[8] == (1, 8)
    assert got[5] == (0, 5) and got[6] == (0, 6) and got[7] == (0, 7)
    assert got[9] == (1, 9) and got[10] == (1, 9) and got[12] == (1, 11)


def test_similar_groups_near_the_limit(spark):
    # Made-up texts: versions of three texts with changed, added and missing words, some with a passage of another text.
    draw = random.Random(5)
    texts = []
    for i in range(90):
        words = [f"t{i % 3}w{j}" for j in range(draw.randint(60, 90))]
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
        texts.append(" ".join(words + [f"t{(i + 1) % 3}w{j}" for j in range(draw.choice([0, 0, 9]))]))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    smallest = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((smallest[a], smallest[b]))
                smallest = [low if c == high else c for c in smallest]
    assert 5 < len(set(smallest)) < 85
    got = ngram_join.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(smallest))


def test_a_chance_passage_brings_no_candidates(spark):
    # Of their 26 rarest shingles, sets 1 and 2 share one, and 3 and 4 share 20.
    members = spark.createDataFrame([(0, 1), (0, 2)] + [(key, s) for key in range(1, 21) for s in (3, 4)], "key long, set_id long")
    sizes = spark.createDataFrame([(s, s, 100) for s in (1, 2, 3, 4)], "set_id long, doc_id long, n long")
    assert sorted(r.set_id for r in ngram_join._reachable_tiles(members, sizes).collect()) == [3, 4]


def test_stored_steps_leave_no_shuffle_files(spark):
    def files() -> set[str]:
        found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in found.mkString("\n").split("\n") if "/shuffle_" in name}

    before = files()
    assert materialize(spark.range(1000).repartition(3, "id"), spark, "rows").count() == 1000
    end = time.monotonic() + 10
    while (left := {f for f in files() - before if f.endswith(".data")}) and time.monotonic() < end:
        time.sleep(0.1)
    # Counting the stored rows shuffled as well, but only one small row for each file.
    assert sum(os.path.getsize(f) for f in left) < 1000


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 9)] + [(20, 21), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 10)} | {20: 20, 21: 20}


def test_mix_stays_near_targets(spark):
    rows = [(i, "a " * (1 + i % 7), f"s{i % 4}" if i % 4 else None) for i in range(800)]
    got = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sum({r.source_size: r.target for r in got}.values()) == pytest.approx(1.5 * sum(r.size for r in got), rel=0.01)
    by_target = Counter()
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        by_target[r.source_size, r.target] += r.taken
    assert all(abs(taken - target) <= 7 for (_, target), taken in by_target.items())


def test_benchmark_items_are_found_where_they_are(spark):
    items = {1: " ".join(f"q{i}" for i in range(20)), 2: " ".join(f"r{i}" for i in range(45)), 3: None}
    texts = [(1, "some words before " + items[1] + " and after"), (2, "x " * 70 + items[2]), (3, "nothing here"), (4, None), (5, items[2].replace("r2 ", "other "))]
    found = decontamination.find_contamination(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    # The best passage of the changed copy begins after the word that was changed.
    assert {(r.doc_id, r.item_id, r.start_word) for r in found.collect()} == {(1, 1, 3), (2, 2, 70), (5, 2, 3)}


def test_benchmark_items_changed_at_both_ends_are_found(spark):
    # Made-up items of several lengths, and copies with so many words changed at each end.
    items, texts = [], []
    for size, changed in ((20, 1), (33, 2), (59, 3), (100, 4)):
        for _ in range(30):
            i = len(items)
            middle = [f"i{i}w{j}long" for j in range(size - 2 * changed)]
            items.append((i, " ".join([f"i{i}a{j}" for j in range(changed)] + middle + [f"i{i}z{j}" for j in range(changed)])))
            texts.append((i, " ".join(["before"] * 9 + [f"new{j}" for j in range(changed)] + middle + [f"end{j}" for j in range(changed)] + ["after"] * 9)))
    found = decontamination.find_contamination(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i, _ in items}
