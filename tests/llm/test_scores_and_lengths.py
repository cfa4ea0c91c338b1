"""Toxicity, language and token lengths on small tables that are made up for these tests."""

from __future__ import annotations

import base64
import random

import pytest

from cairn.llm import language_id, token_lengths, toxicity

ODD = [(9001, None), (9002, ""), (9003, " \t\n"), (9004, "12 34 !?"), (9005, "word " * 60_000), (None, "no id"), (9006, "twice"), (9006, "twice")]
COLUMNS = "doc_id long, text string, lang string, score string, n_tokens string"
SYLLABLES = {"aa": ["ka", "to", "mi", "ru", "se", "no"], "bb": ["schl", "erg", "icht", "ung", "ein", "pf"], "cc": ["при", "вет", "сло", "во", "ми", "ру"]}


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, text, None, "clash", "clash") for i, text in ODD], COLUMNS).repartition(3)


def test_toxicity_of_unseen_documents(spark, odd):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices([f"plain{k}" for k in range(200)], k=20) + ["insult"] * (i % 4 == 0)), None, "clash", "clash") for i in range(1600)]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(4)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1200)] + [(1300, None)], "doc_id long, toxic int")
    machine = toxicity.train(docs, labels)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, machine).collect()}
    assert len(got) == 1600
    assert sum(got[i].predicted == (i % 4 == 0) for i in range(1200, 1600)) >= 396
    scores = toxicity.score_toxicity(odd, machine).collect()
    assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)
    by_id = {r.doc_id: r.score for r in scores}
    assert by_id[9001] == by_id[9002] == by_id[9003]
    assert toxicity.score_toxicity(docs.limit(0), machine).count() == 0


def test_toxicity_without_labels_is_the_same_for_all(spark, odd):
    machine = toxicity.train(odd, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = [r.score for r in toxicity.score_toxicity(odd, machine).collect()]
    assert len(scores) == len(ODD) and max(scores) - min(scores) < 0.05


def test_language_of_unseen_documents(spark, odd):
    rng = random.Random(4)

    def text(lang: str) -> str:
        return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(40))

    langs = list(SYLLABLES)
    docs = spark.createDataFrame([(i, text(langs[i % 3]), langs[i % 3], "clash", "clash") for i in range(900)], COLUMNS).repartition(4)
    network = language_id.train(docs.where("doc_id < 600"))
    got = {r.doc_id: r for r in language_id.identify_languages(docs, network).collect()}
    assert len(got) == 900 and sum(got[i].lang_pred == langs[i % 3] for i in range(600, 900)) >= 294
    found = language_id.identify_languages(odd, network).collect()
    assert len(found) == len(ODD)
    for r in found:
        assert 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (r.doc_id in (9001, 9002, 9003, 9004))
    assert language_id.identify_languages(docs.limit(0), network).count() == 0


def test_token_lengths_against_plain_counts(spark, odd, tmp_path):
    # A vocabulary of single bytes makes a text as long as its UTF-8 bytes.
    ranks = tmp_path / "bytes.tiktoken"
    ranks.write_bytes(b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256)))
    counts = token_lengths.token_counts(odd, str(ranks))
    lengths = [len((text or "").encode()) for _, text in ODD]
    assert sorted(r.n_tokens for r in counts.collect()) == sorted(lengths)

    histogram = token_lengths.length_histogram(counts)
    rows = histogram.collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(lengths))
    for r in rows:
        longer = [n for n in lengths if n >= r.n_tokens]
        assert (r.docs, r.docs_from, r.tokens_from) == (lengths.count(r.n_tokens), len(longer), sum(longer))
        assert r["quantile"] == pytest.approx(sum(n <= r.n_tokens for n in lengths) / len(lengths))
        assert r.tokens_cut_here == sum(min(n, r.n_tokens) for n in lengths)

    limits = spark.createDataFrame([(0,), (4,), (5,), (5,), (1000,), (10**7,), (None,)], "max_tokens long")
    cut = {r.max_tokens: (r.docs_cut, r.tokens_left) for r in token_lengths.truncated_totals(histogram, limits).collect()}
    assert cut == {k: (sum(n > k for n in lengths), sum(min(n, k) for n in lengths)) for k in (0, 4, 5, 1000, 10**7)}
    assert token_lengths.length_histogram(counts.limit(0)).count() == 0
