"""Very many copies in exact duplicates, and quality scores beside other texts, on rows made up for these tests."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa

from cairn.llm.exact_dedup import _as_record, _classes
from cairn.llm.quality import AdditiveModel, text_features


def _records(texts: list[str], first_id: int) -> pa.RecordBatch:
    digests = [hashlib.sha256(t.encode()).hexdigest() for t in texts]
    return _as_record([pa.array(digests), pa.array(texts), pa.array(range(first_id, first_id + len(texts))), pa.array([1] * len(texts))])


def test_copies_take_no_room_in_the_table():
    hot = "copied " * 150
    batches = (_records([hot] * 1000, 1000 * i) for i in range(100))
    ((row,),) = [b.to_pylist() for b in _classes(batches, 0, table_bytes=100_000)]
    assert (row["keep_id"], row["group_size"]) == (99_999, 100_000)


def test_hot_text_among_more_texts_than_fit():
    batches = (_records([*(f"{i} {j} " * 50 for j in range(40)), *["hot"] * 40], 80 * i) for i in range(50))
    rows = [r for b in _classes(batches, 0, table_bytes=20_000) for r in b.to_pylist()]
    assert Counter(r["group_size"] for r in rows) == {1: 2000, 2000: 1}


def test_features_do_not_depend_on_neighbours():
    texts = ["One text, short.", "", None, "\n\n\nLINES | first!", " ", "12 34", "end\n\n", ""]
    together = text_features(pa.array(texts, pa.string()))
    alone = np.concatenate([text_features(pa.array([t], pa.string())) for t in texts])
    assert np.array_equal(together, alone)
    assert not together[[1, 2, 7]].any()


def test_quality_learned_from_pairs_of_features():
    # Label 1 only where exactly one of two features is high, so that no feature says anything alone.
    rng = np.random.default_rng(1)
    features = rng.random((4000, 11))
    labels = ((features[:, 0] > 0.5) != (features[:, 1] > 0.5)).astype(float)
    scores = AdditiveModel().fit(features[:3000], labels[:3000]).score(features[3000:])
    assert ((scores > 0.5) == labels[3000:]).mean() > 0.9
