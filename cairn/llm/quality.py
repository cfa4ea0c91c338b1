"""Quality of documents from a generalised additive model with pairwise interactions.

Each feature of a text, and each of a few pairs of features, has a lookup table over bins. The
tables are learned by boosting: feature after feature, in cycles, gets a shallow tree fitted to
what is still unexplained. A score is the sum of one entry per table, so it can be read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.samples import fold, labelled_sample
from cairn.llm.wordhash import text_bytes, words
from cairn.sources.tables import read_table

TRAIN_ROWS = 20_000
BINS = 32
PAIRS = 6
THRESHOLD = 0.7
# Byte groups whose share of a text is a feature.
GROUPS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:?", "shout": b"!", "bar": b"|", "symbol": b"#$%&*@^~<>{}[]\\/=+_", "line": b"\n"}
FEATURES = [*GROUPS, "words", "word_length", "distinct_words", "top_word"]


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of FEATURES for each whole text."""
    out = []
    _, offsets = text_bytes(texts)
    for chunk in words(texts, fold_case=True):
        n = np.diff(chunk.first).astype(np.float64)
        # Where each text's own bytes begin and end, whatever stands beside it.
        edges = offsets[chunk.rows.start : chunk.rows.stop + 1] - offsets[chunk.rows.start]
        table = np.zeros((len(chunk.rows), len(FEATURES)))
        if len(chunk.data):
            group = np.zeros(256, np.uint8)
            for number, members in enumerate(GROUPS.values(), 1):
                group[list(members)] = number
            kinds = group[chunk.data]
            at = np.flatnonzero(kinds)
            owner = np.searchsorted(edges, at, side="right") - 1
            counts = np.bincount(owner * (len(GROUPS) + 1) + kinds[at], minlength=len(n) * (len(GROUPS) + 1)).reshape(len(n), -1)
            table[:, : len(GROUPS)] = counts[:, 1:] / np.maximum(n, 1)[:, None]
            table[:, -3] = np.diff(edges) / np.maximum(n, 1)
            for row in np.flatnonzero(n):
                own = np.sort(chunk.hashes[chunk.first[row] : chunk.first[row + 1]])
                runs = np.diff(np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]])))
                table[row, -2:] = len(runs) / n[row], runs.max() / n[row]
        table[:, -4] = np.log1p(n)
        out.append(table)
    return np.concatenate(out) if out else np.zeros((0, len(FEATURES)))


def shallow_tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree to sums of slopes and weights over a grid of bins; returns a value for each bin.

    Splits along either axis of the grid, where the fit gains most.
    """
    value = np.full(slope.shape, slope.sum() / (weight.sum() + 1.0))
    if depth == 0:
        return value
    best, cut = 1e-6, None
    whole = slope.sum() ** 2 / (weight.sum() + 1.0)
    for axis in range(slope.ndim):
        other = tuple(a for a in range(slope.ndim) if a != axis)
        s, w = np.cumsum(slope.sum(other))[:-1], np.cumsum(weight.sum(other))[:-1]
        gain = s**2 / (w + 1.0) + (slope.sum() - s) ** 2 / (weight.sum() - w + 1.0) - whole
        if len(gain) and gain.max() > best:
            best, cut = gain.max(), (axis, int(gain.argmax()) + 1)
    if cut:
        for side in (slice(None, cut[1]), slice(cut[1], None)):
            part = (slice(None),) * cut[0] + (side,)
            value[part] = shallow_tree(slope[part], weight[part], depth - 1)
    return value


class AdditiveModel:
    """Lookup tables over binned features and pairs of features."""

    def __init__(self) -> None:
        self.bias, self.edges, self.tables = 0.0, [], {}

    def bins(self, features: np.ndarray) -> np.ndarray:
        """The bin of each feature of each row."""
        return np.stack([np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(self.edges)], 1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1: one entry of every table, added up."""
        at = self.bins(features) if self.edges else np.zeros((len(features), 0), int)
        raw = self.bias + sum((table[tuple(at[:, i] for i in key)] for key, table in self.tables.items()), np.zeros(len(features)))
        return 1 / (1 + np.exp(-raw))

    def fit(self, features: np.ndarray, labels: np.ndarray, cycles: int = 200, rate: float = 0.1) -> AdditiveModel:
        """Cyclic boosting of single features, then of the pairs that explain most of the rest."""
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        self.bias = float(np.log(share / (1 - share)))
        if not len(labels):
            return self
        self.edges = [np.unique(np.quantile(f, np.arange(1, BINS) / BINS)) for f in features.T]
        at, raw = self.bins(features), np.full(len(labels), self.bias)

        def sums(key: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, tuple]:
            shape, spot = tuple(len(self.edges[i]) + 1 for i in key), tuple(at[:, i] for i in key)
            chance, flat = 1 / (1 + np.exp(-raw)), np.ravel_multi_index(spot, shape)
            size = int(np.prod(shape))
            return np.bincount(flat, labels - chance, size).reshape(shape), np.bincount(flat, chance * (1 - chance), size).reshape(shape), spot

        def boost(keys: list[tuple[int, ...]], depth: int) -> None:
            for _ in range(cycles):
                for key in keys:
                    slope, weight, spot = sums(key)
                    step = rate * shallow_tree(slope, weight, depth)
                    self.tables[key] = self.tables.get(key, 0) + step
                    raw[:] += step[spot]

        boost([(i,) for i in range(features.shape[1])], 2)

        def explains(key: tuple[int, ...]) -> float:
            slope, weight, _ = sums(key)
            return float((shallow_tree(slope, weight, 2) * slope).sum())

        boost(sorted(combinations(range(features.shape[1]), 2), key=explains)[-PAIRS:], 3)
        return self


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = text_features(batch["text"])
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(list(rows), pa.list_(pa.float64()))], ["label", "features"])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> AdditiveModel:
    """Fit on at most ``rows`` labelled documents (doc_id, label column ``quality``). Without any, every score is the same."""
    sample = labelled_sample(docs.select("doc_id", "text"), labels, "quality", rows).select(F.col("label").cast("int"), "text")
    found = sample.mapInArrow(_features, "label int, features array<double>").collect()
    return AdditiveModel().fit(np.array([r["features"] for r in found]).reshape(len(found), -1), np.array([r["label"] for r in found], float))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id, score and predicted for each row of ``docs``; null text counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(text_features(batch["text"])))], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents; fold 2 of 4 is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels").where(fold(4) != 2))
    return score_quality(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")
