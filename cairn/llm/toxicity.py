"""Toxicity of documents from a factorization machine over hashed terms.

Each hashed term has a weight and a short vector. The score adds the weights of a text's
distinct terms and, for every two of them, the product of their vectors, so a pair of terms can
count where neither does alone. Terms are words and the first letters of words, A-Z read as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.samples import fold, labelled_sample
from cairn.llm.wordhash import mix, words
from cairn.sources.tables import read_table

TERM_BITS = 18
FACTORS = 4
STEM_BYTES = 6
TRAIN_ROWS = 24_000
THRESHOLD = 0.3


def hashed_terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct term numbers of each text."""
    for chunk in words(texts, fold_case=True):
        n, owner = len(chunk.hashes), chunk.owner()
        stems, alive = np.zeros(n, np.uint64), np.ones(n, bool)
        ends = np.append(chunk.starts[1:], len(chunk.data))
        for k in range(STEM_BYTES):
            at = np.minimum(chunk.starts + k, max(len(chunk.data) - 1, 0))
            byte = chunk.data[at] if n else np.zeros(0, np.uint8)
            alive &= (chunk.starts + k < ends) & (byte > 32)
            byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
            stems = stems * np.uint64(257) + np.where(alive, byte, 0).astype(np.uint64)
        terms = np.concatenate([chunk.hashes, mix(stems + np.uint64(1))]) >> np.uint64(64 - TERM_BITS)
        both = np.unique((np.concatenate([owner, owner]).astype(np.int64) << TERM_BITS) | terms.view(np.int64))
        edges = np.searchsorted(both, np.arange(len(chunk.rows) + 1, dtype=np.int64) << TERM_BITS)
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            yield both[begin:end] & ((1 << TERM_BITS) - 1)


class FactorizationMachine:
    """Bias, weights and vectors of hashed terms, fitted to 0/1 labels."""

    def __init__(self, seed: int = 5) -> None:
        self.bias = 0.0
        self.table = np.zeros((1 << TERM_BITS, 1 + FACTORS), np.float32)
        self.table[:, 1:] = np.random.default_rng(seed).normal(0, 0.01, (1 << TERM_BITS, FACTORS))

    def _sums(self, terms: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.vstack([self.table[terms], np.zeros((1, 1 + FACTORS), np.float32)])
        sums = np.add.reduceat(rows, edges[:-1], axis=0)
        squares = np.add.reduceat(rows[:, 1:] ** 2, edges[:-1], axis=0).sum(1)
        sums[np.diff(edges) == 0] = 0
        squares[np.diff(edges) == 0] = 0
        return sums, self.bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squares)

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each text's terms."""
        if not texts:
            return np.zeros(0)
        edges = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        return 1 / (1 + np.exp(-np.clip(self._sums(np.concatenate(texts), edges)[1], -30, 30)))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, passes: int = 10, batch: int = 256, rate: float = 0.1, shrink: float = 3e-3) -> FactorizationMachine:
        """AdaGrad steps over small batches; ``shrink`` pulls terms that don't help back to zero."""
        rng = np.random.default_rng(1)
        past = np.full_like(self.table, 1e-2)
        share = np.clip(labels.mean() if len(labels) else 0, 0.01, 0.99)
        self.bias = float(np.log(share / (1 - share)))
        for _ in range(passes):
            order = rng.permutation(len(texts))
            for begin in range(0, len(order), batch):
                rows = order[begin : begin + batch]
                some = [texts[i] for i in rows]
                edges = np.concatenate([[0], np.cumsum([len(t) for t in some])])
                terms = np.concatenate(some)
                sums, raw = self._sums(terms, edges)
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]).astype(np.float32) / len(rows)
                owner = np.repeat(np.arange(len(rows)), np.diff(edges))
                slope = np.empty((len(terms), 1 + FACTORS), np.float32)
                slope[:, 0] = error[owner]
                slope[:, 1:] = error[owner, None] * (sums[owner, 1:] - self.table[terms, 1:])
                used, at = np.unique(terms, return_inverse=True)
                total = np.stack([np.bincount(at, slope[:, c], len(used)) for c in range(1 + FACTORS)], 1).astype(np.float32)
                past[used] += total**2
                step = rate / np.sqrt(past[used])
                moved = self.table[used] - step * total
                self.table[used] = np.sign(moved) * np.maximum(np.abs(moved) - step * shrink, 0)
                self.bias -= rate * float(error.sum())
        return self


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> FactorizationMachine:
    """Fit on at most ``rows`` labelled documents (doc_id, label column ``toxic``). Without any, every score is the same."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array([t.astype(np.int32).tobytes() for t in hashed_terms(batch["text"])], pa.binary())], ["label", "terms"])

    sample = labelled_sample(docs.select("doc_id", "text"), labels, "toxic", rows).select(F.col("label").cast("int"), "text").mapInArrow(terms, "label int, terms binary").collect()
    return FactorizationMachine().fit([np.frombuffer(r["terms"], np.int32) for r in sample], np.array([r["label"] for r in sample], np.float32))


def score_toxicity(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """doc_id, score and predicted for each row of ``docs``, repeated rows included.

    Null and blank texts score alike, as texts without terms. Other columns are ignored, and no
    rows give no rows. A score of exactly THRESHOLD counts as toxic.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, scores = [], []
            for terms in hashed_terms(batch["text"]):
                held.append(terms)
                if len(held) == 256:
                    scores.append(shared.value.score(held))
                    held = []
            values = np.concatenate([*scores, shared.value.score(held)]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values)], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents; fold 2 of 4 is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    machine = train(docs, read_table(spark, tables_dir, "labels").where(fold(4) != 2))
    return score_toxicity(docs, machine).select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")
