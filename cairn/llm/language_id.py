"""Language of documents from a convolutional network over bytes.

A text is cut into windows of a fixed number of bytes. Filters of several widths slide over the
bytes of a window; the strongest response of each filter goes to a softmax over languages, and
a text's windows are averaged. A filter holds a weight for every byte value at every place, so
its response is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.samples import fold
from cairn.llm.wordhash import chunks, text_bytes
from cairn.sources.tables import read_table

WIDTHS = (2, 3, 4)
FILTERS = 12
WINDOW = 256
TRAIN_ROWS = 4_000
TRAIN_WINDOWS = 4
UNKNOWN = "und"


def cut_windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All windows of some texts, ends filled with zero bytes, and how many each text has."""
    data, offsets = text_bytes(texts)
    for rows in chunks(offsets, 1 << 18):
        sizes = np.diff(offsets[rows.start : rows.stop + 1])
        n = -(-sizes // WINDOW)
        out = np.zeros(int(n.sum()) * WINDOW, np.uint8)
        begin = np.concatenate([[0], np.cumsum(n)[:-1]]) * WINDOW
        for at, size, source in zip(begin, sizes, offsets[rows.start : rows.stop], strict=True):
            out[at : at + size] = data[source : source + size]
        yield out.reshape(-1, WINDOW), n


class ByteNetwork:
    """Filters (width, byte, filter) of each width, and a softmax layer over their maxima."""

    def __init__(self, languages: list[str], seed: int = 2) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)

    def _responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        for bank in self.filters:
            length = windows.shape[1] - len(bank) + 1
            yield sum(np.take(table, windows[:, k : k + length], axis=0) for k, table in enumerate(bank))

    def _softmax(self, top: np.ndarray) -> np.ndarray:
        raw = top @ self.out[:-1] + self.out[-1]
        raw = np.exp(raw - raw.max(1, keepdims=True))
        return raw / raw.sum(1, keepdims=True)

    def predict(self, windows: np.ndarray, batch: int = 128) -> np.ndarray:
        """Probability of each language for each window."""
        parts = [windows[i : i + batch] for i in range(0, len(windows), batch)]
        return np.concatenate([np.zeros((0, len(self.languages))), *[self._softmax(np.concatenate([r.max(1) for r in self._responses(p)], 1)) for p in parts]])

    def fit(self, windows: np.ndarray, labels: np.ndarray, passes: int = 4, batch: int = 64, rate: float = 0.01) -> ByteNetwork:
        """Adam steps on the cross entropy; only the place of a filter's maximum learns."""
        rng, step = np.random.default_rng(4), 0
        values = [*self.filters, self.out]
        first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for _ in range(passes):
            order = rng.permutation(len(windows))
            for begin in range(0, len(order), batch):
                rows = order[begin : begin + batch]
                part, every = windows[rows], np.arange(len(rows))
                found = list(self._responses(part))
                spots = [r.argmax(1) for r in found]
                top = np.concatenate([np.take_along_axis(r, s[:, None], 1)[:, 0] for r, s in zip(found, spots, strict=True)], 1)
                error = self._softmax(top)
                error[every, labels[rows]] -= 1
                error /= len(rows)
                back = error @ self.out[:-1].T
                slopes = []
                for number, (bank, spot) in enumerate(zip(self.filters, spots, strict=True)):
                    slope, own = np.zeros_like(bank), back[:, number * FILTERS : (number + 1) * FILTERS]
                    for k in range(len(bank)):
                        np.add.at(slope[k], (part[every[:, None], spot + k], np.arange(FILTERS)[None]), own)
                    slopes.append(slope)
                slopes.append(np.vstack([top.T @ error, error.sum(0)]))
                step += 1
                for value, slope, m, v in zip(values, slopes, first, second, strict=True):
                    m += 0.1 * (slope - m)
                    v += 0.01 * (slope**2 - v)
                    value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
        return self


def train(docs: DataFrame, rows: int = TRAIN_ROWS, per_text: int = TRAIN_WINDOWS) -> ByteNetwork:
    """Fit on ``text`` and ``lang`` of about ``rows`` documents, as many of each language as can be.

    Documents are picked by a hash of doc_id, and ``per_text`` windows are spread over each text.
    """
    known = docs.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return ByteNetwork([UNKNOWN])
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, rows / len(languages) / counts[lang]))])
    picked = known.where(F.pmod(F.xxhash64(F.lit(6), "doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).select("lang", "text")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [some[begin + np.unique(np.linspace(0, n - 1, per_text).astype(int))].tobytes() if n else b"" for some, counts in cut_windows(batch["text"]) for begin, n in zip(np.cumsum(counts) - counts, counts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(cut, pa.binary())], ["lang", "windows"])

    sample = picked.mapInArrow(windows, "lang string, windows binary").collect()
    parts = [np.frombuffer(r["windows"], np.uint8).reshape(-1, WINDOW) for r in sample]
    labels = np.repeat([languages.index(r["lang"]) for r in sample], [len(p) for p in parts])
    return ByteNetwork(languages).fit(np.concatenate(parts), labels) if len(labels) else ByteNetwork(languages)


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """doc_id, lang_pred and score (its probability) for each row of ``docs``.

    A text that is null or has no letter gets ``und`` and 0. Ties go to the language that sorts first.
    Repeated rows are each answered, other columns are ignored, and no rows give no rows.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [], []
            for windows, n in cut_windows(batch["text"]):
                total = np.vstack([np.zeros((1, len(network.languages))), np.cumsum(network.predict(windows), 0)])
                ends = np.cumsum(n)
                mean = (total[ends] - total[ends - n]) / np.maximum(n, 1)[:, None]
                best += [network.languages[i] for i in mean.argmax(1)]
                score += mean.max(1).clip(0, 1).tolist()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lettered"], pa.array(best, pa.string()), pa.array(score, pa.float64())], ["doc_id", "lettered", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    found = docs.select(F.col("doc_id").cast("long"), "text", lettered).mapInArrow(predict, "doc_id long, lettered boolean, lang_pred string, score double")
    return found.select("doc_id", F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"), F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents; fold 0 of 5 is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    return identify_languages(docs, train(docs.where(fold(5) != 0))).select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")
