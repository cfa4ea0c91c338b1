"""Mines hard negatives for contrastive training from exact integer similarities.

Scores are inner products of integer vectors. Float32 matrix products are fast but exact only up
to 2^24, so the vectors are reduced modulo several small primes, each small enough for an exact
product; Chinese remaindering puts the signed scores together again. Of an anchor's positives, each
opens a window of scores just below its own, and the best rows of other labels in it are taken.

Anchors are a stated share of the rows. They go out in blocks of bounded size, and every task
meets a block with its share of all rows, so no vector is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.tables import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
WINDOW = (30, 90)
ANCHOR_BLOCK = 16_384
TILE = (256, 4_096)
LOWEST = np.iinfo(np.int64).min
_TOPS = "tile int, slots binary, scores binary, ids binary"


class Anchors(NamedTuple):
    """A block of anchors: ids, labels and integer vectors, a row each."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def integer_vectors(column: pa.Array, width: int) -> np.ndarray:
    """Components scaled and rounded down, a row for each vector; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), sizes), np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def choose_primes(width: int, bound: float) -> list[int]:
    """Primes whose residue products stay exact in float32 and that tell all scores within ``bound`` apart."""
    top = min(2 * int((2**24 / max(width, 1)) ** 0.5) - 1, 4093)
    chosen, product = [], 1
    for n in range(top, 2, -1):
        if product > 4 * bound + 4:
            return chosen
        if all(n % d for d in range(2, int(n**0.5) + 1)):
            chosen.append(n)
            product *= n
    raise ValueError("vectors have too many components for exact scores")


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The vectors modulo each prime, as float32 values around zero."""
    return [(vectors - p * np.rint(vectors / p)).astype(np.float32) for p in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows on the left with all on the right, from their residues.

    Digits around zero in the mixed base of the primes give the signed score without a final shift.
    """
    digits, total, base = [], 0, 1
    for k, p in enumerate(primes):
        digit = (left[k] @ right[k].T).astype(np.float64)
        weight = 1
        for earlier, q in zip(digits, primes, strict=False):
            digit -= weight % p * earlier
            weight *= q
        digit = digit - p * np.rint(digit / p)
        digit *= pow(base, -1, p) if k else 1
        digit -= p * np.rint(digit / p)
        digits.append(digit)
        total = total + digit.astype(np.int64) * np.int64(base)
        base *= p
    return total


class Best:
    """The highest scores of each slot and the rows they belong to; ties go to smaller ids."""

    def __init__(self, count: int) -> None:
        self.count = count
        self.slots, self.scores, self.ids = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in more rows and keep the first ``count`` of each slot."""
        slots, scores, ids = (np.concatenate(x) for x in ((self.slots, slots), (self.scores, scores), (self.ids, ids)))
        order = np.lexsort((ids, -scores, slots))
        slots = slots[order]
        rank = np.arange(len(slots)) - np.searchsorted(slots, slots)
        keep = order[rank < self.count]
        self.slots, self.scores, self.ids = slots[rank < self.count], scores[keep], ids[keep]

    def add_table(self, first_slot: int, step: int, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Take in the allowed entries of a table with a slot for each row; ``ids`` ascend."""
        scores = np.where(allowed, scores, LOWEST)
        place = max(0, scores.shape[1] - self.count)
        last = np.partition(scores, place, axis=1)[:, place, None]
        ties = scores == last
        found = np.nonzero(((scores > last) | (ties & (np.cumsum(ties, axis=1, dtype=np.int32) <= self.count))) & allowed)
        self.add(first_slot + step * found[0], scores[found], ids[found[1]])


def _scored(batches: Iterator[pa.RecordBatch], anchors: Anchors, primes: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Tiles of scores: first anchor, scores (a row for each anchor), and the ids and labels of the columns."""
    left = residues(anchors.vectors, primes)
    for batch in batches:
        ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
        vectors = integer_vectors(batch["embedding"], anchors.vectors.shape[1])
        order = np.argsort(ids, kind="stable")
        for at in range(0, len(order), TILE[1]):
            some = order[at : at + TILE[1]]
            right = residues(vectors[some], primes)
            for first in range(0, len(anchors.ids), TILE[0]):
                yield first, exact_scores([x[first : first + TILE[0]] for x in left], right, primes), ids[some], labels[some]


def _packed(tops: dict[int, Best]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(tops), pa.int32()), *[pa.array([getattr(t, name).tobytes() for t in tops.values()], pa.binary()) for name in ("slots", "scores", "ids")]], ["tile", "slots", "scores", "ids"])


def _merged(count: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What several tasks found best for the anchors of a tile, put together."""
    tops: dict[int, Best] = {}
    for batch in batches:
        for row in batch.to_pylist():
            tops.setdefault(row["tile"], Best(count)).add(*[np.frombuffer(row[c], np.int64) for c in ("slots", "scores", "ids")])
    slots, scores, ids = (np.concatenate([np.zeros(0, np.int64), *[getattr(t, name) for t in tops.values()]]) for name in ("slots", "scores", "ids"))
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(scores), pa.array(ids)], ["slot", "score", "vec_id"])


def _best_of(rows: DataFrame, find, count: int) -> DataFrame:
    """slot, score and vec_id of the ``count`` best rows of each slot that ``find`` sees in any task."""
    return rows.mapInArrow(lambda b: iter([_packed(find(b))]), _TOPS).repartition("tile").mapInArrow(lambda b: _merged(count, b), "slot long, score long, vec_id long")


def best_positives(rows: DataFrame, shared, primes: list[int]) -> DataFrame:
    """For each anchor (slot: its number in the block), the most similar other rows of its label."""

    def find(batches: Iterator[pa.RecordBatch]) -> dict[int, Best]:
        anchors, tops = shared.value, {}
        for first, scores, ids, labels in _scored(batches, anchors, primes):
            part = slice(first, first + len(scores))
            allowed = (anchors.labels[part, None] == labels) & (anchors.ids[part, None] != ids)
            tops.setdefault(first, Best(POSITIVES)).add_table(first, 1, scores, allowed, ids)
        return tops

    return _best_of(rows, find, POSITIVES)


def windowed_negatives(rows: DataFrame, shared, primes: list[int], windows) -> DataFrame:
    """For each anchor's positive (slot: anchor number * POSITIVES + place), the most similar rows of other labels in its window."""

    def find(batches: Iterator[pa.RecordBatch]) -> dict[int, Best]:
        anchors, tops = shared.value, {}
        low, high = windows.value
        for first, scores, ids, labels in _scored(batches, anchors, primes):
            part = slice(first, first + len(scores))
            other = anchors.labels[part, None] != labels
            best = tops.setdefault(first, Best(NEGATIVES))
            for place in range(POSITIVES):
                allowed = other & (scores >= low[part, place, None]) & (scores <= high[part, place, None])
                best.add_table(first * POSITIVES + place, POSITIVES, scores, allowed, ids)
        return tops

    return _best_of(rows, find, NEGATIVES)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives for each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Reads vec_id, embedding and label of ``vectors``; other columns are ignored. Rows with a null
    vec_id, label, vector or component, or one that is not finite, take no part; vectors of unequal
    length are filled up with zeros. Components are multiplied by 256 and rounded down, and a score
    is the integer inner product. Higher scores come first, ties by smaller vec_id. An anchor's
    positives are the first 5 other rows of its label. A positive's negatives are the first 10 rows
    of other labels whose score is 30% to 90% of the positive's, so a positive with a negative
    score has none. A row repeated with its id counts as often as it occurs, but is an anchor once.
    An empty table, or one without anchors, gives no rows. Raises ValueError when scores exceed 61 bits.
    """
    spark = vectors.sparkSession
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(whole, F.lit(False)))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"), is_anchor.alias("is_anchor"))
    square = F.aggregate("embedding", F.lit(0.0), lambda t, x: t + F.pow(F.floor(x * SCALE).cast("double"), 2.0))
    width, bound, count = rows.agg(F.max(F.size("embedding")), F.max(square), F.count_if("is_anchor")).first()
    if bound is not None and bound >= 2.0**61:
        raise ValueError("vectors are too long for exact 64-bit scores")
    primes = choose_primes(width or 1, bound or 0.0)
    anchors = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    blocks = -(-count // ANCHOR_BLOCK)
    found = [_mine_block(spark, anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block), rows.drop("is_anchor"), width, primes) for block in range(blocks)]
    none = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for part in found:
        none = none.unionByName(part)
    return none


def _mine_block(spark: SparkSession, anchors: DataFrame, rows: DataFrame, width: int, primes: list[int]) -> DataFrame:
    block = anchors.select("vec_id", "label", "embedding").toArrow().combine_chunks()
    ids, labels = (block[c].to_numpy() for c in ("vec_id", "label"))
    vectors = integer_vectors(pa.concat_arrays(block["embedding"].chunks), width) if len(block) else np.zeros((0, width))
    shared = spark.sparkContext.broadcast(Anchors(ids, labels, vectors))
    positives = best_positives(rows, shared, primes).toPandas().sort_values(["slot", "score", "vec_id"], ascending=[True, False, True])
    slot, score = (positives[c].to_numpy() for c in ("slot", "score"))
    place = np.arange(len(slot)) - np.searchsorted(slot, slot)
    low, high = np.ones((len(ids), POSITIVES), np.int64), np.zeros((len(ids), POSITIVES), np.int64)
    low[slot, place], high[slot, place] = -(-WINDOW[0] * score // 100), WINDOW[1] * score // 100
    windows = spark.sparkContext.broadcast((low, high))
    keys = pa.table({"slot": slot * POSITIVES + place, "anchor_id": ids[slot], "positive_id": positives["vec_id"].to_numpy(), "positive_score": score})
    negatives = materialize(windowed_negatives(rows, shared, primes, windows), spark, "negatives")
    ranked = negatives.groupBy("slot").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))).alias("best"))
    rows_out = F.broadcast(spark.createDataFrame(keys)).join(ranked, "slot").select("*", F.posexplode("best").alias("at", "row"))
    return rows_out.select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("row.vec_id").alias("negative_id"), "positive_score", (-F.col("row.minus")).alias("negative_score"))
