"""Removes passages that occur more than once in a corpus, found by difference-cover anchors.

A passage is a window of consecutive words. Hashing every window of every text is not
needed: short anchors are hashed only where the word position, modulo a period, lies in a
difference cover. For any two positions the cover has a shift that puts both on it, so two
equal windows always share an anchor at the same place inside them. Anchors seen in two
places are then extended: only windows around them are hashed in full and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.wordhash import Words, mix, window_hashes, words
from cairn.sources.tables import materialize, read_table

WINDOW = 35
PERIOD = 21
# Every difference modulo 21 is one between two of these.
COVER = np.isin(np.arange(PERIOD), [0, 1, 4, 14, 16])
# A window start that stands for the whole text.
WHOLE = 2**31 - 1
# ``hash`` was seen at ``place``, whose upper half is a position and whose lower half tells texts
# apart. If it is seen at another place too, the text ``key`` is to hear of the position. A ``first``
# of 0 or more needs no match: positions from there to that in ``place`` are known to repeat.
SIGHTING = "first int, hash long, place long, key long"
REPLY, NO_REPLY = -1, -2


def _sightings(hashes: np.ndarray, texts: np.ndarray, ids: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Rows for the hashes of a batch, of which each hash keeps two at most to be matched.

    A hash with two places in the batch is known to repeat. Two of its rows, which ask for no
    reply, still tell other batches; its documents get runs of known positions.
    """
    places = (at.astype(np.int64) << 32) | (mix(texts + at.astype(np.uint64)) & np.uint64(0xFFFFFFFF)).view(np.int64)
    order = np.argsort(hashes)
    hashes, places, ids = hashes[order], places[order], ids[order]
    begin = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, np.int64)
    low, high = (f.reduceat(places, begin) if len(begin) else places for f in (np.minimum, np.maximum))
    twice = low != high
    known = np.repeat(twice, np.diff(np.append(begin, len(hashes))))
    k_ids, k_first, k_last = merge_spans(ids[known], places[known] >> 32, places[known] >> 32)
    alone, tell = ~known, hashes[begin[twice]]
    columns = [
        np.concatenate([np.full(alone.sum(), REPLY), np.full(2 * len(tell), NO_REPLY), k_first]).astype(np.int32),
        np.concatenate([hashes[alone], tell, tell, mix((k_ids + k_first).view(np.uint64))]).view(np.int64),
        np.concatenate([places[alone], low[twice], high[twice], k_last << 32]),
        np.concatenate([ids[alone], np.zeros(2 * len(tell), np.int64), k_ids]),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["first", "hash", "place", "key"])


def merge_spans(ids: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans of one document that overlap or touch."""
    if not len(ids):
        return ids.astype(np.int64), first.astype(np.int64), last.astype(np.int64)
    order = np.lexsort((first, ids))
    ids, first, last = ids[order], first[order].astype(np.int64), last[order].astype(np.int64)
    # Spans of one document reach no further than its length, so a step per document keeps them apart.
    step = int(last.max()) + 3
    group = np.cumsum(np.concatenate([[False], ids[1:] != ids[:-1]])) * step
    reach = np.maximum.accumulate(last + group)
    new = np.concatenate([[True], (first + group)[1:] > reach[:-1] + 1])
    begin = np.flatnonzero(new)
    return ids[begin], first[begin], reach[np.append(begin[1:], len(ids)) - 1] - group[begin]


def _contents(chunk: Words) -> np.ndarray:
    """A hash of the whole word sequence of each text."""
    n = np.diff(chunk.first)
    out = np.zeros(len(n), np.uint64)
    for length in np.unique(n[n > 0]):
        rows = np.flatnonzero(n == length)
        out[rows] = window_hashes(chunk.hashes, int(length), chunk.first[rows], 1)
    return mix(out + n.astype(np.uint64))


def _find(batches: Iterator[pa.RecordBatch], extend: bool) -> Iterator[pa.RecordBatch]:
    """Sightings of whole texts and anchors, or (``extend``) of the windows that start in the column ``spans``."""
    width = WINDOW if extend else WINDOW - PERIOD + 1
    # Tells rows apart, also those that are the same in id and text.
    number = TaskContext.get().partitionId() << 40
    for batch in batches:
        ids = batch["key"].to_numpy(zero_copy_only=False)
        numbers = np.arange(number, number + len(ids), dtype=np.uint64)
        number += len(ids)
        spans = batch["spans"].to_pylist() if extend else None
        found, seen = [], set()
        for chunk in words(batch["text"]):
            content, n, own = _contents(chunk), np.diff(chunk.first), ids[chunk.rows.start : chunk.rows.stop]
            # Copies of a text in this batch have nothing more to tell than the first of them.
            news = np.zeros(len(n), bool)
            for row in np.flatnonzero(n >= WINDOW):
                told = extend and all(s["last"] == WHOLE for s in spans[chunk.rows.start + row])
                if not told and content[row] not in seen:
                    seen.add(content[row])
                    news[row] = True
            rows = np.flatnonzero(news)
            if extend:
                runs = [np.arange(s["first"], min(s["last"] + 1, n[row] - WINDOW + 1)) + chunk.first[row] for row in rows for s in spans[chunk.rows.start + row]]
                at = np.unique(np.concatenate([np.zeros(0, np.int64), *runs]))
                doc = np.searchsorted(chunk.first, at, side="right") - 1
            else:
                copied = np.flatnonzero(n >= WINDOW)
                found.append((mix(content[copied]), mix(numbers[chunk.rows.start + copied]), own[copied], np.full(len(copied), WHOLE)))
                runs = [np.flatnonzero(COVER[np.arange(n[row] - width + 1) % PERIOD]) + chunk.first[row] for row in rows]
                at = np.concatenate([np.zeros(0, np.int64), *runs])
                doc = np.repeat(rows, [len(run) for run in runs])
            found.append((window_hashes(chunk.hashes, width, at), content[doc], own[doc], at - chunk.first[doc]))
        if found:
            yield _sightings(*(np.concatenate(x) for x in zip(*found, strict=True)))


def _repeated(sightings: DataFrame, reach: int) -> DataFrame:
    """Per text, the runs of window starts whose hash was seen at two places: key, spans.

    A position stands for the window starts up to ``reach`` words before it.
    """
    same = Window.partitionBy("hash")
    twice = F.min("place").over(same) != F.max("place").over(same)
    last = F.shiftright("place", 32).cast("int")
    first = F.greatest(F.when(F.col("first") >= 0, F.col("first")).otherwise(last) - reach, F.lit(0))
    met = sightings.withColumn("twice", twice).where((F.col("first") >= 0) | ((F.col("first") == REPLY) & F.col("twice")))
    return met.groupBy("key").agg(F.collect_list(F.struct(first.alias("first"), last.alias("last"))).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words that the spans of window starts cover, or all words of a text that repeats whole."""
    for batch in batches:
        out = []
        for text, spans in zip(batch["text"], batch["spans"], strict=True):
            kept = all_words = (text.as_py() or "").encode().split()
            if spans := spans.as_py():
                gone = np.zeros(len(all_words) + 1, np.int64)
                if any(s["last"] == WHOLE for s in spans):
                    gone[0] = 1
                else:
                    np.add.at(gone, [s["first"] for s in spans], 1)
                    np.add.at(gone, [s["last"] + WINDOW for s in spans], -1)
                kept = [word for word, n in zip(all_words, np.cumsum(gone), strict=False) if n == 0]
            joined = b" ".join(kept)
            out.append((len(all_words), len(all_words) - len(kept), hashlib.sha256(joined).hexdigest(), joined.decode()))
        n, removed, sha, joined = zip(*out, strict=True) if out else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(sha, pa.string()), pa.array(joined, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document without the words of any 35-word window that also starts elsewhere.

    Reads doc_id and text of ``docs``; other columns are ignored. Words are runs of bytes other
    than space and 0x09-0x0D, compared unchanged. "Elsewhere" includes other places of the same
    text. All occurrences go, none is kept. Returns doc_id, n_words, n_removed, kept_sha256 and
    kept_text (kept words joined by a space), a row for each input row. Null text has no words.
    Each row is a document of its own, also where ids are null or repeat. No rows give no rows.
    """
    # Rows that are the same in id and text share a key, as they lose the same words.
    texts = docs.select(F.col("doc_id").cast("long"), "text").withColumn("key", F.xxhash64("doc_id", "text"))
    anchors = materialize(_repeated(texts.mapInArrow(lambda b: _find(b, False), SIGHTING), PERIOD - 1), docs.sparkSession, "anchors")
    # All joins below need texts dealt by key, so Spark ships them once.
    near = texts.join(anchors, "key").where("text is not null")
    wanted = near.mapInArrow(lambda b: _find(b, True), SIGHTING)
    whole = anchors.select("key", F.filter("spans", lambda s: s["last"] == WHOLE).alias("spans")).where(F.size("spans") > 0)
    gone = _repeated(wanted, 0).unionByName(whole).groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return texts.join(gone, "key", "left").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without their repeated passages: word counts and a digest of what is kept."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).drop("kept_text")
