"""Finds stretches of a text that repeat one phrase over and over, and cuts them to its first time.

A run of period q holds equal words q places apart, so on the diagonal of lag q of the text's
comparison with itself it is an unbroken line. Word windows are indexed by hash, a level for each
doubling of the period; a level's windows are as long as the shortest line that a run of its
periods can have. Such a window is at least a period long, so its next occurrence inside the run
lies exactly one period on: neighbouring occurrences are all the seeds that are needed, however
often a phrase comes back. Each seed is extended along its diagonal, and a table of how far every
lag is covered keeps seeds inside a known run from being extended again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.long_texts import HashedTexts, hashed_texts
from cairn.llm.wordhash import mix, window_hashes

MIN_WORDS = 6
MIN_REPEATS = 4
SLOT_BITS = 20
_RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"


def repeated_windows(hashes: np.ndarray, owner: np.ndarray, width: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the windows that start at ``at``, those that occur again in their text: places and keys, equal windows in a row."""
    keys = window_hashes(hashes, width, at) ^ mix(owner[at].astype(np.uint64) + np.uint64(1))
    # Most windows occur once; a count by the top bits alone leaves them out before the sort.
    slot = (keys >> np.uint64(64 - SLOT_BITS)).view(np.int64)
    maybe = np.flatnonzero(np.bincount(slot, minlength=1 << SLOT_BITS)[slot] > 1)
    order = maybe[np.argsort(keys[maybe], kind="stable")]
    keys = keys[order]
    same = keys[1:] == keys[:-1]
    again = np.append(same, False) | np.append([False], same) if len(keys) else np.zeros(0, bool)
    return at[order][again], keys[again]


def extend(hashes: np.ndarray, start: int, lag: int, end: int) -> int:
    """The first place from ``start`` on whose word differs from the one ``lag`` places on, or has none."""
    step = 64
    while start + lag < end:
        stop = min(start + step, end - lag)
        differs = np.flatnonzero(hashes[start:stop] != hashes[start + lag : stop + lag])
        if len(differs):
            return start + int(differs[0])
        start, step = stop, 2 * step
    return start


def find_runs(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Runs in some texts given by their words' hashes: rows of start, length and period, by start and period.

    Starts count from the first word of all texts; ``first`` says where each text begins.
    """
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    ends = first[1:][owner]
    at, low, runs = np.arange(len(hashes)), 1, []
    while len(at):
        width = max(MIN_WORDS, MIN_REPEATS * low) - low
        # What occurs again as a long window does so as a shorter one, so each level looks only where the last one found something.
        places, keys = repeated_windows(hashes, owner, width, at[at + width <= ends[at]])
        lags = np.diff(places)
        seeds = np.flatnonzero((keys[1:] == keys[:-1]) & (lags >= low) & (lags < 2 * low))
        seeds = seeds[np.argsort(places[seeds])]
        covered: dict[int, int] = {}
        for start, lag in zip(places[seeds].tolist(), lags[seeds].tolist(), strict=True):
            if start >= covered.get(lag, 0):
                covered[lag] = extend(hashes, start, lag, int(ends[start]))
                length = covered[lag] + lag - start
                if length >= max(MIN_WORDS, MIN_REPEATS * lag):
                    runs.append((start, length, lag))
        at, low = np.sort(places), 2 * low
    return np.array(sorted(runs), np.int64).reshape(-1, 3)


def _collapsed(texts: HashedTexts, runs: np.ndarray) -> Iterator[str]:
    """Each text's words joined by a space, without those that only repeat a run's first period."""
    change = np.zeros(len(texts.hashes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(change[:-1]) == 0
    at, parts = 0, []
    for piece in texts.pieces:
        own = piece.split()
        parts.append(b" ".join(compress(own, keep[at : at + len(own)].tolist())))
        at += len(own)
    # Several texts have a piece each; a long text has all pieces to itself.
    yield from (p.decode() for p in parts) if len(texts.rows) > 1 else (b" ".join(p for p in parts if p).decode(),)


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in hashed_texts(batch["text"]):
            runs = find_runs(texts.hashes, texts.first)
            edges = np.searchsorted(runs[:, 0], texts.first)
            begin = np.repeat(texts.first[:-1], np.diff(edges))
            fields = pa.StructArray.from_arrays([pa.array(c) for c in (runs[:, 0] - begin, runs[:, 1], runs[:, 2])], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(texts.rows.start, len(texts.rows)), pa.array(np.diff(texts.first)), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), fields), pa.array(list(_collapsed(texts, runs)), pa.string())],
                ["doc_id", "n_words", "runs", "collapsed_text"],
            )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of each document, and its text with every run cut to its first period.

    Reads doc_id and text of ``docs``; other columns are ignored. Words lie between white space
    (space and 0x09 to 0x0D) and are compared exactly, by 64-bit hashes. A run is a longest stretch
    in which words ``period`` places apart are equal, for the smallest such period; it has at least
    6 words and 4 periods. Returns doc_id, n_words, runs (start, length, period; by start, then
    period) and collapsed_text, a row for each input row, repeated rows included. A null, empty or
    blank text has no words and no runs; an empty table gives no rows. A text is worked on a
    megabyte at a time where that is possible, so long ones need about ten times their size.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_mark, _RUNS)


def run_digests(found: DataFrame) -> DataFrame:
    """A short row for each document: number of runs, the longest one, and digests of all runs and of the text that stays.

    Of runs of equal length, the first counts as the longest, then the one of the smallest period.
    """
    top = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("minus"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("top.start").alias("start"),
        (-F.col("top.minus")).alias("length"),
        F.col("top.period").alias("period"),
        F.expr("-1000 * top.minus div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
