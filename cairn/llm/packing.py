"""Packs documents into training sequences without padding and without mixing documents.

A document's tokens are cut into pieces whose lengths are powers of two: as many of the longest
as fit, then one for each binary digit of what is left. Each piece is a sequence of its own.
Sequences of one length form a bucket, from which batches are drawn as full rectangles.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.long_texts import hashed_texts
from cairn.sources.tables import read_table

MAX_TOKENS = 4096
GROUP = 1_000
REMEMBERED_WORDS = 1_000_000
TOKENIZER_FILE = "word_bpe_49k.json"
_PIECES = "doc_id long, start long, ids binary, doc_tokens long"


def binary_lengths(n: int, longest: int = MAX_TOKENS) -> list[int]:
    """Powers of two that add up to ``n``, longest first, none above ``longest`` (itself a power of two)."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << bit for bit in range(longest.bit_length() - 2, -1, -1) if rest >> bit & 1]


class WordEncoder:
    """Encodes texts word by word. A word's ids are remembered, so that common words are encoded once."""

    def __init__(self, definition: str) -> None:
        # Each task has a core of its own; threads inside it would only take turns.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        # The names of special tokens are ordinary text when a document holds them.
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.number: dict[int, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def encode(self, words: list[bytes], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words in turn, and how many each has. ``hashes`` tells the words apart."""
        if len(self.number) > REMEMBERED_WORDS:
            self._forget()
        different, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        different = different.tolist()
        new = [i for i, h in enumerate(different) if h not in self.number]
        self.number.update(zip([different[i] for i in new], range(len(self.number), len(self.number) + len(new)), strict=True))
        groups = [[words[i].decode() for i in first[new[at : at + GROUP]]] for at in range(0, len(new), GROUP)]
        # One text of many words is encoded faster than each on its own; a token's place in it tells its word.
        for group, encoded in zip(groups, self.tokenizer.encode_batch([" ".join(group) for group in groups], add_special_tokens=False), strict=True):
            begins = np.cumsum([0, *(len(word) + 1 for word in group[:-1])])
            at = np.fromiter((begin for begin, _ in encoded.offsets), np.int64, len(encoded.ids))
            sizes = np.bincount(np.searchsorted(begins, at, side="right") - 1, minlength=len(group))
            self.ends.frombytes((self.ends[-1] + np.cumsum(sizes)).tobytes())
            self.ids.extend(encoded.ids)
        ids, ends = np.frombuffer(self.ids, np.uint32), np.frombuffer(self.ends, np.int64)
        number = np.fromiter(map(self.number.__getitem__, different), np.int64, len(different))[word]
        begin, size = ends[number], ends[number + 1] - ends[number]
        place = np.cumsum(size) - size
        return ids[np.repeat(begin - place, size) + np.arange(int(size.sum()))], size


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _cut(definition: str, end_id: int, longest: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(definition)
    for batch in batches:
        for texts in hashed_texts(batch["text"]):
            at, ids, sizes = 0, [], []
            groups = [b" ".join(texts.pieces)] if len(texts.rows) > 1 else texts.pieces
            for piece in groups:
                own = piece.split()
                part = encoder.encode(own, texts.hashes[at : at + len(own)])
                ids.append(part[0])
                sizes.append(part[1])
                at += len(own)
            tokens, edges = np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])[texts.first]
            doc, start, piece_ids, total = [], [], [], []
            for row, begin, end in zip(texts.rows, edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                own = np.append(tokens[begin:end], np.uint32(end_id)).astype("<u4")
                done = 0
                for length in binary_lengths(len(own), longest):
                    doc.append(row)
                    start.append(done)
                    piece_ids.append(own[done : done + length].tobytes())
                    total.append(len(own))
                    done += length
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(doc)), pa.array(start), pa.array(piece_ids, pa.binary()), pa.array(total)], ["doc_id", "start", "ids", "doc_tokens"])


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, longest: int = MAX_TOKENS) -> DataFrame:
    """Sequences of each document: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    Reads doc_id and text of ``docs``; other columns are ignored. A document is its token ids, then
    ``end_id``, so a null, empty or blank text gives one sequence of one token. ``ids`` holds the
    sequence's ids as little-endian 32-bit numbers, ``start`` the number of the document's ids
    before it. Lengths are powers of two up to ``longest``. A repeated row is packed again, with
    sequences of its own; an empty table gives no rows. ``tokenizer_file`` is read where the job is
    started and must be one that drops white space, since each different word is encoded once.
    Long texts are encoded a megabyte at a time; only their ids are held whole.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _cut(definition, end_id, longest, batches)

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)
    length = F.expr("octet_length(ids) div 4").alias("length")
    return pieces.select("doc_id", "start", length, "ids", "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store sequences in a folder for each length, ``length=<n>``; a batch from one folder needs no padding."""
    sequences.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Sequences of all documents; the tokenizer's folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    sequences = pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, TOKENIZER_FILE))
    return sequences.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
