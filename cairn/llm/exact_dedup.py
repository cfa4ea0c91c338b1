"""Exact duplicates among documents by a Grace hash join of each text with itself.

Spark deals texts out by their digest. Each task then splits its share into spill
files, again and again, until the distinct texts of a file fit one open-addressing
table, which compares complete contents. Copies in one Arrow batch are merged before
they are sent, so a text that fills a third of the corpus travels once per batch.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.tables import read_table

TABLE_BYTES = 48 << 20
FANOUT = 16
_RECORD = pa.schema([("digest", pa.string()), ("text", pa.large_string()), ("keep_id", pa.int64()), ("copies", pa.int64())])
_CLASS = "digest string, keep_id long, group_size long"


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One record per different text of a batch: its largest id and its number of copies."""
    for batch in batches:
        rows = pa.table({"text": batch["text"], "doc_id": batch["doc_id"], "at": pa.array(range(len(batch)))})
        groups = rows.group_by("text").aggregate([("doc_id", "max"), ("at", "min"), ("at", "count")]).combine_chunks()
        first = batch.take(groups["at_min"].combine_chunks())
        yield _as_record([first["digest"], first["text"], groups["doc_id_max"].combine_chunks(), groups["at_count"].combine_chunks()])


def _as_record(columns: list[pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, _RECORD.types, strict=True)], schema=_RECORD)


class ContentTable:
    """Open addressing with linear probing; a slot is shared only by identical contents."""

    def __init__(self) -> None:
        self.slots: list[int | None] = [None] * 1024
        self.entries: list[list] = []
        self.size = 0

    def add(self, digest: str, text: str, keep_id: int | None, copies: int) -> None:
        """Merge a record into the entry of its content, or make one."""
        at = self._find(digest, text)
        if self.slots[at] is not None:
            entry = self.entries[self.slots[at]]
            entry[2] = max((i for i in (entry[2], keep_id) if i is not None), default=None)
            entry[3] += copies
            return
        self.slots[at] = len(self.entries)
        self.entries.append([digest, text, keep_id, copies])
        self.size += len(text) + 200
        if 2 * len(self.entries) > len(self.slots):
            self.slots = [None] * (2 * len(self.slots))
            for number, entry in enumerate(self.entries):
                self.slots[self._find(entry[0], entry[1])] = number

    def _find(self, digest: str, text: str) -> int:
        at = int(digest[-15:], 16) % len(self.slots)
        while (number := self.slots[at]) is not None:
            if self.entries[number][0] == digest and self.entries[number][1] == text:
                break
            at = (at + 1) % len(self.slots)
        return at


def _classes(batches: Iterator[pa.RecordBatch], depth: int, table_bytes: int) -> Iterator[pa.RecordBatch]:
    """Classes of equal texts among the records; splits them into spill files when their different texts don't fit a table.

    Records enter the table as they arrive, so copies take no room, however many there are.
    """
    table, batches = ContentTable(), iter(batches)
    for batch in batches:
        for record in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            table.add(*record)
        if table.size > table_bytes and len(table.entries) > 1 and depth < 64:
            held = [_as_record([pa.array(column, kind) for column, kind in zip(zip(*table.entries, strict=True), _RECORD.types, strict=True)])]
            del table
            yield from _split(held, batches, depth, table_bytes)
            return
    digests, _, keep, copies = zip(*table.entries, strict=True) if table.entries else ((), (), (), ())
    yield pa.RecordBatch.from_arrays([pa.array(digests, pa.string()), pa.array(keep, pa.int64()), pa.array(copies, pa.int64())], ["digest", "keep_id", "group_size"])


def _split(held: list[pa.RecordBatch], more: Iterator[pa.RecordBatch], depth: int, table_bytes: int) -> Iterator[pa.RecordBatch]:
    """Deal records into spill files by the digest's next character, then take the files one at a time."""
    files = [tempfile.TemporaryFile() for _ in range(FANOUT)]
    writers = [pa.ipc.new_stream(f, _RECORD) for f in files]

    def spill(batch: pa.RecordBatch) -> None:
        key = pc.utf8_slice_codeunits(batch["digest"], depth, depth + 1)
        for number, writer in enumerate(writers):
            writer.write_batch(batch.filter(pc.equal(key, f"{number:x}")))

    while held:
        spill(held.pop(0))
    for batch in more:
        spill(batch)
    for writer, file in zip(writers, files, strict=True):
        writer.close()
        file.seek(0)
        with file, pa.ipc.open_stream(file) as records:
            yield from _classes(records, depth + 1, table_bytes)


def exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """For each document, the copy of its text that stays.

    Reads ``doc_id`` and ``text`` of ``docs``; other columns are ignored. Null text
    counts as empty, and texts are equal only when identical. Returns doc_id, keep_id
    (largest doc_id among equal texts), group_size (rows with that text), kept and
    text_sha256, a row for each input row. A row repeated with its id is one more copy,
    and every row with the id that stays is marked kept. No rows give no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.sha2("text", 256))
    merged = texts.mapInArrow(_merge_copies, "digest string, text string, keep_id long, copies long")
    classes = merged.repartition("digest").mapInArrow(lambda batches: _classes((_as_record(b.columns) for b in batches), 0, table_bytes), _CLASS)
    return texts.select("doc_id", "digest").join(classes, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents: which row stays, and how many share its text."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
