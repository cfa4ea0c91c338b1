"""Exact histogram of encoded document lengths, and what it says about context limits.

Every whole text is encoded once. Documents are then counted by their number of tokens,
and suffix sums over those counts answer totals, quantiles and truncated totals for any
context limit without reading a text again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# Splits text into the pieces that the rank file's vocabulary was made for.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def token_counts(docs: DataFrame, rank_file: str) -> DataFrame:
    """Number of tokens of each document: doc_id, n_tokens; null and empty texts have 0.

    One row for each input row, repeated ones included; other columns are ignored. Texts are
    encoded whole, one at a time.
    ``rank_file`` is read where the job is started and sent along, so executors need no copy.
    """
    with open(rank_file, "rb") as f:
        ranks = f.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            lengths = [len(encoding.encode_ordinary(text.as_py() or "")) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_tokens long")


def length_histogram(counts: DataFrame) -> DataFrame:
    """One row per length that occurs, with sums over all documents that are at least as long.

    Columns: n_tokens; docs (of this length); docs_from and tokens_from (of this length or
    longer); quantile (share of documents that are no longer); tokens_cut_here (tokens left
    when every document is cut to n_tokens). The windows read one row per length, of which
    there are no more than the longest document has tokens. No rows give no rows.
    """
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    tokens = F.col("docs") * F.col("n_tokens")
    return (
        counts.groupBy("n_tokens")
        .agg(F.count("*").alias("docs"))
        .withColumn("docs_from", F.sum("docs").over(longer))
        .withColumn("tokens_from", F.sum(tokens).over(longer))
        .withColumn("quantile", 1 - (F.col("docs_from") - F.col("docs")) / F.sum("docs").over(everything))
        .withColumn("tokens_cut_here", F.sum(tokens).over(everything) - F.col("tokens_from") + F.col("docs_from") * F.col("n_tokens"))
    )


def truncated_totals(histogram: DataFrame, limits: DataFrame) -> DataFrame:
    """Tokens left, and documents cut, under each context limit in ``limits`` (column max_tokens).

    A limit between two lengths is answered from the next longer one: of the documents from
    there on, every one is cut to the limit. Null limits are left out.
    """
    total = histogram.agg(F.coalesce(F.sum(F.col("docs") * F.col("n_tokens")), F.lit(0)).alias("total"))
    over = limits.where("max_tokens is not null").distinct().join(histogram, F.col("n_tokens") > F.col("max_tokens"), "left")
    first = over.groupBy("max_tokens").agg(F.max(F.struct("docs_from", "tokens_from")).alias("cut")).crossJoin(total)
    docs, tokens = F.coalesce("cut.docs_from", F.lit(0)), F.coalesce("cut.tokens_from", F.lit(0))
    return first.select("max_tokens", docs.alias("docs_cut"), (F.col("total") - tokens + docs * F.col("max_tokens")).alias("tokens_left"))


def document_token_lengths(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length histogram of all documents; the rank file's folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return length_histogram(token_counts(read_table(spark, tables_dir, "documents"), os.path.join(folder, RANK_FILE)))
