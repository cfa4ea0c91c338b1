"""Prepares a training corpus: known languages, no copies, no benchmark leaks, mixed sources.

Each stage works on all that the stage before has kept. All but the last return documents with
the columns they came with. Rows without a doc_id can't be told apart and go in the first stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cairn.llm import decontamination, exact_dedup, language_id, ngram_join, source_mix
from cairn.llm.samples import fold
from cairn.operators.lookups import bounded_broadcast
from cairn.sources.tables import materialize, read_table


def _without(docs: DataFrame, dropped: DataFrame, reason: str) -> DataFrame:
    """The documents whose doc_id is not in ``dropped``.

    The ids are stored first. As long as they are few enough to be sent to every task, no text is shuffled.
    """
    ids = materialize(dropped.select("doc_id").distinct(), docs.sparkSession, reason)
    return docs.join(bounded_broadcast(ids), "doc_id", "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and those without a letter."""
    docs = docs.where("doc_id is not null")
    found = language_id.identify_languages(docs, language_id.train(docs.where(fold(5) != 0)))
    # Only texts without a letter have no chance at all; a lettered one stays even if no language could be learned.
    return _without(docs, found.where("score = 0"), "no-language")


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the largest doc_id."""
    return _without(docs, exact_dedup.exact_duplicates(docs).where("not kept"), "copies")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents linked by similar text, keep the one with the smallest doc_id."""
    return _without(docs, ngram_join.similar_groups(docs).where("doc_id <> component_id"), "similar")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, decontamination.find_contamination(docs, read_table(spark, tables_dir, "benchmark")), "leaks")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """How many words of each remaining document the weighted mix of sources takes."""
    return source_mix.mix_sources(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("ngram_jaccard_join", keep_one_of_similar),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one returns."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), spark, name)
    return docs
