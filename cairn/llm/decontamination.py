"""Finds benchmark items that leaked into documents, whole or slightly changed.

Every window of words, in documents and in benchmark items, gets a SimHash, the bitwise majority
of its words' 64-bit hashes. Two fingerprints of at most RADIUS different bits agree, but for
one bit, in one of four 16-bit blocks, so an index of blocks and their one-bit neighbours finds
all of them. What it finds is then compared exactly, by the weight of the shared shingles.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.tables import materialize, read_table

SHINGLE = 5
SIMILARITY = 0.75
RADIUS = 7
# A window has 2^k - 1 words, so that the top bit of a k-bit count is the majority.
LEVELS = (1, 2, 3, 4, 5)
BROADCAST_ROWS = 2_000_000
STRETCH = 64
# Candidates meet parts of a document that begin at every PART-th word.
PART = 256
# The bits of a run's number that hold its weight.
WEIGHT = (1 << 20) - 1
WHITE = " \t\n\x0b\f\r"


def word_list(text: Column) -> Column:
    """Lower-cased words between white space; none for null or blank text."""
    trimmed = F.btrim(F.lower(text), F.lit(WHITE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def fingerprints(rows: DataFrame, top: int) -> DataFrame:
    """Adds f1..f``top`` to rows of ``hashes`` and ``pos``: majorities of the 2^k - 1 hashes from there.

    Counts are kept for all 64 bits at once, a column for each binary digit, and added as an
    adder circuit does: two counts of k - 1 digits and one more hash make a count of k digits.
    """
    keep = rows.columns
    names = [f"h{i}" for i in range(2**top - 1)]
    rows = rows.select(*keep, *[F.coalesce(F.get("hashes", F.col("pos") + i), F.lit(0).cast("long")).alias(n) for i, n in enumerate(names)])
    counts, done = {}, []
    for level in range(1, top + 1):
        if level == 1:
            # Hashes at the places that no pair of counts needs later are added in between.
            counts = {start: [names[start]] for start in _starts(1, top)}
        else:
            half, new, carry = 2 ** (level - 1) - 1, {}, {}
            for start in _starts(level, top):
                new[start], carry[start] = [], names[start + 2 * half]
            for digit in range(level - 1):
                added = []
                for start in new:
                    a, b, c = F.col(counts[start][digit]), F.col(counts[start + half][digit]), F.col(carry[start])
                    total, over = f"s{level}_{start}_{digit}", f"c{level}_{start}_{digit}"
                    added += [a.bitwiseXOR(b).bitwiseXOR(c).alias(total), a.bitwiseAND(b).bitwiseOR(c.bitwiseAND(a.bitwiseXOR(b))).alias(over)]
                    new[start].append(total)
                    carry[start] = over
                rows = rows.select("*", *added)
            counts = {start: digits + [carry[start]] for start, digits in new.items()}
        done.append(F.col(counts[0][-1]).alias(f"f{level}"))
    return rows.select(*keep, *done)


def window_starts(words: DataFrame, width: int) -> DataFrame:
    """A row for each word of each text: doc_id, hashes, base, pos, where the word's window starts in ``hashes``.

    A row carries the hashes of its stretch of the text only, so long texts cost no more per word.
    """
    hashed = words.where(F.size("words") > 0).select("doc_id", F.transform("words", lambda w: F.xxhash64(w)).alias("all"))
    bases = F.sequence(F.lit(0), F.size("all") - 1, F.lit(STRETCH))
    stretches = hashed.select("doc_id", F.explode(F.transform(bases, lambda i: F.struct(i.alias("base"), F.slice("all", i + 1, STRETCH + width - 1).alias("hashes"), F.least(F.size("all") - i, F.lit(STRETCH)).alias("n")))).alias("part"))
    return stretches.select("doc_id", "part.hashes", "part.base", F.explode(F.sequence(F.lit(0), F.col("part.n") - 1)).alias("pos"))


def _starts(level: int, top: int) -> list[int]:
    """Where counts of 2^level - 1 hashes begin inside one of 2^top - 1."""
    if level == top:
        return [0]
    half = 2**level - 1
    return [s + d for s in _starts(level + 1, top) for d in (0, half)]


def _blocks(level: int, fingerprint: Column) -> list[Column]:
    """The four 16-bit blocks of a fingerprint as index keys."""
    return [F.shiftrightunsigned(fingerprint, 16 * b).bitwiseAND(F.lit(0xFFFF)) + F.lit((4 * level + b) << 16) for b in range(4)]


def benchmark_index(items: DataFrame, top: int) -> DataFrame:
    """Index rows of the windows at every word of each item: key, mark, item_id, offset.

    An item has windows of the largest width that fits. Changes at both ends or in the middle can
    reach all of those and still leave the item similar, so it has windows of the next width too.
    Items of 8 to 14 words don't need them: what is similar to one has seven words in a row unchanged.
    """
    words = items.select("item_id", word_list(F.col("text")).alias("item_words")).where(F.size("item_words") > 0)
    size = F.size("item_words")
    level = F.least(F.floor(F.log2(size + 1.0)), F.lit(top)).cast("int")
    lowest = F.when((size == 7) | (size >= 15), level - 1).otherwise(level)
    width = F.pow(F.lit(2), "level").cast("int") - 1
    placed = words.withColumn("level", F.explode(F.sequence(lowest, level))).withColumn("hashes", F.transform("item_words", lambda w: F.xxhash64(w)))
    placed = placed.withColumn("pos", F.explode(F.sequence(F.lit(0), size - width)))
    marked = fingerprints(placed, top)
    keys = F.lit(None).cast("array<bigint>")
    mark = F.lit(None).cast("bigint")
    for k in range(1, top + 1):
        near = [block.bitwiseXOR(F.lit(flip)) for block in _blocks(k, F.col(f"f{k}")) for flip in (0, *(1 << bit for bit in range(16)))]
        keys, mark = F.when(F.col("level") == k, F.array(*near)).otherwise(keys), F.when(F.col("level") == k, F.col(f"f{k}")).otherwise(mark)
    return marked.select(F.explode(keys).alias("key"), mark.alias("mark"), "item_id", F.col("pos").alias("offset"))


def runs(words: Column, size: int = SHINGLE) -> Column:
    """A number for each run of ``size`` words, in order; equal runs have equal numbers.

    The low bits hold the run's length in characters, which is its weight: runs of short
    function words count for less.
    """

    def number(text: Column) -> Column:
        return F.xxhash64(text).bitwiseAND(F.lit(~WEIGHT)).bitwiseOR(F.least(F.length(text), F.lit(WEIGHT)).cast("long"))

    texts = F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.array_join(F.slice(words, i + 1, size), " "))
    return F.when(F.size(words) >= size, F.transform(texts, number)).otherwise(F.array().cast("array<bigint>"))


def weight(numbers: Column) -> Column:
    """Sum of the weights of different runs."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + x.bitwiseAND(F.lit(WEIGHT)))


def _compared(spots: DataFrame, words: DataFrame, benchmark: DataFrame, longest: int) -> DataFrame:
    """The candidates (doc_id, item_id, start_word) that are similar enough, with their similarity.

    Runs are numbered once per document and item. A document goes out in parts that overlap by the
    longest item, so a candidate meets a short row however long the document is, and a document with
    many candidates is spread over tasks.
    """
    items = benchmark.select("item_id", word_list(F.col("text")).alias("item_words")).withColumn("n", F.size("item_words")).where("n > 0")
    # An item of fewer words than a shingle is one run; only sizes that occur are numbered.
    short = sorted(r[0] for r in items.where(F.col("n") < SHINGLE).select("n").distinct().collect())
    own = runs(F.col("item_words"))
    for size in short:
        own = F.when(F.col("n") == size, runs(F.col("item_words"), size)).otherwise(own)
    items = items.select("item_id", F.least("n", F.lit(SHINGLE)).alias("size"), F.size(own).alias("n_runs"), F.array_distinct(own).alias("item"))

    sizes = [*short, SHINGLE]
    names = [f"runs_{k}" for k in sizes]
    numbered = words.where(F.size("words") > 0).select("doc_id", *[runs(F.col("words"), k).alias(name) for k, name in zip(sizes, names, strict=True)])
    bases = F.sequence(F.lit(0), F.greatest(F.lit(1), *[F.size(name) for name in names]) - 1, F.lit(PART))
    # The parts are cut before they are dealt out as rows, so no row holds a whole text.
    parts = F.transform(bases, lambda i: F.struct(i.alias("base"), *[F.slice(name, i + 1, PART + longest).alias(name) for name in names]))
    parts = numbered.select("doc_id", F.explode(parts).alias("part")).select("doc_id", "part.*")
    placed = spots.withColumn("base", F.col("start_word") - F.col("start_word") % PART).join(parts, ["doc_id", "base"]).join(items, "item_id")
    there = F.col(f"runs_{SHINGLE}")
    for size in short:
        there = F.when(F.col("size") == size, F.col(f"runs_{size}")).otherwise(there)
    passage = F.slice(there, F.col("start_word") - F.col("base") + 1, F.col("n_runs"))
    # Most candidates share no run with the item and go before their weights are added up.
    shared = placed.select("doc_id", "item_id", "start_word", "item", passage.alias("passage")).where(F.arrays_overlap("item", "passage"))
    similarity = weight(F.array_intersect("item", "passage")) / weight(F.array_union("item", "passage"))
    return shared.withColumn("similarity", similarity).where(F.col("similarity") >= SIMILARITY)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, start_word, similarity.

    Reads doc_id and text of ``docs`` and item_id and text of ``benchmark``; other columns are
    ignored. A passage as long as the item counts when the weight of the five-word shingles that
    both have is at least 75% of the weight of all. One row for each document and item, with the
    best passage. Null or blank texts have no passages, and blank items are never found. An empty
    table on either side gives no rows.
    """
    longest = benchmark.agg(F.max(F.size(word_list(F.col("text"))))).first()[0] or 0
    top = max([k for k in LEVELS if 2**k - 1 <= longest], default=1)
    index = materialize(benchmark_index(benchmark, top), docs.sparkSession, "index")
    levels = [r[0] for r in index.select(F.shiftright("key", 18).cast("int")).distinct().collect()]
    if not levels:
        levels = [top]
    if index.count() <= BROADCAST_ROWS:
        index = F.broadcast(index)
    words = docs.select("doc_id", word_list(F.col("text")).alias("words"))
    # Only ids and positions go on from here; the words of what is found are fetched again.
    marked = fingerprints(window_starts(words, 2**top - 1), top).select("doc_id", (F.col("base") + F.col("pos")).alias("pos"), *[f"f{k}" for k in levels])
    blocks = {f"b{k}_{b}": block for k in levels for b, block in enumerate(_blocks(k, F.col(f"f{k}")))}
    # Unpivot deals the blocks out as rows, and also keeps Spark from deriving filters from the adders.
    probed = marked.select("*", *[block.alias(name) for name, block in blocks.items()]).unpivot(["doc_id", "pos", *[f"f{k}" for k in levels]], list(blocks), "block", "key")
    found = F.coalesce(*[F.when(F.shiftright("key", 18) == k, F.col(f"f{k}")) for k in levels])
    near = probed.drop("block").join(index, "key").where(F.bit_count(found.bitwiseXOR(F.col("mark"))) <= RADIUS)
    spots = near.select("doc_id", "item_id", F.greatest(F.col("pos") - F.col("offset"), F.lit(0)).alias("start_word")).distinct()
    spots = materialize(spots, docs.sparkSession, "candidates")
    similar = _compared(spots, words, benchmark, longest)
    best = similar.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", -F.col("start_word"))).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.col2")).alias("start_word"), F.col("best.similarity").alias("similarity"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
