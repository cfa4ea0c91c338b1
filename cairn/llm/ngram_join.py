"""Links documents whose sets of word n-grams are similar, and gives each its group.

Candidates share one of the rarest shingles of their sets: two sets as similar as asked for
always do, when each is put in one common order and only its first part is looked at. Sets
that share shingles form a tile, cut into bands of similar size and into blocks. A set whose
first part is mostly its own has too little left to share with most others, so it leaves the
tiles that it is in by a chance passage. Inside a tile, bitmap signatures bound the overlap of two sets from above by counting bits; only pairs
that stay possible are compared exactly, as sorted arrays.

A large group of near copies is not compared pair by pair. For some rounds each set meets only
the hub of its tile, and linked sets form groups. Then only sets of different groups meet: first
each with the likeliest partner of its block, which joins most of what is left of a large group,
and at last with all partners that stay possible.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.components import connected_components
from cairn.llm.wordhash import mix, window_hashes, words
from cairn.sources.stored import settings
from cairn.sources.tables import SMALL_BATCHES, materialize, read_table

SHINGLE = 5
PERCENT = 75
COUNTER_BITS = 20
COUNTER_PARTS = 16
BLOCK = 2000
SLOT_BITS = 23
HUB_ROUNDS = 3
_SETS = "doc_id long, n_shingles long, set_id long, bits binary"


def _shingle_sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of each text in a batch."""
    for chunk in words(batch["text"], fold_case=True):
        owner = chunk.owner()
        at = np.arange(max(0, len(owner) - SHINGLE + 1))
        at = at[owner[at] == owner[at + SHINGLE - 1]]
        hashes = window_hashes(chunk.hashes, SHINGLE, at)
        edge = np.searchsorted(at, chunk.first)
        n = np.diff(chunk.first)
        for i, row in enumerate(chunk.rows):
            if n[i] >= SHINGLE:
                own = np.sort(hashes[edge[i] : edge[i + 1]])
                yield row, own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif n[i]:
                yield row, window_hashes(chunk.hashes, int(n[i]), chunk.first[i : i + 1])
            else:
                yield row, np.zeros(0, np.uint64)


def size_band(n: int) -> int:
    """Sets whose sizes allow a link are in one band or in neighbouring ones."""
    return int(np.floor(np.log(max(n, 1)) / np.log(100 / PERCENT)))


def signature(shingles: np.ndarray) -> bytes:
    """A bit for each shingle, in a bitmap that has about twice as many bits as the set's next band allows."""
    width = 1 << int(np.ceil(np.log2(2 * (100 / PERCENT) ** (size_band(len(shingles)) + 2) + 64)))
    bits = np.zeros(width, bool)
    bits[(shingles & np.uint64(width - 1)).view(np.int64)] = True
    return np.packbits(bits).tobytes()


def fold(bits: np.ndarray, size: int) -> np.ndarray:
    """Signatures (one a row) of a smaller width, as if made with it."""
    while bits.shape[1] > size:
        bits = bits[:, : bits.shape[1] // 2] | bits[:, bits.shape[1] // 2 :]
    return bits


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, ids, bits = [], [], []
        for _, own in _shingle_sets(batch):
            n.append(len(own))
            ids.append(mix(own).sum(dtype=np.uint64) ^ np.uint64(len(own)))
            bits.append(signature(own) if len(own) else b"")
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(bits, pa.binary())], ["doc_id", "n_shingles", "set_id", "bits"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNTER_BITS, np.uint32)
    for batch in batches:
        for _, own in _shingle_sets(batch):
            counts[(own >> np.uint64(64 - COUNTER_BITS)).view(np.int64)] += 1
    parts = [part.tobytes() for part in np.split(counts, COUNTER_PARTS)]
    yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch["part"].to_pylist(), batch["counts"], strict=True):
            total[part] = total.get(part, 0) + np.frombuffer(counts.as_py(), np.uint32).astype(np.uint64)
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([c.tobytes() for c in total.values()], pa.binary())], ["part", "counts"])


def rarity_classes(texts: DataFrame) -> np.ndarray:
    """For each value of a shingle's top bits, how common such shingles are: 0 (rarest) to 255.

    Counts all texts into a table of fixed size (2^20 counters), so what reaches the driver does
    not grow with the input. Any order of shingles gives right results; this one keeps tiles small.
    """
    schema = "part int, counts binary"
    with settings(texts.sparkSession, SMALL_BATCHES):
        parts = dict(texts.mapInArrow(_count, schema).repartition("part").mapInArrow(_add, schema).collect())
    if not parts:
        return np.zeros(1 << COUNTER_BITS, np.uint64)
    counts = np.concatenate([np.frombuffer(parts[i], np.uint64) for i in range(COUNTER_PARTS)])
    return np.minimum(255, np.round(6 * np.log2(1 + counts))).astype(np.uint64)


def _rarest(classes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first shingles of each set, rarest first, one of which it shares with every similar set."""
    order = classes.value
    for batch in batches:
        keys, ids, seen = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], set()
        for _, own in _shingle_sets(batch):
            identity = mix(own).sum(dtype=np.uint64) ^ np.uint64(len(own))
            if len(own) and identity not in seen:
                seen.add(identity)
                ranked = (order[(own >> np.uint64(64 - COUNTER_BITS)).view(np.int64)] << np.uint64(56)) | (own & np.uint64(2**56 - 1))
                n = len(own) - -(-PERCENT * len(own) // 100) + 1
                keys.append(np.partition(ranked, n - 1)[:n])
                ids.append(np.full(n, identity))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (keys, ids)], ["key", "set_id"])


def _highest_percent(a_n, a_bits: np.ndarray, b_n, b_bits: np.ndarray) -> np.ndarray:
    """The most that sets can have in common, from their sizes and what their signatures don't share."""
    size = min(a_bits.shape[-1], b_bits.shape[-1])
    a_bits, b_bits = fold(a_bits, size), fold(b_bits, size)
    overlap = np.minimum(a_n - np.bitwise_count(a_bits & ~b_bits).sum(-1, dtype=np.int64), b_n - np.bitwise_count(b_bits & ~a_bits).sum(-1, dtype=np.int64))
    return 100 * overlap / (a_n + b_n - overlap)


def _bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a_n, b_n = (batch[c].to_numpy() for c in ("a_n", "b_n"))
        keep = [
            min(m, n) * 100 >= PERCENT * max(m, n) and bool(_highest_percent(m, np.frombuffer(a.as_py(), np.uint8)[None], n, np.frombuffer(b.as_py(), np.uint8)[None])[0] >= PERCENT)
            for m, n, a, b in zip(a_n, b_n, batch["a_bits"], batch["b_bits"], strict=True)
        ]
        yield batch.select(["a", "b", "a_doc", "b_doc"]).filter(pa.array(keep, pa.bool_()))


def _arrays(wanted, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted shingles of the texts whose slot is set in a bitmap."""
    for batch in batches:
        slot = batch["slot"].to_numpy()
        batch = batch.filter(pa.array((wanted.value[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1) == 1))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([own.tobytes() for _, own in _shingle_sets(batch)], pa.binary())], ["doc_id", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch["a_set"], batch["b_set"], strict=True):
            a, b = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * both >= PERCENT * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _exact_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Of the pairs (a, b, a_doc, b_doc), those whose shingle sets are similar enough; stored."""
    spark = texts.sparkSession
    pairs = materialize(pairs, spark, "pairs")
    # A bitmap of fixed size lets through all texts that are wanted, and some that aren't; none is shuffled.
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << SLOT_BITS))
    ids = pairs.select(F.col("a_doc").alias("doc_id")).union(pairs.select("b_doc")).select(slot.alias("slot"))
    parts = ids.groupBy(F.shiftright("slot", 6)).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))"))).collect()
    if not parts:
        return pairs.select("a", "b")
    bitmap = np.zeros(1 << SLOT_BITS - 6, np.uint64)
    at, bits = np.array(parts, np.int64).T
    bitmap[at] = bits.astype(np.uint64)
    wanted = spark.sparkContext.broadcast(bitmap)
    sets = materialize(texts.select("doc_id", "text", slot.alias("slot")).mapInArrow(partial(_arrays, wanted), "doc_id long, shingles binary"), spark, "shingles")
    a, b = (sets.select(F.col("doc_id").alias(f"{x}_doc"), F.col("shingles").alias(f"{x}_set")) for x in "ab")
    return materialize(pairs.join(a, "a_doc").join(b, "b_doc").select("a", "b", "a_set", "b_set").mapInArrow(_similar, "a long, b long"), spark, "similar")


def _compare_blocks(likeliest: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Possible pairs of the two sides of each block of a tile, by their signatures. Rows come sorted by block.

    With ``likeliest``, each set of the left side gets only the partner that it may share most with.
    """
    names = ("tile", "band", "i", "j")

    def survivors(rows: pa.Table) -> pa.RecordBatch:
        sides = []
        for left in (True, False):
            side = rows.filter(pa.compute.equal(rows["is_left"], left))
            bits = [np.frombuffer(b.as_py(), np.uint8) for b in side["bits"]]
            size = min((len(b) for b in bits), default=8)
            bits = np.concatenate([fold(b[None], size) for b in bits]) if bits else np.zeros((0, size), np.uint8)
            sides.append([side[c].to_numpy() for c in ("set_id", "doc", "n", "component")] + [bits])
        (a, a_doc, a_n, a_in, a_bits), (b, b_doc, b_n, b_in, b_bits) = sides
        found = [(np.zeros(0, np.int64),) * 4]
        for i in range(len(a)):
            near = np.flatnonzero((a_in[i] != b_in) & (100 * np.minimum(a_n[i], b_n) >= PERCENT * np.maximum(a_n[i], b_n)))
            if len(near):
                most = _highest_percent(a_n[i], a_bits[i : i + 1], b_n[near], b_bits[near])
                near = near[(most >= PERCENT) & (np.arange(len(near)) == most.argmax() if likeliest else True)]
            found.append((np.full(len(near), a[i]), b[near], np.full(len(near), a_doc[i]), b_doc[near]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["a", "b", "a_doc", "b_doc"])

    held: list[pa.RecordBatch] = []
    key = None
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch[c].to_numpy() for c in names]
        new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for begin, end in zip([0, *new], [*new, len(batch)], strict=True):
            now = tuple(c[begin] for c in columns)
            if held and now != key:
                yield survivors(pa.Table.from_batches(held))
                held = []
            key = now
            held.append(batch.slice(begin, end - begin))
    if held:
        yield survivors(pa.Table.from_batches(held))


def _reachable_tiles(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Sets by tile, without those that no other set of the tile can be similar to: tile, set_id, central.

    Of two similar sets, the one whose first part ends earlier in the common order has no shingle
    there that only it has and the other shares. So its own shingles bound what both have in common,
    and with that the other set's size. A set stays if it allows the tile's smallest size, or if
    another one allows its size.
    """
    # Shingles that the same sets share make one tile.
    same = members.groupBy("key").agg(F.sum(F.xxhash64("set_id").cast("decimal(20,0)")).alias("total")).select("key", F.xxhash64("total").alias("tile"))
    first_part = F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1
    common = F.col("n") - first_part + F.col("count")
    # The text that near copies were made from shares more of its shingles than any copy does.
    sets = members.groupBy("set_id").count().join(sizes, "set_id").select(
        "set_id", "n", (F.col("count") / F.col("n")).alias("central"), F.floor((common * (100 + PERCENT) - F.col("n") * PERCENT) / PERCENT).alias("allows")
    )
    tiles = members.join(same, "key").select("tile", "set_id").distinct().join(sets, "set_id")
    ends = tiles.groupBy("tile").agg(F.min("n").alias("smallest"), F.max("allows").alias("most"))
    return tiles.join(ends, "tile").where("smallest <= allows or n <= most").select("tile", "set_id", "central")


def _pairs_with_hubs(tiles: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Possible pairs of each set and the hub of its tile: the most central set outside the largest group there."""
    inside = tiles.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    sizes = inside.groupBy("tile", "component").agg(F.count("*").alias("size"), F.max(F.struct("central", "set_id")).alias("best"))
    tops = sizes.groupBy("tile").agg(F.max(F.struct("size", "component")).alias("top"), F.count("*").alias("groups")).where("groups > 1")
    rest = sizes.join(tops, "tile").where((F.col("component") != F.col("top.component")) | (F.col("top.size") == 1))
    hubs = rest.groupBy("tile").agg(F.max(F.struct("best.central", "best.set_id", "component")).alias("hub"))
    stars = inside.join(hubs, "tile").where(F.col("component") != F.col("hub.component"))
    pairs = stars.select(F.greatest("set_id", "hub.set_id").alias("a"), F.least("set_id", "hub.set_id").alias("b")).distinct()
    a, b = (sets.select(F.col("set_id").alias(x), F.col("doc").alias(f"{x}_doc"), F.col("n").alias(f"{x}_n"), F.col("bits").alias(f"{x}_bits")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").mapInArrow(_bounded, "a long, b long, a_doc long, b_doc long")


def _across_groups(tiles: DataFrame, sets: DataFrame, groups: DataFrame, likeliest: bool) -> DataFrame:
    """Possible pairs of sets that share a tile and are in different groups.

    In each tile, every set outside the first set's group meets all others. Both sides are cut
    into blocks of about BLOCK sets, however large the tile is. With ``likeliest``, it gets one
    partner in each block.
    """
    grouped = sets.join(groups, F.col("set_id") == F.col("node"), "left").select("set_id", "doc", "n", "bits", F.coalesce("component", "set_id").alias("component"))
    inside = tiles.join(grouped.select("set_id", "component", "n"), "set_id")
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / PERCENT)) + 1e-9).cast("int")
    inside = inside.withColumn("band", F.explode(F.array(band, band + 1)))
    first = inside.groupBy("tile", "band").agg(F.min_by("component", "set_id").alias("lead"), F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = inside.join(first.where("low <> high").drop("low", "high"), ["tile", "band"])
    outside = F.col("component") != F.col("lead")
    counts = mixed.groupBy("tile", "band").agg(F.ceil(F.count_if(outside) / BLOCK).cast("long").alias("lefts"), F.ceil(F.count("*") / BLOCK).cast("long").alias("rights"))
    # Stored, as both sides are made from it.
    dealt = materialize(mixed.withColumn("outside", outside).join(counts, ["tile", "band"]).select("tile", "band", "set_id", "outside", "lefts", "rights"), sets.sparkSession, "dealt")
    spot, zero = F.xxhash64("set_id"), F.lit(0).cast("long")
    left = dealt.where("outside").select("tile", "band", "set_id", F.lit(True).alias("is_left"), F.pmod(spot, F.col("lefts")).alias("i"), F.explode(F.sequence(zero, F.col("rights") - 1)).alias("j"))
    right = dealt.select("tile", "band", "set_id", F.lit(False).alias("is_left"), F.explode(F.sequence(zero, F.col("lefts") - 1)).alias("i"), F.pmod(spot, F.col("rights")).alias("j"))
    block = ["tile", "band", "i", "j"]
    rows = left.select(*right.columns).unionByName(right).join(grouped, "set_id").repartition(*block).sortWithinPartitions(*block)
    pairs = rows.select(*block, "is_left", "set_id", "doc", "n", "component", "bits").mapInArrow(partial(_compare_blocks, likeliest), "a long, b long, a_doc long, b_doc long")
    return pairs.dropDuplicates(["a", "b"])


def _merge(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Groups joined by more links. What is linked already enters as stars, which take few steps to flatten."""
    if links.isEmpty():
        return groups
    return connected_components(links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def similar_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by similar text: doc_id, n_shingles, component_id.

    Reads doc_id and text of ``docs``; other columns are ignored. A text's set is that of its
    distinct runs of five words, A-Z read as a-z; a text of fewer words is one shingle, and one
    without words (or null) has an empty set and no links. Documents link when their sets share
    at least 75% of their union. component_id is the smallest doc_id that links lead to, the
    document's own included. One row for each input row; no rows give no rows. Shingles are
    compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    described = materialize(texts.mapInArrow(_describe, _SETS), spark, "sets")
    sizes = described.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))

    classes = spark.sparkContext.broadcast(rarity_classes(texts))
    # Dealt out by key once, for the count of its sets and for the join with it.
    keys = texts.mapInArrow(partial(_rarest, classes), "key long, set_id long").repartition("key")
    shared = keys.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low <> high").select("key")
    members = materialize(keys.join(shared, "key").distinct(), spark, "members")
    tiles = materialize(_reachable_tiles(members, sizes), spark, "tiles")
    # Signatures are large, and only those of sets in tiles are dealt out again.
    compared = sizes.join(tiles.select("set_id").distinct(), "set_id").select("set_id", "doc_id")
    sets = materialize(described.join(compared, ["set_id", "doc_id"]).select("set_id", F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), "bits"), spark, "compared")

    groups = spark.createDataFrame([], "node long, component long")
    for _ in range(HUB_ROUNDS):
        before, groups = groups, _merge(groups, _exact_links(_pairs_with_hubs(tiles, sets, groups), texts))
        if groups is before:
            # Without new links, the hubs of another round would be the same.
            break
    for likeliest in (True, False):
        groups = _merge(groups, _exact_links(_across_groups(tiles, sets, groups, likeliest), texts))

    placed = described.join(groups, (F.col("set_id") == F.col("node")) & (F.col("n_shingles") > 0), "left").withColumn(
        "group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id"))
    )
    smallest = placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate texts among all documents."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
