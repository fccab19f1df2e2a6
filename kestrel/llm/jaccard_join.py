"""Exact similarity join on word-shingle sets, and the groups that its links form.

Two texts link when the Jaccard similarity of their shingle sets reaches a threshold.
The index follows the token-combination prefix scheme. Shingles are ordered by class
(rare before frequent) and then by hash. Of a set with n shingles at most e can be
missing from a partner, so the first e + 1 shingles of two partners share one. A text
indexes these one by one while they are rare. A text with too few rare shingles extends
its prefix over all of its frequent ones and indexes combinations of them: the frequent
shingles are dealt by hash into a few more groups than partners can differ in, and each
group's content is one combination, so partners agree on a whole group. Every candidate
is verified on the full sets.

A parity sketch of each set goes with its index entries and rules out most candidates before
the full sets are fetched: two sets differ in at least as many shingles as their sketches
differ in bits. Many keys meet in one task, whatever their sizes. Large groups of near copies
stay linear: entries of a key are compared with a few heads first, and only where that leaves
a question do entries outside the key's largest component meet the others."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.blocks import SCHEMA, cut_in_blocks, joined_blocks
from kestrel.llm.components import connected_components
from kestrel.llm.shingles import distinct, mixed, shingle_sets
from kestrel.llm.tables import corpus_table, settled

#: A shingle is frequent when at least this share of all texts hold it, and this many.
FREQUENT_SHARE = 1 / 5000
FREQUENT_LEAST = 20
#: Index entries of one rare shingle beyond which its texts also index combinations.
CROWDED = 200
#: Heads that the entries of one index key are compared with at first.
JOINED = 30
#: Entries of a very common key meet in parts: so many outside the key's main component with so
#: many of any component.
BLOCK = 1000
SLICE = 8000
#: Index entries, of many keys, that meet in one group, about.
MEETING = 1 << 15
#: Words of a sketch that go with an index entry; longer sketches are folded.
SENT_WORDS = 64
#: Ids that are sent to every task to pick their texts; for more, texts and ids are shuffled.
BROADCAST_IDS = 1_000_000
#: Least size of a parity sketch, in words of 64 bits; larger sets have more.
SKETCH_WORDS = 16
#: Shingles counted together in one task before the locally repeated ones are passed on.
COUNT_BLOCK = 1 << 20
#: Index entries that a task sorts at once, and those that meet in one range of keys. Sorting and
#: unpacking take about 100 bytes for each.
SORTED_ENTRIES = 1 << 18
RANGE_ENTRIES = 1 << 19


def size_classes(percent: int, upto: int) -> list[int]:
    """Largest set size of each size class; partners are in the same or adjacent classes."""
    tops = [1]
    while tops[-1] < upto:
        tops.append(max(tops[-1] + 1, tops[-1] * 100 // percent))
    return tops


def combinations(shingles: np.ndarray, n: int, percent: int, spare: int) -> np.ndarray:
    """Index keys (odd numbers) for the frequent ``shingles`` of a set of ``n``.

    Sets of one size class or of adjacent ones differ in at most d shingles. Dealt into
    d + 3 groups, at least three are equal in both. Should nearly all groups be empty,
    the first ``spare`` shingles are indexed singly as well, so an equal empty group is
    never the only thing that partners share."""
    tops = size_classes(percent, n)
    tops.append(max(tops[-1] + 1, tops[-1] * 100 // percent))
    keys = []
    for level in (len(tops) - 2, len(tops) - 1):
        differ = (100 - percent) * 2 * tops[level] // (100 + percent)
        groups = differ + 3
        group = ((shingles >> np.uint64(20)) % np.uint64(groups)).astype(np.int64)
        content = np.zeros(groups, dtype=np.uint64)
        np.add.at(content, group, mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)))
        used = np.flatnonzero(np.bincount(group, minlength=groups))
        salt = mixed(np.uint64(level << 32) + used.astype(np.uint64))
        keys.append(mixed(content[used] ^ salt) | np.uint64(1))
        if groups - len(used) >= 3:
            keys.append(shingles[:spare] & ~np.uint64(1))
    return np.concatenate(keys)


def _rare_and_common(shingles: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(frequent):
        return shingles, shingles[:0]
    known = frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] == shingles
    return shingles[~known], shingles[known]


def index_keys(shingles: np.ndarray, frequent: np.ndarray | None, percent: int) -> np.ndarray:
    """Keys under which a sorted shingle set is indexed: even ones stand for a shingle,
    odd ones for a combination. ``frequent`` None takes every shingle as frequent."""
    n = len(shingles)
    if not n:
        return shingles
    prefix = n - -(-n * percent // 100) + 1
    if frequent is None:
        rare, common = shingles[:0], shingles
    else:
        # Most texts have enough rare shingles among their first ones and needn't look up the others.
        rare, common = _rare_and_common(shingles[: 2 * prefix], frequent)
        if len(rare) < prefix:
            rare, common = _rare_and_common(shingles, frequent)
    singles = rare[:prefix] & ~np.uint64(1)
    if len(rare) < prefix:
        singles = np.concatenate([singles, combinations(common, n, percent, prefix - len(rare))])
    return distinct(singles)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit per hash class: whether the set has an odd number of shingles in it. The
    number of classes is a power of two that grows with the set; the halves of a sketch
    combine by exclusive or into the sketch of half the size."""
    bits = 64 * SKETCH_WORDS
    while bits < len(shingles):
        bits *= 2
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketches_differ(a: Column, b: Column) -> Column:
    """Bits in which two sketches differ, at the size of the smaller one."""
    half = lambda x: F.zip_with(
        F.slice(x, F.lit(1), F.floor(F.size(x) / 2).cast("int")),
        F.slice(x, F.floor(F.size(x) / 2).cast("int") + 1, F.size(x)),
        lambda p, q: p.bitwiseXOR(q),
    )
    as_small = lambda x, other: F.when(F.size(x) > F.size(other), half(x)).otherwise(x)
    bits = F.zip_with(as_small(a, b), as_small(b, a), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n)


def _frequent_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """All shingles that reach FREQUENT_SHARE, exactly: one that does reaches the share
    in at least one block, and blocks pass on every shingle that does. At most (mean set
    size / FREQUENT_SHARE) shingles can qualify, whatever the number of texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(sets):
            values, times = np.unique(np.concatenate(sets), return_counts=True)
            repeated = times >= max(2, math.ceil(FREQUENT_SHARE * len(sets)))
            shingles = pa.array([None, *values[repeated].view(np.int64).tolist()], pa.int64())
            return pa.RecordBatch.from_arrays(
                [shingles, pa.array(np.append(len(sets), times[repeated]), pa.int64())], ["shingle", "n"]
            )

        sets, held = [], 0
        for batch in batches:
            for _, shingles in shingle_sets(batch.column(1), size):
                sets.append(shingles)
                held += len(shingles)
                if held >= COUNT_BLOCK:
                    yield block(sets)
                    sets, held = [], 0
        if sets:
            yield block(sets)

    counts = settled(texts.mapInArrow(counted, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")))
    total = counts.where("shingle IS NULL").agg(F.sum("n")).first()[0] or 0
    least = max(FREQUENT_LEAST, math.ceil(FREQUENT_SHARE * total))
    found = counts.where(F.col("shingle").isNotNull() & (F.col("n") >= least)).select("shingle").toPandas()
    return np.sort(found["shingle"].to_numpy(dtype=np.int64).view(np.uint64))


def _indexed(texts: DataFrame, size: int, percent: int, frequent: np.ndarray | None) -> DataFrame:
    """``(id, n, digest_a, digest_b, sketch, keys)`` per text; the digests name the whole set."""
    id_type = texts.schema["id"].dataType.simpleString()
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, first, rows = shared.value, 0, []
            for row, s in shingle_sets(batch.column(1), size):
                keys = index_keys(s, known, percent).view(np.int64)
                a, b = s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed(s)) if len(s) else np.uint64(0)
                rows.append((len(s), a, b, parity_sketch(s), keys))
                if len(rows) == 1000 or row == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).slice(first, len(rows)),
                            pa.array([r[0] for r in rows], pa.int64()),
                            pa.array(np.array([r[1] for r in rows], dtype=np.uint64).view(np.int64)),
                            pa.array(np.array([r[2] for r in rows], dtype=np.uint64).view(np.int64)),
                            pa.array([r[3] for r in rows], pa.list_(pa.int64())),
                            pa.array([r[4] for r in rows], pa.list_(pa.int64())),
                        ],
                        ["id", "n", "digest_a", "digest_b", "sketch", "keys"],
                    )
                    first, rows = row + 1, []

    return texts.mapInArrow(index, f"id {id_type}, n long, digest_a long, digest_b long, sketch array<long>, keys array<long>")


def _sets(texts: DataFrame, size: int) -> DataFrame:
    """``(id, shingles)`` with each text's whole shingle set."""
    id_type = texts.schema["id"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, rows = 0, []
            for row, s in shingle_sets(batch.column(1), size):
                rows.append(s.view(np.int64))
                if len(rows) == 500 or row == batch.num_rows - 1:
                    ids = batch.column(0).slice(first, len(rows))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(rows, pa.list_(pa.int64()))], ["id", "shingles"])
                    first, rows = row + 1, []

    return texts.mapInArrow(whole, f"id {id_type}, shingles array<long>")


def _picked(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts with one of the distinct ``ids``."""
    ids = settled(ids)
    return texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", "left_semi")


def _plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The ``(a, b)`` pairs that sizes and sketches do not rule out."""
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("id").alias(side), F.struct("n", "sketch").alias(f"of_{side}")), side)
    sizes = F.col("of_a.n") + F.col("of_b.n")
    fits = 100 * F.least("of_a.n", "of_b.n") >= percent * F.greatest("of_a.n", "of_b.n")
    # Partners' sizes are so close that their sketches are at most one halving apart.
    differ = F.when(fits, _sketches_differ(F.col("of_a.sketch"), F.col("of_b.sketch")))
    return pairs.where(fits & ((100 + percent) * differ <= (100 - percent) * sizes)).select("a", "b")


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``(a, b)`` pairs whose whole sets reach the threshold."""
    asked = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = settled(_sets(_picked(texts, asked), size))
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("shingles").alias(f"of_{side}")), side)
    pairs = pairs.withColumn("both", F.size(F.array_intersect("of_a", "of_b")))
    return pairs.where(100 * F.col("both") >= percent * (F.size("of_a") + F.size("of_b") - F.col("both"))).select("a", "b")


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    Rows link when 100 * |intersection| >= ``percent`` * |union| of their distinct
    ``size``-word shingles (a shorter text is one shingle). ``component_id`` is the
    smallest id reachable over links. Null, empty and blank texts have no shingles and
    stay alone. Ids should be unique; rows that repeat an id are one text each but share
    its component. Other columns are ignored; an empty input gives an empty result."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    frequent = _frequent_shingles(texts, size)
    indexed = settled(_indexed(texts, size, percent, frequent))
    # Texts with equal sets link without a comparison; their smallest id stands for all.
    heads = settled(indexed.where("n > 0").groupBy("digest_a", "digest_b", "n").agg(F.min("id").alias("id")))
    keys, shingles = (total or 0 for total in indexed.agg(F.sum(F.size("keys")), F.sum("n")).first())
    shared = settled(_shared_entries(indexed, keys))
    full = (F.col("key") % 2 == 0) & (F.col("entries") > CROWDED)
    crowded = settled(shared.where(full).select("digest_a").distinct().join(heads, "digest_a").select("id"))
    again = texts if crowded.count() > BROADCAST_IDS else texts.join(F.broadcast(crowded), "id", "left_semi")
    again = _shared_entries(_indexed(again, size, percent, None), shingles // 2)
    named = heads.select("digest_a", "id", "n")
    buckets = settled(shared.where(~full).union(again).join(named, "digest_a").select("key", "id", "n", "entries"))
    sketches = indexed.select("id", "n", "sketch")

    near = settled(_near_heads(buckets, sketches, percent))
    pairs = settled(_plausible(near.where("key IS NULL").select("a", "b").distinct(), sketches, percent))
    links = settled(_verified(pairs, texts, size, percent))
    groups = connected_components(links)
    asked = buckets.join(near.where("key IS NOT NULL").select("key").distinct(), "key", "left_semi")
    placed = asked.join(groups.withColumnRenamed("node", "id"), "id", "left")
    placed = settled(_unresolved(placed.withColumn("component", F.coalesce("component", "id"))))
    rest = settled(_plausible(_near_others(placed, sketches, percent).distinct(), sketches, percent))
    if not rest.isEmpty():
        groups = connected_components(links.union(_verified(rest, texts, size, percent)))

    members = indexed.where("n > 0").select("id", "n", "digest_a", "digest_b")
    named = heads.select("digest_a", "digest_b", "n", F.col("id").alias("node")).join(groups, "node", "left")
    named = named.select("digest_a", "digest_b", "n", F.coalesce("component", "node").alias("component_id"))
    alone = indexed.where("n = 0").select("id", F.col("n").alias("n_shingles"), F.col("id").alias("component_id"))
    joined = members.join(named, ["digest_a", "digest_b", "n"]).select("id", F.col("n").alias("n_shingles"), "component_id")
    return joined.union(alone)


def _shared_entries(indexed: DataFrame, about: int) -> DataFrame:
    """``(key, digest_a, entries)`` for every index key that different texts have, with the number
    of these. Most keys have one text only, so entries meet in compressed blocks, one for each
    range of keys, and only the shared ones become rows. Equal texts count once. There are
    ``about`` so many entries."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks(parts):
            keys, digests = _distinct(*map(np.concatenate, zip(*parts)))
            return pa.RecordBatch.from_arrays(cut_in_blocks(keys, [digests], ranges), ["bucket", "n", "block"])

        parts, held = [], 0
        for batch in batches:
            digests, lists = batch.columns
            keys = lists.flatten().to_numpy().view(np.uint64)
            parts.append((keys, np.repeat(digests.to_numpy(), pc.list_value_length(lists).to_numpy())))
            held += len(keys)
            if held >= SORTED_ENTRIES:
                yield blocks(parts)
                parts, held = [], 0
        if held:
            yield blocks(parts)

    def meet(table: pa.Table) -> pa.Table:
        keys, digests = _distinct(*joined_blocks(table, 2))
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        times = np.diff(np.append(starts, len(keys)))
        entries = np.repeat(times, times)
        several = entries > 1
        return pa.table({"key": keys[several].view(np.int64), "digest_a": digests[several], "entries": entries[several]})

    ranges = 1 + about // RANGE_ENTRIES
    return indexed.select("digest_a", "keys").mapInArrow(cut, SCHEMA).groupBy("bucket").applyInArrow(meet, "key long, digest_a long, entries long")


def _distinct(keys: np.ndarray, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs of a key and a digest, sorted. Most keys are there once, so only those that
    repeat are sorted by digest as well."""
    order = np.argsort(keys)
    keys, digests = keys[order], digests[order]
    same = keys[1:] == keys[:-1]
    repeated = np.flatnonzero(np.append(same, False) | np.append(False, same)[: len(keys)])
    digests[repeated] = digests[repeated][np.lexsort((digests[repeated], keys[repeated]))]
    new = np.append(True, ~same | (digests[1:] != digests[:-1]))[: len(keys)]
    return keys[new], digests[new]


def _unresolved(entries: DataFrame) -> DataFrame:
    """Entries of the keys that lie in several components, with the key's ``size``, its largest
    component, ``main``, and the number of entries ``outside`` that one."""
    sizes = entries.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("key").agg(
        F.count("*").alias("components"),
        F.sum("n").alias("size"),
        F.max_by("component", F.struct("n", "component")).alias("main"),
        (F.sum("n") - F.max("n")).alias("outside"),
    )
    return entries.select("key", "id", "n", "component").join(largest.where("components > 1").drop("components"), "key")


def _folded(sketch: Column) -> Column:
    """``sketch`` in at most SENT_WORDS words."""
    word = lambda i: F.aggregate(
        F.sequence(i, F.size(sketch) - 1, F.lit(SENT_WORDS)), F.lit(0).cast("long"), lambda x, at: x.bitwiseXOR(F.get(sketch, at))
    )
    return F.when(F.size(sketch) > SENT_WORDS, F.transform(F.sequence(F.lit(0), F.lit(SENT_WORDS - 1)), word)).otherwise(sketch)


def _meeting(entries: DataFrame, sketches: DataFrame) -> DataFrame:
    """``entries`` with their sketches, grouped so that those of one ``key`` and ``cell`` are together.
    A group has about MEETING entries, of as many keys as that takes."""
    groups = 1 + entries.count() // MEETING
    sent = entries.join(sketches.select("id", _folded(F.col("sketch")).alias("sketch")), "id")
    return sent.groupBy(F.pmod(F.xxhash64("key", "cell"), F.lit(groups)).alias("meeting"))


def _sorted_cells(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The entries by cell and then by id, and the number of each one's cell."""
    table = table.sort_by([("key", "ascending"), ("cell", "ascending"), ("id", "ascending")]).combine_chunks()
    key, cell = table["key"].to_numpy(), table["cell"].to_numpy()
    return table, np.cumsum(np.append(True, (key[1:] != key[:-1]) | (cell[1:] != cell[:-1])))


def _comparison(table: pa.Table, percent: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of two arrays of row numbers: which pairs sizes and sketches do not rule out."""
    n, lists = table["n"].to_numpy(), table["sketch"].combine_chunks()
    flat, words = lists.flatten().to_numpy().view(np.uint64), pc.list_value_length(lists).to_numpy().astype(np.int64)
    begins, folded = np.cumsum(words) - words, {}
    for size in np.unique(words).tolist():
        # Partners' sizes are so close that their sketches are at most one halving apart.
        own, larger = np.flatnonzero(words == size), np.flatnonzero(words == 2 * size)
        span, row = np.arange(size), np.zeros(len(words), dtype=np.int64)
        halves = flat[begins[larger][:, None] + span] ^ flat[begins[larger][:, None] + size + span]
        row[own], row[larger] = np.arange(len(own)), len(own) + np.arange(len(larger))
        folded[size] = row, np.concatenate([flat[begins[own][:, None] + span], halves])

    def allowed(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        fits = 100 * np.minimum(n[i], n[j]) >= percent * np.maximum(n[i], n[j])
        smaller = np.where(fits, np.minimum(words[i], words[j]), 0)
        for size, (row, sketch) in folded.items():
            at = np.flatnonzero(smaller == size)
            differ = np.bitwise_count(sketch[row[i[at]]] ^ sketch[row[j[at]]]).sum(axis=1, dtype=np.int64)
            fits[at] = (100 + percent) * differ <= (100 - percent) * (n[i[at]] + n[j[at]])
        return fits

    return allowed


def _different(ids: pa.ChunkedArray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[pa.Array, pa.Array]:
    """The different pairs of ids at pairs of row numbers, the smaller id first."""
    ids = ids.combine_chunks().dictionary_encode()
    nothing = np.zeros(0, dtype=np.int64)
    codes = ids.indices.to_numpy().astype(np.int64)
    a, b = (codes[np.concatenate([nothing, *side])] for side in (zip(*pairs) if pairs else ((), ())))
    both = np.unique(a * len(codes) + b)
    return tuple(ids.dictionary.take(pa.array(side)) for side in (both // len(codes), both % len(codes)))


def _near_heads(entries: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``(a, b, key)``: pairs of a head and an entry of one key that sizes and sketches allow, with a
    null key, and the keys whose entries may have further links, without a pair.

    The first entry of a key is a head and takes all entries that are near it; the first of
    the others is the next head, up to JOINED. So a key gives no more pairs than it has
    entries. Very common keys are dealt into cells, each key in its own way."""
    id_type = entries.schema["id"].dataType.simpleString()
    cells = F.ceil(F.col("entries") / SLICE).cast("long")
    dealt = entries.select("key", "id", "n", F.pmod(F.xxhash64("key", "id"), cells).alias("cell"), (cells > 1).alias("dealt"))

    def meet(table: pa.Table) -> pa.Table:
        table, cell = _sorted_cells(table)
        allowed, rest, pairs = _comparison(table, percent), np.arange(len(cell)), []
        asked = table["dealt"].to_numpy().copy()
        of_two = np.bincount(cell)[cell] <= 2
        for _ in range(JOINED):
            firsts = np.flatnonzero(np.diff(cell[rest], prepend=0))
            heads = np.repeat(rest[firsts], np.diff(np.append(firsts, len(rest))))
            others = heads != rest
            heads, rest = heads[others], rest[others]
            if not len(rest):
                break
            near = allowed(heads, rest)
            pairs.append((heads[near], rest[near]))
            asked[rest[near]] |= ~of_two[rest[near]]
            rest = rest[~near]
        asked[rest] = True
        a, b = _different(table["id"], pairs)
        keys = pa.array(np.unique(table["key"].to_numpy()[asked]))
        found = pa.table({"a": a, "b": b, "key": pa.nulls(len(a), pa.int64())})
        return pa.concat_tables([found, pa.table({"a": pa.nulls(len(keys), a.type), "b": pa.nulls(len(keys), a.type), "key": keys})])

    return _meeting(dealt, sketches).applyInArrow(meet, f"a {id_type}, b {id_type}, key long")


def _near_others(entries: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The ``(a, b)`` pairs of unresolved entries of one key that lie in different components and that
    sizes and sketches allow. Every such pair has an entry outside the key's largest
    component. For very common keys, these entries are dealt into blocks and all entries into
    slices, and each block meets each slice in a cell of its own."""
    id_type = entries.schema["id"].dataType.simpleString()
    blocks, slices = F.ceil(F.col("outside") / BLOCK).cast("long"), F.ceil(F.col("size") / SLICE).cast("long")
    block, slice_ = F.pmod(F.xxhash64("id"), blocks), F.pmod(F.xxhash64("id"), slices)
    upto = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    as_any = F.transform(upto(blocks), lambda i: i * slices + slice_)
    as_outside = F.when(F.col("component") != F.col("main"), F.transform(upto(slices), lambda i: block * slices + i))
    cells = F.array_distinct(F.concat(as_any, F.coalesce(as_outside, F.array().cast("array<long>"))))
    dealt = entries.select("key", "id", "n", "component", F.explode(cells).alias("cell"))

    def meet(table: pa.Table) -> pa.Table:
        table, cell = _sorted_cells(table)
        allowed, pairs = _comparison(table, percent), []
        component = table["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        ends, left, step = np.searchsorted(cell, cell, side="right"), np.arange(len(cell)), 1
        while len(left := left[left + step < ends[left]]):
            i = left[component[left] != component[left + step]]
            near = i[allowed(i, i + step)]
            pairs.append((near, near + step))
            step += 1
        a, b = _different(table["id"], pairs)
        return pa.table({"a": a, "b": b})

    return _meeting(dealt, sketches).applyInArrow(meet, f"a {id_type}, b {id_type}")


def near_duplicate_groups_job(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of ``documents`` that share at least 85% of their four-word shingles."""
    groups = similar_groups(corpus_table(spark, tables, "documents"), size=4, percent=85)
    return groups.withColumnRenamed("id", "doc_id")
