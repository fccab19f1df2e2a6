"""Removal of byte strings that an earlier document already has, by sorting suffixes.

Every task sorts suffixes of its own texts into a run. Runs are exchanged front-coded (each
suffix without the bytes that it shares with the one before) by ranges of the order, and a
loser tree merges the runs of a range. The tree keeps the length of the prefix that each
loser shares with the last winner, so two suffixes are only ever compared behind their
known common prefix. These lengths come out with the merged order and tell which suffixes
agree over how many bytes.

Only some suffixes need sorting. In every string of the given length one place, its anchor,
is chosen by hashes of the string's own bytes, so equal strings have their anchor at the
same place. A suffix is sorted for each anchor, with the bytes before it from where the
first such string starts. Anchors whose bytes occur in one document only are left out.
Anchors that very many documents share are replaced by the suffixes of all strings that
they stand for: those spread over the order, and equal ones merge within each run."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.blocks import SCHEMA, block_of, cut_in_blocks, extremes, joined_blocks
from kestrel.llm.shingles import mixed, text_slices
from kestrel.llm.tables import corpus_table, stored

#: Suffixes that a task sorts into one run.
RUN = 200_000
#: Suffixes in one range of the merge, about, and the most ranges there may be.
RANGE = 150_000
MOST_RANGES = 100_000
#: Anchors that a task compares at once, and those in one range of the exchange, about.
ANCHORS = 500_000
BUCKET = 500_000
#: The bits of an anchor's hash that are compared; a chance match only adds work.
HASH_BITS = np.uint64(0xFFFFFFFFFFFF0000)
#: Occurrences of an anchor beyond which all its strings are sorted one by one.
CROWDED = 5_000

#: Texts whose names are sent to every task, to leave out their copies; more are joined.
SENT_TEXTS = 1_000_000

_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def anchor_size(length: int) -> int:
    """Bytes that an anchor is chosen by."""
    return length // 2


def anchors(data: np.ndarray, begins: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(places, firsts, lasts, hashes)`` of the anchors in a run of texts. Anchor i stands for
    the strings of ``length`` bytes that start from ``firsts[i]`` to ``lasts[i]``."""
    size, n = anchor_size(length), len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),)
    power, done, width, grams, part = 1, 0, 1, None, _CODES[data]
    factor = _BASE
    while width <= size:
        if size & width:
            tail = part[done : done + len(data) - size + 1]
            grams = tail.copy() if grams is None else grams + tail * np.uint64(power)
            power, done = power * factor % 2**64, done + width
        part = part[: len(part) - width] + part[width:] * np.uint64(factor)
        factor, width = factor * factor % 2**64, 2 * width
    grams = mixed(grams)
    # The smallest hash in each string, the first of equal ones, with its place in the lower half.
    least = (grams & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(grams), dtype=np.uint64)
    window, width = length - size + 1, 1
    while 2 * width <= window:
        least = np.minimum(least[: len(least) - width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[window - width : window - width + n])
    within = np.ones(n, dtype=bool)
    for end in begins[1:-1]:
        within[max(0, end - length + 1) : end] = False
    starts = np.flatnonzero(within)
    places = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    edges = np.flatnonzero(np.diff(places, prepend=-1, append=-1))
    return places[edges[:-1]], starts[edges[:-1]], starts[edges[1:] - 1], grams[places[edges[:-1]]]


def _duel(one: tuple, other: tuple) -> tuple[tuple, tuple]:
    """Winner and loser of two ``(shared, run, key)``, where ``shared`` is the length of the prefix
    that both are known to share with the key that left the tree last. Who shares more is
    smaller. The loser's length becomes the one that it shares with the winner."""
    if one[0] != other[0] or one[0] < 0:
        return (one, other) if one[0] > other[0] else (other, one)
    at, a, b = one[0], one[2], other[2]
    while at < len(a) and a[at : at + 8] == b[at : at + 8]:
        at += 8
    while at < len(a) and a[at] == b[at]:
        at += 1
    if at >= len(a):
        return one, (len(a), *other[1:])
    return (one, (at, *other[1:])) if a[at] < b[at] else (other, (at, *one[1:]))


def merged(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int]]:
    """Merges sorted runs of keys of one length, given with the lengths of the prefixes that each
    key shares with the one before. Yields for every key in order its run and the length of
    the prefix that it shares with the key before it in the merged order."""
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    done = (-1, -1, b"")
    tree = [done] * leaves + [(0, run, keys[0]) if keys else done for run, (keys, _) in enumerate(runs)]
    tree += [done] * (2 * leaves - len(tree))
    losers = [done] * leaves
    for node in range(leaves - 1, 0, -1):
        tree[node], losers[node] = _duel(tree[2 * node], tree[2 * node + 1])
    at, best = [0] * len(runs), tree[1]
    while best[0] >= 0:
        run = best[1]
        yield run, best[0]
        keys, shared = runs[run]
        at[run] = place = at[run] + 1
        best = (shared[place], run, keys[place]) if place < len(keys) else done
        node = (leaves + run) >> 1
        while node:
            other = losers[node]
            if other[0] > best[0]:
                losers[node], best = best, other
            elif other[0] == best[0]:
                best, losers[node] = _duel(best, other)
            node >>= 1


class Suffixes:
    """Suffixes with what stands before them. ``keys``: a byte that tells suffixes of crowded
    anchors from others, then ``length`` bytes from the anchor on (zeros behind the last
    string's end); ``before``: the bytes from the first string's start up to the anchor, last
    byte first; ``lead``: their number; ``starts``: for how many strings the suffix stands;
    ``ids`` and ``places``: the document and where in it the first string starts."""

    NAMES = ("keys", "before", "lead", "starts", "ids", "places")

    def __init__(self, *columns: np.ndarray):
        self.keys, self.before, self.lead, self.starts, self.ids, self.places = columns

    def __len__(self) -> int:
        return len(self.ids)

    def columns(self) -> list[np.ndarray]:
        return [getattr(self, name) for name in self.NAMES]

    def take(self, rows: np.ndarray) -> Suffixes:
        return Suffixes(*(column[rows] for column in self.columns()))

    @staticmethod
    def joined(parts: list[Suffixes]) -> Suffixes:
        return Suffixes(*map(np.concatenate, zip(*(part.columns() for part in parts))))

    def order(self) -> np.ndarray:
        """Row numbers in the order of the keys, then of what stands before."""
        whole = np.concatenate([self.keys, self.before, self.lead[:, None], self.starts[:, None]], axis=1)
        whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % 8)))
        return np.lexsort((self.ids, *whole.view(">u8").astype(np.uint64).T[::-1]))


def suffixes_at(
    data: np.ndarray, places: np.ndarray, firsts: np.ndarray, lasts: np.ndarray, crowded: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """The first four columns of ``Suffixes``, and the row and place of each, for anchors in
    ``data``."""
    rows = np.arange(len(places))
    spread = np.repeat(rows, np.where(crowded, lasts - firsts + 1, 1))
    nth = np.arange(len(spread)) - np.searchsorted(spread, spread)
    crowded = crowded[spread]
    firsts = firsts[spread] + np.where(crowded, nth, 0)
    lasts = np.where(crowded, firsts, lasts[spread])
    places = np.where(crowded, firsts, places[spread])
    span = np.arange(length)
    keys = np.zeros((len(spread), length + 1), dtype=np.uint8)
    keys[:, 0] = crowded
    inside = places[:, None] + span < lasts[:, None] + length
    keys[:, 1:] = np.where(inside, data[np.minimum(places[:, None] + span, len(data) - 1)], 0)
    span = np.arange(1, length - anchor_size(length) + 1)
    lead = places - firsts
    before = np.where(span <= lead[:, None], data[np.maximum(places[:, None] - span, 0)], 0)
    return keys, before.astype(np.uint8), lead.astype(np.uint8), (lasts - firsts + 1).astype(np.uint8), spread, firsts


def _shared(keys: np.ndarray) -> np.ndarray:
    """For each key, the length of the prefix that it shares with the key before it."""
    same = np.zeros(len(keys), dtype=np.int64)
    if len(keys) > 1:
        differ = keys[1:] != keys[:-1]
        same[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), keys.shape[1])
    return same


def _packed(run: Suffixes) -> bytes:
    """A sorted run, front-coded."""
    shared = _shared(run.keys)
    rest = run.keys[np.arange(run.keys.shape[1]) >= shared[:, None]]
    before = run.before[np.arange(run.before.shape[1]) < run.lead[:, None]]
    columns = [shared.astype(np.uint8), run.lead, run.starts, run.ids.astype(np.int64), run.places.astype(np.int64), rest, before]
    return pa.compress(b"".join(column.tobytes() for column in columns), codec="zstd", asbytes=True)


def _unpacked(packed: pa.Buffer, n: int, size: int, length: int) -> tuple[list[bytes], list[int], list[np.ndarray]]:
    """Keys, shared lengths, and the other columns (``before``, ``lead``, ``starts``, ``ids``,
    ``places``) of a front-coded run."""
    plain, at, columns = pa.decompress(packed, decompressed_size=size, codec="zstd"), 0, []
    for kind in (np.uint8, np.uint8, np.uint8, np.int64, np.int64):
        columns.append(np.frombuffer(plain, dtype=kind, count=n, offset=at))
        at += columns[-1].nbytes
    shared, lead, starts, ids, places = columns
    keys, key, rest = [], b"", memoryview(plain)[at:]
    at = 0
    for same in shared.tolist():
        end = at + length + 1 - same
        key = key[:same] + rest[at:end]
        keys.append(key)
        at = end
    before = np.zeros((n, length - anchor_size(length)), dtype=np.uint8)
    before[np.arange(before.shape[1]) < lead[:, None]] = np.frombuffer(rest[at:], dtype=np.uint8)
    return keys, shared.tolist(), [before, lead, starts, ids, places]


def later_strings(shared: np.ndarray, before: np.ndarray, lead: np.ndarray, starts: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """For suffixes in merged order, a bit for each string they stand for (the first start is
    bit 0): whether a document with a smaller id has the same string.

    A string that starts l bytes before the anchor is equal to another one when their
    suffixes share length - l bytes and the l bytes before the anchors are equal."""
    found = np.zeros(len(ids), dtype=np.int64)
    head = np.zeros(len(ids), dtype=np.uint64)
    for l in range(before.shape[1] + 1):
        if l:
            head = mixed(head ^ _CODES[before[:, l - 1]])
        group = np.cumsum(shared < 1 + length - l).astype(np.uint64)
        rows = np.flatnonzero((l <= lead) & (l > lead.astype(np.int64) - starts))
        names = mixed(group[rows] ^ head[rows]) if l else group[rows]
        order = np.lexsort((ids[rows], names))
        rows, names = rows[order], names[order]
        firsts = np.flatnonzero(np.append(True, names[1:] != names[:-1])[: len(rows)])
        least = np.repeat(ids[rows[firsts]], np.diff(np.append(firsts, len(rows))))
        later = rows[ids[rows] > least]
        found[later] |= np.int64(1) << (lead[later].astype(np.int64) - l)
    return found


def strings_together(ids: np.ndarray, places: np.ndarray, later: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same strings in fewer rows: those given one by one (``later`` is 1) are put together for
    each stretch of 63 places in a document."""
    single = later == 1
    stretch = np.where(single, places // 63, -1 - places)
    later, places = np.where(single, np.int64(1) << places % 63, later), np.where(single, places - places % 63, places)
    order = np.lexsort((stretch, ids))
    ids, places, later, stretch = ids[order], places[order], later[order], stretch[order]
    firsts = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (stretch[1:] != stretch[:-1]))[: len(ids)])
    return ids[firsts], places[firsts], np.bitwise_or.reduceat(later, firsts) if len(firsts) else later


def _shared_anchors(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """``(anchor, id, place)`` of the anchors whose bytes occur in several documents.

    A task passes each anchor on once, however many of its documents have it, in sorted
    blocks for ranges of the hashes; so a very common anchor costs one entry for each task.
    What several documents of one task share needs no comparison and is spread over buckets
    with negative numbers."""
    names = ["bucket", "n", "block"]

    def emitted(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        hashes, ids, places = map(np.concatenate, zip(*parts))
        order = np.argsort(hashes, kind="stable")
        hashes, ids, places = hashes[order], ids[order], places[order]
        starts, least, most = extremes(hashes, ids)
        common = least != most
        if common.any():
            block = block_of(hashes[common], [ids[common], places[common]])
            row = (-1 - int(hashes[-1]) % buckets, int(common.sum()), block)
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in row], names)
        told, places = ~common, np.where(common, -1, places)
        told[starts] = True
        sent = cut_in_blocks(hashes[told], [ids[told], places[told]], buckets)
        yield pa.RecordBatch.from_arrays(sent, names)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for first, _, data, begins in text_slices(batch.column("text")):
                places, _, _, hashes = anchors(data, begins, length)
                if len(places):
                    rows = np.searchsorted(begins, places, side="right") - 1
                    parts.append((hashes & HASH_BITS, ids[rows + first], places - begins[rows]))
                    held += len(places)
                if held >= ANCHORS:
                    yield from emitted(parts)
                    parts, held = [], 0
        if held:
            yield from emitted(parts)

    def compared(table: pa.Table) -> pa.Table:
        hashes, ids, places = joined_blocks(table, 3)
        _, least, most = extremes(hashes, ids)
        found = ((least != most) & (places >= 0)) | (table["bucket"][0].as_py() < 0)
        return pa.table({"anchor": hashes[found].view(np.int64), "id": ids[found], "place": places[found]})

    found = texts.mapInArrow(blocks, SCHEMA).groupBy("bucket")
    return found.applyInArrow(compared, "anchor long, id long, place long")


def _bounds(texts: DataFrame, shared: DataFrame, length: int) -> list[bytes]:
    """Keys that cut the order into ranges of about RANGE suffixes, from a sample of about 30
    suffixes for each range. Suffixes of one anchor that is not crowded stay together."""
    n = shared.count()
    ranges = min(MOST_RANGES, math.ceil(n / RANGE))
    if ranges < 2:
        return []
    sample = shared.where(F.pmod(F.xxhash64("id", "place"), F.lit(max(1, n // (30 * ranges)))) == 0)
    size = F.when(F.col("crowded"), length).otherwise(anchor_size(length))
    start = F.substring(F.col("text").cast("binary"), (F.col("place") + 1).cast("int"), size.cast("int"))
    found = texts.join(sample, "id").select("crowded", start.alias("start")).toPandas()
    keys = sorted(bytes([crowded]) + bytes(start) for crowded, start in zip(found["crowded"], found["start"]))
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def _runs(texts: DataFrame, length: int, bounds: list[bytes]) -> DataFrame:
    """Sorted runs cut at ``bounds`` (``range``, ``n``, ``size``, ``run``), and rows with the strings
    that are later ones already within their run (``id``, ``place``, ``later``). ``texts`` have the
    places of their shared anchors, twice the place plus one for crowded ones."""
    sent = texts.sparkSession.sparkContext.broadcast(np.array(bounds, dtype=f"S{length + 1}"))
    names = ["range", "n", "size", "run", "id", "place", "later"]

    def emitted(part: Suffixes) -> Iterator[pa.RecordBatch]:
        part = part.take(part.order())
        same = np.zeros(len(part), dtype=bool)
        for column in (part.keys, part.before, part.lead[:, None], part.starts[:, None]):
            same[1:] |= (column[1:] != column[:-1]).any(axis=1)
        firsts = np.flatnonzero(np.append(True, same[1:]))
        least = np.repeat(part.ids[firsts], np.diff(np.append(firsts, len(part))))
        later = part.ids > least
        nothing = lambda n, kind: pa.nulls(n, kind)
        found, n = part.take(later), int(later.sum())
        whole = (np.int64(1) << found.starts.astype(np.int64)) - 1
        marks = strings_together(found.ids, found.places, whole)
        n = len(marks[0])
        columns = [nothing(n, pa.int64())] * 3 + [nothing(n, pa.binary())] + [pa.array(c) for c in marks]
        yield pa.RecordBatch.from_arrays(columns, names)
        part = part.take(~later)
        keys = np.ascontiguousarray(part.keys).view(f"S{length + 1}").ravel()
        cuts = [0, *np.searchsorted(keys, sent.value).tolist(), len(part)]
        for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
            if start < end:
                one = part.take(np.arange(start, end))
                shared = int(_shared(one.keys).sum())
                size = 19 * len(one) + one.keys.size - shared + int(one.lead.sum(dtype=np.int64))
                row = [pa.array([v], pa.int64()) for v in (number, len(one), size)] + [pa.array([_packed(one)], pa.binary())]
                yield pa.RecordBatch.from_arrays(row + [nothing(1, pa.int64())] * 3, names)

    def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            ids, marks = batch.column("id").to_numpy(), batch.column("anchors")
            for first, end, data, begins in text_slices(batch.column("text")):
                places, firsts, lasts, _ = anchors(data, begins, length)
                kind = np.zeros(len(data), dtype=np.uint8)
                asked = marks.slice(first, end - first)
                at = asked.flatten().to_numpy()
                kind[at // 2 + np.repeat(begins[:-1], asked.value_lengths().to_numpy())] = 1 + at % 2
                chosen = np.flatnonzero(kind[places])
                for cut in range(0, len(chosen), RUN // 16):
                    some = chosen[cut : cut + RUN // 16]
                    *columns, _, starts = suffixes_at(data, places[some], firsts[some], lasts[some], kind[places[some]] == 2, length)
                    rows = np.searchsorted(begins, starts, side="right") - 1
                    parts.append(Suffixes(*columns, ids[first + rows], starts - begins[rows]))
                    held += len(parts[-1])
                    if held >= RUN:
                        yield from emitted(Suffixes.joined(parts))
                        parts, held = [], 0
        if held:
            yield from emitted(Suffixes.joined(parts))

    return texts.mapInArrow(sorted_runs, "range long, n long, size long, run binary, id long, place long, later long")


def _merged_runs(runs: DataFrame, length: int) -> DataFrame:
    """``(id, place, later)`` from the runs of each range."""

    def merge(table: pa.Table) -> pa.Table:
        runs, columns = [], []
        for packed, n, size in zip(table["run"], table["n"].to_pylist(), table["size"].to_pylist()):
            keys, shared, others = _unpacked(packed.as_buffer(), n, size, length)
            runs.append((keys, shared))
            columns.append(others)
        order, shared = np.array(list(merged(runs)), dtype=np.int64).reshape(-1, 2).T
        # The n-th key of a run in the merged order is the n-th of the run.
        rank = np.argsort(np.argsort(order, kind="stable"))
        before, lead, starts, ids, places = (np.concatenate(column)[rank] for column in zip(*columns))
        later = later_strings(shared, before, lead, starts, ids, length)
        found = later > 0
        return pa.table(dict(zip(("id", "place", "later"), strings_together(ids[found], places[found], later[found]))))

    return runs.groupBy("range").applyInArrow(merge, "id long, place long, later long")


def without_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """``docs`` with two more columns: ``removed``, the ``start`` and ``end`` of every run of bytes (of
    the UTF-8 text, end exclusive) that is covered by strings of ``length`` bytes which a
    document with a smaller id has too, and ``kept``, the other bytes. All strings are judged
    on the given texts, wherever they overlap; none reaches over the end of a text.

    Ids are whole numbers and should be unique. Rows that repeat id and text are one
    document and have the same result. Of different texts under one id only one is compared,
    the others stay whole, as do rows with a null id. A null text has no bytes. An empty
    table gives an empty result; columns already named ``removed`` or ``kept`` are replaced."""
    if not 16 <= length <= 120:
        raise ValueError("length must be from 16 to 120")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    names = [F.xxhash64(text).alias("_a"), F.xxhash64(F.lit(1), text).alias("_b")]
    named = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), *names)
    named = named.where(F.col("id").isNotNull() & (F.octet_length("text") >= length))
    # Equal texts: the smallest id stands for all, the others go whole.
    heads = named.groupBy("_a", "_b").agg(F.min("id").alias("id"), F.max(F.octet_length("text")).alias("bytes"))
    heads = stored(heads, "texts")
    compared = heads.groupBy("id").agg(F.min(F.struct("_a", "_b", "bytes")).alias("name")).select("id", "name.*")
    n, rows = compared.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.count("*")).first()
    own = compared.select("id", "_a", "_b")
    own = F.broadcast(own) if rows <= SENT_TEXTS else own
    texts = named.join(own, ["id", "_a", "_b"], "left_semi").select("id", "text")

    buckets = min(MOST_RANGES, 1 + 2 * n // (length - anchor_size(length)) // BUCKET)
    shared = stored(_shared_anchors(texts, length, buckets), "shared-anchors")
    crowded = shared.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor", F.lit(True).alias("crowded"))
    shared = shared.join(stored(crowded, "crowded-anchors"), "anchor", "left")
    shared = shared.select("id", "place", F.coalesce("crowded", F.lit(False)).alias("crowded"))
    bounds = _bounds(texts, shared, length)
    marks = shared.groupBy("id").agg(F.collect_list(F.col("place") * 2 + F.col("crowded").cast("long")).alias("anchors"))
    marks = compared.join(marks, "id").drop("bytes")
    runs = stored(_runs(named.join(marks, ["id", "_a", "_b"]), length, bounds), "suffix-runs")
    later = runs.where("run IS NULL").select("id", "place", "later")
    later = later.union(_merged_runs(runs.where("run IS NOT NULL").select("range", "n", "size", "run"), length))
    later = later.groupBy("id").agg(F.collect_list(F.struct("place", "later")).alias("_later"))
    later = compared.join(later, "id").select("id", "_a", "_b", "_later")
    known = stored(heads.drop("bytes").join(later, ["id", "_a", "_b"], "left"), "repeated-strings")

    span = "array<struct<start: long, end: long>>"

    @F.arrow_udf(f"removed {span}, kept binary")
    def cut(texts: pa.Array, copies: pa.Array, later: pa.Array) -> pa.Array:
        spans, kept = [], []
        for text, copy, found in zip(texts, copies.to_pylist(), later):
            data = np.frombuffer(text.as_buffer(), dtype=np.uint8) if len(text.as_buffer()) else np.zeros(0, dtype=np.uint8)
            edges = np.array([0, len(data)] if copy else [], dtype=np.int64)
            if found.is_valid and not copy:
                places, bits = (found.values.field(name).to_numpy() for name in ("place", "later"))
                row, bit = np.nonzero(np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
                change = np.bincount(places[row] + bit, minlength=len(data) + 1).astype(np.int64)
                change -= np.bincount(places[row] + bit + length, minlength=len(data) + 1)
                edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False, append=False))
            spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            stays = np.split(data, edges)[::2]
            kept.append(b"".join(part.tobytes() for part in stays))
        places = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(spans, places), pa.array(kept, pa.binary())], ["removed", "kept"])

    rows = docs.drop("removed", "kept").select("*", F.col(id_col).cast("long").alias("_id"), *names)
    known = known.select(F.col("id").alias("_id"), "_a", "_b", "_later", F.lit(True).alias("_first"))
    joined = rows.join(known, ["_id", "_a", "_b"], "left")
    copy = F.col("_id").isNotNull() & (F.octet_length(text) >= length) & F.col("_first").isNull()
    joined = joined.withColumn("_cut", cut(text, copy, F.col("_later")))
    return joined.select("*", "_cut.*").drop("_id", "_a", "_b", "_first", "_later", "_cut")


def without_repeated_strings_job(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of all ``documents`` without the 50-byte strings of earlier ones."""
    docs = without_repeated_strings(corpus_table(spark, tables, "documents").select("doc_id", "text"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
