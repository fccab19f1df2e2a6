"""Removal of lines, paragraphs or clauses that repeat across a corpus.

Every unit of every text is normalised and hashed, digests are grouped over the whole corpus,
the first document keeps the content, and all others lose it. Short units are compared in
runs of adjacent ones. Cut into clauses, a text also gives back a copied passage that begins
and ends inside its lines."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.blocks import SCHEMA, cut_in_blocks, extremes, joined_blocks
from kestrel.llm.tables import corpus_table, stored

LINE, PARAGRAPH = "\n", "\n\n"
#: Where a clause ends: behind a punctuation mark and the space after it.
CLAUSE = r"(?<=[.,;:!?])\s+|(?<=[\u3001\u3002\uff01\uff0c\uff1a\uff1b\uff1f])"

#: So many letters and digits count as a word, for scripts that put no space between words.
WORD_LETTERS = 5
#: Ideographs and kana, each of which counts as two letters.
WIDE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: Digests that a task compares at once, and bytes of text for one range of the exchange.
DIGESTS = 2_000_000
BUCKET = 64 << 20


class Unit(NamedTuple):
    start: int
    end: int
    plain: str  # lower case, single spaces
    words: int  # or the letters of so many words, if that is more


def units_of(text: str, separator: str, inner: re.Pattern | None) -> list[Unit]:
    """The units of a text that have a word: what stands between separators, cut further where
    ``inner`` matches."""
    units, start = [], 0
    for line in text.split(separator):
        cuts = [0, *(match.end() for match in inner.finditer(line)), len(line)] if inner else [0, len(line)]
        for a, b in zip(cuts, cuts[1:]):
            words = line[a:b].lower().split()
            if words:
                plain = " ".join(words)
                letters = len(plain) - len(words) + 1
                if not plain.isascii():
                    letters = sum(map(str.isalnum, plain)) + len(WIDE.findall(plain))
                units.append(Unit(start + a, start + b, plain, max(len(words), letters // WORD_LETTERS)))
        start += len(line) + len(separator)
    return units


def runs_of(units: list[Unit], least: int) -> Iterator[tuple[int, int, int]]:
    """``(first, last, digest)``: from every unit on the shortest run of units with ``least`` words,
    and the shortest run up to every unit. These cover every passage of that length,
    wherever the units around it begin and end."""
    first = words = 0
    for last, unit in enumerate(units):
        words, before = words + unit.words, first
        while words >= least:
            yield first, last, _digest(units, first, last)
            words, first = words - units[first].words, first + 1
        if first == before and first:
            yield first - 1, last, _digest(units, first - 1, last)


def _digest(units: list[Unit], first: int, last: int) -> int:
    plain = units[first].plain if first == last else "\n".join([unit.plain for unit in units[first : last + 1]])
    return int.from_bytes(blake2b(plain.encode(), digest_size=8).digest())


def repeated_runs(texts: DataFrame, separator: str, inner: re.Pattern | None, min_words: int, buckets: int) -> DataFrame:
    """``(id, digest, first_id)`` of the runs that a text with a smaller id has too, which is then
    ``first_id``, or that the text itself has before; ``texts`` are id and text.

    A task passes each digest on once, with the smallest id that has it there, so a very
    common line costs one entry for each task."""
    names = ["bucket", "n", "block", "id", "digest", "first_id"]
    numbers = pa.int64()

    def emitted(digests: list[int], ids: list[int], again: list[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
        hashes, ids = np.array(digests, dtype=np.uint64), np.array(ids, dtype=np.int64)
        order = np.argsort(hashes, kind="stable")
        hashes, ids = hashes[order], ids[order]
        _, least, _ = extremes(hashes, ids)
        later = ids > least
        within = np.array(again, dtype=np.uint64).reshape(-1, 2).view(np.int64).T
        here = [(ids[later], within[0]), (hashes[later].view(np.int64), within[1]), (least[later], within[0])]
        here = [pa.array(np.concatenate(column)) for column in here]
        nothing = [pa.nulls(len(here[0]), kind) for kind in (numbers, numbers, pa.binary())]
        yield pa.RecordBatch.from_arrays([*nothing, *here], names)
        sent = cut_in_blocks(hashes[~later], [ids[~later]], buckets)
        yield pa.RecordBatch.from_arrays([*sent, *[pa.nulls(len(sent[0]), numbers)] * 3], names)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, ids, again = [], [], []
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ends, twice = {}, set()
                for first, last, digest in runs_of(units_of(text.as_py(), separator, inner), min_words):
                    if ends.setdefault(digest, last) < first:
                        twice.add(digest)
                digests.extend(ends)
                ids.extend([row] * len(ends))
                again.extend((row % 2**64, digest) for digest in twice)
                if len(digests) >= DIGESTS:
                    yield from emitted(digests, ids, again)
                    digests, ids, again = [], [], []
        if digests:
            yield from emitted(digests, ids, again)

    def compared(table: pa.Table) -> pa.Table:
        hashes, ids = joined_blocks(table, 2)
        _, least, _ = extremes(hashes, ids)
        later = ids > least
        return pa.table({"id": ids[later], "digest": hashes[later].view(np.int64), "first_id": least[later]})

    schema = "id long, digest long, first_id long"
    found = stored(texts.mapInArrow(hashed, f"{SCHEMA}, {schema}"), "repeated-units")
    several = found.where("block IS NOT NULL").select("bucket", "n", "block").groupBy("bucket")
    return found.where("block IS NULL").select("id", "digest", "first_id").union(several.applyInArrow(compared, schema))


def _without(
    text: str, own: int, known: dict[int, int], separator: str, inner: re.Pattern | None, min_words: int, least_run: int
) -> tuple[str, list[dict]]:
    """The text without its repeated units, and what was removed. ``known`` has the first id for
    the digests of repeated runs."""
    units = units_of(text, separator, inner)
    firsts: list[int | None] = [None] * len(units)
    ends: dict[int, int] = {}
    for first, last, digest in runs_of(units, min_words):
        holder = known.get(digest)
        # A text keeps the first place of what it repeats itself.
        if holder is not None and (holder != own or ends.setdefault(digest, last) < first):
            for i in range(first, last + 1):
                firsts[i] = holder if firsts[i] is None else min(holder, firsts[i])
    start = 0
    for i in range(len(units) + 1):
        if i == len(units) or firsts[i] is None:
            if sum(unit.words for unit in units[start:i]) < least_run:
                firsts[start:i] = [None] * (i - start)
            start = i + 1
    lines, at, i = [], 0, 0
    for line in text.split(separator):
        end, begin = at + len(line), i
        while i < len(units) and units[i].start < end:
            i += 1
        stay = [unit for unit, gone in zip(units[begin:i], firsts[begin:i]) if gone is None]
        if len(stay) == i - begin:
            lines.append(line)
        elif stay:
            kept = "".join(text[unit.start : unit.end] for unit in stay)
            lines.append(kept if stay[-1] is units[i - 1] else kept.rstrip())
        at = end + len(separator)
    removed = [{"start": u.start, "end": u.end, "first_id": f} for u, f in zip(units, firsts) if f is not None]
    return separator.join(lines), removed


def without_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    separator: str = LINE,
    inner: str | None = None,
    min_words: int = 5,
    least_run: int = 0,
) -> DataFrame:
    """``docs`` without the units that an earlier text has, and a column ``removed`` with their
    ``start`` and ``end`` in the original text (characters, end exclusive) and ``first_id``, an
    earlier document with the same content.

    Units are what stands between ``separator``, cut further where the pattern ``inner`` matches
    (``CLAUSE``, for passages that begin and end inside lines). They are equal when they agree
    in lower case with runs of white space as one space, and are compared alone or in runs
    of adjacent ones that have ``min_words`` words, or five letters for each of these. What
    repeats stays in the text with the smallest id, at its first place there. Adjacent
    repeated units are only removed if they have ``least_run`` words together, so that stock
    phrases stay.

    Ids are whole numbers; rows that share one count as one document. Every row stays, a text
    of repeats only becomes empty. Null texts and rows with null ids are left as they are.
    An empty table gives an empty result; a column already named ``removed`` is replaced."""
    pattern = re.compile(inner) if inner else None
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).dropna()
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET
    found = repeated_runs(texts, separator, pattern, min_words, buckets)
    found = found.groupBy("id").agg(F.collect_list(F.struct("digest", "first_id")).alias("_known"))

    @F.arrow_udf("text string, removed array<struct<start: long, end: long, first_id: long>>")
    def cut(texts: pa.Array, ids: pa.Array, known: pa.Array) -> pa.Array:
        rows = []
        for text, own, runs in zip(texts, ids.to_pylist(), known):
            text, removed = text.as_py(), []
            if text is not None and runs.is_valid:
                digests, firsts = (runs.values.field(name).to_numpy() for name in ("digest", "first_id"))
                order = np.argsort(-firsts)
                holders = dict(zip(digests[order].view(np.uint64).tolist(), firsts[order].tolist()))
                text, removed = _without(text, own, holders, separator, pattern, min_words, least_run)
            rows.append((text, removed))
        span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("first_id", pa.int64())])
        kept, removed = zip(*rows) if rows else ((), ())
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed, pa.list_(span))], ["text", "removed"])

    joined = docs.drop("removed").withColumn("_id", F.col(id_col).cast("long"))
    joined = joined.join(found.withColumnRenamed("id", "_id"), "_id", "left")
    joined = joined.withColumn("_cut", cut(F.col(text_col).cast("string"), F.col("_id"), F.col("_known")))
    return joined.withColumns({text_col: F.col("_cut.text"), "removed": F.col("_cut.removed")}).drop("_id", "_known", "_cut")


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without passages of 30 words or more that an earlier text has, clause by clause.
    Ten words must agree in one piece."""
    return without_repeats(docs, id_col, text_col, inner=CLAUSE, min_words=10, least_run=30)


def without_repeated_lines_job(spark: SparkSession, tables: str) -> DataFrame:
    """``documents`` without the passages that occur earlier in the table, and where they were."""
    docs = without_repeated_passages(corpus_table(spark, tables, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "text", F.size("removed").alias("n_removed"), "removed")
