"""Finding benchmark passages in a training corpus by winnowing.

Of every run of WINDOW consecutive k-gram hashes the smallest is a fingerprint. Two texts
that share WINDOW + GRAM - 1 words share such a run and so a fingerprint, which makes the
guarantee: no shared span of that length is missed. Fingerprints are joined, and each hit
is extended word by word to find what is really shared.

Everything is built from DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.expressions import gram_hashes, let, steps, word_codes, words_between
from kestrel.llm.tables import corpus_table, settled

#: Words that count as a shared span, and how they are split over grams and windows.
SPAN = 10
GRAM = 4
WINDOW = SPAN - GRAM + 1

#: All ASCII characters other than letters and digits.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

#: Benchmark fingerprints are sent to every task up to this number (16 bytes each, with
#: the item's name); a larger benchmark is joined by a shuffle.
BROADCAST_FINGERPRINTS = 200_000


def span_words(text: Column) -> Column:
    """The words that are compared: A-Z in lower case, other letters as they are."""
    lowered = F.translate(text.cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return words_between(lowered, SEPARATORS)


def winnowed(grams: Column) -> Column:
    """The distinct smallest hashes of all runs of WINDOW grams."""
    runs = F.transform(steps(F.size(grams) - (WINDOW - 1)), lambda i: F.least(*(F.get(grams, i + k) for k in range(WINDOW))))
    return F.array_distinct(runs)


def whole_hash(words: Column) -> Column:
    """What ``gram_hashes`` gives for a run of exactly these words (fewer than SPAN)."""
    runs = lambda codes: F.coalesce(*(F.when(F.size(codes) == n, F.get(gram_hashes(codes, n), F.lit(0))) for n in range(1, SPAN)))
    return let(word_codes(words), runs)


def _item_fingerprints(items: DataFrame) -> DataFrame:
    """``(item_id, hash)``: the winnowed fingerprints; of an item below SPAN words the hash of
    all its words, which is looked for at every position."""
    whole = F.array(whole_hash(F.col("words")))
    own = let(word_codes(F.col("words")), lambda codes: let(gram_hashes(codes, GRAM), winnowed))
    return items.select("item_id", F.explode(F.when(F.size("words") < SPAN, whole).otherwise(own)).alias("hash"))


def _fingerprints(codes: Column, short: list[int]) -> Column:
    """What is looked up for a document: its winnowed fingerprints, and all runs of the
    lengths that short benchmark items have."""
    found = let(gram_hashes(codes, GRAM), winnowed)
    return F.array_distinct(F.concat(found, *(gram_hashes(codes, n) for n in short))) if short else found


def _covered(spans: Column) -> Column:
    """Number of positions in the union of sorted ``(start, stop)`` spans."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n"))
    step = lambda s, x: F.struct(
        F.greatest(s["upto"], x["stop"]).alias("upto"),
        (s["n"] + F.greatest(F.lit(0), x["stop"] - F.greatest(s["upto"], x["start"]))).alias("n"),
    )
    return F.aggregate(spans, start, step, lambda s: s["n"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_hit, items)`` for every row of ``docs`` (doc_id, text).

    ``items`` names, as sorted strings, the rows of ``benchmark`` (item_id, text) of which
    some SPAN consecutive words, or all words of a shorter item, occur in the document;
    ``n_hit`` counts the document's words inside such occurrences. A null or empty text on
    either side has no words and no hits; items without an id are ignored. Document ids
    should be unique and not null."""
    items = benchmark.where("item_id IS NOT NULL").select("item_id", span_words(F.col("text")).alias("words"))
    items = settled(items.where(F.size("words") > 0).distinct())
    prints = settled(_item_fingerprints(items))
    lengths = items.where(F.size("words") < SPAN).select(F.size("words").alias("n")).distinct()
    short = sorted(row["n"] for row in lengths.collect())
    few = prints.count() <= BROADCAST_FINGERPRINTS
    sent = F.broadcast if few else lambda df: df

    # One entry more per document, at position 0, carries its length past the join.
    looked_up = let(
        word_codes(span_words(F.col("text"))),
        lambda codes: F.struct(
            F.size(codes).alias("n_words"),
            F.concat(F.array(F.xxhash64(F.size(codes))), _fingerprints(codes, short)).alias("hashes"),
        ),
    )
    entries = docs.select("doc_id", looked_up.alias("f")).select("doc_id", "f.n_words", F.posexplode("f.hashes").alias("at", "hash"))
    known = prints.select("hash").distinct().withColumn("known", F.lit(True))
    entries = entries.join(sent(known), "hash", "left").where("at = 0 OR known")
    seeds = entries.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.collect_set(F.when(F.expr("at > 0"), F.col("hash"))).alias("hashes")
    )
    seeds = settled(seeds)

    hits = _extended(docs.join(seeds.where(F.size("hashes") > 0), "doc_id"), items, prints, short, sent)
    counted = hits.groupBy("doc_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    counted = counted.select("doc_id", _covered(F.col("spans")).cast("long").alias("n_hit"), "items")
    return seeds.select("doc_id", F.col("n_words").cast("long").alias("n_words")).join(counted, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def _extended(docs: DataFrame, items: DataFrame, prints: DataFrame, short: list[int], sent) -> DataFrame:
    """``(doc_id, item_id, spans)`` with the shared spans of each hit, as word positions in
    the document. A hit fixes how far the item is shifted against the document; all words
    are compared at that shift."""

    def places(words: Column, hashes: Column) -> Column:
        at = lambda codes, n: F.transform(gram_hashes(codes, n), lambda h, i: F.struct(i.alias("at"), h.alias("hash")))
        every = lambda codes: F.concat(at(codes, GRAM), *(at(codes, n) for n in short if n != GRAM))
        return F.filter(let(word_codes(words), every), lambda x: F.array_contains(hashes, x["hash"]))

    worded = docs.select("doc_id", "hashes", span_words(F.col("text")).alias("words"))
    found = let(F.struct("words", "hashes"), lambda x: F.struct(x["words"].alias("words"), places(x["words"], x["hashes"]).alias("places")))
    worded = worded.select("doc_id", found.alias("f")).select("doc_id", "f.words", "f.places")

    # Every place of a fingerprint in an item, since a gram may stand in it twice.
    placed = lambda codes: F.transform(gram_hashes(codes, GRAM), lambda h, i: F.struct(i.alias("item_at"), h.alias("hash")))
    own = let(word_codes(F.col("words")), placed)
    whole = F.array(F.struct(F.lit(0).alias("item_at"), whole_hash(F.col("words")).alias("hash")))
    grams = items.select("item_id", F.explode(F.when(F.size("words") < SPAN, whole).otherwise(own)).alias("g")).select("item_id", "g.*")
    grams = grams.join(prints, ["item_id", "hash"], "left_semi")
    shifts = worded.select("doc_id", F.explode("places").alias("p")).select("doc_id", "p.*").join(sent(grams), "hash")
    shifts = shifts.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()

    compared = shifts.join(worded.select("doc_id", "words"), "doc_id").join(
        sent(items.withColumnRenamed("words", "item")), "item_id"
    )

    def spans(x: Column) -> Column:
        span = F.least(F.size(x["item"]), F.lit(SPAN))
        starts = F.transform(steps(F.size(x["item"]) - span + 1), lambda i: F.struct((x["shift"] + i).alias("start"), (x["shift"] + i + span).alias("stop")))
        same = lambda s: F.slice(x["words"], s["start"] + 1, span) == F.slice(x["item"], s["start"] - x["shift"] + 1, span)
        return F.filter(starts, lambda s: F.when(s["start"] >= 0, same(s)).otherwise(False))

    result = compared.select("doc_id", "item_id", let(F.struct("words", "item", "shift"), spans).alias("spans"))
    return result.where(F.size("spans") > 0)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``benchmark_hits`` with the items as one digest and a ``contaminated`` flag."""
    return benchmark_hits(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def contaminated_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each row of ``documents`` stands in ``benchmark``."""
    return contaminated_documents(corpus_table(spark, tables, "documents"), corpus_table(spark, tables, "benchmark"))
