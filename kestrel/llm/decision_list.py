"""Text quality by a learnt decision list.

Sequential covering learns rules that reject texts, one at a time: a rule grows by the
threshold that gains most on one part of the labelled texts, loses conditions that don't
hold up on the other part, and takes the texts it covers out of both. The finished list
is an ordered conditional expression over plain text statistics.

Statistics, learning and verdicts are all built from DataFrame functions. Learning asks
Spark for counts per statistic, step and label, so its size does not grow with the data."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.expressions import gram_hashes, let, steps, word_codes, words_between
from kestrel.llm.tables import corpus_table, settled

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

#: What rules may test, as expressions over the columns of ``text_statistics``.
RATIOS = {
    "words": "n_words",
    "characters_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "capitals_per_character": "n_capitals / word_chars",
    "repeated_words": "n_repeat_words / n_words",
    "distinct_words": "n_distinct_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
}


def _repeated(grams: Column) -> Column:
    """Words that lie in a window whose hash occurs twice or more."""

    def covered(sorted_: Column) -> Column:
        same = lambda j, k: F.coalesce(F.get(sorted_, j)["hash"] == F.get(sorted_, k)["hash"], F.lit(False))
        twice = F.filter(steps(F.size(sorted_)), lambda j: F.when(j > 0, same(j, j - 1)).otherwise(False) | same(j, j + 1))
        starts = F.array_sort(F.transform(twice, lambda j: F.get(sorted_, j)["at"]))
        window = F.lit(REPEAT_WINDOW)
        widths = lambda s: F.transform(s, lambda at, j: F.least(window, F.coalesce(F.get(s, j + 1) - at, window)))
        return F.aggregate(let(starts, widths), F.lit(0), lambda total, width: total + width)

    placed = F.transform(grams, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    return F.when(F.size(F.array_distinct(grams)) < F.size(grams), let(F.array_sort(placed), covered)).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as ``(doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_capitals, n_distinct_words, n_lines)``; a null text counts as empty.

    Words are runs of characters other than space and tab to carriage return. A repeated
    line is one with a word that equals an earlier line; repeated words lie in windows of
    REPEAT_WINDOW words found at least twice in the text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    of_words = let(
        word_codes(words_between(text, r"\x20\x09-\x0D")),
        lambda codes: F.struct(
            F.size(codes).alias("n_words"),
            F.size(F.array_distinct(codes)).alias("n_distinct_words"),
            let(gram_hashes(codes, REPEAT_WINDOW), _repeated).alias("n_repeat_words"),
        ),
    )
    of_lines = let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        lambda lines: F.struct(F.size(lines).alias("n"), F.size(F.array_distinct(lines)).alias("distinct")),
    )
    found = docs.select(
        "doc_id",
        of_words.alias("w"),
        of_lines.alias("l"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("n_capitals"),
    )
    long = {
        "n_words": "w.n_words", "word_chars": "word_chars", "n_symbols": "n_symbols",
        "n_dup_lines": F.col("l.n") - F.col("l.distinct"), "n_repeat_words": "w.n_repeat_words",
        "n_capitals": "n_capitals", "n_distinct_words": "w.n_distinct_words", "n_lines": "l.n",
    }
    return found.select("doc_id", *((F.col(c) if isinstance(c, str) else c).cast("long").alias(k) for k, c in long.items()))


def base_failed() -> Column:
    """Too short, or more than three words in ten lie in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``ratio`` is at least ``threshold`` (``above``) or below it; ``step`` is the place of the
    threshold among those of the ratio."""

    ratio: str
    step: int
    above: bool
    threshold: float

    def over_steps(self) -> Column:
        at = F.get("steps", F.lit(list(RATIOS).index(self.ratio)))
        return at >= self.step if self.above else at < self.step

    def over_text(self) -> Column:
        value = _ratio(self.ratio)
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.ratio} {'>=' if self.above else '<'} {self.threshold:g}"


def _ratio(name: str) -> Column:
    """A text without words or lines has a ratio of zero."""
    top, _, below = RATIOS[name].partition(" / ")
    return F.coalesce(F.try_divide(F.col(top).cast("double"), F.col(below)) if below else F.col(top).cast("double"), F.lit(0.0))


def _all(conditions: list[Condition], form: str) -> Column:
    met = F.lit(True)
    for condition in conditions:
        met = met & getattr(condition, form)()
    return met


def learn_rules(labelled: DataFrame, most: int = 8, conditions: int = 4, cuts: int = 32, precision: float = 0.9) -> list[list[Condition]]:
    """Rules that find label 0 in rows of ``text_statistics`` with a ``label`` of 0 or 1.

    ``cuts`` quantiles per ratio are tried as thresholds. Learning ends after ``most``
    rules, or when the next one would be right in less than ``precision`` of the texts it
    covers in the pruning part. Two thirds of the rows grow rules and one third prunes.
    Where a label is missing, as in an empty table, there are no rules."""
    names = list(RATIOS)
    shares = [(i + 1) / (cuts + 1) for i in range(cuts)]
    rows = labelled.where("label IN (0, 1)")
    # Quantiles of each label by itself, since the rejected class may be a small one.
    found = rows.groupBy("label").agg(*(F.percentile_approx(_ratio(n), shares, 1000).alias(n) for n in names)).collect()
    if len(found) < 2:
        return []
    edges = {n: sorted({x for row in found for x in row[n]}) for n in names}
    step = lambda n: F.size(F.filter(F.array(*map(F.lit, edges[n])), lambda edge: edge <= _ratio(n)))
    grows = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3)) < 2
    left = settled(rows.select("label", grows.alias("grows"), F.array(*map(step, names)).alias("steps")))

    rules, covered = [], F.lit(False)
    while len(rules) < most:
        rule = _grown(left.where("grows").where(~covered), edges, conditions)
        kept, right = _pruned(left.where("NOT grows").where(~covered), rule)
        if not kept or right < precision:
            break
        rules.append(kept)
        covered = covered | _all(kept, "over_steps")
    return rules


def _grown(rows: DataFrame, edges: dict[str, list[float]], most: int) -> list[Condition]:
    """Adds the condition of greatest information gain until only label 0 is covered."""
    names, rule = list(RATIOS), []
    while len(rule) < most:
        counts = rows.where(_all(rule, "over_steps")).select("label", F.posexplode("steps").alias("ratio", "step"))
        table = {(r["ratio"], r["step"], r["label"]): r["count"] for r in counts.groupBy("ratio", "step", "label").count().collect()}
        bad, good = (sum(n for (ratio, _, label), n in table.items() if ratio == 0 and label == k) for k in (0, 1))
        if not bad or not good:
            return rule
        best = 0.0, None
        for i, name in enumerate(names):
            bad_below = good_below = 0
            for cut, threshold in enumerate(edges[name], 1):
                bad_below += table.get((i, cut - 1, 0), 0)
                good_below += table.get((i, cut - 1, 1), 0)
                for above, p, n in ((False, bad_below, good_below), (True, bad - bad_below, good - good_below)):
                    gain = p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good))) if p else 0.0
                    if gain > best[0] + 1e-9:
                        best = gain, Condition(name, cut, above, threshold)
        if best[1] is None:
            return rule
        rule.append(best[1])
    return rule


def _pruned(rows: DataFrame, rule: list[Condition]) -> tuple[list[Condition], float]:
    """The first conditions of ``rule`` that do best on ``rows``, and how often they are right."""
    if not rule:
        return [], 0.0
    kept = [F.count_if(_all(rule[:n], "over_steps") & (F.col("label") == k)) for n in range(1, len(rule) + 1) for k in (0, 1)]
    counts = rows.agg(*(c.alias(f"c{i}") for i, c in enumerate(kept))).first()
    worth = [((p - n) / (p + n) if p + n else -1.0, -size, p / (p + n) if p + n else 0.0) for size, (p, n) in enumerate(zip(counts[::2], counts[1::2]), 1)]
    _, size, right = max(worth)
    return rule[:-size], right


def as_column(rules: list[list[Condition]]) -> Column:
    """The decision list as one ordered expression: the number of the first rule that
    rejects the text, from 1, or null when none does."""
    verdict = F.when(F.lit(False), F.lit(0))
    for number, rule in enumerate(rules, 1):
        verdict = verdict.when(_all(rule, "over_text"), F.lit(number))
    return verdict


def rule_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of every row of ``docs`` with ``base_failed``, the number of the learnt
    ``rule`` that rejects it, and ``kept``. ``labels`` (doc_id, quality) teach; a third of
    them, by a checksum of the id, is left out for measuring."""
    statistics = settled(text_statistics(docs))
    learns = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1
    known = labels.select("doc_id", F.col("quality").alias("label")).where(learns)
    rules = learn_rules(statistics.where(~base_failed()).join(known, "doc_id"))
    judged = statistics.withColumn("base_failed", base_failed()).withColumn("rule", as_column(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def rule_verdicts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics and verdict for every row of ``documents``."""
    return rule_verdicts(corpus_table(spark, tables, "documents"), corpus_table(spark, tables, "labels"))
