"""Finding licence notices in documents with a trained paragraph classifier.

A sparse logistic regression over the one- and two-word grams of known notices gives every paragraph a probability
for each licence family and for "unknown", the class of ordinary text. Its confidence is
calibrated on examples it did not learn from, and a family counts as confirmed when the
paragraph also shares enough n-grams with one of that family's notices."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.license_notices import NOTICES
from kestrel.llm.shingles import mixed, text_slices, word_hashes
from kestrel.llm.tables import corpus_table

FAMILIES = ["unknown", *NOTICES]

#: Lines that stand for ordinary text in training, the distinct texts that they come from, and the
#: characters of the longest such line; variants of each notice.
BACKGROUND_LINES = 4_000
BACKGROUND_DOCUMENTS = 400
LONGEST_EXAMPLE = 2_000
VARIANTS = 40

STOPS = (".", "!", "?", ":", ";")


def paragraphs(text: str) -> list[list[tuple[int, int]]]:
    """Start and end of every line with a word, by paragraph: a line that does not end in a stop
    goes on in the next one, unless that is blank."""
    found, open_end = [], None
    for line in re.finditer("[^\n]+", text):
        words = line[0].rstrip()
        if words:
            if open_end is not None and line.start() == open_end + 1:
                found[-1].append(line.span())
            else:
                found.append([line.span()])
        open_end = line.end() if words and not words.endswith(STOPS) else None
    return found


def paragraph_grams(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all one- and two-word grams, and the row that each belongs to."""
    grams, rows = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for first, end, data, begins in text_slices(lines):
        words, at = word_hashes(data, begins)
        row = np.repeat(np.arange(first, end), np.diff(at))
        near = row[1:] == row[:-1]
        pairs = mixed(words[:-1] * np.uint64(3) + words[1:])[near]
        grams += [words, pairs]
        rows += [row, row[1:][near]]
    return np.concatenate(grams), np.concatenate(rows)


def _examples(background: list[str]) -> list[tuple[int, str]]:
    """``(class, paragraph)``: every notice whole and in shortened variants, and ordinary
    paragraphs without any two-word gram of a notice."""
    random, found = np.random.default_rng(7), []
    for family, notices in enumerate(NOTICES.values(), 1):
        for notice in notices:
            words = notice.split()
            found += [(family, notice)] * (VARIANTS // 4)
            for _ in range(VARIANTS):
                keep = random.random(len(words)) > 0.1 * (len(words) > 5)
                found.append((family, " ".join(w for w, k in zip(words, keep) if k)))
    notices = [n for group in NOTICES.values() for n in group]
    known = {pair for n in notices for pair in zip(n.lower().split(), n.lower().split()[1:])}
    ordinary = [p for p in background if not known & set(zip(p.lower().split(), p.lower().split()[1:]))]
    # Words of notices in other company, so that no single word gives a family away.
    loose = sorted({w for n in notices for w in n.split()})
    mixed_in = [" ".join([*p.split()[:8], *random.choice(loose, 2), *p.split()[8:20]]) for p in ordinary[: 20 * VARIANTS]]
    return found + [(0, p) for p in ordinary + mixed_in]


def known_grams(vocabulary: np.ndarray, grams: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and vocabulary place of each gram that is in the vocabulary, once per row."""
    at = np.minimum(np.searchsorted(vocabulary, grams), len(vocabulary) - 1)
    hit = vocabulary[at] == grams
    pairs = np.unique(rows[hit] * len(vocabulary) + at[hit])
    return pairs // len(vocabulary), pairs % len(vocabulary)


@dataclass
class LicenseModel:
    """``weights`` per gram of ``vocabulary`` (sorted hashes) and class; other grams have none.
    ``sharpness`` scales the scores so that probabilities match how often they are right."""

    vocabulary: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    sharpness: float
    notices: dict[int, list[np.ndarray]]

    def scores(self, grams: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        totals = np.tile(self.intercepts, (n, 1))
        rows, columns = known_grams(self.vocabulary, grams, rows)
        np.add.at(totals, rows, self.weights[columns])
        return totals * self.sharpness

    def overlap(self, family: int, grams: np.ndarray) -> float:
        """The largest share of a notice's grams, or of the paragraph's, that both have."""
        own = np.unique(grams)
        return max((len(np.intersect1d(own, n)) / min(len(own), len(n)) for n in self.notices.get(family, []) if len(own)), default=0.0)


def _probabilities(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def fit_softmax(x: np.ndarray, labels: np.ndarray, classes: int, penalty: float = 1e-4, rounds: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Weights and intercepts of a multinomial logistic regression with a squared penalty,
    by gradient descent with momentum over a training set of bounded size."""
    x, truth = np.column_stack([x, np.ones(len(x))]), np.eye(classes)[labels]
    weights = np.zeros((x.shape[1], classes))
    pace, step = np.zeros_like(weights), 2 / np.square(x).sum(axis=1).mean()
    for _ in range(rounds):
        gradient = x.T @ (_probabilities(x @ weights) - truth) / len(x) + penalty * weights
        pace = 0.9 * pace - step * gradient
        weights = weights + pace
    return weights[:-1], weights[-1]


def fit_licenses(docs: DataFrame, text_col: str = "text") -> LicenseModel:
    """Trains on the notices and, for the class of ordinary text, on at most BACKGROUND_LINES
    distinct lines of BACKGROUND_DOCUMENTS distinct texts. Texts and lines are chosen by a hash.
    Lines of more than LONGEST_EXAMPLE characters, and lines that share two adjacent words with a
    notice, are no examples; all of them are scanned later."""
    texts = docs.select(F.col(text_col).cast("string").alias("text")).dropna().withColumn("hash", F.xxhash64("text"))
    chosen = texts.select("hash").distinct().orderBy("hash").limit(BACKGROUND_DOCUMENTS)
    lines = texts.join(F.broadcast(chosen), "hash").select(F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.where(F.length("line").between(1, LONGEST_EXAMPLE)).distinct()
    background = sorted(r["line"] for r in lines.orderBy(F.xxhash64("line"), "line").limit(BACKGROUND_LINES).collect())
    examples = _examples(background)
    grams, rows = paragraph_grams(pa.array([text for _, text in examples]))
    labels, checks = np.array([label for label, _ in examples]), np.arange(len(examples)) % 5 == 0
    notices = {i: [np.unique(paragraph_grams(pa.array([n]))[0]) for n in group] for i, group in enumerate(NOTICES.values(), 1)}
    vocabulary = np.unique(np.concatenate([n for group in notices.values() for n in group]))

    at, columns = known_grams(vocabulary, grams, rows)
    x = np.zeros((len(examples), len(vocabulary)))
    x[at, columns] = 1
    weights, intercepts = fit_softmax(x[~checks], labels[~checks], len(FAMILIES))
    model = LicenseModel(vocabulary, weights, intercepts, 1.0, notices)

    known = model.scores(grams, rows, len(examples))[checks]
    loss = lambda s: -np.log(_probabilities(known * s)[np.arange(len(known)), labels[checks]] + 1e-12).mean()
    model.sharpness = float(min(np.geomspace(0.25, 8, 21), key=loss))
    return model


def _notices_of_paragraph(lines: list[dict], whole: list[dict]) -> list[dict]:
    """What a paragraph says, given the hits among its lines and that of the whole, if any. One
    notice wrapped over several lines is listed once; lines that surely name different
    licences, or a single sure line, stand for themselves."""
    sure = [line for line in lines if line["confirmed"]]
    agree = whole and len(sure) != 1 and {line["family"] for line in sure} <= {whole[0]["family"]}
    if agree and (whole[0]["confirmed"] or not lines):
        return [whole[0] | {"start": sure[0]["start"], "end": sure[-1]["end"]}] if sure else whole
    return sure or lines


def _is_heading(text: str, notice: dict) -> bool:
    """Whether a notice only reserves all rights, as the first lines of many open licences do."""
    return notice["family"] == "proprietary" and "rights reserved" in text[notice["start"] : notice["end"]].lower()


def license_notices(docs: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5, overlap: float = 0.6) -> DataFrame:
    """``(id, notices)`` for every row: the places with a licence, as ``start`` and
    ``end`` in characters, ``family``, ``probability``, ``overlap`` with the nearest notice
    of the family, and ``confirmed``. A line or a wrapped paragraph is listed when "unknown" is
    not its likeliest class and its family reaches ``least``. "All rights reserved" right before
    another licence belongs to that one. Null and empty texts have none."""
    id_type = docs.schema[id_col].dataType.simpleString()
    notice = "start: bigint, end: bigint, family: string, probability: double, overlap: double, confirmed: boolean"
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [("start", pa.int64()), ("end", pa.int64()), ("family", pa.string()), ("probability", pa.float64()), ("overlap", pa.float64()), ("confirmed", pa.bool_())]

    def scan(texts: list[str]) -> list[list[dict]]:
        model, places = shared.value, []
        for owner, text in enumerate(texts):
            for number, lines in enumerate(paragraphs(text)):
                whole = [(lines[0][0], lines[-1][1])] if len(lines) > 1 else []
                places += [(owner, number, span, i == len(lines)) for i, span in enumerate(lines + whole)]
        grams, rows = paragraph_grams(pa.array([texts[owner][slice(*span)] for owner, _, span, _ in places], pa.large_string()))
        order = np.argsort(rows, kind="stable")
        grams, rows = grams[order], rows[order]
        p = _probabilities(model.scores(grams, rows, len(places)))
        best = p.argmax(axis=1)
        hits: dict[tuple[int, int], tuple[list[dict], list[dict]]] = {}
        for row in np.flatnonzero((best > 0) & (p.max(axis=1) >= least)):
            owner, number, span, is_whole = places[row]
            family = int(best[row])
            shares = model.overlap(family, grams[slice(*np.searchsorted(rows, [row, row + 1]))])
            values = *span, FAMILIES[family], float(p[row, family]), shares, shares >= overlap
            hits.setdefault((owner, number), ([], []))[is_whole].append(dict(zip([name for name, _ in fields], values)))
        found, last = [[] for _ in texts], (-1, -1)
        for (owner, number), (lines, whole) in hits.items():
            for notice in _notices_of_paragraph(lines, whole):
                before = found[owner][-1] if last in ((owner, number), (owner, number - 1)) else None
                if before and notice["confirmed"] and _is_heading(texts[owner], before):
                    notice["start"] = found[owner].pop()["start"]
                found[owner].append(notice)
                last = owner, number
        return found

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, _, _ in text_slices(batch.column(1)):
                notices = scan([text or "" for text in batch.column(1)[first:end].to_pylist()])
                kind = pa.list_(pa.struct(fields))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(notices, kind)], ["id", "notices"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(scanned, f"id {id_type}, notices array<struct<{notice}>>")


def document_licenses_job(spark: SparkSession, tables: str) -> DataFrame:
    """For every row of ``documents`` its confirmed licence families and all notices found."""
    docs = corpus_table(spark, tables, "documents")
    found = license_notices(docs, fit_licenses(docs)).withColumnRenamed("id", "doc_id")
    confirmed = F.transform(F.filter("notices", lambda n: n["confirmed"]), lambda n: n["family"])
    return found.select("doc_id", F.array_sort(F.array_distinct(confirmed)).alias("families"), "notices")
