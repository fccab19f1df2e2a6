"""Text quality by regularised quadratic discriminant analysis.

Every text becomes a vector of transformed statistics. Both classes get a normal
density whose covariance is shrunk towards the pooled one and towards a sphere; the
score is the logistic of the difference of the log densities. Each density keeps the
Cholesky factor of its covariance, so a distance is one triangular product."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.shingles import text_slices, word_hashes
from kestrel.llm.tables import corpus_table, settled

FEATURES = [
    "log_words", "word_length", "capitals", "digits", "symbols", "marks",
    "distinct_words", "repeated_neighbours", "distinct_pairs", "log_line_words",
]

_BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#*$%&|<>{}[]\\^~=_@+/",
    "marks": b"!?;:\"()-",
    "lines": b"\n",
}


def _members(characters: bytes) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[list(characters)] = True
    return found


_MEMBERS = {name: _members(characters) for name, characters in _BYTE_CLASSES.items()}


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text. Shares are taken as square roots and counts as
    logarithms, which brings their distributions closer to normal; a text without words
    is all zeros."""
    parts = []
    for first, end, data, begins in text_slices(texts):
        words, at = word_hashes(data, begins)
        n_bytes, n_words = np.diff(begins), np.diff(at)
        sums = {k: np.diff(np.append(0, np.cumsum(m[data]))[begins]) for k, m in _MEMBERS.items()}
        distinct, pairs, same = np.zeros(end - first), np.zeros(end - first), np.zeros(end - first)
        for row in np.flatnonzero(n_words):
            own = words[at[row] : at[row + 1]]
            distinct[row] = len(np.unique(own))
            pairs[row] = len(np.unique(own[1:] * np.uint64(3) + own[:-1]))
            same[row] = np.count_nonzero(own[1:] == own[:-1])
        safe, size = np.maximum(n_words, 1), np.maximum(n_bytes, 1)
        parts.append(
            np.column_stack(
                [
                    np.log1p(n_words),
                    np.log1p(n_bytes / safe),
                    *(np.sqrt(sums[k] / size) for k in ("capitals", "digits", "symbols", "marks")),
                    # Long texts repeat more words by nature; the power makes lengths comparable.
                    distinct / safe**0.85,
                    np.sqrt(same / safe),
                    pairs / np.maximum(n_words - 1, 1),
                    np.log1p(n_words / (sums["lines"] + 1)),
                ]
            )
            * (n_words > 0)[:, None]
        )
    return np.concatenate(parts) if parts else np.zeros((0, len(FEATURES)))


def with_statistics(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, x)`` with the statistics of each text as an array; a null text is an empty one."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array(list(text_statistics(batch.column(1))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), x], ["id", "x"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(measured, f"id {id_type}, x array<double>")


@dataclass
class Density:
    """A normal density times the share of its class."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    offset: float

    @classmethod
    def fitted(cls, mean: np.ndarray, covariance: np.ndarray, share: float) -> Density:
        factor = np.linalg.cholesky(covariance)
        return cls(mean, np.linalg.inv(factor), float(np.log(share) - np.log(np.diag(factor)).sum()))

    def log(self, x: np.ndarray) -> np.ndarray:
        """Up to a constant that all densities share."""
        return self.offset - 0.5 * np.square((x - self.mean) @ self.inverse_factor.T).sum(axis=1)


@dataclass
class QualityModel:
    """Densities of the accepted and the rejected class over scaled statistics."""

    scale: np.ndarray
    good: Density
    bad: Density

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the accepted class, 0 to 1."""
        z = x / self.scale
        return 1 / (1 + np.exp(-np.clip(self.good.log(z) - self.bad.log(z), -500, 500)))


def fit_quality(measured: DataFrame, to_pooled: float = 0.1, to_sphere: float = 0.02) -> QualityModel:
    """Fits both densities to rows ``(x, label)``, label 1 for accepted and 0 for rejected;
    others are ignored. One aggregation gathers the moments of all rows. ``to_pooled`` and
    ``to_sphere`` are the shares of the pooled covariance and of a sphere of equal trace.
    Where a label is missing, as in an empty table, there is nothing to tell apart: every
    text then scores 0.5, which counts as accepted."""
    d = range(len(FEATURES))
    x = [F.col("x")[i] for i in d]
    moments = [F.sum(x[i]) for i in d] + [F.sum(x[i] * x[j]) for i in d for j in d if i <= j]
    found = measured.where("label IN (0, 1)").groupBy("label").agg(F.count("*"), *moments).collect()
    if len(found) < 2:
        even = Density(np.zeros(len(FEATURES)), np.eye(len(FEATURES)), 0.0)
        return QualityModel(np.ones(len(FEATURES)), even, even)
    upper, classes = np.triu_indices(len(FEATURES)), {}
    for label, n, *sums in found:
        mean, second = np.array(sums[: len(FEATURES)]) / n, np.zeros((len(FEATURES),) * 2)
        second[upper] = np.array(sums[len(FEATURES) :]) / n
        second = second + second.T - np.diag(np.diag(second))
        classes[label] = n, mean, second - np.outer(mean, mean)
    total = sum(n for n, _, _ in classes.values())
    pooled = sum(n * c for n, _, c in classes.values()) / total
    scale = np.sqrt(np.maximum(np.diag(pooled), 1e-6))

    def density(label: int) -> Density:
        n, mean, own = classes[label]
        mixed = ((1 - to_pooled) * own + to_pooled * pooled) / np.outer(scale, scale)
        sphere = np.eye(len(FEATURES)) * max(np.trace(mixed) / len(FEATURES), 1e-6)
        return Density.fitted(mean / scale, (1 - to_sphere) * mixed + to_sphere * sphere, n / total)

    return QualityModel(scale, density(1), density(0))


def scored(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``measured`` with a ``score`` column."""

    @F.arrow_udf("double")
    def score(x: pa.Array) -> pa.Array:
        return pa.array(model.score(np.asarray(x.flatten()).reshape(len(x), -1) if len(x) else np.zeros((0, len(FEATURES)))))

    return measured.withColumn("score", score("x"))


def accepted(docs: DataFrame, model: QualityModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, without moving any row."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(texts)))

    return docs.where(score(F.col(text_col).cast("string")) >= least)


def fitted_to_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model learnt from the texts of ``docs`` that have a label and are not held out."""
    known = labels.select("doc_id", F.col("quality").alias("label")).where(~held_out())
    measured = with_statistics(docs.join(known.select("doc_id"), "doc_id", "left_semi"), "doc_id", "text")
    return fit_quality(measured.withColumnRenamed("id", "doc_id").join(known, "doc_id"))


def held_out(id_col: str = "doc_id"):
    """True for the third of all ids that no model may learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``. The model learns
    from the rows of ``labels`` (doc_id, quality) that are not held out; labels that are
    null or name no document are ignored. Only the text enters a score."""
    measured = settled(with_statistics(docs, "doc_id", "text").withColumnRenamed("id", "doc_id"))
    known = labels.select("doc_id", F.col("quality").alias("label")).where(~held_out())
    model = fit_quality(measured.join(known, "doc_id"))
    result = scored(measured, model)
    return result.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores_job(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every row of ``documents``, learnt from ``labels``."""
    return quality_scores(corpus_table(spark, tables, "documents"), corpus_table(spark, tables, "labels"))
