"""Flower measurement jobs: species index, column summary and a naive Bayes model of
species from the four measures (sepal and petal length and width, in cm).

Usable rows have no null among the four measures and the species; exact copies of
a row count each time.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.evaluation import accuracy, confusion_matrix
from kestrel.operators.features import assemble, fit_index, frequency_index, transform_index
from kestrel.operators.relational import describe_columns
from kestrel.operators.naive_bayes import NaiveBayesFit, NamedNaiveBayes, fit_naive_bayes
from kestrel.operators.split import with_test_flag_per_row
from kestrel.session import work_path
from kestrel.sources import read_table, write_table
from kestrel.sources.csv import read_csv_with_header
from kestrel.sources.tables import FLOWER_MEASURE_COLUMNS as MEASURES

Tables = str | Mapping[str, str]


def read_flowers(spark: SparkSession, tables: Tables) -> DataFrame:
    return read_table(spark, tables, "flower_measures")


def usable_flowers(raw: DataFrame) -> DataFrame:
    return raw.dropna(subset=MEASURES + ["species"])


def flower_species_index(raw: DataFrame) -> DataFrame:
    """``(species, label, n)``: class index by falling row count, ties by name."""
    index = frequency_index(usable_flowers(raw), ["species"])
    return index.select(F.col("value").alias("species"), F.col("idx").alias("label"), "n")


def flower_describe(raw: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each measure, as numbers,
    over all rows (nulls ignored)."""
    return describe_columns(raw, MEASURES)


@dataclass
class FlowerEncoding:
    rows: DataFrame
    names: list[str]


def encode_flowers(raw: DataFrame) -> FlowerEncoding:
    usable = usable_flowers(raw)
    index = fit_index(usable, ["species"])
    indexed = transform_index(usable, index)
    rows = assemble(indexed, MEASURES).withColumnRenamed("species_idx", "label")
    return FlowerEncoding(rows.select("sample_id", "species", "label", "features"), index.labels_of("species"))


def _all_labels(enc: FlowerEncoding) -> list[float]:
    """Every class index: all species occur in the rows the index was built on."""
    return [float(i) for i in range(len(enc.names))]


def _model_table(spark: SparkSession, fit: NaiveBayesFit, names: list[str]) -> DataFrame:
    rows = []
    for label, prior, weights in zip(fit.labels, fit.priors(), fit.weights()):
        species = names[int(label)]
        rows.append((species, label, "prior", prior))
        rows.extend((species, label, m, w) for m, w in zip(MEASURES, weights))
    return spark.createDataFrame(rows, "species string, label double, term string, value double")


def flower_naive_bayes_model(raw: DataFrame) -> DataFrame:
    enc = encode_flowers(raw)
    return _model_table(raw.sparkSession, fit_naive_bayes(enc.rows, labels=_all_labels(enc)), enc.names)


def flower_naive_bayes_scores(raw: DataFrame) -> DataFrame:
    """Per usable row: species, predicted species and the predicted class's probability."""
    enc = encode_flowers(raw)
    scored = fit_naive_bayes(enc.rows, labels=_all_labels(enc)).score(enc.rows)
    name_of = F.element_at(F.array(*[F.lit(n) for n in enc.names]), F.col("prediction").cast("int") + 1)
    return scored.select("sample_id", "species", name_of.alias("predicted"), F.col("probability_max").alias("probability"))


def flower_confusion_matrix(raw: DataFrame) -> DataFrame:
    return confusion_matrix(flower_naive_bayes_scores(raw), "species", "predicted")


def _save_model(fit: NaiveBayesFit, names: list[str], path: str, spark: SparkSession) -> None:
    """The Spark ML model in ``path``, with its species names in ``path``/model."""
    fit.save(path, overwrite=True)
    NamedNaiveBayes.of(fit, names, MEASURES).save(spark, f"{path}/model")


def save_flower_model(raw: DataFrame, path: str) -> None:
    """Fits naive Bayes on all usable rows and saves it with the species names."""
    enc = encode_flowers(raw)
    fit = fit_naive_bayes(enc.rows, labels=_all_labels(enc))
    _save_model(fit, enc.names, path, raw.sparkSession)


def read_flowers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Flowers from CSV files with a header, typed by what the files hold; a measure that is
    no number counts as missing."""
    raw = read_csv_with_header(spark, path, infer_types=True)
    measures = [F.col(c).try_cast("double").alias(c) for c in MEASURES]
    return raw.select(F.col("sample_id").cast("long").alias("sample_id"), *measures, F.col("species").cast("string").alias("species"))


def score_with_saved_flower_model(raw: DataFrame, model_path: str) -> DataFrame:
    """``(sample_id, species, predicted, probability)`` for every row with all four measures,
    whether or not its species is known."""
    model = NamedNaiveBayes.load(raw.sparkSession, f"{model_path}/model")
    scored = model.score(raw.dropna(subset=MEASURES), {c: F.col(c) for c in MEASURES})
    return scored.select("sample_id", "species", "predicted", F.array_max("probabilities").alias("probability"))


def score_flower_csv(spark: SparkSession, model_path: str, input_path: str, output_path: str) -> DataFrame:
    """Names the species of the flowers in CSV files with a saved model and writes the result."""
    write_table(score_with_saved_flower_model(read_flowers_csv(spark, input_path), model_path), output_path)
    return spark.read.parquet(output_path)


@dataclass
class FlowerReport:
    rows: DataFrame
    accuracy: float | None
    summary: DataFrame
    model_path: str


def flower_naive_bayes_report(raw: DataFrame, model_path: str, seed: int = 1234, test_weight: float = 0.2) -> FlowerReport:
    """Describe the measures, index species on all usable rows, hold out about
    ``test_weight`` of the rows (seeded), fit on the rest, score every row, save the
    model (overwriting) and measure test accuracy."""
    summary = flower_describe(raw)
    enc = encode_flowers(raw)
    flagged = with_test_flag_per_row(enc.rows, "sample_id", test_weight, seed)
    cached = flagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = fit_naive_bayes(cached.where(~F.col("in_test")))
        _save_model(fit, enc.names, model_path, raw.sparkSession)
        acc = accuracy(fit.score(cached.where(F.col("in_test")))).first()["accuracy"]
    finally:
        cached.unpersist()
    rows = fit.score(flagged).select("sample_id", "in_test", "label", "prediction")
    return FlowerReport(rows, acc, summary, model_path)


# --------------------------------------------------------------------------- jobs over tables


def flower_species_index_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return flower_species_index(read_flowers(spark, tables))


def flower_describe_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return flower_describe(read_flowers(spark, tables))


def flower_naive_bayes_model_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return flower_naive_bayes_model(read_flowers(spark, tables))


def flower_naive_bayes_scores_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return flower_naive_bayes_scores(read_flowers(spark, tables))


def flower_confusion_matrix_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return flower_confusion_matrix(read_flowers(spark, tables))


def flower_naive_bayes_report_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return flower_naive_bayes_report(read_flowers(spark, tables), work_path(spark, "flower-model")).rows


# --------------------------------------------------------------------------- DuckDB statements
# DuckDB statements over a ``flower_measures`` view, for the tests.

_USABLE_WHERE = " AND ".join(f"{c} IS NOT NULL" for c in MEASURES + ["species"])
_LONG = " UNION ALL ".join(f"SELECT sample_id, label, '{c}' AS term, {c} AS x FROM indexed" for c in MEASURES)

_FLOWER_STEPS = f"""
    WITH usable AS MATERIALIZED (SELECT * FROM flower_measures WHERE {_USABLE_WHERE}),
    ranks AS MATERIALIZED (
        SELECT species, CAST(row_number() OVER (ORDER BY n DESC, species) - 1 AS DOUBLE) AS label, n
        FROM (SELECT species, count(*) AS n FROM usable GROUP BY species)),
    indexed AS MATERIALIZED (SELECT u.*, r.label FROM usable u JOIN ranks r USING (species)),
    flong AS MATERIALIZED ({_LONG}),
    classes AS (SELECT label, count(*) AS n_c FROM indexed GROUP BY label),
    sums AS (SELECT label, term, sum(x) AS s FROM flong GROUP BY label, term),
    totals AS (SELECT label, sum(s) AS t FROM sums GROUP BY label),
    model AS MATERIALIZED (
        SELECT r.species, c.label, 'prior' AS term,
               ln((c.n_c + 1) / ((SELECT sum(n_c) FROM classes) + (SELECT count(*) FROM classes))) AS value
        FROM classes c JOIN ranks r USING (label)
        UNION ALL
        SELECT r.species, s.label, s.term, ln((s.s + 1) / (t.t + {len(MEASURES)})) AS value
        FROM sums s JOIN totals t USING (label) JOIN ranks r USING (label)),
    -- copies of a row share its id and every value, so each id is scored once
    sc AS (SELECT l.sample_id, p.label, p.species, p.value + sum(l.x * m.value) AS score
           FROM (SELECT DISTINCT sample_id, term, x FROM flong) l
           JOIN model m ON m.term = l.term
           JOIN (SELECT * FROM model WHERE term = 'prior') p ON p.label = m.label
           GROUP BY l.sample_id, p.label, p.species, p.value),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY score DESC, label) AS r,
                      max(score) OVER (PARTITION BY sample_id) AS top FROM sc),
    per_id AS (SELECT sample_id, any_value(species) FILTER (WHERE r = 1) AS predicted,
                      1.0 / sum(exp(score - top)) AS probability
               FROM ranked GROUP BY sample_id),
    scores AS MATERIALIZED (SELECT i.sample_id, i.species, p.predicted, p.probability
                            FROM indexed i JOIN per_id p USING (sample_id))
"""

FLOWER_SPECIES_INDEX_SQL = _FLOWER_STEPS + "SELECT species, label, n FROM ranks"

FLOWER_NAIVE_BAYES_MODEL_SQL = _FLOWER_STEPS + "SELECT * FROM model"

FLOWER_NAIVE_BAYES_SCORES_SQL = _FLOWER_STEPS + "SELECT * FROM scores"

FLOWER_CONFUSION_MATRIX_SQL = _FLOWER_STEPS + "SELECT species, predicted, count(*) AS n FROM scores GROUP BY ALL"

FLOWER_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM flower_measures"
    for c in MEASURES
)
