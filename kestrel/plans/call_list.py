"""Whom to call first: bank contacts ranked by their chance of subscribing, as it can be judged
before the call.

A logistic regression learns from contacts with a known outcome. Five models are fitted, each
without one fifth of the contacts, and every contact is judged by the model that has not
seen it, so its own outcome has no bearing on its chance. The length of the call is known
only afterwards and is not used."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import parse_int
from kestrel.operators.evaluation import area_under_roc
from kestrel.operators.relational import row_index
from kestrel.operators.split import fold_number
from kestrel.plans.bank import FEATURES, LABEL, POSITIVE, bank_contacts_ingest, read_bank
from kestrel.session import ensure_checkpoint_dir, work_path
from kestrel.sources import write_table

Tables = str | Mapping[str, str]

KNOWN_AFTER_CALL = "duration"
#: Places of the hashed features: no list of values is needed, however many a column has.
PLACES = 4096


def _steps() -> dict:
    """Counts and amounts as coarse steps, which suit a linear model better than raw values."""
    amount = F.col("balance")
    return {
        "age": F.floor(F.col("age") / 5),
        "balance": F.signum(amount) * F.floor(F.log2(F.abs(amount.cast("double")) + 1)),
        "campaign": F.least(parse_int("campaign"), F.lit(8)),
        "pdays": F.floor(parse_int("pdays") / 60),
        "previous": F.least("previous", F.lit(8)),
    }


def _features(contacts: DataFrame) -> DataFrame:
    """``contact_id``, ``label``, ``fold``, ``positive`` (null where the outcome is unknown) and a sparse
    ``features`` vector. A missing field is a value of its own."""
    steps = _steps()
    columns = [c for c in FEATURES if c != KNOWN_AFTER_CALL]
    values = [F.coalesce(steps.get(c, F.col(c)).cast("string"), F.lit("")).alias(c) for c in columns]
    positive = (F.col(LABEL) == POSITIVE).cast("double").alias("positive")
    fold = fold_number("contact_id", 5, seed=3).alias("fold")
    given = contacts.select("contact_id", F.col(LABEL).alias("outcome"), fold, positive, *values)
    hashed = FeatureHasher(inputCols=columns, outputCol="features", numFeatures=PLACES).transform(given)
    return hashed.select("contact_id", F.col("outcome").alias("label"), "fold", "positive", "features")


def bank_call_list(raw: DataFrame, penalty: float = 0.002) -> DataFrame:
    """``(contact_id, rank, label, p_yes)``, one row per valid contact, whether or not its outcome is
    known. Where the others' outcomes are all alike or unknown, their share of 'yes', drawn
    towards one half, is the chance."""
    spark = raw.sparkSession
    ensure_checkpoint_dir(spark)
    path = work_path(spark, "call-list")
    write_table(_features(bank_contacts_ingest(raw).dropDuplicates(["contact_id"])), path)
    contacts = spark.read.parquet(path).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        known = contacts.where("positive IS NOT NULL")
        folds = {r["fold"]: r for r in known.groupBy("fold").agg(F.count("*").alias("n"), F.sum("positive").alias("yes")).collect()}
        estimator = LogisticRegression(labelCol="positive", regParam=penalty, standardization=False)
        judged = []
        for fold in range(5):
            others = [r for f, r in folds.items() if f != fold]
            n, yes = sum(r["n"] for r in others), sum(r["yes"] for r in others)
            own = contacts.where(F.col("fold") == fold)
            if 0 < yes < n:
                model = estimator.fit(known.where(F.col("fold") != fold))
                own = model.transform(own).withColumn("p_yes", vector_to_array("probability")[1])
            else:
                own = own.withColumn("p_yes", F.lit((yes + 1) / (n + 2)))
            judged.append(own.select("contact_id", "label", "p_yes"))
        ranked = row_index(reduce(DataFrame.unionAll, judged), [F.desc("p_yes"), F.asc("contact_id")], "place")
    finally:
        contacts.unpersist()
    return ranked.select("contact_id", (F.col("place") + 1).alias("rank"), "label", "p_yes")


def call_list_area(ranked: DataFrame) -> float | None:
    """ROC area of the chances over the contacts with a known outcome."""
    known = ranked.where("label IS NOT NULL").select("p_yes", (F.col("label") == POSITIVE).alias("positive"))
    return area_under_roc(known, "p_yes", "positive")


def bank_call_list_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return bank_call_list(read_bank(spark, tables))
