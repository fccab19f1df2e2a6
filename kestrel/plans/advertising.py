"""Advertising jobs: linear models of sales on tv, radio and newspaper spend.

Least squares, ridge, lasso and elastic net all run on Spark ML's
``LinearRegression`` with the ``normal`` solver: one distributed pass aggregates
the 3 x 3 Gram matrix and the feature-label products, and the driver solves that
small system (directly without an L1 term, by OWL-QN on the aggregated normal
equations with one).

The fits reported for a setting (lambda, alpha) minimise

    (1 / 2n) * sum (y - b - w.x)^2
        + (lambda / sigma_y) * (alpha * sum_j s_j |w_j| + (1 - alpha) / 2 * sum_j s_j^2 w_j^2)

with s_j and sigma_y population standard deviations; the intercept is not
penalised. Spark, which standardises the label as well as the features, scales
the L1 term by lambda * alpha instead of lambda * alpha / sigma_y (its L2 term is
the same). ``spark_penalty`` converts a setting to the Spark parameters that give
the objective above. Cross-validated tuning uses Spark's own parametrisation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.evaluation import r_squared
from kestrel.operators.features import assemble
from kestrel.operators.split import fold_number, train_test_split
from kestrel.sources import read_table
from kestrel.sources.tables import AD_CHANNELS

Tables = str | Mapping[str, str]

LABEL = "sales"
TERMS = ["intercept"] + AD_CHANNELS
#: The tuning grid: regularisation strengths and L1 shares.
REG_PARAMS = [0.0, 0.5, 1.0]
L1_RATIOS = [0.0, 0.5, 1.0]


def read_ad_spend(spark: SparkSession, tables: Tables) -> DataFrame:
    return read_table(spark, tables, "ad_spend")


def usable_markets(raw: DataFrame) -> DataFrame:
    """Rows with no null among the channels and sales, with a ``features`` vector."""
    return assemble(raw.dropna(subset=AD_CHANNELS + [LABEL]), AD_CHANNELS)


def linear_estimator(reg_param: float = 0.0, l1_ratio: float = 0.0) -> LinearRegression:
    return LinearRegression(
        featuresCol="features",
        labelCol=LABEL,
        regParam=reg_param,
        elasticNetParam=l1_ratio,
        solver="normal",
        standardization=True,
        fitIntercept=True,
        maxIter=1000,
        tol=1e-12,
    )


def fit_linear(df: DataFrame, reg_param: float = 0.0, l1_ratio: float = 0.0) -> LinearRegressionModel:
    return linear_estimator(reg_param, l1_ratio).fit(df)


def spark_penalty(reg_param: float, l1_ratio: float, label_std: float) -> tuple[float, float]:
    """Spark (regParam, elasticNetParam) minimising the objective of the module doc.

    Spark's L1 weight is regParam * elasticNetParam and its L2 weight (over sigma_y)
    is regParam * (1 - elasticNetParam); matching lambda * alpha / sigma_y and
    lambda * (1 - alpha) gives the pair below."""
    l1 = reg_param * l1_ratio / label_std
    l2 = reg_param * (1.0 - l1_ratio)
    total = l1 + l2
    return (total, l1 / total) if total > 0 else (0.0, 0.0)


def label_std(df: DataFrame) -> float:
    """Population standard deviation of sales over the rows."""
    return float(df.agg(F.stddev_pop(LABEL)).first()[0])


def coefficients(model: LinearRegressionModel) -> list[tuple[str, float]]:
    """(term, weight) pairs: the intercept, then one weight per channel."""
    return [("intercept", float(model.intercept))] + [
        (c, float(w)) for c, w in zip(AD_CHANNELS, model.coefficients.toArray())
    ]


def ad_spend_ols_fit(raw: DataFrame) -> DataFrame:
    model = fit_linear(usable_markets(raw))
    return raw.sparkSession.createDataFrame(coefficients(model), "term string, weight double")


def ad_spend_ols_predictions(raw: DataFrame) -> DataFrame:
    usable = usable_markets(raw)
    return fit_linear(usable).transform(usable).select("market_id", LABEL, "prediction")


def ad_spend_ols_r2(raw: DataFrame) -> DataFrame:
    usable = usable_markets(raw)
    return r_squared(fit_linear(usable).transform(usable), LABEL, "prediction")


def ad_spend_ridge_fit(raw: DataFrame, reg_params: Sequence[float] = (0.5, 1.0)) -> DataFrame:
    usable = usable_markets(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = [(lam, t, w) for lam in reg_params for t, w in coefficients(fit_linear(usable, lam, 0.0))]
    finally:
        usable.unpersist()
    return raw.sparkSession.createDataFrame(rows, "reg_param double, term string, weight double")


def ad_spend_elastic_net_fit(
    raw: DataFrame, reg_params: Sequence[float] = (0.5, 1.0), l1_ratios: Sequence[float] = (0.5, 1.0)
) -> DataFrame:
    usable = usable_markets(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sigma = label_std(usable)
        rows = [
            (lam, a, t, w)
            for lam in reg_params
            for a in l1_ratios
            for t, w in coefficients(fit_linear(usable, *spark_penalty(lam, a, sigma)))
        ]
    finally:
        usable.unpersist()
    return raw.sparkSession.createDataFrame(rows, "reg_param double, l1_ratio double, term string, weight double")


@dataclass
class GridResult:
    scores: list[tuple[float, float, float]]
    best: tuple[float, float]
    model: LinearRegressionModel


def tune_linear(df: DataFrame, folds: int = 4, seed: int = 123, parallelism: int = 4) -> GridResult:
    """Mean held-out R² of every grid setting over ``folds`` hash-assigned folds,
    then a refit of the best setting on all of ``df``."""
    est = linear_estimator()
    grid = ParamGridBuilder().addGrid(est.regParam, REG_PARAMS).addGrid(est.elasticNetParam, L1_RATIOS).build()
    data = df.withColumn("_fold", fold_number("market_id", folds, seed)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cv = CrossValidator(
            estimator=est,
            estimatorParamMaps=grid,
            evaluator=RegressionEvaluator(labelCol=LABEL, predictionCol="prediction", metricName="r2"),
            foldCol="_fold",
            numFolds=folds,
            parallelism=parallelism,
        )
        fitted = cv.fit(data)
    finally:
        data.unpersist()
    scores = [
        (float(p[est.regParam]), float(p[est.elasticNetParam]), float(m)) for p, m in zip(grid, fitted.avgMetrics)
    ]
    best = max(range(len(scores)), key=lambda i: scores[i][2])
    return GridResult(scores, scores[best][:2], fitted.bestModel)


def ad_spend_grid_scores(raw: DataFrame, folds: int = 4, seed: int = 123) -> DataFrame:
    """One row per grid setting: reg_param, l1_ratio, mean held-out R², is_best."""
    result = tune_linear(usable_markets(raw), folds, seed)
    rows = [(lam, a, r2, (lam, a) == result.best) for lam, a, r2 in result.scores]
    return raw.sparkSession.createDataFrame(rows, "reg_param double, l1_ratio double, avg_r2 double, is_best boolean")


def ad_spend_regression_report(raw: DataFrame, seed: int = 123, test_weight: float = 0.2, folds: int = 4) -> DataFrame:
    """The advertising job as a table of (stage, name, value) rows: least squares on
    all rows with its R², then tuning on an 80% split, the winning setting, its
    weights and its R² on the training and test parts."""
    usable = usable_markets(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ols = fit_linear(usable)
        rows = [("all_rows", t, w) for t, w in coefficients(ols)]
        rows.append(("all_rows", "r2", r_squared(ols.transform(usable), LABEL, "prediction").first()["r2"]))
        train, test = train_test_split(usable, "market_id", test_weight, seed)
        tuned = tune_linear(train, folds, seed)
        rows.append(("tuned", "reg_param", tuned.best[0]))
        rows.append(("tuned", "l1_ratio", tuned.best[1]))
        rows.extend(("tuned", t, w) for t, w in coefficients(tuned.model))
        for part, frame in [("train", train), ("test", test)]:
            rows.append((part, "r2", r_squared(tuned.model.transform(frame), LABEL, "prediction").first()["r2"]))
            rows.append((part, "rows", float(frame.count())))
    finally:
        usable.unpersist()
    return raw.sparkSession.createDataFrame(rows, "stage string, name string, value double")


# --------------------------------------------------------------------------- jobs over tables


def ad_spend_ols_fit_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return ad_spend_ols_fit(read_ad_spend(spark, tables))


def ad_spend_ols_predictions_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return ad_spend_ols_predictions(read_ad_spend(spark, tables))


def ad_spend_ols_r2_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return ad_spend_ols_r2(read_ad_spend(spark, tables))


def ad_spend_ridge_fit_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return ad_spend_ridge_fit(read_ad_spend(spark, tables))


def ad_spend_elastic_net_fit_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return ad_spend_elastic_net_fit(read_ad_spend(spark, tables))


def ad_spend_grid_scores_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return ad_spend_grid_scores(read_ad_spend(spark, tables))


def ad_spend_regression_report_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return ad_spend_regression_report(read_ad_spend(spark, tables))


# --------------------------------------------------------------------------- DuckDB statements
# Closed forms over an ``ad_spend`` view, for the tests: the normal equations
# C w = c (C the population covariance of the channels, c their covariance with
# sales) solved by Cramer's rule, with lambda / sigma_y * var_pop(x_j) added to the
# diagonal for ridge.

_USABLE = "SELECT * FROM ad_spend WHERE tv IS NOT NULL AND radio IS NOT NULL AND newspaper IS NOT NULL AND sales IS NOT NULL"


def _det3(m):
    return (
        f"(({m[0][0]})*(({m[1][1]})*({m[2][2]})-({m[1][2]})*({m[2][1]}))"
        f"-({m[0][1]})*(({m[1][0]})*({m[2][2]})-({m[1][2]})*({m[2][0]}))"
        f"+({m[0][2]})*(({m[1][0]})*({m[2][1]})-({m[1][1]})*({m[2][0]})))"
    )


def _ridge_sql(lam: str) -> str:
    x = AD_CHANNELS
    cov = [[f"c_{a}_{b}" for b in x] for a in x]
    for i, a in enumerate(x):
        cov[i][i] = f"(c_{a}_{a} + {lam} / sd_y * c_{a}_{a})"
    rhs = [f"c_{a}_y" for a in x]
    det = _det3(cov)
    weights = []
    for j in range(3):
        m = [[rhs[i] if k == j else cov[i][k] for k in range(3)] for i in range(3)]
        weights.append(f"{_det3(m)} / {det}")
    stats = ", ".join(
        [f"covar_pop({a}, {b}) AS c_{a}_{b}" for a in x for b in x]
        + [f"covar_pop({a}, sales) AS c_{a}_y" for a in x]
        + [f"avg({a}) AS m_{a}" for a in x]
        + ["avg(sales) AS m_y", "stddev_pop(sales) AS sd_y"]
    )
    w = ", ".join(f"{expr} AS w_{a}" for expr, a in zip(weights, x))
    intercept = "m_y - " + " - ".join(f"w_{a} * m_{a}" for a in x)
    return f"""
        SELECT *, {intercept} AS w_intercept FROM (
            SELECT *, {w} FROM (SELECT {stats} FROM ({_USABLE})))
    """


def _terms(source: str, extra: str = "") -> str:
    return " UNION ALL ".join(f"SELECT {extra}'{t}' AS term, w_{t} AS weight FROM ({source})" for t in TERMS)


AD_SPEND_OLS_FIT_SQL = _terms(_ridge_sql("0.0"))

AD_SPEND_RIDGE_FIT_SQL = " UNION ALL ".join(
    _terms(_ridge_sql(lam), extra=f"CAST({lam} AS DOUBLE) AS reg_param, ") for lam in ("0.5", "1.0")
)

AD_SPEND_OLS_PREDICTIONS_SQL = f"""
    SELECT u.market_id, u.sales, w.w_intercept + w.w_tv * u.tv + w.w_radio * u.radio + w.w_newspaper * u.newspaper AS prediction
    FROM ({_USABLE}) u CROSS JOIN ({_ridge_sql("0.0")}) w
"""

AD_SPEND_OLS_R2_SQL = f"""
    SELECT 1 - sum(power(sales - prediction, 2)) / (var_pop(sales) * count(*)) AS r2, count(*) AS n
    FROM ({AD_SPEND_OLS_PREDICTIONS_SQL})
"""
