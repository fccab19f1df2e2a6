"""Dense-point jobs: parse space-separated lines into 3-D points, cluster them with
k-means, save the model, and assign points or measure cost with a saved model.

Clusters are numbered by ascending centre (x, then y, then z), so the numbering
depends only on the centres, not on the order Spark's k-means found them in.
Assignment and cost are plain column expressions over the k centres (k is a
model parameter, so the expression size is bounded): no join, no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.features import assemble
from kestrel.session import work_path
from kestrel.sources import read_table
from kestrel.sources.lines import parse_dense_points

Tables = str | Mapping[str, str]
AXES = ("x", "y", "z")


def read_vector_lines(spark: SparkSession, tables: Tables) -> DataFrame:
    return read_table(spark, tables, "vector_lines")


def vector_points_ingest(lines: DataFrame) -> DataFrame:
    return parse_dense_points(lines, 3, AXES)


def ordered_centres(model: KMeansModel) -> list[tuple[float, ...]]:
    """The model's centres sorted by (x, y, z); list position is the cluster number."""
    return sorted(tuple(float(v) for v in c) for c in model.clusterCenters())


def _squared_distances(centres: list[tuple[float, ...]]) -> list[Column]:
    return [
        sum(((F.col(a) - F.lit(c[i])) ** 2 for i, a in enumerate(AXES)), F.lit(0.0)) for c in centres
    ]


def nearest(centres: list[tuple[float, ...]]) -> tuple[Column, Column]:
    """(cluster, squared distance) of the nearest centre; the lower number on ties."""
    d = F.array(*_squared_distances(centres))
    best = F.array_min(d)
    return (F.array_position(d, best) - 1).cast("int"), best


def assign_points(points: DataFrame, centres: list[tuple[float, ...]]) -> DataFrame:
    cluster, _ = nearest(centres)
    return points.select("point_id", cluster.alias("cluster"))


def clustering_cost(points: DataFrame, centres: list[tuple[float, ...]]) -> DataFrame:
    """One row: the number of points and the sum of squared distances to the nearest centre."""
    _, dist = nearest(centres)
    return points.agg(F.count(F.lit(1)).alias("n"), F.sum(dist).alias("cost"))


def save_model(model: KMeansModel, path: str, overwrite: bool) -> None:
    """Saves the model; without ``overwrite`` an existing folder is an error."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


@dataclass
class ClusterReport:
    rows: DataFrame
    centres: list[tuple[float, ...]]
    cost: float
    model_path: str


def vector_kmeans_report(
    points: DataFrame, model_path: str, k: int = 2, max_iter: int = 20, seed: int = 1, overwrite: bool = True
) -> ClusterReport:
    """Fit k-means on the cached points, save the model, reload it and check that the
    reloaded centres give the same cost; one row per cluster with centre, size, cost."""
    spark = points.sparkSession
    vectors = assemble(points, list(AXES)).select("point_id", *AXES, "features")
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, maxIter=max_iter, seed=seed, tol=0.0, featuresCol="features").fit(vectors)
        centres = ordered_centres(model)
        cluster, dist = nearest(centres)
        per_cluster = (
            vectors.select(cluster.alias("cluster"), dist.alias("_d"))
            .groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("_d").alias("_cost"))
            .collect()
        )
        total = float(sum(r["_cost"] for r in per_cluster))
        save_model(model, model_path, overwrite)
        again = clustering_cost(vectors, ordered_centres(KMeansModel.load(model_path))).first()["cost"]
    finally:
        vectors.unpersist()
    if abs(again - total) > 1e-9 * max(1.0, abs(total)):
        raise RuntimeError(f"reloaded model cost {again} differs from {total}")
    sizes = {r["cluster"]: r["n"] for r in per_cluster}
    rows = [(i, *c, int(sizes.get(i, 0)), total) for i, c in enumerate(centres)]
    df = spark.createDataFrame(rows, "cluster int, x double, y double, z double, n long, cost double")
    return ClusterReport(df, centres, total, model_path)


def load_centres(model_path: str) -> list[tuple[float, ...]]:
    return ordered_centres(KMeansModel.load(model_path))


def vector_kmeans_assign(points: DataFrame, model_path: str) -> DataFrame:
    return assign_points(points, load_centres(model_path))


def vector_kmeans_cost(points: DataFrame, model_path: str) -> DataFrame:
    return clustering_cost(points, load_centres(model_path)).select(
        F.col("n").cast("long").alias("n"), "cost"
    )


# --------------------------------------------------------------------------- jobs over tables


def _points(spark: SparkSession, tables: Tables) -> DataFrame:
    return vector_points_ingest(read_vector_lines(spark, tables))


def vector_points_ingest_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return _points(spark, tables)


def vector_kmeans_report_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return vector_kmeans_report(_points(spark, tables), work_path(spark, "kmeans-model")).rows


def _fitted_model_path(spark: SparkSession, tables: Tables) -> str:
    path = work_path(spark, "kmeans-model")
    vector_kmeans_report(_points(spark, tables), path)
    return path


def vector_kmeans_assign_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return vector_kmeans_assign(_points(spark, tables), _fitted_model_path(spark, tables))


def vector_kmeans_cost_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return vector_kmeans_cost(_points(spark, tables), _fitted_model_path(spark, tables))


# DuckDB statements over a ``vector_lines`` view, for the tests.

VECTOR_POINTS_INGEST_SQL = r"""
    SELECT point_id, CAST(p[1] AS DOUBLE) AS x, CAST(p[2] AS DOUBLE) AS y, CAST(p[3] AS DOUBLE) AS z
    FROM (SELECT point_id, string_split(regexp_replace(line, '\s+$', ''), ' ') AS p FROM vector_lines)
"""


def centre_cost_sql(centres: list[tuple[float, ...]]) -> str:
    """DuckDB statement for the assignment and cost against given centres."""
    dists = ", ".join(
        "(" + " + ".join(f"power({a} - {c[i]!r}, 2)" for i, a in enumerate(AXES)) + ")" for c in centres
    )
    return f"""
        SELECT point_id, CAST(list_position(d, list_min(d)) - 1 AS INTEGER) AS cluster, list_min(d) AS dist
        FROM (SELECT point_id, [{dists}] AS d FROM ({VECTOR_POINTS_INGEST_SQL}))
    """
