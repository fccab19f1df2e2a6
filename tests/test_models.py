"""k-means, linear models and the survey tree."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.plans import advertising as A
from kestrel.plans import clusters as C
from kestrel.plans import survey as V
from tests.oracle import assert_same, duck, sql_rows


# --------------------------------------------------------------------------- k-means


def test_kmeans_on_separated_groups(spark, tmp_path):
    # points made up for this test: a pair along x, and a triangle far from it
    lines = spark.createDataFrame(
        [(1, "-4 2.5 1"), (2, "-2 2.5 1 "), (3, "30 -7 12"), (4, "33 -7 12"), (5, "30 -4 15")],
        "point_id long, line string",
    )
    points = C.vector_points_ingest(lines)
    report = C.vector_kmeans_report(points, str(tmp_path / "km"), seed=5)
    rows = [tuple(r) for r in report.rows.collect()]
    assert [r[0] for r in rows] == [0, 1]
    assert rows[0][1:4] == pytest.approx((-3, 2.5, 1))
    assert rows[1][1:4] == pytest.approx((31, -6, 13))
    assert [r[4] for r in rows] == [2, 3]
    assert rows[0][5] == pytest.approx(2 + 6 + 6 + 6)
    assigned = {r["point_id"]: r["cluster"] for r in C.vector_kmeans_assign(points, str(tmp_path / "km")).collect()}
    assert assigned == {1: 0, 2: 0, 3: 1, 4: 1, 5: 1}
    with pytest.raises(Exception):
        C.vector_kmeans_report(points, str(tmp_path / "km"), overwrite=False)


def test_kmeans_centres_are_means_and_cost_matches_sql(spark, medium, tmp_path):
    points = C.vector_points_ingest_job(spark, medium)
    report = C.vector_kmeans_report(points, str(tmp_path / "km"))
    assigned = C.assign_points(points, report.centres).join(points, "point_id")
    means = {r["cluster"]: (r["x"], r["y"], r["z"]) for r in assigned.groupBy("cluster").agg(
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.avg("z").alias("z")).collect()}
    for i, centre in enumerate(report.centres):
        assert np.allclose(centre, means[i], rtol=1e-4)
    n, cost = sql_rows(medium, f"SELECT count(*), sum(dist) FROM ({C.centre_cost_sql(report.centres)})", 9)[0]
    got = C.vector_kmeans_cost(points, str(tmp_path / "km")).first()
    assert got["n"] == n and got["cost"] == pytest.approx(cost, rel=1e-9)
    assert report.cost == pytest.approx(cost, rel=1e-9)


def test_malformed_point_line_fails(spark):
    lines = spark.createDataFrame([(1, "1.0 2.0")], "point_id long, line string")
    with pytest.raises(Exception):
        C.vector_points_ingest(lines).collect()


# --------------------------------------------------------------------------- linear models


@pytest.mark.parametrize(
    "job, sql",
    [
        (A.ad_spend_ols_fit_job, A.AD_SPEND_OLS_FIT_SQL),
        (A.ad_spend_ridge_fit_job, A.AD_SPEND_RIDGE_FIT_SQL),
        (A.ad_spend_ols_predictions_job, A.AD_SPEND_OLS_PREDICTIONS_SQL),
        (A.ad_spend_ols_r2_job, A.AD_SPEND_OLS_R2_SQL),
    ],
)
def test_linear_parity(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql, digits=5)


def _elastic_net(x, y, lam, alpha, iters=20000):
    """Coordinate descent on the penalised least-squares objective, in original units."""
    n = len(y)
    s = x.std(axis=0)
    sigma = y.std()
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    w = np.zeros(x.shape[1])
    l1 = lam / sigma * alpha * s
    l2 = lam / sigma * (1 - alpha) * s**2
    for _ in range(iters):
        before = w.copy()
        for j in range(len(w)):
            r = yc - xc @ w + xc[:, j] * w[j]
            rho = xc[:, j] @ r / n
            z = xc[:, j] @ xc[:, j] / n + l2[j]
            w[j] = np.sign(rho) * max(abs(rho) - l1[j], 0.0) / z
        if np.max(np.abs(w - before)) < 1e-14:
            break
    return ym - xm @ w, w


def test_elastic_net_matches_coordinate_descent(spark, medium):
    data = np.array(
        duck(medium).execute(
            "SELECT tv, radio, newspaper, sales FROM ad_spend WHERE tv IS NOT NULL AND radio IS NOT NULL "
            "AND newspaper IS NOT NULL AND sales IS NOT NULL"
        ).fetchall()
    )
    got = A.ad_spend_elastic_net_fit_job(spark, medium).collect()
    for lam in (0.5, 1.0):
        for alpha in (0.5, 1.0):
            b, w = _elastic_net(data[:, :3], data[:, 3], lam, alpha)
            want = dict(zip(A.TERMS, [b, *w]))
            for r in got:
                if r["reg_param"] == lam and r["l1_ratio"] == alpha:
                    exact = want[r["term"]]
                    assert abs(r["weight"] - exact) <= max(1e-3, 0.01 * abs(exact)), (lam, alpha, r["term"])


def test_grid_scores_pick_the_best(spark, medium):
    rows = A.ad_spend_grid_scores_job(spark, medium).collect()
    assert len(rows) == 9
    best = max(rows, key=lambda r: r["avg_r2"])
    assert [r for r in rows if r["is_best"]] == [best]


# --------------------------------------------------------------------------- survey tree


@pytest.mark.parametrize(
    "job, sql",
    [(V.survey_category_index_job, V.SURVEY_CATEGORY_INDEX_SQL), (V.survey_one_hot_features_job, V.SURVEY_ONE_HOT_FEATURES_SQL)],
)
def test_survey_encoding_parity(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_tree_recovers_a_planted_rule(spark):
    # made-up survey rows whose label is a rule of two categories
    rows = []
    bands = ["<25", "25-29", "30-39", "40-49"]
    for i in range(400):
        band, edu, more = bands[i % 4], ["low", "high"][i % 2 // 1 if i % 3 else 0], ["yes", "no"][i % 5 % 2]
        rows.append((i, band, edu, more, int(band in ("<25", "25-29") and more == "yes")))
    df = spark.createDataFrame(rows, "response_id long, age_band string, education string, wants_more string, y int")
    fitted = V.survey_tree_fit(df, max_depth=3)
    assert fitted.where(F.col("label") != F.col("prediction")).count() == 0


def test_tree_on_weighted_groups_equals_tree_on_rows(spark, medium):
    encoded = V.encode_survey(V.read_survey(spark, medium))
    groups = V.response_groups(encoded)
    # the same rows one by one, each with weight 1
    rows = groups.withColumn("weight", F.explode(F.array_repeat(F.lit(1.0), F.col("weight").cast("int"))))
    assert groups.count() < rows.count() == encoded.count()
    by_group, by_row = V.tune_depth(groups), V.tune_depth(rows)
    # the first line of a description names the fit
    first, second = (t.model.toDebugString.split("\n", 1)[1] for t in (by_group, by_row))
    assert first == second
    assert [a for _, a in by_group.scores] == pytest.approx([a for _, a in by_row.scores])


def test_report_areas_rank_each_part(spark, medium):
    raw = V.read_survey(spark, medium)
    report = V.survey_tree_report(raw)
    groups = V.response_groups(V.encode_survey(raw))
    model = V.tree_estimator(report.best_depth).fit(groups.where("NOT in_test"))
    for part in ("train", "test"):
        scored = V.score_tree(model, groups.where("in_test" if part == "test" else "NOT in_test")).collect()
        for name, score in (("auc", lambda r: r["leaf_counts"][1]), ("auc_by_probability", lambda r: r["p_positive"])):
            ones, zeros = [r for r in scored if r["label"] == 1], [r for r in scored if r["label"] == 0]
            won = sum(a["weight"] * b["weight"] * ((score(a) > score(b)) + (score(a) == score(b)) / 2) for a in ones for b in zeros)
            area = won / sum(r["weight"] for r in ones) / sum(r["weight"] for r in zeros)
            assert report.areas[f"{part}_{name}"] == pytest.approx(area)


def test_depth_scores_and_report(spark, medium):
    raw = V.read_survey(spark, medium)
    scores = V.survey_tree_depth_scores(raw).collect()
    assert [r["max_depth"] for r in scores] == [2, 3, 4, 5]
    best = max(scores, key=lambda r: (r["avg_auc"], -r["max_depth"]))
    assert [r for r in scores if r["is_best"]] == [best]
    report = V.survey_tree_report(raw)
    total = sum(r["n"] for r in report.confusion.collect())
    assert total == V.usable_responses(raw).count()
    assert report.best_depth in (2, 3, 4, 5)


def test_regression_report_covers_every_stage(spark, medium):
    raw = A.read_ad_spend(spark, medium)
    rows = {(r["stage"], r["name"]): r["value"] for r in A.ad_spend_regression_report(raw).collect()}
    assert {s for s, _ in rows} == {"all_rows", "tuned", "train", "test"}
    assert rows[("tuned", "reg_param")] in A.REG_PARAMS and rows[("tuned", "l1_ratio")] in A.L1_RATIOS
    usable = A.usable_markets(raw).count()
    assert rows[("train", "rows")] + rows[("test", "rows")] == usable
    for term in A.TERMS:
        assert ("all_rows", term) in rows and ("tuned", term) in rows
    assert 0.0 < rows[("all_rows", "r2")] <= 1.0
