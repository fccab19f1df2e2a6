"""Tag tokens, token counts and the distinct-token estimate."""

from __future__ import annotations

import pytest

from kestrel.plans import tags as G
from tests.oracle import assert_same, sql_rows


@pytest.mark.parametrize("folder_name", ["odd", "medium"])
def test_parity(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same(G.tag_line_tokens_job(spark, folder), folder, G.TAG_LINE_TOKENS_SQL)
    assert_same(G.tag_token_counts_job(spark, folder), folder, G.TAG_TOKEN_COUNTS_SQL)


def test_counts_keep_case_spaces_and_empty_tokens(spark):
    # made-up tag lines covering the edge cases of the format
    lines = spark.createDataFrame(
        [(1, "k,Noir,noir, noir"), (2, "k,,noir,,"), (3, "no comma"), (4, ",,"), (5, ""), (6, "k,Noir,noir, noir")],
        "line_id long, line string",
    )
    got = {r["token"]: r["n"] for r in G.tag_token_counts(lines).collect()}
    assert got == {"Noir": 2, "noir": 3, " noir": 2, "": 1}
    positions = sorted(tuple(r) for r in G.tag_line_tokens(lines.where("line_id = 2")).collect())
    assert positions == [(2, 1, ""), (2, 2, "noir")]


@pytest.mark.parametrize("folder_name", ["small", "medium"])
def test_distinct_estimate_within_five_percent(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    estimate = G.approx_tag_distinct_tokens_job(spark, folder).first()["distinct_tokens"]
    exact = sql_rows(folder, G.EXACT_TAG_DISTINCT_TOKENS_SQL)[0][0]
    assert abs(estimate - exact) <= 0.05 * exact


def test_counts_match_a_plain_count_on_random_lines(spark):
    import random
    from collections import Counter

    rng = random.Random(11)
    pieces = ["tg1", "Noir", "noir", " noir", "", "日本", "x,y"]
    lines = [",".join(rng.choice(pieces) for _ in range(rng.randint(0, 6))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    want = Counter()
    for line in lines:
        items = line.split(",") if line else [""]
        while items and items[-1] == "" and line != "":
            items.pop()
        want.update(items[1:])
    got = {r["token"]: r["n"] for r in G.tag_token_counts(df).collect()}
    assert got == dict(want)
