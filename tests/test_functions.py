"""Item splitting and strict number parsing."""

from __future__ import annotations

import pytest

from kestrel.functions import genre_items, is_plain_decimal, parse_decimal, parse_int, split_items, tag_tokens


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr("v").alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, items",
    [
        ("a|b|a", ["a", "b", "a"]),
        ("a|b|", ["a", "b"]),
        ("a||b", ["a", "", "b"]),
        ("|a", ["", "a"]),
        ("|", []),
        ("||", []),
        ("", [""]),
        ("Drama| Comedy", ["Drama", " Comedy"]),
        ("a|b\n|", ["a", "b\n"]),
    ],
)
def test_split_items_drops_only_trailing_empty_items(spark, text, items):
    assert _one(spark, lambda c: split_items(c, "|"), text) == items


def test_null_genres_are_one_empty_item(spark):
    assert _one(spark, genre_items, None) == [""]


@pytest.mark.parametrize(
    "line, tokens",
    [
        ("k,a,b,a", ["a", "b", "a"]),
        ("k,,a,,", ["", "a"]),
        ("k, A", [" A"]),
        ("no comma", []),
        (",,", []),
        ("", []),
        ("k,Noir,noir, noir", ["Noir", "noir", " noir"]),
        ("k,日本,é", ["日本", "é"]),
    ],
)
def test_tag_tokens_skip_the_record_key(spark, line, tokens):
    assert _one(spark, tag_tokens, line) == tokens


@pytest.mark.parametrize(
    "text, value",
    [
        ("4", 4.0),
        ("4.0", 4.0),
        (" 3.5", 3.5),
        ("3.5 ", 3.5),
        ("-1", -1.0),
        ("+2.5", 2.5),
        ("0.5", 0.5),
        (None, None),
        ("", None),
        ("n/a", None),
        ("-", None),
        ("NaN", None),
        ("4,5", None),
        ("1e3", None),
        ("4.", None),
        (".5", None),
        ("Infinity", None),
    ],
)
def test_plain_decimal(spark, text, value):
    assert _one(spark, parse_decimal, text) == value
    assert _one(spark, is_plain_decimal, text) is (value is not None)


@pytest.mark.parametrize(
    "text, value",
    [("41", 41), (" 41", 41), ("41 ", 41), ("-7", -7), ("41.0", None), ("n/a", None), ("2147483648", None), (None, None)],
)
def test_parse_int(spark, text, value):
    assert _one(spark, parse_int, text) == value


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("k,a|b", "4.0")], "line string, rating string")
    plan = df.select(tag_tokens("line"), genre_items("line"), parse_decimal("rating"), parse_int("rating"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "ArrowEval" not in text


def _jvm_split(text: str, sep: str) -> list[str]:
    """Plain-Python statement of the item rule: cut at every separator, then drop
    trailing empty items, except that an empty text is one empty item."""
    if text == "":
        return [""]
    items = text.split(sep)
    while items and items[-1] == "":
        items.pop()
    return items


def test_split_items_matches_the_rule_on_random_texts(spark):
    import random

    rng = random.Random(7)
    alphabet = ["a", "b", "|", "|", " ", "é", "\n"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(400)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = {r["i"]: r["items"] for r in df.select("i", split_items("v", "|").alias("items")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == _jvm_split(text, "|"), repr(text)
