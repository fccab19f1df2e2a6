"""Fill-in-the-middle texts against a plain statement of the rule. All texts are made up."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest

from kestrel.llm import fill_middle
from kestrel.llm.fill_middle import Markers, chars_before, skip_list, unit_widths


def plainly(doc_id, text):
    """The same cuts by slicing a list of characters."""
    text = text or ""
    h = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", text, None, None
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if h4 % 100 < 20:
        return n, "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", a, b - a
    return n, "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", a, b - a


def test_output_equals_the_plain_rule_and_gives_the_text_back(spark):
    texts = ["", None, "a", "<", "ab<P>cd", "<<S", "日本語 and 😀 é", "x\ny\r\n\tz" * 50, "long words " * 20_000]
    rows = [(i if i % 41 else None, texts[i % len(texts)], "kept") for i in range(400)] + [(7, "twice", "kept")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = fill_middle.with_moved_middles(docs).withColumn("back", fill_middle.restored_text()).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row.fim) == plainly(row.doc_id, row.text)
        assert row.back == (row.text or "") and row.form == "kept"
    assert {row.fim.form for row in found} == {"plain", "psm", "spm"}


def test_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_middle.with_moved_middles(docs).withColumn("back", fill_middle.restored_text()).collect() == []


def test_every_rank_of_the_skip_list_is_the_running_sum():
    chance = np.random.default_rng(5)
    for n in (1, 2, 16, 17, 300, 5000):
        widths = chance.integers(1, 9, n)
        lanes, sums = skip_list(widths, chance), np.append(0, np.cumsum(widths))
        assert [chars_before(lanes, rank) for rank in range(n + 1)] == sums.tolist()


def test_cuts_fall_between_words_when_words_are_the_units(spark):
    text = "one two  three\nfour " * 30
    words = re.compile(r"\S+")
    ends = set(np.append(0, np.cumsum(unit_widths(text, words))))
    docs = spark.createDataFrame([(i, text) for i in range(50)], "doc_id long, text string")
    for row in fill_middle.with_moved_middles(docs, unit=words.pattern, plain=0).select("fim.*").collect():
        assert row.n_units == 121 and {row.prefix_chars, row.prefix_chars + row.middle_chars} <= ends


def test_markers_that_could_begin_inside_each_other_are_refused(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(ValueError):
        fill_middle.with_moved_middles(docs, markers=Markers("aa", "ab", "ac"))
