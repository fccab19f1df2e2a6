"""Removal of repeated byte strings against a plain version with a dictionary of all strings.
All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from kestrel.llm import suffix_dedup
from kestrel.llm.suffix_dedup import merged, strings_together


def plainly(rows, length):
    """``{id: (spans, kept)}`` by looking every string up."""
    first = {}
    for doc, text in sorted((d, (t or "").encode()) for d, t in rows):
        for i in range(len(text) - length + 1):
            first.setdefault(text[i : i + length], doc)
    found = {}
    for doc, text in rows:
        text, gone = (text or "").encode(), set()
        for i in range(len(text) - length + 1):
            if first[text[i : i + length]] < doc:
                gone.update(range(i, i + length))
        spans = [i for i in range(len(text) + 1) if (i in gone) != (i - 1 in gone)]
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        found[doc] = (list(zip(spans[::2], spans[1::2])), kept)
    return found


def corpus(seed):
    chance = random.Random(seed)
    word = lambda: "".join(chance.choice("abcdeé本") for _ in range(chance.randrange(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(n) for n in (3, 9, 10, 12, 14, 20, 40, 200)] + ["a" * 300, "ab" * 90, "\0" * 60, "x" * 49, "y" * 50]
    rows = []
    for _ in range(250):
        parts = [chance.choice(passages) if chance.random() < 0.5 else text(chance.randrange(25)) for _ in range(chance.randrange(6))]
        whole = " ".join(parts)
        # Cut anywhere, so that passages begin and end inside words and lines.
        rows.append(whole[chance.randrange(30) :][: chance.randrange(1, 900)])
    rows += [rows[3]] * 5 + [None, "", "z" * 20_000, "z" * 20_001, "common words at the start of everything " + text(20)]
    rows += ["a phrase that is in a great many different documents, " + text(8) for _ in range(40)]
    ids = chance.sample(range(-50, 5000), len(rows))
    return list(zip(ids, rows))


@pytest.mark.parametrize("length, crowded, run", [(50, 10_000, 400_000), (50, 5, 3_000), (24, 30, 2_000)])
def test_spans_equal_a_plain_version(spark, monkeypatch, length, crowded, run):
    for name, value in [("CROWDED", crowded), ("RUN", run), ("RANGE", 1_500), ("ANCHORS", run), ("BUCKET", 2_000)]:
        monkeypatch.setattr(suffix_dedup, name, value)
    rows = corpus(length + crowded)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS place", "3 AS kept")
    found = suffix_dedup.without_repeated_strings(docs.repartition(6), length=length).collect()
    assert len(found) == len(rows)
    expected = plainly(rows, length)
    for row in found:
        assert ([tuple(s) for s in row.removed], bytes(row.kept)) == expected[row.doc_id]
        assert (row.id, row.place) == (1, 2)


def test_strings_side_by_side_take_few_rows():
    single = [(doc, place, 1) for doc in (-4, 9) for place in range(30, 530)]
    several = [(9, 600, 0b1011), (9, 603, 0b11)]
    rows = random.Random(2).sample(single + several, 1002)
    found = list(zip(*(column.tolist() for column in strings_together(*np.array(rows).T))))
    starts = lambda rows: sorted((doc, place + bit) for doc, place, later in rows for bit in range(63) if later >> bit & 1)
    assert starts(found) == starts(rows)
    assert len(found) == 2 * 9 + 2
    assert [len(column) for column in strings_together(*np.zeros((3, 0), dtype=np.int64))] == [0, 0, 0]


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_dedup.without_repeated_strings(empty).collect() == []
    a, b = "the first of two long texts under one id, in many words" * 2, "another text that is long enough to be compared here" * 2
    rows = [(None, a), (1, a), (1, a), (2, a), (2, b), (3, None), (4, "short")]
    found = suffix_dedup.without_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in found.collect())
    assert kept == [(0, a), (1, a), (1, a), (2, ""), (2, b), (3, ""), (4, "short")]


def test_the_tree_merges_runs_and_knows_shared_prefixes():
    chance = random.Random(1)
    for n in (1, 2, 3, 7, 20):
        runs = [sorted(bytes(chance.choices(b"ab", k=12)) for _ in range(chance.randrange(30))) for _ in range(n)]
        prefix = lambda a, b: next((i for i in range(12) if a[i] != b[i]), 12)
        shared = [[0, *map(prefix, run, run[1:])] if run else [] for run in runs]
        at, order = [0] * n, []
        found = list(merged(list(zip(runs, shared))))
        for run, _ in found:
            order.append(runs[run][at[run]])
            at[run] += 1
        assert order == sorted(sum(runs, []))
        assert [s for _, s in found] == ([0, *map(prefix, order, order[1:])] if order else [])
