"""Encoding, line removal, decontamination and text statistics against plain versions.

All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from kestrel.llm import byte_pair, decision_list, decontamination, license_scan, unit_dedup

ODD_TEXTS = [None, "", " ", "\n\n", "a", "A bé 中文 <|endoftext|> it's  12٣\t\r\n x ", "ab " * 3000, "!" * 500]


@pytest.fixture(scope="module")
def ranks():
    return byte_pair.load_ranks(byte_pair.default_ranks_path())


def test_token_ids_equal_the_library_and_decode_to_the_text(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=byte_pair.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, token_ids string")
    for row in byte_pair.decoded(byte_pair.encoded(docs, ranks), ranks).collect():
        text = row.text or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded == text.encode()
    assert byte_pair.token_digests(docs.limit(0), ranks).count() == 0


def test_prefix_tokens_follow_appends_and_edits(ranks):
    vocabulary, chance = byte_pair.Vocabulary(ranks), random.Random(3)
    for _ in range(300):
        data = bytes(chance.choice(b"abcdethe in  190!\xc3\xa9") for _ in range(chance.randint(0, 40)))
        start = chance.randint(0, len(data))
        stop = chance.randint(start, len(data))
        prefixes = byte_pair.PrefixTokens(vocabulary, data[:5])
        prefixes.append(data[5:])
        prefixes.replace(start, stop, b"the")
        assert prefixes.tokens() == byte_pair.merged(data[:start] + b"the" + data[stop:], ranks)


def test_pieces_encoded_together_equal_single_ones(ranks):
    vocabulary, chance = byte_pair.Vocabulary(ranks), random.Random(5)
    pieces = [bytes(chance.choice(b"abcdethe in  190!\0\xc3\xa9") for _ in range(chance.randint(0, 40))) for _ in range(500)]
    packed = lambda piece: np.array([ranks[token] for token in byte_pair.merged(piece, ranks)], "<u4").tobytes()
    assert vocabulary.encode_all(pieces) == [packed(piece) for piece in pieces]
    assert vocabulary.encode_all([]) == []
    with pytest.raises(ValueError):
        byte_pair.Vocabulary({b"a": 0}).encode_all([b"a", b"ab"])


def test_ids_outside_the_vocabulary_are_not_decoded():
    table = byte_pair.TokenBytes({b"a": 0, b"bc": 2})
    assert table.decode(np.array([2, 0, 2])) == b"bcabc"
    for unknown in (1, 3):
        with pytest.raises(IndexError):
            table.decode(np.array([unknown]))


def test_later_lines_go_and_offsets_name_them(spark):
    rows = [
        (2, "Own words here are five.\nthe SAME  line as before stands\nend", "p"),
        (1, "The same line as before stands\nshort one", "q"),
        (3, "short one\nThe same line as before stands", "r"),
        (4, None, None), (5, "", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string")
    found = {r.doc_id: r for r in unit_dedup.without_repeats(docs).collect()}
    assert found[1].text == rows[1][1] and found[1].removed == []
    assert found[2].text == "Own words here are five.\nend"
    cut = found[2].removed[0]
    assert rows[0][1][cut.start : cut.end] == "the SAME  line as before stands" and cut.first_id == 1
    assert found[3].text == "short one" and found[4].text is None and found[5].text == ""
    assert unit_dedup.without_repeats(docs.limit(0)).count() == 0


def test_passages_of_short_lines_and_unspaced_lines_repeat_too(spark):
    verse = "Slow rain\nover the hill\n\nno bird\nsings\nat noon"
    chinese = "山上的雨下得很慢没有一只鸟在中午唱歌"
    zeros = "\n".join("0" * 8)
    texts = [
        f"Start\n{verse}\nend\n{chinese}", f"Other\nwords\n{verse}\nlast one", f"no bird\n{chinese}\nsings",
        zeros, "Soup\nno bird",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in unit_dedup.without_repeats(docs).collect()}
    assert [found[i].text for i in range(5)] == [texts[0], "Other\nwords\n\nlast one", "no bird\nsings", zeros, texts[4]]
    lines = [texts[1][cut.start : cut.end] for cut in found[1].removed]
    assert lines == [line for line in verse.split("\n") if line] and {cut.first_id for cut in found[1].removed} == {0}


def test_passages_that_begin_and_end_inside_lines_go(spark):
    """Against a plain search for clauses in texts before, on made-up words."""
    chance = random.Random(8)
    word = lambda: "".join(chance.choice("abcdefghij") for _ in range(chance.randint(2, 8)))
    clause = lambda: " ".join(word() for _ in range(chance.randint(3, 9))) + chance.choice([", ", ". ", ".\n", "; "])
    text = lambda n: "".join(clause() for _ in range(n))
    passages = [text(chance.randint(12, 20)) for _ in range(6)]
    stock = "This short notice stands under many of the texts. "
    docs, whole = [], []
    for i in range(80):
        passage = chance.choice(passages)
        words = passage.split(" ")
        part = " ".join(words[chance.randint(0, 5) : len(words) - chance.randint(0, 5)])
        docs.append((i, text(3) + part + " " + text(2) + stock + text(1)))
        whole.append(part)
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in unit_dedup.without_repeated_passages(table).collect()}
    clauses = lambda t: [" ".join(c.split()) for c in re.split(unit_dedup.CLAUSE, t) if c.strip()]
    seen = set()
    for i, before in docs:
        # The first and last clause of a passage may be cut, all others repeat.
        inner = clauses(whole[i])[1:-1]
        again = [c for c in inner if c in seen]
        kept = clauses(found[i].text)
        assert stock.strip() in kept and clauses(before)[:2] == kept[:2]
        assert len(again) < len(inner) or not set(inner) & set(kept)
        assert all(before[cut.start : cut.end].strip() in whole[i] and cut.first_id < i for cut in found[i].removed)
        seen.update(inner)


def _plain_hits(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        n = min(10, len(item))
        windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if windows and tuple(own[i : i + n]) in windows:
                hit.update(range(i, i + n))
                names.add(str(name))
    return len(own), len(hit), sorted(names)


def test_benchmark_hits_equal_a_plain_search(spark):
    chance = random.Random(5)
    words = ["a", "b", "c", "Ét", "ét", "d9"]
    some = lambda n: chance.choice([" ", ", ", "\n"]).join(chance.choice(words) for _ in range(n))
    items = [(i, some(n)) for i, n in enumerate([3, 5, 9, 10, 11, 14, 30, 30])] + [(8, None), (9, ""), (10, "...")]
    texts = [some(chance.randint(0, 60)) + " " + chance.choice(items)[1:][0].__str__() + " " + some(8) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, None, "", "a b"])), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.benchmark_hits(docs, benchmark).collect()}
    assert found == {r.doc_id: _plain_hits(r.text, items) for r in docs.collect()}
    none = decontamination.contaminated_documents(docs, benchmark.limit(0)).collect()
    assert {r.items_sha256 for r in none} == {hashlib.sha256(b"").hexdigest()}


def test_text_statistics_equal_a_plain_count(spark):
    chance = random.Random(9)
    texts = [None, "", "x\n\nx\n x", "#a *b\n#a *b"] + [
        chance.choice(" \n").join(chance.choice(["a", "bb", "c&"]) for _ in range(chance.randint(1, 50))) for _ in range(40)
    ] + ["one two three four five six seven eight nine " * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in decision_list.text_statistics(docs).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected


def test_rules_are_learnt_and_hold_for_texts_not_seen(spark):
    chance = random.Random(2)
    good = lambda: " ".join("".join(chance.choice("abcdefgh") for _ in range(5)) for _ in range(40))
    bad = lambda: " ".join("".join(chance.choice("abcdefgh") for _ in range(5)) + "##" for _ in range(40))
    docs = spark.createDataFrame([(i, bad() if i % 4 == 0 else good()) for i in range(400)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 != 0) AS quality")
    found = decision_list.rule_verdicts(docs, labels).collect()
    assert all(r.kept == (r.doc_id % 4 != 0) for r in found)


def test_licence_notices_are_found_with_their_places(spark):
    plain = [(i, f"Ordinary words number {i} of the text stand in this line.\nAnd the next line is under no terms.") for i in range(60)]
    text = "Some words first.\nReleased under the MIT License.\nMore words."
    docs = spark.createDataFrame([*plain, (100, text), (101, None), (102, "")], "doc_id long, text string")
    model = license_scan.fit_licenses(docs)
    found = {r.id: r.notices for r in license_scan.license_notices(docs, model).collect()}
    (notice,) = found.pop(100)
    assert text[notice.start : notice.end] == "Released under the MIT License." and notice.family == "mit" and notice.confirmed
    assert not any(found.values()) and len(found) == 62


def test_wrapped_headers_are_named_rightly(spark):
    bsd = """Copyright (c) 2020, The Example Authors. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:"""
    mozilla = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    gnu = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation."
    both = "Released under the MIT License\nLicensed under CC BY 4.0"
    texts = [bsd, mozilla, gnu, both, "All rights reserved.", "The rights of all\nreserved seats expire."]
    plain = [(i + 10, f"Sentence {i} of a plain text about rivers.\nAnother line on boats and {i} ships.") for i in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), *plain], "doc_id long, text string")
    rows = license_scan.license_notices(docs, license_scan.fit_licenses(docs)).collect()
    found = {r.id: [n.family for n in r.notices if n.confirmed] for r in rows}
    assert [found[i] for i in range(6)] == [["bsd"], ["mpl"], ["gpl"], ["mit", "cc-by"], ["proprietary"], []]
    assert not any(found[i + 10] for i in range(60))
    (notice,) = next(r.notices for r in rows if r.id == 0)
    assert notice.start == 0


def test_rank_file_is_read_line_by_line(tmp_path):
    path = os.path.join(tmp_path, "ranks")
    with open(path, "wb") as out:
        out.write(base64.b64encode(b"a") + b" 0\n" + base64.b64encode(b"\n") + b" 1\n")
    assert byte_pair.load_ranks(path) == {b"a": 0, b"\n": 1}
