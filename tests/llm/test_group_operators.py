"""Similarity groups, components, shards, conversations, addresses and quality scores
against plain versions. All texts, chats and addresses are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from kestrel.llm import chat_snapshots, discriminant, jaccard_join, sharding, url_aliases
from kestrel.llm.components import connected_components
from kestrel.llm.shingles import distinct


def _plain_groups(pairs, nodes):
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def test_components_equal_plain_labels(spark):
    chance = random.Random(1)
    edges = [(chance.randint(0, 80), chance.randint(0, 80)) for _ in range(50)] + [(i, i + 1) for i in range(100, 140)]
    table = spark.createDataFrame([*edges, (None, 3), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(table).collect()}
    edges = [e for e in edges if e[0] != e[1]]
    assert found == _plain_groups(edges, {n for e in edges for n in e})
    assert connected_components(table.limit(0)).count() == 0


def _shingles(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _near_copies(chance):
    texts = [None, "", "  ", "one", "One", "one two", "ONE two"]
    shared = " ".join(f"common{i}" for i in range(40))
    for _ in range(12):
        base = [f"w{chance.randint(0, 400)}" for _ in range(chance.choice([6, 25, 60, 150]))]
        for _ in range(chance.randint(1, 14)):
            copy = list(base)
            for _ in range(chance.randint(0, 5)):
                copy[chance.randrange(len(copy))] = f"x{chance.randint(0, 50)}"
            texts.append(" ".join(copy) + (" " + shared if chance.random() < 0.5 else ""))
    return texts


def test_similar_groups_lose_no_link(spark, monkeypatch):
    for seed, (size, percent), least in ((1, (4, 85), 20), (2, (5, 80), 3), (3, (2, 60), 3)):
        # Low limits send these few texts through combinations, crowded keys and blocks too.
        monkeypatch.setattr(jaccard_join, "FREQUENT_LEAST", least)
        monkeypatch.setattr(jaccard_join, "CROWDED", 4 if least == 3 else 200)
        monkeypatch.setattr(jaccard_join, "JOINED", 3 if least == 3 else 30)
        monkeypatch.setattr(jaccard_join, "SKETCH_WORDS", 1 if least == 3 else 16)
        texts = _near_copies(random.Random(seed))
        sets = [_shingles(t, size) for t in texts]
        pairs = [
            (i, j) for i in range(len(sets)) for j in range(i)
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
        ]
        docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n long")
        found = {r.id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs, size=size, percent=percent).collect()}
        names = _plain_groups(pairs, range(len(texts)))
        assert found == {i: (len(sets[i]), names[i]) for i in range(len(texts))}


def test_texts_of_unlike_length_are_no_candidates(spark, monkeypatch):
    # Made-up words; all texts share one phrase, and each is twice as long as the one before.
    texts = [(i, " ".join([f"w{i}x{k}" for k in range(20 << i)] + ["read", "more", "on", "this", "page"])) for i in range(6)]
    compared, plausible = [], jaccard_join._plausible
    monkeypatch.setattr(jaccard_join, "_plausible", lambda pairs, *rest: compared.append(pairs.count()) or plausible(pairs, *rest))
    found = jaccard_join.similar_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    assert all(row.id == row.component_id for row in found.collect())
    assert sum(compared) == 0


def test_compared_entries_grow_with_the_texts(spark, monkeypatch):
    # Made-up words; all texts share one phrase, in the larger table more than JOINED of them.
    monkeypatch.setattr(jaccard_join, "FREQUENT_LEAST", 1000)
    compared, meeting = [], jaccard_join._meeting
    monkeypatch.setattr(jaccard_join, "_meeting", lambda entries, *rest: compared.append(entries.count()) or meeting(entries, *rest))
    phrase = [f"shared{k}" for k in range(12)]
    sent = []
    for n in (20, 100):
        texts = [(i, " ".join([f"w{i}x{k}" for k in range(20)] + phrase)) for i in range(n)]
        found = jaccard_join.similar_groups(spark.createDataFrame(texts, "doc_id long, text string"))
        assert all(row.id == row.component_id for row in found.collect())
        # Entries with open questions meet once more.
        assert len(compared) == 2 and compared[1] <= compared[0]
        sent.append(compared[0])
        compared.clear()
    assert 0 < sent[1] <= 6 * sent[0]


def test_many_ranges_of_index_keys_give_the_same_entries(spark, monkeypatch):
    rows = [(digest, [key for key in range(-(1 << 62), 1 << 62, 1 << 57) if (key >> 57) % digest == 0]) for digest in range(1, 8)]
    indexed = spark.createDataFrame(rows, "digest_a long, keys array<long>")
    about = sum(len(keys) for _, keys in rows)
    found = []
    for entries in (1000, 5):
        monkeypatch.setattr(jaccard_join, "RANGE_ENTRIES", entries)
        monkeypatch.setattr(jaccard_join, "SORTED_ENTRIES", entries)
        found.append(sorted(map(tuple, jaccard_join._shared_entries(indexed, about).collect())))
    assert found[0] and found[0] == found[1]
    assert jaccard_join._shared_entries(indexed, about).select("key").distinct().count() == len({key for key, _, _ in found[0]})


def test_only_as_many_shingles_are_looked_up_as_the_index_needs(monkeypatch):
    looked_up, split = [], jaccard_join._rare_and_common
    monkeypatch.setattr(jaccard_join, "_rare_and_common", lambda shingles, frequent: looked_up.append(len(shingles)) or split(shingles, frequent))
    shingles = np.arange(2, 2002, 2, dtype=np.uint64)
    # At 80% the first 201 rare ones of 1000 are indexed.
    assert jaccard_join.index_keys(shingles, shingles[:1], 80).tolist() == shingles[1:202].tolist()
    assert jaccard_join.index_keys(shingles, shingles[:500], 80).tolist() == shingles[500:701].tolist()
    assert looked_up == [402, 402, 1000]


def test_repeated_index_entries_count_once():
    chance = np.random.default_rng(3)
    for n in (0, 1, 2, 50, 400):
        keys, digests = chance.integers(0, 30, n).astype(np.uint64), chance.integers(-3, 4, n)
        found = jaccard_join._distinct(keys, digests)
        assert list(zip(*(column.tolist() for column in found))) == sorted(set(zip(keys.tolist(), digests.tolist())))
        assert distinct(digests).tolist() == sorted(set(digests.tolist()))


def test_similar_groups_of_nothing(spark):
    assert jaccard_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shards_hold_whole_groups_and_nearly_equal_bytes(spark):
    chance = random.Random(4)
    rows = [(i, chance.randint(1, 100), f"g{chance.randint(0, 300)}" if i % 50 else None) for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, size long, name string")
    placed = sharding.assign_shards(table, "size", "name", ["doc_id"], 7)
    assert placed.groupBy("name").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    loads = placed.groupBy("shard").agg(F.sum("size").alias("size"), F.collect_list("slot").alias("slots")).collect()
    assert len(loads) == 7 and max(r["size"] for r in loads) < 1.05 * min(r["size"] for r in loads)
    assert all(sorted(r.slots) == list(range(len(r.slots))) for r in loads)
    assert sharding.assign_shards(table.limit(0), "size", "name", ["doc_id"], 7).count() == 0


def test_snapshots_of_longer_conversations_go(spark):
    chat = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "bye")]
    logs = {1: chat[:2], 2: chat, 3: chat[:3], 4: chat, 5: [("user", "hi"), ("assistant", "other")], 6: [("assistant", "hi")]}
    rows = [(c, t, *turn) for c, turns in logs.items() for t, turn in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_snapshots.rendered(chat_snapshots.maximal_conversations(turns)).collect()}
    assert set(found) == {2, 5, 6}
    assert found[2].chat == "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\n\n<|unknown|>\nbye\n" and found[2].n_turns == 4


def test_long_conversations_are_hashed_in_parts(spark, monkeypatch):
    monkeypatch.setattr(chat_snapshots, "PART_TURNS", 3)
    rows = [(c, t, "user", str(t)) for c, n in ((1, 7), (2, 11), (3, 12)) for t in range(n)] + [(4, 0, "user", "other")]
    kept = chat_snapshots.maximal_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id for r in kept.collect()} == {3, 4}


def test_decisions_reach_aliases_and_allow_goes_first(spark):
    rules = spark.createDataFrame([("bad.org", "/", "block"), ("bad.org", "/ok/", "allow"), ("org", "/", "allow")], "host string, path string, verdict string")
    urls = ["http://WWW.bad.org/x?q#f", "http://a.net/1", "http://bad.org/ok/1", "http://b.net/2", "http://c.net", "bad.org/x", None, "http://notbad.org/y", "http://d.net/"]
    links = [(urls[1], urls[0]), ("http://mid.net/", urls[3]), ("http://mid.net/", urls[0]), (urls[3], urls[2]), (urls[8], "http://bad.org/z")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_aliases.url_verdicts(pages, rules, spark.createDataFrame(links, "source string, target string")).collect()}
    assert [found[i].verdict for i in range(9)] == ["block", "allow", "allow", "allow", "allow", "allow", "allow", "allow", "block"]
    assert [found[i].rule for i in range(9)] == ["bad.org/", None, "bad.org/ok/", None, None, None, None, "org/", None]
    assert (found[0].host, found[0].path, found[4].path, found[5].host) == ("www.bad.org", "/x", "", "")


def test_decisions_reach_other_forms_of_an_address_only(spark):
    urls = ["http://a.org/x/?q=1", "https://A.org/x#top", "https://a.org/y", "http://b.org/x", "no address", "nor this", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([("a.org", "/x/", "block")], "host string, path string, verdict string")
    links = url_aliases.plain_addresses(pages)
    assert {r.source for r in links.collect()} == set(urls[:4])
    found = {r.page_id: r.verdict for r in url_aliases.url_verdicts(pages, rules, links).collect()}
    assert [found[i] for i in range(7)] == ["block", "block"] + 5 * ["allow"]


def test_canonical_links_are_read_from_pages(spark):
    html = '<head><link rel="canonical" href="https://a.org/1"><meta http-equiv="refresh" content="0; url=https://b.org/2"></head>'
    pages = spark.createDataFrame([("http://x.org", html), ("http://y.org", "<p>"), (None, html), ("http://z.org", None)], "url string, html string")
    assert {tuple(r) for r in url_aliases.html_aliases(pages).collect()} == {("http://x.org", "https://a.org/1"), ("http://x.org", "https://b.org/2")}


def test_relative_links_and_either_order_of_refresh_attributes_are_read(spark):
    page = "http://x.org/d/e?q"
    links = ["/a", "//host.org/a", "f", "mailto:me", "http://[bad"]
    htmls = [f'<link href="{link}" rel="canonical">' for link in links]
    htmls += ['<meta content="5; URL=/moved" http-equiv="refresh">', "<meta http-equiv=refresh content='0;url=../up?url=z'>"]
    found = url_aliases.html_aliases(spark.createDataFrame([(page, html) for html in htmls], "url string, html string"))
    wanted = ["http://x.org/a", "http://host.org/a", "http://x.org/d/f", "http://[bad", "http://x.org/moved", "http://x.org/up?url=z"]
    assert sorted(r.target for r in found.collect()) == sorted(wanted)


def test_quality_scores_hold_for_texts_not_learnt_from(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    extra = spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string")
    scores = discriminant.quality_scores(docs.select("doc_id", "text").union(extra), labels)
    assert scores.where("score BETWEEN 0 AND 1").count() == docs.count() + 2
    unseen = scores.where("held_out").join(labels, "doc_id")
    assert unseen.where("predicted = quality").count() > 0.95 * unseen.count()
