"""Odd input that once stalled or stopped an operator. All texts, chats and addresses are made up."""

from __future__ import annotations

from kestrel.llm import byte_pair, chat_snapshots, decision_list, discriminant, url_aliases


def test_a_host_of_very_many_labels_is_judged_by_its_parents(spark):
    host = "a." * 20_000 + "example.com"
    pages = spark.createDataFrame([(1, f"https://{host}/x"), (2, "https://other.org/")], "page_id long, url string")
    rules = spark.createDataFrame([("example.com", "/", "block"), ("net", "/", "block")], "host string, path string, verdict string")
    links = spark.createDataFrame([], "source string, target string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_aliases.url_verdicts(pages, rules, links).collect()}
    assert found == {1: ("example.com/", "block"), 2: (None, "allow")}


def test_tables_without_rows_or_labels_teach_nothing(spark):
    docs = spark.createDataFrame([(1, "some words " * 20), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in discriminant.quality_scores(docs, labels).collect()} == {0.5}
    assert {r.rule for r in decision_list.rule_verdicts(docs, labels).collect()} == {None}
    assert discriminant.quality_scores(docs.limit(0), labels).collect() == []
    assert decision_list.rule_verdicts(docs.limit(0), labels).collect() == []


def test_turns_numbered_by_time_make_one_conversation(spark):
    turns = [("c", 1_700_000_000 + 5_000 * i, "user", f"t{i}") for i in range(3)]
    kept = chat_snapshots.maximal_conversations(spark.createDataFrame(turns, "conv_id string, turn long, role string, text string"))
    (row,) = chat_snapshots.rendered(kept).collect()
    assert row.n_turns == 3 and row.chat.index("t0") < row.chat.index("t1") < row.chat.index("t2")


def test_kept_words_are_limited_by_their_bytes(monkeypatch):
    monkeypatch.setattr(byte_pair, "BYTES_KEPT", 10_000)
    encoder = byte_pair.PieceEncoder({bytes([i]): i for i in range(256)})
    for i in range(50):
        encoder.packed([chr(0x4E00 + i) * 1_000])
    assert encoder.held < 40_000 and len(encoder.known) < 5
