"""Benchmark overlaps against a plain search for every window."""

import random
import re

from fleetpulse.llm import overlaps

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, window):
    wanted = []
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        wanted += [(item, words[i : i + size]) for i in range(len(words) - size + 1)] if words else []
    out = {}
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, run in wanted:
            for i in range(len(words) - len(run) + 1):
                if words[i : i + len(run)] == run:
                    hit.update(range(i, i + len(run)))
                    found.add(str(item))
        out[doc_id] = (len(words), len(hit), sorted(found))
    return out


def invented():
    """Made-up items and documents over few words, so that runs overlap in many ways."""
    rng = random.Random(3)
    letters = ["a", "B", "c", "é", "7"]
    some = lambda n: [rng.choice(letters) for _ in range(n)]
    items = [(i, some(rng.choice([1, 2, 4, 5, 9, 14]) + 3)) for i in range(12)]
    docs = [(i, " ".join(some(rng.randrange(5)) + rng.choice(items)[1][rng.randrange(3) :] + some(rng.randrange(20)))) for i in range(150)]
    items = [(i, ", ".join(words)) for i, words in items]
    return docs + [(900, None), (901, ""), (902, "-- !"), (903, "x " * 5000)], items + [(50, None), (51, ""), (9, items[0][1])]


def test_same_as_searching_every_window(spark, monkeypatch):
    docs, items = invented()
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    wanted = spark.createDataFrame(items, "item_id long, text string")
    for window, chars in ((4, 2_000_000), (6, 2_000_000), (5, 60)):
        monkeypatch.setattr(overlaps, "BLOCK_CHARS", chars)
        rows = overlaps.find_overlaps(frame, wanted, window).withColumn("n_hit", overlaps.n_hit()).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == plain(docs, items, window)


def test_passages_are_cut_out(spark):
    passage = "One two, three four five six seven eight nine ten eleven"
    docs = [
        (1, f"é before them {passage.upper()}! And so on, then after it the text goes on for a while.", "x"),
        (2, passage, "x"),
        (3, "Nothing here", None),
        (4, None, "x"),
    ]
    frame = spark.createDataFrame(docs, "doc_id long, text string, items string")
    rows = overlaps.remove_overlaps(frame, spark.createDataFrame([("q", passage)], "item_id string, text string"))
    assert rows.columns == frame.columns
    assert {r.doc_id: (r.text, r["items"]) for r in rows.collect()} == {
        1: ("é before them ! And so on, then after it the text goes on for a while.", "x"),
        3: ("Nothing here", None),
        4: (None, "x"),
    }


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r["items"]) for r in overlaps.find_overlaps(docs, items).collect()] == [(2, [])]
    assert overlaps.find_overlaps(docs.limit(0), items).collect() == []
