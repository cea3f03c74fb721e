"""Passage removal against a plain version that compares every window."""

import random
import re

from fleetpulse.llm.repeats import COVER, PERIOD, WINDOW, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows):
    first = {}
    texts = [(doc_id, WORD.findall(text or "")) for doc_id, text in rows]
    for doc_id, words in texts:
        for i in range(len(words) - WINDOW + 1):
            key = tuple(words[i : i + WINDOW])
            if doc_id is not None:
                first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, words in texts:
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            if doc_id is not None and first[tuple(words[i : i + WINDOW])] < doc_id:
                gone.update(range(i, i + WINDOW))
        out.append((doc_id, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return out


def invented_rows():
    """Made-up documents that share passages of many lengths at many offsets."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["é", "漢字", "a b"]
    passages = [[rng.choice(vocabulary) for _ in range(n)] for n in (49, 50, 51, 80, 200)]
    rows = []
    for doc_id in rng.sample(range(1000), 120):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(60))]
        for passage in rng.sample(passages, rng.randrange(3)):
            words += passage + [rng.choice(vocabulary) for _ in range(rng.randrange(40))]
        rows.append((doc_id, rng.choice([" ", "\n", "  \t"]).join(words)))
    whole = rows[0][1]
    same = " ".join(["same"] * 130)
    return rows + [(2000 + i, whole) for i in range(30)] + [
        (5, None), (6, ""), (7, " \n"), (3000, same), (3001, same + " end"), (None, whole), (None, None),
        (4000, passages_text(passages[3])), (4000, passages_text(passages[4])), (4000, passages_text(passages[4])),
    ]


def passages_text(words):
    return " ".join(words)


def test_every_pair_of_positions_has_a_common_shift():
    for a in range(PERIOD):
        for b in range(PERIOD):
            assert any((a + k) % PERIOD in COVER and (b + k) % PERIOD in COVER for k in range(PERIOD))


def test_same_as_comparing_every_window(spark):
    rows = invented_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = [tuple(r) for r in remove_repeated_passages(docs).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(got, key=order) == sorted(plain(rows), key=order)


def test_no_rows_and_extra_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, key string, mark int")
    assert remove_repeated_passages(docs).collect() == []
    docs = spark.createDataFrame([(1, "a  b", "x", 2)], "doc_id long, text string, key string, mark int")
    assert [tuple(r) for r in remove_repeated_passages(docs).collect()] == [(1, "a b", 2, 0)]
