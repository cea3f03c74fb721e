"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np

from fleetpulse.llm import search
from fleetpulse.llm.search import Queries, Search, search_documents

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return re.findall(search.TERM, (text or "").translate(LOWER))


def plain(docs, queries, best):
    counts = [(doc_id, Counter(own), len(own)) for doc_id, text in docs if (own := terms(text))]
    n_docs, total = len(counts), sum(n for _, _, n in counts)
    having = Counter(term for _, own, _ in counts for term in own)
    out = []
    for item_id, text in queries:
        scored = []
        for doc_id, own, n in counts:
            m = 50 + 50 * n * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * m)) for t in set(terms(text)) if t in own)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out, key=str)


def test_small_corpora(spark, monkeypatch):
    rng = random.Random(6)
    vocabulary = [rng.choice(["ab", "Éa", "x1", "Zz", "q"]) + str(k) for k in range(60)]
    docs = [(k, " -".join(rng.choices(vocabulary, [1 / (j + 1) for j in range(60)], k=rng.randrange(0, 60)))) for k in range(300)]
    docs += [(1000 + k, docs[7][1]) for k in range(30)] + [(2000, None), (None, "ab0, q1; unheard"), (2001, ""), (7, docs[7][1]), (2002, " \n-")]
    queries = [(k, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 12)))) for k in range(20)]
    queries += [(3, queries[3][1]), (90, None), (91, "none of these"), (92, "UNHEARD!"), (None, "q1")]
    frame = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, n int").repartition(5)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    want = plain(docs, queries, 10)
    assert sorted(map(tuple, search_documents(frame, asked, best=10).collect()), key=str) == want
    groups = search.query_groups
    monkeypatch.setattr(search, "query_groups", lambda own: groups(own, 30))
    assert sorted(map(tuple, search_documents(frame, asked, best=10).collect()), key=str) == want
    assert search_documents(frame.limit(0), asked).collect() == search_documents(frame, asked.limit(0)).collect() == []


def test_stored_documents(spark, sf001):
    docs, queries = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "benchmark"))
    got = sorted(map(tuple, search_documents(docs, queries).collect()), key=str)
    assert got == plain([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in queries.collect()], 50)


def test_blocks_below_the_needed_score_are_skipped():
    rng = np.random.default_rng(1)
    topic = rng.integers(0, 20, 2000)
    scores = np.zeros((2000, 100), np.float32)
    for k, own in enumerate(topic):
        scores[k, own * 5 : own * 5 + 5] = rng.integers(1, 100, 5)
        scores[k, rng.integers(0, 100)] = 1
    queries = Queries(list(range(20)), [np.arange(k * 5, k * 5 + 5) for k in range(20)], [str(k) for k in range(100)], np.full(100, 7.0))
    found = Search(queries, 5)
    for at in range(0, 2000, 500):
        found.add(np.arange(at, at + 500), scores[at : at + 500])
    for k in range(20):
        whole = scores[:, k * 5 : k * 5 + 5] @ np.full(5, 7.0)
        assert found.found[k][1].tolist() == np.lexsort((np.arange(2000), -whole))[:5].tolist()
    assert found.scored < 0.8 * sum(int((scores[:, k * 5 : k * 5 + 5] > 0).any(axis=1).sum()) for k in range(20))
