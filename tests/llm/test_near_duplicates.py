"""Near-copy groups against a comparison of all pairs."""

import random
import re

import pytest

from fleetpulse.llm import near_duplicates
from fleetpulse.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def smallest_reachable(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def plain(rows, percent):
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    links = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    found = smallest_reachable(sets, links)
    return {d: (len(sets[d]), found[d], found[d] == d) for d in sets}


def invented_rows():
    """Made-up families of texts: each member changes some words of another, so links form chains."""
    rng = random.Random(2)
    rows = []
    for family in range(12):
        members = [[f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 40, 300]))]]
        for _ in range(25):
            words = list(rng.choice(members))
            for _ in range(rng.randrange(1 + len(words) // 25)):
                words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
            members.append(words)
        rows += [" ".join(m) for m in members]
    rows += [None, "", "  ", None, "One two", "one TWO", "one"]
    ids = rng.sample(range(10_000), len(rows))
    return list(zip(ids, rows))


@pytest.mark.parametrize("block", [500, 4])
def test_same_as_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = invented_rows()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, band int").repartition(4)
    got = near_duplicates.group_near_duplicates(docs, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == plain(rows, 85)
    assert len(got) == len(rows)


def test_rows_without_id_and_repeated_rows(spark):
    text = "a b c d e f g h i j"
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (3, text), (9, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates.group_near_duplicates(docs).collect())
    assert got == [(0, None, True), (3, 3, True), (7, 3, False), (7, 3, False), (9, 9, True)]
    assert near_duplicates.group_near_duplicates(docs.limit(0)).collect() == []


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, n) for n in range(501, 560)] + [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    links += [(5, 5), (160, 159)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: low for n, low in smallest_reachable(nodes, [(a, b) for a, b in links if a != b]).items() if n != low}
