"""Fingerprints against the Hamming distance of whole walks, and against edit distances."""

import random

import numpy as np

from fleetpulse.llm import fingerprints as fp


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzäß", k=rng.randrange(2, 9))) for _ in range(n))


def plain_walk(data):
    """What the text shows at each step, one step at a time."""
    moves = np.random.default_rng(12).integers(0, 2, (fp._PERIOD, 256), dtype=bool)
    shown, at, step = [], 0, 0
    while at < len(data):
        shown.append(at)
        at += int(moves[step % fp._PERIOD][data[at]])
        step += 1
    return shown


def test_samples_come_from_the_whole_walk(monkeypatch):
    text = words(random.Random(1), 300)
    places = plain_walk(text.encode())
    own = fp.fingerprint_of(text)
    steps = fp._samples()[0]
    assert len(own) == np.searchsorted(steps, len(places))
    monkeypatch.setattr(fp, "_BLOCK", 100)
    assert fp.fingerprint_of(text) == own
    same = text[:5] + "#" + text[6:]
    changed = {k for k, (a, b) in enumerate(zip(own, fp.fingerprint_of(same))) if a != b}
    assert changed and all(steps[k] < len(places) for k in changed)


def test_likeness_follows_edits():
    rng = random.Random(2)
    few, many, none = [], [], []
    for _ in range(60):
        text, other = words(rng, 200), words(rng, 200)
        def edited(n):
            out = list(text)
            for _ in range(n):
                at = rng.randrange(len(out))
                out[at : at + rng.randrange(2)] = rng.choice(["", "x", "y"])
            return "".join(out)
        few.append(fp.likeness_of(fp.fingerprint_of(text), fp.fingerprint_of(edited(3))))
        many.append(fp.likeness_of(fp.fingerprint_of(text), fp.fingerprint_of(edited(60))))
        none.append(fp.likeness_of(fp.fingerprint_of(text), fp.fingerprint_of(other)))
        half = text[: len(text) // 2] + other[: len(text) - len(text) // 2]
        assert 0.3 < fp.likeness_of(fp.fingerprint_of(text), fp.fingerprint_of(half)) < 0.75
    assert np.mean(few) > 0.8 > 0.5 > np.mean(many) > np.mean(none)
    assert max(none) < 0.25


def test_groups_and_odd_rows(spark):
    rng = random.Random(5)
    texts = {}
    for k in range(40):
        base = words(rng, rng.randrange(40, 800))
        texts[3 * k], texts[3 * k + 1], texts[3 * k + 2] = base, base, base[:-20] + words(rng, 3)
    texts |= {200: "", 201: None, 202: "a", 203: "a", 204: "b"}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, band string").repartition(7)
    prints = docs.withColumn("fingerprint", fp.fingerprint("text"))
    found = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert found[200] == found[201] == "" and found[202] == found[203] != found[204]
    groups = {r.doc_id: r.group_id for r in fp.group_near_copies(prints).collect()}
    assert [groups[k] for k in range(200, 205)] == [200, 200, 202, 202, 204]
    assert all(groups[k] == k - k % 3 for k in range(120) if k % 3 < 2)
    assert sum(groups[k] == k - 2 for k in range(2, 120, 3)) >= 36
    assert fp.group_near_copies(prints.limit(0)).collect() == []
