"""Personal data against a plain search. All addresses and numbers are made up for the tests."""

import re

from fleetpulse.llm.personal_data import find_personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part.lstrip("0")[:4] or 0) <= 255 for part in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + k % 2), 10)) for k, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, form) in enumerate(FORMS.items()) for m in re.finditer(form, text or "") if valid(kind, m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


ODD_TEXTS = [
    None, "", "a@b.c%d@e.f @x.y a@b a@b. a@b.c.", "🙂é me@x.org", "1.2.3.4.5.6.7.8 999.1.1.1.1 000255.0.0.01 1.2.3", "0" * 5000 + ".1.1.1",
    "4111 1111 1111 1111 4111-1111--1111-1111 41111111111111111111111", "card 4111111111111111. +1 (017) 555-7713 +1 +12 3 +44.20.7946.0958)",
    "x" * 10_000 + "@", "4 " * 20_000, "+1 2345678901234567 +1 234 567 890\n1", "1.1.1.1@2.2.2.2", "5500-0000-0000-0004,5500 0000 0000 0005",
]


def test_known_forms(spark, odd):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()] + list(enumerate(ODD_TEXTS, 50_000))
    got = find_personal_data(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int"))
    found = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans if s.kind != "identifier"] for r in got.collect()}
    assert found == {doc_id: plain(text) for doc_id, text in rows}


def test_patterns_lead_to_identifiers_of_unknown_form(spark):
    rows = [(k, f"Text {k}x. Please write to: user{k}@mail.example.com or call") for k in range(20)]
    rows += [(100, "Now write to: agent-007/x today"), (101, "the year 1999a"), (102, "pay to agent-007/x"), (102, None)]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    new = {(r.doc_id, s.start, s.end, s.value) for r in got for s in r.spans if s.kind == "identifier"}
    assert (100, 14, 25, "agent-007/x") in new
    assert not any(value in ("1999a", "0x.") for *_, value in new)
    assert len(got) == len(rows)
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_unseen_identifiers_in_varied_places(spark):
    # Made-up chats: nine in ten name a known kind of address, the others a member number of unknown form.
    places = ["Please write to {} soon", "you can WRITE TO {}, or wait", "reach me at {} today", "Reach us at {}.", "my account {} is locked", "the account {} was closed"]
    prices = ["it cost 12{}0 euros", "since 19{} we wait", "room 4{} is free"]
    rows, hidden = [], set()
    for k in range(600):
        value = f"mem/{k}-x" if k % 10 == 0 else f"user{k}@mail.example.com" if k % 2 else f"10.0.{k % 256}.{k // 256}"
        text = places[k // 10 % len(places)].format(value)
        rows += [(k, text), (1000 + k, prices[k % 3].format(k))]
        if k % 10 == 0:
            hidden.add((k, text.index(value), value))
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {(r.doc_id, s.start, s.value) for r in got for s in r.spans if s.kind == "identifier"}
    assert found <= hidden
    assert len(found) >= 0.9 * len(hidden)


def test_long_lists_of_numbers(spark):
    text = "12 34.5 " * 130_000 + "me@x.org 1.2.3.4"
    [row] = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(s.start, s.end, s.kind, s.value) for s in row.spans if s.kind != "card"] == [
        (len(text) - 16, len(text) - 8, "email", "me@x.org"), (len(text) - 7, len(text), "ip", "1.2.3.4"),
    ]
