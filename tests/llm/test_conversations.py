"""Conversation repair against all possible repairs. The chat turns are made up for the test."""

import hashlib
import random
import re
from itertools import product

from fleetpulse.llm.conversations import Repair, repair_conversations, summarize_repairs

SOUND = re.compile("(s?(ua)+)?")


def faults(messages):
    seen, out = set(), []
    for role, text in messages:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    return out


def apply(messages, letters):
    """The cost of a repair and the repaired messages, or None if it leaves no sound conversation."""
    out, cost, rows = [], 0, iter(zip(messages, faults(messages)))
    for letter in letters:
        wanted = "assistant" if out and out[-1][0][:1] == "u" else "user"
        if letter == "I":
            cost += 5
            out.append((wanted, ""))
            continue
        (role, text), fault = next(rows)
        if letter == "D":
            cost += 2
            continue
        if fault in ("blank", "duplicate"):
            return None
        cost += (letter == "R") + 5 * (fault == "truncated")
        out.append((wanted if letter == "R" else role, text))
    return (cost, letters, out) if SOUND.fullmatch("".join(role[:1] or "?" for role, _ in out)) else None


def cheapest(messages):
    n = len(messages)
    tries = ("".join(letters) for size in range(n, n + 4) for letters in product("DIKR", repeat=size) if size - letters.count("I") == n)
    return min(found for letters in tries if (found := apply(messages, letters)))


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(3)
    talks = {}
    for k in range(150):
        roles = rng.choices(["system", "user", "assistant", "tool", ""], [2, 6, 6, 2, 1], k=rng.randrange(1, 5))
        talks[k] = [(role, rng.choice(["Yes.", "No!", "And then", " ", "", f"It is {k}?\n", "Well. So"])) for role in roles]
    rows = [(k, turn * 2, role, text, "x") for k, messages in talks.items() for turn, (role, text) in enumerate(messages)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string").repartition(5)
    got = {r.conv_id: r for r in summarize_repairs(repair_conversations(messages)).collect()}
    for k, own in talks.items():
        cost, letters, out = cheapest(own)
        assert (got[k].cost, got[k].audit) == (cost, letters), own
        assert got[k].repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
        found = faults(own)
        assert [got[k][name] for name in ("blank", "duplicate", "truncated")] == [found.count(name) for name in ("blank", "duplicate", "truncated")]
        assert got[k].gaps == len(own) - 1
        assert got[k].illegal == sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(own, own[1:]))


def test_odd_rows(spark):
    rows = [
        (None, None, None, None), (None, 1, "user", "Hi."), (None, 2, "assistant", "Hello."),
        (1, None, "system", "Be kind."), (1, 5, "user", "A?"), (1, 5, "user", "A?"), (1, 9, "assistant", "B."), (1, 9, None, "Extra."),
        (2, 1, "user", "Say it."), (2, 2, "assistant", "It."), (2, 3, "user", "Say it."), (2, 4, "assistant", "Else."),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    edits = repair_conversations(messages)
    got = {r.conv_id: (r.audit, r.gaps, r.duplicate, r.blank) for r in summarize_repairs(edits).collect()}
    assert got == {None: ("DKK", 0, 0, 1), 1: ("KKDDK", 3, 1, 0), 2: ("KDDK", 0, 1, 0)}
    assert [(r.edit, r.turn, r.role) for r in edits.where("conv_id = 1").collect()][:2] == [("K", None, "system"), ("K", 5, "user")]
    assert summarize_repairs(repair_conversations(messages.limit(0))).collect() == []


def test_long_conversations_leave_little_undecided():
    repair, most, out = Repair(), 0, 0
    for turn in range(20_000):
        role = ("user", "assistant")[turn % 2]
        out += len(list(repair.add((turn, role, "Yes.", None), role, None)))
        most = max(most, turn + 1 - out)
    assert most <= 8
    assert out + len(list(repair.end())) == 20_000
