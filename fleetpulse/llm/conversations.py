"""Repair damaged conversations with the cheapest edits.

A sound conversation is an optional system message, then user and assistant
messages in turn, ending with the assistant; it may also be empty. The repair
keeps, relabels or deletes messages and inserts empty ones. Among the cheapest
repairs it takes the one whose edit letters come first in the alphabet.

This is a Viterbi search over four states: what the repaired conversation ends
with so far. The best path to each state survives. Paths form a tree of
back pointers that counts references: a node that no survivor needs any more is
freed, and an edit that all survivors share is emitted at once. So a
conversation streams past with only its undecided end in memory, however long
it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
EDIT_COSTS = {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}
SPACES = " \t\n\x0b\x0c\r"
EDITS = "conv_id long, step long, edit string, turn long, role string, text string, fault string, repaired_role string"
SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"

# States by what the repaired conversation ends with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# _EXTRA[p][q]: what it can cost at most to go on from state q as a path in state p would.
# A path in p that costs more than that above one in q can never win.
_EXTRA = {
    NOTHING: {SYSTEM: 2 * INSERT, USER: INSERT + DELETE, ASSISTANT: DELETE},
    SYSTEM: {NOTHING: 0, USER: INSERT, ASSISTANT: 0},
    USER: {NOTHING: INSERT, SYSTEM: INSERT, ASSISTANT: INSERT},
    ASSISTANT: {NOTHING: 0, SYSTEM: 2 * INSERT, USER: INSERT},
}
_BATCH_CHARS = 1 << 20


class Edit:
    """A node of the tree: one edit, the edit before it, and how many paths go on from it."""

    __slots__ = ("before", "letter", "message", "role", "uses")

    def __init__(self, before: Edit | None, letter: str, message: tuple | None, role: str | None):
        self.before, self.letter, self.message, self.role, self.uses = before, letter, message, role, 0
        if before:
            before.uses += 1


class Repair:
    """The survivors of one conversation, each as `state: (cost, rank among the survivors by edit letters, last edit)`.

    All survivors end with an edit of the same message, so none is the beginning
    of another, and paths with different pasts compare as these do. The ranks
    thus stand for whole undecided paths.
    """

    def __init__(self):
        self.root = Edit(None, "", None, None)
        self.survivors = {NOTHING: (0, 0, self.root)}
        self.root.uses = 1

    def add(self, message: tuple, role: str, fault: str | None) -> Iterator[Edit]:
        """Take the next message; yields the edits that are now certain."""
        late = UNFINISHED if fault == "truncated" else 0
        best = {}

        def offer(state: int, cost: int, rank: int, letters: str, last: Edit, new_role: str | None) -> None:
            if state not in best or (cost, rank, letters) < best[state][:3]:
                best[state] = (cost, rank, letters, last, new_role)

        for state, (cost, rank, last) in self.survivors.items():
            offer(state, cost + DELETE, rank, "D", last, None)
            if fault in ("blank", "duplicate"):
                continue
            if state == NOTHING and role[:1] == "s":
                offer(SYSTEM, cost + late, rank, "K", last, role)
            for target in (USER, ASSISTANT):
                fits = (state == USER) == (target == ASSISTANT)
                same = role[:1] == ROLES[target][0]
                total = cost + late + (0 if fits else INSERT) + (0 if same else RELABEL)
                offer(target, total, rank, ("" if fits else "I") + ("K" if same else "R"), last, role if same else ROLES[target])
        alive = {p: own for p, own in best.items() if not any(q in best and best[q][0] + extra < own[0] for q, extra in _EXTRA[p].items())}
        ranks = {p: k for k, (p, _) in enumerate(sorted(alive.items(), key=lambda item: item[1][1:3]))}
        survivors = {}
        for state, (cost, _, letters, last, new_role) in alive.items():
            if letters[0] == "I":
                last = Edit(last, "I", None, ROLES[USER if state == ASSISTANT else ASSISTANT])
            last = Edit(last, letters[-1], message, new_role)
            last.uses += 1
            survivors[state] = (cost, ranks[state], last)
        self._replace(survivors)
        return self._certain()

    def end(self) -> Iterator[Edit]:
        """Choose the best path now that no message follows; yields the edits left."""
        missing = {NOTHING: (), ASSISTANT: (), USER: (ASSISTANT,), SYSTEM: (USER, ASSISTANT)}
        state = min(self.survivors, key=lambda q: (self.survivors[q][0] + INSERT * len(missing[q]), self.survivors[q][1]))
        cost, rank, last = self.survivors[state]
        for role in missing[state]:
            last = Edit(last, "I", None, ROLES[role])
        last.uses += 1
        self._replace({state: (cost, rank, last)})
        return self._certain()

    def _replace(self, survivors: dict) -> None:
        old, self.survivors = self.survivors, survivors
        for _, _, edit in old.values():
            edit.uses -= 1
            while not edit.uses and edit is not self.root:
                edit = edit.before
                edit.uses -= 1

    def _certain(self) -> Iterator[Edit]:
        """The edits that every survivor shares, from the root up to where the paths part."""
        ends = {id(edit) for _, _, edit in self.survivors.values()}
        if self.root.uses != 1 or id(self.root) in ends:
            return iter(())
        path, edit = [], next(iter(self.survivors.values()))[2]
        while edit is not self.root:
            path.append(edit)
            edit = edit.before
        shared = []
        while self.root.uses == 1 and id(self.root) not in ends:
            self.root = path.pop()
            self.root.before = None
            shared.append(self.root)
        return iter(shared)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Messages come sorted by conversation and place. Rows leave in the same order, with inserted ones between."""
    schema = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in (field.split() for field in EDITS.split(", "))])
    rows, size = [], 0

    def add(edits: Iterator[Edit]) -> None:
        nonlocal size
        for edit in edits:
            turn, role, text, fault = edit.message or (None, None, "", None)
            rows.append((conv_id, next(steps), edit.letter, turn, role, text, fault, edit.role))
            size += len(text) + 64

    repair = conv_id = steps = before = None
    for batch in batches:
        for own_id, turn, role, text, fault, again in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "turn", "role", "text", "fault", "again"))):
            if repair is None or own_id != conv_id:
                if repair:
                    add(repair.end())
                repair, conv_id, steps, before = Repair(), own_id, count(), None
            # Equal messages of one turn stand side by side; of those in later turns the table told us.
            if fault != "blank" and (again or (turn, role, text) == before):
                fault = "duplicate"
            before = (turn, role, text)
            add(repair.add((turn, role, text, fault), role, fault))
            if size > _BATCH_CHARS:
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)
                rows, size = [], 0
    if repair:
        add(repair.end())
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def message_fault(text: Column) -> Column:
    """`blank` for a text without anything but white space, `truncated` for one that does not end a sentence, else null."""
    end = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    return F.when(end == "", "blank").when(~end.isin(*".!?"), "truncated")


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order: one row per message, and one per inserted message.

    `messages` needs `conv_id`, `turn`, `role` and `text`; other columns are left
    aside. A conversation's messages are taken by turn (null first), then role
    and text. Only a role's first letter counts: s, u or a. A null role or text counts as empty, and
    messages with a null `conv_id` are one conversation.

    `edit` is K (keep), R (relabel as user or assistant, cost 1), D (delete, 2) or
    I (insert an empty message, 5). `fault` is `blank`, `duplicate` (an earlier
    message has the same role and text), `truncated` or null; blank and
    duplicate messages are always deleted, and a truncated one costs 5 unless it is. `role` and `text` are
    the message as it was, `repaired_role` is null for deleted ones. `step` counts from 0.

    One task repairs a conversation from start to end, and its rows stay together and in order.
    """
    rows = messages.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("content", F.struct(F.xxhash64("role", "text").alias("a"), F.hash("text", "role").alias("b")))
    # Only messages that several turns of a conversation repeat are left to join.
    first = F.min(F.struct("turn"))
    repeated = rows.groupBy(F.col("conv_id").alias("own_conv"), F.col("content").alias("own_content")).agg(first.alias("first"), F.max(F.struct("turn")).alias("last"))
    repeated = repeated.where(~F.col("first").eqNullSafe(F.col("last"))).drop("last")
    same = F.col("conv_id").eqNullSafe(F.col("own_conv")) & (F.col("content") == F.col("own_content"))
    again = F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("again")
    placed = rows.join(repeated, same, "left").select("conv_id", "turn", "role", "text", message_fault(F.col("text")).alias("fault"), again)
    return placed.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repaired, EDITS)


def _summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in SUMMARY.split(", ")]
    done: list[dict] = []
    this = None

    def finished() -> dict:
        this["audit"] = "".join(letters)
        this["repaired_sha256"] = digest.hexdigest()
        if turns:
            this["gaps"] = turns[1] - turns[0] + 1 - turns[2]
        return this

    for batch in batches:
        for conv_id, step, edit, turn, role, text, fault, repaired_role in zip(*(column.to_pylist() for column in batch.columns)):
            if step == 0:
                if this:
                    done.append(finished())
                this = dict.fromkeys(names, 0) | {"conv_id": conv_id}
                letters, digest, turns, before, joint = [], hashlib.sha256(), None, None, ""
            letters.append(edit)
            this["cost"] += EDIT_COSTS[edit] + (UNFINISHED if fault == "truncated" and edit != "D" else 0)
            if fault:
                this[fault] += 1
            if edit != "I":
                this["illegal"] += before is not None and before + role[:1] not in ("su", "ua", "au")
                before = role[:1]
                if turn is not None:
                    turns = (turns[0], turn, turns[2] + (turn != turns[1])) if turns else (turn, turn, 1)
            if edit != "D":
                digest.update(f"{joint}{repaired_role}:{text}".encode())
                joint = "\n"
        if done:
            yield pa.RecordBatch.from_pydict({name: [row[name] for row in done] for name in names})
            done = []
    if this:
        done.append(finished())
        yield pa.RecordBatch.from_pydict({name: [row[name] for row in done] for name in names})


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation from the edits of `repair_conversations`, which must still be in their order.

    `gaps` counts the turns missing between the first and the last, `blank`,
    `duplicate` and `truncated` the messages with that fault, and `illegal` the
    neighbouring messages whose roles cannot follow each other. `cost` and
    `audit` are the cost and the letters of all edits. `repaired_sha256` is the digest of
    the repaired conversation, written as lines of `role:text`.
    """
    return edits.mapInArrow(_summed_up, SUMMARY)
