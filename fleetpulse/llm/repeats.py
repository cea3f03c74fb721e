"""Remove long passages that an earlier document already has.

A passage counts when a window of 50 words appears word for word in a document
with a smaller id. Hashing every window of every document would move far more
bytes than the texts have, so windows are found in two steps:

1. *Anchors.* A difference cover holds five offsets modulo 21 such that any two
   positions have a common shift onto it. Only the 30-word windows at cover
   positions are hashed, a quarter of all; two equal 50-word windows, wherever
   they lie in their documents, always share an aligned anchor.
2. *Extension.* Only around anchors that several documents have are the full
   50-word windows hashed (128 bits) and the smallest document id of each found.

A document that repeats an earlier one word for word is known by one hash of
all its words and takes no part in the second step.

A passage that very many documents share is settled inside each slice of the
corpus first; a slice sends it on once, for its smallest document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.words import SPACED, Words, find_words, per_text, scrambled, slices, text_bytes
from fleetpulse.llm.words import powers, window_starts, word_hashes

WINDOW = 50
PERIOD = 21
COVER = (0, 1, 4, 14, 16)
ANCHOR = WINDOW - PERIOD + 1

# The place that stands for a whole document that repeats an earlier one.
_WHOLE = 0xFFFFFFFF
_ROLL = 0xA0761D6478BD642F


def _windows(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the windows of `size` words that begin at `starts`."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(_ROLL, len(hashes)), out=sums[1:])
    down = powers(pow(_ROLL, -1, 1 << 64), len(hashes))
    return scrambled((sums[starts + size] - sums[starts]) * down[starts]).view(np.int64)


def _text_marks(words: Words, offsets: np.ndarray) -> np.ndarray:
    """A checksum of each text in the upper half of a 64-bit number; the lower half is for a position.

    It tells apart rows that carry the same document id.
    """
    sums = [zlib.crc32(words.data[a:b]) >> 1 for a, b in zip(offsets[:-1], offsets[1:])]
    return np.array(sums, np.int64) << 32


def _settle(keys: list[np.ndarray], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Within one slice: the sort order by key and document, and for each row in that order
    whether it is of its key's smallest document and whether the key has several documents."""
    order = np.lexsort((docs, *keys))
    docs = docs[order]
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    first = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    lowest, highest = docs[first], docs[np.append(first[1:], len(docs)) - 1] if len(docs) else docs
    return order, docs == lowest[group], (lowest != highest)[group]


def _spread(marks: np.ndarray) -> np.ndarray:
    """Keys that deal settled rows evenly over the tasks."""
    return scrambled(marks.view(np.uint64)).view(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, "text")):
        data, offsets = text_bytes(batch.column("text"))
        words = find_words(data, offsets, SPACED)
        starts = window_starts(words, ANCHOR)
        text = words.text_of()[starts]
        place = starts - words.first[text]
        chosen = np.isin(np.arange(PERIOD), COVER)[place % PERIOD] & (words.counts[text] >= WINDOW)
        starts, text, place = starts[chosen], text[chosen], place[chosen]
        hashes = word_hashes(words, SPACED)
        ids, own = batch.column("doc_id").to_numpy(zero_copy_only=False), _text_marks(words, offsets)
        key, marks = _windows(hashes, starts, ANCHOR), own[text] | place
        order, lowest, shared = _settle([key], ids[text])
        key, docs, marks = key[order], ids[text][order], marks[order]
        long = np.flatnonzero(words.counts >= WINDOW)
        whole = np.array([xxhash.xxh3_128_intdigest(hashes[words.first[k] : words.first[k + 1]].tobytes()) for k in long.tolist()], object)
        whole_key, check = (whole >> 65).astype(np.int64), (whole & 0x7FFFFFFF).astype(np.int32) | 1
        order, first, _ = _settle([check, whole_key], ids[long])
        ask, known = order[first], order[~first]
        parts = [
            (key[lowest], 0, docs[lowest], marks[lowest], False),
            (_spread(marks[shared]), 0, docs[shared], marks[shared], True),
            (whole_key[ask], check[ask], ids[long[ask]], own[long[ask]] | _WHOLE, False),
            (_spread(own[long[known]]), 0, ids[long[known]], own[long[known]] | _WHOLE, True),
        ]
        columns = zip(*(np.broadcast_arrays(*part) for part in parts))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(column), kind) for column, kind in zip(columns, [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.bool_()])],
            names=["key", "check", "doc_id", "mark", "settled"],
        )


def _near_anchors(marks: pa.Array, own: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Words at which a 50-word window around one of the shared anchors begins, and the texts that repeat others as a whole."""
    rows = np.repeat(np.arange(len(marks)), pc.fill_null(pc.list_value_length(marks), 0))
    flat = marks.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    mine = (flat >> 32) == (own[rows] >> 32)
    rows, place = rows[mine], flat[mine] & _WHOLE
    whole = np.unique(rows[place == _WHOLE])
    other = ~np.isin(rows, whole)
    rows, place = rows[other], place[other]
    begin = words.first[rows] + np.maximum(place - (WINDOW - ANCHOR), 0)
    end = words.first[rows] + np.minimum(place, words.counts[rows] - WINDOW) + 1
    covered = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(covered, begin, 1)
    np.add.at(covered, end, -1)
    return np.flatnonzero(np.cumsum(covered)[:-1] > 0), whole


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, "text")):
        data, offsets = text_bytes(batch.column("text"))
        words = find_words(data, offsets, SPACED)
        own = _text_marks(words, offsets)
        starts, whole = _near_anchors(batch.column("marks"), own, words)
        keys = [_windows(word_hashes(words, SPACED, seed), starts, WINDOW) for seed in (1, 2)]
        text = words.text_of()[starts]
        ids = batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False)
        docs = ids[text]
        order, lowest, _ = _settle(keys, docs)
        ask = order[lowest]
        known = np.sort(order[~lowest])
        known_marks = own[text[known]] | (starts - words.first[text])[known]
        run = np.ones(len(known), bool)
        run[1:] = np.diff(known_marks) != 1
        heads = np.flatnonzero(run)
        lengths = np.diff(np.append(heads, len(known)))
        parts = [
            (keys[0][ask], keys[1][ask], docs[ask], own[text[ask]] | (starts - words.first[text])[ask], 1, False),
            (_spread(known_marks[heads]), 0, docs[known[heads]], known_marks[heads], lengths, True),
            (_spread(own[whole]), 0, ids[whole], own[whole], words.counts[whole] - WINDOW + 1, True),
        ]
        columns = zip(*(np.broadcast_arrays(*part) for part in parts))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(column), kind) for column, kind in zip(columns, [pa.int64()] * 5 + [pa.bool_()])],
            names=["key", "key2", "doc_id", "mark", "windows", "settled"],
        )


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, "text")):
        data, offsets = text_bytes(batch.column("text"))
        words = find_words(data, offsets, SPACED)
        own = _text_marks(words, offsets)
        found = batch.column("repeats")
        rows = np.repeat(np.arange(len(found)), pc.fill_null(pc.list_value_length(found), 0))
        flat = found.flatten()
        marks, windows = (flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
        mine = (marks >> 32) == (own[rows] >> 32)
        begin = words.first[rows[mine]] + (marks[mine] & _WHOLE)
        covered = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(covered, begin, 1)
        np.add.at(covered, begin + windows[mine] + WINDOW - 1, -1)
        removed = np.cumsum(covered)[:-1] > 0
        kept = []
        for k, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
            own_words = data[offsets[k] : offsets[k + 1]].tobytes().split()
            kept.append(b" ".join([w for w, gone in zip(own_words, removed[a:b].tolist()) if not gone] if removed[a:b].any() else own_words))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(kept, pa.binary()).cast(pa.string()),
                pa.array(words.counts.astype(np.int64)),
                pa.array(per_text(removed, words.first)),
            ],
            names=["doc_id", "kept_text", "n_words", "n_removed"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document's words without those inside a 50-word window that starts in an earlier document.

    `docs` needs `doc_id` (a whole number) and `text`; other columns are left
    aside. Words are runs of characters other than ASCII white space, compared
    unchanged. The result has one row per input row: `doc_id`, `kept_text` (the
    kept words joined by one space), `n_words` and `n_removed`. Windows are
    judged on the texts as given, not on what is left of them.

    A null text has no words. Rows without an id are kept whole and remove
    nothing elsewhere. Of rows that share an id none is earlier than the other.
    """
    # Both joins below read the texts from one shuffle, as long as their plans are alike.
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    anchors = docs.where("doc_id is not null").mapInArrow(_anchors, "key long, check int, doc_id long, mark long, settled boolean")
    same = Window.partitionBy("key", "check")
    earliest = F.min("doc_id").over(same)
    shared = (
        anchors.withColumn("repeated", F.when(F.col("check") == 0, earliest < F.max("doc_id").over(same)).otherwise(earliest < F.col("doc_id")))
        .where("settled or repeated")
        .groupBy("doc_id")
        .agg(F.collect_list("mark").alias("marks"))
    )
    windows = docs.join(shared, "doc_id", "left").mapInArrow(
        _extended, "key long, key2 long, doc_id long, mark long, windows long, settled boolean"
    )
    repeats = (
        windows.withColumn("earliest", F.min("doc_id").over(Window.partitionBy("key", "key2")))
        .where("settled or earliest < doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("mark", "windows")).alias("repeats"))
    )
    return docs.join(repeats, "doc_id", "left").mapInArrow(
        _without, "doc_id long, kept_text string, n_words long, n_removed long"
    )
