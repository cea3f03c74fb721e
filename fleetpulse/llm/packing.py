"""Pack tokenised documents into training sequences of fixed length.

Each task streams its documents past a fixed number of open windows. A piece
goes into the fullest window that still has room for it; when none has, the
fullest window is closed and its place reused. At the end of a task the open
windows are merged, so a task leaves at most one sequence partly filled.
Nothing is shuffled, and memory does not grow with the input.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpulse.llm.words import slices

LENGTH = 1024
OPEN_WINDOWS = 256
SEPARATOR = 0
# Cuts between words of GPT-2's byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A document's id and number of ids, where the piece starts in it, and the piece's ids.
Piece = tuple[tuple[int, int], int, np.ndarray]


def load_encoding(path: str) -> tiktoken.Encoding:
    """Read a byte-level BPE vocabulary from a `tokenizers` JSON file.

    The ids are those that `tokenizers` gives, at several times its speed. The
    file's merges must be in the order of their ids, as in GPT-2's vocabulary.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    # Byte-level vocabularies write printable bytes as themselves and the others as U+0100 onwards.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): k for token, k in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Token ids of texts. Very long runs of white space overflow the fast library's word search; they go to the slower one."""

    def __init__(self, path: str):
        self.path, self.fast = path, load_encoding(path)

    @cached_property
    def slow(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            return self.slow.encode(text, add_special_tokens=False).ids


class Windows:
    """A bounded set of open sequences, each a list of pieces `(document, start, ids)`."""

    def __init__(self, length: int, most_open: int):
        self.length, self.most_open = length, most_open
        self.by_room: list[tuple[int, int]] = []
        self.held: dict[int, list[Piece]] = {}
        self.opened = 0

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece into the window it fits best; return a sequence that is full or had to be closed, if any."""
        size = len(piece[2])
        if size == self.length:
            return [piece]
        closed = None
        at = bisect_left(self.by_room, (size, -1))
        if at < len(self.by_room):
            room, window = self.by_room.pop(at)
            if room == size:
                return [*self.held.pop(window), piece]
        else:
            if len(self.by_room) == self.most_open:
                closed = self.held.pop(self.by_room.pop(0)[1])
            room, window = self.length, self.opened
            self.opened += 1
            self.held[window] = []
        self.held[window].append(piece)
        insort(self.by_room, (room - size, window))
        return closed

    def merged(self) -> Iterator[list[Piece]]:
        """Close all windows, moving and cutting pieces so that all sequences but the last are full."""
        sequence, room = [], self.length
        for row, start, ids in (piece for window in self.held.values() for piece in window):
            while len(ids):
                sequence.append((row, start, ids[:room]))
                start, ids, room = start + len(ids[:room]), ids[room:], room - len(ids[:room])
                if not room:
                    yield sequence
                    sequence, room = [], self.length
        if sequence:
            yield sequence
        self.by_room, self.held = [], {}


def _packed(path: str, length: int, most_open: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(sequences: list[list[Piece]], number: int) -> pa.RecordBatch:
        pieces = [(*piece[0], piece[1], piece[2], number + k) for k, sequence in enumerate(sequences) for piece in sequence]
        offsets = [at for sequence in sequences for at in np.cumsum([0, *(len(ids) for _, _, ids in sequence[:-1])]).tolist()]
        doc_id, total, start, ids, sequence_id = zip(*pieces) if pieces else [()] * 5
        columns = {
            "doc_id": pa.array(doc_id, pa.int64()),
            "start": pa.array(start, pa.int64()),
            "ids": pa.array([own.tobytes() for own in ids], pa.binary()),
            "doc_tokens": pa.array(total, pa.int64()),
            "sequence_id": pa.array(sequence_id, pa.int64()),
            "offset": pa.array(offsets, pa.int64()),
        }
        return pa.RecordBatch.from_pydict(columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path)
        windows = Windows(length, most_open)
        number = TaskContext.get().partitionId() << 33
        for batch in (part for whole in batches for part in slices(whole, "text")):
            done = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*encoder.encode(text or ""), SEPARATOR], "<u4")
                for start in range(0, len(ids), length):
                    piece = ((doc_id, len(ids)), start, ids[start : start + length])
                    if full := windows.place(piece):
                        done.append(full)
            yield rows(done, number)
            number += len(done)
        yield rows(list(windows.merged()), number)

    return pack


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Tokenise every document and lay its ids, then a separating 0, into sequences of `length` ids.

    `docs` needs `doc_id` and `text`; other columns are left aside. `tokenizer`
    is the path of a byte-level vocabulary on every executor, by default
    `byte_bpe_50k.json` in the folder that TOKENIZER_DIR names. Returns one row
    per piece: `doc_id`, `start` (the document's ids before the piece), `ids`
    (32-bit little-endian, unsigned), `doc_tokens` (all ids of the document),
    `sequence_id` and `offset` (the piece's place in its sequence). Sequences
    are gapless from 0 and at most `length` long.

    A null text counts as empty and leaves only the separator. Documents longer
    than a sequence are cut; shorter ones only when a task's last windows are merged.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _packed(path, length, open_windows), "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
