"""Find and remove passages of benchmark items in training documents.

The items' words form a generalised suffix automaton: a graph of every run of
words that occurs in any item. Documents stream through it word by word, and
the automaton always knows the longest run ending at the current word that an
item also has. A run of ten words or more is an overlap. Items are handled in
blocks of bounded size, one automaton at a time, so the item table may grow;
the documents are written to the shared folder between two blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.llm.words import ALPHANUMERIC_LOWER, find_words, slices, text_bytes, word_hashes
from fleetpulse.session import shared_folder

WINDOW = 10
BLOCK_CHARS = 2_000_000

_FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("overlaps", T.ArrayType(T.StructType([T.StructField(k, T.LongType()) for k in ("first", "last", "begin", "end")]))),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


class RunAutomaton:
    """A generalised suffix automaton over the words of several items.

    `window` is the least length of a run that counts; an item with fewer words
    counts only as a whole.
    """

    def __init__(self, items: dict[str, list[int]], window: int):
        self.steps: list[dict[int, int]] = [{}]
        self.suffix, self.length = [-1], [0]
        self.window = window
        for words in items.values():
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.items_at: dict[int, set[str]] = defaultdict(set)
        short_at: dict[int, list[tuple[int, str]]] = defaultdict(list)
        for item, words in items.items():
            for state, length in self.follow(words):
                if length >= window:
                    self.items_at[self.shortest(state)].add(item)
            if 0 < len(words) < window:
                short_at[state].append((len(words), item))
        self.short_from = {}
        for state in sorted(range(len(self.steps)), key=self.length.__getitem__):
            if found := short_at.get(state, []) + self.short_from.get(self.suffix[state], []):
                self.short_from[state] = found

    def _new(self, length: int, steps: dict[int, int], suffix: int) -> int:
        self.length.append(length)
        self.steps.append(steps)
        self.suffix.append(suffix)
        return len(self.steps) - 1

    def _extend(self, last: int, word: int) -> int:
        """Add one word after the run that `last` stands for; return the state of the longer run."""
        if word in self.steps[last]:
            return self._exact(last, word)
        new = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.suffix[last]
        if last >= 0:
            self.suffix[new] = self._exact(last, word)
        return new

    def _exact(self, state: int, word: int) -> int:
        """The state after `word` that ends runs no longer than one more than those of `state`; split off if need be."""
        after = self.steps[state][word]
        if self.length[after] == self.length[state] + 1:
            return after
        part = self._new(self.length[state] + 1, dict(self.steps[after]), self.suffix[after])
        self.suffix[after] = part
        while state >= 0 and self.steps[state].get(word) == after:
            self.steps[state][word] = part
            state = self.suffix[state]
        return part

    def shortest(self, state: int) -> int:
        """The state of the last `window` words of a longer run."""
        while self.length[self.suffix[state]] >= self.window:
            state = self.suffix[state]
        return state

    def follow(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and length of the longest run ending there that an item has."""
        steps, suffix, lengths = self.steps, self.suffix, self.length
        state = length = 0
        for word in words:
            after = steps[state].get(word)
            while after is None and state:
                state = suffix[state]
                length = lengths[state]
                after = steps[state].get(word)
            if after is not None:
                state, length = after, length + 1
            yield state, length


def _automaton(items: list[tuple[str, str]], window: int) -> tuple[RunAutomaton, np.ndarray, int]:
    """The automaton of a block of items, the hashes of its words in order, and the fewest words that count."""
    data, offsets = text_bytes(pa.array([text for _, text in items], pa.string()))
    words = find_words(data, offsets, ALPHANUMERIC_LOWER)
    known, numbers = np.unique(word_hashes(words, ALPHANUMERIC_LOWER), return_inverse=True)
    cut = np.split(numbers, words.first[1:-1])
    by_item: dict[str, list[int]] = {f"{k}\0{item}": own.tolist() for k, ((item, _), own) in enumerate(zip(items, cut)) if len(own)}
    return RunAutomaton(by_item, window), known, min([window, *map(len, by_item.values())])


def _scan(items, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known, fewest = _automaton(items.value, window)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            yield _scanned(batch, automaton, known, fewest)

    return scan


def _scanned(batch: pa.RecordBatch, automaton: RunAutomaton, known: np.ndarray, fewest: int) -> pa.RecordBatch:
    data, offsets = text_bytes(batch.column("text"))
    words = find_words(data, offsets, ALPHANUMERIC_LOWER)
    hashes = word_hashes(words, ALPHANUMERIC_LOWER)
    number = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    familiar = known[number] == hashes if len(known) else np.zeros(len(hashes), bool)
    # Only stretches of words that all occur in items can hold an overlap.
    joined = np.zeros(len(hashes) + 1, bool)
    joined[1:-1] = familiar[1:] & familiar[:-1]
    joined[words.first] = False
    begins = np.flatnonzero(familiar & ~joined[:-1])
    ends = np.flatnonzero(familiar & ~joined[1:]) + 1
    long = ends - begins >= fewest
    hit = np.zeros(len(hashes) + 1, np.int64)
    items = [set(own or ()) for own in batch.column("items").to_pylist()]
    text = np.searchsorted(words.first, begins[long], "right") - 1
    window, short_from = automaton.window, automaton.short_from
    for k, begin, end in zip(text.tolist(), begins[long].tolist(), ends[long].tolist()):
        for at, (state, length) in enumerate(automaton.follow(number[begin:end].tolist()), begin + 1):
            if length >= window:
                hit[at - length] += 1
                hit[at] -= 1
                items[k].update(x.partition("\0")[2] for x in automaton.items_at[automaton.shortest(state)])
            if state in short_from:
                for size, item in short_from[state]:
                    if size <= length:
                        hit[at - size] += 1
                        hit[at] -= 1
                        items[k].add(item.partition("\0")[2])
    before = batch.column("overlaps")
    if len(earlier := before.flatten()):
        rows = np.repeat(np.arange(len(before)), pc.list_value_length(before))
        np.add.at(hit, words.first[rows] + earlier.field("first").to_numpy(), 1)
        np.add.at(hit, words.first[rows] + earlier.field("last").to_numpy(), -1)
    covered = np.cumsum(hit)[:-1] > 0
    follows = np.zeros(len(covered) + 1, bool)
    follows[1:-1] = covered[1:] & covered[:-1]
    follows[words.first] = False
    first = np.flatnonzero(covered & ~follows[:-1])
    last = np.flatnonzero(covered & ~follows[1:]) + 1
    own = np.searchsorted(words.first, first, "right") - 1
    spans = pa.StructArray.from_arrays(
        [
            pa.array(x.astype(np.int64))
            for x in (first - words.first[own], last - words.first[own], words.starts[first] - offsets[own], words.ends[last - 1] - offsets[own])
        ],
        names=["first", "last", "begin", "end"],
    )
    found = {
        "n_words": pa.array(words.counts.astype(np.int64)),
        "overlaps": pa.ListArray.from_arrays(pa.array(np.searchsorted(own, np.arange(len(batch) + 1)).astype(np.int32)), spans),
        "items": pa.array([sorted(own) for own in items], pa.list_(pa.string())),
    }
    columns = [found.get(name, batch.column(k)) for k, name in enumerate(batch.schema.names)]
    return pa.RecordBatch.from_arrays(columns, names=batch.schema.names)


def _blocks(items: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of bounded text; the driver holds one block at a time."""
    block, chars = [], 0
    for item, text in items.toLocalIterator():
        if block and chars + len(text) > BLOCK_CHARS:
            yield block
            block, chars = [], 0
        block.append((item, text))
        chars += len(text)
    yield block


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to each document the runs of words it shares with benchmark items.

    `docs` needs `text`; `items` needs `item_id` and `text`. Words are runs of
    letters, digits and non-ASCII characters with A-Z as a-z. Added columns:
    `n_words`; `overlaps`, the covered runs as word numbers `first`..`last` and
    byte positions `begin`..`end` (ends exclusive), in order and apart;
    and `items`, the ids of the items found, as text. Columns of `docs` with
    these names are replaced; all others stay.

    An item of fewer than `window` words counts when it occurs whole. Null
    texts have no words. Items without an id are named by an empty text.
    """
    items = items.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("string"))
    docs = docs.drop(*_FOUND.names)
    schema = T.StructType(docs.schema.fields + _FOUND.fields)
    found = docs.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in _FOUND))
    earlier = None
    for block in _blocks(items):
        if earlier:
            shared_folder(docs.sparkSession)
            found = found.checkpoint()
            earlier.unpersist()
        earlier = docs.sparkSession.sparkContext.broadcast(block)
        found = found.mapInArrow(_scan(earlier, window), schema)
    return found


def n_hit() -> Column:
    """Number of words inside overlaps."""
    return F.aggregate("overlaps", F.lit(0).cast("long"), lambda total, run: total + run["last"] - run["first"])


def remove_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW, most_covered: float = 0.5) -> DataFrame:
    """Cut benchmark passages out of documents, and drop documents that are mostly such passages.

    Returns the columns of `docs`; a text without overlaps stays unchanged. A
    document goes when more than `most_covered` of its words lie in overlaps.
    """
    whole = F.col("text").cast("binary")
    count = F.size("overlaps")

    def piece(k: Column) -> Column:
        begin = F.coalesce(F.get("overlaps", k - 1)["end"], F.lit(0))
        end = F.coalesce(F.get("overlaps", k)["begin"], F.octet_length("text"))
        return F.substr(whole, (begin + 1).cast("int"), (end - begin).cast("int")).cast("string")

    rest = F.array_join(F.transform(F.sequence(F.lit(0), count), piece), "")
    others = F.struct(F.lit(0), *(F.col(f"`{name}`") for name in docs.columns if name != "text")).alias("others")
    found = find_overlaps(docs.select("text", others), items, window)
    return found.where((count == 0) | (n_hit() <= most_covered * F.col("n_words"))).select(
        *(F.when(count > 0, rest).otherwise(F.col("text")).alias(name) if name == "text" else F.col("others")[name].alias(name) for name in docs.columns)
    )
