"""Words of many texts at once, as NumPy arrays over the texts' UTF-8 bytes.

The operators of this package cut texts into words by small sets of ASCII
separators. Working on the bytes of a whole Arrow column finds the words of
thousands of texts with a few array operations and never copies a text.
A word, line or window of words is known by a 64-bit hash of its content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BLOCK = 1 << 18
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordRule:
    """Which bytes separate words, and whether A-Z counts as a-z."""

    def __init__(self, separators: bytes, fold_case: bool = False):
        self.inside = np.ones(256, bool)
        self.inside[np.frombuffer(separators, np.uint8)] = False
        self.fold_case = fold_case

    def codes(self, seed: int) -> np.ndarray:
        """A random 64-bit number for each byte value."""
        codes = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)
        if self.fold_case:
            codes[65:91] = codes[97:123]
        return codes


SPACED = WordRule(b" \t\n\x0b\x0c\r")
SPACED_LOWER = WordRule(b" \t\n\x0b\x0c\r", fold_case=True)
ALPHANUMERIC_LOWER = WordRule(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)
LINES = WordRule(b"\n")


@dataclass
class Words:
    """Words of a run of texts: byte ranges, and the first word of each text (one more at the end)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each text begins (one more at the end); null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Words:
    """All words of the texts; no word reaches over the end of a text."""
    inside = rule.inside[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    before[edges] = False
    after = np.empty_like(inside)
    after[-1:], after[:-1] = False, inside[1:]
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (1 << 64) - 1, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_BASE = 0xD1342543DE82EF95
_UP = powers(_BASE, _BLOCK + 1)
_DOWN = powers(pow(_BASE, -1, 1 << 64), _BLOCK + 1)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit numbers over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(words: Words, rule: WordRule, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of each word. Blocks of words keep the working arrays small."""
    codes, out = rule.codes(seed), np.empty(len(words.starts), np.uint64)
    at = 0
    while at < len(out):
        begin = words.starts[at]
        stop = max(at + 1, int(np.searchsorted(words.ends, begin + _BLOCK, "right")))
        size = int(words.ends[stop - 1] - begin)
        up, down = (_UP, _DOWN) if size <= _BLOCK else (powers(_BASE, size + 1), _DOWN)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[words.data[begin : begin + size]] * up[:size], out=sums[1:])
        lo, hi = words.starts[at:stop] - begin, words.ends[at:stop] - begin
        out[at:stop] = (sums[hi] - sums[lo]) * down[lo]
        at = stop
    return scrambled(out)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of `size` consecutive words, one for every word that can begin one.

    Windows are taken over the whole array; the caller leaves out those that
    reach from one text into the next (see `window_starts`).
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(_BASE)
        out += hashes[k : k + n]
    return scrambled(out)


def window_starts(words: Words, size: int) -> np.ndarray:
    """Numbers of the words at which a window of `size` words of one text begins."""
    room = np.repeat(words.first[1:], words.counts) - np.arange(len(words.starts))
    return np.flatnonzero(room >= size)


def slices(batch: pa.RecordBatch, text: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most so many bytes of text, or one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    begin, held = 0, 0
    for k, length in enumerate(lengths.tolist()):
        if held and held + length > most_bytes:
            yield batch.slice(begin, k - begin)
            begin, held = k, 0
        held += length
    if begin < len(lengths):
        yield batch.slice(begin)


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of `flags` within each text, given where the texts begin in it."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[first])
