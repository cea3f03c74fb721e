"""Keep documents of good quality: fixed rules, then a classifier trained on labelled rows.

The rules reject very short texts and texts that mostly repeat themselves. The
classifier is a logistic regression over hashed words, word pairs and character
triples. It learns from a bounded sample of labelled documents; its
calibrated probability of good quality is held against a fixed threshold.

A few words make a text toxic, however long it is, so a mean over all words
would hide them. From the same documents each word gets the odds that a text
with it is toxic, and a text is judged by its two worst words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.llm.linear import LinearModel, Part, feature_shares, train
from fleetpulse.llm.words import ALPHANUMERIC_LOWER, LINES, SPACED, Words, find_words, per_text, scrambled, slices, text_bytes, window_hashes, window_starts, word_hashes

SAMPLE_ROWS = 2000
THRESHOLD = 0.2
MOST_TOXIC = 0.9
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

# How many texts with the average share of toxic ones each word's own texts are counted with.
_PRIOR_TEXTS = 5
_BITS = 17
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT = T.StructType(
    [T.StructField(name, T.LongType()) for name in _COUNTS]
    + [T.StructField("base_failed", T.BooleanType()), T.StructField("quality", T.DoubleType()), T.StructField("toxic", T.DoubleType()), T.StructField("kept", T.BooleanType())]
)


@dataclass
class ToxicWords:
    """Hashes of words, sorted, with how much each raises the log odds that a text is toxic over the `usual` ones."""

    words: np.ndarray
    raises: np.ndarray
    usual: float

    def probabilities(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """For each text, the chance that it is toxic by its two worst words."""
        size = max(len(self.words), 1)
        at = np.minimum(np.searchsorted(self.words, hashes), size - 1)
        found = np.flatnonzero(self.words[at] == hashes) if len(self.words) else np.zeros(0, int)
        text, word = np.divmod(np.unique((np.searchsorted(first, found, "right") - 1) * size + at[found]), size)
        order = np.lexsort((-self.raises[word], text))
        text, word = text[order], word[order]
        worst = np.arange(len(text)) - np.searchsorted(text, text) < 2
        raised = np.bincount(text[worst], self.raises[word[worst]], len(first) - 1)
        return 1 / (1 + np.exp(-self.usual - raised))


def _toxic_words(texts: list[np.ndarray], labels: list[int | None]) -> ToxicWords | None:
    known = [(text, label) for text, label in zip(texts, labels) if label is not None]
    if len({label for _, label in known}) < 2:
        return None
    usual = sum(label for _, label in known) / len(known)
    words, at = np.unique(np.concatenate([text for text, _ in known]), return_inverse=True)
    toxic = np.bincount(at, np.repeat([label for _, label in known], [len(text) for text, _ in known]), len(words))
    shares = (toxic + _PRIOR_TEXTS * usual) / (np.bincount(at, minlength=len(words)) + _PRIOR_TEXTS)
    odds = float(np.log(usual / (1 - usual)))
    raises = np.log(shares / (1 - shares)) - odds
    return ToxicWords(words[raises > 0.5], raises[raises > 0.5], odds)


def _plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words without case and punctuation, and where the texts begin in them."""
    words = find_words(data, offsets, ALPHANUMERIC_LOWER)
    return word_hashes(words, ALPHANUMERIC_LOWER), words.first


def _features(data: np.ndarray, offsets: np.ndarray, words: Words, hashes: np.ndarray) -> list[Part]:
    """Hashed words, word pairs and character triples, each with where the texts begin in it."""
    top = np.uint64(64 - _BITS)
    pairs = window_starts(words, 2)
    triples = np.zeros(max(len(data) - 2, 0), np.uint64)
    for k in range(3):
        triples |= data[k : len(triples) + k].astype(np.uint64) << np.uint64(8 * k)
    return [
        ((hashes >> top).astype(np.int64), words.first),
        ((window_hashes(hashes, 2)[pairs] >> top).astype(np.int64) + (1 << _BITS), np.searchsorted(pairs, words.first)),
        # A triple that reaches into the next text counts for the text it begins in.
        ((scrambled(triples) >> top).astype(np.int64) + (2 << _BITS), np.minimum(offsets, len(triples))),
    ]


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, Words, np.ndarray]:
    data, offsets = text_bytes(batch.column("text"))
    words = find_words(data, offsets, SPACED)
    return data, offsets, words, word_hashes(words, SPACED)


def _sampled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, "text")):
        data, offsets, words, hashes = _read(batch)
        texts = feature_shares(_features(data, offsets, words, hashes))
        plain, first = _plain_words(data, offsets)
        own = pa.array([np.unique(plain[begin:end]).tobytes() for begin, end in zip(first, first[1:])], pa.binary())
        cells = pa.array([own.astype(np.int32).tobytes() for own, _ in texts], pa.binary())
        shares = pa.array([share.astype(np.float32).tobytes() for _, share in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("good"), batch.column("toxic"), cells, shares, own], names=["good", "toxic", "cells", "shares", "words"])


def _quality_model(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[int | None]) -> LinearModel | None:
    known = [k for k, label in enumerate(labels) if label is not None]
    truth = np.array([labels[k] for k in known], int)
    return train([texts[k] for k in known], truth, 3 << _BITS, 2) if len(set(truth.tolist())) == 2 else None


def train_quality_models(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[LinearModel | None, ToxicWords | None]:
    """Learn good quality and toxicity from at most `sample_rows` labelled documents (the bound of what reaches the driver).

    `labels` has `doc_id`, `quality` and, if known, `toxic` (0 or 1). The sample takes the rows with
    the smallest hashes of their id, so it is the same at every run. Either is
    None when its labels do not show both classes.
    """
    toxic = F.max("toxic" if "toxic" in labels.columns else F.lit(None)).cast("long").alias("toxic")
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("long").alias("good"), toxic).where("good is not null or toxic is not null")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = (
        docs.where("text is not null")
        .select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("good", "toxic", "text")
        .mapInArrow(_sampled_features, "good long, toxic long, cells binary, shares binary, words binary")
        .collect()
    )
    texts = [(np.frombuffer(row.cells, np.int32), np.frombuffer(row.shares, np.float32)) for row in rows]
    words = [np.frombuffer(row.words, np.uint64) for row in rows]
    return _quality_model(texts, [row.good for row in rows]), _toxic_words(words, [row.toxic for row in rows])


def _repeated(words: Words, hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Whether each word lies in a window of `size` words that its text has twice or more."""
    starts = window_starts(words, size)
    text = words.text_of()[starts].astype(np.uint64)
    keys = scrambled(window_hashes(hashes, size)[starts] + scrambled(text + np.uint64(1)))
    order = np.sort(keys)
    twice = order[1:][order[1:] == order[:-1]]
    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(twice):
        found = starts[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
        np.add.at(covered, found, 1)
        np.add.at(covered, found + size, -1)
    return np.cumsum(covered)[:-1] > 0


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
    """Per text, its lines with a word that equal an earlier line."""
    lines = find_words(data, offsets, LINES)
    full = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    text = lines.text_of()[full]
    keys = scrambled(word_hashes(lines, LINES)[full] + scrambled(text.astype(np.uint64) + np.uint64(1)))
    _, first = np.unique(keys, return_index=True)
    size = len(offsets) - 1
    return np.bincount(text, minlength=size) - np.bincount(text[first], minlength=size)


def _scored(good: LinearModel | None, bad: ToxicWords | None, threshold: float, most_toxic: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            data, offsets, words, hashes = _read(batch)
            counts = words.counts
            spaces = per_text(~SPACED.inside[data], offsets)
            chars = per_text((data & 0xC0) != 0x80, offsets)
            repeated = per_text(_repeated(words, hashes), words.first)
            failed = (counts < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * counts)
            quality = good.probabilities(_features(data, offsets, words, hashes))[:, 1] if good else np.ones(len(batch))
            toxic = bad.probabilities(*_plain_words(data, offsets)) if bad else np.zeros(len(batch))
            is_symbol = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
            values = [
                counts, chars - spaces, per_text(is_symbol[data], offsets), _repeated_lines(data, offsets, words), repeated,
                failed, quality, toxic, ~failed & (quality >= threshold) & (toxic <= most_toxic),
            ]
            arrays = [pa.array(v.astype(np.int64) if v.dtype.kind in "iu" else v) for v in values]
            own = [batch.column(k) for k in range(batch.num_columns)]
            yield pa.RecordBatch.from_arrays(own + arrays, names=batch.schema.names + _RESULT.names)

    return score


def judge_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, most_toxic: float = MOST_TOXIC) -> DataFrame:
    """Add to each document its text statistics, `quality`, `toxic` and whether it is `kept`.

    `docs` needs `doc_id` and `text`, `labels` needs `doc_id` and `quality` and may have `toxic`.
    Words are runs of characters other than ASCII white space. Added columns:
    `n_words`, `word_chars` (characters in words), `n_symbols`, `n_dup_lines`
    (lines with a word that equal an earlier one), `n_repeat_words` (words in
    runs of five that occur twice or more), `base_failed` (under ten words, or
    over a fifth of them repeated), `quality` (the calibrated probability that
    the text is good), `toxic` (the probability that it is toxic) and `kept`. Columns of `docs` with these names are
    replaced.

    A null text has no words, so it is not kept. Without labels of both
    classes `quality` is 1 or `toxic` is 0, and without either only the rules decide.
    """
    good, bad = train_quality_models(docs, labels)
    docs = docs.drop(*_RESULT.names)
    return docs.mapInArrow(_scored(good, bad, threshold, most_toxic), T.StructType(docs.schema.fields + _RESULT.fields))
