"""Fingerprints that stay alike when a text is edited.

All texts are read by the same random walk. Each step of the walk shows the
text's current place, then moves on by one character or stays, as a shared table of random
bits says for this step and character. Two texts walk in step until they
differ; after an insertion or deletion, the walks soon meet again by chance and
stay together. So the edit distance of two texts turns into the number of steps at which they show
different things, and that can be estimated from a few steps.

A fingerprint holds what a text shows at fixed steps: every step at first, then
ever sparser, `PER_OCTAVE` steps between each power of two and the next. It
grows with the logarithm of the text's length, and texts of any length can be compared.
"""

from __future__ import annotations

import zlib
from functools import cache
from itertools import accumulate
from operator import getitem, itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType

from fleetpulse.llm.components import connected_components
from fleetpulse.session import shared_folder

PER_OCTAVE = 48
GRAM = 4
BANDS, BAND_SIZE = 12, 6
LEAST_LIKENESS = 0.8

# Step numbers modulo the period fit into a byte.
_PERIOD = 256
_BLOCK = 1 << 20
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


@cache
def _table() -> list[list]:
    """For each step of the walk, a list that gives, for each byte, the list of the step at which the walk leaves it.

    The last entry of each list is its own number. Random bits repeat after `_PERIOD` steps.
    """
    moves = np.random.default_rng(12).integers(0, 2, (_PERIOD, 256), dtype=bool)
    leaves = np.zeros((2 * _PERIOD + 1, 256), np.int64)
    for step in range(2 * _PERIOD - 1, -1, -1):
        leaves[step] = np.where(moves[step % _PERIOD], step + 1, leaves[step + 1])
    rows = [[] for _ in range(_PERIOD)]
    for number, row in enumerate(rows):
        row.extend(rows[step] for step in (leaves[number] % _PERIOD).tolist())
        row.append(number)
    return rows


@cache
def _samples() -> tuple[np.ndarray, np.ndarray]:
    """The steps that fingerprints show, ascending, and how many steps each one stands for."""
    rng, steps, weights = np.random.default_rng(7), [np.arange(64)], [np.ones(64)]
    for octave in range(6, 40):
        width = 1 << octave
        stride = width // PER_OCTAVE
        steps.append(width + np.arange(PER_OCTAVE) * stride + rng.integers(0, stride, PER_OCTAVE))
        weights.append(np.full(PER_OCTAVE, width / PER_OCTAVE))
    return np.concatenate(steps), np.concatenate(weights)


def fingerprint_of(text: str) -> str:
    """One hexadecimal digit for each sampled step that the walk over the text reaches."""
    data, rows, (samples, _) = text.encode(), _table(), _samples()
    places, row, begun = [], rows[0], 0
    for at in range(0, len(data), _BLOCK):
        part = data[at : at + _BLOCK]
        walked = np.frombuffer(bytes(map(itemgetter(256), accumulate(part, getitem, initial=row))), np.uint8)
        row = rows[walked[-1]]
        steps = np.full(len(walked), begun)
        steps[1:] += np.cumsum((walked[1:] - walked[:-1] - np.uint8(1)).astype(np.int64) + 1)
        reached = samples[np.searchsorted(samples, begun) : np.searchsorted(samples, steps[-1])]
        places.append(at + np.searchsorted(steps, reached, "right") - 1)
        begun = steps[-1]
    if not places:
        return ""
    places = np.concatenate(places)
    shown = np.frombuffer(data + bytes(GRAM), np.uint8)
    grams = sum(shown[places + k].astype(np.uint64) << np.uint64(8 * k) for k in range(GRAM))
    return _HEX[(grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(60)].tobytes().decode()


def likeness_of(a: str, b: str) -> float:
    """The share of steps at which two texts show the same, 0 for what chance alone gives, 1 for equal fingerprints."""
    if a == b:
        return 1.0
    short, long = sorted(map(len, (a, b)))
    if not short:
        return 0.0
    weights = _samples()[1]
    same = np.frombuffer(a.encode(), np.uint8)[:short] == np.frombuffer(b.encode(), np.uint8)[:short]
    share = weights[:short][same].sum() / weights[:long].sum()
    return max(0.0, float(share * 16 - 1) / 15)


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text; a null text counts as empty and has an empty one."""
    return pa.array([fingerprint_of(text.as_py() or "") for text in texts], pa.string())


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """How alike two fingerprints are, from 0 to 1; null counts as the fingerprint of an empty text."""
    return pd.Series([likeness_of(x or "", y or "") for x, y in zip(a, b)], dtype=float)


@cache
def _picks(digits: int) -> np.ndarray:
    """Which of so many digits each band takes."""
    rng = np.random.default_rng(digits)
    return np.stack([rng.choice(digits, BAND_SIZE, replace=False) for _ in range(BANDS)])


def bands_of(own: str) -> list[int]:
    """Keys that near copies probably share, each made of a few digits from the latest whole octaves.

    A text a little over a power of two long also gets the keys of one a little under it.
    """
    octave, past = divmod(len(own) - 64, PER_OCTAVE)
    if octave < 0:
        return [zlib.crc32(own.encode()) << 6 | 63]
    keys = []
    for scale in range(octave - (octave > 0 and past < PER_OCTAVE // 3), octave + 1):
        end = 64 + scale * PER_OCTAVE
        digits = np.frombuffer(own.encode(), np.uint8)[max(0, end - 2 * PER_OCTAVE) : end]
        keys += [(int.from_bytes(picked.tobytes()) << 4 | band) << 6 | scale for band, picked in enumerate(digits[_picks(len(digits))])]
    return keys


@F.arrow_udf(ArrayType(LongType()))
def bands(fingerprints: pa.Array) -> pa.Array:
    """The keys under which near copies of each fingerprint's text are looked for."""
    return pa.array([bands_of(own or "") for own in fingerprints.to_pylist()], pa.list_(pa.int64()))


def group_near_copies(prints: DataFrame, least: float = LEAST_LIKENESS) -> DataFrame:
    """`doc_id` and `group_id`, the smallest id among the near copies of each document, itself included.

    `prints` needs `doc_id` and `fingerprint`. Equal fingerprints count as one.
    Different ones that share a band are candidates: each is compared with the
    first and the last of the band, and linked if their likeness is at least `least`. Groups are what the
    links connect. Near copies share a band with a probability that rises with
    their likeness: 97 of 100 at 0.8, nearly all at 0.9.
    """
    shared_folder(prints.sparkSession)
    rows = prints.select("doc_id", F.coalesce("fingerprint", F.lit("")).alias("fingerprint")).withColumn("text", F.xxhash64("fingerprint"))
    texts = rows.groupBy("text").agg(F.first("fingerprint").alias("fingerprint"), F.min("doc_id").alias("first_id")).checkpoint()
    banded = texts.where("fingerprint != ''").select("text", F.explode(bands("fingerprint")).alias("band"))
    ends = banded.groupBy("band").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low < high")
    pairs = banded.join(ends, "band").select("text", F.explode(F.array("low", "high")).alias("other")).where("text != other").distinct()
    own, other = texts.select("text", "fingerprint"), texts.select(F.col("text").alias("other"), F.col("fingerprint").alias("other_print"))
    links = pairs.join(own, "text").join(other, "other").where(likeness("fingerprint", "other_print") >= least).select("text", "other")
    joined = texts.join(connected_components(links), F.col("text") == F.col("node"), "left").select("text", "first_id", F.coalesce("component", "text").alias("component"))
    groups = joined.groupBy("component").agg(F.min("first_id").alias("group_id"))
    return rows.select("doc_id", "text").join(joined.join(groups, "component").select("text", "group_id"), "text").select("doc_id", "group_id")
