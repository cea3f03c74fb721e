"""Group documents whose five-word shingles mostly agree.

1. Each document gets 120 minima of universal hashes over its shingles.
   Documents with the same set of shingles become one from here on.
2. The minima form 24 bands of five. Documents that agree in a band are
   candidates; each is held against the smallest and the largest id of its
   band only, so a group of a million copies gives two million pairs.
3. A pair counts after its signatures and then its full sets of shingles agree.
   Links are joined to components by large-star and small-star steps.
4. Bands whose members are still in several components are compared in blocks,
   members of one component never with each other. No link is left out.

Two documents miss each other in all bands in about one case in a million at a
similarity of 0.85, and in 7 of 100,000 at 0.8.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.components import connected_components
from fleetpulse.llm.words import SPACED_LOWER, find_words, scrambled, slices, text_bytes, window_hashes, word_hashes
from fleetpulse.session import shared_folder

SHINGLE = 5
BANDS, ROWS = 24, 5
LEAST_PERCENT = 80
BLOCK = 500

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, (2, BANDS * ROWS, 1), dtype=np.uint64) | np.uint64(1)
# Six standard errors of the share of equal minima, at a similarity of 0.8.
_SLACK = 0.22


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets, SPACED_LOWER)
    hashes = word_hashes(words, SPACED_LOWER)
    shingles = window_hashes(hashes, SHINGLE)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= SHINGLE:
            yield np.unique(shingles[a : b - SHINGLE + 1])
        else:
            yield window_hashes(hashes[a:b], b - a) if b > a else hashes[:0]


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash over the shingles."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[at : at + 2048] * _FACTORS[0] + _FACTORS[1]).min(axis=1), out=least)
    return least


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = scrambled(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in (part for whole in batches for part in slices(whole, "text")):
        counts, sets, bands, signatures = [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            least = _minima(shingles)
            keys = numbers.copy()
            for row in least.reshape(BANDS, ROWS).T:
                keys = scrambled(keys * np.uint64(31) + row)
            counts.append(len(shingles))
            sets.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            bands.append(keys.view(np.int64))
            signatures.append((least >> np.uint64(32)).astype(np.uint8).tobytes())
        columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(sets, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "shingle_set", "bands", "signature"])


def _alike(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text_a")):
            a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(len(batch), -1) for k in ("signature_a", "signature_b"))
            batch = batch.filter(pa.array((a == b).mean(axis=1) >= percent / 100 - _SLACK))
            linked = [_linked(own, other, percent) for own, other in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b")))]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return check


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs `a`, `b` whose full sets of shingles are similar enough."""
    sides = [texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}"), F.col("signature").alias(f"signature_{k}")) for k in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(_alike(percent), "a long, b long")


def _linked(own: np.ndarray, other: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(own, other, assume_unique=True))
    return 100 * common >= percent * (len(own) + len(other) - common)


def _across(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links between components, among the members of one block of a band or of two.

    A pair is compared only in the first band it shares, and only while its
    components are still apart, so a block returns fewer links than it has rows.
    """

    def compare(rows: pa.Table) -> pa.Table:
        ids, component, block, low, high, band = (rows.column(k).to_numpy() for k in ("doc_id", "component", "block", "low", "high", "band"))
        signatures = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
        bands = rows.column("bands").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        sets = list(shingle_sets(rows.column("text").combine_chunks()))
        joined = component.copy()
        links = []
        for k in range(len(ids)):
            at = np.flatnonzero((component > component[k]) & ((low[0] == high[0]) | (block != block[k])))
            at = at[(signatures[at] == signatures[k]).mean(axis=1) >= percent / 100 - _SLACK]
            at = at[bands[k][(bands[at] == bands[k]).argmax(axis=1)] == band[0]]
            for other in at.tolist():
                if joined[other] != joined[k] and _linked(sets[k], sets[other], percent):
                    joined[joined == joined[other]] = joined[k]
                    links.append((ids[k], ids[other]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return compare


def _left_over(members: DataFrame, components: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links inside bands that were not fully compared and still span several components."""
    placed = members.join(components, members.doc_id == components.node, "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    open_bands = placed.groupBy("band").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    open_bands = open_bands.where("n > 3 and low < high").select("band", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = placed.join(open_bands, "band").withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "component", "doc_id")
    return dealt.join(texts, "doc_id").groupBy("band", "low", "high").applyInArrow(_across(percent), "a long, b long")


def group_near_duplicates(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Add to each document's id its number of shingles and the group of near copies it is in.

    `docs` needs `doc_id` (a whole number) and `text`; other columns are left
    aside. Words are split at ASCII white space, with A-Z as a-z. Two documents
    are linked when their common shingles are at least `least_percent` of all
    their shingles. Returns one row per input row: `doc_id`, `n_shingles`,
    `component_id` (the smallest id reachable over links) and `kept` (whether
    that is the document itself).

    Texts without words, null ones included, are linked with nothing. So are
    rows without an id; their `component_id` is null and they are kept. Rows that share an
    id count as one document in every group that one of them is in.
    """
    shared_folder(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = docs.mapInArrow(_signed, "doc_id long, n_shingles long, shingle_set binary, bands array<long>, signature binary").checkpoint()
    full = signed.where("doc_id is not null and n_shingles > 0")
    same = full.groupBy("shingle_set").agg(F.min("doc_id").alias("first"))
    copies = full.join(same, "shingle_set").where("doc_id > first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    distinct = full.join(same.withColumnRenamed("first", "doc_id"), ["shingle_set", "doc_id"])

    bands = distinct.select("doc_id", F.explode("bands").alias("band"))
    crowded = bands.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    members = bands.join(crowded, "band").checkpoint()
    candidates = distinct.join(members.select("doc_id").distinct(), "doc_id").select("doc_id", "signature", "bands")
    texts = docs.join(candidates, "doc_id").checkpoint()
    pairs = members.select(F.explode(F.array("low", "high")).alias("a"), F.col("doc_id").alias("b")).where("a != b")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = _confirmed(pairs, texts, least_percent).checkpoint()
    components = connected_components(links)
    more = _left_over(members, components, texts, least_percent)
    components = connected_components(links.union(more).union(copies))
    return signed.join(components, signed.doc_id == components.node, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
