"""Ranked search: the best documents of a whole corpus for each of a set of queries.

Documents are spread over tasks, and each task indexes them a shard at a time.
A term's posting list is cut into blocks of similar documents: the list's pivots
are a few of its own documents, and every other one joins the pivot that it is
most like. A block's summary holds, for each term, the most that any of its documents scores
for it. A query's score on the summary therefore bounds all scores in the block, and the
block is skipped only when that bound is below the worst score the query still needs. So nothing is lost.

All scores are whole numbers below 2^53, which floating-point sums keep exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.words import ALPHANUMERIC_LOWER, find_words, slices, text_bytes, word_hashes
from fleetpulse.session import new_run_folder

BEST = 50
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GROUP_TERMS = 1 << 12
# Cells of a shard's table of documents and terms, and the most documents in it.
SHARD_CELLS, SHARD_DOCS = 1 << 23, 1 << 11
PIVOTS, BLOCK_DOCS = 64, 32
_NO_ID = np.iinfo(np.int64).max


@dataclass
class Queries:
    """A group of queries: their ids, the terms of each as numbers into `terms`, and later the terms' weights."""

    ids: list
    own_terms: list[np.ndarray]
    terms: list[str]
    weights: np.ndarray | None = None


def query_groups(queries: DataFrame, most_terms: int = GROUP_TERMS) -> Iterator[Queries]:
    """The queries with a term, in groups of about `most_terms` different terms, so that one group is at hand at a time."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = queries.select("item_id", F.array_distinct(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("terms")).where(F.size("terms") > 0)
    ids, own, numbers = [], [], {}
    for row in rows.toLocalIterator():
        ids.append(row.item_id)
        own.append(np.array([numbers.setdefault(term, len(numbers)) for term in row.terms]))
        if len(numbers) >= most_terms:
            yield Queries(ids, own, list(numbers))
            ids, own, numbers = [], [], {}
    if ids:
        yield Queries(ids, own, list(numbers))


def _counted(terms: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: its number of terms, and which of `terms` it has how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = word_hashes(find_words(*text_bytes(pa.array(terms)), ALPHANUMERIC_LOWER), ALPHANUMERIC_LOWER)
        order = np.argsort(wanted)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words = find_words(*text_bytes(batch.column("text")), ALPHANUMERIC_LOWER)
            hashes = word_hashes(words, ALPHANUMERIC_LOWER)
            at = np.minimum(np.searchsorted(wanted, hashes, sorter=order), len(terms) - 1)
            hit = np.flatnonzero(wanted[order[at]] == hashes)
            cells, counts = np.unique(words.text_of()[hit] * len(terms) + order[at[hit]], return_counts=True)
            first = np.searchsorted(cells, np.arange(batch.num_rows + 1) * len(terms)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(first, pa.array(values.astype(np.int32))) for values in (cells % len(terms), counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts.astype(np.int64)), *lists], names=["doc_id", "n", "terms", "counts"])

    return count


class Search:
    """The best documents so far for each query of a group, over the shards added."""

    def __init__(self, queries: Queries, best: int):
        self.queries, self.best = queries, best
        self.found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in queries.ids]
        self.least = np.ones(len(queries.ids))
        self.asked_by = [[] for _ in queries.terms]
        for query, terms in enumerate(queries.own_terms):
            for term in terms.tolist():
                self.asked_by[term].append(query)
        self.scored = 0

    def blocks(self, docs: np.ndarray, likeness: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A posting list in the order of its blocks, and where each block begins."""
        own_pivots = np.flatnonzero(np.isin(pivots, docs, assume_unique=True))
        near = likeness[np.ix_(docs, own_pivots)] if len(own_pivots) else np.zeros((len(docs), 1), np.float32)
        nearest = near.argmax(axis=1)
        order = np.lexsort((-near.max(axis=1), nearest))
        nearest = nearest[order]
        edges = np.append(0, np.flatnonzero(np.diff(nearest)) + 1)
        size = np.diff(np.append(edges, len(docs)))
        return docs[order], np.concatenate([np.arange(begin, begin + n, BLOCK_DOCS) for begin, n in zip(edges.tolist(), size.tolist())])

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Search one shard; `scores` has a row for each document and a column for each term, without the terms' weights."""
        weights = self.queries.weights
        pivots = np.arange(0, len(ids), max(1, len(ids) // PIVOTS))
        lengths = np.maximum(np.sqrt((scores[pivots].astype(float) ** 2 @ weights)), 1)
        likeness = scores @ (scores[pivots] * weights / lengths[:, None]).T.astype(np.float32)
        seen = np.zeros((len(self.queries.ids), len(ids)), bool)
        # Terms of high weight first: they soon raise the score that a query still needs.
        for term in np.argsort(-weights, kind="stable").tolist():
            docs = np.flatnonzero(scores[:, term])
            if not len(docs):
                continue
            docs, begins = self.blocks(docs, likeness, pivots)
            asked = self.asked_by[term]
            used = np.unique(np.concatenate([self.queries.own_terms[query] for query in asked]))
            summary = np.maximum.reduceat(scores[np.ix_(docs, used)], begins, axis=0)
            sizes = np.diff(np.append(begins, len(docs)))
            for query in asked:
                own = self.queries.own_terms[query]
                bounds = summary[:, np.searchsorted(used, own)] @ weights[own]
                near = docs[np.repeat(bounds >= self.least[query], sizes)]
                near = near[~seen[query, near]]
                if len(near):
                    seen[query, near] = True
                    self.scored += len(near)
                    self._keep(query, ids[near], scores[np.ix_(near, own)] @ weights[own])

    def _keep(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least[query]
        if good.any():
            scores, ids = np.append(self.found[query][0], scores[good]), np.append(self.found[query][1], ids[good])
            first = np.lexsort((ids, -scores))[: self.best]
            self.found[query] = (scores[first], ids[first])
            if len(first) == self.best:
                self.least[query] = scores[first[-1]]


def term_scores(counts: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """How much a term counts in documents that have it so often and so many terms in all; below a million."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * (50 + 50 * lengths * n_docs // n_terms))


def _searched(queries: Queries, n_docs: int, n_terms: int, best: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, width = Search(queries, best), len(queries.terms)
        most = max(1, min(SHARD_DOCS, SHARD_CELLS // width))
        for batch in (whole.slice(at, most) for whole in batches for at in range(0, whole.num_rows, most)):
            ids, lengths = (batch.column(name).fill_null(_NO_ID).to_numpy() for name in ("doc_id", "n"))
            own = np.diff(batch.column("terms").offsets.to_numpy())
            terms, counts = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
            scores = np.zeros((len(ids), width), np.float32)
            scores[np.repeat(np.arange(len(ids)), own), terms] = term_scores(counts, np.repeat(lengths, own), n_docs, n_terms)
            state.add(ids, scores)
        for number, (scores, ids) in enumerate(state.found):
            columns = [np.full(len(ids), number), scores.astype(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([queries.ids[number]] * len(ids), pa.int64()), *map(pa.array, columns), pa.array(ids, mask=ids == _NO_ID)], names=["item_id", "query", "score", "doc_id"]
            )

    return search


def search_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The `best` documents for each query: `item_id`, `rank` from 1, `doc_id` and `score`.

    `docs` needs `doc_id` and `text`, `queries` `item_id` and `text`; other
    columns are left aside. Terms are runs of letters, digits and characters beyond
    ASCII, with A-Z in lower case. A query's score is the sum, over its different terms, of the term's weight
    (more for rare terms) times how often the document has it (ever less for each repeat, and less in long documents).

    Only documents that score above 0 are returned; equal scores rank by ascending `doc_id`,
    null last. Null texts have no terms. A repeated query is answered each time.

    Each group of queries (see `query_groups`) takes one pass over the texts. What it needs to know of the
    documents is written to the shared folder.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "search")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for group, asked in enumerate(query_groups(queries.select(F.col("item_id").cast("long"), "text"))):
        texts.mapInArrow(_counted(asked.terms), "doc_id long, n long, terms array<int>, counts array<int>").write.parquet(f"{folder}/{group}")
        counted = spark.read.parquet(f"{folder}/{group}").where("n > 0")
        n_docs, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            continue
        having = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        asked.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having.get(term, 0) + 1))) for term in range(len(asked.terms))], float)
        found = counted.mapInArrow(_searched(asked, n_docs, n_terms, best), "item_id long, query long, score long, doc_id long")
        # Each task has its own best. They are sifted in parts first, so that no task ranks all of a query's.
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        for keys in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["query"]):
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
        ranked = ranked.union(found.select("item_id", "rank", "doc_id", "score"))
    return ranked
