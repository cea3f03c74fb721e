"""Write web pages to WARC archives, read them back, and merge their captures into one ordered index.

Every archive file is a run of captures sorted by URL key and time. Pages with
the same content are stored once; later ones are `revisit` records that refer
to the first. Reading the archives gives sorted runs of index entries. The key
space is cut into ranges, and each range is merged from all runs by a loser
tree, so the index as a whole is in order of URL key, time and page.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.session import shared_folder

CAPTURES = (
    "run string, url_key string, captured_at string, page_id long, url string, payload_bytes long, "
    "payload_digest string, record_type string, refers_to long, payload string"
)
_END = "\r\n"
_KEY = ("url_key", "captured_at", "page_id")
# Index entries of one key range, which a task holds while it merges them.
RANGE_ENTRIES = 200_000


def _base32_sha1(text: Column) -> Column:
    """SHA-1 in base 32: each ten hexadecimal digits are eight digits of base 32, written with A-Z and 2-7."""
    digest = F.sha1(text)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _url_key(url: Column) -> Column:
    """Host names reversed, then the path, as in capture indexes: `org,example,www)/a?b`."""
    rest = F.regexp_replace(F.lower(url), "^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.regexp_extract(rest, "^[^/?:]*", 0)
    path = F.regexp_replace(rest, "^[^/?]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.when(path == "", "/").otherwise(path))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write one WARC record per page into gzipped archives under `folder`.

    `pages` needs `page_id`, `url`, `html` and `captured_at` (a timestamp). A null
    text is an empty payload, a null URL an empty one, a null time the epoch. Of pages with equal
    payloads of at least `least_bytes`, the one with the smallest id holds the
    payload. Pages without an id refer to others, but none refers to them.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
        F.date_format(F.coalesce("captured_at", F.timestamp_seconds(F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time"),
        html.alias("html"),
        _base32_sha1(html).alias("digest"),
    )
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first"))
    again = (F.octet_length("html") >= least_bytes) & F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    size = F.octet_length("html").cast("string")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "), size, F.lit(_END * 2))
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    refers = F.concat(
        F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{_END}WARC-Refers-To: <urn:page:"),
        F.col("first").cast("string"),
        F.lit(f">{_END}"),
    )
    record = F.concat(
        F.lit(f"WARC/1.1{_END}WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit(f"{_END}WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">{_END}WARC-Date: "), F.col("time"),
        F.lit(f"{_END}WARC-Target-URI: "), F.col("url"),
        F.lit(f"{_END}WARC-Payload-Digest: sha1:"), F.col("digest"), F.lit(_END),
        F.when(again, refers).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{_END}Content-Length: "), F.octet_length(block).cast("string"),
        F.lit(_END * 2), block,
    )
    sorted_runs = rows.join(first, "digest").sortWithinPartitions(_url_key(F.col("url")), "time", "page_id")
    # Two line ends close a record, so they serve the text writer as its separator.
    sorted_runs.select(record.alias("value")).write.option("lineSep", _END * 2).option("compression", "gzip").text(folder)


def _records(lines: Iterator[tuple[str, bytes]]) -> Iterator[tuple[str, dict[str, str], bytes]]:
    """File, headers and block of each record. The lines come in the files' order, without their ends."""
    for file, line in lines:
        if not line:
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{file}: a record begins with {line[:40]!r}")
        headers = {}
        for _, line in lines:
            if not line:
                break
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        parts, left = [], int(headers["Content-Length"]) + 2
        while left > 0:
            _, line = next(lines)
            parts.append(line)
            left -= len(line) + 2
        yield file, headers, b"\r\n".join(parts)


def _page(value: str | None) -> int | None:
    return int(value) if (value := (value or "").removeprefix("<urn:page:").removesuffix(">")) else None


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def lines() -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            yield from zip(batch.column("run").to_pylist(), batch.column("value").cast(pa.binary()).to_pylist())

    names = [part.split()[0] for part in CAPTURES.split(", ")]
    types = [pa.int64() if part.endswith("long") else pa.string() for part in CAPTURES.split(", ")]
    done, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(own, kind) for own, kind in zip(zip(*done), types)], names=names)

    for run, headers, block in _records(lines()):
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
        if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"{run}: the payload of {headers['WARC-Record-ID']} is damaged")
        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
        page, first = _page(headers["WARC-Record-ID"]), _page(headers.get("WARC-Refers-To"))
        text = payload.decode() if kind == "response" else None
        done.append((run, None, headers["WARC-Date"], page, headers["WARC-Target-URI"], length, digest, kind, first, text))
        size += len(block) + 200
        if size > 1 << 20:
            yield batch()
            done, size = [], 0
    if done:
        yield batch()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives under `folder`, in the order of each archive.

    Every payload is checked against its digest; a damaged record is an error.
    `payload_bytes` and `payload_digest` are those of the full payload, also for
    a revisit, whose `payload` is null.
    """
    lines = spark.read.option("lineSep", _END).text(folder).select("value", F.col("_metadata.file_name").alias("run"))
    return lines.mapInArrow(_entries, CAPTURES).withColumn("url_key", _url_key(F.col("url")))


class LoserTree:
    """Merge sorted runs: each inner node keeps the run that lost there, so the next row costs one path of comparisons."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * len(runs)
        for run in range(len(runs)):
            self._play(run)

    def _before(self, a: int, b: int) -> bool:
        """Whether run `a` comes first; a run that has ended comes last."""
        if a < 0 or b < 0:
            return a < 0
        return self.heads[b] is None or self.heads[a] is not None and self.heads[a] <= self.heads[b]

    def _play(self, run: int) -> None:
        """Let a run's new head play its way up; the winner is at place 0."""
        node = (run + len(self.runs)) // 2
        while node:
            if self._before(self.losers[node], run):
                self.losers[node], run = run, self.losers[node]
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (head := self.heads[winner := self.losers[0]]) is not None:
            yield head
            self.heads[winner] = next(self.runs[winner], None)
            self._play(winner)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one key range; its index entries are held in memory."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if not table:
        return
    keys = [table.column(k).to_pylist() for k in _KEY]
    places = zip(*keys[:2], [(page is not None, page or 0) for page in keys[2]], range(len(table)))
    runs = [iter(list(own)) for _, own in groupby(places, key=lambda place, run=table.column("run").to_pylist(): run[place[-1]])]
    yield from table.take(pa.array([place[-1] for place in LoserTree(runs)], pa.int64())).combine_chunks().to_batches()


def capture_index(captures: DataFrame, range_entries: int = RANGE_ENTRIES) -> DataFrame:
    """All captures in order of URL key, time and page, merged from the archives' sorted runs.

    The more captures there are, the more key ranges, so that each holds about `range_entries` at most.
    """
    shared_folder(captures.sparkSession)
    entries = captures.drop("payload").checkpoint()
    ranges = max(captures.sparkSession.sparkContext.defaultParallelism, -(-entries.count() // range_entries))
    return entries.repartitionByRange(ranges, *_KEY).sortWithinPartitions("run", *_KEY).mapInArrow(_merged, entries.schema)
