"""Archives give back every page, and the index is in order."""

import base64
import gzip
import hashlib
import random
from datetime import datetime
from pathlib import Path

from fleetpulse.llm.web_archive import LoserTree, capture_index, read_archives, write_archives

TRAPS = ["", None, "a\r\n\r\nb", "\r\n", "WARC/1.1\r\nWARC-Type: response\r\n\r\n", "ends with\r\n\r\n", "é\n漢\r", "x" * 70000, "\r\n\r\n\r\n"]


def test_round_trip(spark, odd, tmp_path):
    stored = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    rows = stored + [(5000 - k, f"http://www.x{k % 3}.org/a?b", html) for k, html in enumerate(TRAPS * 2)]
    rows = [(*r, datetime(2024, 1, 1 + k % 20), "x") for k, r in enumerate(rows)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, captured_at timestamp, payload string").repartition(6)
    write_archives(pages, f"{tmp_path}/archives")
    captures = read_archives(spark, f"{tmp_path}/archives")
    first = {}
    for page_id, _, html, *_ in rows:
        first[html or ""] = min(page_id, first.get(html or "", page_id))
    expected = {}
    for page_id, url, html, *_ in rows:
        data = (html or "").encode()
        again = first[html or ""] != page_id
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected[page_id] = (url or "", len(data), digest, "revisit" if again else "response", first[html or ""] if again else None, None if again else html or "")
    assert {r.page_id: (r.url, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload) for r in captures.collect()} == expected
    index = [(r.url_key, r.captured_at, r.page_id) for r in capture_index(captures, range_entries=2).collect()]
    assert index == sorted(index)
    assert len(index) == len(rows)
    assert ("org,x1,www)/a?b" in {key for key, _, _ in index})
    one = gzip.open(next(Path(f"{tmp_path}/archives").glob("*.gz"))).read()
    assert one.startswith(b"WARC/1.1\r\nWARC-Type: re") and one.endswith(b"\r\n\r\n")


def test_small_payloads_and_missing_values(spark, tmp_path):
    rows = [(None, None, "same text", None), (4, "u", "same text", None), (2, "u", "same text", None), (1, "u", "ab", None), (3, "u", "ab", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, captured_at timestamp")
    write_archives(pages, f"{tmp_path}/a", least_bytes=3)
    got = {(r.page_id, r.record_type, r.refers_to) for r in read_archives(spark, f"{tmp_path}/a").collect()}
    assert got == {(None, "revisit", 2), (4, "revisit", 2), (2, "response", None), (1, "response", None), (3, "response", None)}
    write_archives(pages.limit(0), f"{tmp_path}/b")
    assert capture_index(read_archives(spark, f"{tmp_path}/b")).collect() == []


def test_loser_tree_merges_sorted_runs():
    rng = random.Random(6)
    for k in range(12):
        runs = [sorted((rng.randrange(9),) for _ in range(rng.randrange(7))) for _ in range(k)]
        assert list(LoserTree([iter(run) for run in runs])) == sorted(row for run in runs for row in run)
