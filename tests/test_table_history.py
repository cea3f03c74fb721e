"""Versions of serving-table rows against applying the changelog record by record."""

import pytest

from fleetpulse.operators import changelog as cl
from fleetpulse.plans import serving_jobs
from fleetpulse.schemas import SERVING_COLUMNS
from fleetpulse.sources import tables
from support import assert_same_rows, spark_rows

NUMBERS = {"latitude", "longitude", "nextstopdistance"}


def same(a, b):
    def number(text):
        try:
            return float(text)
        except (TypeError, ValueError):
            return None

    for name, x, y in zip(SERVING_COLUMNS[1:], a, b):
        if name in NUMBERS and number(x) is not None and number(y) is not None:
            if number(x) != number(y) and not (number(x) != number(x) and number(y) != number(y)):
                return False
        elif x != y:
            return False
    return True


@pytest.mark.parametrize("stored", ["sf001", "odd"])
@pytest.mark.parametrize("block_width", [1 << 20, 37])
def test_versions(spark, request, stored, block_width):
    base = request.getfixturevalue(stored)
    log = tables.bus_changelog(spark, base)
    standing = {r.busid: (None, None, tuple(r[1:])) for r in tables.bus_state(spark, base).select(*SERVING_COLUMNS).collect()}
    times = {r.topic_offset: r.ingest_time for r in log.collect()}
    expected = []
    for r in sorted(cl.classify_records(cl.distinct_records(log)).collect(), key=lambda r: r.topic_offset):
        if r.kind not in ("update", "tombstone"):
            continue
        bus = r.bus_key if r.kind == "tombstone" else r.busid
        row = tuple(r[name] for name in SERVING_COLUMNS[1:])
        old = standing.get(bus)
        if r.kind == "update" and old and same(old[2], row):
            continue
        if old:
            expected.append((bus, old[0], r.topic_offset, old[1], times[r.topic_offset], *old[2]))
            del standing[bus]
        if r.kind == "update":
            standing[bus] = (r.topic_offset, times[r.topic_offset], row)
    expected += [(bus, offset, None, time, None, *row) for bus, (offset, time, row) in standing.items()]
    got = cl.table_versions(tables.bus_state(spark, base), log, block_width)
    assert_same_rows(spark_rows(got), expected)


def test_standing_versions_are_the_synced_table(spark, sf001):
    standing = serving_jobs.serving_table_history(spark, sf001).filter("to_offset is null").select(*SERVING_COLUMNS)
    before = {r.busid: r for r in standing.collect()}
    after = {r.busid: r for r in serving_jobs.synced_table(spark, sf001)[0].collect()}
    assert set(before) == set(after)
    assert all(same(before[bus][1:], after[bus][1:]) for bus in after)
