"""Message-log and changelog jobs against plain-Python versions of their rules."""

import datetime
import math
import re

import pytest

import brute
from fleetpulse.plans import ingest_jobs, serving_jobs
from support import assert_same_rows, spark_rows


@pytest.fixture(scope="module", params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _position(obj):
    return brute.number(obj.get("latitude")), brute.number(obj.get("longtitude"))


def _numeric_text(rows, positions):
    """Serving rows with numeric text columns replaced by their numbers, for comparison."""
    out = []
    for row in rows:
        row = list(row)
        for i in positions:
            if row[i] is not None:
                row[i] = float(row[i])
        out.append(tuple(row))
    return out


def test_serving_rows(spark, base):
    expected = []
    for rec in brute.records(brute.load(base, "bus_changelog")):
        kind, obj = brute.classify(rec)
        if kind == "update":
            expected.append((rec["topic_offset"], *brute.serving_row(obj)))
    actual = spark_rows(serving_jobs.serving_rows(spark, base))
    assert_same_rows(_numeric_text(actual, [2, 3, 4]), _numeric_text(expected, [2, 3, 4]))


def test_sync_serving_table(spark, base):
    state = brute.load(base, "bus_state")
    expected = list(brute.synced(state, brute.load(base, "bus_changelog")).values())
    actual = spark_rows(serving_jobs.sync_serving_table(spark, base))
    numeric = [1, 2, 3]

    def as_numbers(rows):
        out = []
        for row in rows:
            row = list(row)
            for i in numeric:
                v = text_number(row[i])
                if v is not None:
                    row[i] = v
            out.append(tuple(row))
        return out

    assert_same_rows(as_numbers(actual), as_numbers(expected))


def text_number(text):
    if text is None or not re.fullmatch(r"\s*[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*", text):
        return None
    return float(text.strip())


def test_changelog_deletes(spark, base):
    state = {r["busid"] for r in brute.load(base, "bus_state")}
    last = brute.last_applicable(brute.load(base, "bus_changelog"))
    expected = [(bus, off, bus in state) for bus, (off, row) in last.items() if row is None]
    assert_same_rows(spark_rows(serving_jobs.changelog_deletes(spark, base)), expected)


def test_serving_table_changes(spark, base):
    state = brute.load(base, "bus_state")
    before = {r["busid"]: tuple(r[c] for c in brute.STATE_COLUMNS) for r in state}
    after = brute.synced(state, brute.load(base, "bus_changelog"))

    def same(a, b):
        for i, (x, y) in enumerate(zip(a, b)):
            if i in (1, 2, 3) and text_number(x) is not None and text_number(y) is not None:
                nx, ny = text_number(x), text_number(y)
                if not (nx == ny or (math.isnan(nx) and math.isnan(ny))):
                    return False
            elif x != y:
                return False
        return True

    expected = []
    for bus in set(before) | set(after):
        if bus not in before:
            expected.append((bus, "insert"))
        elif bus not in after:
            expected.append((bus, "delete"))
        elif not same(before[bus], after[bus]):
            expected.append((bus, "update"))
    assert_same_rows(spark_rows(serving_jobs.serving_table_changes(spark, base)), expected)


def test_changelog_key_mismatch(spark, base):
    expected = []
    for rec in brute.records(brute.load(base, "bus_changelog")):
        kind, obj = brute.classify(rec)
        if kind == "update":
            bus = brute.bus_text(obj["busID"])
            if rec["bus_key"] != bus:
                expected.append((rec["topic_offset"], rec["bus_key"], bus))
    assert_same_rows(spark_rows(serving_jobs.changelog_key_mismatch(spark, base)), expected)


def test_publish_round_trip(spark, base):
    """Decoding the published messages gives back the clean pings with finite numbers."""
    from fleetpulse.operators import messages as msg

    published = ingest_jobs.publish_ping_messages(spark, base)
    rows = published.collect()
    assert len({r.msg_key for r in rows}) == len(rows)
    again = ingest_jobs.ping_messages(ingest_jobs.clean_pings(spark, base))
    assert_same_rows(spark_rows(again), spark_rows(published))
    as_messages = published.selectExpr("line_id AS seq", "msg_key", "value")
    decoded, rejects = msg.decode_payloads(as_messages)
    assert rejects.count() == 0
    clean = ingest_jobs.clean_pings(spark, base)
    finite = clean.filter(
        " AND ".join(
            f"NOT isnan({c}) AND abs({c}) < double('inf')"
            for c in ["latitude", "longitude", "distance_along", "next_stop_distance"]
        )
    )
    decoded = decoded.withColumnRenamed("seq", "line_id").join(finite.select("line_id"), "line_id", "left_semi")
    assert_same_rows(spark_rows(decoded), spark_rows(finite))


def _payload(**fields):
    import json

    whole = dict(latitude=1.5, longtitude=2.5, timeReceived="2026-03-02T10:00", busID="07", phase="p", routeID="r", nextStopDistance=3.0, nextStopID="s")
    return json.dumps(whole | fields)


def test_payload_values_of_other_types(spark):
    """Made-up messages: numbers for bus ids keep their text, other wrong types give null, NaN is no JSON."""
    from fleetpulse.operators import messages as msg

    values = [
        _payload().replace('"07"', "7.10"),
        _payload().replace('"07"', "1e3"),
        _payload(phase=5, routeID={"a": 1}, nextStopID=True, latitude="NaN", timeReceived=3),
        _payload(latitude=float("nan")),
        _payload(busID=None),
    ]
    rows = spark.createDataFrame(list(enumerate(values)), "seq long, value string")
    pings, rejects = msg.decode_payloads(rows)
    got = {r.seq: r for r in pings.collect()}
    assert [got[k].bus_id for k in (0, 1, 2, 4)] == ["7.10", "1e3", "07", None]
    assert [got[2][c] for c in ("phase", "route_id", "next_stop_id", "latitude", "time_received")] == [None] * 5
    assert [(r.seq, r.raw, r.reason) for r in rejects.collect()] == [(3, values[3], "invalid_json")]
    keyed, unkeyed = msg.rekey(rows)
    assert {r.seq: r.bus_key for r in keyed.collect()} == {0: "7.10", 1: "1e3", 2: "07"}
    assert {r.seq: r.reason for r in unkeyed.collect()} == {3: "invalid_json", 4: "missing_bus_id"}


def test_message_fields_stand_in_fixed_order(spark):
    import json

    line = "40.7,-74.0,2026/3/2 10:05,07,NaN,1,at_stop,R1,T1,12.5,S9"
    rows = spark.createDataFrame([(1, "a.csv", 1, line)], "line_id long, source_file string, line_no long, line string")
    from fleetpulse.operators import ingest

    value = ingest_jobs.ping_messages(ingest.clean_pings(rows)).first().value
    assert list(json.loads(value).items()) == [
        ("latitude", 40.7), ("longtitude", -74.0), ("timeReceived", "2026-03-02T10:05"), ("busID", "07"), ("distanceAlong", "NaN"),
        ("directionID", 1), ("phase", "at_stop"), ("routeID", "R1"), ("nextStopDistance", 12.5), ("nextStopID", "S9"),
    ]
