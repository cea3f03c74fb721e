"""Streaming services on small hand-made inputs: batch cuts, repeats, restarts, tombstones.

All message keys, bus ids and payloads below are made up for the tests.
"""

import datetime
import json
import os
import tempfile
import time

import pytest

from fleetpulse.operators import messages as msg
from fleetpulse.schemas import CHANGELOG_SCHEMA, MESSAGE_SCHEMA, SERVING_COLUMNS
from fleetpulse.sinks import versioned
from fleetpulse.streaming import services, sources
from support import assert_same_rows, spark_rows


def payload(bus, lat=40.75, lon=-73.99, when="2026-03-02T10:00", **extra):
    body = {
        "latitude": lat,
        "longtitude": lon,
        "timeReceived": when,
        "busID": bus,
        "distanceAlong": 10.0,
        "directionID": 0,
        "phase": "IN_PROGRESS",
        "routeID": "R1",
        "nextStopDistance": 5.5,
        "nextStopID": "S1",
    }
    body.update(extra)
    return json.dumps(body)


def land(spark, folder, schema, batches, first=0):
    """Write each list of rows as one parquet file, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    start = time.time() - 100
    for i, rows in enumerate(batches, start=first):
        part = f"{folder}-parts/{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(part)
        produced = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
        target = f"{folder}/batch-{i:04d}.parquet"
        os.replace(f"{part}/{produced}", target)
        os.utime(target, (start + i, start + i))


def ts(minute):
    import datetime

    return datetime.datetime(2026, 3, 2, 10, minute, tzinfo=datetime.timezone.utc)


MESSAGES = [
    # batch 0: a retried send inside the batch, written before its first delivery
    [
        (3, "k-a", payload("101", lat=40.1), ts(3)),
        (1, "k-a", payload("101", lat=40.1), ts(1)),
        (2, "k-b", payload("202", lat=40.2), ts(2)),
        (4, None, payload("303", lat=40.3), ts(4)),
        (5, "k-c", "", ts(5)),
        (6, "k-d", "{broken", ts(6)),
    ],
    # batch 1: a retry of a key first seen in batch 0, a new ping for 101, a null key
    [
        (7, "k-b", payload("202", lat=40.2), ts(7)),
        (8, "k-e", payload("101", lat=41.0), ts(8)),
        (9, None, payload("303", lat=40.35), ts(9)),
        (10, "k-f", json.dumps({"busID": 7, "latitude": 1.0}), ts(10)),
    ],
    # batch 2: a late ping (older time received) for 202 that still arrives last
    [
        (11, "k-g", payload("202", lat=42.0, when="2026-03-02T09:00"), ts(11)),
    ],
]


def _run(spark, stream, handler, checkpoint):
    services.run_to_end(services.start(stream, handler, checkpoint))


def _serve(stream, handler, work):
    services.run_to_end(services.message_service(stream, handler, f"{work}/cp"))


def _all_rows():
    return [r for batch in MESSAGES for r in batch]


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="fleetpulse-stream-test-")


def test_dedupe_keeps_first_delivery_across_and_within_batches(spark, work):
    land(spark, f"{work}/in", MESSAGE_SCHEMA, MESSAGES)
    stream = sources.message_stream(spark, f"{work}/in")
    out = f"{work}/out"
    services.run_to_end(
        services.message_service(stream, services.dedupe_batches(out), f"{work}/cp", skip_empty=False)
    )
    got = services.read_appended(spark, f"{work}/out", "messages", MESSAGE_SCHEMA)
    expected = msg.first_deliveries(spark.createDataFrame(_all_rows(), MESSAGE_SCHEMA))
    assert_same_rows(spark_rows(got), spark_rows(expected))
    assert sorted(r.seq for r in got.collect()) == [1, 2, 4, 5, 6, 8, 9, 10, 11]


@pytest.mark.parametrize("files_per_batch", [1, 2, 3])
def test_latest_table_does_not_depend_on_batch_cuts(spark, work, files_per_batch):
    land(spark, f"{work}/in", MESSAGE_SCHEMA, MESSAGES)
    stream = sources.message_stream(spark, f"{work}/in", files_per_batch)
    _serve(stream, services.latest_batches(f"{work}/out"), work)
    table = {r.bus_key: r.seq for r in services.read_table(spark, f"{work}/out").collect()}
    assert table == {"101": 8, "202": 11, "303": 9, "7": 10}
    log = services.read_keyed_log(spark, f"{work}/out").collect()
    assert sorted(r.seq for r in log) == [1, 2, 4, 8, 9, 10, 11]


def test_event_time_table_ignores_stale_message(spark, work):
    land(spark, f"{work}/in", MESSAGE_SCHEMA, MESSAGES)
    stream = sources.message_stream(spark, f"{work}/in")
    _serve(stream, services.event_time_latest_batches(f"{work}/out"), work)
    table = {r.bus_key: r.seq for r in services.read_table(spark, f"{work}/out", services.EVENT_LATEST_DDL).collect()}
    # 202's last message (seq 11) is older by time received, so seq 2 stays; "7" has no time.
    assert table == {"101": 8, "202": 2, "303": 9}
    updates = services.read_appended(spark, f"{work}/out", "updates", services.EVENT_LATEST_DDL).collect()
    assert 11 not in {r.seq for r in updates}


def test_restart_and_repeated_batch_leave_table_unchanged(spark, work):
    land(spark, f"{work}/in", MESSAGE_SCHEMA, MESSAGES[:1])
    handler = services.latest_batches(f"{work}/out")
    _serve(sources.message_stream(spark, f"{work}/in"), handler, work)
    land(spark, f"{work}/in", MESSAGE_SCHEMA, MESSAGES[1:], first=1)
    _serve(sources.message_stream(spark, f"{work}/in"), handler, work)
    before = spark_rows(services.read_table(spark, f"{work}/out"))
    last = versioned.latest_version(spark, f"{work}/out/table")
    handler(spark.createDataFrame([], MESSAGE_SCHEMA), last)
    assert_same_rows(spark_rows(services.read_table(spark, f"{work}/out")), before)
    rebuilt = services.rebuild_latest_from_log(spark, f"{work}/out", last + 1)
    assert_same_rows(spark_rows(rebuilt), before)
    assert {r[0]: r[1] for r in before} == {"101": 8, "202": 11, "303": 9, "7": 10}


def _change(offset, key, value):
    return (offset, key, value, ts(offset % 60))


def test_changelog_upsert_with_tombstones_and_rereads(spark, work):
    batches = [
        [_change(1, "a", payload("a", lat=1.0)), _change(2, "a", payload("a", lat=2.0)), _change(3, "b", payload("b", lat=3.0))],
        [_change(4, "a", payload("a", lat=4.0)), _change(5, "b", None), _change(2, "a", payload("a", lat=2.0))],
        [_change(6, "b", payload("b", lat=6.0)), _change(7, "c", "{bad"), _change(8, "x", payload("c", lat=8.0))],
    ]
    land(spark, f"{work}/in", CHANGELOG_SCHEMA, batches)
    state = spark.createDataFrame(
        [("old", "1.5", "2.5", None, "S0", "P", "R", "2026-03-01T00:00"), ("b", "0", "0", "1", "S", "P", "R", "t")],
        "busid string, latitude string, longitude string, nextstopdistance string, nextstopid string, "
        "phase string, routeid string, timereceived string",
    )
    handler = services.changelog_serving_batches(f"{work}/out", state)
    _run(spark, sources.changelog_stream(spark, f"{work}/in"), handler, f"{work}/cp")
    table = {r.busid: r.latitude for r in services.read_serving(spark, f"{work}/out").collect()}
    assert table == {"old": "1.5", "a": "4.0", "b": "6.0", "c": "8.0"}
    rejects = services.read_appended(spark, f"{work}/out", "rejects", services.OFFSET_REJECT_DDL).collect()
    assert [(r.topic_offset, r.reason) for r in rejects] == [(7, "invalid_json")]


def test_message_serving_never_deletes_and_rewrites_outputs(spark, work):
    land(spark, f"{work}/in", MESSAGE_SCHEMA, MESSAGES)
    state = spark.createDataFrame(
        [("999", "40.0", "-74.0", None, None, None, None, None)],
        "busid string, latitude string, longitude string, nextstopdistance string, nextstopid string, "
        "phase string, routeid string, timereceived string",
    )
    outputs = {"count": lambda table: table.groupBy().count()}
    handler = services.message_serving_batches(f"{work}/out", state, outputs)
    _serve(sources.message_stream(spark, f"{work}/in"), handler, work)
    table = {r.busid: r.latitude for r in services.read_serving(spark, f"{work}/out").collect()}
    # "7" lacks the serving fields, so it is quarantined rather than applied.
    assert table == {"999": "40.0", "101": "41.0", "202": "42.0", "303": "40.35"}
    assert services.read_output(spark, f"{work}/out", "count").first()[0] == 4


def test_raw_csv_files_stream(spark, work):
    # Made-up ping files; the second starts without a header, so its line 0 is dropped anyway.
    first = ["lat,lon,received,bus,dist,dir,phase,route,trip,next_m,next",
             "40.7,-73.9,2026/3/2 0:01,b1,1,0,P,R,x,5,S1",
             "40.8,-73.8,2026/3/2 0:02,b2,1,0,P,R,NULL,5,S1",
             ""]
    second = ["40.1,-73.1,2026/3/2 0:03,b3,1,0,P,R,x,5,S1",
              "40.2,-73.2,2026/3/2 0:04,b1,1,1,P,R,x,6,S2\r"]
    os.makedirs(f"{work}/in")
    for i, (name, lines) in enumerate([("a.csv", first), ("b.csv", second)]):
        path = f"{work}/in/{name}"
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
        os.utime(path, (time.time() - 50 + i, time.time() - 50 + i))
    handler = services.csv_ingest_batches(f"{work}/out")
    _run(spark, sources.ping_file_stream(spark, f"{work}/in"), handler, f"{work}/cp")
    pings = services.read_appended(spark, f"{work}/out", "pings", services.TYPED_PING_DDL).collect()
    assert sorted((p.bus_id, p.next_stop_id) for p in pings) == [("b1", "S1"), ("b1", "S2\r")]
    rejects = services.read_appended(spark, f"{work}/out", "rejects", services.LINE_REJECT_DDL).collect()
    assert [r.reason for r in rejects] == ["null_token"]
    ids = sorted(pings, key=lambda p: p.line_id)
    assert [p.latitude for p in ids] == [40.7, 40.2]


@pytest.fixture
def late_files(work):
    """Made-up ping files of one bus whose names run against the order in which they arrive."""
    os.makedirs(f"{work}/in")
    for i, name in enumerate("dcba"):
        with open(f"{work}/in/{name}.csv", "w", encoding="utf-8") as f:
            f.write(f"header\n4{i},-73.9,2026/3/2 0:01,b1,1,0,P,R,x,5,S1\nbroken\n")
        os.utime(f"{work}/in/{name}.csv", (time.time() - 50 + i, time.time() - 50 + i))
    return f"{work}/in"


def _batches_and_rows(spark, root, name, ddl):
    rows = services.read_appended(spark, root, name, ddl).orderBy("line_id").collect()
    return len(versioned.committed_versions(spark, f"{root}/{name}")), rows


@pytest.mark.parametrize("limit, batches", [(None, 1), (1, 4)])
def test_ping_files_are_ingested_in_batches_of_a_size(spark, work, late_files, monkeypatch, limit, batches):
    monkeypatch.setattr(sources, "BATCH_BYTES", limit or sources.BATCH_BYTES)
    _run(spark, sources.ping_file_stream(spark, late_files), services.csv_ingest_batches(f"{work}/out"), f"{work}/cp")
    count, pings = _batches_and_rows(spark, f"{work}/out", "pings", services.TYPED_PING_DDL)
    assert count == batches and [p.latitude for p in pings] == [40, 41, 42, 43]
    assert _batches_and_rows(spark, f"{work}/out", "rejects", services.LINE_REJECT_DDL)[0] == batches


def test_published_messages_do_not_depend_on_the_batches(spark, work, late_files):
    """By default all waiting files are published together, with the keys and in the order of single files."""
    seen = []
    for files_per_batch in (None, 1):
        out = f"{work}/out-{files_per_batch}"
        stream = sources.ping_file_stream(spark, late_files, files_per_batch)
        _run(spark, stream, services.csv_publish_batches(out), f"{out}-checkpoint")
        count, messages = _batches_and_rows(spark, out, "messages", services.MESSAGE_LOG_DDL)
        seen.append((count, [(m.msg_key, m.value) for m in messages]))
    assert [count for count, _ in seen] == [1, 4]
    assert seen[0][1] == seen[1][1] and len(set(seen[0][1])) == 4


def test_refresh_ticker_emits_unchanged_snapshots(spark, work):
    from fleetpulse.operators import serving

    state = spark.createDataFrame(
        [("b1", "40.7", "-73.9", None, None, None, None, None, -1, False)], services.SERVING_STATE_DDL
    )
    versioned.write_version(state, f"{work}/out/serving", 0)
    outputs = {"snapshot": lambda t: serving.position_snapshot(serving.position_feed(t))}
    query = services.refresh_ticker(spark, f"{work}/out/serving", outputs, f"{work}/feed", f"{work}/cp", seconds=1)
    deadline = time.time() + 60
    while time.time() < deadline and len(versioned.committed_versions(spark, f"{work}/feed/snapshot")) < 3:
        time.sleep(0.5)
    query.stop()
    versions = versioned.committed_versions(spark, f"{work}/feed/snapshot")
    assert len(versions) >= 3
    for v in versions:
        row = versioned.read_version(spark, f"{work}/feed/snapshot", v).first()
        assert row.bus_count == 1 and row.positions[0].busID == "b1"


def test_messages_that_land_out_of_order_are_all_delivered_once(spark, work):
    rows = lambda *seqs: [(s, None if s == 4 else f"k-{s % 100}", payload("1"), ts(s % 60)) for s in seqs]
    out = f"{work}/out"

    def run():
        stream = sources.message_stream(spark, f"{work}/in")
        services.run_to_end(services.message_service(stream, services.dedupe_batches(out), f"{work}/cp"))
        return sorted(r.seq for r in services.read_appended(spark, out, "messages", MESSAGE_SCHEMA).collect())

    land(spark, f"{work}/in", MESSAGE_SCHEMA, [rows(1, 5), rows(3, 4, 6)])
    assert run() == [1, 3, 4, 5, 6]
    # After a restart, 103 repeats the key of 3, and 2 is late but new.
    land(spark, f"{work}/in", MESSAGE_SCHEMA, [rows(103, 2)], first=2)
    assert run() == [1, 2, 3, 4, 5, 6]


def test_a_batch_that_fails_halfway_is_repeated_without_loss(spark, work):
    land(spark, f"{work}/in", MESSAGE_SCHEMA, MESSAGES)
    write, failures = services.dedupe_batches(f"{work}/out"), []

    def fails_once(batch, batch_id):
        if batch_id == 1 and not failures:
            failures.append(batch.count())
            raise RuntimeError("made-up failure")
        write(batch, batch_id)

    for _ in range(2):
        query = services.message_service(sources.message_stream(spark, f"{work}/in"), fails_once, f"{work}/cp", skip_empty=False)
        try:
            services.run_to_end(query)
        except Exception:
            assert len(failures) == 1
    got = services.read_appended(spark, f"{work}/out", "messages", MESSAGE_SCHEMA)
    assert sorted(r.seq for r in got.collect()) == [1, 2, 4, 5, 6, 8, 9, 10, 11]


def test_the_log_of_a_message_service_feeds_the_serving_table(spark, work):
    """Messages to keyed log to serving table gives the same table as the live service in one step."""
    land(spark, f"{work}/in", MESSAGE_SCHEMA, MESSAGES)
    state = spark.createDataFrame([], ",".join(f"{c} string" for c in SERVING_COLUMNS))
    _serve(sources.message_stream(spark, f"{work}/in"), services.message_serving_batches(f"{work}/live", state), work)
    stream = sources.keyed_log_stream(spark, f"{work}/live/keyed-log")
    _run(spark, stream, services.changelog_serving_batches(f"{work}/table", state), f"{work}/cp-table")
    direct = spark_rows(services.read_serving(spark, f"{work}/live"))
    assert len(direct) == 3
    assert_same_rows(spark_rows(services.read_serving(spark, f"{work}/table")), direct)


@pytest.mark.parametrize("files_per_batch", [1, 5])
def test_silence_alerts_are_raised_ended_and_withdrawn(spark, work, files_per_batch):
    at = lambda minute: ts(0) + datetime.timedelta(minutes=minute)
    batches = [
        [(1, "a", payload("1"), at(0)), (2, "b", payload("2"), at(0)), (3, "c", "{broken", at(31))],
        [(4, "d", payload("2"), at(30)), (5, "b", payload("2"), at(65))],
        [(6, "e", payload("1"), at(80)), (7, "f", payload("2"), at(60)), (8, None, payload("3"), at(90))],
        [(9, "g", payload("1"), at(20)), (10, "h", payload("1"), at(55)), (11, "i", payload("1"), at(45))],
    ]
    land(spark, f"{work}/in", MESSAGE_SCHEMA, batches[:2])
    seen = []
    for rest in (batches[2:3], batches[3:], []):
        # Each round resumes the service from its checkpoint.
        stream = sources.message_stream(spark, f"{work}/in", files_per_batch)
        services.run_to_end(services.silence_service(stream, f"{work}/out", f"{work}/cp"))
        alerts = services.read_output(spark, f"{work}/out", "alerts").collect()
        seen.append({(r.bus_key, r.silent_from, r.back_at and r.back_at) for r in alerts})
        land(spark, f"{work}/in", MESSAGE_SCHEMA, rest, first=2 if rest == batches[2:3] else 3)
    local = lambda minute: at(minute).astimezone().replace(tzinfo=None)
    # Bus 2 is quiet for exactly the limit at first, which is no silence; then for longer; then it is back.
    assert seen[0] == {("1", local(0), None), ("2", local(30), None)}
    assert seen[1] == {("1", local(0), local(80))}
    assert seen[2] == set()
    changes = services.read_appended(spark, f"{work}/out", "changes", "bus_key string, silent_from timestamp, back_at timestamp, change string").collect()
    assert {r.change for r in changes if r.bus_key == "1"} == {"raised", "ended", "withdrawn"}
