"""Raw ping files: numbering lines of text files, and the edge cases of line typing."""

import datetime
import os
import tempfile

import brute
from fleetpulse.functions import fields
from fleetpulse.operators import ingest
from fleetpulse.sources.ping_files import read_ping_files
from support import assert_same_rows, spark_rows


def test_round_trip_through_text_files(spark, sf0001):
    lines = brute.load(sf0001, "ping_lines")
    folder = tempfile.mkdtemp(prefix="fleetpulse-files-")
    by_file = {}
    for row in sorted(lines, key=lambda r: (r["source_file"], r["line_no"])):
        by_file.setdefault(row["source_file"], []).append(row["line"])
    for name, texts in by_file.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write("".join(t + "\n" for t in texts))
    got = read_ping_files(spark, folder).collect()
    assert sorted((os.path.basename(r.source_file), r.line_no, r.line) for r in got) == sorted(
        (r["source_file"], r["line_no"], r["line"]) for r in lines
    )
    # line_id follows (file name, line number) order, like the stored table's.
    by_id = [(r.source_file, r.line_no) for r in sorted(got, key=lambda r: r.line_id)]
    assert by_id == sorted(by_id)
    assert sorted(r.line_id for r in got) == list(range(len(lines)))


def test_many_splits_of_one_file_keep_line_order(spark):
    folder = tempfile.mkdtemp(prefix="fleetpulse-files-")
    texts = [f"line {i:06d}," + "x" * (i % 50) for i in range(20000)]
    with open(os.path.join(folder, "big.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("".join(t + "\n" for t in texts))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_ping_files(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.line for r in sorted(got, key=lambda r: r.line_no)] == texts


# Made-up CSV lines covering the quirks of the ping files, one rule per line.
EDGE_LINES = [
    "c0,c1,c2,c3,c4,c5,c6,c7,c8,c9,c10",
    "40.712800,-74.006000,2014/8/1 4:00,101,1200.5,0,IN_PROGRESS,R1,x,100,S1",
    "40.7130,-74.0050,2014/8/1 4:05,101,1300,0,IN_PROGRESS,R1,x,80.25,S2",
    "40.7140,-74.0040,2014/8/1 4:02,101,1250,0,IN_PROGRESS,R1,x,90,S2",
    "40.7500,-73.9900,2014/08/01 04:00,0101,10,1,LAYOVER,R2,x,5,S9,extra",
    "40.7510,-73.9910,2014/8/1 4:00,0101,11,1,IN_PROGRESS,R2,x,4,S9",
    "40.7150,-74.0030,2014/8/1 4:06,101,1400,0,IN_PROGRESS,R1,x,NULL,NULL",
    "40.7000,-73.9000,2014/8/1 4:00,202,1,0,IN_PROGRESS,R3,ANNULLED,1,S3",
    "40.7000,-73.9000,2014/8/1 4:00,303,1,0,null,R3,x,1,S3",
    "n/a,-73.9000,2014/8/1 4:00,404,1,0,IN_PROGRESS,R3,x,1,S3",
    "40.7000,-73.9000,2014-08-01 04:00:01,505,1,0,IN_PROGRESS,R3,x,1,S3",
    "40.7000,-73.9000,2014/8/1 4:00,606,1,0,IN_PROGRESS,R3,x,1,",
    "",
    "40.7,-73.9,2014/2/30 4:00,707,1,0,P,R,x,1,S",
    "40.7,-73.9,2014/2/3 24:00,708,1,0,P,R,x,1,S",
    "40.7,-73.9,2014/2/3 4:00,709,1, 1 ,P,R,x,1,S\r",
    "40.7,-73.9,2014/2/3 4:00,710,1,1.0,P,R,x,1,S",
    "NaN,Infinity,2014/2/3 4:00,711,1e3,1,P,R,x,-Infinity,S",
    "inf,-73.9,2014/2/3 4:00,712,1,1,P,R,x,1,S",
    "40.7,-73.9,2014/2/3 4:00, 713,1,1,P,R,x,1,S",
]


def _edge_frame(spark):
    rows = [(i, "edge.csv", i, line) for i, line in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, line_no bigint, line string")


def test_edge_lines_statuses(spark):
    status = {r.line_id: r.status for r in ingest.classify_lines(_edge_frame(spark)).collect()}
    assert status == {
        0: "header",
        1: "accepted",
        2: "accepted",
        3: "accepted",
        4: "accepted",
        5: "accepted",
        6: "null_token",
        7: "null_token",
        8: "accepted",
        9: "bad_number",
        10: "bad_timestamp",
        11: "too_few_fields",
        12: "blank",
        13: "bad_timestamp",
        14: "bad_timestamp",
        15: "accepted",
        16: "bad_number",
        17: "accepted",
        18: "bad_number",
        19: "accepted",
    }


def test_edge_lines_typed_values(spark):
    pings = {r.line_id: r for r in ingest.clean_pings(_edge_frame(spark)).collect()}
    assert pings[4].bus_id == "0101" and pings[4].time_received == datetime.datetime(2014, 8, 1, 4, 0)
    assert pings[15].direction_id == 1 and pings[15].next_stop_id == "S\r"
    assert pings[19].bus_id == " 713"
    odd = pings[17]
    assert odd.latitude != odd.latitude and odd.longitude == float("inf") and odd.distance_along == 1000.0
    assert odd.next_stop_distance == float("-inf")


def test_latest_by_arrival_and_event_time(spark):
    from fleetpulse.plans.ingest_jobs import latest_by_arrival, latest_by_event_time

    pings = ingest.clean_pings(_edge_frame(spark))
    arrival = {r.bus_id: r.line_id for r in latest_by_arrival(pings).collect()}
    event = {r.bus_id: r.line_id for r in latest_by_event_time(pings).collect()}
    assert arrival["101"] == 3 and event["101"] == 2
    assert arrival["0101"] == 5 and event["0101"] == 5
    rejects = {r.line_id: r.reason for r in ingest.ping_rejects(_edge_frame(spark)).collect()}
    assert set(rejects) == {6, 7, 9, 10, 11, 13, 14, 16, 18}
    audit = ingest.file_audit(_edge_frame(spark)).collect()[0]
    assert audit.lines == 1 + audit.blank + audit.accepted + sum(
        audit[r] for r in ["null_token", "too_few_fields", "bad_number", "bad_timestamp"]
    )
    assert_same_rows(spark_rows(pings.select("line_id")), [(i,) for i in [1, 2, 3, 4, 5, 8, 15, 17, 19]])


def test_files_of_the_same_name_stay_apart(spark, tmp_path):
    for day in (1, 2):
        (tmp_path / f"day={day}").mkdir()
        (tmp_path / f"day={day}" / "pings.csv").write_text(f"header {day}\nfirst {day}\n")
    got = {(r.line_no, r.line) for r in read_ping_files(spark, str(tmp_path)).collect()}
    assert got == {(0, "header 1"), (1, "first 1"), (0, "header 2"), (1, "first 2")}


def test_times_with_a_line_break_after_them_are_not_times(spark):
    texts = ["2026/3/2 4:05" + end for end in ("", "\r", "\n", "\u0085", "\u2028")]
    rows = spark.createDataFrame([(t, t.replace("2026/3/2 4", "2026-03-02T04")) for t in texts], "a string, b string")
    got = rows.select(fields.received_time(rows.a).alias("a"), fields.iso_minute_time(rows.b).alias("b")).collect()
    assert [(r.a is None, r.b is None) for r in got] == [(False, False)] + [(True, True)] * 4
