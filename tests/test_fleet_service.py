"""The live chain from ping files to the feed: stops, restarts and files that come twice.

The ping lines below are made up for the tests.
"""

import os
import tempfile
import time

from fleetpulse.operators.serving import position_feed
from fleetpulse.schemas import PING_LINE_SCHEMA, SERVING_COLUMNS
from fleetpulse.sinks import versioned
from fleetpulse.streaming import services
from fleetpulse.streaming.fleet import FleetService


def line(bus, lat, when="2026/3/2 10:00"):
    return f"{lat},-73.9,{when},{bus},10.0,1,IN_PROGRESS,R1,T1,20.5,S1"


def land(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/.{name}", "w", encoding="utf-8") as file:
        file.write("\n".join(["header", *lines]) + "\n")
    os.rename(f"{folder}/.{name}", f"{folder}/{name}")


def positions(fleet):
    return {r.busID: r.lat for r in fleet.feed().collect()}


def test_stages_stop_and_resume(spark):
    work = tempfile.mkdtemp(prefix="fleetpulse-fleet-")
    row = dict.fromkeys(SERVING_COLUMNS, "1.5")
    initial = spark.createDataFrame([{**row, "busid": "old"}, {**row, "busid": "7", "latitude": "x"}], ", ".join(f"{c} string" for c in SERVING_COLUMNS))
    land(f"{work}/in", "a.csv", [line("1", 40.1), line("2", 40.2), line("1", 40.3), "broken"])
    fleet = FleetService(spark, f"{work}/in", initial, f"{work}/out", csv=True, seconds=1)
    fleet.start("feed")
    services.await_refresh(fleet.queries["feed"])
    assert positions(fleet) == {"old": 1.5}

    fleet.start("publish", "rekey", "serve")
    fleet.drain()
    assert positions(fleet) == {"old": 1.5, "1": 40.3, "2": 40.2}

    # Each stage is away while the others go on, then takes up what it missed.
    land(f"{work}/in", "b.csv", [line("2", 41.0), line("3", "NaN"), line("7", 41.7, "2026/3/1 9:00")])
    for stage in ("publish", "rekey", "serve"):
        fleet.stop(stage)
        time.sleep(0.5)
        fleet.start(stage)
    fleet.drain()
    expected = {"old": 1.5, "1": 40.3, "2": 41.0, "7": 41.7}
    assert positions(fleet) == expected

    # A new publisher that has forgotten its progress sends every file again.
    fleet.stop()
    repeated = services.start(
        services_stream(spark, f"{work}/in"), services.csv_publish_batches(f"{work}/again"), f"{work}/again-checkpoint"
    )
    services.run_to_end(repeated)
    first, again = ({tuple(r) for r in services.read_appended(spark, root, "messages", "msg_key string, value string").collect()} for root in (f"{work}/out/published", f"{work}/again"))
    assert first == again and len(first) == 6
    assert [r.reason for r in services.read_appended(spark, f"{work}/out/published", "rejects", services.LINE_REJECT_DDL).collect()] == ["too_few_fields"]

    fleet.start()
    fleet.drain()
    assert positions(fleet) == expected
    fleet.stop()
    assert sorted(position_feed(services.read_serving(spark, f"{work}/out/table")).collect()) == sorted(fleet.feed().collect())


def services_stream(spark, folder):
    from fleetpulse.streaming import sources

    return sources.ping_file_stream(spark, folder, files_per_batch=2)


def test_a_dead_stage_is_reported(spark):
    work = tempfile.mkdtemp(prefix="fleetpulse-fleet-")
    land(f"{work}/in", "a.csv", [line("1", 40.1)])
    initial = spark.createDataFrame([], ", ".join(f"{c} string" for c in SERVING_COLUMNS[:3]))
    fleet = FleetService(spark, f"{work}/in", initial, f"{work}/out", csv=True)
    fleet.start("publish", "rekey", "serve")
    try:
        fleet.queries["serve"].awaitTermination(60)
    except Exception:
        pass
    try:
        fleet.check()
    except RuntimeError as error:
        assert "serve" in str(error)
    else:
        raise AssertionError("the stage failed, but nobody was told")
    assert not fleet.queries


def test_files_that_wait_together_are_published_together(spark):
    """A folder of messages for each ping file would make every look for new messages slower."""
    work = tempfile.mkdtemp(prefix="fleetpulse-fleet-")
    spark.createDataFrame([(10 * n + k, f"f{n}", k, line(str(n % 3), 40 + n)) for n in range(12) for k in range(2)], PING_LINE_SCHEMA).repartition(
        12, "source_file"
    ).write.parquet(f"{work}/in")
    initial = spark.createDataFrame([], ", ".join(f"{c} string" for c in SERVING_COLUMNS))
    fleet = FleetService(spark, f"{work}/in", initial, f"{work}/out", seconds=1)
    fleet.start()
    fleet.drain()
    fleet.stop()
    assert positions(fleet) == {"0": 49.0, "1": 50.0, "2": 51.0}
    assert len(versioned.committed_versions(spark, f"{work}/out/published/messages")) == 1
