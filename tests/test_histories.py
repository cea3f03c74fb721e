"""Runs over several hours, medians of large groups and hot buses, against plain versions. All rows are made up."""

import datetime
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetpulse.operators import histories
from fleetpulse.operators.medians import exact_medians
from fleetpulse.operators.neighbours import with_neighbours
from fleetpulse.schemas import PING_SCHEMA


def pings(spark, rows):
    """Pings from ``(line_id, bus, minute, stop, distance)``."""
    start = datetime.datetime(2026, 3, 2, 8, 50)
    full = [(40.0, -73.0, start + datetime.timedelta(minutes=m), bus, 5.0, 0, "", "R", float(d), stop, line_id) for line_id, bus, m, stop, d in rows]
    return spark.createDataFrame(full, StructType([*PING_SCHEMA.fields, StructField("line_id", LongType())])).repartition(4)


def test_a_run_over_three_hours_is_one_approach(spark):
    rows = [(k, "b", k * 40, "S1", 100 - k) for k in range(5)] + [(9, "b", 170, "S2", 7), (10, "b", 170, "S2", 7), (11, "c", 1, "S1", 3)]
    got = histories.stop_arrivals(pings(spark, rows)).collect()
    assert [(r.bus_id, r.stop_id, r.reports, r.last_line_id) for r in got] == [("b", "S1", 5, 4)]
    assert (got[0].approach_from.hour, got[0].reached_after.hour, got[0].reached_by.minute) == (8, 11, 40)


def test_repeats_change_nothing(spark):
    rng = random.Random(3)
    rows = [(k, rng.choice("aab"), rng.randrange(400), rng.choice(["S1", "S2"]), rng.randrange(9)) for k in range(300)]
    once, twice = (pings(spark, own) for own in (rows, rows + [(k + 1000, *row) for k, *row in rows]))
    for job in (histories.route_delays, histories.stop_arrivals, histories.hourly_density, histories.route_paths):
        assert sorted(job(once).collect(), key=str) == sorted(job(twice).collect(), key=str)


def test_neighbours_across_blocks(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["x", "x", "x", "y", None]), k, k // 7) for k in rng.sample(range(500), 200)]
    got = with_neighbours(spark.createDataFrame(rows, "key string, at int, block int"), ["key"], "block", ["at"], []).collect()
    for key in ("x", "y", None):
        own = sorted(at for name, at, _ in rows if name == key)
        links = {r.at: (r.before and r.before.at, r.after and r.after.at) for r in got if r.key == key}
        assert links == {at: (before, after) for before, at, after in zip([None, *own], own, [*own[1:], None])}


@pytest.mark.parametrize("small_group", [0, 10, 10_000])
def test_exact_medians(spark, small_group):
    rng = random.Random(5)
    groups = {
        "even": [rng.random() for _ in range(4000)],
        "odd": [rng.expovariate(1) ** 9 for _ in range(4001)],
        "ties": [0.0] * 3000 + [1.0] * 3000,
        "few": [3.0, 1.0],
        "one": [7.5],
        None: [1.0, 2.0, 2.0, 9.0],
    }
    # The sketch of a tiny group cannot name both middle values, so small groups are always sorted.
    if small_group == 0:
        groups = {key: values for key, values in groups.items() if len(values) > 1000}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    got = exact_medians(spark.createDataFrame(rows, "key string, value double").repartition(5), ["key"], "value", small_group=small_group)
    assert {r.key: (r["count"], r.median) for r in got.collect()} == {key: (len(values), statistics.median(values)) for key, values in groups.items()}


def test_a_busy_bus_is_spread_over_tasks(spark):
    rows = spark.range(40_000).select(
        F.lit("busy").alias("bus_id"), F.col("id").alias("line_id"),
        (F.lit(datetime.datetime(2026, 3, 2)).cast("timestamp_ntz") + F.make_dt_interval(mins=(F.col("id") % 2880).cast("int"))).alias("time_received"),
    )
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        blocks = histories.in_blocks(rows).groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set(setting, "true")
    assert len(blocks) > 4 and max(r["count"] for r in blocks) < 15_000
