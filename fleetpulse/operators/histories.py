"""What each bus did over time: neighbouring reports, approaches to stops, speeds and delays.

These jobs compare a bus's reports with the ones just before and after. A
window over the bus would put all its history into one task, so time is cut into
blocks of an hour (see ``neighbours``). Removing repeats and finding neighbours
use the same partitioning by bus and hour, so the reports are shuffled once.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import fields, geo
from fleetpulse.functions.fields import clock_seconds
from fleetpulse.operators.medians import exact_medians
from fleetpulse.operators.neighbours import with_neighbours
from fleetpulse.schemas import PING_COLUMNS

# Neighbouring pings further apart in time than this say nothing about speed.
MAX_GAP = timedelta(minutes=30)
PATH_STEP_M = 100.0
# Longer trips than this are broken odometers.
MAX_DISTANCE_M = 1e9


def hour_of(time: Column) -> Column:
    """A zone-less time rounded down to the hour."""
    return time - F.make_dt_interval(mins=F.minute(time), secs=F.second(time).cast("decimal(18,6)"))


def in_blocks(pings: DataFrame) -> DataFrame:
    """Add ``hour`` and bring each bus's pings of an hour together."""
    return pings.withColumn("hour", hour_of(F.col("time_received"))).repartition("bus_id", "hour")


def reports(pings: DataFrame, columns: list[str]) -> DataFrame:
    """Pings that are equal in all but ``line_id`` are one report, with the smallest: ``bus_id, hour, time_received, line_id`` and ``columns``."""
    same = in_blocks(pings).groupBy("hour", *PING_COLUMNS).agg(F.min("line_id").alias("line_id"))
    return same.select("bus_id", "hour", "time_received", "line_id", *[c for c in columns if c not in ("bus_id", "time_received")])


def linked_reports(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add each report's neighbours of the same bus by ``time_received``, then ``line_id``, with ``columns`` of theirs."""
    return with_neighbours(rows, ["bus_id"], "hour", ["time_received", "line_id"], columns)


def stop_arrivals(pings: DataFrame) -> DataFrame:
    """When each bus reached each stop: one row per run of neighbouring reports with the same next stop.

    The bus reached the stop between the run's last report (``reached_after``) and the
    one after it (``reached_by``). A run that nothing follows is left out. ``reports`` is
    the run's length, ``route_id`` and ``last_line_id`` are those of its last report.
    """
    linked = linked_reports(reports(pings, ["next_stop_id", "route_id"]), ["next_stop_id"])
    begins = F.col("before").isNull() | ~F.col("before.next_stop_id").eqNullSafe(F.col("next_stop_id"))
    start = F.when(begins, F.struct("time_received", "line_id"))
    # A report belongs to the latest run that begins at or before it, maybe hours earlier.
    in_block = Window.partitionBy("bus_id", "hour").orderBy("time_received", "line_id")
    marked = linked.withColumn("_own_run", F.last(start, ignorenulls=True).over(in_block))
    earlier = Window.partitionBy("bus_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    open_runs = marked.groupBy("bus_id", "hour").agg(F.max("_own_run").alias("_last_run"))
    open_runs = open_runs.select("bus_id", "hour", F.max("_last_run").over(earlier).alias("_open_run"))
    runs = marked.join(open_runs, ["bus_id", "hour"]).withColumn("_run", F.coalesce("_own_run", "_open_run"))
    last = F.max(F.struct("time_received", "line_id", "next_stop_id", "route_id", F.col("after.time_received").alias("reached_by")))
    return (
        runs.groupBy("bus_id", "_run")
        .agg(last.alias("_last"), F.count(F.lit(1)).alias("reports"))
        .filter(F.col("_last.reached_by").isNotNull())
        .select(
            "bus_id",
            F.col("_last.next_stop_id").alias("stop_id"),
            F.col("_last.route_id").alias("route_id"),
            F.col("_last.line_id").alias("last_line_id"),
            "reports",
            F.col("_run.time_received").alias("approach_from"),
            F.col("_last.time_received").alias("reached_after"),
            F.col("_last.reached_by").alias("reached_by"),
        )
    )


def route_delays(pings: DataFrame) -> DataFrame:
    """Per route and hour, how often and how far buses fell behind their previous report on the way to the same stop.

    A report is ``compared`` if the previous one has the same route and next stop and both distances are
    finite; it is ``behind`` if its distance is not smaller. ``mean_behind_m`` averages the lost distance, 0 where the bus moved on.
    """
    columns = ["route_id", "next_stop_id", "next_stop_distance"]
    linked = linked_reports(reports(pings, columns), columns)
    before, distance = F.col("before"), F.col("next_stop_distance")
    finite = [~F.isnan(value) & (F.abs(value) < float("inf")) for value in (distance, before["next_stop_distance"])]
    compared = before.isNotNull() & (before["route_id"] == F.col("route_id")) & (before["next_stop_id"] == F.col("next_stop_id")) & finite[0] & finite[1]
    lost = F.when(compared, distance - before["next_stop_distance"])
    return (
        linked.select("route_id", "hour", lost.alias("_lost"))
        .groupBy("route_id", "hour")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count("_lost").alias("compared"),
            F.count_if(F.col("_lost") >= 0).alias("behind"),
            F.avg(F.when(F.col("_lost") > 0, F.col("_lost")).when(F.col("_lost").isNotNull(), 0.0)).alias("mean_behind_m"),
        )
    )


def route_legs(pings: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """``route_id, hour, kmh``: the speed between each bus's neighbouring pings on one route, at most ``max_gap`` apart.

    Of pings with the same time only the last to arrive counts. ``hour`` is that of the later ping.
    """
    columns = ["route_id", "latitude", "longitude"]
    placed = in_blocks(pings.filter(geo.on_map(F.col("latitude"), F.col("longitude"))).select("bus_id", "time_received", "line_id", *columns))
    last = placed.groupBy("bus_id", "hour", "time_received").agg(F.max(F.struct("line_id", *columns)).alias("_last"))
    linked = linked_reports(last.select("bus_id", "hour", "time_received", "_last.*"), columns)
    before = F.col("before")
    hours = (clock_seconds(F.col("time_received")) - clock_seconds(before["time_received"])) / 3600
    metres = geo.distance_m(before["latitude"], before["longitude"], F.col("latitude"), F.col("longitude"))
    near = (before["route_id"] == F.col("route_id")) & (F.col("time_received") <= before["time_received"] + F.lit(max_gap))
    return linked.filter(near).select("route_id", "hour", (metres / 1000 / hours).alias("kmh"))


def route_speeds(pings: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Per route and hour with a leg (see ``route_legs``): ``legs`` and ``median_kmh``."""
    return exact_medians(route_legs(pings, max_gap), ["route_id", "hour"], "kmh", "median_kmh", "legs")


def route_headways(arrivals: DataFrame) -> DataFrame:
    """Per route and hour, the times between successive arrivals (see ``stop_arrivals``) at the same stop, over all its stops.

    ``mean_wait_min`` is how long a rider waits who comes at a random moment: long headways catch more riders.
    """
    blocks = arrivals.withColumn("hour", hour_of(F.col("reached_by"))).select("route_id", "stop_id", "hour", "reached_by")
    linked = with_neighbours(blocks, ["route_id", "stop_id"], "hour", ["reached_by"], [])
    minutes = (clock_seconds(F.col("reached_by")) - clock_seconds(F.col("before.reached_by"))) / 60
    return linked.select("route_id", "hour", minutes.alias("_m")).filter(F.col("_m").isNotNull()).groupBy("route_id", "hour").agg(
        F.count(F.lit(1)).alias("headways"),
        F.avg("_m").alias("mean_headway_min"),
        F.max("_m").alias("longest_headway_min"),
        (F.sum(F.col("_m") * F.col("_m")) / F.nullif(2 * F.sum("_m"), F.lit(0.0))).alias("mean_wait_min"),
    )


def hourly_density(pings: DataFrame) -> DataFrame:
    """How many different buses reported from each map cell in each hour, with the density tier.

    Each bus is first reduced to one row per hour and cell, so a busy cell costs one row per bus, not per ping.
    """
    placed = geo.with_cells(pings.select("time_received", "bus_id", "latitude", "longitude"), F.lit(geo.DEFAULT_ZOOM), "latitude", "longitude")
    buses = placed.select(hour_of(F.col("time_received")).alias("hour"), "cell_x", "cell_y", "bus_id").distinct()
    counted = buses.groupBy("hour", "cell_x", "cell_y").agg(F.count(F.lit(1)).alias("bus_count"))
    return counted.withColumn("tier", geo.tier(F.col("bus_count")))


def next_stop_etas(table: DataFrame, pings: DataFrame) -> DataFrame:
    """When each bus of the serving table reaches its next stop, at the usual speed of its route (median over all its legs)."""
    usual = exact_medians(route_legs(pings), ["route_id"], "kmh", "_kmh").select("route_id", "_kmh")
    distance = fields.finite_decimal_value(F.col("nextstopdistance"))
    ahead = table.select(
        F.col("busid").alias("busID"), F.col("nextstopid").alias("stop_id"), F.col("routeid").alias("route_id"),
        distance.alias("distance_m"), fields.iso_minute_time(F.col("timereceived")).alias("reported_at"),
    ).filter(F.col("stop_id").isNotNull() & (F.col("distance_m") >= 0))
    minutes = F.when(F.col("_kmh") > 0, F.col("distance_m") / (F.col("_kmh") * F.lit(1000 / 60)))
    return ahead.join(usual, "route_id", "left").select("busID", "stop_id", "route_id", "distance_m", "reported_at", minutes.alias("minutes"))


def route_paths(pings: DataFrame, step_m: float = PATH_STEP_M) -> DataFrame:
    """The path of each route and direction: the median position of the reports in each ``step_m`` metres along the trip."""
    along = F.col("distance_along")
    used = pings.filter(geo.on_map(F.col("latitude"), F.col("longitude")) & (along >= 0) & (along < MAX_DISTANCE_M))
    keys = ["route_id", "direction_id", "segment"]
    placed = reports(used, ["route_id", "direction_id", "latitude", "longitude", "distance_along"])
    placed = placed.withColumn("segment", F.floor(along / F.lit(step_m)).cast("bigint"))
    axes = placed.select(*keys, F.explode(F.array(*[F.struct(F.lit(axis).alias("axis"), F.col(name).alias("value")) for axis, name in (("lat", "latitude"), ("long", "longitude"))])).alias("_at"))
    medians = exact_medians(axes.select(*keys, "_at.*"), [*keys, "axis"], "value", "median", "reports")
    return medians.groupBy(*keys).agg(
        F.max("reports").alias("reports"), *(F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(axis) for axis in ("lat", "long"))
    )
