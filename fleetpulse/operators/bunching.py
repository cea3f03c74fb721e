"""The nearest other bus of the same route, for every bus on the map.

Positions are points on a sphere, cut into cubes of space rather than of latitude
and longitude, so the 180 degree line and the poles are places like any other. A
bus looks through its own cube and the 26 around it; whatever lies nearer than a cube's side
is in there. Buses that find nothing so near go on with cubes four times as large.
Most are done after a few rounds, and no round compares all pairs of a route: first, buses at
exactly the same place count as one point, and the first cubes hold only buses within a street's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import geo
from fleetpulse.session import shared_folder

FIRST_SIDE_M = 64.0
GROWTH = 4.0


def _cube(lat: Column, lon: Column, side: float) -> list[Column]:
    phi, theta, scale = F.radians(lat), F.radians(lon), geo.EARTH_RADIUS_M / side
    return [
        F.floor(F.cos(phi) * F.cos(theta) * scale).cast("bigint").alias("_x"),
        F.floor(F.cos(phi) * F.sin(theta) * scale).cast("bigint").alias("_y"),
        F.floor(F.sin(phi) * scale).cast("bigint").alias("_z"),
    ]


def _around(cubes: DataFrame) -> DataFrame:
    """One row for each cube next to a row's own, and for its own."""
    for axis in ("_x", "_y", "_z"):
        cubes = cubes.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    return cubes


def nearest_on_route(buses: DataFrame) -> DataFrame:
    """``busID, route_id, nearest_bus, distance_m`` for each row of ``busID, route_id, lat, long``.

    Rows without a route or off the map are left out. Of several equally near buses the first by id is named.
    A bus alone on its route has null in both. Bus ids must be unique.
    """
    shared_folder(buses.sparkSession)
    # Names for one and the same place: both sides of the 180 degree line, and all longitudes at a pole.
    lon = F.when(F.abs("lat") == 90, 0.0).when(F.col("long") == 180, -180.0).otherwise(F.col("long") + 0.0)
    placed = buses.filter(F.col("route_id").isNotNull() & geo.on_map(F.col("lat"), F.col("long"))).select("busID", "route_id", (F.col("lat") + 0.0).alias("lat"), lon.alias("lon"))
    spot = ["route_id", "lat", "lon"]
    points = placed.groupBy(*spot).agg(F.min("busID").alias("first"), F.count(F.lit(1)).alias("n"))
    shared = placed.join(points.filter("n > 1"), spot)
    second = shared.filter("busID != first").groupBy(*spot).agg(F.min("busID").alias("second"))
    together = shared.join(second, spot).select("busID", "route_id", F.when(F.col("busID") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("nearest_bus"), F.lit(0.0).alias("distance_m"))

    routes = points.groupBy("route_id").agg(F.count(F.lit(1)).alias("points"))
    points = points.join(routes, "route_id").checkpoint()
    lonely = points.filter("n = 1 and points = 1").select(F.col("first").alias("busID"), "route_id", F.lit(None).cast("string").alias("nearest_bus"), F.lit(None).cast("double").alias("distance_m"))
    found = together.unionByName(lonely)
    others = points.filter("points > 1").select("route_id", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), F.col("first").alias("_other"))
    looking = points.filter("n = 1 and points > 1").select(F.col("first").alias("busID"), *spot)
    side = FIRST_SIDE_M
    while not looking.isEmpty():
        theirs = others.select("*", *_cube(F.col("_lat"), F.col("_lon"), side))
        near = _around(looking.select("*", *_cube(F.col("lat"), F.col("lon"), side))).join(theirs, ["route_id", "_x", "_y", "_z"]).filter("busID != _other")
        metres = geo.distance_m(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))
        best = near.groupBy("busID").agg(F.min(F.struct(metres.alias("distance_m"), F.col("_other").alias("nearest_bus"))).alias("best"))
        step = looking.join(best, "busID", "left").checkpoint()
        sure = F.coalesce(F.col("best.distance_m") <= side, F.lit(False))
        found = found.unionByName(step.filter(sure).select("busID", "route_id", "best.nearest_bus", "best.distance_m"))
        looking = step.filter(~sure).drop("best")
        side *= GROWTH
    return found
