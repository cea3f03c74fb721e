"""Map viewports: geographic bounds of each view, and the buses it shows.

Finding the buses inside each view is a range join. Instead of comparing every
view with every bus, both sides are put on a tile grid and equi-joined on the
tile: each view picks a tile level at which its viewport spans at most two
tiles per axis, and each bus is placed on its tile at every level that a view uses. Tile
numbers are computed with the same monotone functions on both sides (and
clamped to the map), so a bus inside a view's bounds always lands in one of
the view's tiles; the exact bounds test then runs only on those candidates.
Spark's adaptive execution broadcasts whichever side turns out small at run
time, and splits a hot tile when one holds most of the fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import geo
from fleetpulse.operators.clusters import cluster_cells, place, used_levels
from fleetpulse.operators.serving import position_list

TILE_PX = 256


def viewport_bounds(views: DataFrame) -> DataFrame:
    """``view_id, zoom, south, north, west, east`` of every usable view (no wrap at 180 degrees)."""
    usable = views.filter(
        geo.usable_centre(F.col("center_lat"), F.col("center_lng"), F.col("zoom"))
        & (F.col("width_px") > 0)
        & (F.col("height_px") > 0)
    )
    zoom = F.col("zoom")
    px = geo.pixel_x(F.col("center_lng"), zoom)
    py = geo.pixel_y(F.col("center_lat"), zoom)
    half_w = F.col("width_px") / F.lit(2.0)
    half_h = F.col("height_px") / F.lit(2.0)
    return usable.select(
        "view_id",
        zoom.cast("int").alias("zoom"),
        geo.lat_of_pixel(py + half_h, zoom).alias("south"),
        geo.lat_of_pixel(py - half_h, zoom).alias("north"),
        geo.lon_of_pixel(px - half_w, zoom).alias("west"),
        geo.lon_of_pixel(px + half_w, zoom).alias("east"),
        F.col("width_px"),
        F.col("height_px"),
    )


def _tile_x(lon, level):
    n = F.pow(F.lit(2.0), level.cast("double"))
    t = F.floor((lon + F.lit(180.0)) / F.lit(360.0) * n)
    return F.least(F.greatest(t, F.lit(0)), n.cast("bigint") - 1).cast("bigint")


def _tile_y(lat, level):
    n = F.pow(F.lit(2.0), level.cast("double"))
    t = F.floor(geo.pixel_y(lat, level) / F.lit(float(TILE_PX)))
    return F.least(F.greatest(t, F.lit(0)), n.cast("bigint") - 1).cast("bigint")


def _view_tiles(bounds: DataFrame) -> DataFrame:
    span = F.greatest(F.col("width_px"), F.col("height_px")).cast("double")
    steps = F.greatest(F.ceil(F.log2(span / F.lit(float(TILE_PX)))), F.lit(0))
    level = F.greatest(F.col("zoom") - steps, F.lit(0)).cast("int")
    with_level = bounds.withColumn("_level", level)
    lv = F.col("_level")
    return (
        with_level.withColumn("_tx", F.explode(F.sequence(_tile_x(F.col("west"), lv), _tile_x(F.col("east"), lv))))
        .withColumn("_ty", F.explode(F.sequence(_tile_y(F.col("north"), lv), _tile_y(F.col("south"), lv))))
    )


def _position_tiles(positions: DataFrame, tiles: DataFrame) -> DataFrame:
    levels = positions.withColumn("_level", F.explode(used_levels(tiles, "_level")))
    lv = F.col("_level")
    return levels.withColumn("_tx", _tile_x(F.col("long"), lv)).withColumn("_ty", _tile_y(F.col("lat"), lv))


def visible_positions(positions: DataFrame, bounds: DataFrame) -> DataFrame:
    """``view_id, zoom, busID, long, lat`` for every usable view and every bus inside its bounds."""
    tiles = _view_tiles(bounds)
    candidates = _position_tiles(positions, tiles).join(tiles, ["_level", "_tx", "_ty"])
    inside = F.col("lat").between(F.col("south"), F.col("north")) & F.col("long").between(
        F.col("west"), F.col("east")
    )
    return candidates.filter(inside).select("view_id", "zoom", "busID", "long", "lat")


def viewport_positions(positions: DataFrame, views: DataFrame) -> DataFrame:
    """``view_id, busID, long, lat`` for every usable view and visible bus."""
    return visible_positions(positions, viewport_bounds(views)).select("view_id", "busID", "long", "lat")


def view_clusters(positions: DataFrame, views: DataFrame) -> DataFrame:
    """Density clusters of the buses visible in each view, at the view's zoom."""
    visible = visible_positions(positions, viewport_bounds(views))
    placed = place(visible, F.col("zoom"))
    return cluster_cells(placed, ["view_id"]).select(
        "view_id", "zoom", "cell_x", "cell_y", "bus_count", "lat", "lon", "tier"
    )


def view_snapshots(positions: DataFrame, views: DataFrame) -> DataFrame:
    """One snapshot record per usable view: its visible positions sorted by busID (empty if none)."""
    bounds = viewport_bounds(views)
    visible = visible_positions(positions, bounds)
    packed = visible.groupBy("view_id").agg(position_list().alias("positions"))
    empty = F.array().cast("array<struct<busID:string,long:double,lat:double>>")
    return (
        bounds.select("view_id")
        .join(packed, "view_id", "left")
        .select("view_id", F.coalesce("positions", empty).alias("positions"))
        .withColumn("bus_count", F.size("positions").cast("bigint"))
    )

