"""Web Mercator pixels, map grid cells, viewports and density tiers.

The map uses the standard Web Mercator projection: at zoom ``z`` the world is
``W = 256 * 2**z`` pixels wide and tall. Buses are grouped into square grid
cells of ``CELL_PX`` pixels; a cell at zoom ``z`` splits into four cells at
``z + 1``, because every pixel coordinate doubles exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latitude limit of the Web Mercator square map, in degrees.
MAX_MERCATOR_LAT = 85.05112878
# Side of a grid cell, in pixels at the cell's zoom.
CELL_PX = 60
# The map opens at this centre and zoom.
DEFAULT_CENTER = (40.7128, -74.0060)
DEFAULT_ZOOM = 13
# Zoom range of the cluster pyramid, and of usable map views.
PYRAMID_ZOOMS = (10, 16)
VIEW_ZOOMS = (0, 20)
# Radius of the sphere on which distances are measured, in metres.
EARTH_RADIUS_M = 6_371_000.0
# Density tiers by bus count: a lone bus, then under 10, under 100, and more.
TIERS = ["single", "blue", "yellow", "red"]


def world_px(zoom: Column) -> Column:
    """Width of the world map in pixels at ``zoom``: 256 * 2^zoom (exact in double)."""
    return F.lit(256.0) * F.pow(F.lit(2.0), zoom.cast("double"))


def pixel_x(lon: Column, zoom: Column) -> Column:
    """Web Mercator pixel column of a longitude at ``zoom``."""
    return (lon + F.lit(180.0)) / F.lit(360.0) * world_px(zoom)


def pixel_y(lat: Column, zoom: Column) -> Column:
    """Mercator pixel row; latitude is clamped to the square map first."""
    clamped = F.greatest(F.least(lat, F.lit(MAX_MERCATOR_LAT)), F.lit(-MAX_MERCATOR_LAT))
    s = F.sin(F.radians(clamped))
    return (
        F.lit(0.5) - F.log((F.lit(1.0) + s) / (F.lit(1.0) - s)) / F.lit(4.0 * math.pi)
    ) * world_px(zoom)


def lon_of_pixel(x: Column, zoom: Column) -> Column:
    """Longitude of a pixel column at ``zoom`` (no wrap at 180 degrees)."""
    return x / world_px(zoom) * F.lit(360.0) - F.lit(180.0)


def lat_of_pixel(y: Column, zoom: Column) -> Column:
    """Latitude of a pixel row at ``zoom``, the inverse of ``pixel_y``."""
    return F.degrees(F.atan(F.sinh(F.lit(math.pi) * (F.lit(1.0) - F.lit(2.0) * y / world_px(zoom)))))


def cell_of(pixel: Column) -> Column:
    """Grid cell number of a pixel coordinate (cells of ``CELL_PX`` pixels)."""
    return F.floor(pixel / F.lit(float(CELL_PX))).cast("bigint")


def on_map(lat: Column, lon: Column) -> Column:
    """True for coordinates that can be placed on the map."""
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees, exact for near and for opposite points."""
    phi_a, phi_b = F.radians(lat_a), F.radians(lat_b)
    h = F.pow(F.sin((phi_b - phi_a) / 2), 2) + F.cos(phi_a) * F.cos(phi_b) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    h = F.least(h, F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(h), F.sqrt(1 - h))


def with_cells(positions, zoom: Column, lat: str = "lat", lon: str = "long"):
    """Add ``px``, ``py``, ``cell_x`` and ``cell_y`` at ``zoom``; drops points off the map."""
    return (
        positions.filter(on_map(F.col(lat), F.col(lon)))
        .withColumn("px", pixel_x(F.col(lon), zoom))
        .withColumn("py", pixel_y(F.col(lat), zoom))
        .withColumn("cell_x", cell_of(F.col("px")))
        .withColumn("cell_y", cell_of(F.col("py")))
    )


def micro_degrees(coord: Column) -> Column:
    """Coordinate rounded to millionths of a degree (half away from zero), as an integer."""
    return F.round(coord * F.lit(1e6)).cast("bigint")


def centroid_sums(lat: str = "lat", lon: str = "long") -> list[Column]:
    """Order-independent partial sums for a cluster centroid."""
    return [
        F.count(F.lit(1)).alias("bus_count"),
        F.sum(micro_degrees(F.col(lat))).alias("_lat_e6"),
        F.sum(micro_degrees(F.col(lon))).alias("_lon_e6"),
    ]


def centroid(count: Column, lat_e6: Column, lon_e6: Column) -> list[Column]:
    """Cluster centroid ``lat``, ``lon`` from the integer micro-degree sums and the count."""
    return [
        (lat_e6 / count / F.lit(1e6)).alias("lat"),
        (lon_e6 / count / F.lit(1e6)).alias("lon"),
    ]


def tier(count: Column) -> Column:
    """Density tier of a cluster of ``count`` buses."""
    return (
        F.when(count >= 100, F.lit("red"))
        .when(count >= 10, F.lit("yellow"))
        .when(count >= 2, F.lit("blue"))
        .otherwise(F.lit("single"))
    )


def usable_centre(lat: Column, lng: Column, zoom: Column) -> Column:
    """True for a map centre and zoom that can be drawn: non-null, on the square map, zoom 0 to 20."""
    return (
        lat.isNotNull()
        & lng.isNotNull()
        & zoom.isNotNull()
        & (F.abs(lat) <= F.lit(MAX_MERCATOR_LAT))
        & (F.abs(lng) <= F.lit(180.0))
        & zoom.between(*VIEW_ZOOMS)
    )
