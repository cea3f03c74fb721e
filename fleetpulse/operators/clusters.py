"""Grid density clusters of bus positions, at one zoom or a pyramid of zooms.

A cluster is a grid cell (``CELL_PX`` pixels square at its zoom) holding at
least one bus. Its centroid is the mean of its members' coordinates rounded to
millionths of a degree, summed as integers so that the result never depends on
row order or partitioning. Clustering is one hash aggregation by cell with
map-side partial sums, so a dense hub costs one partial row per partition.

Positions are ``busID, long, lat`` rows (the position feed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import geo
from fleetpulse.operators.serving import position_list

CLUSTER_COLUMNS = ["zoom", "cell_x", "cell_y", "bus_count", "lat", "lon", "tier"]


def place(positions: DataFrame, zoom) -> DataFrame:
    """Positions on the map with ``zoom, px, py, cell_x, cell_y``; points off the map are dropped.

    ``zoom`` is an int or a column of the positions.
    """
    zoom_col = F.lit(zoom) if isinstance(zoom, int) else zoom
    placed = positions.withColumn("zoom", zoom_col.cast("int"))
    return geo.with_cells(placed, F.col("zoom"))


def cluster_cells(placed: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Aggregate placed positions into clusters per ``group + [zoom, cell_x, cell_y]``."""
    keys = (group or []) + ["zoom", "cell_x", "cell_y"]
    counted = placed.groupBy(*keys).agg(*geo.centroid_sums())
    return counted.select(
        *keys,
        "bus_count",
        *geo.centroid(F.col("bus_count"), F.col("_lat_e6"), F.col("_lon_e6")),
        geo.tier(F.col("bus_count")).alias("tier"),
    )


def density_clusters(positions: DataFrame, zoom: int = geo.DEFAULT_ZOOM) -> DataFrame:
    """Clusters of the positions at one zoom level."""
    return cluster_cells(place(positions, zoom))


def cluster_pyramid(positions: DataFrame, zooms: tuple[int, int] = geo.PYRAMID_ZOOMS) -> DataFrame:
    """Clusters at every zoom level from ``zooms[0]`` to ``zooms[1]``, inclusive."""
    levels = positions.withColumn("_zoom", F.explode(F.sequence(F.lit(zooms[0]), F.lit(zooms[1]))))
    return cluster_cells(place(levels, F.col("_zoom")).drop("_zoom"))


def parent_links(pyramid: DataFrame) -> DataFrame:
    """Link each cluster to its parent cell one zoom lower; the lowest zoom has no parents."""
    child = pyramid.select(
        "zoom",
        "cell_x",
        "cell_y",
        "bus_count",
        F.floor(F.col("cell_x") / 2).cast("bigint").alias("parent_x"),
        F.floor(F.col("cell_y") / 2).cast("bigint").alias("parent_y"),
    )
    parent = pyramid.select(
        (F.col("zoom") + 1).alias("zoom"),
        F.col("cell_x").alias("parent_x"),
        F.col("cell_y").alias("parent_y"),
        F.col("bus_count").alias("parent_count"),
    )
    return child.join(parent, ["zoom", "parent_x", "parent_y"]).select(
        "zoom",
        "cell_x",
        "cell_y",
        "bus_count",
        "parent_x",
        "parent_y",
        "parent_count",
        (F.col("bus_count") / F.col("parent_count")).alias("share"),
    )


def tier_summary(pyramid: DataFrame, zooms: tuple[int, int] = geo.PYRAMID_ZOOMS) -> DataFrame:
    """Clusters and buses per zoom and tier, with zero rows for empty tiers."""
    counts = pyramid.groupBy("zoom", "tier").agg(
        F.count(F.lit(1)).alias("clusters"), F.sum("bus_count").alias("buses")
    )
    grid = (
        pyramid.sparkSession.range(1)
        .select(F.explode(F.sequence(F.lit(zooms[0]), F.lit(zooms[1]))).alias("zoom"))
        .select("zoom", F.explode(F.array(*[F.lit(t) for t in geo.TIERS])).alias("tier"))
    )
    return grid.join(counts, ["zoom", "tier"], "left").select(
        F.col("zoom").cast("int").alias("zoom"),
        "tier",
        F.coalesce("clusters", F.lit(0)).cast("bigint").alias("clusters"),
        F.coalesce("buses", F.lit(0)).cast("bigint").alias("buses"),
    )


def cell_snapshots(positions: DataFrame, zoom: int = geo.DEFAULT_ZOOM) -> DataFrame:
    """The position snapshot split per map cell, each list sorted by busID."""
    placed = place(positions, zoom)
    return placed.groupBy("zoom", "cell_x", "cell_y").agg(position_list().alias("positions")).select(
        "zoom", "cell_x", "cell_y", "positions", F.size("positions").cast("bigint").alias("bus_count")
    )


def bus_cells(positions: DataFrame, zoom: int = geo.DEFAULT_ZOOM) -> DataFrame:
    """Pixel and cell of every position at one zoom."""
    return place(positions, zoom).select("busID", "px", "py", "cell_x", "cell_y")


def used_levels(rows: DataFrame, level: str):
    """The different values of ``level``, at most one per zoom, as an array within a query over other rows."""
    return F.coalesce(rows.agg(F.array_sort(F.collect_set(F.col(level).cast("int")))).scalar(), F.array().cast("array<int>"))


def zoom_cells(positions: DataFrame, cells: DataFrame) -> DataFrame:
    """Each position placed at every zoom that ``cells`` has (one row per position and zoom)."""
    levels = positions.withColumn("_zoom", F.explode(used_levels(cells, "zoom")))
    return place(levels, F.col("_zoom")).drop("_zoom")


def clicked_cells(views: DataFrame) -> DataFrame:
    """The cell under each ``cluster_click`` view's centre, at the view's zoom."""
    clicks = views.filter(
        (F.col("action") == "cluster_click")
        & geo.usable_centre(F.col("center_lat"), F.col("center_lng"), F.col("zoom"))
    )
    zoom = F.col("zoom")
    return clicks.select(
        "view_id",
        zoom.cast("int").alias("zoom"),
        geo.cell_of(geo.pixel_x(F.col("center_lng"), zoom)).alias("cell_x"),
        geo.cell_of(geo.pixel_y(F.col("center_lat"), zoom)).alias("cell_y"),
    )


def cluster_members(positions: DataFrame, views: DataFrame) -> DataFrame:
    """Buses inside the clicked cell of every ``cluster_click`` view.

    An equi-join on ``(zoom, cell_x, cell_y)``: positions are placed at every
    clicked zoom, so no pair of rows is compared outside its cell.
    """
    clicked = clicked_cells(views)
    placed = zoom_cells(positions, clicked).select("zoom", "cell_x", "cell_y", "busID", "long", "lat")
    return clicked.join(placed, ["zoom", "cell_x", "cell_y"]).select(
        "view_id", "zoom", "cell_x", "cell_y", "busID", "long", "lat"
    )


def drilldown_children(positions: DataFrame, views: DataFrame) -> DataFrame:
    """The clusters one zoom deeper that each clicked cell splits into.

    A cell's pixels double at the next zoom, so the members of cell (x, y) fall
    exactly into the children (2x..2x+1, 2y..2y+1).
    """
    members = cluster_members(positions, views).filter(F.col("zoom") < geo.VIEW_ZOOMS[1])
    deeper = place(
        members.select("view_id", "busID", "long", "lat", (F.col("zoom") + 1).alias("_next")),
        F.col("_next"),
    ).drop("_next")
    return cluster_cells(deeper, ["view_id"]).select("view_id", *CLUSTER_COLUMNS)
