"""Batch jobs that serve the map: position feed, snapshots, viewports and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import fields as fx
from fleetpulse.functions import geo
from fleetpulse.operators import bunching, clusters, greedy, serving, viewports
from fleetpulse.sources import tables


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.position_feed(tables.bus_state(spark, base_dir))


def serve_position_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bus of the serving table with numeric coordinates."""
    return _feed(spark, base_dir)


def position_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole fleet's positions packed into one record."""
    return serving.position_snapshot(_feed(spark, base_dir))


def bus_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One labelled map marker per position."""
    return serving.markers(_feed(spark, base_dir))


def viewport_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geographic bounds of every usable map view."""
    return viewports.viewport_bounds(tables.map_views(spark, base_dir)).drop("width_px", "height_px")


def viewport_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buses visible in each map view."""
    return viewports.viewport_positions(_feed(spark, base_dir), tables.map_views(spark, base_dir))


def map_view_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density clusters of the buses visible in each map view, at its zoom."""
    return viewports.view_clusters(_feed(spark, base_dir), tables.map_views(spark, base_dir))


def view_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """One snapshot record per map view with its visible positions."""
    return viewports.view_snapshots(_feed(spark, base_dir), tables.map_views(spark, base_dir))


def density_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid clusters of the fleet at the default zoom."""
    return clusters.density_clusters(_feed(spark, base_dir))


def cluster_pyramid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid clusters at every zoom from 10 to 16."""
    return clusters.cluster_pyramid(_feed(spark, base_dir))


def cluster_parent_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pyramid cluster linked to its parent one zoom lower."""
    return clusters.parent_links(clusters.cluster_pyramid(_feed(spark, base_dir)))


def tier_summary_by_zoom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters and buses per density tier and zoom."""
    return clusters.tier_summary(clusters.cluster_pyramid(_feed(spark, base_dir)))


def cluster_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buses inside each clicked cluster."""
    return clusters.cluster_members(_feed(spark, base_dir), tables.map_views(spark, base_dir))


def cluster_drilldown_children(spark: SparkSession, base_dir: str) -> DataFrame:
    """The finer clusters each clicked cluster splits into one zoom deeper."""
    return clusters.drilldown_children(_feed(spark, base_dir), tables.map_views(spark, base_dir))


def cell_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The position snapshot split per map cell at the default zoom."""
    return clusters.cell_snapshots(_feed(spark, base_dir))


def bus_map_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pixel and cell of every bus at the default zoom."""
    return clusters.bus_cells(_feed(spark, base_dir))


def route_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per route: how many buses of the feed run it now, and their centroid, for route map layers.

    Buses without a route form their own group (null ``routeid``). The centroid
    is computed as for density clusters, from integer sums of micro-degrees.
    """
    table = tables.bus_state(spark, base_dir)
    feed = serving.position_feed(table).join(table.select(F.col("busid").alias("busID"), "routeid"), "busID")
    counted = feed.groupBy("routeid").agg(*geo.centroid_sums("lat", "long"))
    return counted.select(
        "routeid", "bus_count", *geo.centroid(F.col("bus_count"), F.col("_lat_e6"), F.col("_lon_e6"))
    )


# Minutes without a report after which a bus still shown on the map is stale.
STALE_AFTER_MINUTES = 30


def bus_staleness_report(spark: SparkSession, base_dir: str, stale_after: int = STALE_AFTER_MINUTES) -> DataFrame:
    """Per bus of the serving table: minutes since its last report, and whether it is stale.

    The map keeps every bus at its last position, also after it stops
    reporting. The clock is the newest time received in the table, so the
    report reads the table as of its own last update. Rows whose time is not
    ``yyyy-MM-ddTHH:mm`` get no minutes and are not flagged.
    """
    table = tables.bus_state(spark, base_dir).select(
        "busid", "timereceived", fx.iso_minute_time(F.col("timereceived")).alias("_t")
    )
    # The newest time as a scalar subquery: no join and nothing through the driver.
    newest = table.agg(F.max("_t")).scalar()
    minutes = F.timestamp_diff("MINUTE", F.col("_t"), newest)
    return table.select(
        "busid",
        "timereceived",
        minutes.alias("minutes_silent"),
        (minutes > F.lit(stale_after)).alias("stale"),
    )


def route_bunching(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every bus on the map, the nearest other bus of the same route and how far away it is."""
    routes = tables.bus_state(spark, base_dir).select(F.col("busid").alias("busID"), F.col("routeid").alias("route_id"))
    return bunching.nearest_on_route(_feed(spark, base_dir).join(routes, "busID"))


def greedy_marker_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters at the default zoom as a greedy marker clusterer forms them, in bus id order."""
    return greedy.greedy_clusters(_feed(spark, base_dir))


# Reference SQL (DuckDB dialect) stating what the map jobs return, over the
# stored tables registered as views under their names. The tests compare the
# jobs with these queries.

FEED_SQL = r"""
WITH parsed AS (
    SELECT busid AS "busID",
        CASE WHEN regexp_full_match(longitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
             THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS long,
        CASE WHEN regexp_full_match(latitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
             THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat
    FROM bus_state
), feed AS (
    SELECT * FROM parsed
    WHERE lat IS NOT NULL AND long IS NOT NULL AND isfinite(lat) AND isfinite(long)
), on_map AS (
    SELECT * FROM feed WHERE lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180
)
"""


def placed_sql(zoom_expr: str, source: str = "on_map", extra: str = "") -> str:
    """SQL projecting positions of ``source`` to pixels at ``zoom_expr``."""
    world = f"(256.0 * pow(2.0, {zoom_expr}))"
    s = "sin(radians(greatest(least(lat, 85.05112878), -85.05112878)))"
    return f"""
    SELECT {extra} "busID", long, lat, CAST({zoom_expr} AS INTEGER) AS zoom,
           (long + 180.0) / 360.0 * {world} AS px,
           (0.5 - ln((1.0 + {s}) / (1.0 - {s})) / (4.0 * pi())) * {world} AS py
    FROM {source}
    """


CELLS_SQL = """
    SELECT *, CAST(floor(px / 60.0) AS BIGINT) AS cell_x, CAST(floor(py / 60.0) AS BIGINT) AS cell_y
    FROM placed
"""


def clusters_sql(group: str = "") -> str:
    """SQL grouping the ``cells`` rows into clusters with centroid and tier."""
    return f"""
    SELECT {group} zoom, cell_x, cell_y, count(*) AS bus_count,
           CAST(sum(CAST(round(lat * 1e6) AS BIGINT)) AS BIGINT) / count(*) / 1e6 AS lat,
           CAST(sum(CAST(round(long * 1e6) AS BIGINT)) AS BIGINT) / count(*) / 1e6 AS lon,
           CASE WHEN count(*) >= 100 THEN 'red' WHEN count(*) >= 10 THEN 'yellow'
                WHEN count(*) >= 2 THEN 'blue' ELSE 'single' END AS tier
    FROM cells GROUP BY {group} zoom, cell_x, cell_y
    """


SERVE_POSITION_FEED_SQL = FEED_SQL + 'SELECT "busID", long, lat FROM feed'

POSITION_SNAPSHOT_SQL = FEED_SQL + """
SELECT coalesce(list(struct_pack("busID" := "busID", long := long, lat := lat) ORDER BY "busID"), []) AS positions,
       CAST(count(*) AS BIGINT) AS bus_count
FROM feed
"""

BUS_MARKERS_SQL = FEED_SQL + """
SELECT struct_pack(lat := lat, lng := long) AS position, "busID" AS label FROM feed
"""

DENSITY_CLUSTERS_SQL = (
    FEED_SQL + f", placed AS ({placed_sql('13')}), cells AS ({CELLS_SQL}) " + clusters_sql()
)

BUS_MAP_CELLS_SQL = (
    FEED_SQL + f", placed AS ({placed_sql('13')}), cells AS ({CELLS_SQL}) "
    + 'SELECT "busID", px, py, cell_x, cell_y FROM cells'
)

CELL_SNAPSHOTS_SQL = (
    FEED_SQL + f", placed AS ({placed_sql('13')}), cells AS ({CELLS_SQL}) "
    + """SELECT zoom, cell_x, cell_y,
              list(struct_pack("busID" := "busID", long := long, lat := lat) ORDER BY "busID") AS positions,
              CAST(count(*) AS BIGINT) AS bus_count
       FROM cells GROUP BY zoom, cell_x, cell_y"""
)

_PYRAMID_CTE = (
    FEED_SQL
    + ", zooms AS (SELECT CAST(range AS INTEGER) AS z FROM range(10, 17)), "
    + "levels AS (SELECT on_map.*, zooms.z FROM on_map, zooms), "
    + f"placed AS ({placed_sql('z', 'levels')}), cells AS ({CELLS_SQL}), "
    + f"pyramid AS ({clusters_sql()})"
)

CLUSTER_PYRAMID_SQL = _PYRAMID_CTE + " SELECT * FROM pyramid"

CLUSTER_PARENT_LINKS_SQL = _PYRAMID_CTE + """
SELECT c.zoom, c.cell_x, c.cell_y, c.bus_count,
       CAST(floor(c.cell_x / 2) AS BIGINT) AS parent_x, CAST(floor(c.cell_y / 2) AS BIGINT) AS parent_y,
       p.bus_count AS parent_count, c.bus_count / p.bus_count AS share
FROM pyramid c JOIN pyramid p
  ON p.zoom = c.zoom - 1 AND p.cell_x = floor(c.cell_x / 2) AND p.cell_y = floor(c.cell_y / 2)
"""

TIER_SUMMARY_BY_ZOOM_SQL = _PYRAMID_CTE + """
, grid AS (
    SELECT z.z AS zoom, t.tier FROM zooms z,
    (SELECT unnest(['single', 'blue', 'yellow', 'red']) AS tier) t
)
SELECT g.zoom, g.tier, CAST(count(p.zoom) AS BIGINT) AS clusters,
       CAST(coalesce(sum(p.bus_count), 0) AS BIGINT) AS buses
FROM grid g LEFT JOIN pyramid p ON p.zoom = g.zoom AND p.tier = g.tier
GROUP BY g.zoom, g.tier
"""

_BOUNDS_CTE = r"""
, usable AS (
    SELECT view_id, zoom, width_px, height_px,
           (center_lng + 180.0) / 360.0 * (256.0 * pow(2.0, zoom)) AS cpx,
           (0.5 - ln((1.0 + sin(radians(center_lat))) / (1.0 - sin(radians(center_lat)))) / (4.0 * pi()))
               * (256.0 * pow(2.0, zoom)) AS cpy,
           256.0 * pow(2.0, zoom) AS w
    FROM map_views
    WHERE center_lat IS NOT NULL AND center_lng IS NOT NULL AND zoom IS NOT NULL
      AND abs(center_lat) <= 85.05112878 AND abs(center_lng) <= 180 AND zoom BETWEEN 0 AND 20
      AND width_px > 0 AND height_px > 0
), bounds AS (
    SELECT view_id, CAST(zoom AS INTEGER) AS zoom,
           degrees(atan(sinh(pi() * (1.0 - 2.0 * (cpy + height_px / 2.0) / w)))) AS south,
           degrees(atan(sinh(pi() * (1.0 - 2.0 * (cpy - height_px / 2.0) / w)))) AS north,
           (cpx - width_px / 2.0) / w * 360.0 - 180.0 AS west,
           (cpx + width_px / 2.0) / w * 360.0 - 180.0 AS east
    FROM usable
), visible AS (
    SELECT b.view_id, b.zoom, f."busID", f.long, f.lat
    FROM bounds b JOIN feed f
      ON f.lat BETWEEN b.south AND b.north AND f.long BETWEEN b.west AND b.east
)
"""

VIEWPORT_BOUNDS_SQL = FEED_SQL + _BOUNDS_CTE + "SELECT * FROM bounds"

VIEWPORT_POSITIONS_SQL = FEED_SQL + _BOUNDS_CTE + 'SELECT view_id, "busID", long, lat FROM visible'

VIEW_SNAPSHOTS_SQL = FEED_SQL + _BOUNDS_CTE + """
SELECT b.view_id,
       coalesce(list(struct_pack("busID" := v."busID", long := v.long, lat := v.lat) ORDER BY v."busID")
                FILTER (WHERE v."busID" IS NOT NULL), []) AS positions,
       CAST(count(v."busID") AS BIGINT) AS bus_count
FROM bounds b LEFT JOIN visible v USING (view_id)
GROUP BY b.view_id
"""

MAP_VIEW_CLUSTERS_SQL = (
    FEED_SQL
    + _BOUNDS_CTE
    + ", visible_on_map AS (SELECT * FROM visible WHERE lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180)"
    + f", placed AS ({placed_sql('zoom', 'visible_on_map', 'view_id,')}), cells AS ({CELLS_SQL}) "
    + clusters_sql("view_id,")
)

_CLICKS_CTE = r"""
, clicks AS (
    SELECT view_id, CAST(zoom AS INTEGER) AS zoom,
           CAST(floor((center_lng + 180.0) / 360.0 * (256.0 * pow(2.0, zoom)) / 60.0) AS BIGINT) AS cell_x,
           CAST(floor((0.5 - ln((1.0 + sin(radians(center_lat))) / (1.0 - sin(radians(center_lat)))) / (4.0 * pi()))
               * (256.0 * pow(2.0, zoom)) / 60.0) AS BIGINT) AS cell_y
    FROM map_views
    WHERE action = 'cluster_click' AND center_lat IS NOT NULL AND center_lng IS NOT NULL
      AND zoom IS NOT NULL AND abs(center_lat) <= 85.05112878 AND abs(center_lng) <= 180
      AND zoom BETWEEN 0 AND 20
), zooms AS (SELECT CAST(range AS INTEGER) AS z FROM range(0, 21))
, levels AS (SELECT on_map.*, zooms.z FROM on_map, zooms)
"""

_MEMBERS_CTE = (
    _CLICKS_CTE
    + f", placed AS ({placed_sql('z', 'levels')}), cells AS ({CELLS_SQL}), "
    + """members AS (
        SELECT k.view_id, k.zoom, k.cell_x, k.cell_y, c."busID", c.long, c.lat
        FROM clicks k JOIN cells c ON c.zoom = k.zoom AND c.cell_x = k.cell_x AND c.cell_y = k.cell_y
    )"""
)

CLUSTER_MEMBERS_SQL = FEED_SQL + _MEMBERS_CTE + " SELECT * FROM members"

CLUSTER_DRILLDOWN_CHILDREN_SQL = (
    FEED_SQL
    + _MEMBERS_CTE
    + ", deeper AS (SELECT view_id, \"busID\", long, lat, zoom + 1 AS z FROM members WHERE zoom < 20)"
    + f", placed2 AS ({placed_sql('z', 'deeper', 'view_id,')})"
    + ", cells2 AS (SELECT *, CAST(floor(px / 60.0) AS BIGINT) AS cell_x, "
    + "CAST(floor(py / 60.0) AS BIGINT) AS cell_y FROM placed2)"
    + clusters_sql("view_id,").replace("FROM cells GROUP", "FROM cells2 GROUP")
)

ROUTE_POSITIONS_SQL = FEED_SQL + """
SELECT s.routeid, count(*) AS bus_count,
       CAST(sum(CAST(round(f.lat * 1e6) AS BIGINT)) AS BIGINT) / count(*) / 1e6 AS lat,
       CAST(sum(CAST(round(f.long * 1e6) AS BIGINT)) AS BIGINT) / count(*) / 1e6 AS lon
FROM feed f JOIN bus_state s ON s.busid = f."busID"
GROUP BY s.routeid
"""

BUS_STALENESS_REPORT_SQL = r"""
WITH t AS (
    SELECT busid, timereceived,
           CASE WHEN regexp_full_match(timereceived, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}')
                THEN try_strptime(timereceived, '%Y-%m-%dT%H:%M') END AS ts
    FROM bus_state
), newest AS (SELECT max(ts) AS newest FROM t)
SELECT busid, timereceived,
       CAST(date_diff('minute', ts, newest) AS BIGINT) AS minutes_silent,
       date_diff('minute', ts, newest) > 30 AS stale
FROM t, newest
"""
