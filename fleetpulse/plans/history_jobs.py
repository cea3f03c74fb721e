"""Batch jobs over the ping history: stop arrivals, delays, speeds, headways, paths and density over the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import histories
from fleetpulse.plans.ingest_jobs import TYPED_LINES_SQL, clean_pings
from fleetpulse.sources import tables


def stop_arrival_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each bus reached each stop, as the basis for timetable and headway analysis."""
    return histories.stop_arrivals(clean_pings(spark, base_dir))


def route_delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per route and hour, how far buses' next-stop distances fall behind their previous report."""
    return histories.route_delays(clean_pings(spark, base_dir))


def route_speed_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical speed per route and hour, from each bus's successive pings."""
    return histories.route_speeds(clean_pings(spark, base_dir))


def route_headway_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per route and hour, the time between successive buses at the same stop, and how long riders wait."""
    return histories.route_headways(stop_arrival_history(spark, base_dir))


def route_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each route on the map, as the median positions along its trips."""
    return histories.route_paths(clean_pings(spark, base_dir))


def hourly_density_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour and map cell, how many different buses reported from there."""
    return histories.hourly_density(clean_pings(spark, base_dir))


def next_stop_etas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes until each bus on the map reaches its next stop, at its route's usual speed."""
    return histories.next_stop_etas(tables.bus_state(spark, base_dir), clean_pings(spark, base_dir))


# Reference SQL (DuckDB dialect) stating what the jobs return; the tests compare them.

REPORTS_SQL = TYPED_LINES_SQL + """
, reports AS (
    SELECT min(line_id) AS line_id, * EXCLUDE (line_id), date_trunc('hour', time_received) AS hour FROM clean GROUP BY ALL
)
"""

STOP_ARRIVALS_SQL = REPORTS_SQL + """
, marked AS (
    SELECT *, lead(time_received) OVER w AS next_time,
           coalesce(lag(next_stop_id) OVER w <> next_stop_id, true) AS begins
    FROM reports WINDOW w AS (PARTITION BY bus_id ORDER BY time_received, line_id)
), runs AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY bus_id ORDER BY time_received, line_id) AS run FROM marked
), arrivals AS (
    SELECT bus_id, next_stop_id AS stop_id, arg_max(route_id, (time_received, line_id)) AS route_id,
           arg_max(line_id, (time_received, line_id)) AS last_line_id, count(*) AS reports,
           min(time_received) AS approach_from, max(time_received) AS reached_after,
           arg_max(coalesce(next_time, 'infinity'::TIMESTAMP), (time_received, line_id)) AS reached_by
    FROM runs GROUP BY bus_id, run, next_stop_id
)
"""
STOP_ARRIVAL_HISTORY_SQL = STOP_ARRIVALS_SQL + "SELECT * FROM arrivals WHERE isfinite(reached_by)"

ROUTE_DELAY_REPORT_SQL = REPORTS_SQL + """
, linked AS (
    SELECT route_id, hour, next_stop_distance AS d, lag(next_stop_distance) OVER w AS p,
           lag(route_id) OVER w = route_id AND lag(next_stop_id) OVER w = next_stop_id AND isfinite(d) AND isfinite(p) AS compared
    FROM reports WINDOW w AS (PARTITION BY bus_id ORDER BY time_received, line_id)
)
SELECT route_id, hour, count(*) AS reports, count(*) FILTER (WHERE compared) AS compared,
       count(*) FILTER (WHERE compared AND d >= p) AS behind, avg(greatest(d - p, 0)) FILTER (WHERE compared) AS mean_behind_m
FROM linked GROUP BY route_id, hour
"""

ROUTE_LEGS_SQL = TYPED_LINES_SQL + """
, placed AS (
    SELECT * FROM clean WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY bus_id, time_received ORDER BY line_id DESC) = 1
), linked AS (
    SELECT route_id, time_received, radians(latitude) AS lat, radians(longitude) AS long,
           lag(route_id) OVER w AS route_before, lag(time_received) OVER w AS time_before,
           lag(radians(latitude)) OVER w AS lat_before, lag(radians(longitude)) OVER w AS long_before
    FROM placed WINDOW w AS (PARTITION BY bus_id ORDER BY time_received)
), legs AS (
    SELECT route_id, date_trunc('hour', time_received) AS hour,
           sin((lat - lat_before) / 2) ^ 2 + cos(lat) * cos(lat_before) * sin((long - long_before) / 2) ^ 2 AS h,
           2 * 6371 * atan2(sqrt(h), sqrt(1 - h)) / (epoch(time_received - time_before) / 3600) AS kmh
    FROM linked WHERE route_id = route_before AND time_received - time_before <= INTERVAL 30 MINUTE
)
"""
ROUTE_SPEED_REPORT_SQL = ROUTE_LEGS_SQL + """
SELECT route_id, hour, count(*) AS legs, median(kmh) AS median_kmh FROM legs GROUP BY route_id, hour
"""

ROUTE_HEADWAY_REPORT_SQL = STOP_ARRIVALS_SQL + """
, headways AS (
    SELECT route_id, date_trunc('hour', reached_by) AS hour,
           epoch(reached_by - lag(reached_by) OVER (PARTITION BY route_id, stop_id ORDER BY reached_by)) / 60 AS m
    FROM arrivals WHERE isfinite(reached_by)
)
SELECT route_id, hour, count(*) AS headways, avg(m) AS mean_headway_min, max(m) AS longest_headway_min,
       sum(m * m) / nullif(2 * sum(m), 0) AS mean_wait_min
FROM headways WHERE m IS NOT NULL GROUP BY route_id, hour
"""

ROUTE_PATHS_SQL = REPORTS_SQL + """
SELECT route_id, direction_id, floor(distance_along / 100)::BIGINT AS segment, count(*) AS reports,
       median(latitude) AS lat, median(longitude) AS long
FROM reports
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND distance_along >= 0 AND distance_along < 1e9
GROUP BY ALL
"""

HOURLY_DENSITY_MAP_SQL = TYPED_LINES_SQL + """
, placed AS (
    SELECT date_trunc('hour', time_received) AS hour, bus_id,
           floor((longitude + 180) / 360 * 2097152 / 60)::BIGINT AS cell_x,
           sin(radians(greatest(least(latitude, 85.05112878), -85.05112878))) AS s
    FROM clean WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), counted AS (
    SELECT hour, cell_x, floor((0.5 - ln((1 + s) / (1 - s)) / (4 * pi())) * 2097152 / 60)::BIGINT AS cell_y, count(DISTINCT bus_id) AS bus_count
    FROM placed GROUP BY ALL
)
SELECT *, CASE WHEN bus_count >= 100 THEN 'red' WHEN bus_count >= 10 THEN 'yellow' WHEN bus_count >= 2 THEN 'blue' ELSE 'single' END AS tier
FROM counted
"""

NEXT_STOP_ETAS_SQL = ROUTE_LEGS_SQL + r"""
, usual AS (SELECT route_id, median(kmh) AS kmh FROM legs GROUP BY route_id), ahead AS (
    SELECT busid AS "busID", nextstopid AS stop_id, routeid AS route_id,
           CASE WHEN regexp_full_match(nextstopdistance, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                THEN TRY_CAST(trim(nextstopdistance) AS DOUBLE) END AS distance_m,
           CASE WHEN regexp_full_match(timereceived, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}')
                THEN try_strptime(timereceived, '%Y-%m-%dT%H:%M') END AS reported_at
    FROM bus_state WHERE nextstopid IS NOT NULL
)
SELECT a.*, CASE WHEN u.kmh > 0 THEN distance_m / 1000 / u.kmh * 60 END AS minutes
FROM ahead a LEFT JOIN usual u USING (route_id) WHERE distance_m >= 0 AND isfinite(distance_m)
"""
