"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from fleetpulse.plans import history_jobs, ingest_jobs, map_jobs
from support import assert_same_rows, duck_rows, spark_rows

CASES = [
    (ingest_jobs.clean_pings, ingest_jobs.CLEAN_PINGS_SQL),
    (ingest_jobs.ingest_ping_files, ingest_jobs.CLEAN_PINGS_SQL),
    (ingest_jobs.ping_rejects, ingest_jobs.PING_REJECTS_SQL),
    (ingest_jobs.ingest_file_audit, ingest_jobs.FILE_AUDIT_SQL),
    (ingest_jobs.current_positions, ingest_jobs.CURRENT_POSITIONS_SQL),
    (ingest_jobs.current_positions_event_time, ingest_jobs.CURRENT_POSITIONS_EVENT_TIME_SQL),
    (ingest_jobs.late_ping_buses, ingest_jobs.LATE_PING_BUSES_SQL),
    (ingest_jobs.files_to_serving_table, ingest_jobs.FILES_TO_SERVING_TABLE_SQL),
    (ingest_jobs.event_time_serving_table, ingest_jobs.EVENT_TIME_SERVING_TABLE_SQL),
    (ingest_jobs.fleet_clusters_from_pings, ingest_jobs.FLEET_CLUSTERS_FROM_PINGS_SQL),
    (map_jobs.serve_position_feed, map_jobs.SERVE_POSITION_FEED_SQL),
    (map_jobs.position_snapshot, map_jobs.POSITION_SNAPSHOT_SQL),
    (map_jobs.bus_markers, map_jobs.BUS_MARKERS_SQL),
    (map_jobs.density_clusters, map_jobs.DENSITY_CLUSTERS_SQL),
    (map_jobs.bus_map_cells, map_jobs.BUS_MAP_CELLS_SQL),
    (map_jobs.cell_snapshots, map_jobs.CELL_SNAPSHOTS_SQL),
    (map_jobs.cluster_pyramid, map_jobs.CLUSTER_PYRAMID_SQL),
    (map_jobs.cluster_parent_links, map_jobs.CLUSTER_PARENT_LINKS_SQL),
    (map_jobs.tier_summary_by_zoom, map_jobs.TIER_SUMMARY_BY_ZOOM_SQL),
    (map_jobs.viewport_bounds, map_jobs.VIEWPORT_BOUNDS_SQL),
    (map_jobs.viewport_positions, map_jobs.VIEWPORT_POSITIONS_SQL),
    (map_jobs.view_snapshots, map_jobs.VIEW_SNAPSHOTS_SQL),
    (map_jobs.map_view_clusters, map_jobs.MAP_VIEW_CLUSTERS_SQL),
    (map_jobs.cluster_members, map_jobs.CLUSTER_MEMBERS_SQL),
    (map_jobs.cluster_drilldown_children, map_jobs.CLUSTER_DRILLDOWN_CHILDREN_SQL),
    (map_jobs.route_positions, map_jobs.ROUTE_POSITIONS_SQL),
    (map_jobs.bus_staleness_report, map_jobs.BUS_STALENESS_REPORT_SQL),
    (history_jobs.stop_arrival_history, history_jobs.STOP_ARRIVAL_HISTORY_SQL),
    (history_jobs.route_delay_report, history_jobs.ROUTE_DELAY_REPORT_SQL),
    (history_jobs.route_headway_report, history_jobs.ROUTE_HEADWAY_REPORT_SQL),
    (history_jobs.route_paths, history_jobs.ROUTE_PATHS_SQL),
    (history_jobs.hourly_density_map, history_jobs.HOURLY_DENSITY_MAP_SQL),
    (history_jobs.next_stop_etas, history_jobs.NEXT_STOP_ETAS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, tables, job, sql):
    base = request.getfixturevalue(tables)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(base, sql))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_speeds_match_reference_sql(spark, request, tables):
    """Speeds pass through sines and roots, whose last digits differ between engines."""
    base = request.getfixturevalue(tables)
    got = {(r.route_id, r.hour): (r.legs, r.median_kmh) for r in history_jobs.route_speed_report(spark, base).collect()}
    expected = {(route, hour): (legs, pytest.approx(speed)) for route, hour, legs, speed in duck_rows(base, history_jobs.ROUTE_SPEED_REPORT_SQL)}
    assert got == expected
