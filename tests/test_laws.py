"""Laws the jobs' results must satisfy, checked on the stored tables."""

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import clusters, serving
from fleetpulse.plans import ingest_jobs, map_jobs
from fleetpulse.sources import tables


@pytest.fixture(scope="module", params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _kept_positions(spark, base):
    feed = serving.position_feed(tables.bus_state(spark, base))
    return clusters.place(feed, 13).count()


def test_pyramid_counts_and_nesting(spark, base):
    pyramid = map_jobs.cluster_pyramid(spark, base)
    kept = _kept_positions(spark, base)
    per_zoom = {r.zoom: r.n for r in pyramid.groupBy("zoom").agg(F.sum("bus_count").alias("n")).collect()}
    assert per_zoom == {z: kept for z in range(10, 17)} if kept else per_zoom == {}
    links = map_jobs.cluster_parent_links(spark, base)
    shares = links.groupBy("zoom", "parent_x", "parent_y").agg(
        F.sum("share").alias("s"), F.sum("bus_count").alias("n"), F.first("parent_count").alias("p")
    )
    assert shares.filter((F.abs(F.col("s") - 1) > 1e-9) | (F.col("n") != F.col("p"))).count() == 0
    assert links.count() == pyramid.filter(F.col("zoom") > 10).count()


def test_tier_summary_sums_to_fleet(spark, base):
    summary = map_jobs.tier_summary_by_zoom(spark, base).collect()
    assert len(summary) == 28
    kept = _kept_positions(spark, base)
    for zoom in range(10, 17):
        assert sum(r.buses for r in summary if r.zoom == zoom) == kept


def test_drilldown_children_sum_to_members(spark, base):
    members = {r.view_id: r.n for r in map_jobs.cluster_members(spark, base).groupBy("view_id").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    children = {r.view_id: r.n for r in map_jobs.cluster_drilldown_children(spark, base).groupBy("view_id").agg(
        F.sum("bus_count").alias("n")).collect()}
    zooms = {r.view_id: r.zoom for r in map_jobs.cluster_members(spark, base).select("view_id", "zoom").distinct().collect()}
    assert children == {v: n for v, n in members.items() if zooms[v] < 20}


def test_cell_snapshots_hold_each_position_once(spark, base):
    cells = map_jobs.cell_snapshots(spark, base)
    ids = [p.busID for r in cells.collect() for p in r.positions]
    assert len(ids) == len(set(ids)) == _kept_positions(spark, base)


def test_late_buses_arrived_with_older_time(spark, base):
    late = ingest_jobs.late_ping_buses(spark, base)
    assert late.filter(~(F.col("arrival_time_received") < F.col("event_time_received"))).count() == 0


def test_ingest_accounts_for_every_line(spark, base):
    lines = tables.ping_lines(spark, base)
    body = lines.filter((F.col("line_no") != 0) & (F.col("line") != "")).count()
    accepted = ingest_jobs.clean_pings(spark, base).count()
    rejected = ingest_jobs.ping_rejects(spark, base).count()
    assert accepted + rejected == body
