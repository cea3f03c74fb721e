"""Physical plans keep the properties the jobs rely on at scale."""

from fleetpulse.plans import ingest_jobs, map_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_position_aggregates_before_the_shuffle(spark, sf0001):
    plan = plan_of(ingest_jobs.current_positions(spark, sf0001))
    assert "partial_max" in plan
    assert "Window" not in plan


def test_ping_rejects_is_map_only_and_pruned(spark, sf0001):
    plan = plan_of(ingest_jobs.ping_rejects(spark, sf0001))
    assert "Exchange" not in plan
    assert "ReadSchema: struct<line_id:bigint,line_no:bigint,line:string>" in plan


def test_ping_lines_are_split_once(spark, sf0001):
    """Neither the fields of a line nor the parts of its time cost another split of the text."""
    plan = ingest_jobs.clean_pings(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_viewports_and_greedy_never_pair_every_row(spark, sf0001):
    for df in [
        map_jobs.viewport_positions(spark, sf0001),
        map_jobs.map_view_clusters(spark, sf0001),
        map_jobs.cluster_members(spark, sf0001),
        map_jobs.greedy_marker_clusters(spark, sf0001),
    ]:
        plan = plan_of(df)
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan


def test_clusters_sum_partially_before_the_shuffle(spark, sf0001):
    for df in [map_jobs.density_clusters(spark, sf0001), map_jobs.cluster_pyramid(spark, sf0001)]:
        plan = plan_of(df)
        assert "partial_sum" in plan and "partial_count" in plan
        assert "SortAggregate" not in plan
