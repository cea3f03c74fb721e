"""The command line lists the batch jobs and runs one into an output folder."""

import tempfile

from fleetpulse.__main__ import batch_jobs, main


def test_job_listing_holds_only_dataframe_jobs():
    jobs = batch_jobs()
    assert {"current_positions", "density_clusters", "sync_serving_table", "greedy_marker_clusters"} <= set(jobs)
    assert "synced_table" not in jobs


def test_run_writes_the_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="fleetpulse-cli-") + "/feed"
    assert main(["run", "serve_position_feed", "--tables", sf0001, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["busID", "long", "lat"]
    assert written.count() == spark.read.parquet(f"{sf0001}/bus_state.parquet").count() - sum(
        1 for r in spark.read.parquet(f"{sf0001}/bus_state.parquet").collect()
        if not _finite(r.latitude) or not _finite(r.longitude)
    )


def _finite(text):
    import math
    import re

    if text is None or not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text):
        return False
    return math.isfinite(float(text))
