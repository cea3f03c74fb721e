"""Greedy marker clusters against the plain sequential rule."""

import math
import re

import pytest

import brute
from fleetpulse.operators.greedy import greedy_clusters
from fleetpulse.plans import map_jobs
from support import assert_same_rows, spark_rows

FINITE = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*")


def pixels(lat, lon, zoom=13):
    w = 256.0 * 2.0**zoom
    c = max(min(lat, 85.05112878), -85.05112878)
    s = math.sin(math.radians(c))
    return (lon + 180.0) / 360.0 * w, (0.5 - math.log((1.0 + s) / (1.0 - s)) / (4.0 * math.pi)) * w


def sequential(points, box=60.0):
    """points: (bus, lat, lon) in any order; returns (first_bus, count, lat, lon, tier)."""
    clusters = []
    for bus, lat, lon in sorted(points):
        px, py = pixels(lat, lon)
        best = None
        for i, c in enumerate(clusters):
            if abs(px - c["px"]) <= box and abs(py - c["py"]) <= box:
                d = (px - c["px"]) ** 2 + (py - c["py"]) ** 2
                if best is None or d < best[0]:
                    best = (d, i)
        if best is None:
            clusters.append({"bus": bus, "px": px, "py": py, "n": 1, "lat": lat, "lon": lon})
        else:
            clusters[best[1]]["n"] += 1

    def tier(n):
        return "red" if n >= 100 else "yellow" if n >= 10 else "blue" if n >= 2 else "single"

    return [(c["bus"], c["n"], c["lat"], c["lon"], tier(c["n"])) for c in clusters]


def feed_points(base):
    out = []
    for r in brute.load(base, "bus_state"):
        lat, lon = r["latitude"], r["longitude"]
        if lat is None or lon is None or not FINITE.fullmatch(lat) or not FINITE.fullmatch(lon):
            continue
        lat, lon = float(lat), float(lon)
        if math.isfinite(lat) and math.isfinite(lon) and -90 <= lat <= 90 and -180 <= lon <= 180:
            out.append((r["busid"], lat, lon))
    return out


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_greedy_matches_sequential_rule(spark, request, tables):
    base = request.getfixturevalue(tables)
    expected = sequential(feed_points(base))
    assert_same_rows(spark_rows(map_jobs.greedy_marker_clusters(spark, base)), expected)


def test_dense_hub_and_chains(spark):
    # Made-up positions: a dense block, a chain of markers 50 px apart, and ties.
    points = []
    for i in range(60):
        points.append((f"h{i:03d}", 40.75 + (i % 8) * 1e-5, -73.99 + (i // 8) * 1e-5))
    lon0 = -73.5
    step = 50 * 360.0 / (256.0 * 2**13)
    for i in range(25):
        points.append((f"c{(i * 7) % 25:03d}", 40.6, lon0 + i * step))
    points.append(("t1", 40.7, -73.8))
    points.append(("t0", 40.7, -73.8))
    df = spark.createDataFrame(points, "busID string, lat double, long double")
    assert_same_rows(spark_rows(greedy_clusters(df)), sequential(points))
