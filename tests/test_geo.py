"""Map geometry: tiers, pixels of the default centre, cell nesting, viewport bounds."""

import math

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions import geo
from fleetpulse.operators import viewports


def test_density_tiers(spark):
    counts = [1, 2, 9, 10, 99, 100, 1000]
    rows = spark.createDataFrame([(c,) for c in counts], "n bigint").select("n", geo.tier(F.col("n")).alias("t"))
    assert {r.n: r.t for r in rows.collect()} == {
        1: "single", 2: "blue", 9: "blue", 10: "yellow", 99: "yellow", 100: "red", 1000: "red"
    }


def test_default_centre_pixel_and_cell(spark):
    lat, lon = geo.DEFAULT_CENTER
    row = spark.range(1).select(
        geo.pixel_x(F.lit(lon), F.lit(13)).alias("px"), geo.pixel_y(F.lit(lat), F.lit(13)).alias("py")
    ).first()
    assert row.px == pytest.approx(617459.803, abs=1e-3)
    assert row.py == pytest.approx(788488.883, abs=1e-3)
    assert (math.floor(row.px / 60), math.floor(row.py / 60)) == (10290, 13141)


def test_cells_nest_across_zooms(spark):
    # Made-up points spread over the map, including the latitude clamp.
    pts = [(40.7128, -74.006), (-33.9, 151.2), (89.0, 0.0), (-89.0, -179.9), (0.0, 180.0)]
    df = spark.createDataFrame(pts, "lat double, long double")
    for z in range(0, 20):
        rows = df.select(
            geo.cell_of(geo.pixel_x(F.col("long"), F.lit(z))).alias("x"),
            geo.cell_of(geo.pixel_y(F.col("lat"), F.lit(z))).alias("y"),
            geo.cell_of(geo.pixel_x(F.col("long"), F.lit(z + 1))).alias("x2"),
            geo.cell_of(geo.pixel_y(F.col("lat"), F.lit(z + 1))).alias("y2"),
        ).collect()
        for r in rows:
            assert (r.x2 // 2, r.y2 // 2) == (r.x, r.y)


def test_viewport_bounds_of_default_view(spark):
    views = spark.createDataFrame(
        [(1, "open", 40.7128, -74.006, 13, 1280, 720), (2, "pan", 91.0, 0.0, 13, 100, 100), (3, "pan", 0.0, 0.0, 13, 0, 10)],
        "view_id bigint, action string, center_lat double, center_lng double, zoom int, width_px int, height_px int",
    )
    rows = {r.view_id: r for r in viewports.viewport_bounds(views).collect()}
    assert set(rows) == {1}
    b = rows[1]
    w = 256 * 2**13
    assert b.west == pytest.approx((617459.803 - 640) / w * 360 - 180, abs=1e-7)
    assert b.east == pytest.approx((617459.803 + 640) / w * 360 - 180, abs=1e-7)
    assert b.south < 40.7128 < b.north
