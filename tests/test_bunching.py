"""Nearest buses of a route against comparing all pairs, also where longitudes jump."""

import math
import random

import pytest

from fleetpulse.operators.bunching import nearest_on_route
from fleetpulse.operators.serving import position_feed
from fleetpulse.plans import map_jobs
from fleetpulse.sources import tables


def metres(a, b):
    x, y = ([math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)] for p, q in ((math.radians(lat), math.radians(lon)) for lat, lon in (a, b)))
    return 2 * 6371000 * math.asin(min(1, math.dist(x, y) / 2))


def check(buses, found):
    routes = {}
    for bus, route, lat, lon in buses:
        if route is not None and -90 <= lat <= 90 and -180 <= lon <= 180:
            routes.setdefault(route, {})[bus] = (lat, lon)
    got = {r.busID: r for r in found}
    assert len(got) == len(found) == sum(map(len, routes.values()))
    for route, own in routes.items():
        for bus, at in own.items():
            away = {other: metres(at, spot) for other, spot in own.items() if other != bus}
            assert got[bus].route_id == route
            if not away:
                assert (got[bus].nearest_bus, got[bus].distance_m) == (None, None)
                continue
            assert got[bus].distance_m == pytest.approx(min(away.values()), rel=1e-6, abs=1e-3)
            near = sorted(other for other, distance in away.items() if distance <= min(away.values()) + 1e-3)
            assert got[bus].nearest_bus in near
            if got[bus].distance_m == 0:
                assert got[bus].nearest_bus == min(other for other in away if metres(own[other], at) < 1e-6)


def test_all_over_the_globe(spark):
    rng = random.Random(8)
    buses = [(f"r{k}", f"R{k % 3}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for k in range(60)]
    buses += [("e", "line", 10.0, 179.9999), ("w", "line", 10.0, -179.9999), ("x", "line", 10.0, 179.9), ("y", "edge", 5.0, 180.0), ("z", "edge", 5.0, -180.0)]
    buses += [("n1", "pole", 89.9999, 0.0), ("n2", "pole", 89.9999, 180.0), ("n3", "pole", 89.99, 10.0), ("n4", "top", 90.0, 5.0), ("n5", "top", 90.0, -70.0)]
    buses += [("a", "far", 0.0, 0.0), ("b", "far", 0.0, 180.0), ("alone", "one", 1.0, 1.0), ("off", "one", 91.0, 1.0), ("none", None, 1.0, 1.0)]
    buses += [(f"d{k}", "depot", 40.0, -73.9) for k in range(5)] + [("near", "depot", 40.0001, -73.9), ("-0", "zero", -0.0, 0.0), ("+0", "zero", 0.0, -0.0)]
    found = nearest_on_route(spark.createDataFrame(buses, "busID string, route_id string, lat double, long double").repartition(3)).collect()
    check(buses, found)
    got = {r.busID: (r.nearest_bus, r.distance_m) for r in found}
    assert got["d0"] == ("d1", 0.0) and got["d3"] == ("d0", 0.0) and got["near"][0] == "d0"
    assert got["y"] == ("z", 0.0) and got["n4"] == ("n5", 0.0) and got["-0"] == ("+0", 0.0)


@pytest.mark.parametrize("stored", ["sf001", "odd"])
def test_stored_fleet(spark, request, stored):
    base = request.getfixturevalue(stored)
    routes = {r.busid: r.routeid for r in tables.bus_state(spark, base).collect()}
    feed = position_feed(tables.bus_state(spark, base)).collect()
    check([(r.busID, routes[r.busID], r.lat, r.long) for r in feed], map_jobs.route_bunching(spark, base).collect())
