"""Greedy marker clustering, as an interactive map clusterer does it, computed in parallel.

The sequential rule: take markers one at a time in ascending bus id order. A
cluster has a fixed centre, the pixel of the marker that started it. A marker
joins, among the existing clusters whose centre lies within ``box`` pixels on
both axes, the nearest one (ties: the earlier-started cluster); with none, it
starts a new cluster.

A marker starts a cluster exactly when no earlier centre lies within its box,
so the centres are the greedy maximal independent set of the "within the
box" graph in bus id order. Two centres are more than ``box`` pixels apart,
hence a grid cell of side ``box`` holds at most one centre. That makes the
work local and bounded:

* Rounds decide cells. In a round, a marker is *blocked* when a decided
  centre in its 3x3 cell neighbourhood is earlier and within its box. Each
  undecided cell's *candidate* is its earliest unblocked marker. A cell whose
  candidate is earlier than every undecided neighbour's candidate is decided:
  its candidate becomes a centre (nothing earlier can still block it). A cell
  with no unblocked marker is decided without a centre. The cell with the
  globally earliest candidate always decides, so the loop ends; with ids
  unrelated to position it takes few rounds.
* Membership is one join of markers with the at most nine centres of their
  neighbourhood.

Every step is a join on cell keys or an aggregation per cell with partial
aggregation: no pair of markers is ever compared, and no cell's markers are
gathered into one list, however dense a hub is. Small per-round results are
checkpointed to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import geo
from fleetpulse.operators.clusters import place
from fleetpulse.session import shared_folder

NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def _around(df: DataFrame, x: str, y: str, offsets=NEIGHBOURS) -> DataFrame:
    """Each row repeated for every neighbouring cell key ``(_nx, _ny)``."""
    pairs = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in offsets])
    return (
        df.withColumn("_d", F.explode(pairs))
        .withColumn("_nx", F.col(x) + F.col("_d.dx"))
        .withColumn("_ny", F.col(y) + F.col("_d.dy"))
        .drop("_d")
    )


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a small per-round result so the next round's plan starts from it."""
    return df.checkpoint(eager=True)


def greedy_clusters(positions: DataFrame, zoom: int = geo.DEFAULT_ZOOM, box: float = geo.CELL_PX) -> DataFrame:
    """``first_bus, bus_count, lat, lon, tier`` per greedy cluster of the positions."""
    spark = positions.sparkSession
    shared_folder(spark)
    placed = place(positions, zoom).select("busID", "long", "lat", "px", "py")
    markers = placed.select(
        "busID",
        "long",
        "lat",
        "px",
        "py",
        F.floor(F.col("px") / F.lit(float(box))).cast("bigint").alias("gx"),
        F.floor(F.col("py") / F.lit(float(box))).cast("bigint").alias("gy"),
    ).persist()
    within = (F.abs(F.col("px") - F.col("c_px")) <= box) & (F.abs(F.col("py") - F.col("c_py")) <= box)

    # Decided cells, each with its centre or with null centre columns.
    cells = spark.createDataFrame([], "gx bigint, gy bigint, c_bus string, c_px double, c_py double")
    total_cells = markers.select("gx", "gy").distinct().count()

    decided_count = 0
    while decided_count < total_cells:
        centres = cells.filter(F.col("c_bus").isNotNull())
        open_markers = markers.join(cells.select("gx", "gy"), ["gx", "gy"], "left_anti")
        near = _around(centres, "gx", "gy").select(
            F.col("_nx").alias("_ngx"), F.col("_ny").alias("_ngy"), "c_bus", "c_px", "c_py"
        )
        blocking = (
            (F.col("gx") == F.col("_ngx"))
            & (F.col("gy") == F.col("_ngy"))
            & (F.col("c_bus") < F.col("busID"))
            & within
        )
        unblocked = open_markers.join(near, blocking, "left_anti")
        candidates = unblocked.groupBy("gx", "gy").agg(F.min(F.struct("busID", "px", "py")).alias("_c")).select(
            "gx", "gy", F.col("_c.busID").alias("cand"), F.col("_c.px").alias("cand_px"), F.col("_c.py").alias("cand_py")
        )
        rivals = (
            _around(candidates, "gx", "gy", [o for o in NEIGHBOURS if o != (0, 0)])
            .select(F.col("_nx").alias("gx"), F.col("_ny").alias("gy"), F.col("cand").alias("rival"))
            .groupBy("gx", "gy")
            .agg(F.min("rival").alias("first_rival"))
        )
        winners = candidates.join(rivals, ["gx", "gy"], "left").filter(
            F.col("first_rival").isNull() | (F.col("cand") < F.col("first_rival"))
        ).select("gx", "gy", F.col("cand").alias("c_bus"), F.col("cand_px").alias("c_px"), F.col("cand_py").alias("c_py"))
        empty_cells = (
            open_markers.select("gx", "gy")
            .distinct()
            .join(candidates, ["gx", "gy"], "left_anti")
            .select("gx", "gy", *[F.lit(None).cast(t).alias(c) for c, t in [("c_bus", "string"), ("c_px", "double"), ("c_py", "double")]])
        )
        cells = _cut(cells.unionByName(winners).unionByName(empty_cells))
        decided_count = cells.count()

    centres = cells.filter(F.col("c_bus").isNotNull())
    near = _around(centres, "gx", "gy").select(
        F.col("_nx").alias("gx"), F.col("_ny").alias("gy"), "c_bus", "c_px", "c_py"
    )
    dist2 = (F.col("px") - F.col("c_px")) ** 2 + (F.col("py") - F.col("c_py")) ** 2
    membership = (
        markers.join(near, ["gx", "gy"])
        .filter((F.col("c_bus") <= F.col("busID")) & within)
        .groupBy("busID")
        .agg(F.min(F.struct(F.when(F.col("c_bus") == F.col("busID"), F.lit(-1.0)).otherwise(dist2), "c_bus")).alias("_m"))
        .select("busID", F.col("_m.c_bus").alias("first_bus"))
    )
    counts = membership.groupBy("first_bus").agg(F.count(F.lit(1)).alias("bus_count"))
    starts = markers.select(F.col("busID").alias("first_bus"), "lat", F.col("long").alias("lon"))
    result = _cut(
        counts.join(starts, "first_bus").select(
            "first_bus", "bus_count", "lat", "lon", geo.tier(F.col("bus_count")).alias("tier")
        )
    )
    markers.unpersist()
    return result
