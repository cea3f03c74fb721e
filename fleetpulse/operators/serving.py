"""The position feed served to maps, and its packed forms.

The feed is every bus of the serving table whose stored coordinates parse as
finite numbers; no order, limit or time filter, so buses that stopped
reporting stay on the map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fields as fx


def position_feed(table: DataFrame) -> DataFrame:
    """``busID, long, lat`` for every bus with finite numeric coordinates."""
    lat = fx.finite_decimal_value(F.col("latitude"))
    lon = fx.finite_decimal_value(F.col("longitude"))
    return (
        table.select(F.col("busid").alias("busID"), lon.alias("long"), lat.alias("lat"))
        .filter(F.col("lat").isNotNull() & F.col("long").isNotNull())
    )


def position_list():
    """Aggregate of a sorted ``array<struct<busID, long, lat>>`` of positions.

    ``sort_array`` orders structs by their first field, the bus id, in code-point order.
    """
    return F.sort_array(F.collect_list(F.struct("busID", "long", "lat")))


def position_snapshot(feed: DataFrame) -> DataFrame:
    """The whole fleet's positions as one record: ``positions`` sorted by busID and ``bus_count``.

    The record is the feed itself, so its size is the fleet size; ``cell_snapshots``
    splits the same content per map cell for fleets too large for one record.
    """
    packed = feed.agg(position_list().alias("positions"))
    return packed.select(
        F.coalesce("positions", F.array().cast("array<struct<busID:string,long:double,lat:double>>")).alias(
            "positions"
        ),
        F.size(F.coalesce("positions", F.array())).cast("bigint").alias("bus_count"),
    )


def markers(feed: DataFrame) -> DataFrame:
    """One labelled map marker per position: ``position{lat, lng}`` and ``label``."""
    return feed.select(
        F.struct(F.col("lat").alias("lat"), F.col("long").alias("lng")).alias("position"),
        F.col("busID").alias("label"),
    )
