"""When buses stopped reporting: gaps between a bus's messages that are longer than a limit.

Messages arrive out of order, so a late one can shorten a gap, split it or close
it. What is kept per bus is therefore not its messages but its *spells*: stretches of time
in which no two neighbouring messages are more than the limit apart. New
messages extend spells or join them, and the gaps between spells are the silences.

A bus's messages are first reduced per stretch of ``limit`` length, within which they
always belong together. So a bus that sends a third of all messages
costs one row per stretch and input partition before the shuffle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LIMIT = timedelta(minutes=30)
SPELL_DDL = "bus_key string, first timestamp, last timestamp"
SILENCE_DDL = "bus_key string, silent_from timestamp, back_at timestamp"


def message_spells(messages: DataFrame, limit: timedelta = LIMIT) -> DataFrame:
    """``bus_key, first, last``: the spells that the messages of each stretch of time form (not yet joined)."""
    stretch = F.floor(F.unix_micros("ingest_time") / F.lit(limit // timedelta(microseconds=1))).alias("_stretch")
    spells = messages.groupBy("bus_key", stretch).agg(F.min("ingest_time").alias("first"), F.max("ingest_time").alias("last"))
    return spells.select("bus_key", "first", "last")


def join_spells(spells: DataFrame, limit: timedelta = LIMIT) -> DataFrame:
    """Join each bus's spells that overlap or lie at most ``limit`` apart."""
    by_start = Window.partitionBy("bus_key").orderBy("first", "last")
    reach = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = (reach.isNull() | (F.col("first") > reach + F.lit(limit))).cast("int")
    numbered = spells.withColumn("_begins", begins).withColumn("_spell", F.sum("_begins").over(by_start))
    return numbered.groupBy("bus_key", "_spell").agg(F.min("first").alias("first"), F.max("last").alias("last")).select("bus_key", "first", "last")


def silences(spells: DataFrame, now: Column, limit: timedelta = LIMIT) -> DataFrame:
    """``bus_key, silent_from, back_at`` for every gap between joined spells, and for buses silent at ``now`` (``back_at`` null)."""
    back_at = F.lead("first").over(Window.partitionBy("bus_key").orderBy("first"))
    gaps = spells.select("bus_key", F.col("last").alias("silent_from"), back_at.alias("back_at"))
    return gaps.filter(F.col("back_at").isNotNull() | (now > F.col("silent_from") + F.lit(limit)))


def silence_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What dispatchers must be told: silences ``raised``, ``ended`` or otherwise ``corrected``, and those ``withdrawn``.

    ``back_at`` is the new value; a withdrawn alert was none, because a late message closed the gap.
    """
    old = before.select("bus_key", "silent_from", F.col("back_at").alias("_old"), F.lit(True).alias("_was"))
    rows = after.withColumn("_is", F.lit(True)).join(old, ["bus_key", "silent_from"], "full_outer")
    change = (
        F.when(F.col("_is").isNull(), "withdrawn")
        .when(F.col("_was").isNull(), "raised")
        .when(F.col("back_at").eqNullSafe(F.col("_old")), F.lit(None))
        .when(F.col("_old").isNull(), "ended")
        .otherwise("corrected")
    )
    return rows.select("bus_key", "silent_from", "back_at", change.alias("change")).filter(F.col("change").isNotNull())
