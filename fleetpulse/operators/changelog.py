"""The keyed changelog and the serving table it maintains.

A changelog record is ``(topic_offset, bus_key, value)``. Records re-read after
a restart appear twice with the same offset; they are identical copies and
count once. An empty value is skipped. A null value with a key is a tombstone
that deletes bus ``bus_key``. Any other value must be a JSON object holding
the eight serving fields; it then updates bus ``busID`` (the payload decides,
not the record key) with seven text columns.

Per bus the applicable record with the greatest offset wins. The serving table
holds one row per fleet bus, so the upsert rewrites a table bounded by the
fleet size, while the changelog itself, which grows with time, is reduced to
one row per bus by a partially aggregated ``max`` before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fields as fx
from fleetpulse.functions import payloads as px
from fleetpulse.operators.latest import DEFAULT_BLOCK_WIDTH, latest_by
from fleetpulse.operators.neighbours import with_neighbours
from fleetpulse.schemas import SERVING_COLUMNS

SERVING_VALUE_COLUMNS = SERVING_COLUMNS[1:]

# Payload keys a changelog update must hold.
SERVING_PAYLOAD_KEYS = [
    "latitude",
    "longtitude",
    "nextStopDistance",
    "nextStopID",
    "phase",
    "routeID",
    "timeReceived",
    "busID",
]


def distinct_records(changelog: DataFrame) -> DataFrame:
    """One row per topic offset. Copies are identical, so a plain ``distinct`` is exact."""
    return changelog.select("topic_offset", "bus_key", "value").distinct()


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``kind`` (skip, tombstone, update or reject), ``reason`` and the serving row of updates."""
    value = F.col("value")
    has_payload = value.isNotNull() & (value != "")
    reason = (
        F.when(~has_payload, F.lit(None).cast("string"))
        .when(F.col("_keys").isNull(), F.lit("invalid_json"))
        .when(~px.holds_keys(F.col("_keys"), SERVING_PAYLOAD_KEYS), F.lit("missing_field"))
        .when(F.col("_bus_id").isNull(), F.lit("missing_field"))
    )
    kind = (
        F.when(value.isNull() & F.col("bus_key").isNotNull(), F.lit("tombstone"))
        .when(~has_payload, F.lit("skip"))
        .when(F.col("reason").isNotNull(), F.lit("reject"))
        .otherwise(F.lit("update"))
    )
    return (
        px.with_payload(records).withColumn("reason", reason)
        .withColumn("kind", kind)
        .select(*records.columns, "kind", "reason", *serving_row(F.col("_fields"), F.col("_bus_id")))
    )


def serving_row(fields, bus_id) -> list:
    """The eight text columns of the serving table from a typed payload struct and the bus id's text."""
    return [
        bus_id.alias("busid"),
        fx.number_text(fields["latitude"]).alias("latitude"),
        fx.number_text(fields["longtitude"]).alias("longitude"),
        fx.number_text(fields["nextStopDistance"]).alias("nextstopdistance"),
        px.json_text(fields["nextStopID"]).alias("nextstopid"),
        px.json_text(fields["phase"]).alias("phase"),
        px.json_text(fields["routeID"]).alias("routeid"),
        px.json_text(fields["timeReceived"]).alias("timereceived"),
    ]


def serving_rows(changelog: DataFrame) -> DataFrame:
    """``topic_offset`` and the eight-column serving row of every accepted update."""
    classified = classify_records(distinct_records(changelog))
    return classified.filter(F.col("kind") == "update").select("topic_offset", *SERVING_COLUMNS)


def applicable_records(classified: DataFrame) -> DataFrame:
    """Per bus, its last applicable record: ``busid, topic_offset, is_delete`` and the row.

    Copies of a record are identical, so they need not be removed first.
    """
    is_delete = F.col("kind") == "tombstone"
    changes = classified.filter(F.col("kind").isin("update", "tombstone")).select(
        F.when(is_delete, F.col("bus_key")).otherwise(F.col("busid")).alias("busid"),
        "topic_offset",
        is_delete.alias("is_delete"),
        *[F.when(~is_delete, F.col(c)).alias(c) for c in SERVING_VALUE_COLUMNS],
    )
    return latest_by(changes, "busid", ["topic_offset"], ["is_delete", *SERVING_VALUE_COLUMNS])


def apply_changes(state: DataFrame, last: DataFrame) -> DataFrame:
    """Upsert: buses with a last record take it (or vanish on a delete); others keep their row."""
    untouched = state.select(*SERVING_COLUMNS).join(last.select("busid"), "busid", "left_anti")
    upserted = last.filter(~F.col("is_delete")).select(*SERVING_COLUMNS)
    return untouched.unionByName(upserted)


def sync_serving_table(state: DataFrame, changelog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The serving table after applying the changelog, and the quarantined records."""
    table = apply_changes(state, applicable_records(classify_records(changelog)))
    rejects = classify_records(distinct_records(changelog)).filter(F.col("kind") == "reject").select(
        "topic_offset", F.col("value").alias("raw"), "reason"
    )
    return table, rejects


def changelog_deletes(state: DataFrame, changelog: DataFrame) -> DataFrame:
    """Buses whose last applicable record is a tombstone, and whether the table had them."""
    last = applicable_records(classify_records(changelog))
    present = state.select("busid").withColumn("was_present", F.lit(True))
    return (
        last.filter(F.col("is_delete"))
        .join(present, "busid", "left")
        .select("busid", "topic_offset", F.coalesce("was_present", F.lit(False)).alias("was_present"))
    )


def _same_text(a, b, numeric: bool):
    if numeric:
        av, bv = fx.decimal_value(a), fx.decimal_value(b)
        both_numbers = av.isNotNull() & bv.isNotNull()
        return F.when(both_numbers, av.eqNullSafe(bv)).otherwise(a.eqNullSafe(b))
    return a.eqNullSafe(b)


NUMERIC_SERVING_COLUMNS = {"latitude", "longitude", "nextstopdistance"}


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``busid, change`` for every bus inserted, updated or deleted between two table versions."""
    b = before.select(*SERVING_COLUMNS).withColumn("_in_before", F.lit(True))
    a = after.select(*[F.col(c).alias(f"_a_{c}") if c != "busid" else F.col(c) for c in SERVING_COLUMNS])
    a = a.withColumn("_in_after", F.lit(True))
    joined = b.join(a, "busid", "full_outer")
    same = F.lit(True)
    for c in SERVING_VALUE_COLUMNS:
        same = same & _same_text(F.col(c), F.col(f"_a_{c}"), c in NUMERIC_SERVING_COLUMNS)
    change = (
        F.when(F.col("_in_before").isNull(), F.lit("insert"))
        .when(F.col("_in_after").isNull(), F.lit("delete"))
        .when(~same, F.lit("update"))
    )
    return joined.select("busid", change.alias("change")).filter(F.col("change").isNotNull())


def _content(row_columns: list[str] = SERVING_VALUE_COLUMNS):
    """A row's content in a form that is equal for equal rows: numbers by value, all else as exact text."""
    parts = []
    for name in row_columns:
        number = fx.decimal_value(F.col(name)) + F.lit(0.0) if name in NUMERIC_SERVING_COLUMNS else F.lit(None).cast("double")
        parts.append(F.coalesce(F.concat(F.lit("number "), number.cast("string")), F.concat(F.lit("text "), F.col(name)), F.lit("null")))
    return F.array(*parts)


def table_versions(state: DataFrame, changelog: DataFrame, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Every version of every serving-table row, with the records that began and ended it.

    Each bus's updates and tombstones follow ``state`` one by one in offset order.
    An update that changes nothing begins no version. ``from_offset`` is null for rows that stood in ``state``,
    ``to_offset`` for those that still stand. A bus's records are compared in blocks of ``block_width`` offsets.
    """
    classified = classify_records(changelog.select("topic_offset", "bus_key", "value", "ingest_time").distinct())
    is_delete = F.col("kind") == "tombstone"
    changes = classified.filter(F.col("kind").isin("update", "tombstone")).select(
        F.when(is_delete, F.col("bus_key")).otherwise(F.col("busid")).alias("busid"), "topic_offset", "ingest_time", is_delete.alias("deleted"), *SERVING_VALUE_COLUMNS
    )
    first = state.select("busid", F.lit(-1).cast("bigint").alias("topic_offset"), F.lit(None).cast("timestamp").alias("ingest_time"), F.lit(False).alias("deleted"), *SERVING_VALUE_COLUMNS)
    rows = first.unionByName(changes).withColumn("block", F.floor(F.col("topic_offset") / F.lit(block_width))).withColumn("content", _content())
    linked = with_neighbours(rows, ["busid"], "block", ["topic_offset"], ["deleted", "content"])
    stood = F.coalesce(~F.col("before.deleted"), F.lit(False))
    changed = F.when(F.col("deleted"), stood).otherwise(~stood | (F.col("before.content") != F.col("content")))
    linked = with_neighbours(linked.filter(changed).select(*rows.columns), ["busid"], "block", ["topic_offset"], ["ingest_time"])
    return linked.filter(~F.col("deleted")).select(
        "busid",
        F.when(F.col("topic_offset") >= 0, F.col("topic_offset")).alias("from_offset"),
        F.col("after.topic_offset").alias("to_offset"),
        F.col("ingest_time").alias("from_time"),
        F.col("after.ingest_time").alias("to_time"),
        *SERVING_VALUE_COLUMNS,
    )


def key_mismatches(changelog: DataFrame) -> DataFrame:
    """Accepted updates whose record key is null or names another bus than the payload."""
    classified = classify_records(distinct_records(changelog))
    return classified.filter(
        (F.col("kind") == "update") & ~F.col("bus_key").eqNullSafe(F.col("busid"))
    ).select("topic_offset", "bus_key", F.col("busid").alias("payload_bus_id"))


def needed_records(changelog: DataFrame) -> DataFrame:
    """The records that a rebuild or a sync from the log can still need, each once and unchanged.

    These are the last record of every key, and the update or tombstone that decides each bus of the serving table,
    which for updates follows the payload's bus id. Both tables come out the same from them, also when later records follow.
    """
    last = changelog.filter(F.col("bus_key").isNotNull()).groupBy("bus_key").agg(F.max("topic_offset").alias("topic_offset"))
    deciding = applicable_records(classify_records(changelog.select("topic_offset", "bus_key", "value")))
    kept = last.select("topic_offset").union(deciding.select("topic_offset")).distinct()
    return changelog.select("topic_offset", "bus_key", "value", "ingest_time").join(kept, "topic_offset", "left_semi").distinct()


def rebuild_latest(changelog: DataFrame) -> DataFrame:
    """Replay the keyed log: the last record of every key, minus keys whose last record is a tombstone."""
    records = changelog.filter(F.col("bus_key").isNotNull())
    last = latest_by(records, "bus_key", ["topic_offset"], ["value"])
    return last.filter(F.col("value").isNotNull()).select("bus_key", "topic_offset", "value")


def apply_messages(state: DataFrame, keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert the serving table from keyed messages (``seq, bus_key, value``), last arrival winning.

    Messages follow the changelog rules for payloads (serving fields required,
    the payload's bus id decides) but never delete a bus. Returns the table
    and the quarantined messages (``seq, raw, reason``).
    """
    records = keyed.select(F.col("seq").alias("topic_offset"), "bus_key", "value")
    classified = classify_records(records)
    updates = classified.filter(F.col("kind") == "update")
    last = latest_by(
        updates.withColumn("is_delete", F.lit(False)), "busid", ["topic_offset"], ["is_delete", *SERVING_VALUE_COLUMNS]
    )
    rejects = classified.filter(F.col("kind") == "reject").select(
        F.col("topic_offset").alias("seq"), F.col("value").alias("raw"), "reason"
    )
    return apply_changes(state, last), rejects
