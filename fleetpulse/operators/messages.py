"""The raw message log: de-duplication, decoding, re-keying and reports.

A message is ``(seq, msg_key, value, ingest_time)`` where ``seq`` is the
arrival position and ``value`` a JSON ping payload. Retried sends repeat a
``msg_key`` at a later ``seq``; the first delivery is the message, the rest are
repeats. Null keys cannot be matched, so every null-keyed row is its own
message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import payloads as px
from fleetpulse.schemas import PING_COLUMNS

MESSAGE_COLUMNS = ["seq", "msg_key", "value", "ingest_time"]


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Drop repeats: rows whose non-null ``msg_key`` appeared at a smaller ``seq``.

    Keys are random identifiers, so the shuffle by key is even; rows without a
    key are spread by their ``seq`` and all stay.
    """
    null_seq = F.when(F.col("msg_key").isNull(), F.col("seq"))
    first = Window.partitionBy("msg_key", null_seq).orderBy("seq")
    numbered = messages.withColumn("_n", F.row_number().over(first))
    return numbered.filter((F.col("_n") == 1) | F.col("msg_key").isNull()).drop("_n")


def delivered_payloads(messages: DataFrame) -> DataFrame:
    """First deliveries whose value is neither null nor empty: the messages a consumer handles."""
    return first_deliveries(messages).filter(F.col("value").isNotNull() & (F.col("value") != ""))


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Each handled message as a typed ping, or with its ``raw`` value and the ``reason`` why it is none.

    ``messages`` must already be de-duplicated and free of null or empty
    values (see ``delivered_payloads``). ``reason`` is null for pings, ``raw``
    too; rejects have null ping columns only where the payload gave none.
    """
    parsed = px.with_payload(messages).withColumn("reason", px.payload_reason(F.col("_keys")))
    pings = parsed.select("seq", "value", "reason", *px.decoded_ping(F.col("_fields"), F.col("_bus_id")))
    return pings.select("seq", *PING_COLUMNS, F.when(F.col("reason").isNotNull(), F.col("value")).alias("raw"), "reason")


def decode_payloads(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split handled messages into typed pings (``seq`` and the ping columns) and rejects (``seq, raw, reason``)."""
    decoded = decoded_messages(messages)
    pings = decoded.filter(F.col("reason").isNull()).select("seq", *PING_COLUMNS)
    return pings, decoded.filter(F.col("reason").isNotNull()).select("seq", "raw", "reason")


def keyed_or_rejected(messages: DataFrame) -> DataFrame:
    """Each handled message with its bus id as ``bus_key``, or a null key and the ``reason`` for it.

    ``messages`` must already be de-duplicated and free of null or empty
    values. The value stays unchanged, unknown fields included.
    """
    reason = F.when(F.col("_keys").isNull(), F.lit("invalid_json")).when(F.col("_bus_id").isNull(), F.lit("missing_bus_id"))
    return px.with_payload(messages).select(*messages.columns, F.col("_bus_id").alias("bus_key"), reason.alias("reason"))


def rekey(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split handled messages into keyed ones (``seq, bus_key, value``, and ``ingest_time`` if given) and rejects."""
    rows = keyed_or_rejected(messages)
    keyed = rows.filter(F.col("reason").isNull()).select(
        "seq", "bus_key", "value", *([c for c in ["ingest_time"] if c in messages.columns])
    )
    return keyed, rows.filter(F.col("reason").isNotNull()).select("seq", F.col("value").alias("raw"), "reason")


def keyed_messages(messages: DataFrame) -> DataFrame:
    """Raw log to keyed log rows ``seq, bus_key, value`` (plus ``ingest_time`` when present)."""
    keyed, _ = rekey(delivered_payloads(messages))
    return keyed


def retried_sends(messages: DataFrame) -> DataFrame:
    """Every message key delivered more than once, with count, span and whether values agree."""
    value = F.col("value")
    grouped = (
        messages.filter(F.col("msg_key").isNotNull())
        .groupBy("msg_key")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min("ingest_time").alias("first_ingest"),
            F.max("ingest_time").alias("last_ingest"),
            F.count(value).alias("_non_null"),
            F.min(value).alias("_min_value"),
            F.max(value).alias("_max_value"),
        )
        .filter(F.col("deliveries") >= 2)
    )
    same = (F.col("_non_null") == 0) | (
        (F.col("_non_null") == F.col("deliveries")) & (F.col("_min_value") == F.col("_max_value"))
    )
    return grouped.select(
        "msg_key", "deliveries", "first_seq", "last_seq", "first_ingest", "last_ingest", same.alias("same_value")
    )


def payload_position(value_col: str = "value") -> list:
    """``lat`` and ``long`` of a payload when they are JSON numbers, else null."""
    fields = px.payload_fields(F.col(value_col))
    return [
        px.json_number(fields["latitude"]).alias("lat"),
        px.json_number(fields["longtitude"]).alias("long"),
    ]


def payload_time(value_col: str = "value"):
    """The payload's ``timeReceived`` text (null when absent, not a string, or in a value that is not a JSON object)."""
    return px.json_text(px.payload_fields(F.col(value_col))["timeReceived"])
