"""JSON payload codecs for ping messages.

A message carries one ping as a flat JSON object with fixed field names
(``schemas.WIRE_FIELDS``). Encoding uses ``to_json`` and decoding ``from_json``;
both run in the JVM.

Decoding is done with two parses of the same text:

* as ``map<string,string>``, which tells a real JSON object (double quotes
  only, text after the closing brace ignored) from anything else, and which
  keys it holds, whatever their values;
* as a typed struct, which gives each field its value, or null when the value
  is JSON null, absent or of the wrong type. Text fields are read as
  ``variant``, which remembers whether the JSON value was a string.

``with_payload`` runs both once per row, whatever later steps filter on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.fields import iso_minute_text, iso_minute_time
from fleetpulse.schemas import REQUIRED_PAYLOAD_KEYS, WIRE_FIELDS

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Typed view of a payload.
PAYLOAD_DDL = (
    "latitude double, longtitude double, timeReceived variant, busID variant, "
    "distanceAlong double, directionID int, phase variant, routeID variant, "
    "nextStopDistance double, nextStopID variant"
)
# A number given for busID, as it stands in the payload.
_BUS_NUMBER = r'"busID"\s*:\s*(-?[0-9][0-9.eE+-]*)'


def encode_ping(ping_columns: dict[str, Column] | None = None) -> Column:
    """JSON text of one ping, with the wire field names in their fixed order.

    Numbers are JSON numbers and a non-finite number becomes the quoted word
    NaN, Infinity or -Infinity; the time is written as ``yyyy-MM-ddTHH:mm``.
    Null fields are written as JSON null rather than left out.
    """
    cols = ping_columns or {}

    def col(name: str) -> Column:
        return cols.get(name, F.col(name))

    fields = []
    for wire_name, column in WIRE_FIELDS:
        value = col(column)
        if column == "time_received":
            value = iso_minute_text(value)
        fields.append(value.alias(wire_name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def message_key(line_id: Column) -> Column:
    """A repeatable, unique message key derived from a ping's line id only.

    The first half is a hash that spreads keys evenly; the second half is the
    line id itself in hexadecimal, which makes the key unique.
    """
    digest = F.sha2(F.concat(F.lit("ping:"), line_id.cast("string")), 256)
    return F.concat(
        F.substring(digest, 1, 8),
        F.lit("-"),
        F.substring(digest, 9, 4),
        F.lit("-"),
        F.lpad(F.lower(F.hex(line_id.cast("bigint"))), 16, "0"),
    )


def line_key(source_file: Column, line_no: Column) -> Column:
    """A repeatable message key for a line of a file: a hash of the file's path and the line's number."""
    return F.substring(F.sha2(F.concat(line_no.cast("string"), F.lit(":"), source_file), 256), 1, 32)


def payload_keys(value: Column) -> Column:
    """The payload as ``map<string,string>``; null unless it is a JSON object."""
    return F.from_json(value, "map<string,string>", _STRICT_JSON)


def payload_fields(value: Column) -> Column:
    """The payload as a typed struct with the wire field names; text fields are variants (see ``json_text``)."""
    return F.from_json(value, PAYLOAD_DDL, _STRICT_JSON)


def with_payload(rows: DataFrame) -> DataFrame:
    """Add the parsed ``value`` of each row: the map ``_keys``, the struct ``_fields`` and the text ``_bus_id``.

    Exploding a one-element array keeps later filters from being rewritten
    into copies of the parse.
    """
    value = F.when(F.col("value") != "", F.col("value"))
    parsed = F.struct(payload_keys(value).alias("keys"), payload_fields(value).alias("fields"))
    return (
        rows.select("*", F.explode(F.array(parsed)).alias("_parsed"))
        .select(*rows.columns, F.col("_parsed.keys").alias("_keys"), F.col("_parsed.fields").alias("_fields"))
        .withColumn("_bus_id", bus_id_text(F.col("value"), F.col("_fields.busID")))
    )


def holds_keys(keys: Column, names: list[str] | None = None) -> Column:
    """True when the payload map holds every key in ``names`` (values may be JSON null)."""
    names = REQUIRED_PAYLOAD_KEYS if names is None else names
    test = F.lit(True)
    for name in names:
        test = test & F.map_contains_key(keys, F.lit(name))
    return test


def payload_reason(keys: Column, names: list[str] | None = None) -> Column:
    """``invalid_json``, ``missing_field`` or null (accepted) for a parsed payload map."""
    return (
        F.when(keys.isNull(), F.lit("invalid_json"))
        .when(~holds_keys(keys, names), F.lit("missing_field"))
    )


def decoded_ping(fields: Column, bus_id: Column) -> list[Column]:
    """Typed ping columns from a typed payload struct and the bus id's text."""
    return [
        json_number(fields["latitude"]).alias("latitude"),
        json_number(fields["longtitude"]).alias("longitude"),
        iso_minute_time(json_text(fields["timeReceived"])).alias("time_received"),
        bus_id.alias("bus_id"),
        json_number(fields["distanceAlong"]).alias("distance_along"),
        fields["directionID"].alias("direction_id"),
        json_text(fields["phase"]).alias("phase"),
        json_text(fields["routeID"]).alias("route_id"),
        json_number(fields["nextStopDistance"]).alias("next_stop_distance"),
        json_text(fields["nextStopID"]).alias("next_stop_id"),
    ]


def json_text(value: Column) -> Column:
    """The text of a JSON string; null for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def bus_id_text(payload: Column, bus_id: Column) -> Column:
    """The bus id as text: a string as it is, a number as written in the payload (``7.10`` stays ``7.10``)."""
    number = F.try_variant_get(bus_id, "$", "double")
    written = F.filter(F.regexp_extract_all(payload, F.lit(_BUS_NUMBER)), lambda text: text.try_cast("double") == number)
    return F.coalesce(json_text(bus_id), F.get(F.reverse(written), F.lit(0)), bus_id.cast("string"))


def json_number(value: Column) -> Column:
    """A payload number, or null when the payload held the quoted word NaN or Infinity.

    A JSON number is always finite, so a non-finite value can only come from a
    string, which is the wrong type for a number field.
    """
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)
