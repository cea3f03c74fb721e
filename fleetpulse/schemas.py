"""Names and types of the fleet records at every stage.

A position report ("ping") has the same ten fields from the CSV file to the
serving table; only their names and encodings change between stages.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Position of each ping field in a CSV line. Position 8 holds a trip id that
# is never read; anything after position 10 is ignored.
CSV_POSITIONS = {
    "latitude": 0,
    "longitude": 1,
    "time_received": 2,
    "bus_id": 3,
    "distance_along": 4,
    "direction_id": 5,
    "phase": 6,
    "route_id": 7,
    "next_stop_distance": 9,
    "next_stop_id": 10,
}
CSV_FIELD_COUNT = 11

# Typed ping columns, in output order.
PING_COLUMNS = [
    "latitude",
    "longitude",
    "time_received",
    "bus_id",
    "distance_along",
    "direction_id",
    "phase",
    "route_id",
    "next_stop_distance",
    "next_stop_id",
]

PING_SCHEMA = StructType(
    [
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("time_received", TimestampNTZType()),
        StructField("bus_id", StringType()),
        StructField("distance_along", DoubleType()),
        StructField("direction_id", IntegerType()),
        StructField("phase", StringType()),
        StructField("route_id", StringType()),
        StructField("next_stop_distance", DoubleType()),
        StructField("next_stop_id", StringType()),
    ]
)

# JSON field names of a message payload, in the order they are written,
# paired with the ping column each one carries. "longtitude" is the wire
# spelling of the longitude field and must stay as it is.
WIRE_FIELDS = [
    ("latitude", "latitude"),
    ("longtitude", "longitude"),
    ("timeReceived", "time_received"),
    ("busID", "bus_id"),
    ("distanceAlong", "distance_along"),
    ("directionID", "direction_id"),
    ("phase", "phase"),
    ("routeID", "route_id"),
    ("nextStopDistance", "next_stop_distance"),
    ("nextStopID", "next_stop_id"),
]

# Payload keys a message must hold to be decoded; distanceAlong and
# directionID may be absent.
REQUIRED_PAYLOAD_KEYS = [
    "latitude",
    "longtitude",
    "timeReceived",
    "busID",
    "phase",
    "routeID",
    "nextStopDistance",
    "nextStopID",
]

# Serving table: one row per bus, every column stored as text.
SERVING_COLUMNS = [
    "busid",
    "latitude",
    "longitude",
    "nextstopdistance",
    "nextstopid",
    "phase",
    "routeid",
    "timereceived",
]

SERVING_SCHEMA = StructType([StructField(c, StringType()) for c in SERVING_COLUMNS])

# Raw tables as they are stored.
PING_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

MESSAGE_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("msg_key", StringType()),
        StructField("value", StringType()),
        StructField("ingest_time", TimestampType()),
    ]
)

CHANGELOG_SCHEMA = StructType(
    [
        StructField("topic_offset", LongType()),
        StructField("bus_key", StringType()),
        StructField("value", StringType()),
        StructField("ingest_time", TimestampType()),
    ]
)

MAP_VIEW_SCHEMA = StructType(
    [
        StructField("view_id", LongType()),
        StructField("opened_at", TimestampType()),
        StructField("action", StringType()),
        StructField("center_lat", DoubleType()),
        StructField("center_lng", DoubleType()),
        StructField("zoom", IntegerType()),
        StructField("width_px", IntegerType()),
        StructField("height_px", IntegerType()),
    ]
)

# Reasons a ping line is quarantined, in the order they are checked.
NULL_TOKEN = "null_token"
TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"
BAD_TIMESTAMP = "bad_timestamp"
LINE_REJECT_REASONS = [NULL_TOKEN, TOO_FEW_FIELDS, BAD_NUMBER, BAD_TIMESTAMP]

# Reasons a message payload is quarantined.
INVALID_JSON = "invalid_json"
MISSING_FIELD = "missing_field"
