"""Ping ingest: validate and type raw CSV lines, quarantine the rest.

Input is one row per file line (``line_id, source_file, line_no, line``).
Line 0 of every file is a header (or whatever the file starts with) and is
dropped; empty lines are skipped. Every other line is either accepted as a
typed ping or rejected with the first reason that applies:

1. ``null_token``      the line contains ``NULL`` anywhere (case-sensitive);
2. ``too_few_fields``  fewer than 11 comma-separated fields;
3. ``bad_number``      latitude, longitude, distance or next-stop distance is
   not a decimal number, or the direction is not a whole number;
4. ``bad_timestamp``   the time is not a real calendar time ``yyyy/M/d H:mm``.

All of it is a single map-only stage: no shuffle, and the ``NULL`` test and
column pruning reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fields as fx
from fleetpulse.schemas import (
    BAD_NUMBER,
    BAD_TIMESTAMP,
    CSV_FIELD_COUNT,
    CSV_POSITIONS,
    LINE_REJECT_REASONS,
    NULL_TOKEN,
    PING_COLUMNS,
    TOO_FEW_FIELDS,
)

ACCEPTED = "accepted"
BLANK = "blank"
HEADER = "header"


def _typed_fields(fields: Column) -> dict[str, Column]:
    def raw(name: str) -> Column:
        return fx.field(fields, CSV_POSITIONS[name])

    return {
        "latitude": fx.decimal_value(raw("latitude")),
        "longitude": fx.decimal_value(raw("longitude")),
        "time_received": fx.received_time(raw("time_received")),
        "bus_id": raw("bus_id"),
        "distance_along": fx.decimal_value(raw("distance_along")),
        "direction_id": fx.integer_value(raw("direction_id")),
        "phase": raw("phase"),
        "route_id": raw("route_id"),
        "next_stop_distance": fx.decimal_value(raw("next_stop_distance")),
        "next_stop_id": raw("next_stop_id"),
    }


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``status`` and, for accepted lines, the typed ping fields.

    ``status`` is ``header`` for line 0, ``blank`` for other empty lines,
    ``accepted``, or the reject reason. The split fields and the typed values
    are computed once each, in separate projections, so the generated code
    stays small enough for whole-stage code generation.
    """
    line = F.col("line")
    split = lines.select("line_id", "source_file", "line_no", "line", fx.split_fields(line).alias("_fields"))
    typed = _typed_fields(F.col("_fields"))
    typed_lines = split.select(
        "line_id",
        "source_file",
        "line_no",
        "line",
        F.size("_fields").alias("_n_fields"),
        *[typed[name].alias(name) for name in PING_COLUMNS],
    )
    numbers_ok = (
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("distance_along").isNotNull()
        & F.col("direction_id").isNotNull()
        & F.col("next_stop_distance").isNotNull()
    )
    status = (
        F.when(F.col("line_no") == 0, F.lit(HEADER))
        .when(line == "", F.lit(BLANK))
        .when(line.contains("NULL"), F.lit(NULL_TOKEN))
        .when(F.col("_n_fields") < CSV_FIELD_COUNT, F.lit(TOO_FEW_FIELDS))
        .when(~numbers_ok, F.lit(BAD_NUMBER))
        .when(F.col("time_received").isNull(), F.lit(BAD_TIMESTAMP))
        .otherwise(F.lit(ACCEPTED))
    )
    # Exploding a one-element array is a cheap barrier: a later filter on
    # ``status`` (keep accepted lines, keep rejects) then runs on the computed
    # column instead of being rewritten into a copy of the whole parse below
    # this projection, which would parse every line twice.
    return typed_lines.select(
        "line_id", "source_file", "line_no", "line", F.explode(F.array(status)).alias("status"), *PING_COLUMNS
    )


def clean_pings(lines: DataFrame) -> DataFrame:
    """Typed pings of the accepted lines, keyed by ``line_id``."""
    classified = classify_lines(lines)
    return classified.filter(F.col("status") == ACCEPTED).select("line_id", *PING_COLUMNS)


def ping_rejects(lines: DataFrame) -> DataFrame:
    """``line_id, raw, reason`` for every rejected line."""
    return (
        classify_lines(lines)
        .filter(F.col("status").isin(LINE_REJECT_REASONS))
        .select("line_id", F.col("line").alias("raw"), F.col("status").alias("reason"))
    )


def file_audit(lines: DataFrame) -> DataFrame:
    """Per source file: lines read, blank, accepted and rejected by reason.

    A single hash aggregation with map-side partial counts, so a file holding
    most of the lines does not load one task.
    """
    classified = classify_lines(lines)
    status = F.col("status")
    counts = [F.count(F.lit(1)).alias("lines")]
    for name in [BLANK, ACCEPTED, *LINE_REJECT_REASONS]:
        counts.append(F.count(F.when(status == name, F.lit(1))).alias(name))
    return classified.groupBy("source_file").agg(*counts)
