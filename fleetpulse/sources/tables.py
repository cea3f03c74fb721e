"""Readers for the fleet's stored tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a base folder.
Readers only declare the scan; Spark prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PING_LINES = "ping_lines"
BUS_MESSAGES = "bus_messages"
BUS_CHANGELOG = "bus_changelog"
BUS_STATE = "bus_state"
MAP_VIEWS = "map_views"


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Declare a scan of table ``name``; columns and filters are pushed down by Spark."""
    return spark.read.parquet(table_path(base_dir, name))


def ping_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw ping CSV lines: line_id, source_file, line_no, line."""
    return read_table(spark, base_dir, PING_LINES)


def bus_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw message log: seq, msg_key, value, ingest_time."""
    return read_table(spark, base_dir, BUS_MESSAGES)


def bus_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed changelog: topic_offset, bus_key, value, ingest_time."""
    return read_table(spark, base_dir, BUS_CHANGELOG)


def bus_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The serving table: one row of eight text columns per bus."""
    return read_table(spark, base_dir, BUS_STATE)


def map_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map requests: centre, zoom and viewport size of each view."""
    return read_table(spark, base_dir, MAP_VIEWS)
