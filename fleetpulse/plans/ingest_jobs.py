"""Batch jobs over the raw ping files: ingest, quarantine, audit, current positions.

Each job takes ``(spark, base_dir)`` where ``base_dir`` holds the stored
tables, and returns a DataFrame. Jobs whose work includes writing tables do
the writes under a fresh folder of the shared work area and return what they
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import fields as fx
from fleetpulse.functions import payloads as px
from fleetpulse.operators import clusters, ingest
from fleetpulse.operators.latest import latest_by
from fleetpulse.plans import map_jobs as map_sql
from fleetpulse.plans import writers
from fleetpulse.schemas import PING_COLUMNS, SERVING_COLUMNS
from fleetpulse.session import new_run_folder
from fleetpulse.sources import tables

def clean_pings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed pings of every accepted ping line (no writes)."""
    return ingest.clean_pings(tables.ping_lines(spark, base_dir))


def ingest_ping_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate and type every ping line; write the typed ping table and the quarantine.

    Files already recorded in the ingest manifest are skipped, so rerunning the
    job reads each file once.
    """
    root = new_run_folder(spark, "ping-ingest")
    writers.ingest_new_files(tables.ping_lines(spark, base_dir), root)
    return writers.read_typed_pings(spark, root)


def ping_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected ping line with the first reason that applies."""
    return ingest.ping_rejects(tables.ping_lines(spark, base_dir))


def ingest_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: lines read, blank, accepted and rejected by reason."""
    return ingest.file_audit(tables.ping_lines(spark, base_dir))


def latest_by_arrival(pings: DataFrame) -> DataFrame:
    """Each bus's clean ping with the greatest line id (last to arrive)."""
    return latest_by(pings, "bus_id", ["line_id"], PING_COLUMNS)


def latest_by_event_time(pings: DataFrame) -> DataFrame:
    """Each bus's clean ping with the greatest time received, ties to the greatest line id."""
    return latest_by(pings, "bus_id", ["time_received", "line_id"], PING_COLUMNS)


def _as_positions(latest: DataFrame) -> DataFrame:
    return latest.select(
        F.col("bus_id").alias("busID"),
        F.col("longitude").alias("long"),
        F.col("latitude").alias("lat"),
        "line_id",
        "time_received",
    )


def current_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each bus is now: its last-arrived clean ping."""
    return _as_positions(latest_by_arrival(clean_pings(spark, base_dir)))


def current_positions_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each bus is now by event time, so late pings do not overwrite newer ones."""
    return _as_positions(latest_by_event_time(clean_pings(spark, base_dir)))


def late_ping_buses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buses whose arrival-latest ping differs from their event-latest ping."""
    pings = clean_pings(spark, base_dir).select("bus_id", "line_id", "time_received")
    arrival = latest_by(pings, "bus_id", ["line_id"], ["time_received"]).select(
        "bus_id",
        F.col("line_id").alias("arrival_line_id"),
        F.col("time_received").alias("arrival_time_received"),
    )
    event = latest_by(pings, "bus_id", ["time_received", "line_id"], []).select(
        "bus_id",
        F.col("line_id").alias("event_line_id"),
        F.col("time_received").alias("event_time_received"),
    )
    return arrival.join(event, "bus_id").filter(F.col("arrival_line_id") != F.col("event_line_id"))


def ping_messages(pings: DataFrame) -> DataFrame:
    """``line_id, msg_key, value``: one JSON message per clean ping."""
    return pings.select(
        "line_id",
        px.message_key(F.col("line_id")).alias("msg_key"),
        px.encode_ping().alias("value"),
    )


def publish_ping_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every clean ping as a JSON message and publish it to the raw message log."""
    root = new_run_folder(spark, "message-log")
    writers.publish_messages(ping_messages(clean_pings(spark, base_dir)), root)
    return writers.read_message_log(spark, root)


def serving_row_of_ping(latest: DataFrame) -> DataFrame:
    """The eight text columns of the serving table from a typed ping."""
    return latest.select(
        F.col("bus_id").alias("busid"),
        fx.number_text(F.col("latitude")).alias("latitude"),
        fx.number_text(F.col("longitude")).alias("longitude"),
        fx.number_text(F.col("next_stop_distance")).alias("nextstopdistance"),
        F.col("next_stop_id").alias("nextstopid"),
        F.col("phase").alias("phase"),
        F.col("route_id").alias("routeid"),
        fx.iso_minute_text(F.col("time_received")).alias("timereceived"),
    )


def upsert_rows(state: DataFrame, rows: DataFrame) -> DataFrame:
    """``state`` with every bus of ``rows`` replaced or inserted."""
    kept = state.select(*SERVING_COLUMNS).join(rows.select("busid"), "busid", "left_anti")
    return kept.unionByName(rows.select(*SERVING_COLUMNS))


def files_to_serving_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole chain in one batch run: ingest, publish, latest ping per bus by arrival, upsert.

    Writes the typed ping table and quarantine, the message log, and a new
    version of the serving table; returns that version.
    """
    root = new_run_folder(spark, "files-to-serving")
    lines = tables.ping_lines(spark, base_dir)
    writers.ingest_new_files(lines, f"{root}/ingest")
    pings = writers.read_typed_pings(spark, f"{root}/ingest")
    writers.publish_messages(ping_messages(pings), f"{root}/messages")
    latest = latest_by_arrival(pings)
    table = upsert_rows(tables.bus_state(spark, base_dir), serving_row_of_ping(latest))
    return writers.commit_table(table, f"{root}/serving")


def event_time_serving_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the serving table from the ping files by event time: never replace a newer row."""
    root = new_run_folder(spark, "event-time-serving")
    pings = clean_pings(spark, base_dir)
    latest = latest_by_event_time(pings)
    rows = serving_row_of_ping(latest).withColumn("_ping_time", F.col("timereceived"))
    state = tables.bus_state(spark, base_dir).select(*SERVING_COLUMNS)
    current = state.select(
        "busid", fx.iso_minute_time(F.col("timereceived")).alias("_row_time")
    )
    candidate = rows.join(current, "busid", "left").withColumn(
        "_ping_ts", fx.iso_minute_time(F.col("_ping_time"))
    )
    newer = candidate.filter(
        F.col("_row_time").isNull() | ~(F.col("_row_time") > F.col("_ping_ts"))
    ).select(*SERVING_COLUMNS)
    return writers.commit_table(upsert_rows(state, newer), f"{root}/serving")


def fleet_clusters_from_pings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density clusters at the default zoom of each bus's last-arrived position."""
    positions = current_positions(spark, base_dir)
    finite = ~F.isnan("lat") & ~F.isnan("long") & (F.abs("lat") < float("inf")) & (
        F.abs("long") < float("inf")
    )
    return clusters.density_clusters(positions.filter(finite).select("busID", "long", "lat"))


# Reference SQL (DuckDB dialect) stating what the ingest jobs return, over the
# stored tables registered as views under their names. The tests compare the
# jobs with these queries.

TYPED_LINES_SQL = r"""
WITH split AS (
    SELECT line_id, source_file, line_no, line,
           string_split(regexp_replace(line, ',+$', ''), ',') AS f
    FROM ping_lines
), typed AS (
    SELECT line_id, source_file, line_no, line, len(f) AS n,
        CASE WHEN regexp_full_match(f[1], '\s*[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*')
             THEN TRY_CAST(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latitude,
        CASE WHEN regexp_full_match(f[2], '\s*[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*')
             THEN TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS longitude,
        CASE WHEN regexp_full_match(f[3], '\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{2}')
             THEN try_strptime(f[3], '%Y/%m/%d %H:%M') END AS time_received,
        f[4] AS bus_id,
        CASE WHEN regexp_full_match(f[5], '\s*[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*')
             THEN TRY_CAST(regexp_replace(f[5], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS distance_along,
        CASE WHEN regexp_full_match(f[6], '\s*[+-]?\d+\s*')
             THEN TRY_CAST(regexp_replace(f[6], '^\s+|\s+$', '', 'g') AS INTEGER) END AS direction_id,
        f[7] AS phase,
        f[8] AS route_id,
        CASE WHEN regexp_full_match(f[10], '\s*[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*')
             THEN TRY_CAST(regexp_replace(f[10], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS next_stop_distance,
        f[11] AS next_stop_id
    FROM split
), classified AS (
    SELECT *,
        CASE WHEN line_no = 0 THEN 'header'
             WHEN line = '' THEN 'blank'
             WHEN contains(line, 'NULL') THEN 'null_token'
             WHEN n < 11 THEN 'too_few_fields'
             WHEN latitude IS NULL OR longitude IS NULL OR distance_along IS NULL
                  OR direction_id IS NULL OR next_stop_distance IS NULL THEN 'bad_number'
             WHEN time_received IS NULL THEN 'bad_timestamp'
             ELSE 'accepted' END AS status
    FROM typed
), clean AS (
    SELECT line_id, latitude, longitude, time_received, bus_id, distance_along, direction_id,
           phase, route_id, next_stop_distance, next_stop_id
    FROM classified WHERE status = 'accepted'
)
"""

CLEAN_PINGS_SQL = TYPED_LINES_SQL + "SELECT * FROM clean"

PING_REJECTS_SQL = TYPED_LINES_SQL + """
SELECT line_id, line AS raw, status AS reason FROM classified
WHERE status IN ('null_token', 'too_few_fields', 'bad_number', 'bad_timestamp')
"""

FILE_AUDIT_SQL = TYPED_LINES_SQL + """
SELECT source_file,
       count(*) AS lines,
       count(*) FILTER (WHERE status = 'blank') AS blank,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'null_token') AS null_token,
       count(*) FILTER (WHERE status = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (WHERE status = 'bad_number') AS bad_number,
       count(*) FILTER (WHERE status = 'bad_timestamp') AS bad_timestamp
FROM classified GROUP BY source_file
"""

CURRENT_POSITIONS_SQL = TYPED_LINES_SQL + """
SELECT bus_id AS "busID", longitude AS long, latitude AS lat, line_id, time_received
FROM clean
QUALIFY row_number() OVER (PARTITION BY bus_id ORDER BY line_id DESC) = 1
"""

CURRENT_POSITIONS_EVENT_TIME_SQL = TYPED_LINES_SQL + """
SELECT bus_id AS "busID", longitude AS long, latitude AS lat, line_id, time_received
FROM clean
QUALIFY row_number() OVER (PARTITION BY bus_id ORDER BY time_received DESC, line_id DESC) = 1
"""

LATE_PING_BUSES_SQL = TYPED_LINES_SQL + """
, arrival AS (
    SELECT bus_id, line_id, time_received FROM clean
    QUALIFY row_number() OVER (PARTITION BY bus_id ORDER BY line_id DESC) = 1
), event AS (
    SELECT bus_id, line_id, time_received FROM clean
    QUALIFY row_number() OVER (PARTITION BY bus_id ORDER BY time_received DESC, line_id DESC) = 1
)
SELECT a.bus_id, a.line_id AS arrival_line_id, a.time_received AS arrival_time_received,
       e.line_id AS event_line_id, e.time_received AS event_time_received
FROM arrival a JOIN event e USING (bus_id)
WHERE a.line_id <> e.line_id
"""

def _number_text_sql(column: str) -> str:
    """Decimal text of a double as Spark writes it for the non-finite values."""
    return (
        f"CASE WHEN isnan({column}) THEN 'NaN' WHEN {column} = 'inf'::DOUBLE THEN 'Infinity' "
        f"WHEN {column} = '-inf'::DOUBLE THEN '-Infinity' ELSE CAST({column} AS VARCHAR) END"
    )


_SERVING_TEXT_SQL = f"""
    bus_id AS busid,
    {_number_text_sql("latitude")} AS latitude,
    {_number_text_sql("longitude")} AS longitude,
    {_number_text_sql("next_stop_distance")} AS nextstopdistance,
    next_stop_id AS nextstopid, phase, route_id AS routeid,
    strftime(time_received, '%Y-%m-%dT%H:%M') AS timereceived
"""

FILES_TO_SERVING_TABLE_SQL = TYPED_LINES_SQL + f"""
, latest AS (
    SELECT {_SERVING_TEXT_SQL} FROM clean
    QUALIFY row_number() OVER (PARTITION BY bus_id ORDER BY line_id DESC) = 1
)
SELECT * FROM latest
UNION ALL
SELECT s.busid, s.latitude, s.longitude, s.nextstopdistance, s.nextstopid, s.phase, s.routeid, s.timereceived
FROM bus_state s WHERE s.busid NOT IN (SELECT busid FROM latest)
"""

EVENT_TIME_SERVING_TABLE_SQL = TYPED_LINES_SQL + f"""
, latest AS (
    SELECT {_SERVING_TEXT_SQL}, time_received AS ping_time FROM clean
    QUALIFY row_number() OVER (PARTITION BY bus_id ORDER BY time_received DESC, line_id DESC) = 1
), current AS (
    SELECT busid,
           CASE WHEN regexp_full_match(timereceived, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}')
                THEN try_strptime(timereceived, '%Y-%m-%dT%H:%M') END AS row_time
    FROM bus_state
), applied AS (
    SELECT l.* EXCLUDE (ping_time) FROM latest l LEFT JOIN current c USING (busid)
    WHERE c.row_time IS NULL OR c.row_time <= l.ping_time
)
SELECT * FROM applied
UNION ALL
SELECT s.busid, s.latitude, s.longitude, s.nextstopdistance, s.nextstopid, s.phase, s.routeid, s.timereceived
FROM bus_state s WHERE s.busid NOT IN (SELECT busid FROM applied)
"""

FLEET_CLUSTERS_FROM_PINGS_SQL = (
    TYPED_LINES_SQL
    + """
, positions AS (
    SELECT bus_id AS "busID", longitude AS long, latitude AS lat FROM clean
    QUALIFY row_number() OVER (PARTITION BY bus_id ORDER BY line_id DESC) = 1
), on_map AS (
    SELECT * FROM positions
    WHERE isfinite(lat) AND isfinite(long) AND lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180
)"""
    + f", placed AS ({map_sql.placed_sql('13')}), cells AS ({map_sql.CELLS_SQL}) "
    + map_sql.clusters_sql()
)
