"""Streaming services: the batch operators run per micro-batch with exactly-once sinks.

Every service is ``readStream`` -> (stateless steps, or the per-key
first-delivery aggregation of ``dedupe``) -> ``foreachBatch``. The batch function reuses the
batch operators and writes its outputs as folders named by batch id:

* appended outputs (typed pings, quarantines, the keyed log, the changelog)
  get one folder per batch; a repeated batch id finds its folder committed
  and writes nothing again;
* tables (latest value per bus, the serving table) are versioned: batch ``n``
  merges its rows into the newest version before ``n`` and commits version
  ``n``. The merge keeps, per key, the record greatest in arrival order, so
  the result is the same however the input is cut into batches, and
  re-reading old records changes nothing.

A service's table holds one row per bus, so rewriting it per batch costs the
fleet size, not the history. Progress lives in the checkpoint folder; after a
stop the query resumes from it, and after a wiped checkpoint the tables are
rebuilt from the logs (``rebuild_latest_from_log``).
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions import fields as fx
from fleetpulse.functions import payloads as px
from fleetpulse.operators import changelog as cl
from fleetpulse.operators import ingest, silences
from fleetpulse.operators import messages as msg
from fleetpulse.operators.latest import latest_by
from fleetpulse.plans import writers
from fleetpulse.schemas import PING_COLUMNS, SERVING_COLUMNS
from fleetpulse.sinks import versioned
from fleetpulse.sources.ping_files import number_lines
from fleetpulse.streaming import dedupe

AVAILABLE_NOW = {"availableNow": True}
EVERY_FIVE_SECONDS = {"processingTime": "5 seconds"}
# Versions of a live table that stay readable; a running service removes its older ones.
KEPT_VERSIONS = 20

KEYED_LOG_DDL = "seq bigint, bus_key string, value string"
LATEST_DDL = "bus_key string, seq bigint, value string"
EVENT_LATEST_DDL = "bus_key string, seq bigint, event_time timestamp_ntz, value string"
REJECT_DDL = "seq bigint, raw string, reason string"
OFFSET_REJECT_DDL = "topic_offset bigint, raw string, reason string"
# Internal form of the serving table: the eight columns, the arrival order of
# the record that last set the row, and whether that record deleted the bus.
SERVING_STATE_DDL = (
    "busid string, latitude string, longitude string, nextstopdistance string, nextstopid string, "
    "phase string, routeid string, timereceived string, _order bigint, _deleted boolean"
)


def start(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start ``stream`` into ``handle_batch`` with its checkpoint; available-now by default."""
    writer = (
        stream.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or AVAILABLE_NOW))
    return writer.start()


def run_to_end(query: StreamingQuery, *helpers: StreamingQuery) -> None:
    """Wait for a query to end, and surface its error if it failed.

    ``helpers`` are queries that must run as long as it does; if one stops, so does the query.
    """
    while helpers and not query.awaitTermination(1):
        for helper in helpers:
            if not helper.isActive:
                query.stop()
                raise RuntimeError(f"streaming query {helper.name or helper.id} has stopped: {helper.exception()}")
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def _persisted(batch: DataFrame) -> DataFrame:
    return batch.persist()


# ---------------------------------------------------------------- ping files


def ingest_batches(out_root: str) -> Callable[[DataFrame, int], None]:
    """Typed pings to ``out_root/pings`` and rejected lines to ``out_root/rejects``, per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = _persisted(ingest.classify_lines(batch))
        pings = classified.filter(F.col("status") == ingest.ACCEPTED).select("line_id", *PING_COLUMNS)
        rejects = classified.filter(F.col("status").isin(*ingest.LINE_REJECT_REASONS)).select(
            "line_id", F.col("line").alias("raw"), F.col("status").alias("reason")
        )
        versioned.append_merged(rejects, f"{out_root}/rejects", batch_id)
        versioned.append_merged(pings, f"{out_root}/pings", batch_id)
        classified.unpersist()

    return handle


# Line ids of files ingested by a stream: the micro-batch id in the high bits,
# the line's position within the batch (in the order of the files' arrival) below.
BATCH_LINE_ID_SHIFT = 40


def csv_batches(handle_lines: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Number the lines of raw CSV ping files from ``sources.ping_file_stream`` for a line handler.

    A stream has no global line count, so ``line_id`` is the batch id shifted
    left by ``BATCH_LINE_ID_SHIFT`` bits plus the line's position in the batch;
    it grows with arrival order across batches and is stable on a repeat.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        handle_lines(number_lines(batch, first_line_id=batch_id << BATCH_LINE_ID_SHIFT), batch_id)

    return handle


def csv_ingest_batches(out_root: str) -> Callable[[DataFrame, int], None]:
    """Ingest raw CSV ping files: number, type, quarantine."""
    return csv_batches(ingest_batches(out_root))


def csv_publish_batches(out_root: str) -> Callable[[DataFrame, int], None]:
    """Turn raw CSV ping files into messages in the log at ``out_root/messages``.

    Keys come from the file's path and the line's number in it, so a file that is
    read again, in whatever batch, gives the same keys and its messages count as repeats.
    """
    return csv_batches(publish_batches(out_root, px.line_key(F.col("source_file"), F.col("line_no"))))


def publish_batches(out_root: str, msg_key: Column | None = None) -> Callable[[DataFrame, int], None]:
    """JSON messages of the clean pings of each batch, appended to the message log in line_id order.

    Rejected lines go to ``out_root/rejects``. The log has the columns of a raw
    message stream too: ``seq`` is the line id, ``ingest_time`` the time of the batch. ``msg_key``
    gives the key of a line (default: from its line id).
    """
    key = px.message_key(F.col("line_id")) if msg_key is None else msg_key

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = _persisted(ingest.classify_lines(batch))
        rejects = lines.filter(F.col("status").isin(*ingest.LINE_REJECT_REASONS)).select(
            "line_id", F.col("line").alias("raw"), F.col("status").alias("reason")
        )
        versioned.append_merged(rejects, f"{out_root}/rejects", batch_id)
        messages = lines.filter(F.col("status") == ingest.ACCEPTED).select(
            "line_id", key.alias("msg_key"), px.encode_ping().alias("value"), F.col("line_id").alias("seq"), F.current_timestamp().alias("ingest_time")
        )
        versioned.append_merged(messages.sortWithinPartitions("line_id"), f"{out_root}/messages", batch_id, streamed=True)
        lines.unpersist()

    return handle


# ---------------------------------------------------------------- messages


def on_new_messages(handle: Callable[[DataFrame, int], None], skip_empty: bool = True) -> Callable[[DataFrame, int], None]:
    """Wrap a message handler: it receives each batch's first deliveries as message rows.

    With ``skip_empty`` the rows whose value is null or empty are left out, as
    a consumer skips them.
    """

    def wrapped(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows = dedupe.new_deliveries(batch)
        if skip_empty:
            rows = rows.filter(F.col("value").isNotNull() & (F.col("value") != ""))
        handle(rows, batch_id)
        batch.unpersist()

    return wrapped


def message_service(
    messages: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    skip_empty: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start a service over a raw message stream: retried sends removed, then ``handle`` per batch."""
    return start(
        dedupe.first_deliveries(messages),
        on_new_messages(handle, skip_empty),
        checkpoint,
        trigger,
        name,
        output_mode="update",
    )


def dedupe_batches(out_root: str) -> Callable[[DataFrame, int], None]:
    """Append each batch's first deliveries, all four columns unchanged, to ``out_root/messages``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        versioned.append_merged(batch, f"{out_root}/messages", batch_id)

    return handle


def decode_batches(out_root: str) -> Callable[[DataFrame, int], None]:
    """Typed pings to ``out_root/pings`` and broken payloads to ``out_root/rejects``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = _persisted(batch)
        pings, rejects = msg.decode_payloads(batch)
        versioned.append_merged(rejects, f"{out_root}/rejects", batch_id)
        versioned.append_merged(pings, f"{out_root}/pings", batch_id)
        batch.unpersist()

    return handle


def _keyed(batch: DataFrame, out_root: str, batch_id: int, partitions: int) -> tuple[DataFrame, DataFrame]:
    """Re-key a batch, quarantine its rejects and append it to the keyed log (the changelog).

    Returns the keyed messages, and the parsed rows they come from, which the caller must unpersist.
    """
    rows = _persisted(msg.keyed_or_rejected(batch))
    keyed = rows.filter(F.col("reason").isNull()).select("seq", "bus_key", "value")
    rejects = rows.filter(F.col("reason").isNotNull()).select("seq", F.col("value").alias("raw"), "reason")
    versioned.append_merged(rejects, f"{out_root}/rejects", batch_id)
    placed = keyed.withColumn("partition", F.pmod(F.hash("bus_key"), F.lit(partitions)))
    log = placed.repartitionByRange("partition", "seq").sortWithinPartitions("partition", "seq")
    versioned.append_merged(log, f"{out_root}/keyed-log", batch_id, by="partition", streamed=True)
    return keyed, rows


def rekey_batches(out_root: str, partitions: int = 16) -> Callable[[DataFrame, int], None]:
    """Append each batch's keyed messages to ``out_root/keyed-log``, partitioned by bus, in seq order."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _keyed(batch, out_root, batch_id, partitions)[1].unpersist()

    return handle


def read_keyed_log(spark: SparkSession, out_root: str) -> DataFrame:
    """The keyed log written by the service at ``out_root``: every committed batch."""
    return versioned.read_appended(spark, f"{out_root}/keyed-log", KEYED_LOG_DDL)


def _previous(spark: SparkSession, root: str, batch_id: int, ddl: str, initial: DataFrame | None) -> DataFrame:
    earlier = versioned.latest_version(spark, root, before=batch_id)
    if earlier is not None:
        return spark.read.schema(ddl).parquet(versioned.version_path(root, earlier))
    if initial is not None:
        return initial
    return spark.createDataFrame([], ddl)


def latest_batches(out_root: str, partitions: int = 16) -> Callable[[DataFrame, int], None]:
    """Keep the latest-value table at ``out_root/table``; last arrival (greatest seq) wins.

    Each batch also appends its keyed messages to the changelog and writes the
    keys it changed to ``out_root/updates``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed, parsed = _keyed(batch, out_root, batch_id, partitions)
        changed = latest_by(keyed, "bus_key", ["seq"], ["value"]).select("bus_key", "seq", "value")
        versioned.append_merged(changed, f"{out_root}/updates", batch_id)
        prev = _previous(spark, f"{out_root}/table", batch_id, LATEST_DDL, None)
        merged = latest_by(prev.unionByName(changed), "bus_key", ["seq"], ["value"])
        versioned.write_version(merged.select("bus_key", "seq", "value"), f"{out_root}/table", batch_id, keep=KEPT_VERSIONS)
        parsed.unpersist()

    return handle


def event_time_latest_batches(out_root: str, partitions: int = 16) -> Callable[[DataFrame, int], None]:
    """Latest-value table by event time: greatest ``timeReceived``, then greatest seq.

    Messages without a valid time are ignored. Only keys whose row really
    changed are written to ``out_root/updates``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed, parsed = _keyed(batch, out_root, batch_id, partitions)
        timed = keyed.withColumn(
            "event_time", fx.iso_minute_time(msg.payload_time("value"))
        ).filter(F.col("event_time").isNotNull())
        candidates = latest_by(timed, "bus_key", ["event_time", "seq"], ["value"])
        prev = _previous(spark, f"{out_root}/table", batch_id, EVENT_LATEST_DDL, None)
        merged = latest_by(
            prev.unionByName(candidates.select(*prev.columns)), "bus_key", ["event_time", "seq"], ["value"]
        ).select("bus_key", "seq", "event_time", "value")
        changes = merged.join(prev.select("bus_key", F.col("seq").alias("_prev_seq")), "bus_key", "left").filter(
            F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq"))
        ).drop("_prev_seq")
        versioned.append_merged(changes, f"{out_root}/updates", batch_id)
        versioned.write_version(merged, f"{out_root}/table", batch_id, keep=KEPT_VERSIONS)
        parsed.unpersist()

    return handle


def silence_service(
    messages: DataFrame, out_root: str, checkpoint: str, limit: timedelta = silences.LIMIT, trigger: dict | None = None
) -> StreamingQuery:
    """Alert when a bus has been silent for more than ``limit``, in the time of the messages' own arrival.

    After each batch, ``out_root/alerts`` has every silence so far, including those
    that still last, and ``out_root/changes`` what changed: a late message can shorten, split or
    withdraw an alert. The clock is the latest ``ingest_time`` of any message row,
    so a silent bus is noticed as soon as others report. The service keeps one row per spell of reports.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        rows = dedupe.new_deliveries(batch).filter(F.col("value").isNotNull() & (F.col("value") != ""))
        keyed, _ = msg.rekey(rows)
        clock = _previous(spark, f"{out_root}/clock", batch_id, "now timestamp", None).union(batch.select(F.max("last_ingest")))
        versioned.write_version(clock.agg(F.max("now").alias("now")), f"{out_root}/clock", batch_id, keep=KEPT_VERSIONS)
        now = versioned.read_version(spark, f"{out_root}/clock", batch_id, "now timestamp").select(F.unix_micros("now")).first()[0]
        known = _previous(spark, f"{out_root}/spells", batch_id, silences.SPELL_DDL, None)
        spells = silences.join_spells(known.union(silences.message_spells(keyed, limit)), limit)
        versioned.write_version(spells, f"{out_root}/spells", batch_id, keep=KEPT_VERSIONS)
        alerts = silences.silences(versioned.read_version(spark, f"{out_root}/spells", batch_id, silences.SPELL_DDL), F.timestamp_micros(F.lit(now)), limit)
        versioned.write_version(alerts, f"{out_root}/alerts", batch_id, keep=KEPT_VERSIONS)
        before = _previous(spark, f"{out_root}/alerts", batch_id, silences.SILENCE_DDL, None)
        after = versioned.read_version(spark, f"{out_root}/alerts", batch_id, silences.SILENCE_DDL)
        versioned.append_merged(silences.silence_changes(before, after), f"{out_root}/changes", batch_id)
        batch.unpersist()

    stream = dedupe.first_deliveries(messages, F.max("ingest_time").alias("last_ingest"))
    return start(stream, handle, checkpoint, trigger, output_mode="update")


def read_table(spark: SparkSession, out_root: str, ddl: str = LATEST_DDL) -> DataFrame:
    """The newest committed version of the service's latest-value table."""
    table = versioned.read_version(spark, f"{out_root}/table", schema=ddl)
    return table if table is not None else spark.createDataFrame([], ddl)


def rebuild_latest_from_log(spark: SparkSession, out_root: str, version: int) -> DataFrame:
    """After wiped state: recompute the latest-value table from the keyed log and commit it."""
    log = read_keyed_log(spark, out_root)
    table = latest_by(log, "bus_key", ["seq"], ["value"]).select("bus_key", "seq", "value")
    versioned.write_version(table, f"{out_root}/table", version)
    return versioned.read_version(spark, f"{out_root}/table", version, LATEST_DDL)


# ---------------------------------------------------------------- serving table


def initial_serving_state(table: DataFrame) -> DataFrame:
    """The serving table as the starting state of a service: every row older than any record."""
    return table.select(*SERVING_COLUMNS, F.lit(-1).cast("bigint").alias("_order"), F.lit(False).alias("_deleted"))


def serving_view(state: DataFrame) -> DataFrame:
    """The serving table (eight text columns) from the internal state form."""
    return state.filter(~F.col("_deleted")).select(*SERVING_COLUMNS)


def _merge_serving(prev: DataFrame, changes: DataFrame) -> DataFrame:
    values = [c for c in SERVING_COLUMNS if c != "busid"] + ["_deleted"]
    return latest_by(prev.unionByName(changes), "busid", ["_order"], values).select(
        *SERVING_COLUMNS, "_order", "_deleted"
    )


def _commit_serving(spark, out_root, batch_id, prev, changes, outputs) -> None:
    root = f"{out_root}/serving"
    merged = _merge_serving(prev, changes)
    versioned.write_version(merged, root, batch_id, keep=KEPT_VERSIONS)
    table = serving_view(versioned.read_version(spark, root, batch_id, SERVING_STATE_DDL))
    for name, derive in (outputs or {}).items():
        versioned.write_version(derive(table), f"{out_root}/{name}", batch_id, keep=KEPT_VERSIONS)


def message_serving_batches(
    out_root: str,
    initial_table: DataFrame,
    outputs: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    partitions: int = 16,
) -> Callable[[DataFrame, int], None]:
    """Upsert the serving table from de-duplicated messages; last arrival per bus wins.

    A message must be a JSON object with a bus id (else it is quarantined by
    the re-key) and hold the serving fields (else ``missing_field``). Messages
    never delete a bus. After each batch, ``outputs`` (name -> function of the
    new table) are rewritten, e.g. clusters, the snapshot or viewport feeds.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed, parsed = _keyed(batch, out_root, batch_id, partitions)
        records = keyed.select(F.col("seq").alias("topic_offset"), "bus_key", "value")
        classified = _persisted(cl.classify_records(records))
        rejects = classified.filter(F.col("kind") == "reject").select(
            F.col("topic_offset").alias("seq"), F.col("value").alias("raw"), "reason"
        )
        versioned.append_merged(rejects, f"{out_root}/serving-rejects", batch_id)
        changes = classified.filter(F.col("kind") == "update").select(
            *SERVING_COLUMNS, F.col("topic_offset").alias("_order"), F.lit(False).alias("_deleted")
        )
        prev = _previous(spark, f"{out_root}/serving", batch_id, SERVING_STATE_DDL, initial_serving_state(initial_table))
        _commit_serving(spark, out_root, batch_id, prev, changes, outputs)
        classified.unpersist()
        parsed.unpersist()

    return handle


def changelog_serving_batches(
    out_root: str,
    initial_table: DataFrame,
    outputs: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> Callable[[DataFrame, int], None]:
    """Upsert the serving table from changelog records, with tombstones and quarantine.

    Re-read records carry an offset the table has already applied, so they
    change nothing; copies of one offset inside a batch count once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = cl.classify_records(cl.distinct_records(batch)).persist()
        rejects = classified.filter(F.col("kind") == "reject").select(
            "topic_offset", F.col("value").alias("raw"), "reason"
        )
        versioned.append_merged(rejects, f"{out_root}/rejects", batch_id)
        last = cl.applicable_records(classified)
        changes = last.select(
            *SERVING_COLUMNS, F.col("topic_offset").alias("_order"), F.col("is_delete").alias("_deleted")
        )
        prev = _previous(spark, f"{out_root}/serving", batch_id, SERVING_STATE_DDL, initial_serving_state(initial_table))
        _commit_serving(spark, out_root, batch_id, prev, changes, outputs)
        classified.unpersist()

    return handle


def read_serving(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest committed serving table of the service at ``out_root``."""
    state = versioned.read_version(spark, f"{out_root}/serving", schema=SERVING_STATE_DDL)
    if state is None:
        return spark.createDataFrame([], ",".join(f"{c} string" for c in SERVING_COLUMNS))
    return serving_view(state)


def read_output(spark: SparkSession, out_root: str, name: str) -> DataFrame | None:
    """The newest version of a derived output (clusters, snapshot, viewport feed)."""
    return versioned.read_version(spark, f"{out_root}/{name}")


def read_appended(spark: SparkSession, out_root: str, name: str, ddl: str) -> DataFrame:
    """Every committed batch of an appended output ``name`` of the service."""
    return versioned.read_appended(spark, f"{out_root}/{name}", ddl)


TYPED_PING_DDL = writers.TYPED_PING_DDL
LINE_REJECT_DDL = writers.LINE_REJECT_DDL
MESSAGE_LOG_DDL = writers.MESSAGE_LOG_DDL


# ---------------------------------------------------------------- fixed refresh


def refresh_ticker(
    spark: SparkSession,
    serving_root: str,
    outputs: dict[str, Callable[[DataFrame], DataFrame]],
    out_root: str,
    checkpoint: str,
    seconds: int = 5,
    initial_table: DataFrame | None = None,
) -> StreamingQuery:
    """Re-derive ``outputs`` from the newest serving table every ``seconds``, changed or not.

    A micro-batch runs only when its source has new rows, so the refresh is
    driven by Spark's ``rate`` source (one row per second) with a
    processing-time trigger of ``seconds``. Each tick reads the newest
    committed version of the serving table kept by another service at
    ``serving_root`` and writes every output as version ``tick``. Until that service
    has committed a table, ``initial_table`` (if given) takes its place.
    """
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = versioned.read_version(spark, serving_root, schema=SERVING_STATE_DDL)
        table = initial_table if state is None else serving_view(state)
        for name, derive in outputs.items() if table is not None else ():
            versioned.write_version(derive(table), f"{out_root}/{name}", batch_id, keep=KEPT_VERSIONS)

    return start(ticks, handle, checkpoint, {"processingTime": f"{seconds} seconds"})


def await_refresh(ticker: StreamingQuery, timeout: float = 120) -> None:
    """Wait until a refresh that began after this call is written; raises if the ticker has stopped."""
    begun = datetime.now(timezone.utc)
    deadline = time.monotonic() + timeout
    while time.monotonic() < deadline:
        if not ticker.isActive:
            raise RuntimeError(f"the refresh has stopped: {ticker.exception()}")
        last = ticker.lastProgress
        if last and "addBatch" in last["durationMs"] and datetime.fromisoformat(last["timestamp"]) >= begun:
            return
        time.sleep(0.1)
    raise TimeoutError(f"no refresh within {timeout} seconds")
