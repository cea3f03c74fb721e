"""Streaming sources: landing folders of files, read in arrival order.

Each landing folder receives whole files of one record type; a file is never
split between micro-batches and is read exactly once (the checkpoint remembers
it). The same functions accept a Kafka topic through ``format="kafka"`` options when
the connector is on the class path; only the file path is exercised here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from fleetpulse.schemas import CHANGELOG_SCHEMA, MESSAGE_SCHEMA, PING_LINE_SCHEMA

# Services write each batch into a folder of its own; a stream must know that column before the first one.
_VERSION = StructField("version", LongType())
# Ping files that one micro-batch takes together: small files share the cost of a batch and are parsed
# side by side, while a long backlog still comes in batches that executors can hold.
BATCH_BYTES = 256 * 1024 * 1024


def _size_limit(files_per_batch: int | None) -> dict[str, str]:
    return {} if files_per_batch else {"maxBytesPerTrigger": str(BATCH_BYTES)}


def _file_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None, **options: str) -> DataFrame:
    reader = spark.readStream.schema(schema).options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def ping_line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw ping lines (``line_id, source_file, line_no, line``) as they land.

    A micro-batch takes the waiting files up to ``BATCH_BYTES``, or ``files_per_batch`` of them.
    """
    return _file_stream(spark, folder, PING_LINE_SCHEMA, files_per_batch, **_size_limit(files_per_batch))


def ping_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw ping CSV files as they land: each line with its file's name and time, and its split's start.

    ``services.csv_ingest_batches`` numbers the lines per micro-batch; every
    file arrives whole, so its line 0 is in the same batch as the rest. Batches are cut as in ``ping_line_stream``.
    """
    reader = spark.readStream.options(lineSep="\n", **_size_limit(files_per_batch))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder).select(
        "value",
        F.col("_metadata.file_path").alias("_file_name"),
        F.col("_metadata.file_modification_time").alias("_file_time"),
        F.col("_metadata.file_block_start").alias("_file_block_start"),
    )


def message_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """The raw message log (``seq, msg_key, value, ingest_time``) as it lands, in seq order."""
    return _file_stream(spark, folder, MESSAGE_SCHEMA, files_per_batch)


def message_log_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The ``messages`` folder of a publishing service as a raw message stream.

    Files of a batch that failed halfway vanish and come again, as in ``keyed_log_stream``.
    """
    schema = StructType([*MESSAGE_SCHEMA.fields, _VERSION])
    return _file_stream(spark, folder, schema, files_per_batch, ignoreMissingFiles="true").drop("version")


def changelog_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """The keyed changelog (``topic_offset, bus_key, value, ingest_time``) as it lands."""
    return _file_stream(spark, folder, CHANGELOG_SCHEMA, files_per_batch)


def keyed_log_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """The ``keyed-log`` folder of a message service as a changelog; ``seq`` is the offset.

    That service rewrites the files of a batch that failed halfway, so files that
    vanished are passed over. Their records come again in the new files.
    """
    schema = StructType([StructField("seq", LongType()), *CHANGELOG_SCHEMA.fields[1:], _VERSION, StructField("partition", IntegerType())])
    stream = _file_stream(spark, folder, schema, files_per_batch, ignoreMissingFiles="true")
    return stream.select(F.col("seq").alias("topic_offset"), "bus_key", "value", "ingest_time")


def kafka_message_stream(spark: SparkSession, servers: str, topic: str, **options) -> DataFrame:
    """The raw message topic read from Kafka, shaped like ``message_stream``.

    Arrival order within a single-partition topic is the offset; ``seq`` is
    taken from it. Requires the Spark Kafka connector on the class path.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().selectExpr(
        "offset AS seq",
        "CAST(key AS STRING) AS msg_key",
        "CAST(value AS STRING) AS value",
        "timestamp AS ingest_time",
    )
