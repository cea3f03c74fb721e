"""Raw ping CSV files as numbered lines.

The ingest works on one row per file line: ``line_id, source_file, line_no,
line``. Text files carry no line numbers, so they are derived without moving
the lines: the text source reads each file split in order, and
``monotonically_increasing_id`` numbers rows consecutively within a task. A
small aggregate per split (file, split start) gives each split's first id and
row count; a running sum of the counts per file gives each split's first line
number, and a running sum per file (in file-name order) gives each file's
first ``line_id``. Only these per-split and per-file rows are aggregated and
sorted (one row per split or file, not per line). The lines are joined with
the per-split rows; adaptive execution broadcasts that side after measuring
it (it has one row per ~128 MB of input) and falls back to a shuffle join
beyond the broadcast threshold.

Lines are split on ``\\n`` only, so a ``\\r`` before it stays part of the line,
as the ingest rules expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_ping_files(spark: SparkSession, path: str, first_line_id: int = 0) -> DataFrame:
    """``line_id, source_file, line_no, line`` for every line of the CSV files under ``path``.

    ``source_file`` is the file's full path, so equal names in two folders stay apart.
    ``line_id`` counts lines in (path, line number) order from ``first_line_id``.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return number_lines(raw, first_line_id)


def number_lines(raw: DataFrame, first_line_id: int = 0) -> DataFrame:
    """Number the lines of a text-source DataFrame (column ``value``) per file and overall.

    The file name and split start come from the source's ``_metadata``, or from
    ``_file_name`` and ``_file_block_start`` columns when a stream carried them. A stream's
    files count in the order of their arrival (``_file_time``), others in that of their names.
    """
    if "_file_name" in raw.columns:
        name, split, arrival = F.col("_file_name"), F.col("_file_block_start"), F.col("_file_time")
    else:
        name, split, arrival = F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.lit(0)
    rows = raw.select(
        F.col("value").alias("line"),
        name.alias("source_file"),
        split.alias("_split"),
        arrival.alias("_arrival"),
        F.monotonically_increasing_id().alias("_row"),
    )
    splits = rows.groupBy("source_file", "_split").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first_row"), F.min("_arrival").alias("_arrival")
    )
    in_file = Window.partitionBy("source_file").orderBy("_split")
    splits = splits.withColumn("_split_offset", F.sum("_n").over(in_file) - F.col("_n"))
    files = splits.groupBy("source_file").agg(F.sum("_n").alias("_file_lines"), F.min("_arrival").alias("_arrival"))
    file_order = Window.orderBy("_arrival", "source_file")
    files = files.withColumn(
        "_file_offset", F.sum("_file_lines").over(file_order) - F.col("_file_lines") + F.lit(first_line_id)
    )
    starts = splits.join(files, "source_file").select("source_file", "_split", "_first_row", "_split_offset", "_file_offset")
    numbered = rows.join(starts, ["source_file", "_split"]).withColumn(
        "line_no", F.col("_split_offset") + F.col("_row") - F.col("_first_row")
    )
    return numbered.select(
        (F.col("_file_offset") + F.col("line_no")).cast("bigint").alias("line_id"),
        "source_file",
        F.col("line_no").cast("bigint").alias("line_no"),
        "line",
    )

