"""Atomic, versioned Parquet tables.

Plain Parquet has no transactional upsert, so a table is a folder of versions:
``<root>/version=<n>/``. A version is written completely by Spark's commit
protocol, which ends with a ``_SUCCESS`` marker; readers take the highest
version that has the marker, so they never see a half-written table. Writing
a version that already has its marker is skipped, which makes a repeated
micro-batch (same batch id, same version) leave the table unchanged.

Old versions stay, unless the writer names how many to keep; it then removes
older ones that it wrote itself since it started.

A log that a service appends to for months is merged as it grows (``append_merged``):
ten batches become one folder, ten of those a larger one, and so on. Readers open a
few folders for each power of ten, and a row is rewritten once for each.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_SUCCESS"
# Merged batches of an appended table; streams that watch the table's folder pass over names with an underscore.
_MERGED = "_merged"
# Folders of ten batches (tier 1), a hundred (tier 2) and so on.
_TIER = "_tier-"
FAN = 10
# Versions of each table that this process has written and not removed.
_written: dict[str, list[int]] = {}
# Folders of each log that this process has written and since merged, to be removed after the next merge.
_replaced: dict[str, list[str]] = {}


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder ``path`` unless it exists, so that a stream can watch it before its first file."""
    fs, jpath = _fs_path(spark, path)
    fs.mkdirs(jpath)
    return path


def version_path(root: str, version: int) -> str:
    """Folder of ``version`` under the table root."""
    return f"{root.rstrip('/')}/version={int(version):012d}"


def committed_versions(spark: SparkSession, root: str, wanted: Callable[[int], bool] = lambda version: True) -> list[int]:
    """Versions of the table at ``root`` whose write completed, in ascending order; only ``wanted`` ones are looked at."""
    fs, jroot = _fs_path(spark, root)
    if not fs.exists(jroot):
        return []
    versions = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version=") and wanted(int(name.split("=", 1)[1])):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)
            if fs.exists(marker):
                versions.append(int(name.split("=", 1)[1]))
    return sorted(versions)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The highest committed version (below ``before``), or None when there is none.

    One listing, then markers from the newest folder down to the first hit, so
    the cost does not grow with the number of versions ever written.
    """
    fs, jroot = _fs_path(spark, root)
    if not fs.exists(jroot):
        return None
    names = (status.getPath().getName() for status in fs.listStatus(jroot))
    for version in sorted((int(name.split("=", 1)[1]) for name in names if name.startswith("version=")), reverse=True):
        if (before is None or version < before) and path_exists(spark, f"{version_path(root, version)}/{_MARKER}"):
            return version
    return None


def write_version(df: DataFrame, root: str, version: int, keep: int | None = None) -> bool:
    """Write ``df`` as ``version`` of the table; False if that version was already committed.

    With ``keep``, versions written earlier by this process are removed once as
    many newer ones exist.
    """
    spark = df.sparkSession
    target = version_path(root, version)
    if path_exists(spark, f"{target}/{_MARKER}"):
        return False
    df.write.mode("overwrite").parquet(target)
    if keep is not None:
        own = _written.setdefault(root, [])
        own.append(version)
        while len(own) > keep:
            fs, old = _fs_path(spark, version_path(root, own.pop(0)))
            fs.delete(old, True)
    return True


def read_version(spark: SparkSession, root: str, version: int | None = None, schema=None) -> DataFrame | None:
    """The given (default: latest) committed version, or None when there is none."""
    if version is None:
        version = latest_version(spark, root)
    if version is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version_path(root, version))


def append_batch(df: DataFrame, root: str, batch_id: int) -> bool:
    """Append one micro-batch's rows as its own folder; a repeated batch id is skipped.

    Readers read ``root`` as one dataset; a folder without its ``_SUCCESS`` marker
    is an interrupted write and is rewritten when the batch is repeated.
    """
    return write_version(df, root, batch_id)


def _write_part(df: DataFrame, root: str, version: int, by: str | None) -> None:
    writer = df.write.mode("overwrite")
    (writer.partitionBy(by) if by else writer).parquet(version_path(root, version))


def _tier(root: str, level: int) -> str:
    return f"{root}/{_TIER}{level}" if level else root


def append_merged(df: DataFrame, root: str, batch_id: int, by: str | None = None, streamed: bool = False) -> bool:
    """Append one micro-batch as ``append_batch`` does, and merge earlier batches whenever ten, a hundred, ... are full.

    Which batches a merged folder holds follows from its number alone, so a merge that was stopped is
    made again by the repeated batch, and a finished one is left as it is. Files are cut along the first column, or
    along ``by`` and the first column when the log is partitioned by ``by``.

    Merged folders written by this process are removed after the next merge, to spare readers that have
    begun on them. With ``streamed``, the batches' own folders stay for streams that read the log as it grows.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    if path_exists(spark, f"{version_path(root, batch_id)}/{_MARKER}"):
        return False
    last = latest_version(spark, root, before=batch_id)
    level, size = 1, FAN
    while last is not None and last // size < batch_id // size:
        _merge_tier(df, root, level, last // size, by, remove=level > 1 or not streamed)
        level, size = level + 1, size * FAN
    _write_part(df, root, batch_id, by)
    if not streamed:
        _written.setdefault(root, []).append(batch_id)
    return True


def _merge_tier(df: DataFrame, root: str, level: int, number: int, by: str | None, remove: bool) -> None:
    """Write folder ``number`` of a tier from those of the tier below."""
    spark, below, own = df.sparkSession, _tier(root, level - 1), _tier(root, level)
    if path_exists(spark, f"{version_path(own, number)}/{_MARKER}"):
        return
    parts = committed_versions(spark, below, lambda version: version // FAN == number)
    paths = [version_path(below, part) for part in parts]
    rows = spark.read.schema(df.schema).option("basePath", below).parquet(*paths).select(df.columns)
    order = [by, df.columns[0]] if by else [df.columns[0]]
    _write_part(rows.repartitionByRange(*order).sortWithinPartitions(*order), own, number, by)
    _written.setdefault(own, []).append(number)
    if remove:
        for path in _replaced.pop(below, []):
            fs, old = _fs_path(spark, path)
            fs.delete(old, True)
        mine = _written.get(below, [])
        _replaced[below] = [version_path(below, part) for part in parts if part in mine]
        _written[below] = [part for part in mine if part not in parts]


def appended_folders(spark: SparkSession, root: str) -> list[str]:
    """The folders that together hold every committed batch of a log once, each merged as far as it is."""
    merged = latest_version(spark, f"{root}/{_MERGED}")
    if merged is not None:
        later = committed_versions(spark, root, lambda version: version > merged)
        return [version_path(f"{root}/{_MERGED}", merged), *(version_path(root, version) for version in later)]
    levels = 1
    while path_exists(spark, _tier(root, levels)):
        levels += 1
    taken: set[tuple[int, int]] = set()
    for level in reversed(range(levels)):

        def is_open(number: int) -> bool:
            return not any((up, number // FAN ** (up - level)) in taken for up in range(level + 1, levels))

        taken |= {(level, number) for number in committed_versions(spark, _tier(root, level), is_open)}
    return [version_path(_tier(root, level), number) for level, number in sorted(taken, key=lambda part: (-part[0], part[1]))]


def merge_appended(spark: SparkSession, root: str, schema, needed: Callable[[DataFrame], DataFrame], order: str) -> None:
    """Replace all batches committed so far by one merged folder with the rows that ``needed`` keeps, in few files.

    Later batches are read after it, so a writer can go on appending and readers see
    every row once. Until the merged folder has its marker, the old batches count; a stopped merge leaves them
    whole. The old folders stay on disk for readers that have begun on them. ``order`` is the column by which files are cut.
    It is for logs written with ``append_batch``; those of ``append_merged`` are merged by their writer.
    """
    if path_exists(spark, _tier(root, 1)):
        raise ValueError(f"{root} is merged by its writer")
    last = latest_version(spark, root)
    if last is not None:
        rows = needed(read_appended(spark, root, schema))
        write_version(rows.repartitionByRange(order).sortWithinPartitions(order), f"{root}/{_MERGED}", last)


def read_appended(spark: SparkSession, root: str, schema) -> DataFrame:
    """All committed batches of an appended table, those merged so far in their merged form."""
    none = spark.createDataFrame([], schema)
    # Each tier is a table of its own to Spark, which names its folders as partitions.
    tiers = [
        spark.read.schema(schema).option("basePath", base).parquet(*paths).select(none.columns)
        for base, paths in groupby(appended_folders(spark, root), key=lambda path: path.rpartition("/")[0])
    ]
    return reduce(DataFrame.union, tiers) if tiers else none
