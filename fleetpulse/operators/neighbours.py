"""The rows just before and after each row of a key, without gathering a key's rows in one task.

The key's rows are cut into blocks of time or arrival order. Neighbours are found by windows over
(key, block); the first and last row of each block, one small row per key and
block, link the blocks. If the rows are already partitioned by key and block, only those small rows move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import shared_folder

def with_neighbours(rows: DataFrame, keys: list[str], block: str, order: list[str], columns: list[str]) -> DataFrame:
    """Add ``before`` and ``after``: the ``order`` and ``columns`` of the neighbouring rows of the same ``keys``, or null.

    ``block`` must rise with ``order``. Rows that are equal in ``order`` are ordered by ``columns``.
    """
    shared_folder(rows.sparkSession)
    rows = rows.checkpoint()
    own = F.struct(*order, *columns)
    in_block = Window.partitionBy(*keys, block).orderBy(own)
    linked = rows.withColumn("_before", F.lag(own).over(in_block)).withColumn("_after", F.lead(own).over(in_block))
    over_blocks = Window.partitionBy(*keys).orderBy(block)
    edges = rows.groupBy(*keys, block).agg(F.min(own).alias("_first"), F.max(own).alias("_last"))
    edges = edges.select(
        *[F.col(name).alias(f"_{name}") for name in [*keys, block]],
        F.lag("_last").over(over_blocks).alias("_block_before"),
        F.lead("_first").over(over_blocks).alias("_block_after"),
    )
    same = F.lit(True)
    for name in [*keys, block]:
        same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))
    return linked.join(edges, same).select(
        *rows.columns, F.coalesce("_before", "_block_before").alias("before"), F.coalesce("_after", "_block_after").alias("after")
    )
