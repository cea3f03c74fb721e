"""Latest row per key, and arrival-order numbering within a key.

``latest_by`` keeps, for every key, the whole row that is greatest by a list
of order columns. It is one aggregation of ``max(struct(order..., values...))``
and Spark runs it with map-side partial aggregation: every input partition is
reduced to one row per key before the shuffle, so a bus that sends a third of
all pings costs one row per partition, not a third of the data in one task.

``rank_within_key`` numbers the rows of each key by an order column and links
each row to the previous one. A window over the key alone would put all rows
of a hot key into one task, so the order column is cut into fixed-width
blocks: rows are ranked inside (key, block) groups, which are bounded by the
block width, and per-block counts (one small row per key and block) give each
block its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: list[str] | str, order: list[str] | str, values: list[str]) -> DataFrame:
    """One row per key: the ``values`` (and ``order`` columns) of its greatest row by ``order``.

    Ties on ``order`` are broken by the values themselves, so the result never
    depends on partitioning; pass a unique column last in ``order`` when ties
    must be broken by it.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    carried = [c for c in values if c not in order and c not in keys]
    packed = F.struct(*[F.col(c) for c in order + carried])
    return df.groupBy(*keys).agg(F.max(packed).alias("_latest")).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in order + carried]
    )


DEFAULT_BLOCK_WIDTH = 1 << 20


def rank_within_key(
    df: DataFrame,
    key: str,
    order: str,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Add ``position`` (1-based rank by ``order`` within ``key``) and ``prev_<order>``.

    ``order`` must be a unique, non-null whole number (an arrival sequence).
    Work per task is bounded by ``block_width`` rows whatever the key skew.
    """
    prev = f"prev_{order}"
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block_width)).cast("bigint"))

    in_block = Window.partitionBy(key, "_block").orderBy(order)
    ranked = blocked.withColumn("_rank", F.row_number().over(in_block)).withColumn(
        "_prev_in_block", F.lag(order).over(in_block)
    )
    # Per-block counts come from the ranked rows themselves, which are already
    # partitioned by (key, block): no second pass over the input.
    per_block = ranked.groupBy(key, "_block").agg(
        F.max("_rank").alias("_n"), F.max(order).alias("_block_last")
    )
    block_order = Window.partitionBy(key).orderBy("_block")
    offsets = per_block.select(
        key,
        "_block",
        (F.sum("_n").over(block_order) - F.col("_n")).alias("_offset"),
        F.lag("_block_last").over(block_order).alias("_prev_block_last"),
    )
    return (
        ranked.join(offsets, [key, "_block"])
        .withColumn("position", (F.col("_offset") + F.col("_rank")).cast("bigint"))
        .withColumn(prev, F.coalesce(F.col("_prev_in_block"), F.col("_prev_block_last")))
        .drop("_block", "_rank", "_prev_in_block", "_offset", "_prev_block_last")
    )
