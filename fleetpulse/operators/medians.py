"""Exact medians of groups of any size.

Spark's own ``median`` keeps all different values of a group in one buffer. Here a
sketch, which Spark merges from partial ones, first narrows down where the median of a
large group lies. Then only values in that narrow range are told apart; of
the others it is enough to know how many are smaller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Groups up to this size are sorted as they are.
SMALL_GROUP = 10_000
# The sketch is off by at most one in ACCURACY ranks; the range kept is ten times as wide on each side.
ACCURACY = 1_000


def exact_medians(rows: DataFrame, keys: list[str], value: str, name: str = "median", count: str = "count", small_group: int = SMALL_GROUP) -> DataFrame:
    """``keys``, ``count`` (values of the group) and ``name``: the middle value, or the mean of the middle two.

    Null values are left out, and so are groups without a value. Null keys are a group like any other.
    """
    rows = rows.select(*keys, F.col(value).alias("_value")).filter(F.col("_value").isNotNull())
    around = F.percentile_approx("_value", [0.5 - 10 / ACCURACY, 0.5 + 10 / ACCURACY], ACCURACY)
    groups = rows.groupBy(*[F.col(key).alias(f"_{key}") for key in keys]).agg(F.count(F.lit(1)).alias("_n"), around.alias("_range"))
    same = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_{key}"))
    kept = (F.col("_n") <= small_group) | F.col("_value").between(F.col("_range")[0], F.col("_range")[1])
    smaller = ~kept & (F.col("_value") < F.col("_range")[0])
    values = rows.join(groups, same).groupBy(*keys, "_n", F.when(kept, F.col("_value")).alias("_kept")).agg(
        F.count(F.when(kept | smaller, F.lit(1))).alias("_times")
    )
    # The values that are not kept come first, as null; those among them that are greater were not counted.
    up_to = F.sum("_times").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_kept")))
    ranked = values.withColumn("_up_to", up_to).withColumn("_before", F.col("_up_to") - F.col("_times"))

    def at(rank):
        return F.max(F.when((F.col("_before") < rank) & (rank <= F.col("_up_to")), F.col("_kept")))

    middle = (at(F.floor((F.col("_n") + 1) / 2)) + at(F.floor(F.col("_n") / 2) + 1)) / 2
    return ranked.groupBy(*keys).agg(F.max("_n").alias(count), middle.alias(name))
