"""Exact percentiles of whole numbers per group, without gathering a group in one task.

Rows are counted per value first. Values are then looked at in two steps: counts per
block of 65,536 neighbouring values tell in which block each percentile lies, and only
these blocks are read value by value. A 32-bit number has as many blocks as a block has
values, so no window ever holds more than 65,536 rows, however large the group is.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 16


def exact_percentiles(rows: DataFrame, groups: list[str], value: str, percents: Mapping[str, int]) -> DataFrame:
    """Per group the number of rows and, for each named percent, the smallest value that so many rows do not exceed.

    ``value`` is an INT column without nulls; null group keys form groups of their own.
    The result has the group columns, ``rows`` and one column for each name.
    """
    counts = rows.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("block", F.shiftright(value, BLOCK_BITS))

    group = Window.partitionBy(*groups)
    blocks = (
        counts.groupBy(*groups, "block")
        .agg(F.sum("n").alias("in_block"))
        .withColumn("total", F.sum("in_block").over(group))
        .withColumn("reached", F.sum("in_block").over(group.orderBy("block")))
        .withColumn("before", F.col("reached") - F.col("in_block"))
    )

    def reaches(count: Column, percent: int) -> Column:
        return count * 100 >= F.col("total") * percent

    holds_one = reduce(lambda a, b: a | b, (reaches(F.col("reached"), p) & ~reaches(F.col("before"), p) for p in percents.values()))
    chosen = blocks.where(holds_one).select(*[F.col(c).alias(f"b_{c}") for c in (*groups, "block")], "before", "total")
    same = reduce(lambda a, b: a & b, (counts[c].eqNullSafe(chosen[f"b_{c}"]) for c in (*groups, "block")))
    in_order = Window.partitionBy(*groups, "block").orderBy(value)
    values = counts.join(chosen, same).withColumn("reached", F.col("before") + F.sum("n").over(in_order))
    return values.groupBy(*groups).agg(
        F.max("total").alias("rows"),
        *[F.min(F.when(reaches(F.col("reached"), p), F.col(value))).alias(name) for name, p in percents.items()],
    )
