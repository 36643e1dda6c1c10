"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is linked with in any number of steps.

    ``links`` has the columns ``a`` and ``b``. Each round, every id takes the
    smallest component among its neighbours' and then that component's own, so
    rounds grow with the logarithm of the longest path. Ids are aggregated,
    never gathered, and nothing but the number of changes comes to the driver.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    known = stored(both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("id"), F.least("a", "least").alias("component")), "components")
    while True:
        near = both.join(known.select(F.col("id").alias("b"), F.col("component").alias("near")), "b").groupBy("a").agg(F.min("near").alias("near"))
        lower = known.join(near.withColumnRenamed("a", "id"), "id").select("id", F.least("component", "near").alias("next"), "component")
        above = known.select(F.col("id").alias("next"), F.col("component").alias("above"))
        jumped = stored(lower.join(above, "next").select("id", F.least("next", "above").alias("next"), "component"), "components")
        changed = jumped.where(F.col("next") != F.col("component")).limit(1).count()
        known = jumped.select("id", F.col("next").alias("component"))
        if not changed:
            return known
