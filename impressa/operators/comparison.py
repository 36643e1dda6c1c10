"""Compare two versions of a rollup key by key, in one shuffle.

The rows of both versions are tagged and grouped by key together, so that merging
repeated keys and matching the versions is the same aggregation. Sums and maxima are
computed in part before the shuffle, null keys match each other as in any grouping, and
no side is joined, stored or broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impressa.schema import KEY, ROLLUP_COLUMNS


def side_by_side(rows: DataFrame, **versions: Column) -> DataFrame:
    """One row per key, with a struct of merged measures for each named version.

    Each condition tells which of the rows belong to the version; a row may belong to
    several. The struct holds ``max_position`` (0 if no row has one) and
    ``count_event``, and is null where the version lacks the key.
    """
    measures = []
    for name, belongs in versions.items():
        measures += [
            F.max(F.when(belongs, F.col("max_position"))).alias(f"{name}_max"),
            F.sum(F.when(belongs, F.col("count_event"))).alias(f"{name}_sum"),
            F.count(F.when(belongs, 1)).alias(f"{name}_rows"),
        ]
    merged = rows.groupBy(*KEY).agg(*measures)
    return merged.select(
        *KEY,
        *[
            F.when(
                F.col(f"{name}_rows") > 0,
                F.struct(
                    F.coalesce(F.col(f"{name}_max"), F.lit(0)).cast("int").alias("max_position"),
                    F.coalesce(F.col(f"{name}_sum"), F.lit(0)).cast("long").alias("count_event"),
                ),
            ).alias(name)
            for name in versions
        ],
    )


def compare_rollups(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """The two rollups side by side, as ``actual`` and ``expected``; repeated keys are merged on both sides."""
    rows = actual.select(*ROLLUP_COLUMNS, F.lit(True).alias("is_actual")).unionByName(
        expected.select(*ROLLUP_COLUMNS, F.lit(False).alias("is_actual"))
    )
    return side_by_side(rows, actual=F.col("is_actual"), expected=~F.col("is_actual"))
