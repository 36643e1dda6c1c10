"""Daily rollup of impressions and the merge rule of the serving table.

The rollup groups impressions by day, track, page, standard search term, block,
region and platform (nulls group together) into ``max_position`` (deepest
integer position) and ``count_event`` (impressions, repeats included).

The merge rule, maximum of maxima and sum of counts, is associative and
commutative, so partial rollups can be merged in any grouping. That allows
aggregating on raw search terms first, standardising only the distinct terms of
the much smaller partial rollup, and merging again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressa.functions.logtime import LOCAL_ZONE, local_date
from impressa.functions.tones import standardize_tones
from impressa.schema import KEY, ROLLUP_COLUMNS, SERVING_COLUMNS


def merge_rollups(rollups: DataFrame, apart: tuple[str, ...] = ()) -> DataFrame:
    """Re-aggregate rows that share a key, and the columns ``apart``: greatest depth, summed counts."""
    return rollups.groupBy(*apart, *KEY).agg(
        F.max("max_position").cast("int").alias("max_position"),
        F.sum("count_event").cast("long").alias("count_event"),
    )


def daily_rollup(impressions: DataFrame, standardize: bool = True, apart: tuple[str, ...] = ()) -> DataFrame:
    """Roll impressions up per key; ``impressions`` come from
    :func:`impressa.operators.records.impressions`. Rows that differ in the
    columns ``apart`` stay apart."""
    partial = (
        impressions.select(
            *apart,
            "date",
            "track_id",
            "page_id",
            F.col("raw_term").alias("search_term"),
            "block_id",
            "region",
            "platform",
            "position",
        )
        .groupBy(*apart, *KEY)
        .agg(F.max("position").alias("max_position"), F.count(F.lit(1)).alias("count_event"))
    )
    if not standardize:
        return partial.select(*apart, *ROLLUP_COLUMNS)
    standard = partial.withColumn("search_term", standardize_tones(F.col("search_term")))
    return merge_rollups(standard, apart).select(*apart, *ROLLUP_COLUMNS)


def prepare_for_load(rollup: DataFrame) -> DataFrame:
    """Lower-case column names; a null ``max_position`` becomes 0."""
    lowered = rollup.toDF(*[c.lower() for c in rollup.columns])
    return lowered.withColumn("max_position", F.coalesce(F.col("max_position"), F.lit(0)).cast("int")).withColumn(
        "count_event", F.coalesce(F.col("count_event"), F.lit(0)).cast("long")
    )


def with_day(rollup: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add ``day``: the rollup date seen in the pipeline's zone."""
    return rollup.withColumn("day", local_date(F.col("date"), zone))


def serving_rows(rollups: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Merge rollup rows into serving-table rows: one per key, null depth as 0."""
    merged = merge_rollups(rollups.select(*ROLLUP_COLUMNS))
    return with_day(prepare_for_load(merged), zone).select(*SERVING_COLUMNS)
