"""Group timed events into sessions: runs of one key's events without a long pause.

One key may hold a large share of all events, so no window runs over all events of a
key. Events are reduced to the distinct seconds of each key, of which a day has at most
86,400. Windows run within one key and day; what crosses midnight, the last second and
the last session start of earlier days, comes from one summary row per key and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def session_starts(events: DataFrame, key: str, second: str, gap_seconds: int) -> DataFrame:
    """For each distinct ``key`` and ``second`` of the events, the second in which its session starts.

    An event belongs to the session of the one before it if it comes at most
    ``gap_seconds`` later. The key is never null.
    """
    moments = events.select(key, second).distinct().withColumn("day", F.floor(F.col(second) / DAY_SECONDS))
    in_day = Window.partitionBy(key, "day").orderBy(second)
    earlier_days = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    lasts = moments.groupBy(key, "day").agg(F.max(second).alias("last"))
    lasts = lasts.select(key, "day", F.max("last").over(earlier_days).alias("last_before"))
    previous = F.coalesce(F.lag(second).over(in_day), F.col("last_before"))
    starts = F.coalesce(F.col(second) - previous > gap_seconds, F.lit(True))
    marked = moments.join(lasts, [key, "day"]).withColumn("start", F.when(starts, F.col(second)))

    carried = marked.groupBy(key, "day").agg(F.max("start").alias("last_start"))
    carried = carried.select(key, "day", F.max("last_start").over(earlier_days).alias("open_start"))
    latest = F.max("start").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return marked.join(carried, [key, "day"]).select(key, second, F.coalesce(latest, F.col("open_start")).alias("session_start"))
