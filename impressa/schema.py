"""Names, keys and types shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Grouping key of the daily rollup and the serving table.
KEY = ["date", "track_id", "page_id", "search_term", "block_id", "region", "platform"]
MEASURES = ["max_position", "count_event"]

# Dimension fields kept as text.
TEXT_DIMENSIONS = ["track_id", "page_id", "block_id", "search_term", "platform"]

# Archive columns that hold text; null there is stored as ''.
ARCHIVE_TEXT_FIELDS = ["track_id", "page_id", "block_id", "search_term", "position", "platform"]

# Fields removed from every record before archiving.
DROP_FIELDS = ["HTTP_HOST", "event_name", "fluentd_time", "utm_term", "parent_dish_id"]

ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("date", T.TimestampType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("page_id", T.StringType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("block_id", T.StringType()),
        T.StructField("region", T.IntegerType()),
        T.StructField("platform", T.StringType()),
        T.StructField("max_position", T.IntegerType()),
        T.StructField("count_event", T.LongType()),
    ]
)

SERVING_SCHEMA = T.StructType(ROLLUP_SCHEMA.fields + [T.StructField("day", T.DateType())])
SERVING_COLUMNS = [f.name for f in SERVING_SCHEMA.fields]
ROLLUP_COLUMNS = [f.name for f in ROLLUP_SCHEMA.fields]

REJECT_REASONS = ("bad_json", "not_object", "bad_time")
