"""Record-level operators over split JSON values.

Input is the output of :func:`impressa.sources.json_values.scan_values`: one
row per value or reject with ``kind``, ``text`` and, for objects, the eight
impression fields as text (``fvals``) with JSON type codes (``ftypes``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impressa.functions.logtime import with_log_time
from impressa.functions.names import source_stem
from impressa.functions.numbers import narrow_region as _narrow
from impressa.functions.numbers import whole_number
from impressa.functions.tones import standardize_tones
from impressa.schema import ARCHIVE_TEXT_FIELDS, DROP_FIELDS
from impressa.sources.json_values import IMPRESSION_FIELDS

# Defaults for absent keys (an explicit null stays null).
FIELD_DEFAULTS = {
    "fluentd_time": None,
    "track_id": "",
    "page_id": "",
    "block_id": "",
    "search_term": "",
    "position": "",
    "region": "0",
    "platform": "",
}


def field_text(name: str) -> Column:
    """The field's string value, or a non-string value's JSON text; null if absent or null."""
    return F.col("fvals")[IMPRESSION_FIELDS.index(name)]


def field_code(name: str) -> Column:
    """The field's JSON type code; '-' when absent."""
    return F.substring(F.col("ftypes"), IMPRESSION_FIELDS.index(name) + 1, 1)


def with_default(name: str) -> Column:
    default = FIELD_DEFAULTS[name]
    return F.when(field_code(name) == "-", F.lit(default).cast("string")).otherwise(field_text(name))


def objects(values: DataFrame) -> DataFrame:
    """Values that are JSON objects; arrays, scalars and rejects are left out."""
    return values.where(F.col("kind") == "object")


def keep_json_objects(values: DataFrame) -> DataFrame:
    return objects(values).select("file_name", "seq", F.col("text").alias("value"))


def project_with_defaults(values: DataFrame) -> DataFrame:
    """The eight impression fields of each object; absent keys take defaults."""
    return objects(values).select(
        "file_name", "seq", *[with_default(n).alias(n) for n in IMPRESSION_FIELDS]
    )


def drop_fields(values: DataFrame, names=DROP_FIELDS) -> DataFrame:
    """Top-level key names of each object, less the unused fields."""
    dropped = F.array(*[F.lit(n) for n in names])
    return objects(values).select(
        "file_name", "seq", F.filter("keys", lambda k: ~F.array_contains(dropped, k)).alias("fields")
    )


def region_byte(strict: bool = False) -> Column:
    return _narrow(field_text("region"), field_code("region"), strict=strict)


def narrow_region(values: DataFrame, strict: bool = False) -> DataFrame:
    return objects(values).select("file_name", "seq", region_byte(strict).alias("region"))


def fill_null_strings(values: DataFrame) -> DataFrame:
    """Archive text columns with null or absent as '', and the 8-bit region."""
    return objects(values).select(
        "file_name",
        "seq",
        *[F.coalesce(field_text(n), F.lit("")).alias(n) for n in ARCHIVE_TEXT_FIELDS],
        region_byte().alias("region"),
    )


def with_time(values: DataFrame, name: str = "lt") -> DataFrame:
    """Add the parsed log time of each object as struct column ``name``."""
    return with_log_time(values, field_text("fluentd_time"), field_code("fluentd_time") == "s", name)


def rejects(values: DataFrame) -> DataFrame:
    """Every value the ingest cannot use, with its file and reason.

    'bad_json' for a syntax error, 'not_object' for arrays and scalars, and
    'bad_time' for objects whose log time is present but not valid.
    """
    timed = with_time(values)
    status = F.col("lt.status")
    reason = (
        F.when(F.col("kind") == "bad", F.lit("bad_json"))
        .when(F.col("kind").isin("array", "scalar"), F.lit("not_object"))
        .when((F.col("kind") == "object") & (status == "bad"), F.lit("bad_time"))
    )
    return (
        timed.select("file_name", "seq", F.col("text").alias("raw"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .select(source_stem(F.col("file_name")).alias("source"), "file_name", "seq", "raw", "reason")
    )


def impressions(values: DataFrame, keep_bad_time: bool = False) -> DataFrame:
    """One row per usable object, with the rollup's dimensions.

    ``date`` is midnight of the written date in the record's own offset (null
    when the time is absent, null or ''). Objects with an invalid time are left
    out unless ``keep_bad_time``. ``position`` and ``region`` are integers when
    they are a JSON integer or a digit string within INT range.
    """
    out = with_time(objects(values), "t").select(
        "file_name",
        "seq",
        "text",
        "t",
        *[with_default(n).alias(n) for n in ("track_id", "page_id", "block_id", "platform")],
        with_default("search_term").alias("raw_term"),
        field_code("search_term").alias("term_code"),
        whole_number(with_default("position"), field_code("position"), "int").alias("position"),
        F.when(field_code("region") == "-", F.lit(0))
        .otherwise(whole_number(field_text("region"), field_code("region"), "int"))
        .alias("region"),
    )
    if not keep_bad_time:
        out = out.where(F.col("t.status") != "bad")
    return out.select(
        "*",
        F.col("t.day_start").alias("date"),
        F.col("t.status").alias("time_status"),
        F.col("t.written_date").alias("written_date"),
        F.col("t.instant").alias("instant"),
    ).drop("t")


def standard_terms(df: DataFrame, column: str = "search_term", **style) -> DataFrame:
    return df.withColumn(column, standardize_tones(F.col(column), **style))
