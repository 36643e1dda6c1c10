"""What users look for and how far they look: reports on terms, positions and visits.

Each function takes a Spark session and the folder of the pipeline's tables.
"""

from __future__ import annotations

import unicodedata
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.functions.numbers import whole_number
from impressa.functions.tones import standardize_tones
from impressa.operators import records
from impressa.operators.percentiles import exact_percentiles
from impressa.operators.sessions import session_starts
from impressa.plans import reports
from impressa.sources.tables import LogTables


def position_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per page and block, the positions that half, 90 % and 99 % of the archived impressions stay within."""
    position = whole_number(F.col("position"), F.lit("s"), "int").alias("position")
    rows = LogTables(spark, root).archive_rows.select("page_id", "block_id", position).where(F.col("position").isNotNull())
    reach = exact_percentiles(rows, ["page_id", "block_id"], "position", {"p50": 50, "p90": 90, "p99": 99})
    return reach.withColumnRenamed("rows", "impressions")


def term_weekly_change(spark: SparkSession, root: str, last_day: date | None = None) -> DataFrame:
    """Impressions of each search term in the week that ends with ``last_day`` and in the week before.

    Without ``last_day`` it is the latest day of the serving table. An empty table gives
    no rows.
    """
    served = LogTables(spark, root).serving_rollup
    last_day = last_day or served.agg(F.max("day")).first()[0] or date.min + timedelta(days=14)
    week = last_day - timedelta(days=7)
    rows = served.where(F.col("day").between(week - timedelta(days=6), last_day) & (F.col("search_term") != ""))
    this_week = F.col("day") > F.lit(week)
    per_term = rows.groupBy("search_term").agg(
        F.sum(F.when(this_week, F.col("count_event")).otherwise(0)).alias("this_week"),
        F.sum(F.when(this_week, 0).otherwise(F.col("count_event"))).alias("last_week"),
    )
    standard = per_term.withColumn("search_term", standardize_tones(F.col("search_term")))
    return (
        standard.groupBy("search_term")
        .agg(F.sum("this_week").cast("long").alias("this_week"), F.sum("last_week").cast("long").alias("last_week"))
        .withColumn("change", F.col("this_week") - F.col("last_week"))
    )


def track_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of each track: impressions that follow each other within ``gap_minutes``, across files and days."""
    objects = records.with_time(records.objects(reports.values(LogTables(spark, root), text=False, numbered=False)))
    events = (
        objects.where((F.col("lt.status") == "ok") & (records.with_default("track_id") != ""))
        .groupBy(
            records.with_default("track_id").alias("track_id"),
            F.unix_seconds("lt.instant").alias("second"),
            records.with_default("page_id").alias("page_id"),
            records.with_default("search_term").alias("search_term"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("search_term", standardize_tones(F.col("search_term")))
        .checkpoint()
    )
    sessions = session_starts(events, "track_id", "second", gap_minutes * 60)
    filled = lambda name: F.when(F.col(name) != "", F.col(name))
    return (
        events.join(sessions, ["track_id", "second"])
        .groupBy("track_id", F.timestamp_seconds("session_start").alias("session_start"))
        .agg(
            F.timestamp_seconds(F.max("second")).alias("session_end"),
            F.sum("n").alias("impressions"),
            F.countDistinct(filled("page_id")).alias("pages"),
            F.countDistinct(filled("search_term")).alias("terms"),
        )
    )


def without_marks(text: str) -> str:
    """The text without tone and shape marks, and with 'd' for 'đ'."""
    letters = unicodedata.normalize("NFD", text).replace("đ", "d")
    return unicodedata.normalize("NFC", "".join(c for c in letters if unicodedata.category(c) != "Mn"))


def restore_term_accents(spark: SparkSession, root: str) -> DataFrame:
    """For each archived term typed without marks, the marked spelling that most impressions use."""

    @F.pandas_udf("string")
    def plain_form(terms: pd.Series) -> pd.Series:
        return terms.map(without_marks, na_action="ignore")

    raw = LogTables(spark, root).archive_rows.groupBy("search_term").agg(F.count(F.lit(1)).alias("n"))
    spelling = F.trim(F.regexp_replace(F.lower(standardize_tones(F.col("search_term"))), " +", " "))
    terms = (
        raw.select(spelling.alias("search_term"), "n")
        .where(F.col("search_term") != "")
        .groupBy("search_term")
        .agg(F.sum("n").alias("impressions"))
        .withColumn("plain", plain_form("search_term"))
        .checkpoint()
    )
    marked = terms.where(F.col("plain") != F.col("search_term"))
    best = marked.groupBy("plain").agg(F.min(F.struct((-F.col("impressions")).alias("fewer"), "search_term")).alias("best"))
    typed = terms.where(F.col("plain") == F.col("search_term")).select("search_term", "impressions")
    return typed.join(best, F.col("search_term") == F.col("plain")).select(
        "search_term",
        "impressions",
        F.col("best.search_term").alias("suggestion"),
        (-F.col("best.fewer")).alias("suggestion_impressions"),
    )
