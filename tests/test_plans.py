"""Physical plans: Python stays vectorised and tone standardisation runs on aggregated rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from impressa.functions.logtime import with_log_time
from impressa.plans import catalog, jobs, reports
from impressa.sources.json_values import scan_values
from impressa.sources.tables import LogTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_standardises_after_the_first_aggregate(spark, data_root):
    plan = _plan(catalog.daily_rollup(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan  # no row-at-a-time Python UDF
    arrow = plan.index("ArrowEvalPython")
    # Lines printed below the UDF are its inputs: a final aggregate must feed it.
    assert "HashAggregate" in plan[arrow:]
    assert "HashAggregate" in plan[:arrow]


def test_scan_reads_only_needed_columns(spark, data_root):
    df = catalog.serving_day_totals(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<date:timestamp,track_id:string,page_id:string,search_term:string," in plan
    assert "max_position" in plan and "count_event" in plan


def test_file_filter_is_broadcast(spark, data_root):
    plan = _plan(catalog.slot_ingest(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def _logical(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_filter_on_the_log_time_matches_it_a_few_times_at_most(spark):
    timed = with_log_time(spark.range(3).selectExpr("cast(id as string) as text"), F.col("text"))
    assert _logical(timed.where("lt.status = 'ok'").select("lt.instant")).count("RLIKE") <= 3


def test_split_values_leave_nothing_in_the_cache(spark):
    cached = spark.sparkContext._jsc.getPersistentRDDs
    before = set(cached().keySet())
    lines = spark.createDataFrame([("a.json.gz", n, body) for n, body in enumerate(['{"a": 1}', "{", '"b": 2}', "["])], "file_name string, line_no long, body string")
    assert scan_values(lines, chunk_lines=2).count() == 3
    assert set(cached().keySet()) == before


def test_late_events_are_counted_per_file_before_names_are_read(spark, sf_small):
    assert _logical(reports.late_events_by_lag(LogTables(spark, sf_small))).count("Aggregate") == 2


def test_field_profile_counts_equal_objects_before_it_takes_them_apart(spark, sf_small):
    assert "Aggregate" in _logical(reports.field_profile(LogTables(spark, sf_small))).split("Generate")[1]


def test_archiving_leaves_nothing_in_the_cache(spark, sf_small):
    cached = spark.sparkContext._jsc.getPersistentRDDs
    before = set(cached().keySet())
    jobs.archive_parquet(spark, sf_small)
    assert set(cached().keySet()) == before
