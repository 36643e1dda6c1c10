"""Named jobs over a folder of pipeline tables.

Each function takes a Spark session and the folder holding the tables and
returns the job's result as a DataFrame. Jobs that write (ingest, upsert,
archive, ledger) keep their state in a fresh folder under the session's
checkpoint directory, seeded from the tables, so the input folder is only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from impressa.plans import reports
from impressa.sources.tables import LogTables


def _t(spark: SparkSession, root: str) -> LogTables:
    return LogTables(spark, root)


def event_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.event_day(_t(spark, root))


def archive_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.archive_day_query(_t(spark, root))


def slot_token(spark: SparkSession, root: str) -> DataFrame:
    return reports.slot_token_query(_t(spark, root))


def source_stem(spark: SparkSession, root: str) -> DataFrame:
    return reports.source_stem_query(_t(spark, root))


def normalize_tones(spark: SparkSession, root: str) -> DataFrame:
    return reports.normalize_tones_query(_t(spark, root))


def normalize_tones_modern(spark: SparkSession, root: str) -> DataFrame:
    return reports.normalize_tones_query(_t(spark, root), modern=True)


def normalize_tones_decomposed(spark: SparkSession, root: str) -> DataFrame:
    return reports.normalize_tones_query(_t(spark, root), decomposed=True)


def term_variant_groups(spark: SparkSession, root: str) -> DataFrame:
    return reports.term_variant_groups(_t(spark, root))


def day_rule_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return reports.day_rule_mismatch(_t(spark, root))


def late_events_by_lag(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_events_by_lag(_t(spark, root))


def slot_ingest(spark: SparkSession, root: str) -> DataFrame:
    return reports.slot_ingest(_t(spark, root))


def extract_gzip_values(spark: SparkSession, root: str) -> DataFrame:
    return reports.extract_gzip_values(_t(spark, root))


def transform_to_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reports.transform_to_rollup(_t(spark, root))


def archive_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return reports.archive_reconcile(_t(spark, root))


def file_arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    return reports.file_arrival_delay(_t(spark, root))


def rejects_by_slot_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.rejects_by_slot_day(_t(spark, root))


def ledger_missing_days(spark: SparkSession, root: str) -> DataFrame:
    return reports.ledger_missing_days(_t(spark, root))


def serving_page_block_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.serving_page_block_daily(_t(spark, root))


def keep_json_objects(spark: SparkSession, root: str) -> DataFrame:
    return reports.keep_json_objects(_t(spark, root))


def project_with_defaults(spark: SparkSession, root: str) -> DataFrame:
    return reports.project_with_defaults(_t(spark, root))


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    return reports.drop_columns(_t(spark, root))


def narrow_region(spark: SparkSession, root: str) -> DataFrame:
    return reports.narrow_region(_t(spark, root))


def fill_null_strings(spark: SparkSession, root: str) -> DataFrame:
    return reports.fill_null_strings(_t(spark, root))


def prepare_for_load(spark: SparkSession, root: str) -> DataFrame:
    return reports.prepare_for_load_query(_t(spark, root))


def reject_bad_values(spark: SparkSession, root: str) -> DataFrame:
    return reports.reject_bad_values(_t(spark, root))


def validate_raw_batch(spark: SparkSession, root: str) -> DataFrame:
    return reports.validate_raw_batch(_t(spark, root))


def pending_backlog_by_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.pending_backlog_by_day(_t(spark, root))


def duplicate_values_by_file(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_values_by_file(_t(spark, root))


def duplicate_file_contents(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_file_contents(_t(spark, root))


def field_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.field_profile(_t(spark, root))


def approx_distinct_tracks_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_tracks_daily(_t(spark, root))


def approx_distinct_terms_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_terms_daily(_t(spark, root))


def renormalize_serving_terms(spark: SparkSession, root: str) -> DataFrame:
    return reports.renormalize_serving_terms(_t(spark, root))


def merge_rollups(spark: SparkSession, root: str) -> DataFrame:
    return reports.merge_rollups_query(_t(spark, root))


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    return reports.pending_files(_t(spark, root))


def serving_day_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.serving_day_totals(_t(spark, root))


def top_terms_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_terms_daily(_t(spark, root))


def rollup_from_archive(spark: SparkSession, root: str) -> DataFrame:
    return reports.rollup_from_archive(_t(spark, root))


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_rollup_query(_t(spark, root))


def scan_time_slot(spark: SparkSession, root: str) -> DataFrame:
    return reports.scan_time_slot(_t(spark, root))


def scan_json_lines(spark: SparkSession, root: str) -> DataFrame:
    return reports.scan_json_lines(_t(spark, root))


def scan_json_concatenated(spark: SparkSession, root: str) -> DataFrame:
    return reports.scan_json_concatenated(_t(spark, root))


def scan_json_typed(spark: SparkSession, root: str) -> DataFrame:
    return reports.scan_json_typed(_t(spark, root))


def scan_json_inferred(spark: SparkSession, root: str) -> DataFrame:
    return reports.scan_json_inferred(_t(spark, root))


def union_files(spark: SparkSession, root: str) -> DataFrame:
    return reports.union_files(_t(spark, root))
