"""Read-only jobs over the log tables: scans, checks, profiles and rollups.

Every function takes a :class:`~impressa.sources.tables.LogTables` (and
parameters) and returns a DataFrame; nothing is written.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressa.functions.logtime import LOCAL_ZONE, archive_day, local_date, ntz_to_instant, slot_token
from impressa.functions.names import (
    is_log_name,
    log_stem,
    slot_at,
    slot_date,
    slot_digits_date,
    slot_text,
    source_stem,
)
from impressa.functions.numbers import whole_number
from impressa.functions.tones import standardize_tones
from impressa.operators import records
from impressa.operators.rollup import daily_rollup, merge_rollups, prepare_for_load, serving_rows
from impressa.schema import KEY, ROLLUP_COLUMNS
from impressa.sources.json_lines import classify_lines
from impressa.sources.json_values import DEFAULT_CHUNK_LINES, scan_values
from impressa.sources.tables import LogTables, small_side

DEFAULT_RUN_TIME = "2024-08-30 01:40:00"


def values(
    t: LogTables,
    files: DataFrame | None = None,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    text: bool = True,
    keys: bool = False,
    numbered: bool = True,
) -> DataFrame:
    """Split JSON values of all files, or of ``files`` (a frame with ``name``).

    ``text``, ``keys`` and ``numbered`` say whether the job needs the values' text,
    key lists and place in their file.
    """
    lines = t.log_lines if files is None else t.lines_of(files)
    return scan_values(lines, chunk_lines, keep_text=text, keep_keys=keys, numbered=numbered, cached=files is not None)


# ---------------------------------------------------------------- scans


def scan_json_concatenated(t: LogTables) -> DataFrame:
    return values(t).select("file_name", "seq", "kind", "text")


def scan_json_lines(t: LogTables) -> DataFrame:
    return classify_lines(t.log_lines).select("file_name", "line_no", "kind")


def scan_json_typed(t: LogTables) -> DataFrame:
    c = classify_lines(t.log_lines).where(F.col("kind") == "object")
    return c.select(
        "file_name",
        "line_no",
        *[records.field_text(n).alias(n) for n in records.IMPRESSION_FIELDS],
    )


_SCHEMA_PART = re.compile(r"`(?:[^`]|``)*`|OBJECT<|[^`<>,:\s]+(?=: )")


def _struct_ddl(schema: str) -> str:
    """Turn a variant schema string (OBJECT<...>) into a Spark DDL type."""
    quoted = lambda part: "STRUCT<" if part == "OBJECT<" else part if part[0] == "`" else f"`{part}`"
    return _SCHEMA_PART.sub(lambda match: quoted(match[0]), schema)


def distinct_names(kind: T.DataType) -> T.DataType:
    """The type with names that differ by more than case, as tables need it: later ones get underscores at their end."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(distinct_names(kind.elementType), kind.containsNull)
    if not isinstance(kind, T.StructType):
        return kind
    fields, taken = [], set()
    for field in kind:
        name = field.name or "_"
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        fields.append(T.StructField(name, distinct_names(field.dataType), field.nullable))
    return T.StructType(fields)


def inferred_objects(objs: DataFrame) -> tuple[DataFrame, str]:
    """Parse object texts with a schema inferred over all of them.

    Inference is one distributed aggregate (``schema_of_variant_agg``); parsing
    uses ``from_json`` with that schema, so a repeated key keeps its last value.
    Fields whose names differ only in case become columns of their own.
    """
    conf, repeated = objs.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(repeated)
    conf.set(repeated, "true")  # else an object that repeats a key would add none of its fields
    try:
        schema = objs.select(F.expr("schema_of_variant_agg(try_parse_json(text))")).first()[0]
    finally:
        conf.set(repeated, before)
    if not schema or not schema.startswith("OBJECT<") or schema == "OBJECT<>":
        return objs.select("*", F.lit(None).alias("record")), "STRUCT<>"
    ddl = _struct_ddl(schema)
    record = F.from_json("text", ddl)
    kind = objs.select(record.alias("record")).schema["record"].dataType
    return objs.select("*", record.cast(distinct_names(kind)).alias("record")), ddl


def scan_json_inferred(t: LogTables) -> DataFrame:
    objs = records.objects(values(t)).select("file_name", "seq", "text")
    parsed, _ = inferred_objects(objs)
    return parsed.select("file_name", "seq", "record.*")


def union_files(t: LogTables) -> DataFrame:
    """UNION ALL of every landing file's records, repeats kept.

    Files may carry different field sets; one multi-file read with one schema
    inferred over all records gives the union by name, a field a file lacks
    being null. ``source`` is the file's stem.
    """
    objs = records.objects(values(t, log_files_of(t))).select("file_name", "seq", "text")
    parsed, _ = inferred_objects(objs)
    return parsed.select(source_stem(F.col("file_name")).alias("source"), "seq", "record.*")


def log_files_of(t: LogTables) -> DataFrame:
    return t.landing_files.where(is_log_name(F.col("name"))).select("name")


# ------------------------------------------------------- record operators


def keep_json_objects(t: LogTables) -> DataFrame:
    return records.keep_json_objects(values(t))


def project_with_defaults(t: LogTables) -> DataFrame:
    return records.project_with_defaults(values(t, text=False))


def drop_columns(t: LogTables) -> DataFrame:
    return records.drop_fields(values(t, text=False, keys=True))


def narrow_region(t: LogTables, strict: bool = False) -> DataFrame:
    return records.narrow_region(values(t, text=False), strict)


def fill_null_strings(t: LogTables) -> DataFrame:
    return records.fill_null_strings(values(t, text=False))


def reject_bad_values(t: LogTables) -> DataFrame:
    return records.rejects(values(t))


def event_day(t: LogTables) -> DataFrame:
    v = records.with_time(records.objects(values(t, text=False)))
    return v.select("file_name", "seq", F.col("lt.day_start").alias("date"), F.col("lt.status").alias("status"))


def archive_day_query(t: LogTables, zone: str = "UTC", strict: bool = False) -> DataFrame:
    v = records.with_time(records.objects(values(t, text=False)))
    date = archive_day(F.col("lt.instant"), zone)
    if strict:
        date = F.when(
            F.col("lt.status") == "bad",
            F.raise_error(F.concat(F.lit("invalid log time: "), records.field_text("fluentd_time"))),
        ).otherwise(date)
    return v.select("file_name", "seq", date.alias("date"))


# --------------------------------------------------------------- names


def source_stem_query(t: LogTables) -> DataFrame:
    return t.landing_files.select("file_id", "name", source_stem(F.col("name")).alias("stem"))


def slot_token_query(t: LogTables, zone: str = LOCAL_ZONE) -> DataFrame:
    return t.run_requests.select("request_id", slot_token(F.col("requested_at"), zone).alias("token"))


def scan_time_slot(t: LogTables, run_time: str = DEFAULT_RUN_TIME, zone: str = LOCAL_ZONE) -> DataFrame:
    """Landing ``*.json.gz`` files whose name carries the run's local minute token."""
    token = slot_token(_utc_literal(run_time), zone)
    files = t.landing_files
    return files.where(is_log_name(F.col("name")) & F.col("name").contains(token)).select("file_id", "name")


def _utc_literal(run_time: str):
    """A UTC wall-clock literal as an instant, independent of the session zone."""
    return ntz_to_instant(F.lit(run_time).cast("timestamp_ntz"), "UTC")


def file_arrival_delay(t: LogTables, zone: str = LOCAL_ZONE) -> DataFrame:
    f = t.landing_files.select("file_id", "name", "modified_at", slot_at(F.col("name"), zone).alias("slot_at"))
    delay = F.floor((F.unix_micros("modified_at") - F.unix_micros("slot_at")) / F.lit(60_000_000)).cast("long")
    return f.where(F.col("slot_at").isNotNull()).select("file_id", "name", "slot_at", delay.alias("delay_minutes"))


def pending_files(t: LogTables, pattern: str = "*.json.gz") -> DataFrame:
    """Landing entries matching ``pattern`` whose stem has no archive entry yet."""
    from impressa.operators.discovery import pending

    return pending(t.landing_files, t.archive_rows, pattern)


def pending_backlog_by_day(t: LogTables) -> DataFrame:
    p = pending_files(t).join(t.landing_files.select("file_id", "size_bytes"), "file_id")
    return p.groupBy(slot_digits_date(F.col("name")).alias("slot_date")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("long").alias("bytes"),
        F.count(F.when(F.col("size_bytes") == 0, 1)).alias("empty_files"),
    )


# ------------------------------------------------------------- tones


def normalize_tones_query(t: LogTables, modern: bool = False, decomposed: bool = False) -> DataFrame:
    """Standard spelling of each distinct archived search term."""
    terms = t.archive_rows.select(F.col("search_term").alias("raw_term")).distinct()
    return terms.select(
        "raw_term", standardize_tones(F.col("raw_term"), modern=modern, decomposed=decomposed).alias("search_term")
    )


def term_variant_groups(t: LogTables) -> DataFrame:
    imp = records.impressions(values(t, text=False, numbered=False), keep_bad_time=True)
    typed = imp.where((F.col("term_code") == "s") & (F.col("raw_term") != ""))
    per_raw = typed.groupBy("raw_term").agg(F.count(F.lit(1)).alias("n"))
    standard = per_raw.withColumn("search_term", standardize_tones(F.col("raw_term")))
    return standard.groupBy("search_term").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").cast("long").alias("impressions")
    )


# ------------------------------------------------------------ day rules


def _timed_objects(t: LogTables) -> DataFrame:
    v = records.with_time(records.objects(values(t, text=False, numbered=False)))
    return v.where(F.col("lt.status") == "ok")


def day_rule_mismatch(t: LogTables) -> DataFrame:
    o = _timed_objects(t)
    utc_day = local_date(F.col("lt.instant"), "UTC")
    return o.groupBy(F.col("lt.written_date").alias("event_date")).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count(F.when(utc_day != F.col("lt.written_date"), 1)).alias("utc_day_differs"),
    )


def late_events_by_lag(t: LogTables) -> DataFrame:
    # Counted per file and date first, so that names are read once a file and not for each impression.
    o = _timed_objects(t).groupBy("file_name", F.col("lt.written_date").alias("written_date")).agg(F.count(F.lit(1)).alias("n"))
    o = o.withColumn("slot_date", slot_digits_date(F.col("file_name")))
    o = o.where(slot_text(F.col("file_name")).isNotNull() & F.col("slot_date").isNotNull())
    return o.groupBy(F.datediff("slot_date", "written_date").cast("int").alias("lag_days")).agg(
        F.sum("n").alias("impressions"), F.countDistinct("file_name").alias("files")
    )


def approx_distinct_tracks_daily(t: LogTables, rsd: float = 0.01) -> DataFrame:
    o = _timed_objects(t)
    track = F.when(
        (records.field_code("track_id") == "s") & (records.field_text("track_id") != ""),
        records.field_text("track_id"),
    )
    return o.groupBy(F.col("lt.written_date").alias("event_date")).agg(
        F.approx_count_distinct(track, rsd).cast("double").alias("tracks_est"),
        F.count(F.lit(1)).alias("impressions"),
    )


def approx_distinct_terms_daily(t: LogTables, rsd: float = 0.01) -> DataFrame:
    o = _timed_objects(t).where(
        (records.field_code("search_term") == "s") & (records.field_text("search_term") != "")
    )
    pairs = o.select(
        F.col("lt.written_date").alias("event_date"), records.field_text("search_term").alias("raw_term")
    ).distinct()
    standard = pairs.withColumn("term", standardize_tones(F.col("raw_term")))
    return standard.groupBy("event_date").agg(F.approx_count_distinct("term", rsd).cast("double").alias("terms_est"))


# ------------------------------------------------------------- rollups


def daily_rollup_query(t: LogTables, files: DataFrame | None = None) -> DataFrame:
    return daily_rollup(records.impressions(values(t, files, text=False, numbered=False)))


def slot_ingest(t: LogTables, run_time: str = DEFAULT_RUN_TIME, zone: str = LOCAL_ZONE) -> DataFrame:
    files = scan_time_slot(t, run_time, zone)
    return daily_rollup_query(t, files)


def prepare_for_load_query(t: LogTables) -> DataFrame:
    return prepare_for_load(daily_rollup_query(t))


def transform_to_rollup(t: LogTables) -> DataFrame:
    return daily_rollup_query(t, pending_files(t))


def extract_gzip_values(t: LogTables) -> DataFrame:
    v = values(t, pending_files(t)).where(F.col("kind") != "bad")
    return v.select(log_stem(F.col("file_name")).alias("source"), "seq", F.col("text").alias("value"))


def rollup_from_archive(t: LogTables) -> DataFrame:
    a = t.archive_rows
    position = whole_number(F.col("position"), F.lit("s"), "int")
    partial = (
        a.select(
            "date",
            "track_id",
            "page_id",
            "search_term",
            "block_id",
            F.col("region").cast("int").alias("region"),
            "platform",
            position.alias("position"),
        )
        .groupBy(*KEY)
        .agg(F.max("position").alias("max_position"), F.count(F.lit(1)).alias("count_event"))
    )
    standard = partial.withColumn("search_term", standardize_tones(F.col("search_term")))
    return merge_rollups(standard).select(*ROLLUP_COLUMNS)


# ---------------------------------------------------------- serving table


def merge_rollups_query(t: LogTables) -> DataFrame:
    return serving_rows(t.serving_rollup)


def renormalize_serving_terms(t: LogTables) -> DataFrame:
    s = t.serving_rollup.withColumn("search_term", standardize_tones(F.col("search_term")))
    return serving_rows(s)


def serving_day_totals(t: LogTables) -> DataFrame:
    per_key = t.serving_rollup.groupBy("day", *KEY).agg(
        F.sum("count_event").alias("n"), F.max("max_position").alias("m")
    )
    return per_key.groupBy("day").agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum("n").cast("long").alias("impressions"),
        F.max("m").cast("int").alias("max_position"),
    )


def serving_page_block_daily(t: LogTables) -> DataFrame:
    s = t.serving_rollup
    per_track = s.groupBy("day", "page_id", "block_id", "track_id").agg(
        F.sum("count_event").alias("n"), F.max("max_position").alias("m")
    )
    return per_track.groupBy("day", "page_id", "block_id").agg(
        F.sum("n").cast("long").alias("impressions"),
        F.max("m").cast("int").alias("max_position"),
        F.count("track_id").alias("tracks"),
    )


def top_terms_daily(t: LogTables, k: int = 10) -> DataFrame:
    s = t.serving_rollup.where(
        F.col("day").isNotNull() & F.col("search_term").isNotNull() & (F.col("search_term") != "")
    )
    per_term = s.groupBy("day", "search_term").agg(F.sum("count_event").cast("long").alias("impressions"))
    order = [F.desc("impressions"), F.asc("search_term")]
    # Exact two-stage top-k: the top k of each hash bucket of terms, then of each day,
    # so no single task sorts all terms of a busy day.
    bucket = F.abs(F.xxhash64("search_term")) % F.lit(TOP_K_BUCKETS)
    local = per_term.withColumn("b", bucket).withColumn(
        "r", F.row_number().over(Window.partitionBy("day", "b").orderBy(*order))
    )
    survivors = local.where(F.col("r") <= k).drop("b", "r")
    w = Window.partitionBy("day").orderBy(*order)
    ranked = survivors.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "search_term", "impressions")


TOP_K_BUCKETS = 64


# ------------------------------------------------------------ profiles


def field_profile(t: LogTables) -> DataFrame:
    o = records.objects(values(t, text=False, keys=True, numbered=False))
    # Most objects share their keys and types with many others, so these are counted before they are taken apart.
    alike = o.groupBy("keys", "ktypes").agg(F.count(F.lit(1)).alias("n"))
    pairs = alike.select(
        "n",
        F.explode(F.expr("transform(keys, (k, i) -> named_struct('field', k, 'code', substring(ktypes, i + 1, 1)))"))
        .alias("p"),
    ).select("n", "p.field", "p.code")
    counts = {name: F.sum(F.when(F.col("code").isin(*codes), F.col("n")).otherwise(F.lit(0))) for name, codes in _PROFILE_TYPES.items()}
    return pairs.groupBy("field").agg(F.sum("n").alias("present"), *[c.alias(name) for name, c in counts.items()])


_PROFILE_TYPES = {
    "nulls": ["n"],
    "strings": ["s"],
    "numbers": ["i", "f"],
    "booleans": ["b"],
    "objects": ["o"],
    "arrays": ["r"],
}


class RejectedValuesError(RuntimeError):
    pass


def validate_raw_batch(t: LogTables, strict: bool = False) -> DataFrame:
    """Per file: values, objects and each kind of defect; strict mode fails on any reject."""
    out = _validate(t)
    if strict and not out.where("bad_json + not_object + bad_time > 0").isEmpty():
        raise RejectedValuesError("the batch holds values the ingest rejects")
    return out


def _validate(t: LogTables) -> DataFrame:
    v = records.with_time(values(t, text=False, numbered=False))
    is_obj = F.col("kind") == "object"
    region_code = records.field_code("region")
    pos_code = records.field_code("position")
    pos_text = records.field_text("position")
    bad_region = is_obj & ~region_code.isin("-", "n") & records.region_byte().isNull()
    bad_position = (
        is_obj
        & ~pos_code.isin("-", "n")
        & ~((pos_code == "s") & (pos_text == ""))
        & whole_number(pos_text, pos_code, "int").isNull()
    )
    per_file = v.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("values"),
        F.count(F.when(is_obj, 1)).alias("objects"),
        F.count(F.when(F.col("kind") == "bad", 1)).alias("bad_json"),
        F.count(F.when(F.col("kind").isin("array", "scalar"), 1)).alias("not_object"),
        F.count(F.when(is_obj & (F.col("lt.status") == "bad"), 1)).alias("bad_time"),
        F.count(F.when(bad_region, 1)).alias("bad_region"),
        F.count(F.when(bad_position, 1)).alias("bad_position"),
    )
    files = t.log_lines.select("file_name").distinct()
    out = files.join(per_file, "file_name", "left")
    cols = ["values", "objects", "bad_json", "not_object", "bad_time", "bad_region", "bad_position"]
    return out.select("file_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def rejects_by_slot_day(t: LogTables) -> DataFrame:
    r = records.rejects(values(t, text=False, numbered=False))
    return r.groupBy(slot_date(F.col("file_name")).alias("slot_date"), "reason").agg(
        F.count(F.lit(1)).alias("rejects"), F.countDistinct("file_name").alias("files")
    )


def duplicate_values_by_file(t: LogTables) -> DataFrame:
    o = records.objects(values(t, numbered=False))
    per_text = o.groupBy("file_name", "text").agg(F.count(F.lit(1)).alias("n"))
    out = per_text.groupBy("file_name").agg(
        F.sum("n").cast("long").alias("objects"), F.count(F.lit(1)).alias("distinct_objects")
    )
    return out.withColumn("repeated", F.col("objects") - F.col("distinct_objects"))


def archive_reconcile(t: LogTables) -> DataFrame:
    archived = t.archive_rows.groupBy("source").agg(F.count(F.lit(1)).alias("archived_rows"))
    landing = t.landing_files.select(F.col("name").alias("file_name")).distinct()
    matched = archived.join(
        landing.withColumn("source", F.substring(F.col("file_name"), F.lit(1), F.length("file_name") - 8)).where(
            is_log_name(F.col("file_name"))
        ),
        "source",
    )
    objs = (
        records.objects(values(t, matched.select(F.col("file_name").alias("name")), text=False, numbered=False))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("file_objects"))
    )
    out = matched.join(objs, "file_name", "left").select(
        "source", "archived_rows", F.coalesce(F.col("file_objects"), F.lit(0)).cast("long").alias("file_objects")
    )
    return out.withColumn("matches", F.col("archived_rows") == F.col("file_objects"))


def ledger_missing_days(t: LogTables) -> DataFrame:
    ledger = t.run_ledger.select("dag_id", "dt")
    spans = ledger.groupBy("dag_id").agg(F.min("dt").alias("lo"), F.max("dt").alias("hi"))
    days = spans.select("dag_id", F.explode(F.sequence("lo", "hi")).alias("dt"))
    return days.join(ledger, ["dag_id", "dt"], "left_anti")


def duplicate_file_contents(t: LogTables, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Files whose whole text equals another file's text.

    No file is gathered in one place: each line's ordinal comes from per-chunk
    counts, each line contributes two independent 64-bit hashes of (ordinal,
    body), and a file's fingerprint is the sums plus its line count and length.
    Files with equal fingerprints are then compared line by line against the
    group's first file, so the answer stays exact.
    """
    lines = t.log_lines.dropDuplicates(["file_name", "line_no"]).withColumn(
        "chunk", F.floor(F.col("line_no") / F.lit(chunk_lines))
    )
    in_chunk = Window.partitionBy("file_name", "chunk").orderBy("line_no")
    lines = lines.withColumn("r", F.row_number().over(in_chunk))
    counts = lines.groupBy("file_name", "chunk").agg(F.count(F.lit(1)).alias("n"))
    by_chunk = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file_name", "chunk", F.coalesce(F.sum("n").over(by_chunk), F.lit(0)).alias("off"))
    lines = lines.join(offsets, ["file_name", "chunk"]).select(
        "file_name", (F.col("off") + F.col("r")).alias("ordinal"), "body"
    ).persist()
    h1 = F.xxhash64(F.lit("a"), F.col("ordinal"), F.col("body")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("b"), F.col("body"), F.col("ordinal")).cast("decimal(38,0)")
    prints = lines.groupBy("file_name").agg(
        F.sum(h1).alias("h1"),
        F.sum(h2).alias("h2"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.length("body")).alias("n_chars"),
    )
    fp = ["h1", "h2", "n_lines", "n_chars"]
    groups = prints.groupBy(*fp).agg(F.min("file_name").alias("first"), F.count(F.lit(1)).alias("size"))
    candidates = small_side(prints.join(groups.where(F.col("size") > 1), fp).select("file_name", "first"))
    # Exact check of each candidate against its group's first file.
    mine = lines.join(candidates, "file_name").select("file_name", "first", "ordinal", F.col("body").alias("mine"))
    theirs = lines.select(F.col("file_name").alias("first"), "ordinal", F.col("body").alias("theirs"))
    differs = (
        mine.join(theirs, ["first", "ordinal"], "left")
        .where(~F.col("mine").eqNullSafe(F.col("theirs")))
        .select("file_name")
        .distinct()
    )
    confirmed = candidates.join(differs, "file_name", "left_anti")
    w = Window.partitionBy("first")
    ordered = confirmed.withColumn("group_size", F.count(F.lit(1)).over(w)).withColumn(
        "second", F.min(F.when(F.col("file_name") != F.col("first"), F.col("file_name"))).over(w)
    )
    out = ordered.where(F.col("group_size") > 1).select(
        "file_name",
        F.when(F.col("file_name") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("same_as"),
        F.col("group_size").cast("long").alias("group_size"),
    )
    return out
