"""The ingest pipeline against a plain-Python merge, and its replay and resume laws."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from impressa.functions.logtime import local_date
from impressa.operators import records
from impressa.operators.rollup import daily_rollup
from impressa.plans import jobs
from impressa.plans.ingest import STEPS, StopAfterStep, log_files
from impressa.schema import ROLLUP_COLUMNS
from impressa.sources.json_values import scan_values
from impressa.sources.tables import LogTables

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def _utc(ts):
    if ts is None or (isinstance(ts, float) and ts != ts) or ts is pd.NaT:
        return None
    ts = pd.Timestamp(ts).to_pydatetime()
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


def _none(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def serving_dict(df):
    out = {}
    for r in df.collect():
        key = (_utc(r.date), r.track_id, r.page_id, r.search_term, r.block_id, r.region, r.platform)
        assert key not in out, "a key appears twice"
        out[key] = (r.max_position, r.count_event, r.day)
    return out


def expected_after_ingest(root):
    """serving_rollup merged with the rollup of the pending files."""
    landing = bf.read(root, "landing_files")
    archived = set(bf.read(root, "archive_rows")["source"].dropna())
    pending = {
        n for n in landing["name"] if n.endswith(".json.gz") and n[: -len(".json.gz")] not in archived
    }
    merged = {}

    def add(key, m, c):
        om, oc = merged.get(key, (None, 0))
        if m is not None and (om is None or m > om):
            om = m
        merged[key] = (om, oc + c)

    serving = bf.read(root, "serving_rollup")
    for r in serving.itertuples(index=False):
        region = None if pd.isna(r.region) else int(r.region)
        key = (_utc(r.date), _none(r.track_id), _none(r.page_id), _none(r.search_term), _none(r.block_id), region,
               _none(r.platform))
        add(key, int(r.max_position), int(r.count_event))
    for key, (m, c) in bf.daily_rollup(root, only_files=pending).items():
        add(key, m, c)
    out = {}
    for key, (m, c) in merged.items():
        day = None if key[0] is None else (key[0] + dt.timedelta(hours=7)).date()
        out[key] = (0 if m is None else m, c, day)
    return out


@pytest.fixture(scope="module")
def clean(spark, root):
    return serving_dict(jobs.incremental_ingest(spark, root))


def test_incremental_ingest_matches_plain_merge(clean, root):
    assert clean == expected_after_ingest(root)


def test_replay_changes_nothing(spark, root, clean):
    assert serving_dict(jobs.replay_ingest(spark, root)) == clean


def test_replay_reads_a_batch_only_if_it_was_withdrawn(spark, root, clean, monkeypatch):
    job = jobs.ingest_job(spark, root)
    batch = job.run()
    asked, lines_for = [], job.lines_for
    monkeypatch.setattr(job, "lines_for", lambda files: asked.append(files) or lines_for(files))
    job.replay(batch)
    assert not asked
    job.serving.withdraw(batch)
    job.replay(batch)
    assert len(asked) == 1 and serving_dict(job.serving.read()) == clean


@pytest.mark.parametrize("step", STEPS)
def test_resume_after_any_step(spark, root, clean, step):
    job = jobs.ingest_job(spark, root)
    with pytest.raises(StopAfterStep):
        job.run(stop_after=step)
    job.run()
    assert serving_dict(job.serving.read()) == clean
    archive_rows = job.archive.read().count()
    job.run()
    assert serving_dict(job.serving.read()) == clean
    assert job.archive.read().count() == archive_rows
    assert job.pending().isEmpty()


def test_backlog_catch_up_equals_one_batch(spark, root, clean):
    assert serving_dict(jobs.backlog_catch_up(spark, root)) == clean


def test_backlog_is_committed_slot_by_slot_and_resumes_after_a_stop(spark, root, clean, monkeypatch):
    job = jobs.ingest_job(spark, root)
    names = [r.name for r in job.pending().collect()]
    slots = sorted({(re.findall(r"[0-9]{8}_[0-9]{4}", name) or ["without slot"])[0] for name in names})
    commit, committed = job.serving.snapshots.add, []

    def stop_at_second(state):
        if len(committed) == 1:
            raise OSError("no space left")
        commit(state)
        committed.append(list(state["batches"]))

    with monkeypatch.context() as patch:
        patch.setattr(job.serving.snapshots, "add", stop_at_second)
        with pytest.raises(OSError):
            job.catch_up()
    assert committed == [[f"000000001-{slots[0]}"]]
    first = sum(r.count_event for r in job.serving.read().collect())
    job.catch_up()
    assert list(job.serving.snapshots.latest()["batches"]) == [f"000000001-{slot}" for slot in slots]
    assert serving_dict(job.serving.read()) == clean and job.pending().isEmpty()
    assert first <= sum(count for _, count, _ in clean.values())


def test_batches_in_any_order_equal_one(spark, root, clean):
    job = jobs.ingest_job(spark, root)
    pending = job.pending().select("file_id").orderBy(F.desc("file_id")).collect()
    for row in pending[::2] + pending[1::2]:
        job.run(files=spark.createDataFrame([(row.file_id,)], "file_id long"))
    assert serving_dict(job.serving.read()) == clean


def test_batch_counts_add_up(spark, root):
    job = jobs.ingest_job(spark, root)
    job.run()
    c = job.counts().collect()
    assert len(c) == 1
    c = c[0]
    assert c.impressions == c.values_read - c.rejects
    total = sum(r.count_event for r in job.serving.read().collect())
    before = sum(r.count_event for r in LogTables(spark, root).serving_rollup.collect())
    assert total - before == c.impressions


def test_archive_new_files_keeps_existing_sources(spark, root):
    t = LogTables(spark, root)
    out = jobs.archive_new_files(spark, root)
    old = t.archive_rows
    kept = out.join(old.select("source").distinct(), "source", "left_semi")
    assert kept.count() == old.count()
    flat = [c for c in old.columns if c != "ctx"] + ["ctx.ab", "ctx.sess"]
    assert kept.select(*flat).exceptAll(old.select(*flat)).isEmpty()
    landing = bf.read(root, "landing_files")
    archived = set(bf.read(root, "archive_rows")["source"].dropna())
    pending = {n[: -len(".json.gz")] for n in landing["name"]
               if n.endswith(".json.gz") and n[: -len(".json.gz")] not in archived}
    new = out.join(old.select("source").distinct(), "source", "left_anti")
    objects = sum(
        1 for f, _, kind, _, _ in bf.values(root) if kind == "object" and f[: -len(".json.gz")] in pending
        and f.endswith(".json.gz")
    )
    assert new.count() == objects


def test_empty_batch_writes_nothing(spark, root):
    t = LogTables(spark, root)
    stems = t.landing_files.select(F.regexp_replace("name", r"\.json\.gz$", "").alias("source"))
    job = jobs.ingest_job(spark, root, archive=t.archive_rows.unionByName(stems, allowMissingColumns=True))
    job.serving.merge_repeated_keys()
    before = job.serving.read().collect()
    archive_before = job.archive.read().count()
    assert job.run() is None
    assert job.batch_ids() == []
    assert job.serving.read().collect() == before
    assert job.archive.read().count() == archive_before
    assert job.rejects().isEmpty()


def test_rebuilt_days_have_what_the_logs_give(spark, root):
    t = LogTables(spark, root)
    day = local_date(F.col("date")).alias("day")
    chosen = F.coalesce(F.col("day").between("2024-08-10", "2024-08-16"), F.lit(False))
    plain = lambda rows: sorted(map(str, rows.select(*ROLLUP_COLUMNS, day).collect()))
    found = jobs.rebuild_serving_days(spark, root)
    fresh = daily_rollup(records.impressions(scan_values(t.lines_of(log_files(t.landing_files))))).fillna(0, ["max_position"])
    assert plain(found.where(chosen)) == plain(fresh.withColumn("day", day).where(chosen)) != []
    assert plain(found.where(~chosen)) == plain(t.serving_rollup.withColumn("day", day).where(~chosen))
