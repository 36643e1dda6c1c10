"""Audits and demand reports, compared with plain-Python versions and on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

import bruteforce as bf
from impressa.operators.percentiles import exact_percentiles
from impressa.operators.sessions import session_starts
from impressa.plans import audits, demand, jobs

KEYS = ["date", "track_id", "page_id", "search_term", "block_id", "region", "platform"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def _utc(stamp):
    return None if stamp is None or pd.isna(stamp) else stamp.replace(tzinfo=dt.timezone.utc)


def _plain(value):
    return None if value is None or value != value else value


def served(root):
    """The serving table merged by key: {key: [deepest position, impressions]}."""
    merged = {}
    for row in bf.read(root, "serving_rollup").itertuples(index=False):
        date = None if pd.isna(row.date) else row.date.to_pydatetime().astimezone(dt.timezone.utc)
        key = (date, *(_plain(getattr(row, k)) for k in KEYS[1:]))
        best, count = merged.get(key, (0, 0))
        merged[key] = (max(best, row.max_position) if key in merged else row.max_position, count + row.count_event)
    return merged


def log_names(root):
    return {n for n in bf.read(root, "landing_files")["name"] if n.endswith(".json.gz")}


def test_serving_vs_logs(spark, root, monkeypatch):
    lines = bf.read(root, "log_lines")
    monkeypatch.setattr(bf, "read", lambda r, name, read=bf.read: lines[lines["file_name"].isin(log_names_now)] if name == "log_lines" else read(r, name))
    log_names_now = log_names(root)
    logged = {k: (m or 0, n) for k, (m, n) in bf.daily_rollup(root).items()}
    actual = served(root)
    want = defaultdict(lambda: [0] * 6)
    for key in actual.keys() | logged.keys():
        day = want[None if key[0] is None else (key[0] + dt.timedelta(hours=7)).date()]
        a, e = actual.get(key), logged.get(key)
        day[0] += a[1] if a else 0
        day[1] += e[1] if e else 0
        day[2 if a == e else 3 if a and e else 5 if a else 4] += 1
    got = {r.day: list(r)[1:] for r in audits.serving_vs_logs(spark, root).collect()}
    assert got == dict(want)


def test_term_weekly_change(spark, root):
    rows = bf.read(root, "serving_rollup").dropna(subset=["day"])
    last = max(rows["day"])
    want = defaultdict(lambda: [0, 0])
    for day, term, count in zip(rows["day"], rows["search_term"], rows["count_event"]):
        if _plain(term) and (last - day).days < 14:
            want[bf.standardize(term)][(last - day).days // 7] += count
    got = {r.search_term: [r.this_week, r.last_week] for r in demand.term_weekly_change(spark, root).collect()}
    assert got == dict(want)


def test_track_sessions(spark, root):
    events = defaultdict(list)
    for _, _, kind, _, obj in bf.values(root):
        if kind == "object" and bf.log_time(obj)[0] == "ok" and bf.projected(obj, "track_id"):
            events[bf.projected(obj, "track_id")].append(
                (bf.log_time(obj)[3], bf.projected(obj, "page_id") or "", bf.standardize(bf.projected(obj, "search_term")) or "")
            )
    want = {}
    for track, seen in events.items():
        previous = None
        for at, page, term in sorted(seen):
            if previous is None or at - previous > dt.timedelta(minutes=30):
                session = want[track, at] = [at, 0, set(), set()]
            session[0], previous = at, at
            session[1] += 1
            session[2] |= {page} - {""}
            session[3] |= {term} - {""}
    got = {(r.track_id, _utc(r.session_start)): [_utc(r.session_end), r.impressions, r.pages, r.terms] for r in demand.track_sessions(spark, root).collect()}
    assert got == {k: [end, n, len(pages), len(terms)] for k, (end, n, pages, terms) in want.items()}


def test_sessions_run_on_over_days(spark):
    day = 86_400
    seconds = {"a": [day - 10, day + 5, 2 * day - 1, 2 * day + 20, 2 * day + 30, 9 * day], "b": [0, 100, 201]}
    rows = spark.createDataFrame([(k, s) for k, all_of in seconds.items() for s in all_of + all_of[:1]], "k string, s long")
    got = {(r.k, r.s): r.session_start for r in session_starts(rows, "k", "s", 100).collect()}
    assert got == {
        ("a", day - 10): day - 10, ("a", day + 5): day - 10, ("a", 2 * day - 1): 2 * day - 1, ("a", 2 * day + 20): 2 * day - 1,
        ("a", 2 * day + 30): 2 * day - 1, ("a", 9 * day): 9 * day, ("b", 0): 0, ("b", 100): 0, ("b", 201): 201,
    }


def test_a_session_may_last_for_days(spark):
    rows = spark.range(0, 3 * 86_400, 1000).selectExpr("'a' AS k", "id AS s")
    assert [r[0] for r in session_starts(rows, "k", "s", 1000).select("session_start").distinct().collect()] == [0]


def test_exact_percentiles_over_all_integers(spark):
    values = [-(2**31), -70_000, -1, 0, 65_535, 65_536, 65_536, 2**31 - 1, 3, 3]
    rows = spark.createDataFrame([(g, v) for g in (None, "", "x") for v in values], "g string, v int")
    got = exact_percentiles(rows, ["g"], "v", {"none": 0, "tenth": 10, "half": 50, "most": 90, "all": 100}).collect()
    in_order = sorted(values)
    assert {tuple(r)[0] for r in got} == {None, "", "x"}
    for row in got:
        assert (row.rows, row.tenth, row.half, row.most, row["all"]) == (10, in_order[0], in_order[4], in_order[8], in_order[9])


def test_restore_term_accents(spark, root):
    counts = Counter()
    for term in bf.read(root, "archive_rows")["search_term"]:
        if _plain(term):
            counts[re.sub(" +", " ", bf.standardize(term).lower()).strip(" ")] += 1
    counts.pop("", None)
    marked = defaultdict(list)
    for term, n in counts.items():
        letters = unicodedata.normalize("NFD", term).replace("đ", "d")
        plain = unicodedata.normalize("NFC", "".join(c for c in letters if unicodedata.category(c) != "Mn"))
        if plain != term:
            marked[plain].append((-n, term))
    want = {p: (counts[p], min(found)[1], -min(found)[0]) for p, found in marked.items() if p in counts}
    assert {r[0]: tuple(r)[1:] for r in demand.restore_term_accents(spark, root).collect()} == want


def test_reload_lost_files(spark, root, monkeypatch):
    committed = set(bf.read(root, "batch_commits")["batch_id"])
    manifests = bf.read(root, "batch_manifests")
    listed = set(manifests[manifests["batch_id"].isin(committed)]["file_name"])
    archived = {f"{s}.json.gz" for s in bf.read(root, "archive_rows")["source"]}
    lost = (log_names(root) & archived) - listed
    lines = bf.read(root, "log_lines")
    want = served(root)
    monkeypatch.setattr(bf, "read", lambda r, name: lines[lines["file_name"].isin(lost)])
    for key, (depth, count) in bf.daily_rollup(root).items():
        before = want.get(key)
        known = [d for d in (depth, before and before[0]) if d is not None]
        want[key] = (max(known, default=0), count + (before[1] if before else 0))
    got = {(_utc(r.date), *tuple(r)[1:7]): (r.max_position, r.count_event) for r in jobs.reload_lost_files(spark, root).collect()}
    assert got == want
