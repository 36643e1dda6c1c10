"""Jobs over the small test folders, compared with plain-Python versions."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import bruteforce as bf
from impressa.plans import catalog

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def root(request, data_root):
    return os.path.join(data_root, request.param)


def _utc(ts):
    if ts is None:
        return None
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


def test_daily_rollup(spark, root):
    got = {
        (_utc(r.date), r.track_id, r.page_id, r.search_term, r.block_id, r.region, r.platform): (
            r.max_position,
            r.count_event,
        )
        for r in catalog.daily_rollup(spark, root).collect()
    }
    want = bf.daily_rollup(root)
    assert len(got) == catalog.daily_rollup(spark, root).count()
    assert got == want


def test_event_day(spark, root):
    got = {(r.file_name, r.seq): (_utc(r.date), r.status) for r in catalog.event_day(spark, root).collect()}
    want = {}
    for f, seq, kind, _, obj in bf.values(root):
        if kind == "object":
            status, _, day_start, _ = bf.log_time(obj)
            want[(f, seq)] = (day_start, status)
    assert got == want


def test_archive_day_utc(spark, root):
    got = {(r.file_name, r.seq): r.date for r in catalog.archive_day(spark, root).collect()}
    want = {}
    for f, seq, kind, _, obj in bf.values(root):
        if kind == "object":
            status, _, _, instant = bf.log_time(obj)
            want[(f, seq)] = None if instant is None else dt.datetime.combine(instant.date(), dt.time())
    assert got == want


def test_rejects(spark, root):
    got = sorted((r.file_name, r.seq, r.raw, r.reason) for r in catalog.reject_bad_values(spark, root).collect())
    assert got == sorted(bf.rejects(root))


def test_project_with_defaults(spark, root):
    got = {tuple(r)[0:2]: tuple(r)[2:] for r in catalog.project_with_defaults(spark, root).collect()}
    want = {}
    for f, seq, kind, _, obj in bf.values(root):
        if kind == "object":
            want[(f, seq)] = tuple(bf.projected(obj, n) for n in bf.FIELDS)
    assert got == want


def test_fill_null_strings_and_region(spark, root):
    got = {(r.file_name, r.seq): tuple(r)[2:] for r in catalog.fill_null_strings(spark, root).collect()}
    want = {}
    for f, seq, kind, _, obj in bf.values(root):
        if kind == "object":
            texts = tuple(bf.text_of(obj.get(n)) or "" for n in
                          ["track_id", "page_id", "block_id", "search_term", "position", "platform"])
            region = bf.as_int(obj.get("region"), -128, 127, trim=False)
            want[(f, seq)] = texts + (region,)
    assert got == want


def test_drop_columns(spark, root):
    got = {(r.file_name, r.seq): list(r.fields) for r in catalog.drop_columns(spark, root).collect()}
    want = {}
    for f, seq, kind, _, obj in bf.values(root):
        if kind == "object":
            want[(f, seq)] = [k for k in obj if k not in bf.DROP]
    assert got == want
    assert all(not (set(v) & bf.DROP) for v in got.values())


def test_field_profile(spark, root):
    got = {r.field: r.asDict() for r in catalog.field_profile(spark, root).collect()}
    want = bf.field_profile(root)
    assert set(got) == set(want)
    for k, c in want.items():
        for col in ["present", "nulls", "strings", "numbers", "booleans", "objects", "arrays"]:
            assert got[k][col] == c[col], (k, col)
        assert got[k]["present"] == sum(
            got[k][c] for c in ["nulls", "strings", "numbers", "booleans", "objects", "arrays"]
        )


def test_duplicate_file_contents(spark, root):
    got = {r.file_name: (r.same_as, r.group_size) for r in catalog.duplicate_file_contents(spark, root).collect()}
    assert got == bf.duplicate_file_contents(root)


def test_term_variant_groups(spark, root):
    got = {r.search_term: (r.variants, r.impressions) for r in catalog.term_variant_groups(spark, root).collect()}
    variants = {}
    counts = {}
    for r in bf.impressions(root, keep_bad_time=True):
        raw = r["term_obj"]
        if isinstance(raw, str) and raw != "":
            s = bf.standardize(raw)
            variants.setdefault(s, set()).add(raw)
            counts[s] = counts.get(s, 0) + 1
    assert got == {k: (len(variants[k]), counts[k]) for k in counts}


def _slot_date(name, digits_only):
    m = bf.re.search(r"([0-9]{8})_([0-9]{4})", name)
    if not m:
        return None
    try:
        d = dt.datetime.strptime(m.group(1), "%Y%m%d")
        if not digits_only:
            hh, mm = int(m.group(2)[:2]), int(m.group(2)[2:])
            if hh > 23 or mm > 59:
                return None
        return d.date()
    except ValueError:
        return None


def test_validate_raw_batch(spark, root):
    got = {r.file_name: tuple(r)[1:] for r in catalog.validate_raw_batch(spark, root).collect()}
    want = {}
    lines = bf.read(root, "log_lines")
    for f in set(lines["file_name"]):
        want[f] = [0] * 7
    for f, _, kind, _, obj in bf.values(root):
        w = want[f]
        w[0] += 1
        if kind == "object":
            w[1] += 1
            if bf.log_time(obj)[0] == "bad":
                w[4] += 1
            if "region" in obj and obj["region"] is not None and bf.as_int(obj["region"], -128, 127, trim=False) is None:
                w[5] += 1
            p = obj.get("position", None)
            if "position" in obj and p is not None and p != "" and bf.as_int(p) is None:
                w[6] += 1
        elif kind == "bad":
            w[2] += 1
        else:
            w[3] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


def test_day_rules_and_lag(spark, root):
    mismatch = {r.event_date: (r.impressions, r.utc_day_differs) for r in catalog.day_rule_mismatch(spark, root).collect()}
    lag = {r.lag_days: (r.impressions, r.files) for r in catalog.late_events_by_lag(spark, root).collect()}
    want_m, want_l, files = {}, {}, {}
    for f, _, kind, _, obj in bf.values(root):
        if kind != "object":
            continue
        status, written, _, instant = bf.log_time(obj)
        if status != "ok":
            continue
        n, d = want_m.get(written, (0, 0))
        want_m[written] = (n + 1, d + (instant.date() != written))
        slot = _slot_date(f, digits_only=True)
        if slot is not None:
            k = (slot - written).days
            n, _ = want_l.get(k, (0, 0))
            files.setdefault(k, set()).add(f)
            want_l[k] = (n + 1, len(files[k]))
    assert mismatch == want_m
    assert lag == want_l


def test_duplicate_values_and_rejects_by_slot(spark, root):
    got = {r.file_name: (r.objects, r.distinct_objects, r.repeated) for r in
           catalog.duplicate_values_by_file(spark, root).collect()}
    texts = {}
    for f, _, kind, raw, _ in bf.values(root):
        if kind == "object":
            texts.setdefault(f, []).append(raw)
    assert got == {f: (len(t), len(set(t)), len(t) - len(set(t))) for f, t in texts.items()}
    by_slot = {(r.slot_date, r.reason): (r.rejects, r.files) for r in catalog.rejects_by_slot_day(spark, root).collect()}
    want, names = {}, {}
    for f, _, _, reason in bf.rejects(root):
        k = (_slot_date(f, digits_only=False), reason)
        n, _ = want.get(k, (0, 0))
        names.setdefault(k, set()).add(f)
        want[k] = (n + 1, len(names[k]))
    assert by_slot == want


def test_line_scans(spark, root):
    kinds = {(r.file_name, r.line_no): r.kind for r in catalog.scan_json_lines(spark, root).collect()}
    typed = {(r.file_name, r.line_no): tuple(r)[2:] for r in catalog.scan_json_typed(spark, root).collect()}
    lines = bf.read(root, "log_lines").drop_duplicates(["file_name", "line_no"])
    want_k, want_t = {}, {}
    for r in lines.itertuples(index=False):
        s = r.body.strip(" \t\r\n")
        if s == "":
            continue
        try:
            obj, end = bf.json.JSONDecoder(parse_float=bf._Num).raw_decode(s)
            kind = "bad" if end != len(s) else (
                "object" if isinstance(obj, dict) else "array" if isinstance(obj, list) else "scalar")
        except ValueError:
            kind = "bad"
        want_k[(r.file_name, r.line_no)] = kind
        if kind == "object":
            want_t[(r.file_name, r.line_no)] = tuple(bf.text_of(obj.get(n)) for n in bf.FIELDS)
    assert kinds == want_k
    assert typed == want_t


def test_archive_reconcile_and_tracks(spark, root):
    got = {r.source: (r.archived_rows, r.file_objects, r.matches) for r in catalog.archive_reconcile(spark, root).collect()}
    archive = bf.read(root, "archive_rows")
    names = set(bf.read(root, "landing_files")["name"])
    objects = {}
    for f, _, kind, _, _ in bf.values(root):
        if kind == "object":
            objects[f] = objects.get(f, 0) + 1
    want = {}
    for src, n in archive.groupby("source").size().items():
        if src + ".json.gz" in names:
            o = objects.get(src + ".json.gz", 0)
            want[src] = (int(n), o, int(n) == o)
    assert got == want
    tracks = {r.event_date: (r.tracks_est, r.impressions) for r in catalog.approx_distinct_tracks_daily(spark, root).collect()}
    exact, imps = {}, {}
    for f, _, kind, _, obj in bf.values(root):
        if kind != "object":
            continue
        status, written, _, _ = bf.log_time(obj)
        if status != "ok":
            continue
        imps[written] = imps.get(written, 0) + 1
        t = obj.get("track_id")
        exact.setdefault(written, set())
        if isinstance(t, str) and t != "":
            exact[written].add(t)
    assert set(tracks) == set(imps)
    for d, (est, n) in tracks.items():
        assert n == imps[d]
        assert abs(est - len(exact[d])) <= 0.05 * len(exact[d])


def test_approx_distinct_terms_within_five_percent(spark, root):
    got = {r.event_date: r.terms_est for r in catalog.approx_distinct_terms_daily(spark, root).collect()}
    exact = {}
    for f, _, kind, _, obj in bf.values(root):
        if kind != "object":
            continue
        status, written, _, _ = bf.log_time(obj)
        term = obj.get("search_term")
        if status == "ok" and isinstance(term, str) and term != "":
            exact.setdefault(written, set()).add(bf.standardize(term))
    assert set(got) == set(exact)
    for d, est in got.items():
        assert abs(est - len(exact[d])) <= 0.05 * len(exact[d])
