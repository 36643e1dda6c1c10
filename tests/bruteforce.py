"""Plain-Python versions of the jobs, one whole file at a time, for comparison.

They read the Parquet tables with pandas, parse each file's full text
sequentially and apply the rules record by record. They are slow and meant
only for the small test folders.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pandas as pd

from impressa.functions.tones import standardize

FIELDS = ["fluentd_time", "track_id", "page_id", "block_id", "search_term", "position", "region", "platform"]
DEFAULTS = {"fluentd_time": None, "region": "0"}
DROP = {"HTTP_HOST", "event_name", "fluentd_time", "utm_term", "parent_dish_id"}
TIME_RE = re.compile(
    r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2}) (Z|[+-]\d{4}|\+\d{2}:\d{2})", re.ASCII
)
UTC = dt.timezone.utc
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def read(root, name):
    return pd.read_parquet(f"{root}/{name}.parquet")


def file_texts(root):
    lines = read(root, "log_lines").drop_duplicates(["file_name", "line_no"])
    lines = lines.sort_values(["file_name", "line_no"])
    return {f: "\n".join(g["body"].tolist()) for f, g in lines.groupby("file_name", sort=False)}


class _Num(float):
    def __new__(cls, text):
        v = float.__new__(cls, text)
        v.text = text
        return v


def parse(raw):
    return json.loads(raw, parse_float=_Num)


def split_text(text):
    """Yield (kind, source text) for each value, and for each reject up to the end of the line with the error."""
    decoder, begin, at = json.JSONDecoder(), re.compile(r"[^ \t\r\n]"), 0
    while found := begin.search(text, at):
        at = found.start()
        try:
            value, end = decoder.raw_decode(text, at)
            kind = {dict: "object", list: "array"}.get(type(value), "scalar")
        except json.JSONDecodeError as error:
            kind, end = "bad", (text + "\n").index("\n", error.pos)
        yield kind, text[at:end]
        at = end


def values(root):
    """[(file_name, seq, kind, raw, obj)] for every file."""
    out = []
    for f, text in file_texts(root).items():
        for i, (kind, raw) in enumerate(split_text(text), start=1):
            obj = parse(raw) if kind == "object" else None
            out.append((f, i, kind, raw, obj))
    return out


def text_of(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, _Num):
        return v.text
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def projected(obj, name):
    if name not in obj:
        return DEFAULTS.get(name, "")
    return text_of(obj[name])


def log_time(obj):
    """(status, written date, day start instant, instant)."""
    if "fluentd_time" not in obj or obj["fluentd_time"] is None or obj["fluentd_time"] == "":
        return "missing", None, None, None
    v = obj["fluentd_time"]
    if not isinstance(v, str):
        return "bad", None, None, None
    m = TIME_RE.fullmatch(v)
    if not m:
        return "bad", None, None, None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    off = m.group(7)
    if off == "Z":
        oh = om = 0
        sign = 1
    else:
        digits = off[1:].replace(":", "")
        oh, om = int(digits[:2]), int(digits[2:])
        sign = -1 if off[0] == "-" else 1
    if oh > 23 or om > 59:
        return "bad", None, None, None
    try:
        local = dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return "bad", None, None, None
    offset = dt.timedelta(seconds=sign * (oh * 3600 + om * 60))
    day_start = dt.datetime(y, mo, d, tzinfo=UTC) - offset
    instant = local.replace(tzinfo=UTC) - offset
    return "ok", dt.date(y, mo, d), day_start, instant


def as_int(v, lo=INT_MIN, hi=INT_MAX, trim=True):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v if lo <= v <= hi else None
    if isinstance(v, str):
        s = v.strip(" ") if trim else v
        if re.fullmatch(r"[+-]?[0-9]+", s, re.ASCII):
            n = int(s)
            return n if lo <= n <= hi else None
    return None


def impressions(root, keep_bad_time=False):
    out = []
    for f, seq, kind, raw, obj in values(root):
        if kind != "object":
            continue
        status, written, day_start, instant = log_time(obj)
        if status == "bad" and not keep_bad_time:
            continue
        region = 0 if "region" not in obj else as_int(obj["region"])
        out.append(
            dict(
                file_name=f,
                seq=seq,
                status=status,
                written=written,
                date=day_start,
                instant=instant,
                track_id=projected(obj, "track_id"),
                page_id=projected(obj, "page_id"),
                block_id=projected(obj, "block_id"),
                raw_term=projected(obj, "search_term"),
                term_obj=obj.get("search_term", ""),
                platform=projected(obj, "platform"),
                region=region,
                position=as_int(obj["position"]) if "position" in obj else as_int(""),
                obj=obj,
                raw=raw,
            )
        )
    return out


def daily_rollup(root, only_files=None):
    groups = {}
    for r in impressions(root):
        if only_files is not None and r["file_name"] not in only_files:
            continue
        term = r["raw_term"]
        term = standardize(term) if term else term
        key = (r["date"], r["track_id"], r["page_id"], term, r["block_id"], r["region"], r["platform"])
        m, c = groups.get(key, (None, 0))
        p = r["position"]
        if p is not None and (m is None or p > m):
            m = p
        groups[key] = (m, c + 1)
    return groups


def rejects(root):
    out = []
    for f, seq, kind, raw, obj in values(root):
        if kind == "bad":
            out.append((f, seq, raw, "bad_json"))
        elif kind in ("array", "scalar"):
            out.append((f, seq, raw, "not_object"))
        elif log_time(obj)[0] == "bad":
            out.append((f, seq, raw, "bad_time"))
    return out


def field_profile(root):
    counts = defaultdict(Counter)
    for _, _, kind, _, obj in values(root):
        if kind != "object":
            continue
        for k, v in obj.items():
            c = counts[k]
            c["present"] += 1
            if v is None:
                c["nulls"] += 1
            elif isinstance(v, bool):
                c["booleans"] += 1
            elif isinstance(v, str):
                c["strings"] += 1
            elif isinstance(v, (int, float)):
                c["numbers"] += 1
            elif isinstance(v, dict):
                c["objects"] += 1
            else:
                c["arrays"] += 1
    return counts


def duplicate_file_contents(root):
    texts = file_texts(root)
    by_text = defaultdict(list)
    for f, t in texts.items():
        by_text[t].append(f)
    out = {}
    for names in by_text.values():
        if len(names) > 1:
            names = sorted(names)
            for n in names:
                out[n] = (min(x for x in names if x != n), len(names))
    return out
