"""A real landing folder of gzip files, read in batch and as a stream."""

from __future__ import annotations

import gzip
import os

import pytest
from impressa.plans.jobs import first_load

# Made-up impression logs for the test: one object per line, concatenated
# values, a pretty-printed object, a truncated line, a scalar and junk.
FILES = {
    "impr.20240830_0840.json.gz": [
        '{"fluentd_time":"2024-08-30 08:40:01 +0700","track_id":"t1","search_term":"hoà","position":"9"}',
        '{"fluentd_time":"2024-08-30 23:59:59 +0700","track_id":"t1","search_term":"hòa","position":"10"}'
        '{"fluentd_time":"2024-08-30 09:00:00 +0700","track_id":"t1","search_term":"hoà","position":7}',
        "{",
        '  "fluentd_time": "2024-08-31 00:00:00 +0700",',
        '  "track_id": "t1", "search_term": "hòa", "position": "1"',
        "}",
        "7",
    ],
    "impr.20240830_0841_1.json.gz": [
        '{"fluentd_time":"30/08/2024","track_id":"t1"}',
        '{"fluentd_time":"2024-08-30 09:00:02 +0000","track_id":"t1","search_term":"hòa","position":""}',
        '{"track_id":"t1","position":"3"',
        "<html>502 Bad Gateway</html>",
    ],
    "impr.20240831_0840.json.gz": [],
}


def write_landing(folder):
    os.makedirs(folder, exist_ok=True)
    for i, (name, lines) in enumerate(sorted(FILES.items())):
        path = os.path.join(folder, name)
        with gzip.open(path, "wt", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + ("\n" if lines else ""))
        os.utime(path, (1_725_000_000 + 60 * i, 1_725_000_000 + 60 * i))
    with open(os.path.join(folder, "notes_1.txt"), "w") as fh:
        fh.write("not a log\n")


def test_first_load_takes_every_log_file_once(spark, scratch_dir):
    folder, warehouse = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "warehouse")
    assert first_load(spark, folder, warehouse).count() == 0  # there is no folder yet
    os.makedirs(folder)
    line = b'{"fluentd_time":"2024-08-30 08:40:01 +0700","track_id":"t1","position":%d}\n'
    members = gzip.compress(line % 1) + gzip.compress(line % 2 + line % 3)
    for name in ("_x.json.gz", ".x.json.gz", "x.json.gz"):
        with open(os.path.join(folder, name), "wb") as out:
            out.write(members)
    for name in ("x.json", "x.JSON.gz", "x.json.gz.tmp"):
        with open(os.path.join(folder, name), "wb") as out:
            out.write(line % 99)
    for _ in range(2):
        assert [(r.max_position, r.count_event) for r in first_load(spark, folder, warehouse).collect()] == [(3, 9)]
    with open(os.path.join(folder, "y.json.gz"), "wb") as out:
        out.write(members[:-12])
    with pytest.raises(Exception, match="y.json.gz can't be unzipped"):
        first_load(spark, folder, warehouse)


def _serving(df):
    return sorted(tuple(r) for r in df.select("date", "search_term", "max_position", "count_event").collect())
