"""The chunked JSON splitter must equal a sequential parse of each whole file."""

from __future__ import annotations

import pytest

from impressa.sources.json_values import scan_values, split_values

# Made-up log text for the test: values on one line, values sharing lines,
# pretty-printed values, truncated values, arrays, scalars and junk.
LINES = {
    "a.json.gz": [
        '{"a":1}',
        '{"a":2}{"a":3} {"a":4}',
        "{",
        '  "k": [1,',
        "   2],",
        '  "x": {"y": null}',
        "}",
        '[{"a":1},{"a":2}]',
        '{"a":"}{"}',
        '{"trunc": 1, "b": "x',
        '{"next": 1}',
        '{"open": 1,',
        '{"after": 2}',
        "7 true null \"s\"",
        "<html>502 Bad Gateway</html>",
        "﻿{\"bom\": 1}",
        "",
        "   ",
        '{"fluentd_time":"2024-08-30 08:40:01 +0700","track_id":"t1","track_id":"t2"}',
        '{"p": 1e1, "q": -0.50}',
        "{",
        '"deep": {',
        '"deeper": [',
        "1,",
        "2",
        "]",
        "}",
        "}{\"same_line\": true}",
        '{"unfinished": [1, 2,',
    ],
    "b.json.gz": ["[", "{", '"z": 1', "}", "]"],
    "c.json.gz": ["{\"only\": 1"],
}


def sequential(lines_by_file):
    out = []
    for name, lines in lines_by_file.items():
        text = "\n".join(lines)
        for i, (pos, kind, raw, _) in enumerate(split_values(text, open_end=False), start=1):
            out.append((name, i, kind, raw))
    return sorted(out)


@pytest.mark.parametrize("chunk_lines", [2, 3, 4096])
def test_chunked_equals_sequential(spark, chunk_lines):
    rows = []
    for name, lines in LINES.items():
        for i, body in enumerate(lines):
            rows.append((name, (i + 1) * 3, body))
            if i % 4 == 0:
                rows.append((name, (i + 1) * 3, body))  # a copied row
    df = spark.createDataFrame(rows, "file_name string, line_no long, body string")
    got = scan_values(df, chunk_lines=chunk_lines).select("file_name", "seq", "kind", "text").collect()
    assert sorted(tuple(r) for r in got) == sequential(LINES)


def test_split_rules():
    items = [(k, r) for _, k, r, _ in split_values('{"a":1}{"a":2} 7\n{"a":"}{"}\n[1]', open_end=False)]
    assert items == [
        ("object", '{"a":1}'),
        ("object", '{"a":2}'),
        ("scalar", "7"),
        ("object", '{"a":"}{"}'),
        ("array", "[1]"),
    ]
    bad = [(k, r) for _, k, r, _ in split_values('{"a": 1, "b"\nxx\n{"c":1}', open_end=False)]
    assert bad == [("bad", '{"a": 1, "b"\nxx'), ("object", '{"c":1}')]


def test_fields_stay_with_their_objects(spark):
    # Made-up log text for the test: half a surrogate pair, and objects beside values without fields.
    bodies = ['[1] {"track_id":"\\ud83d!","position":1.50}', "7 oops", '{"region":-0,"page_id":{"a":[1,"é"]}} {"platform":null}']
    lines = spark.createDataFrame([("a.json.gz", n, body) for n, body in enumerate(bodies, start=1)], "file_name string, line_no long, body string")
    found = {r.seq: r for r in scan_values(lines).collect()}
    assert [found[n].kind for n in sorted(found)] == ["array", "object", "scalar", "bad", "object", "object"]
    assert [found[n].line_no for n in sorted(found)] == [1, 1, 2, 2, 3, 3]
    none = [None] * 8
    assert [found[n].fvals for n in sorted(found)] == [
        None,
        [None, "�!", None, None, None, "1.50", None, None],
        None,
        None,
        [None, None, '{"a":[1,"é"]}', None, None, None, "-0", None],
        none,
    ]
    assert [found[n].ftypes for n in sorted(found)] == [None, "-s---f--", None, None, "--o---i-", "-------n"]
