"""Property: for any text and any cut into chunks, the chunked split equals a sequential one."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from impressa.sources.json_values import scan_values, split_values

# Made-up fragments: whole values, pretty-printed pieces, truncations and junk.
FRAGMENTS = [
    '{"a": 1}', '{"a": [1, 2]}', "[", "]", "{", "}", '"k": 1,', '"k": 2', "7", "true", "null",
    '"x"', "{\"open\": ", "<html>", "", "  ", '{"s": "}{"}', ",", "1.5e3", '{"a":1}{"b":2}',
]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    lines=st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=3).map("".join), min_size=1, max_size=14),
    chunk=st.integers(min_value=1, max_value=5),
)
def test_chunked_split_equals_sequential(spark, lines, chunk):
    rows = [("f.json.gz", i * 2 + 1, body) for i, body in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, body string")
    got = sorted((r.seq, r.kind, r.text) for r in scan_values(df, chunk_lines=chunk).collect())
    want = [(i, k, t) for i, (_, k, t, _) in enumerate(split_values("\n".join(lines), open_end=False), start=1)]
    assert got == want
