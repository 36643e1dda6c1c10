"""Read log text as one JSON value per line.

The simple framing used by line-oriented log shippers: each line should hold
exactly one JSON value. Lines are classified independently, so this needs no
grouping at all.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressa.sources.json_values import _DECODER, impression_fields

_JSON_WS = " \t\r\n"
_BLANK = re.compile(r"^[ \t\r\n]*$")

LINE_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("fvals", T.ArrayType(T.StringType())),
        T.StructField("ftypes", T.StringType()),
    ]
)


def classify_line(body: str):
    """('object' | 'array' | 'scalar' | 'bad', fields) for one line."""
    s = body.strip(_JSON_WS)
    try:
        obj, end = _DECODER.raw_decode(s, 0)
    except (ValueError, RecursionError):  # syntax errors, and constants like NaN that JSON lacks
        return "bad", None, None
    if end != len(s):
        return "bad", None, None
    if isinstance(obj, dict):
        return "object", *impression_fields(obj)
    if isinstance(obj, list):
        return "array", None, None
    return "scalar", None, None


@F.pandas_udf(LINE_SCHEMA)
def _classify(bodies: pd.Series) -> pd.DataFrame:
    rows = [classify_line(b) for b in bodies]
    return pd.DataFrame(rows, columns=["kind", "fvals", "ftypes"])


def nonblank(lines: DataFrame) -> DataFrame:
    return lines.where(~F.col("body").rlike(r"^[ \t\r\n]*$"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each non-blank line with its kind and, for objects, the impression fields."""
    from impressa.session import ship_package

    ship_package(lines.sparkSession)
    lines = lines.dropDuplicates(["file_name", "line_no"])
    c = nonblank(lines).select("file_name", "line_no", _classify("body").alias("c"))
    return c.select("file_name", "line_no", "c.kind", "c.fvals", "c.ftypes")
