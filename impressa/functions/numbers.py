"""Lenient integer readings of JSON field values.

Field values arrive as text plus a one-letter JSON type code ('i' integer,
's' string, ...). A JSON integer or a string of optionally signed digits counts
as an integer when it fits the target type; anything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"\A[+-]?[0-9]+\z"


def whole_number(text: Column, code: Column, target: str = "int", trim_spaces: bool = True) -> Column:
    """``text`` as ``target`` when it is a JSON integer or a digit string that fits."""
    s = F.trim(text) if trim_spaces else text
    from_string = F.when(F.regexp_like(s, F.lit(_DIGITS)), s.try_cast(target))
    return F.when(code == "i", text.try_cast(target)).when(code == "s", from_string)


def narrow_region(text: Column, code: Column, strict: bool = False) -> Column:
    """Region as TINYINT: a JSON integer or a signed digit string in -128..127.

    Absent, null, '', other text, fractions and out-of-range values are null. In
    strict mode a non-null value that does not fit fails the job.
    """
    value = whole_number(text, code, "tinyint", trim_spaces=False)
    if not strict:
        return value
    return F.when(
        value.isNull() & text.isNotNull(),
        F.raise_error(F.concat(F.lit("region does not fit in 8 bits: "), text)),
    ).otherwise(value)
