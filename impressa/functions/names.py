"""Landing file names: stems, slot tokens and slot times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from impressa.functions.logtime import LOCAL_ZONE, ntz_to_instant

# The slot token in a landing file name: 8 digits, '_', 4 digits.
SLOT_PATTERN = r"([0-9]{8})_([0-9]{4})"

# The extension of landing log files.
LOG_SUFFIX = ".json.gz"


def strip_extension(name: Column) -> Column:
    """Remove the last extension: the last '.' and what follows it, when some
    character other than '.' comes before that dot."""
    return F.regexp_replace(name, r"^(.*[^.].*?)\.[^.]*$", "$1")


def source_stem(name: Column) -> Column:
    """A landing entry's stem: the name with its last extension removed twice."""
    return strip_extension(strip_extension(name))


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def log_stem(name: Column) -> Column:
    """Stem of a ``*.json.gz`` log name: the name less '.json.gz'."""
    return F.substring(name, F.lit(1), F.length(name) - F.lit(len(LOG_SUFFIX)))


def is_log_name(name: Column) -> Column:
    return name.endswith(LOG_SUFFIX)


def slot_text(name: Column) -> Column:
    """The first 'yyyyMMdd_HHmm' token in a name, or null."""
    token = F.regexp_extract(name, SLOT_PATTERN, 0)
    return F.when(token != "", token)


def slot_local(name: Column) -> Column:
    """The slot as a zoneless local time; null when absent or not a real time."""
    token = slot_text(name)
    return F.try_make_timestamp_ntz(
        F.substring(token, 1, 4).cast("int"),
        F.substring(token, 5, 2).cast("int"),
        F.substring(token, 7, 2).cast("int"),
        F.substring(token, 10, 2).cast("int"),
        F.substring(token, 12, 2).cast("int"),
        F.lit(0),
    )


def slot_at(name: Column, zone: str = LOCAL_ZONE) -> Column:
    """The slot's local minute read in ``zone``, as an instant."""
    return ntz_to_instant(slot_local(name), zone)


def slot_date(name: Column) -> Column:
    """Date of the slot; null when there is none or it is not a real time."""
    return F.to_date(slot_local(name))


def slot_digits_date(name: Column) -> Column:
    """Date read from the slot's 8 digits alone (yyyyMMdd)."""
    token = slot_text(name)
    return F.try_make_timestamp_ntz(
        F.substring(token, 1, 4).cast("int"),
        F.substring(token, 5, 2).cast("int"),
        F.substring(token, 7, 2).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    ).cast("date")
