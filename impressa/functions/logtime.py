"""Log-time parsing and day rules, as Spark column expressions.

Log records carry ``fluentd_time`` as text like ``2024-08-30 08:40:01 +0700``.
Two day rules exist side by side:

* the rollup's *event day*: midnight of the written date in the record's own
  offset, as an instant (``day_start`` of :func:`with_log_time`);
* the archive's *archive day*: the zoneless midnight of the calendar day on
  which the instant falls in a chosen zone, UTC by default (:func:`archive_day`).

Conversions are plain arithmetic on epoch seconds, so results do not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The pipeline's local zone (Vietnam, UTC+7, no daylight saving).
LOCAL_ZONE = "+07:00"

# 'date time offset' separated by single spaces, with a real date and time; month to
# second one or two digits; offset +HHMM, -HHMM, +HH:MM or Z.
_LEAP_YEAR = r"(?:[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"
_DATE = (
    r"(?:[0-9]{4}-(?:(?:0?[13578]|1[02])-(?:0?[1-9]|[12][0-9]|3[01])|(?:0?[469]|11)-(?:0?[1-9]|[12][0-9]|30)"
    rf"|0?2-(?:0?[1-9]|1[0-9]|2[0-8]))|{_LEAP_YEAR}-0?2-29)"
)
LOG_TIME_PATTERN = (
    rf"^{_DATE} (?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9] "
    r"(?:Z|[+-](?:[01][0-9]|2[0-3])[0-5][0-9]|[+](?:[01][0-9]|2[0-3]):[0-5][0-9])\z"
)

_DAY_SECONDS = 86400


def local_date(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """Calendar date on which an instant falls in ``zone``."""
    shifted = F.unix_micros(F.from_utc_timestamp(instant, zone))
    return F.date_from_unix_date(F.floor(shifted / F.lit(_DAY_SECONDS * 1_000_000)).cast("int"))


def zoneless_midnight(date: Column) -> Column:
    """Midnight of a date as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), F.lit(0), F.lit(0), F.lit(0))


def archive_day(instant: Column, zone: str = "UTC") -> Column:
    """Zoneless midnight of the day on which ``instant`` falls in ``zone``."""
    return zoneless_midnight(local_date(instant, zone))


def local_clock(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """The wall-clock time of an instant in ``zone``, as TIMESTAMP_NTZ."""
    shifted = F.unix_micros(F.from_utc_timestamp(instant, zone))
    return F.expr("timestampadd(MICROSECOND, 0, TIMESTAMP_NTZ'1970-01-01 00:00:00')") + F.make_dt_interval(
        secs=(shifted / F.lit(1_000_000)).cast("decimal(18,6)")
    )


def slot_token(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """Local minute token ``yyyyMMdd_HHmm`` that names landing files of a run."""
    return F.date_format(local_clock(instant, zone), "yyyyMMdd_HHmm")


def ntz_to_instant(local: Column, zone: str = LOCAL_ZONE) -> Column:
    """Read a zoneless local time in ``zone`` as an instant."""
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), local)
    seconds = (
        F.unix_date(F.to_date(utc)).cast("long") * _DAY_SECONDS
        + F.hour(utc) * 3600
        + F.minute(utc) * 60
        + F.second(utc)
    )
    return F.timestamp_seconds(seconds)


def with_log_time(df: DataFrame, text: Column, is_string: Column | None = None, name: str = "lt") -> DataFrame:
    """Add the parsed log time of ``text`` as struct column ``name``.

    Struct fields: ``status`` ('ok', 'missing' or 'bad'), ``written_date``
    (DATE), ``day_start`` (midnight of the written date in the written offset,
    as an instant) and ``instant`` (the full time as an instant). Absent, null
    or '' is missing; ``is_string`` tells whether the JSON value was a string,
    and any other value is bad.

    The pattern alone decides whether a time is valid. So a filter on the status costs
    one match for each row, wherever Spark evaluates it.
    """
    if is_string is None:
        is_string = F.lit(True)
    ok = is_string & F.regexp_like(text, F.lit(LOG_TIME_PATTERN))
    status = F.when(text.isNull() | (is_string & (text == "")), F.lit("missing")).when(ok, F.lit("ok")).otherwise(F.lit("bad"))
    offset = F.translate(F.substring_index(text, " ", -1), ":", "")
    seconds = F.substring(offset, 2, 2).cast("int") * 3600 + F.substring(offset, 4, 2).cast("int") * 60
    seconds = F.when(offset == "Z", F.lit(0)).when(offset.startswith("-"), -seconds).otherwise(seconds)
    date = F.substring_index(text, " ", 1).cast("date")
    clock = F.unix_seconds(F.concat(F.substring_index(text, " ", 2), F.lit("Z")).cast("timestamp"))
    return df.select(
        "*",
        F.struct(
            status.alias("status"),
            F.when(ok, date).alias("written_date"),
            F.when(ok, F.timestamp_seconds(F.unix_date(date).cast("long") * _DAY_SECONDS - seconds)).alias("day_start"),
            F.when(ok, F.timestamp_seconds(clock - seconds)).alias("instant"),
        ).alias(name),
    )
