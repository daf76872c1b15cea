"""Date and time parsing as Column expressions.

Every result is epoch milliseconds (bigint) computed without the session time
zone, so jobs give the same answer wherever the cluster runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start date as typed by a user: a date, optionally a time, optionally Z or an offset.
SINCE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2}))?(Z|[+-]\d{2}:\d{2})?$"

# ISO-8601 instant as sent by the entity service: Z, +hhmm or +hh:mm, optional fraction.
ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:?\d{2})?$"


def ntz_to_millis(ntz: Column) -> Column:
    """Epoch milliseconds of a timestamp_ntz taken as UTC wall-clock time."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MILLISECOND", epoch, ntz)


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def since_to_millis(since: Column, tz: Column) -> Column:
    """Start-date text plus an optional time zone name to an epoch-ms cutoff.

    Accepted: ``yyyy-MM-dd``, optionally ``T`` or one space and ``HH:mm:ss``,
    optionally ``Z`` or ``+HH:MM`` / ``-HH:MM``. A bare date is midnight. Text
    without an offset is local to ``tz`` (null means UTC). Anything else is null.
    """
    s = F.regexp_replace(since, r"^\s+|\s+$", "")
    # Offsets reach 18 hours at most.
    ok = s.rlike(SINCE_PATTERN) & ~s.rlike(r"[+-](?:19|[2-9]\d|18:(?!00)\d\d)(?::\d\d)?$|:\d\d[+-]\d\d:[6-9]\d$")

    def p(i):
        return _part(s, SINCE_PATTERN, i)

    hour = F.when(p(4) == "", F.lit("0")).otherwise(p(4))
    minute = F.when(p(5) == "", F.lit("0")).otherwise(p(5))
    second = F.when(p(6) == "", F.lit("0")).otherwise(p(6))
    ntz = F.try_make_timestamp_ntz(
        p(1).cast("int"), p(2).cast("int"), p(3).cast("int"),
        hour.cast("int"), minute.cast("int"), second.cast("decimal(8,6)"),
    )
    off = p(7)
    zone = (
        F.when(off == "Z", F.lit("UTC"))
        .when(off != "", off)
        .otherwise(F.coalesce(tz, F.lit("UTC")))
    )
    utc = F.convert_timezone(zone, F.lit("UTC"), ntz)
    return F.when(ok, ntz_to_millis(utc)).cast("bigint")


def wire_time_to_millis(text: Column) -> Column:
    """A time sent as JSON: an epoch-ms number, or ISO-8601 text, to epoch ms.

    Numbers arrive as their digits (the JSON reader keeps any token as text).
    ISO text may end in ``Z``, ``+hhmm`` or ``+hh:mm``; fractions are kept to
    the millisecond; text without an offset is UTC.
    """
    s = F.trim(text)
    as_number = F.coalesce(
        s.try_cast("bigint"),
        F.floor(s.try_cast("decimal(38,6)")).try_cast("bigint"),
    )

    def p(i):
        return _part(s, ISO_PATTERN, i)

    ntz = F.try_make_timestamp_ntz(
        p(1).cast("int"), p(2).cast("int"), p(3).cast("int"),
        p(4).cast("int"), p(5).cast("int"), p(6).cast("decimal(8,6)"),
    )
    frac_ms = F.when(p(7) == "", F.lit(0)).otherwise(F.substring(F.rpad(p(7), 3, "0"), 1, 3).cast("int"))
    off = F.regexp_replace(p(8), ":", "")
    off_min = (
        F.when((off == "") | (off == "Z"), F.lit(0))
        .otherwise(
            F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
            * (F.substring(off, 2, 2).cast("int") * 60 + F.substring(off, 4, 2).cast("int"))
        )
    )
    iso = ntz_to_millis(ntz) + frac_ms - off_min * F.lit(60000)
    return (
        F.when(s.rlike(r"^-?\d+(\.\d*)?([eE][+-]?\d+)?$"), as_number)
        .when(s.rlike(ISO_PATTERN), iso)
        .cast("bigint")
    )


def day_start_millis(yyyymmdd: Column) -> Column:
    """Epoch ms of 00:00 UTC on a ``yyyyMMdd`` run day."""
    d = F.try_to_date(yyyymmdd, "yyyyMMdd")
    return (F.unix_date(d).cast("bigint") * F.lit(86400000)).cast("bigint")


def millis_to_utc_day(ms: Column) -> Column:
    """UTC calendar day of an epoch-ms instant."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86400000)).cast("int"))
