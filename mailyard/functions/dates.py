"""Lenient mail Date parsing into a UTC ``TIMESTAMP_NTZ``.

Spark's datetime patterns reject weekday names, trailing comments and days
past the month's end, so the parts are pulled out with one regular
expression and the instant is assembled arithmetically:
days since the epoch for the first of the month, plus the day offset, plus
the wall-clock time, minus the zone offset. Overflowing days and times roll
forward the way mail readers do, and nothing depends on the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# optional "Weekday," / day / month / year / HH:MM[:SS] / zone / "(comment)"
DATE_PATTERN = (
    r"^\s*(?:[A-Za-z]+\s*,\s*)?"
    r"(\d{1,2})\s+([A-Za-z]{3})\s+(\d{1,4})\s+"
    r"(\d{1,2}):(\d{2})(?::(\d{2}))?"
    r"(?:\s*([+-]\d{4}|[A-Za-z]+))?"
    r"\s*(?:\(.*\))?\s*$"
)

# English month abbreviations, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun",
          "jul", "aug", "sep", "oct", "nov", "dec"]

# Zone names understood in mail dates, as hours east of UTC; any other name
# is read as UTC.
ZONE_HOURS = {
    "UT": 0, "UTC": 0, "GMT": 0, "Z": 0,
    "EST": -5, "EDT": -4,
    "CST": -6, "CDT": -5,
    "MST": -7, "MDT": -6,
    "PST": -8, "PDT": -7,
}

EPOCH_NTZ = "1970-01-01 00:00:00"


def _group(text: Column, i: int) -> Column:
    return F.regexp_extract(text, DATE_PATTERN, i)


def _zone_seconds(zone: Column) -> Column:
    numeric = zone.rlike(r"^[+-]\d{4}$")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hhmm = (
        F.substring(zone, 2, 2).try_cast("int") * 3600
        + F.substring(zone, 4, 2).try_cast("int") * 60
    )
    named = F.lit(0)
    upper = F.upper(zone)
    for name, hours in ZONE_HOURS.items():
        if hours:
            named = F.when(upper == name, F.lit(hours * 3600)).otherwise(named)
    return F.when(numeric, sign * hhmm).otherwise(named)


def utc_date(date_h: Column) -> Column:
    """UTC wall time of a mail Date header, or NULL when it does not parse."""
    day = _group(date_h, 1).try_cast("int")
    month = F.array_position(
        F.array(*[F.lit(m) for m in MONTHS]), F.lower(_group(date_h, 2))
    ).cast("int")
    year = _group(date_h, 3).try_cast("int")
    year = F.when(
        year < 100, F.when(year > 68, year + 1900).otherwise(year + 2000)
    ).otherwise(year)
    hour = _group(date_h, 4).try_cast("long")
    minute = _group(date_h, 5).try_cast("long")
    second = F.coalesce(_group(date_h, 6).try_cast("long"), F.lit(0))
    zone = _group(date_h, 7)
    first_of_month = F.make_date(
        year, F.greatest(month, F.lit(1)), F.lit(1)
    )
    days = F.unix_date(first_of_month).cast("long") + day - 1
    seconds = (
        days * 86400 + hour * 3600 + minute * 60 + second - _zone_seconds(zone)
    )
    stamp = F.timestamp_add(
        "SECOND", seconds, F.lit(EPOCH_NTZ).cast("timestamp_ntz")
    )
    clock = (hour < 24) & (minute < 60) & (second <= 60)
    ok = date_h.rlike(DATE_PATTERN) & (month > 0) & year.between(1, 9999) & day.between(1, 31) & clock
    return F.when(ok, stamp)


def utc_wall(ts: Column) -> Column:
    """A zoned ``TIMESTAMP`` as its UTC wall time, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def epoch_seconds(ntz: Column) -> Column:
    """Whole seconds since the epoch of a UTC ``TIMESTAMP_NTZ``."""
    # Fields of the wall time; a difference of timestamps would use the session's time zone.
    return F.unix_date(ntz.cast("date")).cast("long") * 86400 + F.hour(ntz) * 3600 + F.minute(ntz) * 60 + F.floor(F.second(ntz))
