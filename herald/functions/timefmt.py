"""RFC 3339 parsing and formatting as built-in column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# date 'T' time, optional fraction, then 'Z' or a numeric offset.
RFC3339 = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def ntz_literal(value: dt.datetime) -> Column:
    """A zoneless timestamp literal with exactly the wall time of ``value``.

    Built from text, so neither the Python process's zone nor the session
    zone can shift it (a plain ``lit`` of a naive datetime is a zoned value).
    An aware datetime is first converted to UTC.
    """
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_rfc3339_utc(text: Column) -> Column:
    """The UTC wall time of an RFC 3339 string, as a zoneless timestamp; NULL if invalid.

    Field ranges are checked (a second of 60 or an offset hour of 24 is
    invalid, as is February 30). Digits beyond microseconds are cut. The
    result does not depend on the session time zone.
    """
    def group(i: int) -> Column:
        return F.regexp_extract(text, RFC3339, i)

    ok = F.coalesce(text.rlike(RFC3339), F.lit(False))
    frac = F.substring(F.concat(F.regexp_replace(group(7), r"^\.", ""), F.lit("000000")), 1, 6)
    seconds = F.concat(group(6), F.lit("."), frac).cast("decimal(8,6)")
    local = F.try_make_timestamp_ntz(
        group(1).cast("int"), group(2).cast("int"), group(3).cast("int"),
        group(4).cast("int"), group(5).cast("int"), seconds,
    )
    zone = group(8)
    tz_hour = F.substring(zone, 2, 2).cast("int")
    tz_min = F.substring(zone, 5, 2).cast("int")
    in_range = (
        (group(4).cast("int") <= 23) & (group(5).cast("int") <= 59) & (group(6).cast("int") <= 59)
        & ((zone == "Z") | ((tz_hour <= 23) & (tz_min <= 59)))
    )
    offset_minutes = F.when(zone == "Z", F.lit(0)).otherwise(
        F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1)) * (tz_hour * 60 + tz_min)
    )
    utc = local - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes, F.lit(0))
    return F.when(ok & in_range, utc)


def rfc3339_seconds_z(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` of a zoneless time that holds UTC: whole seconds, fraction cut."""
    return F.concat(F.translate(F.substring(ts.cast("string"), 1, 19), " ", "T"), F.lit("Z"))


def rfc3339_nano_z(ts: Column) -> Column:
    """The same with the fraction of a second, without trailing zeros (none when zero)."""
    # The text of a zoneless time doesn't depend on the session's zone, and has no trailing zeros.
    return F.concat(F.translate(ts.cast("string"), " ", "T"), F.lit("Z"))
