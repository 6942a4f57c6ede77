"""Time arithmetic on instants that does not depend on the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ts: Column | str, unit: str) -> Column:
    """Latest whole UTC ``unit`` at or before ``ts``."""
    step = MICROS[unit]
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / step).cast("long") * step)


def time_bucket(ts: Column | str, unit: str) -> Column:
    """``floor_to``, with one bucket before all others for rows without a time,
    so that joins on the bucket keep them."""
    return F.coalesce(floor_to(ts, unit), F.timestamp_micros(F.lit(-62_135_596_800_000_000)))


def ceil_to(ts: Column | str, unit: str) -> Column:
    """Earliest whole UTC ``unit`` at or after ``ts``."""
    step = MICROS[unit]
    return F.timestamp_micros(F.ceil(F.unix_micros(_col(ts)) / step).cast("long") * step)


def next_whole(ts: Column | str, unit: str) -> Column:
    """First whole UTC ``unit`` strictly after ``ts``."""
    step = MICROS[unit]
    return F.timestamp_micros((F.floor(F.unix_micros(_col(ts)) / step).cast("long") + 1) * step)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(_col(ts)) / MICROS["day"]).cast("int")
    return F.date_from_unix_date(days)


def utc_format(ts: Column | str, pattern: str) -> Column:
    """UTC wall-clock text of an instant, whatever the session time zone is.

    Built from microsecond arithmetic (whole days give the date, the rest
    the time of day), so no local-time round trip and no daylight-saving
    ambiguity. ``pattern`` may use ``yyyy-MM-dd``, ``HH``, ``mm``, ``ss``
    and quoted literals such as ``'T'``.
    """
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / MICROS["day"]).cast("long")
    seconds = F.floor((micros - days * MICROS["day"]) / MICROS["second"]).cast("long")
    fields = {
        "yyyy-MM-dd": F.date_from_unix_date(days.cast("int")).cast("string"),
        "HH": F.lpad(F.floor(seconds / 3600).cast("string"), 2, "0"),
        "mm": F.lpad(F.floor(F.pmod(seconds, F.lit(3600)) / 60).cast("string"), 2, "0"),
        "ss": F.lpad(F.pmod(seconds, F.lit(60)).cast("string"), 2, "0"),
    }
    pieces = []
    for token in re.findall(r"yyyy-MM-dd|HH|mm|ss|'[^']*'|.", pattern):
        if token in fields:
            pieces.append(fields[token])
        else:
            pieces.append(F.lit(token.strip("'")))
    return F.when(micros.isNotNull(), F.concat(*pieces))
