"""Timestamp parsing and calendar keys, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayflow import config

# Accepted wall-clock forms: yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ss, dd/MM/yyyy HH:mm.
_ISO = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})$"
_DMY = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"

_MICROS_PER_DAY = 86_400_000_000


def parse_timestamp(col: Column | str) -> Column:
    """Zone-less timestamp from register text; impossible dates and other forms give null.

    The form is checked with a regex, day-first text is reordered to ISO, and the
    ISO text is cast to ``timestamp_ntz``, which rejects impossible dates.
    """
    c = F.col(col) if isinstance(col, str) else col
    iso = F.when(c.rlike(_ISO), c).when(c.rlike(_DMY), F.regexp_replace(c, _DMY, "$3-$2-$1 $4:$5:00"))
    return iso.try_cast("timestamp_ntz")


def stay_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed time floored to whole days: +12 hours is 0, -12 hours is -1."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    micros = F.timestamp_diff("MICROSECOND", s, e)
    return F.floor(micros / F.lit(float(_MICROS_PER_DAY))).cast("int")


def weekday_name(ts: Column | str, names: tuple[str, ...] = config.WEEKDAY_NAMES) -> Column:
    """Weekday name of a timestamp, Monday first."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.weekday(t) + 1)


def month_period(ts: Column | str) -> Column:
    """Calendar month key 'yyyy-MM'."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(t, "yyyy-MM")


def period_label(period: Column | str, names: tuple[str, ...] = config.MONTH_NAMES) -> Column:
    """'2024-03' to 'Maret 2024'."""
    p = F.col(period) if isinstance(period, str) else period
    month = F.substring(p, 6, 2).try_cast("int")
    return F.concat_ws(" ", F.try_element_at(F.array(*[F.lit(n) for n in names]), month), F.substring(p, 1, 4))
