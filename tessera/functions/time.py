"""Time helpers that give the same answer whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse wall-clock text written in UTC to an instant; null when it does not parse."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")), F.lit(fmt + " Z"))


def parse_with_offset(text: Column | str, fmt: str) -> Column:
    """Parse text that carries its own numeric offset (``fmt`` ends with ``Z``)."""
    return F.try_to_timestamp(_col(text), F.lit(fmt))


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of an instant."""
    return F.unix_millis(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def floor_ms(ts: Column | str, step_ms: int) -> Column:
    """The instant floored to a multiple of ``step_ms`` since the epoch."""
    ms = F.unix_millis(_col(ts))
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(step_ms)))


def utc_hhmm(ts: Column | str) -> Column:
    """``HHmm`` text of an instant's UTC time of day."""
    secs = F.pmod(F.unix_seconds(_col(ts)), F.lit(86400))
    hours = (secs / 3600).cast("int")
    minutes = ((secs % 3600) / 60).cast("int")
    return F.concat(F.lpad(hours.cast("string"), 2, "0"), F.lpad(minutes.cast("string"), 2, "0"))
