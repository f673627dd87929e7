"""Network address helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_IPV4 = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"


def ipv4_to_long(ip: Column | str) -> Column:
    """Dotted IPv4 text to its unsigned 32-bit number; null unless four parts 0-255."""
    ip = F.col(ip) if isinstance(ip, str) else ip
    parts = [F.regexp_extract(ip, _IPV4, i).cast("long") for i in range(1, 5)]
    valid = ip.rlike(_IPV4)
    for p in parts:
        valid = valid & (p <= 255)
    number = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(valid, number)


def leading_token(line: Column | str, sep: str = " ") -> Column:
    """Text before the first ``sep`` (the whole text when there is none)."""
    line = F.col(line) if isinstance(line, str) else line
    return F.substring_index(line, sep, 1)
