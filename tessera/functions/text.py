"""Text column helpers: field splitting, search tokens, glob patterns, number text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str) -> Column:
    """Split on a literal separator, dropping trailing empty fields.

    This is the field count line-oriented tools expect: an empty line has one empty
    field, a line made only of separators has none, and inner empty fields stay.
    """
    line = _col(line)
    quoted = re.escape(sep)
    if len(sep) == 1:
        trimmed = F.rtrim(line, F.lit(sep))
    else:
        trimmed = F.regexp_replace(line, f"(?:{quoted})+$", "")
    return (
        F.when(line.isNull(), F.lit(None))
        .when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, quoted, -1))
    )


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of an array, or null when the array is shorter."""
    return F.get(fields, F.lit(index))


def split_tokens(text: Column | str, chars: str = ", ") -> Column:
    """Non-empty tokens of ``text`` split on any of ``chars``; null text gives none."""
    cls = "[" + "".join(re.escape(c) for c in chars) + "]"
    parts = F.split(_col(text), cls, -1)
    return F.filter(F.coalesce(parts, F.array().cast("array<string>")), lambda t: t != "")


_HAN_RUN = r"\p{IsHan}+"
_TOKEN_RUN = r"\p{IsHan}+|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def search_tokens(text: Column | str) -> Column:
    """Index tokens of a text, in order of occurrence.

    The text is lower-cased; maximal runs of letters and digits outside the Han
    script are tokens; a Han run of one character is a token and a longer Han run
    gives each overlapping two-character piece.  Everything else separates tokens.
    """
    runs = F.regexp_extract_all(F.lower(_col(text)), F.lit(_TOKEN_RUN), 0)
    pieces = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(f"^{_HAN_RUN}$") & (F.length(r) > 1),
            F.transform(F.sequence(F.lit(1), F.length(r) - 1), lambda i: r.substr(i, F.lit(2))),
        ).otherwise(F.array(r)),
    )
    return F.flatten(pieces)


def glob_regex(pattern: str) -> str:
    """A whole-string regular expression for a glob: ``*`` any run, ``?`` one character."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "(?s)^" + "".join(out) + "$"


def double_text(x: Column | str) -> Column:
    """Shortest plain decimal text of a double that reads back the same, always with a
    fractional part and never with an exponent (20 as ``20.0``, 13.97 as ``13.97``).

    Spark renders doubles with the shortest round-trip digits but switches to
    scientific notation outside [1e-3, 1e7); those are rewritten by moving the point.
    """
    x = _col(x)
    s = x.cast("string")
    mant = F.regexp_extract(s, r"^-?([0-9.]+)[eE]", 1)
    exp = F.regexp_extract(s, r"[eE](-?[0-9]+)$", 1).try_cast("int")
    digits = F.replace(mant, F.lit("."), F.lit(""))
    point = F.when(F.instr(mant, ".") > 0, F.instr(mant, ".") - 1).otherwise(F.length(mant)) + exp
    n = F.length(digits)
    plain = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.lit(1 << 20))))
    )
    plain = F.regexp_replace(plain, r"(\.[0-9]*?)0+$", "$1")
    plain = F.regexp_replace(plain, r"\.$", ".0")
    signed = F.concat(F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit("")), plain)
    return F.when(x.isNull(), F.lit(None)).when(s.rlike("[eE]"), signed).otherwise(s)
