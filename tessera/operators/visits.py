"""Visits, peak rates and return rates: who came when, and how often.

A busy visitor may hold a large share of all rows.  Rows are therefore grouped by
visitor and stretch of time first, and only these small groups are put in order per visitor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.time import utc_date

STRETCH_SECONDS = 3600


def stretch_of(time: str, seconds: int = STRETCH_SECONDS) -> Column:
    """The number of the stretch of time that a row falls in."""
    return F.floor(F.unix_seconds(time) / seconds)


def sessions(requests: DataFrame, visitor: str, time: str, gap_seconds: int, totals: dict[str, Column], first: Column,
             tie_break: list[str], stretch_seconds: int = STRETCH_SECONDS, stretch: str | None = None) -> DataFrame:
    """Visits of each visitor, parted by more than ``gap_seconds`` of silence.

    ``totals`` names values summed over the rows of a visit; ``first`` is taken from its
    first row by ``time``, then ``tie_break``, as ``entry``.  Visits are found inside
    stretches of time, then joined across the stretches' borders.  Requests that lie
    together by visitor and ``stretch``, a column holding their ``stretch_of``, are not moved for the first step.
    """
    gap_us = gap_seconds * 1_000_000

    def numbered(rows: DataFrame, keys: list[str], start: str, end: str, order: list[str]) -> DataFrame:
        so_far = Window.partitionBy(*keys).orderBy(*order)
        silence = F.unix_micros(start) - F.unix_micros(F.lag(end).over(so_far))
        return rows.withColumn("_new", (silence > gap_us).cast("int")).withColumn("_visit", F.coalesce(F.sum("_new").over(so_far), F.lit(0)))

    ties = [f"_tie_{c}" for c in tie_break]
    rows = requests.select(
        visitor, F.col(time).alias("_at"), (F.col(stretch) if stretch else stretch_of(time, stretch_seconds)).alias("_stretch"),
        *(F.col(c).alias(t) for c, t in zip(tie_break, ties)), first.alias("_entry"), *(c.alias(n) for n, c in totals.items()),
    )
    sums = [F.sum(n).alias(n) for n in totals]
    # Rows without a time are dropped after the numbering: before it, Spark would move this
    # filter to where the rows are read and work out every time twice.
    timed = numbered(rows, [visitor, "_stretch"], "_at", "_at", ["_at"]).where(F.col("_at").isNotNull())
    pieces = timed.groupBy(visitor, "_stretch", "_visit").agg(
        F.min("_at").alias("session_start"), F.max("_at").alias("session_end"), F.min(F.struct("_at", *ties, "_entry"))["_entry"].alias("_entry"), *sums
    ).drop("_visit")
    # no two pieces of a visitor start at the same time, so the start alone tells which is first
    visits = numbered(pieces, [visitor], "session_start", "session_end", ["session_start"]).groupBy(visitor, "_visit").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.min_by("_entry", "session_start").alias("entry"), *sums
    )
    return visits.select(visitor, "session_start", "session_end", *totals, "entry")


def peak_rates(requests: DataFrame, visitor: str, time: str, seconds: int = 60) -> DataFrame:
    """Each visitor's number of rows, and the most in any span of ``seconds``, with its earliest start.

    ``time`` has whole seconds.  A span lies in one or two stretches of its own length,
    so each second is counted in its stretch and in the one before.
    """
    counts = requests.where(F.col(time).isNotNull()).groupBy(visitor, F.unix_seconds(time).alias("_s")).agg(F.count(F.lit(1)).alias("_n"))
    own = F.floor(F.col("_s") / seconds)
    spread = counts.withColumn("_stretch", F.explode(F.array(own, own - 1)))
    span = Window.partitionBy(visitor, "_stretch").orderBy("_s").rangeBetween(0, seconds - 1)
    starts = spread.withColumn("_span", F.sum("_n").over(span)).where(F.col("_stretch") == own)
    best = F.max(F.struct("_span", (-F.col("_s")).alias("_before")))
    found = starts.groupBy(visitor).agg(F.sum("_n").alias("requests"), best.alias("_best"))
    return found.select(visitor, "requests", F.col("_best._span").alias("peak"), F.timestamp_seconds(-F.col("_best._before")).alias("peak_start"))


def daily_retention(events: DataFrame, user: str, time: Column) -> DataFrame:
    """Per first day and days later: how many users first came that day (``users``), and how many of them were there (``active``)."""
    days = events.select(user, utc_date(time).alias("day")).dropna().distinct()
    since = days.withColumn("first_day", F.min("day").over(Window.partitionBy(user)))
    active = since.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("active"))
    # all users of a first day are active on it
    users = F.max(F.when(F.col("days_later") == 0, F.col("active"))).over(Window.partitionBy("first_day"))
    return active.select("first_day", "days_later", users.alias("users"), "active")
