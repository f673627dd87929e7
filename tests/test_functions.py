"""Column helpers on small values built here, including awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.net import ipv4_to_long, leading_token
from tessera.functions.text import glob_regex, search_tokens, split_tokens
from tessera.functions.time import floor_ms, parse_utc, utc_date, utc_hhmm


def _one(spark, value, ddl, expr):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_search_tokens(spark):
    # made-up text mixing scripts, case, digits, punctuation and emoji
    text = "Hello, WORLD! straße 42abc 你好世界 x你y 流 🙂niño"
    got = _one(spark, text, "t string", search_tokens("t"))
    assert got == ["hello", "world", "straße", "42abc", "你好", "好世", "世界", "x", "你", "y", "流", "niño"]
    assert _one(spark, None, "t string", search_tokens("t")) is None


def test_split_tokens(spark):
    assert _one(spark, ",a b,,c ", "t string", split_tokens("t", ", ")) == ["a", "b", "c"]
    assert _one(spark, None, "t string", split_tokens("t", ", ")) == []


def test_ipv4(spark):
    cases = {
        "1.2.3.4": 16909060,
        "255.255.255.255": 4294967295,
        "0.0.0.0": 0,
        "256.1.1.1": None,
        "1.2.3": None,
        "-": None,
        "::1": None,
        "01.2.3.4": 16909060,
        "1.2.3.4.5": None,
    }
    for ip, want in cases.items():
        assert _one(spark, ip, "ip string", ipv4_to_long("ip")) == want, ip
    assert _one(spark, "9.9.9.9 - -", "l string", leading_token("l")) == "9.9.9.9"
    assert _one(spark, "nospace", "l string", leading_token("l")) == "nospace"


def test_glob_regex():
    import re

    rx = re.compile(glob_regex("he?l*%_"))
    assert rx.match("hello%_") and rx.match("heyl%_") and not rx.match("hello") and not rx.match("hll%_")


def test_utc_helpers_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        df = spark.createDataFrame([("2024-03-01 23:55:00",)], "s string")
        row = df.select(
            utc_date(parse_utc("s")).alias("d"),
            utc_hhmm(floor_ms(parse_utc("s"), 600_000)).alias("hm"),
            F.unix_millis(parse_utc("s")).alias("ms"),
        ).first()
        assert row["d"] == dt.date(2024, 3, 1) and row["hm"] == "2350"
        assert row["ms"] == int(dt.datetime(2024, 3, 1, 23, 55, tzinfo=dt.timezone.utc).timestamp() * 1000)
        assert df.select(parse_utc(F.lit("2024/03/01 00:00:00")).alias("x")).first()["x"] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
