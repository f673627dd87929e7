"""Ordered per-key event jobs over ``user_events`` and ``sensor_readings``: running
totals, count windows, bursts, IP changes and temperature alarms in batch form, and
event-time windows with watermarks on a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import parse_utc
from tessera.operators import patterns as PT
from tessera.operators import visits
from tessera.session import fresh_dir
from tessera.sources.tables import load
from tessera.streaming.core import stream_table
from tessera.streaming.windows import EventWindows, count_windows, read_counts, read_late

def user_order() -> list[Column]:
    """Per-user event order: event time, then arrival offset."""
    return [F.col("event_ms").asc(), F.col("event_id").asc()]


def user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The login and click stream table."""
    return load(spark, tables_dir, "user_events")


def payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments: ``pay`` events with an amount; resent events count again."""
    return user_events(spark, tables_dir).where((F.col("action") == "pay") & F.col("amount").isNotNull())


_PAY = "pay AS (SELECT * FROM user_events WHERE action = 'pay' AND amount IS NOT NULL)"
_W = "PARTITION BY user_name ORDER BY event_ms, event_id"


def running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's cumulative payment total at every payment, in event-time order."""
    out = PT.running_sum(payments(spark, tables_dir), ["user_name"], user_order(), "amount", "running_amount", "event_ms")
    return out.select("event_id", "user_name", "running_amount")


RUNNING_SUM_SQL = f"WITH {_PAY} SELECT event_id, user_name, sum(amount) OVER ({_W} ROWS UNBOUNDED PRECEDING) AS running_amount FROM pay"


def running_average(spark: SparkSession, tables_dir: str, min_count: int = 2) -> DataFrame:
    """Each user's cumulative mean payment from the ``min_count``-th payment on."""
    out = PT.running_average(payments(spark, tables_dir), ["user_name"], user_order(), "amount", "running_avg", min_count, "event_ms")
    return out.select("event_id", "user_name", "running_avg")


RUNNING_AVERAGE_SQL = (
    f"WITH {_PAY}, r AS (SELECT event_id, user_name, avg(amount) OVER ({_W} ROWS UNBOUNDED PRECEDING) AS running_avg, "
    f"count(*) OVER ({_W} ROWS UNBOUNDED PRECEDING) AS n FROM pay) SELECT event_id, user_name, running_avg FROM r WHERE n >= 2"
)


def running_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's payment history so far as text (``Contains3.0and5.0``)."""
    out = PT.running_concat(payments(spark, tables_dir), ["user_name"], user_order(), "amount", "history",
                            time_col="event_ms")
    return out.select("event_id", "user_name", "history")


def count_window_avg(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Mean amount of every ``n`` consecutive payments per user; an incomplete tail emits nothing."""
    return PT.count_windows(payments(spark, tables_dir), ["user_name"], user_order(), n, [F.avg("amount").alias("avg_amount")],
                            time_col="event_ms")


COUNT_WINDOW_AVG_SQL = f"""
WITH {_PAY}, p AS (SELECT user_name, (row_number() OVER ({_W}) - 1) // 3 AS window_no, amount FROM pay)
SELECT user_name, window_no, avg(amount) AS avg_amount FROM p GROUP BY 1, 2 HAVING count(*) = 3
"""


def buffered_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's events in completed groups of two (event ids in order)."""
    ev = user_events(spark, tables_dir)
    out = PT.count_windows(
        ev, ["user_name"], user_order(), 2,
        [F.array_sort(F.collect_list(F.struct("event_ms", "event_id"))).alias("_b")], window_col="batch_no",
        time_col="event_ms",
    )
    return out.select("user_name", "batch_no", F.transform("_b", lambda s: s["event_id"]).alias("event_ids"))


BUFFERED_PAIRS_SQL = f"""
WITH p AS (SELECT user_name, (row_number() OVER ({_W}) - 1) // 2 AS batch_no, event_ms, event_id FROM user_events)
SELECT user_name, batch_no, list(event_id ORDER BY event_ms, event_id) AS event_ids FROM p GROUP BY 1, 2 HAVING count(*) = 2
"""


def login_bursts(spark: SparkSession, tables_dir: str, n: int = 3, within_ms: int = 30_000) -> DataFrame:
    """Every ``n`` consecutive logins of a user spanning at most ``within_ms``."""
    logins = user_events(spark, tables_dir).where(F.col("action") == "login")
    runs = PT.consecutive_runs(logins, ["user_name"], user_order(), "event_ms", "event_id", n, within_ms, inclusive=True,
                               segment_ms=PT.SEGMENT_MS)
    return runs.select(
        "user_name", F.col("_first_id").alias("first_event_id"), F.col("event_id").alias("last_event_id"),
        F.col("_first_t").alias("first_ms"), F.col("event_ms").alias("last_ms"),
    )


LOGIN_BURSTS_SQL = f"""
WITH l AS (SELECT * FROM user_events WHERE action = 'login'),
r AS (SELECT user_name, lag(event_id, 2) OVER ({_W}) AS first_event_id, event_id AS last_event_id,
             lag(event_ms, 2) OVER ({_W}) AS first_ms, event_ms AS last_ms FROM l)
SELECT * FROM r WHERE first_ms IS NOT NULL AND last_ms - first_ms <= 30000
"""


def ip_change_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with the user's previous IP and whether it changed."""
    ch = PT.value_changes(user_events(spark, tables_dir), ["user_name"], user_order(), "ip", "event_ms", PT.SEGMENT_MS)
    changed = F.coalesce(F.col("prev_ip").isNotNull() & (F.col("prev_ip") != F.col("ip")), F.lit(False))
    return ch.select("event_id", "user_name", "ip", "prev_ip", changed.alias("changed"))


IP_CHANGE_FLAGS_SQL = f"""
WITH c AS (SELECT event_id, user_name, ip, lag(ip) OVER ({_W}) AS prev_ip FROM user_events)
SELECT event_id, user_name, ip, prev_ip, coalesce(prev_ip IS NOT NULL AND prev_ip <> ip, false) AS changed FROM c
"""


def ip_change_within_window(spark: SparkSession, tables_dir: str, within_ms: int = 120_000) -> DataFrame:
    """Events whose IP differs from the user's previous event less than ``within_ms`` earlier."""
    ch = PT.value_changes(user_events(spark, tables_dir), ["user_name"], user_order(), "ip", "event_ms", PT.SEGMENT_MS)
    gap = F.col("event_ms") - F.col("_prev_event_ms")
    out = ch.where((F.col("prev_ip") != F.col("ip")) & (gap < within_ms))
    return out.select("event_id", "user_name", "prev_ip", "ip", gap.alias("gap_ms"))


IP_CHANGE_WITHIN_WINDOW_SQL = f"""
WITH c AS (SELECT event_id, user_name, ip, lag(ip) OVER ({_W}) AS prev_ip, event_ms - lag(event_ms) OVER ({_W}) AS gap_ms
           FROM user_events)
SELECT event_id, user_name, prev_ip, ip, gap_ms FROM c WHERE prev_ip <> ip AND gap_ms < 120000
"""


def _ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def sliding_window_counts(spark: SparkSession, tables_dir: str, size_s: int = 10, slide_s: int = 5) -> DataFrame:
    """Event counts per URL over overlapping event-time windows, with the window bounds."""
    ev = user_events(spark, tables_dir)
    w = F.window(_ts(F.col("event_ms")), f"{size_s} seconds", f"{slide_s} seconds")
    out = ev.groupBy("url", w.alias("w")).agg(F.count(F.lit(1)).alias("events"))
    return out.select("url", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events")


def _sliding_sql(key: str, size_ms: int, slide_ms: int, filt: str = "true", src: str = "user_events") -> str:
    k = size_ms // slide_ms
    return f"""
WITH e AS (SELECT *, event_ms - (event_ms % {slide_ms}) AS last_start FROM {src}),
x AS (SELECT {key}, last_start - i * {slide_ms} AS ws, * EXCLUDE ({key}) FROM e, range(0, {k}) t(i)),
f AS (SELECT * FROM x WHERE ws + {size_ms} > event_ms AND ({filt}))
SELECT {key}, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + {size_ms}) * 1000) AS window_end,
       count(*) AS events FROM f GROUP BY 1, 2, 3
"""


SLIDING_WINDOW_COUNTS_SQL = _sliding_sql("url", 10_000, 5_000)


def count_on_stream(spark: SparkSession, tables_dir: str, windows: EventWindows) -> str:
    """Run the events through ``windows`` per action, as a stream in arrival order (``event_id``),
    and return the folder of its outputs: emitted and open windows, and the late events."""
    base = fresh_dir(spark, "event_windows")
    stream = stream_table(spark, tables_dir, "user_events").select("event_id", "user_name", "action", "event_ms")
    count_windows(stream, ["action"], "event_ms", "event_id", windows, f"{base}/out", f"{base}/checkpoint")
    return f"{base}/out"


_WM_SQL = """
wm AS (SELECT *, max(event_ms) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS watermark_ms
       FROM user_events)
"""


def watermarked_window_counts(spark: SparkSession, tables_dir: str, size_s: int = 10, slide_s: int = 5,
                              delay_s: int = 10) -> DataFrame:
    """Window counts where an event only counts in windows still open on its arrival.

    Each window is emitted once, when the watermark passes its end; those still open when the
    input ends are returned as they stand.
    """
    windows = EventWindows(size_s * 1000, slide_s * 1000, delay_s * 1000)
    return read_counts(spark, count_on_stream(spark, tables_dir, windows), ["action"], windows)


WATERMARKED_WINDOW_COUNTS_SQL = (
    "WITH " + _WM_SQL + ", "
    + _sliding_sql("action", 10_000, 5_000, "watermark_ms IS NULL OR ws + 10000 > watermark_ms", "wm").strip()[5:]
)


def allowed_lateness_windows(spark: SparkSession, tables_dir: str, size_s: int = 3, delay_s: int = 10,
                             grace_s: int = 2) -> DataFrame:
    """Tumbling windows that accept events until ``grace`` past their end (by watermark).

    Every event accepted after the end emits the window's count again; the last one is returned.
    """
    windows = EventWindows(size_s * 1000, size_s * 1000, delay_s * 1000, grace_s * 1000)
    return read_counts(spark, count_on_stream(spark, tables_dir, windows), ["action"], windows)


ALLOWED_LATENESS_WINDOWS_SQL = (
    "WITH " + _WM_SQL + """, x AS (SELECT action, event_ms - (event_ms % 3000) AS ws, watermark_ms FROM wm)
SELECT action, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end, count(*) AS events
FROM x WHERE watermark_ms IS NULL OR ws + 3000 + 2000 > watermark_ms GROUP BY 1, 2, 3"""
)


def late_event_outputs(spark: SparkSession, tables_dir: str, size_s: int = 3, delay_s: int = 10) -> tuple[DataFrame, DataFrame]:
    """Both outputs of one run: counts per action and window of the events that were not late,
    and the late events, whose window had already closed when they arrived."""
    windows = EventWindows(size_s * 1000, size_s * 1000, delay_s * 1000)
    out = count_on_stream(spark, tables_dir, windows)
    late = read_late(spark, out).select("event_id", "user_name", "action", "event_ms", "window_start")
    return read_counts(spark, out, ["action"], windows), late


def late_event_side_output(spark: SparkSession, tables_dir: str, size_s: int = 3, delay_s: int = 10) -> DataFrame:
    """The side output of ``late_event_outputs``: events whose window had already closed."""
    return late_event_outputs(spark, tables_dir, size_s, delay_s)[1]


LATE_EVENT_SIDE_OUTPUT_SQL = (
    "WITH " + _WM_SQL + """ SELECT event_id, user_name, action, event_ms, make_timestamp((event_ms - event_ms % 3000) * 1000) AS window_start
FROM wm WHERE event_ms - event_ms % 3000 + 3000 <= watermark_ms"""
)


def late_event_main_output(spark: SparkSession, tables_dir: str, size_s: int = 3, delay_s: int = 10) -> DataFrame:
    """The main output of ``late_event_outputs``: per (action, window) counts of on-time events."""
    return late_event_outputs(spark, tables_dir, size_s, delay_s)[0]


LATE_EVENT_MAIN_OUTPUT_SQL = (
    "WITH " + _WM_SQL + """, x AS (SELECT action, event_ms - (event_ms % 3000) AS ws, watermark_ms FROM wm)
SELECT action, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end, count(*) AS events
FROM x WHERE watermark_ms IS NULL OR ws + 3000 > watermark_ms GROUP BY 1, 2, 3"""
)


# --- sensors ------------------------------------------------------------------------

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def valid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose trimmed temperature is a finite decimal and whose time parses."""
    r = load(spark, tables_dir, "sensor_readings")
    t = F.regexp_replace(F.col("temperature"), r"^\s+|\s+$", "")
    ts = parse_utc("reading_time")
    return (
        r.select("sensor_mac", "device_mac", t.alias("_t"), ts.alias("ts"), "reading_time", "dampness", "pressure")
        .where(F.col("_t").rlike(_DECIMAL) & F.col("ts").isNotNull())
        .withColumn("temp", F.col("_t").cast("double"))
        .drop("_t")
    )


_VALID_SQL = r"""
v AS (
  SELECT sensor_mac, CAST(trim(temperature, E' \t\n\r') AS DOUBLE) AS temp,
         try_strptime(reading_time, '%Y-%m-%d %H:%M:%S') AS ts
  FROM sensor_readings
  WHERE regexp_full_match(trim(temperature, E' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(reading_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(reading_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
"""


def tumbling_window_sums(spark: SparkSession, tables_dir: str, size_s: int = 5) -> DataFrame:
    """Per-sensor count and sum of valid temperatures in tumbling event-time windows."""
    r = valid_readings(spark, tables_dir)
    out = r.groupBy("sensor_mac", F.window("ts", f"{size_s} seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("temp").alias("temp_sum")
    )
    return out.select("sensor_mac", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings", "temp_sum")


TUMBLING_WINDOW_SUMS_SQL = (
    "WITH " + _VALID_SQL + """, b AS (SELECT sensor_mac, epoch_ms(ts) - epoch_ms(ts) % 5000 AS ws, temp FROM v)
SELECT sensor_mac, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*) AS readings, sum(temp) AS temp_sum FROM b GROUP BY 1, 2, 3"""
)

def sensor_order() -> list[Column]:
    """Per-sensor reading order: reading time, then temperature."""
    return [F.col("ts").asc(), F.col("temp").asc()]


def count_window_max(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Maximum temperature of every ``n`` consecutive valid readings per sensor."""
    r = valid_readings(spark, tables_dir).withColumn("_ms", F.unix_millis("ts"))
    return PT.count_windows(r, ["sensor_mac"], sensor_order(), n, [F.max("temp").alias("max_temp")], time_col="_ms")


COUNT_WINDOW_MAX_SQL = (
    "WITH " + _VALID_SQL + """, p AS (SELECT sensor_mac, (row_number() OVER (PARTITION BY sensor_mac ORDER BY ts, temp) - 1) // 5 AS window_no, temp FROM v)
SELECT sensor_mac, window_no, max(temp) AS max_temp FROM p GROUP BY 1, 2 HAVING count(*) = 5"""
)


def temperature_breaches(spark: SparkSession, tables_dir: str, threshold: float = 40.0, within_s: int = 180) -> DataFrame:
    """Breaches (>= threshold) closing at least one three-breach combination, with the count."""
    b = valid_readings(spark, tables_dir).where(F.col("temp") >= threshold)
    out = PT.breach_combinations(b, ["sensor_mac"], sensor_order(), F.unix_millis("ts"), within_s * 1000, PT.SEGMENT_MS)
    return out.where(F.col("matches") > 0).select(
        "sensor_mac", F.col("ts").alias("reading_time"), F.col("temp").alias("temperature"), "matches"
    )


TEMPERATURE_BREACHES_SQL = (
    "WITH " + _VALID_SQL + """, b AS (SELECT sensor_mac, ts, temp, epoch_ms(ts) AS t,
  row_number() OVER (PARTITION BY sensor_mac ORDER BY ts, temp) AS i FROM v WHERE temp >= 40),
m AS (SELECT sensor_mac, ts, temp, i - min(i) OVER (PARTITION BY sensor_mac ORDER BY t RANGE BETWEEN 179999 PRECEDING AND CURRENT ROW) AS m FROM b)
SELECT sensor_mac, ts AS reading_time, temp AS temperature, CAST(m * (m - 1) / 2 AS BIGINT) AS matches FROM m WHERE m >= 2"""
)


RUNNING_CONCAT_SQL = f"""
WITH {_PAY} SELECT event_id, user_name,
  'Contains' || string_agg(CAST(amount AS VARCHAR), 'and') OVER ({_W} ROWS UNBOUNDED PRECEDING) AS history FROM pay
"""


def user_daily_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the users who first came on a day are back on each later day."""
    return visits.daily_retention(user_events(spark, tables_dir), "user_name", F.timestamp_millis("event_ms"))


USER_DAILY_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_name, CAST(epoch_ms(event_ms) AS DATE) AS day FROM user_events WHERE user_name IS NOT NULL AND event_ms IS NOT NULL),
f AS (SELECT user_name, min(day) AS first_day FROM d GROUP BY 1),
u AS (SELECT first_day, count(*) AS users FROM f GROUP BY 1)
SELECT first_day, day - first_day AS days_later, any_value(users), count(*) FROM d JOIN f USING (user_name) JOIN u USING (first_day) GROUP BY 1, 2
"""
