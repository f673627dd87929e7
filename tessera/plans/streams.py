"""Streaming jobs bound to the tables: each table is read as a stream of its files,
run to the end of what is available, and the result is read back from its sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import weblog as W
from tessera.plans.weblog import IP_NUM as WEBLOG_IP_NUM
from tessera.plans.weblog import PARSE_CTE as WEBLOG_PARSE_CTE
from tessera.session import fresh_dir
from tessera.sources.tables import load
from tessera.streaming import jobs as J
from tessera.streaming.core import stream_table
from tessera.streaming.keyed_table import KeyedTable, upsert


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative events per user name over the event stream."""
    out, ckpt = _dirs(spark, "running_counts")
    J.running_counts(stream_table(spark, tables_dir, "user_events"), ["user_name"], out, ckpt)
    return J.read_running_counts(spark, out, ["user_name"])


STREAM_RUNNING_COUNTS_SQL = "SELECT user_name, count(*) AS events FROM user_events GROUP BY user_name"


def stream_window_counts(spark: SparkSession, tables_dir: str, size_s: int = 10, slide_s: int = 5, delay_s: int = 86_400) -> DataFrame:
    """Events per URL over overlapping event-time windows, kept up to date by the stream.

    A window takes events until the watermark, ``delay_s`` behind the newest event of
    earlier micro-batches, passes its end.
    """
    out, ckpt = _dirs(spark, "window_counts")
    J.window_counts_stream(stream_table(spark, tables_dir, "user_events"), "url", "event_ms", size_s, slide_s, delay_s, out, ckpt)
    return J.read_window_counts(spark, out, "url")


PAYMENT_FILTER = """
SELECT event_id, user_name, amount, event_ms FROM {events}
WHERE action = 'pay' AND amount > 100
"""


def stream_sql_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments above 100 selected by SQL over the stream, appended as they match."""
    out, ckpt = _dirs(spark, "sql_filter")
    J.sql_filter(spark, stream_table(spark, tables_dir, "user_events"), PAYMENT_FILTER, out, ckpt)
    return spark.read.parquet(out)


STREAM_SQL_FILTER_SQL = "SELECT event_id, user_name, amount, event_ms FROM user_events WHERE action = 'pay' AND amount > 100"


def stream_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's row with the highest event id, kept as a keyed table by the stream."""
    out, ckpt = _dirs(spark, "upsert_latest")
    s = stream_table(spark, tables_dir, "user_events").select("user_name", "event_id", "ip", "action", "event_ms")
    table = KeyedTable(out, s.schema, ("user_name",), "event_id")
    upsert(s, table, ckpt)
    return table.read(spark)


STREAM_UPSERT_LATEST_SQL = """
SELECT user_name, max(event_id) AS event_id, arg_max(ip, event_id) AS ip, arg_max(action, event_id) AS action,
       arg_max(event_ms, event_id) AS event_ms FROM user_events GROUP BY user_name
"""


def access_log_bucketed_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid log lines landed under day and ten-minute slot folders; returns the manifest."""
    out, ckpt = _dirs(spark, "bucketed_lines")
    J.bucketed_landing(stream_table(spark, tables_dir, "access_lines"), out, ckpt)
    m = spark.read.parquet(f"{out}/manifest")
    return m.select(*W.LINE_KEY, "bucket_day", "bucket_slot", "line")


def stream_city_hourly_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per UTC hour and located city from the raw log stream."""
    out, ckpt = _dirs(spark, "city_hourly")
    J.city_hourly_views(stream_table(spark, tables_dir, "access_lines"), load(spark, tables_dir, "ip_ranges"), out, ckpt)
    key = ["hour_start", "country", "province", "city"]
    return J.total_per_key(spark.read.parquet(out), key, "views")


BLACKLIST = ["?", "!"]


def blacklist_word_counts(spark: SparkSession, tables_dir: str, blacklist: Sequence[str] = tuple(BLACKLIST)) -> DataFrame:
    """Word counts of the post stream without blacklisted words."""
    out, ckpt = _dirs(spark, "blacklist_words")
    posts = stream_table(spark, tables_dir, "feed_actions").where(F.col("action") == "post")
    bl = spark.createDataFrame([(w,) for w in blacklist], "word string")
    J.word_counts_excluding(posts, bl, out, ckpt)
    return J.total_per_key(spark.read.parquet(out), ["word"], "occurrences")


BLACKLIST_WORD_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT ON (action_id) * FROM feed_actions),
t AS (SELECT unnest(regexp_split_to_array(content, '[, ]')) AS word FROM a WHERE action = 'post' AND content IS NOT NULL)
SELECT word, count(*) AS occurrences FROM t WHERE word <> '' AND word NOT IN ('?', '!') GROUP BY word
"""


def stream_batch_word_counts(spark: SparkSession, tables_dir: str, max_files: int = 1) -> DataFrame:
    """Word counts of each micro-batch of post texts, one set of rows per batch."""
    out, ckpt = _dirs(spark, "batch_words")
    posts = stream_table(spark, tables_dir, "feed_actions", max_files).where(F.col("action") == "post")
    J.batch_word_counts(posts, out, ckpt)
    return spark.read.parquet(out).select("batch_id", "word", "occurrences")


def topic_publish(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """User events published as keyed messages to a file-backed topic; returns the topic."""
    ev = stream_table(spark, tables_dir, "user_events")
    msgs = J.to_messages(ev, "user_name", ["event_id", "user_name", "ip", "url", "action", "event_ms"], "event_id", n)
    topic, ckpt = _dirs(spark, "topic")
    J.publish_files(msgs, topic, ckpt)
    return spark.read.parquet(topic).select("message_id", "key", "value", F.col("partition").cast("int"))


TOPIC_PUBLISH_VALUE_SQL = """
SELECT event_id AS message_id, user_name AS key,
       concat_ws(',', CAST(event_id AS VARCHAR), user_name, ip, url, action, CAST(event_ms AS VARCHAR)) AS value
FROM user_events
"""


ACCESS_LOG_BUCKETED_SINK_SQL = (
    "WITH "
    + WEBLOG_PARSE_CTE
    + """ SELECT p.server, p.log_file, p.line_no,
  strftime(time_bucket(INTERVAL 10 MINUTE, p.event_time), '%Y-%m-%d') AS bucket_day,
  strftime(time_bucket(INTERVAL 10 MINUTE, p.event_time), '%H%M') AS bucket_slot, d.line
FROM parsed p JOIN dedup d USING (server, log_file, line_no)"""
)

STREAM_CITY_HOURLY_VIEWS_SQL = (
    "WITH "
    + WEBLOG_PARSE_CTE
    + """, n AS (SELECT date_trunc('hour', event_time) AS hour_start, """
    + WEBLOG_IP_NUM.replace("addr", "ip")
    + """ AS num FROM parsed)
SELECT hour_start, r.country, r.province, r.city, count(*) AS views
FROM n LEFT JOIN ip_ranges r ON n.num BETWEEN r.range_start AND r.range_end GROUP BY 1, 2, 3, 4"""
)
