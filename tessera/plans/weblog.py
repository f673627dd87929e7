"""Web-log jobs bound to a folder of tables (``access_lines``, ``ip_ranges``).

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over the tables registered
as views under their names; the tests compare the jobs with them.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import visits
from tessera.operators import weblog as W
from tessera.session import fresh_dir
from tessera.sources.tables import load

logger = logging.getLogger(__name__)

PARSE_CTE = r"""
dedup AS (SELECT DISTINCT ON (server, log_file, line_no) server, log_file, line_no, line FROM access_lines),
m AS (
  SELECT server, log_file, line_no, line,
         regexp_extract(line, '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+) (\S+) (.*)',
           ['ip','client_id','user_id','server_time','method','endpoint','protocol','response_code','content_size','url','browser']) AS g
  FROM dedup
  WHERE regexp_matches(line, '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+) (\S+) (.*)')
),
parsed AS (
  SELECT server, log_file, line_no, g.ip, g.client_id, g.user_id, g.server_time,
         (try_strptime(g.server_time, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC') AS event_time,
         g.method, g.endpoint, g.protocol, TRY_CAST(g.response_code AS INTEGER) AS response_code,
         TRY_CAST(g.content_size AS BIGINT) AS content_size, g.url, g.browser
  FROM m
)
"""

ACCESS_LOG_PARSE_SQL = "WITH " + PARSE_CTE + " SELECT * FROM parsed"


def access_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request rows of the valid, deduplicated log lines.

    The job writes typed rows and rejected lines in one pass, logs both counts,
    and returns the typed rows read back from the written table.
    """
    path = fresh_dir(spark, "access_log")
    counts = W.store_access_log(load(spark, tables_dir, "access_lines"), path)
    logger.info("%s requests stored, %s lines rejected", counts["requests"], counts["rejects"])
    return W.read_stored_requests(spark, path)


def access_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log lines that do not parse, read back from the table they are stored in beside the requests."""
    path = fresh_dir(spark, "access_log")
    W.store_access_log(load(spark, tables_dir, "access_lines"), path)
    return W.read_stored_rejects(spark, path)


ACCESS_LOG_REJECTS_SQL = (
    "WITH " + PARSE_CTE + " SELECT server, log_file, line_no, line FROM dedup ANTI JOIN parsed USING (server, log_file, line_no)"
)


def _parsed(spark: SparkSession, tables_dir: str, together: dict[str, Column] | None = None, order: list[str] | None = None) -> DataFrame:
    """Valid lines, parsed, once per line key."""
    return W.parsed_unique(load(spark, tables_dir, "access_lines"), together, order)


def latest_log_day(lines: DataFrame) -> _dt.date:
    """The latest day named by a log file (``access.YYYY-MM-DD.sNNN.log``)."""
    row = lines.select(F.max(F.substring("log_file", 8, 10)).alias("d")).first()
    return _dt.date.fromisoformat(row["d"])


def day_totals(lines: DataFrame, day: _dt.date) -> DataFrame:
    """The totals that the daily reports of ``day`` are made from."""
    return W.report_totals(W.parsed_unique(lines.where(F.col("log_file").startswith(f"access.{day.isoformat()}."))))


def access_log_daily_report(spark: SparkSession, tables_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """The daily report for the day before ``run_date`` (default: the latest logged day).

    The day's lines are parsed once, into a stored table of totals.  Each of the five
    reports is written to a folder of its own (``report=size`` and so on) and read back.
    """
    lines = load(spark, tables_dir, "access_lines")
    if run_date is None:
        run_date = latest_log_day(lines) + _dt.timedelta(days=1)
    if isinstance(run_date, str):
        run_date = _dt.date.fromisoformat(run_date)
    day = run_date - _dt.timedelta(days=1)
    path = fresh_dir(spark, "daily_report")
    day_totals(lines, day).write.parquet(f"{path}/totals")
    report = W.log_report(spark.read.parquet(f"{path}/totals"), day.isoformat())
    report.write.partitionBy("report").parquet(f"{path}/reports")
    back = spark.read.schema("day date, item string, value double, report string").parquet(f"{path}/reports")
    return back.select("day", "report", "item", "value")


ACCESS_LOG_DAILY_REPORT_SQL = (
    "WITH "
    + PARSE_CTE.replace(
        "FROM access_lines)",
        "FROM access_lines WHERE substr(log_file, 8, 10) = (SELECT max(substr(log_file, 8, 10)) FROM access_lines))",
    )
    + r""",
d AS (SELECT CAST(max(substr(log_file, 8, 10)) AS DATE) AS day FROM access_lines),
rows AS (
  SELECT 'size' AS report, 'avg' AS item, avg(content_size)::DOUBLE AS value FROM parsed HAVING count(*) > 0
  UNION ALL SELECT 'size', 'max', max(content_size)::DOUBLE FROM parsed HAVING count(*) > 0
  UNION ALL SELECT 'size', 'min', min(content_size)::DOUBLE FROM parsed HAVING count(*) > 0
  UNION ALL SELECT 'traffic', 'pv', count(*)::DOUBLE FROM parsed HAVING count(*) > 0
  UNION ALL SELECT 'traffic', 'uv', count(DISTINCT ip)::DOUBLE FROM parsed HAVING count(*) > 0
  UNION ALL SELECT 'code', CAST(response_code AS VARCHAR), count(*)::DOUBLE FROM parsed GROUP BY response_code
  UNION ALL SELECT 'method', method, count(*)::DOUBLE FROM parsed GROUP BY method
  UNION ALL SELECT 'url', url, n::DOUBLE FROM (SELECT url, count(*) AS n FROM parsed GROUP BY url ORDER BY n DESC, url LIMIT 5)
)
SELECT d.day, report, item, value FROM rows, d
"""
)


def access_top_referrers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The five most frequent referrer tokens (token 10 of space-split raw lines)."""
    return W.top_referrers(load(spark, tables_dir, "access_lines"), k)


ACCESS_TOP_REFERRERS_SQL = r"""
WITH t AS (
  SELECT string_split(regexp_replace(line, ' +$', ''), ' ') AS toks, line FROM access_lines
), u AS (
  SELECT CASE WHEN line = '' THEN NULL WHEN len(toks) > 10 THEN toks[11] END AS url FROM t
), c AS (SELECT url, count(*) AS lines FROM u WHERE url IS NOT NULL GROUP BY url)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, url) AS INTEGER) AS rank, url, lines
FROM c ORDER BY lines DESC, url LIMIT 5
"""


def ip_location_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per coordinate pair of the range holding each client address."""
    lines = load(spark, tables_dir, "access_lines")
    addr = lines.select(*W.LINE_KEY, W.client_address(F.col("line")).alias("line"))
    return W.ip_location_visits(W.dedupe_lines(addr).select("line"), load(spark, tables_dir, "ip_ranges"))


IP_NUM = r"""
CASE WHEN regexp_matches(addr, '^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$')
      AND CAST(split_part(addr, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(addr, '.', 2) AS BIGINT) <= 255
      AND CAST(split_part(addr, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(addr, '.', 4) AS BIGINT) <= 255
     THEN CAST(split_part(addr, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(addr, '.', 2) AS BIGINT) * 65536
        + CAST(split_part(addr, '.', 3) AS BIGINT) * 256 + CAST(split_part(addr, '.', 4) AS BIGINT) END
"""

IP_LOCATION_VISITS_SQL = (
    r"""
WITH dedup AS (SELECT DISTINCT ON (server, log_file, line_no) line FROM access_lines),
a AS (SELECT split_part(line, ' ', 1) AS addr FROM dedup),
n AS (SELECT """
    + IP_NUM
    + r""" AS ip FROM a),
l AS (SELECT r.lon, r.lat FROM n LEFT JOIN ip_ranges r ON n.ip BETWEEN r.range_start AND r.range_end)
SELECT CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lon END AS lon,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lat END AS lat,
       count(*) AS visits
FROM l GROUP BY 1, 2
"""
)


def province_daily_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and distinct visitors per UTC day, country and province."""
    return W.province_daily_views(_parsed(spark, tables_dir), load(spark, tables_dir, "ip_ranges"))


PROVINCE_DAILY_VIEWS_SQL = (
    "WITH "
    + PARSE_CTE
    + r""",
a AS (SELECT CAST(event_time AS DATE) AS day, ip AS addr FROM parsed),
n AS (SELECT day, addr, """
    + IP_NUM
    + r""" AS num FROM a)
SELECT day, r.country, r.province, count(*) AS pv, count(DISTINCT addr) AS uv
FROM n LEFT JOIN ip_ranges r ON n.num BETWEEN r.range_start AND r.range_end
GROUP BY 1, 2, 3
"""
)


def approx_daily_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact page views and estimated distinct visitors per UTC day."""
    return W.approx_daily_unique_visitors(_parsed(spark, tables_dir))


def access_log_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store parsed requests partitioned by day then server; read the folder back.

    The read names its schema, so partition values keep their types (a server called
    ``01`` stays text) and a filter on ``day`` or ``server`` prunes folders.
    """
    path = fresh_dir(spark, "requests_by_day")
    W.write_requests_partitioned(_parsed(spark, tables_dir), path)
    back = spark.read.schema(PARTITIONED_REQUESTS_SCHEMA).parquet(path)
    return back.select("server", "log_file", "line_no", "day", "response_code", "content_size")


PARTITIONED_REQUESTS_SCHEMA = (
    "log_file string, line_no bigint, response_code int, content_size bigint, day date, server string"
)


ACCESS_LOG_PARTITIONED_WRITE_SQL = (
    "WITH "
    + PARSE_CTE
    + " SELECT server, log_file, line_no, CAST(event_time AS DATE) AS day, response_code, content_size FROM parsed"
)


def visitor_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each address's visits, parted by half an hour of silence, with requests, bytes and entry page."""
    totals = {"requests": F.lit(1), "bytes": F.col("content_size")}
    requests = _parsed(spark, tables_dir, {"ip": F.col("ip"), "stretch": visits.stretch_of("event_time")}, ["event_time"])
    found = visits.sessions(requests, "ip", "event_time", gap_seconds, totals, F.col("endpoint"), W.LINE_KEY, stretch="stretch")
    return found.withColumnRenamed("entry", "entry_page")


VISITOR_SESSIONS_SQL = (
    "WITH "
    + PARSE_CTE
    + """, t AS (SELECT *, lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) AS before FROM parsed WHERE event_time IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN event_time - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END) OVER (PARTITION BY ip ORDER BY event_time) AS visit FROM t)
SELECT ip, min(event_time), max(event_time), count(*), CAST(sum(content_size) AS BIGINT),
       first(endpoint ORDER BY event_time, server, log_file, line_no)
FROM s GROUP BY ip, visit"""
)


def access_peak_rates(spark: SparkSession, tables_dir: str, seconds: int = 60) -> DataFrame:
    """Every address's busiest minute: its most requests within any sixty seconds."""
    return visits.peak_rates(_parsed(spark, tables_dir), "ip", "event_time", seconds)


ACCESS_PEAK_RATES_SQL = (
    "WITH "
    + PARSE_CTE
    + """, s AS (SELECT ip, event_time, count(*) OVER (PARTITION BY ip ORDER BY event_time
    RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS n,
  count(*) OVER (PARTITION BY ip) AS requests FROM parsed WHERE event_time IS NOT NULL)
SELECT ip, any_value(requests), max(n), arg_min(event_time, (-n, event_time)) FROM s GROUP BY ip"""
)
