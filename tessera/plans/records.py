"""Jobs over landed text files (``landed_lines``): traffic, videos, ratings, reviews,
key/value lines, database commands, friend lists and line chunks."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import field, split_fields
from tessera.functions.time import utc_date
from tessera.operators import records as R
from tessera.operators.relational import global_row_number, top_n_per_group
from tessera.session import fresh_dir
from tessera.sources.tables import load


logger = logging.getLogger(__name__)


def _landed(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    return R.landed(load(spark, tables_dir, "landed_lines"), kind)


_FLOW_CTE = r"""
f AS (
  SELECT path, line_no, line,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS fs
  FROM landed_lines WHERE starts_with(path, '/landing/flow/')
),
v AS (
  SELECT path, line_no, line, fs, fs[2] AS phone,
    CASE WHEN regexp_matches(fs[7], '^[0-9]+$') AND length(ltrim(fs[7], '0')) <= 10 AND TRY_CAST(fs[7] AS HUGEINT) < 2147483648 THEN CAST(fs[7] AS BIGINT) END AS c6,
    CASE WHEN regexp_matches(fs[8], '^[0-9]+$') AND length(ltrim(fs[8], '0')) <= 10 AND TRY_CAST(fs[8] AS HUGEINT) < 2147483648 THEN CAST(fs[8] AS BIGINT) END AS c7,
    CASE WHEN regexp_matches(fs[9], '^[0-9]+$') AND length(ltrim(fs[9], '0')) <= 10 AND TRY_CAST(fs[9] AS HUGEINT) < 2147483648 THEN CAST(fs[9] AS BIGINT) END AS c8,
    CASE WHEN regexp_matches(fs[10], '^[0-9]+$') AND length(ltrim(fs[10], '0')) <= 10 AND TRY_CAST(fs[10] AS HUGEINT) < 2147483648 THEN CAST(fs[10] AS BIGINT) END AS c9,
    len(fs) AS n
  FROM f
),
totals AS (
  SELECT phone, CAST(sum(c6) AS BIGINT) AS up_flow, CAST(sum(c7) AS BIGINT) AS down_flow,
         CAST(sum(c8) AS BIGINT) AS up_count_flow, CAST(sum(c9) AS BIGINT) AS down_count_flow
  FROM v WHERE n >= 10 AND c6 IS NOT NULL AND c7 IS NOT NULL AND c8 IS NOT NULL AND c9 IS NOT NULL
  GROUP BY phone
)
"""


def flow_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed traffic records of the landed flow files, with a usability flag."""
    return R.flow_records(_landed(spark, tables_dir, "flow"))


def flow_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-phone sums of the four traffic counters; unusable lines go to a rejects table."""
    return flow_totals_with_rejects(spark, tables_dir, fresh_dir(spark, "flow_rejects"))


FLOW_TOTALS_SQL = "WITH " + _FLOW_CTE + " SELECT * FROM totals"


def flow_totals_with_rejects(spark: SparkSession, tables_dir: str, rejects_path: str) -> DataFrame:
    """Flow totals, writing unusable lines with their path and line number to ``rejects_path``."""
    records = flow_records(spark, tables_dir)
    R.flow_rejects(records).write.mode("errorifexists").parquet(rejects_path)
    return R.flow_totals(records)


def ranked_flow_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow totals ranked by down_flow, then up_count_flow, then phone."""
    totals = R.flow_totals(flow_records(spark, tables_dir))
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranked = global_row_number(totals, [F.col("down_flow"), F.col("up_count_flow"), F.col("phone")], n)
    return ranked.select("rank", "phone", *R.FLOW_MEASURES)


def flow_totals_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranked flow totals, written in rank order and read back.

    The part files, taken by name, hold ranks 1 to n.
    """
    path = fresh_dir(spark, "flow_totals_sorted")
    ranked_flow_totals(spark, tables_dir).orderBy("rank").write.parquet(path)
    return spark.read.parquet(path)


FLOW_TOTALS_SORTED_SQL = (
    "WITH "
    + _FLOW_CTE
    + " SELECT row_number() OVER (ORDER BY down_flow, up_count_flow, phone) AS rank, * FROM totals"
)


def flow_site_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily traffic of each site type: records, phones, bytes and failed requests."""
    fields = split_fields(F.col("line"), "\t")
    millis, status = field(fields, 0), field(fields, 10)
    day = F.when(millis.rlike("^[0-9]{1,13}$"), utc_date(F.timestamp_millis(millis.try_cast("long"))))
    failed = F.coalesce(status.rlike("^0*([4-9][0-9]{2}|[1-9][0-9]{3,})$"), F.lit(False))  # 400 or more
    return flow_records(spark, tables_dir).where("usable").groupBy(day.alias("day"), field(fields, 5).alias("site_type")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("phone").alias("phones"),
        F.sum("up_count_flow").alias("up_bytes"),
        F.sum("down_count_flow").alias("down_bytes"),
        F.count_if(failed).alias("errors"),
    )


FLOW_SITE_USAGE_SQL = (
    "WITH "
    + _FLOW_CTE
    + """ SELECT CASE WHEN regexp_full_match(fs[1], '[0-9]{1,13}') THEN CAST(epoch_ms(TRY_CAST(fs[1] AS BIGINT)) AS DATE) END AS day, fs[6],
  count(*), count(DISTINCT phone), CAST(sum(c8) AS BIGINT), CAST(sum(c9) AS BIGINT),
  count(*) FILTER (regexp_full_match(fs[11], '[0-9]+') AND TRY_CAST(fs[11] AS DOUBLE) >= 400)
FROM v WHERE n >= 10 AND c6 IS NOT NULL AND c7 IS NOT NULL AND c8 IS NOT NULL AND c9 IS NOT NULL GROUP BY 1, 2"""
)


def flow_by_phone_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow totals split into six outputs by phone prefix; returns the outputs read back."""
    totals = R.flow_totals(flow_records(spark, tables_dir)).withColumn("partition", R.phone_prefix_partition(F.col("phone")))
    path = fresh_dir(spark, "flow_by_prefix")
    totals.write.mode("errorifexists").partitionBy("partition").parquet(path)
    back = spark.read.parquet(path)
    return back.select("phone", F.col("partition").cast("int"), *R.FLOW_MEASURES)


FLOW_BY_PHONE_PREFIX_SQL = (
    "WITH "
    + _FLOW_CTE
    + r""" SELECT phone,
  CAST(CASE WHEN starts_with(phone, '135') THEN 0 WHEN starts_with(phone, '136') THEN 1
       WHEN starts_with(phone, '137') THEN 2 WHEN starts_with(phone, '138') THEN 3
       WHEN starts_with(phone, '139') THEN 4 ELSE 5 END AS INTEGER) AS partition,
  up_flow, down_flow, up_count_flow, down_count_flow FROM totals"""
)


def video_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video records cleaned: short lines dropped, category spaces removed, related ids listed."""
    return R.clean_videos(_landed(spark, tables_dir, "videos"))


VIDEO_CLEAN_SQL = r"""
WITH f AS (
  SELECT path, line_no,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS fs
  FROM landed_lines WHERE starts_with(path, '/landing/videos/')
)
SELECT path, line_no, fs[1] AS video_id, fs[2] AS uploader, TRY_CAST(fs[3] AS INTEGER) AS age,
       replace(fs[4], ' ', '') AS category, TRY_CAST(fs[5] AS INTEGER) AS length,
       TRY_CAST(fs[6] AS INTEGER) AS views, TRY_CAST(fs[7] AS DOUBLE) AS rate,
       TRY_CAST(fs[8] AS INTEGER) AS ratings, TRY_CAST(fs[9] AS INTEGER) AS comments,
       fs[10:] AS related
FROM f WHERE len(fs) >= 9
"""


def video_top_by_category(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The most viewed videos of every category, and how many other videos name each as related."""
    videos = video_clean(spark, tables_dir)
    best = F.min(F.struct((-F.col("views").cast("long")).alias("order"), "path", "line_no", "category", "views"))
    once = videos.where("views IS NOT NULL").groupBy("video_id").agg(best.alias("best")).select("video_id", "best.category", "best.views")
    top = top_n_per_group(once, ["category"], [F.desc("views"), F.asc("video_id")], n)
    named = videos.select(F.col("video_id").alias("by"), F.explode("related").alias("video_id")).where("by <> video_id").distinct()
    counts = named.groupBy("video_id").agg(F.count(F.lit(1)).alias("referrers"))
    return top.join(counts, "video_id", "left").fillna(0, ["referrers"]).select("category", "rank", "video_id", "views", "referrers")


VIDEO_TOP_BY_CATEGORY_SQL = f"""
WITH c AS ({VIDEO_CLEAN_SQL}),
o AS (SELECT DISTINCT ON (video_id) * FROM c WHERE views IS NOT NULL ORDER BY video_id, views DESC, path, line_no),
r AS (SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY views DESC, video_id) AS INTEGER) AS rank, video_id, views FROM o),
n AS (SELECT DISTINCT video_id AS named_by, unnest(related) AS video_id FROM c)
SELECT category, rank, video_id, views, (SELECT count(*) FROM n WHERE n.video_id = r.video_id AND named_by <> r.video_id)
FROM r WHERE rank <= 10
"""


def rating_json_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie-rating JSON lines to movie, rate, time_stamp and uid text."""
    return R.parse_ratings(_landed(spark, tables_dir, "ratings"))


def extract_six_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with exactly six tab-separated fields, stored and read back; logs how many were discarded."""
    path = fresh_dir(spark, "six_fields")
    counts = extract_six_fields_counted(spark, tables_dir, path)
    logger.info("%s lines kept, %s discarded", counts["kept"], counts["discarded"])
    return spark.read.parquet(path)


def extract_six_fields_counted(spark: SparkSession, tables_dir: str, out_path: str) -> dict:
    """Write the kept lines and return the kept and discarded counts gathered in the same pass."""
    lines = _landed(spark, tables_dir, "extract")
    _, cond = R.field_count_filter(lines, 6)
    obs = Observation("extract")
    observed = lines.observe(obs, F.count_if(cond).alias("kept"), F.count_if(~cond).alias("discarded"))
    observed.where(cond).select("path", "line_no", "line").write.mode("errorifexists").parquet(out_path)
    return dict(obs.get)


EXTRACT_SIX_FIELDS_SQL = r"""
WITH f AS (
  SELECT path, line_no, line,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS fs
  FROM landed_lines WHERE starts_with(path, '/landing/extract/')
)
SELECT path, line_no, line FROM f WHERE len(fs) = 6
"""


def review_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review lines tagged good or bad by field 9; the job writes one text output per route."""
    routed = R.route_reviews(_landed(spark, tables_dir, "reviews"))
    path = fresh_dir(spark, "reviews")
    routed.select("line", "route").write.mode("errorifexists").partitionBy("route").text(path)
    return routed


REVIEW_ROUTING_SQL = r"""
WITH f AS (
  SELECT path, line_no, line,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS fs
  FROM landed_lines WHERE starts_with(path, '/landing/reviews/')
)
SELECT path, line_no, line, CASE WHEN fs[10] = '0' THEN 'good' ELSE 'bad' END AS route FROM f
"""


def key_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per key, the key being the text before the first ``@|@``."""
    return R.key_value_counts(_landed(spark, tables_dir, "kv"))


KEY_VALUE_COUNTS_SQL = r"""
SELECT CASE WHEN strpos(line, '@|@') > 0 THEN substr(line, 1, strpos(line, '@|@') - 1) ELSE line END AS key,
       count(*) AS lines
FROM landed_lines WHERE starts_with(path, '/landing/kv/') GROUP BY 1
"""


DEFAULT_LOAD_TIME = _dt.datetime(2024, 3, 15, 0, 0, 0, tzinfo=_dt.timezone.utc)


def command_keyword_filter(spark: SparkSession, tables_dir: str, load_time: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Commands without dangerous keywords, stamped with the load time."""
    return R.drop_keywords(_landed(spark, tables_dir, "commands"), load_time=load_time)


COMMAND_KEYWORD_FILTER_SQL = r"""
SELECT path, line_no, line AS content, TIMESTAMP '2024-03-15 00:00:00' AS load_time
FROM landed_lines
WHERE starts_with(path, '/landing/commands/')
  AND NOT contains(line, 'delete') AND NOT contains(line, 'drop') AND NOT contains(line, 'alert')
"""


def friend_inversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each person named as a friend, the sorted users who name them."""
    return R.invert_adjacency(R.parse_friend_lists(_landed(spark, tables_dir, "friends")))


_FRIEND_EDGES = r"""
e AS (
  SELECT DISTINCT substr(line, 1, strpos(line, ':') - 1) AS "user", unnest(string_split(substr(line, strpos(line, ':') + 1), ',')) AS friend
  FROM landed_lines WHERE starts_with(path, '/landing/friends/') AND strpos(line, ':') > 0
),
edges AS (SELECT DISTINCT "user", friend FROM e WHERE friend <> '')
"""

FRIEND_INVERSION_SQL = "WITH " + _FRIEND_EDGES + ' SELECT friend, list_sort(list("user")) AS users FROM edges GROUP BY friend'


def common_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every user pair, the friends both of them name."""
    return R.common_friends(R.parse_friend_lists(_landed(spark, tables_dir, "friends")))


COMMON_FRIENDS_SQL = (
    "WITH "
    + _FRIEND_EDGES
    + r""" SELECT a."user" AS user_a, b."user" AS user_b, list_sort(list(a.friend)) AS friends
FROM edges a JOIN edges b ON a.friend = b.friend AND a."user" < b."user"
GROUP BY 1, 2"""
)


def line_chunks(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Each landed file's lines handed out as chunks of ``n`` consecutive lines."""
    return R.line_chunks(load(spark, tables_dir, "landed_lines"), n)


LINE_CHUNKS_SQL = r"""
SELECT path, (line_no - 1) // 3 AS chunk, list(line ORDER BY line_no) AS lines,
       CAST(sum(len(list_filter(regexp_split_to_array(line, '[, ]'), lambda t: t <> ''))) AS BIGINT) AS words
FROM landed_lines GROUP BY 1, 2
"""


def sequence_file_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key/value lines written as a compressed SequenceFile and read back with its own types."""
    from tessera.sources.files import read_sequence_file, write_sequence_file

    lines = _landed(spark, tables_dir, "kv")
    key, value = R.split_key_value(F.col("line"), "@|@")
    path = fresh_dir(spark, "kv_seq")
    write_sequence_file(lines.select(key.alias("key"), value.alias("value")), path)
    return read_sequence_file(spark, path)


SEQUENCE_FILE_ROUNDTRIP_SQL = r"""
SELECT CASE WHEN strpos(line, '@|@') > 0 THEN substr(line, 1, strpos(line, '@|@') - 1) ELSE line END AS key,
       CASE WHEN strpos(line, '@|@') > 0 THEN substr(line, strpos(line, '@|@') + 3) ELSE '' END AS value
FROM landed_lines WHERE starts_with(path, '/landing/kv/')
"""

FLOW_TOTALS_SCHEMA = "phone string, up_flow bigint, down_flow bigint, up_count_flow bigint, down_count_flow bigint"


def result_export_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow totals written as text, tab-separated pairs, JSON, CSV and Parquet; returns
    the tab-separated output read back."""
    from tessera.sources.files import FORMATS, read_result, write_result

    base = fresh_dir(spark, "flow_exports")
    # Parquet first; the other formats are written from it, not recomputed.
    write_result(flow_totals(spark, tables_dir), f"{base}/parquet", "parquet")
    stored = spark.read.parquet(f"{base}/parquet")
    for fmt in FORMATS:
        if fmt != "parquet":
            write_result(stored, f"{base}/{fmt}", fmt, key="phone")
    return read_result(spark, f"{base}/tsv", "tsv", FLOW_TOTALS_SCHEMA, key="phone")


RESULT_EXPORT_FORMATS_SQL = FLOW_TOTALS_SQL


RATING_JSON_PARSE_SQL = r"""
WITH r AS (
  SELECT path, line_no, line,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok
  FROM landed_lines WHERE starts_with(path, '/landing/ratings/')
)
SELECT path, line_no,
  CASE WHEN ok THEN json_extract_string(line, '$.movie') END AS movie,
  CASE WHEN ok THEN json_extract_string(line, '$.rate') END AS rate,
  CASE WHEN ok THEN json_extract_string(line, '$.timeStamp') END AS time_stamp,
  CASE WHEN ok THEN json_extract_string(line, '$.uid') END AS uid
FROM r
"""
