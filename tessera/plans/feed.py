"""Micro-blog jobs over ``feed_actions``: follow graph, inbox fan-out, timelines, and
word counts of post texts with side counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import split_tokens
from tessera.operators import records as R
from tessera.operators import social as SO
from tessera.session import fresh_dir
from tessera.sources.tables import load
from tessera.streaming.core import stream_table
from tessera.streaming.inbox import maintain_inbox, read_inbox


def actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed requests, once per ``action_id``."""
    return SO.dedupe_requests(load(spark, tables_dir, "feed_actions"))


def feed_follow_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current follow edges; the job stores follow and reverse fan edges together."""
    edges = SO.follow_edges(actions(spark, tables_dir))
    both = edges.select("follower", "followee", "since", F.explode(F.array(F.lit("follow"), F.lit("fan"))).alias("direction"))
    stored = both.select(
        F.when(F.col("direction") == "follow", F.col("follower")).otherwise(F.col("followee")).alias("uid"),
        F.when(F.col("direction") == "follow", F.col("followee")).otherwise(F.col("follower")).alias("other"),
        "since",
        "direction",
    )
    path = fresh_dir(spark, "follow_edges")
    stored.write.mode("errorifexists").partitionBy("direction").parquet(path)
    back = spark.read.parquet(f"{path}/direction=follow")
    return back.select(F.col("uid").alias("follower"), F.col("other").alias("followee"), "since")


_EDGES_CTE = """
a AS (SELECT DISTINCT ON (action_id) * FROM feed_actions),
r AS (SELECT uid AS follower, target_uid AS followee, action, ts, action_id FROM a WHERE action IN ('follow', 'unfollow')),
s AS (SELECT follower, followee, arg_max(action, (ts, action_id)) AS last,
             max(CASE WHEN action = 'unfollow' THEN (ts, action_id) END) AS lu FROM r GROUP BY 1, 2),
edges AS (
  SELECT r.follower, r.followee, min(r.ts) AS since FROM r JOIN s USING (follower, followee)
  WHERE s.last = 'follow' AND r.action = 'follow' AND (s.lu IS NULL OR (r.ts, r.action_id) > s.lu)
  GROUP BY 1, 2
),
posts AS (SELECT uid AS author, action_id AS post_id, ts AS post_ts, content FROM a WHERE action = 'post'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY author ORDER BY post_ts DESC, post_id DESC) AS rank FROM posts)
"""

FEED_FOLLOW_GRAPH_SQL = "WITH " + _EDGES_CTE + " SELECT follower, followee, since FROM edges"


def feed_inbox_fanout(spark: SparkSession, tables_dir: str, cap: int = 1000) -> DataFrame:
    """Every reader's inbox: the newest ``cap`` posts of each author they follow.

    Posts are stored by author, and the inbox is maintained from the stream of requests.
    """
    base = fresh_dir(spark, "inbox")
    maintain_inbox(stream_table(spark, tables_dir, "feed_actions"), f"{base}/out", f"{base}/checkpoint", cap)
    return read_inbox(spark, f"{base}/out")


FEED_INBOX_FANOUT_SQL = (
    "WITH " + _EDGES_CTE + """ SELECT e.follower AS reader, e.followee AS author, p.post_id, p.post_ts
FROM edges e JOIN ranked p ON p.author = e.followee WHERE p.rank <= 1000"""
)


def feed_timeline(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` newest posts of every followed author per reader, ranked, with content."""
    a = actions(spark, tables_dir)
    return SO.timeline(SO.follow_edges(a), SO.posts(a), k)


FEED_TIMELINE_SQL = (
    "WITH " + _EDGES_CTE + """ SELECT e.follower AS reader, e.followee AS author, CAST(p.rank AS INTEGER) AS rank,
  p.post_id, p.post_ts, p.content FROM edges e JOIN ranked p ON p.author = e.followee WHERE p.rank <= 5"""
)


def post_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post requests with their text."""
    return actions(spark, tables_dir).where(F.col("action") == "post").select("action_id", "content")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every comma- or space-separated token of the post texts."""
    return R.word_count(post_texts(spark, tables_dir), "content", ", ")


WORD_COUNT_SQL = """
WITH a AS (SELECT DISTINCT ON (action_id) * FROM feed_actions),
t AS (SELECT unnest(regexp_split_to_array(content, '[, ]')) AS word FROM a WHERE action = 'post' AND content IS NOT NULL)
SELECT word, count(*) AS occurrences FROM t WHERE word <> '' GROUP BY word
"""


def word_count_with_counters(spark: SparkSession, tables_dir: str, out_path: str, term: str = "exception") -> dict:
    """Write the word counts to ``out_path`` and return four counters gathered in the same run:
    posts, tokens, distinct words and posts containing ``term`` in any case."""
    texts = post_texts(spark, tables_dir)
    seen = Observation("posts")
    counted = Observation("words")
    toks = split_tokens("content", ", ")
    observed = texts.observe(
        seen,
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.size(toks)), F.lit(0)).cast("bigint").alias("tokens"),
        F.count_if(F.coalesce(F.lower("content").contains(term.lower()), F.lit(False))).alias("term_lines"),
    )
    words = R.word_count(observed, "content", ", ").observe(counted, F.count(F.lit(1)).alias("distinct_words"))
    words.write.mode("errorifexists").parquet(out_path)
    return {**seen.get, **counted.get}


def job_counters(spark: SparkSession, tables_dir: str, term: str = "exception") -> DataFrame:
    """The word-count job's side counters as one row."""
    c = word_count_with_counters(spark, tables_dir, fresh_dir(spark, "word_counts"), term)
    return spark.createDataFrame(
        [(int(c["lines"]), int(c["tokens"]), int(c["distinct_words"]), int(c["term_lines"]))],
        "lines bigint, tokens bigint, distinct_words bigint, term_lines bigint",
    )


JOB_COUNTERS_SQL = """
WITH a AS (SELECT DISTINCT ON (action_id) * FROM feed_actions WHERE true),
p AS (SELECT * FROM a WHERE action = 'post'),
t AS (SELECT unnest(regexp_split_to_array(content, '[, ]')) AS word FROM p WHERE content IS NOT NULL)
SELECT (SELECT count(*) FROM p) AS lines,
       (SELECT count(*) FROM t WHERE word <> '') AS tokens,
       (SELECT count(DISTINCT word) FROM t WHERE word <> '') AS distinct_words,
       (SELECT count(*) FROM p WHERE contains(lower(content), 'exception')) AS term_lines
"""
