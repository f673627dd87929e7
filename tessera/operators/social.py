"""Follow graph and feed computations over a table of follow, unfollow and post requests.

Requests are applied set-at-a-time: the current follow edges come from each pair's
request history, and inboxes and timelines are joins of edges with each author's
newest posts, trimmed per author before the fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import top_n_per_group


def dedupe_requests(actions: DataFrame) -> DataFrame:
    """Requests delivered twice share ``action_id``; keep one."""
    return actions.dropDuplicates(["action_id"])


def follow_edges(actions: DataFrame) -> DataFrame:
    """Current edges ``(follower, followee, since)`` after replaying follow requests.

    An edge exists when the pair's last request (by ts, then action_id) is a follow;
    ``since`` is the first follow after the pair's last unfollow.  Both aggregates are
    partial aggregations per pair, so a pair with a very long history is combined
    map-side.
    """
    req = actions.where(F.col("action").isin("follow", "unfollow")).select(
        F.col("uid").alias("follower"), F.col("target_uid").alias("followee"), "action", "ts", "action_id"
    )
    order = F.struct("ts", "action_id")
    state = req.groupBy("follower", "followee").agg(
        F.max_by("action", order).alias("last"),
        F.max(F.when(F.col("action") == "unfollow", order)).alias("last_unfollow"),
    )
    live = state.where(F.col("last") == "follow")
    follows = req.where(F.col("action") == "follow").select("follower", "followee", "ts", order.alias("o"))
    since = (
        follows.join(live, ["follower", "followee"])
        .where(F.col("last_unfollow").isNull() | (F.col("o") > F.col("last_unfollow")))
        .groupBy("follower", "followee")
        .agg(F.min("ts").alias("since"))
    )
    return since


def posts(actions: DataFrame) -> DataFrame:
    """Post requests as ``(author, post_id, post_ts, content)``."""
    return actions.where(F.col("action") == "post").select(
        F.col("uid").alias("author"), F.col("action_id").alias("post_id"), F.col("ts").alias("post_ts"), "content"
    )


def newest_posts(p: DataFrame, k: int) -> DataFrame:
    """Each author's ``k`` newest posts (by time, then post id), numbered from 1."""
    return top_n_per_group(p, ["author"], [F.col("post_ts").desc(), F.col("post_id").desc()], k)


def inbox(edges: DataFrame, p: DataFrame, cap: int = 1000) -> DataFrame:
    """Every reader's inbox: the newest ``cap`` posts of each author they follow.

    The cap depends only on the author, so posts are trimmed per author first and
    only then fanned out to followers; a popular author ships at most ``cap`` posts
    into a join that adaptive execution splits across tasks.
    """
    top = newest_posts(p, cap).select("author", "post_id", "post_ts")
    e = edges.select(F.col("follower").alias("reader"), F.col("followee").alias("author"))
    return e.join(top, "author").select("reader", "author", "post_id", "post_ts")


def timeline(edges: DataFrame, p: DataFrame, k: int = 5) -> DataFrame:
    """For each reader and followed author, the ``k`` newest posts with their content."""
    top = newest_posts(p, k).select("author", "rank", "post_id", "post_ts", "content")
    e = edges.select(F.col("follower").alias("reader"), F.col("followee").alias("author"))
    return e.join(top, "author").select("reader", "author", "rank", "post_id", "post_ts", "content")
