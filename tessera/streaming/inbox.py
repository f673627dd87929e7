"""Inboxes of a micro-blog, maintained request by request instead of rebuilt.

Three keyed tables live under one folder: ``posts`` by author, ``pairs`` (the last follow or
unfollow of each reader and author), and ``entries``, which point from a reader to the newest
posts of each author the reader follows.  A micro-batch reads only the folders of the authors
it touches, works out which posts and pairs came or went, and stores only the entries that
change:

- a post reaches every follower, and pushes out the author's oldest post beyond the cap;
- a new follow brings in the author's newest posts;
- an unfollow removes them.

The order in which requests arrive does not matter: the last request of a pair is the one with
the latest time, and a request delivered again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators.social import newest_posts
from tessera.streaming.core import run_available, start_batches
from tessera.streaming.keyed_table import KeyedTable, newest_per_key

POSTS = "author long, post_id long, post_ts timestamp, content string"
PAIRS = "reader long, author long, action string, at struct<ts: timestamp, action_id: long>"
ENTRIES = "reader long, author long, post_id long, post_ts timestamp, gone boolean, changed long"


def posts_table(out: str, merge_every: int = 20) -> KeyedTable:
    """All posts, by author."""
    return KeyedTable(f"{out}/posts", StructType.fromDDL(POSTS), ("author", "post_id"), "post_ts", merge_every, "author")


def pairs_table(out: str, merge_every: int = 20) -> KeyedTable:
    """The last follow or unfollow of each reader and author."""
    return KeyedTable(f"{out}/pairs", StructType.fromDDL(PAIRS), ("reader", "author"), "at", merge_every, "author")


def entries_table(out: str, merge_every: int = 20) -> KeyedTable:
    """Inbox entries, by reader."""
    key = ("reader", "author", "post_id")
    return KeyedTable(f"{out}/entries", StructType.fromDDL(ENTRIES), key, "changed", merge_every, "reader", removed="gone")


def _compare(before: DataFrame, after: DataFrame, key: list[str], *values: str) -> DataFrame:
    """Rows of either frame, with whether they were there ``before`` and are there ``after``."""
    both = before.select(*key, *values, F.lit(True).alias("before"), F.lit(False).alias("after")).unionAll(
        after.select(*key, *values, F.lit(False), F.lit(True))
    )
    return both.groupBy(*key).agg(*(F.max(c).alias(c) for c in (*values, "before", "after")))


def maintain_inbox(requests: DataFrame, out: str, checkpoint: str, cap: int = 1000, merge_every: int = 20) -> None:
    """Apply every available request (``action_id``, ``uid``, ``action``, ``target_uid``, ``content``,
    ``ts``) to the tables under ``out``; requests with a null author reach no inbox."""
    posts, pairs, entries = (t(out, merge_every) for t in (posts_table, pairs_table, entries_table))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = []

        def keep(df: DataFrame) -> DataFrame:
            kept.append(df.persist())
            return df

        try:
            batch = keep(batch)
            posted = batch.where("action = 'post'").select(
                F.col("uid").alias("author"), F.col("action_id").alias("post_id"), F.col("ts").alias("post_ts"), "content")
            asked = batch.where("action IN ('follow', 'unfollow')").select(
                F.col("uid").alias("reader"), F.col("target_uid").alias("author"), "action", F.struct("ts", "action_id").alias("at"))

            touched = keep(posted.select("author").unionAll(asked.select("author")).distinct())
            splits = [r[0] for r in touched.select(posts.split_of("author")).distinct().collect()]  # at most posts.splits
            old_posts = posts.read(spark, batch_id - 1, splits, ["author", "post_id", "post_ts"]).join(touched, "author", "left_semi")
            old_pairs = pairs.read(spark, batch_id - 1, splits).join(touched, "author", "left_semi").select(*pairs.schema.names)

            all_posts = old_posts.unionByName(posted.drop("content")).distinct()
            shown = keep(_compare(newest_posts(old_posts, cap), newest_posts(all_posts, cap), ["author", "post_id"], "post_ts"))
            new_pairs = newest_per_key(old_pairs.unionAll(asked), pairs.key, pairs.order)
            follows = keep(_compare(old_pairs.where("action = 'follow'"), new_pairs.where("action = 'follow'"), ["reader", "author"]))

            # Posts that stay only matter to pairs that changed, so unchanged inboxes are not rebuilt.
            came_or_went = shown.where("before <> after").alias("p").join(follows.alias("f"), "author")
            stayed = shown.where("before AND after").alias("p").join(follows.where("before <> after").alias("f"), "author")
            was, now = (F.col(f"p.{c}") & F.col(f"f.{c}") for c in ("before", "after"))
            parts = [j.where(was != now).select("reader", "author", "post_id", "post_ts", (~now).alias("gone")) for j in (came_or_went, stayed)]
            changes = parts[0].unionAll(parts[1]).withColumn("changed", F.lit(batch_id).cast("long"))

            posts.store(posted, batch_id)
            pairs.store(asked, batch_id)
            entries.store(changes, batch_id)
        finally:
            for df in kept:
                df.unpersist()

    run_available(start_batches(requests, sink, checkpoint, "append"))


def read_inbox(spark: SparkSession, out: str, merge_every: int = 20) -> DataFrame:
    """Every entry: ``reader``, ``author``, ``post_id``, ``post_ts``."""
    return entries_table(out, merge_every).read(spark).select("reader", "author", "post_id", "post_ts")
