"""Cleaning and summarising delimited text records landed by upstream systems.

Each function takes rows of ``(path, line_no, line)`` (or any frame with a line
column) and returns typed rows; unusable lines are returned separately where the
job keeps them.  Everything is column expressions on the rows, so these jobs are
map-only until their final aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import field, split_fields, split_tokens

INT31 = 2**31


def landed(df: DataFrame, kind: str) -> DataFrame:
    """Rows of landed files of one kind (``/landing/<kind>/...``); pushed to the scan."""
    return df.where(F.col("path").startswith(f"/landing/{kind}/"))


def _small_uint(text: Column) -> Column:
    """A run of ASCII digits read as a long when below 2**31, else null."""
    digits = F.regexp_replace(text, r"^0+(?=\d)", "")
    ok = text.rlike(r"^[0-9]+$") & (F.length(digits) <= 10)
    value = F.when(ok, digits.cast("long"))
    return F.when(value < INT31, value)


FLOW_MEASURES = ["up_flow", "down_flow", "up_count_flow", "down_count_flow"]


def flow_records(lines: DataFrame, measure_fields: Sequence[int] = (6, 7, 8, 9), key_field: int = 1) -> DataFrame:
    """Typed traffic records with a ``usable`` flag (at least 10 fields, clean counters)."""
    f = split_fields(F.col("line"), "\t")
    vals = [_small_uint(field(f, i)) for i in measure_fields]
    usable = (F.size(f) >= 10)
    for v in vals:
        usable = usable & v.isNotNull()
    return lines.select(
        "path",
        "line_no",
        "line",
        field(f, key_field).alias("phone"),
        *[v.alias(n) for v, n in zip(vals, FLOW_MEASURES)],
        F.coalesce(usable, F.lit(False)).alias("usable"),
    )


def flow_totals(records: DataFrame) -> DataFrame:
    """64-bit sums of the four counters per phone over usable records.

    Usability is folded into the aggregate (phones seen only on unusable lines are
    dropped afterwards) so the parse runs once per line rather than once in a pushed
    filter and again in the projection.
    """
    ok = F.col("usable")
    return (
        records.groupBy("phone")
        .agg(F.max(ok).alias("_any"), *[F.sum(F.when(ok, F.col(m))).cast("bigint").alias(m) for m in FLOW_MEASURES])
        .where("_any")
        .drop("_any")
    )


def flow_rejects(records: DataFrame) -> DataFrame:
    """The flow lines that cannot be read, with their path and line number."""
    return records.where(~F.col("usable")).select("path", "line_no", "line")


def phone_prefix_partition(phone: Column, prefixes: Sequence[str] = ("135", "136", "137", "138", "139")) -> Column:
    """Partition index by phone prefix: the i-th prefix gives i, anything else the next."""
    out = F.lit(len(prefixes))
    for i in reversed(range(len(prefixes))):
        out = F.when(phone.startswith(prefixes[i]), F.lit(i)).otherwise(out)
    return out.cast("int")


VIDEO_COLUMNS = [
    ("video_id", "string"),
    ("uploader", "string"),
    ("age", "int"),
    ("category", "string"),
    ("length", "int"),
    ("views", "int"),
    ("rate", "double"),
    ("ratings", "int"),
    ("comments", "int"),
]


def clean_videos(lines: DataFrame) -> DataFrame:
    """Video records of at least 9 tab fields: category without spaces, related ids as a list."""
    f = split_fields(F.col("line"), "\t")
    cols = []
    for i, (name, typ) in enumerate(VIDEO_COLUMNS):
        c = field(f, i)
        if name == "category":
            c = F.replace(c, F.lit(" "), F.lit(""))
        elif typ != "string":
            c = c.try_cast(typ)
        cols.append(c.alias(name))
    related = F.slice(f, 10, F.greatest(F.size(f) - 9, F.lit(0)))
    return lines.where(F.size(f) >= 9).select("path", "line_no", *cols, related.alias("related"))


RATING_SCHEMA = "array<struct<movie: string, rate: string, timeStamp: string, uid: string>>"


_JSON_NUMBER = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"


def json_text_field(line: Column, parsed: Column, key: str) -> Column:
    """A top-level field of a JSON object as text: strings as their text, numbers as
    written in the line (``4.50`` stays ``4.50``), other values as JSON.

    The struct parse decides validity and the value; a number's own text is taken from
    the line when it denotes the same number, since the parser re-renders decimals.
    """
    raw = F.regexp_extract(line, '"' + key + r'"\s*:\s*' + _JSON_NUMBER + r"\s*[,}]", 1)
    same = (raw != "") & (raw.try_cast("double") == parsed[key].try_cast("double"))
    return F.when(F.coalesce(same, F.lit(False)), raw).otherwise(parsed[key])


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Movie-rating JSON objects to four text columns; anything else gives nulls."""
    line = F.col("line")
    # The parser stops after the first value of a line.  Read as an array, a line with more
    # than one object has more than one element, and one with other text after it is invalid.
    braces = F.trim(line, F.lit(" \t\r\n")).rlike(r"(?s)^\{.*\}$")
    strict = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
    parsed = F.from_json(F.concat(F.lit("["), line, F.lit("]")), RATING_SCHEMA, strict)
    r = F.when(braces & (F.size(parsed) == 1), F.get(parsed, 0))
    return lines.select(
        "path",
        "line_no",
        json_text_field(line, r, "movie").alias("movie"),
        json_text_field(line, r, "rate").alias("rate"),
        json_text_field(line, r, "timeStamp").alias("time_stamp"),
        json_text_field(line, r, "uid").alias("uid"),
    )


def field_count_filter(lines: DataFrame, n: int, sep: str = "\t") -> tuple[DataFrame, Column]:
    """Lines with exactly ``n`` fields, and the condition that selects them."""
    cond = F.coalesce(F.size(split_fields(F.col("line"), sep)) == n, F.lit(False))
    return lines.where(cond), cond


def route_reviews(lines: DataFrame, status_field: int = 9, good: str = "0") -> DataFrame:
    """Tag each review line ``good`` when field 9 is exactly ``good``, else ``bad``."""
    f = split_fields(F.col("line"), "\t")
    ok = F.coalesce(field(f, status_field) == good, F.lit(False))
    return lines.select("path", "line_no", "line", F.when(ok, "good").otherwise("bad").alias("route"))


def split_key_value(line: Column, sep: str) -> tuple[Column, Column]:
    """Key before the first ``sep`` (whole line if none) and value after it (empty if none)."""
    pos = F.locate(sep, line)
    key = F.when(pos > 0, F.substring(line, F.lit(1), pos - 1)).otherwise(line)
    value = F.when(pos > 0, F.substring(line, pos + F.lit(len(sep)), F.lit(1 << 30))).otherwise(F.lit(""))
    return key, value


def key_value_counts(lines: DataFrame, sep: str = "@|@") -> DataFrame:
    """Lines per key, the key being the text before the first ``sep`` (the whole line without one)."""
    key, _ = split_key_value(F.col("line"), sep)
    return lines.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("lines"))


DANGEROUS_WORDS = ["delete", "drop", "alert"]


def drop_keywords(lines: DataFrame, words: Sequence[str] = DANGEROUS_WORDS, load_time=None) -> DataFrame:
    """Lines not containing any of ``words`` (case-sensitive), stamped with ``load_time``."""
    bad = F.lit(False)
    for w in words:
        bad = bad | F.col("line").contains(w)
    stamp = F.current_timestamp() if load_time is None else F.lit(load_time).cast("timestamp")
    return lines.where(~bad).select("path", "line_no", F.col("line").alias("content"), stamp.alias("load_time"))


def parse_friend_lists(lines: DataFrame) -> DataFrame:
    """``user:f1,f2`` lines as (user, friend) edges; lines without ``:`` are ignored."""
    pos = F.locate(":", F.col("line"))
    user = F.substring(F.col("line"), F.lit(1), pos - 1)
    rest = F.substring(F.col("line"), pos + 1, F.lit(1 << 30))
    friends = F.filter(F.split(rest, ",", -1), lambda t: t != "")
    return lines.where(pos > 0).select(user.alias("user"), F.explode(friends).alias("friend"))


def invert_adjacency(edges: DataFrame) -> DataFrame:
    """For each friend, the sorted distinct users who name them."""
    return edges.groupBy("friend").agg(F.sort_array(F.collect_set("user")).alias("users"))


def common_friends(edges: DataFrame, block_users: int = 1000) -> DataFrame:
    """For every user pair ``a < b``, the sorted distinct friends both name.

    The users of a friend are dealt into blocks of about ``block_users``, and each pair of
    blocks meets under a join key of its own.  The pairs of a popular friend are many, but
    no task forms more than those of two blocks.
    """
    edges = edges.select("user", "friend").distinct()
    named = edges.groupBy("friend").agg(F.count(F.lit(1)).alias("users")).where("users > 1")
    dealt = edges.join(named.select("friend", F.ceil(F.col("users") / block_users).alias("blocks")), "friend")
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("user"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("friend", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "user")
    a, b = (dealt.withColumnsRenamed({"user": f"user_{side}", "own": f"own_{side}"}) for side in "ab")
    # two users of one block also meet beside every other block; they count where it meets itself
    once = (F.col("low") == F.col("high")) | (F.col("own_a") != F.col("own_b"))
    pairs = a.join(b, ["friend", "low", "high"]).where((F.col("user_a") < F.col("user_b")) & once)
    return pairs.groupBy("user_a", "user_b").agg(F.sort_array(F.collect_list("friend")).alias("friends"))


def line_chunks(lines: DataFrame, n: int = 3) -> DataFrame:
    """Per file, consecutive chunks of ``n`` lines with their texts and word counts."""
    chunk = F.floor((F.col("line_no") - 1) / n).cast("bigint")
    g = lines.select("path", chunk.alias("chunk"), "line_no", "line", F.size(split_tokens("line", ", ")).alias("_w"))
    agg = g.groupBy("path", "chunk").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_l"),
        F.sum("_w").cast("bigint").alias("words"),
    )
    return agg.select("path", "chunk", F.transform("_l", lambda s: s["line"]).alias("lines"), "words")


def word_count(texts: DataFrame, col: str = "content", chars: str = ", ") -> DataFrame:
    """Occurrences of each token (case-sensitive) of ``col`` split on any of ``chars``."""
    return (
        texts.select(F.explode(split_tokens(col, chars)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def phone_digits(phone: Column) -> Column:
    """ASCII digits of a phone number, without a leading country code 86 on 13 digits."""
    d = F.regexp_replace(phone, "[^0-9]", "")
    return F.when((F.length(d) == 13) & d.startswith("86"), F.substring(d, 3, 11)).otherwise(d)


def mask_fields(df: DataFrame, hash_cols: Sequence[str] = (), drop_cols: Sequence[str] = ()) -> DataFrame:
    """Replace ``hash_cols`` with their MD5 hex digests (``<col>_md5``) and remove
    ``drop_cols``; a column named in both is hashed.  No clear value is kept.

    An unsalted digest of a guessable value such as a phone number can be reversed by
    enumeration: use it to join masked data, not to protect it.
    """
    out = []
    for c in df.columns:
        if c in hash_cols:
            out.append(F.md5(F.col(c).cast("string")).alias(f"{c}_md5"))
        elif c not in drop_cols:
            out.append(F.col(c))
    return df.select(*out)
