"""Web access-log jobs: parsing, daily reports, referrers and IP geolocation.

Lines follow the combined log format.  Everything is column expressions, so the
parse stays inside whole-stage code generation and filters on ``log_file`` reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tessera.functions.net import ipv4_to_long, leading_token
from tessera.functions.text import split_fields
from tessera.functions.time import parse_with_offset, utc_date
from tessera.operators.lookup import locate_ranges

# The access-log pattern: eleven groups, anchored at the start of the line.
ACCESS_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+) (\S+) (.*)'
)
ACCESS_LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
LINE_KEY = ["server", "log_file", "line_no"]

_GROUPS = [
    "ip",
    "client_id",
    "user_id",
    "server_time",
    "method",
    "endpoint",
    "protocol",
    "response_code",
    "content_size",
    "url",
    "browser",
]


def dedupe_lines(lines: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Drop rows shipped twice: copies share the line key and are identical."""
    return lines.dropDuplicates(key or LINE_KEY)


def parsed_unique(lines: DataFrame, together: dict[str, Column] | None = None, order: list[str] | None = None) -> DataFrame:
    """Valid lines parsed, once per line key.

    Copies of a line are identical, so lines are parsed where they are read, and only the
    parsed columns that a job uses cross the shuffle that drops the copies.

    ``together`` names values of a parsed line, which are added as columns.  Copies agree on
    them too, so lines are then dealt by these values instead of by key, and sorted by them
    and ``order``: a job that groups by them next needs no further shuffle or sort.
    Copies meet only after that shuffle, which suits lines shipped a few times; all copies of
    one line go to one task.
    """
    parsed = parse_access_log(lines)
    if not together:
        return dedupe_lines(parsed)
    dealt = parsed.withColumns(together).repartition(*together)
    rest = [c for c in dealt.columns if c not in LINE_KEY]
    # With the line key as one column, the copies are dropped in the order of the columns named here.
    keyed = dealt.select(F.struct(*LINE_KEY).alias("_key"), *rest)
    return dedupe_lines(keyed, [*together, *(order or []), "_key"]).select("_key.*", *rest)


def is_valid_line(line: Column) -> Column:
    """Whether a line matches the access-log pattern from its start (null is false)."""
    return F.coalesce(line.rlike(ACCESS_LOG_PATTERN), F.lit(False))


# Joins the eleven groups in one regex pass; a control-character run that does not
# occur in log text.
_JOIN = "\u0000\u0001\u0002"


def line_parts(line: Column) -> Column:
    """The groups of a matching line as an array, from a single regex pass.

    The anchored pattern is replaced by its groups joined with ``_JOIN`` and split.
    Store it as a column of its own before ``parsed_columns`` reads it: every field takes
    its part from there, and Spark would otherwise run the regex again for each of them.
    """
    joined = F.regexp_replace(line, ACCESS_LOG_PATTERN, _JOIN.join(f"${i}" for i in range(1, 12)) + _JOIN)
    return F.split(joined, _JOIN, -1)


def _groups(line: Column, parts: Column) -> dict[str, Column]:
    """The eleven groups of a matching line from its ``line_parts``.

    Should a group itself contain ``_JOIN`` the split count is off, and that line
    falls back to one extraction per group, so the result is always exact.
    """
    fast = F.size(parts) == 12
    return {
        name: F.when(fast, F.get(parts, F.lit(i))).otherwise(F.regexp_extract(line, ACCESS_LOG_PATTERN, i + 1))
        for i, name in enumerate(_GROUPS)
    }


def parsed_columns(line: Column, parts: Column) -> list[Column]:
    """The eleven typed fields of a log line plus ``event_time``, from the line and its ``line_parts``."""
    g = _groups(line, parts)
    cols = []
    for name in _GROUPS:
        c = g[name]
        if name == "response_code":
            c = c.try_cast("int")
        elif name == "content_size":
            c = c.try_cast("bigint")
        cols.append(c.alias(name))
        if name == "server_time":
            cols.append(parse_with_offset(g["server_time"], ACCESS_LOG_TIME_FORMAT).alias("event_time"))
    return cols


def parse_access_log(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Typed request rows of the lines that match the log pattern.

    ``keep`` names input columns carried through (default: the line key).  Works on
    tables and streams alike.
    """
    keep = LINE_KEY if keep is None else keep
    line = F.col(line_col)
    split = lines.where(is_valid_line(line)).withColumn("_parts", line_parts(line))
    return split.select(*keep, *parsed_columns(line, F.col("_parts")))


def access_log_rejects(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """The lines that do not match the log pattern, with their key."""
    keep = LINE_KEY if keep is None else keep
    return lines.where(~is_valid_line(F.col(line_col))).select(*keep, line_col)


def report_totals(parsed: DataFrame) -> DataFrame:
    """What the daily reports need of one day's parsed lines, in one table.

    One grouping-sets aggregate computes it from a single scan and a single shuffle: the global size statistics and page views, and counts per response code,
    per method, per referrer and per client address.  The per-address rows only count
    distinct visitors, so a crawler that sends a tenth of all lines is one row after
    the map-side partial aggregation.
    """
    return parsed.groupingSets(
        [[], ["response_code"], ["method"], ["url"], ["ip"]],
        "response_code",
        "method",
        "url",
        "ip",
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.avg("content_size").alias("avg_size"),
        F.max("content_size").alias("max_size"),
        F.min("content_size").alias("min_size"),
    )


def log_report(agg: DataFrame, day) -> DataFrame:
    """The five daily reports, as (day, report, item, value), from stored ``report_totals``."""
    # grouping_id bits follow the column order (response_code, method, url, ip): a set
    # bit means the column is aggregated away.
    total = agg.where(F.col("gid") == 15)
    by_code = agg.where(F.col("gid") == 7)
    by_method = agg.where(F.col("gid") == 11)
    by_url = agg.where(F.col("gid") == 13)
    by_ip = agg.where(F.col("gid") == 14)

    d = F.lit(day).cast("date")
    size = total.select(
        F.explode(
            F.array(
                F.struct(F.lit("avg").alias("item"), F.col("avg_size").cast("double").alias("value")),
                F.struct(F.lit("max").alias("item"), F.col("max_size").cast("double").alias("value")),
                F.struct(F.lit("min").alias("item"), F.col("min_size").cast("double").alias("value")),
            )
        ).alias("r")
    ).select(F.lit("size").alias("report"), "r.item", "r.value")
    pv = total.select(F.lit("traffic").alias("report"), F.lit("pv").alias("item"), F.col("n").cast("double").alias("value"))
    uv = (
        by_ip.agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 0)
        .select(F.lit("traffic").alias("report"), F.lit("uv").alias("item"), F.col("n").cast("double").alias("value"))
    )
    code = by_code.select(
        F.lit("code").alias("report"), F.col("response_code").cast("string").alias("item"), F.col("n").cast("double").alias("value")
    )
    method = by_method.select(F.lit("method").alias("report"), F.col("method").alias("item"), F.col("n").cast("double").alias("value"))
    url = (
        by_url.orderBy(F.col("n").desc(), F.col("url").asc())
        .limit(5)
        .select(F.lit("url").alias("report"), F.col("url").alias("item"), F.col("n").cast("double").alias("value"))
    )
    out = size.unionByName(pv).unionByName(uv).unionByName(code).unionByName(method).unionByName(url)
    return out.select(d.alias("day"), "report", "item", "value")


def referrer_token(line: Column, position: int = 10) -> Column:
    """Token ``position`` of a line split on single spaces (trailing empty tokens
    dropped), or null when the line has too few tokens."""
    toks = split_fields(line, " ")
    return F.when(F.size(toks) > position, F.get(toks, F.lit(position)))


def top_referrers(lines: DataFrame, k: int = 5, line_col: str = "line") -> DataFrame:
    """The ``k`` most frequent referrer tokens with their line counts, ranked 1..k.

    Lines without the token form one null group that is dropped after the
    aggregate, so the split runs once per line.
    """
    counts = (
        lines.groupBy(referrer_token(F.col(line_col)).alias("url"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("url").isNotNull())
    )
    top = counts.orderBy(F.col("lines").desc(), F.col("url").asc()).limit(k)
    # k rows at most: the rank is numbered over the already-limited result.
    w = Window.orderBy(F.col("lines").desc(), F.col("url").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "url", "lines")


def client_address(line: Column) -> Column:
    """The client address of a raw log line: the text before the first space."""
    return leading_token(line, " ")


def ip_location_visits(lines: DataFrame, ranges: DataFrame, line_col: str = "line") -> DataFrame:
    """Visits per (lon, lat) of the range holding each line's client address.

    Lines are first counted per address text (map-side combined, so a hot address is
    one row), then the distinct addresses are located, then the counts summed per
    coordinate pair.  Unlocated visits and ranges without coordinates share the
    (null, null) row, so the counts add up to the number of lines.
    """
    per_ip = (
        lines.select(client_address(F.col(line_col)).alias("addr"))
        .groupBy("addr")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("ip_num", ipv4_to_long("addr"))
    )
    located = locate_ranges(per_ip, "ip_num", ranges.select("range_start", "range_end", "lon", "lat"))
    both = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    return located.groupBy(
        F.when(both, F.col("lon")).alias("lon"), F.when(both, F.col("lat")).alias("lat")
    ).agg(F.sum("n").cast("bigint").alias("visits"))


def province_daily_views(parsed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Page views and distinct visitors per UTC day, country and province."""
    per_ip = (
        parsed.groupBy(utc_date("event_time").alias("day"), F.col("ip"))
        .agg(F.count(F.lit(1)).alias("pv"))
        .withColumn("ip_num", ipv4_to_long("ip"))
    )
    located = locate_ranges(per_ip, "ip_num", ranges.select("range_start", "range_end", "country", "province"))
    return (
        located.groupBy("day", "country", "province")
        .agg(F.sum("pv").cast("bigint").alias("pv"), F.count(F.lit(1)).cast("bigint").alias("uv"))
    )


def approx_daily_unique_visitors(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact page views and a HyperLogLog++ estimate of distinct addresses per UTC day.

    With ``rsd=0.01`` the standard error is about 1%, so the estimate stays well
    inside a 5% bound while each day needs only a fixed-size sketch.
    """
    return parsed.groupBy(utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("pv"),
        F.approx_count_distinct("ip", rsd).cast("double").alias("uv_estimate"),
    )


def store_access_log(lines: DataFrame, path: str) -> dict:
    """Parse deduplicated lines and write typed rows and rejects in one pass.

    Rows go to ``path/kind=request`` (typed columns) and ``path/kind=reject`` (the raw
    line with its key).  The reject and request counts are gathered while writing.
    """
    obs = Observation("access_log")
    kind = F.when(is_valid_line(F.col("line")), "request").otherwise("reject").alias("kind")
    # Copies are identical, so they agree on the kind.  The lines are dealt by key before the
    # copies are dropped, and one sort then serves both that and the writer's folders.
    deduped = dedupe_lines(lines.select(*LINE_KEY, "line", kind).repartition(*LINE_KEY), ["kind", *LINE_KEY])
    valid = F.col("kind") == "request"
    request = F.when(valid, F.col("line"))
    routed = deduped.withColumn("_parts", line_parts(request)).select(
        *LINE_KEY,
        *parsed_columns(request, F.col("_parts")),
        F.when(~valid, F.col("line")).alias("line"),
        "kind",
    )
    routed = routed.observe(
        obs,
        F.count_if(F.col("kind") == "request").alias("requests"),
        F.count_if(F.col("kind") == "reject").alias("rejects"),
    )
    routed.write.mode("errorifexists").partitionBy("kind").parquet(path)
    return dict(obs.get)


def read_stored_requests(spark, path: str) -> DataFrame:
    """The typed request rows written by ``store_access_log``."""
    cols = LINE_KEY + _GROUPS[:4] + ["event_time"] + _GROUPS[4:]
    return spark.read.parquet(f"{path}/kind=request").select(*cols)


def read_stored_rejects(spark, path: str) -> DataFrame:
    """The rejected lines written by ``store_access_log``, with their key."""
    stored = spark.read.schema("server string, log_file string, line_no long, line string, kind string").parquet(path)
    return stored.where(F.col("kind") == "reject").select(*LINE_KEY, "line")


def write_requests_partitioned(parsed: DataFrame, path: str) -> None:
    """Store parsed requests partitioned by UTC request day, then server."""
    (
        parsed.select("server", "log_file", "line_no", utc_date("event_time").alias("day"), "response_code", "content_size")
        # Range partitioning keeps each task on few (day, server) folders while still
        # splitting a large server-day over several tasks.
        .repartitionByRange("day", "server", "log_file", "line_no")
        .write.mode("errorifexists")
        .partitionBy("day", "server")
        .parquet(path)
    )
