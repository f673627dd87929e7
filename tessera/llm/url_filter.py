"""Which URLs to fetch or keep: host and path rules first, a learned model for the rest.

The model is a logistic regression on hashed character n-grams of host and path, trained
from a small table of labelled URLs.  Rules, features and scores are all column
expressions; nothing is shuffled.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_dir

#: Rules as (verdict, host, path); a rule holds for the host, its subdomains, and paths that begin so.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
GRAMS, SLOTS = (3, 4, 5), 1 << 14
#: Score from which a URL without a rule is blocked; hosts unlike any in training stay below.
BLOCK_FROM = 0.8

#: Invented URLs that show what to keep away from, and what to let through.
UNWANTED = """
casino-royal.example/win/slots  best-casino.example/bonus  online-poker.example/play  betting-tips.example/odds
sports-betting.example/free-bet  jackpot-win.example/spin  lucky-slots.example/casino  cheap-pills.example/order
pharmacy-discount.example/pills  buy-meds.example/cheap  weight-loss.example/pills  live-cams.example/adult
xxx-videos.example/adult  hot-singles.example/dating  payday-loans.example/apply  fast-cash.example/loan
crypto-profit.example/win  replica-watches.example/cheap  ads-server.example/click  banner-pixel.example/ads
track-clicks.example/ads  ad-banner.example/serve  popup-ads.example/track  free-download.example/crack
warez-keys.example/crack  seo-links.example/buy  click-track.example/redirect  win-prizes.example/free
""".split()
WANTED = """
news.example/world/article  www.dailypaper.example/politics  blog.gardening.example/roses  docs.library.example/guide
m.weather.example/forecast  university.example/research/physics  museum.example/visit  wiki.history.example/rome
recipes.example/soup  www.travel.example/mountains  forum.cycling.example/repair  science.example/journal/biology
school.example/lessons  www.council.example/services  blog.music.example/review  books.example/novel/chapter
health.example/advice/sleep  www.theatre.example/programme  code.example/manual/install  www.railway.example/timetable
magazine.example/culture/film  m.football.example/report  archive.example/letters  www.charity.example/about
language.example/grammar  www.farm.example/harvest  astronomy.example/planets  www.thenorth.example/stories
""".split()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    part = lambda k: F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", k)
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, marked by where they come from."""

    def runs(mark: str, text: Column, n: int) -> Column:
        places = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - (n - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))

    host = F.concat(F.lit("^"), host, F.lit("$"))
    return F.concat(*(runs(mark, text, n) for mark, text in (("h", host), ("p", path)) for n in GRAMS))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: ``url`` and ``unwanted`` (0 or 1)."""
    parts = [spark.range(1).select(F.explode(F.array(*map(F.lit, urls))).alias("url"), F.lit(label).alias("unwanted")) for urls, label in ((UNWANTED, 1), (WANTED, 0))]
    return parts[0].unionAll(parts[1]).withColumn("url", F.concat(F.lit("https://"), F.col("url")))


def train_url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the regression on a small table with ``url`` and ``unwanted``.

    The model is saved and read back, which leaves its training summary behind: that holds
    on to the session, and cannot be sent to tasks once a query of the session was observed.
    """
    host, path = host_and_path(F.col("url"))
    counted = HashingTF(numFeatures=SLOTS, binary=True, inputCol="grams", outputCol="features")
    rows = counted.transform(labelled.select(grams(host, path).alias("grams"), F.col("unwanted").cast("double").alias("label")))
    path = fresh_dir(labelled.sparkSession, "url-model")
    LogisticRegression(regParam=0.02, maxIter=60).fit(rows).save(path)
    return LogisticRegressionModel.load(path)


def filter_urls(pages: DataFrame, labelled: DataFrame | None = None, rules=RULES, key: str = "page_id", url: str = "url") -> DataFrame:
    """Per row: ``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    The longest fitting rule decides (``rule`` such as ``example.net/en/``, else null);
    without one the model does, blocking at a ``score`` of BLOCK_FROM or more.  A null URL has an
    empty host and path and is judged by the model like any other.
    """
    model = train_url_model(labelled if labelled is not None else labelled_urls(pages.sparkSession))
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, of_host, of_path in sorted(rules, key=lambda r: len(r[1] + r[2])):  # the longest is asked first
        fits = ((F.col("host") == of_host) | F.col("host").endswith("." + of_host)) & F.col("path").startswith(of_path)
        rule, verdict = F.when(fits, F.lit(of_host + of_path)).otherwise(rule), F.when(fits, F.lit(what)).otherwise(verdict)
    counted = HashingTF(numFeatures=SLOTS, binary=True, inputCol="grams", outputCol="features")
    scored = model.transform(counted.transform(rows.withColumn("grams", grams(F.col("host"), F.col("path")))))
    score = vector_to_array(F.col("probability"))[1]
    learned = F.when(score >= BLOCK_FROM, "block").otherwise("allow")
    return scored.select(F.col("key").alias(key), "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), score.alias("score"))
