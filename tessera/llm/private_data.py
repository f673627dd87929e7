"""Personal data and secrets in texts, by fixed formats and by contexts learned from them.

E-mail addresses, IP addresses, card and phone numbers are found by their format.  They
and strings of known key formats are the seeds of a graph between values and patterns,
where a pattern is what stands just before a value (``token = "``).  Patterns are scored by
the share of known values among theirs, values by their best pattern, in a few rounds; a
pattern that scores high and has enough different values then reveals identifiers of
formats not known before.

Everything is column expressions, joins and aggregations.  One pass over the texts leaves
a small table of values and contexts, kept in the shared checkpoint folder; the graph and
the result are made from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

#: Formats of the fixed kinds, in the order in which spans at one place are listed.  The
#: look-behinds and possessive repeats only keep long runs of characters from being tried
#: again at every place.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Strings of eight characters or more that hold a letter and a digit, and numbers of seven
#: digits or more (as local phone numbers have) with any separators.
IDENTIFIER = (
    r"(?<![A-Za-z0-9_+/@.-])(?:(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{8,}+(?![@.][A-Za-z0-9])"
    r"|(?<![0-9)] )(?:\([0-9]++\)[ -]?+)?+[0-9](?:[ ./-]?+[0-9]){6,}+(?![@.]?[A-Za-z0-9_]))"
)
#: Key formats that are known beforehand: access key ids, and hexadecimal digests.
KEY = r"^(?:AKIA[0-9A-Z]{16}|(?=[0-9]*+[a-f])[0-9a-f]{16,})$"
#: What stands before a value: a word with any assignment and quote.
CONTEXT = r"([\p{L}_]{1,40}[ ]?[=:]?[ ]?[\"']?)$"
ROUNDS, CONFIDENT, VALUES = 3, 0.8, 3


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def found(text: Column, pattern: str) -> Column:
    """All matches in order: start and end (in characters, end exclusive), value, text before."""
    sizes = lambda a, n: F.aggregate(F.slice(a, 1, n), F.lit(0), lambda total, x: total + F.length(x))

    def place(both: Column) -> Column:
        def one(value: Column, i: Column) -> Column:
            start = sizes(both["gaps"], i + 1) + sizes(both["values"], i)
            return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"), F.right(F.get(both["gaps"], i), F.lit(44)).alias("before"))

        return F.transform(both["values"], one)

    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps"))
    return bound(parts, place)


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        doubled = F.when(i % 2 == 0, digit * 2).otherwise(digit)
        return total + doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def fixed_spans(text: Column) -> Column:
    """Spans of the fixed kinds, sorted by start and then by kind."""
    signs = {"email": "@", "ip": ".", "phone": "+"}
    parts = []
    for order, kind in enumerate(FORMATS):
        spans = _label(F.filter(found(text, FORMATS[kind]), _check(kind)), order, kind)
        parts.append(F.when(text.contains(signs[kind]), spans).otherwise(F.array().cast(SPANS)) if kind in signs else spans)
    return F.array_sort(F.concat(*parts))


SPANS = "array<struct<start: int, order: int, kind: string, end: int, value: string, before: string>>"


def _check(kind: str):
    return lambda x: valid(kind, x["value"])


def _label(spans: Column, order: int, kind: str) -> Column:
    fields = lambda x: F.struct(x["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), x["end"].alias("end"), x["value"].alias("value"), x["before"].alias("before"))
    return F.transform(spans, fields).cast(SPANS)


def confident_patterns(values: DataFrame) -> DataFrame:
    """Patterns that reveal identifiers, from rows of ``pattern``, ``value`` and ``seed``.

    A pattern's confidence is the mean score of its values.  Known values score 1; others
    score the highest confidence among their *other* patterns, so no pattern can vouch for
    itself.  Both sides of the graph are only ever aggregated, so a pattern or value that
    stands in a large part of all texts is combined before it is shuffled.
    """
    edges = values.where("pattern <> ''").groupBy("pattern", "value").agg(F.max("seed").cast("double").alias("known")).checkpoint()
    scored = edges.withColumn("score", F.col("known"))
    of_value = Window.partitionBy("value").orderBy(F.desc("confidence"), "pattern")
    for turn in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg((F.sum("score") / F.count("*")).alias("confidence"), F.count("*").alias("n")).where(F.col("n") >= VALUES)
        if turn + 1 < ROUNDS:
            best = edges.join(patterns, "pattern").select("value", "pattern", "confidence", F.row_number().over(of_value).alias("nth")).where("nth <= 2")
            at = lambda n, column: F.max(F.when(F.col("nth") == n, F.col(column)))
            best = best.groupBy("value").agg(at(1, "pattern").alias("best"), at(1, "confidence").alias("first"), at(2, "confidence").alias("second"))
            other = F.when(F.col("best") == F.col("pattern"), F.col("second")).otherwise(F.col("first"))
            scored = edges.join(best, "value", "left").select("pattern", "value", F.greatest("known", F.coalesce(other, F.lit(0.0))).alias("score"))
    return patterns.where(F.col("confidence") >= CONFIDENT).select("pattern")


def personal_data(documents: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``documents`` (all by default) with ``text_hash``, ``base`` and ``learned``.

    ``base`` holds the spans of fixed formats and ``learned`` those of other identifiers,
    as arrays of structs (start, order, kind, end, value, before).  Null texts count as
    empty and have none.  Equal texts have equal spans.  Input columns with these names
    give way.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    keep = [c for c in (documents.columns if keep is None else keep) if c not in ("text_hash", "base", "learned")]
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    read = documents.select(
        *(F.col(f"`{c}`") for c in keep),
        F.xxhash64(whole).alias("text_hash"),
        fixed_spans(whole).alias("base"),
        _label(found(whole, IDENTIFIER), len(FORMATS), "secret").alias("other"),
    ).checkpoint()
    pattern = F.lower(F.regexp_extract("span.before", CONTEXT, 1)).alias("pattern")
    each = read.select("text_hash", F.explode(F.concat("base", "other")).alias("span")).select(
        "text_hash", pattern, "span", F.col("span.value").alias("value"), ((F.col("span.kind") != "secret") | F.col("span.value").rlike(KEY)).alias("seed")
    )
    patterns = confident_patterns(each).withColumn("sure", F.lit(True))
    others = each.where("span.kind = 'secret'").dropDuplicates(["text_hash", "span"]).join(patterns, "pattern", "left")
    learned = others.where("sure or seed").groupBy("text_hash").agg(F.array_sort(F.collect_list("span")).alias("learned"))
    out = read.drop("other").join(learned, "text_hash", "left")
    more = F.filter("learned", lambda x: ~F.exists("base", lambda y: (y["start"] <= x["start"]) & (x["end"] <= y["end"])))  # a card number is one already
    return out.select(*keep, "text_hash", "base", F.coalesce(more, F.array().cast(SPANS)).alias("learned"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def redact(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with every span in ``text`` replaced by its kind in angle brackets.

    Where spans overlap, the first stands for both.  All rows and other columns stay; null
    texts stay null.
    """
    spans = personal_data(documents, text, []).where("size(base) + size(learned) > 0")
    spans = spans.groupBy("text_hash").agg(F.first(F.array_sort(F.concat("base", "learned"))).alias("spans")).checkpoint()

    def apart(done: Column, x: Column) -> Column:
        last = F.when(F.size(done) > 0, F.get(done, F.size(done) - 1)["end"]).otherwise(0)
        return F.when(x["start"] >= last, F.concat(done, F.array(x))).otherwise(done)

    whole = F.col("whole")
    def piece(x: Column, i: Column) -> Column:
        start = F.when(i > 0, F.get(F.col("spans"), i - 1)["end"]).otherwise(0)
        return F.concat(F.substring(whole, start + 1, x["start"] - start), F.lit("<"), x["kind"], F.lit(">"))

    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), F.col(f"`{text}`").cast("string").alias("whole"))
    rows = rows.withColumn("text_hash", F.xxhash64(F.coalesce("whole", F.lit("")))).join(spans, "text_hash", "left")
    rows = rows.withColumn("spans", F.aggregate("spans", F.array().cast(SPANS), apart))
    rest = F.substring(whole, F.get(F.col("spans"), F.size("spans") - 1)["end"] + 1, F.length(whole))
    clean = F.when(F.col("spans").isNull(), whole).otherwise(F.concat(F.array_join(F.transform("spans", piece), ""), rest))
    return rows.select(*((clean if c == text else F.col(f"row.`{c}`")).alias(c) for c in documents.columns))
