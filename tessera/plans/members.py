"""Jobs over the member profile table: masking, projections, SQL and user functions,
partitioning, paging, facets, geo filters and document search."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import aggregates as A
from tessera.operators import geo as G
from tessera.operators import relational as REL
from tessera.operators import search as S
from tessera.operators.records import mask_fields, phone_digits
from tessera.operators.term_index import matching_terms, near_terms, write_term_index
from tessera.operators.udf import map_partitions, phone_digits_batch, register_sql_function
from tessera.session import fresh_dir
from tessera.sources.ingest import ingest_incremental
from tessera.sources.tables import load

_log = logging.getLogger(__name__)


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "members")


# --- cleaning and projection -------------------------------------------------------


def member_masking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone replaced by its MD5 hex digest, hobby dropped.

    An unsalted digest of a phone number can be reversed by enumerating numbers; use it
    to join masked data, not to protect it.
    """
    m = _members(spark, tables_dir).select("member_id", "phone", "gender", "age", "hobby", "city")
    return mask_fields(m, hash_cols=["phone"], drop_cols=["hobby"])


MEMBER_MASKING_SQL = "SELECT member_id, md5(phone) AS phone_md5, gender, age, city FROM members"


def member_project_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members over 30 with an even id and 'ka' in the name, with next year's age."""
    m = _members(spark, tables_dir)
    cond = (F.col("age") > 30) & (F.col("member_id") % 2 == 0) & F.col("name").contains("ka")
    return m.where(cond).select("member_id", "name", (F.col("age") + 1).alias("age_next"))


MEMBER_PROJECT_FILTER_SQL = """
SELECT member_id, name, age + 1 AS age_next FROM members
WHERE age > 30 AND member_id % 2 = 0 AND contains(name, 'ka')
"""

AGE_COUNTS_QUERY = """
SELECT age, count(*) AS members
FROM (SELECT age FROM {members} WHERE age > 30) AS older
GROUP BY age
"""


def member_sql_age_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members older than 30 counted per age, in SQL over a bound view with a subquery."""
    return REL.run_sql(spark, AGE_COUNTS_QUERY, members=_members(spark, tables_dir))


MEMBER_SQL_AGE_COUNTS_SQL = "SELECT age, count(*) AS members FROM (SELECT age FROM members WHERE age > 30) GROUP BY age"


def member_udf_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper- and lower-case names through SQL functions registered by name."""
    register_sql_function(spark, "name_upper", "s STRING", "STRING", "upper(s)")
    register_sql_function(spark, "name_lower", "s STRING", "STRING", "lower(s)")
    return spark.sql(
        "SELECT member_id, name_upper(name) AS name_upper, name_lower(name) AS name_lower FROM {members}",
        members=_members(spark, tables_dir),
    )


MEMBER_UDF_CASE_SQL = "SELECT member_id, upper(name) AS name_upper, lower(name) AS name_lower FROM members"


def member_map_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone numbers normalised to bare digits by a per-partition Arrow function."""
    m = _members(spark, tables_dir).select("member_id", "phone")
    return map_partitions(m, phone_digits_batch, "member_id long, phone_digits string")


MEMBER_MAP_PARTITIONS_SQL = """
SELECT member_id,
  CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86')
       THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3)
       ELSE regexp_replace(phone, '[^0-9]', '', 'g') END AS phone_digits
FROM members
"""


def member_phone_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same normalisation as column expressions (stays in generated code)."""
    return _members(spark, tables_dir).select("member_id", phone_digits(F.col("phone")).alias("phone_digits"))


def member_distinct_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct city values, compared exactly."""
    return _members(spark, tables_dir).select("city").distinct()


MEMBER_DISTINCT_CITIES_SQL = "SELECT DISTINCT city FROM members"


def member_first_n(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` members with the smallest ids, with their names."""
    return REL.first_n(_members(spark, tables_dir).select("member_id", "name"), [F.col("member_id")], n)


MEMBER_FIRST_N_SQL = "SELECT member_id, name FROM members ORDER BY member_id LIMIT 10"


def member_paginate(spark: SparkSession, tables_dir: str, page: int = 2, size: int = 5) -> DataFrame:
    """One page of members in id order, positions numbered from 1."""
    rows = REL.paginate(_members(spark, tables_dir).select("member_id"), [F.col("member_id")], page, size)
    return rows.select("position", "member_id")


MEMBER_PAGINATE_SQL = """
SELECT position, member_id FROM (SELECT row_number() OVER (ORDER BY member_id) AS position, member_id FROM members)
WHERE position BETWEEN 6 AND 10
"""


# --- partitioning -------------------------------------------------------------------


def member_hash_partition(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """Members placed so that equal cities share one of ``n`` partitions."""
    m = _members(spark, tables_dir).select("member_id", "city")
    return REL.hash_partition(m, n, "city").select("member_id", "city", F.col("partition").cast("int"))


def member_range_partition(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Members placed in ``n`` partitions of ordered, disjoint age ranges."""
    m = _members(spark, tables_dir).select("member_id", "age")
    return REL.range_partition(m, n, F.col("age").asc_nulls_first()).select("member_id", "age", F.col("partition").cast("int"))


def member_rebalance(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """Members over 30 spread evenly over ``n`` partitions."""
    m = _members(spark, tables_dir).where(F.col("age") > 30).select("member_id")
    return REL.rebalance(m, n).select("member_id", F.col("partition").cast("int"))


def member_sorted_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members sorted inside each partition by age descending, then id, with positions."""
    m = _members(spark, tables_dir).select("member_id", "age")
    out = REL.sort_partitions(m, [F.col("age").desc_nulls_last(), F.col("member_id").asc()])
    return out.select("member_id", "age", F.col("partition").cast("int"), "pos")


TAG_ORDER = ["minor", "senior", "no_phone", "even", "odd"]


def member_tags() -> list:
    """The tagging rules, in output order."""
    return [
        ("minor", F.col("age") < 18),
        ("senior", F.col("age") >= 60),
        ("no_phone", F.col("phone").isNull()),
        ("even", F.col("member_id") % 2 == 0),
        ("odd", F.col("member_id") % 2 != 0),
    ]


def member_tag_split(spark: SparkSession, tables_dir: str, select: Sequence[str] = ("senior", "no_phone")) -> DataFrame:
    """Members tagged by rule; the sub-streams named in ``select``."""
    tagged = _members(spark, tables_dir).select("member_id", REL.tag_rows(member_tags()).alias("tags"))
    return REL.select_tagged(tagged, "tags", list(select))


MEMBER_TAG_SPLIT_SQL = """
WITH t AS (
  SELECT member_id, list_filter([CASE WHEN age < 18 THEN 'minor' END, CASE WHEN age >= 60 THEN 'senior' END,
         CASE WHEN phone IS NULL THEN 'no_phone' END, CASE WHEN member_id % 2 = 0 THEN 'even' ELSE 'odd' END],
         lambda x: x IS NOT NULL) AS tags
  FROM members
)
SELECT member_id, tags FROM t WHERE list_has_any(tags, ['senior', 'no_phone'])
"""


# --- ingestion ----------------------------------------------------------------------

INGEST_COLUMNS = ["member_id", "phone", "gender", "age", "hobby", "city", "name"]


def member_incremental_ingest(spark: SparkSession, tables_dir: str, offset: int | None = None) -> DataFrame:
    """Rows past the stored offset appended as comma-terminated lines; returns them read back."""
    target = fresh_dir(spark, "member_lines")
    offsets = fresh_dir(spark, "member_offsets")
    ingest_incremental(spark, _members(spark, tables_dir), "members", "member_id", INGEST_COLUMNS, target, offsets, offset)
    return spark.read.schema("member_id long, line string").parquet(target)


MEMBER_INCREMENTAL_INGEST_SQL = """
SELECT member_id,
  coalesce(CAST(member_id AS VARCHAR), '') || ',' || coalesce(phone, '') || ',' || coalesce(gender, '') || ',' ||
  coalesce(CAST(age AS VARCHAR), '') || ',' || coalesce(hobby, '') || ',' || coalesce(city, '') || ',' ||
  coalesce(name, '') || ',' AS line
FROM members
"""


# --- facets -------------------------------------------------------------------------


def terms_facet(spark: SparkSession, tables_dir: str, field: str = "team", size: int = 10) -> DataFrame:
    """Members per whole value of ``field``: the ``size`` largest buckets, ranked."""
    return A.terms_facet(_members(spark, tables_dir), field, size)


TERMS_FACET_SQL = """
SELECT CAST(row_number() OVER (ORDER BY docs DESC, team) AS INTEGER) AS rank, team, docs
FROM (SELECT team, count(*) AS docs FROM members WHERE team IS NOT NULL GROUP BY team)
ORDER BY docs DESC, team LIMIT 10
"""


def nested_facet(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    """Top teams, and inside each the top positions, with both counts."""
    return A.nested_facet(_members(spark, tables_dir), "team", "position", size, size)


NESTED_FACET_SQL = """
WITH t AS (
  SELECT team, count(*) AS team_docs FROM members WHERE team IS NOT NULL GROUP BY team ORDER BY team_docs DESC, team LIMIT 10
), p AS (
  SELECT m.team, t.team_docs, m.position, count(*) AS docs
  FROM members m JOIN t ON m.team = t.team WHERE m.position IS NOT NULL GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY team ORDER BY docs DESC, position) AS INTEGER) AS rank FROM p
)
SELECT team, team_docs, position, docs, rank FROM r WHERE rank <= 10
"""


def facet_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team: minimum, maximum and mean age and total salary."""
    return A.facet_metrics(
        _members(spark, tables_dir),
        "team",
        [
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
            F.avg("age").alias("avg_age"),
            F.sum("salary").cast("bigint").alias("total_salary"),
        ],
    )


FACET_METRICS_SQL = """
SELECT team, min(age) AS min_age, max(age) AS max_age, avg(age) AS avg_age, CAST(sum(salary) AS BIGINT) AS total_salary
FROM members GROUP BY team
"""


# --- geo ----------------------------------------------------------------------------

BOX_TOP_LEFT = (40.0519526142, 116.4178513254)
BOX_BOTTOM_RIGHT = (40.0385828363, 116.4465266673)
POLYGON = [(40.0519526142, 116.4178513254), (40.0503813013, 116.4562592119), (40.0385828363, 116.4465266673)]
CENTRE = (40.0488115498, 116.4320345091)


def geo_box(spark: SparkSession, tables_dir: str, top_left=BOX_TOP_LEFT, bottom_right=BOX_BOTTOM_RIGHT) -> DataFrame:
    """Members located inside a latitude/longitude rectangle."""
    m = _members(spark, tables_dir)
    return m.where(G.in_box(F.col("lat"), F.col("lon"), top_left, bottom_right)).select("member_id", "lat", "lon")


GEO_BOX_SQL = """
SELECT member_id, lat, lon FROM members
WHERE lat BETWEEN 40.0385828363 AND 40.0519526142 AND lon BETWEEN 116.4178513254 AND 116.4465266673
"""


def geo_polygon(spark: SparkSession, tables_dir: str, vertices=POLYGON) -> DataFrame:
    """Members located inside a polygon (even-odd rule in the lon/lat plane)."""
    m = _members(spark, tables_dir)
    return m.where(G.in_polygon(F.col("lat"), F.col("lon"), vertices)).select("member_id", "lat", "lon")


GEO_POLYGON_SQL = """
SELECT member_id, lat, lon FROM members
WHERE lat IS NOT NULL AND lon IS NOT NULL AND (
  CASE WHEN (40.0519526142 > lat) <> (40.0503813013 > lat) AND lon < 116.4178513254 + (lat - 40.0519526142) * (-24.443181558598116) THEN 1 ELSE 0 END
  + CASE WHEN (40.0503813013 > lat) <> (40.0385828363 > lat) AND lon < 116.4562592119 + (lat - 40.0503813013) * (0.8248992220598138) THEN 1 ELSE 0 END
  + CASE WHEN (40.0385828363 > lat) <> (40.0519526142 > lat) AND lon < 116.4465266673 + (lat - 40.0385828363) * (-2.144788201756201) THEN 1 ELSE 0 END
) % 2 = 1
"""


def geo_distance(spark: SparkSession, tables_dir: str, centre=CENTRE, radius_km: float = 200.0) -> DataFrame:
    """Members within ``radius_km`` of a centre, with the great-circle distance."""
    m = _members(spark, tables_dir)
    return m.where(G.within_distance(F.col("lat"), F.col("lon"), centre, radius_km)).select(
        "member_id", G.haversine_km(F.col("lat"), F.col("lon"), centre).alias("distance_km")
    )


GEO_DISTANCE_SQL = """
WITH d AS (
  SELECT member_id, 2 * 6371.0088 * asin(sqrt(least(1.0,
    pow(sin(radians(lat - 40.0488115498) / 2), 2)
    + cos(radians(40.0488115498)) * cos(radians(lat)) * pow(sin(radians(lon - 116.4320345091) / 2), 2)))) AS distance_km
  FROM members WHERE lat IS NOT NULL AND lon IS NOT NULL
)
SELECT member_id, distance_km FROM d WHERE distance_km <= 200
"""


# --- document search ----------------------------------------------------------------

TEXT_FIELDS = ["name", "address", "bio"]


def member_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile documents, the latest per member id."""
    return S.latest_documents(_members(spark, tables_dir), "member_id", "updated_at")


def member_postings(spark: SparkSession, tables_dir: str, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Postings ``(field, term, doc_key, freq)`` of the profile text fields."""
    docs = member_documents(spark, tables_dir)
    return S.postings(docs.select("member_id", *fields), "member_id", list(fields))


def member_documents_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents and postings tables; return the postings read back."""
    docs = member_documents(spark, tables_dir)
    post = S.postings(docs.select("member_id", *TEXT_FIELDS), "member_id", TEXT_FIELDS)
    docs_path = fresh_dir(spark, "member_docs")
    post_path = fresh_dir(spark, "member_postings")
    S.write_index(docs, post, docs_path, post_path, "member_id")
    return S.read_postings(spark, post_path).drop("slot")


def store_search_index(spark: SparkSession, tables_dir: str, fields: Sequence[str] = TEXT_FIELDS, with_terms: bool = True) -> str:
    """Store the postings of ``fields``, and the term tables that wildcard and near-term queries
    need; returns the folder.  Build it once and pass it to the queries as ``index``."""
    path = fresh_dir(spark, "member_search")
    S.write_postings(member_postings(spark, tables_dir, fields), f"{path}/postings")
    if with_terms:
        write_term_index(S.read_postings(spark, f"{path}/postings"), path)
    return path


_TOKENS_SQL = """
list_concat(
  regexp_extract_all(regexp_replace(lower({f}), '\\p{{Han}}', ' ', 'g'), '[\\p{{L}}\\p{{N}}]+'),
  flatten([CASE WHEN length(r) = 1 THEN [r] ELSE [substr(r, i, 2) FOR i IN range(1, length(r))] END
           FOR r IN regexp_extract_all(lower({f}), '\\p{{Han}}+')])
)
"""

MEMBER_DOCUMENTS_INDEX_SQL = (
    "WITH t AS ("
    + " UNION ALL ".join(
        f"SELECT '{f}' AS field, member_id AS doc_key, unnest({_TOKENS_SQL.format(f=f)}) AS term FROM members" for f in TEXT_FIELDS
    )
    + ") SELECT field, term, doc_key, CAST(count(*) AS INTEGER) AS freq FROM t GROUP BY 1, 2, 3"
)


DEFAULT_IDS = [1, 2, 3, 3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 377, 610, 987, 10**12]


def document_get_by_ids(spark: SparkSession, tables_dir: str, ids: Sequence[int] = DEFAULT_IDS) -> DataFrame:
    """Documents whose id is among ``ids``."""
    docs = member_documents(spark, tables_dir).select("member_id", "name", "age")
    return S.get_documents(docs, "member_id", ids)


DOCUMENT_GET_BY_IDS_SQL = (
    "SELECT member_id, name, age FROM members WHERE member_id IN (" + ", ".join(str(i) for i in DEFAULT_IDS) + ")"
)


def document_range_query(spark: SparkSession, tables_dir: str, gt=17, gte=None, lt=None, lte=28) -> DataFrame:
    """Members whose age satisfies every bound that is set."""
    m = _members(spark, tables_dir)
    return m.where(S.range_condition(F.col("age"), gt, gte, lt, lte)).select("member_id", "age")


DOCUMENT_RANGE_QUERY_SQL = "SELECT member_id, age FROM members WHERE age > 17 AND age <= 28"


def document_bool_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members with an id in (9, 14), or aged 18-28 and female."""
    m = _members(spark, tables_dir)
    by_id = (F.col("member_id") > 9) & (F.col("member_id") < 14)
    by_age = (F.col("age") > 17) & (F.col("age") < 29) & (F.col("gender") == "female")
    return S.bool_query(m, should=[by_id, by_age]).select("member_id")


DOCUMENT_BOOL_QUERY_SQL = """
SELECT member_id FROM members
WHERE coalesce(member_id > 9 AND member_id < 14, false) OR coalesce(age > 17 AND age < 29 AND gender = 'female', false)
"""


def document_term_query(spark: SparkSession, tables_dir: str, term: str = "hello", index: str | None = None) -> DataFrame:
    """Members whose bio holds exactly the token ``term``, from the stored postings."""
    index = index or store_search_index(spark, tables_dir, ["bio"], with_terms=False)
    post = S.read_postings(spark, f"{index}/postings")
    return S.term_query(post, "bio", term).select(F.col("doc_key").alias("member_id"))


DOCUMENT_TERM_QUERY_SQL = (
    "SELECT member_id FROM members WHERE list_contains(" + _TOKENS_SQL.format(f="bio") + ", 'hello')"
)


def document_wildcard_query(spark: SparkSession, tables_dir: str, pattern: str = "hel*", index: str | None = None) -> DataFrame:
    """Members whose bio has a token matching the glob ``pattern``, from the stored index."""
    index = index or store_search_index(spark, tables_dir, ["bio"])
    terms = matching_terms(spark, index, "bio", pattern)
    hits = S.postings_of(S.read_postings(spark, f"{index}/postings"), "bio", terms)
    return hits.select(F.col("doc_key").alias("member_id")).distinct()


DOCUMENT_WILDCARD_QUERY_SQL = (
    "SELECT member_id FROM members WHERE len(list_filter("
    + _TOKENS_SQL.format(f="bio")
    + ", lambda t: regexp_full_match(t, 'hel.*'))) > 0"
)


def document_fuzzy_query(spark: SparkSession, tables_dir: str, term: str = "helOL", max_edits: int = 2,
                         index: str | None = None) -> DataFrame:
    """Members whose bio has tokens within ``max_edits`` OSA edits of ``term``, with those tokens."""
    index = index or store_search_index(spark, tables_dir, ["bio"])
    terms = near_terms(spark, index, "bio", term, max_edits)
    hits = S.postings_of(S.read_postings(spark, f"{index}/postings"), "bio", terms)
    return hits.groupBy(F.col("doc_key").alias("member_id")).agg(F.array_sort(F.collect_set("term")).alias("matched"))


HIGHLIGHT_PRE = "<font style='color:red'>"
HIGHLIGHT_POST = "</font>"


def document_highlight(spark: SparkSession, tables_dir: str, term: str = "hello", pre_tag: str = HIGHLIGHT_PRE,
                       post_tag: str = HIGHLIGHT_POST, index: str | None = None) -> DataFrame:
    """Matching bios with the term wrapped in tags, and the total number of hits.

    Hits come from the stored postings, which are also what the total counts: one row, joined
    back on a constant key, so no window collects the hits into one partition.
    """
    index = index or store_search_index(spark, tables_dir, ["bio"], with_terms=False)
    hits = S.term_query(S.read_postings(spark, f"{index}/postings"), "bio", term).select(F.col("doc_key").alias("member_id"))
    total = hits.agg(F.count(F.lit(1)).alias("total_hits")).withColumn("_k", F.lit(1))
    docs = member_documents(spark, tables_dir).select("member_id", "bio").join(hits, "member_id", "left_semi")
    out = docs.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return out.select("member_id", S.highlight(F.col("bio"), term, pre_tag, post_tag).alias("highlighted"), "total_hits")


def document_delete_by_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete members under 18 (null ages stay); store and return the remaining documents."""
    docs = member_documents(spark, tables_dir)
    path = fresh_dir(spark, "member_docs_after_delete")
    removed = S.delete_documents_stored(docs, F.col("age") < 18, path)
    _log.info("deleted %d documents; remaining stored at %s", removed, path)
    return spark.read.parquet(path).select("member_id")


DOCUMENT_DELETE_BY_QUERY_SQL = "SELECT member_id FROM members WHERE NOT coalesce(age < 18, false)"
