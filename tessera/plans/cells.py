"""Jobs over the wide-column mutation log (``cell_log``) and profile records.

Every write and delete acts within one row, so jobs that want certain rows filter the log
by row key first and resolve only those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cells as C
from tessera.session import fresh_dir
from tessera.sources.tables import load


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "cell_log")


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cells resolved from the mutation log (see ``cells_resolve``)."""
    return C.current_cells(_log(spark, tables_dir))


def cells_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve the log into current cells, stored as a new snapshot and read back."""
    path = fresh_dir(spark, "cells_snapshot")
    C.bulk_load(current(spark, tables_dir), path, max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return spark.read.parquet(path).select(*C.CELL_COLUMNS)


# Current cells in SQL: versions, threshold deletes, then the ordered delete_latest
# fold, written as a recursive replay over each cell's events.
_RESOLVE_CTE = r"""
log AS (SELECT DISTINCT ON (seq) * FROM cell_log),
vers AS (
  SELECT row_key, family, qualifier, ts, arg_max_null(value, seq) AS value, min(seq) AS first_seq
  FROM log WHERE op = 'put' GROUP BY 1, 2, 3, 4
),
rd AS (SELECT row_key, max(ts) AS t FROM log WHERE op = 'delete_row' GROUP BY 1),
cd AS (SELECT row_key, family, qualifier, max(ts) AS t FROM log WHERE op = 'delete_column' GROUP BY 1, 2, 3),
dl AS (SELECT row_key, family, qualifier, seq FROM log WHERE op = 'delete_latest'),
ev AS (
  SELECT row_key, family, qualifier, first_seq AS seq, 'v' AS kind, ts FROM vers v
   WHERE EXISTS (SELECT 1 FROM dl WHERE dl.row_key = v.row_key AND dl.family IS NOT DISTINCT FROM v.family AND dl.qualifier IS NOT DISTINCT FROM v.qualifier)
  UNION ALL
  SELECT l.row_key, l.family, l.qualifier, l.seq, 'm', l.ts FROM log l
   WHERE l.op = 'delete_column' AND EXISTS (SELECT 1 FROM dl WHERE dl.row_key = l.row_key AND dl.family IS NOT DISTINCT FROM l.family AND dl.qualifier IS NOT DISTINCT FROM l.qualifier)
  UNION ALL
  SELECT c.row_key, c.family, c.qualifier, l.seq, 'm', l.ts FROM log l
   JOIN (SELECT DISTINCT row_key, family, qualifier FROM dl) c ON c.row_key = l.row_key WHERE l.op = 'delete_row'
  UNION ALL
  SELECT row_key, family, qualifier, seq, 'l', NULL FROM dl
),
evn AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY seq, kind) AS i FROM ev),
replay(row_key, family, qualifier, i, vs, hid, mask) AS (
  SELECT DISTINCT row_key, family, qualifier, 0, []::BIGINT[], []::BIGINT[], NULL::BIGINT FROM ev
  UNION ALL
  SELECT r.row_key, r.family, r.qualifier, r.i + 1,
    CASE WHEN e.kind = 'v' THEN list_append(r.vs, e.ts) ELSE r.vs END,
    CASE WHEN e.kind = 'l' AND list_max(list_filter(r.vs, lambda t: NOT list_contains(r.hid, t) AND (r.mask IS NULL OR t > r.mask))) IS NOT NULL
         THEN list_append(r.hid, list_max(list_filter(r.vs, lambda t: NOT list_contains(r.hid, t) AND (r.mask IS NULL OR t > r.mask))))
         ELSE r.hid END,
    CASE WHEN e.kind = 'm' THEN greatest(coalesce(r.mask, e.ts), e.ts) ELSE r.mask END
  FROM replay r JOIN evn e ON e.row_key = r.row_key AND e.family IS NOT DISTINCT FROM r.family AND e.qualifier IS NOT DISTINCT FROM r.qualifier AND e.i = r.i + 1
),
hidden AS (
  SELECT DISTINCT row_key, family, qualifier, unnest(hid) AS ts FROM (
    SELECT row_key, family, qualifier, arg_max(hid, i) AS hid FROM replay GROUP BY 1, 2, 3)
),
visible AS (
  SELECT v.row_key, v.family, v.qualifier, v.ts, v.value FROM vers v
  LEFT JOIN rd ON rd.row_key = v.row_key
  LEFT JOIN cd ON cd.row_key = v.row_key AND cd.family IS NOT DISTINCT FROM v.family AND cd.qualifier IS NOT DISTINCT FROM v.qualifier
  WHERE NOT coalesce(v.ts <= rd.t, false) AND NOT coalesce(v.ts <= cd.t, false)
    AND NOT EXISTS (SELECT 1 FROM hidden h WHERE h.row_key = v.row_key AND h.family IS NOT DISTINCT FROM v.family
                    AND h.qualifier IS NOT DISTINCT FROM v.qualifier AND h.ts = v.ts)
),
cur AS (
  SELECT row_key, family, qualifier, max(ts) AS ts, arg_max_null(value, ts) AS value FROM visible GROUP BY 1, 2, 3
)
"""

CELLS_RESOLVE_SQL = "WITH RECURSIVE " + _RESOLVE_CTE + " SELECT * FROM cur"

DEFAULT_KEYS = ["00000000000001", "00000000000003", "00000000000005", "00000000000047", "99999999999999"]


def cells_get_rows(spark: SparkSession, tables_dir: str, keys: Sequence[str] = DEFAULT_KEYS,
                   families: Sequence[str] = ("f1",), columns: Sequence[str] = ("f2:phone",)) -> DataFrame:
    """Current cells of the given row keys, limited to whole families plus named columns."""
    log = _log(spark, tables_dir).where(F.col("row_key").isin(list(keys)))
    return C.get_rows(C.current_cells(log), keys, families, columns)


CELLS_GET_ROWS_SQL = (
    "WITH RECURSIVE " + _RESOLVE_CTE + " SELECT * FROM cur WHERE row_key IN ("
    + ", ".join(f"'{k}'" for k in DEFAULT_KEYS)
    + ") AND (family = 'f1' OR family || ':' || qualifier = 'f2:phone')"
)


def cells_scan_range(spark: SparkSession, tables_dir: str, start: str = "00000000000300", stop: str = "00000000000700") -> DataFrame:
    """Current cells with ``start <= row_key < stop`` in code-point order."""
    return C.current_cells(C.scan_range(_log(spark, tables_dir), start, stop))


CELLS_SCAN_RANGE_SQL = (
    "WITH RECURSIVE " + _RESOLVE_CTE + " SELECT * FROM cur WHERE row_key >= '00000000000300' AND row_key < '00000000000700'"
)


def cells_row_key_filter(spark: SparkSession, tables_dir: str, op: str = "<", operand: str = "00000000000300") -> DataFrame:
    """Current cells of rows whose key compares to ``operand`` (or starts with it for ``prefix``)."""
    return C.current_cells(_log(spark, tables_dir).where(C.row_key_condition(op, operand)))


CELLS_ROW_KEY_FILTER_SQL = "WITH RECURSIVE " + _RESOLVE_CTE + " SELECT * FROM cur WHERE row_key < '00000000000300'"


def cells_substring_filter(spark: SparkSession, tables_dir: str, part: str = "value", substring: str = "ka") -> DataFrame:
    """Current cells whose family, qualifier or value contains ``substring``, ignoring case."""
    return C.substring_filter(current(spark, tables_dir), part, substring)


CELLS_SUBSTRING_FILTER_SQL = "WITH RECURSIVE " + _RESOLVE_CTE + " SELECT * FROM cur WHERE contains(lower(value), 'ka')"

# A name present in the profile data at most scales; rows without f1:name pass too.
DEFAULT_VALUE = "Rhorho"


def cells_column_value_filter(spark: SparkSession, tables_dir: str, column: str = "f1:name",
                              value: str = DEFAULT_VALUE, keep_missing: bool = True) -> DataFrame:
    """All current cells of rows whose ``column`` equals ``value`` (rows lacking it pass when ``keep_missing``)."""
    return C.column_value_filter(current(spark, tables_dir), column, value, keep_missing)


CELLS_COLUMN_VALUE_FILTER_SQL = (
    "WITH RECURSIVE "
    + _RESOLVE_CTE
    + r""" SELECT * FROM cur WHERE row_key IN (
  SELECT row_key FROM cur GROUP BY row_key
  HAVING bool_or(family = 'f1' AND qualifier = 'name' AND value = 'Rhorho')
      OR NOT bool_or(family = 'f1' AND qualifier = 'name'))"""
)


def cells_filter_all(spark: SparkSession, tables_dir: str, prefix: str = "0000000000", sex: str = "male") -> DataFrame:
    """All current cells of rows whose key starts with ``prefix`` and whose f2:sex equals ``sex``."""
    cells = C.current_cells(_log(spark, tables_dir).where(C.row_key_condition("prefix", prefix)))
    is_sex = (F.col("family") == "f2") & (F.col("qualifier") == "sex") & (F.col("value") == sex)
    return C.rows_passing(cells, F.max(is_sex.cast("int")) == 1)


CELLS_FILTER_ALL_SQL = (
    "WITH RECURSIVE "
    + _RESOLVE_CTE
    + r""" SELECT * FROM cur WHERE starts_with(row_key, '0000000000') AND row_key IN (
  SELECT row_key FROM cur WHERE family = 'f2' AND qualifier = 'sex' AND value = 'male')"""
)


def cells_page_rows(spark: SparkSession, tables_dir: str, page: int = 3, size: int = 2) -> DataFrame:
    """Current cells of the rows on one page of the sorted row keys."""
    return C.page_rows(current(spark, tables_dir), page, size)


CELLS_PAGE_ROWS_SQL = (
    "WITH RECURSIVE "
    + _RESOLVE_CTE
    + " SELECT * FROM cur WHERE row_key IN (SELECT DISTINCT row_key FROM cur ORDER BY row_key LIMIT 2 OFFSET 4)"
)


def cells_versions_ttl(spark: SparkSession, tables_dir: str, max_versions: int = 5, min_versions: int = 3,
                       ttl_ms: int = 30_000, as_of: int | None = None) -> DataFrame:
    """Visible versions kept under retention: at most five, expired after the TTL, always the newest three."""
    return C.versions_with_retention(_log(spark, tables_dir), max_versions, min_versions, ttl_ms, as_of)


CELLS_VERSIONS_TTL_SQL = (
    "WITH RECURSIVE "
    + _RESOLVE_CTE
    + r""", num AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS INTEGER) AS version FROM visible)
SELECT row_key, family, qualifier, version, ts, value FROM num
WHERE version <= 5 AND (version <= 3 OR ts >= (SELECT max(ts) FROM cell_log) - 30000)"""
)


def cells_copy_columns(spark: SparkSession, tables_dir: str, columns: Sequence[str] = ("f1:name", "f1:age")) -> DataFrame:
    """Copy the named current columns, with their timestamps, into a second table."""
    copied = C.copy_columns(current(spark, tables_dir), columns)
    path = fresh_dir(spark, "cells_copy")
    copied.write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*C.CELL_COLUMNS)


CELLS_COPY_COLUMNS_SQL = (
    "WITH RECURSIVE " + _RESOLVE_CTE + " SELECT * FROM cur WHERE family || ':' || qualifier IN ('f1:name', 'f1:age')"
)

ROW_COLUMNS = {
    "id": ("f1:id", "bigint"),
    "name": ("f1:name", "string"),
    "age": ("f1:age", "int"),
    "sex": ("f2:sex", "string"),
    "address": ("f2:address", "string"),
    "phone": ("f2:phone", "string"),
    "say": ("f2:say", "string"),
}


def cells_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per row key: typed profile columns plus the f2 values joined in qualifier order."""
    return C.to_rows(current(spark, tables_dir), ROW_COLUMNS, "f2")


CELLS_TO_ROWS_SQL = (
    "WITH RECURSIVE "
    + _RESOLVE_CTE
    + r""" SELECT row_key,
  TRY_CAST(max(CASE WHEN family = 'f1' AND qualifier = 'id' THEN value END) AS BIGINT) AS id,
  max(CASE WHEN family = 'f1' AND qualifier = 'name' THEN value END) AS name,
  TRY_CAST(max(CASE WHEN family = 'f1' AND qualifier = 'age' THEN value END) AS INTEGER) AS age,
  max(CASE WHEN family = 'f2' AND qualifier = 'sex' THEN value END) AS sex,
  max(CASE WHEN family = 'f2' AND qualifier = 'address' THEN value END) AS address,
  max(CASE WHEN family = 'f2' AND qualifier = 'phone' THEN value END) AS phone,
  max(CASE WHEN family = 'f2' AND qualifier = 'say' THEN value END) AS say,
  string_agg(CASE WHEN family = 'f2' THEN value END, ',' ORDER BY CASE WHEN family = 'f2' THEN qualifier END NULLS FIRST) AS f2_joined
FROM cur GROUP BY row_key"""
)


def cells_bulk_load(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """Current cells written as at most ``n`` key-sorted, range-split files; read back."""
    path = fresh_dir(spark, "cells_bulk")
    C.bulk_load(current(spark, tables_dir), path, n)
    return spark.read.parquet(path).select(*C.CELL_COLUMNS)


def cells_mirror_writes(spark: SparkSession, tables_dir: str, column: str = "f1:name") -> DataFrame:
    """Write the log and the mirror of ``column`` in one pass; return the mirror."""
    path = fresh_dir(spark, "cells_mirror")
    C.mirror_writes(_log(spark, tables_dir), column, path)
    return spark.read.parquet(f"{path}/target=mirror").select("row_key", "ts", "seq", "value")


CELLS_MIRROR_WRITES_SQL = """
SELECT DISTINCT ON (seq) row_key, ts, seq, value FROM cell_log
WHERE op = 'put' AND family = 'f1' AND qualifier = 'name'
"""


def cells_load_from_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile records as cells in families f1 (id, name, age) and f2 (sex, address, phone, say)."""
    m = load(spark, tables_dir, "members")
    return C.to_cells(
        m,
        F.lpad(F.col("member_id").cast("string"), 14, "0"),
        {
            "f1": {"id": F.col("member_id"), "name": F.col("name"), "age": F.col("age")},
            "f2": {"sex": F.col("gender"), "address": F.col("address"), "phone": F.col("phone"), "say": F.col("bio")},
        },
        F.unix_millis(F.col("updated_at")),
    )


CELLS_LOAD_FROM_MEMBERS_SQL = """
WITH m AS (SELECT lpad(CAST(member_id AS VARCHAR), 14, '0') AS row_key, epoch_ms(updated_at) AS ts, * FROM members),
c AS (
  SELECT row_key, 'f1' AS family, 'id' AS qualifier, ts, CAST(member_id AS VARCHAR) AS value FROM m
  UNION ALL SELECT row_key, 'f1', 'name', ts, name FROM m
  UNION ALL SELECT row_key, 'f1', 'age', ts, CAST(age AS VARCHAR) FROM m
  UNION ALL SELECT row_key, 'f2', 'sex', ts, gender FROM m
  UNION ALL SELECT row_key, 'f2', 'address', ts, address FROM m
  UNION ALL SELECT row_key, 'f2', 'phone', ts, phone FROM m
  UNION ALL SELECT row_key, 'f2', 'say', ts, bio FROM m
)
SELECT * FROM c WHERE value IS NOT NULL
"""
