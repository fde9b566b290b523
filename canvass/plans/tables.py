"""Table-quality jobs: reserved-name renames, string widths, declared
constraints, key uniqueness and identity numbers.

Parquet tables do not enforce primary keys, NOT NULL or VARCHAR widths, so
these checks are what stands between a load and a destination that would
reject it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.functions.reserved import RESERVED_WORDS, safe_name
from canvass.functions.rules import email_key
from canvass.functions.time import ts_lit
from canvass.operators.ids import dense_ids
from canvass.operators.paging import with_pages, write_pages
from canvass.plans import defaults
from canvass.session import fresh_path
from canvass.sources.crm import Crm

log = logging.getLogger("canvass.tables")

# Column metadata that holds a text column's declared width in bytes.
WIDTH = "max_bytes"


def rename_reserved(df: DataFrame, words=RESERVED_WORDS) -> DataFrame:
    """Append ``_col`` to every column whose upper-cased name is reserved."""
    mapping = {c: safe_name(c, words) for c in df.columns if safe_name(c, words) != c}
    return df.withColumnsRenamed(mapping) if mapping else df


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def string_width_profile(df: DataFrame, columns: list[str] | None = None,
                         limit: int = 256) -> DataFrame:
    """Per string column: widest value in UTF-8 bytes and in code points, and
    how many values exceed ``limit`` bytes. One aggregation pass, then the
    single result row is unpivoted."""
    cols = columns or string_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.max(F.octet_length(c)).alias(f"b{i}"), F.max(F.char_length(c)).alias(f"c{i}"),
                 F.count_if(F.octet_length(c) > limit).alias(f"o{i}")]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"b{i}").cast("int").alias("max_bytes"),
                        F.col(f"c{i}").cast("int").alias("max_chars"),
                        F.col(f"o{i}").alias(f"over_{limit}"))
               for i, c in enumerate(cols)]
    return row.select(F.inline(F.array(*entries)))


def declared_widths(schema: T.StructType) -> dict[str, int]:
    """Width in bytes of each text column that has one declared."""
    return {f.name: f.metadata[WIDTH] for f in schema.fields if WIDTH in f.metadata}


def declare_widths(schema: T.StructType, widths: dict[str, int]) -> T.StructType:
    """``schema`` with column widths. They are stored with the table."""
    return T.StructType([
        T.StructField(f.name, f.dataType, f.nullable, {**f.metadata, WIDTH: widths[f.name]})
        if f.name in widths else f for f in schema.fields])


def widened(schema: T.StructType, rows: DataFrame) -> T.StructType:
    """A table definition that ``rows`` fit into: each declared width is raised
    to the longest incoming value. No width shrinks, and without declared
    widths nothing is read."""
    declared = {name: width for name, width in declared_widths(schema).items() if name in rows.columns}
    if not declared:
        return schema
    longest = {r["column_name"]: r["max_bytes"] or 0
               for r in string_width_profile(rows, list(declared)).collect()}
    wider = {name: longest[name] for name, width in declared.items() if longest[name] > width}
    if wider:
        log.info("widened text columns: %s", wider)
    return declare_widths(schema, wider)


def width_changes(before: T.StructType, source: DataFrame, dest: DataFrame) -> DataFrame:
    """Per text column with a declared width: that width, the longest source
    value, the width after a load and the longest value that it loaded."""
    declared, final = declared_widths(before), declared_widths(dest.schema)
    incoming, loaded = [string_width_profile(df, list(declared)).select(
        "column_name", F.coalesce("max_bytes", F.lit(0)).alias(name))
        for df, name in ((source, "longest_bytes"), (dest, "longest_loaded_bytes"))]
    def width(of: dict[str, int]):
        return F.create_map(*[F.lit(x) for pair in of.items() for x in pair])[F.col("column_name")]
    return incoming.join(loaded, "column_name").select(
        "column_name", width(declared).alias("declared_bytes"), "longest_bytes",
        width(final).alias("final_bytes"), "longest_loaded_bytes")


def check_constraints(df: DataFrame, primary_key: str, not_null: list[str],
                      widths: dict[str, int]) -> DataFrame:
    """One row counting primary-key, NOT NULL and byte-width violations."""
    key = F.col(primary_key)
    aggs = [F.count("*").alias("rows"), F.count_if(key.isNull()).alias("key_nulls"),
            (F.count(key) - F.count_distinct(key)).alias("key_repeats"),
            sum((F.count_if(F.col(c).isNull()) for c in not_null), F.lit(0)).cast("bigint")
            .alias("not_null_violations"),
            sum((F.count_if(F.octet_length(c) > w) for c, w in widths.items()), F.lit(0))
            .cast("bigint").alias("width_violations")]
    return df.agg(*aggs)


def key_stats(df: DataFrame, key: str | list[str]) -> DataFrame:
    """rows, distinct non-NULL keys, NULL keys and whether the key is unique.
    A composite key counts as NULL when any part is NULL."""
    keys = [key] if isinstance(key, str) else list(key)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    distinct = F.count_distinct(*[F.col(k) for k in keys])
    return df.agg(F.count("*").alias("rows"), distinct.alias("distinct_keys"),
                  F.count_if(any_null).alias("null_keys")).withColumn(
        "is_unique", F.col("rows") == F.col("distinct_keys"))


def key_report(checks: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """One uniqueness row per (table name, DataFrame, key column)."""
    parts = [key_stats(df, key).select(F.lit(name).alias("table_name"),
                                       F.lit(key).alias("key_column"), "*")
             for name, df, key in checks]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def assign_email_ids(supporters: DataFrame, start: int = 1) -> DataFrame:
    """A consecutive id per distinct normalised address, in UTF-8 byte order."""
    keys = supporters.select(email_key().alias("email_key"))
    return dense_ids(keys, "email_key", start)


def changed_rows(df: DataFrame, column: str, cutoff=None) -> DataFrame:
    """Rows changed at or after ``cutoff`` (all rows without one); NULL never
    qualifies. The comparison is a typed literal pushed into the scan."""
    return df if cutoff is None else df.where(F.col(column) >= ts_lit(cutoff))


# Jobs over a data folder -------------------------------------------------

def run_rename_reserved_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return rename_reserved(Crm(spark, data_dir).supporters)


def run_string_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return string_width_profile(Crm(spark, data_dir).supporters)


def run_check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_constraints(Crm(spark, data_dir).supporters, "id", ["email"], {"city": 200})


def run_check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    crm = Crm(spark, data_dir)
    return key_report([("supporters", crm.supporters, "id"), ("opens", crm.opens, "id"),
                       ("locations", crm.locations, "user_id")])


def run_assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_email_ids(Crm(spark, data_dir).supporters)


def changed_rows_report(df: DataFrame, column: str, cutoff=None) -> tuple[DataFrame, int]:
    """The delta and its row count (one aggregate job)."""
    delta = changed_rows(df, column, cutoff)
    return delta, delta.count()


def run_changed_rows(spark: SparkSession, data_dir: str, cutoff=defaults.SYNC_CUTOFF) -> DataFrame:
    delta, count = changed_rows_report(Crm(spark, data_dir).supporters, "updated_at", cutoff)
    log.info("supporters changed at or after %s: %d rows", cutoff, count)
    return delta


def run_export_changes_in_pages(spark: SparkSession, data_dir: str, cutoff=defaults.SYNC_CUTOFF,
                                page_size: int = defaults.PAGE_SIZE, path: str | None = None) -> DataFrame:
    """Supporters changed since ``cutoff`` in numbered pages, written to
    ``path``, where ``operators.paging.read_page`` finds any of them."""
    path = path or fresh_path(spark, "changed-supporters")
    write_pages(changed_rows(Crm(spark, data_dir).supporters, "updated_at", cutoff), ["updated_at", "id"], path)
    return with_pages(spark.read.parquet(path), page_size)


# Reference SQL (DuckDB).

EXPORT_CHANGES_IN_PAGES_SQL = """
SELECT (row_number() OVER (ORDER BY updated_at, id) - 1) // 1000 + 1 AS page,
       (row_number() OVER (ORDER BY updated_at, id) - 1) % 1000 + 1 AS row_in_page, *
FROM supporters WHERE updated_at >= TIMESTAMP '2024-07-01 00:00:00'
"""

STRING_WIDTH_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, max(strlen({c}))::INT AS max_bytes, "
    f"max(length({c}))::INT AS max_chars, count(*) FILTER (WHERE strlen({c}) > 256) AS over_256 "
    "FROM supporters"
    for c in ("email", "first_name", "last_name", "city", "state", "subscription_status"))

CHECK_CONSTRAINTS_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS key_nulls,
       count(id) - count(DISTINCT id) AS key_repeats,
       count(*) FILTER (WHERE email IS NULL) AS not_null_violations,
       count(*) FILTER (WHERE strlen(city) > 200) AS width_violations
FROM supporters
"""

CHECK_UNIQUE_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS rows, "
    f"count(DISTINCT {k}) AS distinct_keys, count(*) FILTER (WHERE {k} IS NULL) AS null_keys, "
    f"count(*) = count(DISTINCT {k}) AS is_unique FROM {t}"
    for t, k in (("supporters", "id"), ("opens", "id"), ("locations", "user_id")))

ASSIGN_IDS_SQL = """
SELECT email_key, row_number() OVER (ORDER BY encode(email_key)) AS id
FROM (SELECT DISTINCT lower(trim(email)) AS email_key FROM supporters
      WHERE email IS NOT NULL AND lower(trim(email)) <> '')
"""

CHANGED_ROWS_SQL = "SELECT * FROM supporters WHERE updated_at >= TIMESTAMP '2024-07-01 00:00:00'"

RENAME_RESERVED_COLUMNS_SQL = "SELECT * FROM supporters"
