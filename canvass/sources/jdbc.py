"""Reading and writing the CRM database and the warehouse over JDBC.

Reads are split into parallel range queries on a numeric or timestamp
column, so no single connection pulls a whole table; filters on the
returned DataFrame are pushed into each query's WHERE clause.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# URL prefixes of the databases the sync jobs talk to.
SUPPORTED_PREFIXES = ("jdbc:mysql:", "jdbc:postgresql:", "jdbc:redshift:")


def check_url(url: str) -> str:
    if not url.startswith(SUPPORTED_PREFIXES):
        raise ValueError(f"unsupported database type in {url.split('//')[0]!r}")
    return url


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound=None, upper_bound=None, num_partitions: int | None = None,
              properties: dict[str, str] | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read a table; with a partition column and bounds, in parallel ranges."""
    reader = spark.read.format("jdbc").option("url", check_url(url)).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batch_size: int = 10000,
               truncate: bool = False, column_types: str | None = None) -> None:
    """Write a DataFrame; ``truncate`` with overwrite keeps the table's
    definition, ``column_types`` sets declared types when creating it."""
    writer = (df.write.format("jdbc").option("url", check_url(url)).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("truncate", str(truncate).lower()))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def upsert_statements(table: str, staging: str, keys: list[str],
                      columns: list[str]) -> list[str]:
    """SQL that replaces ``table`` rows by key with the staged rows: delete
    the matching keys, then insert the staged rows."""
    match = " AND ".join(f"s.{k} = {table}.{k}" for k in keys)
    cols = ", ".join(columns)
    return [f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {match})",
            f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}"]


def upsert_jdbc(df: DataFrame, url: str, table: str, keys: list[str],
                properties: dict[str, str] | None = None, batch_size: int = 10000) -> None:
    """Upsert ``df`` into a database table by ``keys``.

    Spark's JDBC writer cannot merge, so the rows are first written in
    parallel to a staging table; then, over one connection, the matching
    keys are deleted and the staged rows inserted in a single transaction,
    and the staging table this call created is dropped. Only SQL text goes
    through the driver, never rows.
    """
    staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
    write_jdbc(df, url, staging, mode="overwrite", properties=properties, batch_size=batch_size)
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in (properties or {}).items():
        props.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        statement = conn.createStatement()
        for sql in upsert_statements(table, staging, keys, df.columns):
            statement.executeUpdate(sql)
        conn.commit()
        conn.setAutoCommit(True)
        statement.executeUpdate(f"DROP TABLE {staging}")
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
