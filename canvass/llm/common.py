"""Helpers shared by the corpus operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.session import work_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SPACE = "\\x20\\x09-\\x0D"  # ASCII white space, inside a character class


def saved(df: DataFrame, tidy: bool = False) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder. With ``tidy``,
    the shuffle files that this took go at once, not when Spark next looks for
    unused ones; for steps that move much data."""
    spark = df.sparkSession
    work_dir(spark)
    if not tidy:
        return df.checkpoint(eager=True)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a new frame, which takes up the setting
    finally:
        spark.conf.set(CLEANUP, before)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def total(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for NULL."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, f"[{SPACE}]+"))


def ranked(rows: DataFrame, group: str, order: list[str], position: str) -> DataFrame:
    """``rows`` with ``position``: 0, 1, ... in ``order`` within ``group``.

    The rows are range-partitioned by group and order, so a group of any size
    is spread over many tasks. A row's position is its place in its partition
    plus the group's rows in the partitions before, which take one small row
    per partition and group. The result is saved once.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = saved(
        rows.repartitionByRange(parts, group, *order).sortWithinPartitions(group, *order)
        .withColumns({"__part": F.spark_partition_id(), "__at": F.monotonically_increasing_id()}))
    runs = placed.groupBy("__part", group).agg(
        F.min("__at").alias("__first"), F.count("*").alias("__rows"))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("__part").alias("__p"), F.col(group).alias("__g"),
        (F.coalesce(F.sum("__rows").over(before), F.lit(0)) - F.col("__first")).alias("__shift"))
    return (placed.join(runs, (F.col("__part") == F.col("__p"))
                        & F.col(group).eqNullSafe(F.col("__g")))
            .withColumn(position, F.col("__at") + F.col("__shift"))
            .drop("__part", "__p", "__g", "__at", "__shift"))
