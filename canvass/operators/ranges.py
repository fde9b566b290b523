"""A total order of a large table, worked on in parallel.

A window without PARTITION BY moves every row into one task. Here the rows are
range-partitioned and sorted instead, so each range holds about equally many
rows however often a key repeats. What crosses from one range to the next (a
count, a last value) fits in a table with one row per range, which is broadcast.
There are as many ranges as shuffle partitions, fewer where adaptive execution
joins small ones.

The ranges are written once to the shared checkpoint folder: both uses of them
see the same ranges, and a lost executor reads them back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.session import work_dir

RANGE, PLACE = "__range", "__place"


def in_ranges(df: DataFrame, order: list[str | Column], partitions: int | None = None) -> DataFrame:
    """``df`` cut into ranges of ``order``. ``__range`` numbers them and
    ``__place`` rises with the order, within a range and from one to the next."""
    work_dir(df.sparkSession)
    cut = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return cut.sortWithinPartitions(*order).withColumns(
        {RANGE: F.spark_partition_id(), PLACE: F.monotonically_increasing_id()}).checkpoint(eager=True)


def before_range() -> Window:
    """All ranges before the present one, for tables with one row per range."""
    return Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)


def number_rows(df: DataFrame, order: list[str | Column], column: str, start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """``df`` with ``column``: ``start``, ``start + 1``, ... in ``order``."""
    placed = in_ranges(df, order, partitions)
    ranges = placed.groupBy(RANGE).agg(F.min(PLACE).alias("__first"), F.count("*").alias("__rows"))
    shift = ranges.select(RANGE, (F.coalesce(F.sum("__rows").over(before_range()), F.lit(0))
                                  - F.col("__first") + F.lit(start)).alias("__shift"))
    return (placed.join(F.broadcast(shift), RANGE)
            .withColumn(column, (F.col(PLACE) + F.col("__shift")).cast("bigint"))
            .drop(RANGE, PLACE, "__shift"))


def running_total(df: DataFrame, order: list[str | Column], amount: str, column: str) -> DataFrame:
    """``df`` with ``column``: the sum of ``amount`` over all rows before."""
    placed = in_ranges(df, order)
    ranges = placed.groupBy(RANGE).agg(F.sum(amount).alias("__sum"))
    carried = ranges.select(RANGE, F.coalesce(F.sum("__sum").over(before_range()), F.lit(0)).alias("__carry"))
    within = Window.partitionBy(RANGE).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn(column, F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(F.broadcast(carried), RANGE)
            .withColumn(column, F.col(column) + F.col("__carry")).drop(RANGE, PLACE, "__carry"))
