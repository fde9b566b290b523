"""Values of the row before, over a total order of a large table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.operators.ranges import PLACE, RANGE, in_ranges


def lag_over_order(df: DataFrame, value: str, order: list[str | Column], out: str,
                   partitions: int | None = None) -> DataFrame:
    """Add ``out``: the ``value`` of the preceding row in ``order`` (NULL for
    the first). The order must be total for the result to be deterministic."""
    placed = in_ranges(df, order, partitions)
    last = placed.groupBy(RANGE).agg(F.max_by(F.struct(value), PLACE).alias("__last"))
    carried = last.select(RANGE, F.lag(F.col("__last")[value]).over(Window.orderBy(RANGE)).alias("__carry"))
    within = Window.partitionBy(RANGE).orderBy(PLACE)
    return (placed.withColumns({"__row": F.row_number().over(within), out: F.lag(value).over(within)})
            .join(F.broadcast(carried), RANGE)
            .withColumn(out, F.when(F.col("__row") == 1, F.col("__carry")).otherwise(F.col(out)))
            .drop(RANGE, PLACE, "__row", "__carry"))


def percent_growth(current: str, previous: str) -> Column:
    """``100 * (current - previous) / previous`` in integer arithmetic,
    truncated toward zero; NULL without a previous value or when it is 0."""
    return F.when(F.col(previous) != 0,
                  F.expr(f"(100 * ({current} - {previous})) div {previous}"))
