"""Consecutive identity numbers in a global order, computed in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.operators.ranges import number_rows


def dense_ids(values: DataFrame, column: str, start: int = 1,
              partitions: int | None = None) -> DataFrame:
    """(column, id) for each distinct non-NULL value, ids ``start..start+n-1``
    in ascending order of the value."""
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    return number_rows(distinct, [column], "id", start, partitions)
