"""Physical layout of written tables: rows grouped by a distribution key and
ordered by a sort key.

Rows are range-partitioned on (distkey, sortkey) and sorted within each
partition. Range partitioning on both columns keeps each key's rows in
contiguous files and, unlike hashing on the key alone, lets one very large
key spread over several partitions by its sort column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_layout(df: DataFrame, distkey: str | None = None, sortkey: str | None = None,
                partitions: int | None = None) -> DataFrame:
    cols = [c for c in (distkey, sortkey) if c]
    if not cols:
        return df
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *[F.col(c) for c in cols]).sortWithinPartitions(*cols)
