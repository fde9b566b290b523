"""Comparing a replicated table with its source, row by row.

Equal row counts can hide lost, stale and undeleted rows that cancel out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING, EXTRA, CHANGED, EQUAL = "missing", "extra", "changed", "equal"


def compare_rows(source: DataFrame, dest: DataFrame, key: str) -> DataFrame:
    """One row per key of either table: ``difference`` is 'missing' (only in
    the source), 'extra' (only in the destination), 'changed' or 'equal'.
    ``changed_columns`` names the unequal columns of a changed row, joined by
    commas. NULL equals NULL and differs from any value. The key must be unique
    and not NULL in each table, and both must have the same columns.
    """
    if sorted(source.columns) != sorted(dest.columns):
        raise ValueError(f"columns differ: {source.columns} and {dest.columns}")
    others = [name for name in source.columns if name != key]
    s = source.select(F.col(key).alias("__s"), F.struct(*source.columns).alias("__source"))
    d = dest.select(F.col(key).alias("__d"), F.struct(*source.columns).alias("__dest"))
    unequal = F.filter(F.array(F.lit(None).cast("string"), *[
        F.when(~F.col("__source")[name].eqNullSafe(F.col("__dest")[name]), F.lit(name)) for name in others]),
        lambda name: name.isNotNull())
    both = s.join(d, F.col("__s") == F.col("__d"), "full").withColumn("__unequal", unequal)
    difference = (F.when(F.col("__d").isNull(), MISSING).when(F.col("__s").isNull(), EXTRA)
                  .when(F.size("__unequal") > 0, CHANGED).otherwise(EQUAL))
    return both.select(F.coalesce("__s", "__d").alias(key), difference.alias("difference"),
                       F.when(difference == CHANGED, F.array_join("__unequal", ",")).alias("changed_columns"))


def difference_counts(compared: DataFrame) -> DataFrame:
    """One row: how many rows are equal, missing, extra and changed."""
    return compared.agg(*[F.count_if(F.col("difference") == kind).alias(kind)
                          for kind in (EQUAL, MISSING, EXTRA, CHANGED)])
