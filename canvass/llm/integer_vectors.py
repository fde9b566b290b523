"""Vectors as whole numbers, for results that are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 2**27  # components up to here keep squared distances within 64 bits


def integer_vectors(rows: DataFrame, key: str, vector: str, scale: int, carry: tuple[str, ...] = ()) -> DataFrame:
    """``id``, ``row`` (the columns named in ``carry``) and ``v``: each component
    x as floor(scale * x). Vectors that are NULL or hold NULL, non-finite or
    scaled components of 2**27 or more are left out."""
    scaled = F.transform(rows[vector].cast("array<double>"), lambda x: x * scale)
    fits: Column = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return rows.select(rows[key].alias("id"), F.struct(F.lit(0).alias("_"), *[rows[c] for c in carry]).alias("row"),
                       scaled.alias("v")).where(fits).withColumn(
        "v", F.transform("v", lambda x: F.floor(x).cast("int")))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A column of equally long integer arrays as a matrix, one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.int64)


def component_sums(labels: np.ndarray, values: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows per label and their componentwise sums."""
    sums = np.zeros((groups, values.shape[1]), np.int64)
    np.add.at(sums, labels, values)
    return np.bincount(labels, minlength=groups), sums


def floor_means(old: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Componentwise floor(sum / count); groups without rows keep the old ones."""
    return np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], old)
