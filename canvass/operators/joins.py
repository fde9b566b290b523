"""Existence tests written as semi and anti joins.

The key side of each test is reduced to distinct keys first. The partial
aggregation runs before the shuffle, so a hot key (a staff account that
opens every mailing) crosses the network once per map task instead of once
per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "__key"


def _keys(right: DataFrame, right_col: str) -> DataFrame:
    return right.select(F.col(right_col).alias(_KEY)).where(F.col(_KEY).isNotNull()).distinct()


def has_match(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right`` (EXISTS / COUNT(*) > 0)."""
    keys = _keys(right, right_col)
    return left.join(keys, left[left_col] == keys[_KEY], "left_semi")


def has_no_match(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Rows of ``left`` whose key does not occur in ``right`` (NOT EXISTS)."""
    keys = _keys(right, right_col)
    return left.join(keys, left[left_col] == keys[_KEY], "left_anti")


def not_in(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """SQL ``left_col NOT IN (SELECT right_col FROM right)``.

    Three-valued logic: one NULL in the set removes every row, an empty set
    keeps every row (NULL keys included), otherwise rows with a NULL key or a
    matching key go. The shuffled anti join does the matching; a scalar
    subquery over the set (a single value: NULL when empty, 1 without nulls,
    2 with a null) decides the two special cases, so nothing the size of the
    set is ever broadcast.
    """
    state = right.select(
        F.max(F.when(F.col(right_col).isNull(), F.lit(2)).otherwise(F.lit(1)))).scalar()
    kept = has_no_match(left, left_col, right, right_col)
    # One reference to the subquery: an empty set (state NULL -> 0) keeps
    # every row, a set without nulls (1) keeps non-NULL keys, a set with a
    # null (2) keeps none.
    need = F.when(F.col(left_col).isNotNull(), F.lit(2)).otherwise(F.lit(1))
    return kept.where(F.coalesce(state, F.lit(0)) < need)
