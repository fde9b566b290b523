"""As-of join: for each row, the latest event of the same key before it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.operators.joins import has_match
from canvass.operators.ranges import PLACE, RANGE, before_range, in_ranges


def latest_before(rows: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str,
                  event_id: str, within: timedelta, column: str) -> DataFrame:
    """``rows`` with ``column``: the whole latest event (a struct) of the same
    ``key`` at or before ``row_time`` and later than ``row_time - within``, or
    NULL. Of events at one moment, the one with the largest ``event_id`` counts.

    Rows and events are merged into one order by key and time, and every row
    takes the last event above it. Nothing is paired, so a key with very many
    rows and events costs no more than others, and its range is cut like any.
    """
    events = has_match(events, key, rows, key)
    merged = rows.select(
        F.col(key).alias("__key"), F.col(row_time).alias("__time"), F.lit(1).alias("__side"),
        F.struct(*rows.columns).alias("__row")).unionByName(events.select(
            F.col(key).alias("__key"), F.col(event_time).alias("__time"), F.lit(0).alias("__side"),
            F.col(event_id).alias("__event_id"), F.struct(*events.columns).alias("__event")),
            allowMissingColumns=True)
    placed = in_ranges(merged, ["__key", "__time", "__side", "__event_id"])

    last = placed.where("__side = 0").groupBy(RANGE).agg(F.max_by("__event", PLACE).alias("__last"))
    carried = placed.select(RANGE).distinct().join(last, RANGE, "left").select(
        RANGE, F.last("__last", ignorenulls=True).over(before_range()).alias("__carry"))
    above = Window.partitionBy(RANGE).orderBy(PLACE)
    found = (placed.withColumn("__event", F.last("__event", ignorenulls=True).over(above))
             .where("__side = 1").join(F.broadcast(carried), RANGE)
             .withColumn("__event", F.coalesce("__event", "__carry")))
    fits = (F.col("__event")[key] == F.col("__key")) & (
        F.col("__event")[event_time] > F.col("__time") - F.lit(within))
    return found.select("__row.*", F.when(fits, F.col("__event")).alias(column))
