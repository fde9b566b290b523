"""Donor scores for picking the audience and the ask of an appeal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators.ranges import running_total
from canvass.plans.fundraising import donor_totals
from canvass.session import work_dir
from canvass.sources.crm import Crm

SCORES = 5


def with_score(df: DataFrame, value: str, column: str, scores: int = SCORES) -> DataFrame:
    """``df`` with ``column``: 1 plus the whole part of ``scores`` times the
    share of rows whose ``value`` is strictly smaller. NULL has no score.

    Rows are counted per distinct value and the counts added up in order. All
    that comes back to the rows is where each score begins, an array of at most
    ``scores`` values.
    """
    known = df.where(F.col(value).isNotNull())
    worse = running_total(known.groupBy(value).agg(F.count("*").alias("rows")), [value], "rows", "worse")
    score = (1 + F.floor(scores * F.col("worse") / known.select(F.count("*")).scalar())).cast("int")
    starts = worse.groupBy(score.alias("score")).agg(F.min(value).alias("least")).select(
        F.collect_list(F.struct("score", "least"))).scalar()
    reached = F.filter("__starts", lambda start: start["least"] <= F.col(value))
    return df.withColumn("__starts", starts).withColumn(
        column, F.array_max(F.transform(reached, lambda start: start["score"]))).drop("__starts")


def donor_rfm_segments(crm: Crm) -> DataFrame:
    """Every donor with scores from 1 (worst) to 5 for how recently, how often
    and how much they gave, and the three digits as a segment."""
    work_dir(crm.spark)
    donors = donor_totals(crm).select("user_id", "last_gift_at", "gift_count", "total_amount").checkpoint()
    measures = {"recency_score": "last_gift_at", "frequency_score": "gift_count",
                "amount_score": "total_amount"}
    scored = donors
    for name, value in measures.items():
        scored = with_score(scored, value, name)
    return scored.withColumn("segment", F.concat(*[F.col(name).cast("string") for name in measures]))


def run_donor_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return donor_rfm_segments(Crm(spark, data_dir))


# Reference SQL (DuckDB).

DONOR_RFM_SEGMENTS_SQL = """
WITH donors AS (
  SELECT d.user_id, max(d.created_at) AS last_gift_at, count(*) AS gift_count, sum(p.amount) AS total_amount
  FROM donations d JOIN payments p ON p.order_id = d.id
  WHERE d.status = 'completed' AND p.status = 'completed' AND p.type IN ('sale', 'credit')
    AND p.amount > 0 AND p.success = 1 AND d.user_id IS NOT NULL
  GROUP BY d.user_id),
scored AS (
  SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_gift_at) - 1) // count(*) OVER ())::INT AS r,
         (1 + 5 * (rank() OVER (ORDER BY gift_count) - 1) // count(*) OVER ())::INT AS f,
         (1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER ())::INT AS a
  FROM donors)
SELECT user_id, last_gift_at, gift_count, total_amount, r AS recency_score, f AS frequency_score,
       a AS amount_score, r::VARCHAR || f || a AS segment
FROM scored
"""
