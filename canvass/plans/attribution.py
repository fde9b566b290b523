"""Crediting gifts to the mailing or page that led to them, without a click.

Both jobs compare times of two events of one person. People with very many
events, such as staff test accounts, are handled by ``operators.asof`` and by
reducing each person to one row before a join.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.rules import qualifying_action, settled_donations
from canvass.operators.asof import latest_before
from canvass.plans import defaults
from canvass.sources.crm import Crm

MONEY = "decimal(18,2)"


def gifts_by_last_open(crm: Crm, window_days: int = defaults.OPEN_WINDOW_DAYS) -> DataFrame:
    """Each settled donation with the mailing that its donor opened last
    before giving, if that was less than ``window_days`` days before."""
    gifts = settled_donations(crm.donations, crm.payments).select(
        "donation_id", "user_id", F.col("donation_created_at").alias("given_at"),
        F.col("settled_amount").cast(MONEY).alias("amount"))
    opens = crm.opens.select("id", "user_id", "mailing_id", "created_at")
    return latest_before(gifts, opens, "user_id", "given_at", "created_at", "id",
                         timedelta(days=window_days), "opened").select(
        *gifts.columns, "opened.mailing_id", F.col("opened.created_at").alias("opened_at"))


def first_actions(actions: DataFrame) -> DataFrame:
    """(user_id, page_id, acted_at) of each person's first qualifying action;
    of several at one moment, the one with the smallest id."""
    first = F.min_by(F.struct("page_id", F.col("created_at").alias("acted_at")), F.struct("created_at", "id"))
    return (actions.where(qualifying_action() & F.col("user_id").isNotNull())
            .groupBy("user_id").agg(first.alias("first")).select("user_id", "first.*"))


def page_recruitment_value(crm: Crm) -> DataFrame:
    """Per action page: the people whose first action was there, how many of
    them gave since, and how much."""
    recruits = first_actions(crm.actions)
    gifts = settled_donations(crm.donations, crm.payments).select(
        "user_id", "donation_created_at", "settled_amount")
    since = gifts.join(recruits, "user_id").where("donation_created_at >= acted_at").groupBy(
        "user_id", "page_id").agg(F.sum("settled_amount").alias("given"))
    donors = since.groupBy("page_id").agg(F.count("*").alias("donors"), F.sum("given").alias("given"))
    pages = crm.action_pages.select(F.col("id").alias("page_id"), "title", "type")
    amount = F.coalesce("given", F.lit(0)).cast(MONEY)
    return (recruits.groupBy("page_id").agg(F.count("*").alias("recruits"))
            .join(donors, "page_id", "left").join(pages, "page_id", "left")
            .select("page_id", "title", "type", "recruits",
                    F.coalesce("donors", F.lit(0)).cast("bigint").alias("donors"), amount.alias("amount"),
                    (amount.cast("double") / F.col("recruits")).alias("amount_per_recruit")))


def run_gifts_by_last_open(spark: SparkSession, data_dir: str) -> DataFrame:
    return gifts_by_last_open(Crm(spark, data_dir))


def run_page_recruitment_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_recruitment_value(Crm(spark, data_dir))


# Reference SQL (DuckDB).

_SETTLED = """
SELECT d.id AS donation_id, d.user_id, d.created_at AS given_at, sum(p.amount) AS amount
FROM donations d JOIN payments p ON p.order_id = d.id
WHERE d.status = 'completed' AND p.status = 'completed' AND p.type IN ('sale', 'credit')
  AND p.amount > 0 AND p.success = 1
GROUP BY ALL
"""

GIFTS_BY_LAST_OPEN_SQL = f"""
WITH gifts AS ({_SETTLED}), pairs AS (
  SELECT g.donation_id, arg_max({{'m': o.mailing_id, 't': o.created_at}}, (o.created_at, o.id)) AS last
  FROM gifts g JOIN opens o ON o.user_id = g.user_id AND o.created_at <= g.given_at
    AND o.created_at > g.given_at - INTERVAL 30 DAY
  GROUP BY g.donation_id)
SELECT g.donation_id, g.user_id, g.given_at, g.amount, last.m AS mailing_id, last.t AS opened_at
FROM gifts g LEFT JOIN pairs USING (donation_id)
"""

PAGE_RECRUITMENT_VALUE_SQL = f"""
WITH gifts AS ({_SETTLED}), ranked AS (
  SELECT user_id, page_id, created_at, row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) AS nth
  FROM actions WHERE status = 'complete' AND source <> 'import' AND user_id IS NOT NULL),
people AS (
  SELECT r.page_id, r.user_id, sum(g.amount) AS given
  FROM ranked r LEFT JOIN gifts g ON g.user_id = r.user_id AND g.given_at >= r.created_at
  WHERE nth = 1 GROUP BY ALL)
SELECT p.page_id, a.title, a.type, count(*) AS recruits, count(given) AS donors,
       coalesce(sum(given), 0) AS amount, coalesce(sum(given), 0)::DOUBLE / count(*) AS amount_per_recruit
FROM people p LEFT JOIN action_pages a ON a.id = p.page_id
GROUP BY ALL
"""
