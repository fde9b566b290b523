"""Donation reporting on settled gifts.

A settled payment is a completed, successful sale or credit of a positive
amount whose donation is completed (``functions.rules.settled_payments``).
Date ranges are applied to the donation's ``created_at`` before the join so
they reach the donations scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.functions.rules import settled_donations, settled_payments
from canvass.functions.time import month_start, ts_lit, week_range_bounds, week_start, year_bounds
from canvass.operators.window import percent_growth
from canvass.plans import defaults
from canvass.sources.crm import Crm

MONEY = "decimal(18,2)"
# Relative accuracy parameter of the approximate percentiles (error 1/N).
PERCENTILE_ACCURACY = 10000


def _created_between(lo, hi):
    return (F.col("created_at") >= ts_lit(lo)) & (F.col("created_at") < ts_lit(hi))


def weekly_fundraising(crm: Crm, start: date = defaults.YEAR_START,
                       end: date = defaults.YEAR_END) -> DataFrame:
    """Weekly totals of settled payments for weeks starting in [start, end],
    with distinct donors and week-over-week donor growth.

    The result has one row per week, so the growth window runs over at most
    a few dozen rows per year of range.
    """
    lo, hi = week_range_bounds(start, end)
    gifts = settled_payments(crm.donations, crm.payments, _created_between(lo, hi))
    gifts = gifts.withColumn("fundraiser_week", week_start("donation_created_at")).where(
        F.col("fundraiser_week").between(F.lit(start), F.lit(end)))
    weekly = gifts.groupBy("fundraiser_week").agg(
        F.sum("amount").cast(MONEY).alias("fundraiser_sum"),
        F.count("*").alias("gift_count"),
        F.count_distinct("user_id").alias("number_of_donors"),
        F.max("amount").alias("highest_donation"),
        F.min("amount").alias("lowest_donation"))
    prev = F.lag("number_of_donors").over(Window.orderBy("fundraiser_week"))
    return (weekly.withColumn("__prev", prev)
            .select("fundraiser_week", "fundraiser_sum", "gift_count", "number_of_donors",
                    (F.col("fundraiser_sum").cast("double") / F.col("gift_count"))
                    .alias("average_donation"),
                    "highest_donation", "lowest_donation",
                    percent_growth("number_of_donors", "__prev").cast("bigint")
                    .alias("donor_growth")))


def donor_totals(crm: Crm) -> DataFrame:
    """Lifetime settled giving per donor."""
    gifts = settled_payments(crm.donations.where(F.col("user_id").isNotNull()), crm.payments)
    return gifts.groupBy("user_id").agg(
        F.count("*").alias("gift_count"),
        F.count_distinct("donation_id").alias("donation_count"),
        F.sum("amount").cast(MONEY).alias("total_amount"),
        F.min("donation_created_at").alias("first_gift_at"),
        F.max("donation_created_at").alias("last_gift_at"))


def lapsed_donors(crm: Crm, last_year: int = defaults.REPORT_YEAR - 1,
                  this_year: int = defaults.REPORT_YEAR) -> DataFrame:
    """Donors with a settled donation in ``last_year`` and none in
    ``this_year``."""
    lo, _ = year_bounds(min(last_year, this_year))
    _, hi = year_bounds(max(last_year, this_year))
    gifts = settled_donations(crm.donations.where(F.col("user_id").isNotNull()),
                              crm.payments, _created_between(lo, hi))
    year = F.year("donation_created_at")
    per_user = gifts.groupBy("user_id").agg(
        F.count_if(year == last_year).alias("gifts_last"),
        F.sum(F.when(year == last_year, F.col("settled_amount"))).alias("amount_last"),
        F.max(F.when(year == last_year, F.col("donation_created_at"))).alias("last_gift_at"),
        F.count_if(year == this_year).alias("gifts_this"))
    return per_user.where((F.col("gifts_last") > 0) & (F.col("gifts_this") == 0)).select(
        "user_id", F.col("gifts_last").alias(f"gifts_{last_year}"),
        F.col("amount_last").cast(MONEY).alias(f"amount_{last_year}"), "last_gift_at")


def _donor_periods(crm: Crm, period) -> DataFrame:
    gifts = settled_donations(crm.donations.where(F.col("user_id").isNotNull()), crm.payments)
    return gifts.select("user_id", period("donation_created_at").alias("period")).distinct()


def donor_retention_cohorts(crm: Crm) -> DataFrame:
    """Monthly cohorts by first settled donation, with how many of each
    cohort give again in each later month."""
    months = _donor_periods(crm, month_start)
    firsts = months.groupBy("user_id").agg(F.min("period").alias("cohort_month"))
    tagged = months.join(firsts, "user_id")
    since = ((F.year("period") * 12 + F.month("period"))
             - (F.year("cohort_month") * 12 + F.month("cohort_month"))).cast("int")
    active = tagged.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("donors"))
    sizes = firsts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "donors", "cohort_size")


def new_vs_returning_weekly(crm: Crm) -> DataFrame:
    """Per week: donors giving for the first time, and donors who had given
    in an earlier week."""
    weeks = _donor_periods(crm, week_start)
    firsts = weeks.groupBy("user_id").agg(F.min("period").alias("first_week"))
    tagged = weeks.join(firsts, "user_id")
    return tagged.groupBy(F.col("period").alias("week_start")).agg(
        F.count_if(F.col("period") == F.col("first_week")).alias("new_donors"),
        F.count_if(F.col("period") > F.col("first_week")).alias("returning_donors"))


def gifts_by_state(crm: Crm, year: int = defaults.REPORT_YEAR) -> DataFrame:
    """Settled giving of one year per donor state (trimmed, upper case)."""
    lo, hi = year_bounds(year)
    gifts = settled_payments(crm.donations, crm.payments, _created_between(lo, hi))
    states = crm.supporters.select(F.col("id").alias("user_id"),
                                   F.upper(F.trim(F.col("state"))).alias("state"))
    joined = gifts.join(states, "user_id", "left")
    return joined.groupBy("state").agg(
        F.sum("amount").cast(MONEY).alias("total_amount"),
        F.count_distinct("donation_id").alias("donations"),
        F.count_distinct("user_id").alias("donors"))


def top_donors(crm: Crm, year: int = defaults.REPORT_YEAR, top: int = 100) -> DataFrame:
    """The ``top`` largest donors of a year by settled amount (ties by id).

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task,
    so only ``top`` rows per partition move.
    """
    lo, hi = year_bounds(year)
    gifts = settled_payments(crm.donations.where(F.col("user_id").isNotNull()), crm.payments,
                             _created_between(lo, hi))
    totals = gifts.groupBy("user_id").agg(F.sum("amount").cast(MONEY).alias("total_amount"),
                                          F.count("*").alias("gift_count"))
    best = totals.orderBy(F.col("total_amount").desc(), F.col("user_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("total_amount").desc(), F.col("user_id")))
    return best.select(rank.cast("int").alias("rank"), "user_id", "total_amount", "gift_count")


def campaigner_team_revenue(crm: Crm) -> DataFrame:
    """Settled money per campaigner team of the mailing that drove the
    action that took the gift."""
    gifts = settled_payments(crm.donations.where(F.col("action_id").isNotNull()), crm.payments)
    acts = crm.actions.select(F.col("id").alias("action_id"), "mailing_id")
    mails = crm.mailings.select(F.col("id").alias("mailing_id"), "campaigner_id")
    teams = crm.campaigners.select("campaigner_id", "team")
    attributed = gifts.join(acts, "action_id").join(mails, "mailing_id").join(
        teams, "campaigner_id", "left")
    return attributed.groupBy("team").agg(
        F.count_distinct("mailing_id").alias("mailings"),
        F.sum("amount").cast(MONEY).alias("total_amount"),
        F.count_distinct("donation_id").alias("donations"))


def recurring_plans_by_account(crm: Crm) -> DataFrame:
    """Recurring plans per (account, status, period) as stored."""
    return crm.recurring_plans.groupBy("account", "status", "period").agg(
        F.count("*").alias("plans"),
        F.sum("amount").cast(MONEY).alias("amount_sum"),
        F.count_distinct("order_id").alias("orders"))


def active_recurring_donors(crm: Crm, account: str = defaults.RECURRING_ACCOUNT) -> DataFrame:
    """Donors with active plans on ``account`` and their rounded plan total
    (halves away from zero)."""
    plans = crm.recurring_plans.where((F.col("status") == "active") & (F.col("account") == account))
    gifts = crm.donations.where(F.col("user_id").isNotNull()).select(
        F.col("id").alias("order_id"), "user_id")
    return plans.join(gifts, "order_id").groupBy("user_id").agg(
        F.count("*").alias("plans"),
        F.round(F.sum("amount"), 0).cast(MONEY).alias("recurring_donor_amount"))


def recurring_revenue_monthly(crm: Crm) -> DataFrame:
    """Monthly value of active recurring plans per payment account.

    Plans with status exactly 'active' are summed per account and period
    (exact decimal sums), then weekly totals are scaled by 52/12 and yearly
    ones by 1/12; the monthly value is rounded to cents. Plans with another
    period are counted in ``plans`` but add no value.
    """
    active = crm.recurring_plans.where(F.col("status") == "active")
    per = F.col("period")

    def total(period):
        return F.coalesce(F.sum(F.when(per == period, F.col("amount"))), F.lit(0))

    by_account = active.groupBy("account").agg(
        F.count("*").alias("plans"), total("months").alias("__m"), total("weeks").alias("__w"),
        total("years").alias("__y"))
    monthly = F.col("__m") + F.col("__w") * 52 / 12 + F.col("__y") / 12
    return by_account.select("account", "plans",
                             F.round(monthly, 2).cast(MONEY).alias("monthly_amount"))


def approx_gift_quantiles_weekly(crm: Crm, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per week of all time: exact gift count and approximate median and 90th
    percentile of settled payment amounts (one sketch per week and task)."""
    gifts = settled_payments(crm.donations, crm.payments).withColumn(
        "week_start", week_start("donation_created_at"))
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return gifts.groupBy("week_start").agg(F.count("*").alias("gift_count"), q.alias("__q")).select(
        "week_start", "gift_count", F.col("__q")[0].cast(MONEY).alias("p50"),
        F.col("__q")[1].cast(MONEY).alias("p90"))


def supporter_activity_summary(crm: Crm) -> DataFrame:
    """One row per supporter with action, open and settled-gift counts and the
    latest of each. Each side is aggregated to one row per person before the
    joins, so the joins are one-to-one."""
    acts = crm.actions.groupBy("user_id").agg(F.count("*").alias("actions"),
                                             F.max("created_at").alias("last_action_at"))
    opens = (crm.opens.dropDuplicates(["id"]).where(F.col("user_id").isNotNull())
             .groupBy("user_id").agg(F.count("*").alias("opens"),
                                     F.max("created_at").alias("last_open_at")))
    gifts = (settled_donations(crm.donations.where(F.col("user_id").isNotNull()), crm.payments)
             .groupBy("user_id").agg(F.count("*").alias("settled_donations"),
                                     F.sum("settled_amount").alias("settled_amount"),
                                     F.max("donation_created_at").alias("last_gift_at")))
    people = crm.supporters.select(F.col("id").alias("user_id"))
    out = (people.join(acts, "user_id", "left").join(opens, "user_id", "left")
           .join(gifts, "user_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "user_id", F.coalesce("actions", zero).alias("actions"), "last_action_at",
        F.coalesce("opens", zero).alias("opens"), "last_open_at",
        F.coalesce("settled_donations", zero).alias("settled_donations"),
        F.coalesce("settled_amount", F.lit(0)).cast(MONEY).alias("settled_amount"),
        "last_gift_at")


def supporter_density_grid(crm: Crm) -> DataFrame:
    """Distinct supporters per one-degree cell of geocoded locations."""
    lon, lat = F.col("longitude"), F.col("latitude")
    kept = crm.locations.where(lon.isNotNull() & lat.isNotNull() & ~((lon == 0) & (lat == 0)))
    return kept.groupBy(F.floor(lat).cast("int").alias("lat_cell"),
                        F.floor(lon).cast("int").alias("lon_cell")).agg(
        F.count_distinct("user_id").alias("supporters"))


# Jobs over a data folder -------------------------------------------------

def order_payment_differences(crm: Crm) -> DataFrame:
    """Orders whose received money isn't what the donation says: charged twice,
    never paid, refunded without a note, or paid without an order."""
    counted = (F.col("status") == "completed") & (F.col("success") == 1) & F.col("type").isin("sale", "credit", "refund")
    paid = crm.payments.where(counted).groupBy("order_id").agg(
        F.sum("amount").alias("received"), F.count("*").alias("payments"))
    orders = crm.donations.select(F.col("id").alias("order_id"), F.col("status").alias("donation_status"), "total")
    money = lambda value: F.coalesce(value, F.lit(0)).cast(MONEY)
    expected = money(F.when(F.col("donation_status") == "completed", F.col("total")))
    return (orders.join(paid, "order_id", "full")
            .select("order_id", "donation_status", F.col("total").cast(MONEY).alias("total"),
                    expected.alias("expected"), money(F.col("received")).alias("received"),
                    F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"))
            .where("expected <> received")
            .select("order_id", "donation_status", "total", "expected", "received",
                    (F.col("received") - F.col("expected")).cast(MONEY).alias("difference"), "payments"))


def run_order_payment_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_payment_differences(Crm(spark, data_dir))


def run_weekly_fundraising(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_fundraising(Crm(spark, data_dir))


def run_donor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return donor_totals(Crm(spark, data_dir))


def run_lapsed_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    return lapsed_donors(Crm(spark, data_dir))


def run_donor_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return donor_retention_cohorts(Crm(spark, data_dir))


def run_new_vs_returning_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_vs_returning_weekly(Crm(spark, data_dir))


def run_gifts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return gifts_by_state(Crm(spark, data_dir))


def run_top_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_donors(Crm(spark, data_dir))


def run_campaigner_team_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigner_team_revenue(Crm(spark, data_dir))


def run_recurring_plans_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return recurring_plans_by_account(Crm(spark, data_dir))


def run_active_recurring_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_recurring_donors(Crm(spark, data_dir))


def run_recurring_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return recurring_revenue_monthly(Crm(spark, data_dir))


def run_approx_gift_quantiles_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_gift_quantiles_weekly(Crm(spark, data_dir))


def run_supporter_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return supporter_activity_summary(Crm(spark, data_dir))


def run_supporter_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return supporter_density_grid(Crm(spark, data_dir))


# Reference SQL (DuckDB).

_SETTLED = """
settled AS (
  SELECT p.id AS payment_id, p.amount, d.id AS donation_id, d.user_id, d.action_id,
         d.created_at AS donation_created_at
  FROM payments p JOIN donations d ON d.id = p.order_id
  WHERE p.status = 'completed' AND p.type IN ('sale', 'credit') AND p.amount > 0
    AND p.success = 1 AND d.status = 'completed')
"""

WEEKLY_FUNDRAISING_SQL = f"""
WITH {_SETTLED},
w AS (
  SELECT date_trunc('week', donation_created_at)::DATE AS fundraiser_week,
         sum(amount)::DECIMAL(18,2) AS fundraiser_sum, count(*) AS gift_count,
         count(DISTINCT user_id) AS number_of_donors,
         max(amount) AS highest_donation, min(amount) AS lowest_donation
  FROM settled
  WHERE date_trunc('week', donation_created_at)::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  GROUP BY 1),
g AS (SELECT *, lag(number_of_donors) OVER (ORDER BY fundraiser_week) AS p FROM w)
SELECT fundraiser_week, fundraiser_sum, gift_count, number_of_donors,
       fundraiser_sum::DOUBLE / gift_count AS average_donation,
       highest_donation, lowest_donation,
       CASE WHEN p <> 0 THEN (100 * (number_of_donors - p)) // p END AS donor_growth
FROM g
"""

DONOR_TOTALS_SQL = f"""
WITH {_SETTLED}
SELECT user_id, count(*) AS gift_count, count(DISTINCT donation_id) AS donation_count,
       sum(amount)::DECIMAL(18,2) AS total_amount,
       min(donation_created_at) AS first_gift_at, max(donation_created_at) AS last_gift_at
FROM settled WHERE user_id IS NOT NULL GROUP BY user_id
"""

LAPSED_DONORS_SQL = f"""
WITH {_SETTLED},
sd AS (SELECT donation_id, user_id, donation_created_at, sum(amount) AS amt
       FROM settled WHERE user_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT user_id, count(*) FILTER (WHERE year(donation_created_at) = 2023) AS gifts_2023,
       sum(amt) FILTER (WHERE year(donation_created_at) = 2023)::DECIMAL(18,2) AS amount_2023,
       max(donation_created_at) FILTER (WHERE year(donation_created_at) = 2023) AS last_gift_at
FROM sd GROUP BY user_id
HAVING count(*) FILTER (WHERE year(donation_created_at) = 2023) > 0
   AND count(*) FILTER (WHERE year(donation_created_at) = 2024) = 0
"""

DONOR_RETENTION_COHORTS_SQL = f"""
WITH {_SETTLED},
m AS (SELECT DISTINCT user_id, date_trunc('month', donation_created_at)::DATE AS month
      FROM settled WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY user_id),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month,
       ((year(m.month) * 12 + month(m.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)))::INT
           AS months_since,
       count(DISTINCT m.user_id) AS donors, sz.cohort_size
FROM m JOIN c USING (user_id) JOIN sz USING (cohort_month)
GROUP BY 1, 2, sz.cohort_size
"""

NEW_VS_RETURNING_WEEKLY_SQL = f"""
WITH {_SETTLED},
w AS (SELECT DISTINCT user_id, date_trunc('week', donation_created_at)::DATE AS wk
      FROM settled WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(wk) AS first_week FROM w GROUP BY user_id)
SELECT wk AS week_start,
       count(DISTINCT CASE WHEN wk = first_week THEN user_id END) AS new_donors,
       count(DISTINCT CASE WHEN wk > first_week THEN user_id END) AS returning_donors
FROM w JOIN f USING (user_id) GROUP BY wk
"""

GIFTS_BY_STATE_SQL = f"""
WITH {_SETTLED}
SELECT upper(trim(u.state)) AS state, sum(s.amount)::DECIMAL(18,2) AS total_amount,
       count(DISTINCT s.donation_id) AS donations, count(DISTINCT s.user_id) AS donors
FROM settled s LEFT JOIN supporters u ON u.id = s.user_id
WHERE s.donation_created_at >= TIMESTAMP '2024-01-01' AND s.donation_created_at < TIMESTAMP '2025-01-01'
GROUP BY 1
"""

TOP_DONORS_SQL = f"""
WITH {_SETTLED},
t AS (SELECT user_id, sum(amount)::DECIMAL(18,2) AS total_amount, count(*) AS gift_count
      FROM settled
      WHERE user_id IS NOT NULL AND donation_created_at >= TIMESTAMP '2024-01-01'
        AND donation_created_at < TIMESTAMP '2025-01-01'
      GROUP BY user_id)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_amount DESC, user_id)::INT AS rank,
         user_id, total_amount, gift_count FROM t) WHERE rank <= 100
"""

CAMPAIGNER_TEAM_REVENUE_SQL = f"""
WITH {_SETTLED}
SELECT c.team, count(DISTINCT m.id) AS mailings, sum(s.amount)::DECIMAL(18,2) AS total_amount,
       count(DISTINCT s.donation_id) AS donations
FROM settled s JOIN actions a ON a.id = s.action_id JOIN mailings m ON m.id = a.mailing_id
LEFT JOIN campaigners c ON c.campaigner_id = m.campaigner_id
GROUP BY c.team
"""

RECURRING_PLANS_BY_ACCOUNT_SQL = """
SELECT account, status, period, count(*) AS plans, sum(amount)::DECIMAL(18,2) AS amount_sum,
       count(DISTINCT order_id) AS orders
FROM recurring_plans GROUP BY 1, 2, 3
"""

ACTIVE_RECURRING_DONORS_SQL = """
SELECT d.user_id, count(*) AS plans, round(sum(r.amount), 0)::DECIMAL(18,2) AS recurring_donor_amount
FROM recurring_plans r JOIN donations d ON d.id = r.order_id
WHERE r.status = 'active' AND r.account = 'primary' AND d.user_id IS NOT NULL
GROUP BY d.user_id
"""

SUPPORTER_ACTIVITY_SUMMARY_SQL = f"""
WITH {_SETTLED},
a AS (SELECT user_id, count(*) AS n, max(created_at) AS last FROM actions GROUP BY 1),
o AS (SELECT user_id, count(DISTINCT id) AS n, max(created_at) AS last FROM opens
      WHERE user_id IS NOT NULL GROUP BY 1),
g AS (SELECT user_id, count(DISTINCT donation_id) AS n, sum(amount) AS amt,
             max(donation_created_at) AS last FROM settled WHERE user_id IS NOT NULL GROUP BY 1)
SELECT u.id AS user_id, coalesce(a.n, 0) AS actions, a.last AS last_action_at,
       coalesce(o.n, 0) AS opens, o.last AS last_open_at,
       coalesce(g.n, 0) AS settled_donations, coalesce(g.amt, 0)::DECIMAL(18,2) AS settled_amount,
       g.last AS last_gift_at
FROM supporters u LEFT JOIN a ON a.user_id = u.id LEFT JOIN o ON o.user_id = u.id
LEFT JOIN g ON g.user_id = u.id
"""

SUPPORTER_DENSITY_GRID_SQL = """
SELECT floor(latitude)::INT AS lat_cell, floor(longitude)::INT AS lon_cell,
       count(DISTINCT user_id) AS supporters
FROM locations
WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT (longitude = 0 AND latitude = 0)
GROUP BY 1, 2
"""

RECURRING_REVENUE_MONTHLY_SQL = """
WITH a AS (
  SELECT account, count(*) AS plans,
         coalesce(sum(amount) FILTER (WHERE period = 'months'), 0) AS m,
         coalesce(sum(amount) FILTER (WHERE period = 'weeks'), 0) AS w,
         coalesce(sum(amount) FILTER (WHERE period = 'years'), 0) AS y
  FROM recurring_plans WHERE status = 'active' GROUP BY account)
SELECT account, plans, round(m + w * 52 / 12 + y / 12, 2)::DECIMAL(18,2) AS monthly_amount FROM a
"""

ORDER_PAYMENT_DIFFERENCES_SQL = """
WITH money AS (
  SELECT id AS order_id, CASE WHEN status = 'completed' THEN total ELSE 0 END AS expected, 0 AS received, 0 AS n
  FROM donations
  UNION ALL
  SELECT order_id, 0, amount, 1 FROM payments
  WHERE status = 'completed' AND success = 1 AND type IN ('sale', 'credit', 'refund'))
SELECT m.order_id, any_value(d.status) AS donation_status, any_value(d.total) AS total, sum(expected) AS expected,
       sum(received) AS received, sum(received) - sum(expected) AS difference, sum(n) AS payments
FROM money m LEFT JOIN donations d ON d.id = m.order_id
GROUP BY m.order_id HAVING sum(received) <> sum(expected)
"""
