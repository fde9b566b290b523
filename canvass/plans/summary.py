"""The wide weekly donor, mailing and campaigner summary table.

The table is defined by a chain of left joins from supporters to their
locations, actions, the action's page and mailing, its campaigner, the
supporter's donations, their payments, recurring plans, subject lines and
distinct opens of the last 30 days of that mailing (by any user), filtered to settled
payments in the week range and grouped by 18 keys, some of them not output.
Because donations join on the user rather than the action, and opens on the
mailing only, each gift is repeated once per action, subject line, location
and recent open; sums and counts carry that repetition. The weekly growth is
a LAG over week order.

Instead of materialising that fan-out (a gift of a user who acted on the
national mailing repeats once per recent open of it) each side is first
reduced to counts per group key - locations per (user, coordinates),
actions per (user, mailing), subjects per (mailing, text), recent opens per
mailing, plans per (order, status, account) - and the multiplicities are
multiplied as weights. A page occurs once and supplies no column, so its join
changes nothing and is left out. Sums and counts over the weighted rows equal those
over the joined rows. The growth LAG uses ``operators.window.lag_over_order``
with ties broken by the remaining keys, nulls last, so it is deterministic
and never runs in one task.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.rules import deployment_type, settled_payments
from canvass.functions.time import minus_days, to_datetime, ts_lit, week_range_bounds, week_start
from canvass.operators.window import lag_over_order, percent_growth
from canvass.plans import defaults
from canvass.plans.mailings import emails_sent_total
from canvass.session import fresh_path
from canvass.sources.crm import Crm
from canvass.sources.versioned import VersionedTable

MONEY = "decimal(18,2)"

SUMMARY_COLUMNS = (
    "fundraiser_week", "user_id", "email_address", "donor_city", "donor_state", "longitude",
    "latitude", "email_open", "email_produce_donation", "first_time_donor", "recurring_donor",
    "recurring_donor_amount", "mail_deployment_type", "mailing_id", "subject_line",
    "campaigner_first_name", "campaigner_last_name", "team", "fundraiser_sum",
    "number_of_donators", "emails_sent", "average_donation", "highest_donation",
    "minimumn_donation", "donator_growth", "open_rate",
)


def donation_summary(crm: Crm, start: date = defaults.YEAR_START, end: date = defaults.YEAR_END,
                     as_of: datetime = defaults.AS_OF,
                     recurring_account: str = defaults.RECURRING_ACCOUNT,
                     campaigner_key: str = "campaigner_id",
                     window_days: int = defaults.OPEN_WINDOW_DAYS) -> DataFrame:
    """Build the summary. ``campaigner_key`` is the mailings column matched to
    ``campaigners.campaigner_id``."""
    as_of = to_datetime(as_of)
    recent_cut = ts_lit(minus_days(as_of, window_days))
    lo, hi = week_range_bounds(start, end)
    created = F.col("created_at")

    gifts = settled_payments(crm.donations, crm.payments,
                             (created >= ts_lit(lo)) & (created < ts_lit(hi)))
    gifts = gifts.withColumn("fundraiser_week", week_start("donation_created_at")).where(
        F.col("fundraiser_week").between(F.lit(start), F.lit(end)))
    users = crm.supporters.select(
        F.col("id").alias("user_id"), F.col("email").alias("email_address"),
        F.col("city").alias("donor_city"), F.col("state").alias("donor_state"),
        F.col("created_at").alias("user_created_at"))
    gifts = gifts.join(users, "user_id", "inner")

    locations = crm.locations.groupBy("user_id", "longitude", "latitude").agg(
        F.count("*").alias("w_loc"))

    mails = crm.mailings.select(F.col("id").alias("mailing_id"), "expected_send_count",
                                F.col(campaigner_key).alias("__campaigner"))
    staff = crm.campaigners.select(
        F.col("campaigner_id").alias("__campaigner"),
        F.col("first_name").alias("campaigner_first_name"),
        F.col("last_name").alias("campaigner_last_name"), "team")
    subjects = crm.mailing_subjects.groupBy("mailing_id", F.col("text").alias("subject_line")).agg(
        F.count("*").alias("w_subj"))
    recent = crm.opens.where(F.col("created_at") > recent_cut).groupBy("mailing_id").agg(
        F.count_distinct("id").alias("n_open"))
    mailing_dim = (mails.join(staff, "__campaigner", "left").drop("__campaigner")
                   .join(subjects, "mailing_id", "left").join(recent, "mailing_id", "left"))

    # Actions count per (user, mailing); a mailing id with no mailings row
    # joins nothing, so it falls into the NULL-mailing group.
    acts = crm.actions.select("user_id", "mailing_id")
    known = mails.select("mailing_id", F.col("mailing_id").alias("__known"))
    acts = acts.join(known, "mailing_id", "left")
    acts = acts.groupBy("user_id", F.col("__known").alias("mailing_id")).agg(
        F.count("*").alias("w_act"))
    acted = acts.join(mailing_dim, "mailing_id", "left")

    plans = crm.recurring_plans.groupBy(
        F.col("order_id").alias("donation_id"), F.col("status").alias("plan_status"),
        F.col("account").alias("plan_account")).agg(
        F.count("*").alias("w_rec"), F.sum("amount").alias("plan_amount"))

    rows = (gifts.join(locations, "user_id", "left").join(acted, "user_id", "left")
            .join(plans, "donation_id", "left"))
    one = F.lit(1).cast("bigint")
    others = (F.coalesce("w_loc", one) * F.coalesce("w_act", one) * F.coalesce("w_subj", one)
              * F.coalesce("n_open", one))
    rows = rows.withColumn("__others", others).withColumn(
        "__mult", F.col("__others") * F.coalesce("w_rec", one))

    keys = ["fundraiser_week", "user_id", "email_address", "donor_city", "donor_state",
            "user_created_at", "longitude", "latitude", "mailing_id", "expected_send_count",
            "subject_line", "campaigner_first_name", "campaigner_last_name", "team", "amount",
            "plan_status", "plan_account"]
    grouped = rows.groupBy(*keys).agg(
        F.sum(F.col("amount") * F.col("__mult")).alias("fundraiser_sum"),
        F.sum("__mult").alias("number_of_donators"),
        F.sum(F.col("plan_amount") * F.col("__others")).alias("__plan_sum"),
        F.max("n_open").alias("__n_open"))

    grouped = lag_over_order(
        grouped, "number_of_donators", [F.col(c).asc_nulls_last() for c in (
            "fundraiser_week", "user_id", "mailing_id", "amount", "plan_status", "plan_account",
            "longitude", "latitude", "subject_line", "email_address", "donor_city", "donor_state",
            "user_created_at", "expected_send_count", "campaigner_first_name", "campaigner_last_name",
            "team")], out="__prev")

    is_recurring = (F.col("plan_status") == "active") & (F.col("plan_account") == recurring_account)
    open_rate = F.when(F.col("mailing_id").isNotNull() & (F.col("expected_send_count") != 0),
                       F.coalesce("__n_open", F.lit(0)).cast("double")
                       / F.col("expected_send_count"))
    return grouped.select(
        "fundraiser_week", "user_id", "email_address", "donor_city", "donor_state",
        "longitude", "latitude",
        F.lit(1).alias("email_open"), F.lit(1).alias("email_produce_donation"),
        F.when(F.col("user_created_at") >= recent_cut, 1).otherwise(0).alias("first_time_donor"),
        F.when(is_recurring, 1).otherwise(0).alias("recurring_donor"),
        F.when(is_recurring, F.round(F.col("__plan_sum"), 0)).otherwise(F.lit(0))
        .cast(MONEY).alias("recurring_donor_amount"),
        deployment_type().alias("mail_deployment_type"),
        "mailing_id", "subject_line", "campaigner_first_name", "campaigner_last_name", "team",
        F.col("fundraiser_sum").cast(MONEY).alias("fundraiser_sum"),
        F.col("number_of_donators").cast("bigint").alias("number_of_donators"),
        F.col("expected_send_count").alias("emails_sent"),
        F.col("amount").cast("double").alias("average_donation"),
        F.col("amount").alias("highest_donation"), F.col("amount").alias("minimumn_donation"),
        percent_growth("number_of_donators", "__prev").cast("bigint").alias("donator_growth"),
        open_rate.alias("open_rate"))


def dollars_per_email(crm: Crm, start: date = defaults.YEAR_START,
                      end: date = defaults.YEAR_END, **kwargs) -> DataFrame:
    """Each summary row with ``dollars_per_email``: its raised amount over the
    year's total expected recipients (a one-value scalar subquery)."""
    summary = donation_summary(crm, start, end, **kwargs)
    total = emails_sent_total(crm, start, end).select("emails_sent").scalar()
    return summary.withColumn(
        "dollars_per_email",
        F.when(total != 0, F.col("fundraiser_sum").cast("double") / total))


def rebuild_donation_summary(crm: Crm, table_root: str, **kwargs) -> DataFrame:
    """Replace the summary table with a fresh build and return it."""
    table = VersionedTable(crm.spark, table_root)
    table.replace(donation_summary(crm, **kwargs))
    return table.read()


def run_donation_summary(spark: SparkSession, data_dir: str,
                         table_root: str | None = None) -> DataFrame:
    return rebuild_donation_summary(Crm(spark, data_dir),
                                    table_root or fresh_path(spark, "donation_summary"))


def run_dollars_per_email(spark: SparkSession, data_dir: str) -> DataFrame:
    return dollars_per_email(Crm(spark, data_dir))
