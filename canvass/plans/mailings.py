"""Mailing and open reports.

Open events arrive with replays (identical rows sharing an id), so every
count of opens is a count of distinct ids: the export is deduplicated by id
once (a shuffle on the unique id, which cannot be skewed) and the reports
aggregate the clean rows with map-side partial aggregation, which also
absorbs the hot national mailing and the staff accounts that open everything.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.rules import deployment_type, settled_payment, settled_payments
from canvass.functions.time import minus_days, to_datetime, ts_lit
from canvass.plans import defaults
from canvass.session import fresh_path
from canvass.sources.crm import Crm
from canvass.sources.versioned import VersionedTable

# Base-two logarithm of the opener sketch's size; its standard error is under 1%.
SKETCH_BITS = 14


def distinct_opens(opens: DataFrame) -> DataFrame:
    """One row per open id; replayed copies are identical, so any copy does."""
    return opens.dropDuplicates(["id"])


def mailing_open_stats(crm: Crm, as_of: datetime = defaults.AS_OF,
                       window_days: int = defaults.OPEN_WINDOW_DAYS) -> DataFrame:
    """Per mailing: distinct opens of the last ``window_days`` (strictly after
    the cutoff) and the open rate against the expected send count."""
    cut = ts_lit(minus_days(to_datetime(as_of), window_days))
    recent = (crm.opens.where(F.col("created_at") > cut).select("id", "mailing_id")
              .distinct().groupBy("mailing_id").agg(F.count("*").alias("open_events")))
    m = crm.mailings.select(F.col("id").alias("mailing_id"), "expected_send_count")
    out = m.join(recent, "mailing_id", "left").withColumn(
        "open_events", F.coalesce("open_events", F.lit(0)).cast("bigint"))
    rate = F.when(F.col("expected_send_count") != 0,
                  F.col("open_events").cast("double") / F.col("expected_send_count"))
    return out.select("mailing_id", "expected_send_count",
                      deployment_type().alias("mail_deployment_type"), "open_events",
                      rate.alias("open_rate"))


def mailing_performance(crm: Crm) -> DataFrame:
    """One scorecard row per mailing: opens, openers, actions, actors,
    donations and settled money attributed through the action that took the
    gift."""
    opens = (distinct_opens(crm.opens.select("id", "mailing_id", "user_id"))
             .groupBy("mailing_id")
             .agg(F.count("*").alias("open_events"),
                  F.count_distinct("user_id").alias("unique_openers")))
    acts = crm.actions.where(F.col("mailing_id").isNotNull()).select(
        F.col("id").alias("action_id"), "mailing_id", "user_id")
    act_stats = acts.groupBy("mailing_id").agg(
        F.count("*").alias("actions"), F.count_distinct("user_id").alias("actors"))
    settled = (crm.payments.where(settled_payment())
               .groupBy(F.col("order_id").alias("donation_id"))
               .agg(F.sum("amount").alias("settled")))
    gifts = (crm.donations.where(F.col("action_id").isNotNull())
             .select(F.col("id").alias("donation_id"), "action_id", "status"))
    gifts = gifts.join(acts.select("action_id", "mailing_id"), "action_id", "inner")
    gifts = gifts.join(settled, "donation_id", "left")
    gift_stats = gifts.groupBy("mailing_id").agg(
        F.count_distinct("donation_id").alias("donations"),
        F.sum(F.when(F.col("status") == "completed", F.col("settled"))).alias("settled_amount"))
    m = crm.mailings.select(F.col("id").alias("mailing_id"), "expected_send_count")
    out = (m.join(opens, "mailing_id", "left").join(act_stats, "mailing_id", "left")
           .join(gift_stats, "mailing_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "mailing_id", "expected_send_count",
        F.coalesce("open_events", zero).alias("open_events"),
        F.coalesce("unique_openers", zero).alias("unique_openers"),
        F.coalesce("actions", zero).alias("actions"),
        F.coalesce("actors", zero).alias("actors"),
        F.coalesce("donations", zero).alias("donations"),
        F.coalesce("settled_amount", F.lit(0)).cast("decimal(18,2)").alias("settled_amount"))


def daily_opens(crm: Crm) -> DataFrame:
    """Distinct open events, openers and mailings per calendar day."""
    clean = distinct_opens(crm.opens).withColumn("day", F.to_date("created_at"))
    return clean.groupBy("day").agg(
        F.count("*").alias("open_events"),
        F.count_distinct("user_id").alias("unique_openers"),
        F.count_distinct("mailing_id").alias("mailings"))


def opens_dedup(crm: Crm) -> DataFrame:
    """The open export with replayed events removed."""
    return distinct_opens(crm.opens).select("id", "user_id", "mailing_id", "created_at")


def write_opens_dedup(crm: Crm, table_root: str) -> DataFrame:
    """Write the deduplicated opens as a new version of a table and return it."""
    table = VersionedTable(crm.spark, table_root)
    table.replace(opens_dedup(crm))
    return table.read()


def open_delay_buckets(crm: Crm) -> DataFrame:
    """Per sent mailing: distinct opens by delay since the send."""
    sent = crm.mailings.where(F.col("sent_at").isNotNull()).select(
        F.col("id").alias("mailing_id"), "sent_at")
    clean = distinct_opens(crm.opens.select("id", "mailing_id", "created_at"))
    joined = clean.join(sent, "mailing_id")
    # Wall-clock difference as a day-time interval: no time zone involved.
    delay = F.col("created_at") - F.col("sent_at")
    zero, hour = F.expr("INTERVAL '0' SECOND"), F.expr("INTERVAL '1' HOUR")
    day, week = F.expr("INTERVAL '1' DAY"), F.expr("INTERVAL '7' DAY")
    d = F.col("delay")
    return (joined.withColumn("delay", delay).groupBy("mailing_id").agg(
        F.count_if(d < zero).alias("before_send"),
        F.count_if((d >= zero) & (d < hour)).alias("within_hour"),
        F.count_if((d >= hour) & (d < day)).alias("within_day"),
        F.count_if((d >= day) & (d < week)).alias("within_week"),
        F.count_if(d >= week).alias("later")))


def approx_distinct_openers_by_mailing(crm: Crm, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct openers per mailing, plus exact open rows.

    One pass over the opens: map tasks ship a HyperLogLog sketch per mailing
    instead of user ids, and small sets are counted almost exactly.
    """
    return crm.opens.groupBy("mailing_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", bits)), F.lit(0))
        .cast("bigint").alias("approx_openers"), F.count("*").alias("open_rows"))


def emails_sent_total(crm: Crm, start: date = defaults.YEAR_START,
                      end: date = defaults.YEAR_END) -> DataFrame:
    """Expected recipients of mailings created from ``start`` to ``end``,
    both compared as midnight timestamps and inclusive (mailings later on
    the end day are out)."""
    lo, hi = to_datetime(start), to_datetime(end)
    return (crm.mailings.where(F.col("created_at").between(ts_lit(lo), ts_lit(hi)))
            .agg(F.sum("expected_send_count").cast("bigint").alias("emails_sent")))


def overall_open_rate(crm: Crm) -> DataFrame:
    """Distinct open ids over the sum of distinct send sizes, across mailings
    that have an open; mailings of equal size count once in the divisor."""
    m = crm.mailings.select(F.col("id").alias("mailing_id"), "expected_send_count")
    opened = crm.opens.select("id", "mailing_id").join(m.select("mailing_id"), "mailing_id",
                                                       "left_semi")
    numerator = opened.select("id").distinct().agg(F.count("*").alias("n"))
    sizes = (m.join(crm.opens.select("mailing_id").distinct(), "mailing_id", "left_semi")
             .select("expected_send_count").where(F.col("expected_send_count").isNotNull())
             .distinct())
    divisor = sizes.select(F.sum("expected_send_count")).scalar()
    return numerator.select(
        F.when(divisor != 0, F.col("n").cast("double") / divisor).alias("open_rate"))


def subject_line_tests(crm: Crm) -> DataFrame:
    """For mailings with several subject lines: recipients of each line, and
    what they opened and did. Events are counted per person before they meet
    the recipients, so a busy account costs no more than another one."""
    tested = crm.mailing_subjects.groupBy("mailing_id").agg(F.count("*").alias("lines")).where("lines > 1")
    lines = crm.mailing_subjects.join(tested, "mailing_id", "left_semi").select(
        "mailing_id", F.col("id").alias("subject_id"), F.col("text").alias("subject_line"))
    person = ["mailing_id", "user_id"]
    opens = distinct_opens(crm.opens).groupBy(*person).agg(F.count("*").alias("open_events"))
    actions = crm.actions.groupBy(*person).agg(F.count("*").alias("actions"))
    results = (crm.mailing_recipients.select(*person, "subject_id").distinct()
               .join(tested, "mailing_id", "left_semi")
               .join(opens, person, "left").join(actions, person, "left")
               .groupBy("mailing_id", "subject_id").agg(
                   F.count("*").alias("recipients"), F.count("open_events").alias("openers"),
                   F.sum("open_events").alias("open_events"), F.sum("actions").alias("actions"),
                   F.count("actions").alias("actors")))
    counts = ["recipients", "openers", "open_events", "actions", "actors"]
    return lines.join(results, ["mailing_id", "subject_id"], "left").select(
        *lines.columns, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        (F.col("openers").cast("double") / F.col("recipients")).alias("open_rate"))


def page_action_counts(crm: Crm) -> DataFrame:
    """Per action page: actions, complete ones, people, mailing-driven ones
    and the first and last action time."""
    return crm.actions.groupBy("page_id").agg(
        F.count("*").alias("actions"),
        F.count_if(F.col("status") == "complete").alias("complete_actions"),
        F.count_distinct("user_id").alias("people"),
        F.count("mailing_id").alias("mailing_driven"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))


def campaigner_scorecard(crm: Crm) -> DataFrame:
    """Per campaigner: mailings authored, mailings sent and their expected
    recipients, distinct open events of those mailings, and settled money
    attributed through the action that took the gift."""
    mails = crm.mailings.select(F.col("id").alias("mailing_id"), "campaigner_id", "status",
                                "expected_send_count")
    authored = mails.groupBy("campaigner_id").agg(
        F.count("*").alias("mailings"),
        F.count_if(F.col("status") == "sent").alias("sent_mailings"),
        F.sum(F.when(F.col("status") == "sent", F.col("expected_send_count")))
        .cast("bigint").alias("expected_sends"))
    owners = mails.select("mailing_id", "campaigner_id")
    opens = distinct_opens(crm.opens.select("id", "mailing_id")).join(owners, "mailing_id").groupBy(
        "campaigner_id").agg(F.count("*").alias("open_events"))
    gifts = settled_payments(crm.donations.where(F.col("action_id").isNotNull()), crm.payments)
    acts = crm.actions.where(F.col("mailing_id").isNotNull()).select(
        F.col("id").alias("action_id"), "mailing_id")
    money = gifts.join(acts, "action_id").join(owners, "mailing_id").groupBy(
        "campaigner_id").agg(F.sum("amount").alias("settled_amount"))
    staff = crm.campaigners.select("campaigner_id", "first_name", "last_name", "team")
    out = (staff.join(authored, "campaigner_id", "left").join(opens, "campaigner_id", "left")
           .join(money, "campaigner_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "campaigner_id", "first_name", "last_name", "team",
        F.coalesce("mailings", zero).alias("mailings"),
        F.coalesce("sent_mailings", zero).alias("sent_mailings"),
        F.coalesce("expected_sends", zero).alias("expected_sends"),
        F.coalesce("open_events", zero).alias("open_events"),
        F.coalesce("settled_amount", F.lit(0)).cast("decimal(18,2)").alias("settled_amount"))


# Jobs over a data folder -------------------------------------------------

def run_mailing_open_stats(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    return mailing_open_stats(Crm(spark, data_dir), as_of)


def run_mailing_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return mailing_performance(Crm(spark, data_dir))


def run_daily_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_opens(Crm(spark, data_dir))


def run_opens_dedup(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Write the clean opens table (a fresh one under the work folder unless
    ``table_root`` names one) and return it."""
    return write_opens_dedup(Crm(spark, data_dir), table_root or fresh_path(spark, "opens_dedup"))


def run_open_delay_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_delay_buckets(Crm(spark, data_dir))


def run_approx_distinct_openers_by_mailing(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_openers_by_mailing(Crm(spark, data_dir))


def run_emails_sent_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return emails_sent_total(Crm(spark, data_dir))


def run_overall_open_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return overall_open_rate(Crm(spark, data_dir))


def run_subject_line_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return subject_line_tests(Crm(spark, data_dir))


def run_page_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_action_counts(Crm(spark, data_dir))


def run_campaigner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigner_scorecard(Crm(spark, data_dir))


# Reference SQL (DuckDB).

MAILING_OPEN_STATS_SQL = """
SELECT m.id AS mailing_id, m.expected_send_count,
       CASE WHEN m.expected_send_count < 44000 THEN 'test deployment'
            ELSE 'actual deployment' END AS mail_deployment_type,
       count(DISTINCT o.id) AS open_events,
       CASE WHEN m.expected_send_count <> 0
            THEN count(DISTINCT o.id)::DOUBLE / m.expected_send_count END AS open_rate
FROM mailings m
LEFT JOIN opens o ON o.mailing_id = m.id AND o.created_at > TIMESTAMP '2024-12-02 12:00:00'
GROUP BY m.id, m.expected_send_count
"""

MAILING_PERFORMANCE_SQL = """
WITH o AS (SELECT mailing_id, count(DISTINCT id) AS open_events,
                  count(DISTINCT user_id) AS unique_openers
           FROM opens GROUP BY mailing_id),
a AS (SELECT mailing_id, count(*) AS actions, count(DISTINCT user_id) AS actors
      FROM actions GROUP BY mailing_id),
g AS (SELECT a.mailing_id, count(DISTINCT d.id) AS donations,
             sum(CASE WHEN d.status = 'completed' AND p.status = 'completed'
                       AND p.type IN ('sale', 'credit') AND p.amount > 0 AND p.success = 1
                      THEN p.amount END) AS settled_amount
      FROM donations d JOIN actions a ON a.id = d.action_id
      LEFT JOIN payments p ON p.order_id = d.id
      GROUP BY a.mailing_id)
SELECT m.id AS mailing_id, m.expected_send_count,
       coalesce(o.open_events, 0) AS open_events, coalesce(o.unique_openers, 0) AS unique_openers,
       coalesce(a.actions, 0) AS actions, coalesce(a.actors, 0) AS actors,
       coalesce(g.donations, 0) AS donations,
       coalesce(g.settled_amount, 0)::DECIMAL(18,2) AS settled_amount
FROM mailings m
LEFT JOIN o ON o.mailing_id = m.id
LEFT JOIN a ON a.mailing_id = m.id
LEFT JOIN g ON g.mailing_id = m.id
"""

DAILY_OPENS_SQL = """
SELECT created_at::DATE AS day, count(DISTINCT id) AS open_events,
       count(DISTINCT user_id) AS unique_openers, count(DISTINCT mailing_id) AS mailings
FROM opens GROUP BY 1
"""

OPENS_DEDUP_SQL = "SELECT DISTINCT id, user_id, mailing_id, created_at FROM opens"

OPEN_DELAY_BUCKETS_SQL = """
WITH o AS (SELECT DISTINCT id, mailing_id, created_at FROM opens),
j AS (SELECT o.mailing_id, o.id, epoch_us(o.created_at) - epoch_us(m.sent_at) AS d
      FROM o JOIN mailings m ON m.id = o.mailing_id WHERE m.sent_at IS NOT NULL)
SELECT mailing_id,
       count(DISTINCT CASE WHEN d < 0 THEN id END) AS before_send,
       count(DISTINCT CASE WHEN d >= 0 AND d < 3600000000 THEN id END) AS within_hour,
       count(DISTINCT CASE WHEN d >= 3600000000 AND d < 86400000000 THEN id END) AS within_day,
       count(DISTINCT CASE WHEN d >= 86400000000 AND d < 604800000000 THEN id END) AS within_week,
       count(DISTINCT CASE WHEN d >= 604800000000 THEN id END) AS later
FROM j GROUP BY mailing_id
"""

EMAILS_SENT_TOTAL_SQL = """
SELECT sum(expected_send_count)::BIGINT AS emails_sent FROM mailings
WHERE created_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
"""

OVERALL_OPEN_RATE_SQL = """
SELECT CASE WHEN sum(DISTINCT m.expected_send_count) <> 0
            THEN count(DISTINCT o.id)::DOUBLE / sum(DISTINCT m.expected_send_count) END AS open_rate
FROM mailings m, opens o
WHERE m.id = o.mailing_id
"""

SUBJECT_LINE_TESTS_SQL = """
WITH told AS (SELECT DISTINCT mailing_id, subject_id, user_id FROM mailing_recipients),
lines AS (SELECT * FROM mailing_subjects WHERE mailing_id IN (
  SELECT mailing_id FROM mailing_subjects GROUP BY 1 HAVING count(*) >= 2)),
heard AS (
  SELECT l.id, count(DISTINCT o.user_id) AS openers, count(DISTINCT o.id) AS open_events
  FROM lines l JOIN told t ON t.mailing_id = l.mailing_id AND t.subject_id = l.id
  JOIN opens o ON o.mailing_id = t.mailing_id AND o.user_id = t.user_id GROUP BY 1),
acted AS (
  SELECT l.id, count(*) AS actions, count(DISTINCT a.user_id) AS actors
  FROM lines l JOIN told t ON t.mailing_id = l.mailing_id AND t.subject_id = l.id
  JOIN actions a ON a.mailing_id = t.mailing_id AND a.user_id = t.user_id GROUP BY 1),
sizes AS (SELECT mailing_id, subject_id, count(*) AS recipients FROM told GROUP BY ALL)
SELECT l.mailing_id, l.id AS subject_id, l.text AS subject_line, coalesce(recipients, 0) AS recipients,
       coalesce(openers, 0) AS openers, coalesce(open_events, 0) AS open_events, coalesce(actions, 0) AS actions,
       coalesce(actors, 0) AS actors, coalesce(openers, 0)::DOUBLE / recipients AS open_rate
FROM lines l LEFT JOIN sizes s ON s.mailing_id = l.mailing_id AND s.subject_id = l.id
LEFT JOIN heard h ON h.id = l.id LEFT JOIN acted a ON a.id = l.id
"""

PAGE_ACTION_COUNTS_SQL = """
SELECT page_id, count(*) AS actions,
       count(*) FILTER (WHERE status = 'complete') AS complete_actions,
       count(DISTINCT user_id) AS people, count(mailing_id) AS mailing_driven,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM actions GROUP BY page_id
"""

CAMPAIGNER_SCORECARD_SQL = """
WITH a AS (SELECT campaigner_id, count(*) AS mailings,
                  count(*) FILTER (WHERE status = 'sent') AS sent_mailings,
                  sum(CASE WHEN status = 'sent' THEN expected_send_count END)::BIGINT AS expected_sends
           FROM mailings GROUP BY 1),
o AS (SELECT m.campaigner_id, count(DISTINCT o.id) AS open_events
      FROM opens o JOIN mailings m ON m.id = o.mailing_id GROUP BY 1),
g AS (SELECT m.campaigner_id, sum(p.amount) AS settled_amount
      FROM payments p JOIN donations d ON d.id = p.order_id
      JOIN actions ac ON ac.id = d.action_id JOIN mailings m ON m.id = ac.mailing_id
      WHERE p.status = 'completed' AND p.type IN ('sale', 'credit') AND p.amount > 0
        AND p.success = 1 AND d.status = 'completed'
      GROUP BY 1)
SELECT c.campaigner_id, c.first_name, c.last_name, c.team,
       coalesce(a.mailings, 0) AS mailings, coalesce(a.sent_mailings, 0) AS sent_mailings,
       coalesce(a.expected_sends, 0) AS expected_sends, coalesce(o.open_events, 0) AS open_events,
       coalesce(g.settled_amount, 0)::DECIMAL(18,2) AS settled_amount
FROM campaigners c LEFT JOIN a USING (campaigner_id) LEFT JOIN o USING (campaigner_id)
LEFT JOIN g USING (campaigner_id)
"""
