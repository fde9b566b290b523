"""Invariants each result must satisfy, on the regular and dirty tables."""

import pytest
from pyspark.sql import functions as F

from canvass.plans import fundraising, mailings, tables
from canvass.sources.crm import Crm


@pytest.fixture(params=["sf001", "odd"])
def crm(request, spark):
    return Crm(spark, request.getfixturevalue(request.param))


def test_open_counts_sum_to_distinct_ids(crm):
    distinct = crm.opens.select("id").distinct().count()
    assert mailings.daily_opens(crm).agg(F.sum("open_events")).first()[0] == distinct
    buckets = mailings.open_delay_buckets(crm).withColumn(
        "total", F.col("before_send") + F.col("within_hour") + F.col("within_day")
        + F.col("within_week") + F.col("later"))
    per_mailing = mailings.distinct_opens(crm.opens).groupBy("mailing_id").agg(
        F.count("*").alias("n"))
    assert buckets.join(per_mailing, "mailing_id").where(F.col("total") != F.col("n")).count() == 0


def test_donor_period_laws(crm):
    cohorts = fundraising.donor_retention_cohorts(crm)
    assert cohorts.where((F.col("months_since") == 0)
                         & (F.col("donors") != F.col("cohort_size"))).count() == 0
    donors = fundraising.settled_donations(crm.donations.where(F.col("user_id").isNotNull()),
                                           crm.payments).select("user_id").distinct().count()
    weekly = fundraising.new_vs_returning_weekly(crm)
    assert weekly.agg(F.sum("new_donors")).first()[0] == donors


def test_identity_numbers_have_no_gaps(crm):
    ids = sorted(r.id for r in tables.assign_email_ids(crm.supporters).collect())
    assert ids == list(range(1, len(ids) + 1))


def test_clean_open_table_can_replace_the_export(spark, sf001):
    raw = Crm(spark, sf001)
    clean = Crm(spark, sf001, overrides={"opens": mailings.opens_dedup(raw)})
    assert clean.opens.count() == raw.opens.select("id").distinct().count()
    assert (sorted(map(tuple, mailings.daily_opens(clean).collect()))
            == sorted(map(tuple, mailings.daily_opens(raw).collect())))


def test_dollars_per_email_divides_by_the_year_total(spark, sf001):
    from canvass.plans import summary
    crm = Crm(spark, sf001)
    total = mailings.emails_sent_total(crm).first().emails_sent
    rows = summary.dollars_per_email(crm).collect()
    assert rows and total
    for r in rows:
        assert abs(r.dollars_per_email - float(r.fundraiser_sum) / total) < 1e-12


def test_opens_dedup_writes_a_table(spark, sf001, scratch):
    import os
    from canvass.sources.versioned import VersionedTable
    root = os.path.join(scratch, "opens_clean")
    out = mailings.run_opens_dedup(spark, sf001, root)
    table = VersionedTable(spark, root)
    assert table.exists() and len(table.committed_versions()) == 1
    assert out.count() == out.select("id").distinct().count() == table.read().count()
