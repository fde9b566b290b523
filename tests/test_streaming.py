"""Streams fed file by file, stopped and restarted, against batch answers."""

import os

from pyspark.sql import functions as F

from canvass.plans import fundraising, mailings
from canvass.sources.crm import Crm
from canvass.streaming import feeds

from .oracle import rows_of_df


def split_into_files(df, folder, parts):
    rows = df.withColumn("__part", F.abs(F.hash("id")) % parts)
    for p in range(parts):
        rows.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(
            os.path.join(folder, f"part{p}"))
    return os.path.join(folder, "*")


def test_open_streams_survive_restart(spark, odd, scratch):
    crm = Crm(spark, odd)
    # Replays land in different files, so deduplication must span batches.
    path = split_into_files(crm.opens, os.path.join(scratch, "opens"), 6)
    work = os.path.join(scratch, "counts")
    feeds.stream_mailing_open_counts(spark, path, work, max_files_per_trigger=2)
    counts = feeds.stream_mailing_open_counts(spark, path, work, max_files_per_trigger=2)
    batch = mailings.distinct_opens(crm.opens).groupBy("mailing_id").agg(
        F.count("*").alias("open_events"), F.count_distinct("user_id").alias("unique_openers"),
        F.max("created_at").alias("last_open_at"))
    assert rows_of_df(counts) == rows_of_df(batch)
    hourly = feeds.stream_hourly_opens(spark, path, os.path.join(scratch, "hourly"),
                                       max_files_per_trigger=3)
    assert hourly.agg(F.sum("open_events")).first()[0] == crm.opens.select("id").distinct().count()


def test_weekly_giving_stream_matches_batch(spark, odd, scratch):
    crm = Crm(spark, odd)
    path = split_into_files(crm.payments, os.path.join(scratch, "payments"), 4)
    work = os.path.join(scratch, "weekly")
    feeds.stream_weekly_giving(spark, path, crm.donations, work, max_files_per_trigger=1)
    got = feeds.stream_weekly_giving(spark, path, crm.donations, work)
    gifts = fundraising.settled_payments(crm.donations, crm.payments)
    want = gifts.groupBy(fundraising.week_start("donation_created_at").alias("week_start")).agg(
        F.sum("amount").cast("decimal(18,2)").alias("fundraiser_sum"),
        F.count("*").alias("gift_count"), F.count_distinct("user_id").alias("donors"))
    assert rows_of_df(got) == rows_of_df(want)
