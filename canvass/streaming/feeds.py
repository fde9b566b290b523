"""Streaming open counts, hourly opens, weekly giving and report ingest.

Open and payment events may be replayed (identical rows with the same id)
and may arrive months late, so each stream deduplicates by id in state and
keeps no watermark: a late event is counted in its own hour or week, once.
State lives in RocksDB and is partitioned by key across the shuffle
partitions, so it grows across executors rather than on one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.functions.rules import settled_payment
from canvass.functions.time import hour_start, week_start
from canvass.plans.reports import load_files
from canvass.session import fresh_path
from canvass.sources.crm import Crm, table_path
from canvass.sources.versioned import VersionedTable
from canvass.streaming.common import (ChangelogSink, read_parquet_stream, run_available,
                                      use_rocksdb_state)


def _schema_of(spark: SparkSession, path: str) -> T.StructType:
    return spark.read.parquet(path).schema


def _folders(spark: SparkSession, work: str | None, name: str) -> tuple[str, str]:
    base = (work or fresh_path(spark, name)).rstrip("/")
    return f"{base}/checkpoint", f"{base}/output"


# Per-mailing open counts ---------------------------------------------------

PAIR_SCHEMA = T.StructType([
    T.StructField("mailing_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("open_events", T.LongType()), T.StructField("last_open_at", T.TimestampNTZType())])


def stream_mailing_open_counts(spark: SparkSession, opens_path: str, work: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the open files available now and return the running counts.

    State holds every seen open id (for replays) and one running row per
    (mailing, user); the per-mailing figures are rolled up from those rows,
    so distinct openers stay exact without a streaming distinct count.
    """
    use_rocksdb_state(spark)
    checkpoint, output = _folders(spark, work, "opens_mailing_stream")
    opens = read_parquet_stream(spark, opens_path, _schema_of(spark, opens_path),
                                max_files_per_trigger)
    pairs = (opens.dropDuplicates(["id"]).groupBy("mailing_id", "user_id")
             .agg(F.count("*").alias("open_events"), F.max("created_at").alias("last_open_at")))
    sink = ChangelogSink(output, ["mailing_id", "user_id"])
    run_available(pairs.writeStream.outputMode("update").foreachBatch(sink.write), checkpoint)
    return mailing_open_counts(spark, output)


def mailing_open_counts(spark: SparkSession, output: str) -> DataFrame:
    current = ChangelogSink(output, ["mailing_id", "user_id"]).current(spark, PAIR_SCHEMA)
    return current.groupBy("mailing_id").agg(
        F.sum("open_events").cast("bigint").alias("open_events"),
        F.count("user_id").alias("unique_openers"),
        F.max("last_open_at").alias("last_open_at"))


# Hourly opens ----------------------------------------------------------------

HOUR_SCHEMA = T.StructType([
    T.StructField("mailing_id", T.LongType()), T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("open_events", T.LongType())])


def stream_hourly_opens(spark: SparkSession, opens_path: str, work: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct open events per mailing and event-time hour, late ones
    included in their own hour."""
    use_rocksdb_state(spark)
    checkpoint, output = _folders(spark, work, "opens_hourly_stream")
    opens = read_parquet_stream(spark, opens_path, _schema_of(spark, opens_path),
                                max_files_per_trigger)
    hourly = (opens.dropDuplicates(["id"])
              .groupBy("mailing_id",
                       hour_start("created_at").alias("hour_start"))
              .agg(F.count("*").alias("open_events")))
    sink = ChangelogSink(output, ["mailing_id", "hour_start"])
    run_available(hourly.writeStream.outputMode("update").foreachBatch(sink.write), checkpoint)
    return sink.current(spark, HOUR_SCHEMA)


# Weekly settled giving ---------------------------------------------------------

DONOR_WEEK_SCHEMA = T.StructType([
    T.StructField("week_start", T.DateType()), T.StructField("user_id", T.LongType()),
    T.StructField("fundraiser_sum", T.DecimalType(28, 2)),
    T.StructField("gift_count", T.LongType())])


def stream_weekly_giving(spark: SparkSession, payments_path: str, donations: DataFrame,
                         work: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Settled payments streamed against the donations table, per donation
    week: running (week, donor) totals rolled up to the week."""
    use_rocksdb_state(spark)
    checkpoint, output = _folders(spark, work, "payments_weekly_stream")
    payments = read_parquet_stream(spark, payments_path, _schema_of(spark, payments_path),
                                   max_files_per_trigger)
    gifts = donations.where(F.col("status") == "completed").select(
        F.col("id").alias("order_id"), "user_id",
        week_start("created_at").alias("week_start"))
    settled = (payments.dropDuplicates(["id"]).where(settled_payment())
               .select("order_id", "amount").join(gifts, "order_id"))
    per_donor = settled.groupBy("week_start", "user_id").agg(
        F.sum("amount").alias("fundraiser_sum"), F.count("*").alias("gift_count"))
    sink = ChangelogSink(output, ["week_start", "user_id"])
    run_available(per_donor.writeStream.outputMode("update").foreachBatch(sink.write), checkpoint)
    return weekly_giving(spark, output)


def weekly_giving(spark: SparkSession, output: str) -> DataFrame:
    current = ChangelogSink(output, ["week_start", "user_id"]).current(spark, DONOR_WEEK_SCHEMA)
    return current.groupBy("week_start").agg(
        F.sum("fundraiser_sum").cast("decimal(18,2)").alias("fundraiser_sum"),
        F.sum("gift_count").cast("bigint").alias("gift_count"),
        F.count("user_id").alias("donors"))


# Report folder ingest ------------------------------------------------------------

def stream_report_ingest(spark: SparkSession, files_path: str, table_root: str,
                         quarantine_root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         schema: T.StructType | None = None) -> DataFrame:
    """Load arriving report files into the flat report table, once each.

    ``files_path`` is a Parquet folder (or file) of report-file rows
    (path, modified_at, length, content). Each micro-batch unpacks its files,
    appends identified documents whose ``source_file`` is not yet loaded and
    quarantines unusable units; both steps are anti joins on
    ``source_file``, so a re-run batch adds nothing.
    """
    files = read_parquet_stream(spark, files_path, schema or _schema_of(spark, files_path),
                                max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        load_files(spark, batch, table_root, quarantine_root)

    run_available(files.writeStream.foreachBatch(load), checkpoint)
    return VersionedTable(spark, table_root).read()


def stream_report_folder(spark: SparkSession, folder: str, table_root: str,
                         quarantine_root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Like ``stream_report_ingest`` for a drop folder of the files
    themselves, read with the ``binaryFile`` stream source."""
    binary_schema = "path string, modificationTime timestamp, length long, content binary"
    reader = (spark.readStream.format("binaryFile").schema(binary_schema)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(folder).select(
        "path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "length",
        "content")

    def load(batch: DataFrame, batch_id: int) -> None:
        load_files(spark, batch, table_root, quarantine_root)

    run_available(files.writeStream.foreachBatch(load), checkpoint)
    return VersionedTable(spark, table_root).read()


# Jobs over a data folder -------------------------------------------------------

def run_opens_stream_mailing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_mailing_open_counts(spark, table_path(data_dir, "opens"))


def run_opens_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_hourly_opens(spark, table_path(data_dir, "opens"))


def run_donations_stream_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_weekly_giving(spark, table_path(data_dir, "payments"),
                                Crm(spark, data_dir).donations)


def run_report_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_path(spark, "report_stream")
    return stream_report_ingest(spark, table_path(data_dir, "report_files"),
                                f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint")


# Reference SQL (DuckDB): the batch answers the streams converge to.

OPENS_STREAM_MAILING_COUNTS_SQL = """
SELECT mailing_id, count(DISTINCT id) AS open_events, count(DISTINCT user_id) AS unique_openers,
       max(created_at) AS last_open_at
FROM opens GROUP BY mailing_id
"""

OPENS_HOURLY_STREAM_SQL = """
SELECT mailing_id, date_trunc('hour', created_at) AS hour_start, count(DISTINCT id) AS open_events
FROM opens GROUP BY 1, 2
"""

DONATIONS_STREAM_WEEKLY_SQL = """
SELECT date_trunc('week', d.created_at)::DATE AS week_start,
       sum(p.amount)::DECIMAL(18,2) AS fundraiser_sum, count(*) AS gift_count,
       count(DISTINCT d.user_id) AS donors
FROM payments p JOIN donations d ON d.id = p.order_id
WHERE p.status = 'completed' AND p.type IN ('sale', 'credit') AND p.amount > 0
  AND p.success = 1 AND d.status = 'completed'
GROUP BY 1
"""
