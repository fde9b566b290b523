"""The supporter CRM as a bundle of DataFrames.

Each table is one Parquet dataset named ``<root>/<table>.parquet``. Tables are
read lazily, so a job only scans what its plan touches, and Catalyst prunes
columns and pushes filters into each scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

CRM_TABLES = (
    "supporters", "subscriptions", "locations", "mailings", "mailing_subjects",
    "campaigners", "actions", "opens", "donations", "payments",
    "recurring_plans", "report_files", "action_pages", "mailing_recipients", "change_log",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(root, name))


class Crm:
    """Lazy accessors for the CRM tables under one folder.

    ``overrides`` replaces tables by name, for example the deduplicated
    open table written once by a daily pipeline and then read by every
    report.
    """

    def __init__(self, spark: SparkSession, root: str,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.overrides = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.root, name)

    @cached_property
    def supporters(self) -> DataFrame:
        return self.table("supporters")

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self.table("subscriptions")

    @cached_property
    def locations(self) -> DataFrame:
        return self.table("locations")

    @cached_property
    def mailings(self) -> DataFrame:
        return self.table("mailings")

    @cached_property
    def mailing_subjects(self) -> DataFrame:
        return self.table("mailing_subjects")

    @cached_property
    def campaigners(self) -> DataFrame:
        return self.table("campaigners")

    @cached_property
    def actions(self) -> DataFrame:
        return self.table("actions")

    @cached_property
    def opens(self) -> DataFrame:
        return self.table("opens")

    @cached_property
    def donations(self) -> DataFrame:
        return self.table("donations")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @cached_property
    def recurring_plans(self) -> DataFrame:
        return self.table("recurring_plans")

    @cached_property
    def report_files(self) -> DataFrame:
        return self.table("report_files")

    @cached_property
    def action_pages(self) -> DataFrame:
        return self.table("action_pages")

    @cached_property
    def mailing_recipients(self) -> DataFrame:
        return self.table("mailing_recipients")

    @cached_property
    def change_log(self) -> DataFrame:
        return self.table("change_log")
