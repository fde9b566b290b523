"""Plan shape: filters reach the scans, Python runs only to unpack files."""

import pytest

from canvass.plans import fundraising, mailings, summary
from canvass.sources.crm import Crm


def executed(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


@pytest.mark.parametrize("build", [
     mailings.mailing_performance,
    mailings.daily_opens, fundraising.weekly_fundraising, fundraising.supporter_activity_summary,
    summary.donation_summary])
def test_no_python_evaluation(spark, sf001, build):
    plan = executed(build(Crm(spark, sf001)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert node not in plan
