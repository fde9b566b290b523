"""Column rules and date helpers on small hand-built rows."""

from datetime import datetime

from pyspark.sql import functions as F

from canvass.functions.rules import deployment_type, plausible_email, plausible_name
from canvass.functions.time import minus_months, week_range_bounds
from canvass.functions.reserved import RESERVED_WORDS, safe_name
from canvass.operators.window import percent_growth


def test_minus_months_clamps_to_month_end():
    assert minus_months(datetime(2021, 11, 30), 9) == datetime(2021, 2, 28)
    assert minus_months(datetime(2025, 1, 1, 12), 9) == datetime(2024, 4, 1, 12)
    assert minus_months(datetime(2024, 3, 31, 8, 5), 1) == datetime(2024, 2, 29, 8, 5)


def test_week_range_bounds_follow_truncated_weeks():
    from datetime import date
    lo, hi = week_range_bounds(date(2020, 1, 1), date(2020, 12, 31))
    # 1-5 January 2020 belong to a week starting in 2019; 1-3 January 2021
    # belong to the week of 28 December 2020.
    assert lo == datetime(2020, 1, 6)
    assert hi == datetime(2021, 1, 4)


def test_plausible_email(spark):
    # Addresses are made up for the test.
    rows = [("a@x.CON",), ("a-b@x.org",), ("1a@x.org",), (None,), ("abc",), ("b@x.con ",),
            ("a,b@x.org",), ("a+tag@x.org",), ("Ann@x.org",)]
    got = spark.createDataFrame(rows, "email string").select(
        "email", plausible_email().alias("ok")).collect()
    verdict = {r.email: bool(r.ok) for r in got}
    assert verdict == {"a@x.CON": False, "a-b@x.org": False, "1a@x.org": False, None: False,
                       "abc": True, "b@x.con ": True, "a,b@x.org": False,
                       "a+tag@x.org": False, "Ann@x.org": True}


def test_plausible_name(spark):
    rows = [("", "Lee"), ("Lee", "LEE"), ("Ann", None), ("Maximilian", "Featherst"),
            ("Maximilian", "Featherstone"), ("Éléonore", "Lee"), ("Éléonoree", "Featherstone")]
    got = spark.createDataFrame(rows, "first_name string, last_name string").select(
        plausible_name().alias("ok")).collect()
    assert [bool(r.ok) for r in got] == [True, False, False, True, False, True, False]


def test_deployment_type(spark):
    got = spark.createDataFrame([(43999,), (44000,), (None,)], "expected_send_count bigint").select(
        deployment_type().alias("t")).collect()
    assert [r.t for r in got] == ["test deployment", "actual deployment", "actual deployment"]


def test_percent_growth_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, None), (2, 3), (4, 1), (0, 0)], "n long, p long")
    got = df.select(percent_growth("n", "p").alias("g")).collect()
    assert [r.g for r in got] == [None, -33, 300, None]


def test_reserved_word_renames():
    assert len(RESERVED_WORDS) == 149
    assert [safe_name(c) for c in ("order", "User", "name")] == ["order_col", "User_col", "name"]


def test_growth_sequence_from_counts(spark):
    from pyspark.sql import Window
    df = spark.createDataFrame([(1, 3), (2, 1), (3, 2)], "w int, n long")
    got = (df.withColumn("p", F.lag("n").over(Window.orderBy("w")))
           .select("w", percent_growth("n", "p").alias("g")).orderBy("w").collect())
    assert [r.g for r in got] == [None, -66, 100]


def test_sizing_scales_partitions_with_input():
    from canvass.session import sizing
    small = sizing(10 * 1024 ** 3)
    large = sizing(100 * 1024 ** 4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert large["spark.sql.shuffle.partitions"] == "409600"
    assert sizing(512 * 1024 ** 3)["spark.sql.shuffle.partitions"] == "2048"


def test_wall_clock_helpers_ignore_session_zone(spark):
    from canvass.functions.time import hour_start, utc_date_of_epoch
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = spark.createDataFrame(
            [(datetime(2024, 3, 10, 2, 45, 10), 1704153599)],
            "ts timestamp_ntz, epoch long").select(
            hour_start("ts").alias("h"), utc_date_of_epoch("epoch").alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    from datetime import date
    assert row.h == datetime(2024, 3, 10, 2, 0) and row.d == date(2024, 1, 1)
