"""Relational operators against plain Spark formulations."""

from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from canvass.operators.asof import latest_before
from canvass.operators.ids import dense_ids
from canvass.operators.joins import has_match, has_no_match, not_in
from canvass.operators.paging import read_page, with_pages, write_pages
from canvass.operators.ranges import running_total
from canvass.operators.window import lag_over_order


def _ids(df):
    return sorted(r[0] for r in df.collect())


def test_not_in_three_valued_logic(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    with_null = spark.createDataFrame([(1,), (None,)], "k long")
    plain = spark.createDataFrame([(1,)], "k long")
    empty = spark.createDataFrame([], "k long")
    assert _ids(not_in(left, "k", with_null, "k")) == []
    assert _ids(not_in(left, "k", plain, "k")) == [2]
    got = sorted(not_in(left, "k", empty, "k").collect(), key=lambda r: (r.k is None, r.k))
    assert [r.k for r in got] == [1, 2, None]


def test_semi_and_anti_ignore_repeats(spark):
    left = spark.createDataFrame([(1,), (2,), (3,)], "k long")
    right = spark.createDataFrame([(1,), (1,), (3,), (None,)], "k long")
    assert _ids(has_match(left, "k", right, "k")) == [1, 3]
    assert _ids(has_no_match(left, "k", right, "k")) == [2]


def test_lag_over_order_equals_global_window(spark):
    rows = [(w, u, t, (w * 7 + u * 3 + t) % 11) for w in range(4) for u in range(25)
            for t in range(2)]
    rows += [(1, None, 0, 5), (1, None, 1, 6)]
    df = spark.createDataFrame(rows, "w int, u long, t int, v long")
    got = lag_over_order(df, "v", ["w", F.col("u").asc_nulls_last(), "t"], "prev", partitions=7)
    order = Window.orderBy("w", F.col("u").asc_nulls_last(), "t")
    want = df.withColumn("prev", F.lag("v").over(order))
    key = ["w", "u", "t", "v", "prev"]
    norm = lambda d: sorted(tuple(r) for r in d.select(*key).fillna(-1).collect())
    assert norm(got) == norm(want)


def test_dense_ids_are_consecutive_in_byte_order(spark):
    words = ["b", "a", "é", "z", "a", None, "ab", "B"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [(r.w, r.id) for r in dense_ids(df, "w", partitions=3).orderBy("id").collect()]
    expected = sorted({w for w in words if w is not None}, key=lambda s: s.encode("utf-8"))
    assert got == [(w, i + 1) for i, w in enumerate(expected)]


def test_running_total_equals_global_window(spark):
    df = spark.createDataFrame([(i * 7 % 50, i % 5) for i in range(50)], "k int, n long")
    before = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("s", F.coalesce(F.sum("n").over(before), F.lit(0)))
    assert sorted(running_total(df, ["k"], "n", "s").collect()) == sorted(want.collect())
    assert running_total(df.limit(0), ["k"], "n", "s").count() == 0


ROW = st.tuples(st.sampled_from([None, 1, 1, 1, 2]), st.integers(0, 12))


@settings(max_examples=12, deadline=None)
@given(rows=st.lists(ROW, max_size=25), events=st.lists(ROW, max_size=40), within=st.integers(1, 8))
def test_latest_before_equals_comparing_all_pairs(spark, rows, events, within):
    start = datetime(2024, 1, 1)
    left = [(i, k, start + timedelta(days=d)) for i, (k, d) in enumerate(rows)]
    right = [(i, k, start + timedelta(days=d)) for i, (k, d) in enumerate(events)]
    right += right[:3]  # replayed events
    got = latest_before(spark.createDataFrame(left, "i int, k int, t timestamp_ntz"),
                        spark.createDataFrame(right, "id int, k int, at timestamp_ntz"),
                        "k", "t", "at", "id", timedelta(days=within), "e")
    want = {}
    for i, key, t in left:
        fits = [(at, e) for e, k, at in right if k == key is not None and t - timedelta(days=within) < at <= t]
        want[i] = max(fits)[1] if fits else None
    assert {r.i: r.e.id if r.e else None for r in got.collect()} == want


def test_written_pages_hold_the_rows_of_the_order(spark, scratch):
    df = spark.createDataFrame([(i * 37 % 101, f"v{i}") for i in range(101)], "k int, v string")
    path = f"{scratch}/pages"
    write_pages(df, ["k"], path, folder_rows=20)
    for offset, size in ((0, 7), (18, 5), (0, 101), (98, 10), (200, 3)):
        page = read_page(spark, path, offset, size, folder_rows=20)
        assert page.columns == ["k", "v"]
        assert [r.k for r in page.collect()] == list(range(101))[offset:offset + size]
    plan = read_page(spark, path, 40, 20, folder_rows=20)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(folder" in plan
    pages = with_pages(spark.read.parquet(path), 10)
    assert sorted((r.page - 1) * 10 + r.row_in_page - 1 - r.k for r in pages.collect()) == [0] * 101
    with pytest.raises(ValueError):
        write_pages(df, [], f"{scratch}/none")
