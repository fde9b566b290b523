"""Property tests: operators against plain Python on generated inputs."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from canvass.operators.joins import not_in
from canvass.operators.paging import page_rows
from canvass.plans import sync
from canvass.sources.versioned import VersionedTable

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
keys = st.lists(st.one_of(st.none(), st.integers(0, 6)), max_size=8)


@SETTINGS
@given(left=keys, right=keys)
def test_not_in_matches_sql_semantics(spark, left, right):
    l = spark.createDataFrame([(k,) for k in left], "k long")
    r = spark.createDataFrame([(k,) for k in right], "k long")
    got = sorted((row.k is None, row.k) for row in not_in(l, "k", r, "k").collect())
    if not right:
        want = left
    elif None in right:
        want = []
    else:
        want = [k for k in left if k is not None and k not in right]
    assert got == sorted((k is None, k) for k in want)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 20), st.integers(0, 3)), max_size=15),
       offset=st.integers(0, 5), limit=st.integers(0, 5))
def test_page_rows_slices_the_order(spark, rows, offset, limit):
    df = spark.createDataFrame(rows, "a int, b int")
    got = [tuple(r) for r in page_rows(df, ["a", "b"], offset, limit).collect()]
    assert got == sorted(rows)[offset:offset + limit]


base = datetime(2024, 1, 1)
versions = st.dictionaries(st.integers(1, 12), st.integers(0, 10), max_size=8)


@settings(max_examples=8, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(dest=versions, src=versions)
def test_upsert_result_follows_the_rule(spark, tmp_path_factory, dest, src):
    root = str(tmp_path_factory.mktemp("upsert") / "t")
    schema = "id long, v long, updated_at timestamp_ntz"
    as_rows = lambda d: [(k, v, base + timedelta(days=v)) for k, v in d.items()]
    VersionedTable(spark, root).replace(spark.createDataFrame(as_rows(dest), schema))
    sync.sync_upsert(spark.createDataFrame(as_rows(src), schema), root, "id", "updated_at")
    got = {r.id: r.v for r in VersionedTable(spark, root).read().collect()}
    want = dict(dest)
    if src:
        top = max(dest.values()) if dest else None
        if top is None or max(src.values()) > top:
            want.update({k: v for k, v in src.items() if top is None or v >= top})
    assert got == want


def _rule_in_python(email):
    if email is None or not email[:1].isascii() or not email[:1].isalpha():
        return False
    if email.lower().endswith(".con"):
        return False
    return not any(ch in email for ch in "&=+<>,-")


@SETTINGS
@given(emails=st.lists(st.one_of(st.none(), st.text(
    alphabet=st.sampled_from(list("abcXYZ019@.-+&=<>, éo")), max_size=10)), min_size=1,
    max_size=10))
def test_plausible_email_matches_python(spark, emails):
    from canvass.functions.rules import plausible_email
    df = spark.createDataFrame([(e,) for e in emails], "email string")
    got = [bool(r.ok) for r in df.select(F.coalesce(plausible_email(), F.lit(False)).alias("ok"))
           .collect()]
    assert got == [_rule_in_python(e) for e in emails]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from canvass.plans import summary, tables
    from canvass.sources.crm import Crm
    from .oracle import rows_of_df
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    outs = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            crm = Crm(spark, sf001)
            outs.append((rows_of_df(summary.donation_summary(crm)),
                         rows_of_df(tables.assign_email_ids(crm.supporters))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert outs[0] == outs[1]


def test_approx_openers_within_five_percent(spark, sf01, odd):
    from canvass.plans import mailings
    from canvass.sources.crm import Crm
    for data_dir in (sf01, odd):
        crm = Crm(spark, data_dir)
        approx = mailings.approx_distinct_openers_by_mailing(crm)
        exact = crm.opens.groupBy("mailing_id").agg(
            F.count_distinct("user_id").alias("exact"), F.count("*").alias("rows"))
        rows = approx.join(exact, "mailing_id").collect()
        assert len(rows) == approx.count() == exact.count()
        for r in rows:
            assert r.open_rows == r.rows
            assert abs(r.approx_openers - r.exact) <= 0.05 * r.exact


def test_weekly_quantiles_fall_in_the_allowed_positions(spark, sf01, odd):
    import math
    from canvass.plans import fundraising
    from canvass.sources.crm import Crm
    for data_dir in (sf01, odd):
        crm = Crm(spark, data_dir)
        got = {r.week_start: r for r in fundraising.approx_gift_quantiles_weekly(crm).collect()}
        gifts = fundraising.settled_payments(crm.donations, crm.payments).select(
            fundraising.week_start("donation_created_at").alias("w"), "amount")
        weeks = {}
        for r in gifts.collect():
            weeks.setdefault(r.w, []).append(r.amount)
        assert set(got) == set(weeks)
        for w, amounts in weeks.items():
            amounts.sort()
            n = len(amounts)
            assert got[w].gift_count == n
            for q, value in ((0.5, got[w].p50), (0.9, got[w].p90)):
                lo = max(1, math.floor(n * (q - 0.01)))
                hi = min(n, math.ceil(n * (q + 0.01)))
                assert value in amounts[lo - 1:hi], (w, q, value)
