"""People over time: past records, running counts and merged duplicates, on
small made-up tables."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from canvass.plans import compare, history, merge, sync, tables
from canvass.sources.crm import Crm
from canvass.sources.versioned import VersionedTable, conform

from .crm_builder import ts, write_crm
from .test_edge_cases import action, person


def change(i, user, column, old, new, when, order=1, table="supporters"):
    return {"id": i, "user": user, "table": table, "column": column, "old": old, "new": new,
            "order": order, "Timestamp": ts(when), "source": "form"}


def test_changes_are_undone_back_to_the_moment(spark, sf0001, scratch):
    crm = Crm(spark, write_crm(
        spark, sf0001, os.path.join(scratch, "crm"),
        supporters=[person(1, city="C"), person(2), person(3, created_at=ts("2024-02-01 00:00:00"))],
        change_log=[change(1, 1, "city", "A", "B", "2024-01-01 00:00:00"),
                    change(2, 1, "city", None, "C", "2024-03-01 00:00:00", order=3),
                    change(3, 1, "city", "B", None, "2024-03-01 00:00:00", order=2),
                    change(4, 2, "state", None, "NY", "2024-05-01 00:00:00"),
                    change(5, 2, "city", "X", "Town", "2024-05-01 00:00:00", table="mailings"),
                    change(6, 99, "city", "X", "Y", "2024-05-01 00:00:00")]))
    then = {r.id: (r.city, r.state) for r in history.supporters_as_of(
        crm.supporters, crm.change_log, datetime(2024, 1, 1)).collect()}
    assert then == {1: ("B", "NY"), 2: ("Town", None)}
    now = history.supporters_as_of(crm.supporters, crm.change_log, datetime(2025, 1, 1))
    assert sorted(now.collect()) == sorted(crm.supporters.select(*now.columns).collect())


def test_running_count_equals_full_counts_and_repeats_change_nothing(spark, sf001, scratch):
    crm = Crm(spark, sf001)
    count = history.EligibleCount(spark, os.path.join(scratch, "count"))
    for month in (3, 4, 4, 9, 5, 12):
        count.update(crm.supporters, crm.change_log, datetime(2024, month, 1))
    runs = count.runs().orderBy("run_at").collect()
    assert [r.run_at.month for r in runs] == [3, 4, 9, 12]
    before = 0
    for run in runs:
        full = history.eligible_supporters(
            history.supporters_as_of(crm.supporters, crm.change_log, run.run_at), as_of=run.run_at).count()
        assert run.user_count == full == before + run.gained - run.lost
        before = full
    assert sum(r.lost for r in runs) > 0


def test_running_count_deals_people_out_by_number(spark, sf001, scratch):
    crm = Crm(spark, sf001)
    count = history.EligibleCount(spark, os.path.join(scratch, "count"))
    count.ROWS = 500
    count.update(crm.supporters, crm.change_log, datetime(2024, 3, 1))
    # One file for each task: few bytes must not bring all people into one.
    people = [r["count"] for r in count.table.read().groupBy(F.input_file_name()).count().collect()]
    assert sum(people) > 2000 and max(people) < 500


def test_merge_moves_history_and_leaves_unknown_people_alone(spark, sf0001, scratch):
    old, new = ts("2020-01-01 00:00:00"), ts("2021-01-01 00:00:00")
    subscribed = [(1, 1, 7, new), (2, 2, 7, old), (3, 2, 8, old), (4, 99, 7, old), (5, 99, 7, new)]
    crm = Crm(spark, write_crm(
        spark, sf0001, os.path.join(scratch, "crm"),
        supporters=[person(1, email="a@x.org", city="", updated_at=None, subscription_status="bounced"),
                    person(2, email=" A@X.org", city="Town", subscription_status=None),
                    person(3, email=None), person(4, email="  ")],
        subscriptions=[{"id": i, "user_id": u, "list_id": n, "created_at": t} for i, u, n, t in subscribed],
        actions=[action(1, 2, old), action(2, 1, old), action(3, 99, old)],
        opens=[{"id": i, "user_id": u, "mailing_id": 1, "created_at": old} for i, u in ((1, 2), (1, 2), (2, None))]))
    root = os.path.join(scratch, "merged")
    people = {r.id: r for r in merge.merge_duplicate_supporters(crm, root).collect()}
    assert set(people) == {1, 3, 4}
    one = people[1]
    assert (one.email, one.city, one.subscription_status, one.records) == ("a@x.org", "Town", None, 2)
    assert (one.lists, one.actions, one.opens, one.donations) == (2, 2, 1, 0)
    read = lambda name: VersionedTable(spark, f"{root}/{name}").read()
    assert [tuple(r) for r in read("merged_ids").collect()] == [(2, 1)]
    assert sorted((r.id, r.user_id) for r in read("subscriptions").collect()) == [(2, 1), (3, 1), (4, 99), (5, 99)]
    assert sorted((r.id, r.user_id) for r in read("actions").collect()) == [(1, 1), (2, 1), (3, 99)]
    assert read("opens").where("user_id IS NULL").count() == 1


def test_compared_rows_name_unequal_columns(spark):
    schema = "id int, a string, b double"
    source = spark.createDataFrame([(1, "x", 1.0), (2, None, 2.0), (3, "x", None), (4, "x", 1.0)], schema)
    dest = spark.createDataFrame([(1, "x", 1.0), (2, None, None), (3, "X", 3.0), (5, "x", 1.0)], schema)
    compared = compare.compare_rows(source, dest.select("b", "a", "id"), "id")
    assert {r.id: (r.difference, r.changed_columns) for r in compared.collect()} == {
        1: ("equal", None), 2: ("changed", "b"), 3: ("changed", "a,b"), 4: ("missing", None), 5: ("extra", None)}
    assert tuple(compare.difference_counts(compared).first()) == (1, 1, 1, 2)
    with pytest.raises(ValueError):
        compare.compare_rows(source, dest.drop("b"), "id")


@pytest.mark.parametrize("kind", ["full", "append", "upsert"])
def test_syncs_widen_declared_columns_and_keep_them(spark, scratch, kind):
    schema = "id int, name string, at timestamp_ntz"
    old = spark.createDataFrame([(1, "ab", ts("2024-01-01 00:00:00"))], schema)
    table = VersionedTable(spark, os.path.join(scratch, "dest"))
    table.replace(conform(old, tables.declare_widths(old.schema, {"name": 3})))

    def load(*rows):
        source = spark.createDataFrame([(1, "ab", ts("2024-01-01 00:00:00")), *rows], schema)
        {"full": lambda: sync.sync_full(source, table.root, "truncate"),
         "append": lambda: sync.sync_append(source, table.root, "id"),
         "upsert": lambda: sync.sync_upsert(source, table.root, "id", "at")}[kind]()
        return tables.declared_widths(table.schema())["name"]

    assert load((2, "a", ts("2024-01-02 00:00:00"))) == 3
    long = (2, "a", ts("2024-01-02 00:00:00")), (3, "\u00e9" * 4, ts("2024-01-03 00:00:00"))
    assert load(*long) == 8
    assert load(*long, (4, "b", ts("2024-01-04 00:00:00"))) == 8
    assert table.read().agg(F.max(F.octet_length("name"))).first()[0] == 8


def test_versions_are_the_records_of_their_time(spark, sf001):
    supporters, log = Crm(spark, sf001).supporters, Crm(spark, sf001).change_log
    versions = history.supporter_history(supporters, log).drop("version").cache()
    for moment in ("2022-05-01T00:00:00", "2024-01-01T00:00:00", "2030-01-01T00:00:00"):
        at = datetime.fromisoformat(moment)
        valid = versions.where((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))
        then = history.supporters_as_of(supporters, log, at)
        columns = ["id", *history.LOGGED_FIELDS, "first_name", "last_name"]
        assert valid.count() == then.count()
        assert valid.select(columns).exceptAll(then.select(columns)).isEmpty()
