"""Replication jobs on small made-up tables: every decision branch,
idempotent reruns, deletes that do not propagate and interrupted writes."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from canvass.plans import sync
from canvass.plans.tables import rename_reserved
from canvass.sources.versioned import VersionedTable

SCHEMA = "id long, name string, `order` long, updated_at timestamp_ntz"


def people(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def t(day):
    return datetime(2024, 1, day)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_decisions_in_order(spark):
    src = people(spark, [(1, "a", 1, t(1)), (2, "b", 2, t(5))])
    behind = people(spark, [(1, "a", 1, t(1))])
    ahead = people(spark, [(1, "a", 1, t(9))])
    dup = people(spark, [(1, "a", 1, t(1)), (1, "b", 2, t(6))])
    assert sync.sync_state(src, None, "id", "updated_at").action == "full_copy"
    assert sync.sync_state(src.limit(0), behind, "id", "updated_at").action == "nothing"
    assert sync.sync_state(dup, behind, "id", "updated_at").action == "fail"
    assert sync.sync_state(dup, behind, "id", "updated_at", distinct_check=False).action == "upsert"
    assert sync.sync_state(src, ahead, "id", "updated_at").action == "nothing"
    assert sync.sync_state(src, src, "id", "updated_at").action == "nothing"
    decision = sync.sync_state(src, behind, "id", "updated_at")
    assert (decision.action, decision.source_max, decision.dest_max) == ("upsert", t(5), t(1))


def test_upsert_replaces_inserts_and_keeps_deleted(spark, scratch):
    root = os.path.join(scratch, "dest")
    VersionedTable(spark, root).replace(rename_reserved(people(spark, [
        (1, "old", 1, t(1)), (2, "gone", 2, t(2)), (3, "same", 3, t(3))])))
    src = people(spark, [(1, "new", 1, t(4)), (3, "same", 3, t(3)), (4, "added", 4, t(3)),
                         (5, "late", 5, t(2))])
    status = sync.sync_upsert(src, root, "id", "updated_at")
    got = rows_of(VersionedTable(spark, root).read().select("id", "name", "order_col"))
    # 2 was deleted at the source and stays; 5 is older than the destination
    # maximum and is not copied; 3 sits exactly at the maximum and is re-copied.
    assert got == [(1, "new", 1), (2, "gone", 2), (3, "same", 3), (4, "added", 4)]
    assert (status.action, status.source_rows, status.dest_rows) == ("upsert", 4, 4)
    again = sync.sync_upsert(src, root, "id", "updated_at")
    assert again.action == "nothing"
    assert rows_of(VersionedTable(spark, root).read().select("id", "name", "order_col")) == got


def test_upsert_fails_before_copying_on_repeated_key(spark, scratch):
    root = os.path.join(scratch, "dest")
    VersionedTable(spark, root).replace(rename_reserved(people(spark, [(1, "a", 1, t(1))])))
    before = VersionedTable(spark, root).current_path()
    dup = people(spark, [(1, "a", 1, t(2)), (1, "b", 1, t(3))])
    with pytest.raises(sync.DuplicateKeyError):
        sync.sync_upsert(dup, root, "id", "updated_at")
    assert VersionedTable(spark, root).current_path() == before
    sync.sync_upsert(dup, root, "id", "updated_at", distinct_check=False)
    assert rows_of(VersionedTable(spark, root).read().select("id", "name")) == [(1, "b")]


def test_missing_destination_gets_full_copy_with_renamed_columns(spark, scratch):
    root = os.path.join(scratch, "dest")
    src = people(spark, [(1, "a", 7, t(1)), (2, "b", 8, None)])
    status = sync.sync_upsert(src, root, "id", "updated_at", distkey="id", sortkey="order")
    table = VersionedTable(spark, root).read()
    assert status.action == "full_copy"
    assert table.columns == ["id", "name", "order_col", "updated_at"]
    assert table.count() == 2


def test_interrupted_version_is_ignored(spark, scratch):
    root = os.path.join(scratch, "dest")
    table = VersionedTable(spark, root)
    table.replace(people(spark, [(1, "a", 1, t(1))]))
    # A version folder without the commit marker, as a job stopped mid-write leaves it.
    people(spark, [(9, "partial", 9, t(9))]).write.parquet(os.path.join(root, "v00000002-deadbeef"))
    os.remove(os.path.join(root, "v00000002-deadbeef", "_SUCCESS"))
    assert rows_of(table.read().select("id")) == [(1,)]
    table.replace(people(spark, [(2, "b", 2, t(2))]))
    assert rows_of(table.read().select("id")) == [(2,)]


def test_interrupted_append_is_ignored_and_a_rerun_copies_every_row(spark, scratch):
    root = os.path.join(scratch, "dest")
    table = VersionedTable(spark, root)
    table.replace(rename_reserved(people(spark, [(1, "a", 1, t(1))])))
    # An append stopped after the largest id was written, but before its commit.
    part = f"{table.current_path()}.add-deadbeef"
    rename_reserved(people(spark, [(4, "d", 4, t(2))])).write.parquet(part)
    os.remove(os.path.join(part, "_SUCCESS"))
    assert rows_of(table.read().select("id")) == [(1,)]
    source = people(spark, [(i, "x", i, t(2)) for i in range(1, 5)])
    for _ in range(2):
        sync.sync_append(source, root, "id")
        assert rows_of(table.read().select("id")) == [(1,), (2,), (3,), (4,)]
    table.replace(rename_reserved(people(spark, [(9, "z", 9, t(3))])))
    assert rows_of(table.read().select("id")) == [(9,)]


def test_append_copies_only_higher_keys(spark, scratch):
    root = os.path.join(scratch, "dest")
    VersionedTable(spark, root).replace(rename_reserved(people(spark, [(1, "a", 1, t(1)),
                                                                       (3, "c", 3, t(1))])))
    src = people(spark, [(1, "a2", 1, t(2)), (2, "b", 2, t(2)), (3, "c", 3, t(1)),
                         (4, "d", 4, t(2))])
    status = sync.sync_append(src, root, "id")
    got = rows_of(VersionedTable(spark, root).read().select("id", "name"))
    assert got == [(1, "a"), (3, "c"), (4, "d")]
    assert (status.source_rows, status.dest_rows, status.counts_match) == (4, 3, False)
    sync.sync_append(src, root, "id")
    assert rows_of(VersionedTable(spark, root).read().select("id", "name")) == got
    with pytest.raises(sync.DuplicateKeyError):
        sync.sync_append(src.unionByName(src), root, "id")


def test_full_refresh_drop_and_truncate(spark, scratch):
    root = os.path.join(scratch, "dest")
    VersionedTable(spark, root).replace(
        spark.createDataFrame([(1, "x")], "id long, name string"))
    src = people(spark, [(5, "e", 5, t(5)), (5, "e", 5, t(5))])
    sync.sync_full(src, root, "truncate")
    kept = VersionedTable(spark, root).read()
    assert kept.columns == ["id", "name"] and rows_of(kept) == [(5, "e"), (5, "e")]
    sync.sync_full(src, root, "drop", distkey="id", sortkey="updated_at")
    dropped = VersionedTable(spark, root).read()
    assert dropped.columns == ["id", "name", "order_col", "updated_at"] and dropped.count() == 2
    with pytest.raises(ValueError):
        sync.sync_full(src, root, "append")


def test_config_runner_statuses(spark, scratch):
    src = people(spark, [(1, "a", 1, t(1)), (2, "b", 2, t(2))])
    tables = {"people": src}
    config = [
        {"source": "people", "destination": "p_full", "type": "full_refresh", "distkey": "id",
         "sortkey": "updated_at"},
        {"source": "people", "destination": "p_inc", "type": "incremental", "distkey": "id",
         "sortkey": "updated_at", "distinct_check": False},
        {"source": "missing", "destination": "m", "type": "append", "distkey": "id"},
    ]
    out = sync.sync_tables(spark, config, tables.get, scratch)
    got = {r.destination: (r.action, r.counts_match) for r in out.collect()}
    assert got == {"p_full": ("replaced (drop)", True), "p_inc": ("full_copy", True),
                   "m": ("skipped", None)}
    with pytest.raises(ValueError):
        sync.sync_tables(spark, [{"source": "people", "destination": "x", "type": "merge"}],
                         tables.get, scratch)


def test_config_defaults():
    jobs = sync.load_sync_config([
        {"source": "s", "destination": "d", "type": "incremental", "primary_key": "",
         "distkey": "user_id", "sortkey": "updated_at"},
        {"source": "s", "destination": "d", "type": "append", "primary_key": "id",
         "distkey": "user_id", "distinct_check": "false"},
    ])
    assert (jobs[0].primary_key, jobs[0].sortkey, jobs[0].distinct_check) == (
        "user_id", "updated_at", True)
    assert (jobs[1].primary_key, jobs[1].distinct_check) == ("id", False)


def test_changed_rows_cutoff_reaches_the_scan(spark, sf001):
    from canvass.plans.tables import run_changed_rows
    plan = run_changed_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at" in plan


def test_newest_per_key_prefers_latest(spark):
    df = people(spark, [(1, "a", 1, t(1)), (1, "b", 1, t(3)), (2, "c", 1, t(2))])
    got = rows_of(sync.newest_per_key(df, "id", "updated_at").select("id", "name"))
    assert got == [(1, "b"), (2, "c")]


def test_jdbc_url_check():
    from canvass.sources.jdbc import check_url
    assert check_url("jdbc:postgresql://host/db")
    with pytest.raises(ValueError):
        check_url("jdbc:oracle:thin:@host")


def test_append_reports_copied_rows(spark, scratch):
    root = os.path.join(scratch, "dest")
    VersionedTable(spark, root).replace(rename_reserved(people(spark, [(1, "a", 1, t(1))])))
    src = people(spark, [(1, "a", 1, t(1)), (5, "e", 5, t(2)), (6, "f", 6, t(2))])
    status = sync.sync_append(src, root, "id")
    assert (status.rows_copied, status.dest_rows, status.counts_match) == (2, 3, True)


def test_jdbc_upsert_statements():
    from canvass.sources.jdbc import upsert_statements
    delete, insert = upsert_statements("crm.people", "crm.people_staging", ["id", "list_id"],
                                       ["id", "list_id", "name"])
    assert delete == ("DELETE FROM crm.people WHERE EXISTS (SELECT 1 FROM crm.people_staging s "
                      "WHERE s.id = crm.people.id AND s.list_id = crm.people.list_id)")
    assert insert == ("INSERT INTO crm.people (id, list_id, name) "
                      "SELECT id, list_id, name FROM crm.people_staging")


def test_full_refresh_layout_groups_and_orders_rows(spark, sf001, scratch):
    from canvass.sources.crm import Crm
    root = os.path.join(scratch, "dest")
    donations = Crm(spark, sf001).donations
    sync.sync_full(donations, root, "drop", distkey="user_id", sortkey="created_at")
    path = VersionedTable(spark, root).current_path()
    files = {}
    for f in sorted(os.listdir(path)):
        if f.endswith(".parquet"):
            rows = spark.read.parquet(os.path.join(path, f)).select("user_id", "created_at").collect()
            files[f] = [(r.user_id is not None, r.user_id or 0, r.created_at) for r in rows]
    keys = [k for rows in files.values() for k in rows]
    assert len(keys) == donations.count()
    for rows in files.values():
        assert rows == sorted(rows)
    # Range partitioning: files cover disjoint, increasing key ranges.
    spans = sorted((rows[0], rows[-1]) for rows in files.values() if rows)
    for (_, end), (start, _) in zip(spans, spans[1:]):
        assert end <= start


def test_failed_write_leaves_table_and_rerun_converges(spark, scratch):
    root = os.path.join(scratch, "dest")
    VersionedTable(spark, root).replace(rename_reserved(people(spark, [(1, "a", 1, t(1))])))
    before = VersionedTable(spark, root).current_path()
    good = people(spark, [(i, f"n{i}", i, t(2)) for i in range(1, 40)]).repartition(4)
    # The job fails part-way: one row raises while the others are written.
    broken = good.withColumn("name", F.when(F.col("id") == 33, F.raise_error(F.lit("stop")))
                             .otherwise(F.col("name")))
    with pytest.raises(Exception):
        sync.sync_upsert(broken, root, "id", "updated_at")
    assert VersionedTable(spark, root).current_path() == before
    assert rows_of(VersionedTable(spark, root).read().select("id")) == [(1,)]
    sync.sync_upsert(good, root, "id", "updated_at")
    assert VersionedTable(spark, root).read().count() == 39
