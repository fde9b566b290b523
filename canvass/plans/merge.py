"""Merging supporter records of one person, with their history.

Records with the same email key are one person, who lives on under the smallest
id. The surviving record is chosen column by column, and rows of other tables
are re-pointed to it. Every result is a table of its own, so nothing that is
read changes while the merge runs, and a merge that stops can be started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.rules import email_key
from canvass.operators.joins import has_match, has_no_match
from canvass.session import fresh_path
from canvass.sources.crm import Crm
from canvass.sources.versioned import VersionedTable

# Tables that refer to supporters by user_id and move with them unchanged.
HISTORY_TABLES = ("locations", "actions", "opens", "donations")


def merged_ids(supporters: DataFrame) -> DataFrame:
    """(merged_id, surviving_id) of every record that is merged into another."""
    keyed = supporters.select(F.col("id").alias("merged_id"), email_key().alias("key")).where("key IS NOT NULL")
    shared = keyed.groupBy("key").agg(F.min("merged_id").alias("surviving_id"), F.max("merged_id").alias("last"))
    return keyed.join(shared.where("last > surviving_id"), "key").where(
        "merged_id > surviving_id").select("merged_id", "surviving_id").distinct()


def repoint(rows: DataFrame, merged: DataFrame, column: str = "user_id") -> DataFrame:
    """``rows`` with merged ids in ``column`` replaced by the surviving ones.
    NULL and ids that were not merged stay."""
    return rows.join(merged, rows[column] == merged["merged_id"], "left").withColumn(
        column, F.coalesce("surviving_id", rows[column])).select(*rows.columns)


def one_subscription_per_list(subscriptions: DataFrame, people: DataFrame) -> DataFrame:
    """The oldest subscription of each person and list. Subscriptions of
    unknown people stay as they are."""
    first = F.min(F.struct("created_at", "id", *[
        c for c in subscriptions.columns if c not in ("created_at", "id", "user_id", "list_id")])).alias("first")
    known = has_match(subscriptions, "user_id", people, "id").groupBy("user_id", "list_id").agg(first)
    return known.select("user_id", "list_id", "first.*").select(*subscriptions.columns).unionByName(
        has_no_match(subscriptions, "user_id", people, "id"))


def merged_records(supporters: DataFrame, merged: DataFrame) -> DataFrame:
    """One record per person.

    Names and place come from the surviving record or, where it has none, from
    the record with the next smallest id that has one. The subscription status
    is the one of the record that changed last.
    """
    def filled(name):
        present = F.col(name).isNotNull() & (F.col(name) != "")
        return F.min_by(F.when(present, F.col(name)), F.when(present, F.col("id"))).alias(name)

    newest = F.struct("updated_at", -F.col("id"))
    return supporters.withColumn("person", F.col("id")).transform(repoint, merged, "person").groupBy(
        "person").agg(
        F.min_by("email", "id").alias("email"),
        *[filled(name) for name in ("first_name", "last_name", "city", "state")],
        F.max_by("subscription_status", newest).alias("subscription_status"),
        F.min("created_at").alias("created_at"), F.max("updated_at").alias("updated_at"),
        F.count("*").alias("records")).withColumnRenamed("person", "id")


def merge_duplicate_supporters(crm: Crm, root: str) -> DataFrame:
    """Write the merge to ``root``: ``merged_ids``, each table that refers to
    supporters, and ``supporters`` with how much history each person has.
    Returns the supporters. They are written last, when all else is complete."""
    def write(name: str, rows: DataFrame) -> DataFrame:
        table = VersionedTable(crm.spark, f"{root.rstrip('/')}/{name}")
        table.replace(rows)
        return table.read()

    merged = write("merged_ids", merged_ids(crm.supporters))
    people = merged_records(crm.supporters, merged)
    moved = {name: write(name, repoint(crm.table(name), merged)) for name in HISTORY_TABLES}
    subscriptions = write("subscriptions", one_subscription_per_list(
        repoint(crm.subscriptions, merged), crm.supporters))

    counts = {"lists": (subscriptions, F.count_distinct("list_id")), "actions": (moved["actions"], F.count("*")),
              "opens": (moved["opens"], F.count_distinct("id")), "donations": (moved["donations"], F.count("*"))}
    for name, (rows, amount) in counts.items():
        each = rows.groupBy(F.col("user_id").alias("id")).agg(amount.alias(name))
        people = people.join(each, "id", "left")
    return write("supporters", people.select(
        *[c for c in people.columns if c not in counts],
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("lists", "actions", "opens", "donations")]))


def run_merge_duplicate_supporters(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return merge_duplicate_supporters(Crm(spark, data_dir), root or fresh_path(spark, "merged")).select(
        "id", "email", "first_name", "last_name", "city", "state", "subscription_status", "created_at",
        "updated_at", "records", "lists", "actions", "opens", "donations")


# Reference SQL (DuckDB).

_KEY = "coalesce(nullif(lower(trim(email)), ''), '#' || id)"


def _filled(name: str) -> str:
    return f"arg_min({name}, id) FILTER ({name} <> '') AS {name}"


MERGE_DUPLICATE_SUPPORTERS_SQL = f"""
WITH keyed AS (SELECT *, min(id) OVER (PARTITION BY {_KEY}) AS person FROM supporters),
who AS (SELECT DISTINCT id, person FROM keyed),
l AS (SELECT person, count(DISTINCT list_id) AS n FROM subscriptions s JOIN who ON who.id = user_id GROUP BY 1),
a AS (SELECT person, count(*) AS n FROM actions s JOIN who ON who.id = user_id GROUP BY 1),
o AS (SELECT person, count(DISTINCT s.id) AS n FROM opens s JOIN who ON who.id = user_id GROUP BY 1),
d AS (SELECT person, count(*) AS n FROM donations s JOIN who ON who.id = user_id GROUP BY 1),
people AS (
  SELECT person AS id, arg_min({{'v': email}}, id).v AS email, {_filled("first_name")}, {_filled("last_name")},
         {_filled("city")}, {_filled("state")},
         arg_max({{'v': subscription_status}},
                 (coalesce(updated_at, TIMESTAMP '0001-01-01'), -id)).v AS subscription_status,
         min(created_at) AS created_at, max(updated_at) AS updated_at, count(*) AS records
  FROM keyed GROUP BY person)
SELECT people.*, coalesce(l.n, 0) AS lists, coalesce(a.n, 0) AS actions, coalesce(o.n, 0) AS opens,
       coalesce(d.n, 0) AS donations
FROM people LEFT JOIN l ON l.person = people.id LEFT JOIN a ON a.person = people.id
LEFT JOIN o ON o.person = people.id LEFT JOIN d ON d.person = people.id
"""
