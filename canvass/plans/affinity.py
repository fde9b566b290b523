"""Which action pages the same people act on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.rules import qualifying_action
from canvass.sources.crm import Crm


def related_action_pages(actions: DataFrame) -> DataFrame:
    """Pairs of pages with people in common, in both orders. ``lift`` says how
    much more often than by chance they share someone.

    People who acted on the same pages are counted together first. So a page
    that everyone acts on costs one row per combination of pages, not per person.
    """
    pages = actions.where(qualifying_action() & F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.array_sort(F.collect_set("page_id")).alias("pages"))
    combinations = pages.groupBy("pages").agg(F.count("*").alias("n"))
    members = combinations.select(F.explode("pages").alias("page_id"), "pages", "n")
    people = members.groupBy("page_id").agg(F.sum("n").alias("people"))
    shared = (members.select("page_id", F.explode("pages").alias("other_page_id"), "n")
              .where("page_id <> other_page_id")
              .groupBy("page_id", "other_page_id").agg(F.sum("n").alias("shared_people")))
    others = people.select(F.col("page_id").alias("other_page_id"), F.col("people").alias("other_people"))
    everyone = combinations.agg(F.sum("n").cast("double")).scalar()
    return (shared.join(people, "page_id").join(others, "other_page_id")
            .select("page_id", "other_page_id", "people", "shared_people",
                    (F.col("shared_people").cast("double") / F.col("people")).alias("share"),
                    (F.col("shared_people") * everyone / (F.col("people") * F.col("other_people"))).alias("lift")))


def run_related_action_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return related_action_pages(Crm(spark, data_dir).actions)


# Reference SQL (DuckDB).

RELATED_ACTION_PAGES_SQL = """
WITH acts AS (SELECT DISTINCT page_id, user_id FROM actions WHERE status = 'complete' AND source <> 'import'),
people AS (SELECT page_id, count(*) AS people FROM acts GROUP BY 1),
shared AS (
  SELECT a.page_id, b.page_id AS other_page_id, count(*) AS shared_people
  FROM acts a JOIN acts b ON a.user_id = b.user_id AND a.page_id <> b.page_id GROUP BY ALL)
SELECT s.page_id, s.other_page_id, p.people, s.shared_people, s.shared_people / p.people AS share,
       s.shared_people * (SELECT count(DISTINCT user_id) FROM acts) / (p.people * o.people) AS lift
FROM shared s JOIN people p ON p.page_id = s.page_id JOIN people o ON o.page_id = s.other_page_id
"""
