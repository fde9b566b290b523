"""Supporter identity resolution: records that are the same person.

Two supporter records are linked when their email keys match (trimmed,
lower-cased; NULL or empty never links) or their name-and-place keys match
(first name, last name and city trimmed and lower-cased, state trimmed and
upper-cased, all four present and non-empty). Clusters are the connected
components of these links, followed through any number of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.rules import email_key
from canvass.operators.components import connected_components
from canvass.sources.crm import Crm


def name_place_key(supporters: DataFrame):
    parts = [F.lower(F.trim(F.col(c))) for c in ("first_name", "last_name", "city")]
    parts.append(F.upper(F.trim(F.col("state"))))
    present = F.lit(True)
    for p in parts:
        present = present & p.isNotNull() & (p != "")
    # As JSON, keys are equal only when every part is equal.
    return F.when(present, F.to_json(F.array(*parts)))


def identity_links(supporters: DataFrame) -> DataFrame:
    """(node, key) rows: each supporter's email key and name-place key."""
    emails = supporters.select(F.col("id").alias("node"),
                               F.concat(F.lit("e:"), email_key()).alias("key"))
    names = supporters.select(F.col("id").alias("node"),
                              F.concat(F.lit("n:"), name_place_key(supporters)).alias("key"))
    return emails.unionByName(names).where(F.col("key").isNotNull())


def supporter_identity_clusters(crm: Crm) -> DataFrame:
    """One row per supporter linked to at least one other record."""
    comps = connected_components(identity_links(crm.supporters))
    sizes = comps.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("cluster_id"), "cluster_size")


def run_supporter_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return supporter_identity_clusters(Crm(spark, data_dir))
