"""Placing rows on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own.
The shards take turns, each claiming the first slot in its order that is
free, so all get the same number of slots to within one, and when a shard is
added or removed most slots keep their owner. A row's key picks a slot.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.sources.crm import read_table

SLOTS = 65_537


def _number(name: str, use: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{use}:{name}".encode(), digest_size=8).digest(), "big")


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the index of the shard that owns it. ``slots`` must be a
    prime well above the number of shards; it alone bounds the table's size."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct, at least one and at most one per slot")
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    at = [_number(s, "first") % slots for s in shards]
    step = [_number(s, "step") % (slots - 1) + 1 for s in shards]
    owner, left = [-1] * slots, slots
    while left:
        for shard in range(min(len(shards), left)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            left -= 1
    return owner


def place_on_shards(rows: DataFrame, shards: list[str], key: str = "doc_id",
                    slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``; columns of these names are replaced.

    Rows with equal keys share a shard. A row without a key is placed by its
    other values, so that many such rows do not meet on one shard.
    """
    spark = rows.sparkSession
    owners = spark.range(1).select(F.posexplode(F.split(
        F.lit(",".join(map(str, lookup_table(shards, slots)))), ",")).alias("slot", "owner"))
    names = F.split(F.lit("\n".join(shards)), "\n")
    table = owners.select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))
    plain = [rows[f.name] for f in rows.schema if f.dataType.typeName() not in ("map", "variant")]
    value = F.when(rows[key].isNull(), F.xxhash64(*plain)).otherwise(F.xxhash64(rows[key]))
    placed = rows.withColumn("slot", F.pmod(value, F.lit(slots)).cast("int")).drop("shard")
    return placed.join(F.broadcast(table), "slot").select(*placed.columns, "shard")


def run_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each with its place among 256 shards."""
    return place_on_shards(read_table(spark, data_dir, "documents"), [f"shard-{i:05d}" for i in range(256)])
