"""Connected components by star contraction.

Two steps alternate. In the first, every node points its larger neighbours at
the smallest node it knows; in the second, its smaller ones and itself. The
number of rounds grows with the logarithm of the longest chain, not with its
length, and the number of links never grows. Minima are partial aggregations
and go back to the links in a join, which adaptive execution splits where one
node has very many links. Each round is checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.session import work_dir


def _pointed(pairs: DataFrame) -> DataFrame:
    """Pairs ``u, v`` with ``m``, the smallest node among u and its partners."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m"))
    return pairs.join(smallest, "u").withColumn("m", F.least("u", "m"))


def _contracted(links: DataFrame) -> DataFrame:
    """One round over links ``hi, lo`` with hi > lo."""
    down = links.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    both = _pointed(down.unionAll(down.select(F.col("v").alias("u"), F.col("u").alias("v"))))
    large = both.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    small = _pointed(large).select(F.explode(F.array(
        F.struct(F.col("u").alias("hi"), F.col("m").alias("lo")),
        F.struct(F.col("v").alias("hi"), F.col("m").alias("lo")))).alias("link"))
    return small.select("link.*").where("hi > lo").distinct()


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node linked to another one;
    ``component`` is the smallest node of its component."""
    work_dir(links.sparkSession)
    links = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(
        "hi > lo").distinct().checkpoint(eager=True)
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, links = now, _contracted(links).checkpoint(eager=True)
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionAll(roots)


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``(node, component)`` for every node that shares a key with another
    one. A node is linked to the smallest node of each of its keys, so a key
    that many nodes share costs one link per node."""
    held = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).where(
        F.col("n").isNotNull() & F.col("k").isNotNull()).distinct()
    first = held.groupBy("k").agg(F.min("n").alias("first"))
    found = linked_components(held.join(first, "k"), "n", "first")
    return found.withColumnsRenamed({"node": node, "component": "component"})
