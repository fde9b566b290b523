"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. A document's expected copies are
its source's target over the source's size. The expected copies are summed
along the source's documents in order of size, one random offset per source
is added, and a document is taken once for every whole number its stretch of
the sum crosses. As neighbours have nearly the same size, the words taken
miss the target by about one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.llm.common import ranked, saved, words_of
from canvass.sources.crm import read_table

WEIGHTS = (3.0, 1.0, 2.0)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, source_size``.

    The sources, by code point with NULL last, take the weights in turn and
    divide ``share`` times the total size. No target is above ``most`` times
    its source's size; what a source can't take goes to the others by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    # Sources fill up in order of size over weight. With the first ones full,
    # the rest share one level of words per unit of weight.
    filling = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before, onwards = (filling.rowsBetween(Window.unboundedPreceding, -1),
                       filling.rowsBetween(0, Window.unboundedFollowing))
    whole = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = (sizes.withColumn("weight", weight)
              .withColumn("ratio", most * F.col("source_size") / F.col("weight"))
              .withColumn("level", (share * F.sum("source_size").over(whole)
                                    - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
                          / F.sum("weight").over(onwards)))
    # The level rises while the next source is too small for its part and
    # falls from then on, so the right one is the highest.
    target = F.least(most * F.col("source_size"), F.col("weight") * F.max("level").over(whole))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def mix_sources(docs: DataFrame, keep: list[str] | None = None, text: str = "text",
                source: str = "source", seed: int = 7) -> DataFrame:
    """``row, size, source_size, target, copies`` for every row of ``docs``.

    ``row`` holds the columns named in ``keep`` (all, if not given) and
    ``size`` counts the text's words. Rows with no words, as with a NULL text,
    are never taken; a NULL source is a source. Equal rows each have a place
    of their own. The result depends on the rows and ``seed`` alone.
    """
    keep = keep or docs.columns
    hashed = [docs[c] for c in keep if docs.schema[c].dataType.typeName() not in ("map", "variant")]
    rows = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"),
                       docs[source].cast("string").alias("source"),
                       F.size(words_of(docs[text])).cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), *hashed).alias("tie"))
    placed = ranked(rows, "source", ["size", "tie"], "place")
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sizes)).withColumnRenamed("source", "of")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (placed.join(targets, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", F.when(F.col("size") > 0, _crossed(each, seed)).otherwise(0))
            .select("row", "size", "source_size", "target", "copies"))


def _crossed(each: Column, seed: int) -> Column:
    """Whole numbers between a place's start and end in the running sum."""
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1 << 20)) / float(1 << 20)
    return (F.floor((F.col("place") + 1) * each + offset)
            - F.floor(F.col("place") * each + offset)).cast("long")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it was taken."""
    taken = mix_sources(docs, **options).where(F.col("copies") > 0)
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each of them."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return mixed.select("row.doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))
