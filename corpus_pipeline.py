"""From raw documents to packed training sequences.

Quality rules and a classifier drop poor documents, one document of each group
of near copies stays, sources are mixed to their target weights, and what is
left is packed into sequences. Every stage reads what the one before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.llm import grading, mixing, near_duplicates, outliers, packing
from canvass.llm.segments import tokenizer_file
from canvass.session import fresh_path
from canvass.sources.crm import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules and are no outliers."""
    return outliers.judge(docs).where("kept").select("row.*")


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents graded good by a model of all labelled ones. It also learns from
    those that the rules dropped, which are most of the poor examples."""
    model = grading.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return grading.grade(docs, model).where("kept").select("row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.without_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of each source as often as its weight asks for."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all pieces with their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True).drop("ids_crc32")


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near-duplicate removal", near_dedup),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
