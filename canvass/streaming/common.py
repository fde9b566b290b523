"""Shared pieces of the streaming jobs: sources, the changelog sink and the
state store settings."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_GLOB = re.compile(r"[*?\[\]{}]")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk,
    checkpointed incrementally) unless the session already chose a store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB)


def stream_path(path: str) -> str:
    """A file-stream path for a folder or a single file.

    A file source needs a folder or a glob; a single file is turned into a
    glob that matches exactly that name (its last character as a class).
    """
    if _GLOB.search(path) or path.endswith("/"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_parquet_stream(spark: SparkSession, path: str, schema: StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


class ChangelogSink:
    """Update-mode results written one folder per micro-batch.

    Each batch's changed rows go to ``<root>/batch=<id>`` with overwrite, so a
    batch that Spark re-runs after a failure replaces its earlier attempt.
    ``current()`` reads the latest row per key across batches.
    """

    def __init__(self, root: str, keys: list[str]):
        self.root = root.rstrip("/")
        self.keys = keys

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def current(self, spark: SparkSession, schema: StructType) -> DataFrame:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return spark.createDataFrame([], schema)  # no batch had any rows yet
        with_batch = StructType([*schema.fields, StructField("batch", LongType())])
        log = spark.read.schema(with_batch).parquet(self.root)
        newest = F.max_by(F.struct(*schema.names), "batch").alias("row")
        return log.groupBy(*[F.col(k).alias(f"__{k}") for k in self.keys]).agg(newest).select("row.*")


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available, then stops."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    query.awaitTermination()
    return query
