"""Tables stored as a folder of immutable Parquet versions.

Plain Parquet has no MERGE, no transactional replace and cannot be
overwritten while it is being read. A ``VersionedTable`` therefore writes
every replacement into a new ``v<number>-<token>`` folder; Spark's output
committer writes ``_SUCCESS`` only when the whole job has committed, and the
current version is the highest-numbered folder that has it. A job that dies
half-way leaves a folder without the marker, which readers ignore, so a
restart simply writes the next version. An append writes a folder of its own,
``v<number>-<token>.add-<number>-<token>``, which belongs to that version and
counts under the same rule. The last one written holds the column definitions.
Old versions stay readable.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v(\d{8})-[0-9a-f]+$")


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # Folder listing goes through Hadoop's FileSystem so the same code works
    # on local disk, HDFS or an object store.
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _committed(self) -> list[str]:
        """Names of the folders whose write has committed."""
        jvm, root, fs = self._fs()
        if not fs.exists(root):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(root)
                      if status.isDirectory() and fs.exists(
                          jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")))

    def committed_versions(self) -> list[tuple[int, str]]:
        return [(int(match.group(1)), f"{self.root}/{match.group(0)}")
                for match in map(_VERSION.match, self._committed()) if match]

    def current_path(self) -> str | None:
        versions = self.committed_versions()
        return versions[-1][1] if versions else None

    def exists(self) -> bool:
        return self.current_path() is not None

    def read(self) -> DataFrame | None:
        path = self.current_path()
        if path is None:
            return None
        added = self._added(path)
        if not added:
            return self.spark.read.parquet(path)
        return self.spark.read.schema(self.spark.read.parquet(added[-1]).schema).parquet(path, *added)

    def _added(self, version: str) -> list[str]:
        """Folders appended to a version, in the order they were written."""
        return [f"{self.root}/{name}" for name in self._committed()
                if f"{self.root}/{name}".startswith(f"{version}.add-")]

    def schema(self) -> StructType | None:
        df = self.read()
        return df.schema if df is not None else None

    def _next_path(self) -> str:
        jvm, root, fs = self._fs()
        highest = 0
        if fs.exists(root):
            for status in fs.listStatus(root):
                match = _VERSION.match(status.getPath().getName())
                if match:
                    highest = max(highest, int(match.group(1)))
        return f"{self.root}/v{highest + 1:08d}-{uuid.uuid4().hex[:8]}"

    def replace(self, df: DataFrame) -> str:
        """Commit ``df`` as the new current version; returns its folder."""
        path = self._next_path()
        df.write.mode("errorifexists").parquet(path)
        return path

    def append(self, df: DataFrame) -> str:
        """Add rows to the current version (or create the first one); returns
        the folder that holds them. Readers see all of them or none."""
        current = self.current_path()
        if current is None:
            return self.replace(df)
        path = f"{current}.add-{len(self._added(current)) + 1:08d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def truncate(self) -> str:
        """Replace the rows with none, keeping the column definitions."""
        schema = self.schema()
        if schema is None:
            raise ValueError(f"table {self.root} does not exist")
        return self.replace(self.spark.createDataFrame([], schema))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``df``'s columns to a table definition, by name. Facts
    declared about a column, such as its width, are kept."""
    have = set(df.columns)
    cols = [(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(
        f.name, metadata=f.metadata) for f in schema.fields]
    return df.select(*cols)


def ensure_table(spark: SparkSession, root: str, schema: StructType) -> VersionedTable:
    """Create an empty table with ``schema`` at ``root`` unless one exists.

    Declared widths or other column facts travel as field metadata in the
    Parquet footer.
    """
    table = VersionedTable(spark, root)
    if not table.exists():
        table.replace(spark.createDataFrame([], schema))
    return table
