"""Handing over a table in pages.

Without an ORDER BY a page of rows is not defined: successive pages may
repeat or skip rows. ``page_rows`` reads one page of a query that is run once.
A receiver that loads page after page would sort the table again for each, and
rows that change meanwhile would shift between pages. ``write_pages`` therefore
numbers the rows once and writes them down in order; ``read_page`` then opens
only the folder that holds the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators.ranges import number_rows

# Rows per folder of a written export. A folder holds whole stretches of the
# order, so a page lies in one or two of them.
FOLDER_ROWS = 1_000_000


def page_rows(df: DataFrame, order_by: list[str | Column], offset: int, limit: int) -> DataFrame:
    """One page by offset. Spark plans the ordered limit as a per-partition
    top-k merged in one task, so a page never sorts the whole table there."""
    if not order_by:
        raise ValueError("a page needs an ordering")
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")
    return df.orderBy(*order_by).offset(offset).limit(limit)


def write_pages(df: DataFrame, order_by: list[str | Column], path: str,
                folder_rows: int = FOLDER_ROWS) -> None:
    """Write ``df`` to ``path`` as ``row_number`` (from 0) in the given total
    order, ``folder`` and the columns of ``df``. Pages of any size can be read."""
    if not order_by:
        raise ValueError("a page needs an ordering")
    numbered = number_rows(df, order_by, "row_number", start=0)
    (numbered.withColumn("folder", F.floor(F.col("row_number") / folder_rows).cast("bigint"))
     .sortWithinPartitions("row_number").write.partitionBy("folder").parquet(path))


def with_pages(written: DataFrame, page_size: int) -> DataFrame:
    """Written rows with ``page`` and ``row_in_page``, both from 1."""
    return written.select(
        (F.floor(F.col("row_number") / page_size) + 1).cast("bigint").alias("page"),
        (F.col("row_number") % page_size + 1).cast("bigint").alias("row_in_page"),
        *[c for c in written.columns if c not in ("row_number", "folder")])


def read_page(spark: SparkSession, path: str, offset: int, page_size: int,
              folder_rows: int = FOLDER_ROWS) -> DataFrame:
    """Up to ``page_size`` rows from row ``offset`` on. ``folder_rows`` must be
    the value that the export was written with."""
    if offset < 0 or page_size < 1:
        raise ValueError("offset must not be negative, and a page needs a row")
    last = offset + page_size - 1
    return spark.read.parquet(path).where(
        F.col("folder").between(offset // folder_rows, last // folder_rows)
        & F.col("row_number").between(offset, last)).orderBy("row_number").drop("row_number", "folder")
