"""Small hand-built CRM folders for edge-case tests.

Tables not given are written empty with the schema of the real tables, so
every job can read a complete folder.
"""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

from pyspark.sql.types import DecimalType

from canvass.sources.crm import CRM_TABLES, read_table


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _coerce(value, data_type):
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(str(value))
    return value


def write_crm(spark, template_dir: str, root: str, **tables: list[dict]) -> str:
    os.makedirs(root, exist_ok=True)
    for name in CRM_TABLES:
        schema = read_table(spark, template_dir, name).schema
        rows = tables.get(name, [])
        full = [tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    return root
