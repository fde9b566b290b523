"""Table replication: full refresh, append-only and incremental upsert.

Destinations are ``VersionedTable`` folders: every replacement is a new
committed version, so a job that stops half-way leaves the previous version
current and a rerun converges to the same destination. The driver only ever
sees configuration rows and one-row aggregates (counts, maxima); rows move
from source to destination on executors.

Decisions for incremental syncs (``sync_state``), checked in order:

1. destination missing -> full copy
2. source has no rows (or no non-NULL updated-at value) -> nothing
3. key check on and the source key repeats -> fail before copying
4. destination's newest updated-at later than the source's -> nothing
5. equal maxima -> nothing
6. otherwise -> upsert the source rows at or after the destination maximum
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.functions.reserved import safe_name
from canvass.functions.time import ts_lit
from canvass.operators.layout import with_layout
from canvass.plans.tables import key_stats, rename_reserved, widened
from canvass.sources.versioned import VersionedTable, conform

FULL_COPY, UPSERT, NOTHING, FAIL = "full_copy", "upsert", "nothing", "fail"

log = logging.getLogger("canvass.sync")

STATUS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("destination", T.StringType()),
    T.StructField("sync_type", T.StringType()), T.StructField("action", T.StringType()),
    T.StructField("source_rows", T.LongType()), T.StructField("dest_rows", T.LongType()),
    T.StructField("rows_copied", T.LongType()), T.StructField("counts_match", T.BooleanType()),
    T.StructField("detail", T.StringType()),
])


@dataclass
class SyncStatus:
    source: str
    destination: str
    sync_type: str
    action: str
    source_rows: int | None = None
    dest_rows: int | None = None
    rows_copied: int | None = None
    counts_match: bool | None = None
    detail: str | None = None


@dataclass
class SyncDecision:
    action: str
    source_max: datetime | None
    dest_max: datetime | None
    source_rows: int = 0
    distinct_keys: int | None = None
    notes: list[str] = field(default_factory=list)


class DuplicateKeyError(ValueError):
    """The source key repeats, so an upsert by that key is undefined."""


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def check_unique_key(df: DataFrame, key: str | list[str]) -> dict:
    """Raise ``DuplicateKeyError`` when the key repeats; returns the stats."""
    stats = key_stats(df, key).first().asDict()
    if not stats["is_unique"]:
        raise DuplicateKeyError(
            f"key {key} is not unique: {stats['rows']} rows, {stats['distinct_keys']} keys")
    return stats


def sync_state(source: DataFrame, dest: DataFrame | None, key: str | list[str],
               updated_col: str, distinct_check: bool = True) -> SyncDecision:
    """Decide what an incremental sync should do (see the module docstring)."""
    keys = _keys(key)
    src = source.agg(F.count("*").alias("rows"), F.max(updated_col).alias("mx"),
                     F.count_distinct(*[F.col(k) for k in keys]).alias("keys")).first()
    dest_max = None
    if dest is not None:
        dest_max = dest.agg(F.max(updated_col).alias("mx")).first()["mx"]
    decision = SyncDecision(NOTHING, src["mx"], dest_max, src["rows"], src["keys"])
    if dest is None:
        decision.action = FULL_COPY
    elif src["rows"] == 0 or src["mx"] is None:
        decision.action = NOTHING
    elif distinct_check and src["rows"] != src["keys"]:
        decision.action = FAIL
    elif dest_max is not None and dest_max > src["mx"]:
        decision.action = NOTHING
    elif dest_max is not None and dest_max == src["mx"]:
        decision.action = NOTHING
    else:
        decision.action = UPSERT
    return decision


def newest_per_key(df: DataFrame, key: str | list[str], updated_col: str) -> DataFrame:
    """One row per key: the newest by ``updated_col``, ties broken by the
    other columns. A grouped ``max`` over a struct, so a repeated key is
    reduced on each map task before the shuffle."""
    keys = _keys(key)
    rest = [c for c in df.columns if c not in keys and c != updated_col]
    best = F.max(F.struct(F.col(updated_col).alias("__u"), *[F.col(c) for c in rest]))
    return (df.groupBy(*keys).agg(best.alias("__best"))
            .select(*keys, F.col("__best.__u").alias(updated_col),
                    *[F.col(f"__best.{c}").alias(c) for c in rest])
            .select(*df.columns))


def changed_since(df: DataFrame, column: str, cutoff) -> DataFrame:
    """Rows with ``column >= cutoff`` (every non-NULL row without a cutoff),
    as a typed literal comparison that reaches the scan or JDBC query."""
    if cutoff is None:
        return df.where(F.col(column).isNotNull())
    value = ts_lit(cutoff) if isinstance(cutoff, datetime) else F.lit(cutoff)
    return df.where(F.col(column) >= value)


def _prepare(df: DataFrame) -> DataFrame:
    return rename_reserved(df)


def _counts(source: DataFrame, table: VersionedTable,
            source_rows: int | None = None) -> tuple[int, int]:
    """Source and destination row counts; a source count already taken by
    an earlier aggregate is reused instead of scanning the source again."""
    src = source.count() if source_rows is None else source_rows
    return src, table.read().count()


def sync_full(source: DataFrame, dest_root: str, if_exists: str = "drop",
              distkey: str | None = None, sortkey: str | None = None,
              names: tuple[str, str] = ("source", "destination")) -> SyncStatus:
    """Replace the destination with a full copy of the source.

    ``drop`` replaces the definition with the source's; ``truncate`` keeps
    the destination's columns and types and casts the source to them. Like
    every sync into an existing table, it widens declared text columns first.
    """
    if if_exists not in ("drop", "truncate"):
        raise ValueError(f"if_exists must be 'drop' or 'truncate', not {if_exists!r}")
    spark = source.sparkSession
    table = VersionedTable(spark, dest_root)
    rows = _prepare(source)
    if if_exists == "truncate" and table.exists():
        rows = conform(rows, widened(table.schema(), rows))
    table.replace(with_layout(rows, safe_name(distkey) if distkey else None,
                              safe_name(sortkey) if sortkey else None))
    src_n, dest_n = _counts(source, table)
    return SyncStatus(names[0], names[1], "full_refresh", f"replaced ({if_exists})", src_n,
                      dest_n, dest_n, src_n == dest_n)


def sync_append(source: DataFrame, dest_root: str, key: str, distinct_check: bool = True,
                distkey: str | None = None, sortkey: str | None = None,
                names: tuple[str, str] = ("source", "destination")) -> SyncStatus:
    """Append the source rows whose key is above the destination's largest
    key; existing rows never change. An empty or missing destination gets
    every row."""
    spark = source.sparkSession
    source_rows = check_unique_key(source, key)["rows"] if distinct_check else None
    table = VersionedTable(spark, dest_root)
    rows = _prepare(source)
    dest_key = safe_name(key)
    layout = (safe_name(distkey) if distkey else None, safe_name(sortkey) if sortkey else None)
    current = table.read()
    before = 0
    top = None
    if current is not None:
        stats = current.agg(F.count("*").alias("n"), F.max(dest_key).alias("top")).first()
        before, top = stats["n"], stats["top"]
    if top is not None:
        rows = rows.where(F.col(dest_key) > F.lit(top))
    if current is None:
        table.replace(with_layout(rows, *layout))
        action = "full_copy"
    else:
        table.append(with_layout(conform(rows, widened(current.schema, rows)), *layout))
        action = "appended"
    src_n, dest_n = _counts(source, table, source_rows)
    copied = dest_n - before
    return SyncStatus(names[0], names[1], "append", action, src_n, dest_n, copied,
                      src_n == dest_n)


def sync_upsert(source: DataFrame, dest_root: str, key: str | list[str], updated_col: str,
                distinct_check: bool = True, distkey: str | None = None,
                sortkey: str | None = None,
                names: tuple[str, str] = ("source", "destination")) -> SyncStatus:
    """Incremental upsert by key of the source rows changed at or after the
    destination's newest ``updated_col``. Source deletions do not propagate.

    The new version is ``destination ANTI JOIN delta keys UNION delta``,
    written as a new committed version of the table.
    """
    spark = source.sparkSession
    table = VersionedTable(spark, dest_root)
    rows = _prepare(source)
    keys = [safe_name(k) for k in _keys(key)]
    col = safe_name(updated_col)
    layout = (safe_name(distkey) if distkey else None, safe_name(sortkey) if sortkey else None)
    current = table.read()
    decision = sync_state(rows, current, keys, col, distinct_check)
    if decision.action == FAIL:
        raise DuplicateKeyError(f"key {key} of {names[0]} is not unique: "
                                f"{decision.source_rows} rows, {decision.distinct_keys} keys")
    if decision.action == NOTHING:
        dest_n = current.count() if current is not None else 0
        return SyncStatus(names[0], names[1], "incremental", NOTHING, decision.source_rows,
                          dest_n, 0, decision.source_rows == dest_n,
                          f"source_max={decision.source_max} dest_max={decision.dest_max}")
    if decision.action == FULL_COPY:
        table.replace(with_layout(rows, *layout))
        action = FULL_COPY
    else:
        delta = changed_since(rows, col, decision.dest_max)
        if not distinct_check:
            delta = newest_per_key(delta, keys, col)
        schema = widened(current.schema, delta)
        delta = conform(delta, schema)
        kept = current.join(delta.select(*keys), keys, "left_anti")
        table.replace(with_layout(conform(kept.unionByName(delta), schema), *layout))
        action = UPSERT
    src_n, dest_n = _counts(source, table, decision.source_rows)
    return SyncStatus(names[0], names[1], "incremental", action, src_n, dest_n, None,
                      src_n == dest_n, f"source_max={decision.source_max} "
                                       f"dest_max={decision.dest_max}")


# Config-driven runs --------------------------------------------------------

@dataclass
class SyncJob:
    source: str
    destination: str
    sync_type: str
    if_exists: str = "drop"
    primary_key: str | None = None
    distkey: str | None = None
    sortkey: str | None = None
    distinct_check: bool = True


def _flag(value) -> bool:
    if value is None or value == "":
        return True
    if isinstance(value, bool):
        return value
    return str(value).strip().lower() in ("true", "1", "yes")


def load_sync_config(config: DataFrame | list[dict]) -> list[SyncJob]:
    """Sync jobs from config rows (a small table or a list of dicts).

    ``primary_key`` falls back to ``distkey``; the updated-at column of an
    incremental sync is ``sortkey``; ``distinct_check`` defaults to true and
    accepts booleans or strings.
    """
    rows = [r.asDict() for r in config.collect()] if isinstance(config, DataFrame) else config
    jobs = []
    for r in rows:
        key = r.get("primary_key") or r.get("distkey") or None
        jobs.append(SyncJob(r["source"], r["destination"], r["type"],
                            r.get("if_exists") or "drop", key, r.get("distkey") or None,
                            r.get("sortkey") or None, _flag(r.get("distinct_check"))))
    return jobs


def sync_tables(spark: SparkSession, config: DataFrame | list[dict], resolve_source,
                dest_root: str) -> DataFrame:
    """Run every configured sync and return one status row per table.

    ``resolve_source(name)`` returns the source DataFrame, or None when the
    source does not exist (the table is then skipped). Destinations live
    under ``dest_root``. An unknown sync type raises before anything runs.
    """
    jobs = load_sync_config(config)
    for job in jobs:
        if job.sync_type not in ("full_refresh", "append", "incremental"):
            raise ValueError(f"unknown sync type {job.sync_type!r} for {job.source}")
    statuses = []
    for job in jobs:
        source = resolve_source(job.source)
        names = (job.source, job.destination)
        dest = f"{dest_root.rstrip('/')}/{job.destination}"
        if source is None:
            statuses.append(SyncStatus(job.source, job.destination, job.sync_type, "skipped",
                                       detail="source does not exist"))
            continue
        try:
            if job.sync_type == "full_refresh":
                status = sync_full(source, dest, job.if_exists, job.distkey, job.sortkey, names)
            elif job.sync_type == "append":
                status = sync_append(source, dest, job.primary_key, job.distinct_check,
                                     job.distkey, job.sortkey, names)
            else:
                status = sync_upsert(source, dest, job.primary_key, job.sortkey,
                                     job.distinct_check, job.distkey, job.sortkey, names)
        except DuplicateKeyError as exc:
            status = SyncStatus(job.source, job.destination, job.sync_type, FAIL, detail=str(exc))
        log.info("sync %s -> %s: %s", job.source, job.destination, status)
        statuses.append(status)
    return spark.createDataFrame([asdict(s) for s in statuses], STATUS_SCHEMA)
