"""The supporter table in the past, from its change log, and counts kept
current from the same log.

The log holds one row per changed field with the value before and after. Undoing
it needs one value per person and field, the one that the earliest later change
replaced, so each person's changes shrink to one row before they are joined.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.functions.time import ts_lit
from canvass.operators.joins import has_match
from canvass.plans import defaults
from canvass.plans.audience import _ELIGIBLE_WHERE, eligible_supporters
from canvass.session import fresh_path
from canvass.sources.crm import Crm
from canvass.sources.versioned import VersionedTable

LOGGED_FIELDS = ("email", "city", "state", "subscription_status")
RECORD_FIELDS = ("id", "email", "first_name", "last_name", "city", "state", "subscription_status",
                 "created_at")


def field_changes(change_log: DataFrame) -> DataFrame:
    """The log's changes of supporter fields."""
    return change_log.where((F.col("table") == "supporters") & F.col("column").isin(*LOGGED_FIELDS))


def supporters_as_of(supporters: DataFrame, change_log: DataFrame, moment: datetime) -> DataFrame:
    """The supporters who existed at ``moment`` with their fields of that time.
    A change made exactly then has taken effect."""
    later = field_changes(change_log).where(F.col("Timestamp") > ts_lit(moment))
    replaced = later.groupBy(F.col("user").alias("__user")).agg(*[
        F.min_by(F.when(F.col("column") == name, F.struct("old")),
                 F.when(F.col("column") == name, F.struct("Timestamp", "order", "id"))).alias(f"__{name}")
        for name in LOGGED_FIELDS])
    then = {name: F.when(F.col(f"__{name}").isNotNull(), F.col(f"__{name}.old")).otherwise(F.col(name))
            for name in LOGGED_FIELDS}
    return (supporters.where(F.col("created_at") <= ts_lit(moment))
            .join(replaced, F.col("id") == F.col("__user"), "left")
            .select(*[then.get(name, F.col(name)).alias(name) for name in RECORD_FIELDS]))


def supporter_history(supporters: DataFrame, change_log: DataFrame) -> DataFrame:
    """Every version of every supporter, from ``valid_from`` up to ``valid_to``.

    A version begins with the record and at each later moment of change. Read
    from the newest back, a field has the value that the change read last
    replaced, or the present one. One person's changes are sorted in one task.
    """
    moments = field_changes(change_log).groupBy("user", F.col("Timestamp").alias("valid_from")).agg(*[
        F.min_by(F.when(F.col("column") == name, F.struct("old")),
                 F.when(F.col("column") == name, F.struct("order", "id"))).alias(f"__{name}")
        for name in LOGGED_FIELDS])
    people = supporters.select(*RECORD_FIELDS)
    versions = people.withColumn("valid_from", F.col("created_at")).unionByName(
        people.join(moments, F.col("id") == F.col("user")).where("valid_from > created_at").drop("user"),
        allowMissingColumns=True)
    newest_first = Window.partitionBy("id").orderBy(F.desc("valid_from"))
    later = newest_first.rowsBetween(Window.unboundedPreceding, -1)

    def then(name: str):
        replaced = F.last(f"__{name}", ignorenulls=True).over(later)
        return F.when(replaced.isNotNull(), replaced["old"]).otherwise(F.col(name)).alias(name)

    number = F.count("*").over(Window.partitionBy("id")) - F.row_number().over(newest_first) + 1
    return versions.select(
        "id", number.cast("bigint").alias("version"), "valid_from", F.lag("valid_from").over(newest_first).alias("valid_to"),
        then("email"), "first_name", "last_name", then("city"), then("state"), then("subscription_status"))


class EligibleCount:
    """The number of eligible supporters, kept current by partial runs.

    The state is a table of changes in membership: who became eligible or
    stopped being so at which run, and one row with the totals of each run. A
    run judges only people who are new or changed since the last one and adds
    its rows in one append, so a run that dies leaves nothing and can be
    repeated. A run at or before the last recorded one changes nothing.
    """

    #: Supporters and changes that one task handles. They are few bytes each, so parts
    #: cut by size would hold very many.
    ROWS = 250_000
    SCHEMA = "run_at timestamp_ntz, id bigint, eligible boolean, user_count bigint, gained bigint, lost bigint"

    def __init__(self, spark: SparkSession, root: str, since: datetime = defaults.ELIGIBLE_SINCE):
        self.table = VersionedTable(spark, root)
        self.since = since

    def runs(self) -> DataFrame:
        """One row per run: its time, the count, and who came and went."""
        return self.table.read().where(F.col("id").isNull()).select("run_at", "user_count", "gained", "lost")

    def update(self, supporters: DataFrame, change_log: DataFrame, run_at: datetime) -> None:
        """Bring the count to ``run_at``."""
        last = self.runs().orderBy(F.col("run_at").desc()).first() if self.table.exists() else None
        if last is not None and run_at <= last["run_at"]:
            return
        changes = field_changes(change_log)
        parts = 1 + (supporters.count() + changes.count()) // self.ROWS
        supporters, changes = supporters.repartition(parts, "id"), changes.repartition(parts, "user")
        if last is not None:
            since_last = F.col("created_at") > ts_lit(last["run_at"])
            changed = changes.where(F.col("Timestamp").between(
                ts_lit(last["run_at"]), ts_lit(run_at))).select(F.col("user").alias("id"))
            touched = changed.unionByName(supporters.where(since_last).select("id")).repartition(parts, "id")
            supporters = has_match(supporters, "id", touched, "id")
        now = eligible_supporters(supporters_as_of(supporters, changes, run_at), self.since, run_at)
        judged = supporters.select("id", F.lit(False).alias("eligible")).unionByName(
            now.select("id", F.lit(True).alias("eligible")))
        if last is not None:
            judged = judged.unionByName(self.table.read().select(
                "id", F.col("eligible").alias("was"), "run_at"), allowMissingColumns=True)
        else:
            judged = judged.withColumns({"was": F.lit(False), "run_at": ts_lit(run_at)})
        # Who is only in the state was not judged: their ``eligible`` is NULL.
        moved = judged.where("id IS NOT NULL").repartition(parts, "id").groupBy("id").agg(
            F.max("eligible").alias("eligible"), F.max_by("was", "run_at").alias("was")).where(
            F.col("eligible") != F.coalesce("was", F.lit(False))).select("id", "eligible")
        moved = moved.checkpoint(eager=True)
        gained, lost = F.count_if("eligible"), F.count_if(~F.col("eligible"))
        totals = moved.agg((F.lit(last["user_count"] if last else 0) + gained - lost).alias("user_count"),
                           gained.alias("gained"), lost.alias("lost"))
        rows = moved.unionByName(totals, allowMissingColumns=True).withColumn("run_at", ts_lit(run_at))
        self.table.append(rows.select("run_at", "id", "eligible", "user_count", "gained", "lost"))


def eligible_user_count_running(crm: Crm, runs: list[datetime], state_root: str) -> DataFrame:
    """The eligible count at each of ``runs``, each continuing from the last."""
    count = EligibleCount(crm.spark, state_root)
    for run_at in runs:
        count.update(crm.supporters, crm.change_log, run_at)
    return count.runs()


def run_supporters_as_of(spark: SparkSession, data_dir: str,
                         moment: datetime = defaults.PAST_MOMENT) -> DataFrame:
    crm = Crm(spark, data_dir)
    return supporters_as_of(crm.supporters, crm.change_log, moment)


def run_supporter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    crm = Crm(spark, data_dir)
    return supporter_history(crm.supporters, crm.change_log)


def run_eligible_user_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    return eligible_user_count_running(Crm(spark, data_dir), defaults.MONTHLY_RUNS,
                                       fresh_path(spark, "eligible-count"))


# Reference SQL (DuckDB).

def _as_of_sql(moment: str) -> str:
    then = ", ".join(f"""
       CASE WHEN bool_or(l."column" = '{name}') THEN
         arg_min({{'v': l.old}}, (l."Timestamp", l."order", l.id)) FILTER (l."column" = '{name}').v
       ELSE any_value(s.{name}) END AS {name}""" for name in LOGGED_FIELDS)
    return f"""
SELECT s.id, {then}, any_value(s.first_name) AS first_name, any_value(s.last_name) AS last_name,
       any_value(s.created_at) AS created_at, {moment} AS moment
FROM supporters s LEFT JOIN change_log l ON l."user" = s.id AND l."table" = 'supporters' AND l."Timestamp" > {moment}
WHERE s.created_at <= {moment}
GROUP BY s.id, {moment}"""


SUPPORTERS_AS_OF_SQL = f"""
SELECT {", ".join(RECORD_FIELDS)} FROM ({_as_of_sql("TIMESTAMP '2024-01-01 00:00:00'")})
"""

SUPPORTER_HISTORY_SQL = f"""
WITH log AS (SELECT * FROM change_log WHERE "table" = 'supporters' AND "column" IN {LOGGED_FIELDS}),
starts AS (
  SELECT id, created_at AS valid_from FROM supporters
  UNION SELECT s.id, l."Timestamp" FROM supporters s JOIN log l ON l."user" = s.id AND l."Timestamp" > s.created_at),
versions AS (
SELECT v.id, row_number() OVER w AS version, v.valid_from, lead(v.valid_from) OVER w AS valid_to,
       {", ".join(f"""CASE WHEN bool_or(l."column" = '{name}') THEN
         arg_min({{'v': l.old}}, (l."Timestamp", l."order", l.id)) FILTER (l."column" = '{name}').v
       ELSE any_value(s.{name}) END AS {name}""" for name in LOGGED_FIELDS)},
       any_value(s.first_name) AS first_name, any_value(s.last_name) AS last_name
FROM starts v JOIN supporters s USING (id) LEFT JOIN log l ON l."user" = v.id AND l."Timestamp" > v.valid_from
GROUP BY v.id, v.valid_from WINDOW w AS (PARTITION BY v.id ORDER BY v.valid_from))
SELECT id, version, valid_from, valid_to, email, first_name, last_name, city, state, subscription_status FROM versions
"""

ELIGIBLE_USER_COUNT_RUNNING_SQL = f"""
WITH past AS ({" UNION ALL ".join(_as_of_sql(f"TIMESTAMP '{run_at}'") for run_at in defaults.MONTHLY_RUNS)}),
people AS (
  SELECT id, moment, lead(moment) OVER w AS next_run, lag(moment) OVER w AS last_run
  FROM (SELECT * FROM past WHERE {_ELIGIBLE_WHERE}) WINDOW w AS (PARTITION BY id ORDER BY moment)),
gone AS (SELECT moment + INTERVAL 1 MONTH AS moment, count(*) AS lost FROM people
         WHERE next_run IS DISTINCT FROM moment + INTERVAL 1 MONTH GROUP BY 1)
SELECT moment AS run_at, count(*) AS user_count,
       count(*) FILTER (last_run IS DISTINCT FROM moment - INTERVAL 1 MONTH) AS gained,
       coalesce(any_value(lost), 0) AS lost
FROM people LEFT JOIN gone USING (moment) GROUP BY moment
"""
