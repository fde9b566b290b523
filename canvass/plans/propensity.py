"""Likelihood of giving next year, from past actions, opens and gifts.

Features describe each supporter as of a cutoff date using only rows dated
before it; the label is whether the supporter made a settled donation in
the following year. A logistic regression (Spark ML, trained with
distributed L-BFGS) is fitted on the training part of the population and
scores everyone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.rules import qualifying_action, settled_donations
from canvass.functions.time import ts_lit
from canvass.session import work_dir
from canvass.sources.crm import Crm

CUTOFF = datetime(2024, 1, 1)
HOLDOUT_MODULUS = 5

FEATURES = ("tenure_days", "actions", "qualifying_actions", "mailing_actions",
            "days_since_action", "opens", "days_since_open", "gifts", "log_amount",
            "days_since_gift", "gave_last_year", "recent_opens", "recent_actions")


def features(crm: Crm, cutoff: datetime = CUTOFF) -> DataFrame:
    """One feature row per supporter created before ``cutoff``."""
    cut = ts_lit(cutoff)
    year_before = ts_lit(cutoff.replace(year=cutoff.year - 1))
    quarter_before = ts_lit(datetime(cutoff.year - 1, 10, 1))
    people = crm.supporters.where(F.col("created_at") < cut).select(
        F.col("id").alias("user_id"),
        F.datediff(cut, F.col("created_at")).cast("double").alias("tenure_days"))
    acts = crm.actions.where(F.col("created_at") < cut).groupBy("user_id").agg(
        F.count("*").alias("actions"),
        F.count_if(qualifying_action()).alias("qualifying_actions"),
        F.count("mailing_id").alias("mailing_actions"),
        F.count_if(F.col("created_at") >= quarter_before).alias("recent_actions"),
        F.datediff(cut, F.max("created_at")).alias("days_since_action"))
    opens = (crm.opens.where(F.col("created_at") < cut).dropDuplicates(["id"])
             .where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
                 F.count("*").alias("opens"),
                 F.count_if(F.col("created_at") >= quarter_before).alias("recent_opens"),
                 F.datediff(cut, F.max("created_at")).alias("days_since_open")))
    payments = crm.payments.where(F.col("created_at") < cut)
    gifts = (settled_donations(crm.donations.where(F.col("user_id").isNotNull()), payments,
                               F.col("created_at") < cut)
             .groupBy("user_id").agg(
                 F.count("*").alias("gifts"),
                 F.log1p(F.sum("settled_amount").cast("double")).alias("log_amount"),
                 F.datediff(cut, F.max("donation_created_at")).alias("days_since_gift"),
                 F.max(F.when(F.col("donation_created_at") >= year_before, 1).otherwise(0))
                 .alias("gave_last_year")))
    joined = (people.join(acts, "user_id", "left").join(opens, "user_id", "left")
              .join(gifts, "user_id", "left"))
    never = 10000.0
    filled = {c: 0.0 for c in FEATURES}
    filled.update({"days_since_action": never, "days_since_open": never,
                   "days_since_gift": never})
    return joined.select("user_id", *[F.coalesce(F.col(c).cast("double"), F.lit(v)).alias(c)
                                      for c, v in filled.items()])


def labels(crm: Crm, cutoff: datetime = CUTOFF) -> DataFrame:
    """1 for supporters with a settled donation in the year after ``cutoff``."""
    lo, hi = ts_lit(cutoff), ts_lit(cutoff.replace(year=cutoff.year + 1))
    window = (F.col("created_at") >= lo) & (F.col("created_at") < hi)
    givers = settled_donations(crm.donations.where(F.col("user_id").isNotNull()), crm.payments,
                               window)
    return givers.select("user_id").distinct().withColumn("label", F.lit(1))


def donor_propensity(crm: Crm, cutoff: datetime = CUTOFF) -> DataFrame:
    """``user_id``, ``score`` (probability of giving) and ``label`` for every
    supporter created before the cutoff; the model is trained on supporters
    whose id is not a multiple of ``HOLDOUT_MODULUS`` and those are held
    out for evaluation."""
    work_dir(crm.spark)
    # Fitting the scaler, the model and scoring all read the feature table;
    # it is checkpointed once so the joins behind it run once.
    data = features(crm, cutoff).join(labels(crm, cutoff), "user_id", "left").withColumn(
        "label", F.coalesce("label", F.lit(0)).cast("int")).checkpoint(eager=True)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(data.where(F.col("user_id") % HOLDOUT_MODULUS != 0))
    scored = model.transform(data)
    return scored.select("user_id", vector_to_array("probability")[1].alias("score"),
                         F.col("label").cast("int").alias("label"))


def run_donor_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return donor_propensity(Crm(spark, data_dir))
