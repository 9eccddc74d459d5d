"""How likely a customer is to be HIGH some time from now, learned from how others fared before."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.operators import joins as J
from acctflow.operators.scoring import HIGH, THRESHOLD, customer_value_snapshot, materialize

FEATURES = ["high", "notify", "qualifying", "expected", "accounts", "recent", "high_recent"]
#: No forecast is certain.
LEAST = 1e-4


def customer_features(customers: DataFrame, accounts: DataFrame, transactions: DataFrame, now: datetime, horizon: timedelta) -> DataFrame:
    """Per current customer: ``value`` and what it depends on, from the messages that arrived before ``now``.

    All but ``notify`` count only for customers who want notifications, as others can't be HIGH.
    """
    arrived = [rows.where(F.col("arrival_time") < F.lit(now)) for rows in (customers, accounts, transactions)]
    current = J.current_tables(*arrived)
    above = (F.col("amount") > THRESHOLD).cast("double")
    by_account = arrived[2].groupBy("account_id").agg(
        F.avg(above).alias("above"), F.count(F.when(F.col("arrival_time") >= F.lit(now - horizon), 1)).alias("recent"))
    latest = current[2].select("account_id", above.alias("qualifies"))
    owned = current[1].select("account_id", "customer_id").join(by_account, "account_id", "left").join(latest, "account_id", "left")
    # An account without recent transactions stays as it is; a busy one tends to its usual share of large amounts.
    busy = F.col("recent") / (F.col("recent") + 1)
    stays = F.coalesce(busy * F.col("above") + (1 - busy) * F.col("qualifies"), F.lit(0.0))
    sums = owned.groupBy("customer_id").agg(
        F.sum("qualifies").alias("qualifying"), F.sum(F.log1p(-stays * 0.999)).alias("none"), F.count(F.lit(1)).alias("accounts"), F.sum("recent").alias("recent"))
    values = customer_value_snapshot(*current)
    rows = current[0].select("customer_id", F.col("notify_preference").cast("double").alias("notify")).join(values, "customer_id").join(sums, "customer_id", "left")
    high = (F.col("value") == HIGH).cast("double")
    recent = F.log1p(F.coalesce("recent", F.lit(0)))
    wanted = {"high": high, "qualifying": F.log1p(F.coalesce("qualifying", F.lit(0.0))), "expected": 1 - F.exp(F.coalesce("none", F.lit(0.0))),
              "accounts": F.log1p(F.coalesce("accounts", F.lit(0))), "recent": recent, "high_recent": high * recent}
    return rows.select("customer_id", "value", "notify", *[(F.col("notify") * x).alias(name) for name, x in wanted.items()])


def forecast_values(customers: DataFrame, accounts: DataFrame, transactions: DataFrame, cutoff: datetime, horizon: timedelta) -> DataFrame:
    """Per customer known at ``cutoff``: the value then, and the ``probability`` of HIGH one horizon later.

    A logistic regression learns from the customers one horizon before the cutoff, whose values at the
    cutoff are known. Nothing that arrived later is read.
    """
    known = materialize(customer_features(customers, accounts, transactions, cutoff, horizon))
    earlier = customer_features(customers, accounts, transactions, cutoff - horizon, horizon).drop("value")
    labelled = materialize(earlier.join(known.select("customer_id", (F.col("value") == HIGH).cast("double").alias("label")), "customer_id"))
    share, number = labelled.agg(F.avg("label"), F.count("*")).first()
    if not number or share in (0.0, 1.0):  # nothing to tell apart
        guess = min(max(share if number else 0.5, LEAST), 1 - LEAST)
        return known.select("customer_id", "value", F.lit(guess).alias("probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=1e-4).fit(vectors.transform(labelled))
    chance = vector_to_array("probability")[1]
    return model.transform(vectors.transform(known)).select("customer_id", "value", F.greatest(F.lit(LEAST), F.least(F.lit(1 - LEAST), chance)).alias("probability"))
