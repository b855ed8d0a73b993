"""Learned and forecast figures: recovery likelihood and cancellation trend.

* ``recovery_outcome_model`` fits a logistic regression (Spark MLlib, distributed
  L-BFGS) on failed payments whose retries have ended, using only what is known at
  failure time: decline reason, currency, amount, calendar position of the failure
  and the customer's earlier failures. It scores every failed payment.
* ``cancellation_forecast`` fits a least-squares linear trend per series with the
  built-in ``regr_slope`` / ``regr_intercept`` aggregates over the monthly counts
  and projects it forward.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.functions.dates import as_date, month_start, text_day
from subsight.functions.labels import recovery_status


def failure_features(failed: DataFrame) -> DataFrame:
    """Per failed payment: features known at failure time, plus the label where settled.

    ``prior_failures`` counts the customer's failures on earlier days. Failures are
    first reduced to one row per (customer, day), so the running sum's window over a
    customer holds at most one row per calendar day, however many failures a
    customer has.
    """
    day = text_day("initial_payment_failed_at")
    base = failed.select(
        "payment_intent",
        "customer",
        F.coalesce(F.col("initial_payment_decline_reason"), F.lit("(none)")).alias("reason"),
        F.upper(F.coalesce(F.col("currency"), F.lit("(none)"))).alias("currency_u"),
        F.log1p(F.greatest(F.coalesce(F.col("initial_failed_amount"), F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        day.alias("day"),
        recovery_status().alias("status"),
    )
    per_day = base.where(F.col("day").isNotNull() & F.col("customer").isNotNull()).groupBy("customer", "day").agg(
        F.count(F.lit(1)).alias("n")
    )
    from pyspark.sql.window import Window

    before = Window.partitionBy("customer").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_day.select("customer", "day", F.sum("n").over(before).alias("prior_failures"))
    feats = base.join(earlier, ["customer", "day"], "left").withColumns(
        {
            "prior_failures": F.log1p(F.coalesce(F.col("prior_failures"), F.lit(0)).cast("double")),
            "dow": F.coalesce(F.dayofweek("day"), F.lit(0)).cast("double"),
            "dom": F.coalesce(F.dayofmonth("day"), F.lit(0)).cast("double"),
            "label": F.when(F.col("status") == "Recovered", 1.0).when(F.col("status") == "Not recovered", 0.0),
        }
    )
    return feats


def recovery_outcome_model(failed: DataFrame, train_before="2025-07-01", reg_param: float = 0.01) -> DataFrame:
    """payment_intent, p_recovered for every failed payment."""
    feats = failure_features(failed)
    cutoff = as_date(train_before)
    train = feats.where(F.col("label").isNotNull() & (F.col("day") < F.lit(cutoff)))
    stages = [
        StringIndexer(inputCols=["reason", "currency_u"], outputCols=["reason_i", "currency_i"], handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=["reason_i", "currency_i"], outputCols=["reason_v", "currency_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["reason_v", "currency_v", "log_amount", "prior_failures", "dow", "dom"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=15, tol=1e-4),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(feats)
    return scored.select("payment_intent", vector_to_array("probability")[1].alias("p_recovered"))


def monthly_cancellation_history(consumer_events: DataFrame, business: DataFrame,
                                 consumer_descriptions=("subscription_cancelled",),
                                 business_status: str = "canceled") -> DataFrame:
    """series ('consumer' or 'business'), month, cancellations."""
    c = consumer_events.where(F.col("description").isin(*consumer_descriptions)).select(
        F.lit("consumer").alias("series"), month_start(text_day("timestamp")).alias("month")
    )
    b = business.where(F.col("status") == business_status).select(
        F.lit("business").alias("series"), month_start(text_day("ended_at")).alias("month")
    )
    return c.unionByName(b).where(F.col("month").isNotNull()).groupBy("series", "month").agg(
        F.count(F.lit(1)).alias("cancellations")
    )


def cancellation_forecast(history: DataFrame, horizon: int = 3, window_months: int = 12) -> DataFrame:
    """Linear-trend forecast of the ``horizon`` months after each series' last month with cancellations.

    Fitted on the ``window_months`` months up to that one (missing months count 0). Output:
    series, month, forecast_cancellations (not below 0), slope, fitted_months.
    """
    ends = history.groupBy("series").agg(F.max("month").alias("last"))
    months = F.posexplode(F.expr(f"sequence(add_months(last, {1 - window_months}), last, interval 1 month)"))
    dense = ends.select("series", "last", months.alias("x", "month")).join(history, ["series", "month"], "left").select(
        "series", "last", F.col("x").cast("double").alias("x"), F.coalesce("cancellations", F.lit(0)).cast("double").alias("y")
    )
    fit = dense.groupBy("series", "last").agg(
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
        F.count(F.lit(1)).alias("fitted_months"),
    )
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    trend = F.coalesce("intercept", F.lit(0.0)) + F.coalesce("slope", F.lit(0.0)) * (F.lit(window_months - 1.0) + F.col("h"))
    return steps.select(
        "series", F.add_months("last", F.col("h")).alias("month"),
        F.greatest(trend, F.lit(0.0)).alias("forecast_cancellations"), "slope", "fitted_months",
    )
