"""Churn risk of paying accounts, learned from past health, revenue and churn."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.functions.dates import date_lit, month_start
from revpulse.session import checkpoint_dir

KEYS = ("account_id", "report_month")


def _signals() -> dict[str, F.Column]:
    """The model's inputs; months without usage or tickets have a mark of their own and zeros."""
    def log(name: str) -> F.Column:
        return F.log1p(F.greatest(F.coalesce(F.col(name), F.lit(0)).cast("double"), F.lit(0.0)))

    return {
        "has_score": F.col("health_score").isNotNull().cast("double"),
        "health": F.coalesce("health_score", F.lit(0.0)),
        "satisfaction": F.coalesce(F.col("avg_satisfaction_score").cast("double"), F.lit(0.0)),
        "usage": log("total_usage_count"),
        "errors": log("total_error_count"),
        "escalations": log("escalation_count"),
        "revenue": log("mrr"),
    }


def churn_risk_scores(account_mrr: DataFrame, scorecard: DataFrame, churned: DataFrame, as_of) -> DataFrame:
    """The chance that each account paying in the month of ``as_of`` churns in the month after it.

    A logistic regression is fitted to every paying account-month before that month; its outcome
    is whether ``churned`` (``revenue.churn_months`` output) has the account in the following
    month. ``base_rate`` is the share that did. Both are NULL if there are no earlier months. The
    caller leaves out whatever happened after ``as_of``.
    """
    spark = account_mrr.sparkSession
    checkpoint_dir(spark)
    month, h = F.col("report_month"), month_start(date_lit(as_of))
    following = churned.select("account_id", F.add_months(month, -1).alias("report_month"), F.lit(1.0).alias("label"))
    signals = _signals()
    rows = (
        account_mrr.where(month <= h)
        .join(scorecard, list(KEYS), "left")
        .join(following, list(KEYS), "left")
        .select(*KEYS, F.coalesce("label", F.lit(0.0)).alias("label"), *[c.alias(name) for name, c in signals.items()])
        .checkpoint()  # the fit reads the rows many times
    )
    past, current = rows.where(month < h), rows.where(month == h)
    base_rate = past.agg(F.avg("label")).first()[0]
    if base_rate is None:
        nothing = F.lit(None).cast("double")
        return current.select(*KEYS, nothing.alias("churn_probability"), nothing.alias("base_rate"))
    assembler = VectorAssembler(inputCols=list(signals), outputCol="features")
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(assembler.transform(past))
    return model.transform(assembler.transform(current)).select(
        *KEYS, vector_to_array("probability")[1].alias("churn_probability"), F.lit(base_rate).alias("base_rate")
    )
