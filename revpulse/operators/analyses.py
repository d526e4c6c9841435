"""Churn and revenue read beside account health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.operators.revenue import MONEY


def churn_root_cause(churn_facts: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Each churn event not marked as a reactivation beside that month's health.

    Health columns are NULL when the account has no scorecard row in its churn month.
    Present it ordered by month, then score with NULLs last.
    """
    events = churn_facts.where(~F.coalesce(F.col("is_reactivation"), F.lit(False))).select(
        "churn_event_id", "account_id", F.col("churn_month").alias("report_month"), "reason_code"
    )
    health = scorecard.select(
        "account_id",
        "report_month",
        "health_score",
        "health_tier",
        "total_error_count",
        "avg_satisfaction_score",
        "escalation_count",
        "total_usage_count",
    )
    return events.join(health, ["account_id", "report_month"], "left").select(
        "churn_event_id",
        "account_id",
        "report_month",
        "reason_code",
        "health_score",
        "health_tier",
        "total_error_count",
        "avg_satisfaction_score",
        "escalation_count",
        "total_usage_count",
    )


def health_vs_downside(summary: DataFrame, waterfall: DataFrame) -> DataFrame:
    """Each health month beside the MRR lost to churn and contraction that month.

    The downside columns are NULL for a month without any waterfall row. Both inputs
    are month-sized.
    """
    lost = waterfall.groupBy("report_month").agg(
        F.sum(F.when(F.col("movement_type") == "churn", F.col("mrr_change")).otherwise(0)).cast(MONEY).alias(
            "churn_mrr"
        ),
        F.sum(F.when(F.col("movement_type") == "contraction", F.col("mrr_change")).otherwise(0))
        .cast(MONEY)
        .alias("contraction_mrr"),
    )
    return summary.join(lost, "report_month", "left").select(
        "report_month",
        "total_accounts",
        "healthy_accounts",
        "at_risk_accounts",
        "critical_accounts",
        "avg_health_score",
        "churn_mrr",
        "contraction_mrr",
        (F.col("churn_mrr") + F.col("contraction_mrr")).cast(MONEY).alias("total_downside_mrr"),
    )
