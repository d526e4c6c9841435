"""Behavioural account segments with k-means."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_FEATURES = (
    "usage_events",
    "usage_per_event",
    "error_rate",
    "support_tickets",
    "avg_satisfaction",
    "escalations",
    "mrr",
    "churn_events",
)


def account_features(
    accounts: DataFrame, usage_facts: DataFrame, ticket_facts: DataFrame, arr: DataFrame, churn: DataFrame
) -> DataFrame:
    """One row per account with usage, support, revenue and churn features (0 when absent).

    Each input is aggregated per account before the joins, so every join matches at most
    one row per account and hot accounts are reduced by partial aggregation first.
    """
    usage = usage_facts.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count_distinct("usage_id").alias("usage_events"),
        F.sum("usage_count").alias("_usage"),
        F.sum("error_count").alias("_errors"),
    )
    support = ticket_facts.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("support_tickets"),
        F.avg("satisfaction_score").alias("avg_satisfaction"),
        F.count_if(F.col("escalation_flag")).alias("escalations"),
    )
    churned = churn.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("churn_events")
    )
    joined = (
        accounts.select("account_id")
        .where(F.col("account_id").isNotNull())
        .join(usage, "account_id", "left")
        .join(support, "account_id", "left")
        .join(arr.select("account_id", "mrr"), "account_id", "left")
        .join(churned, "account_id", "left")
    )
    events = F.coalesce(F.col("usage_events"), F.lit(0))
    usage_total = F.coalesce(F.col("_usage"), F.lit(0))
    return joined.select(
        "account_id",
        events.cast("double").alias("usage_events"),
        F.when(events > 0, usage_total / events).otherwise(0.0).cast("double").alias("usage_per_event"),
        F.when(usage_total > 0, F.coalesce(F.col("_errors"), F.lit(0)) / usage_total).otherwise(0.0).cast("double").alias("error_rate"),
        F.coalesce(F.col("support_tickets"), F.lit(0)).cast("double").alias("support_tickets"),
        F.coalesce(F.col("avg_satisfaction"), F.lit(0.0)).cast("double").alias("avg_satisfaction"),
        F.coalesce(F.col("escalations"), F.lit(0)).cast("double").alias("escalations"),
        F.coalesce(F.col("mrr"), F.lit(0)).cast("double").alias("mrr"),
        F.coalesce(F.col("churn_events"), F.lit(0)).cast("double").alias("churn_events"),
    )


def account_segments_kmeans(features: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Assign each account to one of ``k`` segments by k-means on standardised features.

    Spark ML runs the k-means iterations as distributed aggregations; only the ``k``
    centres travel between iterations. Returns ``account_id, segment`` and the features.
    """
    assembler = VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(features)
    return model.transform(features).select("account_id", F.col("segment").cast("int"), *SEGMENT_FEATURES)
