"""Feature usage reports: adoption, top features, anomalies and approximate reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revpulse.functions.dates import month_start
from revpulse.functions.numeric import half_up_ratio
from revpulse.functions.text import normalized_label

# Relative standard deviation asked of the distinct-count sketches: well inside a 5%
# error bound on every group.
DISTINCT_RSD = 0.01


def _owned_usage(usage_facts: DataFrame) -> DataFrame:
    return usage_facts.where(F.col("account_id").isNotNull()).withColumn("report_month", month_start("usage_date"))


def feature_adoption_monthly(staged_usage: DataFrame, subs: DataFrame) -> DataFrame:
    """Per month and feature (names trimmed and lower-cased): accounts, events, usage and
    the share of that month's active accounts that used the feature.

    Deduplicated events are summed per subscription, month and feature before the join to
    accounts. An account's first feature of a month stands for the account in the month's total,
    so active accounts are counted without a second pass. A subscription delivered several times
    counts that often in the usage, as in the facts, but once in the events.
    """
    per_subscription = (
        staged_usage.where(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id", month_start("usage_date").alias("report_month"), normalized_label("feature_name").alias("feature"))
        .agg(F.count("usage_id").alias("_events"), F.sum("usage_count").alias("_usage"))
    )
    by_id = Window.partitionBy("subscription_id")
    owners = (
        subs.where(F.col("account_id").isNotNull())
        .groupBy("subscription_id", "account_id").agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_once", F.col("account_id") == F.min("account_id").over(by_id))
    )
    per_account = (
        per_subscription.join(owners, "subscription_id")
        .groupBy("account_id", "report_month", "feature")
        .agg(
            F.sum(F.when(F.col("_once"), F.col("_events")).otherwise(0)).alias("_events"),
            F.sum(F.col("_usage") * F.col("_copies")).alias("_usage"),
        )
    )
    in_month = Window.partitionBy("account_id", "report_month").orderBy("feature")
    per_feature = (
        per_account.withColumn("_first", F.row_number().over(in_month) == 1)
        .groupBy("report_month", "feature")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.sum("_events").alias("events"),
            F.coalesce(F.sum("_usage"), F.lit(0)).cast("long").alias("total_usage_count"),
            F.count_if(F.col("_first")).alias("_firsts"),
        )
    )
    active = F.sum("_firsts").over(Window.partitionBy("report_month"))
    return per_feature.withColumn("_active", active).select(
        "report_month",
        "feature",
        "accounts",
        "events",
        "total_usage_count",
        half_up_ratio("accounts", "_active", 2, scale=100).alias("share_of_active_accounts"),
    )


def top_features_monthly(adoption: DataFrame, top_n: int = 5) -> DataFrame:
    """The ``top_n`` features of each month by total usage count (ties by name)."""
    order = Window.partitionBy("report_month").orderBy(F.col("total_usage_count").desc(), F.col("feature").asc())
    ranked = adoption.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
    return ranked.select("report_month", F.col("rank").cast("int").alias("rank"), "feature", "total_usage_count")


def usage_anomalies(usage_facts: DataFrame, window_days: int = 28, factor: int = 3) -> DataFrame:
    """Account-days whose usage exceeds ``factor`` times the mean of the previous
    ``window_days`` calendar days (days without usage count as 0).

    Usage is summed per account and day first, so the window over an account holds at
    most one row per day however active the account is. The comparison is made on
    integers (``day * window > factor * sum``), so it is exact.
    """
    daily = (
        usage_facts.where(F.col("account_id").isNotNull())
        .groupBy("account_id", "usage_date")
        .agg(F.sum("usage_count").cast("long").alias("day_usage"))
        .withColumn("_day", F.unix_date("usage_date").cast("long"))
    )
    prior = Window.partitionBy("account_id").orderBy("_day").rangeBetween(-window_days, -1)
    with_base = daily.withColumn("_prior_sum", F.coalesce(F.sum("day_usage").over(prior), F.lit(0)).cast("long"))
    hits = with_base.where(
        (F.col("_prior_sum") > 0) & (F.col("day_usage") * F.lit(window_days) > F.col("_prior_sum") * F.lit(factor))
    )
    return hits.select(
        "account_id",
        "usage_date",
        "day_usage",
        (F.col("_prior_sum").cast("double") / F.lit(float(window_days))).alias("baseline"),
    )


def approx_monthly_active_accounts(usage_facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Sketch-based count of distinct accounts with usage, per month."""
    return (
        _owned_usage(usage_facts)
        .groupBy("report_month")
        .agg(F.approx_count_distinct("account_id", rsd).cast("double").alias("approx_accounts"))
    )


def approx_feature_reach(usage_facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Sketch-based count of distinct accounts per month and normalised feature."""
    return (
        _owned_usage(usage_facts)
        .withColumn("feature", normalized_label("feature_name"))
        .groupBy("report_month", "feature")
        .agg(F.approx_count_distinct("account_id", rsd).cast("double").alias("approx_accounts"))
    )


def heavy_usage_subscriptions(raw_usage: DataFrame, min_share_pct: float = 1.0) -> DataFrame:
    """Subscriptions carrying at least ``min_share_pct`` percent of all usage rows.

    Two passes, both bounded: a frequent-items sketch proposes at most a few hundred
    candidate ids (support slightly below the threshold, so none is missed), then
    those candidates are counted exactly with a broadcast semi-join and divided by the
    total row count.
    """
    support = min_share_pct / 100.0 * 0.9
    ids = raw_usage.select("subscription_id")
    candidates = ids.stat.freqItems(["subscription_id"], support).select(
        F.explode("subscription_id_freqItems").alias("subscription_id")
    ).where(F.col("subscription_id").isNotNull())
    total = ids.agg(F.count(F.lit(1))).scalar()
    counted = ids.join(F.broadcast(candidates), "subscription_id", "left_semi").groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    shares = counted.select("subscription_id", (F.col("_n") * F.lit(100.0) / total).alias("approx_share"))
    return shares.where(F.col("approx_share") >= F.lit(min_share_pct * 0.95))
