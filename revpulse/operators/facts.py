"""Facts and the account dimension: staged rows enriched with their parents' attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.functions.dates import date_lit, month_start
from revpulse.functions.numeric import minutes_half_up
from revpulse.operators.staging import stage_accounts
from revpulse.sources.schemas import columns_of


def _lookup(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join to a parent table. Adaptive execution splits the rows of a very frequent key.

    Rows without a key match nothing; a stand-in key of their own spreads them over all tasks. It is
    worked out where the join needs it, so that a shuffle doesn't move every key twice.
    """
    stand_in = F.concat(F.lit("\0"), F.xxhash64(*left.columns).cast("string"))
    parents = right.where(F.col(key).isNotNull()).withColumnRenamed(key, "_parent")
    return left.join(parents, F.coalesce(F.col(key), stand_in) == F.col("_parent"), "left").drop("_parent")


def account_subscription_rollup(staged_subs: DataFrame) -> DataFrame:
    """Per account (NULL accounts form one group): subscription counts and revenue.

    ``total_mrr`` sums every row, trials and ended subscriptions included.
    ``current_plan_tier`` is the greatest tier among active rows in binary string
    order, so 'Pro' ranks above 'Enterprise'.
    """
    return staged_subs.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("total_subscriptions"),
        F.count_if(F.col("is_active")).alias("active_subscriptions"),
        F.sum("mrr_amount").alias("total_mrr"),
        F.min("start_date").alias("first_subscription_date"),
        F.max("start_date").alias("latest_subscription_date"),
        F.max(F.when(F.col("is_active"), F.col("plan_tier"))).alias("current_plan_tier"),
        F.count_if(F.col("upgrade_flag")).alias("total_upgrades"),
        F.count_if(F.col("downgrade_flag")).alias("total_downgrades"),
    )


def account_churn_rollup(churn: DataFrame) -> DataFrame:
    """Per account (NULL accounts form one group): churn events, reasons and refunds.

    ``churn_reasons`` joins the distinct reason codes, compared exactly and sorted in
    binary order, with ", ". The set per account is bounded by the reason vocabulary.
    """
    reasons = F.array_sort(F.collect_set("reason_code"))
    return churn.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("churn_event_count"),
        F.max("churn_date").alias("last_churn_date"),
        F.bool_or("is_reactivation").alias("has_reactivation"),
        F.when(F.size(reasons) > 0, F.array_join(reasons, ", ")).alias("churn_reasons"),
        F.sum("refund_amount_usd").alias("total_refund_amount"),
    )


def account_dimension(accounts: DataFrame, staged_subs: DataFrame, churn: DataFrame, as_of) -> DataFrame:
    """Every account with its subscription and churn rollups and its lifetime in days.

    Accounts without subscriptions or churn events keep NULL rollups. The lifetime
    runs from signup to the last churn event, or to ``as_of`` without one.
    """
    subs = account_subscription_rollup(staged_subs).withColumnRenamed("total_mrr", "current_total_mrr")
    churned = account_churn_rollup(churn)
    dim = stage_accounts(accounts).join(subs, "account_id", "left").join(churned, "account_id", "left")
    lifetime = F.datediff(F.coalesce(F.col("last_churn_date"), date_lit(as_of)), F.col("signup_date"))
    return dim.select(
        "account_id",
        "account_name",
        "industry",
        "country",
        "signup_date",
        "referral_source",
        "initial_plan_tier",
        "initial_seats",
        "is_trial",
        "churn_flag",
        "total_subscriptions",
        "active_subscriptions",
        "current_total_mrr",
        "first_subscription_date",
        "latest_subscription_date",
        "current_plan_tier",
        "total_upgrades",
        "total_downgrades",
        "churn_event_count",
        "last_churn_date",
        "has_reactivation",
        "churn_reasons",
        "total_refund_amount",
        lifetime.cast("int").alias("account_lifetime_days"),
    )


def subscription_status() -> F.Column:
    """First that holds of trial, churned, active; otherwise inactive. NULL flags never hold."""
    return (
        F.when(F.col("is_trial"), F.lit("trial"))
        .when(F.col("churn_flag"), F.lit("churned"))
        .when(F.col("is_active"), F.lit("active"))
        .otherwise(F.lit("inactive"))
    )


def subscription_facts(
    staged_subs: DataFrame, accounts: DataFrame, as_of
) -> DataFrame:
    """Each staged subscription with its account's name and industry, duration and status."""
    names = accounts.select("account_id", "account_name", "industry")
    joined = _lookup(staged_subs, names, "account_id")
    duration = F.datediff(F.coalesce(F.col("end_date"), date_lit(as_of)), F.col("start_date")).cast("int")
    rest = [c for c in columns_of("subscriptions") if c not in ("subscription_id", "account_id")]
    return joined.select(
        "subscription_id",
        "account_id",
        "account_name",
        "industry",
        *rest,
        "is_active",
        duration.alias("subscription_duration_days"),
        subscription_status().alias("subscription_status"),
    )


def usage_facts(staged_usage: DataFrame, subs: DataFrame) -> DataFrame:
    """Deduplicated usage rows with the owning account and minutes to two places.

    Every subscription row with the same id matches, so a subscription delivered twice
    repeats its usage rows; orphans and NULL ids keep a NULL account.
    """
    owners = subs.select("subscription_id", "account_id")
    joined = _lookup(staged_usage, owners, "subscription_id")
    return joined.select(
        "usage_id",
        "subscription_id",
        "account_id",
        "usage_date",
        "feature_name",
        "usage_count",
        "usage_duration_secs",
        minutes_half_up("usage_duration_secs").alias("usage_duration_mins"),
        "error_count",
        "is_beta_feature",
    )


def resolution_speed_tier() -> F.Column:
    """Up to 4 hours fast, 24 normal, 72 slow, otherwise (or unknown) very slow."""
    hours = F.col("resolution_time_hours")
    return (
        F.when(hours <= 4, F.lit("fast"))
        .when(hours <= 24, F.lit("normal"))
        .when(hours <= 72, F.lit("slow"))
        .otherwise(F.lit("very_slow"))
    )


def ticket_facts(tickets: DataFrame) -> DataFrame:
    """Each ticket with its submission month and resolution speed tier."""
    return tickets.select(
        *columns_of("support_tickets"),
        month_start("submitted_at").alias("ticket_month"),
        resolution_speed_tier().alias("resolution_speed_tier"),
    )


def churn_facts(churn: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each churn event with its account's industry, country and signup date, month and age."""
    profile = accounts.select("account_id", "industry", "country", "signup_date")
    joined = churn.join(profile, "account_id", "left")
    return joined.select(
        "churn_event_id",
        "account_id",
        "industry",
        "country",
        "signup_date",
        "churn_date",
        "reason_code",
        "refund_amount_usd",
        "preceding_upgrade_flag",
        "preceding_downgrade_flag",
        "is_reactivation",
        "feedback_text",
        month_start("churn_date").alias("churn_month"),
        F.datediff(F.col("churn_date"), F.col("signup_date")).cast("int").alias("days_to_churn"),
    )
