"""Account health: monthly usage and support signals, the scorecard and its summary."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.functions.dates import month_start
from revpulse.functions.numeric import half_up_ratio, round_double_half_up

TIERS = ("healthy", "at_risk", "critical", "no_activity")


@dataclass(frozen=True)
class HealthConfig:
    """Weights and cut-offs of the health score.

    The defaults reproduce the published scorecard: satisfaction (1-5) is divided by
    ``satisfaction_scale`` like a percentage and a missing average counts as
    ``satisfaction_fallback``; usage per event is divided by ``engagement_scale``.
    """

    engagement_scale: float = 100.0
    satisfaction_scale: float = 100.0
    satisfaction_fallback: float = 50.0
    usage_only: tuple[float, float] = (0.5, 0.5)
    tickets_only: tuple[float, float] = (0.5, 0.5)
    both: tuple[float, float, float, float] = (0.3, 0.3, 0.2, 0.2)
    healthy_from: float = 0.75
    at_risk_from: float = 0.50


DEFAULT_HEALTH = HealthConfig()


def monthly_usage(usage_facts: DataFrame) -> DataFrame:
    """Per account and month of use: distinct events, usage and error totals, beta events, minutes.

    Orphan usage (NULL account) is dropped before grouping, so it never piles up in
    one group. The distinct event count is planned by Spark as a two-step aggregate
    keyed by the event id, which stays balanced for a very active account.
    """
    return (
        usage_facts.where(F.col("account_id").isNotNull())
        .groupBy("account_id", month_start("usage_date").alias("report_month"))
        .agg(
            F.count_distinct("usage_id").alias("feature_events"),
            F.sum("usage_count").cast("long").alias("total_usage_count"),
            F.sum("error_count").cast("long").alias("total_error_count"),
            F.count_if(F.col("is_beta_feature")).alias("beta_feature_events"),
            F.sum("usage_duration_secs").cast("long").alias("_secs"),
        )
        .withColumn("total_usage_duration_mins", half_up_ratio("_secs", F.lit(60), 2, as_decimal="decimal(28,2)"))
        .drop("_secs")
    )


def monthly_usage_of_facts(usage_facts: DataFrame, subs: DataFrame) -> DataFrame:
    """``monthly_usage`` of the facts made with ``subs``, without telling single events apart again.

    An event stands in the facts once for each copy of its subscription, so its subscription's rows
    are counted and divided by the copies. Only counts move, one row per subscription and month.
    """
    copies = (
        subs.where(F.col("account_id").isNotNull())
        .groupBy("subscription_id", "account_id").agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    )
    per_subscription = (
        usage_facts.where(F.col("account_id").isNotNull())
        .groupBy("subscription_id", "account_id", month_start("usage_date").alias("report_month"))
        .agg(
            F.count("usage_id").alias("_events"),
            F.sum("usage_count").alias("_usage"),
            F.sum("error_count").alias("_errors"),
            F.count_if(F.col("is_beta_feature")).alias("_beta"),
            F.sum("usage_duration_secs").alias("_secs"),
        )
    )
    events = F.col("_events") / F.coalesce("_copies", F.lit(1))
    per_account = per_subscription.join(copies, ["subscription_id", "account_id"], "left").groupBy("account_id", "report_month").agg(
        F.sum(events.cast("long")).alias("feature_events"),
        F.sum("_usage").alias("total_usage_count"),
        F.sum("_errors").alias("total_error_count"),
        F.sum("_beta").alias("beta_feature_events"),
        F.sum("_secs").alias("_secs"),
    )
    minutes = half_up_ratio("_secs", F.lit(60), 2, as_decimal="decimal(28,2)")
    return per_account.withColumn("total_usage_duration_mins", minutes).drop("_secs")


def monthly_usage_of_owners(staged_usage: DataFrame, subs: DataFrame) -> DataFrame:
    """``monthly_usage`` straight from deduplicated events, summed per subscription before the join.

    The join to accounts then moves one row per subscription and month, however many events a
    subscription has. A subscription delivered several times counts that often in the sums, as in
    the facts, but its events are counted once per account.
    """
    per_subscription = (
        staged_usage.where(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id", month_start("usage_date").alias("report_month"))
        .agg(
            F.count("usage_id").alias("_events"),
            F.sum("usage_count").alias("_usage"),
            F.sum("error_count").alias("_errors"),
            F.count_if(F.col("is_beta_feature")).alias("_beta"),
            F.sum("usage_duration_secs").alias("_secs"),
        )
    )
    owners = (
        subs.where(F.col("account_id").isNotNull())
        .groupBy("subscription_id", "account_id").agg(F.count(F.lit(1)).alias("_copies"))
    )
    per_account = per_subscription.join(owners, "subscription_id").groupBy("account_id", "report_month").agg(
        F.sum("_events").alias("feature_events"),
        F.sum(F.col("_usage") * F.col("_copies")).cast("long").alias("total_usage_count"),
        F.sum(F.col("_errors") * F.col("_copies")).cast("long").alias("total_error_count"),
        F.sum(F.col("_beta") * F.col("_copies")).alias("beta_feature_events"),
        F.sum(F.col("_secs") * F.col("_copies")).cast("long").alias("_secs"),
    )
    minutes = half_up_ratio("_secs", F.lit(60), 2, as_decimal="decimal(28,2)")
    return per_account.withColumn("total_usage_duration_mins", minutes).drop("_secs")


def monthly_support(ticket_facts: DataFrame) -> DataFrame:
    """Per account and ticket month: tickets, satisfaction, escalations, low scores, hours, slowest tier.

    Ticket ids are unique, so the ticket count is a plain count.
    """
    score = F.col("satisfaction_score")
    hours = F.col("resolution_time_hours")
    return (
        ticket_facts.where(F.col("account_id").isNotNull())
        .groupBy("account_id", F.col("ticket_month").alias("report_month"))
        .agg(
            F.count("ticket_id").alias("support_tickets_count"),
            F.sum(score).cast("long").alias("_score_sum"),
            F.count(score).alias("_score_n"),
            F.count_if(F.col("escalation_flag")).alias("escalation_count"),
            F.count_if(score < 3).alias("low_satisfaction_tickets"),
            F.sum(hours).alias("_hours_sum"),
            F.count(hours).alias("_hours_n"),
            F.max("resolution_speed_tier").alias("slowest_resolution_tier"),
        )
        .select(
            "account_id",
            "report_month",
            "support_tickets_count",
            half_up_ratio("_score_sum", "_score_n", 2).alias("avg_satisfaction_score"),
            "escalation_count",
            "low_satisfaction_tickets",
            half_up_ratio("_hours_sum", "_hours_n", 1).alias("avg_resolution_hours"),
            "slowest_resolution_tier",
        )
    )


def score_terms(config: HealthConfig = DEFAULT_HEALTH) -> dict[str, F.Column]:
    """The four score terms as double columns of a scorecard-shaped row.

    Engagement is 0 when there are no usage events.
    """
    events = F.col("feature_events")
    engagement = F.when(
        events > 0, F.col("total_usage_count").cast("double") / events / F.lit(config.engagement_scale)
    ).otherwise(F.lit(0.0))
    reliability = F.try_divide(F.lit(1.0), F.lit(1.0) + F.col("total_error_count"))
    satisfaction = F.coalesce(F.col("avg_satisfaction_score"), F.lit(config.satisfaction_fallback)) / F.lit(
        config.satisfaction_scale
    )
    calm = F.try_divide(F.lit(1.0), F.lit(1.0) + F.col("escalation_count"))
    return {"engagement": engagement, "reliability": reliability, "satisfaction": satisfaction, "calm": calm}


def health_score(config: HealthConfig = DEFAULT_HEALTH) -> F.Column:
    """Weighted score by which signals the account-month has, rounded half up to 2 places."""
    t = score_terms(config)
    events, tickets = F.col("feature_events"), F.col("support_tickets_count")
    tw = config.tickets_only
    uw = config.usage_only
    bw = config.both
    raw = (
        F.when((events == 0) & (tickets == 0), F.lit(None).cast("double"))
        .when(events == 0, t["satisfaction"] * tw[0] + t["calm"] * tw[1])
        .when(tickets == 0, t["engagement"] * uw[0] + t["reliability"] * uw[1])
        .otherwise(
            t["engagement"] * bw[0] + t["reliability"] * bw[1] + t["satisfaction"] * bw[2] + t["calm"] * bw[3]
        )
    )
    return round_double_half_up(raw, 2)


def health_tier(config: HealthConfig = DEFAULT_HEALTH) -> F.Column:
    score = F.col("health_score")
    return (
        F.when(score >= config.healthy_from, F.lit("healthy"))
        .when(score >= config.at_risk_from, F.lit("at_risk"))
        .when(score.isNotNull(), F.lit("critical"))
        .otherwise(F.lit("no_activity"))
    )


SCORECARD_COLUMNS = (
    "account_id",
    "report_month",
    "feature_events",
    "total_usage_count",
    "total_error_count",
    "beta_feature_events",
    "total_usage_duration_mins",
    "support_tickets_count",
    "avg_satisfaction_score",
    "escalation_count",
    "low_satisfaction_tickets",
    "avg_resolution_hours",
    "slowest_resolution_tier",
    "health_score",
    "health_tier",
)


def health_scorecard(
    usage_monthly: DataFrame, support_monthly: DataFrame, config: HealthConfig = DEFAULT_HEALTH
) -> DataFrame:
    """One row per account-month with usage or tickets: the signals, score and tier.

    Missing counts and sums become 0; the averages and the slowest tier stay NULL.
    Both inputs come out of aggregations keyed by (account, month), so the full join
    reuses their partitioning.
    """
    combined = usage_monthly.join(support_monthly, ["account_id", "report_month"], "full")
    zero_long = F.lit(0).cast("long")
    filled = combined.select(
        "account_id",
        "report_month",
        F.coalesce("feature_events", zero_long).alias("feature_events"),
        F.coalesce("total_usage_count", zero_long).alias("total_usage_count"),
        F.coalesce("total_error_count", zero_long).alias("total_error_count"),
        F.coalesce("beta_feature_events", zero_long).alias("beta_feature_events"),
        F.coalesce("total_usage_duration_mins", F.lit(0).cast("decimal(28,2)")).alias("total_usage_duration_mins"),
        F.coalesce("support_tickets_count", zero_long).alias("support_tickets_count"),
        "avg_satisfaction_score",
        F.coalesce("escalation_count", zero_long).alias("escalation_count"),
        F.coalesce("low_satisfaction_tickets", zero_long).alias("low_satisfaction_tickets"),
        "avg_resolution_hours",
        "slowest_resolution_tier",
    )
    scored = filled.withColumn("health_score", health_score(config))
    return scored.withColumn("health_tier", health_tier(config)).select(*SCORECARD_COLUMNS)


def health_summary(scorecard: DataFrame) -> DataFrame:
    """Per month over scored rows: tier counts and shares, mean, median, min and max score.

    Scorecard rows are unique per account and month, so counting rows counts distinct
    accounts. The exact median keeps one counter per distinct score, and scores have two
    decimals, so its state is small.
    """
    scored = scorecard.where(F.col("health_score").isNotNull())
    score = F.col("health_score")
    grouped = scored.groupBy("report_month").agg(
        F.count(F.lit(1)).alias("total_accounts"),
        *[F.count_if(F.col("health_tier") == t).alias(f"{t}_accounts") for t in TIERS],
        F.sum(score.cast("decimal(12,2)")).alias("_sum"),
        F.median(score).alias("_median"),
        F.min(score).alias("_min"),
        F.max(score).alias("_max"),
    )
    return grouped.select(
        "report_month",
        "total_accounts",
        *[f"{t}_accounts" for t in TIERS],
        *[
            half_up_ratio(f"{t}_accounts", "total_accounts", 2, scale=100).alias(f"pct_{t}")
            for t in ("healthy", "at_risk", "critical")
        ],
        half_up_ratio("_sum", "total_accounts", 3).alias("avg_health_score"),
        round_double_half_up("_median", 3).alias("median_health_score"),
        round_double_half_up("_min", 3).alias("min_health_score"),
        round_double_half_up("_max", 3).alias("max_health_score"),
    )
