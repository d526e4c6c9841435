"""One entry point per report: ``run_<name>(spark, location, ...)`` returns its DataFrame.

``location`` is the folder holding the raw tables (``<location>/<table>.parquet``).
``as_of`` is the run date (today when omitted); ``max_months`` caps the reporting
calendar. The returned DataFrame is lazy: nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.functions.dates import date_lit
from revpulse.operators import (
    asof,
    changes,
    churn_analytics,
    churn_risk,
    facts,
    health,
    health_analytics,
    quality,
    revenue,
    revenue_cube,
    revenue_metrics,
    staging,
    support,
    usage_analytics,
)
from revpulse.plans.models import ModelSet
from revpulse.session import checkpoint_dir
from revpulse.sources.readers import read_source


def _models(spark: SparkSession, location: str, as_of=None, max_months: int | None = None) -> ModelSet:
    return ModelSet.at(spark, location, as_of, max_months)


# --------------------------------------------------------------------------- staging and facts


def run_stage_subscriptions(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_subscriptions


def run_stage_feature_usage(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_feature_usage


def run_account_subscription_rollup(spark: SparkSession, location: str) -> DataFrame:
    return facts.account_subscription_rollup(_models(spark, location).stg_subscriptions)


def run_account_churn_rollup(spark: SparkSession, location: str) -> DataFrame:
    return facts.account_churn_rollup(_models(spark, location).churn_events)


def run_account_dimension(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    return _models(spark, location, as_of).account_dimension


def run_subscription_facts(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    return _models(spark, location, as_of).subscription_facts


def run_usage_facts(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).usage_facts


def run_ticket_facts(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).ticket_facts


def run_churn_facts(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).churn_facts


# --------------------------------------------------------------------------- revenue


def run_month_calendar(spark: SparkSession, location: str, as_of=None, max_months: int | None = None) -> DataFrame:
    m = _models(spark, location, as_of, max_months)
    return revenue.month_calendar(m.subscriptions, m.as_of, m.max_months)


def run_subscription_spine(spark: SparkSession, location: str, as_of=None, max_months: int | None = None) -> DataFrame:
    return _models(spark, location, as_of, max_months).subscription_spine


def run_account_monthly_mrr(spark: SparkSession, location: str, as_of=None, max_months: int | None = None) -> DataFrame:
    return _models(spark, location, as_of, max_months).account_monthly_mrr


def run_churn_months(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).churn_months


def run_mrr_movements(spark: SparkSession, location: str, as_of=None, max_months: int | None = None) -> DataFrame:
    return _models(spark, location, as_of, max_months).mrr_movements


def run_mrr_waterfall(spark: SparkSession, location: str, as_of=None, max_months: int | None = None) -> DataFrame:
    return _models(spark, location, as_of, max_months).mrr_waterfall


def run_ending_mrr(spark: SparkSession, location: str, as_of=None, max_months: int | None = None) -> DataFrame:
    return _models(spark, location, as_of, max_months).ending_mrr


def run_mrr_summary(spark: SparkSession, location: str, as_of=None, max_months: int | None = None) -> DataFrame:
    return _models(spark, location, as_of, max_months).mrr_summary


def run_net_revenue_retention(spark: SparkSession, location: str, as_of=None, max_months: int | None = None) -> DataFrame:
    return revenue_metrics.net_revenue_retention(_models(spark, location, as_of, max_months).mrr_summary)


def run_mrr_quick_ratio(spark: SparkSession, location: str, as_of=None, max_months: int | None = None) -> DataFrame:
    return revenue_metrics.mrr_quick_ratio(_models(spark, location, as_of, max_months).mrr_summary)


def run_churn_spike_alerts(spark: SparkSession, location: str, as_of=None, max_months: int | None = None) -> DataFrame:
    return revenue_metrics.churn_spike_alerts(_models(spark, location, as_of, max_months).mrr_summary)


def run_mrr_waterfall_by_industry(
    spark: SparkSession, location: str, as_of=None, max_months: int | None = None
) -> DataFrame:
    m = _models(spark, location, as_of, max_months)
    return revenue_metrics.mrr_waterfall_by_industry(m.mrr_movements, m.accounts)


def run_cohort_revenue_retention(
    spark: SparkSession, location: str, as_of=None, max_months: int | None = None
) -> DataFrame:
    return revenue_metrics.cohort_revenue_retention(_models(spark, location, as_of, max_months).account_mrr_segments)


def run_account_revenue_to_date(
    spark: SparkSession, location: str, as_of=None, max_months: int | None = None
) -> DataFrame:
    m = _models(spark, location, as_of, max_months)
    return revenue_metrics.account_revenue_to_date(m.account_mrr_segments, m.as_of)


def run_top_accounts_by_mrr(spark: SparkSession, location: str, as_of=None, max_months: int | None = None) -> DataFrame:
    return revenue_metrics.top_accounts_by_mrr(_models(spark, location, as_of, max_months).account_monthly_mrr)


def run_reactivation_gaps(spark: SparkSession, location: str, as_of=None, max_months: int | None = None) -> DataFrame:
    m = _models(spark, location, as_of, max_months)
    return revenue_metrics.reactivation_gaps(m.account_changes, m.mrr_movements)


def run_mrr_by_plan_month(spark: SparkSession, location: str, as_of=None, max_months: int | None = None) -> DataFrame:
    return revenue_metrics.mrr_by_plan_month(_models(spark, location, as_of, max_months).subscription_spine)


def run_arr_as_of(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    m = _models(spark, location, as_of)
    return revenue_metrics.arr_as_of(m.stg_subscriptions, m.as_of)


def run_mrr_forecast(spark: SparkSession, location: str, as_of=None, horizon: int = 12) -> DataFrame:
    m = _models(spark, location, as_of)
    return revenue_metrics.mrr_forecast(m.mrr_summary, m.as_of, horizon)


def run_churn_survival_curve(spark: SparkSession, location: str, as_of=None, max_months: int | None = None) -> DataFrame:
    m = _models(spark, location, as_of, max_months)
    return churn_analytics.churn_survival_curve(m.account_mrr_segments, m.as_of)


def run_trial_conversion(spark: SparkSession, location: str) -> DataFrame:
    return churn_analytics.trial_conversion(_models(spark, location).stg_subscriptions)


def run_churn_reason_trends(spark: SparkSession, location: str) -> DataFrame:
    return churn_analytics.churn_reason_trends(_models(spark, location).churn_facts)


def run_cohort_logo_retention(spark: SparkSession, location: str, as_of=None, max_months: int | None = None) -> DataFrame:
    m = _models(spark, location, as_of, max_months)
    return revenue_metrics.cohort_logo_retention(
        m.account_mrr_segments, revenue.first_plan_tiers(m.subscriptions, m.as_of)
    )


def run_churn_event_reconciliation(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    m = _models(spark, location, as_of)
    return churn_analytics.churn_event_reconciliation(m.mrr_movements, m.churn_months, m.as_of)


# --------------------------------------------------------------------------- subscription changes


def _history(spark: SparkSession, location: str) -> DataFrame:
    return changes.subscription_history(
        read_source(spark, "subscriptions", location), read_source(spark, "subscription_updates", location)
    )


def run_subscription_history_as_of(spark: SparkSession, location: str, at: str = "2024-10-01 00:00:00") -> DataFrame:
    return changes.history_as_of(_history(spark, location), at)


def run_plan_migrations_monthly(spark: SparkSession, location: str) -> DataFrame:
    return changes.plan_migrations_monthly(_history(spark, location))


def run_mrr_restatement_report(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """What the subscription change feed changes in the revenue waterfall."""
    m = _models(spark, location, as_of)
    merged = changes.merge_subscription_state(m.subscriptions, read_source(spark, "subscription_updates", location))
    before, after = (
        revenue.mrr_waterfall(revenue.mrr_movements(subs, m.churn_events, m.as_of))
        for subs in (changes.base_state(m.subscriptions), merged)
    )
    return revenue_metrics.mrr_restatement_report(before, after)


# --------------------------------------------------------------------------- health


def run_monthly_usage(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).monthly_usage


def run_monthly_support(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).monthly_support


def run_health_scorecard(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).health_scorecard


def run_health_summary(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).health_summary


def run_churn_root_cause(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).churn_root_cause


def run_health_vs_downside(spark: SparkSession, location: str, as_of=None, max_months: int | None = None) -> DataFrame:
    return _models(spark, location, as_of, max_months).health_vs_downside


def run_prior_month_health_movements(
    spark: SparkSession, location: str, as_of=None, max_months: int | None = None
) -> DataFrame:
    m = _models(spark, location, as_of, max_months)
    return health_analytics.prior_month_health_movements(m.mrr_movements, m.health_scorecard)


def run_contraction_prior_health(
    spark: SparkSession, location: str, as_of=None, max_months: int | None = None
) -> DataFrame:
    return health_analytics.contraction_prior_health(run_prior_month_health_movements(spark, location, as_of, max_months))


def run_expansion_churn_follow_up(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    m = _models(spark, location, as_of)
    return health_analytics.expansion_churn_follow_up(m.mrr_movements, m.health_scorecard)


def run_churn_risk_scores(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Churn risk next month of every paying account, from what was known on ``as_of``."""
    m = _models(spark, location, as_of)
    day = date_lit(m.as_of)
    usage = staging.stage_feature_usage(m.feature_usage.where(F.col("usage_date") <= day))
    tickets = facts.ticket_facts(m.support_tickets.where(F.to_date("submitted_at") <= day))
    scorecard = health.health_scorecard(
        health.monthly_usage_of_owners(usage, m.subscriptions), health.monthly_support(tickets)
    )
    churned = revenue.churn_months(m.churn_events.where(F.col("churn_date") <= day))
    return churn_risk.churn_risk_scores(m.account_monthly_mrr, scorecard, churned, m.as_of)


def run_early_warning_accounts(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return health_analytics.early_warning_accounts(m.health_scorecard, m.churn_months)


def run_health_tier_transitions(spark: SparkSession, location: str) -> DataFrame:
    return health_analytics.health_tier_transitions(_models(spark, location).health_scorecard)


def run_current_account_health(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    m = _models(spark, location, as_of)
    return health_analytics.current_account_health(m.health_scorecard, m.as_of)


def run_tier_markov_steady_state(spark: SparkSession, location: str) -> DataFrame:
    transitions = health_analytics.health_tier_transitions(_models(spark, location).health_scorecard)
    return health_analytics.tier_markov_steady_state(spark, transitions)


def run_health_weight_regression(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return health_analytics.health_weight_regression(spark, m.health_scorecard, m.churn_months)


# --------------------------------------------------------------------------- usage and support


def run_feature_adoption_monthly(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return usage_analytics.feature_adoption_monthly(m.stg_feature_usage, m.subscriptions)


def run_top_features_monthly(spark: SparkSession, location: str) -> DataFrame:
    return usage_analytics.top_features_monthly(run_feature_adoption_monthly(spark, location))


def run_usage_anomalies(spark: SparkSession, location: str) -> DataFrame:
    return usage_analytics.usage_anomalies(_models(spark, location).usage_facts)


def run_approx_monthly_active_accounts(spark: SparkSession, location: str) -> DataFrame:
    return usage_analytics.approx_monthly_active_accounts(_models(spark, location).usage_facts)


def run_approx_feature_reach(spark: SparkSession, location: str) -> DataFrame:
    return usage_analytics.approx_feature_reach(_models(spark, location).usage_facts)


def run_heavy_usage_subscriptions(spark: SparkSession, location: str) -> DataFrame:
    return usage_analytics.heavy_usage_subscriptions(_models(spark, location).feature_usage)


def run_approx_health_score_quantiles(spark: SparkSession, location: str) -> DataFrame:
    scored = _models(spark, location).health_scorecard.where(F.col("health_score").isNotNull())
    q = F.percentile_approx("health_score", [0.1, 0.5, 0.9], 10000)
    return scored.groupBy("report_month").agg(q.alias("_q")).select(
        "report_month",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def run_ticket_resolution_by_priority(spark: SparkSession, location: str) -> DataFrame:
    return support.ticket_resolution_by_priority(_models(spark, location).ticket_facts)


def run_ticket_plan_and_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Each ticket with its account's plan and revenue in force when it was submitted."""
    m = _models(spark, location)
    return asof.ticket_plan_and_revenue(m.support_tickets, m.subscriptions, read_source(spark, "subscription_updates", location))


def run_mrr_cube(spark: SparkSession, location: str, as_of=None, max_months: int | None = None) -> DataFrame:
    """Monthly revenue by industry, country and plan, with all subtotals."""
    m = _models(spark, location, as_of, max_months)
    return revenue_cube.mrr_cube(m.subscription_spine, m.accounts)


# --------------------------------------------------------------------------- checks


def run_check_unique(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_unique(_models(spark, location).source_dict())


def run_check_not_null(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_not_null(_models(spark, location).source_dict())


def run_check_accepted_values(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_accepted_values(_models(spark, location).source_dict())


def run_check_relationship(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_relationship(_models(spark, location).source_dict())


def run_check_undeclared_parents(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_undeclared_parents(_models(spark, location).source_dict())


def run_check_waterfall_balances(
    spark: SparkSession, location: str, as_of=None, max_months: int | None = None
) -> DataFrame:
    return quality.check_waterfall_balances(_models(spark, location, as_of, max_months).mrr_summary)


def run_check_no_negative_mrr(spark: SparkSession, location: str, as_of=None, max_months: int | None = None) -> DataFrame:
    return quality.check_no_negative_mrr(_models(spark, location, as_of, max_months).subscription_spine)


def run_account_segments_kmeans(spark: SparkSession, location: str, as_of=None, k: int = 4) -> DataFrame:
    from revpulse.operators import segments

    m = _models(spark, location, as_of)
    features = segments.account_features(
        m.accounts, m.usage_facts, m.ticket_facts, revenue_metrics.arr_as_of(m.stg_subscriptions, m.as_of), m.churn_events
    )
    # Scaling, every pass of k-means and the result read the features, so they are worked out only once.
    checkpoint_dir(spark)
    return segments.account_segments_kmeans(features.checkpoint(), k=k)
