"""The model graph: every staged, transform and reporting relation, built lazily from sources.

``ModelSet`` wires the operators together the way the layers depend on each other.
Each relation is built on first use and reused afterwards, so a job that needs the
scorecard and the health summary plans the scorecard once. Nothing is cached or
executed here; jobs decide what to write and read back.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from revpulse.functions.dates import resolve_as_of
from revpulse.operators import analyses, facts, health, revenue, staging
from revpulse.sources.readers import Sources


class ModelSet:
    """All models over one set of raw tables, for one run date.

    ``as_of`` defaults to today's date, resolved once when the set is created.
    ``max_months`` caps the reporting calendar (no cap by default).
    """

    def __init__(
        self,
        sources: Sources,
        as_of=None,
        max_months: int | None = None,
        health_config: health.HealthConfig = health.DEFAULT_HEALTH,
    ):
        self.sources = sources
        self.as_of = resolve_as_of(as_of)
        self.max_months = max_months
        self.health_config = health_config

    @classmethod
    def at(cls, spark: SparkSession, location: str, as_of=None, max_months: int | None = None, **kw) -> "ModelSet":
        return cls(Sources(spark, location), as_of, max_months, **kw)

    @property
    def spark(self) -> SparkSession:
        return self.sources.spark

    # raw tables
    @property
    def accounts(self) -> DataFrame:
        return self.sources.accounts

    @property
    def subscriptions(self) -> DataFrame:
        return self.sources.subscriptions

    @property
    def feature_usage(self) -> DataFrame:
        return self.sources.feature_usage

    @property
    def support_tickets(self) -> DataFrame:
        return self.sources.support_tickets

    @property
    def churn_events(self) -> DataFrame:
        return self.sources.churn_events

    def source_dict(self) -> dict[str, DataFrame]:
        return {
            "accounts": self.accounts,
            "subscriptions": self.subscriptions,
            "feature_usage": self.feature_usage,
            "support_tickets": self.support_tickets,
            "churn_events": self.churn_events,
        }

    # staging
    @cached_property
    def stg_accounts(self) -> DataFrame:
        return staging.stage_accounts(self.accounts)

    @cached_property
    def stg_subscriptions(self) -> DataFrame:
        return staging.stage_subscriptions(self.subscriptions)

    @cached_property
    def stg_feature_usage(self) -> DataFrame:
        return staging.stage_feature_usage(self.feature_usage)

    @cached_property
    def stg_support_tickets(self) -> DataFrame:
        return staging.stage_support_tickets(self.support_tickets)

    @cached_property
    def stg_churn_events(self) -> DataFrame:
        return staging.stage_churn_events(self.churn_events)

    # transform
    @cached_property
    def account_dimension(self) -> DataFrame:
        return facts.account_dimension(self.accounts, self.stg_subscriptions, self.churn_events, self.as_of)

    @cached_property
    def subscription_facts(self) -> DataFrame:
        return facts.subscription_facts(self.stg_subscriptions, self.accounts, self.as_of)

    @cached_property
    def usage_facts(self) -> DataFrame:
        return facts.usage_facts(self.stg_feature_usage, self.subscriptions)

    @cached_property
    def ticket_facts(self) -> DataFrame:
        return facts.ticket_facts(self.support_tickets)

    @cached_property
    def churn_facts(self) -> DataFrame:
        return facts.churn_facts(self.churn_events, self.accounts)

    @cached_property
    def subscription_spine(self) -> DataFrame:
        return revenue.subscription_spine(self.subscriptions, self.as_of, self.max_months)

    @cached_property
    def monthly_usage(self) -> DataFrame:
        return health.monthly_usage_of_owners(self.stg_feature_usage, self.subscriptions)

    @cached_property
    def monthly_support(self) -> DataFrame:
        return health.monthly_support(self.ticket_facts)

    @cached_property
    def health_scorecard(self) -> DataFrame:
        return health.health_scorecard(self.monthly_usage, self.monthly_support, self.health_config)

    # revenue
    @cached_property
    def churn_months(self) -> DataFrame:
        return revenue.churn_months(self.churn_events)

    @cached_property
    def account_changes(self) -> DataFrame:
        return revenue.account_changes(self.subscriptions, self.churn_events, self.as_of)

    @cached_property
    def account_mrr_segments(self) -> DataFrame:
        return revenue.account_mrr_segments(self.subscriptions, self.as_of, self.max_months)

    @cached_property
    def account_monthly_mrr(self) -> DataFrame:
        return revenue.account_monthly_mrr(self.subscriptions, self.as_of, self.max_months)

    @cached_property
    def mrr_movements(self) -> DataFrame:
        return revenue.mrr_movements(self.subscriptions, self.churn_events, self.as_of, self.max_months)

    @cached_property
    def mrr_waterfall(self) -> DataFrame:
        return revenue.mrr_waterfall(self.mrr_movements)

    @cached_property
    def ending_mrr(self) -> DataFrame:
        return revenue.ending_mrr(self.subscriptions, self.as_of, self.max_months)

    @cached_property
    def mrr_summary(self) -> DataFrame:
        return revenue.mrr_summary(self.mrr_waterfall, self.ending_mrr)

    # reporting
    @cached_property
    def health_summary(self) -> DataFrame:
        return health.health_summary(self.health_scorecard)

    @cached_property
    def churn_root_cause(self) -> DataFrame:
        return analyses.churn_root_cause(self.churn_facts, self.health_scorecard)

    @cached_property
    def health_vs_downside(self) -> DataFrame:
        return analyses.health_vs_downside(self.health_summary, self.mrr_waterfall)
