"""The hand-worked data set through staging, facts, revenue and health."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from revpulse.operators import analyses, facts, health, revenue, staging
from tests import golden
from tests.conftest import table


def _d(s):
    return None if s is None else dt.date.fromisoformat(s)


def _m(s):
    return None if s is None else Decimal(s)


@pytest.fixture(scope="module")
def raw(spark):
    return {
        "accounts": table(spark, "accounts", golden.ACCOUNTS),
        "subscriptions": table(spark, "subscriptions", golden.SUBSCRIPTIONS),
        "churn_events": table(spark, "churn_events", golden.CHURN_EVENTS),
        "feature_usage": table(spark, "feature_usage", golden.FEATURE_USAGE),
        "support_tickets": table(spark, "support_tickets", golden.SUPPORT_TICKETS),
    }


@pytest.fixture(scope="module")
def movements(raw):
    subs = staging.stage_subscriptions(raw["subscriptions"])
    return revenue.mrr_movements(subs, raw["churn_events"], golden.AS_OF)


def test_spine_rows(raw):
    spine = revenue.subscription_spine(raw["subscriptions"], golden.AS_OF)
    counts = {r["subscription_id"]: r["count"] for r in spine.groupBy("subscription_id").count().collect()}
    assert counts == {"sub1": 6, "sub2": 2, "sub3": 2, "sub4": 2, "sub5": 2}


def test_waterfall(movements):
    got = sorted(
        (r["report_month"], r["movement_type"], r["account_count"], r["mrr_change"])
        for r in revenue.mrr_waterfall(movements).collect()
    )
    want = sorted((_d(m), t, n, _m(c)) for m, t, n, c in golden.WATERFALL)
    assert got == want


def test_summary(raw, movements):
    ending = revenue.ending_mrr(raw["subscriptions"], golden.AS_OF)
    summary = revenue.mrr_summary(revenue.mrr_waterfall(movements), ending)
    got = sorted(
        (
            r["report_month"],
            r["active_accounts"],
            r["beginning_mrr"],
            r["net_mrr_change"],
            r["ending_mrr"],
            r["net_mrr_growth_rate_pct"],
            r["gross_mrr_churn_rate_pct"],
        )
        for r in summary.collect()
    )
    want = [(_d(m), a, _m(b), _m(n), _m(e), g, c) for m, a, b, n, e, g, c in golden.SUMMARY]
    assert got == want


def test_account_dimension(raw):
    subs = staging.stage_subscriptions(raw["subscriptions"])
    dim = facts.account_dimension(raw["accounts"], subs, raw["churn_events"], golden.AS_OF)
    got = sorted(
        (
            r["account_id"],
            r["total_subscriptions"],
            r["active_subscriptions"],
            r["current_total_mrr"],
            r["current_plan_tier"],
            r["churn_event_count"],
            r["churn_reasons"],
            r["account_lifetime_days"],
        )
        for r in dim.collect()
    )
    want = [(a, t, s, _m(m), p, c, rs, lt) for a, t, s, m, p, c, rs, lt in golden.DIMENSION]
    assert got == want


@pytest.fixture(scope="module")
def scorecard(raw):
    usage = facts.usage_facts(staging.stage_feature_usage(raw["feature_usage"]), raw["subscriptions"])
    tickets = facts.ticket_facts(raw["support_tickets"])
    return health.health_scorecard(health.monthly_usage(usage), health.monthly_support(tickets))


def test_scorecard(scorecard):
    got = sorted(
        (
            r["account_id"],
            r["report_month"],
            r["feature_events"],
            r["support_tickets_count"],
            r["health_score"],
            r["health_tier"],
        )
        for r in scorecard.collect()
    )
    want = [(a, _d(m), f, t, s, tier) for a, m, f, t, s, tier in golden.SCORECARD]
    assert got == want


def test_health_summary(scorecard):
    got = sorted(
        (
            r["report_month"],
            r["total_accounts"],
            r["pct_healthy"],
            r["avg_health_score"],
            r["median_health_score"],
            r["min_health_score"],
            r["max_health_score"],
        )
        for r in health.health_summary(scorecard).collect()
    )
    want = [(_d(m), *rest) for m, *rest in golden.HEALTH_SUMMARY]
    assert got == want


def test_usage_dedup_and_tiers(raw):
    staged = staging.stage_feature_usage(raw["feature_usage"])
    kept = {r["usage_id"]: r["usage_date"] for r in staged.collect()}
    assert kept["use1"] == dt.date(2024, 2, 15)
    usage = facts.usage_facts(staged, raw["subscriptions"])
    orphan = [r for r in usage.collect() if r["usage_id"] == "use4"]
    assert orphan[0]["account_id"] is None
    tiers = {r["ticket_id"]: r["resolution_speed_tier"] for r in facts.ticket_facts(raw["support_tickets"]).collect()}
    assert tiers == {"tkt1": "normal", "tkt2": "slow", "tkt3": "fast", "tkt4": "very_slow"}


def test_analyses(raw, movements, scorecard):
    churn = facts.churn_facts(raw["churn_events"], raw["accounts"])
    root = {r["churn_event_id"]: r["health_score"] for r in analyses.churn_root_cause(churn, scorecard).collect()}
    assert root == {"chn1": 0.21, "chn2": 0.21, "chn4": None}
    downside = analyses.health_vs_downside(health.health_summary(scorecard), revenue.mrr_waterfall(movements))
    got = {r["report_month"]: r["total_downside_mrr"] for r in downside.collect()}
    assert got == {dt.date(2024, 2, 1): Decimal("0.00"), dt.date(2024, 3, 1): Decimal("-200.00")}
