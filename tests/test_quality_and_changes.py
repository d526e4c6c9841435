"""Checks that fail on bad rows, and the change-feed operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from revpulse.operators import quality, revenue
from revpulse.operators.revenue_metrics import mrr_restatement_report
from tests.conftest import frame, table

T = dt.datetime

ACCOUNTS = """
a1,One,DevTools,US,2024-01-01,organic,Pro,1,false,false
a1,Dup,fintech,US,2024-01-01,organic,PRO,1,false,false
,Nobody,,US,2024-01-01,organic,Basic,1,false,false
"""
SUBS = """
s1,a1,2024-01-01,,Pro,1,10,120,false,false,false,false,monthly,true
s1,a1,2024-01-01,,Pro,1,10,120,false,false,false,false,monthly,true
s2,zz,2024-01-01,,Legacy,1,,120,false,false,false,false,quarterly,true
"""


def _sources(spark):
    return {
        "accounts": table(spark, "accounts", ACCOUNTS),
        "subscriptions": table(spark, "subscriptions", SUBS),
        "feature_usage": table(spark, "feature_usage", "u1,s1,2024-01-01,f,1,1,0,false\nu1,s9,2024-01-01,f,1,1,0,false"),
        "support_tickets": table(spark, "support_tickets", "t1,,2024-01-01T00:00:00,,,P1,1,1,false"),
        "churn_events": table(spark, "churn_events", "c1,zz,2024-01-01,pricing,0,false,false,false,"),
    }


def test_source_checks_report_each_kind_of_failure(spark):
    src = _sources(spark)
    unique = {(r["table_name"], r["value"]): r["occurrences"] for r in quality.check_unique(src).collect()}
    assert unique == {("accounts", "a1"): 2, ("subscriptions", "s1"): 2, ("feature_usage", "u1"): 2}
    nulls = {(r["table_name"], r["column_name"]): r["null_rows"] for r in quality.check_not_null(src).collect()}
    assert len(nulls) == 10 and nulls[("accounts", "account_id")] == 1 and nulls[("subscriptions", "mrr_amount")] == 1
    assert nulls[("support_tickets", "account_id")] == 1 and nulls[("churn_events", "account_id")] == 0
    accepted = {(r["table_name"], r["column_name"], r["value"]) for r in quality.check_accepted_values(src).collect()}
    assert accepted == {
        ("accounts", "industry", "fintech"),
        ("accounts", "plan_tier", "PRO"),
        ("subscriptions", "plan_tier", "Legacy"),
        ("subscriptions", "billing_frequency", "quarterly"),
        ("support_tickets", "priority", "P1"),
    }
    orphans = sorted((r["table_name"], r["row_id"]) for r in quality.check_relationship(src).collect())
    assert orphans == [("churn_events", "c1"), ("subscriptions", "s2")]
    parents = {r["relation"]: (r["orphan_rows"], r["null_rows"]) for r in quality.check_undeclared_parents(src).collect()}
    assert parents == {"feature_usage.subscription_id": (1, 0), "support_tickets.account_id": (0, 1)}


def test_negative_spine_rows_are_reported(spark):
    spine = revenue.subscription_spine(table(spark, "subscriptions", SUBS), "2024-03-15")
    corrupted = spine.withColumn("mrr_amount", -spine["mrr_amount"])
    assert quality.check_no_negative_mrr(corrupted).count() == spine.count() > 0


UPDATES_BASE = """
s1,a1,2024-01-01,,Basic,1,10,120,false,false,false,false,monthly,true
s2,a1,2024-01-01,,Basic,1,20,240,false,false,false,false,monthly,true
s3,a1,2024-01-01,,Basic,1,30,360,false,false,false,false,monthly,true
"""
FEED = """
s1,a1,2024-01-01,,Pro,1,15,180,false,true,false,false,monthly,true,2024-07-01T00:00:00,update
s1,a1,2024-01-01,,Pro,1,15,180,false,true,false,false,monthly,true,2024-07-01T00:00:00,update
s1,a1,2024-01-01,,Enterprise,1,99,180,false,true,false,false,monthly,true,2024-06-01T00:00:00,UPDATE
s2,a1,2024-01-01,,Basic,1,20,240,false,false,false,false,monthly,true,2024-08-01T00:00:00,delete
s2,a1,2024-01-01,,Pro,1,25,240,false,false,false,false,monthly,true,2024-08-01T00:00:00,update
s4,a2,2024-09-01,,Pro,2,40,480,false,false,false,false,annual,true,2024-09-01T00:00:00,insert
s3,a1,2024-01-01,,Basic,1,30,360,false,false,false,false,monthly,true,2024-09-05T00:00:00,bogus
"""


def test_quality_report_counts_the_failures_of_every_check(spark):
    # Every checked column holds one repeated, unaccepted value and a NULL.
    models = {}
    for model, checks in quality.MODEL_CHECKS.items():
        names = sorted({column for _, column, _ in checks} - {"mrr_amount", "discrepancy"})
        value = "parent" if model == "stg_accounts" else "child"
        rows = [[value] * len(names), [value] * len(names), [None] * len(names)]
        extra = {"monthly_subscription_spine": "mrr_amount", "stg_subscriptions": "mrr_amount"}.get(model)
        ddl = ", ".join(f"{n} string" for n in names)
        if extra:
            ddl += f", {extra} int"
            rows = [r + [amount] for r, amount in zip(rows, (-1, 5, None))]
        if model == "reporting_mrr_summary":
            ddl += ", beginning_mrr decimal(28,2), net_mrr_change decimal(28,2), ending_mrr decimal(28,2)"
            rows = [r + [Decimal(1), Decimal(1), Decimal(end)] for r, end in zip(rows, (2, 4, 5))]
        models[model] = frame(spark, ddl, [tuple(r) for r in rows])
    expected = {"unique": 1, "not_null": 1, "accepted_values": 1, "relationships": 2, "no_negative_mrr": 1, "waterfall_balances": 2}
    found = quality.quality_report(models).collect()
    assert len(found) == 49
    assert {(r["model_name"], r["check_type"], r["column_name"]): r["failures"] for r in found} == {
        (model, kind, column): expected[kind] for model, checks in quality.MODEL_CHECKS.items() for kind, column, _ in checks
    }
    assert not any(r["passed"] for r in found)


def test_restatement_lists_only_changed_months(spark):
    ddl = "report_month date, movement_type string, account_count bigint, mrr_change decimal(28,2)"
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    before = frame(spark, ddl, [(may, "new", 2, Decimal(30)), (may, "churn", 1, Decimal(-5)), (june, "new", 1, Decimal(7))])
    after = frame(spark, ddl, [(may, "new", 2, Decimal(30)), (may, "churn", 1, Decimal(-9)), (june, "expansion", 1, Decimal(4))])
    rows = {tuple(r) for r in mrr_restatement_report(before, after).collect()}
    assert rows == {
        (may, "churn", 1, 1, Decimal(-5), Decimal(-9), Decimal(-4)),
        (june, "new", 1, 0, Decimal(7), Decimal(0), Decimal(-7)),
        (june, "expansion", 0, 1, Decimal(0), Decimal(4), Decimal(4)),
    }
