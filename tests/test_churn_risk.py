"""Churn risk scores on small invented histories."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from revpulse.operators.churn_risk import churn_risk_scores
from revpulse.plans.reports import run_account_monthly_mrr, run_churn_risk_scores
from tests.conftest import frame

SCORECARD = (
    "account_id string, report_month date, health_score double, avg_satisfaction_score double, "
    "total_usage_count bigint, total_error_count bigint, escalation_count bigint"
)
MAY, JUNE, JULY = (dt.date(2024, m, 1) for m in (5, 6, 7))


def _tables(spark, months):
    """Accounts in poor health churn in the month after May, healthy ones don't."""
    ids = [f"a{i}" for i in range(40)]
    mrr = frame(spark, "account_id string, report_month date, mrr decimal(28,2)", [(a, m, Decimal(10)) for a in ids for m in months])
    scores = [(a, m, 0.9 if i % 2 else 0.1, 4.0, 50, 1, 0) for i, a in enumerate(ids[:38]) for m in months]
    churned = frame(spark, "account_id string, report_month date", [(a, JUNE) for a in ids[:36:2]])
    return mrr, frame(spark, SCORECARD, scores), churned


def test_poor_health_means_higher_risk(spark):
    rows = {r["account_id"]: r for r in churn_risk_scores(*_tables(spark, [MAY, JUNE, JULY]), dt.date(2024, 6, 15)).collect()}
    assert len(rows) == 40 and {r["report_month"] for r in rows.values()} == {JUNE}
    assert {r["base_rate"] for r in rows.values()} == {18 / 40}
    assert rows["a0"]["churn_probability"] > 0.8 > 0.2 > rows["a1"]["churn_probability"]
    assert 0 <= rows["a39"]["churn_probability"] <= 1  # never scored


def test_no_earlier_months(spark):
    rows = churn_risk_scores(*_tables(spark, [MAY]), dt.date(2024, 5, 31)).collect()
    assert len(rows) == 40 and {(r["churn_probability"], r["base_rate"]) for r in rows} == {(None, None)}


def test_scores_every_paying_account(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    scores = run_churn_risk_scores(spark, location, "2024-06-30").collect()
    paying = run_account_monthly_mrr(spark, location, "2024-06-30").where("report_month = '2024-06-01'").count()
    assert len(scores) == paying > 0
    assert all(0 <= r["churn_probability"] <= 1 for r in scores)
