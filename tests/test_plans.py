"""Plan shape of the main reports: built-in expressions only, no pair explosion."""

from __future__ import annotations

import os

import pytest

from revpulse.plans import reports

MAIN = [
    "mrr_movements",
    "mrr_summary",
    "account_monthly_mrr",
    "health_scorecard",
    "health_summary",
    "usage_facts",
    "account_dimension",
    "cohort_revenue_retention",
    "top_accounts_by_mrr",
    "health_tier_transitions",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MAIN)
def test_no_python_udf_or_cartesian_product(spark, data_dir, name):
    df = getattr(reports, f"run_{name}")(spark, os.path.join(data_dir, "sf0.001"), as_of="2024-12-31") if name in (
        "mrr_movements", "mrr_summary", "account_monthly_mrr", "cohort_revenue_retention", "top_accounts_by_mrr"
    ) else getattr(reports, f"run_{name}")(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan, f"{name} plan contains {marker}"


def test_usage_dedup_limits_groups_before_the_shuffle(spark, data_dir):
    plan = _plan(reports.run_stage_feature_usage(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = reports.run_account_revenue_to_date(spark, os.path.join(data_dir, "sf0.001"), as_of="2024-12-31")
    plan = _plan(df)
    assert "arr_amount" not in plan and "auto_renew_flag" not in plan
