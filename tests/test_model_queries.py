"""Queries without exact SQL, checked against brute-force computations."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from revpulse.operators import health_analytics, segments
from revpulse.plans import reports


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_active_accounts_within_five_percent(spark, small):
    approx = {r["report_month"]: r["approx_accounts"] for r in reports.run_approx_monthly_active_accounts(spark, small).collect()}
    exact = {
        r["report_month"]: r["n"]
        for r in reports.run_monthly_usage(spark, small).groupBy("report_month").agg(F.count("*").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_feature_reach_within_five_percent(spark, small):
    approx = {(r["report_month"], r["feature"]): r["approx_accounts"] for r in reports.run_approx_feature_reach(spark, small).collect()}
    exact = {(r["report_month"], r["feature"]): r["accounts"] for r in reports.run_feature_adoption_monthly(spark, small).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_usage_subscriptions_match_exact_shares(spark, small):
    raw = spark.read.parquet(f"{small}/feature_usage.parquet")
    total = raw.count()
    shares = {
        r["subscription_id"]: 100.0 * r["count"] / total
        for r in raw.where(F.col("subscription_id").isNotNull()).groupBy("subscription_id").count().collect()
    }
    got = {r["subscription_id"]: r["approx_share"] for r in reports.run_heavy_usage_subscriptions(spark, small).collect()}
    assert {s for s, v in shares.items() if v >= 1.0} <= set(got)
    assert all(shares[s] >= 0.9 and abs(got[s] - shares[s]) <= 0.1 for s in got)


def test_quantiles_lie_within_rank_bounds(spark, small):
    card = reports.run_health_scorecard(spark, small).where(F.col("health_score").isNotNull())
    by_month: dict = {}
    for r in card.select("report_month", "health_score").collect():
        by_month.setdefault(r["report_month"], []).append(r["health_score"])
    for r in reports.run_approx_health_score_quantiles(spark, small).collect():
        scores = sorted(by_month[r["report_month"]])
        n = len(scores)
        for q, value in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, s in enumerate(scores) if s == value]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_markov_steady_state_solves_the_chain(spark, small):
    transitions = reports.run_health_tier_transitions(spark, small)
    pi = {r["tier"]: r["probability"] for r in reports.run_tier_markov_steady_state(spark, small).collect()}
    tiers = list(health_analytics.SCORED_TIERS)
    counts = np.zeros((3, 3))
    for r in transitions.collect():
        if r["from_tier"] in tiers and r["to_tier"] in tiers:
            counts[tiers.index(r["from_tier"]), tiers.index(r["to_tier"])] += r["accounts"]
    p = counts / counts.sum(axis=1, keepdims=True)
    vec = np.array([pi[t] for t in tiers])
    assert abs(vec.sum() - 1) < 1e-9
    assert np.allclose(vec @ p, vec, atol=1e-9)


def test_regression_matches_numpy_least_squares(spark, small):
    got = {r["term"]: r["coefficient"] for r in reports.run_health_weight_regression(spark, small).collect()}
    card = reports.run_health_scorecard(spark, small).where(F.col("health_score").isNotNull())
    churned = {(r["account_id"], r["report_month"]) for r in reports.run_churn_months(spark, small).collect()}
    xs, ys = [], []
    for r in card.collect():
        e = r["total_usage_count"] / r["feature_events"] / 100 if r["feature_events"] else 0.0
        s = (r["avg_satisfaction_score"] if r["avg_satisfaction_score"] is not None else 50) / 100
        xs.append([1.0, e, 1 / (1 + r["total_error_count"]), s, 1 / (1 + r["escalation_count"])])
        m = r["report_month"]
        nxt = m.replace(year=m.year + (m.month == 12), month=m.month % 12 + 1)
        ys.append(1.0 if (r["account_id"], nxt) in churned else 0.0)
    coef, *_ = np.linalg.lstsq(np.array(xs), np.array(ys), rcond=None)
    assert np.allclose([got[t] for t in health_analytics.WEIGHT_TERMS], coef, atol=1e-6)


def test_forecast_follows_the_trend_of_all_months(spark, small):
    summary = reports.run_mrr_summary(spark, small, as_of="2024-06-15")
    hist = sorted((r["report_month"], float(r["ending_mrr"])) for r in summary.collect() if r["report_month"].isoformat() <= "2024-06-01")
    y = np.array([v for _, v in hist])
    x = np.arange(-len(y) + 1, 1, dtype=float)
    slope, intercept = np.polyfit(x, y, 1)
    rows = sorted(reports.run_mrr_forecast(spark, small, as_of="2024-06-15").collect(), key=lambda r: r["months_ahead"])
    assert len(rows) == 12
    assert abs(rows[0]["forecast_mrr"] - (intercept + slope)) < 0.01 * max(1.0, abs(intercept))


def test_kmeans_recovers_separated_groups(spark):
    # Made-up accounts in three well separated behaviour groups.
    rows = []
    for g, base in enumerate((0.0, 50.0, 100.0)):
        for i in range(20):
            v = base + (i % 5) * 0.1
            rows.append((f"g{g}-{i}", v, v, v / 1000, v, v / 10, v, v * 10, v / 50))
    features = spark.createDataFrame(rows, "account_id string, " + ", ".join(f"{c} double" for c in segments.SEGMENT_FEATURES))
    out = segments.account_segments_kmeans(features, k=3)
    by_group: dict = {}
    for r in out.collect():
        by_group.setdefault(r["account_id"].split("-")[0], set()).add(r["segment"])
    assert all(len(s) == 1 for s in by_group.values())
    assert len(set().union(*by_group.values())) == 3
